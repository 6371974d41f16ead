"""Base counts for the standard reports, computed individually or together in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import grid_cell_columns, has_valid_coordinates
from blotter.functions.severity import severity
from blotter.functions.times import month_start
from blotter.operators.counts import count_incidents
from blotter.session import tune_for_small_files
from blotter.sources.scratch import materialize

CELLS_PER_DEGREE = 100


@dataclass(frozen=True)
class CountSpec:
    """A named aggregation that counts incidents matching ``condition``, grouped by ``keys``."""

    name: str
    keys: Sequence[str | Column]
    condition: Column

    def of(self, incidents: "DataFrame | SharedCounts") -> DataFrame:
        """Return each group's keys and ``incidents`` count from raw rows or precomputed counts."""
        if isinstance(incidents, SharedCounts):
            return incidents.read(self.name)
        return count_incidents(incidents.filter(self.condition), *self.keys)


class SharedCounts:
    """Counts for multiple specs from a single scan, passed to reports in place of raw incidents.

    An incident is counted once per matching spec, with the other specs' keys set to null, so group
    cardinalities add rather than multiply. Keys with the same name must have the same definition.
    Only the counts are materialized in scratch space. ``by_city`` is always included because
    ``total`` depends on it.
    """

    def __init__(self, incidents: DataFrame, specs: Sequence[CountSpec]):
        specs = {spec.name: spec for spec in (by_city(), *specs)}.values()
        self._keys = {spec.name: incidents.select(*spec.keys).columns for spec in specs}
        keys = {
            name: key
            for spec in specs
            for name, key in zip(self._keys[spec.name], spec.keys)
        }
        spec_id_cols, stack_values = [], []
        for spec_id, spec in enumerate(specs):
            spec_id_cols.append(F.when(spec.condition, spec_id).alias(spec.name))
            spec_keys = self._keys[spec.name]
            stack_values += [
                spec.name,
                *(name if name in spec_keys else F.lit(None) for name in keys),
            ]
        stacked = (
            incidents.select(*spec_id_cols, *keys.values())
            .select(F.stack(F.lit(len(specs)), *stack_values).alias("_tally", *keys))
            .filter("_tally IS NOT NULL")
        )
        # Loads produce many small files. Read them together to combine counts before the shuffle.
        with tune_for_small_files(incidents.sparkSession):
            self._counts = materialize(count_incidents(stacked, "_tally", *keys))

    def read(self, name: str) -> DataFrame:
        """Return the grouped counts for the named spec."""
        spec_id = list(self._keys).index(name)
        return self._counts.filter(f"_tally = {spec_id}").select(
            *self._keys[name], "incidents"
        )

    def total(self) -> int:
        """Return the total number of incidents."""
        return by_city().of(self).selectExpr("coalesce(sum(incidents), 0)").first()[0]


def by_city() -> CountSpec:
    """Return a spec that counts all incidents by ``city``."""
    return CountSpec("by_city", ["city"], F.lit(True))


def by_severity() -> CountSpec:
    """Return a spec that counts all incidents by ``city`` and ``severity``."""
    return CountSpec("by_severity", ["city", severity()], F.lit(True))


def by_month() -> CountSpec:
    """Return a spec that counts incidents with a start time by ``city`` and ``month``."""
    month = month_start("start_ts").alias("month")
    return CountSpec("by_month", ["city", month], F.expr("start_ts IS NOT NULL"))


def by_hour() -> CountSpec:
    """Return a spec that counts incidents by ``weekday`` (Monday is 1), ``hour`` and ``severity``.

    Incidents without a start time are excluded.
    """
    time_keys = [
        F.expr("weekday(start_ts) + 1 AS weekday"),
        F.expr("hour(start_ts) AS hour"),
    ]
    return CountSpec(
        "by_hour", [*time_keys, severity()], F.expr("start_ts IS NOT NULL")
    )


def by_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> CountSpec:
    """Return a spec that counts incidents by ``city``, ``lat_cell`` and ``lon_cell``.

    Incidents without valid coordinates are excluded.
    """
    keys = ["city", *grid_cell_columns(cells_per_degree)]
    return CountSpec(f"by_cell_{cells_per_degree}", keys, has_valid_coordinates())
