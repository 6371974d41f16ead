"""Window functions over groups that are too large for one task.

A standard window sorts an entire group in one task. This module range-partitions each group into
slices and aggregates each slice to one summary row. A window over the summaries computes the
carry from the other slices, which is then combined with a window within each slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import HotKeys, get_shuffle_partitions

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Finer quantiles than this cost more to compute than they save.
_MAX_SLICES = 4_096


@dataclass(frozen=True)
class WindowMeasure:
    """A window function defined by three SQL templates.

    ``summary`` aggregates a slice. ``carry`` computes the other slices' contribution from
    ``{summary}`` over the ``{window}`` of a group's slices. ``result`` combines ``{carry}``, which
    may be null, with the ``{window}`` of the slice's own rows.
    """

    summary: str
    carry: str
    result: str


def running_sum(value: str) -> WindowMeasure:
    """Build a cumulative sum of ``value`` from the group's first row to the current row."""
    return WindowMeasure(
        f"sum({value})",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        f"coalesce({{carry}}, 0) + sum({value}) OVER ({{window}} {_CUMULATIVE_FRAME})",
    )


def group_sum(value: str) -> WindowMeasure:
    """Build a sum of an integer ``value`` over the whole group."""
    return WindowMeasure(
        f"sum({value})",
        f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME}) - {{summary}}",
        f"coalesce({{carry}}, 0) + sum({value}) OVER ({{window}} {_UNBOUNDED_FRAME})",
    )


def earlier_max(value: str) -> WindowMeasure:
    """Build a running maximum of ``value`` that excludes the current row."""
    return WindowMeasure(
        f"max({value})",
        f"max({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        f"greatest({{carry}}, max({value}) OVER ({{window}} {_PRECEDING_FRAME}))",
    )


def previous(value: str) -> WindowMeasure:
    """Build a ``lag`` of ``value``, which must be non-null. The group's first row gets null."""
    return WindowMeasure(
        f"max_by({value}, {{order}})",
        "lag({summary}) OVER ({window})",
        f"coalesce(lag({value}) OVER ({{window}}), {{carry}})",
    )


def following(value: str) -> WindowMeasure:
    """Build a ``lead`` of ``value``, which must be non-null. The group's last row gets null."""
    return WindowMeasure(
        f"min_by({value}, {{order}})",
        "lead({summary}) OVER ({window})",
        f"coalesce(lead({value}) OVER ({{window}}), {{carry}})",
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys``, sorted by ascending ``order`` and sliced by ``slice_by``.

    Keys must be non-null, and ``order`` unique within a group. ``slice_by`` is an SQL expression
    that is non-decreasing in ``order``, such as the date of a timestamp. If it is omitted, groups
    are not sliced.
    """

    keys: Sequence[str]
    order: str
    slice_by: str | None = None

    def apply(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. Slicing scans ``rows`` twice."""
        if self.slice_by is None:
            return self._finish(rows, self.keys, measures, carried=False)
        sliced = rows.withColumn("_slice", F.expr(self.slice_by))
        return self._across_slices(sliced, sliced, measures)

    def _across_slices(
        self,
        sliced: DataFrame,
        split_groups: DataFrame,
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        summaries = split_groups.groupBy(*slice_keys).agg(
            *(
                F.expr(m.summary.format(order=self.order)).alias(n)
                for n, m in measures.items()
            )
        )
        window = _window_sql(self.keys, "_slice")
        carries = summaries.selectExpr(
            *slice_keys,
            *(
                f"{measure.carry.format(summary=name, window=window)} AS _carry_{name}"
                for name, measure in measures.items()
            ),
        )
        joined = sliced.join(carries, slice_keys, "left")
        result = self._finish(joined, slice_keys, measures, carried=True)
        return result.drop("_slice", *(f"_carry_{name}" for name in measures))

    def _finish(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        measures: dict[str, WindowMeasure],
        carried: bool,
    ) -> DataFrame:
        window = _window_sql(keys, self.order)
        return rows.withColumns(
            {
                name: F.expr(
                    m.result.format(
                        window=window, carry=f"_carry_{name}" if carried else "NULL"
                    )
                )
                for name, m in measures.items()
            }
        )


@dataclass(frozen=True, kw_only=True)
class HotKeyWindow(SlicedWindow):
    """A window that slices only hot groups, at quantiles of a numeric ``order``.

    It suits keys such as ids or addresses, where nearly all groups are small. Those use a standard
    window, so only the few skewed groups incur the slicing overhead.
    """

    hot: HotKeys
    bounds: Sequence[float]

    @classmethod
    def fit(cls, rows: DataFrame, keys: Sequence[str], order: str) -> SlicedWindow:
        """Detect the hot keys in ``rows`` and compute their slice boundaries.

        The fitted window can be applied to any DataFrame with the same key and order columns.
        """
        hot_keys = HotKeys.find(rows, keys)
        if not hot_keys:
            return SlicedWindow(keys, order)
        num_slices = min(4 * get_shuffle_partitions(rows.sparkSession), _MAX_SLICES)
        order_values = rows.filter(f"{hot_keys.pieces_sql()} > 1").selectExpr(
            f"double({order}) AS place"
        )
        probabilities = [i / num_slices for i in range(1, num_slices)]
        bounds = order_values.approxQuantile(
            "place", probabilities, relativeError=0.5 / num_slices
        )
        return cls(keys, order, hot=hot_keys, bounds=sorted(set(bounds)))

    def apply(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        is_hot = f"{self.hot.pieces_sql()} > 1"
        input_df = rows.withColumn(
            "_place", F.expr(f"IF({is_hot}, double({self.order}), 0D)")
        )
        splits = [float("-inf"), *self.bounds, float("inf")]
        bucketed = Bucketizer(
            splits=splits, inputCol="_place", outputCol="_bucket"
        ).transform(input_df)
        sliced = bucketed.withColumn("_slice", F.expr("int(_bucket)")).drop(
            "_place", "_bucket"
        )
        return self._across_slices(sliced, sliced.filter(is_hot), measures)


def _window_sql(keys: Sequence[str], order: str) -> str:
    return (f"PARTITION BY {', '.join(keys)} " if keys else "") + f"ORDER BY {order}"
