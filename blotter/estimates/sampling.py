"""Reproducible stratified samples of incidents for analysts to review."""

from pyspark.sql import DataFrame

from blotter.functions.severity import severity
from blotter.operators.ranking import top_per_group
from blotter.reports.districts import with_district

_STRATUM_COLUMNS = ["district", "severity"]


def review_sample(
    incidents_df: DataFrame, cities_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per district and severity, or all rows if there are fewer.

    Rows are ranked by a hash of the seed and ``record_no``, so the sample is independent of input
    order and partitioning. ``weight`` is the number of rows that each sampled row represents.
    """
    population_df = with_district(
        incidents_df.select("record_no", "city", severity()), cities_df
    )
    order_by = f"xxhash64({seed}L, record_no), record_no"
    sample_df = top_per_group(
        population_df, _STRATUM_COLUMNS, order_by, sample_size, rank="draw_no"
    )
    return sample_df.join(
        population_df.groupBy(*_STRATUM_COLUMNS).count(), _STRATUM_COLUMNS
    ).selectExpr(
        *_STRATUM_COLUMNS,
        "draw_no",
        "record_no",
        "count AS stratum_rows",
        f"count / least(count, {sample_size}) AS weight",
    )
