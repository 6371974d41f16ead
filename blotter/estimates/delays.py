"""Approximate dispatch delay quantiles, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.severity import severity
from blotter.reports.delays import with_delay
from blotter.reports.districts import with_district


def estimate_delay_quantiles(
    incidents_df: DataFrame,
    cities_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate delay percentiles, such as ``p90_seconds``, per district and severity.

    Each value is an observed delay in its group, with relative rank error at most ``1 / accuracy``.
    """
    delays_df = with_delay(incidents_df).select("city", severity(), "delay_seconds")
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        with_district(delays_df, cities_df)
        .groupBy("district", "severity")
        .agg(
            F.expr("count(*) AS incidents"),
            F.expr(
                f"percentile_approx(delay_seconds, array({probabilities_sql}), {accuracy}) AS quantiles"
            ),
        )
        .selectExpr(
            "district",
            "severity",
            "incidents",
            *(
                f"quantiles[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
