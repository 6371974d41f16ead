"""Trend detection for city incident counts using the seasonal Mann-Kendall test."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.operators.counts import count_incidents

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96


def compute_city_trends(
    incidents: DataFrame, cities: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the trend in each listed city's monthly counts, treating missing months as 0.

    To control for seasonality, each month is compared only with the same month in later years.
    ``median_slope`` is the median annual change across those pairs (Sen's slope), ``score`` is the
    number of increasing pairs minus decreasing pairs, and ``z`` is the z-score with tie and
    continuity corrections.
    """
    if first_year >= last_year:
        raise InputError("A trend needs a period of at least two years.")
    in_period = incidents.filter(
        f"year(start_ts) BETWEEN {first_year:d} AND {last_year:d}"
    )
    date_keys = F.expr("month(start_ts) AS month"), F.expr("year(start_ts) AS year")
    counts_by_year = (
        count_incidents(in_period, "city", *date_keys)
        .groupBy("city", "month")
        .agg(F.expr("map_from_entries(collect_list((year, incidents))) AS by_year"))
    )
    num_years = last_year - first_year + 1
    counts = f"transform(sequence({first_year}, {last_year}), year -> coalesce(by_year[year], 0))"
    slopes = f"""flatten(transform(counts, (earlier, i) ->
        transform(slice(counts, i + 2, {num_years}), (later, gap) -> (later - earlier) / (gap + 1))))"""
    tie_sizes = "transform(array_distinct(counts), value -> size(filter(counts, n -> n = value)))"
    tie_correction = f"aggregate({tie_sizes}, 0L, (total, n) -> total + {_scaled_variance_sql('bigint(n)')})"
    seasonal_stats = (
        cities.selectExpr("city", "explode(sequence(1, 12)) AS month")
        .join(counts_by_year, ["city", "month"], "left")
        .selectExpr("city", f"{counts} AS counts")
        .selectExpr(
            "city",
            "aggregate(counts, 0L, (total, n) -> total + n) AS incidents",
            f"{slopes} AS slopes",
            f"{_scaled_variance_sql(f'{num_years}L')} - {tie_correction} AS spread",
        )
    )
    num_pairs = 6 * num_years * (num_years - 1)
    return (
        seasonal_stats.groupBy("city")
        .agg(
            F.expr("sum(incidents) AS incidents"),
            F.expr("sort_array(flatten(collect_list(slopes))) AS slopes"),
            F.expr("sum(spread) / 18 AS variance"),
        )
        .selectExpr(
            "city",
            "incidents",
            f"(slopes[{num_pairs // 2 - 1}] + slopes[{num_pairs // 2}]) / 2 AS median_slope",
            "aggregate(slopes, 0, (total, slope) -> total + int(sign(slope))) AS score",
            "IF(score = 0, 0, (score - sign(score)) / sqrt(variance)) AS z",
            f"""CASE WHEN z > {CRITICAL_Z} THEN 'rising' WHEN z < -{CRITICAL_Z} THEN 'falling'
                ELSE 'unclear' END AS trend""",
        )
    )


def _scaled_variance_sql(n: str) -> str:
    """Build SQL for 18 times the score variance for ``n`` values under the null hypothesis."""
    return f"{n} * ({n} - 1) * (2 * {n} + 5)"
