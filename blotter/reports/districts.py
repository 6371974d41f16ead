"""Reports by district and city. Most pre-aggregate by city to keep join inputs small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.severity import severity
from blotter.functions.times import month_start
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.joins import join_lookup
from blotter.reports.tallies import SharedCounts, by_city, by_month, by_severity

UNASSIGNED = "Unassigned"


def with_district(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``district`` by exact match on ``city``, using ``Unassigned`` for unlisted cities."""
    districts = cities.select("city", "district")
    return join_lookup(df, districts, ["city"], "left").fillna({"district": UNASSIGNED})


def filter_to_listed_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep rows whose ``city`` has an exact match in ``cities`` and add its ``district``."""
    return join_lookup(df, cities.select("city", "district"), ["city"])


def severity_by_district(
    incidents: DataFrame | SharedCounts, cities: DataFrame
) -> DataFrame:
    """Count incidents per district and severity, with their ``share`` of the district total."""
    counts = with_district(by_severity().of(incidents), cities)
    return sum_by_group(counts, ["district", "severity"], "incidents").withColumn(
        "share", F.expr("incidents / sum(incidents) OVER (PARTITION BY district)")
    )


def monthly_trend(incidents: DataFrame | SharedCounts, cities: DataFrame) -> DataFrame:
    """Count incidents per district and month, with the month-over-month ``change``.

    A month without incidents has no row and counts as 0. Unlisted cities are excluded.
    """
    counts = by_month().of(incidents)
    window = "OVER (PARTITION BY district ORDER BY month)"
    prev_count = (
        f"IF(lag(month) {window} = add_months(month, -1), lag(incidents) {window}, 0)"
    )
    monthly = sum_by_group(
        filter_to_listed_cities(counts, cities), ["district", "month"], "incidents"
    )
    return monthly.withColumn("change", F.expr(f"incidents - {prev_count}"))


def count_by_city_and_month(incidents: DataFrame) -> DataFrame:
    """Compute the incident count and ``last_start`` per city, month and severity."""
    return incidents.groupBy(
        "city", month_start("start_ts").alias("month"), severity()
    ).agg(F.expr("count(*) AS incidents"), F.expr("max(start_ts) AS last_start"))


def high_rate_cities(
    incidents: DataFrame | SharedCounts, cities: DataFrame
) -> DataFrame:
    """Return populated cities whose per-capita incident rate exceeds their pooled rate."""
    populated_cities = (
        cities.filter("population > 0")
        .join(by_city().of(incidents), "city", "left")
        .fillna({"incidents": 0})
    )
    pooled_totals = global_aggregate(
        populated_cities,
        "struct(sum(incidents) AS incidents, sum(population) AS population)",
    )
    # Cross-multiply as decimals so rounding cannot include a city exactly at the pooled rate.
    exceeds_pooled_rate = """CAST(incidents AS DECIMAL(19)) * pooled.population
        > CAST(pooled.incidents AS DECIMAL(19)) * population"""
    return (
        populated_cities.withColumn("pooled", pooled_totals)
        .filter(exceeds_pooled_rate)
        .selectExpr(
            "city", "incidents", "1000D * incidents / population AS rate_per_1000"
        )
    )


def dashboard_cube(incidents: DataFrame, cities: DataFrame) -> DataFrame:
    """Build a cube of incident and exact distinct address counts over four dashboard dimensions.

    ``totalled`` is a bitmask of the rolled-up dimensions, which are null in that row:
    district 8, start_year 4, severity 2, place 1.

    The built-in cube would shuffle 16 copies of every row to count distinct addresses. Instead,
    each address is pre-aggregated to at most one row per cube cell, then expanded and counted
    within its partition. An address belongs to one district, so district counts are additive.
    """
    dimensions = ["start_year", "severity", "place"]
    address_keys = ["city", "block_address"]
    year = F.expr("year(start_ts) AS start_year")
    counts = count_incidents(
        incidents, *address_keys, year, severity(), "place"
    ).repartition(*address_keys)
    subtotals = counts.withColumn(
        "totalled", F.expr("explode(sequence(0, 7))")
    ).withColumns(
        {
            name: F.expr(f"IF(totalled & {bit} = 0, {name}, NULL)")
            for name, bit in zip(dimensions, (4, 2, 1))
        }
    )
    city_counts = (
        sum_by_group(subtotals, ["totalled", *address_keys, *dimensions], "incidents")
        .groupBy("totalled", "city", *dimensions)
        .agg(
            F.expr("sum(incidents) AS incidents"),
            F.expr("count(block_address) AS addresses"),
        )
    )
    by_district = with_district(city_counts, cities).selectExpr(
        "stack(2, totalled, district, totalled + 8, NULL) AS (totalled, district)",
        *dimensions,
        "incidents",
        "addresses",
    )
    return sum_by_group(
        by_district, ["totalled", "district", *dimensions], "incidents", "addresses"
    )
