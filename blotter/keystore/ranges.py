"""Daily incident counts for many overlapping periods, read from the keyed store.

Individual incidents are never joined to requests. A request's daily count is the day's total, minus
incidents before ``from_ts`` on its first day and those at or after ``to_ts`` on its last day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div_sql
from blotter.keystore.store import KeyedStore
from blotter.operators.counts import sum_by_group, count_incidents
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

# Bin size in days for the range join of requests to daily totals, keyed on city and bin ("page").
_PAGE_DAYS = 64


def build_range_report(store: KeyedStore, requests: DataFrame) -> DataFrame:
    """Count the city's incidents with ``from_ts <= start_ts < to_ts`` per ``range_id`` and day.

    A null bound means unbounded. Requests with a null city or a reversed period match nothing, and
    retried requests are deduplicated.
    """
    periods = requests.filter(
        "city IS NOT NULL AND (from_ts < to_ts) IS NOT FALSE"
    ).distinct()
    rows = store.scan_periods(periods, ["city", "start_ts"])
    counts = materialize(
        _cumulative_counts_at_bounds(count_incidents(rows, "city", "start_ts"), periods)
    )
    daily_totals = counts.filter("is_last AND day_total > 0").select(
        "city", "day", "day_total"
    )

    for bound in ("from_ts", "to_ts"):
        bound_counts = counts.filter("is_bound").selectExpr(
            "city", f"start_ts AS {bound}", f"earlier_that_day AS before_{bound}"
        )
        periods = join_lookup(periods, bound_counts, ["city", bound], "left")
    before_end_sql = "IF(day = date(to_ts), before_to_ts, day_total)"
    before_start_sql = "IF(day = date(from_ts), before_from_ts, 0)"
    return (
        _expand_to_days(periods, daily_totals)
        .selectExpr(
            "range_id",
            "day",
            "city",
            f"{before_end_sql} - {before_start_sql} AS incidents",
        )
        .filter("incidents > 0")
    )


def _cumulative_counts_at_bounds(
    counts_by_ts: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count earlier same-day incidents at each period bound and at each day's last timestamp."""
    bounds = periods.selectExpr(
        "city", "explode(array_compact(array(from_ts, to_ts))) AS start_ts"
    )
    combined = counts_by_ts.selectExpr("*", "0 AS bounds").unionByName(
        bounds.selectExpr("*", "0L AS incidents", "1 AS bounds")
    )
    day_window = "PARTITION BY city, day"
    return (
        sum_by_group(combined, ["city", "start_ts"], "incidents", "bounds")
        .withColumn("day", F.expr("date(start_ts)"))
        .selectExpr(
            "city",
            "day",
            "start_ts",
            "bounds > 0 AS is_bound",
            f"start_ts = max(start_ts) OVER ({day_window}) AS is_last",
            f"sum(incidents) OVER ({day_window} ORDER BY start_ts) - incidents AS earlier_that_day",
            f"sum(incidents) OVER ({day_window}) AS day_total",
        )
        .filter("is_bound OR is_last")
    )


def _expand_to_days(periods: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Expand each requested period to one row per day on which its city has incidents."""

    def page_sql(date_sql: str) -> str:
        return floor_div_sql(f"unix_date({date_sql})", _PAGE_DAYS)

    paged_totals = daily_totals.withColumn("page", F.expr(page_sql("day")))
    pages_by_city = paged_totals.groupBy("city").agg(
        F.expr("collect_set(page) AS pages")
    )
    in_period = f"(p >= {page_sql('date(from_ts)')} AND p <= {page_sql('date(to_ts)')}) IS NOT FALSE"
    period_pages = (
        join_lookup(periods, pages_by_city, ["city"])
        .withColumn("page", F.expr(f"explode(filter(pages, p -> {in_period}))"))
        .drop("pages")
    )
    return join_lookup(period_pages, paged_totals, ["city", "page"]).filter(
        "(day >= date(from_ts) AND day <= date(to_ts)) IS NOT FALSE"
    )
