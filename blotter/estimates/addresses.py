"""Approximate distinct counts and heavy hitters for block addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import count_incidents, global_aggregate
from blotter.reports.addresses import ADDRESS_KEYS, filter_known_address_and_time
from blotter.reports.districts import with_district

# A HyperLogLog sketch with this many registers has a standard error of 0.4%.
_NUM_REGISTERS = 2**16
_RANK_BITS = 40


def address_sketches(incidents_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return the incident count and a mergeable address ``sketch`` per district and year.

    Each HyperLogLog sketch maps its non-empty registers to their maximum hash rank. It depends
    only on the set of addresses, whereas Spark's built-in sketch also depends on input order.
    """
    addresses_df = filter_known_address_and_time(incidents_df).select(
        *ADDRESS_KEYS, "start_ts"
    )
    rank_bits_sql = (
        f"shiftrightunsigned(xxhash64({', '.join(ADDRESS_KEYS)}), {64 - _RANK_BITS})"
    )
    group_keys = ["district", "start_year"]
    return (
        with_district(addresses_df, cities_df)
        .withColumn("start_year", F.year("start_ts"))
        .groupBy(
            *group_keys,
            F.pmod(F.xxhash64(*ADDRESS_KEYS), _NUM_REGISTERS)
            .cast("int")
            .alias("register"),
        )
        .agg(F.expr("count(*) AS incidents"), F.expr(f"min({rank_bits_sql}) AS lowest"))
        .withColumn("rank", F.expr(f"tinyint({_RANK_BITS + 1} - length(bin(lowest)))"))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(incidents) AS incidents"),
            F.expr("map_from_entries(collect_list((register, rank))) AS sketch"),
        )
    )


def estimate_distinct_addresses(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct addresses from sketches per district and year, per district and overall."""
    group_keys = ["district", "start_year"]
    registers_df = sketches_df.selectExpr(
        *group_keys, "incidents", "posexplode(sketch) AS (i, register, rank)"
    )
    merged_df = registers_df.groupingSets(
        [[*group_keys[:num_keys], "register"] for num_keys in (2, 1, 0)],
        *group_keys,
        "register",
    ).agg(
        F.expr("sum(IF(i = 0, incidents, 0)) AS incidents"), F.expr("max(rank) AS rank")
    )
    # Sum the powers as integers to avoid order-dependent floating-point rounding.
    totals_df = merged_df.groupBy(*group_keys).agg(
        F.expr("sum(incidents) AS incidents"),
        F.expr(f"{_NUM_REGISTERS} - count(*) AS unused"),
        F.expr(f"sum(shiftleft(1L, {_RANK_BITS} - rank)) / {2**_RANK_BITS} AS powers"),
    )
    raw_estimate = f"{_NUM_REGISTERS**2} / ln(4) / (unused + powers)"
    linear_counting_estimate = f"{_NUM_REGISTERS} * ln({_NUM_REGISTERS} / unused)"
    estimate = f"IF(unused > 0 AND {raw_estimate} < {3 * _NUM_REGISTERS}, {linear_counting_estimate}, {raw_estimate})"
    return totals_df.selectExpr(
        *group_keys, "incidents", f"bigint(round({estimate})) AS approx_addresses"
    )


def frequent_addresses(
    incidents_df: DataFrame, threshold_divisor: int = 1_000
) -> DataFrame:
    """Return addresses with at least ``1 / threshold_divisor`` of the incidents with an address.

    Map-side aggregation reduces a frequent address to one row per task before the shuffle, so
    ``approx_incidents`` is cheap enough to compute exactly.
    """
    with_address_df = incidents_df.filter("block_address IS NOT NULL")
    counts_df = count_incidents(with_address_df, *ADDRESS_KEYS)
    frequent_df = counts_df.filter(
        F.col("incidents") * threshold_divisor
        >= global_aggregate(counts_df, "sum(incidents)")
    )
    return frequent_df.withColumnRenamed("incidents", "approx_incidents")
