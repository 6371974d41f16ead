"""Salted row keys: ``<bucket>#<city>#<start>#<id>``, e.g. ``7#Kelm#80059B2A6F1C3A40#=3000101``.

A leading timestamp would send all new rows to the end of the key space, and a leading city would
make the largest city a hotspot. Keys are therefore salted with a *bucket*, one hex digit of a hash
of all three fields. Any city, day or placeholder id is distributed evenly over the 16 buckets, and
the salt is deterministic, so readers can compute a key from its fields.

Within a bucket, a city's rows are contiguous and sorted by time, so a period is 16 key ranges:

* ``%`` and ``#`` in the city are escaped, so a prefix scan never matches another city;
* the start time is encoded as 16 order-preserving hex digits, or ``-`` if null, which sorts first;
* the id is prefixed with ``=``, or omitted if null, so null is distinct from every string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import epoch_micros_sql

BUCKETS = 16
KEY_FIELDS = ["city", "start_ts", "incident_id"]

_CITY = "replace(replace(city, '%', '%25'), '#', '%23')"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key`` and ``bucket`` columns. The key is null only if the city is null."""
    start_sql = f"coalesce({_encode_timestamp_sql('start_ts')}, '-')"
    unsalted_key_sql = (
        f"concat({_CITY}, '#', {start_sql}, '#', coalesce('=' || incident_id, ''))"
    )
    return (
        df.withColumn("row_key", F.expr(unsalted_key_sql))
        .withColumn("bucket", F.expr(f"int(pmod(xxhash64(row_key), {BUCKETS}))"))
        .withColumn("row_key", F.expr("concat(hex(bucket), '#', row_key)"))
    )


def key_prefix(key_col: str = "row_key") -> Column:
    """Return the ``<bucket>#<city>`` prefix of a key."""
    return F.expr(f"substring_index({key_col}, '#', 2) AS prefix")


def key_page_prefix() -> Column:
    """Return the ``row_key`` prefix identifying bucket, city and an interval of about 200 days."""
    return F.expr("left(row_key, length(substring_index(row_key, '#', 2)) + 6) AS page")


def build_key_ranges(periods: DataFrame) -> DataFrame:
    """Build disjoint ``[low_key, high_key)`` ranges that cover ``periods`` in every bucket.

    A city's periods are merged if they overlap or start on the same day, so the number of days
    bounds the range count. A null ``from_ts`` or ``to_ts`` is unbounded. Rows with a null
    ``start_ts`` fall outside every range.
    """
    city_window = "PARTITION BY city ORDER BY low"
    max_prev_high = f"max(high) OVER ({city_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        periods.groupBy("city", F.expr("date(from_ts)"))
        .agg(
            F.expr(f"min(coalesce({_encode_timestamp_sql('from_ts')}, '0')) AS low"),
            F.expr(f"max(coalesce({_encode_timestamp_sql('to_ts')}, 'G')) AS high"),
        )
        .withColumn("follows_gap", F.expr(f"low > {max_prev_high}"))
        .withColumn("stretch", F.expr(f"count_if(follows_gap) OVER ({city_window})"))
        .groupBy("city", "stretch")
        .agg(F.expr("min(low) AS low"), F.expr("max(high) AS high"))
        .withColumn("bucket", F.expr(f"explode(sequence(0, {BUCKETS - 1}))"))
        .withColumn("prefix", F.expr(f"concat(hex(bucket), '#', {_CITY})"))
        .selectExpr(
            "prefix",
            *(f"prefix || '#' || {bound} AS {bound}_key" for bound in ("low", "high")),
        )
    )


def _encode_timestamp_sql(ts_col: str) -> str:
    # Flip the sign bit so that timestamps before 1970 sort before later ones.
    return f"lpad(hex({epoch_micros_sql(ts_col)} ^ shiftleft(1L, 63)), 16, '0')"
