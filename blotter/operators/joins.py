"""Joins that broadcast inputs under the size threshold and salt hot keys otherwise."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import name_sql
from blotter.operators.skew import HotKeys


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``. Unknown sizes count as very large."""
    return sum(int(source.stats().sizeInBytes()) for source in _get_plan_leaves(df))


def has_unknown_source_size(df: DataFrame) -> bool:
    """Check whether ``df`` has a source with no files to measure, such as a micro-batch."""
    return any(source.nodeName() == "LogicalRDD" for source in _get_plan_leaves(df))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the larger of Spark's size estimate for ``df`` and the size of its source files.

    Spark assumes that a projection shrinks a table in proportion to the columns dropped, which can
    severely underestimate the size.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return max(source_bytes(df), int(plan.stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` and its sources are within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` with few rows per join key.

    A small lookup is broadcast to avoid shuffling the facts; otherwise ``salted_join`` is used.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join of any type, salting hot keys to spread their facts over several tasks.

    Adaptive query execution splits skewed partitions only in some plans: not next to an
    aggregation, and not on the nullable side of an outer join. Salting works in all of them.
    Detecting hot keys costs an extra scan of the key columns of ``facts``.
    """
    hot_keys = HotKeys.find(facts, keys)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    salted_facts = _add_salt(facts, hot_keys, "_salt").withColumn(
        "_is_fact", F.lit(True)
    )
    replicated_lookup = _replicate_for_salts(lookup, hot_keys, keys, "_salt")
    joined = salted_facts.join(replicated_lookup, [*keys, "_salt"], how)
    if how in ("right", "full"):
        # A hot key always has facts, so its unmatched lookup replicas are artefacts of salting.
        joined = joined.filter(
            f"_is_fact OR {_replication_factor_sql(hot_keys, keys)} = 1"
        )
    return joined.drop("_salt", "_is_fact")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner join that handles hot keys on either or both sides."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    if fits_broadcast(left):
        return F.broadcast(left).join(right, list(keys))
    hot_left = HotKeys.find(left, keys)
    hot_right = HotKeys.find(right, keys)
    if not hot_left and not hot_right:
        return left.join(right, list(keys))
    left = _replicate_for_salts(
        _add_salt(left, hot_left, "_left_salt"), hot_right, keys, "_right_salt"
    )
    right = _replicate_for_salts(
        _add_salt(right, hot_right, "_right_salt"), hot_left, keys, "_left_salt"
    )
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def prefilter_by_keys(
    existing: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` to the keys in ``keys_df``, if that is possible without a shuffle.

    This optimises small batches against large tables, which are then scanned but not shuffled.
    Callers must handle an unfiltered result. Key comparison is null-safe.
    """
    keys_df = keys_df.selectExpr(*(f"{key} AS _wanted_{key}" for key in keys))
    if fits_broadcast(existing) or not fits_broadcast(keys_df):
        return existing
    join_condition = F.expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in keys))
    return existing.join(F.broadcast(keys_df), join_condition, "left_semi")


def filter_new_rows(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose unique string ``key`` is not in ``existing`` (null-safe)."""
    # A single non-null join key lets the join reuse the shuffle that deduplicates existing keys.
    join_key_sql = f"coalesce(concat('=', {key}), '') AS _key"
    existing_keys = prefilter_by_keys(existing.select(key), df, [key]).selectExpr(
        join_key_sql
    )
    existing_keys = (
        F.broadcast(existing_keys)
        if fits_broadcast(existing)
        else existing_keys.distinct()
    )
    return (
        df.selectExpr("*", join_key_sql)
        .join(existing_keys, "_key", "left_anti")
        .drop("_key")
    )


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _add_salt(df: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    # Derive the salt from the row's values so that partitioning is deterministic on task retries.
    # Spark cannot hash maps or variants, so cast them to strings first.
    hash_inputs = [
        (
            f"string({name_sql(name)})"
            if re.search("map<|variant", dtype)
            else name_sql(name)
        )
        for name, dtype in df.dtypes
    ]
    row_hash = f"xxhash64({', '.join(hash_inputs)})"
    num_salts = hot_keys.pieces_sql()
    return df.withColumn(
        salt_col, F.expr(f"IF({num_salts} = 1, 0, int(pmod({row_hash}, {num_salts})))")
    )


def _replicate_for_salts(
    df: DataFrame, hot_keys: HotKeys, keys: Sequence[str], salt_col: str
) -> DataFrame:
    return df.withColumn(
        salt_col,
        F.expr(f"explode(sequence(0, {_replication_factor_sql(hot_keys, keys)} - 1))"),
    )


def _replication_factor_sql(hot_keys: HotKeys, keys: Sequence[str]) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"IF({keys_not_null}, {hot_keys.pieces_sql()}, 1)"
