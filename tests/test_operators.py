"""Tests for the generic operators against built-in Spark and pure Python equivalents."""

import random
import statistics

import pytest

from blotter.operators.batches import split_by_quantiles
from blotter.operators.components import connected_components
from blotter.operators.joins import (
    join_lookup,
    join_many_to_many,
    salted_join,
    filter_new_rows,
)
from blotter.operators.medians import medians_from_counts
from blotter.operators.skew import find_hot_keys
from blotter.operators.sliced_window import (
    HotKeyWindow,
    SlicedWindow,
    earlier_max,
    following,
    group_sum,
    previous,
    running_sum,
)
from blotter.parallel import run_concurrently
from blotter.sources.tables import create_literal_df
from tests.support import (
    reference_components,
    largest_task_share,
    get_physical_plan,
    collect_sorted,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where key 0 and the null key each have a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 12 END"
    return spark.range(0, 9_000, 1, 4).selectExpr(
        f"{key_expr} AS key", "id", "hash(id) % 50 AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(-1, 1_000).selectExpr("nullif(2 * id, -2) AS key", "id AS label")


def test_find_hot_keys_returns_only_skewed_keys(facts):
    assert set(find_hot_keys(facts, "key")) == {0, None}
    assert find_hot_keys(facts, "id") == {}


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_builtin_join(facts, lookup, how):
    salted_df = salted_join(facts, lookup, ["key"], how)
    assert collect_sorted(salted_df) == collect_sorted(facts.join(lookup, "key", how))


def test_large_lookup_join_reduces_skew_without_broadcast(
    facts, lookup, no_broadcast, many_tasks
):
    joined_df = join_lookup(facts, lookup, ["key"], "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert largest_task_share(facts.join(lookup, "key", "left")) > 0.33
    assert largest_task_share(joined_df) < 0.25


def test_small_lookup_is_broadcast(facts, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_lookup(facts, lookup, ["key"])
    )


def test_many_to_many_join_handles_skew_on_both_sides(facts, no_broadcast):
    right_df = facts.selectExpr("IF(id < 5, 0, 7 - key) AS key", "id AS other_id")
    assert collect_sorted(
        join_many_to_many(facts, right_df, ["key"])
    ) == collect_sorted(facts.join(right_df, "key"))


@pytest.mark.parametrize(
    "seen, new", [([None, "a"], ["", "="]), (["", "", "="], [None, "a"])]
)
def test_filter_new_rows_is_null_safe(spark, seen, new):
    def make_keys_df(values):
        return create_literal_df(spark, [(value,) for value in values], "key STRING")

    assert collect_sorted(
        filter_new_rows(make_keys_df([None, "", "=", "a"]), make_keys_df(seen), "key")
    ) == collect_sorted(make_keys_df(new))


@pytest.mark.parametrize("slicing", ["none", "fixed", "hot keys"])
def test_sliced_windows_match_builtin_windows(facts, many_tasks, slicing):
    df = facts.fillna(-1)
    window = {
        "none": SlicedWindow(["key"], "id"),
        "fixed": SlicedWindow(["key"], "id", "id DIV 100"),
        "hot keys": HotKeyWindow.fit(df, ["key"], "id"),
    }[slicing]
    measures = [running_sum, group_sum, earlier_max, previous, following]
    actual_df = window.apply(
        df, **{measure.__name__: measure("value") for measure in measures}
    )
    window_spec = "PARTITION BY key ORDER BY id"
    expected_df = df.selectExpr(
        "*",
        f"sum(value) OVER ({window_spec})",
        "sum(value) OVER (PARTITION BY key)",
        f"max(value) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lag(value) OVER ({window_spec})",
        f"lead(value) OVER ({window_spec})",
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert (largest_task_share(actual_df) < 0.25) == (slicing != "none")


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(40) for _ in range(size)] for size in (1, 2, 3, 4, 99, 100)
    }
    df = create_literal_df(
        spark, [(k, v) for k in groups for v in groups[k]], "k INT, v BIGINT"
    )
    medians_df = medians_from_counts(
        df.groupBy("k", "v").count(), SlicedWindow(["k"], "v", "v DIV 3"), "m"
    )
    assert collect_sorted(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


@pytest.mark.parametrize(
    "one_task_edges", [10_000, 20], ids=["small rest", "contraction"]
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, many_tasks, one_task_edges
):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(400)]
    edges += [(-1, -i) for i in range(2, 200)]
    edges += [
        (rng.randrange(1_000, 1_600), rng.randrange(1_000, 1_600)) for _ in range(300)
    ]
    edges_df = create_literal_df(
        spark,
        [(rng.randrange(50), a, b) for a, b in edges],
        "area BIGINT, a BIGINT, b BIGINT",
    )
    labels = collect_sorted(connected_components(edges_df, one_task_edges))
    assert reference_components(labels) == reference_components(edges)
    assert len({component for _, component in labels}) == len(
        reference_components(edges)
    )


def test_quantile_batches_are_ordered_and_contain_each_row_once(facts):
    batches = [
        collect_sorted(batch_df, "value", "id")
        for batch_df in split_by_quantiles(facts, "value", 3)
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted(
        facts, "value", "id"
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
