"""Co-occurrence counts for offences recorded under the same incident id.

A typical incident has only a few offences, so its pairs are counted directly. A placeholder id can
contain nearly every offence, and almost none of its pairs recur. To avoid generating those pairs,
the rare offences of a wide incident are not self-joined. Instead, an inverted index maps each one
to a posting list of the wide incidents containing it. Candidate pairs are generated only where two
such incidents overlap, and the size of the posting list intersection is added to each pair's count.

An offence is *rare* in an incident if its incident count is below that incident's offence count.
Every posting list is therefore shorter than the square root of the row count (Chiba and Nishizeki,
1985).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleaning.steps import null_missing_values
from blotter.functions.text import normalise_offence_name
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.joins import join_lookup, join_many_to_many
from blotter.sources.scratch import materialize

WIDE_INCIDENT_THRESHOLD = 32

_PAIR_COLUMNS = ["offence_a", "offence_b"]


def find_offence_pairs(
    raw: DataFrame, wide_threshold: int = WIDE_INCIDENT_THRESHOLD
) -> DataFrame:
    """Return offence pairs that co-occur in at least two incidents of a raw export, with lift.

    ``wide_threshold`` affects only how an incident is processed, not the result.
    """
    incident_offences = materialize(
        null_missing_values(raw, ["incident_id", "crime_name1"])
        .select("incident_id", normalise_offence_name().alias("offence"))
        .dropna()
        .distinct()
    )
    # Prune offences with a single incident, as their pairs cannot reach the minimum support.
    offences = materialize(
        count_incidents(incident_offences, "offence").filter("incidents >= 2")
    )
    occurrences = materialize(join_lookup(incident_offences, offences, ["offence"]))
    occurrences = _with_listed_flag(occurrences, wide_threshold)
    posting_lists = (
        occurrences.filter("is_listed")
        .groupBy("offence")
        .agg(F.collect_list("incident_id"))
    )
    offences = materialize(
        offences.join(posting_lists.toDF("offence", "wide"), "offence", "left")
    )

    pairs = sum_by_group(_candidates(occurrences), _PAIR_COLUMNS, "incidents")
    for side in "ab":
        pairs = join_lookup(
            materialize(pairs),
            _suffix_non_key_columns(offences, side, []),
            [f"offence_{side}"],
        )
    intersection_size_sql = "coalesce(array_size(array_intersect(wide_a, wide_b)), 0)"
    return (
        pairs.withColumn("incidents", F.expr(f"incidents + {intersection_size_sql}"))
        .filter("incidents >= 2")
        .withColumn(
            "total", global_aggregate(incident_offences, "count(DISTINCT incident_id)")
        )
        .selectExpr(
            *_PAIR_COLUMNS,
            "incidents",
            "incidents_a",
            "incidents_b",
            "double(incidents) * total / (double(incidents_a) * incidents_b) AS lift",
        )
    )


def _with_listed_flag(occurrences: DataFrame, wide_threshold: int) -> DataFrame:
    """Flag the rare offences of each wide incident for indexing, as ``is_listed``.

    An incident is skipped if its overlaps would generate more pairs than a direct self-join.
    """
    wide_incidents = materialize(
        occurrences.groupBy("incident_id").count().filter(f"count > {wide_threshold}")
    )
    occurrences = materialize(
        join_lookup(occurrences, wide_incidents, ["incident_id"], "left").selectExpr(
            "incident_id", "offence", "(incidents < count) IS TRUE AS is_listed"
        )
    )
    overlap_counts = (
        _incident_pairs_by_offence(occurrences)
        .groupBy("incident_id_a", "incident_id_b")
        .count()
    )
    excess_sql = "sum(IF(incident_id_a = incident_id_b, -1D, 1D) * count * (count - 1)) AS excess"
    excess_pairs = overlap_counts.groupBy(F.expr("incident_id_a AS incident_id")).agg(
        F.expr(excess_sql)
    )
    joined = join_lookup(
        occurrences,
        materialize(excess_pairs.filter("excess > 0")),
        ["incident_id"],
        "left",
    )
    return materialize(
        joined.selectExpr(
            "incident_id", "offence", "is_listed AND excess IS NULL AS is_listed"
        )
    )


def _candidates(occurrences: DataFrame) -> DataFrame:
    """Generate candidate offence pairs with partial counts.

    A pair counts 1 for each incident not covered by both posting lists. Pairs found through
    posting list overlaps count 0, because the caller adds the intersection size.
    """
    direct_pairs = _join_pairs(
        occurrences.filter("NOT is_listed"), occurrences, ["incident_id"]
    )
    direct_pairs = direct_pairs.filter(
        "offence_a < offence_b OR is_listed_b"
    ).selectExpr("least(offence_a, offence_b)", "greatest(offence_a, offence_b)", "1L")
    overlaps = materialize(
        _incident_pairs_by_offence(occurrences).filter("incident_id_a < incident_id_b")
    )
    indexed_pairs = _join_pairs(overlaps, overlaps, ["incident_id_a", "incident_id_b"])
    return (
        indexed_pairs.filter("offence_a < offence_b")
        .selectExpr(*_PAIR_COLUMNS, "0L AS incidents")
        .union(direct_pairs)
    )


def _incident_pairs_by_offence(occurrences: DataFrame) -> DataFrame:
    """Return every pair of incidents in the posting list of each ``offence``."""
    postings = occurrences.filter("is_listed").drop("is_listed")
    return _join_pairs(postings, postings, ["offence"])


def _join_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return join_many_to_many(
        _suffix_non_key_columns(left, "a", keys),
        _suffix_non_key_columns(right, "b", keys),
        keys,
    )


def _suffix_non_key_columns(rows: DataFrame, side: str, keys: list[str]) -> DataFrame:
    return rows.toDF(
        *(name if name in keys else f"{name}_{side}" for name in rows.columns)
    )
