"""Label incidents by severity using the built-in tiers, an SQL function or user-defined rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.severity import (
    DEFAULT_TIERS,
    UNKNOWN,
    Tiers,
    severity,
    severity_sql,
)
from blotter.functions.text import literal_sql
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

SQL_FUNCTION_NAME = "crime_severity"

# Length of the keyword prefix used as the join key for rule lookups.
_ANCHOR_LENGTH = 3


def classify_severity(
    incidents: DataFrame, name_col: str = "crime_name1", tiers: Tiers = DEFAULT_TIERS
) -> DataFrame:
    """Add a non-null ``severity`` column."""
    return incidents.withColumn("severity", severity(name_col, tiers))


def register_severity_function(
    spark: SparkSession, tiers: Tiers = DEFAULT_TIERS
) -> None:
    """Register or replace the temporary SQL function ``crime_severity(name)``.

    Spark inlines SQL functions, so there is no Python UDF overhead.
    """
    description = (
        f"Labels an offence name {', '.join(tiers)} or {UNKNOWN} by the keywords in it."
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION_NAME}(offence_name STRING)
        RETURNS STRING
        COMMENT {literal_sql(description)}
        RETURN {severity_sql("offence_name", tiers)}""")


def count_by_offence_name(incidents: DataFrame) -> DataFrame:
    """Count ``incidents`` per lower-cased ``name``, so that text processing runs once per name."""
    return count_incidents(incidents, F.expr("lower(crime_name1) AS name"))


def compare_rule_sets(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Count incidents by rule set, built-in severity and the severity assigned by the rule set.

    A rule matches if its keyword is a case-insensitive literal substring of the name. Within a set,
    precedence is by lowest ``tier``, then lowest ``rule_id``. Unmatched names are ``UNKNOWN``.
    """
    names = materialize(
        count_by_offence_name(incidents).withColumn(
            "default_severity", severity("name")
        )
    )
    keys = ["rule_set", "default_severity", "custom_severity"]

    # Count all incidents as UNKNOWN in every rule set, then apply deltas for the matched names.
    totals = sum_by_group(names, ["default_severity"], "incidents")
    initial_counts = (
        rules.select("rule_set")
        .distinct()
        .withColumn(
            "totals",
            global_aggregate(
                totals, "collect_list(struct(default_severity, incidents))"
            ),
        )
        .selectExpr("rule_set", "inline(totals)", f"'{UNKNOWN}' AS custom_severity")
    )
    deltas = _select_best_rules(names, rules).selectExpr(
        "rule_set",
        "default_severity",
        f"stack(2, winner, incidents, '{UNKNOWN}', -incidents) AS (custom_severity, incidents)",
    )
    return sum_by_group(initial_counts.unionByName(deltas), keys, "incidents").filter(
        "incidents > 0"
    )


def _select_best_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the severity of the highest-priority matching rule per name and rule set.

    Joins each name's character n-grams to the keyword prefixes to avoid a cross join.
    """
    rules_by_prefix = rules.filter("keyword <> ''").selectExpr(
        "rule_set",
        "tier",
        "rule_id",
        "severity",
        "lower(keyword) AS keyword",
        f"left(lower(keyword), {_ANCHOR_LENGTH}) AS anchor",
    )
    ngrams_sql = ", ".join(
        f"regexp_extract_all(name, '(?s)(?=(.{{{length}}}))', 1)"
        for length in range(1, _ANCHOR_LENGTH + 1)
    )
    name_ngrams = names.withColumn(
        "anchor", F.expr(f"explode(array_distinct(concat({ngrams_sql})))")
    )
    return (
        join_lookup(name_ngrams, rules_by_prefix, ["anchor"])
        .filter("contains(name, keyword)")
        .groupBy("name", "default_severity", "incidents", "rule_set")
        .agg(F.expr("min_by(severity, struct(tier, rule_id)) AS winner"))
    )


def find_unclassified_words(incidents: DataFrame) -> DataFrame:
    """Return the words in unclassified offence names, as candidates for new keywords.

    Each row has the word's unclassified and classified incident counts, and the most frequent
    unclassified name that contains it.
    """
    words = classify_severity(count_by_offence_name(incidents), "name").selectExpr(
        "name",
        "incidents",
        f"severity = '{UNKNOWN}' AS is_unknown",
        r"explode(array_distinct(regexp_extract_all(name, r'\p{L}+', 0))) AS word",
    )
    return (
        words.groupBy("word")
        .agg(
            F.expr("sum(IF(is_unknown, incidents, 0)) AS unknown_incidents"),
            F.expr("sum(IF(is_unknown, 0, incidents)) AS classified_incidents"),
            F.expr(
                "min_by(name, struct(-incidents, name)) FILTER (WHERE is_unknown) AS top_name"
            ),
        )
        .filter("unknown_incidents > 0")
    )


def compute_review_agreement(incidents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cross-tabulate the analysts' verdicts against the keyword severity.

    Each incident takes its most frequent verdict, with ties broken by latest review, then by code
    point order. Both sides are pre-aggregated to a few rows per id before the join.
    """
    votes = (
        get_valid_reviews(reviews)
        .groupBy("incident_id", "verdict")
        .agg(F.expr("count(*) AS votes"), F.expr("max(reviewed_at) AS latest"))
    )
    age_sql = "TIMESTAMP_NTZ '1970-01-01' - latest"
    verdicts = votes.groupBy("incident_id").agg(
        F.expr(f"min_by(verdict, struct(-votes, {age_sql}, verdict)) AS verdict")
    )
    reviewed = count_incidents(incidents, "incident_id", severity()).join(
        verdicts, "incident_id"
    )
    return sum_by_group(reviewed, ["verdict", "severity"], "incidents").withColumn(
        "share_of_verdict",
        F.expr("incidents / sum(incidents) OVER (PARTITION BY verdict)"),
    )


def get_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews with a non-null verdict and incident id."""
    return reviews.filter("verdict IS NOT NULL AND incident_id IS NOT NULL").distinct()
