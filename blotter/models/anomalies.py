"""Anomaly scoring for incidents, used to find likely data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import seconds_between
from blotter.offences.families import group_offence_families
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

# Maps each aspect (feature) of an incident to the aspect it is conditioned on.
ASPECTS = {
    "offence": None,
    "premises": "offence",
    "position": "city",
    "hour": "offence",
    "duration": "offence",
    "delay": "offence",
}

# Weight of the prior, in rows, that smooths sparse contexts towards the global distribution.
_PSEUDO_COUNT = 20


def score_anomalies(incidents: DataFrame) -> DataFrame:
    """Return one row per incident with its ``score`` and top contributing aspect (``reason``).

    An aspect's surprisal is the negative log of its value's relative frequency among the other
    incidents in the same context, such as the same offence. The score sums each surprisal's excess
    over the context mean, so a typical incident scores near 0, and every 2.3 points mean ten times
    rarer. ``reason_score`` is the top aspect's contribution to the score.
    """
    observations = _build_observations(incidents)
    counts = materialize(count_incidents(observations, "aspect", "context", "value"))
    surprisals = materialize(_excess_surprisal(counts))
    aspect_names = ", ".join(f"'{aspect}'" for aspect in ASPECTS)
    return (
        join_lookup(observations, surprisals, ["aspect", "context", "value"])
        .groupBy("record_no", "incident_id")
        .agg(
            F.expr("sum(excess) / 1000 AS score"),
            F.expr(
                f"elt(1 + max_by(aspect, excess * {len(ASPECTS)} - aspect), {aspect_names}) AS reason"
            ),
            F.expr("max(excess) / 1000 AS reason_score"),
        )
    )


def _build_observations(incidents: DataFrame) -> DataFrame:
    """Return one row per incident and aspect, with the context and value hashed."""

    def log_bucket_sql(seconds_col: str) -> str:
        return f"int(sign({seconds_col}) * ceil(log(3, 1 + abs({seconds_col}) / 60)))"

    # Use the offence family so a typo in the name does not outrank an impossible time or position.
    families = group_offence_families(incidents).selectExpr(
        "crime_name1", "family AS offence"
    )
    features = (
        join_lookup(incidents, materialize(families), ["crime_name1"], "left")
        .withColumns(
            {
                "lasted": seconds_between("start_ts", "end_ts"),
                "waited": seconds_between("start_ts", "dispatch_ts"),
            }
        )
        .selectExpr(
            "record_no",
            "incident_id",
            "city",
            "offence",
            "place AS premises",
            "struct(floor(latitude * 20), floor(longitude * 20)) AS position",
            "hour(start_ts) DIV 3 AS hour",
            f"{log_bucket_sql('lasted')} AS duration",
            f"{log_bucket_sql('waited')} AS delay",
        )
    )
    aspects_sql = ", ".join(
        f"struct({i} AS aspect, xxhash64({context or 0}) AS context, xxhash64({aspect}) AS value)"
        for i, (aspect, context) in enumerate(ASPECTS.items())
    )
    return features.selectExpr(
        "record_no", "incident_id", f"inline(array({aspects_sql}))"
    )


def _excess_surprisal(counts: DataFrame) -> DataFrame:
    """Compute excess surprisal in integer thousandths, so sums do not depend on row order."""
    context_keys = ["aspect", "context"]
    value_keys = ["aspect", "value"]
    context_counts = sum_by_group(counts, context_keys, "incidents").withColumnRenamed(
        "incidents", "in_context"
    )
    value_counts = sum_by_group(counts, value_keys, "incidents").withColumnRenamed(
        "incidents", "anywhere"
    )
    probability_sql = f"""(incidents - 1 + {_PSEUDO_COUNT} * anywhere / total)
        / (in_context - 1 + {_PSEUDO_COUNT})"""
    surprisals = materialize(
        join_lookup(
            join_lookup(counts, context_counts, context_keys), value_counts, value_keys
        )
        .withColumn(
            "total", global_aggregate(counts, f"sum(incidents) / {len(ASPECTS)}")
        )
        .selectExpr(
            *counts.columns, f"bigint(-1000 * ln({probability_sql})) AS surprise"
        )
    )
    context_means = surprisals.groupBy(*context_keys).agg(
        F.expr("sum(surprise * incidents) DIV sum(incidents) AS average")
    )
    return join_lookup(surprisals, context_means, context_keys).selectExpr(
        "aspect", "context", "value", "greatest(surprise - average, 0) AS excess"
    )
