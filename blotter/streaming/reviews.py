"""Stream-stream join of severe incidents and their reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div_sql
from blotter.functions.severity import severity
from blotter.operators.counts import global_aggregate
from blotter.operators.joins import join_many_to_many
from blotter.parallel import run_concurrently
from blotter.sources.batch_table import BatchTable
from blotter.sources.scratch import materialize
from blotter.sources.tables import SCHEMAS
from blotter.streaming.job import StreamJob

_INCIDENT_SCHEMA = "record_no BIGINT, incident_id STRING, loaded_at TIMESTAMP_NTZ"
_OUTCOME_SCHEMA = """record_no BIGINT, review_id BIGINT, incident_id STRING, loaded_at TIMESTAMP_NTZ,
    reviewed_at TIMESTAMP_NTZ, verdict STRING"""


class ReviewMatcher(StreamJob):
    """Join severe incidents to reviews within a time window around each incident's load time.

    Incidents arrive by ascending ``loaded_at`` and reviews by ascending ``reviewed_at``, and
    either stream may be ahead. Matches are appended to ``outcomes`` as they are found. An unmatched
    incident is appended once the review watermark passes its deadline, the end of its window.

    The state is bounded by the time window: ``waiting`` holds incidents whose deadline the review
    watermark has not passed, and ``recent`` holds reviews that can still be matched or redelivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days_before: int = 1,
        days_after: int = 30,
    ):
        super().__init__(spark, folder)
        self.before = f"INTERVAL '{days_before}' DAY"
        self.after = f"INTERVAL '{days_after}' DAY"
        self.window_days = days_before + days_after + 1
        self.outcomes = BatchTable(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
        self.waiting = BatchTable(
            spark, f"{folder}/waiting", f"{_INCIDENT_SCHEMA}, is_matched BOOLEAN"
        )
        self.recent = BatchTable(spark, f"{folder}/recent", SCHEMAS["severity_reviews"])

    def prepare(self, incidents: DataFrame, reviews: DataFrame) -> DataFrame:
        severe_incidents = incidents.filter(severity() == "SEVERE")
        load_events = severe_incidents.select("record_no", "incident_id", "loaded_at")
        return load_events.unionByName(reviews, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incidents, reviews = self._in_play(materialize(batch), batch_id)
        review_watermark = global_aggregate(reviews, "max(reviewed_at)")
        load_watermark = global_aggregate(incidents, "max(loaded_at)")
        is_due = F.expr(f"loaded_at + {self.after}") < review_watermark

        matches = materialize(self._new_matches(incidents, reviews))
        newly_matched = matches.selectExpr(
            "record_no", "true AS has_new_match"
        ).distinct()
        incidents = incidents.join(newly_matched, "record_no", "left").withColumns(
            {
                "is_matched": F.expr("is_matched OR has_new_match IS NOT NULL"),
                "is_due": is_due.eqNullSafe(True),
            }
        )
        overdue = incidents.filter("is_due AND NOT is_matched")
        outcomes = matches.unionByName(overdue, allowMissingColumns=True)

        # Evict a review from state once it is too old to match any future or waiting incident.
        max_matching_load_time = F.expr(f"reviewed_at + {self.before}")
        last_deadline = max_matching_load_time + F.expr(self.after)
        is_expired = (max_matching_load_time < load_watermark) & (
            last_deadline < review_watermark
        )
        run_concurrently(
            self.spark,
            lambda: self.outcomes.append(batch_id, outcomes),
            lambda: self.waiting.append(batch_id, incidents.filter("NOT is_due")),
            lambda: self.recent.append(
                batch_id, reviews.filter(~is_expired.eqNullSafe(True))
            ),
        )

    def result(self) -> DataFrame:
        """Return all matches, plus unmatched incidents (overdue or waiting) with null ``review_id``."""
        committed_batch_ids = {*self.outcomes.batch_ids()} & {*self.waiting.batch_ids()}
        next_batch_id = max(committed_batch_ids, default=-1) + 1
        unmatched = (
            self.waiting.read_last(next_batch_id)
            .filter("NOT is_matched")
            .drop("is_matched")
        )
        outcomes = self.outcomes.read(next_batch_id).drop("batch_id")
        return outcomes.unionByName(unmatched, allowMissingColumns=True)

    def _in_play(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Union incoming rows with buffered state for each side of the join, flagging new rows."""
        incidents = (
            batch.filter("record_no IS NOT NULL")
            .select("record_no", "incident_id", "loaded_at")
            .selectExpr("*", "false AS is_matched", "true AS new_incident")
            .unionByName(
                self.waiting.read_last(batch_id).selectExpr(
                    "*", "false AS new_incident"
                )
            )
        )
        buffered_reviews = self.recent.read_last(batch_id)
        reviews = (
            batch.filter("review_id IS NOT NULL")
            .selectExpr(*buffered_reviews.columns, "true AS new_review")
            .unionByName(buffered_reviews.selectExpr("*", "false AS new_review"))
            .groupBy(*buffered_reviews.columns)
            .agg(F.expr("every(new_review) AS new_review"))
        )
        return incidents, reviews

    def _new_matches(self, incidents: DataFrame, reviews: DataFrame) -> DataFrame:
        """Join on id and time bucket, so that a hot key is only paired with reviews close in time."""

        def time_bucket_sql(timestamp_sql: str) -> str:
            return floor_div_sql(f"unix_date(date({timestamp_sql}))", self.window_days)

        window_start = f"loaded_at - {self.before}"
        window_end = f"loaded_at + {self.after}"
        time_buckets = F.expr(
            f"explode(sequence({time_bucket_sql(window_start)}, {time_bucket_sql(window_end)}))"
        )
        return (
            join_many_to_many(
                incidents.withColumn("period", time_buckets),
                reviews.withColumn("period", F.expr(time_bucket_sql("reviewed_at"))),
                ["incident_id", "period"],
            )
            .filter(
                f"(new_incident OR new_review) AND reviewed_at BETWEEN {window_start} AND {window_end}"
            )
            .select(
                "record_no",
                "review_id",
                "incident_id",
                "loaded_at",
                "reviewed_at",
                "verdict",
            )
        )
