"""Tables bucketed by incident id for shuffle-free joins on that key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import find_hot_keys
from blotter.sources.bucketed import repartition_by_bucket
from blotter.sources.catalog import scan_table, table_name


def store_bucketed(
    df: DataFrame, database: str, table: str, num_buckets: int
) -> DataFrame:
    """Write ``df`` bucketed and sorted by ``incident_id``, and return the saved table."""
    (
        repartition_by_bucket(df, "incident_id", num_buckets)
        .write.bucketBy(num_buckets, "incident_id")
        .sortBy("incident_id")
        .saveAsTable(table_name(database, table), format="parquet", mode="overwrite")
    )
    return scan_table(df.sparkSession, database, table)


def join_review_summaries(incidents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each reviewed incident row with its review count and ``last_verdict``.

    On identically bucketed tables, reviews are aggregated and joined per bucket. A hot key would
    skew a single task, so the few hot ids are handled separately with a broadcast join.
    """
    incidents = incidents.select("record_no", "incident_id", "city")
    hot_ids = {
        *find_hot_keys(incidents, "incident_id"),
        *find_hot_keys(reviews, "incident_id"),
    } - {None}
    columns = [*incidents.columns, "reviews", "last_verdict"]
    if not hot_ids:
        return incidents.join(_summarise_reviews(reviews), "incident_id").select(
            *columns
        )
    is_hot = F.col("incident_id").isin(sorted(hot_ids))
    non_hot_joined = incidents.filter(~is_hot).join(
        _summarise_reviews(reviews.filter(~is_hot)), "incident_id"
    )
    hot_summary = _summarise_reviews(
        reviews.filter(is_hot).dropDuplicates(["review_id"])
    )
    hot_joined = incidents.filter(is_hot).join(F.broadcast(hot_summary), "incident_id")
    return non_hot_joined.unionByName(hot_joined).select(*columns)


def _summarise_reviews(reviews: DataFrame) -> DataFrame:
    return (
        reviews.distinct()
        .groupBy("incident_id")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("max_by(verdict, struct(reviewed_at, review_id)) AS last_verdict"),
        )
    )
