"""Offence name analysis jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.offences import combinations, families, frequency, labels
from blotter.sources.catalog import attach_tables, create_scratch_database, table_name
from blotter.sources.tables import read_table, read_tables


def classify_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every stored incident SEVERE, MODERATE, MINOR or UNKNOWN."""
    incidents = read_table(spark, data_dir, "crime_incidents")
    return labels.classify_severity(
        incidents.select("record_no", "incident_id", "crime_name1")
    )


def severity_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and offence names by year and severity, calling the classifier from SQL."""
    database = create_scratch_database(spark, "severity")
    attach_tables(spark, data_dir, database, "crime_incidents")
    labels.register_severity_function(spark)
    return spark.sql(f"""
        WITH names AS (
            SELECT year(start_ts) AS start_year, crime_name1, count(*) AS incidents
            FROM {table_name(database, "crime_incidents")}
            GROUP BY ALL
        )
        SELECT start_year, crime_severity(crime_name1) AS severity,
               sum(incidents) AS incidents, count(crime_name1) AS offence_names
        FROM names
        GROUP BY start_year, crime_severity(crime_name1)""")


def custom_severity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labels from each user-defined rule set with the built-in labels."""
    tables = read_tables(spark, data_dir, "crime_incidents", "severity_rules")
    return labels.compare_rule_sets(*tables)


def unclassified_offence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words in offence names that match no severity keyword."""
    return labels.find_unclassified_words(
        read_table(spark, data_dir, "crime_incidents")
    )


def severity_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the keyword severity agrees with the analysts' verdicts."""
    tables = read_tables(spark, data_dir, "crime_incidents", "severity_reviews")
    return labels.compute_review_agreement(*tables)


def top_offences_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's five most common offences."""
    return frequency.top_offences_by_city(
        read_table(spark, data_dir, "crime_incidents")
    )


def offence_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring offences, using the raw export because deduplication removes them."""
    return combinations.find_offence_pairs(
        read_table(spark, data_dir, "incident_export")
    )


def offence_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stored offence name to its family of spelling variants, typos and synonyms."""
    return families.group_offence_families(
        read_table(spark, data_dir, "crime_incidents")
    )
