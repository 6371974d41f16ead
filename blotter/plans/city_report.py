"""End-to-end pipeline from raw CSV files to a published city report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.audit import audit_cleaning
from blotter.cleaning.incidents import Rules, clean_incidents
from blotter.functions.severity import severity
from blotter.parallel import run_concurrently
from blotter.plans.run_log import RunLog
from blotter.reports.districts import with_district
from blotter.sources.catalog import replace_table
from blotter.sources.incident_csv import DELIVERY_ORDER, read_delivery
from blotter.sources.scratch import short_lived_scratch
from blotter.warehouse.load import load_warehouse
from blotter.warehouse.versions import VersionPublisher

REPORT_NAME = "city_report"


@short_lived_scratch()
def publish_city_report(
    spark: SparkSession,
    source: str,
    cities: DataFrame,
    database: str,
    rules: Rules = Rules(),
) -> DataFrame:
    """Clean and load the CSV files in ``source``, and publish their counts by city and severity.

    Writes the tables ``crime_incidents``, ``set_aside``, ``cleaning_audit``, ``city_report``,
    ``analysis_version`` and ``run_log``. Publishing runs last, so a failed stage raises
    ``StageFailed`` without creating a version. Returns the new version, read back from its table.
    """
    with RunLog(spark, database, "city report") as run:
        with run.stage("reading the files"):
            delivery = read_delivery(spark, source)
            raw = delivery.accepted()
        with run.stage("cleaning and loading"):
            incidents, *_ = run_concurrently(
                spark,
                lambda: load_warehouse(
                    clean_incidents(raw, DELIVERY_ORDER, rules), database
                ),
                lambda: replace_table(
                    audit_cleaning(raw, rules), database, "cleaning_audit"
                ),
                lambda: replace_table(delivery.set_aside(), database, "set_aside"),
            )
        with run.stage("publishing"):
            publisher = VersionPublisher(spark, database)
            version = publisher.publish(
                {REPORT_NAME: city_report(incidents, cities)}, incidents.count()
            )
    return (
        publisher.read(REPORT_NAME).filter(f"version_id = {version}").drop("input_rows")
    )


def city_report(incidents: DataFrame, cities: DataFrame) -> DataFrame:
    """Count all incidents and those with valid dates by city and severity, and add the district."""
    counts = incidents.groupBy("city", severity()).agg(
        F.expr("count(*) AS incidents"),
        F.expr("count_if(date_valid) AS valid_incidents"),
    )
    return with_district(counts, cities).select(
        "city", "severity", "district", "incidents", "valid_incidents"
    )
