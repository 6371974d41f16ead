"""Tests for multi-stage pipelines and the CLI, with a focus on failure handling."""

import pytest

from blotter.cleaning.incidents import clean_incidents
from blotter.cli import main
from blotter.errors import StageFailed
from blotter.plans.analysis_batch import Analysis, run_analysis_batch
from blotter.plans.city_report import publish_city_report
from blotter.sources.catalog import attach_tables, scan_table
from blotter.sources.tables import read_table
from blotter.warehouse.versions import VersionPublisher
from tests.support import HEADER, with_failing_column, table, collect_sorted

SEVERITY_COUNT_ANALYSIS = Analysis.from_sql(
    "SELECT crime_severity(crime_name1) AS label, count(*) AS n FROM crime_incidents GROUP BY 1"
)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "1.csv").write_text(
        f"{HEADER}\n1,,1/1/2020,1/2/2020,Arson,KELM\n1,,,,Murder\n"
    )
    (folder / "2.csv").write_text("Something else\n1\n")
    return str(folder)


def test_failed_analysis_is_reported_and_preserves_existing_results(
    spark, database, small_dir
):
    attach_tables(spark, small_dir, database, "crime_incidents")
    for _ in range(2):
        assert collect_sorted(
            run_analysis_batch(spark, database, None, {"mix": SEVERITY_COUNT_ANALYSIS})
        ) == [("mix", 4)]

    analyses = {
        "mix": Analysis(lambda incidents: incidents.limit(1), ["crime_incidents"]),
        "faulty": Analysis(
            lambda incidents: with_failing_column(incidents, "city"),
            ["crime_incidents"],
        ),
    }
    with pytest.raises(StageFailed, match="^faulty failed"):
        run_analysis_batch(spark, database, None, analyses)
    assert scan_table(spark, database, "mix").count() == 4
    log_df = scan_table(spark, database, "run_log").filter("logged_at IS NOT NULL")
    assert collect_sorted(log_df.filter("status = 'failed'"), "stage") == [
        ("faulty",),
        ("run",),
    ]
    assert log_df.filter("stage = 'run' AND status = 'succeeded'").count() == 2


@pytest.mark.parametrize(
    "name, absent", [("guesswork", "guesswork"), ("shift_profile", "shifts")]
)
def test_batch_fails_fast_on_missing_input_or_unknown_analysis(
    spark, database, small_dir, name, absent
):
    attach_tables(spark, small_dir, database, "crime_incidents", "cities")
    with pytest.raises(StageFailed, match=f"^input check failed.*{absent}"):
        run_analysis_batch(spark, database, ["monthly_trend", name])
    assert not spark.catalog.tableExists(f"{database}.monthly_trend")


def test_rejects_result_name_that_collides_with_input_table(spark, database):
    with pytest.raises(StageFailed, match="must not replace the tables Cities"):
        run_analysis_batch(spark, database, None, {"Cities": SEVERITY_COUNT_ANALYSIS})


def test_city_report_writes_audit_tables_and_publishes_nothing_on_failure(
    spark, database, inbox
):
    cities_df = table(spark, "cities", [{"city": "Kelm", "district": "West"}])
    report_df = publish_city_report(spark, inbox, cities_df, database)
    assert collect_sorted(report_df) == [(1, "Kelm", "MODERATE", "West", 1, 1)]
    assert (
        dict(collect_sorted(scan_table(spark, database, "cleaning_audit")))["duplicate"]
        == 1
    )
    assert collect_sorted(scan_table(spark, database, "set_aside"), "file_no") == [(2,)]

    with pytest.raises(StageFailed, match="^publishing failed"):
        publish_city_report(
            spark, inbox, with_failing_column(cities_df, "district"), database
        )
    assert collect_sorted(
        scan_table(spark, database, "analysis_version"), "version_id"
    ) == [(1,)]


def test_custom_sql_files_are_run_and_published(spark, database, small_dir, tmp_path):
    (tmp_path / "severe.sql").write_text("""
        WITH severe AS (SELECT * FROM crime_incidents WHERE crime_severity(crime_name1) = 'SEVERE')
        SELECT district, count(*) AS incidents FROM severe JOIN Cities USING (city)
        WHERE district RLIKE '^.{4}$' -- only short names
        GROUP BY district;""")
    command = [
        "analyse",
        "--database",
        database,
        "--data-dir",
        small_dir,
        "--sql",
        str(tmp_path),
    ]
    assert [main([*command, "--publish"], spark) for _ in range(2)] == [0, 0]
    assert collect_sorted(scan_table(spark, database, "severe"), "district") == [
        ("East",),
        ("West",),
    ]
    published_df = VersionPublisher(spark, database).read("severe_versions")
    assert collect_sorted(published_df, "version_id") == [(1,), (1,), (2,), (2,)]


def test_clean_and_job_commands_write_output_folders(spark, inbox, small_dir, tmp_path):
    assert main(["clean", inbox, f"{tmp_path}/a"], spark) == 0
    assert main(["clean", "--each-file", inbox, f"{tmp_path}/b"], spark) == 0
    assert (
        main(["job", "latest_versions", small_dir, "--output", f"{tmp_path}/c"], spark)
        == 0
    )
    assert spark.read.csv(f"{tmp_path}/a/cleaned", header=True).count() == 1
    assert spark.read.csv(f"{tmp_path}/b/cleaned", header=True).count() == 1
    assert spark.read.parquet(f"{tmp_path}/c").count() == 10


def test_failed_command_logs_error_and_returns_exit_code_1(
    spark, database, tmp_path, caplog
):
    assert main(["clean", f"{tmp_path}/absent", str(tmp_path)], spark) == 1
    assert main(["compact", "absent", "--database", database], spark) == 1
    assert (
        "There is no file or folder" in caplog.text and "does not exist" in caplog.text
    )
