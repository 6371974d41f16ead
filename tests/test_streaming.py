"""Tests for streaming failure recovery and for late or out-of-order data."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from blotter.jobs import discover_jobs
from blotter.session import temporary_settings
from blotter.sources.archive import restore_files
from blotter.sources.batch_table import BatchTable
from blotter.statements import load_statement
from blotter.streaming.counts import CorrectedCounts, WatermarkedDailyCounts
from blotter.streaming.episodes import AddressEpisodes
from blotter.streaming.ingest import CsvFolderLoader
from blotter.streaming.job import Inbox, StreamJob
from blotter.streaming.reviews import ReviewMatcher
from blotter.warehouse.load import IncidentTable
from tests.support import (
    HEADER,
    assert_matches_sql,
    at,
    raw,
    make_incidents,
    table,
    collect_sorted,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def feed(job: StreamJob, *input_dfs) -> None:
    """Write one batch to each input stream and process all available data."""
    streams = []
    for index, df in enumerate(input_dfs):
        inbox = Inbox(job.spark, f"{job.folder}/inbox{index}", df.schema)
        inbox.deliver(df)
        streams.append(inbox.stream())
    job.catch_up(*streams)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_exactly_once_after_failure_between_write_and_commit(
    spark, small_dir, monkeypatch, name
):
    original_append = BatchTable.append
    original_catch_up = StreamJob.catch_up
    injected_failures = set()

    def append_and_fail_once(self, batch_id, df):
        original_append(self, batch_id, df)
        if batch_id == 1 and self.path not in injected_failures:
            injected_failures.add(self.path)
            raise RuntimeError("stopped")

    def load_and_fail_once(
        self, cleaned_df, load_id, original_load=IncidentTable.append_unseen
    ):
        original_load(self, cleaned_df, load_id)
        if load_id.split()[1] == "1" and load_id not in injected_failures:
            injected_failures.add(load_id)
            raise RuntimeError("stopped")

    def restart_until_done(self, *streams):
        try:
            original_catch_up(self, *streams)
        except StreamingQueryException as error:
            assert "RuntimeError: stopped" in str(error)
            restart_until_done(self, *streams)

    monkeypatch.setattr(BatchTable, "append", append_and_fail_once)
    monkeypatch.setattr(IncidentTable, "append_unseen", load_and_fail_once)
    monkeypatch.setattr(StreamJob, "catch_up", restart_until_done)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, small_dir, batches=3),
        load_statement(name),
        small_dir,
    )
    assert injected_failures


def test_window_file_count_is_based_on_output_size(spark, small_dir):
    name = "stream_district_windows"
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        windows_df = STREAMING_JOBS[name](spark, small_dir, batches=2)
    assert 0 < len(windows_df.inputFiles()) <= 2 * 8
    assert_matches_sql(windows_df, load_statement(name), small_dir)


def test_counts_reflect_latest_correction_regardless_of_arrival_order(spark, tmp_path):
    def make_record(row_no, city):
        return raw(spark, {"row_no": row_no, "incident_id": "1", "city": city})

    for row_no, city, expected_city in [(2, "B", "B"), (1, "A", "B"), (3, "C", "C")]:
        job = CorrectedCounts(spark, str(tmp_path))
        feed(job, make_record(row_no, city))
        assert collect_sorted(job.result()) == [(expected_city, "UNKNOWN", 1)]


def test_late_row_merges_two_episodes(spark, tmp_path):
    def at_hour(offset):
        return at("2020-01-01") + timedelta(hours=offset)

    def make_batch(*hours):
        return make_incidents(
            spark, *({"block_address": "1 BLK", "start_ts": at_hour(h)} for h in hours)
        )

    job = AddressEpisodes(spark, str(tmp_path))
    columns = ["first_start", "last_start", "incidents"]
    feed(job, make_batch(0, 1, 2, 74, 75, 76))
    assert collect_sorted(job.result(), *columns) == [
        (at_hour(0), at_hour(2), 3),
        (at_hour(74), at_hour(76), 3),
    ]
    feed(job, make_batch(3, -71))
    assert collect_sorted(job.result(), *columns) == [(at_hour(-71), at_hour(76), 8)]


def test_late_and_undated_rows_are_routed_to_side_output_unchanged(spark, tmp_path):
    def make_batch(batch_no, *start_times):
        return raw(
            spark,
            *(
                {"batch_no": batch_no, "start_date_time": start}
                for start in start_times
            ),
        )

    job = WatermarkedDailyCounts(spark, str(tmp_path))
    feed(job, make_batch(1, "1/31/2022", "1/1/2099"))
    feed(
        job,
        make_batch(1, "1/1/2000").union(
            make_batch(2, "1/1/2022", "12/31/2021 23:59", "N/A")
        ),
    )
    assert collect_sorted(job.diverted.read(), "start_date_time", "kind") == [
        ("1/1/2099", "undated"),
        ("12/31/2021 23:59", "late"),
        ("N/A", "undated"),
    ]


def test_incident_is_overdue_only_after_review_watermark_passes_deadline(
    spark, tmp_path
):
    def make_incident_batch(*ids):
        rows = [
            {"record_no": int(key), "incident_id": key, "crime_name1": "Murder"}
            for key in ids
        ]
        return make_incidents(spark, *rows)

    def make_review_batch(*rows):
        columns = ["review_id", "incident_id", "reviewed_at"]
        return table(
            spark, "severity_reviews", [dict(zip(columns, row)) for row in rows]
        )

    job = ReviewMatcher(spark, str(tmp_path))
    early_review = (10, "1", at("2019-12-31"))
    deadline_review = (11, "2", at("2020-01-31"))
    feed(job, make_incident_batch(), make_review_batch(early_review))
    feed(job, make_incident_batch("1", "2", "3"), make_review_batch(deadline_review))
    assert collect_sorted(job.outcomes.read(), "record_no", "review_id") == [
        (1, 10),
        (2, 11),
    ]
    assert collect_sorted(job.result(), "record_no", "review_id") == [
        (1, 10),
        (2, 11),
        (3, None),
    ]

    feed(
        job,
        make_incident_batch(),
        make_review_batch(
            early_review, deadline_review, (12, "3", at("2020-01-31 00:00:01"))
        ),
    )
    assert collect_sorted(job.outcomes.read(), "record_no", "review_id") == [
        (1, 10),
        (2, 11),
        (3, None),
    ]
    assert job.waiting.read_last().isEmpty()


def test_csv_loader_tolerates_malformed_and_large_files(spark, database, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The first two files are intentionally malformed.
    (inbox / "1.csv").write_bytes(b"\xff\xfe\x00 not text")
    (inbox / "2.csv").write_text(f"{HEADER}\n1\n{',' * 20}\n")
    (inbox / "3 [large].csv").write_text(f"{HEADER}\n" + "1\n2\n" * 200)
    job = CsvFolderLoader(spark, str(tmp_path), database)
    job.catch_up(job.watch(str(inbox), whole_file_bytes=500))
    assert collect_sorted(job.result(), "file_no", "records", "new_incidents") == [
        (2, 1, 1),
        (3, 400, 1),
    ]
    assert collect_sorted(job.set_aside(), "file_no", "record_pos") == [(1, 0), (2, 2)]


def test_scheduled_run_resumes_from_stopped_stream(spark, database, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = CsvFolderLoader(spark, str(tmp_path), database)
    query = job.start(job.watch(str(inbox)), every="200 milliseconds")
    try:
        for file_no in (1, 2):
            files = [{"file_no": file_no, "csv_text": f"{HEADER}\n7\n"}]
            restore_files(table(spark, "export_files", files), str(inbox))
            query.processAllAvailable()
    finally:
        query.stop()
    assert not job.result().isEmpty()
    job.catch_up(job.watch(str(inbox)))
    assert collect_sorted(job.result(), "file_no", "new_incidents") == [(1, 1), (2, 0)]
