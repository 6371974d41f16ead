"""Tests for CSV reading and writing, using Python's ``csv`` module as the reference.

All file contents, including the malformed ones, are synthetic.
"""

import csv
import gzip
import io
import os
import random

import pytest

from blotter.errors import InputError
from blotter.plans.clean_files import clean_each_file, clean_files
from blotter.session import temporary_settings
from blotter.sources import csv_records
from blotter.sources.archive import restore_files
from blotter.sources.incident_csv import read_delivery
from blotter.sources.layout import HEADERS
from blotter.streaming.ingest import CsvFolderLoader
from tests.support import HEADER, table, collect_sorted


def write_files(folder, **texts: str) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def make_random_csv(seed: int) -> str:
    """Generate CSV with ragged rows, special characters, blank lines and stray quotes."""
    rng = random.Random(seed)
    line_sep = rng.choice(["\n", "\r\n"])
    headers = rng.sample(list(HEADERS.values()), len(HEADERS))

    def make_field() -> str:
        value = "".join(
            rng.choices(
                ["a", "é", " ", ",", '"', "\\", "\n", "\r\n"], k=rng.randrange(6)
            )
        )
        can_omit_quotes = not value.startswith('"') and not {",", "\n"} & set(value)
        return (
            value
            if can_omit_quotes and rng.random() < 0.8
            else '"' + value.replace('"', '""') + '"'
        )

    records = [
        ",".join(make_field() for _ in range(rng.choice([0, 3, 12, 12, 13])))
        for _ in range(150)
    ]
    prefix = rng.choice(["", "﻿", line_sep])
    return (
        prefix
        + line_sep.join([",".join(headers), *records])
        + rng.choice(["", line_sep])
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 0], ids=["whole files", "split files"]
)
def test_parsed_records_match_csv_module(spark, tmp_path, whole_file_bytes):
    texts = {str(seed): make_random_csv(seed) for seed in range(6)}
    expected_accepted, expected_rejected = [], []
    for name, text in texts.items():
        header, *records = filter(
            None, csv.reader(io.StringIO(text.lstrip("﻿"), newline=""))
        )
        for position, record in enumerate(records, start=1):
            values = [
                dict(zip(header, record)).get(column) or None
                for column in HEADERS.values()
            ]
            if len(record) > len(header):
                expected_rejected.append((int(name), position))
            else:
                expected_accepted.append((int(name), position, *values))

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        delivery = read_delivery(
            spark, write_files(tmp_path, **texts), whole_file_bytes
        )
    assert (
        collect_sorted(delivery.accepted(), "file_no", "record_pos", *HEADERS)
        == expected_accepted
    )
    assert (
        collect_sorted(delivery.set_aside(), "file_no", "record_pos")
        == expected_rejected
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 0], ids=["whole file", "split file"]
)
def test_field_can_span_input_splits(spark, tmp_path, whole_file_bytes):
    remarks = 'he said "no",\n' * 20_000
    text = f'{HEADER}\n1,,,,,,,,,,,"{remarks.replace('"', '""')}"\n2\n'
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        delivery = read_delivery(
            spark, write_files(tmp_path, **{"a [1]": text}), whole_file_bytes
        )
    assert collect_sorted(delivery.accepted(), "incident_id", "remarks") == [
        ("1", remarks),
        ("2", None),
    ]
    assert delivery.set_aside().isEmpty()


def test_rejected_files_and_records_include_reason(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in box",
        empty="",
        blank="\n\n",
        lacking=HEADER.replace("City,State,", "city,") + "\n1\n2\n",
        long=f"{HEADER}\n1{',' * 12}\n2\n",
    )
    delivery = read_delivery(spark, input_dir)
    rejected_rows = collect_sorted(delivery.set_aside(), "file", "record_pos", "reason")
    assert [(file.rsplit("/", 1)[1], *rest) for file, *rest in rejected_rows] == [
        ("blank.csv", 0, "no header line"),
        ("empty.csv", 0, "no header line"),
        ("lacking.csv", 0, "missing headers: City, State"),
        ("long.csv", 1, "13 fields under 12 headers"),
    ]
    assert collect_sorted(delivery.accepted(), "record_pos", "incident_id") == [
        (2, "2")
    ]


def read_output_rows(folder) -> list[list[str]]:
    """Return the header followed by the records, asserting that all part files share one header."""
    headers, records = set(), []
    for path in folder.glob("part-*"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *file_records = csv.reader(file)
        headers.add(tuple(header))
        records += file_records
    assert len(headers) == 1
    return [list(*headers), *records]


def test_clean_files_preserves_all_input_columns(spark, tmp_path):
    texts = {
        "10": f"Unit.No,{HEADER},Unit.No\nK9,1,,,,later\nK7,2,,,,,  ,,0,0,,,,K8\n",
        "9": f"{HEADER}\n1,,1/2/2020 3:04:05 PM,2021-01-01, Arson ,kelm,,1.5,x,,,"
        '"a ""b""\r\nc\\"\n',
        "11": f"{HEADER},city\n",
    }
    input_dir = write_files(tmp_path / "in", **texts)
    clean_files(spark, input_dir, str(tmp_path))
    clean_files(spark, input_dir, str(tmp_path))

    header, *records = read_output_rows(tmp_path / "cleaned")
    first, second = sorted(records)
    assert header == [*HEADER.split(","), "Unit.No", "Unit.No", "city", "Date_Valid"]
    assert first == [
        "1",
        "",
        "2020-01-02 15:04:05",
        "2021-01-01 00:00:00",
        " Arson ",
        "Kelm",
        "MD",
        "1.5",
        "",
        "",
        "",
        'a "b"\r\nc\\',
        "",
        "",
        "",
        "True",
    ]
    assert [second[index] for index in (5, 7, 12, 13)] == ["", "", "K7", "K8"]


SHORT_HEADER = (
    "State,Unit,City,Incident ID,Latitude,Longitude,Start_Date_Time,End_Date_Time,"
    "Dispatch Date / Time"
)


@pytest.mark.parametrize("more", ["", ",UNIT,"])
@pytest.mark.parametrize("records", ["", "VA,K9,kelm,1\n"])
def test_output_header_preserves_input_column_names(spark, tmp_path, more, records):
    input_dir = write_files(
        tmp_path / "in", a=f"{SHORT_HEADER}{more}\n{records}", rejected="Other\n"
    )
    cleaned_df = clean_files(spark, input_dir, str(tmp_path))
    header, *rows = read_output_rows(tmp_path / "cleaned")
    assert header == cleaned_df.columns == f"{SHORT_HEADER}{more},Date_Valid".split(",")
    assert [row[:4] for row in rows] == [["VA", "K9", "Kelm", "1"]] * cleaned_df.count()


def test_clean_each_file_preserves_column_and_row_order(spark, tmp_path):
    texts = {
        "a 100%": f'Date_Valid,{SHORT_HEADER}\nx,,"K,9",kelm,9\n,,,,1\n,,,later,9\n',
        "b": f"{SHORT_HEADER}\n,,,9,,,1/1/2020,1/2/2020\n",
        "bare": HEADER,
        "rejected": "Other\n1\n",
    }
    fields_df = clean_each_file(
        spark, write_files(tmp_path / "in", **texts), str(tmp_path)
    )
    assert collect_sorted(fields_df.select("source").distinct()) == [
        ("a 100%.csv",),
        ("b.csv",),
        ("bare.csv",),
    ]
    assert read_output_rows(tmp_path / "cleaned/source=a 100%25.csv") == [
        ["Date_Valid", *SHORT_HEADER.split(",")],
        ["False", "MD", "K,9", "Kelm", "9", *[""] * 5],
        ["False", "MD", "", "Unknown", "1", *[""] * 5],
    ]
    assert read_output_rows(tmp_path / "cleaned/source=b.csv")[1][3:] == [
        "9",
        "",
        "",
        "2020-01-01 00:00:00",
        "2020-01-02 00:00:00",
        "",
        "True",
    ]


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path):
    sc, job_group = spark.sparkContext, tmp_path.name
    num_files = 100 * sc.defaultParallelism
    input_dir = write_files(
        tmp_path / "in", **{str(n): f"{HEADER}\n{n}\n" for n in range(num_files)}
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        fields_df = clean_each_file(spark, input_dir, str(tmp_path))
        ids = collect_sorted(
            fields_df.filter("record_pos = 1 AND column_pos = 1"), "source", "value"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert ids == sorted((f"{n}.csv", str(n)) for n in range(num_files))
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= max(num_files / 40, 8)


@pytest.mark.parametrize(
    "root", ["", "viewfs://cleaning/disk"], ids=["local disk", "other store"]
)
def test_rerun_overwrites_output_with_one_file_per_input(spark, tmp_path, root):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cleaning.link./disk", "file:///")
    output_dir = f"{root}{tmp_path}"
    clean_each_file(
        spark, write_files(tmp_path / "earlier", gone=HEADER, b=HEADER), output_dir
    )
    text = HEADER + "".join(f"\n{n}," for n in (5, "", 3, 5, 4, "", 1))
    input_dir = write_files(tmp_path / "in", **{"é [1]={#+%'^}": text, "b": text})
    (tmp_path / "in/NA").write_text(text)
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        fields_df = clean_each_file(spark, input_dir, output_dir)

    assert collect_sorted(fields_df.select("source").distinct()) == [
        ("NA",),
        ("b.csv",),
        ("é [1]={#+%'^}.csv",),
    ]
    partition_dirs = sorted((tmp_path / "cleaned").glob("[!._]*"))
    assert [partition_dir.name for partition_dir in partition_dirs] == [
        "source=NA",
        "source=b.csv",
        "source=é %5B1%5D%3D%7B%23+%25%27%5E}.csv",
    ]
    for partition_dir in partition_dirs:
        assert len(list(partition_dir.glob("part-*"))) == 1
        assert [row[0] for row in read_output_rows(partition_dir)] == [
            "Incident ID",
            "5",
            "",
            "3",
            "4",
            "1",
        ]


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 0], ids=["whole files", "split files"]
)
@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_every_input_file_is_loaded_or_rejected(
    spark, database, tmp_path, whole_file_bytes, streamed
):
    def make_csv_bytes(incident_id: int) -> bytes:
        return f"{HEADER}\n{incident_id}\n".encode()

    input_dir = tmp_path / "in box"
    (input_dir / "sub").mkdir(parents=True)
    (input_dir / "1.csv").write_bytes(make_csv_bytes(1))
    loader = CsvFolderLoader(spark, str(tmp_path / "job"), database)
    if streamed:
        loader.catch_up(loader.watch(str(input_dir)))
    files = {
        "2.csv": make_csv_bytes(2),
        "3.csv": b"",
        "sub/4.csv": make_csv_bytes(4),
        "_5.csv": make_csv_bytes(5),
        "6.csv.gz": gzip.compress(make_csv_bytes(6)),
        "7.csv.gz": gzip.compress(make_csv_bytes(7) * 999)[:-20],
        "8.csv": b"\n\n",
        "sub/_9.csv": make_csv_bytes(9),
        "_SUCCESS": b"",
        ".unfinished": make_csv_bytes(10),
    }
    for name, data in files.items():
        (input_dir / name).write_bytes(data)
    os.utime(input_dir / "2.csv", (1e9, 1e9))

    if streamed:
        for _ in range(2):
            loader.catch_up(loader.watch(str(input_dir), whole_file_bytes))
        loaded_df, rejected_df = loader.incidents.read(), loader.set_aside()
    else:
        delivery = read_delivery(spark, str(input_dir), whole_file_bytes)
        loaded_df, rejected_df = delivery.accepted(), delivery.set_aside()
    assert collect_sorted(loaded_df, "file_no", "incident_id") == [
        (n, str(n)) for n in (1, 2, 4, 6)
    ]
    assert [
        (file.rsplit("/", 1)[1], reason)
        for file, reason in collect_sorted(rejected_df, "file", "reason")
    ] == [
        ("_5.csv", "name starts with an underscore"),
        ("_9.csv", "name starts with an underscore"),
        ("3.csv", "no header line"),
        ("7.csv.gz", "empty or damaged archive"),
        ("8.csv", "no header line"),
    ]


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 0], ids=["whole file", "split file"]
)
def test_oversized_records_are_rejected(spark, tmp_path, monkeypatch, whole_file_bytes):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    text = f'{HEADER}\n1\n{"x" * 501}\n3\n4,"never closed\n' + "5\n" * 300
    delivery = read_delivery(spark, write_files(tmp_path, a=text), whole_file_bytes)
    assert collect_sorted(delivery.accepted(), "record_pos", "incident_id") == [
        (1, "1"),
        (3, "3"),
    ]
    rejected_rows = collect_sorted(delivery.set_aside(), "record_pos", "reason")
    assert rejected_rows == [(2, "record too large"), (4, "record too large")]


def test_output_dir_inside_input_dir_raises(spark, tmp_path):
    with pytest.raises(InputError, match="lies in"):
        clean_files(spark, write_files(tmp_path, a=HEADER), f"{tmp_path}/out")


def test_clean_files_is_idempotent(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", a=f"{HEADER}\n1,1/2/2020,1/2/2020,1/3/2020,Arson,kelm,,1,2"
    )
    first_pass_df = clean_files(spark, f"{input_dir}/a.csv", f"{tmp_path}/once")
    second_pass_df = clean_files(spark, f"{tmp_path}/once/cleaned", f"{tmp_path}/twice")
    assert (second_pass_df.columns, collect_sorted(second_pass_df)) == (
        first_pass_df.columns,
        collect_sorted(first_pass_df),
    )


def test_output_dir_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    input_dir = write_files(tmp_path / "cleaned", precious=f"{HEADER}\n1\n")
    with pytest.raises(InputError, match="not earlier output"):
        clean_files(spark, input_dir, str(tmp_path))
    assert (tmp_path / "cleaned" / "precious.csv").exists()


def test_archived_files_are_restored_byte_for_byte(spark, tmp_path):
    texts = ["﻿é\r\n", "", "no line end"]
    archive_df = table(spark, "export_files", [{"csv_text": text} for text in texts])
    output_dir = tmp_path / "in box"
    restore_files(archive_df, str(output_dir))
    assert [
        path.read_bytes().decode() for path in sorted(output_dir.iterdir())
    ] == texts
