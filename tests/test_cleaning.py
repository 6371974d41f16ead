"""Test the cleaning rules on hand-written cases. The malformed values are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from blotter.cleaning import queries, steps
from blotter.cleaning.audit import audit_cleaning
from blotter.cleaning.incidents import (
    Rules,
    clean_incidents,
    clean_values,
    get_latest_records,
)
from blotter.errors import InputError
from blotter.functions.text import MISSING_TOKENS
from blotter.sources.tables import table_path
from tests.support import at, raw, collect_sorted


def cleaned(spark, rows: list[dict], *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted(clean_values(raw(spark, *rows)), "row_no", *columns)
    ]


def test_parses_all_supported_timestamp_formats(spark):
    cases = {
        "01/02/2020 03:04:05 PM": "2020-01-02 15:04:05",
        "1/2/2020 12:00:00 AM": "2020-01-02 00:00:00",
        "12/12/2020 12:12:12 PM": "2020-12-12 12:12:12",
        "1/12/2020 1:12:00 AM": "2020-01-12 01:12:00",
        "1/2/2020 15:04": "2020-01-02 15:04:00",
        "01/02/2020 0:04:05": "2020-01-02 00:04:05",
        "2/29/2020": "2020-02-29 00:00:00",
        "2020-01-02": "2020-01-02 00:00:00",
        "2020-01-02 03:04:05.999": "2020-01-02 03:04:05",
        "1969-12-31T23:59:59.9999999999": "1969-12-31 23:59:59",
        "03/08/2020 02:30:00 AM": "2020-03-08 02:30:00",
    }
    actual = cleaned(spark, [{"start_date_time": text} for text in cases], "start_ts")
    assert actual == [(at(timestamp),) for timestamp in cases.values()]


def test_unsupported_and_invalid_timestamps_become_null(spark):
    texts = [
        "02/30/2020 01:00:00 AM",
        "13/01/2020",
        "00/00/0000",
        "1/1/0000",
        "1/1/20",
        "1/1/2020 13:00:00 PM",
        "1/1/2020 0:30:00 AM",
        "1/1/2020 1:00 PM",
        "1/1/2020 1:00:60",
        "1/1/2020 24:00",
        "2020",
        "2020-01",
        "2020-01-02 03:04",
        "2020-01-02 03:04:05Z",
        " 2020-01-02",
        "2020-01-02\n",
        "01.02.2020",
        "now",
        "not a date",
        None,
    ]
    assert set(cleaned(spark, [{"start_date_time": t} for t in texts], "start_ts")) == {
        (None,)
    }


def test_custom_formats_and_defaults_take_precedence(spark):
    texts = ["08.03.2020 02:30", "02/01/2020", "2020-01-03", "31.02.2020 00:00"]
    rules = Rules({"state": "VA"}, time_formats=["dd.MM.yyyy HH:mm", "dd/MM/yyyy"])
    cleaned_df = clean_values(
        raw(spark, *({"start_date_time": text} for text in texts)), rules
    )
    timestamps = [None, at("2020-01-02"), at("2020-01-03"), at("2020-03-08 02:30")]
    assert collect_sorted(cleaned_df, "start_ts", "state") == [
        (timestamp, "VA") for timestamp in timestamps
    ]


def test_timestamps_round_trip_through_canonical_format(spark):
    raw_df = raw(
        spark, {"received_at": at("2020-03-08 02:30:00.9")}, {"received_at": None}
    )
    formatted_df = steps.format_timestamps(raw_df, ["received_at"])
    assert collect_sorted(formatted_df, "received_at") == [
        (None,),
        ("2020-03-08 02:30:00",),
    ]
    parsed_df = steps.retype_timestamps(formatted_df, ["received_at"])
    assert collect_sorted(parsed_df, "received_at") == [
        (None,),
        (at("2020-03-08 02:30:00"),),
    ]


@pytest.mark.parametrize("text", ["2020-01-02", "2020-02-30 00:00:00"])
def test_retype_timestamps_rejects_invalid_strings(spark, text):
    with pytest.raises(SparkRuntimeException, match="Not a time of the form"):
        steps.retype_timestamps(raw(spark, {"remarks": text}), ["remarks"]).collect()


def test_parses_coordinates(spark):
    cases = {
        ("39.05", "-77.1"): (39.05, -77.1),
        (" +3.9e1 ", ".5"): (39.0, 0.5),
        ("0", "0.0"): (None, None),
        ("-0.0", "0e0"): (None, None),
        ("0", "-77.1"): (0.0, -77.1),
        ("0", "bad"): (0.0, None),
        ("999", "1d"): (999.0, None),
        ("-inf", "0x1p5"): (float("-inf"), None),
        ("NAN", "39,5"): (None, None),
    }
    rows = [{"latitude": lat, "longitude": lon} for lat, lon in cases]
    assert cleaned(spark, rows, "latitude", "longitude") == list(cases.values())


def test_city_is_filled_trimmed_and_title_cased_but_state_only_filled(spark):
    cases = {
        None: "Unknown",
        "N/A": "Unknown",
        "  ": "",
        "\t SILVER SPRING\xa0\n": "Silver Spring",
        "silver  spring": "Silver  Spring",
        "prince george's": "Prince George'S",
        "WINSTON-SALEM": "Winston-Salem",
        "3rd ward": "3Rd Ward",
        "McLean": "Mclean",
        "éLVAR PEÑA": "Élvar Peña",
    }
    actual = cleaned(
        spark, [{"city": text, "state": text} for text in cases], "city", "state"
    )
    assert actual == [
        (city, "MD" if city == "Unknown" else text) for text, city in cases.items()
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("abZ éÑßǆǅяЖ路🚓'-.1_\t\n\x1c\x85\xa0　​", max_size=12), min_size=40
    )
)
def test_strip_and_title_case_match_python(spark, texts):
    raw_df = raw(spark, *({"city": text} for text in texts))
    actual = collect_sorted(
        steps.title_case(steps.strip_text(raw_df, ["city"]), ["city"]), "row_no", "city"
    )
    assert [city for _, city in actual] == [text.strip().title() for text in texts]


def test_only_exact_missing_tokens_become_null(spark):
    non_missing = ["na", " NA", "NONE", "Null", " "]
    actual = cleaned(
        spark,
        [{"remarks": text} for text in ["", *MISSING_TOKENS, *non_missing]],
        "remarks",
    )
    assert [text for (text,) in actual] == [None] * 19 + non_missing


def test_date_valid_uses_second_precision_and_is_never_null(spark):
    cases = {
        ("2020-01-01 10:00:00", "2020-01-01 10:00:00"): True,
        ("2020-01-01 10:00:00.900", "2020-01-01 10:00:00.100"): True,
        ("2020-01-01 10:00:00", "2020-01-01 09:59:59"): False,
        ("2020-01-01 10:00:00", None): False,
        (None, None): False,
    }
    rows = [{"start_date_time": start, "end_date_time": end} for start, end in cases]
    assert [valid for (valid,) in cleaned(spark, rows, "date_valid")] == list(
        cases.values()
    )


def test_deduplication_keeps_entire_first_row_and_treats_null_ids_as_one_key(spark):
    ids = ["7", None, "007", "7", "N/A", "007"]
    raw_df = raw(
        spark, *({"incident_id": key, "place": "x" * i} for i, key in enumerate(ids))
    )
    shuffled_df = raw_df.orderBy("row_no", ascending=False).repartition(3)
    assert collect_sorted(clean_incidents(shuffled_df), "row_no", "place") == [
        (1, None),
        (2, "x"),
        (3, "xx"),
    ]
    assert collect_sorted(get_latest_records(shuffled_df), "row_no") == [(4,), (6,)]
    audit_counts = dict(collect_sorted(audit_cleaning(shuffled_df)))
    assert (audit_counts["input"], audit_counts["duplicate"]) == (6, 3)


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(
        InputError, match="absent from the raw incidents: city, latitude"
    ):
        clean_incidents(raw(spark).drop("city", "latitude"))


def test_rejects_export_file_missing_required_column(spark, tmp_path):
    raw(spark, {}).drop("state", "remarks").write.parquet(
        table_path(tmp_path, "incident_export")
    )
    with pytest.raises(InputError, match=r"incident_export.parquet: state\."):
        queries.clean_incidents(spark, str(tmp_path))


def test_optional_columns_are_added_and_unknown_columns_pass_through(spark):
    raw_df = raw(spark, {"place": " K9 "}).withColumnRenamed("place", "unit.name")
    assert collect_sorted(clean_incidents(raw_df), "unit.name", "place") == [
        (" K9 ", None)
    ]
