"""Edge-case tests for each job, using small tables with hand-computed expected results."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from blotter.jobs import discover_jobs
from blotter.sources.tables import table_path
from tests.support import HEADER, at, table, collect_sorted

MONDAY = at("2021-01-04")
CITIES = [
    {
        "city": "Kelm",
        "district": "West",
        "population": 100,
        "centre_lat": 39,
        "centre_lon": -77,
    },
    {"city": "Orn", "district": "East", "population": 200},
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a data directory containing only the given tables."""

    def run_job(
        job_name: str, incidents: list[dict] | None = None, **tables
    ) -> list[tuple]:
        for table_name, rows in {
            "crime_incidents": incidents,
            "cities": CITIES,
            **tables,
        }.items():
            pq.write_table(
                table(spark, table_name, rows or []).toArrow(),
                table_path(tmp_path, table_name),
            )
        return collect_sorted(discover_jobs()[job_name](spark, str(tmp_path)))

    return run_job


def after(**offset):
    return MONDAY + timedelta(**offset)


def make_rows_with_start_times(*start_times: str, **extra_fields) -> list[dict]:
    return [{"start_ts": at(start_time), **extra_fields} for start_time in start_times]


def offences(*names: str | None, **extra_fields) -> list[dict]:
    return [{"crime_name1": name, **extra_fields} for name in names]


def test_monthly_trend_compares_with_previous_calendar_month(run):
    rows = make_rows_with_start_times(
        "2020-12-01", "2020-12-31 23:59:59", "2021-01-01", "2021-03-01"
    )
    assert run(
        "monthly_trend",
        [*rows, {}, *make_rows_with_start_times("2021-02-01", city="Unlisted")],
    ) == [
        ("West", date(2020, 12, 1), 2, 2),
        ("West", date(2021, 1, 1), 1, -1),
        ("West", date(2021, 3, 1), 1, 1),
    ]


def test_shifts_allow_overlaps_and_gaps_and_exclude_end_hour(run):
    shifts = [
        {"shift": "A", "from_hour": 2, "to_hour": 8},
        {"shift": "B", "from_hour": 7, "to_hour": 9},
    ]
    monday_rows = make_rows_with_start_times(
        "2021-01-04 07:59:59", "2021-01-04 08:00", "2021-01-04 09:00"
    )
    sunday_rows = make_rows_with_start_times("2021-03-14 02:30", crime_name1="Murder")
    assert run("shift_profile", [*monday_rows, *sunday_rows, {}], shifts=shifts) == [
        (1, "A", 1, 0),
        (1, "B", 2, 0),
        (7, "A", 1, 1),
    ]


def test_dispatch_delay_handles_even_count_and_delay_equal_to_target(run):
    rows = [
        {"start_ts": MONDAY, "dispatch_ts": after(seconds=s)}
        for s in (-1, 0, 60, 61, 279)
    ]
    row_without_target = {
        "start_ts": MONDAY,
        "dispatch_ts": MONDAY,
        "crime_name1": "Theft",
    }
    targets = [{"severity": "UNKNOWN", "target_seconds": 60}]
    assert run("dispatch_delay", [*rows, row_without_target, {}], targets=targets) == [
        ("UNKNOWN", 4, 100.0, 60.5, 2)
    ]


def test_high_rate_cities_strictly_exceed_pooled_rate(run):
    cities = [
        *CITIES,
        {"city": "Quiet", "district": "East", "population": 100},
        {"city": "Void", "district": "East", "population": 0},
    ]
    rows = [
        {"city": city} for city in ("Kelm", "Kelm", "Orn", "Orn", "Void", "Unlisted")
    ]
    assert run("high_rate_cities", rows, cities=cities) == [("Kelm", 2, 20.0)]


def test_hotspots_floor_coordinates_and_break_ties_by_lowest_cell(run):
    points = [
        (90, 180),
        (90, 180),
        (-0.001, 0.001),
        (-0.001, -0.001),
        (1, 1),
        *[(91, 0)] * 3,
    ]
    assert run(
        "geo_hotspots", [{"latitude": lat, "longitude": lon} for lat, lon in points]
    ) == [("West", -1, -1, 1, 2), ("West", -1, 0, 1, 3), ("West", 9_000, 18_000, 2, 1)]


def test_key_skew_uses_mean_of_non_empty_buckets(run):
    # The MD5 hash of "none" starts with 3, and the hash of "a" starts with 0.
    rows = [
        {},
        {},
        {"incident_id": "none"},
        *make_rows_with_start_times("2021-01-31", incident_id="a"),
    ]
    assert run("rowkey_skew", rows) == [
        ("city", "Kelm", 4, 1.0),
        ("month", "2021-01", 1, 0.5),
        ("month", "none", 3, 1.5),
        ("salt", "0", 1, 0.5),
        ("salt", "3", 3, 1.5),
    ]


def test_cube_distinguishes_null_values_from_totals(run):
    rows = [{"block_address": "1"}, {"block_address": "1", "place": "Shop"}, {}]
    cube = run("dashboard_cube", [*rows, {"city": "Unlisted", "block_address": "1"}])
    assert [row for row in cube if row[0] in (7, 14, 15)] == [
        (7, "Unassigned", None, None, None, 1, 1),
        (7, "West", None, None, None, 3, 1),
        (14, None, None, None, None, 3, 2),
        (14, None, None, None, "Shop", 1, 1),
        (15, None, None, None, None, 4, 2),
    ]


def test_risk_is_distributed_across_week_boundary_and_full_weeks(run):
    actual = run(
        "hour_of_week_risk",
        [
            {"start_ts": after(minutes=-15), "end_ts": after(hours=1)},
            {"start_ts": MONDAY, "end_ts": MONDAY},
            {"start_ts": MONDAY, "end_ts": after(seconds=-1)},
            {
                "start_ts": after(minutes=10),
                "end_ts": after(weeks=2, minutes=10),
                "crime_name1": "DUI",
            },
        ],
    )
    assert [row[3] for row in actual[:168]] == approx([1 / 168] * 168)
    assert actual[168:] == [
        ("UNKNOWN", 1, 0, approx(1.8)),
        ("UNKNOWN", 7, 23, approx(0.2)),
    ]


def test_spike_is_strictly_above_three_standard_deviations(run):
    # Two incidents per day on half of the 28 days give a mean and standard deviation of 1.
    day_offsets = [-29, *[*range(-28, -16), -7, -6] * 2, 0, 0, 0, 0]
    rows = [
        {"city": city, "start_ts": after(days=day)}
        for city in "AB"
        for day in day_offsets
    ]
    actual = run("rolling_city_counts", [*rows, {"city": "B", "start_ts": MONDAY}])
    assert [row[2:] for row in actual if row[1] == MONDAY.date()] == [
        (4, 6, 1.0, 1.0, False),
        (5, 7, 1.0, 1.0, True),
    ]
    assert actual[0][2:] == (1, 1, 0.0, 0.0, False)


def test_open_incidents_span_months_and_exclude_end_time(run):
    intervals = [(-10, 5), (0, 1), (1, 2), (1, 1)]
    rows = [
        {"start_ts": after(days=start), "end_ts": after(days=end)}
        for start, end in intervals
    ]
    assert run("peak_open_incidents", rows) == [
        ("West", date(2020, 12, 1), 1, after(days=-10)),
        ("West", date(2021, 1, 1), 2, MONDAY),
    ]


def test_thirty_day_repeat_window_is_inclusive(run):
    start_times = [
        MONDAY,
        MONDAY,
        after(days=30),
        after(days=60, seconds=1),
        after(days=200),
    ]
    rows = [
        {"block_address": "1", "start_ts": start_time} for start_time in start_times
    ]
    assert run("repeat_addresses", [*rows, rows[0] | {"city": "Orn"}]) == [
        ("Kelm", "1", 5, MONDAY, after(days=200), 2, 30 * 86_400 + 0.5)
    ]


def test_duplicate_reports_use_fifteen_minute_session_gap_and_require_two_distinct_ids(
    run,
):
    reports = [
        (0, "a", "Car theft"),
        (900, None, "CARTHEFT"),
        (1_800, "b", " car theft"),
    ]
    reports += [
        (2_701, "c", "Car theft"),
        (2_702, "c", "Car theft"),
        (2_703, None, "Car theft"),
    ]
    rows = [
        {
            "block_address": "1",
            "start_ts": after(seconds=s),
            "incident_id": key,
            "crime_name1": name,
        }
        for s, key, name in reports
    ]
    assert run("double_reports", rows) == [
        (1, "a", 1, 3),
        (2, None, 1, 3),
        (3, "b", 1, 3),
    ]


def test_density_counts_neighbours_within_500_metres(run):
    # The centres of vertically adjacent grid cells are 222.4 metres apart.
    neighbour_weight = (1 - (222.4 / 500) ** 2) ** 2
    rows = [
        {"latitude": lat, "longitude": 0.001} for lat in (0.001, 0.001, -0.001, 0.007)
    ]
    assert run("density_heatmap", rows) == [
        (-1, 0, 1, approx(1 + 2 * neighbour_weight, rel=1e-3)),
        (0, 0, 2, approx(2 + neighbour_weight, rel=1e-3)),
        (3, 0, 1, approx(1)),
    ]


def test_custom_rules_match_keywords_literally_and_prefer_lowest_tier_and_id(run):
    rules = [
        {"rule_set": "s", "tier": tier, "severity": severity, "keyword": keyword}
        for tier, severity, keyword in [
            (2, "LATE", "theft"),
            (1, "FIRST", "É"),
            (1, "SECOND", "caf"),
            (0, "NEVER", "%"),
            (0, "NEVER", ""),
            (0, "NEVER", None),
            (0, "NEVER", "theft "),
        ]
    ]
    rows = offences("Café theft", "THEFT", None)
    assert run("custom_severity_rules", rows, severity_rules=rules) == [
        ("s", "MODERATE", "FIRST", 1),
        ("s", "MODERATE", "LATE", 1),
        ("s", "UNKNOWN", "UNKNOWN", 1),
    ]


def test_words_count_once_per_offence_name_and_ties_break_alphabetically(run):
    rows = offences("Mail-mail2fraud", " MAIL", "Mail theft", "Ärger", None)
    assert run("unclassified_offence_words", rows) == [
        ("fraud", 1, 0, "mail-mail2fraud"),
        ("mail", 2, 1, " mail"),
        ("ärger", 1, 0, "ärger"),
    ]


def test_reviews_are_deduplicated_and_latest_verdict_breaks_ties(run):
    verdicts = [(1, "a", 0, "SEVERE"), (1, "a", 0, "SEVERE"), (2, "a", 1, "MINOR")]
    verdicts += [(3, "b", 0, "SEVERE"), (4, "b", 0, "MINOR"), (5, "b", 9, None)]
    verdicts += [(6, None, 0, "MINOR")]
    reviews = [
        {
            "review_id": review_id,
            "incident_id": key,
            "reviewed_at": after(days=day),
            "verdict": v,
        }
        for review_id, key, day, v in verdicts
    ]
    rows = [
        *offences("DUI", "DUI", "Theft", incident_id="a"),
        *offences("DUI", incident_id="b"),
        {},
    ]
    assert run("severity_review_agreement", rows, severity_reviews=reviews) == [
        ("MINOR", "MINOR", 3, 0.75),
        ("MINOR", "MODERATE", 1, 0.25),
    ]


def test_top_offences_are_limited_to_five_but_shares_use_all_offences(run):
    rows = [
        *offences("Z  z", " z Z", "z z", *"edcba", " ", None),
        *offences("a", "a", city="Orn"),
    ]
    assert run("top_offences_by_city", rows) == [
        ("Kelm", 1, "z z", 3, 0.375, approx(1.25)),
        ("Kelm", 2, "a", 1, 0.125, approx(0.125 / 0.3)),
        *[
            ("Kelm", rank, name, 1, 0.125, approx(1.25))
            for rank, name in zip((3, 4, 5), "bcd")
        ],
        ("Orn", 1, "a", 2, 1.0, approx(1 / 0.3)),
    ]


def test_csv_file_check_counts_records_not_lines(run):
    accepted_csv = f'{HEADER}\r\n"a\nb"\r\n\r\n{"," * 11}\r\n{"," * 12}'
    files = [
        {"csv_text": text}
        for text in (accepted_csv, "\n", "City,State\n1,2\n", accepted_csv)
    ]
    assert run("csv_file_check", export_files=files) == [
        (1, "accepted", 0, 3, 1, 1, None),
        (2, "empty", 8, 0, 0, 0, None),
        (3, "rejected", 6, 1, 0, 0, None),
        (4, "accepted", 0, 3, 1, 1, 1),
    ]


def test_values_equal_after_cleaning_count_as_one_variant(run):
    export = [
        {
            "incident_id": "N/A",
            "city": "KELM ",
            "start_date_time": "1/2/2020",
            "place": "Shop",
        },
        {"city": "kelm", "start_date_time": "2020-01-02"},
        *offences("Murder", "Theft"),
        {"incident_id": "alone"},
    ]
    assert run("duplicate_conflicts", incident_export=export) == [
        (None, 4, 1, 3, "UNKNOWN", "SEVERE")
    ]


def test_reconciliation_compares_each_stored_row_and_never_matches_null_keys(run):
    rows = [
        {"incident_id": "1"},
        {"incident_id": "1", "latitude": 1.0, "crime_name1": "DUI"},
        {},
    ]
    export = [
        {"incident_id": "1", "city": "KELM", "place": "Shop"},
        {"incident_id": "1"},
        {},
    ]
    assert run("export_reconciliation", rows, incident_export=export) == [
        (None, 3, None, "new", None),
        (1, 1, "1", "same", None),
        (2, 1, "1", "changed", "crime_name1,latitude"),
        (3, None, None, "stored_only", None),
    ]


def test_only_coordinates_with_a_single_swap_or_sign_error_are_repaired(run):
    points = [(39, -77), (-77, 39), (-39, -77), (39, 77), (-39, 77), (39.3, 77)]
    assert run(
        "coordinate_repair",
        [{"latitude": lat, "longitude": lon} for lat, lon in points],
    ) == [
        (record_no, "Kelm", error_type, 39.0, -77.0, 0.0)
        for record_no, error_type in [
            (2, "swapped"),
            (3, "latitude_sign"),
            (4, "longitude_sign"),
        ]
    ]


def test_reverting_to_earlier_values_creates_new_revision(run):
    export = [
        {
            "incident_id": "1",
            "city": city,
            "received_at": after(days=day),
            "place": str(day),
        }
        for day, city in enumerate(["a", "A", "B", "a"])
    ]
    assert run("incident_history", incident_export=[*export, {}]) == [
        ("1", 1, 1, MONDAY, after(days=2), None, None, None, "A", 2),
        ("1", 2, 3, after(days=2), after(days=3), None, None, None, "B", 1),
        ("1", 3, 4, after(days=3), None, None, None, None, "A", 1),
    ]


def test_version_includes_rows_loaded_exactly_at_creation_time(run):
    versions = [
        {"version_id": v, "created_at": after(days=d)}
        for v, d in [(9, 2), (1, -1), (4, 0), (5, 0)]
    ]
    rows = [
        {"loaded_at": time} for time in (MONDAY, after(microseconds=1), after(days=3))
    ]
    assert run("counts_by_version", rows, analysis_version=versions) == [
        (4, "West", "UNKNOWN", 1, 1),
        (5, "West", "UNKNOWN", 1, 0),
        (9, "West", "UNKNOWN", 2, 1),
    ]


def test_version_diff_spans_latest_ten_versions(run):
    versions = [
        {"version_id": 2 * day, "created_at": after(days=day)} for day in range(11)
    ]
    rows = [{"loaded_at": after(days=day)} for day in (1, 2, 10, 11)]
    assert run("version_diff", [*rows, {"city": "Orn"}], analysis_version=versions) == [
        ("Kelm", None, "UNKNOWN", 2, 20, 1, 3)
    ]
    assert run("version_diff", rows, analysis_version=versions[:1]) == []


def test_reporting_lag_thresholds_are_inclusive(run):
    load_times = [
        after(seconds=-1),
        after(days=1),
        after(days=1, seconds=1),
        after(days=30),
        after(days=366),
    ]
    assert run(
        "reporting_lag",
        [{"start_ts": MONDAY, "loaded_at": time} for time in load_times],
    ) == [(date(2021, 1, 1), 4, 0.25, 0.5, 0.75, 0.75)]


def test_frequent_address_threshold_of_one_in_a_thousand_is_inclusive(run):
    addresses = [*["busy"] * 3, *map(str, range(2_997)), *[None] * 500]
    assert run("frequent_addresses", [{"block_address": a} for a in addresses]) == [
        ("Kelm", "busy", 3)
    ]


def test_date_format_is_inferred_from_valid_calendar_dates(run):
    start_times = [
        "13.1.2020",
        "1.2.2020 x",
        "29.2.2021",
        "1/2/2020",
        "2020-1-2T",
        "0000-01-02",
    ]
    start_times += ["1/2-2020", " 1/2/2020", "1/2/2020x", "1/2/2020\n", "N/A"]
    export = [
        *({"start_date_time": text} for text in start_times),
        {"end_date_time": "1/2/20"},
    ]
    assert run("detect_date_formats", incident_export=export) == [
        (1, "end_date_time", "/", 1, None, 0, False),
        (1, "start_date_time", None, 4, None, 0, False),
        (1, "start_date_time", "-", 2, "YMD", 1, False),
        (1, "start_date_time", ".", 3, "DMY", 2, False),
        (1, "start_date_time", "/", 1, "MDY", 1, True),
    ]


def test_trend_is_significant_when_half_of_the_months_increase(run):
    # Six months gain one incident per year, each with variance 4 * 3 * 13 / 18. The rest are ties.
    rising_dates = [
        f"{2018 + n}-0{month}-01"
        for month in range(1, 7)
        for n in range(4)
        for _ in range(n)
    ]
    assert run(
        "city_trend_significance",
        make_rows_with_start_times(*rising_dates, "2017-12-31", "2022-01-01"),
    ) == [
        ("Kelm", 36, 0.5, 36, approx(35 / math.sqrt(52)), "rising"),
        ("Orn", 0, 0.0, 0, 0.0, "unclear"),
    ]
