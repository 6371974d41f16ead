"""Edge-case variants of the sample tables, with hot keys, ties and unusual values throughout.

All values here, including the malformed ones, are synthetic test data.
"""

from tests.support import HEADER


def _mutate_rows_sql(source: str, key: str, one_in_n: int, **columns: str) -> str:
    """Build SQL mutating about 1/``one_in_n`` of ``source`` rows; ``pick`` is a pseudorandom int."""
    replacements = ", ".join(
        f"if(chosen, {value}, {name}) AS {name}" for name, value in columns.items()
    )
    salt = "".join(columns)
    return f"""
        SELECT * EXCLUDE (chosen, pick) REPLACE ({replacements})
        FROM (SELECT *, md5_number({key} || '{salt}') % {one_in_n} = 0 AS chosen,
                     (md5_number('{salt}' || {key}) % 1000003)::INT AS pick
              FROM ({source}))"""


def _random_choice_sql(*values: str, kind: str = "VARCHAR", turn: int = 1) -> str:
    return f"[{', '.join(f'({v})::{kind}' for v in values)}][1 + pick // {turn} % {len(values)}]"


def _table(name: str, key: str, *mutations: tuple[int, dict]) -> str:
    source = f"FROM {name}"
    for one_in_n, columns in mutations:
        source = _mutate_rows_sql(source, key, one_in_n, **columns)
    return source


_HOT_ID = "'999999999'"
_HOT_CITY = "'Tarvel Springs'"
_EDGE_CASE_CITY = _random_choice_sql(
    "''",
    "'Tarvel'",
    "'Tarvel#'",
    "'Tarvel%23'",
    "'Tarvel Springs!'",
    "'Tarvel 🚓prings'",
    "'tarvel springs'",
    r"'Back\slash'",
    "'A'",
    turn=7,
)
_EDGE_CASE_ID = _random_choice_sql("NULL", "''", "'none'", "'#'", "'=a'", turn=61)
_EDGE_CASE_TIMES = (
    "NULL",
    "'2020-03-08 02:30:00'",
    "'2020-11-01 01:30:00'",
    "'1969-12-31 23:59:59.5'",
    "'1970-01-01'",
    "'2020-06-01'",
    "'2020-06-01 00:15:00'",
    "'2020-06-01 00:30:00.000001'",
    "'2020-06-04 00:30:00.000001'",
    "'2020-06-08'",
    "'2020-06-08 00:00:00.000001'",
)
_EDGE_CASE_START = _random_choice_sql(*_EDGE_CASE_TIMES, kind="TIMESTAMP")
_EDGE_CASE_END = _random_choice_sql(*_EDGE_CASE_TIMES, kind="TIMESTAMP", turn=11)
_EDGE_CASE_NAME = _random_choice_sql(
    "NULL",
    "''",
    "'  '",
    "'RIÑA 100%'",
    "'C_RD  fraud'",
    "'d.u.i'",
    "'🚓 run'",
    "e'theft\\n'",
)
_EDGE_CASE_TIME_TEXT = _random_choice_sql(
    "'03/08/2020 02:30:00 AM'",
    "'2020-11-01T01:30:00.999999999'",
    "'2/29/2023'",
    "'2/29/2024'",
    "'12/31/2021 12:59:59 PM'",
    "'1/1/2021 12:00:00 AM'",
    "'1/1/2021 24:00'",
    "'2021-1-1'",
    "' '",
)
_EDGE_CASE_NUMBERS = (
    "'0'",
    "'-0.0'",
    "' 0e5 '",
    "'inf'",
    "'-Infinity'",
    "'.5'",
    "'5.'",
    "'1_0'",
    "'7d'",
)
_EDGE_CASE_FILE = (
    f'\n{HEADER}\n \n#1,,,,"",NA\n\n"2"\r\n3,,,,,,,,,,,,\n'
    '4,,,,,"  ", md ,,,\\,"a""b","x\r\n\n,""y"""'
)

EDGE_CASE_TABLES = {
    "crime_incidents": _table(
        "crime_incidents",
        "record_no",
        (
            3,
            dict(
                incident_id=_HOT_ID,
                city=_HOT_CITY,
                block_address="'1 BLK BUSY ST'",
                latitude="39.05 + pick % 7 * 0.001",
                longitude="-78.02",
            ),
        ),
        (6, dict(start_ts="start_ts + to_microseconds(pick)")),
        (
            20,
            dict(
                start_ts=_EDGE_CASE_START,
                end_ts=f"{_EDGE_CASE_START} + to_minutes(pick % 30000)",
            ),
        ),
        (
            25,
            dict(
                city=_EDGE_CASE_CITY,
                incident_id=_EDGE_CASE_ID,
                start_ts=_EDGE_CASE_START,
                end_ts="NULL",
            ),
        ),
        (8, dict(incident_id="NULL")),
        (
            30,
            dict(
                crime_name1=_EDGE_CASE_NAME,
                place="''",
                block_address="''",
                dispatch_ts=_EDGE_CASE_END,
            ),
        ),
        (
            60,
            dict(
                latitude=_random_choice_sql(
                    "90",
                    "89.9995",
                    "-90",
                    "'-0.0'",
                    "0",
                    "'nan'",
                    "90.1",
                    kind="DOUBLE",
                ),
                longitude=_random_choice_sql(
                    "180", "-180", "179.9995", "0", "'inf'", kind="DOUBLE", turn=7
                ),
                start_ts=_random_choice_sql(
                    *_EDGE_CASE_TIMES[5:], kind="TIMESTAMP", turn=35
                ),
            ),
        ),
    ),
    "incident_export": _table(
        "incident_export",
        "row_no",
        (3, dict(incident_id=_HOT_ID, city="'TARVEL SPRINGS'")),
        (
            4,
            dict(
                start_date_time="'1/2/2021'",
                end_date_time="NULL",
                crime_name1="'Arson'",
            ),
        ),
        (
            12,
            dict(
                incident_id=_random_choice_sql("'0'", "'it''s unknown'", "'N/A'", "' '")
            ),
        ),
        (15, dict(start_date_time=_EDGE_CASE_TIME_TEXT, city=_EDGE_CASE_CITY)),
        (
            15,
            dict(
                latitude=_random_choice_sql(*_EDGE_CASE_NUMBERS),
                longitude=_random_choice_sql(*_EDGE_CASE_NUMBERS, turn=9),
            ),
        ),
        (
            30,
            dict(
                crime_name1=_EDGE_CASE_NAME,
                remarks="e'one\\r\\ntwo\\rthree \"four\", \\\\'",
            ),
        ),
        (3, dict(batch_no="20")),
        (50, dict(row_no="-row_no", batch_no="1000000 * (pick % 3)")),
    ),
    "export_files": f"""
        FROM export_files
        UNION ALL SELECT file_no + 1, file_name, csv_text FROM export_files WHERE file_no % 3 = 0
        UNION ALL VALUES
            (-2, 'blank.csv', e'\\n\\r\\n'),
            (-1, 'mark.csv', chr(65279)),
            (1, 'one.csv', 'Incident ID'),
            (2, 'odd.csv', '{_EDGE_CASE_FILE}')""",
    "severity_reviews": _table(
        "severity_reviews",
        "review_id",
        (2, dict(incident_id=_HOT_ID)),
        (3, dict(reviewed_at="date_trunc('day', reviewed_at) + INTERVAL 3 HOUR")),
    ),
    "lookup_requests": _table(
        "lookup_requests",
        "lookup_id",
        (
            2,
            dict(
                city=_EDGE_CASE_CITY,
                incident_id=_EDGE_CASE_ID,
                start_ts=_EDGE_CASE_START,
            ),
        ),
        (4, dict(city=_HOT_CITY, start_ts=_EDGE_CASE_START, incident_id=_HOT_ID)),
    ),
    "range_requests": _table(
        "range_requests",
        "range_id",
        (2, dict(city=_HOT_CITY)),
        (4, dict(from_ts="from_ts", city=_EDGE_CASE_CITY)),
        (2, dict(from_ts=_EDGE_CASE_START, to_ts=_EDGE_CASE_END)),
    ),
    "cities": """
        FROM cities
        UNION ALL SELECT * REPLACE (city || 's' AS city) FROM cities WHERE city < 'C'
        UNION ALL VALUES ('A', 'Unassigned', 1, 0, 180), ('Tarvel#', 'Far', -5, NULL, 0)""",
    "shifts": """FROM (VALUES ('early', 0, 10), ('long', 6, 30), ('reversed', 22, 6))
        AS shifts(shift, from_hour, to_hour)""",
    "targets": "FROM targets WHERE severity <> 'MINOR'",
    "severity_rules": """
        FROM severity_rules
        UNION ALL VALUES (101, 'idle', 1, 'NEVER', NULL), (102, 'short', 2, 'UNKNOWN', 'E'),
                         (103, 'short', 1, 'CAR', '🚓'), (104, 'short', 3, 'PAIR', 'au')""",
    "analysis_version": _table(
        "analysis_version",
        "version_id",
        (
            3,
            dict(
                created_at="TIMESTAMP '2017-12-01 03:00:00' + to_days(pick % 8 * 200)"
            ),
        ),
    ),
}
