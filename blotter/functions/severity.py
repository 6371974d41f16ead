"""Keyword-based severity classification of offence names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import literal_sql

Tiers = Mapping[str, Sequence[str]]

UNKNOWN = "UNKNOWN"

# Default keywords for each severity tier, from highest to lowest.
DEFAULT_TIERS: Tiers = {
    "SEVERE": (
        "homicide",
        "murder",
        "manslaughter",
        "rape",
        "sexual assault",
        "robbery",
        "armed robbery",
        "aggravated assault",
        "kidnapping",
        "abduction",
    ),
    "MODERATE": (
        "burglary",
        "theft",
        "larceny",
        "auto theft",
        "motor vehicle theft",
        "arson",
        "vandalism",
        "criminal mischief",
        "drug",
        "narcotic",
        "weapon",
    ),
    "MINOR": (
        "trespassing",
        "disorderly conduct",
        "loitering",
        "public intoxication",
        "traffic",
        "driving under the influence",
        "dui",
        "misdemeanor",
    ),
}

SEVERITIES = (*DEFAULT_TIERS, UNKNOWN)


def severity_sql(offence_name: str, tiers: Tiers = DEFAULT_TIERS) -> str:
    """Return SQL for the first tier with a case-insensitive keyword match, else ``UNKNOWN``.

    Keywords match as substrings, even inside words. A null name matches nothing.
    """
    when_clauses = []
    for label, keywords in tiers.items():
        conditions = [
            f"contains(lower({offence_name}), {literal_sql(keyword.lower())})"
            for keyword in keywords
            if keyword
        ]
        if conditions:
            when_clauses.append(
                f"WHEN {' OR '.join(conditions)} THEN {literal_sql(label)}"
            )
    return (
        f"CASE {' '.join(when_clauses)} ELSE '{UNKNOWN}' END"
        if when_clauses
        else f"'{UNKNOWN}'"
    )


def severity(offence_name: str = "crime_name1", tiers: Tiers = DEFAULT_TIERS) -> Column:
    """Return the ``severity_sql`` label as a column named ``severity``."""
    return F.expr(severity_sql(offence_name, tiers)).alias("severity")


def severity_rank(label: str = "severity") -> Column:
    """Rank a built-in severity label from 1 (most severe) to 4 (``UNKNOWN``)."""
    return F.expr(f"find_in_set({label}, '{','.join(SEVERITIES)}')")
