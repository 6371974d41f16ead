"""String expressions for missing values, whitespace, casing and offence name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value placeholders written by spreadsheets, databases and DataFrame libraries.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace and the four ASCII separators: the characters that ``str.strip`` removes.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_CASED_CHAR_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def literal_sql(value: str) -> str:
    """Quote a Python string as an SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name_sql(name: str) -> str:
    """Quote a column, table or database identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing_sql(text: str) -> str:
    """Return SQL that nulls empty strings and exact missing-value tokens, keeping other values."""
    tokens = ", ".join(literal_sql(token) for token in ("", *MISSING_TOKENS))
    return f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END"


def strip_space(text: str) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.expr(
        rf"regexp_replace({text}, r'\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"
    )


def capitalise_runs(text: str) -> Column:
    """Capitalise each run of cased letters as ``str.title`` does: ``O'Hara``, ``4Th Street``.

    ``initcap`` splits words only on spaces, so a temporary space is inserted before each run.
    """
    spaced_sql = f"regexp_replace({text}, r'{_CASED_CHAR_PATTERN}++', ' $0')"
    return F.expr(
        f"regexp_replace(initcap({spaced_sql}), r' (?={_CASED_CHAR_PATTERN})', '')"
    )


def normalise_offence_name(name: str = "crime_name1") -> Column:
    """Lowercase and trim an offence name and collapse repeated spaces; return null if empty."""
    return F.expr(f"nullif(trim(regexp_replace(lower({name}), '  +', ' ')), '')")
