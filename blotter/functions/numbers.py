"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)


def parse_number(text: str) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    The regex rejects Java literals that a plain cast accepts, such as ``7f`` or ``0x1p5``.
    """
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    )


def floor_div_sql(dividend: str, divisor: int) -> str:
    """Return SQL for exact integer floor division; SQL's ``DIV`` truncates towards zero."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) DIV {divisor})"
