"""Infer each batch's date formats from its values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleaning.incidents import TIME_COLUMNS
from blotter.cleaning.steps import null_missing_values

# Indices of the year, month and day among a date's three numbers. Ties go to the first entry.
FIELD_ORDERS = {"MDY": (2, 0, 1), "DMY": (2, 1, 0), "YMD": (0, 1, 2)}

_DATE_PATTERN = r"\A\d++([/.-])\d++\1\d++(?=[ T]|\z)"


def detect_date_formats(raw: DataFrame) -> DataFrame:
    """Find the ``field_order`` that parses the most dates per batch, time column and ``separator``.

    Values that do not start with a date have a null separator, and missing values are not counted.
    The order is null if no date parses, and is flagged ``ambiguous`` if another order ties with it.
    """
    values = (
        null_missing_values(raw, list(TIME_COLUMNS))
        .unpivot("batch_no", list(TIME_COLUMNS), "column_name", "value")
        .dropna(subset="value")
        .withColumn("date", F.expr(f"regexp_extract(value, r'{_DATE_PATTERN}', 0)"))
        .withColumn("numbers", F.split("date", r"\D"))
        .withColumn("separator", F.expr(r"regexp_substr(date, r'\D')"))
    )
    parsed_counts = [
        F.count_if(F.expr(_is_valid_date_sql(*indices)))
        for indices in FIELD_ORDERS.values()
    ]
    counts = values.groupBy("batch_no", "column_name", "separator").agg(
        F.expr("count(*) AS input_values"), F.array(*parsed_counts).alias("read")
    )
    best_order = F.element_at(
        F.lit(list(FIELD_ORDERS)), F.expr("int(array_position(read, most))")
    )
    return counts.withColumn("most", F.array_max("read")).select(
        "batch_no",
        "column_name",
        "separator",
        "input_values",
        F.when(F.col("most") > 0, best_order).alias("field_order"),
        F.expr("most AS readable_values"),
        F.expr("most > 0 AND size(filter(read, n -> n = most)) > 1 AS ambiguous"),
    )


def _is_valid_date_sql(*indices: int) -> str:
    ymd_sql = " || '-' || ".join(f"get(numbers, {index})" for index in indices)
    return rf"""({ymd_sql}) RLIKE r'\A(?!0000)\d{{4}}-\d\d?-\d\d?\z'
        AND try_cast({ymd_sql} AS DATE) IS NOT NULL"""
