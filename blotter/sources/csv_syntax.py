"""Spark SQL expressions for parsing and formatting CSV records and fields.

Spark's CSV reader assumes one column order for all files, does not expose a record's field count,
and cannot split files with multiline fields. Deliveries need all three, so they are read as text
and parsed here.

Lines end in LF or CRLF. A quote is special only at the start of a field; a quoted field may contain
commas, line breaks and doubled quotes. Backslashes and spaces are treated literally.
"""

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\r?\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_FIELD_AND_COMMA_PATTERN = rf'\G((?:{_OPEN_QUOTE_PATTERN}")?+[^,]*+),'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def records_sql(text: str) -> str:
    """Build SQL to split a file into records, header first, dropping empty lines and any BOM."""
    return f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 1)"


def fields_sql(record: str) -> str:
    """Build SQL to split a record into fields, preserving their quotes."""
    return f"""IF(contains({record}, '"'),
        regexp_extract_all({record} || ',', r'{_FIELD_AND_COMMA_PATTERN}', 1), split({record}, ','))"""


def unquote_sql(field: str) -> str:
    """Build SQL to strip a field's enclosing quotes and unescape the doubled quotes inside."""
    return f"""IF(startswith({field}, '"') AND endswith({field}, '"'),
        replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def values_sql(record: str) -> str:
    """Build SQL to parse a record into unquoted values, such as a header's column names."""
    return f"transform({fields_sql(record)}, field -> {unquote_sql('field')})"


def field_sql(value: str) -> str:
    """Build SQL to format a value as a CSV field, quoted only if needed. Null becomes empty."""
    needs_quotes = " OR ".join(
        f"contains({value}, '{c}')" for c in (",", '"', r"\r", r"\n")
    )
    quoted = f"""'"' || replace({value}, '"', '""') || '"'"""
    return f"IF({needs_quotes}, {quoted}, coalesce({value}, ''))"


def record_sql(values: str) -> str:
    """Build SQL to format an array of values as a CSV record."""
    return f"array_join(transform({values}, value -> {field_sql('value')}), ',')"


def ends_in_quotes_sql(line: str, starts_in_quotes: bool) -> str:
    """Build SQL to check whether a line ends inside a quoted field."""
    text = f"""'"' || {line}""" if starts_in_quotes else line
    return f"""IF(contains({line}, '"'), ({text}) RLIKE r'{_ENDS_IN_QUOTES_PATTERN}', {starts_in_quotes})"""
