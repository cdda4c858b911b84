"""Parsing and formatting of `;`-delimited text.

Spark's CSV source does not expose a record's position in its file, which determines station numbers,
and does not detect an unclosed quote in a truncated file. These expressions support both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^;\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
_ANY_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'


def split_lines(text: Column | str) -> Column:
    """Split unquoted text into lines, keeping empty lines."""
    return F.split(text, r"\r?\n")


def split_records(text: Column | str) -> Column:
    """Split text into non-empty records, allowing line breaks inside quoted fields."""
    record_pattern = rf"\G({_ANY_FIELD_PATTERN}(?:;{_ANY_FIELD_PATTERN})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")


def has_closed_quotes(record: Column) -> Column:
    return record.rlike(rf"\A{_CLOSED_FIELD_PATTERN}(?:;{_CLOSED_FIELD_PATTERN})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. All quotes in the record must be closed."""

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*+)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(rf"\G({_CLOSED_FIELD_PATTERN});"), 1
    )
    return F.transform(fields, unquote)


def quote_field(text: Column) -> Column:
    """Quote and escape the text if it contains a delimiter, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[;"\r\n]'), quoted).otherwise(text)


def format_record(*fields: Column) -> Column:
    """Join the fields into one newline-terminated record. Nulls become empty fields."""
    string_fields = [F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    return F.concat(F.concat_ws(";", *string_fields), F.lit("\n"))
