"""Strict parsing and type casting for single-line CSV records.

Spark's built-in CSV reader tolerates malformed quoting and parses numbers and dates leniently. These
stricter expressions let ingestion jobs quarantine such records with a rejection reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

# Matches one field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'

# The only formats accepted for each data type.
_TYPE_PATTERNS = {
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    LongType(): r"\A-?[0-9]+\z",
    DoubleType(): r"\A-?[0-9]+(\.[0-9]+)?\z",
}


def split_record(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with empty fields as null. Return null if quoting is malformed."""
    terminated = concat(line, lit(","))
    raw_fields = when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1),
    )
    return transform(
        when(line.contains('"'), raw_fields).otherwise(split(line, ",")), _unquote_field
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null for malformed, invalid or out-of-range values."""
    if data_type == StringType():
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(_TYPE_PATTERNS[data_type])
    if data_type == DoubleType():
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )
