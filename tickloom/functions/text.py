"""Strict parsers for numbers and dates in string columns. Malformed values become null.

Spark's casts alone are too permissive for broker data: they accept ``NaN``, ``1e3`` and ``2024-03``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, when

from tickloom.functions.columns import ColumnOrName, column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _extract_and_cast(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the first capture group if the pattern matches the entire string."""
    return regexp_extract(text, rf"^{pattern}\z", 1).try_cast(data_type)


def _to_iso_date_order(text: ColumnOrName, separator: str) -> Column:
    """Reformat a leading day-month-year date as yyyy-MM-dd, or return null if there is none."""
    pattern = rf"^(\d\d){separator}(\d\d){separator}(\d{{4}})"
    return when(column(text).rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1"))


def empty_as_null(text: ColumnOrName) -> Column:
    return nullif(column(text), lit(""))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal (optional minus sign, digits, optional fraction) as DOUBLE, if it is in range."""
    return when(
        column(text).rlike(r"^-?0*\d{1,308}(?:\.\d+)?\z"),
        column(text).try_cast("double"),
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer with an optional minus sign and up to 18 digits as BIGINT."""
    return _extract_and_cast(text, r"(-?\d{1,18})", "bigint")


def whole_part(text: ColumnOrName) -> Column:
    """Parse the integer part of a plain decimal as BIGINT, returning null on overflow."""
    return _extract_and_cast(text, r"(-?\d+)(?:\.\d+)?", "bigint")


def small_count(text: ColumnOrName) -> Column:
    """Parse an unsigned number with up to nine integer digits as INT, truncating any fraction."""
    return _extract_and_cast(text, r"(\d{1,9})(?:\.\d+)?", "int")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _extract_and_cast(text, rf"({_YEAR_PATTERN}-\d\d-\d\d)", "date")


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format as TIMESTAMP_NTZ."""
    return _extract_and_cast(
        text, rf"({_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN})", "timestamp_ntz"
    )


def day_first_date(text: ColumnOrName) -> Column:
    """Parse a valid date in dd-MM-yyyy format."""
    return iso_date(_to_iso_date_order(text, "-"))


def day_first_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in dd/MM/yyyy HH:mm:ss format as TIMESTAMP_NTZ."""
    return iso_timestamp(_to_iso_date_order(text, "/"))
