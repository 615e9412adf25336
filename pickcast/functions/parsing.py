"""Strict string parsing. Spark's casts alone would accept 2019-1-7, ' 9150', NaN or 7300d."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from pickcast.functions.scalars import is_finite

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Sentinel string that upstream systems use for a missing value.
MISSING_MARKER = "NA"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_text(text: Column, target_type: DataType) -> Column:
    """Cast a string to ``target_type``, returning null for invalid dates and malformed or non-finite numbers."""
    value = text.try_cast(target_type)
    if isinstance(target_type, DateType):
        return F.when(matches(text, ISO_DATE_PATTERN), value)
    if isinstance(target_type, IntegralType):
        return F.when(matches(text, INTEGER_PATTERN), value)
    if isinstance(target_type, FractionalType):
        return F.when(matches(text, DECIMAL_PATTERN) & is_finite(value), value)
    return value


def is_missing(text: Column) -> Column:
    """Check whether the value is null or the missing-value sentinel."""
    return text.isNull() | (text == MISSING_MARKER)
