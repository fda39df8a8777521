"""Scalar column functions.

Every function takes and returns :class:`pyspark.sql.Column` objects and is
made only of built-in expressions (no Python UDFs), so Catalyst can fold,
push down and code-generate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from encore.sources.schemas import NULL_TOKENS

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space.  'inf', 'NaN', '9d' and '2f' do not match.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An integer with optional sign and surrounding white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Five consecutive ASCII digits: a US postal code inside free text.
ZIP_PATTERN = "[0-9]{5}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null where the text equals one of the missing-value tokens exactly."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None)).otherwise(c)


def null_if_nan(c: Column | str) -> Column:
    """Null where a floating-point value is NaN."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def parse_number(c: Column | str) -> Column:
    """Lenient decimal parse of text: '2.0' -> 2.0, ' 3' -> 3.0.

    Anything that is not a plain decimal number ('GA', '9d', 'Comp', '',
    'inf', 'NaN', null) and any number too large for a double becomes null
    instead of raising.
    """
    c = _col(c).cast("string")
    number = F.trim(c).try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(c: Column | str) -> Column:
    """Integer parse of text with optional sign and spaces, else null."""
    c = _col(c).cast("string")
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def clean_zip(c: Column | str) -> Column:
    """First run of five ASCII digits anywhere in the text, else null.

    ' 94110-1234' and '941101234' give '94110'; 'K4M 2B7', '2139' and '941'
    give null.  Short codes are never padded.
    """
    return F.regexp_substr(_col(c).cast("string"), F.lit(ZIP_PATTERN))


def first_present(*cols: Column | str) -> Column:
    """The first non-null argument."""
    return F.coalesce(*[_col(c) for c in cols])


def presence_flag(c: Column | str) -> Column:
    """1 where the value is not null, else 0."""
    return _col(c).isNotNull().cast("int")


def match_flag(a: Column | str, b: Column | str) -> Column:
    """1 only if both values are present and equal; two nulls do not match."""
    return F.coalesce(_col(a) == _col(b), F.lit(False)).cast("int")


def season_start_year(c: Column | str) -> Column:
    """Start year of a season text: its first four characters as an integer.

    '2013-2014' and '2013-14' give 2013; 'TBD' and null give null.
    """
    return parse_integer(F.substring(_col(c), 1, 4))


def yes_flag(c: Column | str) -> Column:
    """1 if the lower-cased text equals 'yes' exactly (no trimming), null is 0."""
    return (F.lower(F.coalesce(_col(c), F.lit(""))) == F.lit("yes")).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den)), F.lit(0.0))


def positive_flag(c: Column | str) -> Column:
    """1 if the value is greater than 0, else 0 (null is 0)."""
    return F.coalesce(_col(c) > 0, F.lit(False)).cast("int")


def timestamp_text(c: Column | str) -> Column:
    """One-to-one text form of a timestamp: 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    return _col(c).cast("string")


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1 integers, keeping column order."""
    return df.select(
        [
            F.col(f"`{f.name}`").cast("int").alias(f.name)
            if isinstance(f.dataType, BooleanType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
