"""Column expressions for parsing raw strings into numbers and region names.

Malformed values become null instead of raising. Strings are validated with a regex before casting, because Spark's
casts accept non-numeric strings (``3.5f``, ``NaN``) and incur the cost of an exception for every rejected value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, trim, upper, when

from towerlake.schemas import KNOWN_REGIONS, MISSING_REGION

# Missing-value markers written by spreadsheets, databases and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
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

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNSIGNED_DECIMAL_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = (
    rf"\A\s*+[+-]?(?:{_UNSIGNED_DECIMAL_PATTERN}|(?i:inf(?:inity)?))\s*+\z"
)
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}\z"
_MAX_LONG_DIGITS = 19
_ZERO_PATTERN = rf"\A\s*+[+-]?(?=[0.]*+(?!\d)){_UNSIGNED_DECIMAL_PATTERN}\s*+\z"
_LONG_PRECISION_PATTERN = rf"\A\s*+[+-]?(?=[0.]*+(?:\.?\d){{0,{_MAX_LONG_DIGITS}}}+[0.]*+(?!\d)){_UNSIGNED_DECIMAL_PATTERN}\s*+\z"


def is_missing(text: Column) -> Column:
    """Return true if the value is null or exactly matches a missing-value marker, without trimming."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def to_double(text: Column) -> Column:
    """Parse a string as a double, including infinities, or return null. Adding zero normalizes ``-0`` to ``0``."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double") + 0.0)


def to_whole(text: Column) -> Column:
    """Parse a string as a 64-bit integer, accepting forms like ``101.0`` and ``1e3``, or return null.

    A 64-bit integer has at most 19 significant digits, which a decimal represents exactly, so a fractional part is
    never lost to rounding. Counting digits with a regex keeps the generated code small enough for the JIT compiler.
    """
    fits_decimal = text.rlike(_LONG_PRECISION_PATTERN) & F.abs(
        text.try_cast("double")
    ).between(1, 10.0**_MAX_LONG_DIGITS)
    decimal_value = text.try_cast(f"decimal(38, {_MAX_LONG_DIGITS})")
    return (
        when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(fits_decimal & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def to_region(text: Column) -> Column:
    """Trim and uppercase a region name, returning ``NONE`` if it is missing."""
    # Fast path: nearly all rows have a known region and can skip the slow Unicode whitespace trim.
    normalized = upper(trim(text))
    return (
        when(is_known_region(normalized), normalized)
        .when(is_missing(text), MISSING_REGION)
        .otherwise(upper(btrim(text, lit(WHITESPACE))))
    )


def is_finite(value: Column) -> Column:
    """Return true if the value is finite. Infinite volumes are valid but cannot be used for model training."""
    return F.abs(value) < float("inf")


def is_known_region(region: Column) -> Column:
    """Return true if the region is one of the network's four known regions."""
    return region.isin(*KNOWN_REGIONS)
