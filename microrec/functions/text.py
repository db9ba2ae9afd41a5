"""Field trimming and strict number parsing for raw text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim removes at both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Decimal integer: optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
# Ids read through a double (LIBSVM labels) are exact only below 2^53 in magnitude.
DOUBLE_EXACT = 2**53


def trim_control(col: Column) -> Column:
    """Strip every character up to U+0020 at both ends (plain ``trim`` strips spaces only)."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def _as_decimal(col: Column) -> Column:
    # 20 integer digits cover signed 64 bits.
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("decimal(38,18)"))


def _is_whole(col: Column) -> Column:
    """Whether a number's text denotes a whole number, judged by its digits however many there are."""
    fraction = F.regexp_extract(col, r"[.]([0-9]*)", 1)
    digits = F.concat(F.regexp_extract(col, r"^[+-]?([0-9]*)", 1), fraction)
    exponent = F.coalesce(F.regexp_extract(col, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    last = F.length(F.rtrim(digits, F.lit("0")))  # digits up to the last one that isn't zero
    whole = (last == 0) | (last <= F.length(digits) - F.length(fraction) + exponent)
    return ~col.rlike("[.eE]") | whole


def whole_number(col: Column, exclusive_bound: int | None = None) -> Column:
    """Parse ``col`` as a number whose value is a whole number and return it as bigint.

    ``8.0``, ``1e3`` and ``3.4E15`` load; ``8.5``, text and out-of-range values give
    NULL.  With ``exclusive_bound`` the magnitude must stay below it, otherwise the
    value must fit signed 64 bits.  ``col`` should be a plain column reference (the
    decimal is derived from it several times).
    """
    d = _as_decimal(col)
    if exclusive_bound is None:
        in_range = d.between(F.lit(LONG_MIN).cast("decimal(38,0)"), F.lit(LONG_MAX).cast("decimal(38,0)"))
    else:
        in_range = F.abs(d) < F.lit(exclusive_bound).cast("decimal(38,0)")
    return F.when(_is_whole(col) & in_range, d.cast("decimal(38,0)").cast("bigint"))


def whole_number_issue(col: Column, exclusive_bound: int | None = None) -> Column:
    """Why ``col`` is not a whole number in range, or NULL when it is one."""
    d = _as_decimal(col)
    limit = "signed 64 bits" if exclusive_bound is None else f"magnitude below {exclusive_bound}"
    if exclusive_bound is None:
        in_range = d.between(F.lit(LONG_MIN).cast("decimal(38,0)"), F.lit(LONG_MAX).cast("decimal(38,0)"))
    else:
        in_range = F.abs(d) < F.lit(exclusive_bound).cast("decimal(38,0)")
    return (
        F.when(col.isNull() | (col == ""), F.lit("empty id"))
        .when(~col.rlike(NUMBER_PATTERN), F.lit("non-numeric id"))
        .when(d.isNull() | ~in_range, F.lit(f"id outside {limit}"))
        .when(~_is_whole(col), F.lit("fractional id"))
    )


def integer(col: Column) -> Column:
    """Parse a decimal integer (sign and ASCII digits) within signed 64 bits, else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def integer_issue(col: Column, name: str) -> Column:
    """Why ``col`` is not a decimal integer within signed 64 bits, or NULL."""
    return (
        F.when(col.isNull() | (col == ""), F.lit(f"empty {name}"))
        .when(~col.rlike(INTEGER_PATTERN), F.lit(f"non-integer {name}"))
        .when(col.try_cast("bigint").isNull(), F.lit(f"{name} outside signed 64 bits"))
    )


def strip_trailing(col: Column, delimiter: str) -> Column:
    """Drop empty fields at the end of a line, as Java's ``String.split`` does."""
    # \z, not $: Java's $ also matches before a final line terminator such as \r.
    return F.regexp_replace(col, f"(?:{delimiter})+\\z", "")
