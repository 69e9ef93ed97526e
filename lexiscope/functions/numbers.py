"""Numeric column functions: strict number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from lexiscope.functions.text import strip_ws

# A decimal number: optional sign, digits, optional fraction, optional exponent. No thousands
# separators, NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
POPULATION_TYPE = "decimal(38,6)"


def is_decimal_text(c: Column) -> Column:
    """Whether a text is a decimal number as defined above (NULL for NULL input)."""
    return c.rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column, type_name: str = POPULATION_TYPE) -> Column:
    """Trimmed text read as a decimal, NULL when it is not a number."""
    t = strip_ws(c)
    return F.when(is_decimal_text(t), t.try_cast(type_name))


def number_or_zero(c: Column) -> Column:
    """Population-style parse: a number, else 0."""
    return F.coalesce(parse_decimal(c), F.lit(0).cast(POPULATION_TYPE))


def truncate_to_long(c: Column) -> Column:
    """Truncate a decimal toward zero into a BIGINT."""
    return c.cast("bigint")


def ratio_half_up(n: Column, d: Column, scale: int = 3) -> Column:
    """n / d for counts 0 <= n, 0 < d, computed exactly and rounded half up, as DOUBLE.

    floor((2 * 10^scale * n + d) / (2 * d)) is round-half-up of 10^scale * n / d; it is taken in
    integers, so no intermediate rounding can move a value across a half.
    """
    unit = 10 ** scale
    num = n.cast("bigint") * F.lit(2 * unit) + d.cast("bigint")
    den = d.cast("bigint") * F.lit(2)
    q = (num - F.pmod(num, den)) / den
    return F.when(d > 0, q / F.lit(float(unit)))


def percent_half_even(matched: Column, total: Column) -> Column:
    """100 * matched / total to one decimal, halves to even, as DOUBLE; NULL when total is 0."""
    exact = matched.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.when(total > 0, F.bround(exact, 1).cast("double"))


def qid_number(c: Column) -> Column:
    """The number after 'Q' of an entity id, as a decimal, NULL for other forms."""
    return F.regexp_extract(c, r"^Q([0-9]+)\z", 1).try_cast("decimal(38,0)")
