"""Exact sums of decimal readings, independent of row order.

A daily mean often falls on a rounding tie, where the last bit of a floating-point sum determines
the published digit. To avoid this, each value is treated as its decimal representation and split
into integer units and three groups of nine fractional digits. These integers sum without error and
are much cheaper than Spark's decimal type. Their sums and the count form a mergeable accumulator
(a *tally*), and rounding happens only when the final sum is converted to a double.

Twenty-seven decimal places cover every digit of every double from 1e-10 up. The units are exact
below 2**53, and an accumulator can hold at least nine billion values.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    rint,
    signum,
    struct,
    substring,
    try_add,
    try_divide,
    try_multiply,
    when,
)

_GROUP_DIGITS = 9
_BILLION = 10**_GROUP_DIGITS
# Groups of fractional digits, named after their SI prefixes.
_FRACTION_GROUPS = ("nanos", "attos", "rontos")
_ACCUMULATOR_FIELDS = ("units", *_FRACTION_GROUPS, "count")
# Below this limit, a value with nine decimal places fits a double's 15 guaranteed digits.
_FAST_PATH_LIMIT = 1e6

SumAccumulator = Column | Mapping[str, Column]


def tally(value: Column) -> Column:
    """Aggregate: build an exact-sum accumulator from the non-null values."""
    return struct(
        *(part.alias(name) for name, part in _accumulator_parts(value).items())
    )


def merge_tallies(tallies: Column) -> Column:
    """Aggregate: merge partial accumulators into one."""
    return struct(*(F.sum(tallies[name]).alias(name) for name in _ACCUMULATOR_FIELDS))


def tally_sum(counted: SumAccumulator) -> Column:
    """Return the double nearest to an accumulator's exact sum, or 0 if it is empty."""
    units, nanos, attos, rontos = (
        counted[name] for name in ("units", *_FRACTION_GROUPS)
    )
    scaled = units * _BILLION
    use_fast_path = (
        (attos == 0) & (rontos == 0) & (F.abs(scaled) + F.abs(nanos) < 2.0**53)
    )

    unscaled = units.try_cast("decimal(38,0)")
    candidates = []
    for position, group in enumerate((nanos, attos, rontos), 1):
        unscaled = try_add(try_multiply(unscaled, lit(_BILLION)), group)
        candidates.insert(0, concat(unscaled, lit(f"e-{position * _GROUP_DIGITS}")))
    slow_path_sum = coalesce(coalesce(*candidates).cast("double"), units, lit(0.0))
    return when(use_fast_path, (scaled + nanos) / _BILLION).otherwise(slow_path_sum)


def tally_mean(counted: SumAccumulator) -> Column:
    """Return an accumulator's sum divided by its count, or null if it is empty."""
    return try_divide(tally_sum(counted), counted["count"])


def exact_sum(value: Column) -> Column:
    """Aggregate: return the exact sum as a double, or 0 if there are no values."""
    return tally_sum(_accumulator_parts(value))


def exact_mean(value: Column) -> Column:
    """Aggregate: return the exact sum divided by the count, or null if there are no values."""
    return tally_mean(_accumulator_parts(value))


def exact_product(count: Column, amount: Column) -> Column:
    """Multiply an integer by an amount without floating-point error, so 3 * 0.1 is 0.3."""
    product = count.try_cast("decimal(11,0)") * amount.try_cast("decimal(26,15)")
    return coalesce(product.cast("double"), count * amount)


def exact_difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` rounded to nine decimal places, so 20.1 - 10.1 is exactly 10."""
    return rint((left - right) * _BILLION) / _BILLION


def _accumulator_parts(value: Column) -> dict[str, Column]:
    """Build the aggregate expression for each accumulator field.

    Values with up to nine decimal places are split arithmetically. Only longer values need string
    formatting.
    """
    units = rint(value)
    magnitude = F.abs(value)
    sign = signum(value).cast("long")
    use_fast_path = (magnitude < _FAST_PATH_LIMIT) & (
        rint(value * _BILLION) / _BILLION == value
    )
    use_slow_path = ~use_fast_path & (units != value)
    formatted = format_string(f"%.{len(_FRACTION_GROUPS) * _GROUP_DIGITS}f", magnitude)
    nanos, attos, rontos = (
        substring(formatted, position * _GROUP_DIGITS, _GROUP_DIGITS).cast("long")
        for position in range(-len(_FRACTION_GROUPS), 0)
    )
    carry = when(F.abs(units) > magnitude, _BILLION).otherwise(0)
    fast_path_nanos = rint((value - units) * _BILLION).try_cast("long")
    return {
        "units": F.sum(units),
        "nanos": F.sum(
            when(use_slow_path, sign * (nanos - carry)).otherwise(fast_path_nanos)
        ),
        "attos": F.sum(when(use_slow_path, sign * attos).otherwise(0)),
        "rontos": F.sum(when(use_slow_path, sign * rontos).otherwise(0)),
        "count": F.count(value),
    }
