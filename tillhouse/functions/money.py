"""Exact decimal arithmetic for prices and amounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    substr,
    try_add,
    try_multiply,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(38, 2)

# In a decimal multiplication, a bigint uses 20 of the result's 38 digits and Spark reserves one more.
_MAX_PRICE_PRECISION_WITH_BIGINT = 17


def multiply_exact(quantity: Column, price: Column, price_type: DecimalType) -> Column:
    """Multiply non-negative ``quantity`` and ``price`` at the price's full scale, returning null beyond 38 digits.

    Spark silently reduces the scale of a result that could exceed 38 digits, so the integer and
    fractional parts of a very large price are multiplied separately.
    """
    if price_type.precision <= _MAX_PRICE_PRECISION_WITH_BIGINT:
        return quantity * price
    scale = price_type.scale
    fallback_amount = _combine_decimal_parts(
        try_multiply(quantity, floor(price)),
        quantity * _fractional_part(price, scale),
        scale,
    )
    return coalesce(
        quantity * price.try_cast(DecimalType(_MAX_PRICE_PRECISION_WITH_BIGINT, scale)),
        fallback_amount,
    )


def exact_amount(lines: DataFrame) -> Column:
    """Apply ``multiply_exact`` to the ``quantity`` and ``price`` columns of ``lines``."""
    return multiply_exact(col("quantity"), col("price"), lines.schema["price"].dataType)


def exact_total(lines: Column, price_type: DecimalType) -> Column:
    """Return the exact sum of ``quantity * price`` over an array of lines, or null if it exceeds 38 digits."""
    scale = price_type.scale

    def sum_lines(
        amount_func: Callable[[Column], Column], sum_type: DecimalType
    ) -> Column:
        def add_line(acc: Column, line: Column) -> Column:
            return try_add(acc, amount_func(line).try_cast(sum_type)).try_cast(sum_type)

        return aggregate(lines, lit(0).cast(sum_type), add_line)

    # Decimal addition preserves scale only if both operands leave one of the 38 digits free for a carry.
    narrow_price_type = DecimalType(_MAX_PRICE_PRECISION_WITH_BIGINT, scale)
    narrow_sum_type = DecimalType(37, scale)
    if price_type.precision <= _MAX_PRICE_PRECISION_WITH_BIGINT:
        return sum_lines(lambda line: line.quantity * line.price, narrow_sum_type)
    integer_total = sum_lines(
        lambda line: try_multiply(line.quantity, floor(line.price)), DecimalType(38, 0)
    )
    fractional_total = sum_lines(
        lambda line: line.quantity * _fractional_part(line.price, scale),
        narrow_sum_type,
    )
    direct_total = sum_lines(
        lambda line: line.quantity * line.price.try_cast(narrow_price_type),
        narrow_sum_type,
    )
    return coalesce(
        direct_total, _combine_decimal_parts(integer_total, fractional_total, scale)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_or_null_on_overflow(amount: Column) -> Column:
    """Sum a group's amounts, returning 0 if it is empty and null on overflow. A null amount counts as an overflow."""
    return when(count("*") == 0, 0).when(count(amount) == count("*"), try_sum(amount))


def _fractional_part(amount: Column, scale: int) -> Column:
    return (amount % 1).cast(DecimalType(scale + 1, scale))


def _combine_decimal_parts(
    integer_part: Column, remainder: Column, scale: int
) -> Column:
    """Compute ``integer_part + remainder`` by string concatenation, since decimal addition would reduce the scale."""
    fraction_suffix = substr(
        (1 + _fractional_part(remainder, scale)).cast("string"), lit(2)
    )
    return concat(
        try_add(integer_part, floor(remainder)).cast("string"), fraction_suffix
    ).try_cast(DecimalType(38, scale))
