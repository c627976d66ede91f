"""Division helpers that define how published metrics are rounded."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the 64-bit integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def fraction(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a 32-bit float."""
    return (numerator / denominator).cast("float")
