"""Arithmetic and aggregate expressions that match the precision and rounding of reported rates.

Games compute rates in 32-bit floats. Doubles would round a few rates differently, so the formulas
cast every operand and quotient to float, as Spark would otherwise promote them to double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)

Operand = Column | str | float

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _to_column(operand: Operand) -> Column:
    return col(operand) if isinstance(operand, str) else lit(operand)


def f32(operand: Operand) -> Column:
    """Cast a column, column name or number to a 32-bit float."""
    return _to_column(operand).cast("float")


def f64(operand: Operand) -> Column:
    """Cast a column, column name or number to a double."""
    return _to_column(operand).cast("double")


def divide32(dividend: Operand, divisor: Operand) -> Column:
    """Return the quotient as a 32-bit float, or null when the divisor is 0."""
    # Spark divides in double precision and would optimize away the intermediate integer-to-float
    # cast. Multiplying by one preserves it.
    one = f32(1)
    return f32(try_divide(f32(dividend) * one, f32(divisor) * one))


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", _to_column(dividend), _to_column(divisor))


def round_rate(rate: Column) -> Column:
    """Round to the nearest integer (half to even), returning null on 32-bit overflow."""
    return rint(rate).try_cast("int")


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    return null_to_zero(
        F.sum(value if where is None else when(where, _to_column(value)))
    )


def percentiles(value: Column, **percents: int) -> list[Column]:
    """Return named approximate percentiles of ``value``, computed from a single sketch."""
    probabilities = [percent / 100 for percent in percents.values()]
    estimates = percentile_approx(value, probabilities, QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(percents)]
