"""Numeric helpers for division, rounding and output type conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or ``denominator`` is 0."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double half away from zero, via decimal so that floating-point error does not affect ties."""
    return F.round(value.cast("decimal(28,9)"), scale).cast("double")


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply this last so that monetary calculations stay exact."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
