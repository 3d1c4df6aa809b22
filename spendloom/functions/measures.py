"""The five additive measures shared by all sources, and ratios derived from them.

Amounts are aggregated as exact decimals, so totals do not depend on partitioning. They are cast to double only in a
job's output. Currencies are never converted.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    shiftright,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from spendloom.functions.text import ColumnOrName, as_column

MEASURES = ("spend", "clicks", "impressions", "conversions", "conversion_value")
COUNT_MEASURES = ("clicks", "impressions")
DELIVERY_MEASURES = ("spend", "clicks", "impressions", "conversions")

# Decimal types for warehouse amounts and for the lower-precision inputs accepted from external systems.
TOTAL_DECIMAL_TYPE = "decimal(28,6)"
INPUT_DECIMAL_TYPE = "decimal(18,6)"


def amount(text: Column) -> Column:
    """Parse a raw amount to six decimal places. Return 0 if null or empty, and null if non-numeric or on overflow."""
    return when(text != "", text.try_cast(TOTAL_DECIMAL_TYPE)).otherwise(0)


def parse_count(text: Column) -> Column:
    """Parse a raw count, truncating toward zero. Return 0 if null or empty, and null if non-numeric or on overflow."""
    return when(
        text != "", text.try_cast("decimal(38,18)").try_cast("bigint")
    ).otherwise(0)


def parse_amount_micros(text: Column) -> Column:
    """Parse raw micros into currency units, dropping fractional micros. Handle empty or invalid input like `amount`."""
    micros = text.try_cast("decimal(38,10)")
    return when(
        text != "",
        from_micros((micros - micros % 1).cast("decimal(28,0)")).cast(
            TOTAL_DECIMAL_TYPE
        ),
    ).otherwise(0)


def exact_sum(count: ColumnOrName) -> Column:
    """Sum a count column as a decimal to avoid 64-bit integer overflow."""
    return F.sum(as_column(count).cast("decimal(19,0)"))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert micros (millionths of a currency unit) to an exact decimal amount."""
    return as_column(micros) * expr("0.000001")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def click_through_rate(
    clicks: ColumnOrName = "clicks", impressions: ColumnOrName = "impressions"
) -> Column:
    """Return the click-through rate as a fraction, or 0 when impressions are 0."""
    return when(as_column(impressions) == 0, 0.0).otherwise(
        safe_divide(clicks, impressions)
    )


def median_of_sorted(amounts: ColumnOrName) -> Column:
    """Return the exact median of a sorted array of amounts, or null if it is empty."""
    size = F.size(amounts)
    return (
        get(amounts, shiftright(size - 1, 1)) + get(amounts, shiftright(size, 1))
    ) * expr("0.5")


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_columns(columns: Iterable[str] = MEASURES) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in columns]


def zero_fill_columns(columns: Iterable[str] = MEASURES) -> list[Column]:
    """Return each column with nulls replaced by 0, as needed after an outer join."""
    return [null_to_zero(name).alias(name) for name in columns]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output. Columns are resolved by position, as names may be duplicated."""
    positional_cols = [f"c{i}" for i in range(len(df.columns))]
    decimal_cols = [
        name
        for name, field in zip(positional_cols, df.schema, strict=True)
        if isinstance(field.dataType, DecimalType)
    ]
    if not decimal_cols:
        return df
    return (
        df.toDF(*positional_cols)
        .withColumns({name: col(name).cast("double") for name in decimal_cols})
        .toDF(*df.columns)
    )
