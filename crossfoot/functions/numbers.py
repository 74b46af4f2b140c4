"""Lenient metric parsing, and the decimal amount type used for metric sums.

These expressions are built once per metric and a case can have dozens, so each is passed to Spark
as a single SQL string instead of a chain of Column API calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from crossfoot.frames import quoted

# Twenty integer digits fit any bigint. Six of Spark's 38 digits are left as headroom, so that
# differences and their products with a threshold keep all twelve decimal places.
AMOUNT = DecimalType(32, 12)
# The maximum amount is a sentinel for values that overflow the type. It is never added to a sum.
OVERSIZED = f"{'9' * 20}.{'9' * 12}BD"
# The column that stores the actual values that a row's amounts can only approximate.
WIDE_COLUMN = "wide"

# A numeric string: ASCII digits with optional padding, sign, decimal point and exponent.
NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+\s*+\z"
# A numeric string guaranteed to have at most nine integer digits and twelve decimal places.
_PLAIN_PATTERN = (
    r"^\s*+[+-]?+(?=\.?\d)(?:\d{0,9}+(?:\.\d{0,12}+0*+)?+"
    r"|\d{0,9}+(?:\.\d{0,6}+)?+[eE]-0?[0-6]"
    r"|\d{0,2}+(?:\.\d{0,12}+)?+[eE]\+?0?[0-7])\s*+\z"
)
_PLAIN_LIMIT = 10**9


def is_number(col_name: str) -> Column:
    """Return whether a value is a numeric string; ``'NaN'``, ``'12%'`` and ``'1,000'`` are not."""
    return F.expr(f"coalesce({_is_number_sql(quoted(col_name))}, false)")


def to_double(col_name: str) -> Column:
    """Cast a column to double, giving null for non-numeric values and infinity on overflow."""
    value = quoted(col_name)
    return F.expr(f"CASE WHEN {_is_number_sql(value)} THEN CAST({value} AS DOUBLE) END")


def plain_value_sql(col_name: str, data_type: DataType) -> str:
    """Build SQL for a number if it is *plain*: below a billion, with at most twelve decimal places.

    Billions of such values fit in one native sum. Integers and decimals keep their type.
    """
    value = quoted(col_name)
    is_low_scale_decimal = (
        isinstance(data_type, DecimalType) and data_type.scale <= AMOUNT.scale
    )
    if is_low_scale_decimal or isinstance(data_type, IntegralType):
        return (
            f"IF({value} < {_PLAIN_LIMIT} AND {value} > -{_PLAIN_LIMIT}, {value}, NULL)"
        )
    text = f"CAST({value} AS STRING)"
    decimal_type = f"decimal({AMOUNT.precision - 10},{AMOUNT.scale})"
    return f"IF({text} RLIKE r'{_PLAIN_PATTERN}', CAST({text} AS {decimal_type}), NULL)"


def wide_text_sql(value: str, plain_value: str) -> str:
    """Build SQL that casts a value to string if it is numeric and ``plain_value`` is null."""
    return f"IF({plain_value} IS NULL AND {_is_number_sql(value)}, CAST({value} AS STRING), NULL)"


def sum_amounts(col_name: str) -> Column:
    """Sum a column of amounts, returning ``OVERSIZED`` if the sum or any input overflows."""
    value = quoted(col_name)
    has_overflow = f"greatest(max(abs({value})), abs(sum({value}))) >= {OVERSIZED}"
    return F.expr(
        f"IF({has_overflow}, {OVERSIZED}, CAST(sum({value}) AS {AMOUNT.simpleString()}))"
    )


def add_amounts(left: Column, right: Column) -> Column:
    """Add two amounts with the same null and overflow handling as ``sum_amounts``."""
    total = F.coalesce(left + right, left, right)
    has_overflow = F.greatest(F.abs(left), F.abs(right), F.abs(total)) >= F.expr(
        OVERSIZED
    )
    return F.when(has_overflow, F.expr(OVERSIZED)).otherwise(total.cast(AMOUNT))


def is_oversized(amount: Column) -> Column:
    """Return whether an amount is the overflow sentinel. The result is never null."""
    return F.abs(amount).eqNullSafe(F.expr(OVERSIZED))


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast exact amounts to double. Call this only after all verdicts have been computed.

    Values in ``WIDE_COLUMN`` take precedence. Without that column, oversized amounts become infinite.
    """
    wide_fields = (
        df.schema[WIDE_COLUMN].dataType.names if WIDE_COLUMN in df.columns else ()
    )

    def cast_amount(col_name: str) -> Column:
        value = quoted(col_name)
        rounded = f"double({value}) * IF(abs({value}) = {OVERSIZED}, double('inf'), 1)"
        return F.expr(
            f"coalesce({WIDE_COLUMN}.{value}, {rounded})"
            if col_name in wide_fields
            else rounded
        )

    return df.withColumns(
        {
            field.name: cast_amount(field.name)
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
            and field.dataType.scale == AMOUNT.scale
        }
    ).drop(WIDE_COLUMN)


def _is_number_sql(value: str) -> str:
    return f"CAST({value} AS STRING) RLIKE r'{NUMBER_PATTERN}'"
