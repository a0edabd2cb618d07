"""Numeric parsing expressions. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    replace,
    rpad,
    trim,
    when,
)

_DECIMAL_PATTERN = r"^([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
_MAX_ID_DIGITS = 19

# Matches 1 to 15 significant digits (exact in a double), optionally with a consistent thousands separator.
_PRICE_PATTERN = r"^(?=[0.,]*+[1-9](?:[.,]?[0-9]){0,14}\z)(?:[0-9]++|[0-9]{1,3}([.,])[0-9]{3}(?:\1[0-9]{3})*+)\z"


def coerce_id(value: Column) -> Column:
    """Convert an integer, decimal, float or numeric string to a 64-bit id, truncating toward zero.

    The decimal point is shifted with string operations. Casting to double would lose precision
    on long ids, and casting to decimal would round ``6.999...`` up to 7.
    """
    text = trim(value.cast("string"))
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    integer_length = (
        length(digits)
        - length(fraction)
        + when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    )
    parsed_id = (
        when((digits == "") | (integer_length <= 0), lit("0"))
        .when(
            integer_length <= _MAX_ID_DIGITS,
            concat(sign, rpad(digits, integer_length.try_cast("int"), "0")),
        )
        .try_cast("bigint")
    )
    return when(text.rlike(_DECIMAL_PATTERN), parsed_id)


def parse_price(text: Column | str) -> Column:
    """Parse a positive whole-number price, allowing either dots or commas as thousands separators."""
    trimmed = trim(text)
    digits = replace(replace(trimmed, lit(".")), lit(","))
    return when(trimmed.rlike(_PRICE_PATTERN), digits).cast("bigint").cast("double")


def format_composite_key(*key_cols: str, separator: str = "|") -> Column:
    """Concatenate key columns for display. Nulls keep their position as empty strings to avoid key collisions."""
    return array_join(
        array(*(col(key_col).cast("string") for key_col in key_cols)), separator, ""
    )
