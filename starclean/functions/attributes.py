"""Normalization of purity, brand and unit values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    regexp_extract,
    replace,
    translate,
    trim,
    upper,
    when,
)

from starclean.domain import BRAND_STOPWORD, STANDARD_UNIT, UNIT_FACTORS

# Matches a decimal in (0, 100]. The range is checked on the string to avoid rounding errors.
_PERCENTAGE_PATTERN = r"^(?=.*[1-9])0*([0-9]{0,2}(\.[0-9]*)?|100(\.0*)?)$"


def standard_purity(purity: Column | str, keep_invalid: bool = False) -> Column:
    """Format the first number in the string as a percentage with two decimals: ``99,9`` becomes ``99.90%``.

    Values without a number in (0, 100] become null, or are left unchanged if ``keep_invalid`` is set.
    """
    number = regexp_extract(translate(purity, ",% ", "."), "[0-9.]+", 0)
    formatted = when(
        number.rlike(_PERCENTAGE_PATTERN),
        concat(format_number(number.try_cast("double"), 2), lit("%")),
    )
    return coalesce(formatted, purity) if keep_invalid else formatted


def standard_brand(brand: Column | str, ignore_case: bool = False) -> Column:
    """Remove dots and ``BRAND_STOPWORD`` from the brand, then trim and uppercase it.

    The stopword is matched only in uppercase unless ``ignore_case`` is set.
    """
    without_dots = translate(upper(brand) if ignore_case else brand, ".", "")
    return upper(trim(replace(without_dots, lit(BRAND_STOPWORD))))


def standard_unit(unit: Column) -> Column:
    """Relabel known units as the standard unit. Prices must be converted separately with ``unit_factor``."""
    return when(unit.isin(*UNIT_FACTORS), STANDARD_UNIT).otherwise(unit)


def unit_factor(unit: Column, factors: Mapping[str, float] = UNIT_FACTORS) -> Column:
    """Return the multiplier that converts a price to the standard unit, or null for unknown units."""
    factor = when(unit == STANDARD_UNIT, 1.0)
    for unit_name, multiplier in factors.items():
        factor = factor.when(unit == unit_name, multiplier)
    return factor
