"""Parse decimal, fractional and millimetre dimensions into inches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcrib.functions.binding import let
from toolcrib.functions.text import text_key

TICKS_PER_INCH = 10_000

_DIGITS = "[0-9]{1,9}"
_DIMENSION_PATTERN = rf'^({_DIGITS}(?:\.{_DIGITS}|(?:[ -]{_DIGITS})?/(?=0*[1-9]){_DIGITS})?) ?(?:"|in|mm)?\z'


def _parse_dimension(
    text: Column | str, convert_ratio: Callable[[Column, Column], Column]
) -> Column:
    """Parse a dimension into an exact integer ratio in inches and return ``convert_ratio(numerator, denominator)``."""

    def parse_digits(key: Column, digits: Column) -> Column:
        first, second, third = (
            F.get(digits, position).cast("bigint") for position in range(3)
        )
        scale = F.pow(10, F.length(F.get(digits, 1))).cast("bigint")
        is_decimal = key.contains(".")
        is_mixed = third.isNotNull()
        numerator = (
            F.when(is_decimal, first * scale + second)
            .when(is_mixed, first * third + second)
            .otherwise(first)
        )
        denominator = F.when(is_decimal, scale).otherwise(
            F.coalesce(third, second, F.lit(1))
        )
        # An inch is 254 tenths of a millimetre.
        tenths_per_inch = F.when(key.endswith("mm"), 254).otherwise(10)
        return F.when(
            digits[0] != "",
            convert_ratio(
                numerator.cast("decimal(19,0)") * 10, denominator * tenths_per_inch
            ),
        )

    def parse_key(key: Column) -> Column:
        return let(
            F.split(F.regexp_extract(key, _DIMENSION_PATTERN, 1), "[ ./-]"),
            lambda digits: parse_digits(key, digits),
        )

    return let(text_key(text), parse_key)


def inches(text: Column | str) -> Column:
    """Parse a dimension into inches, returning null unless the entire text is a valid dimension.

    Accepts ``4``, ``4.375``, ``3/8``, ``4 3/8`` and ``4-3/8``, with an optional ``"``, ``in`` or ``mm`` suffix.
    """
    return _parse_dimension(
        text, lambda numerator, denominator: numerator.cast("double") / denominator
    )


def ticks(text: Column | str) -> Column:
    """Parse a dimension into integer ten-thousandths of an inch, rounding half up.

    Uses integer arithmetic because a value such as 1.00005 can fall just below the rounding midpoint as a double.
    """
    return _parse_dimension(
        text,
        lambda num, denom: F.call_function(
            "div", num * (2 * TICKS_PER_INCH) + denom, denom * 2
        ),
    )
