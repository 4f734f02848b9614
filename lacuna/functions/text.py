"""Text <-> number conversions that behave like the survey's spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(col: Column | str) -> Column:
    """Trimmed text read as a double; anything else (``n/a``, ``''``, ``12,000``) is null.

    Spark's own cast also accepts forms such as ``1f``, ``Infinity`` and ``NaN``,
    so the text is matched against a plain decimal pattern first.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def number_to_text(col: Column | str) -> Column:
    """The shortest plain decimal that reads back to the same double; whole values have no decimal point."""
    c = F.col(col) if isinstance(col, str) else col
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e15))
    text = c.cast("string")
    return (F.when(whole, c.cast("bigint").cast("string"))
            .when(text.contains("E"), _without_exponent(c, text)).otherwise(text))


def _without_exponent(c: Column, text: Column) -> Column:
    """Write out a number whose text is in scientific notation, with 15 digits if they suffice, else as given."""
    rounded = F.format_string("%.14e", F.abs(c))
    form = F.when(rounded.cast("double") == F.abs(c), rounded).otherwise(F.lower(F.ltrim(text, F.lit("-"))))
    digits = F.rtrim(F.replace(F.split_part(form, F.lit("e"), F.lit(1)), F.lit("."), F.lit("")), F.lit("0"))
    power = F.split_part(form, F.lit("e"), F.lit(2)).cast("int")
    cut = power + 1  # digits before the decimal point
    plain = (F.when(cut <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -cut), digits))
             .when(F.length(digits) <= cut, F.rpad(digits, cut, "0"))
             .otherwise(F.concat(F.substring(digits, F.lit(1), cut), F.lit("."), F.substring(digits, cut + 1, F.length(digits)))))
    return F.concat(F.when(c < 0, "-").otherwise(""), plain)


def null_nan(col: Column | str) -> Column:
    """NaN becomes null, so that "missing" has one representation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
