"""Reading numbers that arrive as JSON text.

Numeric leaves of a frame are parsed as text (see ``kerbside.schemas``), so a
quoted number and a bare one read the same, and text that is not a finite
number can be flagged rather than lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"\A-?[0-9]+\z"
#: Letters of forms that the cast would read (12d, 0x1p3) but that are no decimal number.
_FOREIGN = "[dDfFxX]"


def finite_or_null(text: Column) -> Column:
    """The finite double that a text holds in decimal form; null when it is absent or holds none.

    Most numbers have no letters, so the pattern is tried only where upper and lower case differ.
    """
    value = text.try_cast("double")
    decimal = (F.lower(text) == F.upper(text)) | ~text.rlike(_FOREIGN)
    return F.when((F.abs(value) < F.lit(float("inf"))) & decimal, value)


def is_bad_number(text: Column) -> Column:
    """True when a present value is not a finite number (text, NaN or infinite)."""
    return text.isNotNull() & finite_or_null(text).isNull()


def integer_text_value(text: Column) -> Column:
    """The BIGINT written with digits only (optional leading minus), else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """An integer field sent as text or number; null when absent or unreadable."""
    return text.try_cast("int")
