"""Numbers held as text.

Input files carry numbers as text with stray spaces, decimal commas, words and
fractions.  A text number is read only when, after trimming spaces, it is an
optional minus and digits (integers) or that plus a point and digits
(decimals); anything else is null.  The checks are regular expressions inside
Spark, so they stay in generated code and never throw under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text must match; \z anchors at the very end (``$`` would also match
# before a final newline).
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

MONEY = "decimal(18,2)"
# A price to calculate with: times a 32-bit number of units, all of its 8 places
# and up to 19 digits before the point fit into 38 digits.
PRICE = "decimal(27,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c, type_name: str = "int") -> Column:
    """Text to an integer type; null unless trimmed text is ``-?digits`` and fits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def decimal_text(c, type_name: str = MONEY) -> Column:
    """Text to a decimal; null unless trimmed text is ``-?digits[.digits]``."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(type_name))


def exact_decimal_text(c, places: int, digits: int = 18) -> Column:
    """Text to a decimal with ``places`` after the point; null also if that would cut the number."""
    t = F.trim(_col(c))
    point = rf"(\.[0-9]{{1,{places}}}0*)?" if places else r"(\.0+)?"
    return F.when(t.rlike(rf"^-?[0-9]+{point}\z"), t.try_cast(f"decimal({digits},{places})"))


def integer_or_zero(c) -> Column:
    """Strict 32-bit parse of the untrimmed text, 0 when it is not a number."""
    t = _col(c)
    return F.coalesce(F.when(t.rlike(INTEGER_TEXT), t.try_cast("int")), F.lit(0))


def truncating_division_or_zero(a, b) -> Column:
    """``a / b`` truncated toward zero; 0 when ``b`` is 0, either is null, or the result has no 32 bits."""
    a, b = _col(a), _col(b)
    return F.coalesce(F.when(b != 0, F.try_divide(a, b).cast("long").try_cast("int")), F.lit(0))
