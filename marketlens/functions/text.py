"""Text expressions: control-character trimming, lines, tokens, phone check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.numbers import _col

# Characters with codes 0 to 32 (controls and the space), stripped at both ends
# the way the JVM's String.trim strips them.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(33))

# A national phone number: 0 then exactly nine ASCII digits.
PHONE_NUMBER = r"^0[0-9]{9}\z"


def strip_control(c) -> Column:
    """Remove leading and trailing characters with code 0-32."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_valid_phone(c) -> Column:
    """True when the stripped text is a national number; false for null."""
    return F.coalesce(strip_control(c).rlike(PHONE_NUMBER), F.lit(False))


def lines(c) -> Column:
    """The pieces of a text split on ``\\n``; empty pieces are kept."""
    return F.split(_col(c), "\n", -1)


def tokens(c) -> Column:
    """Pieces of a line split on U+0020, without empty pieces."""
    return F.filter(F.split(_col(c), " ", -1), lambda t: t != "")


def hashtags(c) -> Column:
    """Pieces of a text split on single spaces that start with ``#``."""
    return F.filter(F.split(_col(c), " ", -1), lambda t: t.startswith("#"))
