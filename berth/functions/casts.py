"""Lenient text-to-number conversions, written as JVM-side column expressions.

Manifests are hand-edited and carry stray blanks, carriage returns, locale
decimal commas, currency signs and words. The warehouse keeps the lenient
rules of a classic (non-ANSI) cast so that bad text becomes NULL instead of
failing the load, independent of the session's ANSI setting:

* ``to_int``: after trimming, an optional sign, digits, and optionally a dot
  with digits (at least a digit or the dot). The part before the dot is the
  value, truncated toward zero ('.' is 0); NULL outside the 32-bit range.
* ``to_double``: after trimming, a decimal or exponent number with an optional
  d/D/f/F suffix, or NaN / inf / infinity with an optional sign in any case.
  Anything else, hexadecimal included, is NULL.

Trimming removes every character up to U+0020 (blanks, tabs, CR, other
control characters) at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the conversions trim at both ends.
CONTROL_AND_BLANK = "".join(chr(i) for i in range(0x21))

_INT_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]*)\z"

# Names of the special double values, lower case, with their optional signs.
_NAN_NAMES = ["nan", "+nan", "-nan"]
_POS_INF_NAMES = ["inf", "+inf", "infinity", "+infinity"]
_NEG_INF_NAMES = ["-inf", "-infinity"]


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def strip_blank(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends of a text column."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_BLANK))


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after trimming."""
    t = strip_blank(c)
    return t.isNull() | (t == F.lit(""))


def to_int(c: Column | str) -> Column:
    """Lenient text-to-int conversion (fractions truncate; bad text is NULL).

    One pattern test validates the text; the integer part is then the text
    before the dot, with '', '+' and '-' meaning 0.
    """
    t = strip_blank(c)
    whole = F.substring_index(t, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(_INT_TEXT), whole.try_cast("int"))


def to_double(c: Column | str) -> Column:
    """Lenient text-to-double conversion (NaN and infinities kept; bad text is NULL).

    Spark's own cast accepts every decimal and exponent form with a d/f
    suffix; of what else it accepts, only hexadecimal floats are refused
    here, by the 'x' they must contain. Special values it misses (a signed
    NaN, any case) are matched by name.
    """
    t = strip_blank(c)
    parsed = t.try_cast("double")
    low = F.lower(t)
    return (
        F.when(parsed.isNotNull(), F.when(F.instr(low, "x") == 0, parsed))
        .when(low.isin(*_NAN_NAMES), F.lit(float("nan")))
        .when(low.isin(*_POS_INF_NAMES), F.lit(float("inf")))
        .when(low.isin(*_NEG_INF_NAMES), F.lit(float("-inf")))
    )


CONVERTERS = {"int": to_int, "integer": to_int, "double": to_double}


def convert(c: Column | str, type_name: str) -> Column:
    """Apply the lenient conversion for ``type_name`` ('int' or 'double')."""
    try:
        return CONVERTERS[type_name.lower()](c)
    except KeyError:
        raise ValueError(f"no lenient conversion to {type_name!r}") from None


def fails_conversion(c: Column | str, type_name: str) -> Column:
    """True when the text is present after trimming but does not convert."""
    return ~is_blank(c) & convert(c, type_name).isNull()
