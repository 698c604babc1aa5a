"""Text and number parsing expressions for the raw feeds.

All of them are JVM-side Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: space, tab, newline, carriage return,
# form feed and vertical tab.
_WS = " \t\n\r\f\x0B"

# A decimal number with optional sign and fraction, no grouping: place ids.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]*)?$"
# An integer with optional sign: ids under strict cleaning.
INTEGER_TEXT = r"^[-+]?[0-9]+$"
# A measure value once its grouping dots are gone and its comma is a dot.
LOCALE_NUMBER_REST = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines); NULL stays NULL."""
    return F.btrim(col, F.lit(_WS))


def parse_locale_number(v: Column, thousands: str = ".", decimal: str = ",") -> Column:
    """Read a number written with grouping ``thousands`` and decimal mark ``decimal``.

    Every grouping character is deleted (so ``1234.5`` reads as 12345), the
    decimal mark becomes a dot, and the rest must be an optional minus sign and
    digits with at most one dot. Anything else is NULL.
    """
    rest = F.translate(F.replace(strip_ws(v), F.lit(thousands), F.lit("")), decimal, ".")
    return F.when(rest.rlike(LOCALE_NUMBER_REST), rest.try_cast("double"))


def truncated_id(raw: Column, pattern: str = DECIMAL_TEXT, type_: str = "bigint") -> Column:
    """Read an id written as a decimal number, truncated toward zero.

    Surrounding white space is ignored; text that does not match ``pattern``
    (or overflows ``type_``) gives NULL.
    """
    s = strip_ws(raw)
    return F.when(s.rlike(pattern), F.substring_index(s, ".", 1).try_cast(type_))


def is_integer_text(raw: Column) -> Column:
    """True when ``raw`` is an integer with optional sign and surrounding white space."""
    return strip_ws(raw).rlike(INTEGER_TEXT)


def json_member_text(doc: Column, member: str) -> Column:
    """Text of a top-level member of a JSON object; NULL when absent, JSON null or not an object."""
    return F.get_json_object(doc, f"$.{member}")


def is_json(doc: Column) -> Column:
    """True when the whole of ``doc`` is one valid JSON value.

    Spark's JSON functions stop at the end of the first value. So the text is
    read once between two marks in an array and once in an object: what could
    close the one early is an error in the other.
    """
    in_array = F.json_array_length(F.concat(F.lit("[0,"), doc, F.lit(",0]"))) == 3
    in_object = F.json_object_keys(F.concat(F.lit('{"a":'), doc, F.lit(',"b":0}'))) == F.array(F.lit("a"), F.lit("b"))
    return F.coalesce(in_array & in_object, F.lit(False))


def is_json_object(doc: Column) -> Column:
    """True when ``doc`` is valid JSON text holding an object."""
    return F.json_object_keys(doc).isNotNull() & is_json(doc)


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals with halves to even, as a double."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) if places else F.rint(x)


def storage_decimal(x: Column) -> Column:
    """Round a double to two places, halves away from zero, as decimal(18,2).

    The double goes through its shortest decimal text first, so 0.125 gives
    0.13 the way the warehouse's NUMERIC(18,2) stores it. Twenty decimals hold
    that text exactly, so it is rounded once. Values out of range give NULL.
    """
    return x.cast("string").try_cast("decimal(38,20)").try_cast("decimal(18,2)")
