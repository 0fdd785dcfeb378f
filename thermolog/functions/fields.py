"""Column expressions over raw observation lines.

A raw line is ``ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME`` with
no quoting.  Every helper here is a built-in Spark expression, so parsing runs
inside whole-stage codegen and no row ever enters Python.

Field positions are 1-based, as in the file format description: field 1 is the
station id, field 2 the date, field 3 the element, field 4 the value in tenths
and field 6 the quality flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION = 1
DATE = 2
ELEMENT = 3
VALUE = 4
Q_FLAG = 6

# White space allowed around a number (Java's ``\s``).
_SPACE = " \t\n\r\f\x0b"
# Characters an integer may hold: an optional sign, digits, and white space.
_INTEGER_CHARS = "0123456789+-" + _SPACE
# Characters a decimal number may hold: sign, digits, point, exponent marker.
_DECIMAL_CHARS = "0123456789+-.eE" + _SPACE


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return (CR LF files read as LF)."""
    c = col_of(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column | str, max_fields: int = -1) -> Column:
    """Split at every comma: n commas give n + 1 fields, empty ones kept.

    Quotes are literal.  A blank line gives one empty field.  With
    ``max_fields`` the split stops there and the last field holds the rest of
    the line.
    """
    return F.split(col_of(line), ",", max_fields)


def field(fields: Column | str, position: int) -> Column:
    """Field at a 1-based position; NULL when the line is shorter."""
    return F.get(col_of(fields), position - 1)


def _only(text: Column, chars: str) -> Column:
    """True when every character of ``text`` is one of ``chars``."""
    return F.translate(text, chars, "") == F.lit("")


def parse_integer(text: Column | str) -> Column:
    """Integer of an optional sign and digits with white space around, else NULL.

    The character check rejects every other form before the cast, whose own
    parser then fixes the order (``+-1``, ``1 2`` and ``-`` give NULL).  It is
    equivalent to matching ``^\\s*[+-]?[0-9]+\\s*$`` and much cheaper than a
    regular expression.
    """
    t = col_of(text)
    return F.when(_only(t, _INTEGER_CHARS), t.try_cast("int"))


def parse_decimal(text: Column | str) -> Column:
    """Double of a plain decimal number (sign, digits, fraction, exponent), else NULL.

    Spark's cast also reads ``NaN``, ``Infinity``, hexadecimal and ``12d``
    forms; none of them passes the character check, so the result equals
    matching ``^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$``.
    """
    t = col_of(text)
    return F.when(_only(t, _DECIMAL_CHARS), t.try_cast("double"))


def real_date(text: Column | str) -> Column:
    """Date of a text that is exactly ``YYYYMMDD`` and names a real day, else NULL."""
    t = col_of(text)
    dashed = F.concat(t.substr(1, 4), F.lit("-"), t.substr(5, 2), F.lit("-"), t.substr(7, 2))
    return F.when((F.length(t) == 8) & _only(t, "0123456789"), dashed.try_cast("date"))


def is_code(text: Column | str, length: int) -> Column:
    """Whether a text has ``length`` characters, all of them A to Z or 0 to 9."""
    t = col_of(text)
    return (F.length(t) == length) & _only(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


def strip_bom(line: Column | str) -> Column:
    """The line without a leading byte-order mark."""
    c = col_of(line)
    return F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)


def year_of(date_str: Column | str) -> Column:
    """Year from the first four characters of the date field, trimmed.

    The rest of the date is not checked: ``19901399`` and ``1990-06-01`` both
    give 1990.  NULL when the field is absent or not an integer.
    """
    return parse_integer(F.substring(col_of(date_str), 1, 4))


def to_celsius(data_value: Column | str, divisor: float = 10.0) -> Column:
    """Degrees from a value in tenths; no range or sentinel check (-9999 gives -999.9)."""
    return parse_decimal(data_value) / F.lit(divisor)


def abs_diff(a: Column | str, b: Column | str) -> Column:
    """Absolute difference in double arithmetic, unrounded (NaN when either is NaN)."""
    return F.abs(col_of(a) - col_of(b))


def within_tolerance(a: Column | str, b: Column | str, tolerance: float = 0.05) -> Column:
    """Inclusive absolute tolerance.  NULL or NaN on either side gives false.

    Spark orders NaN above every number, so ``NaN <= t`` is already false; the
    explicit test keeps the rule readable.
    """
    a, b = col_of(a), col_of(b)
    ok = abs_diff(a, b) <= F.lit(float(tolerance))
    return F.coalesce(ok & ~F.isnan(a) & ~F.isnan(b), F.lit(False))


def percentage(matched: Column | str, total: Column | str) -> Column:
    """100 * matched / total; NULL when total is 0."""
    return F.try_divide(col_of(matched).cast("double"), col_of(total)) * F.lit(100.0)
