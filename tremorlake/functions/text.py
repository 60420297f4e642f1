"""Text cleaning that matches Python's ``str.strip`` and the feed's
``place`` conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace() is true):
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.  Spark's trim() removes only
# the ASCII space, so the set is passed to btrim explicitly.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def region_of(place: Column | str, strip: bool = True) -> Column:
    """Region of a place text: the part after its last comma, all of it if
    there is none.  Null gives null; a trailing comma gives ''.

    With ``strip=False`` the surrounding white space is kept, as an
    unstripped split would leave it.
    """
    tail = F.substring_index(_col(place), ",", -1)
    return py_strip(tail) if strip else tail
