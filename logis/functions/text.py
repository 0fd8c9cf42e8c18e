"""String column expressions shared by the sale, payload and page readers.

Everything here builds JVM-side Column expressions, so callers stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes (every c with c.isspace()): ASCII
# white space, the separators U+001C-U+001F, NEL, no-break space, U+1680,
# the spaces U+2000-U+200A, line and paragraph separators, narrow no-break
# space, U+205F and the ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, ASCII digits with at most one
# point, optional exponent. Thousands separators, `nan` and `inf` fail.
DECIMAL_NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Same without an exponent, as the bond-yield feed writes its values.
PLAIN_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space, as Python's str.strip()."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def ustrip_or_null(c: Column | str) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = ustrip(c)
    return F.when(s != "", s)


def decimal_text(c: Column | str) -> Column:
    """A landed amount stripped, with `,` read as `.`."""
    return F.translate(ustrip(c), ",", ".")


def decimal_from_text(s: Column, pattern: str = DECIMAL_NUMBER) -> Column:
    """Cast text already shaped by `decimal_text` when it matches `pattern`."""
    return F.when(s.rlike(pattern), s.try_cast("double"))


def finite(v: Column) -> Column:
    """The value when finite, else NULL (NaN and infinities fail `abs(v) < inf`)."""
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_decimal(c: Column | str, pattern: str = DECIMAL_NUMBER) -> Column:
    """Parse a landed amount with decimal comma or point as a finite double.

    The text is stripped, `,` becomes `.`, and it must match `pattern`
    before the cast, so strings Spark would otherwise accept (`1d`, `Infinity`)
    stay NULL. Overflow to infinity is NULL too. Hot paths stage the three
    steps as separate columns (see `operators.sales.classify_lines`).
    """
    return finite(decimal_from_text(decimal_text(c), pattern))


def path_segment(path: Column | str, index: int) -> Column:
    """1-based segment of a `/`-separated landed path (no regular expression)."""
    return F.substring_index(F.substring_index(col_of(path), "/", index), "/", -1)


def half_up(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero to `scale` decimals in double arithmetic.

    floor(|x| * 10^scale + 0.5) / 10^scale with the sign put back, as DuckDB
    rounds doubles; Spark's `round` would first go through the shortest
    decimal text of the value, which can differ by one unit in the last place
    for values within a rounding error of a tie (2548.575 here rounds to 2548.57,
    there to 2548.58).
    """
    x = col_of(c).cast("double")
    f = float(10**scale)
    up = F.floor(F.abs(x) * f + 0.5).cast("double") / f
    return F.when(x < 0, -up).otherwise(up)
