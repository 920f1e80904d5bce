"""Text rules of the stored table.

Keys, sources and levels compare ignoring case and trailing spaces, as the
store's collation does; "blank" means null, empty or only Unicode white space;
length limits count UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    "\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
BLANK_PATTERN = f"^[{WHITE_SPACE_CLASS}]*\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or only-white-space text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def fold(c: Column | str) -> Column:
    """Comparison form: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2).

    Code points bound the count from below and twice the code points from
    above, so the encoding is only computed when the bounds disagree.
    """
    c = _col(c)
    n = F.length(c)
    return F.when(F.octet_length(c) == n, n).otherwise(
        F.octet_length(F.encode(c, "UTF-16LE")) / F.lit(2)).cast("long")


def fold_in(c: Column | str, labels) -> Column:
    """``c`` matches one of ``labels`` ignoring case and trailing spaces."""
    if isinstance(labels, str):
        labels = [labels]
    return fold(c).isin([fold(F.lit(x)) for x in labels])


def cut_utf16(text, limit: int) -> Column:
    """The longest beginning of ``text`` with at most ``limit`` UTF-16 units that
    splits no surrogate pair."""
    text = F.col(text) if isinstance(text, str) else text
    units = F.encode(text, "UTF-16BE")
    # A first half of a pair in the last place has lost its second half.
    halved = F.hex(F.substring(units, 2 * limit - 1, 1)).between("D8", "DB")
    kept = F.decode(F.when(halved, F.substring(units, 1, 2 * limit - 2))
                    .otherwise(F.substring(units, 1, 2 * limit)), "UTF-16BE")
    return F.when(utf16_units(text) > limit, kept).otherwise(text)
