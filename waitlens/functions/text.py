"""String expressions used by cleaning: trimming, match keys and title case.

All are built-in Spark expressions, so they run inside whole-stage codegen
(title case uses a higher-order function and stays on the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab, line breaks, space,
# next line, no-break space, ogham mark, the U+2000 block, separators, ideographic space).
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Split point before every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: str | Column) -> Column:
    """Missing text reads as the empty string."""
    return F.coalesce(col(c), F.lit(""))


def utrim(c: str | Column) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, ...) from both ends."""
    return F.btrim(col(c), F.lit(UNICODE_SPACES))


def collapse_spaces(c: str | Column) -> Column:
    """Turn every run of Unicode white space into one ASCII space."""
    return F.regexp_replace(col(c), r"(?U)\s+", " ")


def entity_key(c: str | Column) -> Column:
    """Match key of a free-text name: missing as '', trimmed, lower case, single spaces."""
    return collapse_spaces(F.lower(utrim(blank_if_null(c))))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter and every letter that follows a non-letter; lower the rest.

    `initcap` only capitalises after spaces, so 'north-east' would stay 'North-east'.
    """
    pieces = F.split(F.lower(col(c)), _WORD_START)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


# Parts of a title-cased name and how they are written, replaced in this order.
WRITTEN_AS = (
    ("Of ", "of "),
    ("And ", "and "),
    ("St. Michael'S", "St. Michael's"),
    ("St Michaels", "St. Michael's"),
)


def display_name(key: str | Column) -> Column:
    """Display form of a canonical hospital key: title case, with the spellings of `WRITTEN_AS`."""
    name = title_case(key)
    for titled, written in WRITTEN_AS:
        name = F.replace(name, F.lit(titled), F.lit(written))
    return name
