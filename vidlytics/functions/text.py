"""Unicode-aware text expressions.

Spark's ``trim`` removes only spaces and ``\\s`` only ASCII whitespace, while
the collector strips and splits with Python's notion of whitespace. These
expressions use that exact character set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII tab, line feed, vertical
# tab, form feed, carriage return, the four information separators 0x1C-0x1F,
# space, next line, no-break space, ogham space mark, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = f"[{WHITESPACE_CLASS}]"
NON_WS_RUN = f"[^{WHITESPACE_CLASS}]+"
_STRIP = f"^{WS}+|{WS}+$"

# Letters that have case; Python's title case starts a word at each of these
# that follows a character without case.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_WORD_START = f"(?<=[^{_CASED}])(?=[{_CASED}])"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, _STRIP, "")


def word_count(c: Column) -> Column:
    """Number of runs of non-whitespace characters."""
    return F.regexp_count(c, F.lit(NON_WS_RUN))


def title_case(c: Column) -> Column:
    """Python-style title case: ``GAMING`` -> ``Gaming``, ``sci-fi`` -> ``Sci-Fi``.

    ``initcap`` capitalises only after spaces, so the text is split in front of
    every cased letter that follows an uncased character, and each piece gets an
    upper-case first character and lower-case rest.
    """
    pieces = F.split(c, _WORD_START)
    cap = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(cap, "")
