"""Text column expressions: stripping, accent folding, header and phase text.

All functions return Spark ``Column`` expressions, so they run inside the JVM
and whole-stage code generation instead of in Python workers.

Spark has no Unicode normalisation function.  The accent folding here uses a
translation table generated at import time from Python's ``unicodedata``:
for every code point, its NFKD decomposition with combining marks removed.  One
character to one character goes through ``translate``; ligatures, fractions and
wide forms that decompose into several go through a ``replace`` chain that only
runs when such a character is present.  Characters of other blocks that
decompose into several, such as Korean syllables, stay as they are.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space (Unicode White_Space
# plus the ASCII information separators), as a Java regex class.
_WS = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u001c-\u001f]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"

# Blocks whose characters may fold to several ones (ligatures, fractions, widths).
_WIDE_BLOCKS = [(0x00A0, 0x024F), (0x1E00, 0x1EFF), (0x2000, 0x218F), (0xFB00, 0xFB06), (0xFF00, 0xFFEF)]


def _fold(ch: str) -> str:
    decomposed = unicodedata.normalize("NFKD", ch)
    return "".join(c for c in decomposed if not unicodedata.combining(c))


@lru_cache(maxsize=None)
def _fold_tables() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """(translate-from, translate-to, deleted chars, multi-char replacements)."""
    src, dst, deleted, multi = [], [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF or (folded := _fold(ch)) == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif not folded:
            deleted.append(ch)
        elif any(lo <= cp <= hi for lo, hi in _WIDE_BLOCKS):
            multi.append((ch, folded))
    # translate() deletes source characters that have no counterpart, so the
    # deleted characters go last.
    return "".join(src) + "".join(deleted), "".join(dst), "".join(deleted), tuple(multi)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space the way Python's str.strip does."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def collapse_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, rf"{_WS}+", " ")


def fold_accents(c: Column) -> Column:
    """NFKD decomposition with combining marks dropped (other non-ASCII kept)."""
    src, dst, _deleted, multi = _fold_tables()
    out = c
    if multi:
        chain = c
        for ch, rep in multi:
            chain = F.replace(chain, F.lit(ch), F.lit(rep))
        klass = "[" + "".join(ch for ch, _ in multi) + "]"
        out = F.when(c.rlike(klass), chain).otherwise(c)
    return F.translate(out, src, dst)


def ascii_fold(c: Column) -> Column:
    """NFKD decomposition, then every non-ASCII character dropped."""
    return F.regexp_replace(fold_accents(c), r"[^\x00-\x7F]", "")


def normalize_header(c: Column) -> Column:
    """Header text -> lookup key: strip, lower-case, ASCII fold, collapse spaces."""
    return collapse_whitespace(ascii_fold(F.lower(strip(c))))


def header_key(name: str) -> str:
    """What :func:`normalize_header` gives for a name known on the driver."""
    plain = "".join(filter(str.isascii, _fold(name.strip().lower())))
    return re.sub(f"{_WS}+", " ", plain)


def normalize_text(c: Column) -> Column:
    """Category text -> canonical form: strip, upper-case, fold accents,
    collapse white space and drop a trailing '.0'."""
    folded = fold_accents(F.upper(strip(c)))
    return F.regexp_replace(collapse_whitespace(folded), r"\.0$", "")


def blank_to_null(c: Column) -> Column:
    """Stripped text, with an empty result turned into NULL."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)
