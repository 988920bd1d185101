"""Case-insensitive code matching, one UTF-16 code unit at a time.

Two codes match when they have the same number of UTF-16 code units and each
pair of units ``a``, ``b`` satisfies ``a == b``, or ``upper(a) == upper(b)``,
or ``lower(upper(a)) == lower(upper(b))``, using the simple one-character case
mappings of Unicode. That relation is the same as comparing
``fold(c) = lower(upper(c))`` unit by unit, so we fold both sides and compare.

Spark's ``upper``/``lower`` apply full case mappings (``ß`` becomes ``SS``)
and change lengths, so they cannot be used. Instead the fold of every code
unit is derived once from Python's Unicode tables and applied with Spark's
``translate``, which maps code points one by one inside the JVM.
Supplementary characters (outside the BMP) are two code units whose simple
mappings are themselves, so they are left unchanged.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F


def _simple_upper(c: str) -> str:
    up = c.upper()
    return up if len(up) == 1 else c


def _simple_lower(c: str) -> str:
    low = c.lower()
    return low[0] if low else c


def fold_unit(c: str) -> str:
    """Fold one BMP character: lower-case of its upper-case, simple mappings."""
    if ord(c) > 0xFFFF:
        return c
    return _simple_lower(_simple_upper(c))


def fold_text(text: str) -> str:
    """Fold a Python string the way :func:`folded` folds a column."""
    return "".join(fold_unit(c) for c in text)


@functools.lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: every BMP character whose
    fold differs from itself, and its fold. Surrogates are skipped."""
    src, dst = [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        c = chr(cp)
        f = fold_unit(c)
        if f != c:
            src.append(c)
            dst.append(f)
    return "".join(src), "".join(dst)


def folded(col: Column) -> Column:
    """Fold a string column; NULL stays NULL."""
    src, dst = fold_table()
    return F.translate(col, src, dst)


def matches_code(col: Column, code: str) -> Column:
    """True when ``col`` equals ``code`` ignoring case unit by unit.

    Only characters that fold onto a character of the folded code need
    translating. Any other character ``x`` cannot occur in the folded code
    either: if it did, ``x`` would be some fold and, the fold being
    idempotent, its own fold, which is not in the code. So leaving it
    untranslated fails the comparison exactly as folding it would, and the
    translation table stays small.
    A NULL column gives NULL; callers that route on it must treat NULL as
    "no match".
    """
    target = fold_text(code)
    wanted = set(target)
    src, dst = fold_table()
    pairs = [(s, d) for s, d in zip(src, dst) if d in wanted]
    column = col
    if pairs:
        column = F.translate(col, "".join(s for s, _ in pairs), "".join(d for _, d in pairs))
    return column == F.lit(target)
