"""Match keys for borough names typed in different ways.

Two keys exist because two consumers match names differently:

* ``fold_key`` is the validation key: lower case, then the acute accents and
  the diaeresis of Spanish vowels dropped.  ``ñ``, punctuation, spaces and
  decomposed accent marks stay, so ``Peñón  A.`` keys as ``peñon  a.``.
* ``normalize_key`` is the looser map key: canonical decomposition, combining
  marks U+0300..U+036F removed, lower case, every run of characters outside
  ``a-z0-9`` turned into one space, trimmed.  ``Peñón  A.`` keys as
  ``penon a``; a NULL name keys as the empty string.

Spark has no Unicode normalisation function, so ``normalize_key`` applies a
``translate`` table generated once, on the driver, from Python's
``unicodedata``: every code point whose decomposition, once its marks are
removed, is a single ASCII letter or digit maps to it.  Any other character
ends up a separator in the key whatever its decomposition, so it needs no
entry.  Composed and decomposed spellings then meet, and the whole key stays a
chain of JVM string functions with no Python in the data path.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vowels with acute accent or diaeresis and their plain letters, for the
# validation key.
FOLD_FROM = "áéíóúü"
FOLD_TO = "aeiouu"

# Combining diacritical marks removed by the map key.
MARKS_PATTERN = "[\\x{0300}-\\x{036F}]"


def fold_key(name: Column) -> Column:
    """Validation key: ``translate(lower(name), 'áéíóúü', 'aeiouu')``; NULL stays NULL."""
    return F.translate(F.lower(name), FOLD_FROM, FOLD_TO)


def _strip_marks(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not 0x300 <= ord(ch) <= 0x36F)


@functools.lru_cache(maxsize=1)
def decomposition_table() -> tuple[str, str]:
    """``(from, to)`` strings for ``translate``: characters whose canonical
    decomposition without combining marks is one ASCII letter or digit."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.decomposition(ch) == "":
            continue
        base = _strip_marks(ch)
        if len(base) == 1 and base != ch and base.isascii() and base.isalnum():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def normalize_key(name: Column) -> Column:
    """Map key: no accents, lower case, punctuation runs as single spaces, trimmed."""
    src, dst = decomposition_table()
    text = F.translate(F.coalesce(name, F.lit("")), src, dst)
    text = F.regexp_replace(text, MARKS_PATTERN, "")
    text = F.lower(text)
    text = F.regexp_replace(text, "[^a-z0-9]+", " ")
    return F.trim(text)


def normalize_key_py(name: str | None) -> str:
    """The same key in plain Python, for one value typed by a user."""
    import re

    text = _strip_marks(name or "").lower()
    return re.sub(r"[^a-z0-9]+", " ", text).strip()
