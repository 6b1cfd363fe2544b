"""Normalization of business ids, which arrive with inconsistent case and accents."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import ColumnOrName, as_column

_COMBINING_ACCENTS = r"[\u0300-\u036f]"

# Uppercase Latin letters with a stroke have no Unicode decomposition, so map them explicitly.
_STROKED_LETTERS = {"Đ": "D", "Ħ": "H", "Ł": "L", "Ø": "O"}


def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase Latin, Greek and Cyrillic letters to their base letters."""
    accent_map = dict(_STROKED_LETTERS)
    for letter in filter(str.isupper, map(chr, range(0x80, 0x2000))):
        base = re.sub(_COMBINING_ACCENTS, "", unicodedata.normalize("NFD", letter))
        if base != letter:
            accent_map[letter] = _STROKED_LETTERS.get(base, base)
    return accent_map


_ACCENTED, _PLAIN = map("".join, zip(*_build_accent_map().items()))


def normalize_id(text: ColumnOrName) -> Column:
    """Normalize an id to a case- and accent-insensitive key, preserving whitespace.

    A collated column compares the same way, but rules out hash aggregation and streaming state
    and calls a collator for every sort comparison. This key is a plain string, computed once
    per row, and ASCII ids skip accent stripping.
    """
    text = as_column(text)
    uppercased = F.translate(F.upper(F.lower(text)), _ACCENTED, _PLAIN)
    return F.when(F.octet_length(text) == F.length(text), F.upper(text)).otherwise(
        F.regexp_replace(uppercased, _COMBINING_ACCENTS, "")
    )
