"""Normalization and fuzzy matching of person names."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.fields import null_to_empty

# Maps each accented lowercase Latin letter to its base letter, derived from the Unicode character names.
_ACCENT_FOLDING_MAP = {
    chr(code): match[1].lower()
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
    if (
        match := re.match(
            "LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(chr(code), "")
        )
    )
}


def normalize_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces into one. Other whitespace is preserved."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def fold_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and remove everything except letters and digits."""
    folded = F.translate(
        F.lower(null_to_empty(name)),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.regexp_replace(folded, r"[^\p{L}\p{N}]+", "")


def deletion_neighborhood_keys(name: Column) -> Column:
    """Hash the name and each of its single-character deletions. Names one edit apart share at least one hash."""
    indices = F.sequence(F.lit(0), F.length(name))
    return F.array_distinct(
        F.transform(
            indices,
            lambda i: F.xxhash64(F.concat(F.left(name, i), F.substr(name, i + 2))),
        )
    )


def is_one_edit_apart(a: Column, b: Column) -> Column:
    """Return whether the strings differ by one insertion, deletion, substitution or adjacent transposition."""

    def is_transposed_at(i: Column) -> Column:
        return F.overlay(a, F.reverse(F.substr(a, i, F.lit(2))), i) == b

    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | (
        (distance == 2) & F.exists(F.sequence(F.lit(1), F.length(a)), is_transposed_at)
    )
