"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks always separate words, regardless of the delimiters.
LINE_BREAKS = "\r\n"
# Characters trimmed from each word: the space and all control characters below it.
TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def _negated_char_class(characters: str) -> str:
    """Build a regex character class that excludes ``characters``, escaping each so it is treated literally."""
    return (
        "[^"
        + "".join(f"\\x{{{ord(character):x}}}" for character in sorted(set(characters)))
        + "]"
    )


def split_words(
    text: Column | str, delimiters: str, keep_empty: bool = False
) -> Column:
    """Split ``text`` on ``delimiters`` into trimmed tokens, preserving order and case.

    Whitespace-only tokens are dropped, or returned as empty strings if ``keep_empty`` is set.
    """
    token_char = _negated_char_class(delimiters + LINE_BREAKS)
    visible_char = _negated_char_class(delimiters + TRIM_CHARS)
    # Match from a token's first to last visible character to split, trim and drop blanks in a single scan.
    word_pattern = f"{visible_char}(?:{token_char}*{visible_char})?"
    if keep_empty:
        tokens = F.regexp_extract_all(text, F.lit(f"{token_char}+"), 0)
        return F.transform(
            tokens, lambda token: F.regexp_extract(token, word_pattern, 0)
        )
    return F.regexp_extract_all(text, F.lit(word_pattern), 0)
