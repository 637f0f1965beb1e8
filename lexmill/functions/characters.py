"""Character classes and token patterns in Java regex syntax, where ``\\w`` and ``\\s`` match ASCII only."""

import string
from collections.abc import Iterable

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
ASCII_PUNCTUATION = string.punctuation

# Token patterns for use with ``tokenize``.
NON_WHITESPACE_RUNS = rf"{NON_SPACE}+"
SPACE_DELIMITED_TOKENS = r"[^ ]+"
WORDS = rf"{WORD_CHARACTER}+"
LONG_WORDS = rf"{WORD_CHARACTER}{{2,}}"
LETTER_RUNS = r"\p{L}+"
LONG_LETTER_RUNS = r"\p{L}{2,}"
WORDS_AND_PUNCTUATION = rf"{WORDS}|{NON_SPACE}"
SENTENCES = rf"{NON_SPACE}++(?:(?<![.!?]){SPACE}++{NON_SPACE}++)*+"


def escape(text: str) -> str:
    """Escape ``text`` so it matches literally, both inside and outside a character class."""
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )


def build_character_class(characters: Iterable[str]) -> str:
    """Build a regex that matches any one of ``characters``, or never matches if there are none."""
    escaped = escape("".join(characters))
    return f"[{escaped}]" if escaped else "(?!)"
