"""Individual text-cleaning steps. Each maps a string column to a string column and preserves nulls."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexmill.functions.characters import (
    ASCII_PUNCTUATION,
    NON_SPACE,
    SPACE,
    WORD_CHARACTER,
    build_character_class,
    escape,
)
from lexmill.functions.expressions import ColumnOrName, typed_literal


@F.arrow_udf(StringType())
def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def decompose(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFKD, keeping combining marks. Uses an Arrow UDF because Spark has no built-in for it."""
    return _normalize_nfkd(text)


def drop_non_ascii(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\P{ASCII}+", "")


def fold_ascii(text: ColumnOrName) -> Column:
    """Strip accents, so that ``é`` becomes ``e``. Characters without an ASCII base are removed."""
    return drop_non_ascii(decompose(text))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}++\z", "")


def squeeze_white_space(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(text, f"{SPACE}+", " ")


def collapse_white_space(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space and trim both ends."""
    return F.trim(squeeze_white_space(text))


def delete_characters(text: ColumnOrName, characters: Iterable[str]) -> Column:
    return F.regexp_replace(text, build_character_class(characters), "")


def delete_quotes(text: ColumnOrName) -> Column:
    """Remove ASCII quotes and backslashes, so that ``isn't`` remains a single token."""
    return delete_characters(text, "\\'\"")


def pad_characters_with_spaces(text: ColumnOrName, characters: Iterable[str]) -> Column:
    """Surround each of the given characters with spaces."""
    return pad_matches_with_spaces(text, build_character_class(characters))


def pad_matches_with_spaces(text: ColumnOrName, *patterns: str) -> Column:
    """Surround each match of any pattern with spaces, to split concatenated words."""
    return F.regexp_replace(
        text, "|".join(patterns) or build_character_class(""), " $0 "
    )


def space_digits(text: ColumnOrName) -> Column:
    """Surround each ASCII digit with spaces."""
    return pad_matches_with_spaces(text, "[0-9]")


def space_numbers(text: ColumnOrName) -> Column:
    """Surround each run of ASCII digits with spaces."""
    return pad_matches_with_spaces(text, "[0-9]+")


def blank_punctuation(text: ColumnOrName) -> Column:
    """Replace ASCII punctuation with spaces. Backslashes are kept because they start LaTeX commands."""
    return F.regexp_replace(
        text, build_character_class(ASCII_PUNCTUATION.replace("\\", "")), " "
    )


def blank_numbers(text: ColumnOrName) -> Column:
    """Replace each run of Unicode decimal digits with a space."""
    return F.regexp_replace(text, r"\p{Nd}+", " ")


def mask_numbers(text: ColumnOrName) -> Column:
    """Mask each run of two or more ASCII digits with one ``#`` per digit, capped at five."""
    capped = F.regexp_replace(text, "[0-9]{5,}", "#####")
    return F.regexp_replace(capped, "[0-9](?:(?=[0-9])|(?<=[0-9]{2}))", "#")


def strip_markup(text: ColumnOrName) -> Column:
    """Replace each single-line ``<...>`` tag with a space."""
    tag_prefix = r"<[^\n][^>\n]*+"
    return _replace_with_skip(
        text, rf"[^<]++|{tag_prefix}(?!>)|<(?![^\n])", f"{tag_prefix}>", " "
    )


def _replace_with_skip(
    text: ColumnOrName, skip_pattern: str, pattern: str, replacement: str
) -> Column:
    """Replace matches in linear time, using ``skip_pattern`` to consume segments where no match can start.

    A naive search would rescan such a segment from each character. Capture groups in ``pattern`` are numbered from 2.
    """
    return F.regexp_replace(
        text, rf"\G((?:{skip_pattern})*+){pattern}", f"$1{replacement}"
    )


def drop_picture_links(text: ColumnOrName) -> Column:
    """Remove tokens that start with ``pic.``."""
    return F.regexp_replace(
        text, rf"pic\.(?<!{NON_SPACE}pic\.){NON_SPACE}*{SPACE}*", ""
    )


def shorten_urls(text: ColumnOrName) -> Column:
    """Replace a URL's prefix with the name before its first dot: ``http://example.com`` becomes ``example``."""
    up_to_word_start = f"(?:|.*?(?!{WORD_CHARACTER}).)"
    non_url_line_tail = (
        rf"(?!https?{up_to_word_start}{WORD_CHARACTER}++\.{WORD_CHARACTER})http.*+"
    )
    url_pattern = (
        rf"https?{up_to_word_start}({WORD_CHARACTER}++)\.{WORD_CHARACTER}+(?:/{SPACE})?"
    )
    return _replace_with_skip(
        text, f"[^h]++|h(?!ttp)|{non_url_line_tail}", url_pattern, "$2"
    )


def rewrite_in_turn(text: ColumnOrName, rules: Mapping[str, str]) -> Column:
    """Apply literal replacements sequentially, each to the output of the previous one."""
    pairs = typed_literal(list(rules.items()), "array<array<string>>")
    return F.aggregate(pairs, text, lambda acc, rule: F.replace(acc, rule[0], rule[1]))


def rewrite_once(
    text: ColumnOrName, rules: Mapping[str, str], longest_first: bool = False
) -> Column:
    """Apply literal replacements in a single pass, including inside words, without rescanning the output.

    The leftmost match takes precedence. If several terms match at the same position, the first listed is used, or
    the longest if ``longest_first`` is set.
    """
    term_pattern = _build_alternation(
        sorted(rules, key=len, reverse=True) if longest_first else rules
    )
    # Each segment is either a term or the text up to the next term; the latter never equals a term.
    segments = F.regexp_extract_all(
        text, F.lit(rf"(?s){term_pattern}|.+?(?={term_pattern}|\z)"), 0
    )
    mapping = typed_literal(dict(rules), "map<string,string>")
    return F.array_join(
        F.transform(segments, lambda s: F.coalesce(F.try_element_at(mapping, s), s)), ""
    )


def _build_alternation(terms: Iterable[str]) -> str:
    """Build a regex matching any of the terms, grouped by first character so that most positions fail fast."""
    suffixes_by_char = defaultdict(list)
    for term in terms:
        suffixes_by_char[term[0]].append(escape(term[1:]))
    branches = (
        f"{escape(char)}(?:{'|'.join(suffixes)})"
        for char, suffixes in suffixes_by_char.items()
    )
    return f"(?={build_character_class(suffixes_by_char)})(?:{'|'.join(branches)})"


def spell_out_formulas(text: ColumnOrName, commands: Mapping[str, str]) -> Column:
    """Replace ``[math]`` tags, the given LaTeX commands and any remaining backslashes with words."""
    untagged = F.regexp_replace(text, r"\[/?math\]", " LaTex math ")
    return F.replace(rewrite_once(untagged, commands), F.lit("\\"), F.lit(" LaTex "))
