"""Preset text-cleaning pipelines. Each is a single projection, regardless of the number of steps."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions import cleaning
from lexmill.functions.characters import (
    ASCII_PUNCTUATION,
    SPACE_DELIMITED_TOKENS,
    NON_WHITESPACE_RUNS,
)
from lexmill.functions.expressions import ColumnOrName, as_column
from lexmill.functions.tokens import tokenize, remove_stop_words

CleaningStep = Callable[[Column], Column]


@dataclass(frozen=True)
class CleaningRules:
    """Word lists and replacement rules used by the presets. Mappings are applied in iteration order."""

    symbols: Collection[str] = ASCII_PUNCTUATION
    contractions: Mapping[str, str] = field(default_factory=dict)
    replacements: Mapping[str, str] = field(default_factory=dict)
    glued: Mapping[str, str] = field(default_factory=dict)
    latex: Mapping[str, str] = field(default_factory=dict)
    stop_words: Collection[str] = ()

    def space_symbols(self, text: Column) -> Column:
        return cleaning.pad_characters_with_spaces(text, self.symbols)

    def expand_contractions(self, text: Column) -> Column:
        return cleaning.rewrite_in_turn(text, self.contractions)

    def fix_misspellings(self, text: Column) -> Column:
        return cleaning.rewrite_once(text, self.replacements)

    def split_glued_words(self, text: Column) -> Column:
        return cleaning.rewrite_once(text, self.glued)

    def spell_out_formulas(self, text: Column) -> Column:
        return cleaning.spell_out_formulas(text, self.latex)


def apply_steps(text: ColumnOrName, *steps: CleaningStep) -> Column:
    """Apply steps in order. A step is any column-to-column function, including a pandas UDF."""
    return reduce(lambda acc, step: step(acc), steps, as_column(text))


def plain_words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words separated by single spaces, keeping digits and underscores."""
    return F.lower(
        F.trim(F.regexp_replace(cleaning.delete_quotes(text), r"[^\p{L}\p{N}_]+", " "))
    )


def social(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Lowercase a social media post, shorten its URLs, and remove picture links, punctuation and stop words."""
    cleaned = apply_steps(
        text,
        F.lower,
        cleaning.squeeze_white_space,
        cleaning.drop_picture_links,
        cleaning.shorten_urls,
        partial(cleaning.delete_characters, characters=ASCII_PUNCTUATION),
    )
    return F.array_join(
        remove_stop_words(tokenize(cleaned, SPACE_DELIMITED_TOKENS), stop_words), " "
    )


def spaced(text: ColumnOrName, rules: CleaningRules) -> Column:
    """Mask numbers, split each symbol into its own token, and fix known misspellings."""
    return apply_steps(
        text,
        cleaning.mask_numbers,
        rules.space_symbols,
        rules.expand_contractions,
        cleaning.decompose,
        cleaning.collapse_white_space,
        rules.fix_misspellings,
    )


def stripped(text: ColumnOrName, rules: CleaningRules) -> Column:
    """Expand contractions, remove punctuation and multi-digit numbers, and fix known misspellings."""
    return apply_steps(
        text,
        cleaning.mask_numbers,
        rules.expand_contractions,
        cleaning.blank_punctuation,
        rules.space_symbols,
        cleaning.collapse_white_space,
        cleaning.decompose,
        rules.fix_misspellings,
    )


def separated(text: ColumnOrName, rules: CleaningRules) -> Column:
    """Lowercase text, expand contractions, and surround symbols and numbers with spaces."""
    return apply_steps(
        text,
        cleaning.decompose,
        cleaning.collapse_white_space,
        F.lower,
        rules.expand_contractions,
        rules.space_symbols,
        cleaning.space_numbers,
    )


def for_tokenizing(
    separated_text: ColumnOrName, punctuation: bool = True, numbers: bool = False
) -> Column:
    """Prepare ``separated`` output for tokenization. The flags select what to keep; retained numbers are masked."""
    return apply_steps(
        separated_text if punctuation else cleaning.blank_punctuation(separated_text),
        cleaning.mask_numbers if numbers else cleaning.blank_numbers,
        cleaning.squeeze_white_space,
        F.rtrim,
    )


def extract_content_tokens(text: ColumnOrName, rules: CleaningRules) -> Column:
    """Return lowercase word and symbol tokens, with contractions expanded and numbers and stop words removed."""
    steps = (
        cleaning.decompose,
        F.lower,
        rules.expand_contractions,
        rules.space_symbols,
        cleaning.blank_numbers,
    )
    return remove_stop_words(
        tokenize(apply_steps(text, *steps), NON_WHITESPACE_RUNS), rules.stop_words
    )


def for_embeddings(
    text: ColumnOrName, rules: CleaningRules, numbers: bool = True
) -> Column:
    """Normalize text to match a pretrained embedding vocabulary. Retained numbers are split into single digits."""
    return apply_steps(
        text,
        cleaning.decompose,
        cleaning.collapse_white_space,
        rules.expand_contractions,
        rules.fix_misspellings,
        rules.split_glued_words,
        rules.spell_out_formulas,
        rules.space_symbols,
        cleaning.space_digits if numbers else cleaning.blank_numbers,
        cleaning.squeeze_white_space,
        F.rtrim,
    )
