"""Span annotations over the tokens of a sentence.

A span is a struct with zero-based token indices ``start`` (inclusive) and ``end`` (exclusive), and often
a ``label``. Each sentence stores its spans as an array in text order, so no shuffle is needed.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions.expressions import (
    ColumnOrName,
    as_column,
    between,
    bind,
    typed_literal,
    array_indices,
)

NOUN_PHRASE_GRAMMAR = "<DT>?<JJ>*<NN>"
WORD_SHAPES = {
    "x": r"\A\p{Ll}",
    "Xx": r"\A\p{Lu}\p{Ll}",
    "X": r"\A\p{L}",
    "0": r"\A\p{N}",
}

_GRAMMAR_TAG_PATTERN = re.compile("<([^<>]+)>")


def letters_only(token: ColumnOrName) -> Column:
    return F.regexp_replace(token, r"\P{L}+", "")


def word_shape(token: ColumnOrName) -> Column:
    """Return a coarse feature for unseen words: the first matching ``WORD_SHAPES`` key, else the first character."""
    shape_cases = (
        F.when(as_column(token).rlike(pattern), shape)
        for shape, pattern in WORD_SHAPES.items()
    )
    return F.coalesce(*shape_cases, F.substring(token, 1, 1))


def span_text(tokens: ColumnOrName, span: Column) -> Column:
    """Join the span's non-null tokens with spaces."""
    return F.array_join(between(tokens, span["start"], span["end"]), " ")


def find_phrase_spans(tags: ColumnOrName, grammar: str = NOUN_PHRASE_GRAMMAR) -> Column:
    """Return the leftmost non-overlapping spans whose tags match ``grammar``.

    The grammar is a regular expression in which ``<TAG>`` matches one token with exactly that tag.
    """
    grammar_tags = dict.fromkeys(_GRAMMAR_TAG_PATTERN.findall(grammar))
    tag_codes = {tag: chr(0x100 + i) for i, tag in enumerate(grammar_tags)}
    code_map = typed_literal(tag_codes, "map<string,string>")
    encoded = F.array_join(
        F.transform(tags, lambda tag: F.try_element_at(code_map, tag)), "", "-"
    )
    pattern = _GRAMMAR_TAG_PATTERN.sub(lambda match: tag_codes[match[1]], grammar)
    bracketed = F.regexp_replace(
        encoded,
        f"(?<phrase>{pattern})|(?<passed>{_build_skip_pattern(pattern)})",
        "[${phrase}]${passed}",
    )

    def extract_spans(chars: Column) -> Column:
        def find_token_offsets(bracket: str, brackets_before: int) -> Column:
            bracket_positions = F.filter(
                array_indices(chars), lambda i: F.get(chars, i) == bracket
            )
            return F.transform(
                bracket_positions,
                lambda pos, span_idx: pos - 2 * span_idx - brackets_before,
            )

        return F.zip_with(
            find_token_offsets("[", 0), find_token_offsets("]", 1), _make_span
        )

    return F.filter(
        bind(F.split(bracketed, ""), extract_spans),
        lambda span: span["end"] > span["start"],
    )


def _build_skip_pattern(pattern: str) -> str:
    """Build a regex for the tags that can be skipped after ``pattern`` fails, to avoid retrying at every tag.

    Without counted quantifiers or repeated groups, a pattern cannot distinguish runs of one tag longer than itself.
    Once it fails in such a run, it keeps failing until only ``len(pattern)`` tags of the run remain.
    """
    return (
        "(?!)"
        if re.search(r"\)[*+]|\{|\(\?<", pattern)
        else rf"(?<tag>[^-])\k<tag>*(?=\k<tag>{{{len(pattern)}}})"
    )


def iob_tags_to_spans(tags: ColumnOrName) -> Column:
    """Merge ``B-X`` and ``I-X`` tags into labelled spans. An ``I-X`` with no span to continue starts a new one."""

    def merge_tags(iob_tags: Column, labels: Column) -> Column:
        def is_continuation(i: Column) -> Column:
            is_inside = F.get(iob_tags, i) == F.concat(
                F.lit("I-"), F.get(labels, i - 1)
            )
            return F.coalesce(is_inside, F.lit(False))

        labelled_indices = F.filter(
            array_indices(labels), lambda i: F.get(labels, i).isNotNull()
        )
        return F.zip_with(
            F.filter(labelled_indices, lambda i: ~is_continuation(i)),
            F.filter(labelled_indices, lambda i: ~is_continuation(i + 1)),
            lambda first, last: _make_span(first, last + 1).withField(
                "label", F.get(labels, first)
            ),
        )

    def get_label(tag: Column) -> Column:
        return F.when(F.substring(tag, 1, 2).isin("B-", "I-"), F.substr(tag, F.lit(3)))

    return bind(
        tags,
        lambda iob_tags: bind(
            F.transform(iob_tags, get_label),
            lambda labels: merge_tags(iob_tags, labels),
        ),
    )


def spans_to_iob_tags(spans: ColumnOrName, token_count: Column) -> Column:
    """Convert spans to one ``B-``, ``I-`` or ``O`` tag per token. Inverse of ``iob_tags_to_spans``."""

    def build_tags(all_spans: Column) -> Column:
        def build_gap_tags(gap_end: Column, next_idx: Column) -> Column:
            return F.array_repeat(
                F.lit("O"),
                gap_end - F.coalesce(F.get(all_spans, next_idx - 1)["end"], F.lit(0)),
            )

        def build_gap_and_span_tags(span: Column, i: Column) -> Column:
            inside_tags = F.array_repeat(
                F.concat(F.lit("I-"), span["label"]), span["end"] - span["start"] - 1
            )
            return F.concat(
                build_gap_tags(span["start"], i),
                F.array(F.concat(F.lit("B-"), span["label"])),
                inside_tags,
            )

        return F.concat(
            F.flatten(F.transform(all_spans, build_gap_and_span_tags)),
            build_gap_tags(token_count, F.array_size(all_spans)),
        )

    return bind(spans, build_tags)


def resolve_overlapping_spans(spans: ColumnOrName) -> Column:
    """Select non-overlapping spans greedily from left to right, preferring the longest span at each position.

    A fold would copy the selected spans at every step. Instead, span boundaries are serialized in text order, with
    ``(7,`` for the start of span 7 and ``)7,`` for its end. A single regex scan then matches a start and skips to its
    end, with no other state to track. Ties go to the first span listed. Spans must be non-empty.
    """

    def build_boundaries(span: Column, span_idx: Column) -> Column:
        def make_boundary(pos: Column, sort_key: Column, bracket: str) -> Column:
            fields = {
                "at": pos,
                "order": sort_key,
                "number": span_idx,
                "mark": F.concat(F.lit(bracket), span_idx, F.lit(",")),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        # At the same position, ends sort before starts, and starts sort by descending span length.
        return F.array(
            make_boundary(span["start"], -span["end"], "("),
            make_boundary(span["end"], F.lit(-(2**31)), ")"),
        )

    def select_spans(all_spans: Column) -> Column:
        markers = F.array_join(
            F.sort_array(F.flatten(F.transform(all_spans, build_boundaries)))["mark"],
            "",
        )
        selected_indices = F.regexp_extract_all(
            markers, F.lit(r"\((\d+),.*?\)\1,"), 1
        ).cast("array<int>")
        return F.transform(selected_indices, lambda i: F.get(all_spans, i))

    return bind(
        spans,
        lambda all_spans: F.when(
            F.array_size(all_spans) > 1, select_spans(all_spans)
        ).otherwise(all_spans),
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
