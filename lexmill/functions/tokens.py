"""Tokenization, n-gram and id sequence expressions. Null text yields a null array."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions import cleaning
from lexmill.functions.characters import LONG_WORDS, WORD_CHARACTER
from lexmill.functions.expressions import ColumnOrName, bind, array_indices


def tokenize(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order. See ``functions.characters`` for common patterns."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_overlapping_chunks(
    text: ColumnOrName, pattern: str, overlap: int, length: int = 4096
) -> Column:
    """Split long text at word boundaries into chunks that overlap by ``overlap`` tokens.

    Every window of ``overlap + 1`` tokens falls in exactly one chunk, and no task has to hold all the
    tokens of a very long document in memory at once.
    """
    chunk_body = f".{{1,{length}}}+{WORD_CHARACTER}*+"
    return F.regexp_extract_all(
        text,
        F.lit(f"(?s)(?=({chunk_body}(?>.*?(?:{pattern})){{0,{overlap}}})){chunk_body}"),
        1,
    )


def remove_stop_words(
    tokens: ColumnOrName, stop_words: Collection[str], ignore_case: bool = False
) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    stop_list = [word.lower() if ignore_case else word for word in stop_words]
    return F.filter(
        tokens,
        lambda token: ~(F.lower(token) if ignore_case else token).isin(stop_list),
    )


def word_ngrams(tokens: ColumnOrName, min_n: int, max_n: int) -> Column:
    """Return all space-joined n-grams of ``min_n`` to ``max_n`` tokens, ordered by length and then position."""

    def build_ngrams(words: Column, n: int) -> Column:
        if n == 1:
            return words
        return F.transform(
            _window_starts(words, n),
            lambda first, i: F.concat_ws(
                " ", first, *(F.get(words, i + offset) for offset in range(1, n))
            ),
        )

    return bind(
        tokens,
        lambda words: F.concat(
            *(build_ngrams(words, n) for n in range(min_n, max_n + 1))
        ),
    )


def sliding_windows(items: ColumnOrName, n: int) -> Column:
    """Return each window of ``n`` elements as an array, for keys that must not be concatenated into a string."""
    return bind(
        items,
        lambda array: F.transform(
            _window_starts(array, n), lambda _, i: F.slice(array, i + 1, n)
        ),
    )


def _window_starts(items: Column, n: int) -> Column:
    return F.slice(items, 1, F.greatest(F.array_size(items) - (n - 1), F.lit(0)))


def char_ngrams(tokens: ColumnOrName, n: int = 3) -> Column:
    """Return all n-grams of ``n`` code points within each token. Tokens must not contain spaces."""
    return F.regexp_extract_all(
        F.array_join(tokens, " "), F.lit(f"(?=([^ ]{{{n}}}))[^ ]"), 1
    )


def tally(items: ColumnOrName) -> Column:
    """Compute an array's term frequencies per row, as structs of ``term`` and ``tf`` sorted by term."""

    def count_runs(terms: Column) -> Column:
        run_ends = F.filter(
            array_indices(terms),
            lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i + 1)),
        )
        return bind(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, run_idx: make_entry(terms, ends, end, run_idx)
            ),
        )

    def make_entry(terms: Column, ends: Column, end: Column, run_idx: Column) -> Column:
        run_length = end - F.coalesce(F.get(ends, run_idx - 1), F.lit(-1))
        return F.struct(F.get(terms, end).alias("term"), run_length.alias("tf"))

    return bind(F.sort_array(items), count_runs)


def add_boundary_markers(
    tokens: ColumnOrName, count: int, start_marker: str, end_marker: str | None = None
) -> Column:
    """Prepend ``count`` start markers and, if ``end_marker`` is given, append ``count`` end markers."""
    end_padding = (
        [] if end_marker is None else [F.array_repeat(F.lit(end_marker), count)]
    )
    return F.concat(F.array_repeat(F.lit(start_marker), count), tokens, *end_padding)


def pad_left(ids: ColumnOrName, length: int) -> Column:
    """Left-pad a sequence with zeros to exactly ``length`` ids, or truncate it to the first ``length``."""
    return F.slice(
        F.concat(F.array_repeat(F.lit(0), length), F.slice(ids, 1, length)),
        -length,
        length,
    )


@dataclass(frozen=True)
class Analyzer:
    """Callable that converts a text column to an array of terms. The steps run in field order.

    Word n-grams and character n-grams are appended to the unigrams. Character n-grams are prefixed with a space so
    that they never collide with short words.
    """

    delete_quotes: bool = False
    lowercase: bool = True
    fold_ascii: bool = False
    pattern: str = LONG_WORDS
    stop_words: Collection[str] = ()
    longest_ngram: int = 1
    char_ngram: int | None = None

    def __call__(self, text: ColumnOrName) -> Column:
        if self.delete_quotes:
            text = cleaning.delete_quotes(text)
        if self.lowercase:
            text = F.lower(text)
        if self.fold_ascii:
            text = cleaning.fold_ascii(text)
        terms = tokenize(text, self.pattern)
        if self.stop_words:
            terms = remove_stop_words(terms, self.stop_words)
        return (
            bind(terms, self._with_ngrams)
            if self.longest_ngram > 1 or self.char_ngram
            else terms
        )

    def _with_ngrams(self, words: Column) -> Column:
        terms = word_ngrams(words, 1, self.longest_ngram)
        if self.char_ngram:
            char_terms = F.transform(
                char_ngrams(words, self.char_ngram),
                lambda ngram: F.concat(F.lit(" "), ngram),
            )
            terms = F.concat(terms, char_terms)
        return terms
