"""Spelling correction as an equi-join between words and a ranked dictionary.

An edit deletes a character, transposes two adjacent characters, or substitutes or inserts a letter a-z.
Enumerating all 26 letters would generate over 100,000 strings per word, so both sides are reduced to a
common join key instead. Short words have many near misses in a dictionary, so they use exact keys:

* on the word side, characters are deleted, transposed, or masked with a wildcard for substitution;
* on the dictionary side, substituted letters are masked with a wildcard and inserted letters are dropped.

Equal keys with consistent edit counts are always a true match, but longer words have too many keys to shuffle.
They are joined on deletion variants instead: the strings left after up to two deletions on each side. The join
uses only the hash of a key or variant, and each candidate pair is verified in the task that joins it.

Words must not contain spaces, because a space is the wildcard. A dictionary has ``word`` and a unique ``rank``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lexmill.functions.characters import LETTER_RUNS
from lexmill.functions.expressions import integer_divide
from lexmill.functions.tokens import tokenize
from lexmill.plans.lookups import lookup, lookup_elements
from lexmill.plans.staging import Measured, measure, stage

MAX_EDITS = 2

# A word has about 5 * length^2 exact keys. They pay off when a deletion variant would have two characters or fewer.
_LONGEST_SHORT_WORD = MAX_EDITS + 2
# A word has about length^2 / 2 deletion variants. Longer words are split into three segments and joined on those.
_LONGEST_KEYED_WORD = 32
_WORDS_PER_TASK = 20_000

# Patterns that match "word entry" once their common prefix and suffix are removed, keyed by maximum edit distance.
# A deletion, insertion or substitution turns .? into [a-z]?.
_DIFFERENCES = {
    1: [r".? [a-z]?", r"(.)(.) \2\1"],
    2: [
        r".?(?<a>.*).? [a-z]?\k<a>[a-z]?",  # no transposition
        r"(?<b>.)(?<c>.)(?<d>.*).? \k<c>\k<b>\k<d>[a-z]?",  # transposition at the start
        r".?(?<e>.*)(?<f>.)(?<g>.) [a-z]?\k<e>\k<g>\k<f>",  # transposition at the end
        r"(?<h>.)(?<i>.)(?<j>.*)(?<k>.)(?<l>.) \k<i>\k<h>\k<j>\k<l>\k<k>",  # transpositions at both ends
        r"(?<m>.).(?<n>.) \k<n>\k<m>",  # transposition across a deletion
        r"(?<o>.)(?<p>.) \k<p>[a-z]\k<o>",  # transposition across an insertion
        r"(?<q>.)(?<r>..) \k<r>\k<q>",  # one character transposed twice to the right
        r"(?<s>..)(?<t>.) \k<t>\k<s>",  # one character transposed twice to the left
    ],
}


def known_words(words: DataFrame, dictionary: DataFrame | Measured) -> DataFrame:
    """Return the rows whose ``word`` is in the dictionary."""
    return lookup(words, dictionary.select("word"), "word", "semi")


def filter_unknown_words(
    words: DataFrame, dictionary: DataFrame | Measured
) -> DataFrame:
    """Return the rows whose ``word`` is not in the dictionary."""
    return lookup(words, dictionary.select("word"), "word", "anti")


def find_candidates(words: DataFrame, dictionary: DataFrame | Measured) -> DataFrame:
    """Return every ``candidate`` one or two ``edits`` away from each distinct ``word`` not in the dictionary."""
    index = _EditIndex.build(dictionary, best_only=False)
    matches = index.matches(index.within_reach(words), [1, 2])
    return index.name_entries(
        matches.groupBy("word", "rank").agg(F.min("edits").alias("edits")), "candidate"
    )


def find_corrections(words: DataFrame, dictionary: DataFrame | Measured) -> DataFrame:
    """For each ``word`` with candidates, return the ``correction`` with the fewest ``edits``, then the lowest rank."""
    index = _EditIndex.build(dictionary, best_only=True)

    def find_best_matches(unmatched_words: Measured, edits: int) -> DataFrame:
        return (
            index.matches(unmatched_words, [edits])
            .groupBy("word", "edits")
            .agg(F.min("rank").alias("rank"))
        )

    unknown_words = index.within_reach(words)
    one_edit_matches = stage(find_best_matches(unknown_words, 1))
    two_edit_matches = find_best_matches(
        replace(
            unknown_words,
            frame=filter_unknown_words(unknown_words.frame, one_edit_matches),
        ),
        2,
    )
    return index.name_entries(
        one_edit_matches.frame.unionByName(two_edit_matches), "correction"
    )


def correct_texts(
    documents: DataFrame,
    ids: Sequence[str],
    text: str,
    dictionary: DataFrame | Measured,
) -> DataFrame:
    """Add ``corrected``, with each unknown run of letters replaced by its correction, and ``n_changed``."""
    tokens = tokenize(text, LETTER_RUNS)
    corrections = find_corrections(
        documents.select(F.explode(tokens).alias("word")), dictionary
    ).select("word", "correction")
    joined = lookup_elements(
        documents,
        ids,
        tokens,
        corrections,
        on="word",
        value="correction",
        into="_fixes",
    )
    words = F.zip_with(
        "_fixes", tokens, lambda correction, token: F.coalesce(correction, token)
    )
    segments = F.zip_with(
        F.split(text, LETTER_RUNS),
        words,
        lambda separator, word: F.concat_ws("", separator, word),
    )
    n_changed = F.array_size(F.array_compact("_fixes"))
    return joined.withColumns(
        {"corrected": F.array_join(segments, ""), "n_changed": n_changed}
    ).drop("_fixes")


@dataclass(frozen=True)
class _EditIndex:
    """A dictionary indexed for edit distance joins.

    ``keys`` maps each maximum edit distance to the hashed exact keys and deletion variants of the entries.
    No word longer than ``reach`` can match any entry.
    """

    dictionary: Measured
    keys: dict[int, Measured]
    reach: int

    @classmethod
    def build(cls, dictionary: DataFrame | Measured, best_only: bool) -> "_EditIndex":
        """Build the index. With ``best_only``, keep only the top-ranked entry per exact key to avoid join fan-out."""
        dictionary = stage(dictionary)
        length = F.length("word")
        short_entries = _filter_and_repartition(
            dictionary, "rank", 0, _LONGEST_SHORT_WORD + MAX_EDITS
        )
        keys = _entry_keys(short_entries).where(F.length("key") <= _LONGEST_SHORT_WORD)
        if best_only:
            best_entry_aggs = F.min_by("entry", "rank").alias("entry"), F.min(
                "rank"
            ).alias("rank")
            keys = keys.groupBy("key", "inserts").agg(*best_entry_aggs)
        exact_keys = stage(
            keys.select(F.hash("key", "inserts").alias("hash"), "entry", "rank")
        )

        entries = _filter_and_repartition(
            dictionary, "rank", 0, _LONGEST_KEYED_WORD + MAX_EDITS
        )
        variants = measure(_entry_deletion_variants(entries, MAX_EDITS))
        # Every part grows with the dictionary, so none is broadcast unless the whole index is small.
        n_rows = exact_keys.rows + variants.rows
        n_bytes = exact_keys.bytes + variants.bytes
        keys_by_edits = {
            n: Measured(
                exact_keys.frame.unionByName(_entry_deletion_variants(entries, n)),
                n_rows,
                n_bytes,
            )
            for n in (1, 2)
        }
        max_entry_length = dictionary.frame.agg(F.max(length)).first()[0] or 0
        return cls(dictionary, keys_by_edits, max_entry_length + MAX_EDITS)

    def within_reach(self, words: DataFrame) -> Measured:
        """Return the distinct unknown words that are short enough to match an entry."""
        distinct_words = (
            words.select("word").where(F.length("word") <= self.reach).distinct()
        )
        return stage(filter_unknown_words(distinct_words, self.dictionary))

    def matches(self, words: Measured, edits: list[int]) -> DataFrame:
        """Return ``word``, entry ``rank`` and ``edits`` for matches at the given distances, possibly with duplicates."""
        length = F.length("word")
        min_edits = min(edits)
        max_edits = max(edits)
        short_words = _filter_and_repartition(words, "word", 0, _LONGEST_SHORT_WORD)
        medium_words = _filter_and_repartition(
            words, "word", _LONGEST_SHORT_WORD + 1, _LONGEST_KEYED_WORD
        )
        exact_keys = [
            _word_keys(short_words, n).select(
                F.hash("key", "inserts").alias("hash"), "word"
            )
            for n in edits
        ]
        # Short words have few keys but many matches. Using a single join distributes them across all of its tasks.
        keys = reduce(
            DataFrame.unionByName,
            [*exact_keys, _word_deletion_variants(medium_words, max_edits)],
        )
        pairs = lookup(keys, self.keys[max_edits], "hash").where(
            _is_within_edit_distance(max_edits)
        )
        matched = pairs.select(
            "word",
            "rank",
            F.when(_is_within_edit_distance(min_edits), min_edits)
            .otherwise(max_edits)
            .alias("edits"),
        )
        if self.reach > _LONGEST_KEYED_WORD:
            long_entries = self.dictionary.frame.where(
                length > _LONGEST_KEYED_WORD - MAX_EDITS
            )
            matched = matched.union(
                _match_long_words(
                    words.frame.where(length > _LONGEST_KEYED_WORD), long_entries, edits
                )
            )
        return matched

    def name_entries(self, matches: DataFrame, output_column: str) -> DataFrame:
        entries = self.dictionary.select("rank", F.col("word").alias(output_column))
        return lookup(matches, entries, "rank").select("word", output_column, "edits")


def _filter_and_repartition(
    words: Measured, by: str, shortest: int, longest: int
) -> DataFrame:
    """Filter rows by ``word`` length and repartition them into tasks small enough for key generation."""
    return words.where(F.length("word").between(shortest, longest)).spread(
        by, rows_per_task=_WORDS_PER_TASK
    )


def _splice(n_removed: int, replacement: Column) -> Column:
    """Replace ``n_removed`` characters of the key at position ``at`` with ``replacement``."""
    return F.overlay("key", replacement, "at", n_removed)


def _explode_positions(keys: DataFrame, first: Column) -> DataFrame:
    """Return one row per position ``at`` from ``first`` to the end of the key."""
    last = F.length("key")
    return keys.withColumn(
        "at", F.explode(F.when(first <= last, F.sequence(first, last)))
    )


def _word_keys(words: DataFrame, edits: int) -> DataFrame:
    """Generate each word's exact keys, with the ``inserts`` needed on the entry side for a total of ``edits``."""

    def apply_edit(keys: DataFrame) -> DataFrame:
        transposed = _splice(2, F.reverse(F.substring("key", F.col("at"), 2)))
        edited = F.array(_splice(1, F.lit("")), _splice(1, F.lit(" ")), transposed)
        # Non-overlapping edits can be applied from left to right.
        return _explode_positions(
            keys, F.greatest(F.col("at") - 1, F.lit(1))
        ).withColumn("key", F.explode(edited))

    levels = [words.select("word", F.col("word").alias("key"), F.lit(1).alias("at"))]
    for _ in range(edits):
        levels.append(apply_edit(levels[-1]))
    keys = (
        level.select("word", "key", F.lit(edits - n_applied).alias("inserts"))
        for n_applied, level in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, keys)


def _entry_keys(dictionary: DataFrame) -> DataFrame:
    """Generate each entry's exact keys by masking or dropping up to two letters a-z; ``inserts`` counts the drops."""

    def mask_or_drop_letter(keys: DataFrame) -> DataFrame:
        letter_positions = _explode_positions(keys, F.col("at")).where(
            F.substring("key", F.col("at"), 1).between("a", "z")
        )
        replacements = letter_positions.select(
            "*", F.posexplode(F.array(F.lit(" "), F.lit(""))).alias("dropped", "filler")
        )
        return replacements.select(
            _splice(1, F.col("filler")).alias("key"),
            (F.col("inserts") + F.col("dropped")).alias("inserts"),
            "entry",
            "rank",
            "at",
        )

    entries = dictionary.select(F.col("word").alias("entry"), "rank")
    levels = [
        entries.withColumns(
            {"key": F.col("entry"), "inserts": F.lit(0), "at": F.lit(1)}
        )
    ]
    for _ in range(MAX_EDITS):
        levels.append(mask_or_drop_letter(levels[-1]))
    return reduce(DataFrame.unionByName, levels).drop("at")


def _char_at_offset(offset: int = 0) -> Column:
    """Return the key's character at position ``at + offset``, or an empty string past the end of the key."""
    return F.substring("key", F.col("at") + offset, 1)


def _is_run_start() -> Column:
    """Check whether ``at`` starts a run of identical characters. Deleting any one of them gives the same key."""
    return (F.col("at") == 1) | (_char_at_offset() != _char_at_offset(-1))


def _word_deletion_variants(words: DataFrame, max_edits: int) -> DataFrame:
    """Return ``word`` and the ``hash`` of each deletion variant it may share with an entry within ``max_edits``.

    A substituted or transposed letter is deleted on both sides. Only a-z can be deleted from an entry, so
    transpositions of two other characters are applied directly to the word.
    """
    deleted = F.when(
        (F.col("at") >= F.col("last")) & _is_run_start(), _splice(1, F.lit(""))
    )
    both_non_letters = ~_char_at_offset().between("a", "z") & ~_char_at_offset(
        1
    ).between("a", "z")
    can_transpose = (
        both_non_letters
        & (F.col("at") < F.length("key"))
        & (_char_at_offset() != _char_at_offset(1))
    )
    transposed = F.when(
        can_transpose, _splice(2, F.concat(_char_at_offset(1), _char_at_offset()))
    )
    # Edits are applied from left to right. The position past the end is a sentinel for "no further edit".
    positions = F.sequence(F.greatest(F.col("last") - 1, F.lit(1)), F.length("key") + 1)
    keys = words.select("word", F.col("word").alias("key"), F.lit(1).alias("at"))
    for _ in range(max_edits):
        keys = keys.withColumn("last", F.col("at")).withColumn(
            "at", F.explode(positions)
        )
        keys = keys.withColumn("key", F.explode(F.array(deleted, transposed))).where(
            F.isnotnull("key")
        )
    return keys.select(F.hash("key").alias("hash"), "word")


def _entry_deletion_variants(dictionary: DataFrame, max_edits: int) -> DataFrame:
    """Return ``entry``, ``rank`` and the ``hash`` of each variant with up to ``max_edits`` letters a-z deleted."""
    can_delete = (F.col("at") > F.length("key")) | _char_at_offset().between(
        "a", "z"
    ) & _is_run_start()
    keys = dictionary.select(
        F.col("word").alias("entry"),
        "rank",
        F.col("word").alias("key"),
        F.lit(1).alias("at"),
    )
    for _ in range(max_edits):
        keys = keys.withColumn("at", F.explode(F.sequence("at", F.length("key") + 1)))
        keys = keys.where(can_delete).withColumn("key", _splice(1, F.lit("")))
    matchable_keys = keys.where(F.length("key") > _LONGEST_SHORT_WORD - MAX_EDITS)
    return matchable_keys.select(F.hash("key").alias("hash"), "entry", "rank")


def _is_within_edit_distance(max_edits: int) -> Column:
    """Check whether ``word`` can be turned into ``entry`` in at most ``max_edits`` edits."""
    without_prefix = F.regexp_replace(
        F.concat_ws(" ", "word", "entry"), r"\A([^ ]*)([^ ]*+) \1", "$2 "
    )
    difference = F.regexp_replace(
        without_prefix, r"\A([^ ]*?)([^ ]*+) ([^ ]*)\2\z", "$1 $3"
    )
    matches_pattern = difference.rlike(
        rf"(?s)\A(?:{'|'.join(_DIFFERENCES[max_edits])})\z"
    )
    # Cheaper checks decide most pairs. ``levenshtein`` has no transpositions and allows any character, not only a-z.
    within_levenshtein = F.levenshtein("word", "entry", max_edits) >= 0
    only_letters = ~F.col("entry").rlike("[^a-z]")
    # If one edit is a transposition, each side has at most one character that the other lacks.
    may_transpose = (F.length(F.btrim("word", "entry")) <= 1) & (
        F.length(F.btrim("entry", "word")) <= 1
    )
    return F.when(within_levenshtein, only_letters | matches_pattern).otherwise(
        may_transpose & matches_pattern
    )


def _match_long_words(
    words: DataFrame, dictionary: DataFrame, edits: list[int]
) -> DataFrame:
    """Find all matches for long words, in time linear in their length.

    Each entry is split into three segments separated by gaps. Two edits leave at least one segment intact and shift
    it by at most two positions, so joining on segments has no false negatives. Each candidate pair is then verified.
    """
    offsets = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))

    def explode_segments(df: DataFrame, text: str, shift: Column) -> DataFrame:
        width = integer_divide("length", MAX_EDITS + 1).cast("int")
        segments = df.withColumn(
            "third", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS)))
        )
        start = F.greatest(F.col("third") * width + shift + 1, F.lit(1))
        return segments.withColumn("piece", F.substring(text, start, width - 1))

    entries = dictionary.select(
        F.col("word").alias("entry"), "rank", F.length("word").alias("length")
    )
    candidate_lengths = words.withColumn(
        "length",
        F.explode(F.transform(offsets, lambda delta: F.length("word") + delta)),
    )
    word_segments = explode_segments(
        candidate_lengths.withColumn("shift", F.explode(offsets)),
        "word",
        F.col("shift"),
    )
    pairs = lookup(
        word_segments,
        explode_segments(entries, "entry", F.lit(0)),
        ["length", "third", "piece"],
    )
    distances = (
        pairs.select("word", "entry", "rank")
        .distinct()
        .withColumn("edits", _count_edits("word", "entry"))
    )
    return distances.where(F.col("edits").isin(edits)).drop("entry")


@F.arrow_udf(IntegerType())
def _count_edits(words: pa.Array, entries: pa.Array) -> pa.Array:
    return pa.array(
        map(edits_between, words.to_pylist(), entries.to_pylist()), pa.int32()
    )


def edits_between(word: str, entry: str) -> int | None:
    """Return the edit distance from ``word`` to a different ``entry``, or None if it exceeds ``MAX_EDITS``."""
    frontier = {word}
    for edits in range(1, MAX_EDITS + 1):
        frontier = {
            edited
            for text in frontier
            for edited in _edits_at_first_difference(text, entry)
        }
        if entry in frontier:
            return edits
    return None


def _edits_at_first_difference(text: str, target: str) -> list[str]:
    prefix_length = len(commonprefix([text, target]))
    letters = [
        letter
        for letter in target[prefix_length : prefix_length + 2]
        if "a" <= letter <= "z"
    ]
    edited = []
    for pos in (prefix_length, prefix_length + 1):
        splices = [
            (1, ""),
            (2, text[pos : pos + 2][::-1]),
            *((width, letter) for letter in letters for width in (0, 1)),
        ]
        edited += [
            text[:pos] + replacement + text[pos + n_removed :]
            for n_removed, replacement in splices
        ]
    return edited
