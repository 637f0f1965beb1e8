"""Encode texts as id sequences for neural models."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, fill_nulls
from lexmill.functions.tokens import tokenize, sliding_windows
from lexmill.plans.lookups import lookup_elements
from lexmill.plans.ranking import number_rows
from lexmill.plans.staging import Measured

UNKNOWN_TOKEN = "UNK"

# Start of the supplementary planes: about a million contiguous code points with no surrogates.
_FIRST_PLACEHOLDER_CODE_POINT = 0x10000


def encode(
    documents: DataFrame,
    ids: Sequence[str],
    tokens: ColumnOrName,
    vocabulary: DataFrame | Measured,
    into: str,
    unknown_id: int | None = None,
) -> DataFrame:
    """Add the token ids in order. Out-of-vocabulary tokens map to ``unknown_id``, or are dropped if it is None."""
    lookup_table = vocabulary.select("term", "term_id")
    encoded = lookup_elements(
        documents, ids, tokens, lookup_table, on="term", value="term_id", into=into
    )
    return encoded.withColumn(
        into,
        F.array_compact(into) if unknown_id is None else fill_nulls(into, unknown_id),
    )


def decode(
    sequences: DataFrame,
    ids: Sequence[str],
    term_ids: ColumnOrName,
    vocabulary: DataFrame | Measured,
    into: str,
) -> DataFrame:
    """Add the term for each id, using ``UNKNOWN_TOKEN`` for ids that are not in the vocabulary."""
    lookup_table = vocabulary.select("term_id", "term")
    decoded = lookup_elements(
        sequences, ids, term_ids, lookup_table, on="term_id", value="term", into=into
    )
    return decoded.withColumn(into, fill_nulls(into, UNKNOWN_TOKEN))


def index_ngrams(
    sequences: DataFrame, term_ids: str, first_id: int, longest: int = 2
) -> Measured:
    """Assign each distinct n-gram of 2 to ``longest`` ids a deterministic ``ngram_id``, starting at ``first_id``."""
    ngrams = sequences.select(
        F.explode(_id_ngrams(term_ids, longest)).alias("ngram")
    ).distinct()
    return number_rows(ngrams, [F.xxhash64("ngram"), "ngram"], "ngram_id", first_id)


def append_ngrams(
    sequences: DataFrame,
    ids: Sequence[str],
    term_ids: str,
    ngrams: DataFrame | Measured,
    into: str,
    longest: int = 2,
) -> DataFrame:
    """Add each sequence followed by the ids of its indexed n-grams, ordered by n-gram length and then position."""
    with_ngram_ids = lookup_elements(
        sequences,
        ids,
        _id_ngrams(term_ids, longest),
        ngrams,
        on="ngram",
        value="ngram_id",
        into="_ngram_ids",
    )
    return with_ngram_ids.withColumn(
        into, F.concat(term_ids, F.array_compact("_ngram_ids"))
    ).drop("_ngram_ids")


def _id_ngrams(term_ids: str, longest: int) -> Column:
    return F.concat(*(sliding_windows(term_ids, n) for n in range(2, longest + 1)))


def collect_alphabet(documents: DataFrame, text: str) -> str:
    """Collect the distinct characters of a corpus in code point order. Unicode bounds the size of the result."""
    chunks = documents.select(
        F.explode(tokenize(text, "(?s).{1,4096}+")).alias("piece")
    )
    characters = chunks.select(
        F.explode(F.array_distinct(F.split("piece", "")))
    ).distinct()
    return "".join(sorted(character for (character,) in characters.collect()))


def character_table(spark: SparkSession, characters: str) -> DataFrame:
    """Convert an alphabet to a DataFrame of ``character`` and ``id``."""
    columns = {
        "character": pa.array(characters, pa.string()),
        "id": pa.array(range(len(characters)), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def character_ids(text: ColumnOrName, characters: str) -> Column:
    """Map each character to its index in ``characters``, which must contain them all. The text must not be empty."""
    placeholders = "".join(
        chr(_FIRST_PLACEHOLDER_CODE_POINT + index) for index in range(len(characters))
    )
    translated = F.split(F.translate(text, characters, placeholders), "")
    return F.transform(
        translated,
        lambda placeholder: F.ascii(placeholder) - _FIRST_PLACEHOLDER_CODE_POINT,
    )


def split_into_chunks(
    documents: DataFrame, ids: Sequence[str], text: str, length: int
) -> DataFrame:
    """Return ``chunk_no`` and ``chunk`` for consecutive chunks of ``length`` characters, dropping the remainder."""
    return documents.select(
        *ids,
        F.posexplode(tokenize(text, rf"(?s)\G.{{{length}}}")).alias(
            "chunk_no", "chunk"
        ),
    )


def input_and_target(sequence: ColumnOrName) -> list[Column]:
    """Return ``input_ids`` (all but the last id) and ``target_ids`` (all but the first) for next-symbol prediction."""
    length = F.array_size(sequence) - 1
    return [
        F.slice(sequence, 1, length).alias("input_ids"),
        F.slice(sequence, 2, length).alias("target_ids"),
    ]
