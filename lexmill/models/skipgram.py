"""Skip-gram word vectors with negative sampling (Mikolov et al. 2013), with parameters kept on the executors.

The corpus is scanned twice: once for the vocabulary and once for the total weight of each word-context pair. Words are
partitioned into blocks, which splits the pairs into a grid of cells. Cells on the same diagonal share no parameters, so
training them in parallel is equivalent to training them sequentially (Gemulla et al. 2011). There is no parameter
averaging, and the driver holds no vectors. Even the most frequent word has only one pair per context, which avoids
skew. Word blocks stay in their partitions, and only context blocks are shuffled between steps.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import integer_divide
from lexmill.models.negative_sampling import record_dtype, train_cell
from lexmill.operators.vocabulary import count_occurrences, total
from lexmill.plans.arrays import by_block, from_matrix
from lexmill.plans.iteration import Steps
from lexmill.plans.lookups import lookup_each
from lexmill.plans.ranking import number_rows
from lexmill.plans.sparse_blocks import (
    deserialize_batches,
    cogroup_apply,
    shuffle_messages,
    shuffle_batches,
)
from lexmill.plans.staging import Measured, checkpoint, stage, store

_BLOCK_BYTES = 64 * 2**20
_PAIRS_PER_CELL = 2_000_000
# Pairs are down-weighted when a word's relative frequency exceeds roughly this threshold.
_SUBSAMPLING_THRESHOLD = 1e-3
_INITIAL_VECTOR_NORM = 0.1
_BLOCK_SCHEMA = "block int, is_context boolean, parameters binary"
_VECTOR_SCHEMA = "word string, n long, vector array<float>, context_vector array<float>"


def fit_skipgram(
    sentences_df: DataFrame,
    words_col: str,
    dimension: int,
    window: int,
    passes: int,
    seed: int,
    min_blocks: int = 4,
) -> DataFrame:
    """Train embeddings and return every ``word``, however rare, with its count ``n``, ``vector`` and ``context_vector``.

    Context windows do not cross rows, and a word with no context keeps its small random initialization. Training uses
    at least ``min_blocks`` blocks, adding more as needed to bound task memory. The block count is both the number of
    parallel tasks and the number of steps per pass. The result depends only on the text and arguments, not the cluster.
    """
    if min(dimension, window, passes, min_blocks) < 1:
        raise ValueError(
            "The dimension, the window, the passes and the blocks must each be at least 1."
        )
    sentences_df = checkpoint(sentences_df.select(F.col(words_col).alias("words")))
    counts_df = count_occurrences(sentences_df, "words").withColumnRenamed(
        "term", "word"
    )
    vocabulary = number_rows(counts_df, [F.desc("n"), "word"], "id")
    pairs = stage(
        _encode_pairs(
            compute_context_weights(sentences_df, "words", window), vocabulary
        )
    )

    blocks_for_memory = (
        vocabulary.rows * record_dtype(dimension).itemsize / _BLOCK_BYTES
    )
    num_blocks = math.ceil(
        max(min_blocks, blocks_for_memory, math.sqrt(2 * pairs.rows / _PAIRS_PER_CELL))
    )
    grid = _Grid(max(1, min(num_blocks, vocabulary.rows)), dimension, seed % 2**64)
    vocab_df = vocabulary.frame.withColumn(
        "block", (F.col("id") % grid.blocks).cast("int")
    )
    cells_df = _assign_grid_cells(pairs.frame, grid.blocks)
    spark = sentences_df.sparkSession
    with Steps(
        spark,
        cogroup_apply(
            grid.start, _partition_by_block(vocab_df.drop("word"), grid.blocks)
        ),
    ) as steps:
        for step in range(passes * grid.blocks):
            steps.attempt(_train_diagonal(grid, step, steps.state, cells_df)).count()
            steps.accept()
        model_df = checkpoint(
            spark.createDataFrame(
                cogroup_apply(grid.as_rows, steps.state), _BLOCK_SCHEMA
            )
        )
    cogrouped = by_block(model_df, grid.blocks).cogroup(by_block(vocab_df, grid.blocks))
    return cogrouped.applyInArrow(
        lambda model_table, vocab_table: grid.list_vectors(model_table, vocab_table),
        _VECTOR_SCHEMA,
    )


def compute_context_weights(
    sentences_df: DataFrame, words_col: str, window: int
) -> DataFrame:
    """Return the total ``weight`` of each word pair (``lesser``, ``greater``) co-occurring within ``window`` positions.

    Adjacent words have weight 1, which drops by ``1 / window`` for each further position. Nulls occupy a position.
    """
    shifted = (
        F.slice(words_col, 1 + offset, F.array_size(words_col)).alias(str(offset))
        for offset in range(window + 1)
    )
    next_words = F.array(*map(str, range(1, window + 1)))
    windows_df = sentences_df.select(F.inline(F.arrays_zip(*shifted)))
    pairs_df = windows_df.select(
        F.col("0").alias("word"), F.posexplode(next_words).alias("gap", "other")
    ).dropna()
    pair_key = F.least("word", "other").alias("lesser"), F.greatest(
        "word", "other"
    ).alias("greater")
    return pairs_df.groupBy(*pair_key).agg(
        (F.sum(window - F.col("gap")) / window).alias("weight")
    )


def _encode_pairs(pairs_df: DataFrame, vocabulary: Measured) -> DataFrame:
    """Map pairs to word ids, scaling weights by the keep probability instead of randomly subsampling frequent words."""
    inverse_freq = (
        _SUBSAMPLING_THRESHOLD * total(vocabulary.frame, F.sum("n")) / F.col("n")
    )
    keep_prob = F.least(F.sqrt(inverse_freq) + inverse_freq, F.lit(1.0))

    def build_lookup(side: str) -> Measured:
        return vocabulary.select(
            F.col("word").alias(side),
            F.col("id").alias(f"{side}_id"),
            keep_prob.alias(f"{side}_kept"),
        )

    encoded_df = lookup_each(
        pairs_df, [(build_lookup(side), [side]) for side in ("lesser", "greater")]
    )
    weight = F.col("weight") * F.col("lesser_kept") * F.col("greater_kept")
    return encoded_df.select(
        "lesser_id", "greater_id", weight.cast("float").alias("weight")
    )


def _assign_grid_cells(pairs_df: DataFrame, num_blocks: int) -> DataFrame:
    """Store each pair in both directions as slots, with the word's ``block``. A step reads only its ``diagonal``."""
    directed_df = pairs_df.select(
        F.stack(F.lit(2), "lesser_id", "greater_id", "greater_id", "lesser_id"),
        "weight",
    )
    word, context = F.col("word"), F.col("context")
    coordinates = {
        "diagonal": F.pmod(context - word, F.lit(num_blocks)),
        "block": word % num_blocks,
        "word": integer_divide(word, num_blocks),
        "context": integer_divide(context, num_blocks),
    }
    int_cols = (column.cast("int").alias(name) for name, column in coordinates.items())
    return store(
        directed_df.toDF("word", "context", "weight")
        .select(*int_cols, "weight")
        .orderBy("diagonal", "block")
    )


def _partition_by_block(df: DataFrame, num_blocks: int) -> RDD:
    """Shuffle rows to the partition for their ``block``."""

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            block_ids, payload = batch["block"].to_numpy(), batch.drop_columns("block")
            yield from (
                (int(block_id), payload.filter(block_ids == block_id))
                for block_id in np.unique(block_ids)
            )

    return shuffle_batches(df, split_by_block, num_blocks)


def _train_diagonal(grid: "_Grid", step: int, model: RDD, cells_df: DataFrame) -> RDD:
    """Cogroup each word block with its next context block and their pairs, then train both blocks."""
    pairs = _partition_by_block(
        cells_df.where(F.col("diagonal") == step % grid.blocks).drop("diagonal"),
        grid.blocks,
    )
    contexts = shuffle_messages(
        cogroup_apply(partial(grid.pass_on, step), model), grid.blocks
    )
    return cogroup_apply(partial(grid.train, step), model, contexts, pairs)


@dataclass(frozen=True)
class _Grid:
    """Executor-side block operations. A word is stored in block ``id % blocks``, at slot ``id // blocks``.

    During training, each block's state holds its words and the context block they were last trained with. A trained
    model has two rows per block: one with the word ``parameters`` and one with the context ``parameters``.
    """

    blocks: int
    dimension: int
    seed: int

    def start(self, block_id: int, batches: list) -> Iterator[tuple]:
        vocabulary = pa.Table.from_batches(deserialize_batches(batches))
        words, contexts = np.zeros((2, len(vocabulary)), record_dtype(self.dimension))
        contexts["n"] = vocabulary.sort_by("id")["n"].to_numpy()
        samples = np.random.default_rng([self.seed, block_id]).standard_normal(
            words["vector"].shape, np.float32
        )
        words["vector"] = samples * (_INITIAL_VECTOR_NORM / math.sqrt(self.dimension))
        yield block_id, (words, block_id, contexts)

    def pass_on(self, step: int, _: int, items: list) -> Iterator[tuple]:
        ((_, context_block_id, contexts),) = items
        yield (context_block_id - step) % self.blocks, contexts

    def train(self, step: int, block_id: int, items: list) -> Iterator[tuple]:
        (words, *_), contexts, *batches = items
        if batches:
            pairs = pa.Table.from_batches(deserialize_batches(batches)).sort_by(
                [("word", "ascending"), ("context", "ascending")]
            )
            columns = (pairs[name].to_numpy() for name in ("word", "context", "weight"))
            train_cell(
                words,
                contexts,
                *columns,
                np.random.default_rng([self.seed, block_id, step + 1]),
            )
        yield block_id, (words, (block_id + step) % self.blocks, contexts)

    def as_rows(self, block_id: int, items: list) -> list[tuple]:
        ((words, context_block_id, contexts),) = items
        return [
            (block_id, False, words.tobytes()),
            (context_block_id, True, contexts.tobytes()),
        ]

    def list_vectors(self, model_table: pa.Table, vocab_table: pa.Table) -> pa.Table:
        sorted_vocab, (words, contexts) = vocab_table.sort_by("id"), self._unpack(
            model_table
        )
        vectors = {
            "vector": from_matrix(words["vector"]),
            "context_vector": from_matrix(contexts["vector"]),
        }
        return pa.table(
            {"word": sorted_vocab["word"], "n": sorted_vocab["n"], **vectors}
        )

    def _unpack(self, model_table: pa.Table) -> list[np.ndarray]:
        """Deserialize a block's word parameters and context parameters, in that order."""
        serialized = model_table.sort_by("is_context")["parameters"]
        return [
            np.frombuffer(parameters.as_buffer(), record_dtype(self.dimension)).copy()
            for parameters in serialized
        ]
