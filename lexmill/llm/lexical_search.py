"""Exact top-k lexical search: integer BM25 scoring over an inverted index stored as a Parquet table.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each task indexes its
input documents in segments of bounded size, so indexing needs no shuffle and even the most frequent term has short
posting lists. A search sums the document frequencies of the query terms, groups their posting lists by segment, and
runs ``interval_search`` on each segment. A first pass searches a few segments, and each query's k-th best score is
then used as the minimum score for the remaining segments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.llm.interval_search import PostingLists
from lexmill.llm.rows import rebatch_by_bytes
from lexmill.llm.words import TokenizedTexts
from lexmill.plans.arrays import flat_values, to_lists
from lexmill.plans.lookups import lookup
from lexmill.plans.packing import split_for_broadcast
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import checkpoint, stage, store

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Sentinel term that cannot occur in any text. Its row holds a segment's document ids, and their lengths in "counts".
_ALL_DOCUMENTS_TERM = ""
_POSTINGS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "segment": pa.int32(),
        "term": pa.string(),
        "df": pa.int32(),
        "documents": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "ids": pa.list_(pa.int64()),
    }
)
_FIRST_PASS_FRACTION = 1 / 16


@dataclass(frozen=True)
class _Bm25Scorer:
    """BM25 scoring for a corpus with the given total numbers of ``documents`` and ``terms``.

    Scores are integers, so their sums do not depend on the order of addition.
    """

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency, in thousandths."""
        return F.floor(1000 * F.log((2 * self.documents + 2) / (2 * doc_freq + 1)))

    def impacts(
        self, term_freqs: np.ndarray, doc_indices: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequency of each posting, in millionths."""
        relative_lengths = (
            self.b_percent
            * self.documents
            * doc_lengths.astype(object)
            // max(1, self.terms)
        )
        length_norms = self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )
        return (
            10**9
            * term_freqs.astype(np.int64)
            // (1000 * term_freqs.astype(np.int64) + length_norms[doc_indices])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index with one posting list row per segment and term."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        text: str = "text",
        id_column: str = "doc_id",
        *,
        path: str | None = None,
        segment_bytes: int = 16 * 2**20,
    ) -> "LexicalIndex":
        """Index the full texts and write the index to a new ``path``, or to the scratch directory by default.

        Ids must be integers. Every row with at least one term is a document, including duplicate rows and rows with
        a null id. Null and empty texts have no terms, are excluded from corpus statistics and never match. A text
        larger than ``segment_bytes`` gets its own segment and needs about fifteen times its size in memory.
        """
        texts = docs.select(
            F.col(id_column).cast("long"), F.make_valid_utf8(text)
        ).toDF("id", "text")
        return cls(
            store(
                texts.mapInArrow(
                    partial(_index_partition, segment_bytes),
                    from_arrow_schema(_POSTINGS_SCHEMA),
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        return cls(spark.read.schema(from_arrow_schema(_POSTINGS_SCHEMA)).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        text: str = "text",
        id_column: str = "item_id",
        *,
        k1_tenths: int = 8,
        b_percent: int = 75,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

        Only positive scores are returned, so a query without indexed terms yields no rows, as does an empty index or
        query table. Ties are broken by ascending id, nulls last. A term is weighted by its frequency in the query.
        Query rows are deduplicated, and different texts with the same id, including null, form a single query.

        Queries are broadcast, in sequential batches if they exceed ``batch_bytes`` or the broadcast limit.
        """
        if k < 1:
            raise ValueError("A search must ask for at least one document.")
        segment_length = F.aggregate(
            "counts", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        totals = map(
            F.zeroifnull, [F.sum("df"), F.sum(segment_length), F.max("part") + 1]
        )
        num_docs, num_terms, num_partitions = (
            self.postings.where(F.col("term") == _ALL_DOCUMENTS_TERM)
            .agg(*totals)
            .first()
        )
        scorer = _Bm25Scorer(num_docs, num_terms, k1_tenths, b_percent)
        weighted_queries = stage(
            self._weigh(queries.select(id_column, text).toDF("id", "text"), scorer)
        )
        results = [
            self._search_batch(batch, k, scorer, num_partitions)
            for batch in split_for_broadcast(weighted_queries, batch_bytes)
        ]
        return reduce(DataFrame.union, results).select(
            F.col("query.id").alias("query_id"), "rank", "doc_id", "score"
        )

    def _weigh(self, queries: DataFrame, scorer: _Bm25Scorer) -> DataFrame:
        """Return each ``query`` with its weighted ``terms``. The id is wrapped in a struct to make joins null-safe."""
        term = F.explode(_tokenize_texts(F.make_valid_utf8("text"))).alias("term")
        query_terms = checkpoint(
            queries.distinct().select(F.struct("id").alias("query"), term)
        )
        doc_freqs = lookup(
            self.postings.select("part", "term", "df"),
            query_terms.select("term").distinct(),
            "term",
            "semi",
        )
        weights = (
            doc_freqs.groupBy("term")
            .agg(scorer.weight(F.sum("df")).alias("weight"))
            .where(F.col("weight") > 0)
        )
        query_weights = (
            lookup(query_terms, weights, "term")
            .groupBy("query", "term")
            .agg(F.sum("weight").alias("weight"))
        )
        return query_weights.groupBy("query").agg(
            F.collect_list(F.struct("term", "weight")).alias("terms")
        )

    def _search_batch(
        self, queries: DataFrame, k: int, scorer: _Bm25Scorer, num_partitions: int
    ) -> DataFrame:
        """Return the ranked hits for a batch of queries small enough to broadcast."""
        spark = queries.sparkSession
        terms = queries.select(
            F.explode(F.array_append("terms.term", _ALL_DOCUMENTS_TERM)).alias("term")
        ).distinct()
        matched_postings = self.postings.join(F.broadcast(terms), "term", "semi")
        hit_schema = (
            StructType([queries.schema["query"]])
            .add("doc_id", "long")
            .add("score", "long")
            .toNullable()
        )

        def search_partitions(
            partition_ids: range,
            thresholded_queries: DataFrame,
            *previous_hits: DataFrame,
        ) -> DataFrame:
            broadcast_queries = spark.sparkContext.broadcast(
                thresholded_queries.toArrow()
            )
            selected_postings = matched_postings.where(
                F.col("part").between(partition_ids.start, partition_ids.stop - 1)
            )
            segments = selected_postings.repartitionById(
                len(partition_ids), "part"
            ).groupBy("part", "segment")
            hits = segments.applyInArrow(
                lambda segment: _search_segment(segment, broadcast_queries, k, scorer),
                hit_schema,
            )
            order = [F.desc("score"), F.asc_nulls_last("doc_id")]
            ranked_hits = checkpoint(
                top_per_group(
                    reduce(DataFrame.union, previous_hits, hits), ["query"], order, k
                )
            )
            broadcast_queries.destroy()
            return ranked_hits

        first_pass_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_partitions * _FIRST_PASS_FRACTION),
        )
        first_pass_hits = search_partitions(
            range(first_pass_partitions), queries.withColumn("floor", F.lit(1))
        )
        if first_pass_partitions >= num_partitions:
            return first_pass_hits
        min_scores = first_pass_hits.where(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        thresholded_queries = queries.join(min_scores, "query", "left").fillna(
            {"floor": 1}
        )
        return search_partitions(
            range(first_pass_partitions, num_partitions),
            thresholded_queries,
            first_pass_hits.drop("rank"),
        )


@F.arrow_udf(ArrayType(StringType()))
def _tokenize_texts(texts: pa.Array) -> pa.Array:
    tokenized = TokenizedTexts(texts, _SEPARATORS)
    return to_lists(tokenized.words, tokenized.counts)


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for segment_id, docs in enumerate(rebatch_by_bytes(batches, segment_bytes)):
        for columns in _build_inverted_index(docs):
            key_columns = (
                np.full(len(columns[0]), value, np.int32)
                for value in (partition_id, segment_id)
            )
            yield pa.record_batch([*key_columns, *columns], schema=_POSTINGS_SCHEMA)


def _build_inverted_index(docs: pa.RecordBatch) -> Iterator[list]:
    """Yield the postings columns from ``term`` onward, first for the sentinel row and then for all terms."""
    # Randomize the document order so that search splits are balanced regardless of how the input is sorted.
    docs = docs.take(np.random.default_rng(1).permutation(len(docs)))
    tokenized = TokenizedTexts(docs["text"], _SEPARATORS)
    yield [
        [_ALL_DOCUMENTS_TERM],
        [np.count_nonzero(tokenized.counts)],
        [None],
        [tokenized.counts],
        to_lists(docs["id"], [len(docs)]),
    ]

    terms = tokenized.words.dictionary_encode()
    doc_indices = np.arange(len(docs)).repeat(tokenized.counts)
    postings, term_freqs = np.unique(
        terms.indices.to_numpy() * np.int64(len(docs)) + doc_indices, return_counts=True
    )
    doc_freqs = np.bincount(postings // len(docs)).astype(np.int32)
    list_columns = (
        to_lists(values.astype(np.int32), doc_freqs)
        for values in (postings % len(docs), term_freqs)
    )
    yield [
        terms.dictionary,
        doc_freqs,
        *list_columns,
        pa.nulls(len(doc_freqs), pa.list_(pa.int64())),
    ]


def _search_segment(
    segment: pa.Table, queries: Broadcast, k: int, scorer: _Bm25Scorer
) -> pa.Table:
    """Return one segment's top ``k`` documents per query, excluding scores below the query's ``floor``."""
    is_term_row = pc.field("term") != _ALL_DOCUMENTS_TERM
    docs = segment.filter(~is_term_row)
    term_rows = segment.filter(is_term_row).sort_by([("df", "descending")])
    doc_ids = docs["ids"][0].values
    doc_indices = flat_values(term_rows["documents"])
    impacts = scorer.impacts(
        flat_values(term_rows["counts"]), doc_indices, flat_values(docs["counts"])
    )
    postings = PostingLists(
        term_rows["df"].to_numpy(), doc_indices, impacts, len(doc_ids)
    )
    id_ranks = pc.rank(doc_ids).to_numpy()

    query_terms = queries.value["terms"].combine_chunks()
    terms, weights = query_terms.flatten().flatten()
    term_indices = (
        pc.index_in(terms, term_rows["term"]).fill_null(-1).to_numpy().astype(np.int64)
    )
    weights = weights.to_numpy()
    offsets = query_terms.offsets.to_numpy()
    hits = [np.empty((3, 0), np.int64)]
    for query_index, (start, stop, min_score) in enumerate(
        zip(offsets, offsets[1:], queries.value["floor"].to_numpy())
    ):
        matched_positions = start + np.flatnonzero(term_indices[start:stop] >= 0)
        if len(matched_positions):
            hit_docs, scores = postings.best(
                term_indices[matched_positions],
                weights[matched_positions],
                k,
                min_score,
            )
            top_k = np.lexsort((id_ranks[hit_docs], -scores))[:k]
            hits.append(
                np.array(
                    [np.full(len(top_k), query_index), hit_docs[top_k], scores[top_k]]
                )
            )
    query_indices, hit_docs, scores = np.hstack(hits)
    return pa.table(
        {
            "query": queries.value["query"].take(query_indices),
            "doc_id": doc_ids.take(hit_docs),
            "score": scores,
        }
    )
