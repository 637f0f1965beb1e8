"""Document-term matrices in long format: term counts, TF-IDF and naive Bayes log-count ratios."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from lexmill.functions.expressions import ColumnOrName, as_column
from lexmill.functions.tokens import tally
from lexmill.operators.vocabulary import count_occurrences, total
from lexmill.plans.arrays import to_lists
from lexmill.plans.lookups import lookup, lookup_elements
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import Measured, stage

_TIE_ROUNDING_SCALE = 1e9


def count_terms(
    documents: DataFrame, keep_cols: Sequence[str], terms: ColumnOrName
) -> DataFrame:
    """Return each ``term`` and its frequency ``tf`` per document, counted within the row to avoid a shuffle."""
    return documents.select(*keep_cols, F.inline(tally(terms)))


def stack_blocks(
    documents: DataFrame, keep_cols: Sequence[str], blocks: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to one row of ``terms`` per document and feature ``block``, so all blocks can be fitted together."""
    terms_by_block = F.create_map(
        *(expr for name, terms in blocks.items() for expr in (F.lit(name), terms))
    )
    return documents.select(
        *keep_cols, F.explode(terms_by_block).alias("block", "terms")
    )


def document_frequencies(
    documents: DataFrame, terms: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``term`` and its document frequency ``df``, per group if ``by`` is given."""
    return count_occurrences(documents, F.array_distinct(terms), by).withColumnRenamed(
        "n", "df"
    )


def plain_idf(n_documents: ColumnOrName) -> Column:
    """Return ``ln((N + 1) / (df + 1))``, which is 0 for a term that occurs in every document."""
    return F.log((as_column(n_documents) + 1) / (F.col("df") + 1))


def smoothed_idf(n_documents: ColumnOrName) -> Column:
    """Return ``plain_idf`` plus 1, so that no term gets a zero weight."""
    return plain_idf(n_documents) + 1


def fit_idf(
    documents: DataFrame,
    terms: ColumnOrName,
    by: Sequence[str] = (),
    max_share: float = 1.0,
) -> DataFrame:
    """Return ``term``, ``df`` and smoothed ``idf``, dropping terms found in more than ``max_share`` of the documents.

    If ``by`` is given, each group is treated as a separate corpus.
    """
    frequencies = document_frequencies(documents, terms, by)
    if by:
        term_stats = lookup(
            frequencies,
            documents.groupBy(*by).agg(F.count("*").alias("n_documents")),
            by,
        )
    else:
        term_stats = frequencies.withColumn(
            "n_documents", total(documents, F.count("*"))
        )
    if max_share < 1:
        term_stats = term_stats.where(F.col("df") / F.col("n_documents") <= max_share)
    return term_stats.select(
        *by, "term", "df", smoothed_idf("n_documents").alias("idf")
    )


def tfidf(
    documents: DataFrame,
    keep_cols: Sequence[str],
    terms: ColumnOrName,
    idf: DataFrame | Measured,
    by: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Return ``tf``, the other columns of ``idf`` and L2-normalized ``tfidf`` per document and fitted ``term``.

    ``keep_cols`` must uniquely identify a document and include ``by``. If ``idf`` can be broadcast, there is no
    shuffle. Otherwise whole documents may be shuffled in compressed blocks that each look up their distinct terms once.
    With ``top``, all terms are weighted, but only those that ``top_terms`` could rank in the first ``top`` are emitted.
    """
    idf, join_keys = stage(idf), [*by, "term"]
    value_cols = [name for name in idf.frame.columns if name not in join_keys]

    def build_lookup_key(term: Column) -> Column:
        groups = (F.col(name).cast("string") for name in by)
        return F.concat(
            *(
                F.concat(F.length(group).cast("string"), F.lit(":"), group)
                for group in groups
            ),
            term,
        )

    terms_df = documents.select(*keep_cols, F.explode(F.array(terms)).alias("terms"))
    lookup_keys = F.transform("terms", build_lookup_key) if by else F.col("terms")
    table = idf.select(
        build_lookup_key(F.col("term")).alias("key"),
        F.struct("term", *value_cols).alias("fitted"),
    )
    term, *idf_fields = table.frame.schema["fitted"].dataType
    entry_type = StructType(
        [
            term,
            StructField("tf", IntegerType()),
            *idf_fields,
            StructField("tfidf", DoubleType()),
        ]
    )

    @F.arrow_udf(ArrayType(entry_type).toNullable())
    def tfidf_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_weigh(occurrences, top) for occurrences in batches)

    weighted = lookup_elements(
        terms_df,
        keep_cols,
        lookup_keys,
        table,
        on="key",
        value="fitted",
        into="terms",
        finish=tfidf_udf,
    )
    return weighted.select(*keep_cols, F.inline_outer("terms")).where(F.isnotnull("tf"))


def _weigh(occurrences: pa.ListArray, top: int | None) -> pa.ListArray:
    """Compute TF and TF-IDF per document from each occurrence's IDF entry, which is null if out of vocabulary."""
    entries = occurrences.flatten()
    n_documents = len(occurrences)
    valid_idx = np.flatnonzero(entries.is_valid())
    doc_idx = np.arange(n_documents).repeat(occurrences.value_lengths().fill_null(0))[
        valid_idx
    ]
    encoded = pc.struct_field(entries, "term").dictionary_encode()
    # Sum the squares in term order so that a weight does not depend on the other documents in the batch.
    term_ranks = (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.take(valid_idx).to_numpy()]
    )
    _, first_idx, counts = np.unique(
        doc_idx * (len(encoded.dictionary) + 1) + term_ranks,
        return_index=True,
        return_counts=True,
    )
    doc_idx = doc_idx[first_idx]
    first_idx = valid_idx[first_idx]
    idf = entries.field("idf").take(first_idx).to_numpy(zero_copy_only=False)
    weights = (
        counts
        * idf
        / np.sqrt(np.bincount(doc_idx, counts * idf * counts * idf))[doc_idx]
    )
    if top is not None:
        top_mask = (
            weights
            >= _kth_largest_weights(weights, doc_idx, n_documents, top)[doc_idx]
            - 2 / _TIE_ROUNDING_SCALE
        )
        doc_idx = doc_idx[top_mask]
        first_idx = first_idx[top_mask]
        counts = counts[top_mask]
        weights = weights[top_mask]
    (term, *idf_arrays), (_, *idf_names) = entries.take(first_idx).flatten(), (
        field.name for field in entries.type
    )
    columns = [
        term,
        pa.array(counts, pa.int32()),
        *idf_arrays,
        pa.array(weights, pa.float64()),
    ]
    weighted = pa.StructArray.from_arrays(columns, ["term", "tf", *idf_names, "tfidf"])
    return to_lists(weighted, np.bincount(doc_idx, minlength=n_documents))


def _kth_largest_weights(
    weights: np.ndarray, doc_idx: np.ndarray, n_documents: int, top: int
) -> np.ndarray:
    """Return each document's ``top``-th largest weight, or ``-inf`` if it has at most ``top`` terms."""
    lengths = np.bincount(doc_idx, minlength=n_documents)
    thresholds = np.full(n_documents, -np.inf)
    ends = np.cumsum(lengths)
    for doc in np.flatnonzero(lengths > top):
        thresholds[doc] = np.partition(
            weights[ends[doc] - lengths[doc] : ends[doc]], -top
        )[-top]
    return thresholds


def top_terms(weights: DataFrame, id_cols: Sequence[str], k: int) -> DataFrame:
    """Return each document's ``k`` highest-weighted terms. Weights equal to nine decimal places are ordered by term."""
    return top_per_group(
        weights,
        id_cols,
        [F.rint(F.col("tfidf") * _TIE_ROUNDING_SCALE).desc(), "term"],
        k,
    )


def log_ratios(weights: DataFrame, documents: DataFrame, label_col: str) -> DataFrame:
    """Compute each term's log-count ratio of class 1 to class 0 from TF-IDF weights (Wang and Manning, 2012)."""

    def feature_sum(label: int) -> Column:
        return F.sum(
            F.when(F.col(label_col) == label, F.col("tfidf")).otherwise(0.0)
        ).alias(f"sum_{label}")

    def smoothed_rate(label: int) -> Column:
        return (F.col(f"sum_{label}") + 1) / (
            total(documents, F.count_if(F.col(label_col) == label)) + 1
        )

    sums = weights.groupBy("term").agg(
        F.count("*").alias("df"), feature_sum(1), feature_sum(0)
    )
    return sums.withColumn("log_ratio", F.log(smoothed_rate(1) / smoothed_rate(0)))


def scale_by_log_ratios(weights: DataFrame, ratios: DataFrame | Measured) -> DataFrame:
    """Add a ``feature`` column: each TF-IDF weight multiplied by its term's log ratio."""
    joined = lookup(weights, ratios.select("term", "log_ratio"), "term")
    return joined.withColumn("feature", F.col("tfidf") * F.col("log_ratio")).drop(
        "log_ratio"
    )
