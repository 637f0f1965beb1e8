"""Pipeline stages that convert arrays of terms to MLlib sparse vectors. Every term has a unique index.

All fitted state for a term (its index, IDF and log ratio) is stored in a single vocabulary table. The table is built
with aggregations and joins, saved with the model, and broadcast only if its measured size is small enough.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lexmill.models.stages import PersistableStage, TableModel, param
from lexmill.operators.vocabulary import assign_term_ids, index_by_frequency
from lexmill.operators.weighting import fit_idf, log_ratios
from lexmill.plans.arrays import to_lists
from lexmill.plans.lookups import lookup_elements
from lexmill.plans.staging import Measured, stage

_SPARSE_VECTOR_TYPE = 0


class _VectorParams(HasInputCol, HasOutputCol):
    idCols = param(
        "idCols",
        "the columns that identify a row; they save a checkpoint if the vocabulary is large",
    )

    def __init__(self):
        super().__init__()
        self._setDefault(idCols=[])


class TermVectorizerModel(TableModel, _VectorParams):
    """Replaces the terms column with a vector of term counts. Out-of-vocabulary terms are ignored.

    The table has ``term`` and ``term_id`` columns. If it also has ``idf``, the counts are IDF-weighted and
    L2-normalized. If it has ``log_ratio``, the weights are then multiplied by that column.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        id_cols = self.getOrDefault("idCols")
        vector_size = max(self.table.rows, 1)
        vocab_entry = F.struct(
            *(name for name in self.table.frame.columns if name != "term")
        )

        @F.arrow_udf(VectorUDT())
        def assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (_build_sparse_vectors(entries, vector_size) for entries in batches)

        vectorized = lookup_elements(
            dataset,
            id_cols,
            input_col,
            self.table,
            on="term",
            value=vocab_entry,
            into=input_col,
            finish=assemble,
        )
        return vectorized.withColumnRenamed(input_col, self.getOutputCol())


class TermCounter(PersistableStage, Estimator, _VectorParams):
    """Like ``CountVectorizer``: produces raw term counts, with the most frequent term at index 0."""

    maxTerms = param(
        "maxTerms", "keep only this many of the most frequent terms; all if None"
    )

    def __init__(self, maxTerms: int | None = None, **params):
        super().__init__(maxTerms=maxTerms, **params)

    def _fit(self, dataset: DataFrame) -> TermVectorizerModel:
        vocabulary = index_by_frequency(
            dataset, self.getInputCol(), max_terms=self.getOrDefault("maxTerms")
        )
        return self._copyValues(
            TermVectorizerModel(vocabulary.select("term", F.col("term_id").cast("int")))
        )


class TfidfVectorizer(PersistableStage, Estimator, _VectorParams, HasLabelCol):
    """Produces L2-normalized TF-IDF vectors, using the smoothed IDF ``ln((1 + N) / (1 + df)) + 1``.

    With ``logRatios``, each weight is then multiplied by its term's naive Bayes log ratio between classes 1 and 0.
    """

    maxShare = param(
        "maxShare", "leave out terms that more than this share of the documents hold"
    )
    logRatios = param("logRatios", "whether to learn log ratios from the labels")

    def __init__(self, maxShare: float = 1.0, logRatios: bool = False, **params):
        super().__init__(maxShare=maxShare, logRatios=logRatios, **params)

    def _fit(self, dataset: DataFrame) -> TermVectorizerModel:
        idf = fit_idf(
            dataset, self.getInputCol(), max_share=self.getOrDefault("maxShare")
        )
        vocabulary = assign_term_ids(idf, [F.desc("df"), "term"]).select(
            "term", F.col("term_id").cast("int"), "idf"
        )
        if self.getOrDefault("logRatios"):
            vocabulary = self._with_log_ratios(vocabulary, dataset)
        return self._copyValues(TermVectorizerModel(vocabulary))

    def _with_log_ratios(self, vocabulary: Measured, dataset: DataFrame) -> Measured:
        label_col = self.getLabelCol()
        vector = F.unwrap_udt(self.getOutputCol())
        entries = F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
            "term", "tfidf"
        )
        weights = (
            self._copyValues(TermVectorizerModel(vocabulary))
            .transform(dataset)
            .select(label_col, entries)
        )
        ratios = log_ratios(weights, dataset, label_col).select(
            F.col("term").alias("term_id"), "log_ratio"
        )
        return stage(vocabulary.frame.join(ratios, "term_id"))


def _build_sparse_vectors(entries: pa.ListArray, vector_size: int) -> pa.StructArray:
    """Build one sparse vector per list of vocabulary entries. Null entries (out-of-vocabulary terms) are skipped."""
    flat_entries = entries.flatten()
    row_indices = np.arange(len(entries)).repeat(entries.value_lengths().fill_null(0))[
        np.asarray(flat_entries.is_valid())
    ]
    vocab_cols = {
        field.name: values.to_numpy()
        for field, values in zip(flat_entries.type, flat_entries.drop_null().flatten())
    }
    _, first_indices, counts = np.unique(
        row_indices * vector_size + vocab_cols["term_id"],
        return_index=True,
        return_counts=True,
    )
    row_indices = row_indices[first_indices]
    weights = counts.astype(float)
    if "idf" in vocab_cols:
        weights *= vocab_cols["idf"][first_indices]
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    if "log_ratio" in vocab_cols:
        weights *= vocab_cols["log_ratio"][first_indices]

    lengths = np.bincount(row_indices, minlength=len(entries))
    vector_type = to_arrow_type(VectorUDT.sqlType())
    header_arrays = (
        pa.repeat(value, len(entries)) for value in (_SPARSE_VECTOR_TYPE, vector_size)
    )
    arrays = [
        *header_arrays,
        to_lists(vocab_cols["term_id"][first_indices], lengths),
        to_lists(weights, lengths),
    ]
    return pa.StructArray.from_arrays(
        [array.cast(field.type) for array, field in zip(arrays, vector_type)],
        fields=vector_type,
    )
