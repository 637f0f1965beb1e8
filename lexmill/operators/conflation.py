"""Term conflation: replacing word forms with their stems or lemmas."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.operators.vocabulary import count_occurrences
from lexmill.operators.weighting import document_frequencies
from lexmill.plans.lookups import lookup_elements
from lexmill.plans.staging import Measured, stage


def build_stem_table(
    documents: DataFrame, tokens_col: str, stemmer: Callable[[Column], Column]
) -> Measured:
    """Return each distinct ``form`` with its stem as ``base`` and its count ``n``. Each form is stemmed only once."""
    form_counts = count_occurrences(documents, tokens_col)
    return stage(
        form_counts.select(
            F.col("term").alias("form"), stemmer(F.col("term")).alias("base"), "n"
        )
    )


def conflate(
    documents: DataFrame,
    id_cols: Sequence[str],
    tokens_col: str,
    base_forms: DataFrame | Measured,
    into: str,
) -> DataFrame:
    """Replace each token that matches a ``form`` in ``base_forms`` with its ``base``. Unmatched tokens are unchanged."""
    with_bases = lookup_elements(
        documents,
        id_cols,
        tokens_col,
        base_forms.select("form", "base"),
        on="form",
        value="base",
        into="_base",
    )
    return with_bases.withColumn(
        into, F.zip_with("_base", tokens_col, lambda base, form: F.coalesce(base, form))
    ).drop("_base")


def count_changes(before_col: str, after_col: str) -> Column:
    """Count the positions at which two arrays of equal length differ."""
    return F.array_size(
        F.array_remove(
            F.zip_with(before_col, after_col, lambda old, new: old.eqNullSafe(new)),
            True,
        )
    )


def summarize_stems(
    stems: DataFrame, stemmed_documents: DataFrame, tokens_col: str
) -> DataFrame:
    """Return each ``stem`` with its ``forms``, their total count ``n`` and its document frequency ``df``.

    A stemmer handles a fixed set of suffixes, so the list of forms collected per stem is bounded.
    """
    stem_stats = stems.groupBy(F.col("base").alias("term")).agg(
        F.sort_array(F.collect_list("form")).alias("forms"), F.sum("n").alias("n")
    )
    return stem_stats.join(
        document_frequencies(stemmed_documents, tokens_col), "term"
    ).withColumnRenamed("term", "stem")
