"""Count terms and assign term ids. A vocabulary stays distributed and is never collected to the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, as_column
from lexmill.plans.ranking import number_rows, top_per_group
from lexmill.plans.staging import Measured, checkpoint, stage


def explode_terms(
    documents: DataFrame, terms: ColumnOrName, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null ``term``.

    With a plain ``explode`` of a named column, the optimizer infers a non-empty filter and pushes it down,
    which tokenizes the text twice.
    """
    return documents.select(*keep_columns, F.explode_outer(terms).alias("term")).where(
        F.isnotnull("term")
    )


def count_occurrences(
    documents: DataFrame, terms: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``term`` and its count ``n``, per group if ``by`` is given."""
    return (
        explode_terms(documents, terms, by)
        .groupBy(*by, "term")
        .agg(F.count("*").alias("n"))
    )


def term_statistics(
    documents: DataFrame, terms: ColumnOrName, order: str | None = None
) -> DataFrame:
    """Return each ``term`` with its count ``n`` and document frequency ``df``.

    Given a unique ``order`` column, also add ``first_document`` and ``first_place`` for sorting by first occurrence.
    """
    order_columns = [order] if order else []
    term_arrays = documents.select(
        *order_columns, as_column(terms).alias("all")
    ).withColumn("once", F.array_distinct("all"))
    # Prepend each document's distinct terms so that a single hash aggregate computes both counts.
    positioned_term = F.posexplode(F.concat("once", "all")).alias("place", "term")
    exploded = term_arrays.withColumn("distinct", F.array_size("once")).select(
        *order_columns, "distinct", positioned_term
    )
    in_distinct_prefix = F.col("place") < F.col("distinct")
    aggregates = [
        F.count_if(~in_distinct_prefix).alias("n"),
        F.count_if(in_distinct_prefix).alias("df"),
    ]
    if order:
        first_position = F.min_by("place", F.when(in_distinct_prefix, F.col(order)))
        aggregates += [
            F.min(order).alias("first_document"),
            first_position.alias("first_place"),
        ]
    return exploded.groupBy("term").agg(*aggregates)


def assign_term_ids(
    terms: DataFrame,
    order_by: Sequence[ColumnOrName],
    first_id: int = 0,
    max_terms: int | None = None,
) -> Measured:
    """Add ``term_id`` in the given order.

    A vocabulary truncated to ``max_terms`` must be ordered by descending ``n`` first, and gets 32-bit ids.
    """
    if max_terms is None:
        return number_rows(terms, order_by, "term_id", first_id)
    counts = checkpoint(terms)
    numbered = number_rows(
        counts.where(F.col("n") >= get_cutoff_count(counts, max_terms)),
        order_by,
        "term_id",
        first_id,
    )
    top_terms = numbered.where(F.col("term_id") < first_id + max_terms).select(
        *terms.columns, F.col("term_id").cast("int")
    )
    return top_terms if numbered.rows <= max_terms else stage(top_terms.frame)


def get_cutoff_count(counts: DataFrame, max_terms: int) -> int:
    """Return the count ``n`` of the term at rank ``max_terms``, or 0 if there are fewer terms.

    The collected histogram is small, because N tokens produce at most sqrt(2N) distinct counts.
    """
    cumulative_terms = 0
    for n, n_terms in sorted(counts.groupBy("n").count().collect(), reverse=True):
        cumulative_terms += n_terms
        if cumulative_terms >= max_terms:
            return n
    return 0


def index_by_frequency(
    documents: DataFrame,
    terms: ColumnOrName,
    first_id: int = 0,
    max_terms: int | None = None,
) -> Measured:
    """Build a vocabulary ordered by descending frequency, breaking ties by code point order."""
    return assign_term_ids(
        count_occurrences(documents, terms), [F.desc("n"), "term"], first_id, max_terms
    )


def index_by_appearance(
    documents: DataFrame,
    terms: ColumnOrName,
    order: str,
    first_id: int = 1,
    max_terms: int | None = None,
) -> Measured:
    """Build a vocabulary ordered by descending frequency, breaking ties by first occurrence in ``order``."""
    order_by = [F.desc("n"), "first_document", "first_place", "term"]
    indexed = assign_term_ids(
        term_statistics(documents, terms, order), order_by, first_id, max_terms
    )
    return indexed.select("term_id", "term", "n", "df")


def index_alphabetically(documents: DataFrame, terms: ColumnOrName) -> Measured:
    """Build a vocabulary of all terms, numbered from 0 in code point order."""
    return assign_term_ids(explode_terms(documents, terms).distinct(), ["term"])


def term_cloud(counts: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Return each group's most frequent terms, with ``rank`` and a ``weight`` relative to the group's top count."""
    top_terms = top_per_group(counts, by, [F.desc("n"), "term"], size)
    weight = F.col("n") / F.max("n").over(Window.partitionBy(*by))
    return top_terms.select(*by, "rank", "term", "n", weight.alias("weight"))


def total(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery that any other DataFrame can use without a join."""
    return df.agg(aggregate).scalar()
