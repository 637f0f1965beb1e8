"""Token taggers that learn the most frequent tag for each context from annotated sentences.

Training is a single aggregation and tagging is one lookup per context type, so both scale like a word count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.annotations import word_shape
from lexmill.functions.expressions import or_empty
from lexmill.functions.tokens import add_boundary_markers
from lexmill.plans.lookups import lookup_each
from lexmill.plans.staging import Measured, measure, stage

DEFAULT_POS_TAG = "NN"
OUTSIDE_TAG = "O"


def is_annotated(tags_col: str) -> Column:
    """Return whether a sentence has non-empty ``tokens`` and exactly one entry in ``tags_col`` per token."""
    num_tokens = F.array_size("tokens")
    return F.coalesce(
        (num_tokens > 0) & (num_tokens == F.array_size(tags_col)), F.lit(False)
    )


def entity_tags_or_outside() -> Column:
    """Return the ``entity_tags`` column with null tags replaced by the outside tag."""
    return F.transform("entity_tags", lambda tag: F.coalesce(tag, F.lit(OUTSIDE_TAG)))


@dataclass(frozen=True)
class _ContextTagger:
    """Base tagger whose ``table`` holds the most frequent ``tag`` and its ``confidence`` per ``basis`` and ``context``."""

    table: Measured
    SCHEMA: ClassVar[str] = (
        "basis string, context string, tag string, confidence double"
    )

    @staticmethod
    def contexts() -> dict[str, Column]:
        raise NotImplementedError

    @classmethod
    def fit(cls, token_rows: DataFrame, tag_col: str) -> Self:
        """Fit on the rows with a non-null tag. Ties are broken by the tags' code point order."""
        contexts = F.create_map(
            *(
                expr
                for basis, context in cls.contexts().items()
                for expr in (F.lit(basis), context)
            )
        )
        samples = token_rows.select(
            F.explode(contexts).alias("basis", "context"), F.col(tag_col).alias("tag")
        ).dropna()
        counts = samples.groupBy("basis", "context", "tag").count()
        top_tags = counts.groupBy("basis", "context").agg(
            F.min(F.struct(-F.col("count"), "tag"))["tag"].alias("tag"),
            # Smooth by 0.5 so that rare contexts get a lower confidence than frequent ones.
            (F.max("count") / (F.sum("count") + 0.5)).alias("confidence"),
        )
        return cls(stage(top_tags))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(measure(spark.read.schema(cls.SCHEMA).parquet(path)))

    def save(self, path: str) -> None:
        """Write the table as Parquet, partitioned by context type (``basis``)."""
        self.table.frame.write.partitionBy("basis").parquet(path)

    def _with_guesses(self, token_rows: DataFrame) -> DataFrame:
        """Add ``guesses``: one struct of ``confidence``, ``tag`` and ``basis`` per context seen in training."""
        contexts = self.contexts()

        def build_lookup(basis: str) -> tuple[Measured, list[str]]:
            join_key = f"_{basis}_context"
            guess = F.struct("confidence", "tag", "basis").alias(f"_{basis}_guess")
            return self.table.where(F.col("basis") == basis).select(
                F.col("context").alias(join_key), guess
            ), [join_key]

        keyed = token_rows.withColumns(
            {f"_{basis}_context": context for basis, context in contexts.items()}
        )
        guesses = F.array_compact(
            F.array(*(f"_{basis}_guess" for basis in contexts))
        ).alias("guesses")
        return lookup_each(
            keyed, [build_lookup(basis) for basis in contexts], "left"
        ).select(*token_rows.columns, guesses)


class PosTagger(_ContextTagger):
    """Part-of-speech tagger that backs off from the token to its three-character suffix, then to the noun tag."""

    @staticmethod
    def contexts() -> dict[str, Column]:
        return {"word": F.col("token"), "suffix": F.right("token", F.lit(3))}

    @classmethod
    def from_sentences(cls, sentences: DataFrame, tags_col: str) -> Self:
        pairs = F.inline(F.arrays_zip("tokens", tags_col)).alias("token", "tag")
        return cls.fit(sentences.where(is_annotated(tags_col)).select(pairs), "tag")

    def word_tags(self) -> Measured:
        """Return each ``token`` seen in training with its most frequent ``tag``."""
        return self.table.where(F.col("basis") == "word").select(
            F.col("context").alias("token"), "tag"
        )

    def tag(self, token_rows: DataFrame) -> DataFrame:
        """Add ``tag`` and its ``basis``: ``word``, ``suffix`` or ``default``."""
        first_guess = F.get("guesses", 0)
        fallbacks = {"tag": DEFAULT_POS_TAG, "basis": "default"}
        output_cols = {
            name: F.coalesce(first_guess[name], F.lit(fallback))
            for name, fallback in fallbacks.items()
        }
        return self._with_guesses(token_rows).withColumns(output_cols).drop("guesses")


class EntityTagger(_ContextTagger):
    """Entity tagger that uses the most confident of four contexts. Word shapes let it generalize to unseen names."""

    @staticmethod
    def contexts() -> dict[str, Column]:
        context_cols = {
            "word": ("shape_before", "token"),
            "left": ("before", "shape", "shape_after"),
            "right": ("shape_before", "shape", "after"),
            "shapes": ("shape_two_before", "shape_before", "shape", "shape_after"),
        }
        return {
            basis: F.concat_ws(" ", *map(or_empty, columns))
            for basis, columns in context_cols.items()
        }

    @staticmethod
    def token_rows(
        sentences: DataFrame, keep_cols: Sequence[str], gold: Column | None = None
    ) -> DataFrame:
        """Explode ``tokens`` into one row per token, with its ``position``, context features and ``gold`` tag."""

        def shift(array_col: str, offset: int) -> Column:
            return (
                add_boundary_markers(array_col, -offset, "")
                if offset <= 0
                else F.slice(array_col, offset + 1, F.array_size(array_col))
            )

        field_arrays = {
            "token": shift("tokens", 0),
            "before": shift("tokens", -1),
            "after": shift("tokens", 1),
            "shape": shift("shapes", 0),
            "shape_before": shift("shapes", -1),
            "shape_two_before": shift("shapes", -2),
            "shape_after": shift("shapes", 1),
            "gold": F.coalesce(F.lit(gold), F.array().cast("array<string>")),
        }
        zipped = F.arrays_zip(
            *(array.alias(name) for name, array in field_arrays.items())
        )
        with_shapes = sentences.withColumn("shapes", F.transform("tokens", word_shape))
        exploded = with_shapes.select(
            *keep_cols,
            F.posexplode(F.slice(zipped, 1, F.array_size("tokens"))).alias(
                "position", "row"
            ),
        )
        return exploded.select(*keep_cols, "position", "row.*")

    def tag(self, token_rows: DataFrame) -> DataFrame:
        """Add the ``predicted`` tag. The ``gold`` column is never used for prediction."""
        predicted = F.coalesce(F.array_max("guesses")["tag"], F.lit(OUTSIDE_TAG))
        return (
            self._with_guesses(token_rows)
            .withColumn("predicted", predicted)
            .drop("guesses")
        )
