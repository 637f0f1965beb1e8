"""Text annotation with pretrained part-of-speech (POS), embedding and named-entity models. Inference only."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lexmill.functions.annotations import iob_tags_to_spans, span_text
from lexmill.functions.characters import WORDS_AND_PUNCTUATION
from lexmill.functions.expressions import bind, or_empty
from lexmill.functions.tokens import tokenize
from lexmill.models.taggers import DEFAULT_POS_TAG
from lexmill.plans.arrays import to_lists
from lexmill.plans.lookups import lookup_elements
from lexmill.plans.staging import measure, stage

# Embedding keys for out-of-vocabulary (OOV) tokens: one for those starting with A-Z, one for all others.
UNKNOWN_CAPITALIZED, UNKNOWN = "<Unk>", "<unk>"
MAX_NETWORK_BYTES = 256 * 2**20

_CONTEXT_RADIUS = 2
_EMBEDDING_DIM = 32
_TOKEN_BATCH_SIZE = 8192


@dataclass(frozen=True)
class PretrainedAnnotator:
    """Annotates text using three pretrained models, each stored as a table.

    ``tagger_weights`` (``feature``, ``term``, ``tag``, ``weight``) is a linear POS tagger, ``token_vectors``
    (``token``, ``vector``) is an embedding table, and ``entity_network`` (``unit_no``, ``layer``, ``tag``, ``bias``,
    ``weights``) is an entity tagger with one hidden layer over the embeddings of a five-token window. The first two
    can be any size. Missing values are treated as 0, and ties go to the first tag in code point order.
    """

    tagger_weights: DataFrame
    token_vectors: DataFrame
    entity_network: DataFrame

    def annotate(
        self, df: DataFrame, id_cols: Sequence[str], text_col: str = "text"
    ) -> DataFrame:
        """Return ``id_cols``, ``tokens``, ``pos_tags``, ``entity_tags`` and ``entities`` for each row.

        Null text is treated as empty.
        """
        tokenized_df = df.select(
            *id_cols,
            tokenize(or_empty(text_col), WORDS_AND_PUNCTUATION).alias("tokens"),
        )
        tagged_df = self._with_entity_tags(
            self._with_word_classes(tokenized_df, id_cols), id_cols
        )
        entities = F.transform(
            iob_tags_to_spans("entity_tags"), lambda span: span_text("tokens", span)
        )
        return tagged_df.select(
            *id_cols, "tokens", "pos_tags", "entity_tags", entities.alias("entities")
        )

    def _with_word_classes(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        weights_df = (
            self.tagger_weights.dropna(subset=["tag"])
            .groupBy("feature", "term", "tag")
            .sum("weight")
        )
        vote = F.struct("tag", F.zeroifnull("sum(weight)").alias("weight"))
        votes = stage(
            weights_df.groupBy("feature", "term").agg(
                F.collect_list(vote).alias("votes")
            )
        )
        features = {
            "word": F.col("tokens"),
            "suffix": F.transform("tokens", lambda token: F.right(token, F.lit(3))),
            "previous": F.slice(
                F.array_prepend("tokens", F.lit(None).cast("string")),
                1,
                F.array_size("tokens"),
            ),
        }
        for name, terms in features.items():
            lookup_table = votes.where(F.col("feature") == name)
            df = lookup_elements(
                df,
                id_cols,
                terms,
                lookup_table,
                on="term",
                value="votes",
                into=f"_{name}",
            )

        def predict_pos_tag(token: Column) -> Column:
            return bind(
                F.flatten(
                    F.array_compact(F.array(*(token[f"_{name}"] for name in features)))
                ),
                _top_scoring_tag,
            )

        pos_tags = F.transform(
            F.arrays_zip(*(f"_{name}" for name in features)), predict_pos_tag
        )
        return df.select(*id_cols, "tokens", pos_tags.alias("pos_tags"))

    def _with_entity_tags(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        if measure(self.entity_network).bytes > MAX_NETWORK_BYTES:
            raise ValueError(
                f"Every task needs the entity network, so it must fit in {MAX_NETWORK_BYTES} bytes."
            )
        units = self.entity_network.orderBy("unit_no").collect()
        output_units = sorted(
            (unit for unit in units if unit.layer == "output"),
            key=lambda unit: unit.tag,
        )
        hidden_layer = _build_layer_matrix(
            [unit for unit in units if unit.layer == "hidden"],
            (2 * _CONTEXT_RADIUS + 1) * _EMBEDDING_DIM,
        )
        output_layer = _build_layer_matrix(output_units, hidden_layer.shape[1])
        tags = pa.array([unit.tag for unit in output_units])

        indices = F.sequence(F.lit(0), F.lit(_EMBEDDING_DIM - 1))
        padded_vector = F.transform(
            indices, lambda i: F.coalesce(F.get("vector", i), F.lit(0)).cast("double")
        )
        vectors_df = self.token_vectors.select("token", padded_vector.alias("vector"))
        oov_lookup = dict(
            vectors_df.where(
                F.col("token").isin(UNKNOWN, UNKNOWN_CAPITALIZED)
            ).collect()
        )
        oov_vectors = np.array(
            [
                oov_lookup.get(name, [0.0] * _EMBEDDING_DIM)
                for name in (UNKNOWN, UNKNOWN_CAPITALIZED)
            ]
        )

        @F.arrow_udf("array<string>")
        def predict_entity_tags(
            embeddings: pa.Array, is_capitalized: pa.Array
        ) -> pa.Array:
            flat_vectors = embeddings.flatten()
            lengths = embeddings.value_lengths().to_numpy()
            inputs = oov_vectors[is_capitalized.flatten().cast(pa.int8()).to_numpy()]
            inputs[np.array(flat_vectors.is_valid(), bool)] = (
                flat_vectors.flatten().to_numpy().reshape(-1, _EMBEDDING_DIM)
            )
            return to_lists(
                tags.take(
                    _predict_output_units(inputs, lengths, hidden_layer, output_layer)
                ),
                lengths,
            )

        embedded_df = lookup_elements(
            df,
            id_cols,
            "tokens",
            vectors_df,
            on="token",
            value="vector",
            into="_vectors",
        )
        is_capitalized = F.transform("tokens", lambda token: token.rlike(r"\A[A-Z]"))
        return embedded_df.withColumn(
            "entity_tags", predict_entity_tags("_vectors", is_capitalized)
        )


def _top_scoring_tag(votes: Column) -> Column:
    def sort_key(vote: Column) -> Column:
        same_tag_votes = F.filter(votes, lambda other: other.tag == vote.tag)
        negated_score = F.aggregate(
            same_tag_votes, F.lit(0.0), lambda acc, x: acc - x.weight
        )
        return F.struct(negated_score, vote.tag.alias("tag"))

    return F.coalesce(
        F.array_min(F.transform(votes, sort_key))["tag"], F.lit(DEFAULT_POS_TAG)
    )


def _build_layer_matrix(units: list[Row], num_inputs: int) -> np.ndarray:
    """Build a matrix with one column per unit, holding its bias followed by its weights."""
    matrix = np.zeros((1 + num_inputs, len(units)))
    for column, unit in zip(matrix.T, units):
        values = [
            value or 0 for value in (unit.bias, *(unit.weights or [])[:num_inputs])
        ]
        column[: len(values)] = values
    return matrix


def _predict_output_units(
    vectors: np.ndarray,
    lengths: np.ndarray,
    hidden_layer: np.ndarray,
    output_layer: np.ndarray,
) -> np.ndarray:
    """Return each token's highest-scoring output unit. Sequences are concatenated with zero padding between them."""
    positions = np.arange(len(vectors)) + _CONTEXT_RADIUS * np.repeat(
        np.arange(1, len(lengths) + 1), lengths
    )
    padded = np.zeros(
        (len(vectors) + _CONTEXT_RADIUS * (len(lengths) + 1), _EMBEDDING_DIM)
    )
    padded[positions] = vectors
    predictions = []
    for batch in np.array_split(positions, 1 + len(positions) // _TOKEN_BATCH_SIZE):
        windows = padded[
            batch[:, None] + np.arange(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
        ].reshape(len(batch), len(hidden_layer) - 1)
        predictions.append(
            (
                (windows @ hidden_layer[1:] + hidden_layer[0]).clip(min=0)
                @ output_layer[1:]
                + output_layer[0]
            ).argmax(axis=1)
        )
    return np.concatenate(predictions)
