"""Annotate a DataFrame of IDs and text with one array column per annotation layer. Null text is treated as empty."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.annotations import letters_only, find_phrase_spans, span_text
from lexmill.functions.characters import SENTENCES, WORDS_AND_PUNCTUATION
from lexmill.functions.expressions import fill_nulls, or_empty
from lexmill.functions.tokens import tokenize
from lexmill.models.taggers import DEFAULT_POS_TAG, PosTagger
from lexmill.operators.entities import match_gazetteer, join_mentions
from lexmill.plans.lookups import lookup_elements

LAYERS = ("sentences", "tokens", "normalized", "pos_tags", "chunks", "entities")


@dataclass(frozen=True)
class GazetteerAnnotator:
    """Assigns POS tags from a learned lookup table and matches entities in a gazetteer of ``name`` and ``label``."""

    word_classes: PosTagger
    gazetteer: DataFrame

    def annotate(
        self, texts: DataFrame, ids: Sequence[str], text: str = "text"
    ) -> DataFrame:
        tokenized = _tokenize(texts, ids, text)
        tagged = _with_word_classes(tokenized, ids, self.word_classes)
        with_mentions = join_mentions(
            tagged, ids, match_gazetteer(tokenized, ids, "tokens", self.gazetteer)
        )
        return (
            _add_surface_layers(with_mentions)
            .withColumn("entities", F.col("mentions.name"))
            .select(*ids, *LAYERS)
        )


def _tokenize(texts: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
    return texts.select(*ids, or_empty(text).alias("text")).withColumn(
        "tokens", tokenize("text", WORDS_AND_PUNCTUATION)
    )


def _with_word_classes(
    tokenized: DataFrame, ids: Sequence[str], tagger: PosTagger
) -> DataFrame:
    tagged = lookup_elements(
        tokenized,
        ids,
        "tokens",
        tagger.word_tags(),
        on="token",
        value="tag",
        into="pos_tags",
    )
    return tagged.withColumn("pos_tags", fill_nulls("pos_tags", DEFAULT_POS_TAG))


def _add_surface_layers(tagged: DataFrame) -> DataFrame:
    return tagged.withColumns(
        {
            "sentences": tokenize("text", SENTENCES),
            "normalized": F.array_remove(F.transform("tokens", letters_only), ""),
            "chunks": F.transform(
                find_phrase_spans("pos_tags"), lambda span: span_text("tokens", span)
            ),
        }
    )
