"""Text annotation jobs: sentence splitting, tokenization, POS tagging, chunking and named entity recognition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.annotations import (
    NOUN_PHRASE_GRAMMAR,
    iob_tags_to_spans,
    spans_to_iob_tags,
    find_phrase_spans,
    span_text,
)
from lexmill.functions.characters import WORDS_AND_PUNCTUATION
from lexmill.functions.tokens import tokenize
from lexmill.jobs import inputs
from lexmill.models.annotators import GazetteerAnnotator
from lexmill.models.pretrained import PretrainedAnnotator
from lexmill.models.taggers import (
    OUTSIDE_TAG,
    EntityTagger,
    PosTagger,
    entity_tags_or_outside,
    is_annotated,
)
from lexmill.operators import entities, splits
from lexmill.operators.metrics import tagging_metrics
from lexmill.operators.segmentation import locate_sentences, locate_tokens
from lexmill.operators.vocabulary import count_occurrences
from lexmill.plans.ranking import top_rows
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_corpus, read_table
from lexmill.sources.word_lists import read_word_list


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into sentences, with their character offsets."""
    return locate_sentences(
        read_corpus(spark, data_dir, "documents"), ["doc_id"], "text"
    )


def annotate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text files, returning each token's character offsets and normalized (letters-only) form."""
    return locate_tokens(
        read_corpus(spark, data_dir, "text_files"), ["file_id"], "content"
    )


def pos_tag_sentences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a POS tagger on the annotated sentences, save it as ``tagger``, and tag the remaining sentences."""
    sentences = _read_tagged_sentences(spark, data_dir)
    tagger = PosTagger.from_sentences(sentences, "pos_tags")
    with job_output(spark, output_dir) as output:
        tagger.save(output.path("tagger"))
    untagged = sentences.where(~is_annotated("pos_tags"))
    tokens = untagged.select(
        "sentence_id", F.posexplode("tokens").alias("position", "token")
    )
    return tagger.tag(tokens.where(F.isnotnull("token")))


def chunk_noun_phrases(
    spark: SparkSession, data_dir: str, *, grammar: str = NOUN_PHRASE_GRAMMAR
) -> DataFrame:
    """Extract the phrases whose POS tags match a chunk grammar (simple noun phrases by default)."""
    sentences = _read_tagged_sentences(spark, data_dir).where(is_annotated("pos_tags"))
    return _explode_spans(sentences, find_phrase_spans("pos_tags", grammar), "phrase")


def merge_iob_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge token-level IOB tags into entity spans."""
    sentences = _read_tagged_sentences(spark, data_dir).where(
        is_annotated("entity_tags")
    )
    return _explode_spans(sentences, iob_tags_to_spans("entity_tags"), "entity")


def train_entity_tagger(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = inputs.SEED,
    output_dir: str | None = None
) -> DataFrame:
    """Train an entity tagger on 80% of the annotated sentences, evaluate it on the rest, and tag every sentence."""
    sentences = _read_tagged_sentences(spark, data_dir)
    annotated = sentences.where(is_annotated("entity_tags"))
    unannotated = sentences.where(~is_annotated("entity_tags"))
    train_test = splits.split_at_random(
        annotated, "sentence_id", inputs.TRAIN_FRACTION, seed, names=("train", "test")
    )
    all_sentences = train_test.unionByName(
        unannotated.withColumn("split", F.lit("new"))
    )
    gold_tags = F.when(F.col("split") != "new", entity_tags_or_outside())
    tokens = EntityTagger.token_rows(all_sentences, ["sentence_id", "split"], gold_tags)

    tagger = EntityTagger.fit(splits.part(tokens, "train"), "gold")
    tagged = tagger.tag(tokens).select(
        "sentence_id", "position", "token", "split", "gold", "predicted"
    )
    with job_output(spark, output_dir) as output:
        tagger.save(output.path("tagger"))
        tagged = output.table("tags", tagged)
        output.report(
            "test",
            tagging_metrics(
                splits.part(tagged, "test"), "gold", "predicted", OUTSIDE_TAG
            ),
        )
    return tagged


def tag_entities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Find gazetteer entity mentions in the report lines, with their offsets and labels.

    Also writes ``tagged_lines``, which has a ``B-``, ``I-`` or ``O`` tag per token for use as training data.
    """
    lines = _read_tokenized_lines(spark, data_dir)
    with_mentions = entities.join_mentions(
        lines, inputs.LINE_KEYS, _find_entity_mentions(spark, data_dir)
    )
    iob_tags = spans_to_iob_tags("mentions", F.array_size("tokens"))
    with job_output(spark, output_dir) as output:
        tagged = output.table(
            "tagged_lines", with_mentions.withColumn("entity_tags", iob_tags)
        )
    return entities.locate_mentions(tagged, inputs.LINE_KEYS)


def report_entity_counts(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return the most frequently mentioned entities in the reports."""
    return entities.top_entities(_find_entity_mentions(spark, data_dir), top)


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity pairs that co-occur in a line, as a weighted edge list."""
    return entities.count_co_mentions(
        _find_entity_mentions(spark, data_dir), "file_id"
    ).withColumnRenamed("n_documents", "n_files")


def annotate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every report line with sentences, tokens, normalized forms, POS tags, phrases and entities."""
    pos_tagger = PosTagger.from_sentences(
        _read_tagged_sentences(spark, data_dir), "pos_tags"
    )
    annotator = GazetteerAnnotator(pos_tagger, _read_gazetteer(spark, data_dir))
    return annotator.annotate(
        inputs.read_report_lines(spark, data_dir), inputs.LINE_KEYS
    )


def pretrained_report_annotation(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Annotate the report lines with pretrained POS, embedding and neural NER models, and count the entities.

    Unlike a gazetteer, the NER model can also detect unlisted entities. The models are loaded from the tables
    ``tagger_weights``, ``token_vectors`` and ``entity_network`` in ``models_dir``, which defaults to ``data_dir``.
    Writes ``annotations`` and the full ``entity_counts``, and reports the 100 most frequent as ``top_entities``.
    """
    model_tables = ("tagger_weights", "token_vectors", "entity_network")
    annotator = PretrainedAnnotator(
        *(read_table(spark, models_dir or data_dir, name) for name in model_tables)
    )
    with job_output(spark, output_dir) as output:
        lines = output.table(
            "annotations",
            annotator.annotate(
                inputs.read_report_lines(spark, data_dir), inputs.LINE_KEYS
            ),
        )
        counts = output.table(
            "entity_counts", count_occurrences(lines, "entities").toDF("entity", "n")
        )
        output.report("top_entities", top_rows(counts, [-F.col("n"), "entity"], 100))
    return lines


def _read_tagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "tagged_sentences")


def _explode_spans(sentences: DataFrame, spans: Column, text_column: str) -> DataFrame:
    spans_with_text = F.transform(
        spans, lambda span: span.withField(text_column, span_text("tokens", span))
    )
    exploded = sentences.select("sentence_id", F.inline(spans_with_text))
    return exploded.withColumnsRenamed({"start": "start_token", "end": "end_token"})


def _read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_word_list(spark, data_dir, "gazetteer").toDF("name", "label")


def _read_tokenized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_report_lines(spark, data_dir).withColumn(
        "tokens", tokenize("text", WORDS_AND_PUNCTUATION)
    )


def _find_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.match_gazetteer(
        _read_tokenized_lines(spark, data_dir),
        inputs.LINE_KEYS,
        "tokens",
        _read_gazetteer(spark, data_dir),
    )
