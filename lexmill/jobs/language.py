"""Jobs that train n-gram language models and use them to score, predict and generate text.

When ``saved_model`` is given, a job skips training and uses the order of the saved model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.jobs import inputs
from lexmill.operators import kneser_ney, trigram_model
from lexmill.operators.generation import Sampler
from lexmill.operators.language_models import (
    CHARACTER,
    WORD,
    BackoffModel,
    SymbolUnit,
    count_transitions,
    load_transitions,
    predict_next_symbols,
    with_probabilities,
)
from lexmill.operators.splits import part, split_in_order
from lexmill.operators.trigram_model import TrigramModel
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_corpus, read_table


def char_language_model(
    spark: SparkSession, data_dir: str, *, order: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Train a next-character model on histories of ``order`` characters and save it as the ``model`` table."""
    model = with_probabilities(
        _count_report_transitions(spark, data_dir, CHARACTER, order)
    )
    with job_output(spark, output_dir) as output:
        return output.table("model", model.withColumnRenamed("next", "next_char"))


def word_language_model(
    spark: SparkSession, data_dir: str, *, order: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Train a next-word model on histories of ``order`` words and save it as the ``model`` table."""
    model = with_probabilities(_count_report_transitions(spark, data_dir, WORD, order))
    with job_output(spark, output_dir) as output:
        return output.table("model", model.withColumnRenamed("next", "next_word"))


def next_character_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    order: int = 4,
    saved_model: str | None = None,
) -> DataFrame:
    """Return the next-character probability distribution for each prompt."""
    transitions, order = _load_or_train_model(
        spark, data_dir, CHARACTER, order, saved_model
    )
    history = CHARACTER.history(CHARACTER.symbols("prompt"), order)
    predictions = predict_next_symbols(
        _read_prompts(spark, data_dir).select("prompt_id", history.alias("history")),
        transitions,
    )
    return predictions.select(
        "prompt_id", "history", F.col("next").alias("next_char"), "probability"
    )


def generate_characters(
    spark: SparkSession,
    data_dir: str,
    *,
    order: int = 4,
    length: int = 1000,
    seed: int = 0,
    saved_model: str | None = None,
) -> DataFrame:
    """Continue each prompt by sampling characters from a model of the text files, at the prompt's temperature."""
    transitions, order = _load_or_train_model(
        spark, data_dir, CHARACTER, order, saved_model
    )
    sampler = Sampler(CHARACTER, order, length, seed)
    return sampler.generate(
        transitions,
        _read_prompts(spark, data_dir),
        "prompt_id",
        "prompt",
        F.col("temperature"),
    )


def generate_words(
    spark: SparkSession,
    data_dir: str,
    *,
    order: int = 2,
    length: int = 25,
    seed: int = 0,
    saved_model: str | None = None,
) -> DataFrame:
    """Continue each prompt by sampling words from a model of the text files, in proportion to their counts."""
    transitions, order = _load_or_train_model(spark, data_dir, WORD, order, saved_model)
    sampler = Sampler(WORD, order, length, seed)
    return sampler.generate(
        transitions, _read_prompts(spark, data_dir), "prompt_id", "prompt", F.lit(1.0)
    )


def evaluate_saved_language_model(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_model: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a word trigram model on the first 80% of the text files and evaluate three smoothing methods on the rest.

    The model is saved as ``model``. With ``saved_model``, training is skipped and all text files in the data
    directory are scored. Each method's mean log loss over all scored tokens is written to ``smoothings.csv``.
    """
    chunks = inputs.read_report_chunks(
        spark, data_dir, WORD.pattern, trigram_model.ORDER
    )
    with job_output(spark, output_dir) as output:
        if saved_model is None:
            files = split_in_order(
                read_table(spark, data_dir, "text_files"),
                ["file_id"],
                inputs.TRAIN_FRACTION,
            )
            is_held_out = (
                F.col("file_id") >= part(files, "test").agg(F.min("file_id")).first()[0]
            )
            saved_model = output.path("model")
            TrigramModel.fit(chunks.where(~is_held_out), inputs.CHUNK_KEYS).save(
                saved_model
            )
            chunks = chunks.where(is_held_out)
        model = TrigramModel.load(spark, saved_model)
        losses = output.table(
            "losses", model.losses(chunks, inputs.CHUNK_KEYS, "file_id")
        )
        mean_loss = F.sum(F.col("log_loss") * F.col("n_tokens")) / F.sum("n_tokens")
        output.report(
            "smoothings", losses.groupBy("smoothing").agg(mean_loss.alias("log_loss"))
        )
    return losses


def continue_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_model: str,
    length: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Continue each prompt using a trigram model saved by ``evaluate_saved_language_model``."""
    model = TrigramModel.load(spark, saved_model)
    return model.generate(
        _read_prompts(spark, data_dir), "prompt_id", "prompt", length, seed
    )


def backoff_next_words(
    spark: SparkSession,
    data_dir: str,
    *,
    order: int = 2,
    top: int = 5,
    min_count: int = 2,
    min_successors: int = 3,
) -> DataFrame:
    """Predict each prompt's most likely next words, using backoff to handle rare or unseen histories."""
    model = BackoffModel.fit(
        inputs.read_report_chunks(spark, data_dir, WORD.pattern, order),
        inputs.CHUNK_KEYS,
        order,
        min_count,
    )
    predictions = model.predict(
        _read_prompts(spark, data_dir), ["prompt_id"], "prompt", top, min_successors
    )
    return predictions.withColumnRenamed("next", "next_word")


def kneser_ney_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the trigram counts of the tokenized sentences with maximum-likelihood and discounted probabilities."""
    with job_output(spark, output_dir) as output:
        return output.table(
            "model",
            kneser_ney.apply_discount(_count_sentence_trigrams(spark, data_dir)),
        )


def kneser_ney_scores(
    spark: SparkSession, data_dir: str, *, saved_model: str | None = None
) -> DataFrame:
    """Score every prompt token with the Kneser-Ney trigram model, including tokens in unseen trigrams."""
    trigrams = (
        spark.read.parquet(saved_model)
        if saved_model
        else _count_sentence_trigrams(spark, data_dir)
    )
    return kneser_ney.score_tokens(
        _read_prompts(spark, data_dir),
        ["prompt_id"],
        WORD.symbols("prompt"),
        trigrams.select(*kneser_ney.TRIGRAM_COLUMNS, "n"),
    )


def _load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    unit: SymbolUnit,
    order: int,
    model_path: str | None,
) -> tuple[DataFrame, int]:
    return (
        load_transitions(spark, model_path, unit)
        if model_path
        else (_count_report_transitions(spark, data_dir, unit, order), order)
    )


def _count_report_transitions(
    spark: SparkSession, data_dir: str, unit: SymbolUnit, order: int
) -> DataFrame:
    return count_transitions(
        inputs.read_report_chunks(spark, data_dir, unit.pattern, order), unit, order
    )


def _count_sentence_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return kneser_ney.count_trigrams(
        read_corpus(spark, data_dir, "tagged_sentences"), "tokens"
    )


def _read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "prompts")
