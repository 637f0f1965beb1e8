"""Feature extraction jobs: term counts, TF-IDF weights and stylometric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import WORDS, WORDS_AND_PUNCTUATION
from lexmill.functions.style import pattern_counts, style_features
from lexmill.functions.tokens import Analyzer, char_ngrams, tokenize
from lexmill.jobs import inputs
from lexmill.models.classifiers import FOLDED_BIGRAMS
from lexmill.operators import weighting
from lexmill.operators.splits import part
from lexmill.operators.vocabulary import assign_term_ids, index_alphabetically, total
from lexmill.plans.lookups import lookup
from lexmill.plans.staging import measure, store
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_corpus
from lexmill.sources.word_lists import load_rule_lists, stop_words


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts per review, using an alphabetically indexed vocabulary built from the training split."""
    reviews = inputs.reviews(spark, data_dir)
    terms = Analyzer(delete_quotes=True, stop_words=stop_words(spark, data_dir, "en"))(
        "text"
    )
    vocabulary = index_alphabetically(part(reviews, "train"), terms)
    counts = lookup(weighting.count_terms(reviews, ["path"], terms), vocabulary, "term")
    return counts.select("path", "term", "term_id", F.col("tf").alias("n"))


def tfidf_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    max_share: float = 0.98,
    output_dir: str | None = None
) -> DataFrame:
    """Compute unigram and bigram TF-IDF weights for all reviews, with IDF fitted on the training split.

    The fitted table is saved as ``idf``; pass it to ``operators.weighting.tfidf`` to transform new text.
    """
    reviews = inputs.reviews(spark, data_dir)
    terms = FOLDED_BIGRAMS("text")
    with job_output(spark, output_dir) as output:
        idf = measure(
            output.table(
                "idf",
                weighting.fit_idf(part(reviews, "train"), terms, max_share=max_share),
            )
        )
    weights = weighting.tfidf(reviews, ["path"], terms, idf)
    return weights.select("path", "term", "tf", "tfidf")


def document_top_terms(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the terms with the highest TF-IDF weight in each document."""
    documents = read_corpus(spark, data_dir, "documents")
    terms = Analyzer(delete_quotes=True)("text")
    weights = weighting.tfidf(
        documents, ["doc_id"], terms, weighting.fit_idf(documents, terms), top=top
    )
    return weighting.top_terms(weights, ["doc_id"], top).select(
        "doc_id", "rank", "term", "tfidf"
    )


def line_tfidf_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unnormalized TF-IDF weights for the tokens of each report line, the usual input to a topic model."""
    lines = inputs.read_report_lines(spark, data_dir)
    tokens = tokenize("text", WORDS_AND_PUNCTUATION)
    doc_frequencies = weighting.document_frequencies(lines, tokens)
    counts = lookup(
        weighting.count_terms(lines, inputs.LINE_KEYS, tokens), doc_frequencies, "term"
    )
    weight = F.col("tf") * weighting.plain_idf(total(lines, F.count("*")))
    return counts.select(*inputs.LINE_KEYS, "term", "tf", "df", weight.alias("weight"))


def word_char_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each question's word and character-trigram TF-IDF features into one feature space.

    Character trigrams are robust to misspellings. Each feature block is L2-normalized independently.
    """
    questions = inputs.questions(spark, data_dir)
    words = Analyzer(pattern=WORDS)("question_text")
    blocks = weighting.stack_blocks(
        questions, ["qid"], {"word": words, "char": char_ngrams(words, 3)}
    )
    doc_frequencies = weighting.document_frequencies(blocks, "terms", by=["block"])
    idf = doc_frequencies.withColumn(
        "idf", weighting.smoothed_idf(total(questions, F.count("*")))
    )
    features = assign_term_ids(idf, [F.col("block") != "word", "term"])
    weights = weighting.tfidf(blocks, ["qid", "block"], "terms", features, by=["block"])
    return weights.select(
        "qid", F.col("term_id").alias("feature_id"), "block", "term", "tfidf"
    )


def nb_log_ratios(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute each term's naive Bayes log-count ratio between positive and negative questions.

    Also writes the questions' TF-IDF features, scaled by these ratios, as ``scaled_features``.
    """
    questions = inputs.read_labelled_questions(spark, data_dir)
    terms = FOLDED_BIGRAMS("question_text")
    weights = weighting.tfidf(
        questions, ["qid", "target"], terms, weighting.fit_idf(questions, terms)
    )
    weights = store(weights.select("qid", "target", "term", "tfidf"))
    with job_output(spark, output_dir) as output:
        ratios = output.table(
            "log_ratios", weighting.log_ratios(weights, questions, "target")
        )
        output.table(
            "scaled_features",
            weighting.scale_by_log_ratios(weights, measure(ratios)).drop("tfidf"),
        )
    return ratios


def meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight stylometric features per question, such as the number of uppercase words."""
    features = style_features("question_text", stop_words(spark, data_dir, "en"))
    return inputs.questions(spark, data_dir).select("qid", F.inline(F.array(features)))


def pattern_features(
    spark: SparkSession, data_dir: str, *, as_columns: bool = False
) -> DataFrame:
    """Count the matches of each configured regex per question, as a single array or one column per pattern."""
    patterns = load_rule_lists(spark, data_dir, "patterns")["patterns"]
    counts = pattern_counts("question_text", patterns.values()).alias("counts")
    match_counts = inputs.questions(spark, data_dir).select("qid", counts)
    if as_columns:
        return match_counts.select(
            "qid",
            *(F.get("counts", index).alias(name) for index, name in enumerate(patterns))
        )
    return match_counts
