"""Jobs that analyze the content and authors of social media posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions import presets
from lexmill.functions.characters import LONG_LETTER_RUNS, LONG_WORDS
from lexmill.functions.tokens import Analyzer, tokenize
from lexmill.jobs import inputs
from lexmill.models.authors import AuthorModel
from lexmill.operators import splits, weighting
from lexmill.operators.metrics import classification_report
from lexmill.operators.posts import (
    select_existing_columns,
    matches,
    get_most_recent_posts,
    tag_type,
    tags,
)
from lexmill.operators.vocabulary import count_occurrences, term_cloud, term_statistics
from lexmill.plans.lookups import lookup
from lexmill.plans.ranking import top_rows
from lexmill.plans.staging import checkpoint
from lexmill.sources.outputs import job_output
from lexmill.sources.word_lists import stop_words

WORD_CLOUD_SIZE = 200
NUM_TOP_TAGS = 10


def search_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = "vörlex",
    topic: str = "nätbruk",
    language: str = "sv",
    author: str = "vumneavi_live",
    limit: int = 10,
    columns: Sequence[str] = ("post_id", "username", "tweet", "stats.likes"),
    output_dir: str | None = None,
) -> DataFrame:
    """Run three searches over the stored posts and write the results as CSV, partitioned by search.

    The searches return the ``limit`` most recent posts matching both the brand and the topic, all posts matching the
    brand in one language, and all posts by one author. Names in ``columns`` that are not in the schema are ignored.
    """
    topic_filter = matches([brand, topic])
    language_filter = matches([brand], language)
    author_filter = matches(author=author)
    posts = checkpoint(
        inputs.posts(
            spark, data_dir, where=author_filter | language_filter | topic_filter
        )
    )
    searches = {
        "terms": get_most_recent_posts(posts.where(topic_filter), limit),
        "language": posts.where(language_filter),
        "author": posts.where(author_filter),
    }
    results = select_existing_columns(
        splits.union_with_origin(searches, "search"), ["search", *columns]
    )
    with job_output(spark, output_dir) as output:
        output.csv("posts", results, partition_by=["search"])
    return results


def brand_perception_report(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = "vörlex",
    language: str = "sv",
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the words, hashtags and mentions in posts about a brand, and write those posts as CSV."""
    brand_posts = checkpoint(
        inputs.posts(spark, data_dir, where=matches([brand], language)).select(
            "tweet", "username"
        )
    )
    with job_output(spark, output_dir) as output:
        output.csv("posts", brand_posts)
    analyzer = Analyzer(
        pattern=LONG_LETTER_RUNS, stop_words=stop_words(spark, data_dir, language)
    )
    word_counts = count_occurrences(
        brand_posts.withColumn("kind", F.lit("word")), analyzer("tweet"), by=["kind"]
    )
    tag_counts = count_occurrences(brand_posts, tags("tweet")).withColumn(
        "kind", tag_type("term")
    )
    ranked = term_cloud(word_counts.unionByName(tag_counts), ["kind"], WORD_CLOUD_SIZE)
    return ranked.where((F.col("kind") == "word") | (F.col("rank") <= NUM_TOP_TAGS))


def author_term_clouds(
    spark: SparkSession, data_dir: str, *, size: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return each author's most frequent terms and their relative weights, for use in a word cloud."""
    counts = count_occurrences(
        _read_posts_with_author(spark, data_dir),
        _tokenize_post(spark, data_dir),
        by=["username"],
    )
    return term_cloud(counts, ["username"], size)


def author_top_tags(
    spark: SparkSession, data_dir: str, *, top: int = NUM_TOP_TAGS
) -> DataFrame:
    """Rank each author's most frequent hashtags and mentions, without normalizing them."""
    counts = count_occurrences(
        _read_posts_with_author(spark, data_dir), tags("tweet"), by=["username"]
    )
    return term_cloud(
        counts.withColumn("kind", tag_type("term")), ["username", "kind"], top
    ).drop("weight")


def top_post_words(spark: SparkSession, data_dir: str, *, top: int = 100) -> DataFrame:
    """Return the most frequent words across all cleaned posts, for exploratory analysis."""
    counts = count_occurrences(
        inputs.posts(spark, data_dir), _tokenize_post(spark, data_dir)
    )
    return top_rows(counts, [-F.col("n"), "term"], top)


def author_top_terms(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return the top TF-IDF terms of each post, with IDF fitted per author."""
    id_cols = ["post_id", "username"]
    author = ["username"]
    posts = checkpoint(
        _read_posts_with_author(spark, data_dir).select(
            *id_cols, _tokenize_post(spark, data_dir).alias("terms")
        )
    )
    idf = weighting.fit_idf(posts, "terms", by=author)
    weights = weighting.tfidf(posts, id_cols, "terms", idf, by=author)
    return weighting.top_terms(weights, ["post_id"], top).select(
        *id_cols, "rank", "term", "tfidf"
    )


def word_ngram_counts(
    spark: SparkSession, data_dir: str, *, longest: int = 3
) -> DataFrame:
    """Count the word n-grams of all posts, to find common phrases."""
    counts = term_statistics(
        inputs.posts(spark, data_dir), Analyzer(longest_ngram=longest)("tweet")
    )
    n_words = F.array_size(F.split("term", " "))
    return counts.select("term", n_words, "n", "df").toDF(
        "ngram", "n_words", "occurrences", "n_posts"
    )


def author_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    authors: int = 2,
    new_texts: Sequence[str] = (),
    seed: int = inputs.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a classifier on a balanced sample of posts from the most active ``authors`` (two by default).

    10% of the posts are held out for the per-author classification report and the confusion matrix in
    ``confusion.csv``. The predicted author of each of the ``new_texts`` is also reported. If ``output_dir`` is set,
    the ``model`` is saved for ``AuthorModel.load``.
    """
    posts = checkpoint(
        _read_posts_with_author(spark, data_dir).select("post_id", "username", "tweet")
    )
    top_authors = (
        posts.groupBy("username")
        .count()
        .orderBy(F.desc("count"), "username")
        .limit(authors)
    )
    balanced = splits.undersample(
        lookup(posts, top_authors, "username", "semi"), "username", ["post_id"]
    ).drop("class_rank")
    split_df = checkpoint(
        splits.split_at_random(balanced, "post_id", 0.9, seed, names=("train", "test"))
    )
    train_df = splits.part(split_df, "train")
    model = AuthorModel.fit(
        train_df, "post_id", "tweet", "username", stop_words(spark, data_dir, "sv")
    )
    predicted = model.predict(split_df, "post_id", "tweet").select(
        "post_id", "username", "split", "predicted"
    )
    with job_output(spark, output_dir) as output:
        predictions = output.table("predictions", predicted)
        test_predictions = splits.part(predictions, "test")
        output.report(
            "authors", classification_report(test_predictions, "username", "predicted")
        )
        output.report(
            "confusion",
            test_predictions.groupBy("username", "predicted").agg(
                F.count("*").alias("n")
            ),
        )
        if new_texts:
            texts = spark.createDataFrame(
                list(enumerate(new_texts)), "number int, new_text string"
            )
            output.report("new_texts", model.predict(texts, "number", "new_text"))
        if output_dir:
            model.save(output.path("model"))
    return predictions


def _read_posts_with_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.posts(spark, data_dir).where(F.isnotnull("username"))


def _tokenize_post(spark: SparkSession, data_dir: str) -> Column:
    return tokenize(
        presets.social("tweet", stop_words(spark, data_dir, "sv")), LONG_WORDS
    )
