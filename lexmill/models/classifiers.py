"""Linear text classification pipelines, with helpers for fitting, tuning and cross-validation.

Examples have the columns ``id``, ``text`` and ``label``. The first stage of every pipeline tokenizes ``text`` into
``terms``. It is the most expensive stage and is stateless, so its output is computed once and reused across later
stages, hyperparameter values and folds. Concurrent fits share the memory budget in ``models.memory``.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.characters import NON_WHITESPACE_RUNS, WORDS
from lexmill.functions.tokens import Analyzer
from lexmill.models.estimators import LinearClassifier, fit_multiple, stage_terms
from lexmill.models.stages import (
    StyleFeatures,
    TermExtractor,
    positive_class_probability,
)
from lexmill.models.vectorizers import TfidfVectorizer
from lexmill.operators.splits import iter_fold_splits
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.staging import checkpoint, delete_scratch_table

# An analyzer, or any stage that converts ``text`` to the array column ``terms``.
Tokenizer = Analyzer | Transformer

FOLDED_BIGRAMS = Analyzer(fold_ascii=True, longest_ngram=2)
RAW_BIGRAMS = Analyzer(lowercase=False, pattern=NON_WHITESPACE_RUNS, longest_ngram=2)
# Search grid for the regularization parameter C.
COSTS = (0.01, 0.1, 0.5, 1.0, 2.0, 10.0)


def tokenizing(analyzer: Tokenizer) -> Transformer:
    """Return the stage that tokenizes ``text`` into ``terms``."""
    return (
        TermExtractor(analyzer, inputCol="text", outputCol="terms")
        if isinstance(analyzer, Analyzer)
        else analyzer
    )


def build_tfidf_stage(output_col: str = "features", **options) -> TfidfVectorizer:
    """Build the stage that converts ``terms`` to L2-normalized TF-IDF vectors."""
    return TfidfVectorizer(
        inputCol="terms", outputCol=output_col, idCols=["id"], **options
    )


def with_classifier_params(pipeline: Pipeline, **params) -> Pipeline:
    """Return a copy of the pipeline with ``params``, such as ``cost`` or ``balanced``, set on its last stage."""
    *stages, classifier = pipeline.getStages()
    return Pipeline(
        stages=[
            *stages,
            classifier.copy(
                {classifier.getParam(name): value for name, value in params.items()}
            ),
        ]
    )


def prepend_cleaner(cleaner: Transformer | None, pipeline: Pipeline) -> Pipeline:
    """Return the pipeline with ``cleaner``, a stage that outputs ``text``, nested at the start of its first stage."""
    first, *rest = pipeline.getStages()
    return (
        pipeline
        if cleaner is None
        else Pipeline(stages=[Pipeline(stages=[cleaner, first]), *rest])
    )


def on_tfidf(classifier: Estimator, analyzer: Tokenizer = FOLDED_BIGRAMS) -> Pipeline:
    """Build a pipeline that feeds L2-normalized TF-IDF ``features`` to any classifier."""
    return Pipeline(stages=[tokenizing(analyzer), build_tfidf_stage(), classifier])


def tfidf_logistic(analyzer: Tokenizer = FOLDED_BIGRAMS) -> Pipeline:
    """Build a logistic regression pipeline on L2-normalized TF-IDF."""
    return on_tfidf(LinearClassifier("logistic"), analyzer)


def tfidf_svm(
    analyzer: Tokenizer = FOLDED_BIGRAMS, squared_hinge: bool = False
) -> Pipeline:
    """Build an SVM pipeline on L2-normalized TF-IDF, with hinge or squared hinge loss."""
    return on_tfidf(
        LinearClassifier("squared_svm" if squared_hinge else "svm"), analyzer
    )


def nb_logistic(analyzer: Tokenizer = FOLDED_BIGRAMS) -> Pipeline:
    """Build a logistic regression pipeline on TF-IDF scaled by naive Bayes log ratios."""
    return Pipeline(
        stages=[
            tokenizing(analyzer),
            build_tfidf_stage(logRatios=True),
            LinearClassifier("logistic"),
        ]
    )


def combined_logistic(
    stop_words: Collection[str], patterns: Iterable[str], cost: float = 10.0
) -> Pipeline:
    """Build a logistic regression pipeline on word and character trigram TF-IDF, style counts and pattern matches."""
    text_stages = [
        tokenizing(Analyzer(pattern=WORDS, char_ngram=3)),
        # Scale the counts to roughly match the unit norm of the TF-IDF vectors.
        StyleFeatures(
            stop_words, patterns, scale=0.15, inputCol="text", outputCol="style"
        ),
    ]
    return Pipeline(
        stages=[
            Pipeline(stages=text_stages),
            build_tfidf_stage("tfidf"),
            VectorAssembler(inputCols=["tfidf", "style"], outputCol="features"),
            LinearClassifier("logistic", cost),
        ]
    )


def hashed_logistic(
    analyzer: Tokenizer = RAW_BIGRAMS, buckets: int = 2**18, cost: float = 100.0
) -> Pipeline:
    """Build a binary or multiclass logistic regression pipeline on hashed unigrams and bigrams of raw text.

    Feature hashing needs no vocabulary, so the model size depends only on ``buckets``.
    """
    return Pipeline(
        stages=[
            tokenizing(analyzer),
            HashingTF(numFeatures=buckets, inputCol="terms", outputCol="counts"),
            IDF(minDocFreq=1, inputCol="counts", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            LinearClassifier("logistic", cost),
        ]
    )


@dataclass(frozen=True)
class ModelSpec:
    """A pipeline factory that jobs can select by name, and the metric used to tune its ``cost``."""

    build: Callable[..., Pipeline]
    selection_metric: str


MODELS = {
    "svm": ModelSpec(tfidf_svm, "f1"),
    "squared_svm": ModelSpec(partial(tfidf_svm, squared_hinge=True), "f1"),
    "logistic": ModelSpec(tfidf_logistic, "auc"),
    "nb_logistic": ModelSpec(nb_logistic, "auc"),
    "hashed_logistic": ModelSpec(hashed_logistic, "auc"),
}


def resolve_model(model: str | Estimator) -> ModelSpec:
    """Look up a name in ``MODELS``, or wrap a custom pipeline or a custom classifier of TF-IDF ``features``."""
    if isinstance(model, Pipeline):
        return ModelSpec(lambda *_: model, "auc")
    if isinstance(model, Estimator):
        return ModelSpec(partial(on_tfidf, model), "auc")
    if model not in MODELS:
        raise ValueError(f"Unknown model {model!r}; choose one of {', '.join(MODELS)}.")
    return MODELS[model]


def fit(pipeline: Pipeline, examples: DataFrame) -> PipelineModel:
    """Fit like ``pipeline.fit``, but run the first stage over the examples only once."""
    tokenizer, tokenized = _tokenize(pipeline, examples)
    return PipelineModel(
        [
            *_flatten_stages(tokenizer),
            *_fit_remaining_stages(pipeline, tokenized, last_use=True).stages,
        ]
    )


def _fit_remaining_stages(
    pipeline: Pipeline, tokenized: DataFrame, last_use: bool = False
) -> PipelineModel:
    _, *feature_stages, classifier = pipeline.copy().getStages()
    feature_model = Pipeline(stages=feature_stages).fit(tokenized)
    models = fit_multiple(classifier, feature_model.transform(tokenized), [{}])
    # These stage types have already materialized all they need from the terms. Other types may still read them.
    is_materialized = all(
        isinstance(stage, (Transformer, TfidfVectorizer)) for stage in feature_stages
    )
    if last_use and is_materialized and isinstance(classifier, LinearClassifier):
        delete_scratch_table(tokenized)
    ((_, model),) = models
    return PipelineModel([*_flatten_stages(feature_model), *_flatten_stages(model)])


def _flatten_stages(model: Transformer) -> list[Transformer]:
    is_pipeline = isinstance(model, PipelineModel)
    return (
        [leaf for stage in model.stages for leaf in _flatten_stages(stage)]
        if is_pipeline
        else [model]
    )


def fit_with_string_labels(
    pipeline: Pipeline, examples: DataFrame, label_column: str
) -> PipelineModel:
    """Fit the pipeline on string labels. The returned model adds the string column ``predicted``."""
    indexer = StringIndexer(
        inputCol=label_column, outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel(
        [*fit(pipeline, indexer.transform(examples)).stages, label_decoder]
    )


def score(model: Transformer, examples: DataFrame) -> DataFrame:
    """Add a binary model's decision value as ``margin`` and its positive class ``probability``.

    For models that don't output probabilities, such as SVMs, ``probability`` is the sigmoid of the margin.
    """
    scored = model.transform(examples)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    passthrough_cols = [name for name in examples.columns if name in scored.columns]
    return scored.select(
        *passthrough_cols,
        margin.alias("margin"),
        positive_class_probability(scored).alias("probability"),
    )


def score_param_values(
    pipeline: Pipeline,
    train: DataFrame,
    validation: DataFrame,
    param: str,
    values: Sequence[float],
) -> DataFrame:
    """Fit the last stage once per value of ``param``, and score the validation set with each model.

    Returns one row per value and example, with the param column, ``id``, ``label``, ``margin`` and ``probability``.
    """
    _, *feature_stages, classifier = pipeline.getStages()
    tokenizer, tokenized = _tokenize(pipeline, train)
    feature_model = Pipeline(stages=feature_stages).fit(tokenized)
    held_out = checkpoint(
        feature_model.transform(tokenizer.transform(validation)).select(
            "id", "label", "features"
        )
    )
    models = fit_multiple(
        classifier,
        feature_model.transform(tokenized),
        [{classifier.getParam(param): value} for value in values],
    )

    def score_next_model(_: float) -> DataFrame:
        index, model = next(models)
        # Checkpointing the scores drops the last reference to the model, so finished models use no driver memory.
        return checkpoint(score(model, held_out).drop("features")).withColumn(
            param, F.lit(values[index])
        )

    scores = run_concurrently(train.sparkSession, score_next_model, values)
    return reduce(DataFrame.unionByName, scores).select(
        param, "id", "label", "margin", "probability"
    )


def score_out_of_fold(pipeline: Pipeline, examples: DataFrame, folds: int) -> DataFrame:
    """Score each fold with a model fit on the other folds. Returns ``id``, ``fold``, ``label`` and ``probability``."""
    _, tokenized = _tokenize(pipeline, examples)

    def score_fold(split: tuple[DataFrame, DataFrame]) -> DataFrame:
        scored = score(_fit_remaining_stages(pipeline, split[0]), split[1])
        return checkpoint(scored.select("id", "fold", "label", "probability"))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            examples.sparkSession, score_fold, iter_fold_splits(tokenized, folds)
        ),
    )


def _tokenize(pipeline: Pipeline, examples: DataFrame) -> tuple[Transformer, DataFrame]:
    (tokenizer,) = Pipeline(stages=pipeline.getStages()[:1]).fit(examples).stages
    return tokenizer, stage_terms(
        examples, lambda texts: tokenizer.transform(texts).drop("text")
    )
