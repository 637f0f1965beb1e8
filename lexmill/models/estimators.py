"""Linear classifiers that choose a solver by data size, and helpers to fit any classifier within the memory budget.

A fit stops when its objective no longer improves. If it reaches ``maxIter`` first, it logs a warning.
"""

import logging
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.models.memory import (
    reserve_memory,
    get_memory_budget,
    estimate_optimizer_bytes,
)
from lexmill.models.stages import OneVsRestCombiner, PersistableStage, param
from lexmill.models.table_solver import (
    INTERCEPT_SLOT,
    TableLinearModel,
    descend,
    pack_examples,
)
from lexmill.operators.splits import balancing_weights
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.sparse_blocks import SparseBlocks
from lexmill.plans.staging import (
    Measured,
    checkpoint,
    measure,
    size_aggregates,
    stage,
    store,
)
from lexmill.sources.folders import StoragePath

logger = logging.getLogger(__name__)

ITERATIONS_SETTING = "spark.lexmill.maxIterations"
DEFAULT_ITERATIONS = 1000
KINDS = ("logistic", "svm", "squared_svm")

_MLLIB_ESTIMATORS = {"logistic": LogisticRegression, "svm": LinearSVC}
_TRAINING_BYTES_PER_TASK = 8 * 2**20
_MOST_BYTES_PER_TASK = 256 * 2**20
_MOST_GRADIENT_VALUES = 2**18
_MOST_CHECKPOINTED_TEXT_BYTES = 8 * 2**20
_ANCHOR_WEIGHT = 1e-14
# The anchor example's contribution to each feature's weighted sum of squares when cost >= 1.
_ANCHOR_SQUARES = 20.0
# One step may gain little where the hinge loss is not smooth, so check table solver convergence over several steps.
_JUDGED_STEPS = 3
# The table solver keeps its basis on the executors. A few fits saturate the cluster; more only add memory pressure.
_table_fit_semaphore = threading.BoundedSemaphore(3)


class _PackedExampleCache:
    """Reference-counted cache that shares packed examples across concurrent fits and frees them after the last."""

    def __init__(self):
        self._lock, self._uses = threading.Lock(), {}

    @contextmanager
    def use(self, examples: DataFrame, num_outputs: int) -> Iterator[SparseBlocks]:
        handle = object()
        with self._lock:
            packed = next(
                (
                    cached
                    for df, cached in self._uses.values()
                    if df.sameSemantics(examples)
                ),
                None,
            )
            packed = packed or pack_examples(examples, num_outputs)
            self._uses[handle] = examples, packed
        try:
            yield packed
        finally:
            with self._lock:
                del self._uses[handle]
                if not any(cached is packed for _, cached in self._uses.values()):
                    packed.close()


@dataclass(frozen=True)
class _TrainingSet:
    """Checkpointed examples with their class counts (indexed by label from 0) and feature dimension."""

    examples: Measured
    class_sizes: Sequence[int]
    width: int
    packs: _PackedExampleCache = field(default_factory=_PackedExampleCache)

    @classmethod
    def stage(
        cls, examples: DataFrame, label: str, features_col: str
    ) -> "_TrainingSet":
        staged_df = checkpoint(examples)
        vector = F.unwrap_udt(features_col)
        max_dim = F.max(F.coalesce(vector["size"], F.array_size(vector["values"])))
        class_stats = (
            staged_df.groupBy(F.col(label).cast("int"))
            .agg(*size_aggregates(staged_df), max_dim)
            .collect()
        )
        require_examples(len(class_stats))
        labels, row_counts, byte_sizes, dims = zip(*class_stats)
        class_sizes = np.bincount(labels, row_counts, minlength=2).astype(int).tolist()
        return cls(
            Measured(staged_df, sum(row_counts), sum(byte_sizes)),
            class_sizes,
            max(dims),
        )

    @property
    def spark(self) -> SparkSession:
        return self.examples.frame.sparkSession

    @property
    def is_binary(self) -> bool:
        return len(self.class_sizes) == 2

    @property
    def outputs(self) -> int:
        """The number of coefficients per feature in a linear model of these examples."""
        return 1 if self.is_binary else len(self.class_sizes)

    def fitting_bytes(self) -> int:
        """Estimate the driver memory MLlib needs to fit a linear model to these examples."""
        return estimate_optimizer_bytes(self.width * self.outputs)

    def suits_mllib(self) -> bool:
        """Return whether MLlib's optimizer fits in the memory budget and the total gradient size is small.

        Each task emits a dense gradient in every iteration. The gradients are written to shuffle files, which stay on
        disk until the driver runs garbage collection, and their sums are sent to the driver.
        """
        gradient_values = self.width * self.outputs * training_tasks(self.examples)
        return (
            gradient_values <= _MOST_GRADIENT_VALUES
            and self.fitting_bytes() <= get_memory_budget(self.spark)
        )

    def against_rest(self, label: str, value: int) -> "_TrainingSet":
        """Return a one-vs-rest training set with class ``value`` labelled 1 and all other classes 0."""
        df = self.examples.frame
        num_positives = self.class_sizes[value]
        relabelled = replace(
            self.examples,
            frame=df.withColumn(label, (F.col(label) == value).cast("int")),
        )
        return _TrainingSet(
            relabelled, [self.examples.rows - num_positives, num_positives], self.width
        )


class LinearClassifier(
    PersistableStage, Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol
):
    """A linear classifier for zero-based labels, regularized by a cost C on the summed loss.

    ``kind`` is ``logistic``, ``svm`` (hinge loss) or ``squared_svm`` (squared hinge loss). The squared hinge is
    differentiable, so it converges to the optimum where the plain hinge may stall. With more than two classes, the
    logistic model is multinomial and the SVMs are one-vs-rest.

    MLlib fits the model if the gradients are small and its optimizer fits in the memory budget. Otherwise,
    ``table_solver`` minimizes the same objective with the coefficients in a table. ``squared_svm`` always uses
    ``table_solver``, since MLlib does not implement that loss.
    """

    kind = param("kind", "logistic, svm or squared_svm")
    cost = param("cost", "the weight C of the loss against the L2 penalty")
    balanced = param(
        "balanced", "whether to weight the examples so that all classes weigh the same"
    )

    def __init__(
        self,
        kind: str = "logistic",
        cost: float = 1.0,
        tol: float = 1e-4,
        balanced: bool = False,
        **params,
    ):
        if kind not in KINDS:
            raise ValueError(
                f"Unknown kind {kind!r}; choose one of {', '.join(KINDS)}."
            )
        super().__init__(kind=kind, cost=cost, tol=tol, balanced=balanced, **params)

    def _fit(self, dataset: DataFrame) -> Model:
        return self._fit_staged(self._stage(dataset))

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, Model]]:
        """Fit one model per param map, staging the examples only once. The iterator is thread-safe."""
        train_set = self._stage(dataset)
        return map(
            lambda index: (index, self.copy(paramMaps[index])._fit_staged(train_set)),
            range(len(paramMaps)),
        )

    def _stage(self, dataset: DataFrame) -> _TrainingSet:
        columns = self.getLabelCol(), self.getFeaturesCol()
        return _TrainingSet.stage(dataset.select(*columns), *columns)

    def _fit_staged(self, train_set: _TrainingSet) -> Model:
        label = self.getLabelCol()
        class_sizes = train_set.class_sizes
        weights = (
            balancing_weights(class_sizes)
            if self.getOrDefault("balanced")
            else [1.0] * len(class_sizes)
        )
        weight = F.get(F.lit(list(weights)), F.col(label).cast("int")).alias("weight")
        train_set, total_weight = replace(
            train_set, examples=train_set.examples.select("*", weight)
        ), np.dot(weights, class_sizes)
        if train_set.is_binary or self.getOrDefault("kind") == "logistic":
            return self._fit_weighted(train_set, total_weight)

        margin_cols = [f"_margin_{value}" for value in range(len(class_sizes))]

        def fit_one_vs_rest(value: int) -> Model:
            model = self._fit_weighted(
                train_set.against_rest(label, value), total_weight
            )
            return model.copy(
                {model.rawPredictionCol: margin_cols[value], model.predictionCol: ""}
            )

        models = run_concurrently(
            train_set.spark, fit_one_vs_rest, range(len(class_sizes))
        )
        return PipelineModel([*models, OneVsRestCombiner(inputCols=margin_cols)])

    def _fit_weighted(self, train_set: _TrainingSet, total_weight: float) -> Model:
        configured_limit = int(
            train_set.spark.conf.get(ITERATIONS_SETTING, str(DEFAULT_ITERATIONS))
        )
        limit = self.getMaxIter() if self.isSet("maxIter") else configured_limit
        if (
            not train_set.suits_mllib()
            or self.getOrDefault("kind") not in _MLLIB_ESTIMATORS
        ):
            logger.info(
                "%d coefficients are fitted in a table.",
                train_set.width * train_set.outputs,
            )
            model, iterations = self._fit_in_table(train_set, limit)
        else:
            with reserve_memory(
                train_set.spark,
                train_set.fitting_bytes(),
                f"{train_set.width} features",
            ):
                model, iterations = self._fit_in_mllib(train_set, limit, total_weight)
        if iterations >= limit:
            logger.warning(
                "%s has not converged in %d iterations; raise %s.",
                self.uid,
                limit,
                ITERATIONS_SETTING,
            )
        return model

    def _fit_in_table(self, train_set: _TrainingSet, limit: int) -> tuple[Model, int]:
        kind = self.getOrDefault("kind")
        examples = train_set.examples.frame.toDF("label", "features", "weight")
        objective_history = [math.inf] * _JUDGED_STEPS
        with (
            train_set.packs.use(examples, train_set.outputs) as packed,
            _table_fit_semaphore,
            closing(
                descend(packed, kind, self.getOrDefault("cost"), train_set.outputs)
            ) as states,
        ):
            for iteration, state in enumerate(states):
                improvement = objective_history[-_JUDGED_STEPS] - state.objective
                tolerance = self.getTol() * max(1.0, state.objective)
                # The logistic loss is smooth, so its gradient vanishes at the optimum and must be within tolerance too.
                gradient_converged = (
                    kind != "logistic" or math.sqrt(state.products[-1, -1]) <= tolerance
                )
                if (
                    iteration >= limit
                    or improvement <= 0
                    or (improvement <= tolerance and gradient_converged)
                ):
                    break
                objective_history.append(state.objective)
            coefficients = state.coefficients()
        logger.info(
            "%s came to %.8g in %d steps.", self.uid, state.objective, iteration
        )
        columns = {
            "featuresCol": self.getFeaturesCol(),
            "probabilityCol": "probability" if kind == "logistic" else "",
        }
        return TableLinearModel(coefficients, train_set.outputs, **columns), iteration

    def _fit_in_mllib(
        self, train_set: _TrainingSet, limit: int, total_weight: float
    ) -> tuple[Model, int]:
        kind = self.getOrDefault("kind")
        label = self.getLabelCol()
        examples = self._with_anchor(train_set)
        if kind == "svm":
            # Declare both classes in the metadata so the fit succeeds even if the examples contain only one.
            examples = examples.withMetadata(
                label, {"ml_attr": {"type": "nominal", "num_vals": 2}}
            )
        estimator = _MLLIB_ESTIMATORS[kind](
            featuresCol=self.getFeaturesCol(),
            labelCol=label,
            weightCol="weight",
            # MLlib averages the loss, so divide the penalty by the total example weight to get the same C.
            regParam=1 / (self.getOrDefault("cost") * total_weight),
            standardization=False,
            maxIter=limit,
            tol=self.getTol(),
        )
        model = estimator.fit(examples.coalesce(training_tasks(train_set.examples)))
        return (
            model,
            (
                model.summary() if callable(model.summary) else model.summary
            ).totalIterations,
        )

    def _with_anchor(self, train_set: _TrainingSet) -> DataFrame:
        """Append a synthetic anchor example with negligible weight and a very large value for every feature.

        MLlib always scales features by their standard deviation internally. That inflates the penalty on
        rare terms, and the optimizer then stalls far from the optimum. The anchor leaves the loss unchanged
        but puts a lower bound on every standard deviation, so the fit converges in a few dozen iterations.
        """
        value = math.sqrt(
            _ANCHOR_SQUARES * max(1.0, 1 / self.getOrDefault("cost")) / _ANCHOR_WEIGHT
        )
        # Adding the id (always 0) stops Catalyst from constant-folding the vector into a huge literal.
        anchor_features = array_to_vector(
            F.array_repeat(F.col("id") + value, train_set.width)
        )
        label = F.lit(int(np.argmax(train_set.class_sizes)))
        anchor_df = train_set.spark.range(1, numPartitions=1).select(
            label, anchor_features, F.lit(_ANCHOR_WEIGHT)
        )
        return train_set.examples.frame.union(anchor_df)


def coefficient_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return a binary ``LinearClassifier`` model as ``slot`` and ``coefficient`` rows, including ``INTERCEPT_SLOT``."""
    if isinstance(model, TableLinearModel):
        return model.table.frame
    coefficients = model.coefficients.toArray()
    slots = np.append(np.arange(len(coefficients)), INTERCEPT_SLOT).astype(np.int32)
    return spark.createDataFrame(
        pa.table(
            {"slot": slots, "coefficient": np.append(coefficients, model.intercept)}
        )
    )


def fit_multiple(
    classifier: Estimator, examples: DataFrame, param_maps: Sequence[dict]
) -> Iterator[tuple[int, Model]]:
    """Like ``classifier.fitMultiple``, but also apply the memory budget to classifiers from other libraries.

    They are assumed to need as much memory as a linear model of the same features.
    """
    if isinstance(classifier, PersistableStage) or not (
        classifier.hasParam("labelCol") and classifier.hasParam("featuresCol")
    ):
        return classifier.fitMultiple(examples, param_maps)
    train_set = _TrainingSet.stage(
        examples, classifier.getLabelCol(), classifier.getFeaturesCol()
    )

    def fit(index: int) -> tuple[int, Model]:
        with reserve_memory(
            train_set.spark, train_set.fitting_bytes(), f"{train_set.width} features"
        ):
            return index, classifier.copy(param_maps[index]).fit(
                train_set.examples.frame
            )

    return map(fit, range(len(param_maps)))


def require_examples(count: int) -> None:
    if count == 0:
        raise ValueError("There are no labelled examples to train on.")


def stage_examples(examples: DataFrame) -> Measured:
    """Checkpoint training examples so they are not recomputed on each iteration or after an executor is lost."""
    staged = stage(examples)
    require_examples(staged.rows)
    return staged


def stage_terms(
    examples: DataFrame, tokenize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Tokenize examples and materialize the terms. Large inputs use Parquet, since checkpoints are uncompressed.

    Measuring the examples reruns all their shuffles, so examples read from large files are assumed to be large.
    """
    file_sizes = (
        StoragePath(examples.sparkSession, unquote(uri)).size()
        for uri in examples.inputFiles()
    )
    if any(
        total_bytes > _MOST_CHECKPOINTED_TEXT_BYTES
        for total_bytes in accumulate(file_sizes)
    ):
        terms_df = store(tokenize(examples))
        require_examples(terms_df.count())
        return terms_df
    measured = measure(examples)
    require_examples(measured.rows)
    return (store if measured.bytes > _MOST_CHECKPOINTED_TEXT_BYTES else checkpoint)(
        tokenize(examples)
    )


def training_tasks(examples: Measured, work_per_byte: float = 1) -> int:
    """Return the number of tasks to use per training iteration.

    Each task returns a full gradient, so use at most one per core unless the partitions would become too large.
    """
    num_cores = examples.frame.sparkSession.sparkContext.defaultParallelism
    target_tasks = min(
        num_cores, math.ceil(examples.bytes * work_per_byte / _TRAINING_BYTES_PER_TASK)
    )
    return max(1, target_tasks, math.ceil(examples.bytes / _MOST_BYTES_PER_TASK))
