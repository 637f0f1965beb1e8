"""``pyspark.ml`` stages for text feature extraction. They can be combined and saved with MLlib stages in a pipeline."""

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict

from pyspark.ml import Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions import presets
from lexmill.functions.expressions import or_empty, sigmoid
from lexmill.functions.style import pattern_counts, style_features
from lexmill.functions.tokens import Analyzer
from lexmill.operators.metrics import apply_threshold
from lexmill.plans.staging import Measured, measure

CLEANING_PRESETS = {
    "plain_words": lambda text, _: presets.plain_words(text),
    "social": lambda text, rules: presets.social(text, rules.stop_words),
    "spaced": presets.spaced,
    "stripped": presets.stripped,
    "for_tokenizing": lambda text, rules: presets.for_tokenizing(
        presets.separated(text, rules)
    ),
    "for_embeddings": presets.for_embeddings,
}


def param(name: str, doc: str) -> Param:
    """Declare a ``Param`` on a stage class."""
    return Param(Params._dummy(), name, doc)


def to_json_param(settings: object) -> str:
    """Serialize a dataclass to JSON so it can be stored in a param."""
    return json.dumps(asdict(settings), default=list)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take their params as keyword arguments and save them with the pipeline."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class TextCleaner(PersistableStage, Transformer, HasInputCol, HasOutputCol):
    """Cleans text with one of the ``CLEANING_PRESETS``."""

    preset = param("preset", "the name of the cleaning chain")
    rules = param("rules", "the word lists of the chain, as JSON")

    def __init__(
        self,
        preset: str = "plain_words",
        rules: presets.CleaningRules = presets.CleaningRules(),
        **params,
    ):
        super().__init__(preset=preset, rules=to_json_param(rules), **params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        clean = CLEANING_PRESETS[self.getOrDefault("preset")]
        rules = json.loads(self.getOrDefault("rules"))
        return dataset.withColumn(
            self.getOutputCol(),
            clean(self.getInputCol(), presets.CleaningRules(**rules)),
        )


class TermExtractor(PersistableStage, Transformer, HasInputCol, HasOutputCol):
    """Tokenizes text into an array of terms. Null text is treated as empty."""

    analyzer = param("analyzer", "the fields of an Analyzer, as JSON")

    def __init__(self, analyzer: Analyzer = Analyzer(), **params):
        super().__init__(analyzer=to_json_param(analyzer), **params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        analyze = Analyzer(**json.loads(self.getOrDefault("analyzer")))
        return dataset.withColumn(
            self.getOutputCol(), analyze(or_empty(self.getInputCol()))
        )


class TableModel(PersistableStage, Model):
    """A model whose fitted state is a ``table`` of any size, saved as Parquet alongside its params."""

    def __init__(self, table: Measured | None = None, **params):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.frame.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = measure(self.sparkSession.read.parquet(f"{path}/table"))
        return model


class OneVsRestCombiner(PersistableStage, Transformer, HasInputCols):
    """Combines per-class raw predictions into one vector and predicts the argmax. Ties go to the first class."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins = F.array(
            *(vector_to_array(F.col(name))[1] for name in self.getInputCols())
        )
        argmax = F.array_position("rawPrediction", F.array_max("rawPrediction")) - 1
        outputs = {
            "prediction": argmax.cast("double"),
            "rawPrediction": array_to_vector(F.col("rawPrediction")),
        }
        return (
            dataset.withColumn("rawPrediction", margins)
            .withColumns(outputs)
            .drop(*self.getInputCols())
        )


class ThresholdPredictor(PersistableStage, Transformer):
    """Sets ``prediction`` to 1 where a binary model's probability of class 1 is above ``threshold``, else to 0."""

    threshold = param("threshold", "the probability above which an example is flagged")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction",
            apply_threshold(
                positive_class_probability(dataset), self.getOrDefault("threshold")
            ),
        )


def positive_class_probability(scored_df: DataFrame) -> Column:
    """Return the probability of class 1, or the sigmoid of the margin for models without one, such as SVMs."""
    if "probability" in scored_df.columns:
        return vector_to_array(F.col("probability"))[1]
    return sigmoid(vector_to_array(F.col("rawPrediction"))[1])


class StyleFeatures(PersistableStage, Transformer, HasInputCol, HasOutputCol):
    """Builds a vector of the eight style counts and each pattern's match count, all as ``scale * ln(1 + count)``."""

    stopWords = param("stopWords", "the words that count as stop words")
    patterns = param("patterns", "the regular expressions whose matches are counted")
    scale = param("scale", "the factor by which every feature is multiplied")

    def __init__(
        self,
        stopWords: Collection[str] = (),
        patterns: Iterable[str] = (),
        scale: float = 1.0,
        **params,
    ):
        super().__init__(
            stopWords=list(stopWords), patterns=list(patterns), scale=scale, **params
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = or_empty(self.getInputCol())
        output_col = self.getOutputCol()
        features_df = dataset.withColumn(
            output_col, style_features(text, self.getOrDefault("stopWords"))
        )
        style_counts = [
            F.col(output_col)[name]
            for name in features_df.schema[output_col].dataType.names
        ]
        counts = F.concat(
            F.array(*style_counts), pattern_counts(text, self.getOrDefault("patterns"))
        )
        log_counts = F.transform(
            counts,
            lambda count: self.getOrDefault("scale") * F.log1p(F.zeroifnull(count)),
        )
        return features_df.withColumn(output_col, array_to_vector(log_counts))
