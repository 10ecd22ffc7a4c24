"""``pyspark.ml`` pipeline stages for the twin network, supporting tuning, evaluation and persistence.

The estimator and model both expect rows with the pixels of two images, such as stored pair sets.
"""

from math import prod

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, struct, when

from twinsight.functions.names import SPLITS
from twinsight.functions.vectors import encoding
from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE, Architecture
from twinsight.operators.digests import row_hash
from twinsight.operators.inference import with_scores
from twinsight.plans.models import publish_weights, read_stored_model
from twinsight.session import apply_defaults, resolve_job_folder, qualify_location
from twinsight.sources import weights
from twinsight.training.shards import LOCAL_PAIRS, sharded
from twinsight.training.state import preset_with
from twinsight.training.trainer import Trainer

# The run and epoch that identify a saved model's checkpoint in its ``model_weights`` table.
SAVED_RUN, SAVED_EPOCH = "fitted", 0


def _make_param(name: str, doc: str, converter=TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PairParams(HasPredictionCol):
    leftCol = _make_param("leftCol", "column with the pixels of the left image")
    rightCol = _make_param("rightCol", "column with the pixels of the right image")

    def __init__(self):
        super().__init__()
        self._setDefault(leftCol="left_pixels", rightCol="right_pixels")

    def _sides(self) -> dict[str, Column]:
        return {
            side: col(self.getOrDefault(f"{side}Col")) for side in ("left", "right")
        }


class TwinClassifier(
    Estimator,
    _PairParams,
    HasLabelCol,
    HasValidationIndicatorCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that trains the twin network like ``train_regularized`` or ``train_plain``.

    Unset rates default to the preset's values. Rows are ignored unless their label is 0 or 1 and
    both images match the input size. Rows flagged in ``validationIndicatorCol`` are used only for
    evaluation, with the results written to the ``metrics`` table in ``runFolder``.
    """

    preset = _make_param("preset", "regularized or plain")
    architecture = _make_param(
        "architecture", "the network's sizes, from Architecture.to_json"
    )
    epochs = _make_param("epochs", "passes over the pairs", TypeConverters.toInt)
    batchSize = _make_param("batchSize", "pairs per update", TypeConverters.toInt)
    learningRate = _make_param(
        "learningRate", "Adam's step size", TypeConverters.toFloat
    )
    penaltyRate = _make_param(
        "penaltyRate", "L2 rate on the weights", TypeConverters.toFloat
    )
    dropoutRate = _make_param(
        "dropoutRate", "share of an encoding dropped", TypeConverters.toFloat
    )
    localPairs = _make_param(
        "localPairs", "pairs per local model", TypeConverters.toInt
    )
    exchanges = _make_param("exchanges", "averagings per epoch", TypeConverters.toInt)
    runFolder = _make_param(
        "runFolder", "where epochs are saved, so that a stopped fit can go on"
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            preset="regularized", architecture=DEFAULT_ARCHITECTURE.to_json()
        )
        self._setDefault(localPairs=LOCAL_PAIRS, seed=0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "TwinModel":
        params = {param.name: value for param, value in self.extractParamMap().items()}
        settings = preset_with(
            params["preset"],
            architecture=Architecture.from_json(params["architecture"]),
            epochs=params.get("epochs"),
            batch_size=params.get("batchSize"),
            learning_rate=params.get("learningRate"),
            penalty_rate=params.get("penaltyRate"),
            dropout_rate=params.get("dropoutRate"),
            seed=params["seed"],
        )
        apply_defaults(dataset.sparkSession)
        samples = self._samples(dataset, settings.architecture)
        run_folder = resolve_job_folder(
            dataset.sparkSession, params.get("runFolder"), "fit"
        )
        with sharded(
            samples, SPLITS, params["localPairs"], params.get("exchanges")
        ) as shards:
            state = Trainer(*shards, run_folder, SAVED_RUN, settings).fit()
        return self._copyValues(
            TwinModel(weights.Model(state.weights, settings.architecture))
        )

    def _samples(self, dataset: DataFrame, architecture: Architecture) -> DataFrame:
        """Select valid samples, using a row hash as ``pair_id`` so row order cannot affect the model."""
        is_test = lit(False)
        if self.isDefined(self.validationIndicatorCol):
            is_test = col(self.getValidationIndicatorCol())
        label, (left, right) = col(self.getLabelCol()), self._sides().values()
        is_valid = (
            label.isin(0, 1)
            & _matches_input_size(left, architecture)
            & _matches_input_size(right, architecture)
        )
        samples = dataset.filter(is_valid).select(
            when(is_test, "test").otherwise("train").alias("split"),
            label.cast("int").alias("label"),
            left.alias("left_pixels"),
            right.alias("right_pixels"),
        )
        return samples.withColumn("pair_id", row_hash(samples.columns))


class TwinModel(Model, _PairParams, MLReadable, MLWritable):
    """Fitted model that adds ``score_0``, ``score_1`` and the prediction column.

    All three are null if either image does not match the input size. A saved model's directory can
    also be passed to jobs as ``model_dir``, with run ``fitted`` and epoch 0.
    """

    def __init__(self, network: weights.Model | None = None):
        super().__init__()
        self.network = network

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        apply_defaults(dataset.sparkSession)
        (tensors, architecture), embeddings = self.network, []
        for side, pixels in self._sides().items():
            # Spark evaluates Python UDFs on every row, so replace invalid input with a black image.
            is_valid = _matches_input_size(pixels, architecture)
            black_image = bytes(prod(architecture.input_shape))
            embedding = encoding(
                when(is_valid, pixels).otherwise(black_image),
                tensors,
                sizes=architecture,
            )
            embeddings.append(when(is_valid, embedding).alias(f"{side}_embedding"))
        scored_df = with_scores(
            dataset.select(struct("*").alias("row"), *embeddings), tensors
        )
        prediction = col("prediction").cast("double").alias(self.getPredictionCol())
        input_row = col("row").dropFields("score_0", "score_1", self.getPredictionCol())
        return scored_df.withColumn("row", input_row).select(
            "row.*", "score_0", "score_1", prediction
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        tensors, architecture = self.instance.network
        publish_weights(
            tensors,
            qualify_location(self.sparkSession, path),
            SAVED_RUN,
            SAVED_EPOCH,
            architecture,
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> TwinModel:
        model = super().load(path)
        model.network = read_stored_model(
            self.sparkSession, path, SAVED_RUN, SAVED_EPOCH
        )
        return model


def _matches_input_size(pixels: Column, architecture: Architecture) -> Column:
    return length(pixels) == prod(architecture.input_shape)
