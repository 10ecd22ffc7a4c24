"""Jobs that train the Siamese network.

When rerun with the same ``out_dir``, epoch-based jobs resume from the last completed epoch, and
fail if the settings, pairs, labels or pixels have changed. Each job writes its final weights to
``model_weights.parquet``. Test pairs never affect the weights.

Except for ``train_synchronous``, these jobs use model averaging at any data or cluster size. The
training pairs are sharded evenly across local models, each with up to about ``local_pairs`` pairs.
The local models train in parallel for ``exchanges`` rounds per epoch and are averaged after each
round. More rounds give more updates, while fewer give more parallelism; by default both scale with
the square root of the pair count.

Jobs given an ``index_dir`` (see ``index_images``) join directly against the images in that index.
Training results are identical, so a run can start without an index and resume with one.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, substring_index

from twinsight.functions.images import MODEL_SHAPE, Shape
from twinsight.functions.names import HELD_OUT_COLLECTION, SPLITS
from twinsight.functions.scores import has_valid_label
from twinsight.kernels.architecture import (
    DEFAULT_ARCHITECTURE,
    Architecture,
    ConvLayerSpec,
)
from twinsight.kernels.network import Weights
from twinsight.operators import evaluation, images, trees
from twinsight.operators.digests import table_checksum
from twinsight.operators.inference import with_abs_diff, with_pair_embeddings
from twinsight.operators.ordering import with_global_row_number
from twinsight.operators.samples import (
    validate_pair_sets,
    validate_samples,
    store_tree_pairs,
    build_valid_samples,
)
from twinsight.operators.sampling import DEFAULT_QUOTAS, Quotas
from twinsight.plans.models import (
    BASE_EPOCH,
    BASE_RUNS,
    PLAIN_RUN,
    read_model_images,
    publish_weights,
    read_reshaped_images,
    read_stored_model,
)
from twinsight.session import (
    checkpoint,
    resolve_job_folder,
    run_concurrently,
    create_small_df,
)
from twinsight.sources.folders import read_files
from twinsight.sources.image_index import read_by_id
from twinsight.sources.outputs import write_table
from twinsight.sources.pair_store import FILE_PAIRS, PairStore, stored_samples
from twinsight.sources.run_log import RunLog
from twinsight.sources.tables import SCHEMAS, read_table
from twinsight.sources.weights import Model
from twinsight.storage import Folder
from twinsight.streaming.learning import BATCH_PAIRS, FineTuner
from twinsight.training.passes import (
    GRADIENT_PAIRS,
    batch_statistics,
    evaluate,
    head_gradient,
    network_gradient,
    network_loss,
)
from twinsight.training.score_log import logged_scores
from twinsight.training.shards import (
    LOCAL_PAIRS,
    ShardedDataset,
    select_split_pairs,
    sharded,
)
from twinsight.training.state import (
    PLAIN,
    PRESETS,
    REGULARIZED,
    Settings,
    State,
    preset_with,
    settings_for,
)
from twinsight.training.synchronous import OrderedPairs, SynchronousTrainer
from twinsight.training.trainer import Trainer, descend, single_draw

_TENSOR_SCHEMA = (
    "name string, shape array<int>, data array<double>, train_pairs bigint, test_pairs bigint,"
    " test_loss double, test_accuracy double"
)
_STAGE_SCHEMA = "stage string, pairs_seen bigint, test_pairs bigint, test_loss double, test_accuracy double"
_INPUTS_FILE = "inputs.json"


def train_regularized(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_sets: bool = False,
    epochs: int = REGULARIZED.epochs,
    batch_size: int = REGULARIZED.batch_size,
    learning_rate: float = REGULARIZED.learning_rate,
    penalty_rate: float = REGULARIZED.penalty_rate,
    dropout_rate: float = REGULARIZED.dropout_rate,
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Train with L2, batch normalisation and dropout, validating after every epoch.

    With ``stored_sets``, ``data_dir`` is the output folder of a job that stored pair sets.
    """
    settings = Settings(
        batch_norm=True,
        epochs=epochs,
        batch_size=batch_size,
        learning_rate=learning_rate,
        penalty_rate=penalty_rate,
        dropout_rate=dropout_rate,
        seed=seed,
    )
    folder = resolve_job_folder(spark, out_dir, "train_regularized")
    samples = _load_samples(spark, data_dir, folder, stored_sets, index_dir)
    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        return _fit(train, test, folder, "regularized", settings)


def train_plain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_sets: bool = False,
    epochs: int = PLAIN.epochs,
    batch_size: int = PLAIN.batch_size,
    learning_rate: float = PLAIN.learning_rate,
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Train with the sparse loss and no regularisation, validating after every epoch.

    With ``stored_sets``, ``data_dir`` is the output folder of a job that stored pair sets.
    """
    settings = Settings(
        epochs=epochs, batch_size=batch_size, learning_rate=learning_rate, seed=seed
    )
    folder = resolve_job_folder(spark, out_dir, "train_plain")
    samples = _load_samples(spark, data_dir, folder, stored_sets, index_dir)
    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        return _fit(train, test, folder, "plain", settings)


def train_from_pair_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_sets: bool = False,
    presets: Sequence[str] = tuple(PRESETS),
    epochs: int | None = None,
    batch_size: int | None = None,
    learning_rate: float | None = None,
    penalty_rate: float | None = None,
    dropout_rate: float | None = None,
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
) -> DataFrame:
    """Train and validate each preset using only pair sets, without an image table.

    Pairs are read from the ``pair_sets`` table or, with ``stored_sets``, from the sets a previous
    job stored in ``data_dir``. Unspecified settings default to the preset's values. The result is
    empty if there are no training pairs.
    """
    rates = {"learning_rate": learning_rate, "penalty_rate": penalty_rate}
    overrides = rates | {
        "dropout_rate": dropout_rate,
        "epochs": epochs,
        "batch_size": batch_size,
    }
    runs = {preset: preset_with(preset, seed=seed, **overrides) for preset in presets}
    folder = resolve_job_folder(spark, out_dir, "train_from_pair_sets")
    samples = validate_pair_sets(_load_pair_sets(spark, data_dir, stored_sets), folder)

    def train_preset(preset: str) -> DataFrame:
        history = _fit(train, test, folder, preset, runs[preset], skip=not train.n_rows)
        return history.select(lit(preset).alias("preset"), "*")

    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        return reduce(
            DataFrame.union,
            run_concurrently(spark, *(partial(train_preset, run) for run in runs)),
        )


def train_synchronous(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_sets: bool = False,
    preset: str = "regularized",
    random_start: bool = False,
    model_dir: str | None = None,
    run: str | None = None,
    epoch: int = 1,
    epochs: int = 2,
    batch_size: int | None = None,
    learning_rate: float | None = None,
    penalty_rate: float | None = None,
    dropout_rate: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train one shared network with an update per mini-batch, giving the same result on any cluster.

    Trains for ``epochs`` epochs on the same pair sets as ``train_from_pair_sets``, in ID order.
    Weights are initialised randomly with ``random_start``, or otherwise loaded from ``epoch`` of
    the stored ``run``, which defaults to the preset's base model. Only batches of over 512 pairs
    use multiple cores. Returns each step's mean loss before its update, or no rows if there are no
    training pairs.
    """
    rates = {"learning_rate": learning_rate, "penalty_rate": penalty_rate}
    overrides = rates | {
        "dropout_rate": dropout_rate,
        "epochs": epochs,
        "batch_size": batch_size,
    }
    settings = preset_with(preset, seed=seed, **overrides)
    initial_state = None
    base_run = preset
    if not random_start:
        base_run = run or BASE_RUNS[preset]
        weights, architecture = read_stored_model(
            spark, model_dir or data_dir, base_run, epoch
        )
        initial_state = State.starting_from(weights, epoch)
        settings = replace(settings, epochs=epoch + epochs, architecture=architecture)
    folder = resolve_job_folder(spark, out_dir, "train_synchronous")
    run_name = f"{base_run}-synchronous"
    records = _load_pair_sets(spark, data_dir, stored_sets)
    samples = validate_pair_sets(records, folder, settings.architecture.input_shape)
    with (
        closing(
            OrderedPairs(select_split_pairs(samples, "train"), settings.batch_size)
        ) as train,
        sharded(samples, ["test"]) as (test,),
    ):
        trainer = SynchronousTrainer(
            train, test, folder, run_name, settings, initial_state
        )
        publish_weights(
            trainer.fit().weights,
            folder,
            run_name,
            settings.epochs,
            settings.architecture,
        )
    return trainer.steps()


def train_custom_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: Sequence[int] = (40, 40),
    colour: bool = False,
    filters: Sequence[int] = (6, 4),
    kernels: Sequence[int] = (5, 4),
    pools: Sequence[int] = (3, 3),
    strides: Sequence[int] = (3, 2),
    encoding: int = 48,
    preset: str = "plain",
    epochs: int | None = None,
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Train a network with custom layer sizes as the run ``custom``, then reload and evaluate it.

    Images are resized to ``size`` (height, width) and converted to greyscale, or to RGBA with
    ``colour``. If ``size`` is empty they are not resized and must all have the same dimensions. The
    network's input shape is inferred from the images. Returns one row per tensor of the reloaded
    model, or no rows if there are no training pairs.
    """
    folder = resolve_job_folder(spark, out_dir, "train_custom_network")
    shape = _infer_input_shape(read_table(spark, data_dir, "images"), size, colour)
    model_images = read_reshaped_images(spark, data_dir, shape, index_dir)
    samples = validate_samples(
        read_table(spark, data_dir, "image_pairs"), model_images, folder, shape
    )
    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        if not train.n_rows:
            return create_small_df(spark, [], _TENSOR_SCHEMA)
        layers = tuple(
            ConvLayerSpec(*params)
            for params in zip(filters, kernels, pools, strides, strict=True)
        )
        architecture = Architecture(*shape, layers, encoding)
        settings = preset_with(
            preset, epochs=epochs, seed=seed, architecture=architecture
        )
        _fit(train, test, folder, "custom", settings)
        model = read_stored_model(spark, folder, "custom", settings.epochs)
        metrics = train.n_rows, *evaluate(test, *model)
    rows = [
        (name, tensor.shape, tensor.ravel(), *metrics)
        for name, tensor in model.weights.items()
    ]
    return create_small_df(spark, rows, _TENSOR_SCHEMA)


def train_with_score_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str = "logged",
    preset: str = "plain",
    epochs: int | None = None,
    batch_size: int | None = None,
    learning_rate: float | None = None,
    penalty_rate: float | None = None,
    dropout_rate: float | None = None,
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Train a preset, and log its settings and every pair's scores for the run reports.

    Unspecified settings default to the preset's values. The run always starts from scratch and
    overwrites any run of the same name in ``out_dir``. The ``training_metrics``, ``step_loss_curve``
    and ``pair_accuracy`` tables are then rebuilt from all runs there. Returns this run's stored log.
    """
    rates = {"learning_rate": learning_rate, "penalty_rate": penalty_rate}
    overrides = rates | {
        "dropout_rate": dropout_rate,
        "epochs": epochs,
        "batch_size": batch_size,
    }
    settings = preset_with(preset, seed=seed, **overrides)
    folder = resolve_job_folder(spark, out_dir, "train_with_score_log")
    run_log = RunLog(spark, folder)
    run_metadata = _build_run_row(spark, run, preset, settings)
    samples = _samples(spark, data_dir, folder, index_dir).filter(
        col("split").isin(*SPLITS)
    )
    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        scores = run_log.read("pair_scores").limit(0)
        if train.n_rows:
            attempt_dir = f"{folder}/attempts/{uuid.uuid4().hex}"
            scores_dir = f"{attempt_dir}/scores"
            weights = (
                Trainer(train, test, attempt_dir, run, settings, sheets=scores_dir)
                .fit()
                .weights
            )
            publish_weights(weights, folder, run, settings.epochs)
            pairs = samples.drop("left_pixels", "right_pixels")
            scores = logged_scores(
                scores_dir, pairs, train, settings.batch_size, run_log.next_score_id()
            )
        run_log.record(run_metadata, scores.withColumn("run", lit(run)))

    scores, runs = run_log.read("pair_scores"), run_log.read("training_runs")
    run_concurrently(
        spark,
        lambda: write_table(
            evaluation.epoch_curves(scores, runs), folder, "training_metrics"
        ),
        lambda: write_table(
            evaluation.step_curves(scores, runs), folder, "step_loss_curve"
        ),
        lambda: write_table(evaluation.confusion(scores), folder, "pair_accuracy"),
    )
    pair_columns = ["split", "left_id", "right_id", "label", "score_0", "score_1"]
    return scores.filter(col("run") == run).select(
        "epoch", "pair_id", "score_id", "step", *pair_columns
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = PLAIN_RUN,
    epoch: int = BASE_EPOCH,
    stops: Sequence[int] = (6, 8),
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Resume from any stored checkpoint with a new optimiser, training to each epoch in ``stops``.

    Only the saved weights and optimiser state carry over from one stop to the next.
    """
    if min(stops) < epoch:
        raise ValueError("stops must not lie before the checkpoint's epoch")
    folder = resolve_job_folder(spark, out_dir, "resume_training")
    run_name = f"{run}-resumed"
    weights, architecture = read_stored_model(spark, model_dir or data_dir, run, epoch)
    samples = _samples(spark, data_dir, folder, index_dir, architecture)
    initial_state = State.starting_from(weights, epoch)
    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        for stop_epoch in sorted(stops):
            settings = settings_for(weights, architecture, epochs=stop_epoch, seed=seed)
            trainer = Trainer(train, test, folder, run_name, settings, initial_state)
            state = trainer.fit()
    publish_weights(state.weights, folder, run_name, state.epoch, architecture)
    return trainer.history().drop("train_loss")


def reuse_custom_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = "custom",
    epoch: int = PLAIN.epochs,
    epochs: int = 2,
    seed: int = 0,
    batch_pairs: int = BATCH_PAIRS,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Evaluate a saved model, train it for ``epochs`` more epochs, and fine-tune it on a stream.

    The model can have any layer sizes. The stages are saved as the runs ``loaded``, ``resumed`` and
    ``streamed``, each starting from the model saved by the previous stage. Returns test metrics for
    the three reloaded models.
    """
    folder = resolve_job_folder(spark, out_dir, "reuse_custom_model")
    weights, architecture = read_stored_model(spark, model_dir or data_dir, run, epoch)
    pairs = read_table(spark, data_dir, "image_pairs")
    model_images = read_model_images(spark, data_dir, architecture, index_dir)
    samples = validate_samples(pairs, model_images, folder, architecture.input_shape)
    rows = []

    def save_and_evaluate(
        stage: str, weights: Weights, stage_epoch: int, pairs_seen: int
    ) -> Model:
        publish_weights(weights, folder, stage, stage_epoch, architecture)
        model = read_stored_model(spark, folder, stage, stage_epoch)
        rows.append((stage, pairs_seen, *evaluate(test, *model)))
        return model

    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        model = save_and_evaluate("loaded", weights, epoch, 0)
        settings = settings_for(*model, epochs=epoch + epochs, seed=seed)
        initial_state = State.starting_from(model.weights, epoch)
        resumed = Trainer(train, test, folder, "resumed", settings, initial_state).fit()
        model = save_and_evaluate(
            "resumed", resumed.weights, resumed.epoch, resumed.pairs_seen
        )
        tuner = FineTuner(folder, model_images, model, seed, local_pairs, exchanges)
        tuned = tuner.replay(pairs, batch_pairs)
        save_and_evaluate(
            "streamed",
            tuned.weights,
            resumed.epoch + 1,
            resumed.pairs_seen + tuned.pairs_seen,
        )
    return create_small_df(spark, rows, _STAGE_SCHEMA)


def sweep_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learning_rates: Sequence[float] = (0.001, 0.01),
    dropout_rates: Sequence[float] = (0.0, 0.75),
    epochs: int = 8,
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Grid-search learning and dropout rates for the regularised network, and save the best model.

    All runs start from the same weights and share the cached pairs. The best model has the highest
    test accuracy, with ties broken in favour of the smaller rates.
    """
    folder = resolve_job_folder(spark, out_dir, "sweep_settings")
    base_settings = replace(REGULARIZED, epochs=epochs, seed=seed)
    grid = {
        f"rate-{rate}-dropout-{dropout}": replace(
            base_settings, learning_rate=rate, dropout_rate=dropout
        )
        for rate, dropout in sorted(product(learning_rates, dropout_rates))
    }
    samples = _samples(spark, data_dir, folder, index_dir)
    with sharded(samples, SPLITS, local_pairs, exchanges) as (train, test):
        shared_init = single_draw(train, base_settings)
        trainers = [
            Trainer(train, test, folder, run, settings, draw=shared_init)
            for run, settings in grid.items()
        ]
        states = dict(
            zip(grid, run_concurrently(spark, *(trainer.fit for trainer in trainers)))
        )
    best_run = max(grid, key=lambda run: states[run].test.accuracy or 0)
    publish_weights(states[best_run].weights, folder, best_run, epochs)
    return create_small_df(
        spark,
        [
            (
                settings.learning_rate,
                settings.dropout_rate,
                train.n_rows,
                *states[run].test,
                run == best_run,
            )
            for run, settings in grid.items()
        ],
        "learning_rate double, dropout_rate double, train_pairs bigint, test_pairs bigint,"
        " test_loss double, test_accuracy double, is_best boolean",
    )


def fine_tune_full_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = PLAIN_RUN,
    epoch: int = 1,
    steps: int = 5,
    learning_rate: float = PLAIN.learning_rate,
    index_dir: str | None = None,
) -> DataFrame:
    """Fine-tune any checkpoint with full-batch gradients over all training pairs, without dropout.

    Returns the loss at each step, which is the same on any cluster. Batch normalisation statistics
    are also computed over all training pairs, and are saved with the model.
    """
    (weights, architecture), losses = (
        read_stored_model(spark, model_dir or data_dir, run, epoch),
        [],
    )
    model_images = read_model_images(spark, data_dir, architecture, index_dir)
    # Co-locate pairs that share a left image so that the image needs only one forward pass.
    pairs = with_global_row_number(
        _read_train_pairs(spark, data_dir), ["left_id", "pair_id"], "place"
    )
    pairs = pairs.withColumn("pair_id", col("place")).drop("place")
    samples = build_valid_samples(pairs, model_images, architecture.input_shape)
    with sharded(samples, ["train"], exchanges=1, together=GRADIENT_PAIRS) as (train,):
        if train.n_rows:
            gradient_fn = partial(network_gradient, train, architecture=architecture)
            weights, losses = descend(gradient_fn, weights, steps, learning_rate)
            weights |= batch_statistics(train, weights, architecture)
            losses.append(network_loss(train, weights, architecture))
    folder = resolve_job_folder(spark, out_dir, "fine_tune_full_batch")
    publish_weights(weights, folder, f"{run}-fine-tuned", epoch + steps, architecture)
    rows = [(step, train.n_rows, loss) for step, loss in enumerate(losses)]
    return create_small_df(spark, rows, "step int, n_pairs bigint, loss double")


def fit_head(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = 64,
    learning_rate: float = 0.05,
    penalty_rate: float = REGULARIZED.penalty_rate,
    index_dir: str | None = None,
) -> DataFrame:
    """Fit a zero-initialised head on stored embeddings of all training pairs, in full-batch steps.

    Returns one row per parameter. Each output's bias follows its 64 weights.
    """
    embeddings = read_by_id(spark, data_dir, "image_vectors", index_dir)
    differences = with_abs_diff(
        with_pair_embeddings(_read_train_pairs(spark, data_dir), embeddings)
    )
    differences = differences.select("pair_id", "split", "label", "abs_diff")
    head = {
        name: np.zeros(shape)
        for name, shape in DEFAULT_ARCHITECTURE.head_shapes().items()
    }
    with sharded(differences, ["train"], exchanges=1) as (train,):
        if train.n_rows:
            gradient_fn = partial(head_gradient, train)
            head, _ = descend(gradient_fn, head, steps, learning_rate, penalty_rate)
    publish_weights(
        head, resolve_job_folder(spark, out_dir, "fit_head"), "fitted-head", 1
    )
    parameters = np.column_stack([head["head_w"], head["head_b"]])
    rows = [(*index, weight) for index, weight in np.ndenumerate(parameters)]
    return create_small_df(spark, rows, "output_no int, input_no int, weight double")


def files_to_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    held_out: str = HELD_OUT_COLLECTION,
    quotas: Quotas = DEFAULT_QUOTAS,
    epochs: int = REGULARIZED.epochs,
    seed: int = 0,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline: normalise and route files, sample pairs, train and evaluate.

    Each stage reads the previous stage's output from ``out_dir``. Completed stages are skipped on
    reruns, so reusing ``out_dir`` with different inputs raises an error. Returns image, class and
    pair counts for each split, along with the final model's loss and accuracy.
    """
    folder = resolve_job_folder(spark, out_dir, "files_to_model")
    convert_dir, route_dir, pair_dir = (
        f"{folder}/{stage}" for stage in ("convert", "route", "pair")
    )
    source_files = read_files(spark, data_dir, "raw_files", folders, inventory)
    listing_checksum = table_checksum(source_files.drop("content"))
    _record_or_validate_inputs(
        folder,
        json.dumps([listing_checksum, held_out, dict(quotas), seed], sort_keys=True),
    )
    if not trees.is_published(convert_dir, trees.NORMALISED_TREE):
        trees.convert_files(source_files, convert_dir)
    if not trees.is_published(route_dir, trees.CLASS_TREES):
        files = trees.read_tree(spark, convert_dir, trees.NORMALISED_TREE)
        trees.route_files(files, route_dir, held_out)
    store = PairStore(spark, pair_dir, FILE_PAIRS)
    if not store.is_complete():
        store_tree_pairs(
            trees.read_tree(spark, route_dir, trees.CLASS_TREES), pair_dir, quotas, seed
        )

    settings = replace(REGULARIZED, epochs=epochs, seed=seed)
    with sharded(
        stored_samples(spark, pair_dir), SPLITS, local_pairs, exchanges
    ) as datasets:
        weights = Trainer(*datasets, folder, "regularized", settings).fit().weights
        metrics = [
            (split, *evaluate(pairs, weights)) for split, pairs in zip(SPLITS, datasets)
        ]
    publish_weights(weights, folder, "regularized", epochs)
    metrics = create_small_df(
        spark, metrics, "split string, n_pairs bigint, loss double, accuracy double"
    )
    routing_report = trees.read_report(spark, route_dir, trees.CLASS_TREES)
    return _describe_splits(routing_report, store.load(), metrics)


def _fit(
    train: ShardedDataset,
    test: ShardedDataset,
    folder: str,
    run: str,
    settings: Settings,
    skip: bool = False,
) -> DataFrame:
    """Train and publish a run unless ``skip`` is set, and return metrics for its completed epochs."""
    trainer = Trainer(train, test, folder, run, settings)
    if not skip:
        publish_weights(
            trainer.fit().weights, folder, run, settings.epochs, settings.architecture
        )
    history = trainer.history().withColumn(
        "train_pairs", lit(train.n_rows).cast("long")
    )
    return history.select(
        "epoch", "train_pairs", "test_pairs", "train_loss", "test_accuracy"
    )


def _build_run_row(
    spark: SparkSession, run: str, preset: str, settings: Settings
) -> DataFrame:
    rates = settings.learning_rate, settings.penalty_rate, settings.dropout_rate
    row = run, preset, settings.epochs, settings.batch_size, *rates, datetime.now(UTC)
    return create_small_df(spark, [row], SCHEMAS["training_runs"])


def _samples(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    index_dir: str | None,
    sizes=DEFAULT_ARCHITECTURE,
) -> DataFrame:
    pairs = read_table(spark, data_dir, "image_pairs")
    model_images = read_model_images(spark, data_dir, sizes, index_dir)
    return validate_samples(pairs, model_images, folder, sizes.input_shape)


def _load_samples(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    stored_sets: bool,
    index_dir: str | None,
) -> DataFrame:
    if not stored_sets:
        return _samples(spark, data_dir, folder, index_dir)
    if index_dir is not None:
        raise ValueError(
            "stored pair sets carry their own pixels, and have no use for an index"
        )
    return stored_samples(spark, data_dir)


def _infer_input_shape(table: DataFrame, size: Sequence[int], colour: bool) -> Shape:
    """Return the image shape after preprocessing, without transforming any pixel data."""
    resized = images.resize(table, *size) if size else table
    converted = images.with_rgba(resized) if colour else images.with_grayscale(resized)
    return images.get_common_shape(converted) or MODEL_SHAPE


def _load_pair_sets(spark: SparkSession, data_dir: str, stored_sets: bool) -> DataFrame:
    if not stored_sets:
        return read_table(spark, data_dir, "pair_sets").withColumnRenamed(
            "record_id", "pair_id"
        )
    shape_columns = dict(zip(("height", "width", "channels"), map(lit, MODEL_SHAPE)))
    return stored_samples(spark, data_dir).withColumns(shape_columns)


def _record_or_validate_inputs(folder: str, inputs: str) -> None:
    """Record the job's inputs on the first run, and raise if a later run's inputs differ."""
    job_folder = Folder(folder)
    if not job_folder.exists(_INPUTS_FILE):
        job_folder.write(_INPUTS_FILE, inputs.encode())
    elif (recorded := job_folder.read(_INPUTS_FILE).decode()) != inputs:
        raise ValueError(
            f"this job began as {recorded}, not {inputs}; use another folder"
        )


def _read_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "image_pairs")
        .filter("split = 'train'")
        .filter(has_valid_label())
    )


def _describe_splits(
    routing_report: DataFrame, pairs: DataFrame, metrics: DataFrame
) -> DataFrame:
    split_counts = (
        routing_report.filter("status = 'written'")
        .groupBy(substring_index("out_path", "/", 1).alias("split"))
        .agg(
            count("*").alias("n_images"), count_distinct("class_key").alias("n_classes")
        )
    )
    positive_counts = pairs.groupBy("split").agg(F.sum("label").alias("positives"))
    joined = (
        split_counts.join(metrics, "split")
        .join(positive_counts, "split", "left")
        .fillna(0, "positives")
    )
    count_exprs = [
        "n_images",
        "n_classes",
        "positives",
        "n_pairs - positives AS negatives",
    ]
    return joined.selectExpr("split", *count_exprs, "loss", "accuracy")
