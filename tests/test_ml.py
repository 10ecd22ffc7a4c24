"""Test fit, save, load and transform for the network in a Spark ML pipeline."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, when

from tests.tables import assert_same_rows, collect_rows, read_table_rows
from twinsight.functions.images import fits_model
from twinsight.ml import TwinClassifier
from twinsight.operators.joins import lookup_join
from twinsight.plans.inference import verify_pairs
from twinsight.session import checkpoint
from twinsight.sources.tables import read_table


def test_reloaded_pipeline_scores_match_verify_pairs(spark, small, tmp_path):
    pairs_df, images_df = (
        read_table(spark, small.dir, name) for name in ("image_pairs", "images")
    )
    pixels_df = images_df.select(
        "image_id", when(fits_model(), col("pixels")).alias("image")
    )
    input_df = checkpoint(lookup_join(pairs_df, pixels_df, how="left"))

    column_params = {
        "leftCol": "left_image",
        "rightCol": "right_image",
        "validationIndicatorCol": "held",
    }
    classifier = TwinClassifier(
        epochs=5, runFolder=str(tmp_path / "run"), **column_params
    )
    validation_flag_stage = SQLTransformer(
        statement="SELECT *, split = 'test' AS held FROM __THIS__"
    )
    Pipeline(stages=[validation_flag_stage, classifier]).save(
        str(tmp_path / "unfitted")
    )
    pipeline = Pipeline.load(str(tmp_path / "unfitted"))
    pipeline.fit(input_df, {pipeline.getStages()[1].epochs: 2}).save(
        str(tmp_path / "fitted")
    )
    scored_df = checkpoint(
        PipelineModel.load(str(tmp_path / "fitted")).transform(input_df)
    )

    assert scored_df.columns == [
        *input_df.columns,
        "held",
        "score_0",
        "score_1",
        "prediction",
    ]
    (model_dir,) = tmp_path.glob("fitted/stages/1_*")
    expected_df = verify_pairs(
        spark, small.dir, model_dir=str(model_dir), run="fitted", epoch=0
    )
    assert_same_rows(scored_df.select(expected_df.columns), collect_rows(expected_df))

    metrics = read_table_rows(tmp_path / "run/metrics")
    accuracy_by_epoch = {
        row["epoch"]: row["value"] for row in metrics if row["tag"] == "accuracy"
    }
    validation_df = scored_df.filter(
        "held AND label IN (0, 1) AND prediction IS NOT NULL"
    )
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        validation_df
    )
    assert (sorted(accuracy_by_epoch), accuracy_by_epoch[2]) == (
        [1, 2],
        pytest.approx(accuracy),
    )
