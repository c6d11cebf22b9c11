"""Training and evaluation jobs for predicting whether a station is busy from nearby demographics.

Jobs checkpoint every training round to ``progress_dir`` if given, or to ``<output_dir>/progress``, and
resume from the latest checkpoint after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.model import baselines, training, validation
from railshed.model.classifier import StationClassifier, score
from railshed.operators.features import fit_features, prepare_features
from railshed.operators.metrics import build_evaluation_report
from railshed.operators.splits import add_station_id
from railshed.plans.census import tract_profile
from railshed.plans.inputs import MODEL_COLUMNS, read_station_indicators
from railshed.plans.stations import (
    TABLE_FOLDER,
    build_station_table,
    station_neighbourhoods,
)
from railshed.schemas import INDICATORS
from railshed.session import materialize, materialize_to_parquet, resolve_output_dir
from railshed.sources.station_table import is_published, read_station_table


def _load_prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_features(read_station_indicators(spark, data_dir))


def _build_report(scored: DataFrame) -> DataFrame:
    return build_evaluation_report(
        materialize(scored.select("agency", "split", "label", "probability"))
    )


def _train_and_report(features_df: DataFrame, progress_dir: str | None) -> DataFrame:
    return _build_report(
        score(
            training.train_early_stopping(features_df, progress_dir=progress_dir).best,
            features_df,
        )
    )


def train_and_evaluate(
    spark: SparkSession, data_dir: str, progress_dir: str | None = None
) -> DataFrame:
    """Train the classifier and report accuracy, F1 and AUC per split, plus test accuracy per agency."""
    return _train_and_report(_load_prepared_features(spark, data_dir), progress_dir)


def feeds_to_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build and publish the station table from the raw feeds, then train and evaluate the model on it.

    With ``resume``, reuse the station table if an earlier run finished publishing it.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if resume and is_published(spark, f"{output_root}/{TABLE_FOLDER}"):
        stations = read_station_table(spark, f"{output_root}/{TABLE_FOLDER}")
    else:
        stations = build_station_table(spark, data_dir, output_root)
    # Feature preparation runs about a dozen scans, most over a few columns, so use Parquet for column pruning.
    examples = materialize_to_parquet(add_station_id(stations).select(*MODEL_COLUMNS))
    return _train_and_report(prepare_features(examples), f"{output_root}/progress")


def train_early_stopping(
    spark: SparkSession, data_dir: str, progress_dir: str | None = None
) -> DataFrame:
    """Train until the validation loss stops improving, and return the training and validation loss history."""
    result = training.train_early_stopping(
        _load_prepared_features(spark, data_dir), progress_dir=progress_dir
    )
    history = result.history_table(spark).drop("learning_rate")
    return history.withColumn("kept_validation_loss", F.lit(result.best_loss))


def train_minibatch_network(
    spark: SparkSession, data_dir: str, progress_dir: str | None = None
) -> DataFrame:
    """Train on mini-batches of 64, validating after each epoch, and return the losses and learning rates."""
    result = training.train_early_stopping(
        _load_prepared_features(spark, data_dir),
        training.PASS_BY_PASS,
        progress_dir=progress_dir,
    )
    return result.history_table(spark).withColumnRenamed("round_no", "epoch")


def score_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the classifier, save it to ``<output_dir>/model``, and score stations with the reloaded model."""
    output_root = resolve_output_dir(spark, output_dir)
    stations = read_station_indicators(spark, data_dir)
    classifier, features_df = StationClassifier.fit(
        stations, progress_dir=f"{output_root}/progress"
    )
    classifier.save(f"{output_root}/model")
    scores = StationClassifier.load(spark, f"{output_root}/model").score(stations)
    scored = scores.join(
        features_df.select("station_id", "split", "label"), "station_id"
    )
    return scored.select(
        "station_id", "agency", "split", "label", "probability", "prediction"
    )


def cross_validate_classifier(
    spark: SparkSession, data_dir: str, progress_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation and return the out-of-fold prediction for each station."""
    scored = validation.cross_validate(
        _load_prepared_features(spark, data_dir), progress_dir=progress_dir
    )
    return scored.select(
        "station_id", "agency", "fold", "label", "probability", "prediction"
    )


def leave_agency_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each agency's stations with a model trained only on the other agencies."""
    scored = validation.leave_agency_out(_load_prepared_features(spark, data_dir))
    return scored.select("station_id", "agency", "label", "probability", "prediction")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 indicators by the drop in test AUC when each is permuted."""
    classifier, features_df = StationClassifier.fit(
        read_station_indicators(spark, data_dir)
    )
    return validation.permutation_importance(
        classifier.network, features_df.filter("split = 'test'")
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for busy stations and return the odds ratio of each indicator and agency."""
    encoder, features_df = fit_features(read_station_indicators(spark, data_dir))
    return baselines.odds_ratios(features_df, INDICATORS, encoder.agencies)


def perceptron_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation report for a baseline MLlib perceptron of the same size as the classifier."""
    return _build_report(
        baselines.perceptron_scores(_load_prepared_features(spark, data_dir))
    )


def boardings_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log boardings from neighbourhood indicators and return each station's residual."""
    predictions = baselines.boardings_regression(
        _load_prepared_features(spark, data_dir)
    )
    return predictions.select(
        "station_id", "agency", "split", "actual_log", "predicted_log", "residual"
    )


def score_unserved_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tract without a station, predict the probability that a station there would be busy."""
    stations = materialize(station_neighbourhoods(spark, data_dir))
    served_geoids = stations.select("geoid").distinct()
    unserved_tracts = tract_profile(spark, data_dir).join(
        served_geoids, "geoid", "left_anti"
    )
    return baselines.score_sites(stations, unserved_tracts).select(
        "geoid", "probability", "prediction"
    )
