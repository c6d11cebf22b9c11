"""The busy-station classifier: a trained network bundled with its feature encoder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.model.network import Network, sigmoid
from railshed.model.shards import as_matrix, network_inputs
from railshed.model.training import UNTIL_STALLED, TrainingSettings, train_classifier
from railshed.operators.features import FeatureEncoder, fit_features
from railshed.operators.metrics import DECISION_THRESHOLD, predict_label
from railshed.schemas import DOUBLE
from railshed.sources.folders import read_latest_manifest, publish_note


def score(
    network: Network, features_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``probability`` (of label 1) and ``prediction`` columns to a DataFrame with ``features``."""

    @F.arrow_udf(DOUBLE)
    def probability(values: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(network.logits(as_matrix(values), positions.to_numpy()))
        )

    values, position, _ = network_inputs(features_df)
    scored_df = features_df.withColumn("probability", probability(values, position))
    return scored_df.withColumn("prediction", predict_label(threshold))


@dataclass(frozen=True)
class StationClassifier:
    """The feature encoder and network that score a station from its agency and its 19 indicators."""

    encoder: FeatureEncoder
    network: Network

    @classmethod
    def fit(
        cls,
        stations_df: DataFrame,
        settings: TrainingSettings = UNTIL_STALLED,
        progress_dir: str | None = None,
    ) -> tuple[StationClassifier, DataFrame]:
        """Encode a station table and train on its "train" split. Return the classifier and the encoded rows."""
        encoder, features_df = fit_features(stations_df, settings.seed)
        network = train_classifier(features_df, settings, progress_dir)
        return cls(encoder, network), features_df

    def score(self, stations_df: DataFrame) -> DataFrame:
        """Score raw station rows. Ranks and imputed values are based on the table the model was fitted on."""
        return score(self.network, self.encoder.transform(stations_df))

    def save(self, model_dir: str) -> None:
        """Save a new model version in ``model_dir``. It becomes visible only once it is fully written."""
        spark = self.encoder.size_counts.sparkSession
        version = read_latest_manifest(spark, model_dir).get("number", 0) + 1
        encoder_subdir = f"encoder-{version:08d}-{uuid.uuid4().hex[:8]}"
        self.encoder.save(f"{model_dir}/{encoder_subdir}")
        network = self.network
        network_params = {
            "widths": network.widths,
            "input_limit": network.input_limit,
            "state": network.state.tolist(),
        }
        publish_note(
            spark,
            model_dir,
            {"number": version, "encoder": encoder_subdir, "network": network_params},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> StationClassifier:
        """Load the latest model version from ``model_dir``."""
        manifest = read_latest_manifest(spark, model_dir)
        if not manifest:
            raise FileNotFoundError(f"No finished model in {model_dir}")
        encoder = FeatureEncoder.load(spark, f"{model_dir}/{manifest['encoder']}")
        return cls(encoder, Network(**manifest["network"]))
