"""Streaming inference and monitoring for the station classifier."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railshed.model.classifier import StationClassifier
from railshed.operators.metrics import classification_metrics
from railshed.operators.ordering import ReferenceDistribution
from railshed.schemas import INDICATORS, SIZE_COLUMNS
from railshed.sources.stored import VersionedTable
from railshed.streaming.runner import start_table_stream


def start_station_scoring(
    stations: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Score each station with the model saved in ``model_dir`` and append its probability and prediction."""
    classifier = StationClassifier.load(stations.sparkSession, model_dir)
    size_distribution = ReferenceDistribution(classifier.encoder.size_counts)

    def append_scores(table: VersionedTable, batch: DataFrame, load_id: str) -> None:
        encoder = replace(
            classifier.encoder,
            size_counts=size_distribution.around(batch, SIZE_COLUMNS),
        )
        scores_df = replace(classifier, encoder=encoder).score(batch)
        table.append(
            scores_df.select("station_id", "agency", "probability", "prediction"),
            load_id,
        )

    return start_table_stream(
        stations.select("station_id", "agency", *INDICATORS),
        append_scores,
        output_dir,
        every,
    )


def start_score_metrics(
    scored: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain cumulative accuracy, F1 and loss per agency and split."""
    metrics_df = classification_metrics(scored, ["agency", "split"])
    return start_table_stream(
        metrics_df, VersionedTable.write, output_dir, every, output_mode="complete"
    )
