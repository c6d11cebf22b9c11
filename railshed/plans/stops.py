"""Stop list jobs: coordinate deduplication, name matching and clustering into physical stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.operators import clusters, name_matching
from railshed.operators.columns import union_feeds
from railshed.operators.stops import audit_station_names, deduplicate_stops
from railshed.plans.inputs import read_stops
from railshed.sources.tables import read_table

# Station name column of each feed that gets its coordinates from a stop list.
NAME_COLUMNS = {
    "service_day": "stop_name",
    "monthly": "stopname",
    "daily": "stationname",
}


def first_stop_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stops by feed and station, keeping the first coordinates listed."""
    return deduplicate_stops(read_stops(spark, data_dir), by=["feed", "station"]).drop(
        "stop_seq"
    )


def station_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed station's match status: no stop, no coordinates, one stop or several stops."""
    feed_rows = union_feeds(
        read_table(spark, data_dir, f"feed_{feed}").select(
            F.lit(feed).alias("feed"), F.col(name_col).alias("station")
        )
        for feed, name_col in NAME_COLUMNS.items()
    )
    return audit_station_names(feed_rows, read_stops(spark, data_dir))


def fuzzy_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a stop within an edit distance of 2 for each feed station that has no exact match."""
    unmatched_df = station_name_audit(spark, data_dir).filter("status = 'no_stop'")
    return name_matching.fuzzy_match_stations(unmatched_df, read_stops(spark, data_dir))


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stops of all feeds into physical stations, using single linkage with a 100 m threshold."""
    clustered_df = clusters.cluster_stops(read_stops(spark, data_dir))
    return clustered_df.select("stop_seq", "cluster_id", "cluster_size")
