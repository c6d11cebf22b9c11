"""Load jobs that maintain the stored tables. Each is idempotent and safe to rerun after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.operators import daily, hourly
from railshed.operators.census import revise_census, get_state_code, add_geoid
from railshed.operators.columns import empty_to_null, filter_time_range, nans_to_null
from railshed.operators.upserts import (
    prepare_incoming_rows,
    prepare_base_rows,
    get_latest_records,
)
from railshed.plans.stations import STATION_TABLE_COLUMNS, station_neighbourhoods
from railshed.schemas import ACS_VARIABLES, TIMESTAMP_NTZ, STATION_TABLE_SCHEMA
from railshed.session import resolve_output_dir, run_concurrently
from railshed.sources.deliveries import ParseResult
from railshed.sources.inbox import Inbox
from railshed.sources.stored import VersionedTable
from railshed.sources.tables import read_table, aggregate_by_file


def _iter_publication_batches(
    target: VersionedTable, data_dir: str, name: str, feed: DataFrame, period: str
) -> Iterator[tuple[str, DataFrame]]:
    """Split a feed into batches by calendar week or year of publication, oldest first.

    Each batch is yielded with an ID, ``<first day>@<row count and checksum>``, that changes whenever its
    rows change. An empty feed yields one empty batch so that the target table is still created.
    """
    published_at = F.col("published_at")
    aggregations = {
        "rows": F.count("*"),
        "checksum": F.bit_xor(F.xxhash64(*feed.columns)),
        "earliest": F.min(published_at),
        "latest": F.max(published_at),
    }
    file_stats = aggregate_by_file(
        feed,
        data_dir,
        name,
        _get_period_start(period),
        aggregations,
        f"{target.path}/_files",
    )
    period_stats = file_stats.groupBy("first_day").agg(
        F.concat_ws("-", F.sum("rows"), F.hex(F.bit_xor("checksum"))),
        F.min("earliest").cast("string"),
        F.max("latest").cast("string"),
    )
    periods = sorted(period_stats.dropna().collect())
    if not periods:
        yield "empty", feed.limit(0)
    for first_day, version, *bounds in periods:
        yield f"{first_day}@{version}", feed.filter(
            published_at.between(*[F.lit(t).cast(TIMESTAMP_NTZ) for t in bounds])
        )


def _get_period_start(period: str) -> Column:
    return (
        F.trunc(F.col("published_at").cast("date"), period)
        .cast("string")
        .alias("first_day")
    )


def land_hourly_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed hourly feed partitioned by day, quarantine invalid rows, and return an ingestion audit."""
    output_root = resolve_output_dir(spark, output_dir)
    feed = read_table(
        spark, data_dir, "feed_hourly", also_requires=["record_id", "published_at"]
    )
    accepted_table = VersionedTable(
        spark, f"{output_root}/hourly", partition_by="service_date"
    )
    quarantine_table = VersionedTable(spark, f"{output_root}/rejected/feed_hourly")
    run_concurrently(
        spark,
        partial(accepted_table.write, hourly.get_accepted_rows(feed)),
        partial(quarantine_table.write, hourly.get_quarantined_rows(feed)),
    )
    return hourly.build_ingestion_audit(accepted_table.read(), quarantine_table.read())


def merge_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge weekly batches of hourly rows, including late-arriving rows, into the stored daily totals.

    The table tracks applied batches so that later runs skip them. If an applied batch has changed, for
    example because it was loaded mid-week, the affected date partitions are recomputed from the feed.
    """
    totals_table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_totals", "service_date"
    )
    feed = read_table(spark, data_dir, "feed_hourly", also_requires=["published_at"])
    for batch_id, batch_df in _iter_publication_batches(
        totals_table, data_dir, "feed_hourly", feed, "week"
    ):
        applied_weeks = [
            applied_id.partition("@")[0] for applied_id in totals_table.applied_loads()
        ]
        if batch_id.partition("@")[0] not in applied_weeks:
            totals_table.merge(
                hourly.compute_batch_totals(batch_df), hourly.add_totals, batch_id
            )
        elif batch_id not in totals_table.applied_loads():
            affected_days = [
                day
                for (day,) in hourly.get_accepted_rows(batch_df)
                .select("service_date")
                .distinct()
                .collect()
            ]
            recomputed_df = hourly.compute_batch_totals(
                feed.filter(_get_period_start("week").isin(applied_weeks))
            )
            totals_table.write(
                recomputed_df.filter(F.col("service_date").isin(affected_days)),
                batch_id,
                replacing=affected_days,
            )
    return totals_table.read()


def weekly_ridership_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: date | None = None,
) -> DataFrame:
    """Backfill average daily boardings for all weeks, or overwrite only the partition containing ``week``."""
    weekly_table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/weekly_ridership", "week_start"
    )
    feed = read_table(spark, data_dir, "feed_hourly")
    if week is None:
        weekly_table.write(hourly.compute_weekly_ridership(feed))
    else:
        week_start = week - timedelta(days=week.weekday())
        week_df = filter_time_range(
            feed, "transit_timestamp", week_start, week_start + timedelta(weeks=1)
        )
        weekly_table.write(
            hourly.compute_weekly_ridership(week_df), replacing=[week_start]
        )
    return weekly_table.read()


def upsert_daily_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest ride count for each station and day, in one batch per publication year."""
    output_root = resolve_output_dir(spark, output_dir)
    feed = read_table(spark, data_dir, "feed_daily", also_requires=["published_at"])
    rides_table = VersionedTable(
        spark, f"{output_root}/daily_rides", partition_by="month"
    )
    all_batches = _iter_publication_batches(
        rides_table, data_dir, "feed_daily", feed, "year"
    )
    new_batches = [
        batch for batch in all_batches if batch[0] not in rides_table.applied_loads()
    ]
    if new_batches:
        VersionedTable(spark, f"{output_root}/rejected/feed_daily").write(
            feed.filter(f"NOT ({daily.KEY_NOT_NULL_SQL})")
        )

    def add_month(df: DataFrame) -> DataFrame:
        return df.withColumn("month", F.trunc("service_date", "month"))

    for batch_id, batch_df in new_batches:
        valid_df = add_month(daily.filter_valid_keys(batch_df))
        rides_table.merge(
            valid_df, lambda df: add_month(daily.get_latest_rides(df)), batch_id
        )
    return rides_table.read().drop("month")


def _ingest_new_files(
    table: VersionedTable,
    data_dir: str,
    kind: str,
    output_root: str,
    apply_fn: Callable[[DataFrame], None],
) -> None:
    """Call ``apply_fn`` on the rows of files not yet ingested into ``table``, and store any rejections."""
    rejected_table = VersionedTable(table.spark, f"{output_root}/rejected/{kind}")

    def process_batch(parsed: ParseResult) -> None:
        run_concurrently(
            table.spark,
            partial(apply_fn, parsed.rows),
            partial(rejected_table.upsert, parsed.rejected, ["file_id"]),
        )

    Inbox(table.spark, data_dir, kind).apply_new(f"{table.path}/_files", process_batch)


def _upsert_latest(
    table: VersionedTable,
    base: Callable[[], DataFrame],
    key: str,
    position: str,
    delivered: DataFrame,
) -> None:
    """Upsert the latest record per key among incoming and stored rows, seeding a new table from ``base``."""
    if not table.exists():
        table.write(prepare_base_rows(base(), delivered))
    matched_df = table.read().join(delivered.select(key).distinct(), key, "left_semi")
    table.upsert(
        get_latest_records(
            matched_df.unionByName(prepare_incoming_rows(delivered)), key, position
        ),
        [key],
    )


def upsert_acs_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the ACS responses received since the last run into the stored tract estimates."""
    output_root = resolve_output_dir(spark, output_dir)
    table = VersionedTable(spark, f"{output_root}/acs_estimates")

    def read_base() -> DataFrame:
        return add_geoid(read_table(spark, data_dir, "acs").distinct())

    _ingest_new_files(
        table,
        data_dir,
        "acs_json",
        output_root,
        partial(_upsert_latest, table, read_base, "geoid", "row_no"),
    )
    return table.read().selectExpr("geoid", "action", "file_id", *ACS_VARIABLES)


def upsert_station_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the station files received since the last run into the stored station table."""
    output_root = resolve_output_dir(spark, output_dir)
    table = VersionedTable(spark, f"{output_root}/stations")

    def read_base() -> DataFrame:
        return nans_to_null(read_table(spark, data_dir, "station_table"))

    upsert_fn = partial(_upsert_latest, table, read_base, "station_id", "record_no")
    _ingest_new_files(table, data_dir, "station_csv", output_root, upsert_fn)
    return table.read().selectExpr(*STATION_TABLE_SCHEMA.names, "action", "file_id")


def refresh_station_census(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored station table from new ACS responses.

    Only the first run reads feeds, stops and boundaries, to store the stations with their tracts. Later
    runs read only the new responses and rewrite only the affected state partitions.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = VersionedTable(spark, f"{output_root}/station_census", partition_by="state")
    if not table.exists():
        stations = station_neighbourhoods(spark, data_dir).select(
            *STATION_TABLE_COLUMNS, "geoid"
        )
        table.write(
            empty_to_null(stations, "station").withColumn(
                "state", get_state_code("geoid")
            )
        )

    def apply_updates(updates_df: DataFrame) -> None:
        table.update(
            updates_df.withColumn("state", get_state_code("geoid")), revise_census
        )

    _ingest_new_files(table, data_dir, "acs_json", output_root, apply_updates)
    return table.read().select(*STATION_TABLE_COLUMNS, "geoid", "file_id")
