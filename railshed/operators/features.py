"""Feature engineering for the station table, with a fitted encoder that can be reused on new stations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railshed.functions.numbers import pct_to_fraction
from railshed.operators.columns import sentinels_to_null
from railshed.operators.joins import MAX_BROADCAST_ROWS, lookup
from railshed.operators.labels import label_above_median, median_table
from railshed.operators.ordering import (
    apply_ranks,
    compute_group_medians,
    percentile_rank,
    build_rank_table,
    value_counts,
    add_row_index,
)
from railshed.operators.splits import SEED, fit_split
from railshed.schemas import (
    INDICATORS,
    PERCENT_COLUMNS,
    REQUIRED_COLUMNS,
    SIZE_COLUMNS,
    require_columns,
)
from railshed.session import materialize, run_concurrently
from railshed.sources.folders import publish_json, read_json

# Metadata key for sparse vectors whose rows all store the same leading indices, plus one row-specific index.
ONE_FLAG_LAYOUT = "one_flag_layout"

# Column holding the same values as a plain struct, which is much cheaper to build than the vector.
PLAIN_FEATURES = "plain_features"


def get_distinct_values(rows: DataFrame, column: str = "agency") -> DataFrame:
    """Return a column's distinct non-null values in code point order."""
    return rows.select(column).dropna().distinct().orderBy(column)


def categories_of(rows: DataFrame, column: str = "agency") -> list[str]:
    """Collect :func:`get_distinct_values` to the driver. The list has one item per one-hot column."""
    return [value for (value,) in get_distinct_values(rows, column).collect()]


def agency_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``agency`` with its ``agency_index``, and the agency count, without collecting the agencies.

    Indices start at 0 and follow code point order.
    """
    agencies = materialize(rows.select("agency").dropna().distinct())
    if (count := agencies.count()) > MAX_BROADCAST_ROWS:
        return materialize(add_row_index(agencies, "agency", "agency_index")), count
    sorted_agencies = agencies.coalesce(1).sortWithinPartitions("agency")
    return (
        sorted_agencies.withColumn("agency_index", F.monotonically_increasing_id()),
        count,
    )


def one_hot_encode(
    rows: DataFrame, column: str = "agency", categories: Sequence[str] | None = None
) -> DataFrame:
    """Add a 0/1 column ``<column>_<value>`` per category, sorted by default, without dropping any category."""
    categories = categories_of(rows, column) if categories is None else categories
    input_col = F.col(column)
    return rows.select(
        "*",
        *[
            input_col.eqNullSafe(c).cast("double").alias(f"{column}_{c}")
            for c in categories
        ],
    )


def _get_fill_values(medians: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    return dict.fromkeys(columns, 0.0) | dict(
        medians.select("column", "median").collect()
    )


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median, or 0 if all of its values are missing."""
    unpivoted = rows.unpivot([], list(columns), "column", "value")
    return _get_fill_values(
        compute_group_medians(unpivoted, "value", "column"), columns
    )


def impute_median(
    rows: DataFrame, columns: Sequence[str], fit_on: Column | str | None = None
) -> DataFrame:
    """Impute missing values with each column's median over all rows, or over those matching ``fit_on``."""
    numeric_df = rows.withColumns(
        {name: F.col(name).cast("double") for name in columns}
    )
    fit_df = numeric_df if fit_on is None else numeric_df.filter(fit_on)
    return numeric_df.fillna(column_medians(fit_df, columns))


def assemble_features(
    rows: DataFrame, columns: Sequence[str] = INDICATORS, flags: int = 0
) -> DataFrame:
    """Add ``features``, a sparse MLlib vector of ``columns`` followed by ``flags`` one-hot elements.

    The element at a row's ``agency_index`` is 1; all are 0 if the index is null. Only one is stored per row.
    ``plain_features`` holds the same ``values``, the last value's index (``position``) and the vector
    size (``inputs``). Spark skips building the vector for jobs that read only this struct.
    """
    positions = [F.lit(position) for position in range(len(columns))]
    values = list(map(F.col, columns))
    if flags:
        positions.append(len(columns) + F.zeroifnull("agency_index"))
        values.append(F.isnotnull("agency_index"))
    size = F.lit(len(columns) + flags)
    indices = F.array(*[position.cast("int") for position in positions])
    value_array = F.array(
        *[F.coalesce(value.cast("double"), F.lit(math.nan)) for value in values]
    ).alias("values")
    plain = F.struct(
        value_array,
        F.get(indices, len(positions) - 1).alias("position"),
        size.alias("inputs"),
    )
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        value_array,
    )
    # Round-trip through JSON: Spark cannot cast a struct to a vector, and VectorAssembler varies the layout by row.
    vector = F.from_json(F.to_json(F.array(sparse)), ArrayType(VectorUDT()))[0]
    assembled = rows.withColumns({"features": vector, PLAIN_FEATURES: plain})
    return assembled.withMetadata("features", {ONE_FLAG_LAYOUT: True})


def clean_stations(stations: DataFrame) -> DataFrame:
    """Validate that the station table has the required columns, and replace sentinel values with null."""
    require_columns(
        stations.columns, REQUIRED_COLUMNS["station_table"], "The station table"
    )
    return sentinels_to_null(stations)


def clamp_percentages(stations: DataFrame) -> DataFrame:
    """Replace sentinel values with null and clamp percentages to [0, 100].

    One bad census count can produce a percentage in the millions, which would dominate model training.
    """
    require_columns(stations.columns, PERCENT_COLUMNS, "The station table")
    clamped = {
        name: F.expr(
            f"CASE WHEN {name} < 0 THEN 0 WHEN {name} > 100 THEN 100 ELSE {name} END"
        )
        for name in PERCENT_COLUMNS
    }
    return sentinels_to_null(stations).withColumns(clamped)


def add_label(stations: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Add ``label`` to cleaned stations: 1 if boardings exceed the agency median, else 0."""
    labelled = label_above_median(stations, medians=medians).drop("agency_median")
    return labelled.withColumn("label", F.col("above_median").cast("double")).drop(
        "above_median"
    )


def _percentages_to_fractions(stations: DataFrame) -> DataFrame:
    return stations.withColumns(
        {name: pct_to_fraction(name) for name in PERCENT_COLUMNS}
    )


def _rank_size_columns(
    stations: DataFrame, among: DataFrame | None
) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Rank the size columns and return the ranked rows, the reference value counts and the median ranks."""
    ranks = build_rank_table(stations, SIZE_COLUMNS, among=among)
    counts = ranks.filter("n > 0")
    ranked, fill_values = run_concurrently(
        stations.sparkSession,
        lambda: materialize(apply_ranks(stations, ranks, SIZE_COLUMNS)),
        lambda: _get_fill_values(
            compute_group_medians(counts, "percentile", "column", "n"), SIZE_COLUMNS
        ),
    )
    return ranked, counts.drop("percentile"), fill_values


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted feature encoder holding the agency index, size distributions and imputation values."""

    agencies: DataFrame
    agency_count: int
    size_counts: DataFrame
    fills: dict[str, float]

    @classmethod
    def fit_transform(
        cls, stations: DataFrame, fit_on: Column | str | None = None
    ) -> tuple[FeatureEncoder, DataFrame]:
        """Fit on all rows, or on those matching ``fit_on``, and encode all rows.

        Size columns become percentile ranks within the agency and percentages become fractions. Missing
        values are then imputed with each feature's median. Sentinels must already be replaced with null.
        """
        fractions_df = _percentages_to_fractions(stations)
        fit_df = fractions_df if fit_on is None else fractions_df.filter(fit_on)
        reference_counts = (
            None if fit_on is None else value_counts(fit_df, SIZE_COLUMNS)
        )
        (ranked, size_counts, size_fills), fraction_fills, agency_index_and_count = (
            run_concurrently(
                stations.sparkSession,
                partial(_rank_size_columns, fractions_df, reference_counts),
                partial(column_medians, fit_df, PERCENT_COLUMNS),
                partial(agency_index, stations),
            )
        )
        encoder = cls(*agency_index_and_count, size_counts, size_fills | fraction_fills)
        return encoder, encoder._complete(ranked)

    def transform(self, stations: DataFrame) -> DataFrame:
        """Encode new stations using the fitted state. Each row is encoded independently of the others."""
        require_columns(stations.columns, ["agency", *INDICATORS], "The station table")
        fractions_df = _percentages_to_fractions(sentinels_to_null(stations))
        return self._complete(
            percentile_rank(fractions_df, SIZE_COLUMNS, among=self.size_counts)
        )

    def agency_flags(self) -> Column:
        """Return an encoded station's one-hot agency flags as a dense array."""
        zeros = F.array_repeat(F.lit(0), self.agency_count)
        flags = F.transform(
            zeros,
            lambda _, index: index.eqNullSafe(F.col("agency_index")).cast("double"),
        )
        return flags.alias("agency_flags")

    def _complete(self, scaled_df: DataFrame) -> DataFrame:
        agencies = (
            F.broadcast(self.agencies)
            if self.agency_count <= MAX_BROADCAST_ROWS
            else self.agencies
        )
        return assemble_features(
            lookup(scaled_df.fillna(self.fills), agencies, "agency"),
            flags=self.agency_count,
        )

    def save(self, folder: str) -> None:
        """Write the encoder to a new folder."""
        self.agencies.write.parquet(f"{folder}/agencies")
        self.size_counts.write.parquet(f"{folder}/size_counts")
        metadata = {"agency_count": self.agency_count, "fills": self.fills}
        publish_json(self.size_counts.sparkSession, f"{folder}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        """Load an encoder written by :meth:`save`."""
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in ("agencies", "size_counts")
        }
        return cls(**tables, **read_json(spark, f"{folder}/encoder.json"))


def fit_features(
    stations: DataFrame, seed: int = SEED, leak_free: bool = False
) -> tuple[FeatureEncoder, DataFrame]:
    """Label, split and encode the station table, returning the fitted encoder and the encoded rows.

    By default, ranks and imputation values are fitted on all rows. With ``leak_free`` they are
    fitted on the training rows only, which prevents leakage from held-out stations.
    """
    stations = clean_stations(stations)

    def split_and_encode() -> tuple[FeatureEncoder, DataFrame]:
        fit_splitter = partial(fit_split, stations, seed=seed)
        if leak_free:
            return FeatureEncoder.fit_transform(
                fit_splitter()(stations), "split = 'train'"
            )
        encode = partial(FeatureEncoder.fit_transform, stations)
        assign_split, (encoder, encoded) = run_concurrently(
            stations.sparkSession, fit_splitter, encode
        )
        return encoder, assign_split(encoded)

    (encoder, encoded), medians = run_concurrently(
        stations.sparkSession, split_and_encode, partial(median_table, stations)
    )
    return encoder, add_label(encoded, medians)


def prepare_features(
    stations: DataFrame, seed: int = SEED, leak_free: bool = False
) -> DataFrame:
    """Add ``label``, ``split``, ``agency_index`` and ``features``, as in :func:`fit_features`."""
    return fit_features(stations, seed, leak_free)[1]
