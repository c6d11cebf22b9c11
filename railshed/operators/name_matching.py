"""Fuzzy matching of station names to a stop list, using blocking to avoid a cross join.

Each stop name is split into segments. Two edits can change at most two segments, so any match
must contain all the others unchanged. Each way of omitting two segments is hashed into a
*signature* (the blocking key), and only names that share a signature are compared. The number of
signatures per name is independent of its length, and blocking produces no false negatives.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import ColumnOrName
from railshed.operators.joins import lookup
from railshed.operators.stops import COORDINATE_COLUMNS, deduplicate_stops
from railshed.session import materialize

MAX_EDIT_DISTANCE = 2

# Signatures shared by more stop names than this are subdivided before any names are compared.
MAX_NAMES_PER_SIGNATURE = 256

_NUM_SEGMENTS = 6


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and remove everything except letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _generate_signatures(names: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    """Hash all but two segments of ``rest`` into ``signature``; the omitted two become the new ``rest``.

    ``length_deltas`` lists the allowed length differences between an omitted segment and the
    corresponding segment of the stop name.
    """
    variants_sql = ", ".join(
        f"struct({first}, {second}, {deltas[0]}, {deltas[1]})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in product(length_deltas, repeat=2)
    )

    def offset_sql(segment: str) -> str:
        return f"CAST(({segment}) * listed_length DIV {_NUM_SEGMENTS} AS INT)"

    def substring_sql(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    hashed_parts = [
        substring_sql("0", "start1"),
        substring_sql("end1", "start2"),
        substring_sql("end2", "length"),
    ]
    return (
        names.withColumn("length", F.length("rest"))
        .selectExpr(
            "*", f"inline(array({variants_sql})) AS (first, second, growth1, growth2)"
        )
        .selectExpr(
            "*",
            "length - growth1 - growth2 AS listed_length",
            f"{offset_sql('first')} AS start1",
            f"{offset_sql('first + 1')} + growth1 AS end1",
            f"{offset_sql('second')} + growth1 AS start2",
            f"{offset_sql('second + 1')} + growth1 + growth2 AS end2",
        )
        .filter("listed_length >= 0 AND start1 <= end2")
        .selectExpr(
            "feed",
            "plain",
            f"xxhash64(signature, listed_length, first, second, {', '.join(hashed_parts)}) AS signature",
            f"IF(end1 = start2, {substring_sql('start1', 'end2')},"
            f" concat({substring_sql('start1', 'end1')}, {substring_sql('start2', 'end2')})) AS rest",
        )
    )


def _generate_candidate_pairs(
    query_names: DataFrame, stop_names: DataFrame, max_shared: int
) -> DataFrame:
    """Pair each ``feed`` and ``plain`` name in ``query_names`` with every ``candidate`` that could match it.

    Names that share a signature differ only in the omitted segments. If more than ``max_shared`` stop
    names share one, as with numbered platforms, blocking is repeated on just those segments.
    """
    query_names, stop_names = (
        names.selectExpr(
            "feed", "plain", "xxhash64(feed) AS signature", "plain AS rest"
        )
        for names in (query_names, stop_names)
    )
    pairs = []
    while True:
        query_names, stop_names = _generate_signatures(
            query_names, (-1, 0, 1)
        ), _generate_signatures(stop_names, (0,))
        hot_signatures = materialize(
            stop_names.filter(F.length("rest") > MAX_EDIT_DISTANCE)
            .groupBy("signature")
            .count()
            .filter(F.col("count") > max_shared)
        )
        candidates = stop_names.selectExpr("feed", "signature", "plain AS candidate")
        if finished := hot_signatures.isEmpty():
            unskewed_candidates = candidates
        else:
            unskewed_candidates = candidates.join(
                hot_signatures, "signature", "left_anti"
            )
        # Force a sort-merge join: Spark cannot estimate the signature fan-out and might otherwise broadcast.
        pairs.append(
            query_names.join(unskewed_candidates.hint("merge"), ["signature", "feed"])
        )
        if finished:
            return reduce(DataFrame.union, pairs).select("feed", "plain", "candidate")
        query_names, stop_names = (
            materialize(names.join(hot_signatures, "signature", "left_semi").distinct())
            for names in (query_names, stop_names)
        )


def fuzzy_match_stations(
    stations: DataFrame, stops: DataFrame, max_shared: int = MAX_NAMES_PER_SIGNATURE
) -> DataFrame:
    """Match each ``feed`` and ``station`` to the closest name in that feed's stop list.

    ``distance`` is the Levenshtein distance after :func:`normalize_name` and is at most two. Ties go to
    the lowest ``stop_seq``. The matched name, distance and coordinates are null if there is no match.
    """
    keys = ["feed", "plain"]
    stop_struct = F.struct(
        "stop_seq", F.col("station").alias("matched_station"), *COORDINATE_COLUMNS
    )
    stop_names = materialize(
        deduplicate_stops(stops, by=["feed", "station"])
        .groupBy("feed", normalize_name("station").alias("plain"))
        .agg(F.min(stop_struct).alias("entry"))
        .filter("plain != ''")
    )
    stations = materialize(
        stations.select("feed", "station", normalize_name("station").alias("plain"))
    )
    query_names = stations.select(*keys).filter("plain != ''").distinct()

    best_matches = (
        _generate_candidate_pairs(query_names, stop_names, max_shared)
        .distinct()
        .withColumn("distance", F.levenshtein("plain", "candidate", MAX_EDIT_DISTANCE))
        .filter("distance >= 0")
        .join(stop_names.withColumnRenamed("plain", "candidate"), ["feed", "candidate"])
        .groupBy(*keys)
        .agg(F.min(F.struct("distance", "entry.*")).alias("best"))
    )
    match_cols = [
        f"best.{name}" for name in ("matched_station", "distance", *COORDINATE_COLUMNS)
    ]
    return lookup(stations, best_matches, keys).select("feed", "station", *match_cols)
