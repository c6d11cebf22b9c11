"""Tests for fuzzy matching against a brute-force edit distance search. Names and typos are synthetic."""

import random

import pytest

from railshed.operators.name_matching import fuzzy_match_stations
from tests.helpers import assert_rows, make_df


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def normalize_name(name):
    return "".join(filter(str.isalnum, name.lower()))


def brute_force_best_match(name, stop_names):
    candidates = [
        (edit_distance(normalize_name(name), normalize_name(stop_name)), seq, stop_name)
        for seq, stop_name in enumerate(stop_names)
        if normalize_name(name)
        and normalize_name(stop_name)
        and abs(len(normalize_name(name)) - len(normalize_name(stop_name))) <= 2
    ]
    distance, _, match = min(candidates, default=(3, 0, None))
    return (name, match, distance) if distance <= 2 else (name, None, None)


def misspell(rng, name, alphabet):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + name[pos + rng.randrange(2) :]
        )
    return name


def assert_matches_brute_force(spark, station_names, stop_names, **options):
    stations_df = make_df(
        spark,
        "feed string, station string",
        [("a", name) for name in set(station_names)],
    )
    stop_rows = [(seq, "a", name, 1.0, 2.0) for seq, name in enumerate(stop_names)]
    stop_rows += [
        (-1 - seq, "other", name) for seq, name in enumerate(station_names)
    ] + [(-9999, "a", None)]
    stop_schema = "stop_seq bigint, feed string, station string, latitude double, longitude double"
    matches_df = fuzzy_match_stations(
        stations_df, make_df(spark, stop_schema, stop_rows), **options
    )
    expected = [brute_force_best_match(name, stop_names) for name in set(station_names)]
    assert_rows(matches_df.select("station", "matched_station", "distance"), expected)


def test_ignores_case_and_punctuation_and_breaks_ties_by_stop_order(spark):
    stop_names = [
        "St. Côte's",
        "Main Sta",
        "Main Stb",
        "--",
        "𠀀𠀁𠀂𠀃𠀄",
        "long" * 100 + "end",
    ]
    station_names = [
        "ST CÔTES",
        "Main Stc",
        "?!",
        "𠀀𠀁x𠀃𠀄",
        "Elsewhere",
        "long" * 100 + "and",
        "long" * 101,
    ]
    assert_matches_brute_force(spark, station_names, stop_names)


@pytest.mark.parametrize("max_shared", [256, 1])
def test_finds_every_match_within_max_edit_distance(spark, max_shared):
    rng = random.Random(6)
    stop_names = [
        "".join(rng.choices("abcé", k=rng.randint(1, 22))) for _ in range(250)
    ]
    station_names = [misspell(rng, rng.choice(stop_names), "abcé") for _ in range(400)]
    assert_matches_brute_force(spark, station_names, stop_names, max_shared=max_shared)


def test_matches_names_that_differ_only_in_numeric_suffix(spark):
    rng = random.Random(7)
    stop_names = [f"Central Platform {rng.randrange(10**5)}" for _ in range(200)]
    station_names = [f"Central Platform {rng.randrange(10**5)}" for _ in range(30)]
    assert_matches_brute_force(
        spark,
        station_names + [misspell(rng, name, "x1") for name in stop_names[:30]],
        stop_names,
        max_shared=8,
    )
