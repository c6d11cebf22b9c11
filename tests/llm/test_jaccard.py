"""Tests for the Jaccard join and its connected components against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from railshed.llm import jaccard, jobs, jobs_sql
from railshed.llm.cliques import BLOCK_ENTRIES, select_hubs
from railshed.llm.components import connected_components
from railshed.llm.jaccard import drop_near_duplicates, jaccard_join
from railshed.llm.ngram_counts import Layout
from railshed.llm.tile_product import link_tile, count_overlaps
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_matches_corpus_sql,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(texts, width, percent):
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in word_lists
    ]
    links = [
        [
            j
            for j, right in enumerate(shingles)
            if i != j
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ]
        for i, left in enumerate(shingles)
    ]
    roots = {}
    for start in range(len(texts)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += links[node]
    return [(i, len(shingles[i]), roots[i], len(links[i])) for i in range(len(texts))]


def make_near_duplicate_texts():
    """Generate families of texts by successive random edits, so that many pairs are close to any threshold."""
    rng = random.Random(3)
    texts = ["", "one", "ONE", "one two", "É", "é"]
    common = words(rng, 40)
    for size in (4, 7, 12, 30, 60, 120):
        family = [words(rng, size) + common * rng.randrange(2)]
        for number in range(45):
            text = list(rng.choice(family))
            pos = rng.randrange(len(text) + 1)
            text[pos : pos + rng.randrange(2)] = rng.choice(
                [[], words(rng, 1), [f"own{size}.{number}"]]
            )
            family.append(text)
        texts += [" ".join(text) for text in family]
    texts += [" ".join([*common, f"stamp{number}"]) for number in range(10)]
    texts += [
        " ".join(common + [f"{number}.{i}" for i in range(8)]) for number in range(10)
    ] + [" ".join(common)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "options"),
    [
        (5, 75, {"block_rows": 6, "layout": Layout(block_words=500, fan_out_bits=3)}),
        (2, 50, {}),
    ],
)
def test_join_matches_brute_force_across_task_sizes(spark, width, percent, options):
    texts = make_near_duplicate_texts()
    assert_rows(
        jaccard_join(documents(spark, texts), width, percent, **options),
        brute_force_clusters(texts, width, percent),
    )


def make_text_variants(rng, text, count, edits):
    """Return `count` variants of a text, each with `edits` random words replaced."""
    edit_positions = [rng.sample(range(len(text)), edits) for _ in range(count)]
    return [
        " ".join(
            words(rng, 1)[0] if i in edited else word for i, word in enumerate(text)
        )
        for edited in edit_positions
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_links_within_between_and_outside_cliques_are_counted_once(spark, count_links):
    rng = random.Random(6)
    text = [f"w{i}" for i in range(160)]
    similar_text = [f"c{i}" for i in range(14)] + text[14:]
    texts = (
        make_text_variants(rng, text, 60, 2)
        + make_text_variants(rng, similar_text, 50, 1)
        + make_text_variants(rng, text, 25, 3)
    )
    texts += (
        make_text_variants(rng, text, 15, 5)
        + make_text_variants(rng, text[::-1], 40, 2)
        + texts[:9]
    )
    texts += make_text_variants(rng, similar_text, 40, 4) + make_text_variants(
        rng, text[::-1], 30, 7
    )
    rng.shuffle(texts)
    actual = jaccard_join(
        documents(spark, texts), block_rows=16, count_links=count_links
    )
    assert_rows(
        actual, [row[: 3 + count_links] for row in brute_force_clusters(texts, 5, 75)]
    )


@pytest.fixture
def tile_rows(spark, monkeypatch):
    """Return an accumulator that counts the matrix rows passed to `link_tile`."""
    counter = spark.sparkContext.accumulator(0)

    def counting_link_tile(tile, percent):
        counter.add(len(tile))
        return link_tile(tile, percent)

    monkeypatch.setattr(jaccard, "link_tile", counting_link_tile)
    return counter


def test_lightly_edited_variants_are_linked_without_pairwise_comparison(
    spark, tile_rows
):
    texts = make_text_variants(random.Random(7), [f"w{i}" for i in range(200)], 3000, 2)
    assert_rows(
        jaccard_join(documents(spark, texts)),
        [(doc_id, 196, 0, 2999) for doc_id in range(3000)],
    )
    assert tile_rows.value == 0


def test_heavily_edited_variants_are_clustered_with_linear_work(spark, tile_rows):
    texts = make_text_variants(
        random.Random(8), [f"w{i}" for i in range(200)], 16_000, 4
    )
    clusters = jaccard_join(documents(spark, texts), count_links=False)
    assert clusters.filter("component_id = 0").count() > 15_900
    assert tile_rows.value < 4 * len(texts)


def test_hubs_have_high_closeness_and_respect_count_and_block_size_limits(spark):
    df = spark.range(0, 20_000, 1, 16).selectExpr(
        "id AS row",
        "id % 2 AS family",
        "-id AS closeness",
        f"IF(id % 2 = 0, 10, {BLOCK_ENTRIES // 4}) AS size",
    )
    hubs = select_hubs(df, 32).collect()
    short_hubs, long_hubs = (
        [hub.row for hub in hubs if hub.family == family] for family in (0, 1)
    )
    assert (len(short_hubs), min(short_hubs), len(long_hubs), min(long_hubs)) == (
        32,
        0,
        4,
        1,
    )
    assert max(short_hubs + long_hubs) < 1000


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "A\tb\nc d e f g h", "p q r s t u", "p q r s t u v"]
    assert_rows(
        jaccard_join(documents(spark, texts)),
        [(0, 3, 0, 1), (1, 4, 0, 1), (2, 2, 2, 0), (3, 3, 3, 0)],
    )


@pytest.mark.parametrize("universe", [30, 1_000_000], ids=["crowded", "sparse"])
def test_count_overlaps_matches_pairwise_set_intersection(universe):
    rng = random.Random(4)
    rows = [rng.sample(range(universe), rng.randint(1, 25)) for _ in range(300)]
    left, right = rows[:200], rows[100:]
    overlaps = count_overlaps(pa.table({"columns": left}), pa.table({"columns": right}))
    assert overlaps.tolist() == [
        [len({*left_row} & {*right_row}) for right_row in right] for left_row in left
    ]


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(5).sample(range(1, 100), 99)
    edges = make_df(
        spark,
        "a long, b long",
        [*zip(nodes, nodes[1:]), (200, 201), (201, 200), (300, 300)],
    )
    assert_rows(
        connected_components(edges),
        [(node, 1) for node in range(2, 100)] + [(201, 200)],
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = edge_case_rows()
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, rows[-1], (9, rows[3][1] + " more")])
    )
    expected = [
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 1),
        (5, 5, 1),
        (5, 5, 1),
        (9, 4, 1),
    ]
    assert_rows(jaccard_join(docs).drop("n_shingles"), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"), [(1,), (2,), (3,), (4,), (5,), (None,), (None,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_no_links(spark, rows):
    assert_rows(
        jaccard_join(make_df(spark, DOCS_SCHEMA, rows)),
        [(doc_id, 0, doc_id, 0) for doc_id, _ in rows],
    )


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, jobs.near_duplicate_links])
def test_jobs_match_reference_sql(spark, data_dir, job):
    assert_matches_corpus_sql(
        job(spark, data_dir), data_dir, getattr(jobs_sql, job.__name__.upper())
    )
