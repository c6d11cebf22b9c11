"""Tests for benchmark contamination detection. All questions are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from railshed.llm import dataflow, decontamination, jobs
from railshed.llm.decontamination import (
    NUMBER_WORDS,
    MatchRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import assert_rows, final_plan, make_df, read_table_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
TEMPLATE = "{} walks {} to the market and then {} meets {} who has {} apples, so how far is {} from home?"
QUESTION = TEMPLATE.format("Tom", "5 km", "Tom", "Anna", "12", "Tom")


def test_detects_leaks_with_substituted_numbers_names_and_units(spark):
    texts = [
        f"It began so. {QUESTION} And so on.",
        TEMPLATE.format("Émile", "1,200.5 Miles", "Émile", "Raj", "7", "Émile"),
        QUESTION.upper().replace(" ", "\n"),
        QUESTION.title(),
        TEMPLATE.format("Ida", "5 km", "Max", "Ida", "12", "Sue"),
        "Tom walks 5 km to the market and buys nothing at all.",
    ]
    leaks = find_leaks(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(7, QUESTION)])
    )
    assert_rows(
        leaks.drop("doc_key"),
        [
            (0, 7, 3, 23, 1.0, 0),
            (1, 7, 0, 23, 1.0, 7),
            (2, 7, 0, 23, 1.0, 0),
            (3, 7, 0, 23, 1.0, 0),
        ],
    )


def test_detects_excerpts_and_light_edits_but_ignores_short_overlaps(spark):
    words = prose(random.Random(1), 8).lower().split()
    texts = [words[20:33], words[20:32], [*words[:30], "inserted", *words[30:]]]
    leaks = find_leaks(
        documents(spark, map(" ".join, texts)),
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))]),
    )
    assert_rows(leaks.select("doc_id", "matched_words"), [(0, 13), (2, len(words))])


def test_number_words_are_slots_and_names_must_be_consistent_despite_many_slots(spark):
    template = "{} has {} red, {} blue, {} green, {} black and {} white pens; how many pens does {} have?"
    item = template.format("Tom", 12, 5, 3, 8, 9, "Tom")
    numbers = ["forty-two", "Seven", "seven", "one\nhundred", 2]
    texts = [template.format("Raj", *numbers, name) for name in ("Raj", "Sue")]
    leaks = find_leaks(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert_rows(leaks.select("doc_id", "coverage", "changed_slots"), [(0, 1.0, 7)])


def test_short_items_require_full_match_and_slot_only_items_require_literal_match(
    spark,
):
    items = [
        (1, "Who wrote Blue Harbour?"),
        (2, "name the straße with 3 bridges"),
        (3, "1 1 2 3 5 8 13 21 34"),
    ]
    items += [(4, "小明有五个苹果吃了两个以后还剩下几个苹果呢")]
    texts = [
        "So who wrote Blue Harbour",
        "NAME THE STRASSE WITH 4 BRIDGES",
        "name the straße with",
    ]
    texts += [
        "9 9 7 6 5 4 3 2 1",
        items[2][1],
        "Who wrote Red River?",
        f"老师问{items[3][1]}请回答",
        "小明有五个梨",
    ]
    leaks = find_leaks(documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items))
    assert_rows(leaks.select("doc_id", "item_id"), [(0, 1), (1, 2), (4, 3), (6, 4)])


def brute_force_match(doc, item):
    """Count the item's words matched in a document by comparing every window at every offset."""

    def to_template(words, with_names):
        numbers = [word.isdigit() or word in NUMBER_WORDS for word in words]
        units = [
            word in ("km", "miles") and after_number
            for word, after_number in zip(words, [False, *numbers])
        ]
        names = [with_names and word.istitle() for word in words]
        return [
            kinds.index(True) if any(kinds) else word.lower()
            for word, *kinds in zip(words, numbers, units, names)
        ]

    width = min(8, len(item))
    alignments = defaultdict(dict)
    for with_names in (False, True):
        item_tokens, doc_tokens = to_template(item, with_names), to_template(
            doc, with_names
        )
        for i, j in (
            (i, j)
            for i in range(len(item) - width + 1)
            for j in range(len(doc) - width + 1)
        ):
            window = item_tokens[i : i + width]
            is_literal = (
                " ".join(item[i : i + width]).lower()
                == " ".join(doc[j : j + width]).lower()
            )
            if window == doc_tokens[j : j + width] and (
                is_literal or sum(isinstance(word, str) for word in window) >= 3
            ):
                alignments[j - i] |= {
                    pos: item_tokens[pos] for pos in range(i, i + width)
                }

    matched = set()
    for offset, kinds in alignments.items():
        word_pairs = {
            pos: (item[pos].lower(), doc[pos + offset].lower()) for pos in kinds
        }
        slots = [
            word_pairs[pos] for pos, kind in kinds.items() if isinstance(kind, int)
        ]
        names = {word_pairs[pos] for pos, kind in kinds.items() if kind == 2}
        one_to_one = (
            len(names) == len(dict(names)) == len({doc_word for _, doc_word in names})
        )
        mostly_consistent = len(slots) - (
            len(set(slots)) - len(dict(slots))
        ) >= 0.8 * len(slots)
        exact = {
            pos
            for pos, (item_word, doc_word) in word_pairs.items()
            if item_word == doc_word
        }
        if (one_to_one and mostly_consistent) or any(
            exact >= set(range(pos, pos + 13)) for pos in exact
        ):
            matched |= kinds.keys()
    return len(matched) if len(matched) >= min(13, 0.6 * len(item)) else 0


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_leaks_match_brute_force(spark, filter_bytes):
    rng = random.Random(2)
    values = {
        "N": ["3", "12", "forty"],
        "U": ["km", "miles"],
        "P": ["Tom", "Ana", "Raj", "Sue"],
    }

    def fill_template(template, noise_rate):
        bindings = {
            f"{kind}{n}": value
            for kind in values
            for n, value in enumerate(rng.sample(values[kind], 2))
        }
        words = [bindings.get(word, word) for word in template]
        noise_words = [rng.choice(values.get(word[0], ["other"])) for word in template]
        return [
            noise if rng.random() < noise_rate else word
            for word, noise in zip(words, noise_words)
        ]

    parts = ["P0 ba", "P1 de", "N0 U0 fi", "N1 go", "ba de", "fi", "go lu", "me"]
    templates = [
        " ".join(rng.choices(parts, k=rng.randint(2, 14))).split() for _ in range(12)
    ]
    items = [fill_template(words, 0) for words in templates]
    docs = [
        fill_template(
            rng.choice(templates)[rng.choice([0, 0, 4]) :], rng.choice([0, 0.1])
        )
        for _ in range(150)
    ]
    docs = [["so"] * (i % 3) + words for i, words in enumerate(docs)]
    matches = [
        (d, i, brute_force_match(doc, item))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    ]
    expected = [match for match in matches if match[-1]]
    assert 50 < len(expected) < 140
    benchmark = make_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks = find_leaks(
        documents(spark, map(" ".join, docs)),
        benchmark,
        MatchRules(filter_bytes=filter_bytes),
    )
    assert_rows(leaks.select("doc_id", "item_id", "matched_words"), expected)


def test_shared_instruction_avoids_join_explosion_and_plan_has_no_python_udfs(
    spark, monkeypatch
):
    stored_dfs, rng = [], random.Random(3)
    monkeypatch.setattr(
        decontamination, "store", lambda df: stored_dfs.append(df) or dataflow.store(df)
    )
    prefix = "read the following question with care and then choose the best of the answers below:"
    items = [
        (n, f"{prefix} q{chr(97 + n % 26)}{chr(97 + n // 26)} {prose(rng, 1)}")
        for n in range(100)
    ]
    texts = [f"{prefix} {prose(rng, 30)}" for _ in range(100)] + [items[7][1]]
    flagged = flag_contaminated(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    )
    words = [re.findall(r"[^\W_]+", text) for _, text in items]
    expected = [
        (n, 100, 0, len(prefix.split()) / len(words[0])) for n in range(100)
    ] + [(100, 100, 7, 1.0)]
    assert_rows(
        flagged.where("contaminated").select(
            "doc_id", "n_items", "item_id", "coverage"
        ),
        expected,
    )
    *_, hits, pairs, matches = stored_dfs
    assert (
        hits.count() < 20 * len(texts)
        and pairs.count() == matches.count() == len(texts) + 1
    )
    assert not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop",
        "".join(map(final_plan, [*stored_dfs, flagged])),
    )


@pytest.mark.parametrize("max_sharing", [1, 16])
def test_finds_all_leaks_when_many_items_share_a_passage(spark, max_sharing):
    rng = random.Random(4)
    passage = "Tom ba de fi go lu me 3 km ba fi de lu go me".split()

    def make_filler():
        return rng.choices(["ba", "de", "Tom", "Ana", "12"], k=rng.choice([0, 1, 2, 9]))

    items = [make_filler() + passage + make_filler() for _ in range(40)] + [
        [*passage, "Tom", "fi"]
    ]
    docs = [
        passage,
        passage[:9],
        passage[:12],
        ["Raj", *passage[1:], "Sue", "fi"],
        *items[:8],
    ]
    docs += [
        make_filler() + [rng.choice(["Tom", "Raj"]), *passage[1:]] + make_filler()
        for _ in range(20)
    ]
    expected = [
        sorted(
            (-n, i)
            for i, item in enumerate(items)
            if (n := brute_force_match(doc, item))
        )
        for doc in docs
    ]
    assert len(expected[0]) == len(items) > len(expected[2]) > 0
    tables = documents(spark, map(" ".join, docs)), make_df(
        spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items)))
    )
    rules = MatchRules(max_sharing=max_sharing)
    leaks = find_leaks(*tables, rules).select("doc_id", "item_id", "matched_words")
    assert_rows(
        leaks, [(d, i, -n) for d, matches in enumerate(expected) for n, i in matches]
    )
    flagged = (
        flag_contaminated(*tables, rules)
        .where("contaminated")
        .select("doc_id", "n_items", "item_id")
    )
    assert_rows(
        flagged,
        [
            (d, len(matches), matches[0][1])
            for d, matches in enumerate(expected)
            if matches
        ],
    )


def test_edge_case_rows_are_flagged_independently(spark):
    clean = edge_case_rows()
    contaminated = [
        (None, QUESTION),
        (5, QUESTION),
        (8, QUESTION),
        (8, QUESTION),
        (9, f"{clean[3][1]} {QUESTION}"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, clean + contaminated))
    edge_case_items = [(1, None), (2, ""), (4, QUESTION), (3, QUESTION), (3, QUESTION)]
    items = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, edge_case_items))
    expected = [(doc_id, False, 0, None) for doc_id, _ in clean] + [
        (doc_id, True, 2, 3) for doc_id, _ in contaminated
    ]
    assert_rows(
        flag_contaminated(docs, items).select(
            "doc_id", "contaminated", "n_items", "item_id"
        ),
        expected,
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated.select("doc_id", "text"), clean)


def test_empty_inputs_have_no_leaks(spark):
    docs = documents(spark, [QUESTION])
    items = make_df(spark, ITEMS_SCHEMA, [(None, QUESTION)])
    assert drop_contaminated(docs, items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 1
    assert flag_contaminated(docs.limit(0), items).collect() == []


def test_job_matches_exact_ngram_search(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").casefold())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    item_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in read_table_rows(data_dir, "benchmark"))
    )
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & item_ngrams))
        for row in read_table_rows(data_dir, "documents")
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows(
        jobs.benchmark_contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
