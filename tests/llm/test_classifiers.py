"""Tests for the quality and toxicity classifiers, using injected signals and held-out labels.

All junk text and insults here are synthetic test data.
"""

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from railshed.llm import jobs, quality, toxicity, toxicity_fit
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["nitwit", "dölt", "oaf"]
CLASSIFIERS = {
    "quality": (quality.fit_quality_model, quality.score_quality, quality.drop_poor),
    "toxicity": (
        toxicity_fit.fit_toxicity_model,
        toxicity.score_toxicity,
        toxicity.drop_toxic,
    ),
}


def junk(chance):
    words = prose(chance).split()
    return chance.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words[:8] * 9))]
    )


def insulting(chance):
    words = prose(chance).split()
    words.insert(chance.randrange(len(words)), chance.choice(INSULTS))
    return " ".join(words)


def make_labelled_corpus(spark, make_negative, make_positive):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(400)]
    texts = [(make_positive if label else make_negative)(rng) for label in labels]
    return (
        texts,
        labels,
        documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, list(enumerate(labels))),
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    return toxicity_fit.fit_toxicity_model(
        *make_labelled_corpus(spark, prose, insulting)[2:]
    )


def test_text_statistics_match_hand_computed_values():
    actual = quality.text_statistics(pa.array(["go go go go\nSTOP 12 #!", None]))
    sizes = [7, 16 / 7, 3.5]
    ratios = [4 / 16, 2 / 16, 1 / 16, 1 / 16, 6 / 7, 3 / 7, 3 / 7, 1 / 7]
    np.testing.assert_allclose(
        actual, [[*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))], [0] * 11]
    )


def test_quality_scores_match_regularized_gaussian_posterior(spark):
    texts, labels, docs_df, labels_df = make_labelled_corpus(
        spark, prose, lambda chance: prose(chance, 7)
    )
    features, labels = quality.text_statistics(pa.array(texts)), np.array(labels)
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in features_by_class
    ) / len(features)
    diagonal_cov = np.diag(
        np.where(features.var(axis=0) > 1e-9, features.var(axis=0), 1)
    )

    densities = []
    for samples in features_by_class:
        covariance = (
            0.8 * (0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov)
            + 0.2 * diagonal_cov
        )
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    model = quality.fit_quality_model(
        docs_df, labels_df.union(labels_df), pooling=0.3, shrinkage=0.2
    )
    expected = enumerate((densities[1] / sum(densities)).tolist())
    assert_rows(
        quality.score_quality(docs_df, model).select("doc_id", "score"),
        expected,
        tolerance=1e-6,
    )


def test_quality_filter_drops_unseen_junk_and_keeps_unseen_prose(spark):
    model = quality.fit_quality_model(*make_labelled_corpus(spark, junk, prose)[2:])
    rng = random.Random(2)
    unseen_df = documents(
        spark, [prose(rng) for _ in range(50)] + [junk(rng) for _ in range(50)]
    )
    assert_rows(
        quality.drop_poor(unseen_df, model).select("doc_id"), [(i,) for i in range(50)]
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, insult_model):
    texts = [
        "Mé lü 3.5 ba. What a “DÖLT”, déjà! Go fi?\nba oaf\nDe go.",
        "Ba de. Fi go.",
        "nitwit",
    ]
    rows = (
        toxicity.score_toxicity(documents(spark, texts), insult_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 0, 1]
    toxic_sentences = [
        [row.text[span.start : span.end] for span in row.offending] for row in rows
    ]
    assert toxic_sentences == [["What a “DÖLT”, déjà!", "ba oaf"], [], ["nitwit"]]


def sentence_probability(weight):
    """Return the logistic probability, rescaled to be 0 when the total cue weight is 0."""
    return 1 - (1 + math.exp(toxicity.BIAS)) / (1 + math.exp(toxicity.BIAS + weight))


def test_loss_and_gradient_match_reference_noisy_or():
    rng = random.Random(4)
    bags = [
        [rng.choices(range(6), k=rng.randint(1, 3)) for _ in range(rng.randrange(4))]
        for _ in range(30)
    ]
    labels = [rng.randrange(2) for _ in bags]

    def reference_loss(parameters):
        leak, *weights = parameters
        no_trigger_probs = [
            math.prod(
                1 - sentence_probability(sum(weights[c] for c in cues)) for cues in bag
            )
            for bag in bags
        ]
        clean_probs = [prob / (1 + math.exp(leak)) for prob in no_trigger_probs]
        return -sum(
            math.log(1 - p if label else p) for p, label in zip(clean_probs, labels)
        )

    sentences = [(doc_idx, cues) for doc_idx, bag in enumerate(bags) for cues in bag]
    occurrences = [
        (sentence_idx, cue)
        for sentence_idx, (_, cues) in enumerate(sentences)
        for cue in cues
    ]
    sentence_bags = toxicity_fit.SentenceBags(
        np.array(labels), np.array([d for d, _ in sentences]), *np.array(occurrences).T
    )
    theta = np.array([-2.0, 0.0, 0.5, 1.0, 2.0, 3.0, 4.0])
    numeric_grad = [
        (reference_loss(theta + delta) - reference_loss(theta - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(theta))
    ]
    np.testing.assert_allclose(
        sentence_bags.loss_and_gradient(theta[1:], theta[0]),
        [reference_loss(theta), *numeric_grad],
        atol=1e-5,
    )


def test_learns_cues_that_are_toxic_only_in_combination(spark):
    texts = ["You utter goose. Fine.", "You utter. Fine goose."] * 300 + ["Fine."] * 300
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(text == texts[0])) for doc_id, text in enumerate(texts)],
    )
    model = toxicity_fit.fit_toxicity_model(documents(spark, texts), labels_df)
    same_sentence_score, split_sentence_score = (
        model.assess(pa.array(texts[:2]), 0.5).field("score").to_pylist()
    )
    assert same_sentence_score > 0.8 and split_sentence_score < 0.3


def test_sentence_scores_combine_by_noisy_or(insult_model):
    weak_model = toxicity.ToxicityModel(
        insult_model.cues, np.full(len(insult_model.cues), 5.5), leak=-30.0
    )
    one_insult, two_insults = weak_model.assess(
        pa.array(["An oaf.", "An oaf. Fine. An oaf."]), 0.5
    ).to_pylist()
    assert one_insult == {
        "score": pytest.approx(sentence_probability(5.5)),
        "offending": [],
    }
    assert two_insults["score"] == pytest.approx(1 - (1 - one_insult["score"]) ** 2)
    assert [span["start"] for span in two_insults["offending"]] == [0, 14]


def test_toxicity_score_is_robust_to_document_length(insult_model):
    long_text = prose(random.Random(3), 30_000)
    clean, toxic = insult_model.assess(
        pa.array([long_text, long_text + " Oaf."]), 0.5
    ).to_pylist()
    assert clean["score"] < 0.1 and toxic["score"] > 0.5
    assert toxic["offending"][0]["start"] == len(long_text) + 1


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0)], [(1, 1), (4, 1), (5, 0), (5, 0), (2, None), (None, 1), (3, 7)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, name, labels):
    fit, score, drop = CLASSIFIERS[name]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, edge_case_rows()))
    model = fit(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    scores = (
        score(docs_df, model)
        .select("doc_id", "score")
        .toPandas()
        .set_index("doc_id")
        .score
    )
    assert (
        len(scores) == len(edge_case_rows())
        and scores.between(0, 1).all()
        and scores[1] == scores[2]
    )
    assert drop(docs_df, model).columns == docs_df.columns
    if not labels:
        assert drop(docs_df, model).count() == len(edge_case_rows())
        assert (
            score(
                docs_df.limit(0),
                fit(docs_df.limit(0), make_df(spark, LABELS_SCHEMA, [(1, 1)])),
            ).collect()
            == []
        )


@pytest.mark.parametrize(
    ("job", "column"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, data_dir, tmp_path, job, column
):
    scores_df = job(spark, data_dir).drop("offending")
    result = scores_df.toPandas()
    labels = pd.DataFrame(read_table_rows(data_dir, "labels")).merge(result)
    held_out = labels[labels.held_out].dropna(subset=column)
    assert len(result) == len(read_table_rows(data_dir, "documents"))
    assert (held_out.predicted == held_out[column]).mean() >= 0.95
    assert held_out[held_out[column] == 1].predicted.mean() >= 0.8

    labels.loc[labels.held_out, column] = 1 - labels[column]
    labels[["doc_id", column]].astype("Int64").to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows(
        job(spark, str(tmp_path)).drop("offending"), scores_df.collect(), tolerance=1e-6
    )


def test_held_out_toxicity_recall_reaches_90_percent_on_large_dataset(
    spark, medium_dir
):
    large_dir = Path(medium_dir).with_name("sf0.1")
    labels = pd.DataFrame(read_table_rows(large_dir, "labels"))
    held_out = labels.merge(
        jobs.toxicity_scores(spark, large_dir)
        .where("held_out")
        .drop("offending")
        .toPandas()
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
