"""Fit the toxicity model to document-level labels, aggregating losses and gradients on the executors.

Every feature (``cue``) has a weight, and an L1 penalty keeps nearly all of them at 0. Training therefore
alternates two steps. It optimises a *working set* of features, on sentence bags restricted to that set. It then
computes the gradient for all features and adds those that would reduce the loss. It stops when none would.

A uniform penalty would keep only enough features to explain the labels, and miss unseen texts that use the rest.
So, as in the adaptive lasso, each feature's penalty is scaled by the p-value of its association with toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.llm.arrays import run_start_mask
from railshed.llm.dataflow import store
from railshed.llm.toxicity import BIAS, Sentences, ToxicityModel, sentence_hazards
from railshed.llm.words import text_slices

# Initial features must be at least this many times as frequent in toxic documents. Others can be added later.
_MIN_INITIAL_LIFT = 4
_MIN_P_VALUE = 1e-4
# Resilient backpropagation (Rprop, Riedmiller and Braun): a weight's step size grows while its gradient keeps its sign.
_FIRST_STEP = 0.5
_LARGEST_STEP = 2.0
_GROWTH = 1.2
_SHRINKAGE = 0.5
_CONVERGENCE_WINDOW = 5
# Pseudocounts of featureless documents (1 clean, this many toxic) keep the leak's log odds low but finite.
_TOXIC_PSEUDOCOUNT = 0.01


class SentenceBags(NamedTuple):
    """A label per document, a document index per sentence, and sentence and feature indices per occurrence."""

    labels: np.ndarray
    documents: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray

    def loss_and_gradient(self, weights: np.ndarray, leak: float) -> np.ndarray:
        """Return the negative log likelihood, followed by its gradient with respect to the leak and each weight."""
        weight_sums = np.bincount(
            self.sentences, weights[self.cues], len(self.documents)
        )
        hazards = np.logaddexp(0, leak) + np.bincount(
            self.documents, sentence_hazards(weight_sums), len(self.labels)
        )
        scores = -np.expm1(-hazards)
        hazard_grads = 1 - self.labels / scores
        sentence_grads = hazard_grads[self.documents] * _sigmoid(BIAS + weight_sums)
        loss = np.where(self.labels, -np.log(scores), hazards).sum()
        weight_grads = np.bincount(
            self.cues, sentence_grads[self.sentences], len(weights)
        )
        return np.concatenate(
            [[loss, hazard_grads.sum() * _sigmoid(leak)], weight_grads]
        )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("label").try_cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_documents)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return store(labelled_docs.select("label", F.make_valid_utf8("text").alias("text")))


def _labelled_sentences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Sentences]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch["label"][row_slice].to_numpy(), Sentences.of(
                batch["text"][row_slice]
            )


def _select_initial_cues(sample_df: DataFrame) -> pa.Table:
    """Return each ``cue`` associated with toxic labels, with an initial ``weight`` and a p-value (``doubt``)."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, sentences in _labelled_sentences(batches):
            encoded = pa.array(sentences.cues).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.int64)
            pair_keys = np.sort(
                codes * len(labels) + sentences.texts[sentences.cue_sentences]
            )
            codes, text_ids = np.divmod(
                pair_keys[run_start_mask(pair_keys)], len(labels)
            )
            toxic_counts = np.bincount(codes, labels[text_ids]).astype(np.int64)
            yield pa.record_batch(
                {
                    "cue": encoded.dictionary,
                    "toxic": toxic_counts,
                    "clean": np.bincount(codes) - toxic_counts,
                }
            )

    # Normalise rates by byte count; otherwise every word would look toxic when toxic documents are longer.
    bytes_by_label = dict(
        sample_df.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    toxic_bytes, clean_bytes = (
        1 + (bytes_by_label.get(label) or 0) for label in (1, 0)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    counts_df = sample_df.mapInArrow(
        count_documents, "cue long, toxic long, clean long"
    ).groupBy("cue")
    counts_df = store(
        counts_df.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )

    observed = toxic / (toxic + clean)
    expected = toxic_bytes / (toxic_bytes + clean_bytes)
    log_likelihood_ratio = toxic * F.log(observed / expected) + F.zeroifnull(
        clean * F.log((1 - observed) / (1 - expected))
    )
    candidates_df = counts_df.filter(
        (toxic > 1) & (toxic / toxic_bytes >= _MIN_INITIAL_LIFT * clean / clean_bytes)
    ).select(
        "cue",
        F.greatest(F.log(toxic / (clean + 1)) - BIAS, F.lit(0.0)).alias("weight"),
        F.least(
            counts_df.count() * F.exp(-log_likelihood_ratio) + _MIN_P_VALUE, F.lit(1.0)
        ).alias("doubt"),
    )
    return candidates_df.toArrow().sort_by("cue")


def _build_bags(sample_df: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Materialise the sample as rows of serialised :class:`SentenceBags`, restricted to ``vocabulary``."""

    def encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, sentences in _labelled_sentences(batches):
            sentence_ids, vocab_indices = sentences.find(vocabulary)
            matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
            bags = SentenceBags(
                labels, sentences.texts[matched_ids], inverse, vocab_indices
            )
            yield pa.record_batch(
                {
                    name: [values.astype(np.int32).tobytes()]
                    for name, values in bags._asdict().items()
                }
            )

    bags_df = store(
        sample_df.mapInArrow(
            encode_bags, ", ".join(f"{name} binary" for name in SentenceBags._fields)
        )
    )
    return bags_df.coalesce(sample_df.sparkSession.sparkContext.defaultParallelism)


def _total_loss_and_gradient(
    bags_df: DataFrame, weights: np.ndarray, leak: float
) -> np.ndarray:
    """Sum :meth:`SentenceBags.loss_and_gradient` over all bags. Each task returns one vector to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights) + 2)
        for row in (row for batch in batches for row in batch.to_pylist()):
            total += SentenceBags(
                *(np.frombuffer(buffer, np.int32) for buffer in row.values())
            ).loss_and_gradient(weights, leak)
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_totals = bags_df.mapInArrow(sum_partition, "total binary").collect()
    return sum(
        (np.frombuffer(total) for (total,) in partition_totals),
        np.zeros(len(weights) + 2),
    )


def _optimise(
    sample_df: DataFrame,
    initial_model: ToxicityModel,
    penalties: np.ndarray,
    tolerance: float,
) -> tuple[ToxicityModel, float]:
    """Fit the leak and the working set's non-negative weights until the penalised loss converges."""
    bags_df = _build_bags(sample_df, initial_model.cues)
    params = best_params = np.append(initial_model.leak, initial_model.weights)
    step_sizes = np.full(len(params), _FIRST_STEP)
    prev_signs = np.zeros(len(params))
    best_losses = [np.inf] * _CONVERGENCE_WINDOW
    while True:
        leak, weights = params[0], params[1:]
        totals = _total_loss_and_gradient(bags_df, weights, leak)
        loss = (
            totals[0]
            + penalties @ weights
            + np.logaddexp(0, leak)
            + _TOXIC_PSEUDOCOUNT * np.logaddexp(0, -leak)
        )
        gradient = np.append(
            totals[1] + _sigmoid(leak) - _TOXIC_PSEUDOCOUNT * _sigmoid(-leak),
            totals[2:] + penalties,
        )
        if loss < best_losses[-1]:
            best_params = params
        best_losses.append(min(loss, best_losses[-1]))
        if max(best_losses[-1 - _CONVERGENCE_WINDOW], loss) - best_losses[
            -1
        ] < tolerance * (1 + best_losses[-1]):
            is_active = best_params[1:] > 0
            return (
                ToxicityModel(
                    initial_model.cues[is_active],
                    best_params[1:][is_active],
                    float(best_params[0]),
                ),
                best_losses[-1],
            )

        signs = np.sign(gradient) * np.append(True, (weights > 0) | (gradient[1:] < 0))
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([agreement > 0, agreement < 0], [_GROWTH, _SHRINKAGE], 1),
            _LARGEST_STEP,
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        params = np.maximum(
            params - prev_signs * step_sizes, np.append(-np.inf, np.zeros(len(weights)))
        )


def _find_cues_to_add(
    sample_df: DataFrame, model: ToxicityModel, penalty: float
) -> np.ndarray:
    """Compute the gradient for all features and return those not in the model whose gradient is below ``-penalty``."""

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, sentences in _labelled_sentences(batches):
            encoded = pa.array(sentences.cues).dictionary_encode()
            vocab_indices = (
                pc.index_in(encoded.dictionary, pa.array(model.cues))
                .fill_null(-1)
                .to_numpy()
            )
            bags = SentenceBags(
                labels,
                sentences.texts,
                sentences.cue_sentences,
                encoded.indices.to_numpy(),
            )
            totals = bags.loss_and_gradient(
                np.append(model.weights, 0)[vocab_indices], model.leak
            )
            yield pa.record_batch({"cue": encoded.dictionary, "gradient": totals[2:]})

    by_feature = sample_df.mapInArrow(
        compute_gradients, "cue long, gradient double"
    ).groupBy("cue")
    candidates_df = by_feature.agg(F.sum("gradient").alias("gradient")).filter(
        F.col("gradient") < -penalty
    )
    return np.setdiff1d(candidates_df.toArrow()["cue"].to_numpy(), model.cues)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    penalty: float = 0.5,
    tolerance: float = 1e-3,
) -> ToxicityModel:
    """Fit a model on the documents (``doc_id``, ``text``) whose ``label`` is 1 for toxic or 0 for clean.

    At most ``max_documents`` ids are sampled by hash, and their full texts and all their features are used. The
    L1 ``penalty`` removes features that merely co-occur with the ones that explain the labels. Training stops
    when the relative improvement in loss falls below ``tolerance``.

    Other label values, including nulls, are ignored. Duplicate labels count once, but duplicate document rows
    each count. With no toxic examples (including empty input), the model classifies nothing as toxic.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be above 0")
    sample_df = _training_sample(docs, labels, max_documents)
    initial_features = _select_initial_cues(sample_df)

    def fit_working_set(initial_model: ToxicityModel) -> tuple[ToxicityModel, float]:
        p_values = (
            initial_features["doubt"]
            .take(pc.index_in(initial_model.cues, initial_features["cue"]))
            .fill_null(1.0)
            .to_numpy()
        )
        return _optimise(sample_df, initial_model, penalty * p_values, tolerance)

    model, loss = fit_working_set(
        ToxicityModel(
            initial_features["cue"].to_numpy(),
            initial_features["weight"].to_numpy(),
            BIAS,
        )
    )
    while len(new_features := _find_cues_to_add(sample_df, model, penalty)):
        expanded_model = ToxicityModel(
            np.append(model.cues, new_features),
            np.pad(model.weights, (0, len(new_features))),
            model.leak,
        )
        prev_loss, (model, loss) = loss, fit_working_set(expanded_model)
        if prev_loss - loss < tolerance * (1 + loss):
            break
    return model
