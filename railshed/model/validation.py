"""Classifier evaluation by k-fold cross-validation, leave-one-agency-out validation and permutation importance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.model.network import Network, soft_clip, sigmoid
from railshed.model.shards import as_matrix, shuffle_into_shards, network_inputs
from railshed.model.training import UNTIL_STALLED, TrainingSettings, train_networks
from railshed.operators.joins import broadcast_if_small
from railshed.operators.metrics import predict_label, roc_auc
from railshed.operators.splits import SEED, assign_stratified_folds
from railshed.schemas import INDICATORS, DOUBLE
from railshed.session import materialize

# Ridge term added to every feature's variance, so that a constant feature gets zero weight.
_RIDGE = 1e-6

# In cross-validation, about one in this many rows is reserved for early stopping of the other folds' networks.
_MONITOR_INTERVAL = 8


def cross_validate(
    prepared: DataFrame,
    folds: int = 5,
    settings: TrainingSettings = UNTIL_STALLED,
    progress_dir: str | None = None,
) -> DataFrame:
    """Add ``fold`` and the out-of-fold ``probability`` and ``prediction`` columns.

    The networks for all folds train in the same jobs, so they need no more passes over the data than one network.
    Early stopping uses a holdout from each network's training folds, never the fold that it scores.
    """
    examples = assign_stratified_folds(prepared, folds=folds, seed=settings.seed)
    fold_ids = range(1, folds + 1)
    is_validation = (
        F.xxhash64(F.lit("watch"), F.lit(settings.seed), "station_id")
        % _MONITOR_INTERVAL
        == 0
    )
    part = F.when(is_validation, -F.col("fold")).otherwise(F.col("fold"))
    train_folds = [[other for other in fold_ids if other != fold] for fold in fold_ids]
    splits = [(parts, [-other for other in parts]) for parts in train_folds]
    states = train_networks(examples, part, splits, settings, progress_dir=progress_dir)
    networks = [state.best for state in states]

    @F.arrow_udf(DOUBLE)
    def predict_out_of_fold(
        values: pa.Array, positions: pa.Array, fold: pa.Array
    ) -> pa.Array:
        matrix = as_matrix(values)
        logits = np.empty(len(fold))
        for fold_id, network in zip(fold_ids, networks):
            in_fold = fold.to_numpy() == fold_id
            logits[in_fold] = network.logits(
                matrix[in_fold], positions.to_numpy()[in_fold]
            )
        return pa.array(sigmoid(logits))

    values, position, _ = network_inputs(examples)
    scored = examples.withColumn(
        "probability", predict_out_of_fold(values, position, "fold")
    )
    return scored.withColumn("prediction", predict_label())


def _fit_lda(moments: np.ndarray) -> list[float] | None:
    """Fit linear discriminant weights, intercept first, from per-class sums of cross-products."""
    counts = moments[:, 0, 0]
    if not counts.all():
        return None
    means = moments[:, 0, 1:] / counts[:, None]
    scatter = moments[:, 1:, 1:].sum(axis=0) - means.T @ (means * counts[:, None])
    covariance = scatter / counts.sum() + _RIDGE * np.eye(len(scatter))
    weights = np.linalg.solve(covariance, means[1] - means[0])
    return [np.log(counts[1] / counts[0]) - weights @ means.mean(axis=0), *weights]


def leave_agency_out(
    prepared: DataFrame, columns: Sequence[str] = INDICATORS
) -> DataFrame:
    """Add the ``probability`` and ``prediction`` of a model fitted on all other agencies' rows.

    The model is a linear discriminant, which needs only sums of cross-products. One aggregation is therefore
    enough to fit every agency's model, by subtracting that agency's sums from the global sums. Both columns are null
    if a class is missing from the other agencies' rows.
    """
    terms = ["1D", *columns]
    inputs = F.expr(f"array({', '.join(terms)})")
    cross_products = materialize(
        prepared.select(
            "agency", "label", *columns, F.posexplode(inputs).alias("term", "value")
        )
        .groupBy("agency", "label", "term")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(value * {term})' for term in terms)}) AS sums"
            )
        )
    )
    shape = (2, len(terms), len(terms))
    global_moments = np.zeros(shape)
    totals = cross_products.groupBy("label", "term").agg(
        *[F.expr(f"sum(sums[{i}])") for i in range(len(terms))]
    )
    for label, term, *sums in totals.collect():
        global_moments[int(label), term] = sums

    def fit_excluding_agency(group: pa.Table) -> pa.Table:
        agency_moments = np.zeros(shape)
        agency_moments[
            group["label"].to_numpy().astype(int), group["term"].to_numpy()
        ] = as_matrix(group["sums"])
        model = pa.array(
            [_fit_lda(global_moments - agency_moments)], pa.list_(pa.float64())
        )
        return pa.table({"agency": group["agency"][:1], "weights": model})

    models = cross_products.groupBy("agency").applyInArrow(
        fit_excluding_agency, "agency string, weights array<double>"
    )
    weights = broadcast_if_small(models)
    logit_sql = " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(terms))
    return (
        prepared.join(weights, "agency", "left")
        .withColumn("probability", F.expr(f"1 / (1 + exp(-({logit_sql})))"))
        .withColumn("prediction", predict_label())
        .drop("weights")
    )


def permutation_importance(
    network: Network,
    held_out: DataFrame,
    columns: Sequence[str] = INDICATORS,
    repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Rank the leading features, named by ``columns``, by the drop in AUC when each is permuted.

    Rows are randomly sharded and each feature is permuted within a shard, which breaks its association with
    the label without a global sort. ``shuffled_auc`` is the mean over ``repeats`` permutations.
    """

    def score_permutations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := [batch for batch in batches if batch.num_rows]):
            return
        table = pa.Table.from_batches(batches)
        labels = table["label"].to_numpy()
        positions = table["position"].to_numpy()
        # The features are soft-clipped once for all trials, so the copy of the network has no input limit.
        features = soft_clip(as_matrix(table["values"]).copy(), network.input_limit)
        scoring_network = Network(network.widths, network.state)
        rng = np.random.default_rng(seed)
        for trial in range(-1, len(columns) * repeats):
            column = features[:, trial // repeats]
            original_values = column.copy()
            if trial >= 0:
                rng.shuffle(column)
            probability = sigmoid(scoring_network.logits(features, positions))
            column[:] = original_values
            yield pa.record_batch(
                {
                    "trial": np.full(len(table), trial),
                    "label": labels,
                    "probability": probability,
                }
            )

    scores = shuffle_into_shards(held_out, "station_id", seed).select(
        "label", *network_inputs(held_out)
    )
    scores = scores.mapInArrow(
        score_permutations, "trial bigint, label double, probability double"
    )
    auc_by_trial = dict(
        roc_auc(materialize(scores), "trial").select("trial", "auc").collect()
    )
    if (baseline := auc_by_trial.get(-1)) is None:
        raise ValueError("The held-out rows must include both busy and quiet stations")

    aucs = np.array(
        [auc_by_trial[trial] for trial in range(len(columns) * repeats)]
    ).reshape(-1, repeats)
    order = np.argsort(aucs.mean(axis=1), kind="stable")
    ranking = {
        "place": pa.array(range(1, len(order) + 1), pa.int32()),
        "indicator": [columns[i] for i in order],
        "baseline_auc": [baseline] * len(order),
        "shuffled_auc": aucs.mean(axis=1)[order],
        "auc_drop": baseline - aucs.mean(axis=1)[order],
        "auc_drop_stddev": aucs.std(axis=1)[order],
    }
    return held_out.sparkSession.createDataFrame(pa.table(ranking))
