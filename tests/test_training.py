"""Tests for the network's numerics and for distributed training on synthetic data with a known signal."""

import tracemalloc
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railshed.model import shards, training, validation
from railshed.model.classifier import score
from railshed.model.network import Network, cross_entropy
from railshed.operators.features import assemble_features
from railshed.operators.metrics import log_loss, roc_auc
from tests.helpers import assert_rows, make_df

FAST_TRAINING_SETTINGS = training.TrainingSettings(
    max_rounds=4,
    batch_size=64,
    passes_per_round=13,
    learning_rate=0.001,
    max_shard_values=3000,
)


def auc(scored_df, group_col="split"):
    return {row[group_col]: row.auc for row in roc_auc(scored_df, group_col).collect()}


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data labelled 1 where the first two features have the same sign (not linearly separable)."""
    features = np.random.default_rng(12).normal(size=(3000, 4))
    splits = ["train"] * 4 + ["validation", "test"]
    rows = [
        (f"s{i}", f"agency {i % 5}", splits[i % 6], float(row[0] * row[1] > 0), row)
        for i, row in enumerate(features.tolist())
    ]
    schema = "station_id string, agency string, split string, label double, features array<double>"
    return make_df(spark, schema, rows)


def flip_labels(df, condition):
    return df.withColumn(
        "label", F.when(condition, 1 - F.col("label")).otherwise(F.col("label"))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(13)
    network = Network.initial((3, 5, 4), rng)
    network.parameters += rng.normal(0, 0.1, network.parameters.shape)
    features = rng.normal(size=(16, 3))
    labels = rng.integers(0, 2, 16)

    def loss_and_gradient(delta):
        perturbed = Network(network.widths, network.state)
        perturbed.parameters += delta
        logits, gradient = perturbed.gradient(
            features, labels, 0.1, np.random.default_rng(0)
        )
        return cross_entropy(logits, labels).mean(), gradient

    steps = np.eye(len(network.parameters)) * 1e-6
    numerical_gradient = [
        (loss_and_gradient(step)[0] - loss_and_gradient(-step)[0]) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(loss_and_gradient(0)[1], numerical_gradient, atol=1e-7)


def test_sparse_one_hot_input_matches_dense_logits_and_gradient():
    rng = np.random.default_rng(15)
    network = Network.initial((9, 5, 4), rng, input_limit=4.0)
    labels = rng.integers(0, 2, 40)
    sparse = rng.normal(size=(40, 4))
    positions = rng.integers(3, 9, 40)
    dense = np.zeros((40, 9))
    dense[:, :3], dense[np.arange(40), positions] = sparse[:, :3], sparse[:, 3]
    np.testing.assert_allclose(network.logits(sparse, positions), network.logits(dense))
    sparse_gradient = network.gradient(
        sparse, labels, 0.1, np.random.default_rng(0), positions
    )[1]
    np.testing.assert_allclose(
        sparse_gradient,
        network.gradient(dense, labels, 0.1, np.random.default_rng(0))[1],
    )


@pytest.mark.parametrize("inputs", [9, 200])
def test_sparse_input_matches_dense_losses_and_gradient_at_low_and_high_cardinality(
    inputs,
):
    rng, n_rows = np.random.default_rng(16), 2500
    network = Network.initial((inputs, 5, 4), rng, input_limit=4.0)
    labels = rng.integers(0, 2, n_rows)
    sparse = rng.normal(size=(n_rows, 4))
    positions = rng.integers(3, inputs, n_rows)
    dense = np.zeros((n_rows, inputs))
    dense[:, :3], dense[np.arange(n_rows), positions] = sparse[:, :3], sparse[:, 3]
    np.testing.assert_allclose(
        network.losses(sparse, labels, positions),
        cross_entropy(network.logits(dense), labels),
    )
    sparse_gradient = network.gradient(
        sparse, labels, 0.1, np.random.default_rng(0), positions
    )[1]
    np.testing.assert_allclose(
        sparse_gradient,
        network.gradient(dense, labels, 0.1, np.random.default_rng(0))[1],
    )


def test_training_round_peak_memory_is_below_shard_size():
    rng, n_rows = np.random.default_rng(17), 20_000
    shard = shards.Shard(
        0,
        rng.random((n_rows, 20)),
        rng.integers(0, 2, n_rows),
        np.zeros(n_rows),
        np.full(n_rows, 19),
    )
    task = training._RoundTask(
        training.UNTIL_STALLED, [0], [], Network.initial((20, 32, 16), rng), 1, 0.005
    )
    tracemalloc.start()
    try:
        task.run(shard)
        assert tracemalloc.get_traced_memory()[1] < shard.features.nbytes
    finally:
        tracemalloc.stop()


def test_pass_by_pass_network_does_not_clip_inputs(planted):
    network = training.train_classifier(
        planted, replace(training.PASS_BY_PASS, max_rounds=1)
    )
    base_logit, scaled_logit = network.logits(np.array([[1e6] * 4, [2e6] * 4]))
    assert scaled_logit == pytest.approx(2 * base_logit, rel=1e-3)


def test_first_adam_step_size_equals_learning_rate():
    network = Network((2, 3))
    gradient = np.resize([-5.0, 0.01, 0.0], len(network.parameters))
    network.adam_step(gradient, rate=0.001)
    np.testing.assert_allclose(
        network.parameters, -0.001 * np.sign(gradient), rtol=1e-5
    )


def test_logits_are_bitwise_identical_across_batch_sizes():
    rng = np.random.default_rng(14)
    network = Network.initial((30, 32, 16), rng)
    features = rng.random((101, 30))
    expected = network.logits(features)
    for batch_size in (1, 2, 7):
        batch_logits = [
            network.logits(features[i : i + batch_size])
            for i in range(0, 101, batch_size)
        ]
        assert (np.concatenate(batch_logits) == expected).all()


def test_multi_stage_aggregation_counts_each_row_once(planted, monkeypatch):
    monkeypatch.setattr(shards, "MAX_FETCHED_RESULTS", 3)
    with shards.ShardedDataset(
        planted, F.lit(2), "station_id", seed=0, max_values=1000
    ) as dataset:
        assert len(dataset) == 12
        total = dataset.total(
            lambda s: np.array([s.parts.sum(), s.labels.sum(), s.features[:, 3].sum()])
        )
    expected = planted.selectExpr(
        "2 * count(*)", "sum(label)", "sum(features[3])"
    ).first()
    np.testing.assert_allclose(total, expected)


def test_shards_are_unchanged_after_cache_eviction(spark, planted):
    def get_weighted_first_row(shard):
        return shard.features[0] * (1 + shard.number)

    with shards.ShardedDataset(
        planted, F.lit(0), "station_id", seed=0, max_values=3000
    ) as dataset:
        cached_total = dataset.total(get_weighted_first_row)
        spark.catalog.clearCache()
        assert (dataset.total(get_weighted_first_row) == cached_total).all()


@pytest.mark.parametrize("steering", ["train_loss", "validation_loss"])
def test_early_stopping_returns_best_network(planted, steering):
    settings = replace(
        FAST_TRAINING_SETTINGS,
        max_rounds=200,
        patience=4,
        plateau_patience=0,
        learning_rate=0.01,
    )
    settings = replace(
        settings,
        plateau_on_validation=steering == "validation_loss",
        min_learning_rate=0.0005,
    )
    result = training.train_early_stopping(planted, settings)
    losses = [record.validation_loss for record in result.history]
    assert [record.round_no for record in result.history] == list(
        range(1, len(losses) + 1)
    )
    assert result.best_round == np.argmin(losses) + 1 == len(losses) - 4

    scored_df = score(result.best, planted)
    loss_by_split = dict(log_loss(scored_df).collect())
    assert loss_by_split["validation"] == pytest.approx(min(losses), abs=1e-9)
    assert loss_by_split["train"] == pytest.approx(
        result.history[result.best_round - 1].train_loss
    )
    assert auc(scored_df)["test"] > 0.98

    expected_rates, best_loss = [0.01, 0.01], np.inf
    for record in result.history:
        improved = getattr(record, steering) < best_loss * (1 - 1e-4)
        best_loss = getattr(record, steering) if improved else best_loss
        expected_rates.append(
            expected_rates[-1] if improved else max(expected_rates[-1] / 10, 0.0005)
        )
    assert [record.learning_rate for record in result.history] == pytest.approx(
        expected_rates[:-2]
    )
    assert result.history[-1].learning_rate < 0.01


def test_resuming_from_checkpoint_matches_uninterrupted_run(planted, tmp_path):
    settings = replace(
        FAST_TRAINING_SETTINGS, max_rounds=12, plateau_patience=0, plateau_gain=0.2
    )
    original_total = shards.ShardedDataset.total
    calls = []

    def interrupt_once(dataset, summarise):
        calls.append(summarise)
        if len(calls) == 8:
            raise InterruptedError("stopped by the test")
        return original_total(dataset, summarise)

    uninterrupted = training.train_early_stopping(planted, settings)
    assert uninterrupted.history[6].learning_rate < settings.learning_rate
    with mock.patch.object(shards.ShardedDataset, "total", interrupt_once):
        with pytest.raises(InterruptedError):
            training.train_early_stopping(planted, settings, progress_dir=tmp_path)
        resumed = training.train_early_stopping(
            planted.repartition(5), settings, progress_dir=tmp_path
        )
    assert len(calls) == 1 + 13
    assert (
        resumed.history == uninterrupted.history
        and (resumed.best.state == uninterrupted.best.state).all()
    )


def test_checkpoint_is_not_reused_for_different_data_or_settings(planted, tmp_path):
    settings = replace(FAST_TRAINING_SETTINGS, max_rounds=1)
    flipped_df = flip_labels(planted, F.col("station_id") == "s0")
    runs = [
        (planted, settings),
        (flipped_df, settings),
        (planted, replace(settings, seed=1)),
    ]
    assert (
        len(
            {
                training.train_early_stopping(*run, progress_dir=tmp_path).best_loss
                for run in runs
            }
        )
        == 3
    )


def test_training_is_independent_of_test_labels_and_partitioning(planted):
    flipped_df = flip_labels(planted, F.col("split") == "test").repartition(7)
    first, second = (
        training.train_early_stopping(df, FAST_TRAINING_SETTINGS).best
        for df in (planted, flipped_df)
    )
    assert (first.state == second.state).all()


def test_validation_labels_do_not_affect_weights_even_after_learning_rate_decay(
    planted,
):
    settings = replace(training.UNTIL_STALLED, patience=90, max_rounds=90)
    flipped_df = flip_labels(planted, F.col("split") == "validation")
    first, second = (
        training.train_early_stopping(df, settings).history
        for df in (planted, flipped_df)
    )
    assert first[-1].learning_rate < settings.learning_rate
    assert [record.train_loss for record in first] == [
        record.train_loss for record in second
    ]


def test_training_without_validation_rows_stops_on_convergence(planted):
    (result,) = training.train_networks(
        planted,
        F.lit(0),
        [([0], [])],
        replace(FAST_TRAINING_SETTINGS, max_rounds=200, patience=2),
    )
    assert len(result.history) == result.best_round + 2 < 200
    assert (
        min(record.train_loss for record in result.history)
        > result.best_loss - FAST_TRAINING_SETTINGS.converged_gain
    )


def test_shard_count_is_independent_of_default_parallelism(spark):
    df = spark.range(10_000).selectExpr("id", "array(1D) AS features")
    for parallelism in (1, 1000):
        with mock.patch.object(
            type(spark.sparkContext), "defaultParallelism", parallelism
        ):
            assert (
                shards.shuffle_into_shards(df, "id", seed=0).rdd.getNumPartitions() == 4
            )


def test_explicit_shard_count_is_respected_within_size_limit(spark):
    for n_rows in (100, 50_000):
        df = spark.range(n_rows).selectExpr("id", "array(1D) AS features")
        assert (
            shards.shuffle_into_shards(df, "id", seed=0, count=3).rdd.getNumPartitions()
            == 3
        )
    with pytest.raises(ValueError, match="at least 5 shards"):
        shards.shuffle_into_shards(df, "id", seed=0, max_values=10_000, count=3)


@pytest.mark.parametrize("only", ["train", "validation", "test"])
def test_training_fails_without_train_or_validation_rows(planted, only):
    with pytest.raises(ValueError, match="no rows"):
        training.train_early_stopping(
            planted.filter(F.col("split") == only), FAST_TRAINING_SETTINGS
        )


def test_cross_validation_does_not_leak_held_out_labels(planted):
    baseline_df = validation.cross_validate(planted, 3, FAST_TRAINING_SETTINGS)
    assert min(auc(baseline_df, "fold").values()) > 0.95
    held_out_rows = (
        baseline_df.filter("fold = 1").select("station_id", "probability").collect()
    )
    flipped_df = flip_labels(
        planted, F.col("station_id").isin([row.station_id for row in held_out_rows])
    )
    rescored_df = validation.cross_validate(
        flipped_df, 3, FAST_TRAINING_SETTINGS
    ).filter("fold = 1")
    assert_rows(
        rescored_df.select("station_id", "probability"), held_out_rows, tolerance=0
    )


def test_leave_agency_out_does_not_leak_held_out_labels(planted):
    df = planted.selectExpr(
        "station_id",
        "agency",
        "features[0] AS a",
        "1D AS flat",
        "DOUBLE(a + features[1] > 0) AS label",
    )
    is_held_out = F.col("agency") == "agency 2"
    first, second = (
        validation.leave_agency_out(data, ["a", "flat"])
        for data in (df, flip_labels(df, is_held_out))
    )
    assert min(auc(first, "agency").values()) > 0.78
    assert_rows(
        second.filter(is_held_out).drop("label"),
        first.filter(is_held_out).drop("label").collect(),
    )

    single_positive_agency_df = df.filter(is_held_out | (F.col("label") == 0))
    unscored_df = validation.leave_agency_out(single_positive_agency_df, ["a"]).filter(
        "prediction IS NULL"
    )
    assert_rows(unscored_df.groupBy("agency").count(), [("agency 2", 600)])


def test_permutation_importance_identifies_informative_features(planted):
    network = training.train_classifier(
        planted.filter("split = 'train'"), FAST_TRAINING_SETTINGS
    )
    importance_df = validation.permutation_importance(
        network, planted.filter("split = 'test'"), list("abcd")
    )
    auc_drops = {
        row.indicator: row.auc_drop for row in importance_df.orderBy("place").collect()
    }
    assert list(auc_drops.values()) == sorted(auc_drops.values(), reverse=True)
    assert (
        min(auc_drops["a"], auc_drops["b"]) > 0.4
        and max(auc_drops["c"], auc_drops["d"]) < 0.02
    )


def test_large_shard_is_split_into_blocks_and_reassembled_in_order(spark):
    df = spark.range(30_000).selectExpr(
        "id", "array(DOUBLE(id), 1D) AS features", "1D AS label"
    )
    expected_ids = [
        row.id
        for row in shards.shuffle_into_shards(df, "id", seed=0, count=1)
        .select("id")
        .collect()
    ]
    with shards.ShardedDataset(df, F.lit(0), "id", seed=0, count=1) as dataset:
        assert dataset._packed.agg(F.max(F.length("matrix"))).first()[0] <= 256 << 10
        assert len(dataset) == 1
        assert (
            dataset.total(lambda shard: shard.features[:, 0]).tolist() == expected_ids
        )


def test_packed_blocks_are_independent_of_arrow_batch_size(monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 400)
    numbers = list(range(25))
    table = pa.table(
        dict.fromkeys(["part", "label", "position"], numbers) | {"shard": [3] * 25}
    )
    table = table.append_column("values", pa.array([[n, 0.5] for n in numbers]))
    first, *others = (
        list(shards._pack_blocks(None, table.to_batches(size)))
        for size in (1, 7, 10, 25)
    )
    assert [block["rows"][0].as_py() for block in first] == [10, 10, 5]
    assert others == [first] * 3


def test_scoring_peak_memory_is_below_input_size():
    rng, n_rows = np.random.default_rng(18), 20_000
    network = Network.initial((30, 32, 16), rng, input_limit=4.0)
    features = rng.random((n_rows, 20))
    positions = rng.integers(19, 30, n_rows)
    tracemalloc.start()
    try:
        logits = network.logits(features, positions)
        assert tracemalloc.get_traced_memory()[1] < features.nbytes
    finally:
        tracemalloc.stop()
    assert (logits[::97] == network.logits(features[::97], positions[::97])).all()


@pytest.fixture
def assembled(spark):
    rows = [(0, 1.0, 0.1 + 0.2, 2), (1, 0.0, -1e-300, None), (2, 1.0, None, 0)]
    stations_df = make_df(
        spark, "id long, label double, a double, agency_index long", rows
    ).repartition(2)
    return assemble_features(stations_df, ["a"], flags=3)


def test_training_and_scoring_do_not_serialize_features_to_json(assembled):
    with mock.patch.object(shards, "materialize") as mock_materialize:
        shards.ShardedDataset(assembled, F.lit(0), "id", seed=0)
    scored_df = score(Network((4, 2)), assembled).select("probability")
    for df in (mock_materialize.call_args.args[0], scored_df):
        assert "json" not in df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_network_inputs_match_feature_vector(assembled):
    def collect_inputs(df):
        return [
            repr(row)
            for row in df.select("id", *shards.network_inputs(df))
            .orderBy("id")
            .collect()
        ]

    assert collect_inputs(assembled) == collect_inputs(
        assembled.select("id", "features")
    )
    replaced_df = assembled.withColumn("features", F.array(F.lit(7.0)))
    assert collect_inputs(replaced_df) == collect_inputs(
        replaced_df.select("id", "features")
    )


@pytest.mark.parametrize("inputs", [9, 200])
@pytest.mark.parametrize(
    "rows, sizes", [(1, [1]), (66, [64, 2]), (2049, [64] * 31 + [65])]
)
def test_iter_batches_yields_each_row_once_in_order(inputs, rows, sizes):
    rng = np.random.default_rng(19)
    shard = shards.Shard(
        0,
        rng.random((rows, 4)),
        np.arange(rows),
        np.zeros(rows),
        rng.integers(3, inputs, rows),
    )
    network = Network.initial((inputs, 5), rng)
    order = rng.permutation(rows)
    features, labels, positions = zip(*training._iter_batches(shard, order, 64, inputs))
    assert list(map(len, labels)) == sizes and (np.concatenate(labels) == order).all()
    logits = np.concatenate(list(map(network.logits, features, positions)))
    np.testing.assert_allclose(
        logits, network.logits(shard.features, shard.positions)[order]
    )


def test_backpropagation_reuses_activation_buffers():
    rng, n_rows = np.random.default_rng(20), 4096
    network = Network.initial((30, 32, 16), rng)
    features = rng.random((n_rows, 30))
    labels = rng.integers(0, 2, n_rows)
    tracemalloc.start()
    try:
        network.gradient(features, labels, 0.1, rng)
        assert tracemalloc.get_traced_memory()[1] < 3.5 * n_rows * (32 + 16) * 8
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("inputs", [9, 200])
def test_gradient_is_independent_of_previous_batches(inputs):
    rng = np.random.default_rng(21)
    network = Network.initial((inputs, 5, 4), rng)
    labels = rng.integers(0, 2, 40)
    batch_a, batch_b = (
        (rng.normal(size=(40, 4)), rng.integers(3, inputs, 40)) for _ in range(2)
    )
    gradients = [
        network.gradient(features, labels, 0.1, np.random.default_rng(0), positions)[1]
        for features, positions in (batch_a, batch_b, batch_a)
    ]
    assert (gradients[0] == gradients[2]).all() and (gradients[0] != gradients[1]).any()
