"""Data-parallel training of the network by local SGD with periodic averaging.

Each training round is one Spark job. Every shard trains its own replica of the network on shuffled
mini-batches, and the replicas are averaged, weighted by row count (McMahan et al., 2017). Examples
never leave the executors. The same job also evaluates the losses of its starting weights, and can
be shared by several models, such as those for the folds of a cross-validation.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.functions.columns import ColumnOrName
from railshed.model.journal import CheckpointLog
from railshed.model.network import (
    CACHED_ROWS,
    Network,
    Positions,
    densify_inputs,
    unbuffered,
)
from railshed.model.shards import (
    MAX_SHARD_VALUES,
    Shard,
    ShardedDataset,
    network_inputs,
)
from railshed.operators.splits import SEED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture and training hyperparameters.

    The learning rate is multiplied by ``plateau_factor``, down to ``min_learning_rate``, after more
    than ``plateau_patience`` rounds without a relative improvement of ``plateau_gain`` in the training loss
    (or the validation loss, if ``plateau_on_validation`` is set). Training stops early after ``patience`` rounds
    without any improvement in the validation loss. If there are no validation rows, it stops when that many
    rounds have not lowered the training loss by ``converged_gain``.

    ``shards`` is the number of replicas that are trained and averaged. Like the batch size, it affects the learned
    weights. If it is unset, :func:`railshed.model.shards.shuffle_into_shards` derives it from the data size.
    """

    hidden: tuple[int, ...] = (32, 16)
    input_limit: float | None = 4.0
    dropout: float = 0.1
    batch_size: int = 256
    passes_per_round: int = 2
    learning_rate: float = 0.005
    min_learning_rate: float = 1e-5
    plateau_factor: float = 0.1
    plateau_patience: int = 10
    plateau_gain: float = 1e-4
    plateau_on_validation: bool = False
    patience: int = 20
    converged_gain: float = 1e-3
    max_rounds: int = 29_999
    shards: int | None = None
    max_shard_values: int = MAX_SHARD_VALUES
    seed: int = SEED


UNTIL_STALLED = TrainingSettings()
PASS_BY_PASS = TrainingSettings(
    input_limit=None,
    batch_size=64,
    passes_per_round=1,
    learning_rate=0.001,
    plateau_on_validation=True,
)


class RoundRecord(NamedTuple):
    """The mean losses at the end of a training round, and the learning rate it used."""

    round_no: int
    train_loss: float
    validation_loss: float | None
    learning_rate: float


def _iter_batches(
    shard: Shard, row_order: np.ndarray, size: int, num_inputs: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Positions]]:
    """Yield the features, labels and positions of each mini-batch, gathering rows for several batches at a time."""
    # Batch norm needs more than one row, so a trailing single row is merged into the previous batch.
    boundaries = [0, *range(size, len(row_order) - 1, size), len(row_order)]
    for spans in batched(pairwise(boundaries), max(1, CACHED_ROWS // size)):
        offset = spans[0][0]
        indices = row_order[offset : spans[-1][1]]
        features, positions = densify_inputs(
            shard.features[indices], shard.positions[indices], num_inputs
        )
        labels = shard.labels[indices]
        for start, end in spans:
            batch = slice(start - offset, end - offset)
            yield features[batch], labels[batch], (
                None if positions is None else positions[batch]
            )


class _RoundTask(NamedTuple):
    """One training round for one model, to be run on every shard."""

    settings: TrainingSettings
    train_parts: Sequence[int]
    validation_parts: Sequence[int]
    network: Network
    round_no: int
    rate: float

    def run(self, shard: Shard) -> np.ndarray:
        """Evaluate and then train a replica, returning metrics and row-weighted state to be summed across shards."""
        # The shard's features are already soft-clipped, so the replica has no input limit.
        settings = self.settings
        network = Network(self.network.widths, self.network.state)
        train_idx = np.flatnonzero(np.isin(shard.parts, self.train_parts))
        validation_idx = np.flatnonzero(np.isin(shard.parts, self.validation_parts))
        losses = network.losses(shard.features, shard.labels, shard.positions)
        metrics = [
            len(train_idx),
            losses[train_idx].sum(),
            len(validation_idx),
            losses[validation_idx].sum(),
        ]

        rng = np.random.default_rng([settings.seed, self.round_no, shard.number])
        for _ in range(settings.passes_per_round if len(train_idx) else 0):
            order = rng.permutation(train_idx)
            with unbuffered(settings.batch_size):
                for features, labels, positions in _iter_batches(
                    shard, order, settings.batch_size, network.widths[0]
                ):
                    _, gradient = network.gradient(
                        features, labels, settings.dropout, rng, positions
                    )
                    network.adam_step(gradient, self.rate)
        return np.concatenate([metrics, network.state * len(train_idx)])


def _run_round_tasks(assignments: Sequence[_RoundTask], shard: Shard) -> np.ndarray:
    return np.concatenate([task.run(shard) for task in assignments])


class TrainingState:
    """Training progress for one model. ``best`` holds the best network so far, which is the one to use."""

    def __init__(self, first_task: _RoundTask, must_validate: bool) -> None:
        self.settings = first_task.settings
        self._must_validate = must_validate
        self._last_rate = first_task.rate
        self.next = first_task
        self.best = first_task.network
        self.best_round = 0
        self.best_loss = math.inf
        self.history: list[RoundRecord] = []
        self._plateau_loss = math.inf
        self._plateau_rounds = 0

    @property
    def finished(self) -> bool:
        """Whether early stopping has triggered or ``max_rounds`` has been reached."""
        last_round = min(
            self.settings.max_rounds, self.best_round + self.settings.patience
        )
        return len(self.history) >= last_round

    def advance(self, sums: np.ndarray) -> None:
        """Update the state from a job's sums, which hold the previous round's losses and the new round's weights."""
        completed = self.next
        train_rows, train_sum, validation_rows, validation_sum = sums[:4].tolist()
        if not train_rows or (self._must_validate and not validation_rows):
            raise ValueError("There are no rows to train on, or none to validate on")
        if not np.isfinite(sums).all():
            raise ValueError(
                "The loss is not finite; check the features for infinite values"
            )

        settings, rate = self.settings, completed.rate
        if completed.round_no > 1:
            train_loss = train_sum / train_rows
            validation_loss = (
                validation_sum / validation_rows if validation_rows else None
            )
            self.history.append(
                RoundRecord(
                    completed.round_no - 1, train_loss, validation_loss, self._last_rate
                )
            )
            log.info("%s", self.history[-1])

            loss, min_delta = (
                (validation_loss, 0)
                if validation_rows
                else (train_loss, settings.converged_gain)
            )
            if loss < self.best_loss - min_delta:
                self.best, self.best_round, self.best_loss = (
                    completed.network,
                    len(self.history),
                    loss,
                )
            if self._has_stalled(
                loss if settings.plateau_on_validation else train_loss
            ):
                # This round ran before the plateau was detected. It is kept, and the lower rate applies from the next.
                rate = max(
                    rate * settings.plateau_factor,
                    min(rate, settings.min_learning_rate),
                )
        self._last_rate = completed.rate
        averaged = completed.network.with_state(sums[4:] / train_rows)
        self.next = completed._replace(
            network=averaged, round_no=completed.round_no + 1, rate=rate
        )

    def _has_stalled(self, loss: float) -> bool:
        if loss < self._plateau_loss * (1 - self.settings.plateau_gain):
            self._plateau_loss, self._plateau_rounds = loss, 0
            return False
        self._plateau_rounds += 1
        return self._plateau_rounds % (self.settings.plateau_patience + 1) == 0

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per round, with ``is_best`` marking the round that produced the best network."""
        rounds = pa.Table.from_pylist([record._asdict() for record in self.history])
        schema = "round_no int, train_loss double, validation_loss double, learning_rate double"
        return spark.createDataFrame(rounds, schema).withColumn(
            "is_best", F.col("round_no") == self.best_round
        )


def train_networks(
    examples: DataFrame,
    part: ColumnOrName,
    splits: Sequence[tuple[Sequence[int], Sequence[int]]],
    settings: TrainingSettings,
    key: str = "station_id",
    must_validate: bool = False,
    progress_dir: str | None = None,
) -> list[TrainingState]:
    """Train one network per split, given as a pair of training and validation ``part`` numbers.

    If ``progress_dir`` is set, every round is checkpointed there. A rerun with the same examples and settings
    skips completed rounds and produces exactly the same history and networks as an uninterrupted run.
    """
    first_row = examples.select(network_inputs(examples)).first()
    if first_row is None:
        raise ValueError("There are no rows to train on")
    widths = (first_row.inputs, *settings.hidden)
    network = Network.initial(
        widths, np.random.default_rng(settings.seed), settings.input_limit
    )
    states = [
        TrainingState(
            _RoundTask(
                settings, *split, network, round_no=1, rate=settings.learning_rate
            ),
            must_validate,
        )
        for split in splits
    ]
    sharding_args = (settings.seed, settings.max_shard_values, settings.shards)
    with ShardedDataset(
        examples, part, key, *sharding_args, settings.input_limit
    ) as shards:
        checkpoints = None
        if progress_dir is not None:
            checkpoints = CheckpointLog(
                examples.sparkSession,
                progress_dir,
                (settings, splits, widths, shards.checksum()),
            )
        while active := [state for state in states if not state.finished]:
            run_round = partial(
                shards.total,
                partial(_run_round_tasks, [state.next for state in active]),
            )
            sums = (
                run_round()
                if checkpoints is None
                else checkpoints.result(active[0].next.round_no, run_round)
            )
            for state, model_sums in zip(active, np.split(sums, len(active))):
                state.advance(model_sums)
    return states


def train_early_stopping(
    prepared: DataFrame,
    settings: TrainingSettings = UNTIL_STALLED,
    must_validate: bool = True,
    progress_dir: str | None = None,
) -> TrainingState:
    """Train on the "train" split until the loss on the "validation" split stops improving.

    Unless the settings specify otherwise, validation rows are used only for early stopping and for selecting
    the best network. Test rows are not read.
    """
    examples = prepared.filter("split IN ('train', 'validation')")
    is_validation = (F.col("split") == "validation").cast("int")
    options = {"must_validate": must_validate, "progress_dir": progress_dir}
    (state,) = train_networks(
        examples, is_validation, [([0], [1])], settings, **options
    )
    return state


def train_classifier(
    prepared: DataFrame,
    settings: TrainingSettings = UNTIL_STALLED,
    progress_dir: str | None = None,
) -> Network:
    """Return the best network from :func:`train_early_stopping`. Without validation rows, train to convergence."""
    return train_early_stopping(
        prepared, settings, must_validate=False, progress_dir=progress_dir
    ).best
