"""Durable training checkpoints that let an interrupted run resume where it left off."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from railshed.sources.folders import exists, publish_json, read_json


class CheckpointLog:
    """Stores one small checkpoint file per round, holding its losses, weights and optimiser moments.

    All other state is derived from these, so replaying them in order restores a run exactly. Runs with a
    different ``run_key`` (different settings or examples) use separate subdirectories of ``checkpoint_dir``.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, run_key: object
    ) -> None:
        self._spark = spark
        self._folder = f"{checkpoint_dir}/{hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]}"

    def result(self, round_no: int, run_round: Callable[[], np.ndarray]) -> np.ndarray:
        """Return a round's checkpointed result if it exists; otherwise call ``run_round`` and save it atomically."""
        path = f"{self._folder}/{round_no:08d}.json"
        if exists(self._spark, path):
            return np.frombuffer(
                base64.b64decode(read_json(self._spark, path)["doubles"]), "<f8"
            )
        round_result = run_round()
        publish_json(
            self._spark,
            path,
            {
                "doubles": base64.b64encode(
                    round_result.astype("<f8").tobytes()
                ).decode()
            },
        )
        return round_result
