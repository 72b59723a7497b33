"""Base classes that let plain dataclasses serve as ``pyspark.ml`` pipeline stages."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

_CELLS_PER_TASK = 2_000_000


class Stage(Estimator):
    """An estimator whose dataclass fields are its parameters."""

    def __post_init__(self) -> None:
        super().__init__()


class FittedStage(Model):
    """A fitted model that transforms any input without refitting. Its fields hold all its state and are persisted."""

    def __post_init__(self) -> None:
        super().__init__()


def coalesce_for_training(df: DataFrame, num_cells: int) -> DataFrame:
    """Coalesce small partitions to reduce task overhead during iterative training."""
    return df.coalesce(max(2, math.ceil(num_cells / _CELLS_PER_TASK)))
