"""Chunked Python aggregations over histories of arbitrary length."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.blocks import from_matrix, to_matrix

State = TypeVar("State")


@dataclass(frozen=True)
class ChunkedFunction(Generic[State]):
    """A Python aggregate function that never needs a full history in one task.

    ``step`` reduces a chunk of consecutive rows (a matrix with one column per measure, NaN for missing) to a small state.
    ``merge`` combines the states of two adjacent chunks, the earlier one first. ``finish`` converts the state of the
    full history to one value per measure, or NaN if there is no result.
    """

    step: Callable[[np.ndarray], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], np.ndarray] = np.asarray


def run_chunked(
    numbered_df: DataFrame,
    key: str,
    functions: Sequence[ChunkedFunction],
    max_history_rows: int,
    chunk_rows: int,
) -> DataFrame:
    """Aggregate each key's ``values`` in ``place`` order into a ``results`` array, ordered by function, then measure.

    Chunks of ``chunk_rows`` rows are reduced to partial states. These are merged ``chunk_rows`` at a time, until even
    a history of ``max_history_rows`` rows has a single state.
    """

    def aggregate_chunks(chunks: pa.Array) -> pa.Array:
        matrices = (to_matrix(chunk.values) for chunk in chunks)
        cleaned = (np.where(np.isfinite(matrix), matrix, np.nan) for matrix in matrices)
        return pa.array(
            [
                pickle.dumps([func.step(matrix) for func in functions])
                for matrix in cleaned
            ],
            pa.binary(),
        )

    def merge_states(state_groups: pa.Array) -> pa.Array:
        def merge_group(pickled_states: list[bytes]) -> bytes:
            by_function = zip(functions, zip(*map(pickle.loads, pickled_states)))
            return pickle.dumps(
                [reduce(func.merge, states) for func, states in by_function]
            )

        return pa.array(map(merge_group, state_groups.to_pylist()), pa.binary())

    def finalize_states(pickled_states: pa.Array) -> pa.Array:
        history_states = map(pickle.loads, pickled_states.to_pylist())
        results = [
            [func.finish(state) for func, state in zip(functions, states)]
            for states in history_states
        ]
        return from_matrix(np.array(results, float).reshape(len(results), -1))

    def reduce_by_chunk(
        df: DataFrame, reducer: Callable[[pa.Array], pa.Array]
    ) -> DataFrame:
        ordered_values = F.sort_array(F.collect_list(F.struct("place", "values")))[
            "values"
        ]
        chunks = df.groupBy(
            key, F.expr(f"(place - 1) div {chunk_rows} + 1").alias("chunk")
        )
        return chunks.agg(F.arrow_udf(reducer, "binary")(ordered_values)).toDF(
            key, "place", "values"
        )

    if chunk_rows < 2:
        raise ValueError("a chunk must hold at least two rows")
    states_df = reduce_by_chunk(numbered_df, aggregate_chunks)
    rows_per_state = chunk_rows
    while rows_per_state < max_history_rows:
        states_df = reduce_by_chunk(states_df, merge_states)
        rows_per_state = rows_per_state * chunk_rows
    return states_df.select(
        key, F.arrow_udf(finalize_states, "array<double>")("values").alias("results")
    )
