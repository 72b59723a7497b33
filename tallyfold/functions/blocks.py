"""Blocks: many named features in one ``array<double>`` column.

A customer has over a thousand features. As separate columns they would make every plan slow to analyse and too
large to compile, so they travel as arrays whose names and types sit in the column's metadata, much like an MLlib
vector that may hold nulls. Everything here finds a feature by name, be it a plain column or a member of a block.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import sql
from tallyfold.functions.aggregates import VALUE
from tallyfold.session import create_small_dataframe

SLOT = "slot"
FEATURE_PREFIX = "fe_"


class FeatureLocation(NamedTuple):
    """Where a feature is: at ``index`` of the column ``block``, or in a plain column if ``block`` is None."""

    block: str | None
    index: int
    type: str


def as_block(
    values: Column,
    column: str,
    names: Sequence[str],
    types: Sequence[str] | None = None,
) -> Column:
    """Name the elements of an array. ``types`` are the SQL types they get as plain columns."""
    if len(set(names)) < len(names):
        raise ValueError(f"the features of {column} must have different names")
    return values.alias(
        column,
        metadata={"members": json.dumps(dict(zip(names, types or repeat("double"))))},
    )


def members(rows: DataFrame) -> dict[str, FeatureLocation]:
    """Every plain column and block member of a table, in order."""
    found = {}
    for field in rows.schema:
        if "members" in field.metadata:
            for index, (name, kind) in enumerate(
                json.loads(field.metadata["members"]).items()
            ):
                found[name] = FeatureLocation(field.name, index, kind)
        else:
            found[field.name] = FeatureLocation(None, 0, field.dataType.simpleString())
    return found


def feature_names(rows: DataFrame) -> list[str]:
    """The names of a table's derived features."""
    return [name for name in members(rows) if name.startswith(FEATURE_PREFIX)]


def assemble_features(rows: DataFrame, names: Sequence[str]) -> Column:
    """The named features as one ``array<double>``. Neighbours in a block are copied as one slice."""
    places = members(rows)

    def run_of(numbered: tuple[int, str]) -> tuple[str | None, int]:
        member = places[numbered[1]]
        return member.block, member.index - numbered[0] if member.block else 0

    pieces = []
    for (block, _), numbered in groupby(enumerate(names), run_of):
        run = [name for _, name in numbered]
        if block is None:
            pieces.append(
                f"array({', '.join(f'double({sql.quote_identifier(name)})' for name in run)})"
            )
        else:
            pieces.append(
                f"slice({sql.quote_identifier(block)}, {places[run[0]].index + 1}, {len(run)})"
            )
    if len(pieces) > 1:
        return F.expr(f"concat({', '.join(pieces)})")
    return F.expr(pieces[0] if pieces else sql.array_literal([], "double"))


def to_columns(
    rows: DataFrame,
    names: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the named features, or everything, as plain columns of the given ``types``, or else of their own."""
    places = members(rows)

    def column(name: str) -> str:
        block, index, kind = places[name]
        value = (
            f"{sql.quote_identifier(block)}[{index}]"
            if block
            else sql.quote_identifier(name)
        )
        wanted = (types or {}).get(name, kind)
        return (
            f"cast({value} as {wanted}) as {sql.quote_identifier(name)}"
            if block or wanted != kind
            else value
        )

    return rows.selectExpr(*map(column, places if names is None else names))


def explode_cells(
    rows: DataFrame, values: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per element of a non-empty array: its ``slot`` and its ``value``, null unless finite.

    The outer form stops the optimizer from adding an emptiness filter that would compute the array twice.
    """
    cells = rows.select(*keep, values.alias("_values")).select(
        *keep, F.posexplode_outer("_values").alias(SLOT, VALUE)
    )
    return cells.withColumn(VALUE, F.expr(sql.finite_or_null(VALUE)))


def to_cells(
    rows: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per named feature: its ``slot`` in ``names`` and its ``value``, null unless finite."""
    cells = explode_cells(rows, assemble_features(rows, names), keep)
    return cells if names else cells.limit(0)


def collect_in_slot_order(column: str) -> Column:
    """The aggregate that gathers an entity's cells into an array again, which has one element per slot."""
    return F.sort_array(F.collect_list(F.struct(SLOT, column)))[column]


def lookup_by_slot(
    values: Sequence[str | float | None], element_type: str = "string"
) -> Column:
    """The constant that belongs to a cell's slot, such as the name of its measure."""
    return F.expr(f"{sql.array_literal(values, element_type)}[{SLOT}]")


def map_slots_to_names(
    cells: DataFrame, names: Sequence[str], column: str = "measure"
) -> DataFrame:
    """Replace ``slot`` by the name it stands for. Done last, so that shuffles carry a number instead of text."""
    return cells.withColumn(SLOT, lookup_by_slot(names)).withColumnRenamed(SLOT, column)


def map_all_slots_to_names(
    per_slot: DataFrame, names: Sequence[str], column: str = "measure"
) -> DataFrame:
    """Name the slots of a result with at most one row for each, and give the absent ones a row of nulls."""
    listed = create_small_dataframe(
        per_slot.sparkSession, enumerate(names), f"{SLOT} int, {column} string"
    )
    return listed.join(per_slot, SLOT, "left").drop(SLOT)


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """A batch of equally long arrays as a matrix, with NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a batch of arrays, with null for NaN."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), pa.float64(), from_pandas=True)
    )


def map_matrix(function: Callable[[np.ndarray], np.ndarray], values: Column) -> Column:
    """Apply a row-wise matrix function to Arrow batches of arrays, for the dense algebra that SQL lacks."""

    def apply_to_batch(arrays: pa.Array) -> pa.Array:
        return from_matrix(function(to_matrix(arrays)))

    return F.arrow_udf(apply_to_batch, "array<double>")(values)
