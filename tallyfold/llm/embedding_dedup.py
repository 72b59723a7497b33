"""Near-duplicate embedding detection using exact, PCA-ordered tiled comparison.

Identical vectors are deduplicated, then sorted along the leading principal axes and split into blocks (the unit of
shuffling) and tiles (the unit of matrix multiplication). Unit vectors with cosine similarity t lie within
``sqrt(2 - 2t)`` of each other, so blocks and tiles are only paired if their bounding boxes are within that distance.
Each task accumulates the dot products of two tiles over the axes in order of decreasing variance. The contribution of
the remaining axes is bounded by the product of the two suffix norms, so a vector is pruned as soon as none of its
candidate pairs can reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.batches import make_batch_udf, limit_arrow_batch_size, list_lengths
from tallyfold.llm.components import connected_components, find_local_roots
from tallyfold.llm.expressions import quoted_col
from tallyfold.llm.salting import (
    join_salted_groups,
    aggregate_salted,
    with_group_min,
    with_salt,
)
from tallyfold.operators.joins import shuffle_join
from tallyfold.operators.ordering import with_row_numbers
from tallyfold.session import materialize

_BOUNDING_BOX_DIMS = 3
# Checking the bounds costs about as much as computing dot products over this many dimensions.
_LEADING_DIMS = 16
# Relax the bounds well beyond floating-point error so that only the final cosine similarity determines a match.
_TOLERANCE = 1e-9
_BLOCKING_KEYS = ["label", "width"]
_MAX_BLOCK_VALUES = 1 << 21


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    tile_rows: int = 512,
    block_tiles: int = 16,
) -> DataFrame:
    """Link vectors of the same label and dimension whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with the ID, ``n_links`` (the number of other rows it links to), ``component_id``
    (the smallest ID in its connected component) and ``kept`` (whether that ID is its own). Null, empty and zero
    vectors, vectors with null or non-finite elements, and rows with a null label are never linked. Duplicate rows link
    to each other. Rows with a null ID are linked normally but never kept. Empty input produces empty output. If
    ``label_col`` is None, vectors are compared regardless of label.

    ``tile_rows`` and ``block_tiles`` only affect performance. A block has ``block_tiles`` tiles, or fewer for very
    high-dimensional vectors.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit_arrow_batch_size(embeddings.sparkSession)
    keyed_df = _with_vector_key(embeddings, id_col, vector_col, label_col)
    valid_df = keyed_df.filter("key is not null")
    axes = embeddings.sparkSession.sparkContext.broadcast(
        compute_principal_axes(valid_df.select("vector"))
    )
    radius = math.sqrt(2 - 2 * threshold + _TOLERANCE)
    points = _index_distinct_vectors(valid_df, axes, radius)
    block_id = F.expr(
        f"node div least({tile_rows * block_tiles}, 1 + {_MAX_BLOCK_VALUES} div width)"
    )
    link_partition = partial(_link_blocks, axes, threshold, tile_rows)
    block_pairs = _candidate_block_pairs(points.withColumn("block", block_id), radius)
    matches = materialize(
        block_pairs.mapInArrow(link_partition, "node long, root long, links long")
    )

    nodes = points.select("node", "key", "salts", "copies", "first_id")
    nodes = shuffle_join(
        nodes,
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    nodes = shuffle_join(
        nodes, connected_components(matches.select("node", "root")), "node", "left"
    )
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    nodes = with_group_min(nodes, "component", "first_id", "leader")
    component_id = F.coalesce("leader", "id")
    return join_salted_groups(
        keyed_df.select("id", "key", "salt"), nodes, "key", "left"
    ).select(
        F.col("id").alias(id_col),
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Run PCA on the unit vectors of the most common dimension. Return the axes as columns, by decreasing variance."""
    most_common = (
        vectors.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        return np.empty((0, 0))
    dim = most_common.width

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_l2_normalize(_to_scaled_matrix(batch["vector"])), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    partial_moments = vectors.filter(F.size("vector") == dim).mapInArrow(
        accumulate_moments, "cell long, moment double"
    )
    flat_indices, values = (
        partial_moments.groupBy("cell").sum("moment").toArrow().columns
    )
    lower_triangle = np.bincount(
        flat_indices.to_numpy(), values.to_numpy(), (dim + 1) ** 2
    ).reshape(dim + 1, -1)
    lower_triangle /= lower_triangle[-1, -1]
    covariance = lower_triangle[:-1, :-1] - np.outer(
        lower_triangle[-1, :-1], lower_triangle[-1, :-1]
    )
    return np.linalg.eigh(covariance, UPLO="L")[1][:, ::-1].copy()


class Tile:
    """A contiguous slice of a task's vectors, starting at index ``first``."""

    def __init__(self, first: int, vectors: pa.Array, axes: np.ndarray):
        self.first = first
        self.vectors = _to_scaled_matrix(vectors)
        self.rotated = _project_onto_axes(self.vectors, axes)
        self.low, self.high = self.rotated.min(axis=0), self.rotated.max(axis=0)

    def may_reach(self, other: Tile, threshold: float) -> bool:
        gaps = np.maximum(self.low - other.high, other.low - self.high).clip(0)
        return 1 - gaps @ gaps / 2 >= threshold - _TOLERANCE


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each tile's unpruned vectors and a boolean matrix marking the linked pairs.

    When a tile is compared with itself, each pair is reported once.
    """
    left_vecs = left.rotated
    right_vecs = right.rotated
    rows = np.arange(len(left_vecs))
    cols = np.arange(len(right_vecs))
    products = np.zeros((len(left_vecs), len(right_vecs)))
    if left is right:
        products[np.tri(len(left_vecs), dtype=bool)] = -np.inf
    start, stop = 0, _LEADING_DIMS
    while start < left_vecs.shape[1] and len(rows):
        products += left_vecs[rows, start:stop] @ right_vecs[cols, start:stop].T
        upper_bound = np.outer(
            np.linalg.norm(left_vecs[rows, stop:], axis=1),
            np.linalg.norm(right_vecs[cols, stop:], axis=1),
        )
        upper_bound += products
        is_candidate = upper_bound >= threshold - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        cols = cols[col_mask]
        products = products[row_mask].compress(col_mask, 1)
        start, stop = stop, 2 * stop
    left_vecs = left.vectors[rows]
    right_vecs = right.vectors[cols]
    cosines = (
        left_vecs
        @ right_vecs.T
        / np.sqrt(
            np.outer(
                (left_vecs * left_vecs).sum(axis=1),
                (right_vecs * right_vecs).sum(axis=1),
            )
        )
    )
    return (
        left.first + rows,
        right.first + cols,
        (cosines >= threshold) & np.isfinite(products),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two so that squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize vectors and project them onto ``axes`` if the dimensions match. Results are exact either way."""
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    )


def _with_vector_key(
    embeddings: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Add a salt and a ``key``: a 128-bit hash of the label and vector, or null for rows that cannot be linked."""
    vector = quoted_col(vector_col)
    label = quoted_col(label_col) if label_col else F.lit(0)
    is_valid = (
        label.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    key = F.when(
        is_valid,
        F.struct(
            F.xxhash64(label, vector).alias("high"),
            F.xxhash64(vector, label).alias("low"),
        ),
    )
    keyed_df = embeddings.select(
        quoted_col(id_col).alias("id"),
        label.alias("label"),
        vector.alias("vector"),
        key.alias("key"),
    )
    return with_salt(keyed_df, "id")


def _index_distinct_vectors(
    valid_df: DataFrame, axes: Broadcast, radius: float
) -> DataFrame:
    """Deduplicate vectors and assign ``node`` IDs, ordered by first-axis bucket (``strip``), then the next two axes."""

    def project_leading_dims(vectors: pa.Array) -> pa.Array:
        dims = list_lengths(vectors)
        coords = np.zeros((len(vectors), _BOUNDING_BOX_DIMS))
        for dim in np.unique(dims):
            mask = dims == dim
            coords[mask, :dim] = _project_onto_axes(
                _to_scaled_matrix(vectors.filter(mask)), axes.value
            )[:, :_BOUNDING_BOX_DIMS]
        return pa.ListArray.from_arrays(
            np.arange(len(coords) + 1) * _BOUNDING_BOX_DIMS, coords.ravel()
        )

    first_values = (F.first(name).alias(name) for name in ("label", "vector"))
    points = aggregate_salted(
        valid_df,
        "key",
        *first_values,
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    points = points.withColumn(
        "lead",
        make_batch_udf(
            valid_df.sparkSession, lambda: project_leading_dims, "array<double>"
        )("vector"),
    )
    points = points.withColumns(
        {"width": F.size("vector"), "strip": F.floor(F.col("lead")[0] / radius)}
    )
    sort_keys = [
        *_BLOCKING_KEYS,
        "strip",
        F.floor(F.col("lead")[1] / radius),
        F.col("lead")[2],
        "key",
    ]
    return with_row_numbers(points, [], sort_keys, "node")


def _candidate_block_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Pair blocks whose bounding boxes are within ``radius``, returning one bounded-size row of members per pair."""
    block_keys = [*_BLOCKING_KEYS, "block"]
    partner_keys = [*_BLOCKING_KEYS, "partner"]
    bounds = [
        F.expr(f"struct(min(lead[{axis}]) as low, max(lead[{axis}]) as high)")
        for axis in range(_BOUNDING_BOX_DIMS)
    ]
    boxes = points.groupBy(block_keys).agg(
        F.array(*bounds).alias("box"), F.max("strip").alias("strip")
    )
    # Candidate blocks end in this block's last strip or the next, except for one that may extend further. The window
    # only processes one row per block.
    strip_window = (
        Window.partitionBy(_BLOCKING_KEYS)
        .orderBy("strip")
        .rangeBetween(Window.unboundedPreceding, 1)
    )
    partner_ranges = boxes.withColumn(
        "last", F.max("block").over(strip_window) + 1
    ).repartition(*block_keys)
    candidates = partner_ranges.select(
        *block_keys, "box", F.explode(F.sequence("block", "last")).alias("partner")
    )
    candidates = shuffle_join(
        candidates, boxes.drop("strip").toDF(*partner_keys, "partner_box"), partner_keys
    )
    gaps = F.zip_with(
        "box",
        "partner_box",
        lambda a, b: F.greatest(a.low - b.high, b.low - a.high, F.lit(0.0)),
    )
    pairs = candidates.filter(
        F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap) <= radius**2
    )

    members = F.sort_array(F.collect_list(F.struct("node", "copies", "vector")))
    blocks = points.groupBy(block_keys).agg(members.alias("members"))
    joined = shuffle_join(
        shuffle_join(pairs.select(*block_keys, "partner"), blocks, block_keys),
        blocks.toDF(*partner_keys, "others"),
        partner_keys,
    )
    return joined.select(
        "members",
        F.when(F.col("block") != F.col("partner"), F.col("others")).alias("others"),
    )


def _link_blocks(
    axes: Broadcast, threshold: float, tile_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield the local root and linked row count of every linked node."""

    def build_tiles(block: pa.ListScalar, first: int = 0) -> list[Tile]:
        vectors = block.values.field("vector")
        offsets = range(0, len(block), tile_rows)
        return [
            Tile(first + offset, vectors.slice(offset, tile_rows), axes.value)
            for offset in offsets
        ]

    for batch in batches:
        for left, right in zip(batch["members"], batch["others"]):
            if right.is_valid:
                points = pa.concat_arrays([left.values, right.values])
                yield _link_tiles(
                    points,
                    product(build_tiles(left), build_tiles(right, len(left))),
                    threshold,
                )
            else:
                yield _link_tiles(
                    left.values,
                    combinations_with_replacement(build_tiles(left), 2),
                    threshold,
                )


def _link_tiles(
    points: pa.Array, tile_pairs: Iterable[tuple[Tile, Tile]], threshold: float
) -> pa.RecordBatch:
    """Compute link counts and roots, updating them after each tile pair so that dense clusters need no extra memory."""
    nodes = points.field("node").to_numpy()
    row_counts = points.field("copies").to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in tile_pairs:
        if left.may_reach(right, threshold):
            rows, cols, is_linked = find_similar_pairs(left, right, threshold)
            link_counts[rows] += is_linked @ row_counts[cols]
            link_counts[cols] += row_counts[rows] @ is_linked
            left_idx, right_idx = np.nonzero(
                is_linked & np.not_equal.outer(roots[rows], roots[cols])
            )
            if len(left_idx):
                roots = find_local_roots(
                    len(roots), roots[rows[left_idx]], roots[cols[right_idx]]
                )[roots]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
