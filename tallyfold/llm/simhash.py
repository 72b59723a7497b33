"""SimHash near-duplicate detection, using a grid range join on per-segment bit counts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. The Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints, and equals the number of bits that differ
when the coordinates are unary-encoded. The unary bits are assigned round-robin to bands. Two points within distance d
differ in at most d bands, so they share a cell in the grid that masks out those bands. One equi-join over all such
grids therefore finds every close pair. Candidates are pruned by Manhattan distance, then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.sql import array_literal
from tallyfold.llm.batches import make_batch_udf, limit_arrow_batch_size, list_lengths
from tallyfold.llm.components import connected_components, find_local_roots
from tallyfold.llm.expressions import document_key, pack, unpack, sanitize_text
from tallyfold.llm.salting import (
    join_salted_groups,
    aggregate_salted,
    with_group_min,
    with_salt,
)
from tallyfold.operators.joins import shuffle_join
from tallyfold.operators.ordering import top_n_per_group
from tallyfold.session import materialize

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
# Shuffling a point into one more grid costs about as much as this many pairwise comparisons.
_COMPARISONS_PER_COPY = 16


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: fingerprints of ``shingle_words``-word shingles match within Hamming distance ``max_distance``.

    ``segments`` only affects performance: more segments give a tighter lower bound and sparser cells.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 32

    def __post_init__(self):
        if (
            self.segments not in (2, 4, 8, 16, 32)
            or self.shingle_words < 1
            or not 0 <= self.max_distance <= 16
        ):
            raise ValueError(
                "need 2, 4, 8, 16 or 32 segments, a word per shingle, and a distance from 0 to 16"
            )


def near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null texts and texts without words have fingerprint 0 and are matched as usual. Rows with null or duplicate ids are
    matched by text; ``component_id`` is null only if all ids in the component are. Empty input gives empty output.
    """
    hashed_docs, points = _cluster_fingerprints(docs, settings, id_col, text_col)
    labeled_points = with_group_min(points, "component", "first", "leader").select(
        "fingerprint", "salts", "leader"
    )
    return join_salted_groups(hashed_docs, labeled_points, "fingerprint").select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, choosing one with the smallest id."""
    _, points = _cluster_fingerprints(docs, settings, id_col, text_col)
    canonical_keys = (
        points.groupBy("component").agg(F.min("first").alias("key")).select("key")
    )
    keyed_df = pack(docs, key=document_key(id_col, sanitize_text(text_col)))
    deduped_df = top_n_per_group(
        keyed_df, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return unpack(shuffle_join(deduped_df, canonical_keys, "key"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of UTF-8 text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, repeated shingles count each time, and a text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def link_fingerprints(points: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that give the same components as all matching pairs."""
    limit_arrow_batch_size(points.sparkSession)
    grid_mask = F.explode(
        F.expr(array_literal(build_grid_masks(points.count(), settings), "bigint"))
    )
    encoded_df = points.select(
        "fingerprint", _unary_counts(settings.segments).alias("counts")
    ).withColumn("walls", grid_mask)
    cell = F.xxhash64("walls", F.col("counts").bitwiseAND(F.col("walls")))
    cell_points = with_salt(
        encoded_df.select("fingerprint", cell.alias("cell")), "fingerprint"
    )
    shared_cells = aggregate_salted(
        cell_points, "cell", F.count("*").alias("points")
    ).filter("points > 1")
    tiles = _build_tiles(
        join_salted_groups(cell_points, shared_cells, "cell"), settings.segments
    )
    return tiles.mapInArrow(
        partial(_link_tiles, settings.max_distance), "fingerprint long, root long"
    )


def build_grid_masks(num_points: int, settings: SimHash) -> list[int]:
    """Return each grid's bit mask over the unary encoding. Larger inputs get more, finer grids to keep cells small."""
    distance = settings.max_distance
    width = _BITS // settings.segments
    collision_prob = (comb(2 * width, width) / 4**width) ** settings.segments

    def estimate_cost(num_bands: int) -> float:
        return comb(num_bands, distance) * (
            _COMPARISONS_PER_COPY
            + num_points * collision_prob ** (1 - distance / num_bands)
        )

    num_bands = min(range(distance + 3, distance + 12), key=estimate_cost)
    masks = [
        sum(1 << bit for bit in range(_BITS) if bit % num_bands not in excluded_bands)
        for excluded_bands in combinations(range(num_bands), distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _cluster_fingerprints(
    docs: DataFrame, settings: SimHash, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each distinct fingerprint with its ``first`` key and ``component``."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, settings.shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    text = sanitize_text(text_col)
    fingerprints = make_batch_udf(docs.sparkSession, lambda: fingerprint_batch, "long")(
        text.cast("binary")
    )
    hashed_docs = docs.select(
        document_key(id_col, text).alias("key"), fingerprints.alias("fingerprint")
    )
    hashed_docs = materialize(with_salt(hashed_docs, F.monotonically_increasing_id()))
    points = materialize(
        aggregate_salted(hashed_docs, "fingerprint", F.min("key").alias("first"))
    )
    components = connected_components(
        link_fingerprints(points, settings)
    ).withColumnRenamed("node", "fingerprint")
    points = shuffle_join(points, components, "fingerprint", "left")
    return hashed_docs, points.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _unary_counts(num_segments: int) -> Column:
    """Replace each fingerprint segment with the unary encoding of its popcount.

    Bit k of a segment is set if its count exceeds k, so Manhattan distance is the popcount of a single ``xor``.
    """
    width = _BITS // num_segments
    counts = {
        offset: f"bit_count(fingerprint & shiftleft({2**width - 1}L, {offset}))"
        for offset in range(0, _BITS, width)
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
            for offset, count in counts.items()
        )
    )


def _build_tiles(cell_points: DataFrame, num_segments: int) -> DataFrame:
    """Group points into tiles for pairwise comparison. A tile is a whole cell, or a pair of blocks from a large cell.

    Both the number and the size of the blocks grow only with the square root of the cell size.
    """
    num_blocks = F.ceil(F.sqrt("points") / 8)
    block_id = F.pmod(F.xxhash64("cell", "fingerprint"), num_blocks)
    paired_blocks = F.when(num_blocks == 1, F.array(block_id)).otherwise(
        F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block_id)
    )
    paired_df = cell_points.select(
        "cell",
        "fingerprint",
        block_id.alias("own"),
        F.explode(paired_blocks).alias("partner"),
    )
    encoded_df = paired_df.withColumn("counts", _unary_counts(num_segments))
    tiles = encoded_df.groupBy(
        "cell", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return tiles.agg(
        F.collect_list(F.struct("fingerprint", "counts")).alias("members")
    ).select("members")


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare points within each tile of a batch, one offset at a time, and yield a spanning forest of the matches."""
    for batch in batches:
        members, sizes = batch["members"].flatten(), list_lengths(batch["members"])
        bits, counts = (field.to_numpy().view(np.uint64) for field in members.flatten())
        unique_fingerprints, node_ids = np.unique(
            bits.view(np.int64), return_inverse=True
        )
        tile_end = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(unique_fingerprints))
        active, offset = np.arange(len(bits)), 1
        while len(active := active[active + offset < tile_end[active]]):
            candidates = active[
                np.bitwise_count(counts[active] ^ counts[active + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            if len(matches):
                roots = find_local_roots(
                    len(roots),
                    roots[node_ids[matches]],
                    roots[node_ids[matches + offset]],
                )[roots]
            offset += 1
        is_non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {
                "fingerprint": unique_fingerprints[is_non_root],
                "root": unique_fingerprints[roots[is_non_root]],
            }
        )
