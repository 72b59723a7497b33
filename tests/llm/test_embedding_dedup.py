import math

import numpy as np
import pytest

from tallyfold.llm import embedding_dedup, queries
from tests.compare import create_dataframe, run_duckdb_query, collect_by_key
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_pairwise_dedup(ids, vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    roots = reference_connected_components(
        ids, lambda a, b: adjacency[index_by_id[a], index_by_id[b]]
    )
    return {
        vec_id: (
            vec_id,
            adjacency[index_by_id[vec_id]].sum(),
            roots[vec_id],
            roots[vec_id] == vec_id,
        )
        for vec_id in ids
    }


def generate_clustered_vectors(count, dim):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(count // 4, dim)) * 0.7 ** np.arange(dim)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    assigned_centroids = centroids[
        np.maximum(rng.integers(-count // 8, len(centroids), count), 0)
    ]
    rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    return (
        assigned_centroids + rng.normal(size=(count, dim)) * 0.14 / dim**0.5
    ) @ rotation


@pytest.mark.parametrize("block_tiles", [1, 5])
def test_small_tiles_find_all_duplicate_pairs(spark, as_if_huge, block_tiles):
    vectors = generate_clustered_vectors(600, 20)
    labels = np.arange(600) % 5 // 4
    ids = np.random.default_rng(1).permutation(600).tolist()
    embeddings_df = create_dataframe(
        spark, EMBEDDING_SCHEMA, zip(ids, vectors.tolist(), labels.tolist())
    )
    result_df = embedding_dedup.find_near_duplicates(
        embeddings_df, tile_rows=8, block_tiles=block_tiles
    )
    assert collect_by_key(result_df, "vec_id") == reference_pairwise_dedup(
        ids, vectors, labels
    )


def test_principal_axes_are_sorted_by_descending_variance(spark):
    vectors = generate_clustered_vectors(200, 12)
    axes = embedding_dedup.compute_principal_axes(
        create_dataframe(
            spark, "vector array<double>", [(row,) for row in vectors.tolist()]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    np.testing.assert_allclose(
        np.cov((unit_vectors @ axes).T),
        np.diag(np.linalg.eigvalsh(np.cov(unit_vectors.T))[::-1]),
        atol=1e-12,
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 1),
        (203, [1.0, 2.0, 0.0], 0),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (5, [1.0, 2.0], 0),
        (5, [1.0, 2.0], 0),
        (None, [1e300, 2e300], 0),
        (6, [1e-300, 2e-300], 0),
    ]
    rows += [(8, [3.0], 0), (7, [0.5], 0)]
    expected_duplicates = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (6, 3, 5, False),
    ]
    expected_duplicates += [(8, 1, 7, False), (7, 1, 7, True)]
    actual = embedding_dedup.find_near_duplicates(
        with_conflicting_columns(create_dataframe(spark, EMBEDDING_SCHEMA, rows))
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected_singletons + expected_duplicates, key=str
    )


def test_empty_table(spark):
    assert (
        embedding_dedup.find_near_duplicates(
            create_dataframe(spark, EMBEDDING_SCHEMA, []), label_col=None
        ).collect()
        == []
    )


def test_report_matches_pairwise_reference(spark, data_dir):
    embeddings = run_duckdb_query(data_dir, "SELECT * FROM embeddings")
    expected = reference_pairwise_dedup(
        embeddings.vec_id.tolist(),
        np.stack(embeddings.embedding).astype(float),
        embeddings.label.to_numpy(),
    )
    assert (
        collect_by_key(queries.embedding_duplicates(spark, data_dir), "vec_id")
        == expected
    )
