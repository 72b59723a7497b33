import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyfold.llm import queries, simhash
from tests.compare import create_dataframe, run_duckdb_query, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b C a B c a b c",
        pytest.param(generate_text(0, 70_000), id="long"),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(
        (text or "").encode(), 3
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("points", [1, 10**8, 10**11])
def test_any_three_bits_are_excluded_by_at_least_one_mask(points):
    masks = simhash.build_grid_masks(points, simhash.SimHash())
    for bit_positions in combinations(range(64), 3):
        flipped_bits = sum(1 << bit for bit in bit_positions)
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(
    "settings", [simhash.SimHash(), simhash.SimHash(max_distance=2, segments=4)]
)
def test_fingerprint_connected_components_match_brute_force(spark, settings):
    rng = random.Random(1)
    fingerprints = {rng.getrandbits(64) - 2**63 for _ in range(40)} | {0, -1}
    for _ in range(250):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.add(
            ((rng.choice(sorted(fingerprints)) + 2**63) ^ flipped_bits) - 2**63
        )
    # Under some masks these fingerprints form an oversized bucket, which triggers blockwise comparison.
    fingerprints |= {
        0x1234 ^ sum(rng.getrandbits(1) << bit for bit in range(0, 60, 3))
        for _ in range(300)
    }
    edges_df = simhash.link_fingerprints(
        create_dataframe(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        settings,
    )
    edges = set(edges_df.collect())
    expected = reference_connected_components(
        sorted(fingerprints),
        lambda a, b: reference_hamming_distance(a, b) <= settings.max_distance,
    )
    assert (
        reference_connected_components(
            sorted(fingerprints), lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )
    assert 40 < len(set(expected.values())) < len(fingerprints) - 80


def test_handles_nulls_duplicate_ids_and_blank_text(spark):
    original = generate_text(2, 3000)
    other = generate_text(3, 60)
    rows = [
        (7, original),
        (7, original),
        (9, original.upper()),
        (None, original + " More."),
        (None, other),
    ]
    rows += [(4, None), (3, ""), (5, " \n")]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    actual = simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
    expected = [(7, 7), (7, 7), (9, 7), (None, 7), (None, None), (4, 3), (3, 3), (5, 3)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        (3, ""),
        (7, original),
        (None, other),
    ]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_all_pairs_comparison(spark, data_dir):
    docs = run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
    fingerprints = dict(zip(docs.doc_id, map(reference_fingerprint, docs.text)))
    component_ids = reference_connected_components(
        list(fingerprints),
        lambda a, b: reference_hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )
    expected = {
        doc_id: (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    }
    assert (
        collect_by_key(queries.simhash_duplicates(spark, data_dir), "doc_id")
        == expected
    )
