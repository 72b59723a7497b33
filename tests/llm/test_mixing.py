import math
import random
from collections import Counter

import pytest

from tallyfold.llm import mixing, queries
from tests.compare import create_dataframe, run_duckdb_query
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    with_conflicting_columns,
    split_words,
)


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped_targets
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_standard_mix(rows):
    """Assert that ``(source, text, size, source_size, target, copies)`` rows meet the standard mix targets."""
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, text, size, _, _, copies in rows:
        assert size == len(split_words(text))
        sizes[source], sampled_sizes[source] = (
            sizes[source] + size,
            sampled_sizes[source] + size * copies,
        )
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_mix_targets(sizes)
    for source, _, _, source_size, target, copies in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        expected_copies = target / max(source_size, 1)
        assert (
            math.floor(expected_copies) <= copies <= min(math.ceil(expected_copies), 2)
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Zed", "～", "😀", "", None]
    rows = [
        (n, "w " * rng.randint(1, 30), None, rng.choice(sources), None)
        for n in range(900)
    ]
    rows += [
        (None, None, None, "wordless", None),
        (None, "", None, "hot", None),
        (-1, "w " * 2_000, None, "Zed", None),
    ]
    return rows + rows[:20] + [rows[0]] * 50


def test_edge_case_rows_meet_targets_regardless_of_order_and_partitioning(
    spark, spark_as_if_huge, odd_rows
):
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, odd_rows)
    )
    planned_df = mixing.plan_copies(
        docs_df.withColumn("original", docs_df.text), queries.STANDARD_MIX
    )
    rows = planned_df.select(
        "source", "original", "size", "source_size", "target", "copies", "doc_id"
    ).collect()
    assert len(rows) == len(odd_rows)
    assert_standard_mix([row[:-1] for row in rows])
    reversed_df = with_conflicting_columns(
        create_dataframe(spark_as_if_huge, DOCUMENT_SCHEMA, odd_rows[::-1])
    )
    mixed_df = mixing.mix(reversed_df, queries.STANDARD_MIX)
    assert mixed_df.columns == reversed_df.columns
    output_counts = Counter(
        (row.doc_id, row.text, row.copies) for row in mixed_df.collect()
    )
    assert output_counts == Counter(
        (row.doc_id, row.original, "extra") for row in rows for _ in range(row.copies)
    )


def test_fixed_weight_targets_are_capped_by_max_repeats(spark):
    sources_df = create_dataframe(
        spark,
        "source string, source_size long",
        [("a", 10), ("b", 1000), ("c", 5), (None, 7)],
    )
    weighted_df = mixing.fixed_weights({"a": 1, "b": 0.5, "c": -1})(sources_df)
    targets_df = mixing.compute_source_targets(
        weighted_df, total_share=9, max_repeats=3
    ).select("source", "target")
    assert dict(targets_df.collect()) == {"a": 30, "b": 3000, "c": 0, None: 0}


def test_empty_table(spark):
    assert mixing.mix(documents(spark, []), queries.STANDARD_MIX).collect() == []


def test_report_matches_standard_mix(spark, data_dir):
    docs = run_duckdb_query(data_dir, "SELECT * FROM documents")
    report = docs.merge(
        queries.source_mix(spark, data_dir).toPandas(), validate="one_to_one"
    )
    assert (
        len(report) == len(docs)
        and (report.taken == report["size"] * report.copies).all()
    )
    assert_standard_mix(
        report[["source", "text", "size", "source_size", "target", "copies"]]
        .to_numpy()
        .tolist()
    )
