import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm import maxent, queries
from tests.compare import run_duckdb_query, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)


def tokens(text):
    return [*split_lowercase_words(text), None]


def reference_baseline(text, counts, total):
    token_counts = [counts[token] for token in tokens(text)]
    score = sum(
        math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for count in token_counts
    )
    return (
        len(token_counts),
        sum(count > 0 for count in token_counts),
        pytest.approx(score, rel=1e-9),
    )


def generate_patterned_text(seed):
    """Generate trigrams where the first word determines the last and the middle word is random noise."""
    rng = random.Random(seed)
    return " ".join(
        f"a{n} x{rng.randrange(200)} b{n}" for n in rng.choices(range(8), k=40)
    )


@pytest.fixture(scope="module")
def model(spark):
    return maxent.fit(
        documents(spark, map(generate_patterned_text, range(200))),
        maxent.Settings(hash_bits=15, steps=2, epochs=2),
    )


def test_learns_skip_gram_context(spark, model):
    held_out = generate_patterned_text(1000)
    mismatched = held_out.replace("b1", "b0").replace("b3", "b2").replace("b5", "b4")
    rows = collect_by_key(
        maxent.score(documents(spark, [held_out, mismatched]), model), "doc_id"
    )
    assert rows[0].score > rows[0].base_score + 0.5 * rows[0].n_tokens
    assert (
        rows[0].score > rows[1].score + 10
        and abs(rows[0].base_score - rows[1].base_score) < 1
    )


def test_next_token_probabilities_sum_to_one(model):
    # With only a skip-gram feature, the end token's probability is independent of the third word, and the first
    # two words share the same context.
    skip_predictor = maxent.Predictor(
        [(2,)], model.frequent, model.unseen_count, model.weights
    )
    counts = dict(zip(*model.frequent.to_pydict().values())) | {
        "unseen": model.unseen_count
    }
    end_count = counts.pop(maxent.END)

    def compute_likelihood_ratios(texts):
        return (
            10 ** skip_predictor.sums(pa.array(texts)).field("context_gain").to_numpy()
        )

    three_word_ratios = compute_likelihood_ratios([f"a1 a1 {word}" for word in counts])
    two_word_ratio, one_word_ratio, empty_ratio = compute_likelihood_ratios(
        ["a1 a1", "a1", ""]
    )
    end_ratio = two_word_ratio / (one_word_ratio / empty_ratio) ** 2
    total_mass = (three_word_ratios / two_word_ratio) @ np.array(
        list(counts.values())
    ) + end_ratio * end_count
    assert total_mass / (model.n_tokens + model.unseen_count) == pytest.approx(
        1, rel=1e-4
    )


def test_scores_edge_case_rows_with_rare_token_join(spark, as_if_huge):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "end END End",
        "x" * 500,
        "x" * 500,
        generate_text(0, 2_000),
    ]
    eval_texts = [*train_texts, "never seen " * 50, generate_text(1, 70_000)]
    settings = maxent.Settings(hash_bits=8, steps=1, frequent_tokens=20)
    model = maxent.fit(
        with_conflicting_columns(documents(spark, train_texts)), settings
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert len(model.frequent) <= 20 and (model.n_tokens, model.n_distinct) == (
        counts.total(),
        len(counts),
    )
    docs_df = with_conflicting_columns(
        documents(spark, eval_texts, [None] * len(eval_texts))
    )
    rows = maxent.score(docs_df.withColumn("original", docs_df.text), model).collect()
    assert Counter(row.original for row in rows) == Counter(eval_texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == reference_baseline(
            row.original, counts, counts.total()
        )
        assert -math.inf < row.score < 0 and row.rare == "extra" and row.doc_id is None


def test_empty_tables(spark):
    model = maxent.fit(documents(spark, []), maxent.Settings(hash_bits=8, steps=1))
    assert maxent.score(documents(spark, []), model).collect() == []
    row = maxent.score(documents(spark, ["two words"]).select("text"), model).first()
    assert row == (
        3,
        0,
        pytest.approx(0),
        pytest.approx(-3 * math.log10(model.settings.unseen_words)),
    )


def test_report_scores_beat_baseline_on_held_out_texts(spark, data_dir):
    texts = dict(
        run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents").itertuples(
            index=False
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for token in tokens(text)
    )
    report = collect_by_key(queries.maxent_scores(spark, data_dir), "doc_id")
    total = counts.total()
    for doc_id, text in texts.items():
        row = report[doc_id]
        assert (row.held_out, row.train_tokens) == (doc_id in held_out_ids, total)
        assert (row.n_tokens, row.n_known, row.base_score) == reference_baseline(
            text, counts, total
        )
    assert (
        np.mean(
            [
                report[doc_id].score > report[doc_id].base_score
                for doc_id in held_out_ids
            ]
        )
        > 0.9
    )
