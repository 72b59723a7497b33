import random
from collections import Counter

import numpy as np
import pytest

from tallyfold.llm import quality, queries
from tests.compare import create_dataframe, run_duckdb_query, collect_by_key
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "1",
        "10",
        "a\x01",
        "#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(0, 30_000) + " " + generate_text(0, 20_000),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)
    ]
    quality_df = quality.evaluate_quality(
        with_conflicting_columns(documents(spark, texts))
    )
    assert_no_python_udfs(quality_df)
    rows = collect_by_key(quality_df, "doc_id")
    assert [
        [rows[n][name] for name in COUNT_COLUMNS] for n in range(len(texts))
    ] == list(map(reference_counts, texts))


def test_drops_all_pages_from_low_quality_hosts_unless_sample_is_small(spark, any_size):
    good, bad = generate_text(0, 60), "too short"
    pages_by_host = {
        f"https://fine{n}.example/": [good] * (20 - n % 4) + [bad] * (n % 4)
        for n in range(30)
    }
    pages_by_host |= {
        "http://user@WWW.Spam.example:80/a": [bad] * 36,
        "https://spam.example/b?c": [good] * 4,
    }
    pages_by_host |= {"small": [good, bad, bad], None: [good, bad, bad, None, ""] * 9}
    rows = [
        (None, text, None, host, None)
        for host, texts in pages_by_host.items()
        for text in texts
    ]
    docs = with_conflicting_columns(create_dataframe(spark, DOCUMENT_SCHEMA, rows))
    filtered_df = quality.drop_rejected(docs)
    assert_no_python_udfs(filtered_df)
    assert filtered_df.columns == docs.columns
    expected = Counter(
        row for row in rows if row[1] == good and "spam" not in str(row[3])
    )
    assert Counter(row[:5] for row in filtered_df.collect()) == expected


def test_shrinkage_reduces_failure_rate_estimation_error(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 1500)
    page_counts = rng.integers(2, 12, 1500)
    failures = rng.binomial(page_counts, true_rates)
    rows = [
        (str(host), bool(n < failures[host]))
        for host in range(1500)
        for n in range(page_counts[host])
    ]
    host_stats = collect_by_key(
        quality.evaluate_hosts(
            create_dataframe(spark, "host string, failed boolean", rows), 0.5
        ),
        "host",
    )
    smoothed_rates = np.array(
        [host_stats[str(host)].host_failure_rate for host in range(1500)]
    )
    assert smoothed_rates == pytest.approx(
        (failures + 2) / (page_counts + 10), abs=0.05
    )
    assert np.mean((smoothed_rates - true_rates) ** 2) < 0.5 * np.mean(
        (failures / page_counts - true_rates) ** 2
    )


def test_empty_table(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []


def test_report_agrees_with_quality_labels(spark, data_dir):
    report = collect_by_key(queries.host_quality(spark, data_dir), "doc_id")
    docs = run_duckdb_query(
        data_dir,
        "SELECT doc_id, text, coalesce(quality, -1) FROM documents LEFT JOIN labels USING (doc_id)",
    )
    agreement = []
    for doc_id, text, label in docs.itertuples(index=False):
        row = report[doc_id]
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(text)
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
        if label >= 0 and not row.base_failed:
            agreement.append(row.kept == label)
    assert np.mean(agreement) > 0.99
