"""All addresses, numbers, names and keys in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest

from tallyfold.llm import pii, queries
from tests.compare import run_duckdb_query, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    sha256,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return pii.fit(documents(spark, []))


def test_certain_spans_match_reference_regexes(spark, untrained):
    rng = random.Random(0)
    fragments = "a@b.c|_x|@|.|-| |😀|é|1.2.3.4|256|000000000007|+1|(23) 456-789".split(
        "|"
    )
    fragments += ["4111 1111 1111 1111", "9", "99999999999"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)),
    ]
    result = pii.find_spans(
        with_conflicting_columns(documents(spark, texts)), untrained
    )
    assert_no_python_udfs(result)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert {
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        } == set(reference_spans(row.text))
    assert {span.kind for row in rows for span in row.spans if span.certain} == set(
        REFERENCE_RULES
    )


def test_redact_handles_long_tokens_and_many_spans(spark, untrained):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 50_000,
        "é me@example.org " * 5_000,
    ]
    redacted = collect_by_key(pii.redact(documents(spark, texts), untrained), "doc_id")
    assert [redacted[n].text for n in range(4)] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 5_000,
    ]


def test_fitted_model_redacts_pii_and_preserves_non_pii(spark):
    expected_redactions = {
        "Dear Maria Keller, hello": "[NAME], hello",
        "ask Dr. Okafor today": "ask [NAME] today",
        "my card 1234 5678 9012 3456 expired": "my card [ACCOUNT] expired",
        "it is 1234567890123456 now": "it is [ACCOUNT] now",
        "iban DE00 1234 5678 9012 3456 78.": "iban [IBAN].",
        "call (555) 010-0199 or +1 (555) 010-0199": "call [LOCAL_PHONE] or [PHONE]",
        f'token = "{"0a" * 20}"': 'token = "[SECRET]"',
        "lives at 12 Larch Tree Lane now": "lives at [ADDRESS] now",
        "﻿😀 10.0.0.1@example.org﻿😀 10.0.0.1": "﻿😀 [EMAIL]﻿😀 [IP]",
    }
    non_pii_texts = [
        f"see commit {'0a' * 20}",
        "order 123456789",
        "on 2024-01-31",
        "GNU General Public License",
    ]
    texts = [
        *expected_redactions,
        *non_pii_texts,
        generate_text(1, 99),
        *EDGE_CASE_TEXTS,
    ] * 2
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    result = pii.redact(docs.withColumn("original", docs.text), pii.fit(docs))
    assert_no_python_udfs(result)
    rows = result.collect()
    assert len(rows) == len(texts)
    assert {row.original: row.text for row in rows} == {
        text: expected_redactions.get(text, text) for text in texts
    }


def test_empty_table(spark, untrained):
    assert pii.redact(documents(spark, []), untrained).collect() == []


def test_reliabilities_are_estimated_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random((20_000, 1)) < 0.5
    is_correct = rng.random((20_000, 3)) < [0.97, 0.85, 0.55]
    votes = np.where(
        rng.random((20_000, 3)) < 0.3,
        pii.ABSTAIN,
        np.where(is_correct == true_labels, pii.FOR, pii.AGAINST),
    )
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    pii_probs, reliabilities = pii.estimate_labels(
        patterns, counts / counts.sum(), prior_share=0.01
    )
    np.testing.assert_allclose(reliabilities, [0.97, 0.85, 0.55], atol=0.05)
    majority_vote = (votes - pii.ABSTAIN).sum(axis=1) > 0
    assert ((pii_probs[inverse] > 0.5) == true_labels[:, 0]).mean() > (
        majority_vote == true_labels[:, 0]
    ).mean() + 0.02


def test_report_lists_certain_spans_first(spark, data_dir):
    report = collect_by_key(queries.pii_spans(spark, data_dir), "doc_id")
    for doc_id, text in run_duckdb_query(
        data_dir, "SELECT doc_id, text FROM documents"
    ).itertuples(index=False):
        row, spans = report[doc_id], reference_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans) and row.spans.startswith(
            serialized_spans
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
        assert all(
            f":{match.start()}:" in row.spans
            for match in re.finditer(r"\b[0-9]{16}\b", text)
        )
        assert re.search("[0-9@]", text) or not row.spans
