import random
from collections import Counter

from tallyfold.llm import queries
from tallyfold.llm.substring_dedup import (
    SpanConfig,
    remove_duplicate_spans,
    split_sentences,
)
from tests.compare import run_duckdb_query, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_sequential_dedup(texts, get_spans):
    """Deduplicate texts in ID order, removing any span that has already been seen."""
    seen, results = set(), []
    for text in texts:
        sentences, removed_indices = split_sentences(text), set()
        for start, end in get_spans(sentences):
            span_words = tuple(
                word
                for sentence in sentences[start:end]
                for word in split_lowercase_words(sentence)
            )
            removed_indices.update(range(start, end) if span_words in seen else ())
            seen.add(span_words)
        results.append(
            "".join(
                sentence
                for n, sentence in enumerate(sentences)
                if n not in removed_indices
            )
        )
    return results


def test_split_sentences():
    sentences = [
        "\n",
        "Pi is 3.14. ",
        'She said "Why?"  ',
        "A line\n\n",
        "中文。",
        "So... ",
        "end.",
    ]
    assert split_sentences("".join(sentences)) == sentences


def test_span_size_adapts_to_sentence_length():
    assert SpanConfig().over([8, 8, 8, 8]) == [(0, 3), (1, 4)]
    assert SpanConfig().over([1, 1, 1, 1, 9, 1]) == [(0, 5), (1, 5), (2, 6)]
    assert SpanConfig().over([9, 9, 9, 1, 1]) == [(0, 3), (1, 4), (1, 5)]
    assert SpanConfig().over([30, 25]) == [(0, 1), (1, 2)]
    assert SpanConfig().over([2, 2, 2]) == SpanConfig().over([]) == []


def test_three_sentence_span_dedup_matches_brute_force(spark, as_if_huge):
    rng = random.Random(0)
    sentence_pool = ["Aa bb. ", "aa  BB. ", "Cc dd! ", "Ee\n", "Ff? ", "É g. ", "é g. "]
    texts = [
        "".join(rng.choices(sentence_pool, k=rng.randint(0, 12))) for _ in range(150)
    ]
    expected = reference_sequential_dedup(
        texts,
        lambda sentences: [(start, start + 3) for start in range(len(sentences) - 2)],
    )
    rows = collect_by_key(
        remove_duplicate_spans(
            documents(spark, texts), SpanConfig(min_words=1, long_words=99)
        ),
        "doc_id",
    )
    assert [rows[n].text for n in range(150)] == expected
    assert all(
        rows[n].n_removed_words
        == len(split_words(texts[n])) - len(split_words(expected[n]))
        for n in range(150)
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    passage = generate_text(0, 56)
    unique_text = generate_text(1, 40)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, passage, passage),
        (1, passage, passage),
        (2, f"{unique_text} {passage}", f"{unique_text} "),
        (None, passage, ""),
    ]
    rows += [
        (3, f"{long_text} {long_text}", f"{long_text} "),
        *((4, text, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    )
    deduplicated = (
        remove_duplicate_spans(docs).select("doc_id", "text", "cut").collect()
    )
    assert Counter(deduplicated) == Counter(
        (doc_id, expected_text, "extra") for doc_id, _, expected_text in rows
    )
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_report_matches_sequential_dedup_in_id_order(spark, data_dir):
    docs = run_duckdb_query(
        data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    expected = reference_sequential_dedup(
        docs.text,
        lambda sentences: SpanConfig().over(
            [len(split_words(sentence)) for sentence in sentences]
        ),
    )
    report = collect_by_key(queries.repeated_passages(spark, data_dir), "doc_id")
    assert [report[doc_id].text for doc_id in docs.doc_id] == expected
    assert [report[doc_id].has_repeats for doc_id in docs.doc_id] == (
        docs.text != expected
    ).tolist()
