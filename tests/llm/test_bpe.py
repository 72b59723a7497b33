import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import bpe, queries
from tallyfold.llm.expressions import quoted_col
from tests.compare import (
    get_executed_plan,
    create_dataframe,
    run_duckdb_query,
    collect_by_key,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "I'll've 'S don't  two   spaces\n\n\tthen\r\n ",
    "a<|endoftext|> b <|endoftext|><|endoftext|><|endoftext",
    "aaaaaaa " * 3 + "=" * 257 + " " * 70 + "0" * 131,
    "x՘y \U00011de0 \U000105c0z Ᲊ's",
]


@pytest.fixture(scope="module")
def vocabulary(spark, tokenizer_dir):
    return queries.standard_vocabulary(spark, tokenizer_dir)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("ab '\nst1.é"), max_size=40))
def test_encoding_matches_reference_tokenizer(encoder, library_tokenizer, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == reference_token_ids(
        library_tokenizer, texts
    )


@pytest.mark.parametrize("side_by_side", [1, 10**9])
def test_both_merge_paths_break_ties_leftmost(
    vocabulary, library_tokenizer, monkeypatch, side_by_side
):
    monkeypatch.setattr(bpe, "_SIDE_BY_SIDE", side_by_side)
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 0)
    uncached_encoder = bpe.Encoder(vocabulary)
    for texts in (
        TOKENIZER_EDGE_CASES,
        [letter * length for letter in "a.é" for length in range(1, 40)],
        TOKENIZER_EDGE_CASES,
    ):
        assert uncached_encoder(pa.array(texts)).to_pylist() == reference_token_ids(
            library_tokenizer, texts
        )


def test_edge_case_rows_round_trip_without_shuffle(
    spark, vocabulary, library_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "ab" * 30_000,
        generate_text(0, 50_000),
        "one",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts))
    ).checkpoint()
    result_df = bpe.decode(
        bpe.encode(docs_df, vocabulary), vocabulary, text_col="decoded"
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and "Exchange" not in get_executed_plan(result_df)
    assert [row.token_ids for row in rows] == reference_token_ids(
        library_tokenizer, [row.text for row in rows]
    )
    assert all(row.decoded == (row.text or "") and row.key == "extra" for row in rows)
    assert (
        bpe.round_trip(docs_df, vocabulary)
        .select(*map(quoted_col, result_df.columns))
        .collect()
        == rows
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(
    spark, vocabulary, library_tokenizer
):
    multibyte_ids = reference_token_ids(library_tokenizer, ["😀 中"])[0]
    id_lists = [
        None,
        [],
        multibyte_ids[:1],
        multibyte_ids[1:],
        multibyte_ids[::-1],
        [50256, 99_999, None, -3, 64],
    ]
    decoded = collect_by_key(
        bpe.decode(
            create_dataframe(spark, "n int, token_ids array<int>", enumerate(id_lists)),
            vocabulary,
        ),
        "n",
    )
    for n, ids in enumerate(id_lists):
        valid_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert decoded[n].text == library_tokenizer.decode(
            valid_ids, skip_special_tokens=False
        )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(spark, f"{tokenizer_dir}/word_bpe_49k.json")


def test_report_matches_reference_tokenizer(spark, data_dir, library_tokenizer):
    docs = run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
    expected = {
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in zip(
            docs.doc_id, docs.text, reference_token_ids(library_tokenizer, docs.text)
        )
    }
    assert set(queries.bpe_round_trip(spark, data_dir).collect()) == expected
