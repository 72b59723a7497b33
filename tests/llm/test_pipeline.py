"""The documents and email address in this module are synthetic test data."""

import corpus_pipeline
from tallyfold.sources.folders import Folder
from tests.compare import create_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_pipeline_applies_every_stage(spark, tmp_path, library_tokenizer):
    clean_rows = [
        (n, generate_text(n, 60 + n), "xx", [None, "a", "b"][n % 3], None)
        for n in range(60)
    ]
    clean_rows += [
        (60, generate_text(60, 5_000), None, "a", None),
        (None, generate_text(61, 80), None, "b", None),
    ]
    pii_row = (
        70,
        f"{generate_text(70, 60)} Write to someone@example.org now.",
        "xx",
        "a",
        0,
    )
    duplicate_rows = [
        clean_rows[0],
        (80, clean_rows[1][1], "xx", "a", 0),
        (81, clean_rows[60][1] + " Again.", "xx", "b", 0),
    ]
    low_quality_rows = [
        (90 + n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 99])
    ]
    docs = with_conflicting_columns(
        create_dataframe(
            spark,
            DOCUMENT_SCHEMA,
            [*clean_rows, pii_row, *duplicate_rows, *low_quality_rows],
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(Folder(spark, f"{tmp_path}/out/{name}").latest().path)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)
    assert sorted(row.text for row in filtered) == sorted(
        row[1] for row in [*clean_rows, pii_row, *duplicate_rows]
    )
    assert sorted((row[:5] for row in deduplicated), key=str) == sorted(
        [*clean_rows, pii_row], key=str
    )
    texts = {
        row[0]: row[1].replace("someone@example.org", "[EMAIL]")
        for row in [*clean_rows, pii_row]
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in redacted} == {
        n: (t, len(t)) for n, t in texts.items()
    }
    corpus_words, mixed_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(mixed_words - 1.5 * corpus_words) < 5_300 and len(mixed) > len(
        {row.doc_id for row in mixed}
    )
    assert sorted(str(row.doc_id) for row in encoded) == sorted(
        str(row.doc_id) for row in mixed
    )
    assert all(
        row.round_trips
        and row.token_ids == library_tokenizer.encode(texts[row.doc_id]).ids
        for row in encoded
    )


def test_empty_table(spark, tmp_path, tokenizer_dir):
    create_dataframe(spark, DOCUMENT_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
