"""Tests that streams resume from checkpoints and handle late and duplicate records."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.operators.denoise import standard_rules
from tallyfold.plans import streams, streams_sql
from tallyfold.sources.feed import FEED_SCHEMA, accepted, quarantined
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.streaming.aggregates import running_gaps, running_measure_stats
from tallyfold.streaming.replay import replay_as_stream, read_parquet_stream
from tallyfold.streaming.sinks import (
    append_lines,
    run_available_now,
    prepare_feed_lines,
    upsert_into,
)
from tests.awkward_tables import (
    FEED_COLUMNS,
    make_customer_id,
    make_feed_line,
    make_feed_rows,
    write_table,
)
from tests.compare import assert_matches_sql, create_dataframe, collect_by_key

SCHEMA = "row_id bigint, customer_id string, s_2 date, b_1 double"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def append_input_batch(spark, input_dir, *rows):
    create_dataframe(spark, SCHEMA, rows).write.mode("append").parquet(str(input_dir))


def test_late_statement_updates_gap_stats(spark, inbox, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["customer_id"])

    def ingest_and_collect_gaps(*rows):
        append_input_batch(spark, inbox, *rows)
        run_available_now(
            upsert_into(
                running_gaps(read_parquet_stream(spark, str(inbox), SCHEMA)),
                table,
                f"{tmp_path}/progress",
            )
        )
        return {
            key: row[1:]
            for key, row in collect_by_key(table.read(), "customer_id").items()
        }

    start, end = date(2024, 1, 1), date(2024, 1, 31)
    initial_gaps = ingest_and_collect_gaps(
        (1, "a", start, 0.0), (2, "a", end, 0.0), (3, "b", start, 0.0)
    )
    assert initial_gaps == {
        "a": (2, 30, 30, 30, None, 30),
        "b": (1, None, None, None, None, None),
    }
    assert ingest_and_collect_gaps((4, "a", date(2024, 1, 11), 0.0)) == initial_gaps | {
        "a": (3, 20, 10, 15, 50**0.5, 20)
    }


def test_batch_retry_after_crash_is_idempotent(spark, inbox, tmp_path):
    class FailAfterUpsertTable(KeyedTable):
        def upsert(self, df):
            super().upsert(df)
            raise OSError("stopped before the batch was committed")

    def run_stream(table_cls):
        table = table_cls(spark, f"{tmp_path}/table", ["customer_id", "measure"])
        stream_df = read_parquet_stream(spark, str(inbox), SCHEMA)
        stats_df = running_measure_stats(
            stream_df, ["b_1"], {"n": "count", "latest": "last"}
        )
        run_available_now(upsert_into(stats_df, table, f"{tmp_path}/progress"))
        return list(map(tuple, table.read().collect()))

    append_input_batch(spark, inbox, (1, "a", date(2024, 5, 1), 5.0))
    assert run_stream(KeyedTable) == [("a", "b_1", 1, 5.0)]
    append_input_batch(
        spark, inbox, (2, "a", date(2024, 1, 1), 1.0), (3, "a", date(2024, 6, 1), None)
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_stream(FailAfterUpsertTable)
    assert run_stream(KeyedTable) == [("a", "b_1", 2, 5.0)]


def test_redelivered_lines_are_deduplicated_across_runs(spark, inbox, tmp_path):
    # Synthetic feed lines; the second is deliberately truncated.
    valid_line = make_feed_line(make_customer_id(1), "2025-11-01", d_39="0.5", d_64="")
    for name, lines in {
        "first": {1: valid_line, 2: valid_line[:80]},
        "second": {1: valid_line, 2: valid_line[:80], 3: valid_line},
    }.items():
        write_table(inbox, name, make_feed_rows(lines), FEED_COLUMNS)
        prepared_df = prepare_feed_lines(
            read_parquet_stream(spark, str(inbox), FEED_SCHEMA), standard_rules()
        )
        run_available_now(
            append_lines(prepared_df, f"{tmp_path}/table", f"{tmp_path}/progress")
        )
    stored_df = spark.read.parquet(f"{tmp_path}/table")
    assert sorted(
        map(tuple, accepted(stored_df).select("line_id", "d_39", "d_64").collect())
    ) == [(1, 17, 1), (3, 17, 1)]
    assert list(map(tuple, quarantined(stored_df).collect())) == [
        (2, "feed.csv", valid_line[:80], "field_count")
    ]


def test_replay_commits_multiple_batches_and_rerun_adds_none(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        result_df = streams.stream_statement_gaps(spark, awkward_dir, str(tmp_path))
        assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 3
    assert_matches_sql(result_df, streams_sql.CURRENT_GAPS, awkward_dir)


def test_directory_is_replayed_in_place_with_bounded_batch_size(spark, inbox, tmp_path):
    spark.range(50, numPartitions=5).write.mode("append").parquet(str(inbox))
    stream_df = replay_as_stream(
        spark, str(inbox), f"{tmp_path}/pieces", batches=1, batch_bytes=1
    )
    batch_sizes = []
    writer = stream_df.writeStream.option("checkpointLocation", f"{tmp_path}/progress")
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == [10] * 5 and not (tmp_path / "pieces").exists()
