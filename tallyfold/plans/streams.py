"""Streaming jobs that update stores, features and scores as statements arrive.

Each job replays its source table as a stream, processes all available data, and returns its output table. Rerunning
a job with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.denoise import denoise
from tallyfold.operators.history import Transform
from tallyfold.operators.missing import monthly_null_profile, null_profile
from tallyfold.operators.symmetric_trees import SymmetricEnsemble
from tallyfold.panel import PREDICTION
from tallyfold.plans.inputs import KEY
from tallyfold.plans.maintenance import CURRENT_FEATURES
from tallyfold.session import resolve_output_dir
from tallyfold.sources.feed import accepted
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.tables import Tables
from tallyfold.streaming.aggregates import (
    running_features,
    running_gaps,
    running_measure_stats,
)
from tallyfold.streaming.replay import replay_as_stream
from tallyfold.streaming.sinks import (
    append_lines,
    run_available_now,
    prepare_feed_lines,
    upsert_into,
)


def _run_streaming_upsert(
    tables: Tables,
    path: str,
    keys: Sequence[str],
    aggregate: Transform,
    finish: Transform = lambda batch_df: batch_df,
) -> DataFrame:
    """Aggregate the test statements as a stream, upsert the results into a keyed table, and return the table."""
    statements = replay_as_stream(
        tables.spark, tables.path("test_statements"), f"{path}/deliveries"
    )
    table = KeyedTable(tables.spark, f"{path}/table", keys)
    run_available_now(
        upsert_into(aggregate(statements), table, f"{path}/progress", finish)
    )
    return table.read()


def stream_prepare_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, deduplicate and denoise feed lines as they arrive, and append them to the store."""
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "feed_stream")
    lines = prepare_feed_lines(
        replay_as_stream(spark, tables.path("statement_feed"), f"{path}/deliveries"),
        tables.rules,
    )
    run_available_now(append_lines(lines, f"{path}/table", f"{path}/progress"))
    return accepted(spark.read.schema(lines.schema).parquet(f"{path}/table"))


def stream_entity_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's summary features. A late-arriving statement never overwrites a newer latest value."""
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "feature_stream")
    measures = tables.roles_of("test").continuous
    return _run_streaming_upsert(
        tables,
        path,
        [KEY],
        lambda stream: running_measure_stats(stream, measures, CURRENT_FEATURES),
    )


def stream_statement_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's statement gap statistics, including when statements arrive out of order."""
    return _run_streaming_upsert(
        Tables(spark, data_dir),
        resolve_output_dir(spark, output_dir, "gap_stream"),
        [KEY],
        running_gaps,
    )


def stream_nulls_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor monthly null counts, setting ``alert`` when nulls appear in a measure that had none in training."""
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "null_stream")
    measures = tables.roles.measures
    non_null_measures = [
        row.measure
        for row in null_profile(tables.raw(), measures)
        .filter("n_missing = 0")
        .collect()
    ]
    alert = (F.col("n_missing") > 0) & F.col("measure").isin(non_null_measures)

    def monitor_nulls(stream: DataFrame) -> DataFrame:
        return monthly_null_profile(stream, measures).withColumn("alert", alert)

    return _run_streaming_upsert(tables, path, ["year_month"], monitor_nulls)


def stream_score_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore a customer with the saved fold models whenever one of their statements arrives."""
    tables = Tables(spark, data_dir)
    ensemble = SymmetricEnsemble.load(tables["saved_trees"])
    return _run_streaming_upsert(
        tables,
        resolve_output_dir(spark, output_dir, "score_stream"),
        [KEY],
        lambda stream: running_features(
            denoise(stream, tables.rules), ensemble.statistics
        ),
        finish=lambda batch_df: ensemble.score(batch_df).select(
            KEY, "n_statements", "latest_date", PREDICTION
        ),
    )
