"""Ingest, store, sample and split statements for downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.columns import mark_categorical
from tallyfold.operators.denoise import (
    QuantizationRule,
    denoise,
    is_unknown_text_sql,
    standard_rules,
)
from tallyfold.operators.encoding import index_levels
from tallyfold.operators.history import list_entities
from tallyfold.operators.joins import shuffle_join, union_with_source
from tallyfold.operators.narrowing import choose_storage, narrow, widen
from tallyfold.operators.ordering import with_row_numbers
from tallyfold.operators.sampling import (
    hold_out_first,
    rows_of_entities,
    sample_entities,
)
from tallyfold.panel import STATEMENTS, Roles
from tallyfold.plans.inputs import KEY
from tallyfold.session import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    create_small_dataframe,
    tune_for_wide_rows,
)
from tallyfold.sources.csv import publish_csv, read_statement_csv
from tallyfold.sources.families import split_by_family, read_slices, write_slices
from tallyfold.sources.feed import infer_field_types, parse_feed, with_outcome
from tallyfold.sources.folders import Folder, publish_table
from tallyfold.sources.tables import Tables
from tallyfold.statements import CATEGORICAL, SPLITS, TEXT_CODES


def _write_split(
    raw_df: DataFrame, rules: Mapping[str, QuantizationRule], path: str, split: str
) -> None:
    text_columns = [name for name in TEXT_CODES if name in raw_df.columns]
    has_unknown_text = F.expr(
        " or ".join(
            [
                "false",
                *(is_unknown_text_sql(name, TEXT_CODES[name]) for name in text_columns),
            ]
        )
    )
    flagged_df = raw_df.withColumn(
        "_report",
        F.when(has_unknown_text, F.struct(*STATEMENTS.identity, *text_columns)),
    )
    parsed_df = denoise(flagged_df, rules)
    # Stage the parsed rows as Parquet so that the three reads below benefit from column pruning.
    with Folder.scratch(raw_df.sparkSession) as scratch:
        parsed_df.write.parquet(scratch.path)
        parsed_df = raw_df.sparkSession.read.schema(parsed_df.schema).parquet(
            scratch.path
        )
        prepared_df = parsed_df.drop("_report")
        downcast_df = narrow(
            prepared_df,
            choose_storage(prepared_df, Roles.of(prepared_df.schema).measures),
        )
        mark_categorical(downcast_df, CATEGORICAL).write.parquet(f"{path}/{split}")
        parsed_df.filter("_report is not null").select("_report.*").write.parquet(
            f"{path}/unknown_text/{split}"
        )
    if split == "test":
        list_entities(
            raw_df.sparkSession.read.parquet(f"{path}/{split}")
        ).write.parquet(f"{path}/test_customers")


def ingest_statements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: Mapping[str, QuantizationRule] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Ingest ``train_data.csv`` and ``test_data.csv`` into a denoised, downcast Parquet store and return its rows.

    The published folder contains ``train`` and ``test``; ``unknown_text/<split>``, the rows with unmapped category
    strings; and ``test_customers``, the list of customers to score. Each file is parsed once.
    """
    rules = standard_rules() if rules is None else rules
    tune_for_wide_rows(spark)
    raw_dfs = {
        split: read_statement_csv(spark, f"{input_dir}/{split}_data.csv", multiline)
        for split in SPLITS
    }
    with Folder(spark, output_dir).publishing() as staging:
        run_concurrently(
            spark,
            lambda split: _write_split(raw_dfs[split], rules, staging.path, split),
            SPLITS,
        )
    return union_with_source(
        {split: widen(read_store(spark, output_dir, split)) for split in SPLITS},
        "split",
    )


def read_store(
    spark: SparkSession, store_dir: str, split: str, family: str | None = None
) -> DataFrame:
    """Read a split written by :func:`ingest_statements`, optionally selecting only one measure family's columns."""
    df = spark.read.parquet(f"{Folder(spark, store_dir).latest().path}/{split}")
    return df if family is None else split_by_family(df)[family]


def write_parsed_feed(tables: Tables, path: str) -> DataFrame:
    """Parse the feed once and write it as a table partitioned by outcome (accepted or quarantined)."""
    return publish_table(
        with_outcome(parse_feed(tables["statement_feed"])), path, partition_by="outcome"
    )


def parse_statement_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's typed rows and quarantine its malformed lines. Returns each line's status and fields."""
    parsed_df = write_parsed_feed(
        Tables(spark, data_dir), resolve_output_dir(spark, output_dir, "feed")
    )
    return parsed_df.drop("file_name", "csv_line", "outcome")


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed field's type from all its values, with per-type counts showing what rules out a narrower type."""
    return infer_field_types(Tables(spark, data_dir)["statement_feed"])


def narrow_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each split's prepared measures, downcast to the smallest types that fit. Returns the ranges and types."""
    tables = Tables(spark, data_dir)

    def write_downcast_split(path: str, split: str) -> DataFrame:
        prepared_df = tables.prepared(split)
        storage_specs = choose_storage(prepared_df, tables.roles.measures)
        narrow(prepared_df, storage_specs).write.parquet(f"{path}/{split}")
        rows = [(measure, *spec) for measure, spec in storage_specs.items()]
        return create_small_dataframe(
            spark,
            rows,
            "measure string, min_value double, max_value double, storage_type string",
        )

    with Folder(
        spark, resolve_output_dir(spark, output_dir, "narrowed")
    ).publishing() as staging:
        return tables.per_split(partial(write_downcast_split, staging.path))


def join_family_slices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training statements by measure family, then rejoin the slices for customers in the label table."""
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "slices")
    families = write_slices(tables.raw(), path)
    return read_slices(spark, path, families, tables["train_labels"]).select(
        *tables.raw().columns
    )


def list_test_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of customers to score, with each customer's first row ID."""
    customers = list_entities(Tables(spark, data_dir).raw("test"))
    return publish_table(
        customers, resolve_output_dir(spark, output_dir, "test_customers")
    )


def sample_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Write the full histories of a reproducible sample of training customers. Returns their statement counts."""
    tables = Tables(spark, data_dir)
    sampled_customers = materialize(
        sample_entities(tables["train_labels"].select(KEY).distinct(), fraction, seed)
    )
    statements = publish_table(
        rows_of_entities(tables.raw(), sampled_customers),
        resolve_output_dir(spark, output_dir, "sample"),
    )
    statement_counts = statements.groupBy(KEY).agg(F.count("*").alias("n_statements"))
    return shuffle_join(sampled_customers, statement_counts, KEY, "left").fillna(
        {"n_statements": 0}
    )


def split_customers(
    spark: SparkSession, data_dir: str, held_out: int = 10
) -> DataFrame:
    """Assign all statements of the first ``held_out`` customers in file order to 'holdout' and the rest to 'train'."""
    return hold_out_first(
        Tables(spark, data_dir).raw().select(STATEMENTS.sequence, KEY), held_out
    )


def sorted_panel_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training statements as CSV sorted by customer and date. Returns their row numbers in the export."""
    statements = Tables(spark, data_dir).raw()
    sort_keys = [KEY, *STATEMENTS.oldest_first]
    publish_csv(
        statements.orderBy(*sort_keys), resolve_output_dir(spark, output_dir, "export")
    )
    return with_row_numbers(
        statements.select(*STATEMENTS.identity), [], sort_keys, "place"
    )


def category_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each categorical measure's levels with a stable index, which is null for levels unseen in training.

    Also publishes both prepared splits with those measures marked as categorical, for :func:`read_store` and
    downstream jobs.
    """
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "marked_statements")
    marked_dfs = {
        split: mark_categorical(tables.prepared(split), CATEGORICAL) for split in SPLITS
    }
    with Folder(spark, path).publishing() as staging:
        run_concurrently(
            spark,
            lambda split: marked_dfs[split].write.parquet(f"{staging.path}/{split}"),
            SPLITS,
        )
    train_df, test_df = (read_store(spark, path, split) for split in SPLITS)
    levels = index_levels(train_df, test_df, Roles.of(train_df.schema).categorical)
    return levels.withColumn("code", F.col("code").cast("int"))
