"""Build and save wide feature tables with one row per customer and one column per feature."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.aggregates import VALUE
from tallyfold.functions.blocks import (
    feature_names,
    map_slots_to_names,
    to_cells,
    to_columns,
)
from tallyfold.operators.custom import assemble
from tallyfold.operators.features import (
    SUMMARY_STATISTICS,
    HistoryFeaturesModel,
    cadence_features,
    group_statistics,
    last_comparisons,
    measure_features,
    order_features,
)
from tallyfold.plans.inputs import KEY, fit_history_features, join_customer_features
from tallyfold.session import resolve_output_dir
from tallyfold.sources.folders import Folder
from tallyfold.sources.models import save_model
from tallyfold.sources.tables import Tables


def assemble_features(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Build an exploratory table of per-customer statistics, latest-versus-mean comparisons and statement cadence.

    ``measures`` defaults to all continuous measures.
    """
    tables = Tables(spark, data_dir)
    measures = measures or tables.roles.continuous
    feature_specs = [
        *group_statistics(measures, SUMMARY_STATISTICS),
        *last_comparisons(measures, ["mean"]),
    ]
    transformers = [
        lambda statements, _: measure_features(statements, feature_specs),
        lambda statements, _: order_features(statements, measures),
        lambda statements, _: cadence_features(statements, windows=(), recent=()),
    ]
    return to_columns(assemble(tables.prepared(), transformers, "fit"))


def _write_features(
    features: DataFrame, model: HistoryFeaturesModel, path: str
) -> DataFrame:
    """Publish the wide ``table``, its ``feature_names.txt`` and the ``model``; return the table in long format."""
    spark = features.sparkSession
    names = feature_names(features)
    folder = Folder(spark, path)
    wide_df = to_columns(features, [KEY, *names])
    with folder.publishing() as staging:
        wide_df.write.parquet(f"{staging.path}/table")
        staging.write_text("feature_names.txt", "".join(f"{name}\n" for name in names))
        save_model(spark, model, f"{staging.path}/model")
    published_df = spark.read.schema(wide_df.schema).parquet(
        f"{folder.latest().path}/table"
    )
    return map_slots_to_names(
        to_cells(published_df, names, [KEY]), names, "feature"
    ).withColumnRenamed(VALUE, "feature_value")


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dropped: Collection[str] = (),
) -> DataFrame:
    """Aggregate each labelled customer's history into the full feature set and save the table.

    Measures in ``dropped`` are excluded. Returns the saved data with one row per customer and feature.
    """
    tables = Tables(spark, data_dir, dropped)
    model = fit_history_features(tables)
    features = join_customer_features(model.transform(tables.prepared()), tables.labels)
    return _write_features(
        features, model, resolve_output_dir(spark, output_dir, "features")
    )


def build_scoring_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dropped: Collection[str] = (),
) -> DataFrame:
    """Build and save the test customers' feature table, using exactly the columns selected on the training set."""
    tables = Tables(spark, data_dir, dropped)
    model = fit_history_features(tables)
    features = model.transform(tables.prepared("test"))
    return _write_features(
        features, model, resolve_output_dir(spark, output_dir, "scoring_features")
    )
