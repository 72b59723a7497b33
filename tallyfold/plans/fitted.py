"""Feature transformations that are fitted on the training customers and applied unchanged to both splits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.aggregates import VALUE
from tallyfold.functions.blocks import (
    SLOT,
    lookup_by_slot,
    explode_cells,
    map_slots_to_names,
)
from tallyfold.operators.clustering import Clusterer
from tallyfold.operators.columns import nullify_non_finite
from tallyfold.operators.decomposition import NonNegativePatterns, Projection
from tallyfold.operators.encoding import CODE, ENCODING, FrequencyEncoder, TargetEncoder
from tallyfold.operators.families import FamilyFeatures
from tallyfold.operators.features import (
    group_feature_name,
    group_statistics,
    measure_features,
)
from tallyfold.operators.joins import union_with_source
from tallyfold.operators.scaling import Standardizer
from tallyfold.panel import STATEMENTS, group_by_family
from tallyfold.plans.inputs import (
    KEY,
    get_baseline_folds,
    join_customer_features,
    get_latest_values,
    build_summary_features,
)
from tallyfold.session import run_concurrently, materialize, resolve_output_dir
from tallyfold.sources.folders import Folder
from tallyfold.sources.models import save_model
from tallyfold.sources.tables import Tables
from tallyfold.statements import SPLITS

ORDINAL_STATISTICS = ("max", "min", "last")


def _build_fit_and_transform_inputs(
    tables: Tables, build_split: Callable[[str], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Materialize each split once; return the training split to fit on and the union of both splits to transform."""
    split_dfs = dict(
        zip(
            SPLITS,
            run_concurrently(
                tables.spark, lambda split: materialize(build_split(split)), SPLITS
            ),
        )
    )
    return split_dfs["train"], union_with_source(split_dfs, "split")


def _get_latest_categorical_values(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return _build_fit_and_transform_inputs(
        tables,
        lambda split: get_latest_values(
            tables.prepared(split), tables.roles.categorical
        ),
    )


def _get_latest_continuous_values(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return _build_fit_and_transform_inputs(
        tables,
        lambda split: get_latest_values(tables.raw(split), tables.roles.continuous),
    )


def _label_categorical_slots(encoded_df: DataFrame, tables: Tables) -> DataFrame:
    return map_slots_to_names(encoded_df, tables.roles.categorical).withColumn(
        CODE, F.col(CODE).cast("int")
    )


def _get_last_feature_names(measures: Sequence[str]) -> list[str]:
    return [group_feature_name("last", measure) for measure in measures]


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each customer's latest category as its relative frequency among training customers."""
    tables = Tables(spark, data_dir)
    train_df, combined_df = _get_latest_categorical_values(tables)
    encoded_df = (
        FrequencyEncoder(_get_last_feature_names(tables.roles.categorical))
        .fit(train_df)
        .encode_cells(combined_df, ["split", KEY])
    )
    return _label_categorical_slots(encoded_df, tables).withColumnRenamed(
        ENCODING, "frequency"
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each customer's latest category as its smoothed default rate among labelled customers."""
    tables = Tables(spark, data_dir)
    train_df, combined_df = _get_latest_categorical_values(tables)
    encoder = TargetEncoder(_get_last_feature_names(tables.roles.categorical)).fit(
        join_customer_features(train_df, tables.labels)
    )
    return _label_categorical_slots(
        encoder.encode_cells(combined_df, ["split", KEY]), tables
    )


def target_encode_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the test customers' integer-valued summary features, with smoothing for rare values."""
    tables = Tables(spark, data_dir)
    ordinals = [
        measure for measure in tables.roles.continuous if measure in tables.rules
    ]
    feature_specs = group_statistics(ordinals, ORDINAL_STATISTICS)
    train_df, test_df = run_concurrently(
        spark,
        lambda split: measure_features(tables.prepared(split), feature_specs),
        SPLITS,
    )
    measures, statistics = zip(*product(ordinals, ORDINAL_STATISTICS))
    encoder = TargetEncoder(list(map(group_feature_name, statistics, measures))).fit(
        join_customer_features(train_df, tables.labels)
    )
    return encoder.encode_cells(test_df, [KEY]).select(
        KEY,
        lookup_by_slot(measures).alias("measure"),
        lookup_by_slot(statistics).alias("stat"),
        F.col(CODE).cast("int"),
        ENCODING,
    )


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode training customers using only labels from other folds, to avoid target leakage in validation."""
    tables = Tables(spark, data_dir)
    categories = get_latest_values(tables.prepared(), tables.roles.categorical)
    customers = materialize(
        join_customer_features(categories, get_baseline_folds(tables))
    )
    encoder = TargetEncoder(
        _get_last_feature_names(tables.roles.categorical)
    ).fit_out_of_fold(customers)
    return _label_categorical_slots(encoder.encode_cells(customers, [KEY]), tables)


def standardize_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's latest values with training statistics, using both zero and raw-mean imputation."""
    tables = Tables(spark, data_dir)
    train_df, combined_df = _get_latest_continuous_values(tables)
    zero_fill_scaler = Standardizer(
        _get_last_feature_names(tables.roles.continuous), "z"
    ).fit(train_df)
    scaled_df = replace(
        zero_fill_scaler, output="z_raw_fill", fill="raw_mean"
    ).transform(zero_fill_scaler.transform(combined_df))
    long_df = scaled_df.select(
        "split",
        KEY,
        F.posexplode_outer(F.arrays_zip("z", "z_raw_fill")).alias(SLOT, "scores"),
    )
    return map_slots_to_names(long_df, tables.roles.continuous).select(
        "split", KEY, "measure", "scores.*"
    )


def kmeans_family_features(
    spark: SparkSession, data_dir: str, clusters: int = 10, seed: int = 0
) -> DataFrame:
    """Fit k-means per measure family; return each customer's nearest cluster and distances to all centroids."""
    tables = Tables(spark, data_dir)
    train_df, combined_df = _build_fit_and_transform_inputs(
        tables, lambda split: build_summary_features(tables, split)
    )
    model = FamilyFeatures(
        list(group_by_family(tables.roles.measures)), clusters, components=0, seed=seed
    ).fit(train_df)
    family_structs = [
        F.struct(
            F.lit(clustering.suffix).alias("family"),
            F.col(clustering.cluster_id).alias("cluster_id"),
            F.col(clustering.distances).alias("distances"),
        )
        for clustering in model.clusterings
    ]
    return model.transform(combined_df).select(
        "split", KEY, F.inline_outer(F.array(*family_structs))
    )


def kmeans_statement_clusters(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("r_3", "r_1"),
    clusters: int = 8,
) -> DataFrame:
    """Cluster individual statements on the unscaled ``measures``, dropping rows where any of them is missing."""
    points = nullify_non_finite(
        Tables(spark, data_dir).raw().select(STATEMENTS.sequence, *measures)
    ).dropna()
    model = Clusterer(measures, clusters).fit(points)
    return model.transform(points).select(
        STATEMENTS.sequence,
        F.col(model.cluster_id).alias("cluster_id"),
        F.lit(model.centres)[F.col(model.cluster_id)].alias("centre"),
        F.col(model.distances).alias("distances"),
    )


def pca_features(spark: SparkSession, data_dir: str, components: int = 15) -> DataFrame:
    """Compute PCA scores from each customer's standardized latest values."""
    tables = Tables(spark, data_dir)
    train_df, combined_df = _get_latest_continuous_values(tables)
    scaler = Standardizer().fit(train_df)
    model = Projection(scaler.scaled(), components).fit(scaler.transform(train_df))
    scores = explode_cells(
        model.transform(scaler.transform(combined_df)),
        F.col(model.output),
        ["split", KEY],
    )
    return scores.withColumnsRenamed({SLOT: "component", VALUE: "score"})


def svd_family_features(
    spark: SparkSession, data_dir: str, components: int = 15
) -> DataFrame:
    """Compute truncated SVD scores from each measure family's standardized summary features."""
    tables = Tables(spark, data_dir)
    train_df, combined_df = _build_fit_and_transform_inputs(
        tables, lambda split: build_summary_features(tables, split)
    )
    model = FamilyFeatures(
        list(group_by_family(tables.roles.measures)), clusters=0, components=components
    ).fit(train_df)
    families, component_indices = zip(
        *product(
            [projection.suffix for projection in model.projections], range(components)
        )
    )
    scores = F.concat(*(projection.output for projection in model.projections))
    return explode_cells(model.transform(combined_df), scores, ["split", KEY]).select(
        "split",
        KEY,
        lookup_by_slot(families).alias("family"),
        lookup_by_slot(component_indices, "int").alias("component"),
        F.col(VALUE).alias("score"),
    )


def nmf_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] = ("d_39", "d_41", "d_45", "d_58", "d_71"),
    components: int = 4,
) -> DataFrame:
    """Apply non-negative matrix factorization to customers' latest values and save the model for new customers."""
    customers = materialize(get_latest_values(Tables(spark, data_dir).raw(), measures))
    model = NonNegativePatterns(_get_last_feature_names(measures), components).fit(
        customers
    )
    with Folder(
        spark, resolve_output_dir(spark, output_dir, "patterns")
    ).publishing() as staging:
        save_model(spark, model, f"{staging.path}/model")
    return model.transform(customers).select(
        KEY,
        F.col(model.output).alias("weights"),
        model.reconstruction().alias("reconstruction"),
    )
