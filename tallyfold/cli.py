"""Ingest statements, train, score and blend, or run any of the built-in reports."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.boosting import TreeSettings
from tallyfold.operators.denoise import rules_from_table
from tallyfold.operators.labels import get_valid_labels
from tallyfold.plans.ingest import ingest_statements, read_store
from tallyfold.plans.scoring import (
    SCORE_FILE_SCHEMA,
    blend_score_files,
    check_score_folder,
    score_statements,
)
from tallyfold.plans.training import TrainingSettings, run_training
from tallyfold.session import build_session
from tallyfold.sources.csv import publish_csv, read_csv
from tallyfold.sources.folders import Folder, publish_table
from tallyfold.sources.tables import SCHEMAS
from tallyfold.statements import SPLITS


def _numeric_field_defaults(settings_cls: type) -> dict[str, int | float]:
    return {
        field.name: field.default
        for field in fields(settings_cls)
        if type(field.default) in (int, float)
    }


def _settings_from_args(
    settings_cls: type, options: argparse.Namespace
) -> dict[str, int | float]:
    return {
        name: getattr(options, name) for name in _numeric_field_defaults(settings_cls)
    }


def _parse_weight(text: str) -> tuple[str, float]:
    name, _, weight = text.rpartition("=")
    if not name:
        raise argparse.ArgumentTypeError(f"expected FILE=WEIGHT, not {text!r}")
    return name, float(weight)


def _resolve_plan(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        plan = getattr(
            importlib.import_module(f"tallyfold.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        plan = None
    if not inspect.isfunction(plan) or list(inspect.signature(plan).parameters)[:2] != [
        "spark",
        "data_dir",
    ]:
        raise argparse.ArgumentTypeError(
            f"no plan {name!r}; plans are named like quality.null_drift"
        )
    return plan


def _ingest(spark: SparkSession, options: argparse.Namespace) -> str:
    """Ingest train_data.csv and test_data.csv into a denoised store."""
    rules = (
        rules_from_table(spark.read.parquet(options.rules)) if options.rules else None
    )
    ingest_statements(
        spark, options.input_dir, options.store_dir, rules, options.multiline
    )
    return options.store_dir


def _train(spark: SparkSession, options: argparse.Namespace) -> str:
    """Build features from a store, cross-validate boosted trees and score the test customers."""
    trees = TreeSettings(**_settings_from_args(TreeSettings, options))
    settings = TrainingSettings(
        **_settings_from_args(TrainingSettings, options),
        dropped=options.drop,
        trees=trees,
    )
    labels_df = get_valid_labels(
        read_csv(spark, options.labels_csv, SCHEMAS["train_labels"])
    )
    test_df = (
        None if options.skip_scoring else read_store(spark, options.store_dir, "test")
    )
    run_training(
        read_store(spark, options.store_dir, "train"),
        labels_df,
        test_df,
        options.run_dir,
        settings,
    )
    return options.run_dir


def _score(spark: SparkSession, options: argparse.Namespace) -> str:
    """Score one split of a store using the model from a previous training run."""
    score_statements(
        read_store(spark, options.store_dir, options.split),
        options.run_dir,
        options.output_dir,
    )
    return options.output_dir


def _check(spark: SparkSession, options: argparse.Namespace) -> str:
    """Validate all score files under a directory against a template."""
    template_df = read_csv(spark, options.template_csv, SCORE_FILE_SCHEMA)
    publish_csv(
        check_score_folder(spark, options.scores_dir, template_df).orderBy("file_path"),
        options.output_dir,
    )
    return options.output_dir


def _blend(spark: SparkSession, options: argparse.Namespace) -> str:
    """Blend score files into one weighted score for each customer in a template."""
    template_df = read_csv(spark, options.template_csv, SCORE_FILE_SCHEMA)
    blend_score_files(
        spark, options.scores_dir, dict(options.weight), template_df, options.output_dir
    )
    return options.output_dir


def _run(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run a built-in job or report on a directory of Parquet tables."""
    writes_files = "output_dir" in inspect.signature(options.plan).parameters
    result_df = options.plan(
        spark,
        options.data_dir,
        *([f"{options.output_dir}/files"] if writes_files else []),
    )
    publish_table(result_df, f"{options.output_dir}/result")
    return f"{options.output_dir}/result"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(
                positional, type=_resolve_plan if positional == "plan" else str
            )
        return subparser

    ingest = add_command("ingest", _ingest, "input_dir", "store_dir")
    ingest.add_argument(
        "--rules",
        help="Parquet table of measure, divisor and shift, instead of the standard rules",
    )
    ingest.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quoted text"
    )

    train = add_command("train", _train, "store_dir", "labels_csv", "run_dir")
    for name, default in (
        _numeric_field_defaults(TrainingSettings)
        | _numeric_field_defaults(TreeSettings)
    ).items():
        flag = "--" + name.replace("_", "-")
        train.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )
    train.add_argument(
        "--drop", nargs="+", default=[], metavar="MEASURE", help="measures to leave out"
    )
    train.add_argument(
        "--skip-scoring", action="store_true", help="stop after cross-validation"
    )

    score = add_command("score", _score, "store_dir", "run_dir", "output_dir")
    score.add_argument("--split", choices=SPLITS, default="test")

    add_command("check", _check, "scores_dir", "template_csv", "output_dir")

    blend = add_command("blend", _blend, "scores_dir", "template_csv", "output_dir")
    blend.add_argument(
        "--weight",
        type=_parse_weight,
        action="append",
        required=True,
        metavar="FILE=WEIGHT",
    )

    add_command("run", _run, "plan", "data_dir", "output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the path of its published output."""
    options = build_parser().parse_args(argv)
    spark = build_session()
    print(Folder(spark, options.job(spark, options)).latest().path)
