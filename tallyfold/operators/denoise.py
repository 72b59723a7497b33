"""Quantize noisy measures to their underlying integer codes and dictionary-encode text categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tallyfold.functions import sql
from tallyfold.functions.aggregates import VALUE
from tallyfold.functions.blocks import SLOT, map_slots_to_names, to_cells
from tallyfold.operators.columns import null_if_missing_sql
from tallyfold.panel import STATEMENTS, Panel, Roles
from tallyfold.session import create_small_dataframe
from tallyfold.statements import QUANTIZATION_SHIFTS, QUANTIZATION_DIVISORS, TEXT_CODES

MISSING_CODE = -1
# Prevents floating-point division error from flooring a value to the previous code.
_ROUNDING_TOLERANCE = 1e-6
# Accepts values at the maximum noise level despite rounding error in the subtraction.
_NOISE_TOLERANCE = 1e-9

TextCodes = Mapping[str | None, int]


class QuantizationRule(NamedTuple):
    """Quantization parameters for a measure: ``divisor`` codes per unit, with ``shift`` codes for negative values."""

    divisor: int
    shift: int = 0


def standard_rules() -> dict[str, QuantizationRule]:
    """Return the quantization rules for all card measures known to be discrete."""
    return {
        measure: QuantizationRule(divisor, QUANTIZATION_SHIFTS.get(measure, 0))
        for divisor, measures in QUANTIZATION_DIVISORS.items()
        for measure in measures.split()
    }


def rules_from_table(rules_df: DataFrame) -> dict[str, QuantizationRule]:
    """Collect quantization rules from a DataFrame with one ``divisor`` and ``shift`` per ``measure``."""
    return {
        row.measure: QuantizationRule(row.divisor, row.shift)
        for row in rules_df.collect()
    }


def _scaled_value_sql(value: str, divisor: int | str, shift: int | str) -> str:
    """Build SQL that scales a value to steps above the lowest code. The order of operations affects rounding."""
    return f"(double({value}) + {shift} / {divisor}) / (1 / {divisor}) + {sql.literal(_ROUNDING_TOLERANCE)}"


def quantize_sql(
    value: str,
    divisor: int | str,
    shift: int | str = 0,
    missing: int | None = MISSING_CODE,
) -> str:
    """Build SQL that quantizes a noisy value, yielding ``missing`` for non-finite values or integer overflow."""
    scaled_sql = _scaled_value_sql(f"nanvl({value}, null)", divisor, shift)
    return f"coalesce(try_cast(floor({scaled_sql}) as int), {sql.literal(missing)})"


def dictionary_encode_sql(text: str, codes: TextCodes, strict: bool = False) -> str:
    """Build SQL that maps a category to its fixed code. Unknown categories yield null, or raise if ``strict``."""
    cases = " ".join(
        f"when {text} <=> {sql.literal(category)} then {code}"
        for category, code in codes.items()
    )
    fallback = (
        f"raise_error(concat('unknown category: ', coalesce({text}, 'null')))"
        if strict
        else "null"
    )
    return f"case {cases} else {fallback} end"


def denoise(
    df: DataFrame,
    rules: Mapping[str, QuantizationRule],
    text_codes: Mapping[str, TextCodes] = TEXT_CODES,
    missing: int | None = MISSING_CODE,
    strict: bool = False,
) -> DataFrame:
    """Denoise and encode raw measures in a single projection. Supports streaming DataFrames.

    Measures with a rule are quantized and text measures are encoded. In other numeric columns, NaN and infinity become
    null. Downstream steps treat the default missing code, -1, as data; pass ``missing=None`` to preserve nulls.
    """

    def denoise_field_sql(field: StructField) -> str:
        if field.name in text_codes:
            return dictionary_encode_sql(
                sql.quote_identifier(field.name), text_codes[field.name], strict
            )
        if field.name in rules:
            return quantize_sql(
                sql.quote_identifier(field.name), *rules[field.name], missing
            )
        return null_if_missing_sql(field)

    return df.selectExpr(
        *(
            f"{denoise_field_sql(field)} as {sql.quote_identifier(field.name)}"
            for field in df.schema
        )
    )


def is_unknown_text_sql(measure: str, codes: TextCodes) -> str:
    """Build a SQL predicate that matches values of a text measure that have no code."""
    return f"{sql.quote_identifier(measure)} not in ({', '.join(sql.literal(text) for text in codes if text is not None)})"


def find_invalid_cells(
    df: DataFrame,
    rules: Mapping[str, QuantizationRule],
    text_codes: Mapping[str, TextCodes] = TEXT_CODES,
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Return (sequence, ``measure``, ``problem``) for cells that cannot be denoised reliably. Nulls are always valid."""
    problems = ("nan", "infinite", "negative_code", "unknown_text")

    def problem_index_sql(field: StructField) -> str:
        name, checks = sql.quote_identifier(field.name), {}
        if field.name in text_codes:
            checks["unknown_text"] = is_unknown_text_sql(
                field.name, text_codes[field.name]
            )
        elif not isinstance(field.dataType, StringType):
            checks = {
                "nan": f"isnan({name})",
                "infinite": f"abs({name}) = double('inf')",
            }
            if field.name in rules:
                checks["negative_code"] = (
                    f"{_scaled_value_sql(name, *rules[field.name])} < 0"
                )
        cases = " ".join(
            f"when {check} then {problems.index(problem)}"
            for problem, check in checks.items()
        )
        return f"case {cases} end" if checks else "null"

    measures = Roles.of(df.schema, panel=panel).measures
    problem_ids = F.expr(
        f"array({', '.join(problem_index_sql(df.schema[name]) for name in measures)})"
    )
    invalid_df = df.filter(F.array_max(problem_ids).isNotNull())
    cells = invalid_df.select(
        panel.sequence, F.posexplode(problem_ids).alias(SLOT, "problem")
    ).filter("problem is not null")
    return map_slots_to_names(cells, measures).withColumn(
        "problem", F.expr(f"{sql.array_literal(problems, 'string')}[problem]")
    )


def audit_rules(df: DataFrame, rules: Mapping[str, QuantizationRule]) -> DataFrame:
    """Return the count and range of raw values per code. A suitable step size leaves gaps between the ranges."""
    measures = [name for name in df.columns if name in rules]
    divisor = f"{sql.array_literal([rules[name].divisor for name in measures], 'int')}[{SLOT}]"
    shift = (
        f"{sql.array_literal([rules[name].shift for name in measures], 'int')}[{SLOT}]"
    )
    by_code = to_cells(df, measures).groupBy(
        SLOT, F.expr(quantize_sql(VALUE, divisor, shift)).alias("code")
    )
    ranges = by_code.agg(
        F.count("*").alias("n_rows"),
        F.count(VALUE).alias("n_values"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
    )
    return map_slots_to_names(ranges, measures)


def infer_rules(
    df: DataFrame,
    measures: Sequence[str],
    max_divisor: int = 78,
    max_noise: float = 0.01,
    min_percent: int = 99,
) -> DataFrame:
    """Infer a quantization rule for each numeric measure that is discrete apart from noise of up to ``max_noise``.

    ``divisor`` is the smallest for which at least ``min_percent`` of the ``n_values`` lie within ``max_noise`` above a
    step. ``n_fitting`` counts those values, ``n_codes`` counts their distinct codes, and ``shift`` is the offset that
    makes the lowest code non-negative. All four are null if no divisor qualifies. The first pass evaluates all candidate
    divisors; the second computes code statistics for the measures with a qualifying divisor.
    """

    def code_sql(divisor: int | str) -> str:
        return f"try_cast(floor({VALUE} * {divisor} + {sql.literal(_ROUNDING_TOLERANCE)}) as int)"

    def fits_divisor_sql(divisor: int | str) -> str:
        return f"{VALUE} - {code_sql(divisor)} / {divisor} <= {sql.literal(max_noise + _NOISE_TOLERANCE)}"

    candidates = range(1, max_divisor + 1)
    fit_counts = F.expr(
        f"array({', '.join(f'count_if({fits_divisor_sql(divisor)})' for divisor in candidates)})"
    ).alias("fitting")
    counts = (
        to_cells(df, measures)
        .groupBy(SLOT)
        .agg(F.count(VALUE).alias("n_values"), fit_counts)
    )
    proposals = dict.fromkeys(measures, (0, None, None))
    for slot, n_values, n_fitting in counts.filter("n_values > 0").collect():
        qualifying = (
            (divisor, n)
            for divisor, n in zip(candidates, n_fitting)
            if 100 * n >= min_percent * n_values
        )
        proposals[measures[slot]] = (n_values, *next(qualifying, (None, None)))

    divisors = {
        measure: divisor for measure, (_, divisor, _) in proposals.items() if divisor
    }
    divisor_sql = f"get({sql.array_literal(divisors.values(), 'int')}, {SLOT})"
    codes = (
        to_cells(df, list(divisors))
        .filter(fits_divisor_sql(divisor_sql))
        .selectExpr(SLOT, f"bigint({code_sql(divisor_sql)}) as code")
    )
    shifts = codes.groupBy(SLOT).agg(
        F.expr("greatest(-min(code), 0) as shift"),
        F.expr("count(distinct code) n_codes"),
    )
    schema = "measure string, n_values bigint, divisor int, n_fitting bigint"
    proposals_df = create_small_dataframe(
        df.sparkSession,
        [(measure, *stats) for measure, stats in proposals.items()],
        schema,
    )
    rules_df = proposals_df.join(
        map_slots_to_names(shifts, list(divisors)), "measure", "left"
    )
    return rules_df.select(
        "measure", "n_values", "divisor", "shift", "n_fitting", "n_codes"
    )
