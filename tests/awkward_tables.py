"""Small synthetic tables covering the edge cases their key constraints allow. No real customer data is used."""

from __future__ import annotations

import hashlib
import random
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfold.operators.denoise import standard_rules
from tallyfold.statements import FEED_MEASURES, build_statement_schema

STATEMENT_SCHEMA = to_arrow_schema(
    build_statement_schema(["row_id", "customer_id", "s_2", *FEED_MEASURES])
)
FEED_COLUMNS = {
    "line_id": pa.int64(),
    "file_name": pa.string(),
    "received_at": pa.timestamp("us", "UTC"),
    "csv_line": pa.string(),
}
EDGE_CASE_NUMBERS = [None, None, nan, inf, -inf, 0.0, -0.0, -0.01, 0.5, 1.1, 0.2]
EDGE_CASE_IDS = [
    "",
    " padded ",
    "Ünïcode",
    "\U0001f600",
    "￮",
    'a,"b"',
    "UPPER",
    "upper",
]


def make_customer_id(number: int) -> str:
    return hashlib.sha256(str(number).encode()).hexdigest()


TRAIN_CUSTOMERS = [make_customer_id(number) for number in range(50)] + EDGE_CASE_IDS
TEST_CUSTOMERS = [make_customer_id(number) for number in range(100, 125)] + [
    make_customer_id(1),
    "Ünïcode",
]


def write_table(
    output_dir: Path, name: str, rows: list[tuple], columns: dict | pa.Schema
) -> None:
    schema = pa.schema(columns)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, output_dir / f"{name}.parquet")


def make_feed_line(customer_id: str, statement_date: str, **overrides: str) -> str:
    fields = (
        dict.fromkeys(FEED_MEASURES, "0.25") | {"d_63": "CR", "d_64": "O"} | overrides
    )
    return ",".join([customer_id, statement_date, *fields.values()])


def make_feed_rows(lines: dict[int, str | None]) -> list[tuple]:
    return [
        (line_id, "feed.csv", datetime(2025, 11, 2, tzinfo=timezone.utc), line)
        for line_id, line in lines.items()
    ]


def _generate_measures(rng: random.Random, split: str) -> list:
    values = {
        name: (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.25
            else round(rng.uniform(0, 1.3), 3)
        )
        for name in FEED_MEASURES
    }
    values["d_63"] = rng.choice(["CR", "CO", "XL", "co", "CO ", "", 'say "hi",\nthere'])
    values["d_64"] = rng.choice(["O", "-1", "R", "U", None, "", " U", "Ü", "null"])
    values["b_38"] = rng.choice([1.0, 2.0, 3.0, 0.0, -0.0, None, nan])
    # Test positive and negative code overflow in separate measures. In a single sum they would cancel out, making
    # the result depend on summation order in any engine.
    values["d_65"] = rng.choice([0.0, 1.0, 3.35, 900.0, 1e12])
    values["d_49"] = rng.choice([0.0, 1.0, 1.79, -1e12])
    values["d_87"] = rng.choice([None, 0.0, -0.0])
    if split == "train":
        values |= {
            "b_42": rng.choice([None, nan]),
            "s_17": 81234.1,
            "p_1": rng.uniform(-1, 1),
            "d_116": 0.0,
        }
    return list(values.values())


def _statements(
    rng: random.Random, split: str, customers: list[str], start_date: date
) -> list[tuple]:
    """Generate skewed rows: the first customer has a third, mostly on one date. Row IDs span the int64 range."""
    days = [
        start_date + timedelta(days=offset)
        for offset in (0, 1, 29, 31, 60, 61, 90, 121, 150, 182, 213, 240, 270, 400)
    ]
    keys = [(customers[1], day) for day in days[:13]] + [
        (customers[2], day) for day in days
    ]
    keys += [(customers[3], days[4])] * 25
    keys += [
        (customer_id, day)
        for customer_id in customers[4:]
        for day in rng.choices(days, k=rng.choice([1, 1, 2, 3, 4, 5, 9]))
    ]
    keys += [
        (customers[0], rng.choice(days + [days[5]] * 20)) for _ in range(len(keys) // 2)
    ]
    rng.shuffle(keys)
    row_ids = [
        -(2**63),
        2**63 - 1,
        *(rng.choice([0, 2**60, -(2**60)]) + n for n in range(len(keys) - 2)),
    ]
    return [
        (row_id, *key, *_generate_measures(rng, split))
        for row_id, key in zip(row_ids, keys)
    ]


def _generate_feed(test_statements: list[tuple]) -> list[tuple]:
    """Generate feed rows with corrections, new customers, duplicate versions and deliberately malformed lines."""
    existing_id = TEST_CUSTOMERS[0]
    new_id = make_customer_id(999)
    lines = [
        ",".join(["customer_id", "s_2", *FEED_MEASURES]),
        None,
        "",
        "customer_id",
        "cut,short",
    ]
    lines += [
        make_feed_line(customer_id, day.isoformat(), b_1="", d_64="")
        for _, customer_id, day, *_ in test_statements[:12]
    ]
    lines += [
        make_feed_line(new_id, "2025-11-01", b_1=value)
        for value in ("1", "+2.5", "-3e-2", "1E400", "NaN", "inf", "7")
    ]
    lines += [
        make_feed_line(
            existing_id,
            "2024-02-29",
            d_63="",
            d_39="-inf",
            b_2="1234567890123456789",
            d_64="Ü ",
        )
    ]
    lines += [
        make_feed_line(bad_id, "2025-11-01")
        for bad_id in (existing_id.upper(), existing_id[:-1], existing_id + "\n", "")
    ]
    lines += [
        make_feed_line(new_id, day)
        for day in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    bad_dates = (
        "2025-02-29",
        "2025-1-01",
        "0000-01-01",
        "2025-11-01 ",
        "2025-11-01\n",
        "2025-13-01",
        "",
    )
    lines += [make_feed_line(existing_id, day) for day in bad_dates]
    bad_numbers = (
        "nan",
        "+inf",
        "Infinity",
        "1.",
        ".5",
        " 1",
        "1d",
        "0x1",
        "1e",
        "١",
        "1\n",
    )
    lines += [
        make_feed_line(existing_id, "2025-12-01", s_17=number) for number in bad_numbers
    ]
    lines += [
        make_feed_line(existing_id, "2025-12-01") + ",",
        make_feed_line(existing_id, "2025-12-01") * 50,
    ]
    rows = make_feed_rows(dict(enumerate(lines)))
    return rows[::-1] + rows[::3]


def _generate_saved_trees(rng: random.Random) -> list[tuple]:
    trees = []
    for fold in range(5):
        for tree_no in range(1, 5):
            splits = [
                {
                    "measure": rng.choice(["b_1", "b_42", "d_39", "d_63"]),
                    "stat": rng.choice(["max", "min", "mean", "std", "last"]),
                    "threshold": rng.uniform(0, 2),
                }
                for _ in range(rng.randint(2, 4))
            ]
            leaves = [rng.randint(-64, 64) / 64 for _ in range(2 ** len(splits))]
            trees.append((len(trees), fold, tree_no, splits, leaves))
    return trees[::-1]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    string = pa.string()
    int32 = pa.int32()
    float64 = pa.float64()

    test = _statements(rng, "test", TEST_CUSTOMERS, date(2024, 4, 1))
    write_table(output_dir, "test_statements", test, STATEMENT_SCHEMA)
    train = _statements(rng, "train", TRAIN_CUSTOMERS, date(1969, 9, 1))
    write_table(output_dir, "train_statements", train, STATEMENT_SCHEMA)
    write_table(output_dir, "statement_feed", _generate_feed(test), FEED_COLUMNS)

    rules = [
        (measure, *rule)
        for measure, rule in standard_rules().items()
        if measure in FEED_MEASURES
    ]
    write_table(
        output_dir,
        "denoise_rules",
        rules,
        {"measure": string, "divisor": int32, "shift": int32},
    )

    labels = [
        (customer_id, rng.choice([0, 0, 0, 0, 1, 1, 1, None, 2]))
        for customer_id in [*TRAIN_CUSTOMERS[6:], "no statements"]
    ]
    labels += [
        (TRAIN_CUSTOMERS[0], 1),
        (TRAIN_CUSTOMERS[1], 0),
        (TRAIN_CUSTOMERS[3], 0),
    ]
    write_table(
        output_dir,
        "train_labels",
        labels + labels[::4],
        {"customer_id": string, "target": int32},
    )

    template = [
        (customer_id, 0.0)
        for customer_id in [*TEST_CUSTOMERS[2:], *EDGE_CASE_IDS[:2], 'a,"b"']
    ]
    write_table(
        output_dir,
        "submission_template",
        template,
        {"customer_id": string, "prediction": float64},
    )

    scores = [
        (
            customer_id,
            path,
            rng.choice([0.25] * 9 + [0.5, 1.5, -0.0, 0.0, None, nan, inf]),
        )
        for path in ("deep/a.csv", "deep/b.csv", "flat/final/c.csv", "Deep/a.csv")
        for customer_id in TEST_CUSTOMERS + EDGE_CASE_IDS
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    scores += [(customer_id, "valid.csv", 1.0) for customer_id, _ in template]
    write_table(
        output_dir,
        "prediction_files",
        scores,
        {"customer_id": string, "file_path": string, "prediction": float64},
    )

    validation_scores = [
        (
            customer_id,
            run,
            rng.randrange(4),
            rng.choice(
                [rng.random(), rng.random(), 0.5, 0.5, 0.5, 0.0, -0.0, None, nan]
            ),
        )
        for run in ("run_a", "run_b", "run_c")
        for customer_id in [*TRAIN_CUSTOMERS, "no statements"]
    ]
    validation_scores += [
        (TRAIN_CUSTOMERS[0], "defaulters only", 0, 0.5),
        (TRAIN_CUSTOMERS[1], "payers only", 0, 0.5),
    ]
    columns = {
        "customer_id": string,
        "run_name": string,
        "fold": int32,
        "prediction": float64,
    }
    write_table(
        output_dir,
        "validation_scores",
        validation_scores + validation_scores[::5],
        columns,
    )

    features = [
        f"fe_group_{stat}_key_ID_{measure}"
        for stat in ("max", "last")
        for measure in FEED_MEASURES[:20]
    ]
    features += [
        "bias",
        "",
        "_",
        "group",
        "fe_größe__2",
        "fe_Group_max_p_1",
        "fe_group_key_ID_lastmin_sub_d_39",
    ]
    features += [
        "fe_rollingMean_window_2_b_1",
        "fe_rollingMean",
        "fe_recentDiff_interval_1_b_1",
        "a_group_",
    ]
    importances = [
        (run, fold, feature, rng.choice([0.0, 0.0, 0.0, 1.5, 8.25, None, nan, inf]))
        for run in (1, 2**40)
        for fold in range(2)
        for feature in features
    ]
    columns = {
        "run_id": pa.int64(),
        "fold": int32,
        "feature": string,
        "importance": float64,
    }
    write_table(
        output_dir, "feature_importances", importances + importances[::3], columns
    )

    splits_type = pa.list_(
        pa.struct({"measure": string, "stat": string, "threshold": float64})
    )
    columns = {
        "tree_id": pa.int64(),
        "fold": int32,
        "tree_no": int32,
        "splits": splits_type,
        "leaves": pa.list_(float64),
    }
    write_table(output_dir, "saved_trees", _generate_saved_trees(rng), columns)
