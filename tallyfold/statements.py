"""Card statement metadata: schema, measures, category encodings and quantization parameters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyfold.panel import STATEMENTS

SPLITS = ("train", "test")

# Number of monthly statements in a complete history.
FULL_HISTORY = 13

# Measure columns in feed order, following the customer ID and date.
FEED_MEASURES = """
    b_1 b_2 b_4 b_10 b_16 b_20 b_22 b_29 b_30 b_31 b_33 b_38 b_42
    d_39 d_41 d_42 d_44 d_45 d_46 d_47 d_49 d_51 d_58 d_59 d_61 d_62 d_63 d_64 d_65 d_66 d_68 d_70 d_71 d_87
    d_114 d_116 d_117 d_120 d_124 d_126
    p_1 p_2
    r_1 r_2 r_3 r_5 r_9 r_26
    s_3 s_6 s_8 s_11 s_12 s_13 s_15 s_17
""".split()

# Measures that are categorical rather than numeric.
CATEGORICAL = (
    "b_30",
    "b_38",
    "d_63",
    "d_64",
    "d_66",
    "d_68",
    "d_114",
    "d_116",
    "d_117",
    "d_120",
    "d_126",
)

# Integer encodings for the known values of the two string measures. None represents a missing value.
TEXT_CODES = {
    "d_63": {"CR": 1, "XZ": 2, "XM": 3, "CO": 4, "CL": 5, "XL": 6},
    "d_64": {None: 1, "O": 2, "-1": 3, "R": 4, "U": 5},
}

# Quantized measures with added noise, grouped by divisor (the number of integer codes per unit).
QUANTIZATION_DIVISORS = {
    1: """b_30 b_31 b_32 b_33 b_38 b_41
          d_66 d_68 d_81 d_83 d_86 d_87 d_92 d_93 d_94 d_96 d_103 d_108 d_109 d_114 d_116 d_117 d_120 d_123
          d_125 d_126 d_127 d_129 d_135 d_137 d_139 d_140 d_143
          r_2 r_4 r_8 r_10 r_15 r_19 r_20 r_21 r_22 r_23 r_24 r_25 r_28
          s_6 s_18 s_20""",
    2: "b_22 d_78 d_79 d_82 d_84 d_91 d_111 d_138 r_5 r_11 r_16",
    3: "d_51 d_72 d_107",
    4: "d_70 d_136",
    5: "d_80 d_113",
    6: "r_9",
    7: "d_122",
    8: "d_44",
    9: "d_89",
    10: "r_3 s_15",
    11: "d_145",
    12: "b_16",
    14: "d_74",
    15: "d_75",
    17: "b_20",
    22: "d_124",
    23: "d_106",
    25: "s_11",
    28: "r_26",
    31: "r_13 r_18",
    34: "d_39",
    35: "r_17",
    38: "d_65",
    48: "d_59",
    71: "d_49",
    78: "b_4",
}

# Number of negative quantization levels, for the measures that have any.
QUANTIZATION_SHIFTS = {
    "d_59": 5,
    "d_117": 1,
    "d_124": 1,
    "d_126": 1,
    "s_11": 5,
    "s_15": 3,
}


def build_statement_schema(columns: Iterable[str]) -> StructType:
    """Build a statement schema. Columns other than the keys, date and known string measures default to double."""
    known_types = {
        STATEMENTS.sequence: LongType(),
        STATEMENTS.key: StringType(),
        STATEMENTS.time: DateType(),
        **dict.fromkeys(TEXT_CODES, StringType()),
    }
    return StructType(
        [StructField(name, known_types.get(name, DoubleType())) for name in columns]
    )
