"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import get_executed_plan, create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row key salt salts fingerprint component component_id node size lot draw origin place copies target spans host
    kept n_words found margin language score n_tokens sums rare number token_ids firsts cut n_sentences part vector
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two Words",
    "naïve ÉTÉ 😀\x0b\x1c中文 \x00 x y",
    "12 34 !?",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    """Generate sentences of eight random words each. The last sentence may be shorter."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with one language and source. IDs start at 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "xx", "web", len(text or "")) for doc_id, text in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def reference_connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using breadth-first search over all pairs."""
    roots: dict[int, int] = {}
    for root in sorted(ids):
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in frontier:
            neighbors = [
                other for other in ids if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return roots


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
