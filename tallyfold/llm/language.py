"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from excerpts of its documents. A text is compressed with
every dictionary and assigned the language with the smallest output, unless the margin over the runner-up is too small.
Long texts are compressed in chunks so that matches come from the dictionaries rather than from earlier in the text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import make_batch_udf
from tallyfold.llm.expressions import quoted_col, pack, unpack, sanitize_text
from tallyfold.session import create_small_dataframe

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_CHUNK_BYTES = 4096
_RANDOM_RANGE = 2**52


def fit(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    sample_size: int = 512,
    dictionary_bytes: int = 1 << 17,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Build each language's dictionary from a hash-based sample of about ``sample_size`` distinct texts.

    Languages are ordered by descending text count. Rows with a null language or no letters are ignored, and empty input
    produces no dictionaries. Raises ``ValueError`` if there are more than ``max_languages`` languages, which bounds the
    data that is collected and later broadcast.
    """
    text = sanitize_text(text_col)
    language = quoted_col(language_col).cast("string")
    text_hash = F.pmod(F.xxhash64(text), F.lit(_RANDOM_RANGE))
    labelled = docs.select(
        language.alias("language"), text.alias("text"), text_hash.alias("draw")
    )
    labelled = labelled.filter(
        F.col("language").isNotNull() & F.col("text").rlike(_LETTER)
    )
    counts = labelled.groupBy("language").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    counts = (
        counts.orderBy(F.desc("texts"), "language").limit(max_languages + 1).collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"{language_col} has more than {max_languages} values")

    # Oversize the excerpts because some texts are shorter than their share of the dictionary.
    quotas = [
        (
            name,
            sample_size / n,
            math.ceil(1.25 * dictionary_bytes / min(n, sample_size)),
        )
        for name, n in counts
    ]
    quotas = create_small_dataframe(
        docs.sparkSession, quotas, "language string, share double, chars int"
    )
    excerpt_start = (
        F.pmod(
            "draw", F.greatest(F.length("text") - F.col("chars") + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    sample = (
        labelled.join(F.broadcast(quotas), "language")
        .withColumn("luck", F.col("draw") / _RANDOM_RANGE / F.col("share"))
        .filter("luck < 1")
        .select(
            "luck",
            "language",
            F.col("text").substr(excerpt_start, F.col("chars")).alias("excerpt"),
        )
    )
    excerpts_by_language = {name: [] for name, _ in counts}
    for row in (
        sample.distinct()
        .orderBy("luck", "language")
        .limit(2 * sample_size * len(counts))
        .collect()
    ):
        excerpts_by_language[row.language].append(_normalize_text(row.excerpt))
    return {
        name: b"".join(excerpts)[:dictionary_bytes]
        for name, excerpts in excerpts_by_language.items()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add ``closest_language``, ``margin`` and ``language``, which is ``und`` if the margin is below ``min_margin``.

    The margin ranges from 0 to 1 and is the reduction in compressed size relative to the runner-up, or 1 if there is no
    runner-up. Ties go to the earlier dictionary. The result is ``und`` with margin 0 if the text is null or has no
    letters, or if there are no dictionaries. Classification uses the full text and no other columns. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    classify_udf = make_batch_udf(
        docs.sparkSession,
        lambda: CompressionClassifier(broadcast_dicts.value),
        "language string, margin double",
    )
    predictions = pack(docs, found=classify_udf(sanitize_text(text_col)))
    output_cols = {
        "closest_language": F.col("found.language"),
        "margin": F.col("found.margin"),
        "language": F.when(
            F.col("found.margin") >= min_margin, F.col("found.language")
        ).otherwise(UNDETERMINED),
    }
    return unpack(predictions.withColumns(output_cols), *output_cols)


class CompressionClassifier:
    """Finds the closest language and its margin for batches of texts."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        self._compressors = [
            _build_compressor(content) for content in dictionaries.values()
        ]
        self._letter = regex.compile(_LETTER)

    def __call__(self, texts: pa.Array) -> pa.Array:
        predictions = [self._closest(text) for text in texts.to_pylist()]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "margin": pa.float64()})
        )

    def _closest(self, text: str) -> tuple[str, float]:
        if not self._languages or not self._letter.search(text):
            return UNDETERMINED, 0.0
        content = _normalize_text(text)
        chunks = [
            content[start : start + _CHUNK_BYTES]
            for start in range(0, len(content), _CHUNK_BYTES)
        ]
        compressed_sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]
        best_size, runner_up_size = sorted([*compressed_sizes, math.inf])[:2]
        return (
            self._languages[compressed_sizes.index(best_size)],
            1 - best_size / runner_up_size,
        )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and collapse whitespace, since case and layout do not indicate the language.

    The result is padded with spaces so that the first and last words can match in full.
    """
    return b" %s " % b" ".join(text.lower().encode().split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that finds matches as short as four bytes and minimizes frame overhead."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=(len(content) + _CHUNK_BYTES).bit_length(),
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    # Pad the content: zstandard ignores dictionaries shorter than eight bytes and never matches the last eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
