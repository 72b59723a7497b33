"""Byte-level BPE encoding and decoding with a pretrained ``tokenizer.json``.

Text is pre-tokenized into roughly word-sized pieces. A segment tree stores ``rank * width + position`` for each
adjacent symbol pair in a piece, so its root is the leftmost merge with the lowest rank. A merge updates three leaves
and their paths to the root. Each task caches the result for each distinct piece and vectorizes merges across pieces.
Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.batches import make_batch_udf, list_lengths, lengths_to_offsets
from tallyfold.llm.expressions import quoted_col, pack, unpack, sanitize_text
from tallyfold.sources.folders import Folder

# Pre-tokenization pattern that byte-level BPE uses to split text before merging.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEPARATOR_ID = -1
# A task clears its piece cache once the cached token ids exceed this many bytes.
_MEMO_BYTES = 12_000_000
# Minimum number of trees for vectorized merging. Below this, NumPy call overhead makes plain loops faster.
_SIDE_BY_SIDE = 24


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` by id, byte ids, ``merges`` as (left, right, merged) by rank, and added tokens."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` from any Spark-supported file system. Raise unless it is plain byte-level BPE."""
    parent_dir, _, filename = str(path).rpartition("/")
    config = json.loads(Folder(spark, parent_dir or ".").read_text(filename))
    _require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token not in added_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    return Vocabulary(
        tokens=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        ),
        merges=np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            int,
        ).reshape(-1, 3),
        added=added_tokens,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation or padding.

    Null or empty text produces an empty array. Added tokens in the text map directly to their ids. Rows are encoded
    independently, so duplicates are preserved and empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    encode_udf = make_batch_udf(
        docs.sparkSession,
        lambda: Encoder(Vocabulary(**broadcast_vocab.value)),
        "array<int>",
    )
    return docs.withColumn(ids_col, encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including added tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    decode_udf = make_batch_udf(
        df.sparkSession, lambda: Decoder(broadcast_tokens.value), "string"
    )
    return df.withColumn(text_col, decode_udf(quoted_col(ids_col)))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, equivalent to :func:`encode` then :func:`decode` in a single Python worker."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def init_codec() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(Vocabulary(**broadcast_vocab.value))
        decoder = Decoder(broadcast_vocab.value["tokens"])
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_batch_udf(
        docs.sparkSession, init_codec, "token_ids array<int>, decoded string"
    )
    return unpack(
        pack(docs, both=round_trip_udf(sanitize_text(text_col))).select(
            "row", "both.*"
        ),
        "token_ids",
        "decoded",
    )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = pa.array([*tokens, b""], pa.binary())
        self._unknown = len(tokens)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._tokens.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(list_lengths(id_lists)), token_bytes
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class Encoder:
    """Encodes batches of texts, keeping a bounded cache of encoded pieces across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = _PairRanks(vocabulary.merges)
        self._piece = regex.compile(PIECE_PATTERN)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._merged.nbytes > _MEMO_BYTES:
            self._forget()
        cache_indices = [
            np.fromiter(map(self._numbers.__getitem__, self._cut(text)), np.int32)
            for text in texts.to_pylist()
        ]
        new_pieces = list(self._numbers)[len(self._merged) :]
        self._merged = pa.concat_arrays([self._merged, self._merge(new_pieces)])
        ids_by_piece = self._merged.take(
            np.concatenate([np.empty(0, np.int32), *cache_indices])
        )
        text_offsets = lengths_to_offsets([len(indices) for indices in cache_indices])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def _forget(self) -> None:
        added_tokens = self._vocabulary.added
        self._numbers = defaultdict(
            count(len(added_tokens)).__next__, zip(added_tokens, count())
        )
        self._merged = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )

    def _cut(self, text: str) -> list[str]:
        pieces = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                pieces.append(part)
            elif _has_recent_unicode_chars(part):
                splitter = tokenizers.pre_tokenizers.Split(
                    tokenizers.Regex(PIECE_PATTERN), "isolated"
                )
                pieces += [piece for piece, _ in splitter.pre_tokenize_str(part)]
            else:
                pieces += self._piece.findall(part, concurrent=False)
        return pieces

    def _merge(self, pieces: list[str]) -> pa.ListArray:
        """Return the token ids of each piece. Pieces are padded to a power-of-two width and batched by width."""
        piece_bytes = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, piece_bytes), np.int64, len(piece_bytes))
        offsets = lengths_to_offsets(lengths)
        symbols = self._vocabulary.byte_ids[
            np.frombuffer(b"".join(piece_bytes), np.uint8)
        ]
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights).tolist():
            piece_indices = np.flatnonzero(heights == height)
            valid_mask = np.arange(1 << height) < lengths[piece_indices, None]
            positions = (offsets[piece_indices, None] + np.arange(1 << height))[
                valid_mask
            ]
            padded = np.full(valid_mask.shape, _SEPARATOR_ID)
            padded[valid_mask] = symbols[positions]
            symbols[positions] = _MergeTrees(padded, self._ranks).merge()[valid_mask]
        is_token = symbols != _SEPARATOR_ID
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], symbols[is_token].astype(np.int32)
        )


class _PairRanks:
    """Looks up the merge rank of a token id pair. Unmergeable pairs get ``none``, a sentinel above all ranks."""

    def __init__(self, merges: np.ndarray):
        self.none = len(merges)
        self.merged_ids = np.ascontiguousarray(merges[:, 2])
        self._by_key = dict(zip((merges[:, 0] << 32 | merges[:, 1]).tolist(), count()))
        self._keys, self._ranks = np.array(
            [*sorted(self._by_key.items()), (2**63 - 1, self.none)]
        ).T.copy()

    def of_one(self, left: int, right: int) -> int:
        return self._by_key.get(left << 32 | right, self.none)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], self.none)


class _MergeTrees:
    """A segment tree and a circular linked list of active symbols per row. Rows must end with ``_SEPARATOR_ID``."""

    def __init__(self, symbols: np.ndarray, ranks: _PairRanks):
        num_rows, width = symbols.shape
        positions = np.arange(width)
        self.symbols = symbols
        self.ranks = ranks
        self.width = width
        self.after = np.tile(np.roll(positions, -1), (num_rows, 1))
        self.before = np.tile(np.roll(positions, 1), (num_rows, 1))
        self.trees = np.zeros((num_rows, 2 * width), np.int64)
        self.trees[:, width:] = (
            ranks.of_many(symbols, np.roll(symbols, -1, axis=1)) * width + positions
        )
        while (width := width // 2) > 0:
            children = self.trees[:, 2 * width : 4 * width]
            self.trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

    def merge(self) -> np.ndarray:
        """Apply merges until no mergeable pair remains, replacing removed symbols with ``_SEPARATOR_ID``."""
        rows = self._mergeable(np.arange(len(self.symbols)))
        while len(rows) >= _SIDE_BY_SIDE:
            self._merge_roots(rows)
            rows = self._mergeable(rows)
        for row in rows:
            self._finish(row)
        return self.symbols

    def _mergeable(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.trees[rows, 1] < self.ranks.none * self.width]

    def _merge_roots(self, rows: np.ndarray) -> None:
        """Apply the lowest-rank merge to each of the given rows in one vectorized step."""
        symbols, next_pos, prev_pos, trees = (
            arr.ravel() for arr in (self.symbols, self.after, self.before, self.trees)
        )
        ranks = self.ranks
        width = self.width
        offsets = rows * self.width
        rank, pos = np.divmod(trees[2 * offsets + 1], width)
        removed_pos = next_pos[offsets + pos]
        left = prev_pos[offsets + pos]
        merged_id = ranks.merged_ids[rank]
        right = next_pos[offsets + removed_pos]
        symbols[offsets + pos], symbols[offsets + removed_pos] = (
            merged_id,
            _SEPARATOR_ID,
        )
        next_pos[offsets + pos], prev_pos[offsets + right] = right, pos
        for leaf, rank in (
            (left, ranks.of_many(symbols[offsets + left], merged_id)),
            (pos, ranks.of_many(merged_id, symbols[offsets + right])),
            (removed_pos, ranks.none),
        ):
            node, min_key = width + leaf, rank * width + leaf
            for _ in range(width.bit_length()):
                flat_index = 2 * offsets + node
                trees[flat_index] = min_key
                node = node >> 1
                min_key = np.minimum(min_key, trees[flat_index ^ 1])

    def _finish(self, row: int) -> None:
        """Apply all remaining merges to a single row."""
        symbols, next_pos, prev_pos, tree = (
            arr[row].data for arr in (self.symbols, self.after, self.before, self.trees)
        )
        ranks = self.ranks
        width = self.width
        merged_ids = self.ranks.merged_ids.data
        while tree[1] < ranks.none * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            left = prev_pos[pos]
            merged_id = merged_ids[rank]
            right = next_pos[removed_pos]
            symbols[pos], symbols[removed_pos] = merged_id, _SEPARATOR_ID
            next_pos[pos], prev_pos[right] = right, pos
            for leaf, rank in (
                (left, ranks.of_one(symbols[left], merged_id)),
                (pos, ranks.of_one(merged_id, symbols[right])),
                (removed_pos, ranks.none),
            ):
                node, min_key = width + leaf, rank * width + leaf
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])


def _has_recent_unicode_chars(text: str) -> bool:
    """Check for recently added Unicode characters, which regex engines may classify differently as letters.

    Such text is split with the regex engine that was used to build the vocabulary.
    """
    if len(text.encode("latin-1", "ignore")) == len(text):
        return False
    return any(unicodedata.category(char) == "Cn" for char in set(text))


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space, dropout or word affixes is supported"
        )
