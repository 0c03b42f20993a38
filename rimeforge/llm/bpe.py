"""Byte-pair encoding and decoding that matches the output of the tokenizers library.

Within a pre-token, the ranks of all adjacent pairs are the leaves of a segment tree. The root holds
the leftmost pair with the lowest rank, and each merge updates three leaves, so a pre-token of ``n``
bytes takes ``O(n log n)`` time. Each worker caches the pre-tokens it has encoded.

No shuffle is needed. The tokenizer file is read on the driver and broadcast.
"""

import json
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rimeforge.llm.pretokens import (
    BYTE_SYMBOLS,
    PreTokenCache,
    PreTokenizer,
    symbols_to_bytes,
)
from rimeforge.llm.tasks import add_columns, sanitize_text

_MAX_FILE_BYTES = 2**27
_ID_BYTES = 4


class Codec:
    """BPE encoder and decoder for a tokenizer file. Truncation and padding settings are ignored."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"only BPE models without {unsupported_options} are supported"
            )
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder, or none, is supported")

        self.pre_tokens = PreTokenizer(spec)
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [vocab[left + right] for left, right in pairs]
        self._byte_ids = [vocab[symbol] for symbol in BYTE_SYMBOLS]
        self._last_byte_ids = [vocab[symbol + word_suffix] for symbol in BYTE_SYMBOLS]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._packed = PreTokenCache(
            lambda pre_token: _pack_ids(self.ids_of(pre_token))
        )

        # Without a decoder, the output is the raw vocabulary strings separated by spaces.
        to_bytes, self._joint = (
            (symbols_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def ids_of(self, pre_token: str) -> list[int]:
        if pre_token in self._added:
            return [self._added[pre_token]]
        *leading, last = pre_token.encode()
        symbols = [*map(self._byte_ids.__getitem__, leading), self._last_byte_ids[last]]
        return merge_pairs(symbols, self._ranks, self._merged)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        encode_cached = self._packed.__getitem__
        packed = [
            b"".join(map(encode_cached, self.pre_tokens(text)))
            for text in texts.to_pylist()
        ]
        return pa.array(packed, pa.binary())

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        if tokens.null_count:
            offsets -= np.flatnonzero(tokens.is_null()).searchsorted(offsets)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._joint
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def merge_pairs(
    symbols: list[int], ranks: dict[tuple, int], merged_ids: list[int]
) -> list[int]:
    """Merge the leftmost lowest-ranked pair into ``merged_ids[rank]`` until no merge applies.

    Each segment tree leaf holds ``rank * n_leaves + pos`` for the pair starting at ``pos``, and
    each internal node holds the minimum of its children.
    """
    n = len(symbols)
    get_rank = ranks.get
    unranked = len(merged_ids)
    n_leaves = 1 << (n - 1).bit_length()
    sentinel = unranked * n_leaves
    symbols = [*symbols, None]
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))

    tree = [sentinel] * (2 * n_leaves)
    for pos, pair in enumerate(zip(symbols, symbols[1:n])):
        tree[n_leaves + pos] = get_rank(pair, unranked) * n_leaves + pos
    for node in range(n_leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] < sentinel:
        rank, pos = divmod(tree[1], n_leaves)
        removed_pos = next_pos[pos]
        symbols[pos], symbols[removed_pos] = merged_ids[rank], None
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for leaf in (removed_pos, pos, prev_pos[pos]) if pos else (removed_pos, pos):
            min_key = (
                get_rank((symbols[leaf], symbols[next_pos[leaf]]), unranked) * n_leaves
                + leaf
            )
            node = n_leaves + leaf
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1
    return [symbol for symbol in symbols if symbol is not None]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file for use with ``codec_of``."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def codec_of(file_text: str) -> Codec:
    """Return the per-process codec for a tokenizer file, reusing it and its cache across tasks."""
    return Codec(json.loads(file_text))


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, the little-endian 32-bit integers that trainers read.
    ``round_trip`` also adds the ``decoded_text`` that ``decode_tokens`` would produce, in the same
    pass. No BOS or EOS token is added, but a special token's string in a text encodes to its id.

    Null and empty texts have no tokens. The result depends only on the text, so duplicate rows
    encode identically. Empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> dict:
        codec = codec_of(tokenizer_broadcast.value)
        packed_ids = codec.encode(texts)
        ids = _unpack_ids(packed_ids)
        return {
            "token_ids": packed_ids if packed else ids,
            "n_tokens": ids.value_lengths(),
            "decoded_text": codec.decode(ids) if round_trip else None,
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    schema += ", decoded_text string" if round_trip else ""
    return add_columns(docs, sanitize_text(text), schema, encode_batch)


def decode_tokens(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, given as an array or packed binary, into ``decoded_text``.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list decodes
    to the empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(values: pa.Array) -> dict:
        id_lists = values if pa.types.is_list(values.type) else _unpack_ids(values)
        return {"decoded_text": codec_of(tokenizer_broadcast.value).decode(id_lists)}

    return add_columns(df, col(ids_col), "decoded_text string", decode_batch)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed: pa.Array) -> pa.Array:
    values = packed.fill_null(b"").to_pylist()
    offsets = np.cumsum([0, *map(len, values)])
    if (offsets % _ID_BYTES).any():
        raise ValueError(f"packed ids must have {_ID_BYTES} bytes each")
    return pa.ListArray.from_arrays(
        offsets // _ID_BYTES, np.frombuffer(b"".join(values), "<i4")
    )
