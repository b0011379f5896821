"""Encoding and decoding with a byte-pair vocabulary in the file format of the `tokenizers` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from parcelmart.llm.merging import NO_TOKEN, MergeTable
from parcelmart.llm.word_splitting import WordSplitter
from parcelmart.llm.workers import list_array, batch_udf, text_or_empty

_TOKEN_ID_DTYPE = np.dtype("<i4")
_KNOWN_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 32
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class _ChunkCache(dict):
    """Bounded cache of token ids by chunk. Until `settle` is called, the n-th distinct miss has placeholder id ~n."""

    def __init__(self) -> None:
        self._new: dict[bytes, int] = {}

    def __missing__(self, chunk: bytes) -> bytes:
        return (~self._new.setdefault(chunk, len(self._new))).to_bytes(
            _TOKEN_ID_DTYPE.itemsize, "little", signed=True
        )

    def settle(self, encode: Callable[[Sequence[bytes]], list[bytes]]) -> list[bytes]:
        """Encode the pending chunks and return their ids in order, caching those within the length limit."""
        pending, self._new = list(self._new), {}
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(min(len(self) + len(pending) - _KNOWN_CHUNKS, len(self))):
            self.popitem()
        encoded = encode(pending)
        self.update(
            (chunk, ids)
            for chunk, ids in zip(pending, encoded)
            if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
        )
        return encoded


class Codec:
    """Worker-local BPE encoder and decoder for a vocabulary.

    Texts are split into independently encodable chunks, so that each distinct chunk is encoded once.
    If the tokenizer discards whitespace, chunks are whitespace-delimited; otherwise each text is one chunk.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
        unsupported_options += [
            token[name] for token in added_tokens for name in _UNSUPPORTED_TOKEN_OPTIONS
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError(
                "only plain byte-pair vocabularies with a word splitter are supported"
            )
        self._splitter = WordSplitter(tokenizer, config["pre_tokenizer"])
        self._decoder = tokenizer.decoder

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_symbols = _build_symbol_table(vocab, "")
        self._last_symbols = _build_symbol_table(
            vocab, model["end_of_word_suffix"] or ""
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        special_pattern = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

        spaced_ids, a_ids, b_ids = self._encode_chunks([b" a \t\n\v\f\rb ", b"a", b"b"])
        self._drops_space = spaced_ids == a_ids + b_ids
        self._memory = _ChunkCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Look up all chunks in the cache, then batch-encode the misses and replace their placeholders."""
        lookup_chunk = self._memory.__getitem__
        split_chunks = bytes.split if self._drops_space else lambda text: [text]
        buffers = [
            b"".join(map(lookup_chunk, split_chunks(text)))
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        new_ids, new_offsets = _flatten_id_lists(
            self._memory.settle(self._encode_chunks)
        )
        provisional_ids, text_offsets = _flatten_id_lists(buffers)

        lengths = np.ones(len(provisional_ids), np.int64)
        placeholder_indices = np.flatnonzero(provisional_ids < 0)
        replacements = pa.ListArray.from_arrays(new_offsets, new_ids).take(
            ~provisional_ids[placeholder_indices]
        )
        lengths[placeholder_indices] = pc.list_value_length(replacements).to_numpy()
        ids = np.repeat(provisional_ids, lengths)
        ids[ids < 0] = replacements.flatten().to_numpy()
        return list_array(
            ids, np.diff(np.cumulative_sum(lengths, include_initial=True)[text_offsets])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.minimum(
                ids.flatten().fill_null(-1).to_numpy().astype(np.uint64), unknown_id
            )
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        if tokens.null_count:
            row_indices = np.repeat(np.arange(len(ids)), lengths)[
                tokens.is_valid().to_numpy(zero_copy_only=False)
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(row_indices, minlength=len(ids))
        tokens = list_array(tokens, lengths)
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())

    def _encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each chunk, packed as bytes for cheap concatenation."""
        words = []
        special_ids_by_index = {}
        word_offsets = [0]
        for chunk in chunks:
            for segment in self._special.split(chunk.decode()):
                if segment in self._special_ids:
                    # Use a single-symbol word as a placeholder for the special token.
                    special_ids_by_index[len(words)] = self._special_ids[segment]
                    words.append(" ")
                elif segment:
                    words += self._splitter.words(segment)
            word_offsets.append(len(words))

        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, words)])
        symbols = self._inner_symbols.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbols.take(
            code_points[last_indices], mode="clip"
        )
        symbols[last_indices[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )

        symbols, offsets = _drop_missing_ids(symbols, offsets)
        ids, offsets = _drop_missing_ids(
            self._merges.apply(symbols, np.diff(offsets)), offsets
        )
        packed = ids.astype(_TOKEN_ID_DTYPE).tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                (offsets[word_offsets] * _TOKEN_ID_DTYPE.itemsize).tolist()
            )
        ]


def _build_symbol_table(ids: Mapping[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus `suffix`. The last entry covers all higher code points."""
    symbol_ids = {
        ord(token[0]): token_id
        for token, token_id in ids.items()
        if token[1:] == suffix
    }
    return np.array(
        [
            symbol_ids.get(code_point, NO_TOKEN)
            for code_point in range(max(symbol_ids, default=0) + 2)
        ]
    )


def _flatten_id_lists(buffers: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate packed id lists and return the flat id array and the list offsets."""
    return (
        np.frombuffer(b"".join(buffers), _TOKEN_ID_DTYPE),
        np.cumsum([0, *map(len, buffers)]) // _TOKEN_ID_DTYPE.itemsize,
    )


def _drop_missing_ids(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_valid = ids != NO_TOKEN
    return ids[is_valid], np.cumulative_sum(is_valid, include_initial=True)[offsets]


@lru_cache(maxsize=2)
def _get_codec(tokenizer_json: str) -> Codec:
    return Codec(tokenizer_json)


class Vocabulary:
    """A fixed-size vocabulary, read from a file on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        self._spark = spark
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenize each text into a `token_ids` column, replacing any existing column of that name.

        No special tokens are inserted and no padding or truncation is applied, but a literal special token in
        the text is encoded as that token. Null or empty text yields no ids. All rows and other columns are preserved.
        """
        return docs.withColumn("token_ids", self.ids(text_column))

    def decode(self, rows: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add a `decoded` text column, replacing any existing column of that name. Special tokens are included.

        If the vocabulary has no decoder, tokens are joined with spaces. A null list yields an empty
        string, and null or unknown ids are skipped.
        """
        return rows.withColumn(
            "decoded", self.with_codec(Codec.decode, "string")(ids_column)
        )

    def ids(self, text_column: str = "text") -> Column:
        return self.with_codec(Codec.encode, "array<int>")(text_or_empty(text_column))

    def with_codec(
        self, func: Callable[[Codec, pa.Array], pa.Array], return_type: str
    ) -> Callable[..., Column]:
        """Wrap `func(codec, batch)` as a batch UDF. Nested UDFs run consecutively in the same worker."""
        broadcast_json = self._definition
        return batch_udf(
            self._spark,
            lambda batch: func(_get_codec(broadcast_json.value), batch),
            return_type,
        )
