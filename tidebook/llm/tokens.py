"""Tokenization with a `tokenizers` vocabulary file and a word-level cache.

The library takes microseconds per word, and most words repeat. Texts are therefore split into pieces at boundaries
that cannot affect tokenization, and only pieces missing from the worker's cache are encoded.
"""

import json
import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidebook.llm.arrays import lengths_to_offsets
from tidebook.llm.rans import TOKEN_ID_DTYPE
from tidebook.llm.texts import to_binary_array, flatten, hash_spans

# Per-worker cache limits: the number of pieces (at most 64 bytes of memory each) and the longest piece to cache.
MAX_CACHED_PIECES = 2**21
MAX_CACHED_BYTES = 64

# Tokenizer steps whose output is unchanged when a text is split between a word and the following space or newline.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `SharedTokenizer`, so executors do not need access to the file."""
    return spark.sparkContext.broadcast(
        SharedTokenizer(Path(path).read_text(encoding="utf-8"))
    )


class _BinaryBuffer:
    """A fixed-capacity, append-only buffer of binary values. Index 0 holds the empty value."""

    def __init__(self, max_values: int, max_bytes: int):
        self._data = np.zeros(max_bytes, np.uint8)
        self._offsets = np.zeros(max_values + 2, np.int32)
        self.count = 1

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._offsets[self.count]
        return (
            self.count + len(values) < len(self._offsets)
            and values.total_values_length <= free_bytes
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), used_bytes = flatten(values), self._offsets[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


class _PieceCache:
    """A vectorized memoization cache for a function of non-empty binary values. The cache is cleared when full."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._clear()

    def __call__(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten(pieces)
        slots = hash_spans(
            data, offsets[:-1], np.diff(offsets).clip(max=MAX_CACHED_BYTES)
        ) % len(self._entries)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._keys.take(entries), pieces)
        keys = pieces.filter(is_miss)
        values = self._compute(keys)
        results = pc.replace_with_mask(self._values.take(entries), is_miss, values)
        is_cacheable = np.diff(flatten(keys)[1]) <= MAX_CACHED_BYTES
        self._store(
            slots[is_miss.to_numpy(zero_copy_only=False)][is_cacheable],
            keys.filter(is_cacheable),
            values.filter(is_cacheable),
        )
        return results

    def _store(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        if self._keys.has_room(keys) and self._values.has_room(values):
            self._entries[slots] = self._keys.count + np.arange(len(keys))
            self._keys.extend(keys)
            self._values.extend(values)
        else:
            self._clear()

    def _clear(self) -> None:
        self._entries = np.zeros(4 * self._capacity, np.int32)
        self._keys = _BinaryBuffer(self._capacity, 16 * self._capacity)
        self._values = _BinaryBuffer(self._capacity, 24 * self._capacity)


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`, followed by an end id.

    Falls back to encoding whole texts if any tokenizer step is not known to be safe for word-level encoding.
    """

    def __init__(self, tokenizer_json: str, cached_pieces: int = MAX_CACHED_PIECES):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _supports_word_level_encoding(config)
        self._divider = (
            config["added_tokens"][0]
            if self._wordwise and config["added_tokens"]
            else None
        )
        self._cache = _PieceCache(self._encode_pieces, cached_pieces)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Invalid UTF-8 is replaced."""
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            before_whitespace = np.flatnonzero(
                (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            )
            is_boundary[before_whitespace + 1] = ~_build_whitespace_end_mask()[
                data[before_whitespace]
            ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, piece_offsets = flatten(
            self._cache(pieces.dictionary).take(pieces.indices)
        )
        offsets = (
            piece_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            self._encode_together(texts[start : start + 256])
            for start in range(0, len(texts), 256)
        ]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _encode_together(self, texts: list[bytes]) -> pa.Array:
        """Encode pieces in a single call where possible, by joining them with a special token.

        This works because the library encodes the segments between special tokens independently.
        """
        if self._divider:
            token_ids = np.array(
                self._ids_of(self._divider["content"].encode().join(texts)),
                TOKEN_ID_DTYPE,
            )
            is_separator = token_ids == self._divider["id"]
            lengths = (
                np.diff(np.flatnonzero(is_separator), prepend=-1, append=len(token_ids))
                - 1
            )
            if len(lengths) == len(texts):
                return to_binary_array(
                    token_ids[~is_separator], lengths_to_offsets(lengths)
                )
        return pa.array(
            [np.array(self._ids_of(text), TOKEN_ID_DTYPE).tobytes() for text in texts],
            pa.binary(),
        )

    def _ids_of(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcastable tokenizer definition. Each worker caches its encoder for as long as its tasks use the broadcast."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        # Each task has one core, so the library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition)


@cache
def _build_whitespace_end_mask() -> np.ndarray:
    """Build a lookup table marking each byte value that ends the UTF-8 encoding of a whitespace character."""
    return np.isin(
        np.arange(256),
        [c.encode()[-1] for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()],
    )


def _supports_word_level_encoding(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in pattern.items())
            for pattern in patterns
        )

    def depends_on_context(token: dict) -> bool:
        flags = (
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return any(flags) or any(map(str.isspace, token["content"]))

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches_any(step, _WORD_LEVEL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(first_step, _WORD_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(map(depends_on_context, config["added_tokens"]))
    )
