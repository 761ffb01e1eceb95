"""Cached batch tokenization with a `tokenizers` vocabulary, many times faster than encoding each text separately.

A byte-level BPE tokenizer never merges across certain boundaries, such as the start of whitespace.
Texts are split into pieces at those boundaries, and only pieces missing from the worker's cache are tokenized.
The ids are identical to those from encoding each text whole, which is the fallback for other tokenizer types.
"""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rackpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    changes,
    flatten_text_bytes,
    to_list_array,
    split_batches,
)
from rackpulse.llm.corpus import broadcast_with_code
from rackpulse.llm.words import SPACE

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_STRING = 256
_STRINGS_PER_CALL = 16
_MAX_CACHE_BYTES = 64 << 20

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = bytes(chr(code) in _PUNCTUATION for code in range(256))
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_WHITE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which allows encoding pieces independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens_are_plain = all(
        token["content"].isascii()
        and set(token["content"]).isdisjoint(f" \n{_PUNCTUATION}")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_tokens_are_plain
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, 0 through `len(data)`, where splitting does not change the tokenization."""
    is_visible = data > SPACE
    is_newline = data == ord("\n")
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    is_visible[non_ascii_indices] = ~_MAY_BE_WHITE_SPACE[data[non_ascii_indices - 1]]
    is_safe = np.ones(len(data) + 1, bool)
    is_safe[1:-1] = is_visible[:-1] & ((data[1:] == SPACE) | is_newline[1:])
    is_safe[2:-1] |= (
        is_visible[:-2] & is_newline[1:-1] & is_visible[2:] & (data[2:] < 0x80)
    )
    punctuation_indices = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    is_safe[punctuation_indices] |= _IS_ALPHANUMERIC[data[punctuation_indices - 1]]
    return is_safe


class Encoder:
    """A tokenizer with a bounded cache of encoded pieces. When broadcast, it persists for the worker's lifetime."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._by_pieces = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._tokenizer = None

    def _start(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _learn(self, pieces: pa.LargeBinaryArray) -> None:
        """Encode and cache new pieces, concatenating them where safe and recovering boundaries from token lengths."""
        data, piece_offsets = flatten_text_bytes(pieces)
        split_mask = (
            changes(piece_offsets // _BYTES_PER_STRING)
            | ~_safe_split_mask(data)[piece_offsets]
        )
        strings = (
            to_binary_array(data, np.append(piece_offsets[split_mask], len(data)))
            .cast(pa.large_string())
            .to_pylist()
        )
        encoded_ids = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                encoded_ids += encoding.ids
        ids = np.array(encoded_ids, self.id_type)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != piece_offsets[-1]:
            raise ValueError("the byte-level vocabulary lacks tokens for some bytes")
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._piece_ids = pa.concat_arrays(
            [
                self._piece_ids,
                to_list_array(ids, token_offsets.searchsorted(piece_offsets)),
            ]
        )

    def _places(self, unique_pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if self._pieces.nbytes + self._piece_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_to_input = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_input >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[cache_to_input[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(unique_pieces.take(misses))
        return cache_indices

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_text_bytes(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        dict_encoded = to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids = self._piece_ids.take(cache_indices).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[piece_offsets.searchsorted(text_offsets)],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of (document ids, token ids, document offsets), with `end_id` appended to each document."""
        if self._tokenizer is None:
            self._start()
        for batch in split_batches(batches, _BYTES_PER_BATCH):
            ids, offsets = (
                self._encode_by_pieces if self._by_pieces else self._encode_whole
            )(batch["text"])
            pa.default_memory_pool().release_unused()
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self._end_id
            ), offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession,
    vocabulary_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> Broadcast:
    """Broadcast an `Encoder` for a `tokenizers` JSON file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = (
        Path(vocabulary_path)
        if vocabulary_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return broadcast_with_code(spark, Encoder(path.read_text(encoding="utf-8"), end_id))
