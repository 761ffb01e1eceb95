"""Deduplicate passages across documents using recompression, keeping the earliest occurrence.

Documents are hash-partitioned once into blocks of bounded size (the `shelf` column). Duplicates are then
found with two distributed key lookups:

1. Candidate generation: find core symbols that also occur in another document. Every duplicate window has one.
2. Verification: check which candidate windows occur verbatim in an earlier document.

Each lookup request describes a run of consecutive windows with the same key. Requests are combined by key at
every hop, starting map-side in their own block, and only those from the earliest document are forwarded. This
avoids skew even if a passage occurs in a third of all documents. Texts are shuffled once, and the candidate,
verification and removal stages reuse that shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from rackpulse.llm.arrays import (
    sizes_to_offsets,
    changes,
    flatten_text_bytes,
    to_list_array,
    parent_indices,
    concat_ranges,
    iter_text_slices,
)
from rackpulse.llm.corpus import select_id_and_text
from rackpulse.llm.parcels import (
    FAN_OUT,
    PACKED_RECORDS_SCHEMA,
    ShuffleRouter,
    unpack_records,
)
from rackpulse.llm.recompression import learn_class_splits, compute_window_cores
from rackpulse.llm.words import PRESERVE_CASE, Words, split_words

DOCUMENT_BLOCK_BYTES = 4 << 20

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_MAX_DOC_ID = np.iinfo(np.int64).max

# A window is identified by the index of its first word within the block.
_RESPONSE_DTYPE = np.dtype([("to", "<u4"), ("first", "<i4"), ("count", "<i4")])


@dataclass(frozen=True)
class _DuplicateKeyLookup:
    """Distributed lookup of keys that also occur in an earlier document, or in any other if `either_way` is set.

    A key consists of `1 + lanes` 32-bit lanes. The first selects the destination group and is sent only as
    that group ID.
    """

    route: ShuffleRouter
    lanes: int
    either_way: bool

    @property
    def layout(self) -> np.dtype:
        run_fields = [
            ("doc_id", "<i8"),
            ("shelf", "<u4"),
            ("first", "<i4"),
            ("count", "<i4"),
            ("found", "?"),
        ]
        return np.dtype([("to", "<u4"), ("key", "<u4", (self.lanes,)), *run_fields])

    def about(
        self, block_id: int, windows: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Build one request record per run of consecutive windows with the same key."""
        keys = keys.view("<u4").reshape(len(windows), 1 + self.lanes)
        is_start = changes(windows - np.arange(len(windows))) | changes(doc_ids)
        for lane in keys.T:
            is_start |= changes(lane)
        run_starts = np.flatnonzero(is_start)
        records = np.zeros(len(run_starts), self.layout)
        keys = keys.take(run_starts, axis=0)
        records["to"], records["key"] = keys[:, 0] % self.route.groups, keys[:, 1:]
        records["doc_id"], records["shelf"] = doc_ids[run_starts], block_id
        records["first"], records["count"] = windows[run_starts], np.diff(
            run_starts, append=len(windows)
        )
        return records

    def compare(self, group: int, records: np.ndarray) -> np.ndarray:
        """Flag duplicate keys among `records` and stop forwarding all but each key's earliest document."""
        key_buffer = pa.py_buffer(
            np.column_stack([records["to"], records["key"]]).tobytes()
        )
        encoded_keys = pa.Array.from_buffers(
            pa.binary(4 + 4 * self.lanes), len(records), [None, key_buffer]
        ).dictionary_encode()
        key_ids = encoded_keys.indices.to_numpy().astype(np.int64)
        doc_ids = records["doc_id"].copy()
        min_doc_ids = np.full(len(encoded_keys.dictionary), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, key_ids, doc_ids)
        is_later = doc_ids > min_doc_ids[key_ids]
        records["found"] |= (
            np.bincount(key_ids[is_later], minlength=len(min_doc_ids))[key_ids] > 0
            if self.either_way
            else is_later
        )
        records["to"][is_later] = group
        return records

    def ask(self, block_id: int, records: Sequence[np.ndarray]) -> pa.Table:
        return self.route.send(
            block_id, self.compare(block_id, np.concatenate(records))
        )

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Resolve the requests and route the matching runs back to their source blocks as packed records."""

        def resolve_requests(
            key: tuple[pa.Scalar, ...], packed_records: pa.Table
        ) -> pa.Table:
            group = key[0].as_py()
            records = self.compare(group, unpack_records(packed_records, self.layout))
            return self.route.send(
                group,
                records[records["found"]][["shelf", "first", "count"]].astype(
                    _RESPONSE_DTYPE
                ),
            )

        routed_df = self.route.deliver(requests_df, self.layout, self.compare)
        return self.route.deliver(
            routed_df.groupBy("group").applyInArrow(
                resolve_requests, PACKED_RECORDS_SCHEMA
            ),
            _RESPONSE_DTYPE,
        )


def _iter_block_documents(block: pa.Table) -> Iterator[tuple[pa.Table, Words, int]]:
    """Yield document batches in deterministic order, each with its words and its word offset in the block."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    word_offset = 0
    for span in iter_text_slices(block["text"]):
        words = split_words(block["text"][span], PRESERVE_CASE)
        yield block[span], words, word_offset
        word_offset += len(words.starts)


def _window_doc_ids(
    documents: pa.Table, words: Words, windows: np.ndarray
) -> np.ndarray:
    return np.repeat(
        documents["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
        np.diff(windows.searchsorted(words.bounds)),
    )


def _build_confirmed_window_lookup(
    responses: pa.Table,
) -> Callable[[Words, int], np.ndarray]:
    """Build a function that returns a batch's confirmed windows, indexed relative to the batch's first word."""
    runs = unpack_records(responses, _RESPONSE_DTYPE)
    windows = np.sort(concat_ranges(runs["first"], runs["count"]))
    return (
        lambda words, word_offset: windows[
            slice(*windows.searchsorted([word_offset, word_offset + len(words.starts)]))
        ]
        - word_offset
    )


def _compute_window_digests(words: Words, windows: np.ndarray, size: int) -> np.ndarray:
    """Compute a 128-bit digest of the raw bytes of each window's words, with whitespace normalized."""
    covered_indices = np.flatnonzero(_coverage_mask(windows, size, len(words.starts)))
    joined_bytes = flatten_text_bytes(
        words.joined(covered_indices, np.array([0, len(covered_indices)]))
    )[0].tobytes()
    offsets = sizes_to_offsets(
        words.ends[covered_indices] - words.starts[covered_indices] + 1
    )
    window_starts = covered_indices.searchsorted(windows)
    byte_ranges = zip(
        offsets[window_starts].tolist(), (offsets[window_starts + size] - 1).tolist()
    )
    return np.frombuffer(
        b"".join(
            [
                xxhash.xxh3_128_digest(joined_bytes[start:end])
                for start, end in byte_ranges
            ]
        ),
        "<u4",
    )


def _coverage_mask(windows: np.ndarray, size: int, word_count: int) -> np.ndarray:
    deltas = np.zeros(word_count + 1, np.int64)
    deltas[windows] += 1
    deltas[windows + size] -= 1
    return deltas[:-1].cumsum() > 0


def _remove_windows(
    documents: pa.Table, words: Words, windows: np.ndarray, size: int
) -> pa.Table:
    is_removed = _coverage_mask(windows, size, len(words.starts))
    n_removed = np.diff(sizes_to_offsets(is_removed)[words.bounds])
    doc_indices = parent_indices(words.bounds)
    retained_indices = np.flatnonzero(~is_removed & (n_removed > 0)[doc_indices])
    deduplicated_texts = words.joined(
        retained_indices, retained_indices.searchsorted(words.bounds)
    ).cast(pa.string())

    run_offsets = np.append(
        np.flatnonzero(changes(is_removed) | changes(doc_indices)), len(is_removed)
    )
    removed_runs = np.flatnonzero(is_removed[run_offsets[:-1]])
    starts = run_offsets[removed_runs]
    ends = run_offsets[removed_runs + 1]
    doc_starts = words.bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": pc.if_else(
                n_removed > 0, deduplicated_texts, documents["text"].cast(pa.string())
            ),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": to_list_array(spans, starts.searchsorted(words.bounds)),
        }
    )


def remove_repeated_passages(
    documents_df: DataFrame,
    window: int = 13,
    shelf_bytes: int = DOCUMENT_BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input, so
    the earliest copy of a passage is always retained. There are no false negatives, and windows match only if
    their digests agree in at least 96 bits. `shelf_bytes` (the block size) and `fan_out` limit the work per task
    and do not affect the result.

    Returns one row per input row with `doc_id`, `text`, `n_words`, `n_removed` and `removed` (end-exclusive spans
    of word indices). If words are removed from a text, the remaining words are joined with single spaces. Other
    texts, including nulls, are unchanged, and a null text has zero words. Rows with the same ID are not
    deduplicated against each other, and null IDs sort last. Texts are never truncated. Empty input produces no
    rows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = select_id_and_text(documents_df)
    total_bytes = (
        texts_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 0
    )
    class_splits = learn_class_splits(texts_df, window)
    router = ShuffleRouter(
        total_bytes // shelf_bytes
        + documents_df.sparkSession.sparkContext.defaultParallelism,
        fan_out,
    )
    core_lookup = _DuplicateKeyLookup(router, lanes=1, either_way=True)
    digest_lookup = _DuplicateKeyLookup(router, 3, either_way=False)

    def build_candidate_requests(
        key: tuple[pa.Scalar, ...], block: pa.Table
    ) -> pa.Table:
        block_id, records = key[0].as_py(), []
        for batch, words, word_offset in _iter_block_documents(block):
            windows = words.windows(window)[0]
            cores = compute_window_cores(words.hashes(), windows, window, class_splits)
            records.append(
                core_lookup.about(
                    block_id,
                    word_offset + windows,
                    _window_doc_ids(batch, words, windows),
                    cores,
                )
            )
        return core_lookup.ask(block_id, records)

    def build_verification_requests(
        key: tuple[pa.Scalar, ...], block: pa.Table, responses: pa.Table
    ) -> pa.Table:
        block_id = key[0].as_py()
        records = []
        get_candidate_windows = _build_confirmed_window_lookup(responses)
        for batch, words, word_offset in _iter_block_documents(block):
            windows = get_candidate_windows(words, word_offset)
            digests = _compute_window_digests(words, windows, window)
            records.append(
                digest_lookup.about(
                    block_id,
                    word_offset + windows,
                    _window_doc_ids(batch, words, windows),
                    digests,
                )
            )
        return digest_lookup.ask(block_id, records)

    def remove_duplicates(block: pa.Table, responses: pa.Table) -> pa.Table:
        get_duplicate_windows = _build_confirmed_window_lookup(responses)
        return pa.concat_tables(
            _remove_windows(
                batch, words, get_duplicate_windows(words, word_offset), window
            )
            for batch, words, word_offset in _iter_block_documents(block)
        )

    def group_by_block():
        return texts_df.withColumn(
            "shelf", pmod(xxhash64("doc_id", "text"), lit(router.groups))
        ).groupBy("shelf")

    candidates_df = core_lookup.answers(
        group_by_block().applyInArrow(build_candidate_requests, PACKED_RECORDS_SCHEMA)
    )
    verified_df = digest_lookup.answers(
        group_by_block()
        .cogroup(candidates_df.groupBy("group"))
        .applyInArrow(build_verification_requests, PACKED_RECORDS_SCHEMA)
    )
    return (
        group_by_block()
        .cogroup(verified_df.groupBy("group"))
        .applyInArrow(remove_duplicates, _RESULT_SCHEMA)
    )
