"""Store a tokenized corpus as wavelet-matrix shards that support full scans, random access, counting and search."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from rackpulse.llm.arrays import to_binary_array, iter_bounded_slices
from rackpulse.llm.corpus import select_id_and_text
from rackpulse.llm.files import (
    open_file,
    publish_file,
    read_manifest,
    ensure_no_existing_output,
    repartition_manifest,
    write_manifest,
)
from rackpulse.llm.tokens import END_OF_DOCUMENT, broadcast_encoder
from rackpulse.llm.wavelet import ShardReader, encode_shard
from rackpulse.operators.series import rows_through_current
from rackpulse.sources.workspace import materialize, staging_folder

TOKENS_PER_SHARD = 1 << 21

_SHARDS_PER_TASK = 4
_TOKENS_PER_BATCH = 1 << 19
_POSITIONS_PER_CELL = 1 << 20


def _group_into_shards(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    tokens_per_shard: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Regroup encoded documents into shards, ending each with the document that reaches `tokens_per_shard`."""
    doc_ids = pa.array([], pa.int64())
    tokens = np.empty(0, np.uint16)
    offsets = np.zeros(1, np.int64)
    for batch_ids, batch_tokens, batch_offsets in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_ids])
        offsets = np.append(offsets, len(tokens) + batch_offsets[1:])
        tokens = np.append(tokens, batch_tokens)
        while len(tokens) >= tokens_per_shard:
            n_docs = int(offsets.searchsorted(tokens_per_shard))
            yield doc_ids[:n_docs], tokens[: offsets[n_docs]], offsets[: n_docs + 1]
            doc_ids = doc_ids[n_docs:]
            tokens = tokens[offsets[n_docs] :]
            offsets = offsets[n_docs:] - offsets[n_docs]
    if len(doc_ids):
        yield doc_ids, tokens, offsets


def _with_start_offsets(files_df: DataFrame) -> DataFrame:
    """Add `start`, each file's global token offset. The unpartitioned window only sees one row per write task."""
    n_tokens = col("n_tokens")
    task_totals_df = files_df.groupBy("task").agg(F.sum(n_tokens).alias("n_tokens"))
    task_offsets_df = task_totals_df.select(
        "task",
        (
            F.sum(n_tokens).over(rows_through_current(Window.orderBy("task")))
            - n_tokens
        ).alias("before"),
    )
    offset_in_task = (
        F.sum(n_tokens).over(
            rows_through_current(Window.partitionBy("task").orderBy("number"))
        )
        - n_tokens
    )
    start = (col("before") + offset_in_task).alias("start")
    return files_df.join(task_offsets_df, "task").select(
        "file", "n_bytes", "n_documents", "n_tokens", start
    )


def write_token_shards(
    documents_df: DataFrame,
    folder: str,
    vocabulary_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write shards in ascending `doc_id` order to a new shared folder.

    Returns the manifest: `file`, `n_bytes`, `n_documents`, `n_tokens` and `start`, the file's global token offset.
    A null or empty text encodes to `end_id` alone. Documents are never split, so a long one can oversize its shard.
    Every row is written: duplicate ids are ordered by a hash of their text, and null ids sort last. Empty
    input produces an empty manifest. Columns other than `doc_id` and `text` are ignored.
    """
    if tokens_per_shard < 1:
        raise ValueError("tokens_per_shard must be positive")
    spark = documents_df.sparkSession
    ensure_no_existing_output(spark, folder)
    encoder_bc = broadcast_encoder(spark, vocabulary_path, end_id)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        shards = _group_into_shards(encoder_bc.value.encode(batches), tokens_per_shard)
        for shard_index, (doc_ids, tokens, offsets) in enumerate(shards):
            content = encode_shard(doc_ids, tokens, offsets)
            file_name, n_bytes = publish_file(
                folder, f"tokens-{partition_id:06d}-{shard_index:04d}", ".wm", content
            )
            stats = {
                "n_bytes": n_bytes,
                "n_documents": len(doc_ids),
                "n_tokens": len(tokens),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "number": shard_index,
                        "file": file_name,
                        **stats,
                    }
                ]
            )

    sort_keys = col("doc_id").asc_nulls_last(), col("tie")
    keyed_df = select_id_and_text(documents_df).withColumn("tie", xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "task long, number long, file string, n_bytes long, n_documents long, n_tokens long"
    with staging_folder(spark) as staging_dir:
        files_df = materialize(
            sorted_df.mapInArrow(write_shards, schema), f"{staging_dir}/files"
        )
        encoder_bc.unpersist()
        return write_manifest(_with_start_offsets(files_df), folder)


def _map_shards(
    spark: SparkSession,
    folder: str,
    map_fn: Callable[[ShardReader, int], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each shard and its global token offset, returning the column batches as a DataFrame."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(folder, entry["file"]) as file:
                    yield from map(
                        pa.RecordBatch.from_pydict,
                        map_fn(ShardReader(file), entry["start"]),
                    )

    manifest_df = read_manifest(spark, folder).select("file", "start")
    return repartition_manifest(manifest_df, _SHARDS_PER_TASK).mapInArrow(
        read_files, schema
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `token_ids` (packed little-endian uint32)."""

    def read_documents(shard: ShardReader, shard_start: int) -> Iterator[dict]:
        tokens = shard.tokens()
        for doc_slice in iter_bounded_slices(shard.bounds, _TOKENS_PER_BATCH):
            offsets = shard.bounds[doc_slice.start : doc_slice.stop + 1]
            yield {
                "doc_id": shard.doc_ids[doc_slice],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(
                    tokens[offsets[0] : offsets[-1]], offsets - offsets[0]
                ).cast(pa.binary()),
            }

    return _map_shards(
        spark,
        folder,
        read_documents,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def count_tokens(
    spark: SparkSession, folder: str, token_ids: Sequence[int]
) -> DataFrame:
    """Count the `occurrences` of each `token_id` in the corpus using rank queries, without decoding any shard."""
    unique_ids = np.unique(np.array(token_ids, np.int64))

    def count_in_shard(shard: ShardReader, _: int) -> list[dict]:
        return [
            {
                "token_id": unique_ids,
                "occurrences": np.array(
                    [shard.count(token) for token in unique_ids], np.int64
                ),
            }
        ]

    shard_counts_df = _map_shards(
        spark, folder, count_in_shard, "token_id long, occurrences long"
    )
    return shard_counts_df.groupBy("token_id").agg(
        F.sum("occurrences").alias("occurrences")
    )


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Return one row per occurrence of a token: its corpus `position`, `doc_id` and `offset` within the document."""

    def find_in_shard(shard: ShardReader, shard_start: int) -> list[dict]:
        positions = shard.occurrences(token_id)
        doc_indices = shard.bounds.searchsorted(positions, "right") - 1
        offsets = positions - shard.bounds[doc_indices]
        return [
            {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }
        ]

    return _map_shards(
        spark, folder, find_in_shard, "position long, doc_id long, offset long"
    )


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Look up the `token_id` at each distinct `position`. Null and out-of-range positions are dropped."""

    def lookup_in_shard(queries: pa.Table) -> pa.Table:
        with open_file(folder, queries["file"][0].as_py()) as file:
            tokens = ShardReader(file).access(
                queries["position"].to_numpy() - queries["start"][0].as_py()
            )
        return pa.table(
            {"position": queries["position"], "token_id": tokens.astype(np.int64)}
        )

    first_pos = col("start")
    last_pos = col("start") + col("n_tokens") - 1
    bins = sequence(
        floor(first_pos / _POSITIONS_PER_CELL), floor(last_pos / _POSITIONS_PER_CELL)
    )
    file_bins_df = read_manifest(positions_df.sparkSession, folder).withColumn(
        "cell", explode(bins)
    )
    queries_df = positions_df.select(col("position").cast("long")).distinct()
    candidates_df = queries_df.withColumn(
        "cell", floor(col("position") / _POSITIONS_PER_CELL)
    ).join(file_bins_df, "cell")
    matched_df = candidates_df.filter(
        col("position").between(first_pos, last_pos)
    ).select("file", "start", "position")
    return matched_df.groupBy("file").applyInArrow(
        lookup_in_shard, "position long, token_id long"
    )
