"""Shuffle small records in compressed blocks, for jobs that produce one record per word of the corpus.

Storing a record of a few bytes as its own Spark row takes several times its size and dominates the job's
runtime. Instead, NumPy records are routed between numbered groups, and those on the same route share a row.
With very many groups, nearly every record would have a unique route, so routing then proceeds one digit
of the destination id at a time, as in a radix sort. This keeps the blocks full at any scale.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rackpulse.llm.arrays import changes

PACKED_RECORDS_SCHEMA = "group long, parcel binary"
FAN_OUT = 4096


def _pack_records(records: np.ndarray, groups: np.ndarray) -> pa.Table:
    """Pack records into one block per group. Byte planes are delta-encoded so slowly changing fields compress well."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    groups = groups[order]
    matrix = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    group_starts = np.flatnonzero(changes(groups))
    deltas = matrix.copy()
    deltas[1:] -= matrix[:-1]
    deltas[group_starts] = matrix[group_starts]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(rows.T.tobytes())
        for rows in np.split(deltas, group_starts)[1:]
    ]
    return pa.table(
        {
            "group": groups[group_starts].astype(np.int64),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def unpack_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress and decode the blocks into a single array of records."""
    decompressor = zstandard.ZstdDecompressor()
    matrices = [np.empty((0, dtype.itemsize), np.uint8)]
    for block in blocks["parcel"].to_pylist():
        planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
            dtype.itemsize, -1
        )
        matrices.append(planes.cumsum(axis=1, dtype=np.uint8).T)
    return np.ascontiguousarray(np.concatenate(matrices)).reshape(-1).view(dtype)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records among `groups` groups, using each record's `to` field as its destination."""

    groups: int
    fan_out: int = FAN_OUT

    @property
    def hops(self) -> int:
        return max(1, math.ceil(math.log(self.groups, self.fan_out)))

    def send(self, group: int, records: np.ndarray, hop: int = 1) -> pa.Table:
        """Pack a group's records for one hop. Each hop matches one more low-order digit of the destination id."""
        radix = math.floor(self.groups ** (1 / self.hops)) + 1
        modulus = radix**hop
        return _pack_records(
            records, group - group % modulus + records["to"].astype(np.int64) % modulus
        )

    def deliver(
        self,
        packed: DataFrame,
        dtype: np.dtype,
        combine: Callable[[int, np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Route blocks through their remaining hops, applying the optional `combine` at each intermediate group."""

        def make_relay(hop: int) -> Callable:
            def relay(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
                group = key[0].as_py()
                records = unpack_records(blocks, dtype)
                return self.send(
                    group, combine(group, records) if combine else records, hop
                )

            return relay

        for hop in range(2, self.hops + 1):
            packed = packed.groupBy("group").applyInArrow(
                make_relay(hop), PACKED_RECORDS_SCHEMA
            )
        return packed
