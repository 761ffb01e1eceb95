"""The token shard format: a wavelet matrix (Claude, Navarro and Ordonez, 2015) in one compressed file.

Tokens are assigned codes in descending frequency order. Bit plane 0 holds the most significant bit of every code;
the codes are then stably partitioned by that bit, zeros first, and plane 1 holds their next bit, and so on. Planes
are compressed in blocks, with a directory of cumulative set-bit counts, so that rank and select, and
therefore every lookup, read one block per plane.

    header       `_HEADER_FORMAT`: magic, token count, document count, alphabet size, bits per block, directory bytes
    directory    one Zstandard frame with: the uint32 token id of each code; the documents' int64 ids, uint8
                 flags for null ids and int64 token offsets; per plane, the int64 count of set bits before each
                 block and in total; the int64 byte offsets of the blocks
    blocks       one checksummed Zstandard frame per block, ordered by plane

All integers are little-endian.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from rackpulse.llm.arrays import sizes_to_offsets

BLOCK_BITS = 1 << 16

_MAGIC = b"WAVELET1"
_HEADER_FORMAT = "<8s5q"


def _plane_count(alphabet_size: int) -> int:
    return max(1, (alphabet_size - 1).bit_length())


def encode_shard(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_offsets: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> Iterator[bytes]:
    """Yield the byte chunks of a shard file. `doc_offsets` gives the document boundaries within `tokens`."""
    counts = np.bincount(tokens)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), tokens.dtype)
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code[tokens]

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    blocks, block_ranks = [], []
    for shift in reversed(range(_plane_count(len(alphabet)))):
        plane = codes & (1 << shift) != 0
        raw_blocks = [
            plane[start : start + block_bits]
            for start in range(0, len(plane), block_bits)
        ]
        blocks += [
            compressor.compress(np.packbits(bits).tobytes()) for bits in raw_blocks
        ]
        block_ranks.append(
            sizes_to_offsets([np.count_nonzero(bits) for bits in raw_blocks])
        )
        codes = np.concatenate([codes.compress(~plane), codes.compress(plane)])

    sections = [
        alphabet.astype("<u4"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        np.concatenate(
            [
                doc_offsets,
                *block_ranks,
                sizes_to_offsets([len(block) for block in blocks]),
            ]
        ).astype("<i8"),
    ]
    directory = compressor.compress(b"".join(section.tobytes() for section in sections))
    yield struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(tokens),
        len(doc_ids),
        len(alphabet),
        block_bits,
        len(directory),
    )
    yield directory
    yield from blocks


def _group_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group queries by block, returning (block id, query indices) pairs."""
    order = np.argsort(block_ids, kind="stable")
    unique_blocks, group_starts = np.unique(block_ids[order], return_index=True)
    return zip(unique_blocks, np.split(order, group_starts[1:]))


class ShardReader:
    """Reader for an open shard file. Only the directory is held in memory; positions are 0-based within the shard."""

    def __init__(self, file: pa.NativeFile):
        header = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        magic, self.size, n_docs, alphabet_size, self._block_bits, directory_bytes = (
            header
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        directory = pa.BufferReader(zstandard.decompress(file.read(directory_bytes)))

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                directory.read(np.dtype(dtype).itemsize * count), dtype, count
            )

        self._planes, self._blocks = _plane_count(alphabet_size), -(
            -self.size // self._block_bits
        )
        self._alphabet = read_array("<u4", alphabet_size)
        self.doc_ids = pa.array(read_array("<i8", n_docs), mask=read_array("?", n_docs))
        self.bounds = read_array("<i8", n_docs + 1)
        self._ones_before = read_array(
            "<i8", self._planes * (self._blocks + 1)
        ).reshape(self._planes, -1)
        self._zeros = self.size - self._ones_before[:, -1]
        self._offsets = read_array("<i8", self._planes * self._blocks + 1) + file.tell()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._offsets[plane * self._blocks + block :][:2].tolist()
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(end - start, start)),
            np.uint8,
        )
        return np.unpackbits(
            packed, count=min(self._block_bits, self.size - block * self._block_bits)
        ).view(bool)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in the plane."""
        ranks = np.empty(len(positions), np.int64)
        for block, query_indices in _group_by_block(
            np.minimum(positions // self._block_bits, self._blocks - 1)
        ):
            local_ranks = sizes_to_offsets(self._bits(plane, block))[
                positions[query_indices] - block * self._block_bits
            ]
            ranks[query_indices] = self._ones_before[plane, block] + local_ranks
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence (0-based) of `bit` in the plane, for each k in `ranks`."""
        block_starts = np.minimum(
            np.arange(self._blocks + 1) * self._block_bits, self.size
        )
        block_ranks = (
            self._ones_before[plane] if bit else block_starts - self._ones_before[plane]
        )
        positions = np.empty(len(ranks), np.int64)
        for block, query_indices in _group_by_block(
            block_ranks.searchsorted(ranks, "right") - 1
        ):
            local_positions = np.flatnonzero(self._bits(plane, block) == bit)[
                ranks[query_indices] - block_ranks[block]
            ]
            positions[query_indices] = block_starts[block] + local_positions
        return positions

    def _path(self, token: int) -> list[int]:
        """Return the token's bit in each plane, or an empty list if the token is not in the shard."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(self._planes))
        ]

    def _descend(self, path: list[int], start: int, end: int) -> np.ndarray:
        """Map the token's occurrences in `[start, end)` to their contiguous range after the last plane."""
        bounds = np.array([start, end if path else start])
        for plane, bit in enumerate(path):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bounds

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, inclusive_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            codes = 2 * codes + inclusive_ranks - ranks
            positions = np.where(
                inclusive_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the token's occurrences in `[start, end)`."""
        lower, upper = self._descend(
            self._path(token), start, self.size if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of the token, in ascending order."""
        path = self._path(token)
        positions = np.arange(*self._descend(path, 0, self.size))
        for plane, bit in reversed(list(enumerate(path))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's stable partition, from the last plane to the first."""
        codes = np.zeros(self.size, np.min_scalar_type((1 << self._planes) - 1))
        for shift, plane in enumerate(reversed(range(self._planes))):
            partitioned_codes = codes
            codes = np.empty_like(codes)
            partitioned_codes[self._zeros[plane] :] |= 1 << shift
            for block, block_rank in enumerate(self._ones_before[plane, :-1]):
                bits = self._bits(plane, block)
                block_start = block * self._block_bits
                for mask, source_start in (
                    (~bits, block_start - block_rank),
                    (bits, self._zeros[plane] + block_rank),
                ):
                    indices = np.flatnonzero(mask)
                    codes[block_start:][indices] = partitioned_codes[
                        source_start : source_start + len(indices)
                    ]
        return self._alphabet[codes]
