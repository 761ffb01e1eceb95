"""Size-limited Bloom filters for dropping most non-matching rows before a selective join."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr, shiftright, xxhash64

# Cap each filter at 128 MiB. Exceeding its capacity only raises the false positive rate.
_MAX_CELLS = 1 << 24


def build_bloom_filter(df: DataFrame, key_hash: Column, bits_per_key: int) -> Broadcast:
    """Build and broadcast a Bloom filter, setting two bits in one 64-bit word per 64-bit hash. Scans `df` twice."""
    bitset = np.zeros(
        min(_MAX_CELLS, 1 << (df.count() * bits_per_key // 64).bit_length()), np.int64
    )
    word_index = shiftright("key", 12).bitwiseAND(len(bitset) - 1).alias("cell")
    bit_mask = expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    nonzero_words = (
        df.select(key_hash.alias("key"))
        .groupBy(word_index)
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset)


def may_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bitset[(hashes >> 12) & (len(bitset) - 1)]
    return ((words >> (hashes & 63)) & (words >> ((hashes >> 6) & 63)) & 1) == 1


def build_doc_id_prefilter(ids_df: DataFrame) -> Column:
    """Build a predicate matching every `doc_id` in a materialized table, including null, with few false positives."""
    bloom = build_bloom_filter(ids_df, xxhash64("doc_id"), bits_per_key=32)

    def check_membership(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(bloom.value, hashes.to_numpy()))

    return arrow_udf(check_membership, "boolean")(xxhash64(col("doc_id").cast("long")))
