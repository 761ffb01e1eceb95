"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Exact duplicates are first collapsed into one node. Nodes that match in a band share a bucket, and any two in a bucket
are a candidate pair. Pairs are never enumerated, because a bucket can hold a third of the corpus. Instead:

1. Compare every node with the leader of each of its buckets. This takes linear time and connects nearly all of them.
2. Pool the buckets whose other members still span multiple groups, keyed by their largest group. Nodes outside that
   group are compared with the whole pool, so no edge that could merge two groups is missed. A prefilter on small
   bitmaps rules out most nodes, and only the remaining texts are compared.

Both steps compare nodes in tiles of bounded size, and each tile emits only the edges that merge groups.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from rackpulse.llm.arrays import sizes_to_offsets, to_list_array, split_batches
from rackpulse.llm.bloom import build_doc_id_prefilter
from rackpulse.llm.corpus import (
    document_join_condition,
    text_digest,
    select_id_and_text,
)
from rackpulse.llm.shingles import (
    hash_shingle_sets,
    build_parity_bitmaps,
    bitmap_candidate_mask,
    find_spanning_edges,
)
from rackpulse.llm.superminhash import (
    compute_band_keys,
    required_band_count,
    compute_signatures,
)
from rackpulse.operators.graphs import connected_components
from rackpulse.sources.workspace import materialize, staging_folder

BLOCK_BYTES = 2 << 20

_TEXTS_PER_BATCH = 2048
_TILE_KEYS = ("pool", "probe_block", "target_block")

# Split a pool into a few blocks even if it would fit in one, to avoid a straggler task.
_NODES_PER_SMALL_BLOCK = 192
_MAX_SMALL_BLOCKS = 8

# Materializes a named intermediate table and returns it. Aggregates are materialized before being joined back,
# because Spark applies its skew join optimization only if neither side ends in an aggregation.
Stage = Callable[[DataFrame, str], DataFrame]


def _compute_sketches(
    documents: DataFrame, shingle_words: int, num_bands: int, band_size: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in split_batches(batches):
            for batch in pa.Table.from_batches([texts]).to_batches(_TEXTS_PER_BATCH):
                shingles, bounds = hash_shingle_sets(batch["text"], shingle_words)
                sizes = np.diff(bounds)
                keys = compute_band_keys(
                    compute_signatures(shingles, bounds, num_bands * band_size),
                    band_size,
                )
                buckets = to_list_array(
                    keys[sizes > 0].ravel(), sizes_to_offsets(num_bands * (sizes > 0))
                )
                with_counts = batch.drop_columns("text").append_column(
                    "n_shingles", pa.array(sizes)
                )
                yield with_counts.append_column("buckets", buckets)

    return documents.mapInArrow(
        sketch_batches,
        "doc_id long, text_digest binary, n_shingles long, buckets array<long>",
    )


def _assign_bucket_leaders(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Pair each non-leader `node` in a `bucket` with its `leader`, the node with the most copies on a log2 scale."""
    members = nodes.select("node", "copies", explode("buckets").alias("bucket"))
    # Pack the ordering by copies and then node into one integer, so Spark can use a hash aggregate.
    sort_key = shiftleft(floor(log2("copies")), 57) + col("node")
    buckets = (
        members.groupBy("bucket")
        .agg(F.max(sort_key).alias("merit"), count("*").alias("size"))
        .filter("size > 1")
    )
    leaders = stage(
        buckets.select("bucket", (col("merit") % (1 << 57)).alias("leader")), "leaders"
    )
    return stage(
        members.join(leaders, "bucket").filter("node != leader").drop("copies"),
        "followers",
    )


def _build_tiles(pools: DataFrame, block_bytes: int, stage: Stage) -> DataFrame:
    """Hash-partition each pool's probes and targets into blocks, and replicate them into one tile per block pair."""

    def block_count(role: str) -> Column:
        by_bytes = ceil(F.sum(when(col(role), col("n_bytes"))) / block_bytes)
        by_nodes = least(
            ceil(count_if(role) / _NODES_PER_SMALL_BLOCK), lit(_MAX_SMALL_BLOCKS)
        )
        return greatest(by_bytes, by_nodes).alias(f"{role}_blocks")

    def replicate(role: str, other_role: str) -> DataFrame:
        return with_block_counts.filter(role).select(
            *(
                name
                for name in pools.columns
                if name not in ("probe", "target", "n_bytes")
            ),
            lit(role == "probe").alias("probing"),
            pmod(xxhash64("node"), f"{role}_blocks").alias(f"{role}_block"),
            explode(sequence(lit(0), col(f"{other_role}_blocks") - 1)).alias(
                f"{other_role}_block"
            ),
        )

    with_block_counts = pools.join(
        stage(
            pools.groupBy("pool").agg(block_count("probe"), block_count("target")),
            "sizes",
        ),
        "pool",
    )
    return replicate("probe", "target").unionByName(replicate("target", "probe"))


def _split_probes_and_targets(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's probe row indices, its target row indices, and the group of every row."""
    is_probe = tile["probing"].to_numpy()
    return np.flatnonzero(is_probe), np.flatnonzero(~is_probe), tile["group"].to_numpy()


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compare the texts in each tile and return edges between the groups of matching nodes."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = tile["group"].to_numpy()[
            find_spanning_edges(
                tile["text"], shingle_words, percent, *_split_probes_and_targets(tile)
            )
        ]
        return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

    with_texts = tiles.join(texts.select("node", "text"), "node")
    return with_texts.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "src long, dst long"
    )


def _build_leader_pools(followers: DataFrame) -> DataFrame:
    """Build one pool per leader, with the leader as the probe and its followers as targets."""
    members = followers.select(
        col("leader").alias("pool"), explode(array("leader", "node")).alias("node")
    )
    is_leader = col("node") == col("pool")
    return members.distinct().withColumns(
        {"group": col("node"), "probe": is_leader, "target": ~is_leader}
    )


def _build_unresolved_pools(
    followers: DataFrame, groups: DataFrame, stage: Stage
) -> DataFrame:
    """Pool the followers of buckets that still span multiple groups. Nodes outside the largest group are probes."""
    grouped = stage(followers.join(groups, "node"), "grouped")
    largest = max_by("group", struct("count", "group")).alias("pool")
    buckets = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest, count("*").alias("groups"))
    )
    unresolved = stage(buckets.filter("groups > 1"), "unsettled")
    members = (
        grouped.join(unresolved, "bucket").select("pool", "node", "group").distinct()
    )
    return members.withColumns(
        {"probe": col("group") != col("pool"), "target": lit(True)}
    )


def _prune_pools(
    pools: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    block_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Drop nodes whose bitmaps rule out any match within their pool."""

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, bounds = hash_shingle_sets(batch["text"], shingle_words)
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(np.diff(bounds))
            )
            yield with_counts.append_column(
                "bitmap", build_parity_bitmaps(shingles, bounds).cast(pa.binary())
            )

    def filter_tile(tile: pa.Table) -> pa.Table:
        is_candidate = bitmap_candidate_mask(
            tile["bitmap"],
            tile["n_shingles"].to_numpy(),
            percent,
            *_split_probes_and_targets(tile),
        )
        return tile.select(["pool", "node", "group", "probing"]).filter(is_candidate)

    bitmaps = texts.join(pools, "node", "left_semi").select("node", "text")
    bitmaps = bitmaps.mapInArrow(
        compute_bitmaps, "node long, n_shingles long, bitmap binary"
    )
    with_bitmaps = stage(
        pools.join(bitmaps, "node").withColumn("n_bytes", octet_length("bitmap")),
        "bitmaps",
    )
    tiles = _build_tiles(with_bitmaps, block_bytes, stage).groupBy(*_TILE_KEYS)
    candidates = tiles.applyInArrow(
        filter_tile, "pool long, node long, group long, probing boolean"
    )
    roles = F.max("probing").alias("probe"), (~F.min("probing")).alias("target")
    return candidates.groupBy("pool", "node", "group").agg(*roles)


def _assign_duplicate_groups(
    sketches: DataFrame, nodes: DataFrame, members: DataFrame, stage: Stage
) -> DataFrame:
    """Assign each row the canonical document of its component, or of its exact duplicates if it has no component."""
    sort_key = struct(col("doc_id").isNull(), "doc_id", "text_digest")
    canonical_docs = stage(
        members.groupBy("component").agg(F.min(sort_key).alias("first")), "firsts"
    )
    linked = stage(
        members.join(canonical_docs, "component").select("text_digest", "first"),
        "linked",
    )
    canonical_by_digest = nodes.join(linked, "text_digest", "left").filter(
        "first IS NOT NULL OR copies > 1"
    )
    canonical_by_digest = stage(
        canonical_by_digest.select(
            "text_digest", coalesce("first", sort_key).alias("first")
        ),
        "of-texts",
    )
    canonical = coalesce("first", sort_key)
    return sketches.join(canonical_by_digest, "text_digest", "left").select(
        "doc_id",
        "text_digest",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        canonical["doc_id"].eqNullSafe(col("doc_id")).alias("kept"),
        canonical["text_digest"].alias("kept_digest"),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    band_size: int = 6,
    false_negative_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `percent` / 100.

    Words are split on ASCII whitespace, with A-Z lowercased. Every edge is verified against the words of both full
    texts. LSH misses a pair exactly at the threshold with probability below `false_negative_rate`, and more similar
    pairs far less often. Nothing else is missed, regardless of group size; `block_bytes` only bounds the work per task.

    Returns one row per input row: `doc_id`, `text_digest`, `n_shingles`, `component_id` (the smallest reachable id),
    `kept` (whether the row has that id) and `kept_digest` (the smallest digest among the group's rows with that id).
    A text with too few words forms one shingle. A null or wordless text has no shingles and matches nothing.
    Duplicate rows get identical results, different texts sharing an id are evaluated separately, and null ids sort
    last. Empty input produces no rows, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must lie above 0 and at most at 100 percent"
        )
    with_digests = select_id_and_text(documents).withColumn(
        "text_digest", text_digest(col("text"))
    )
    num_bands = required_band_count(percent / 100, band_size, false_negative_rate)

    with staging_folder(documents.sparkSession) as staging:
        stage_ids = itertools.count()

        def stage(df: DataFrame, name: str) -> DataFrame:
            return materialize(df, f"{staging}/{next(stage_ids)}-{name}")

        sketches = stage(
            _compute_sketches(with_digests, shingle_words, num_bands, band_size),
            "sketches",
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy("text_digest")
        nodes = by_digest.agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        nodes = stage(nodes.withColumn("node", monotonically_increasing_id()), "nodes")
        followers = _assign_bucket_leaders(nodes, stage)

        candidate_nodes = followers.select(
            explode(array("leader", "node")).alias("node")
        ).distinct()
        candidates = stage(
            nodes.join(candidate_nodes, "node").select("node", "doc_id", "text_digest"),
            "wanted",
        )
        candidate_texts = with_digests.filter(build_doc_id_prefilter(candidates)).join(
            candidates, document_join_condition(with_digests, candidates)
        )
        candidate_texts = candidate_texts.select("node", "text").dropDuplicates(
            ["node"]
        )
        texts = stage(
            candidate_texts.withColumn("n_bytes", octet_length("text")), "texts"
        )

        def find_edges(pools: DataFrame) -> DataFrame:
            with_sizes = stage(
                pools.join(texts.select("node", "n_bytes"), "node"), "pools"
            )
            return stage(
                _find_verified_edges(
                    _build_tiles(with_sizes, block_bytes, stage),
                    texts,
                    shingle_words,
                    percent,
                ),
                "links",
            )

        leader_edges = find_edges(_build_leader_pools(followers))
        groups = connected_components(texts, leader_edges).withColumnRenamed(
            "component", "group"
        )
        unresolved = _build_unresolved_pools(followers, groups, stage)
        remaining_edges = find_edges(
            _prune_pools(unresolved, texts, shingle_words, percent, block_bytes, stage)
        )
        merged = connected_components(
            groups.select(col("group").alias("node")).distinct(), remaining_edges
        )
        members = stage(
            candidates.join(groups, "node").join(
                merged.withColumnRenamed("node", "group"), "group"
            ),
            "members",
        )
        return materialize(_assign_duplicate_groups(sketches, nodes, members, stage))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    If several rows tie, one is kept. Texts without words are not grouped, so each is kept once per id.
    """
    groups = near_duplicate_groups(documents, shingle_words, percent)
    is_canonical = (col("kept") & (col("text_digest") == col("kept_digest"))).alias(
        "stays"
    )
    affected = materialize(
        groups.groupBy("doc_id", "text_digest", is_canonical)
        .count()
        .filter("count > 1 OR NOT stays")
    )
    maybe_affected = build_doc_id_prefilter(affected)
    tied_keys = affected.filter("stays")

    # Shuffle only the rows that may need to be dropped or deduplicated.
    false_positives = documents.filter(maybe_affected).join(
        affected, document_join_condition(documents, affected), "left_anti"
    )
    tied_rows = documents.filter(maybe_affected).join(
        tied_keys, document_join_condition(documents, tied_keys), "left_semi"
    )
    return (
        documents.filter(~maybe_affected)
        .union(false_positives)
        .union(tied_rows.dropDuplicates(["doc_id", "text"]))
    )
