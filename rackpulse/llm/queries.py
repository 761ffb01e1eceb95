"""Queries that run each operator with production settings on the full tables of a corpus folder.

The folder contains Parquet tables: `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Results are audit tables
that store digests instead of texts and tokens, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from rackpulse.llm.block_search import build_block_index, quantize, top_k
from rackpulse.llm.corpus import held_out, select_training_labels
from rackpulse.llm.length_buckets import build_bucketed_batches
from rackpulse.llm.near_duplicates import near_duplicate_groups
from rackpulse.llm.quality import (
    QualityModel,
    fit_quality,
    preferences_from_labels,
    score_quality,
)
from rackpulse.llm.repeated_passages import remove_repeated_passages
from rackpulse.llm.secret_scan import CANDIDATE_PATTERN, FIXED_PATTERNS, scan_secrets
from rackpulse.llm.token_shards import read_token_shards, write_token_shards
from rackpulse.llm.toxicity import fit_toxicity, score_toxicity
from rackpulse.llm.warc import read_warc, write_warc
from rackpulse.llm.winnowing import find_contamination
from rackpulse.sources.workspace import create_result_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model to prefer documents whose `quality` is 1, excluding the holdout set."""
    return fit_quality(
        documents, preferences_from_labels(select_training_labels(labels, "quality"))
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out(col("doc_id")).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's fixed-pattern match counts and digest, plus all spans, including model detections.

    `values_sha256` is the same digest over only the secret values, excluding the names they are assigned to.
    """

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    fixed_spans = F.filter("spans", lambda span: span["kind"] != CANDIDATE_PATTERN.kind)
    keyed_spans = transform(
        fixed_spans,
        lambda span, index: struct(span["value_start"], index, span.alias("span")),
    )
    value_spans = transform(
        sort_array(keyed_spans)["span"],
        lambda span: span.withField("start", span["value_start"]),
    )
    return scan_secrets(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in FIXED_PATTERNS),
        sha2(serialize_spans(fixed_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        sha2(serialize_spans(value_spans), 256).alias("values_sha256"),
    )


def repeated_passage_removals(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words in 13-word passages seen in earlier documents, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, corpus, "documents"), window=13
    )
    normalized = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    digest = sha2(coalesce(normalized, lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_shard_contents(spark: SparkSession, corpus: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset, length and checksum."""
    folder = create_result_folder(spark)
    write_token_shards(read_table(spark, corpus, "documents"), folder)
    stored = read_token_shards(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word and item overlap with the benchmark, and whether it is flagged as contaminated."""
    contamination = find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_batches(spark: SparkSession, corpus: str) -> DataFrame:
    """Group all corpus tokens into length-bucketed batches, returning one row per sequence."""
    return build_bucketed_batches(read_table(spark, corpus, "documents"))


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality cutoff."""
    documents = read_table(spark, corpus, "documents")
    model = train_quality_model(documents, read_table(spark, corpus, "labels"))
    return _to_predictions(
        score_quality(documents, model, pass_mark=QUALITY_THRESHOLD), QUALITY_THRESHOLD
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each document to the smallest id in its connected component, at 80% Jaccard similarity of word bigrams."""
    groups = near_duplicate_groups(
        read_table(spark, corpus, "documents"), shingle_words=2
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Write the pages as a WARC archive and read back each record's payload metadata."""
    folder = create_result_folder(spark)
    write_warc(read_table(spark, corpus, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = read_table(spark, corpus, "documents")
    model = fit_toxicity(
        documents, select_training_labels(read_table(spark, corpus, "labels"), "toxic")
    )
    return _to_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """For every 20th embedding, return the top 20 others by inner product, quantizing vectors in steps of 1/64."""
    embeddings = read_table(spark, corpus, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k(
        build_block_index(vectors),
        vectors.filter(col("vec_id") % 20 == 0),
        k=20,
        skip_own_id=True,
    )
