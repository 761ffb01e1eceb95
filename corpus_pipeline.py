"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing the labels and
benchmark tables. All stages except the last return their input columns. Texts are always processed in full,
empty input produces empty output, and extra columns are passed through unchanged regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rackpulse.llm.length_buckets import build_bucketed_batches
from rackpulse.llm.near_duplicates import drop_near_duplicates
from rackpulse.llm.quality import drop_low_quality
from rackpulse.llm.queries import train_quality_model, read_table
from rackpulse.llm.secret_scan import redact_secrets
from rackpulse.llm.winnowing import drop_contaminated
from rackpulse.sources.workspace import materialize, staging_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels and drop the lowest-scoring quantile.

    Scores depend only on the text (null is treated as empty), so ties and duplicates are kept or dropped together.
    All rows are kept unless the labels include both classes.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents connected by 80% five-word shingle overlap, keeping the smallest id in each cluster.

    One row is kept among duplicates or ties, and null ids rank last. Texts without words never match another text.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages.

    The filter depends only on the text, regardless of id or duplicate count. Texts without words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. All rows are kept, and null text stays null."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows and pack them into length-bucketed batches. Null or empty text yields only the EOS token."""
    return build_bucketed_batches(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    with staging_folder(spark) as staging_dir:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return materialize(last_stage(spark, docs, sf_dir))
