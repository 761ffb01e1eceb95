"""Test the production queries on the sample corpus against reference SQL, held-out labels, and task failures."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from rackpulse.catalog import load_reference_sql
from rackpulse.llm import queries
from tests.comparing import assert_same_table

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def run_sql(corpus_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{corpus_dir}/{table}.parquet')"
            )
        return pa.table(conn.sql(sql))


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passage_removals",
        "benchmark_contamination",
        "archived_pages",
        "nearest_vectors",
    ],
)
def test_query_matches_reference_sql(spark, medium_archive, name):
    query = getattr(queries, name)
    assert_same_table(
        query(spark, medium_archive), run_sql(medium_archive, load_reference_sql(query))
    )


@pytest.mark.parametrize(
    ("name", "label", "least"),
    [("quality_scores", "quality", 0.99), ("toxicity_scores", "toxic", 0.97)],
)
def test_held_out_accuracy_meets_threshold(spark, large_archive, name, label, least):
    scores = getattr(queries, name)(spark, large_archive).toPandas()
    assert scores["held_out"].to_list() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    labeled_scores = scores[scores["held_out"]].merge(
        pq.read_table(f"{large_archive}/labels.parquet").to_pandas()
    )
    assert (labeled_scores["predicted"] == labeled_scores[label]).mean() >= least


@pytest.mark.parametrize("name", ["quality_scores", "toxicity_scores"])
def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, small_archive, tmp_path, name
):
    labels = pq.read_table(f"{small_archive}/labels.parquet").to_pandas()
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels["doc_id"]],
        ["quality", "toxic"],
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = pq.read_table(
        f"{small_archive}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    query = getattr(queries, name)
    assert_same_table(
        query(spark, str(tmp_path)), query(spark, small_archive).toArrow()
    )


def test_secret_findings_orders_spans_by_start_and_kind(spark, tmp_path):
    # These credentials are fake.
    text = "é token=deadbeefdeadbeef AKIAACCESSCONTROLS secret: short q7Zx9KvB2mW8pL4tRn6YhJ3c"
    pq.write_table(
        pa.table({"doc_id": range(200), "text": [text] * 200}),
        tmp_path / "documents.parquet",
    )
    match_spans = "assign:2:24,hex:8:24,access:25:43"
    value_spans = "assign:8:24,hex:8:24,access:25:43"
    match_digest, value_digest = (
        hashlib.sha256(spans.encode()).hexdigest()
        for spans in (match_spans, value_spans)
    )
    expected = (1, 1, 1, match_digest, f"{match_spans},random:58:82", value_digest)
    assert (
        queries.secret_findings(spark, str(tmp_path)).drop("doc_id").collect()
        == [expected] * 200
    )


@pytest.mark.parametrize(
    "name", ["token_shard_contents", "archived_pages", "repeated_passage_removals"]
)
def test_task_retries_are_idempotent(spark, small_archive, monkeypatch, name):
    query = getattr(queries, name)
    dataframe_cls = type(spark.range(0))
    expected = query(spark, small_archive).toArrow()
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this failure is made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert_same_table(query(spark, small_archive), expected)
