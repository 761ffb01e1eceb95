"""Tests for publishing, source-to-report pipelines and table loads. All rows, valid or malformed, are synthetic."""

import json
import math

import pytest

from rackpulse.model import CPU_MEM_GROUP, FEEDS, get_topics
from rackpulse.plans.ingest import landed_lines, publishing, typed_source
from rackpulse.plans.reports import chains
from rackpulse.sources.archive import SCHEMAS, read_table
from rackpulse.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka_records,
    open_topics,
)
from tests.comparing import assert_rows, read_csv_rows, select
from tests.made_up import at

SOURCE_HEADER = [
    "ts",
    "server_id",
    "cpu_pct",
    "mem_pct",
    "net_in",
    "net_out",
    "disk_io",
]
SOURCE_CSV = """\
server_id,ts,rack,cpu_pct,mem_pct,net_in,net_out,disk_io
Web 1,09:00:00,r1,90,1e1,9000, 4. ,5
,noon,r1,1,2,-inf,4,5
web-2,09:00:00,r2,57%,2,3,4,5
web-3,09:00:00,r2,1,2,3,4,
"""
CHAINS = {
    "cpu_mem": (
        chains.run_cpu_mem_chain,
        ("Web 1", "09:00:00", "09:00:30", 90.0, 10.0, "CPU spike suspected"),
    ),
    "net_disk": (
        chains.run_net_disk_chain,
        ("web1", "09:00:00", "09:00:30", 9000.0, 5.0, "Possible DDoS"),
    ),
}


@pytest.fixture
def source(tmp_path) -> str:
    (tmp_path / "source.csv").write_text(SOURCE_CSV)
    return f"{tmp_path}/source.csv"


def test_valid_rows_are_published_to_every_topic(spark, source, tmp_path):
    topics = FolderTopics(f"{tmp_path}/topics")
    result = publishing.publish_source(spark, source, topics, f"{tmp_path}/unsendable")
    assert (result.rows_read, result.quarantined) == (4, 2)
    assert [
        row[1] for row in read_csv_rows(tmp_path / "unsendable", SOURCE_HEADER)
    ] == ["web-2", "web-3"]

    messages = topics.read(spark).orderBy("offset_no").collect()
    assert sorted(message.topic for message in messages) == sorted(
        2 * get_topics(FEEDS)
    )
    assert [
        json.loads(message.payload)
        for message in messages
        if message.topic == "topic-net"
    ] == [
        {"ts": "09:00:00", "server_id": "Web 1", "net_in": 9000, "net_out": 4},
        {"ts": "noon", "server_id": None, "net_in": -math.inf, "net_out": 4},
    ]


def test_republishing_assigns_new_offsets(spark, source, tmp_path):
    topics = FolderTopics(f"{tmp_path}/topics")
    for _ in range(2):
        publishing.publish_source(spark, source, topics, f"{tmp_path}/unsendable")
    assert (
        topics.read(spark)["topic", "partition_no", "offset_no"].distinct().count()
        == 16
    )


def test_source_with_missing_columns_publishes_nothing(spark, tmp_path):
    (tmp_path / "short.csv").write_text("ts,server_id,cpu_pct\n09:00:00,web,1\n")
    topics = FolderTopics(f"{tmp_path}/topics")
    with pytest.raises(ValueError, match="mem_pct"):
        publishing.publish_source(
            spark, f"{tmp_path}/short.csv", topics, f"{tmp_path}/unsendable"
        )
    assert topics.publications(spark) == 0


def test_published_payloads_match_source_values(spark, archive):
    statement = """SELECT nullif(ts_text, '') AS ts, nullif(raw_id, '') AS server_id, COLUMNS('_pct$|^net_|_io$')
                   FROM cleaned WHERE origin = 'source' AND sendable"""
    samples = select(archive, statement).to_pylist()
    expected = [
        (
            feed.topic,
            *(sample[name] if name in feed.fields else None for name in SOURCE_HEADER),
        )
        for sample in samples
        for feed in FEEDS
    ]
    messages_df = publishing.publish_metric_messages(spark, archive)
    assert_rows(messages_df.drop("payload"), expected)

    fields_by_topic = {feed.topic: feed.fields for feed in FEEDS}
    for message in messages_df.toArrow().to_pylist():
        decoded = json.loads(message["payload"], parse_constant=lambda _: None)
        assert decoded == {
            name: message[name] for name in fields_by_topic[message["topic"]]
        }


@pytest.mark.parametrize("kind", CHAINS)
def test_chain_resumes_after_interruption_between_stages(
    spark, source, tmp_path, monkeypatch, kind
):
    def interrupt(*_):
        raise InterruptedError

    run_chain, expected = CHAINS[kind]
    output_dirs = (f"{tmp_path}/work", f"{tmp_path}/report")
    for next_stage in ("start_landing", f"write_{kind}_report"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(chains, next_stage, interrupt)
            run_chain(spark, source, *output_dirs)
    assert run_chain(spark, source, *output_dirs).collect() == [expected]
    assert len(read_csv_rows(tmp_path / "work" / "landed" / f"feed={kind[:3]}")) == 2


def test_typed_load_reconciles_row_counts_and_overwrites_table(
    spark, awkward_archive, tmp_path
):
    source_df = read_table(spark, awkward_archive, "server_metrics")
    for _ in range(2):
        loaded_df = typed_source.load_source(
            source_df, f"{tmp_path}/table", f"{tmp_path}/quarantine"
        )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert loaded_df.count() + quarantined_df.count() == source_df.count()
    assert quarantined_df.drop("reason").exceptAll(source_df).isEmpty()
    assert {"hour_no=0", "hour_no=1", "hour_no=24"} <= {
        path.name for path in (tmp_path / "table").iterdir()
    }


def test_malformed_lines_are_preserved_verbatim(spark, tmp_path):
    valid = ['09:00:00,"a,b",1', "09:00:00,a,"]
    malformed = ["09:00:00,a", "09:00:00,a,1,2", "09:00:00,a,nan"]
    lines = [
        ("cpu.csv", line_no, "cpu", text)
        for line_no, text in enumerate(valid + malformed, 1)
    ]
    landed_lines.load_lines(
        spark.createDataFrame(lines, SCHEMAS["landed_lines"]), str(tmp_path)
    )
    assert spark.read.parquet(f"{tmp_path}/cpu_data").count() == 5
    assert (
        sorted(
            row.damaged_text
            for row in spark.read.parquet(f"{tmp_path}/malformed_lines").collect()
        )
        == malformed
    )


def test_kafka_uri_configures_connector():
    topics = open_topics("kafka://one.example:9092,two.example:9092")
    assert topics == KafkaTopics("one.example:9092,two.example:9092")
    assert topics.writer_options()["kafka.acks"] == "all"
    assert topics.reader_options(CPU_MEM_GROUP.feeds) == {
        "kafka.bootstrap.servers": topics.servers,
        "startingOffsets": "earliest",
        "subscribe": "topic-cpu,topic-mem",
    }


def test_kafka_records_are_converted_to_message_log_schema(spark):
    connector_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(None, "{ü}".encode(), "topic-cpu", 2, 7, at(0))], connector_schema
    )
    messages_df = from_kafka_records(records_df)
    assert ", ".join(map(" ".join, messages_df.dtypes)) == SCHEMAS["topic_messages"]
    assert messages_df.drop("logged_at").collect() == [("topic-cpu", 2, 7, "{ü}")]
