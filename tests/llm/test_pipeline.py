"""Pipeline tests on the sample corpus with injected documents. The injected credential is fake."""

import os
import random
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rackpulse.llm.tokens import DEFAULT_VOCABULARY
from tests.llm.samples import create_documents_df, edge_case_rows, sort_rows

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, medium_archive, tmp_path
):
    for table in ("labels", "benchmark"):
        shutil.copyfile(
            f"{medium_archive}/{table}.parquet", tmp_path / f"{table}.parquet"
        )
    documents = pq.read_table(f"{medium_archive}/documents.parquet")
    labelled = documents.to_pandas().merge(
        pq.read_table(tmp_path / "labels.parquet").to_pandas()
    )
    words = " ".join(labelled.query("quality == 1 and lang == 'en'")["text"]).split(" ")
    words = [
        word for word in words if not any(map(str.isdigit, word)) and "AKIA" not in word
    ]
    clean_text, benchmark_prefix, secret_prefix = (
        " ".join(random.Random(seed).choices(words, k=300)) for seed in range(3)
    )
    benchmark_text = max(
        pq.read_table(tmp_path / "benchmark.parquet")["text"].to_pylist(), key=len
    )
    injected = {
        10_001: clean_text,
        10_002: clean_text,
        10_003: clean_text + " And more.",
        10_004: "Buy " * 300,
        10_005: f"{benchmark_prefix} {benchmark_text}",
        10_006: f"{secret_prefix} The key is q7Zx9KvB2mW8pL4tRn6YhJ3c so far.",
    }
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()],
        documents.schema,
    )
    pq.write_table(
        pa.concat_tables([documents, extra_docs]), tmp_path / "documents.parquet"
    )

    batched_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    decoded = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.token_ids, "<u2")[:-1])
        for row in batched_rows
    }
    assert {doc_id: text for doc_id, text in decoded.items() if doc_id in injected} == {
        10_001: clean_text,
        10_006: f"{secret_prefix} The key is [SECRET] so far.",
    }
    assert len(decoded) > 0.6 * len(documents)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_handles_conflicting_columns_edge_cases_and_empty_input(
    spark, small_archive, name
):
    documents = create_documents_df(spark, edge_case_rows())
    rows = edge_case_rows()
    result = STAGES[name](spark, documents, small_archive)
    assert result.dtypes == documents.dtypes
    # The duplicates are a case variant, an identical row, a whitespace variant, and a copy with a null ID.
    duplicate_indices = (4, 9, 11, 13) if name == "near_duplicates" else ()
    expected = [row for i, row in enumerate(rows) if i not in duplicate_indices]
    assert sort_rows(result.select("doc_id", "text")) == sort_rows(expected)
    assert (
        STAGES[name](spark, create_documents_df(spark, []), small_archive).collect()
        == []
    )
