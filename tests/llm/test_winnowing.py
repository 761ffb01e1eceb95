import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rackpulse.llm.winnowing import drop_contaminated, find_contamination, winnow
from rackpulse.llm.words import LOWER_ALPHANUMERIC, split_words
from tests.llm.samples import (
    create_documents_df,
    create_test_df,
    edge_case_rows,
    generate_text,
    format_spans,
    sort_rows,
)


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                format_spans(hit_positions),
                sorted_ids,
                contaminated,
            )
        )
    return sort_rows(results)


def create_benchmark_df(spark, items: list[tuple]):
    return create_test_df(spark, items, item_id=pa.int64(), text=pa.string())


def run_contamination_check(
    spark, rows: list[tuple], items: list[tuple]
) -> list[tuple]:
    result_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    return sort_rows(
        result_df.drop("text_digest").withColumn("spans", col("spans").cast("string"))
    )


@pytest.mark.parametrize("vocabulary", [3, 5000])
def test_matches_brute_force_across_item_lengths(spark, vocabulary):
    rng = random.Random(vocabulary)
    items = [
        (size, generate_text(size, size, vocabulary))
        for size in (*range(1, 16), 40, 200)
    ]
    items += [
        (16, "same " * 30),
        (40, generate_text(77, 20)),
        (None, generate_text(78, 20)),
        (17, None),
        (18, "?!"),
        (19, "Alone"),
    ]

    def sample_excerpt() -> str:
        words = tokenize(rng.choice(items)[1])[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([12, 13, 14, 50])
        ]
        return rng.choice([b" ", b", ", b"_\n"]).join(words).upper().decode()

    rows = [
        (
            n,
            f"{sample_excerpt()} {generate_text(n, rng.randrange(300), vocabulary)} {sample_excerpt()}",
        )
        for n in range(150)
    ]
    assert run_contamination_check(
        spark, rows + edge_case_rows(), items + items[:3]
    ) == brute_force(rows + edge_case_rows(), items)


def test_empty_tables(spark):
    assert run_contamination_check(spark, [], [(1, "word")]) == []
    assert run_contamination_check(spark, [(1, "word")], []) == [
        (1, 1, 0, "[]", [], False)
    ]


def test_drops_rows_at_five_percent_contamination_regardless_of_doc_id(spark):
    item = generate_text(1, 13)
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (1, "clean"),
        (None, item),
        (None, None),
    ]
    documents_df = create_documents_df(spark, rows)
    clean_df = drop_contaminated(documents_df, create_benchmark_df(spark, [(0, item)]))
    assert clean_df.columns == documents_df.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        [rows[1], rows[2], rows[4]]
    )


def test_winnow_selects_about_a_quarter_of_ngrams():
    words = split_words(pa.array([generate_text(1, 20_000)]), LOWER_ALPHANUMERIC)
    assert len(winnow(words, words.hashes(), 13)[0]) == pytest.approx(5000, rel=0.05)
