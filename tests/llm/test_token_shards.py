import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from rackpulse.llm.token_shards import (
    count_tokens,
    find_token,
    read_token_shards,
    lookup_tokens,
    write_token_shards,
)
from rackpulse.llm.tokens import DEFAULT_VOCABULARY, Encoder
from rackpulse.llm.wavelet import ShardReader, encode_shard
from tests.llm.samples import (
    create_documents_df,
    create_test_df,
    edge_case_rows,
    generate_text,
    sort_rows,
)

FRAGMENTS = [
    *" \n\t\r \u0085 　 \x1c.,!?'<|aZ7é😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_whole_text_tokenization(name):
    encoder = Encoder(read_tokenizer_definition(name), end_id=0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    text_strategy = (
        strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=30).map("".join)
        | strategies.text()
    )

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(text_strategy, min_size=1))
    def assert_matches_tokenizer(texts: list[str]) -> None:
        ((_, ids, offsets),) = encoder.encode(
            [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def shard_bytes(tokens: np.ndarray, block_bits: int = 64) -> bytes:
    return b"".join(
        encode_shard(
            pa.array([5, None]), tokens, np.array([0, 1, len(tokens)]), block_bits
        )
    )


@pytest.mark.parametrize(
    "size, alphabet", [(1, 1), (64, 2), (128, 5), (1000, 257), (3001, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    tokens = np.random.default_rng(size).integers(alphabet, size=size, dtype=np.uint32)
    shard = ShardReader(pa.BufferReader(shard_bytes(tokens)))
    assert shard.doc_ids.to_pylist() == [5, None]
    assert (
        shard.tokens().tolist()
        == shard.access(np.arange(size)).tolist()
        == tokens.tolist()
    )
    for token in (*tokens[:10].tolist(), alphabet):
        assert (
            shard.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert shard.count(token) == (tokens == token).sum()
        assert (
            shard.count(token, size // 3, size // 2)
            == (tokens[size // 3 : size // 2] == token).sum()
        )


def test_shard_size_is_close_to_token_entropy():
    tokens = (np.random.default_rng(0).zipf(1.5, 500_000) * 7919 % 50_000).astype(
        np.uint16
    )
    counts = np.unique(tokens, return_counts=True)[1]
    assert (
        8 * len(shard_bytes(tokens, 1 << 16))
        < 1.3 * (counts * np.log2(len(tokens) / counts)).sum()
    )


def test_corrupt_shard_raises():
    # Simulate corruption by overwriting the last bytes.
    corrupt_shard = shard_bytes(np.arange(500, dtype=np.uint16))[:-6] + b"damage"
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(corrupt_shard)).tokens()


def test_corpus_round_trip_and_lookups(spark, tmp_path):
    shard_dir = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(300, 0, -1)
    ] + edge_case_rows()
    manifest_df = write_token_shards(
        create_documents_df(spark, rows), shard_dir, tokens_per_shard=5000
    )
    assert manifest_df.count() > 5

    stored = read_token_shards(spark, shard_dir).orderBy("start").collect()
    token_lists = [np.frombuffer(row.token_ids, "<u4").tolist() for row in stored]
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in rows
    ]
    assert sort_rows(zip((row.doc_id for row in stored), token_lists)) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None] * 3
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        [len(ids) for ids in token_lists]
    ).tolist()

    corpus = np.concatenate(token_lists)
    query_tokens = [0, int(corpus[1]), 50_000]
    assert dict(count_tokens(spark, shard_dir, query_tokens).collect()) == {
        token: (corpus == token).sum() for token in query_tokens
    }
    end_token_rows = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in stored
    ]
    assert sort_rows(find_token(spark, shard_dir, 0)) == sort_rows(end_token_rows)
    valid_positions = [*range(0, len(corpus), 997), len(corpus) - 1]
    positions_df = create_test_df(
        spark, zip([*valid_positions, 0, -1, len(corpus), None]), position=pa.int64()
    )
    assert sorted(lookup_tokens(positions_df, shard_dir).collect()) == [
        (pos, corpus[pos]) for pos in valid_positions
    ]


def test_empty_table_round_trips_and_overwrite_raises(spark, tmp_path):
    write_token_shards(create_documents_df(spark, []), str(tmp_path))
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(create_documents_df(spark, [(1, "text")]), str(tmp_path))
