import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from rackpulse.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64
from rackpulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rackpulse.llm.shingles import (
    hash_shingle_sets,
    build_parity_bitmaps,
    bitmap_candidate_mask,
    find_spanning_edges,
)
from rackpulse.llm.superminhash import compute_signatures
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    sort_rows,
)


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= 80 * (len(sets[i]) + len(sets[j]) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    results = []
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        min_id = min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        results.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return sort_rows(results)


def grouped(spark, rows: list[tuple], **kwargs) -> list[tuple]:
    return sort_rows(
        near_duplicate_groups(create_documents_df(spark, rows), **kwargs).drop(
            "text_digest", "kept_digest"
        )
    )


def generate_near_duplicates(count: int, max_edits: int) -> list[tuple]:
    """Generate chains of lightly edited copies, with many pairs near the similarity threshold and one large cluster."""
    rng = random.Random(count)
    texts = [generate_text(seed, 100) for seed in range(100, 110)]
    while len(texts) < count:
        words = (texts[0] if rng.random() < 0.4 else rng.choice(texts)).split()
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(0, 100, 4)] = "changed"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(count), count), texts))


def test_five_word_shingles_match_brute_force(spark):
    rows = generate_near_duplicates(150, 4) + edge_case_rows()
    assert grouped(spark, rows) == brute_force(rows, 5)


def test_bigrams_in_small_tiles_match_brute_force_including_at_threshold(spark):
    boundary_rows = [
        (2001, "a b c d e"),
        (2002, "A B C D E F"),
        (2003, "g h i j"),
        (2004, "g h i j k"),
    ]
    rows = generate_near_duplicates(300, 12) + boundary_rows
    result = grouped(spark, rows, shingle_words=2, block_bytes=10_000)
    assert result == brute_force(rows, 2)
    assert {(2002, 5, 2001, False), (2004, 4, 2004, True)} <= set(result)


def test_empty_input_returns_no_groups(spark):
    assert grouped(spark, []) == []


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (3, text),
        (None, text),
        (None, other_text),
        (None, other_text),
    ]
    documents = create_documents_df(spark, rows + [(7, None), (8, ""), (9, "")])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sort_rows(deduplicated.select("doc_id")) == [(3,), (7,), (8,), (9,), (None,)]


def test_tile_of_similar_texts_returns_spanning_tree_instead_of_all_pairs():
    texts = pa.array([f"{generate_text(1, 100)} own{i}" for i in range(50)])
    indices = np.arange(50)
    assert len(find_spanning_edges(texts, 5, 80, indices, indices, indices)) == 49


@pytest.mark.parametrize(("percent", "far", "share_left"), [(40, 15, 0.2), (80, 75, 0)])
def test_bitmap_filter_prunes_dissimilar_texts_without_false_negatives(
    percent, far, share_left
):
    words = generate_text(1, 300).split()
    texts = [
        " ".join(words[:n_kept] + generate_text(n_kept, n_added).split())
        for n_kept in range(300, 0, -5)
        for n_added in (0, 9, 80)
    ]
    shingles, offsets = hash_shingle_sets(pa.array(texts), 2)
    sets = [set(hashes) for hashes in np.split(shingles, offsets[1:-1])]
    rows = np.arange(len(texts))
    similarity = np.array(
        [
            100 * len(shingle_set & sets[0]) / len(shingle_set | sets[0])
            for shingle_set in sets
        ]
    )
    is_candidate = bitmap_candidate_mask(
        build_parity_bitmaps(shingles, offsets),
        np.diff(offsets),
        percent,
        rows[:1],
        rows[1:],
        rows,
    )
    assert is_candidate[similarity >= percent].all()
    assert is_candidate[similarity < far].mean() <= share_left


def test_signatures_match_reference_without_early_stopping():
    def compute_reference_signature(elements: np.ndarray, size: int) -> list[int]:
        candidates = [[] for _ in range(size)]
        for element in elements:
            permutation = list(range(size))
            for step, rand_bits in enumerate(
                mix64(
                    element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
                ).tolist()
            ):
                swap_index = step + ((rand_bits >> 32) * (size - step) >> 32)
                permutation[step], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[step],
                )
                candidates[permutation[step]].append(
                    step << 32 | rand_bits & 0xFFFFFFFF
                )
        return [min(values) for values in candidates]

    sets = [
        mix64(np.arange(count, dtype=np.uint64) + np.uint64(7))
        for count in (1, 2, 9, 70, 400)
    ]
    actual = compute_signatures(
        np.concatenate(sets), sizes_to_offsets([len(hashes) for hashes in sets]), 276
    )
    assert actual.tolist() == [
        compute_reference_signature(hashes, 276) for hashes in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = mix64(np.arange(1000 * 60, dtype=np.uint64)).reshape(1000, 60)
    left, right = (
        compute_signatures(subset.ravel(), 45 * np.arange(1001), 128)
        for subset in (hashes[:, :45], hashes[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128
