"""Tests for near-duplicate detection. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from flightmart.folders import ScratchDir
from flightmart.llm import group_links, odd_sketches
from flightmart.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from flightmart.llm.odd_sketches import ShingleSimilarity, estimate_similarity
from flightmart.llm.rare_shingles import rare_shingle_keys
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def shingles(text: str) -> set[tuple]:
    tokens = text.split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def is_near_duplicate(left: set, right: set) -> bool:
    return 100 * len(left & right) >= 80 * len(left | right)


def reference_connected_components(texts: dict[int, str]) -> dict[int, int]:
    shingle_sets, roots = {doc_id: shingles(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for left_id, right_id in combinations(texts, 2):
        if roots[left_id] != roots[right_id] and is_near_duplicate(
            shingle_sets[left_id], shingle_sets[right_id]
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return roots


def make_text_variants(count: int, max_edits: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    base_words = words(120, seed)
    edit_positions = (
        set(rng.sample(range(len(base_words)), rng.randint(0, max_edits)))
        for _ in range(count)
    )
    return [
        " ".join(
            "edited" if n in positions else word for n, word in enumerate(base_words)
        )
        for positions in edit_positions
    ]


def make_template_pages(count: int, num_body_words: int) -> list[str]:
    return [
        " ".join(words(100, "template") + words(num_body_words, (num_body_words, page)))
        for page in range(count)
    ]


def keys_by_document(spark, texts: list[str]) -> list[set[int]]:
    keys = [set() for _ in texts]
    with ScratchDir(spark) as scratch:
        for doc_id, key in rows(
            rare_shingle_keys(
                make_documents_df(spark, dict(enumerate(texts))),
                ShingleSimilarity(),
                scratch,
            )
        ):
            keys[doc_id].add(key)
    return keys


def test_sketches_estimate_high_similarity_accurately_without_false_negatives_at_threshold():
    similarity, estimates = ShingleSimilarity(), []
    for seed in range(300):
        base_words = words(104, seed)
        fingerprint_full, fingerprint_80, fingerprint_50 = (
            similarity.fingerprint(" ".join(base_words[:n]).encode())
            for n in (104, 84, 54)
        )
        assert (fingerprint_full[2] == fingerprint_80[2]).any()
        assert similarity.compare_sketches(
            [fingerprint_full[3], fingerprint_80[3], fingerprint_50[3]]
        )[0].tolist() == [True, True, False]
        estimates.append(estimate_similarity(fingerprint_full[3], fingerprint_80[3]))
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.005)
        and np.std(estimates) < 0.023
    )


def test_shingle_set_comparison_is_exact_when_chunked(monkeypatch):
    monkeypatch.setattr(odd_sketches, "_MATRIX_CELLS", 500)
    texts = make_text_variants(40, 4, seed=0)
    similarity = ShingleSimilarity()
    matches = similarity.compare_sets(
        [similarity.shingle_set(text.encode()) for text in texts]
    )
    assert matches.tolist() == [
        [is_near_duplicate(shingles(left), shingles(right)) for right in texts]
        for left in texts
    ]


def test_groups_match_brute_force_for_large_sparse_clusters_chains_and_exact_duplicates(
    any_spark,
):
    chain_words = words(400, "chain")
    boundary_words = words(105, "edge")
    texts = [
        *make_text_variants(500, 5, seed=1),
        *(text for seed in range(2, 12) for text in make_text_variants(4, 3, seed)),
        *(" ".join(chain_words[start : start + 120]) for start in range(0, 120, 10)),
        *[prose(40, "copied")] * 300,
        *[
            " ".join(boundary_words[:104]),
            " ".join(boundary_words[:84]),
            " ".join(boundary_words[::-1]),
            " ".join(boundary_words[:20:-1]),
        ],
    ]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-500, 5000), len(texts)), texts)
    )
    expected = reference_connected_components(texts_by_id)
    assert rows(near_duplicate_groups(make_documents_df(any_spark, texts_by_id))) == [
        (doc_id, len(shingles(text)), expected[doc_id], expected[doc_id] == doc_id)
        for doc_id, text in sorted(texts_by_id.items())
    ]


def test_near_duplicates_share_a_rare_shingle_even_at_threshold(any_spark):
    boundary_words = words(104, "edge")
    texts = [
        *make_text_variants(150, 5, seed=1),
        *(
            " ".join(part)
            for part in (
                boundary_words,
                boundary_words[:84],
                boundary_words[:94],
                boundary_words[10:],
            )
        ),
        "a",
        "a",
    ]
    keys = keys_by_document(any_spark, texts)
    shingle_sets = list(map(shingles, texts))
    pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if is_near_duplicate(shingle_sets[i], shingle_sets[j])
    ]
    assert {(150, 151), (152, 153), (154, 155)} < set(pairs)
    assert all(keys[i] & keys[j] for i, j in pairs)


def test_pages_sharing_only_a_template_get_no_blocking_keys(spark):
    assert not any(
        keys_by_document(
            spark, make_template_pages(200, 16) + make_template_pages(200, 40)
        )
    )


def test_finds_duplicates_among_template_pages_without_all_pairs_comparison(
    cramped_spark, monkeypatch
):
    pages = make_template_pages(1500, 16)
    near_duplicates = [f"{page} and more" for page in pages[:50]]
    tile_row_counts = []
    original_make_tiles = group_links._stray_tiles

    def spy_make_tiles(df):
        tile_row_counts.append(original_make_tiles(df).count())
        return original_make_tiles(df)

    monkeypatch.setattr(group_links, "_stray_tiles", spy_make_tiles)
    monkeypatch.setattr(group_links, "_MAX_BLOCK_BYTES", 256 << 10)
    monkeypatch.setattr(group_links, "_MAX_STRAY_BYTES", 1 << 20)
    groups_df = near_duplicate_groups(
        make_documents_df(cramped_spark, dict(enumerate(pages + near_duplicates)))
    )
    assert rows(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 1500) for doc_id in range(1550)
    ]
    assert sum(tile_row_counts) < len(pages)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(100_000, "long")
    prefix_text = prose(60_000, "long")
    expected_rows = [
        (None, "a b"),
        (None, "a b"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "a b"),
        (6, long_text),
        (7, prefix_text),
    ]
    duplicate_rows = [
        (5, "a b"),
        (8, "A\nB"),
        (8, "c"),
        (9, "c"),
        (10, f"{long_text} and a few words more"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, expected_rows + duplicate_rows),
            "kept",
            "component_id",
        )
    )
    assert rows(deduplicated_df, "doc_id", "text") == expected_rows
    assert_preserves_extra_columns(deduplicated_df)


@pytest.mark.parametrize(
    "settings", [{"bands": 100}, {"shingle_words": 0}, {"min_percent": 101}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ShingleSimilarity(**settings)
