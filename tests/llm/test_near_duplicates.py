"""Tests for SuperMinHash signatures, connected components and near-duplicate grouping."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    make_documents_df,
    read_records,
    with_conflicting_columns,
)
from visitcast.llm import near_duplicates as job
from visitcast.llm.arrays import Ragged, lengths_to_offsets
from visitcast.llm.components import connected_components, union_find
from visitcast.llm.minhash import (
    EMPTY_SLOT,
    MinHashConfig,
    draw_permutation_step,
    super_minhash,
)
from visitcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from visitcast.llm.queries import near_duplicate_groups
from visitcast.sources.tables import create_local_df


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, dict]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), size in overlaps.items()
        if 100 * size >= 80 * (len(shingles[a]) + len(shingles[b]) - size)
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in brute_force_components(shingles, edges).items()
    }


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def to_ragged(hash_sets: list[np.ndarray]) -> Ragged:
    return Ragged(
        np.concatenate(hash_sets),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


def test_early_stopping_matches_full_permutation_signature():
    rng, size = np.random.default_rng(0), 24
    hash_sets = [
        rng.integers(2**64, size=count, dtype=np.uint64)
        for count in (1, 0, 2, 7, 40, 400)
    ]
    expected = np.full((len(hash_sets), size), EMPTY_SLOT)
    for signature, hashes in zip(expected, hash_sets, strict=True):
        permutations = [list(range(size)) for _ in hashes]
        for rank in range(size):
            for perm, swap_index, value in zip(
                permutations, *draw_permutation_step(hashes, rank, size), strict=True
            ):
                perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
                signature[perm[rank]] = min(signature[perm[rank]], value)
    assert np.array_equal(super_minhash(to_ragged(hash_sets), size), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2000, 50), dtype=np.uint64)
    signatures_a, signatures_b = (
        super_minhash(to_ragged(list(subsets)), 128)
        for subsets in (unions[:, :45], unions[:, 5:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / 128


def test_band_count_meets_target_false_negative_rate():
    assert (1 - 0.8**5) ** MinHashConfig().bands <= 1e-6
    assert MinHashConfig(percent=100).bands == 1
    with pytest.raises(ValueError):
        MinHashConfig(percent=0)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(100, 400))]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(220)]
    expected = brute_force_components(range(900), edges)
    assert union_find(900, *np.array(edges).T).tolist() == list(expected.values())
    components_df = connected_components(
        create_local_df(spark, [*edges, *edges[:50], (None, 5)], "a long, b long")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    assert index_by_id(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_near_duplicates(texts, 4)


def test_large_clusters_near_threshold_match_brute_force_with_small_blocks(
    spark, many_tasks
):
    base_words = generate_words(120, 3)
    boilerplate = generate_words(80, 4)
    sliding_words = generate_words(400, 5)
    texts = [apply_random_edits(base_words, 1 + seed % 5, seed) for seed in range(150)]
    texts += [
        " ".join(boilerplate + generate_words(5 + seed % 20, 100 + seed))
        for seed in range(120)
    ]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [" ".join(generate_words(30, 6))] * 160
    random.Random(7).shuffle(texts)
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 5)
    assert 20 < sum(row["kept"] for row in expected.values()) < 300
    assert (
        index_by_id(find_near_duplicates(documents(spark, texts), block_shingles=1500))
        == expected
    )


def test_shared_boilerplate_does_not_cause_quadratic_work(spark, monkeypatch):
    candidate_dfs = []
    original_links = job._CandidateVerifier._links
    monkeypatch.setattr(
        job._CandidateVerifier,
        "_links",
        lambda self, df: candidate_dfs.append(df) or original_links(self, df),
    )
    boilerplate = generate_words(100, 8)
    texts = [
        " ".join(boilerplate + generate_words(30, 1000 + seed)) for seed in range(1500)
    ]
    assert find_near_duplicates(documents(spark, texts), block_shingles=40_000).where(
        "kept"
    ).count() == len(texts)
    assert sum(df.count() for df in candidate_dfs) < 2 * len(texts)


def test_handles_edge_case_texts_and_exact_threshold(spark):
    words = generate_words(14, 9)
    long_doc_words = generate_words(150_000, 10)
    threshold_texts = [
        " ".join(words),
        "\t".join(words[:12]).upper(),
        " ".join(words[3:]),
    ]
    texts = [
        *threshold_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 500, 11),
        "É a",
        "é a",
    ]
    actual = index_by_id(
        find_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    )
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 5)
    assert [actual[doc_id]["component_id"] for doc_id in range(3)] == [0, 0, 2]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(60, 12))
    rows = [
        (4, text),
        (4, text),
        (7, f"{text} more"),
        (8, None),
        (9, None),
        (None, text),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [4, 8, 9, None]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
