"""Tests for SimHash fingerprints, Hamming distance search and connected components."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from staycourse.llm import queries
from staycourse.llm.components import connected_components
from staycourse.llm.simhash import find_close_pairs, group_near_duplicates
from staycourse.operators.frames import create_local_df
from tests.llm.corpora import (
    get_canonical_texts,
    frame,
    make_edge_case_rows,
    generate_words,
    read_stored_texts,
)


def fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_simhash_clusters(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (n, fingerprints[n], cluster_id)
        for n, cluster_id in find_connected_components(fingerprints, edges).items()
    ]


def test_matches_brute_force_on_near_duplicates_and_edge_case_rows(
    spark, nothing_is_small
):
    words = generate_words(1, 700)
    rows = [(n, " ".join(words[n : n + 600])) for n in range(0, 100, 2)]
    rows += [(200 + n, "The SAME Über  text") for n in range(40)]
    rows += [
        (300, "the same Über\ntext"),
        (301, "the same über text"),
        *make_edge_case_rows(),
    ]
    result = group_near_duplicates(frame(spark, rows)).collect()
    expected = brute_force_simhash_clusters(get_canonical_texts(rows))
    assert (
        sorted((n, simhash % 2**64, cluster_id) for n, simhash, cluster_id in result)
        == expected
    )
    assert len({cluster_id for *_, cluster_id in expected}) < len(
        {simhash for _, simhash, _ in expected}
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_same_components_as_all_close_pairs(spark, distance):
    rng = random.Random(distance)
    bit_masks = [
        1 << position for position in (0, 1, 5, 17, 31, 32, 40, 47, 50, 55, 62, 63)
    ]
    centres = [rng.getrandbits(64) for _ in range(8)]
    unsigned = {
        c ^ sum(rng.sample(bit_masks, rng.randrange(5)))
        for c in centres
        for _ in range(10)
    }
    fingerprints = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    pairs = combinations(sorted(fingerprints), 2)
    close_pairs = {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }
    edges = find_close_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"), distance
    ).collect()
    assert len(set(edges)) == len(edges) and set(map(tuple, edges)) <= close_pairs
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_long_path_and_large_star_graphs_each_form_one_component(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, n) for n in range(1001, 1500)),
        (-5, -6),
        (-6, -5),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert (
        len(actual) == len(nodes) and len({component for _, component in actual}) == 3
    )
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(frame(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_dir):
    expected = [
        (n, f"{simhash:016x}", cluster_id)
        for n, simhash, cluster_id in brute_force_simhash_clusters(
            read_stored_texts(tiny_dir)
        )
    ]
    assert sorted(queries.near_duplicate_groups(spark, tiny_dir).collect()) == expected
