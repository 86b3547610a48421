import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from halfstar.llm.components import connected_components
from halfstar.llm.simhash import find_near_duplicates, build_near_duplicate_edges
from tests.llm.texts import edge_case_rows, make_documents_df, generate_text


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def pairs_within_hamming_distance(nodes, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(edges) -> dict[int, int]:
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for a, b in edges:
        parents[max(find_root(a), find_root(b))] = min(find_root(a), find_root(b))
    return {node: find_root(node) for node in parents}


def test_near_duplicate_clusters_match_all_pairs_comparison(spark):
    base_words = generate_text(20, 2000).split()
    variants = [
        (
            1000 + n,
            " ".join([*base_words[: n * 30], "other", *base_words[n * 30 + 1 :]]),
        )
        for n in range(20)
    ]
    input_rows = [*edge_case_rows(), *variants]
    rows = find_near_duplicates(make_documents_df(spark, input_rows)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(row.text) for row in rows
    ]

    roots = reference_connected_components(
        pairs_within_hamming_distance({row.fingerprint for row in rows}, 4)
    )
    clusters = {}
    for row in rows:
        clusters.setdefault(roots.get(row.fingerprint, row.fingerprint), []).append(row)
    assert roots
    for cluster in clusters.values():
        min_doc_id = min(
            (row.doc_id for row in cluster if row.doc_id is not None), default=None
        )
        assert {row.component_id for row in cluster} == {min_doc_id}
        assert [row.doc_id for row in cluster if row.is_representative] == [min_doc_id]


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng, nodes = random.Random(distance), set()
    for i in range(600):
        fingerprint = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + (i % 4 == 0))
        )
        nodes |= {
            to_signed_int64(fingerprint),
            to_signed_int64(fingerprint ^ flip_mask),
        }
    edges = build_near_duplicate_edges(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"), distance
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        pairs_within_hamming_distance(nodes, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark, no_broadcasts):
    nodes = [
        to_signed_int64((1 << a) | (1 << b)) for a, b in combinations(range(64), 2)
    ]
    edges = build_near_duplicate_edges(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"), 4
    ).collect()
    assert len(edges) < 10 * len(nodes) and reference_connected_components(
        edges
    ) == dict.fromkeys(nodes, min(nodes))


def test_connected_components_handles_chains_and_stars_across_partitions(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 300)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[100], node) for node in nodes[101:]),
        (nodes[70], nodes[71]),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        roots = connected_components(
            spark.createDataFrame(edges, "node bigint, other bigint")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert dict(
        roots.frame.select("node", "root").collect()
    ) == reference_connected_components(edges)
