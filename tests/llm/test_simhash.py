"""Test SimHash fingerprints, similarity edges and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows
from topuplens.llm.components import find_component_roots
from topuplens.llm.hamming_join import (
    choose_band_count,
    segment_counts,
    find_spanning_edges,
)
from topuplens.llm.simhash import drop_near_duplicates, near_duplicate_groups


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def expected_component_roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_roots(fingerprints, max_distance=4) -> dict[int, int]:
    return expected_component_roots(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*pair) <= max_distance
        ),
    )


def expected_duplicate_groups(rows) -> list[tuple]:
    """Return each row's doc_id and fingerprint, followed by the minimum of each within its group."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = brute_force_roots({bits for _, bits in fingerprints})
    min_doc_ids = {
        roots[bits]: doc_id
        for doc_id, bits in sorted(
            (p for p in fingerprints if p[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, bits, min_doc_ids.get(roots[bits]), roots[bits])
        for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_near_duplicate_groups_match_brute_force(spark, rows):
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_rows(
        groups_df.select("doc_id", "fingerprint", "component_id"),
        [row[:3] for row in expected_duplicate_groups(rows)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [
            (min_doc_id,)
            for min_doc_id, _ in {
                row[2:] for row in expected_duplicate_groups(make_edge_case_rows())
            }
        ],
    )


@pytest.mark.parametrize(
    "max_distance, cell_capacity, bands_per_grid",
    [(4, 512, 4), (4, 20, 4), (2, 512, 4), (4, 20, 5), (4, 512, 8)],
)
def test_spanning_edges_preserve_components_with_skewed_cells(
    spark, max_distance, cell_capacity, bands_per_grid
):
    rng = random.Random(5)

    def flip_random_bits(bits, n_bits):
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(300)] + [
        0,
        -1,
        -(2**63),
    ]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, rng.randint(1, 6)) for centre in centres),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(2, 6)) for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        find_spanning_edges(
            fingerprints_df, max_distance, cell_capacity, bands_per_grid
        )
    )
    assert expected_component_roots(fingerprints, edges) == brute_force_roots(
        fingerprints, max_distance
    )


def test_band_count_increases_with_corpus_size():
    assert [
        choose_band_count(n, max_distance=4) for n in (0, 10**8, 10**9, 10**10, 10**13)
    ] == [4, 4, 5, 6, 8]
    assert choose_band_count(10**13, max_distance=28) == 4


def test_encoded_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    pairs_df = spark.range(200).selectExpr(
        "xxhash64(id) AS one", "xxhash64(id, 1) AS other"
    )
    distance_sql = f"bit_count({segment_counts('one')} ^ {segment_counts('other')})"
    for left, right, actual in collect_rows(pairs_df, "*", distance_sql):
        manhattan = sum(
            abs((left >> shift & 3).bit_count() - (right >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert actual == manhattan <= distance(left, right)


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
        (5000, 1000),
    ]
    expected_roots = expected_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_rows(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )
