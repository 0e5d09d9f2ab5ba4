import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def reference_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def build_corpus():
    near_duplicates = [
        (n, generate_text(1, 400) + f" edit{n}" * (n % 7)) for n in range(40)
    ]
    short_docs = [
        (50, "Hello  World"),
        (51, "hello\nworld"),
        (52, "É b"),
        (53, "é b"),
        (54, "a b c d"),
    ]
    return (
        near_duplicates + short_docs + edge_case_rows() + [(9100, generate_text(9008))]
    )


def test_groups_match_brute_force(spark):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in build_corpus()]
    components = reference_components(
        find_pairs_within_radius([value for _, value in fingerprints], 2)
    )
    assert components

    def get_min_doc_id(value):
        component = components.get(value, {value})
        return min(
            (n for n, other in fingerprints if other in component and n is not None),
            default=None,
        )

    actual_df = near_duplicate_groups(documents(spark, build_corpus()))
    assert_rows_equal(
        actual_df.select("doc_id", "fingerprint", "component_id"),
        [(n, value, get_min_doc_id(value)) for n, value in fingerprints],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, edge_case_rows() + [(9100, generate_text(9008))])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([9001, 9004, 9005, 9006, 9006, 9100, None]),
    )


@pytest.mark.parametrize("radius, zone_size", [(2, 16), (3, 8192)])
def test_tiling_preserves_connectivity_in_dense_zones(spark, radius, zone_size):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {to_signed_int64(value) for value in fingerprints}
    edges_df = find_near_duplicate_edges(
        table(spark, zip(fingerprints), fingerprint="int64"), radius, zone_size
    )
    assert reference_components(edges_df.collect()) == reference_components(
        find_pairs_within_radius(fingerprints, radius)
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 300)]
        + [(-5, -6)] * 2
    )
    components = defaultdict(set)
    for row in connected_components(
        table(spark, edges, left="int64", right="int64")
    ).collect():
        components[row.leader].add(row.node)
    assert set(map(frozenset, components.values())) == set(
        reference_components(edges).values()
    )
