import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from meterlake.llm.components import find_connected_components, rebatch_by_group
from meterlake.llm.near_duplicates import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from meterlake.llm.pivot_search import find_pairs_within_radius, link_fingerprints
from meterlake.session import session_setting
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    generate_text,
    split_words,
)
from tests.rows import make_df, collect_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def within(radius: int, fingerprints: list[int]) -> list[tuple[int, int]]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    distances = np.bitwise_count(values[:, None] ^ values)
    return list(zip(*np.nonzero(np.triu(distances <= radius, 1))))


def make_fingerprint_cluster(size: int, max_bit_flips: int, seed: int) -> list[int]:
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(64), rng.randint(0, max_bit_flips)) for _ in range(size)
    )
    return sorted(
        {(centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips}
    )


@pytest.mark.parametrize("text", EDGE_CASE_TEXTS, ids=range(len(EDGE_CASE_TEXTS)))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text or "") % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_pivot_search_finds_all_pairs_within_radius(radius):
    values = make_fingerprint_cluster(400, 6, seed=1) + make_fingerprint_cluster(
        400, 32, seed=2
    )
    pivots = np.random.default_rng(1).integers(2**64, size=32, dtype=np.uint64)
    cell_ids = np.zeros(len(values), int)
    pairs = find_pairs_within_radius(
        np.array(values).view(np.uint64), cell_ids, pivots, radius
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs.T) == within(radius, values)


def test_splitting_oversized_cells_preserves_connected_components(spark):
    values = make_fingerprint_cluster(300, 7, seed=3) + make_fingerprint_cluster(
        20, 4, seed=4
    )
    fingerprints = make_df(spark, "fingerprint BIGINT", zip(values))
    edges = collect_sorted_tuples(
        link_fingerprints(fingerprints, radius=3, n_pivots=8, max_cell_size=40)
    )
    expected = [(values[i], values[j]) for i, j in within(3, values)]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_chain_spanning_partitions_forms_one_component(spark):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    edges = [*zip(nodes[:149], nodes[1:150]), *zip(nodes[150:], nodes[151:])]
    edges_df = make_df(
        spark, "node BIGINT, parent BIGINT", [(max(edge), min(edge)) for edge in edges]
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = collect_sorted_tuples(find_connected_components(edges_df))
    roots = reference_connected_components(nodes, edges)
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_rebatching_splits_only_at_group_boundaries():
    batches = (pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4]))
    tables = rebatch_by_group(batches, ["key"])
    assert [table["key"].to_pylist() for table in tables] == [[1], [2, 2, 2, 3], [4]]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(400, n % 5)} {generate_text(n // 5, 100 + n)}"
            for n in range(60)
        ),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_connected_components(
        range(len(texts)), within(3, fingerprints)
    )
    assert len(set(components.values())) < len(set(fingerprints))
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[20]), (None, "alone")]
    expected = [(n, fingerprints[n], components[n]) for n in (*range(len(texts)), 20)]
    expected += [
        (None, fingerprints[20], components[20]),
        (None, reference_simhash("alone"), None),
    ]
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter((n, value % 2**64, root) for n, value, root in actual) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(), SimHashSettings(max_broadcast_rows=0)],
    ids=["small", "salted"],
)
def test_deduplication_keeps_exactly_one_row_per_group(spark, settings):
    expected = [
        (1, generate_text(3000, 1)),
        (2, generate_text(50, 2)),
        (2, generate_text(50, 3)),
        (None, generate_text(50, 4)),
    ]
    expected.append((5, None))
    duplicates = [
        (7, expected[0][1].upper() + " end"),
        (None, expected[0][1]),
        expected[1],
        expected[3],
        (6, " "),
    ]
    actual = collect(
        drop_near_duplicates(documents(spark, duplicates + expected), settings)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
