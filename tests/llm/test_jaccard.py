"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import jaccard
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    similar_components,
)
from riskloom.llm.shingles import InvertedIndex, ShingleSets
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import (
    make_documents_df,
    to_sorted_tuples,
    generate_words,
    generate_text,
)


def find_connected_components(nodes: set, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    rows: list[tuple],
    width: int = 5,
    threshold_pct: int = 80,
    count_links: bool = False,
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(1, len(words) - width + 1))
                if words
            }
        )
    non_null_indices = [i for i, doc_id in enumerate(ids) if doc_id is not None]
    overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]),
        )
        for a, b in combinations(non_null_indices, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap, total in overlaps
        if overlap and 100 * overlap >= threshold_pct * (total - overlap)
    ]
    components = find_connected_components(
        {ids[i] for i in non_null_indices}, [(ids[a], ids[b]) for a, b in edges]
    )
    degrees = Counter(node for edge in edges for node in edge)
    results = [
        (doc_id, len(shingle_sets[i]), components.get(doc_id), degrees[i])
        for i, doc_id in enumerate(ids)
    ]
    return to_sorted_tuples(
        result if count_links else result[:-1] for result in results
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build near-duplicates above and below the threshold, a transitive chain, templated texts, tiny sets and edge cases."""
    rng = random.Random(3)
    base = generate_words(rng, 120)
    chain = generate_words(rng, 200)
    template = generate_text(rng, 90)
    long_text = generate_text(rng, 20_000)
    texts = [
        " ".join(f"edit{copy}" if rng.random() < 0.02 else word for word in base)
        for copy in range(150)
    ]
    texts += [" ".join(chain[start : start + 49]) for start in range(0, 150, 5)]
    texts += [f"{template} {generate_text(rng, 8 + i % 12)}" for i in range(40)]
    texts += [" ".join(base[:size]) for size in range(1, 30)] + [
        generate_text(rng, 30)
    ] * 100
    texts += [
        long_text,
        long_text[:-9000],
        "A b",
        "a\tB",
        "É b",
        "é b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
        None,
        "",
        " ",
    ]
    rng.shuffle(texts)
    return [
        *zip(range(-9, 999), texts),
        (None, long_text),
        (2**62, "y z"),
        (2**62, "y z"),
    ]


def test_components_match_brute_force(in_small_pieces, rows):
    assert to_sorted_tuples(
        similar_components(make_documents_df(in_small_pieces, rows)).collect()
    ) == brute_force_clusters(rows)


def test_link_counts_match_brute_force(in_small_pieces, rows):
    text = generate_text(random.Random(9), 60)
    rows = [*rows, (5000, text), (5000, f"{text} more"), (5001, text)]
    result_df = similar_components(
        make_documents_df(in_small_pieces, rows), count_links=True
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force_clusters(
        rows, count_links=True
    )


@given(st.lists(st.sets(st.integers(0, 6)), min_size=1))
def test_inverted_index_counts_overlaps(sets):
    entries = np.array(
        [(i, element) for i, elements in enumerate(sets) for element in elements],
        np.int64,
    ).reshape(-1, 2)
    index = InvertedIndex(ShingleSets.holding(*entries.T, len(sets)))
    for i, elements in enumerate(sets):
        assert index.overlaps(i).tolist() == [len(elements & other) for other in sets]


@pytest.mark.parametrize("boundary, percent", [(0, 80), (9, 80), (99, 80), (6, 50)])
def test_frequent_shingles_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, boundary, percent
):
    monkeypatch.setattr(jaccard, "_FIRST_PROBES", 2)
    rng = random.Random(boundary)
    pools = [
        [f"w{pool}_{i}" for i in range(pool % 14 + 2)] + ["of", "the"]
        for pool in range(120)
    ]
    texts = [
        " ".join(word for word in pool if rng.random() < percent / 110)
        for pool in pools
        for _ in range(5)
    ]
    result_df = similar_components(
        make_documents_df(spark, enumerate(texts)), 1, percent / 100, boundary
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force_clusters(
        list(enumerate(texts)), 1, percent
    )


def test_size_boundary_prefers_subset_enumeration_for_long_posting_lists(spark):
    def compute_boundary(small_set_postings: float) -> int:
        sets = [(10, [1] * 4, small_set_postings), (60, [1] * 14, 30.0)]
        sets_df = create_small_dataframe(
            spark, sets, "n_shingles long, prefix array<long>, list_entries double"
        )
        return choose_size_boundary(sets_df, SimilarityConfig(5, Fraction(4, 5)))

    assert compute_boundary(8.0) == 0
    assert 10 < compute_boundary(1e6) <= 60


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, "a b"),
            (1, "A B"),
            (1, "A B"),
            (3, None),
            (4, None),
            (None, "a b"),
            (5, "c"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df.select(*reversed(docs_df.columns)))
    assert deduplicated_df.columns == docs_df.columns[::-1]
    expected = [(1, "A B"), (3, None), (4, None), (None, "a b"), (5, "c")]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert similar_components(make_documents_df(spark, [])).count() == 0
    assert (
        similar_components(make_documents_df(spark, []), count_links=True).count() == 0
    )


def test_connected_components_maps_nodes_to_smallest_id(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, i) for i in range(200, 300))]
    edges += [rng.sample(range(300, 500), 2) for _ in range(120)]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "larger long, smaller long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    root_by_node = dict(connected_components(edges_df).collect())
    assert root_by_node == {
        node: root for node, root in expected.items() if node != root
    }
