"""Test decontamination against a brute-force comparison of every window with every item. The benchmark is synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from riskloom.llm.queries import contamination_report
from riskloom.llm.simhash import HammingIndex, fingerprints
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import (
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_sql


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def brute_force_similarities(texts: list[str], items: list[str]) -> dict[tuple, float]:
    def extract_shingles(text: str) -> list[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return list(zip(*(words[i:] for i in range(5))))

    def weighted_jaccard(window: list[tuple], item_shingles: list[tuple]) -> float:
        def sum_idf_weights(bag: Counter) -> int:
            frequencies = (
                item_freqs[shingle] if shingle in item_bag else 1
                for shingle in bag.elements()
            )
            return sum(
                round(16 * math.log1p(len(items) / count)) for count in frequencies
            )

        window_bag = Counter(window)
        item_bag = Counter(item_shingles)
        return sum_idf_weights(window_bag & item_bag) / sum_idf_weights(
            window_bag | item_bag
        )

    item_freqs = Counter(
        shingle for item in items for shingle in set(extract_shingles(item))
    )
    best_scores = {}
    for item_id, item_shingles in enumerate(map(extract_shingles, items)):
        for doc_id, doc_shingles in enumerate(map(extract_shingles, texts)):
            if set(doc_shingles) & set(item_shingles):
                starts = range(max(0, len(doc_shingles) - len(item_shingles)) + 1)
                best_scores[doc_id, item_id] = max(
                    weighted_jaccard(
                        doc_shingles[i : i + len(item_shingles)], item_shingles
                    )
                    for i in starts
                )
    return {pair: score for pair, score in best_scores.items() if score >= 0.8}


@pytest.fixture(scope="module")
def items() -> list[str]:
    rng = random.Random(1)
    template = generate_text(rng, 30)
    unrelated = [generate_text(rng, size) for size in (5, 14, 37, 37, 60, 150)]
    return unrelated + [f"{template} {generate_text(rng, 3)}" for _ in range(12)]


@pytest.fixture(scope="module")
def texts(items) -> list[str]:
    """Build documents with one verbatim, one reformatted, one truncated and three edited copies of each item."""
    rng, copies = random.Random(2), []
    for item in items:
        edited = [
            " ".join("x" if rng.random() < 0.02 else word for word in item.split())
            for _ in range(3)
        ]
        copies += [
            item,
            item.upper().replace(" ", "… | "),
            item.rsplit(" ", 3)[0],
            *edited,
        ]
    return [
        f"{generate_text(rng, 20)}\n{copy}. {generate_text(rng, 9)}" for copy in copies
    ] + [items[4].rsplit(" ", 6)[0]]


def collect_similarities(matches_df) -> dict[tuple, float]:
    return {
        (row.doc_id, match.item_id): match.similarity
        for row in matches_df.collect()
        for match in row.matches
    }


def test_contamination_matches_brute_force(spark, texts, items):
    input_dfs = make_documents_df(spark, enumerate(texts)), make_benchmark_df(
        spark, enumerate(items)
    )
    expected = brute_force_similarities(texts, items)
    assert sum(similarity < 1 for similarity in expected.values()) > 5
    assert (
        collect_similarities(find_contamination(*input_dfs, MatchConfig(radius=64)))
        == expected
    )
    assert collect_similarities(find_contamination(*input_dfs)) == expected
    exact_matches = {pair for pair, similarity in expected.items() if similarity == 1}
    assert (
        collect_similarities(
            find_contamination(*input_dfs, MatchConfig(radius=0))
        ).keys()
        == exact_matches
    )
    # Matching only the shared template does not count as contamination.
    assert not any(doc_id == 6 * 6 + 2 for doc_id, _ in expected)


def test_partitioned_benchmark_matches_brute_force(in_small_pieces, texts, items):
    docs_df = make_documents_df(in_small_pieces, enumerate(texts))
    expected = brute_force_similarities(texts, items)
    assert (
        collect_similarities(
            find_contamination(
                docs_df, make_benchmark_df(in_small_pieces, enumerate(items))
            )
        )
        == expected
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(in_small_pieces, enumerate(items))
    )
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == set(range(len(texts))) - {
        doc_id for doc_id, _ in expected
    }


def test_handles_edge_case_rows(spark, items):
    long_text = f"{generate_text(random.Random(3), 200_000)} {items[2]} {items[2]}"
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "too short"),
            (None, items[1]),
            (4, long_text),
            (4, long_text),
        ],
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "too short"),
            (None, items[1]),
            (4, items[2]),
            (4, items[2]),
        ],
    )
    actual = [
        (row.doc_id, list(map(tuple, row.matches)))
        for row in find_contamination(docs_df, benchmark_df).collect()
    ]
    expected = [
        (1, []),
        (2, []),
        (3, []),
        (None, [(None, 0, 14, 0, 1.0)]),
        *[(4, [(4, 200_000, 37, 0, 1.0)])] * 2,
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
    assert (
        find_contamination(docs_df, make_benchmark_df(spark, []))
        .filter("size(matches) = 0")
        .count()
        == 6
    )


def test_sliding_fingerprints_match_weighted_bit_majority():
    rng = np.random.default_rng(4)
    hashes = rng.integers(2**64, size=60, dtype=np.uint64)
    weights = rng.integers(1, 50, size=60)
    starts = np.array([0, 1, 5, 30, 31, 51])
    signs = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) * 2 - 1
    majority_bits = (
        np.flatnonzero(weights[i : i + 9] @ signs[i : i + 9] > 0).tolist()
        for i in starts
    )
    expected = [sum(2**bit for bit in bits) for bits in majority_bits]
    assert fingerprints(hashes, weights, starts, starts + 9).tolist() == expected


@pytest.mark.parametrize("radius", [0, 5, 6, 17])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(radius)
    indexed = np.array([rng.getrandbits(64) for _ in range(300)] * 2, np.uint64)
    flip_masks = [
        sum(2**bit for bit in rng.sample(range(64), radius + i % 2)) for i in range(600)
    ]
    queries = indexed ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    np.testing.assert_array_equal(
        HammingIndex.of(indexed).within(queries, radius), expected
    )


def test_contamination_report_matches_reference_sql(spark, medium_tables):
    normalized_expr = r"regexp_replace(lower(' ' || text || ' '), '[^\p{L}\p{N}]+', ' ', 'g') AS words"
    join_clause = f"SEMI JOIN (SELECT {normalized_expr} FROM benchmark) AS item ON contains(doc.words, item.words)"
    expected = run_sql(
        f"FROM (SELECT doc_id, {normalized_expr} FROM documents) AS doc {join_clause}",
        medium_tables,
    )
    actual = contamination_report(spark, medium_tables).filter("contaminated").collect()
    assert actual and {row.doc_id for row in actual} == set(
        expected["doc_id"].to_pylist()
    )
