"""Test substring deduplication against a brute-force index of all word windows."""

import random
import re

import pytest

from riskloom.llm.repeats import remove_repeated_passages
from tests.llm.support import make_documents_df, to_sorted_tuples, generate_text


def brute_force_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    first_doc_by_window, results = {}, []
    for doc_id, words in sorted(tokenized, key=lambda row: row[0] or 0):
        removed = set()
        for i in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[i : i + window_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(i, i + window_size))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), deduplicated_text))
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    common = generate_text(rng, 60)
    rare = generate_text(rng, 13)
    self_repeated = generate_text(rng, 20)
    long_text = generate_text(rng, 40_000)
    texts = [
        (
            f"{generate_text(rng, 30)}\n{common}\t{generate_text(rng, 5)}"
            if i % 3
            else generate_text(rng, 50)
        )
        for i in range(90)
    ]
    texts += [
        rare,
        rare.upper(),
        rare.rpartition(" ")[0],
        rare.replace(" ", " \r\n"),
        rare.replace(" ", "\xa0"),
    ]
    texts += [
        f"{self_repeated} {self_repeated}",
        long_text,
        f"é {long_text[:-500]}",
        None,
        "",
        " \n",
    ]
    duplicate_text = generate_text(rng, 20)
    null_id_text = generate_text(rng, 20)
    return [
        *zip(range(-5, 500), texts),
        (600, duplicate_text),
        (600, duplicate_text),
        (None, common),
        (None, null_id_text),
        (2**62, null_id_text),
    ]


@pytest.mark.parametrize(
    "window, sketch",
    [(13, {}), (2, {"sketch_depth": 3}), (13, {"sketch_cells_per_byte": 0.001})],
)
def test_deduplication_matches_brute_force_for_any_sketch_config(
    in_small_pieces, rows, window, sketch
):
    result_df = remove_repeated_passages(
        make_documents_df(in_small_pieces, rows), window, **sketch
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_repeats(rows, window)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b"), (2, "a b")]])
def test_handles_input_without_full_windows(spark, rows):
    assert to_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, rows)).collect()
    ) == brute_force_repeats(rows, 13)
