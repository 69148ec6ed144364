"""Test byte-pair encoding and decoding against the `tokenizers` library."""

import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.lexicon import Lexicon, compile_lexicon
from riskloom.llm.queries import token_report
from riskloom.llm.tokenization import (
    build_lexicon,
    decode,
    encode,
    encode_texts,
    load_vocabulary,
    count_words,
)
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import make_documents_df, to_sorted_tuples, generate_text
from tests.support import run_sql

TEXT_FRAGMENTS = [
    *"aAeésSΣİß'!.1² \t\n\x00\x1c\x85\xa0́ 漢😀",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="module")
def lexicon(spark, vocabulary) -> Lexicon:
    text = "".join(random.Random(1).choices(TEXT_FRAGMENTS, k=20_000))
    return Lexicon.open(
        build_lexicon(make_documents_df(spark, [(1, text)]), vocabulary).removeprefix(
            "file:"
        )
    )


def encode_token_ids(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
        ).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_tokenizer(
    library, vocabulary, lexicon, texts
):
    actual = encode_texts(pa.array(texts, pa.string()), vocabulary, lexicon)
    expected = encode_token_ids(library, texts)
    assert actual.to_pylist() == expected
    assert vocabulary.decode(actual).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encodes_latin_and_sampled_unicode_characters(library, vocabulary, lexicon):
    code_points = [
        *range(0x500),
        *range(0x500, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 101),
    ]
    texts = [f"a{char}B{char}{char}'s{char}1 {char}" for char in map(chr, code_points)]
    assert encode_texts(
        pa.array(texts), vocabulary, lexicon
    ).to_pylist() == encode_token_ids(library, texts)


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {"walk": 1, "talk": 2, "jump": 3}
    suffixes = {"": [], "s": [7], "ed": [8], "ing": [9, 9]}
    entries = {
        (stem + suffix).encode(): [stems[stem], *suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon.open(str(tmp_path / "lexicon"))
    # Expected states: start, three in '-alk', three in 'jump', end of stem, 'e', 'i', 'in', end of suffix, final.
    assert lexicon.states == 13 and not lexicon.keys.flags.owndata

    words = [*entries, b"wal", b"walki", b"walkings", b"", b"\xff"]
    word_indices, ids = lexicon.look_up(pa.array(words))
    assert {
        words[i]: ids[word_indices == i].tolist() for i in np.unique(word_indices)
    } == entries


def test_handles_edge_case_rows(in_small_pieces, library, vocabulary):
    rng = random.Random(2)
    long_texts = [
        generate_text(rng, 100_000, "bb"),
        generate_text(rng, 20_000).replace(" ", ""),
        "a" * 5001,
        "!" * 64,
        "!" * 65,
    ]
    rows = [
        *enumerate([None, "", " \n", *long_texts]),
        (None, "It's <|startoftext|>ok"),
        (9, "twice"),
        (9, "twice"),
    ]
    doc_ids, texts = zip(*rows)
    expected = [
        (doc_id, ids, library.decode(ids, False))
        for doc_id, ids in zip(doc_ids, encode_token_ids(library, texts))
    ]
    result_df = encode(
        make_documents_df(in_small_pieces, rows), vocabulary, decoded=True
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert encode(make_documents_df(in_small_pieces, []), vocabulary).count() == 0
    assert (
        encode(make_documents_df(in_small_pieces, [(1, "once")]), vocabulary)
        .first()
        .ids
        == encode_token_ids(library, ["once"])[0]
    )


def test_counts_words_after_normalization(spark, vocabulary):
    counts_df = count_words(
        make_documents_df(spark, [(1, "The the, THE"), (2, None), (3, "the's")]),
        vocabulary,
    )
    assert dict(counts_df.collect()) == {"the": 4, ",": 1, "'s": 1}


@pytest.mark.parametrize(
    "most_words, entered",
    [(0, []), (2, ["a"]), (3, ["a", "b", "c"]), (9, ["a", "b", "c"])],
)
def test_lexicon_contains_most_frequent_words(spark, vocabulary, most_words, entered):
    path = build_lexicon(
        make_documents_df(spark, [(1, "a a a b b c c d")]), vocabulary, most_words
    )
    word_indices, _ = Lexicon.open(path.removeprefix("file:")).look_up(
        pa.array(list("abcd"))
    )
    assert ["abcd"[i] for i in word_indices] == entered


def test_decode_skips_invalid_token_ids(spark, library, vocabulary):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])]
    encoded_df = create_small_dataframe(spark, rows, "doc_id long, ids array<int>")
    actual = decode(encoded_df, vocabulary).orderBy("doc_id").collect()
    assert [row.decoded for row in actual] == [
        "",
        "",
        library.decode([320, 49407], False),
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="end-of-word"):
        load_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def test_token_report_matches_reference_tokenizer(spark, medium_tables, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = run_sql("FROM documents", medium_tables).to_pydict()
    encoded = zip(docs["doc_id"], encode_token_ids(library, docs["text"]))
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids, False)),
        )
        for doc_id, ids in encoded
    ]
    assert to_sorted_tuples(
        token_report(spark, medium_tables).collect()
    ) == to_sorted_tuples(expected)
