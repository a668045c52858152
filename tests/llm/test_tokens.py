"""Test parallel-scan tokenization against sequential search and verify lossless round trips."""

import os
import random
import struct
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.pieces import Vocabulary
from kerbside.llm.tokens import (
    split_chunks,
    decode,
    encode,
    max_plus,
    compute_transfer_matrix,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    aggregate_segmentation_scores,
    generate_text,
    build_small_vocabulary,
)
from tests.support import assert_rows, create_df

SMALL_VOCABULARY = build_small_vocabulary(
    {"a": -3, "b": -3, "aa": -4, "aaa": -4.5, "ab": -2.5, "baab": -5, " a": -2}
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(path)


def best_score(data):
    return aggregate_segmentation_scores(
        SMALL_VOCABULARY, SMALL_VOCABULARY.log_probabilities, data, max
    )


def write_unigram_model(path, scores):
    """Write a whitespace-preserving SentencePiece unigram model with synthetic scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    path.write_bytes(
        b"".join(pieces) + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )
    return str(path)


@settings(deadline=None)
@given(st.text("aab c", min_size=1, max_size=60), st.integers(1, 25))
def test_transfer_matrix_product_is_associative_and_yields_best_score(
    text, chunk_bytes
):
    data = text.encode()
    chunks = split_chunks(data, chunk_bytes, SMALL_VOCABULARY.longest)
    matrices = [
        np.array(compute_transfer_matrix(SMALL_VOCABULARY, *chunk.values())["matrix"])
        for chunk in chunks
    ]
    left_fold = reduce(max_plus, matrices)
    right_fold = reduce(lambda right, left: max_plus(left, right), reversed(matrices))
    assert np.array_equal(left_fold, right_fold)
    assert left_fold[0, 0] == best_score(data) * 2**16


@pytest.mark.parametrize("chunk_bytes", [3, 64, 1 << 20])
def test_segmentation_is_optimal_for_any_chunk_size(spark, chunk_bytes):
    rng = random.Random(0)
    texts = [
        "a" * 1000,
        *("".join(rng.choices("aaab é", k=size)) for size in (1, 63, 64, 2500)),
    ]
    encoded_df = encode(
        documents(spark, texts), SMALL_VOCABULARY, chunk_bytes=chunk_bytes
    )
    for row in decode(encoded_df, SMALL_VOCABULARY).collect():
        assert row.text == texts[row.doc_id]
        assert SMALL_VOCABULARY.log_probabilities[row.ids].sum() == best_score(
            f" {row.text}".encode()
        )


def test_unigram_token_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = "▁ t h e r é ▁t ▁th ▁the he her er re ré th ther eté".split()
    path = write_unigram_model(
        tmp_path / "small.model", {p: -rng.uniform(2, 9) for p in pieces}
    )
    texts = [generate_text(seed, 60, "th e r é he") for seed in range(10)]
    encoded_df = encode(documents(spark, texts), Vocabulary.load(path), chunk_bytes=50)
    assert collect_by_doc_id(encoded_df, "ids") == sentencepiece.SentencePieceProcessor(
        path
    ).encode(texts)


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_bpe_token_ids_match_sentencepiece(spark, vocabulary, library, chunk_bytes):
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))
    ]
    char_runs = [
        char * length for char in " -=a.*\n😀𐍈" for length in (1, 2, 3, 7, 19, 41)
    ]
    texts = [
        "".join(rng.choices(source, k=20))
        for source in (pieces, pieces[:900], char_runs) * 30
    ]
    encoded_df = encode(documents(spark, texts, 8), vocabulary, chunk_bytes=chunk_bytes)
    assert collect_by_doc_id(encoded_df, "ids") == library.encode(texts)


def test_edge_case_documents_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  two\n\tlines ",
        "▁ <s> <0x41> \x00 😀 日本語 ﬁ",
        generate_text(1, 40_000),
    ]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (None, " " * 70_000),
        (None, "x"),
        (None, "x"),
    ]
    encoded_df = encode(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)),
        vocabulary,
        ["doc_id", "ids", "row"],
    )
    assert encoded_df.columns == ["doc_id", "row", "ids"]
    expected = [(doc_id, "clutter", text or "") for doc_id, text in rows]
    assert_rows(decode(encoded_df, vocabulary).drop("ids"), expected)


def test_undecodable_ids_become_replacement_characters(spark):
    token_id_lists = [None, [], [97, None, -1, 9999], [0xC3], [32, 0xC3, 0xA9]]
    decoded_df = decode(
        create_df(spark, "doc_id long, ids array<int>", enumerate(token_id_lists)),
        SMALL_VOCABULARY,
    )
    assert collect_by_doc_id(decoded_df, "text") == [None, "", "a���", "�", "é"]


def test_empty_table(spark):
    assert (
        decode(
            encode(documents(spark, []), SMALL_VOCABULARY), SMALL_VOCABULARY
        ).collect()
        == []
    )


def test_sample_token_ids_match_sentencepiece(spark, sample, library):
    docs_df = queries.read_table(spark, sample, "documents")
    rows = queries.piece_encoding(spark, sample).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(row.round_trip and row.ids == library.encode(row.text) for row in rows)
