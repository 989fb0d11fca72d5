"""Tests for the piece transducer against the SentencePiece library."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cratewise.llm.piece_coding import decode_documents, encode_documents
from cratewise.llm.piece_model import read_piece_model
from cratewise.llm.piece_transducer import PieceTransducer
from cratewise.llm.queries import (
    read_corpus_table,
    document_pieces,
    load_production_tokenizer,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return load_production_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


def encode_texts(model, texts):
    ids, counts = PieceTransducer(model).encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]


def write_unigram_model(output_dir, kinds=()):
    """Write a small unigram model with the standard Unicode normaliser as hand-encoded protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    texts = [
        "▁",
        "a",
        "b",
        "f",
        "i",
        "é",
        "▁a",
        "ab",
        "▁ab",
        "bf",
        "abf",
        "fi",
        "fié",
        "▁b",
    ]
    pieces = [
        encode_piece(text, -2 - random.Random(text).random() * 4, 1) for text in texts
    ]
    extra_pieces = [encode_piece(f"<{kind}>", 0, kind) for kind in kinds]
    normaliser = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    path = output_dir / "unigram.model"
    special_pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    path.write_bytes(b"".join([*special_pieces, *pieces, *extra_pieces, normaliser]))
    return str(path)


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, library):
    rows = (
        document_pieces(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == library.encode([row.text for row in rows])
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)


def test_random_text_encoding_matches_sentencepiece(model, library):
    rng = random.Random(0)
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\x00",
        "𒀀",
        "͸",
        "=" * 37,
        "a" * 21,
        "<s>",
        "<0x41>",
    ]
    pools = [
        [piece.text for piece in model.pieces],
        [piece.text for piece in model.pieces[259:1500]],
        edge_cases,
    ]
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    texts += [" " * size + "x" for size in range(70)] + ["ab" * 3000]
    assert encode_texts(model, texts) == library.encode(texts)


def test_unigram_model_with_character_map_and_no_byte_fallback_matches_sentencepiece(
    tmp_path,
):
    path = write_unigram_model(tmp_path)
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "f",
        "i",
        "ab",
        " ",
        "  ",
        "\t",
        "ﬁ",
        "ａ",
        "é",
        "é",
        "z",
        "😀",
        "\x01",
        "¨",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 10))) for _ in range(3000)]
    assert encode_texts(read_piece_model(path), texts) == SentencePieceProcessor(
        model_file=path
    ).encode(texts)


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="not supported"):
        read_piece_model(write_unigram_model(tmp_path, kinds=[4]))


def test_round_trips_edge_case_long_and_duplicate_texts(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 500_000), "a▁mark"]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, texts), "ids"),
        model,
        keep=["doc_id", "ids"],
    )
    rows = collect_sorted_by_id(
        decode_documents(encoded_df, model, keep=encoded_df.columns)
    )
    assert [row.ids for row in rows] == library.encode([text or "" for text in texts])
    expected = [(text or "", True) for text in texts[:-1]] + [("a mark", False)]
    assert [(row.text, row.lossless) for row in rows] == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([4, 300, 32_000])) for _ in range(rng.randint(0, 6))]
        for _ in range(2000)
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, -1, 32_000]])),
        "doc_id long, ids array<int>",
    )
    expected = [library.decode(ids) for ids in [*id_lists, [], [0, 0, 0]]]
    assert [
        row.text for row in collect_sorted_by_id(decode_documents(encoded_df, model))
    ] == expected


@pytest.mark.parametrize("texts", [[], [None]])
def test_encodes_empty_table_and_null_text(spark, model, texts):
    assert [
        row.ids for row in encode_documents(documents(spark, texts), model).collect()
    ] == [[]] * len(texts)
