"""Tests for shared-prefix Viterbi encoding against exhaustive search and sentencepiece."""

import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.piece_encoding import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from tallyhouse.llm.piece_lattice import PieceLattice
from tallyhouse.runtime import create_small_df
from tests.llm.corpus import make_documents_df, make_edge_case_texts
from tests.support import assert_rows_equal, read_rows


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return queries.load_sentencepiece_model()


@pytest.fixture(scope="module")
def package() -> SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    return SentencePieceProcessor(model_file=path)


def test_unigram_model_finds_most_probable_segmentation():
    rng = random.Random(16)
    strings = [
        "".join(word) for size in range(1, 8) for word in product("ab", repeat=size)
    ]
    pieces = ["a", "b", *rng.sample(strings[2:30], 12)]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}

    def best_score(word: str) -> float:
        prefixes = [piece for piece in pieces if word.startswith(piece)]
        return max(
            (scores[piece] + best_score(word[len(piece) :]) for piece in prefixes),
            default=0,
        )

    lattice = PieceLattice(
        {p: (n, scores[p]) for n, p in enumerate(pieces)}, False, unknown_id=99
    )
    for word, ids in zip(
        sorted(strings), lattice.segment(sorted(strings)), strict=True
    ):
        assert "".join(pieces[piece_id] for piece_id in ids) == word
        assert sum(scores[pieces[piece_id]] for piece_id in ids) == pytest.approx(
            best_score(word)
        )
    assert list(lattice.segment(["", "a?b"])) == [[], [0, 99, 1]]


def test_unigram_model_file_encoding_matches_sentencepiece(tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        """Serialize a piece as a protobuf field of the model file. Type 2 is the unknown piece."""
        piece_bytes = piece.encode()
        fields = struct.pack(
            f"<BB{len(piece_bytes)}sBfBB",
            0x0A,
            len(piece_bytes),
            piece_bytes,
            0x15,
            score,
            0x18,
            piece_type,
        )
        return bytes([0x0A, len(fields)]) + fields

    # Synthetic test vocabulary.
    rng = random.Random(20)
    path = tmp_path / "unigram.model"
    pieces = "▁ a b c ▁a ▁ab ab bc abc ca ▁c".split()
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(p, -rng.uniform(1, 6)) for p in pieces)
    )
    texts = ["".join(rng.choices("abcabc ?é", k=length)) for length in range(100)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts, num_threads=1)
    assert SentencePieceModel(str(path)).encode(pa.array(texts)).to_pylist() == expected


@given(
    st.lists(
        st.text() | st.text(" ▁\n.aeinst<s>1é😀", max_size=60), min_size=1, max_size=20
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_text_encoding_matches_sentencepiece(model, package, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_document_encoding_matches_sentencepiece(spark, package, medium_dir):
    rows = read_rows(medium_dir, "documents")
    token_ids_by_doc = {row["doc_id"]: package.encode(row["text"]) for row in rows}
    expected = [
        (doc_id, ids, len(ids), True) for doc_id, ids in token_ids_by_doc.items()
    ]
    assert_rows_equal(queries.piece_encoding(spark, medium_dir), expected)


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "  a" + " " * 37),
        (None, "  a" + " " * 37),
    ]
    encoded_df = encode_documents(make_documents_df(spark, [*rows, (9, "a▁b")]), model)
    assert_rows_equal(encoded_df.filter("NOT lossless").select("doc_id"), [(9,)])
    expected = [(doc_id, text or "") for doc_id, text in [*rows, (9, "a b")]]
    assert_rows_equal(decode_documents(encoded_df, model), expected)
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_decodes_edge_case_token_ids(spark, model, package):
    lead_byte_id = package.piece_to_id("<0xE2>")
    word_ids = package.encode("word")
    id_lists = [
        None,
        [],
        [package.bos_id(), *word_ids, package.eos_id()],
        [*word_ids, None, -1],
        [lead_byte_id],
    ]
    encoded_df = create_small_df(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    expected_texts = ["", "", "word", "word ⁇  ⁇ ", "\ufffd"]
    assert_rows_equal(decode_documents(encoded_df, model), enumerate(expected_texts))
