"""Test that encoding finds the optimal segmentation, matches SentencePiece and round-trips."""

from __future__ import annotations

import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from turnout.llm.piece_model import NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from turnout.llm.pieces import Decoder, Encoder, decode, encode
from turnout.llm.queries import PIECE_MODEL, document_tokens, load_piece_model, read
from turnout.llm.viterbi import AhoCorasickAutomaton, Segmenter


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_piece_model()


@pytest.fixture(scope="module")
def codec(model) -> tuple[Encoder, Decoder]:
    return Encoder(model), Decoder(model)


@pytest.fixture(scope="module")
def library(model) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


def make_unigram_model(scores: dict[str, float]) -> PieceModel:
    kinds = (UNKNOWN, *[NORMAL] * len(scores))
    return PieceModel(
        ("<unk>", *scores), (0.0, *scores.values()), kinds, leading_space=False
    )


def serialize_unigram_model(model: PieceModel, rng: random.Random) -> bytes:
    """Serialise the vocabulary of `model` as a unigram model protobuf with random scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, kind: int) -> bytes:
        text = encode_field(1, piece.replace(" ", SPACE_MARK).encode())
        # Multiples of 1/64 sum exactly in SentencePiece's float32 arithmetic and often produce ties.
        return encode_field(
            1, text + struct.pack("<BfBB", 0x15, -rng.randint(64, 640) / 64, 0x18, kind)
        )

    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    entries = b"".join(map(encode_piece, model.pieces, model.kinds))
    return (
        entries
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


def test_query_token_ids_match_sentencepiece(spark, delivered_dir, library):
    rows = corpus.collect_sorted_by_id(document_tokens(spark, delivered_dir))
    texts = [
        row.text
        for row in corpus.collect_sorted_by_id(read(spark, delivered_dir, "documents"))
    ]
    assert [row.token_ids for row in rows] == library.encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_encoding_concatenated_pieces_matches_sentencepiece(model, codec, library):
    rng = random.Random(0)
    pieces = list(model.ids_of_kind(NORMAL))
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 32000])], k=5))
        for _ in range(5000)
    ]
    texts += [
        char * n + suffix
        for char in " -=.a\n"
        for n in range(70)
        for suffix in ("", "the")
    ]
    assert codec[0].encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.none() | st.text() | st.text("▁ a\n"), min_size=1))
def test_any_text_round_trips(codec, texts):
    encoder, decoder = codec
    decoded = decoder.decode(encoder.encode(pa.array(texts, pa.string())))
    assert decoded.cast(pa.string()).to_pylist() == texts


def test_output_links_find_all_pieces_ending_at_each_position():
    pieces = ["he", "she", "hers", "e", "s", "ushe"]
    text = "ushershe"
    automaton = AhoCorasickAutomaton({piece: id_ for id_, piece in enumerate(pieces)})
    state = 0
    for end, character in enumerate(text, 1):
        state = automaton.step(state, character)
        matches = []
        match_state = (
            state if automaton.pieces[state] >= 0 else automaton.outputs[state]
        )
        while match_state:
            matches.append(pieces[automaton.pieces[match_state]])
            match_state = automaton.outputs[match_state]
        assert matches == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


def test_unigram_model_finds_highest_scoring_segmentation():
    rng = random.Random(1)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab ", repeat=size)
    ]
    scores = {
        piece: -rng.uniform(1, 9) for piece in ["a", "b", " ", *rng.sample(ngrams, 50)]
    }

    def list_segmentations(text: str) -> list[list[str]]:
        prefixes = filter(text.startswith, scores)
        return (
            [
                [p, *rest]
                for p in prefixes
                for rest in list_segmentations(text[len(p) :])
            ]
            if text
            else [[]]
        )

    small_model = make_unigram_model(scores)
    texts = ["".join(rng.choices("ab ", k=9)) for _ in range(200)]
    for text, ids in zip(
        texts, Encoder(small_model).encode(pa.array(texts)).to_pylist()
    ):
        assert "".join(small_model.pieces[id_] for id_ in ids) == text
        best_score = max(
            sum(map(scores.get, pieces)) for pieces in list_segmentations(text)
        )
        assert sum(small_model.scores[id_] for id_ in ids) == pytest.approx(best_score)


def test_loaded_unigram_model_matches_sentencepiece(model, tmp_path):
    rng = random.Random(0)
    pieces = list(model.ids_of_kind(NORMAL))
    path = tmp_path / "u.model"
    path.write_bytes(serialize_unigram_model(model, rng))
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(2000)]
    texts += [corpus.generate_text(rng, 50, lang) for lang in corpus.SYLLABLES]
    texts += [
        text.replace(SPACE_MARK, "")
        for text in corpus.EDGE_CASE_TEXTS
        if text is not None
    ]
    token_ids = Encoder(PieceModel.load(path)).encode(pa.array(texts)).to_pylist()
    assert token_ids == sentencepiece.SentencePieceProcessor(str(path)).encode(texts)


def test_ties_prefer_longer_last_piece_and_oov_characters_map_to_unk():
    assert next(
        Segmenter(make_unigram_model({"a": -1.0, "aa": -2.0})).encode(["aaa?"])
    ) == [1, 2, 0]


def test_edge_case_rows_round_trip_through_spark(spark, model):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "one",
        "x" * 200_000,
        corpus.generate_text(random.Random(2), 100_000),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts), "token_ids")
    rows = corpus.collect_sorted_by_id(decode(encode(docs, model).drop("text"), model))
    assert [row.text for row in rows] == texts and corpus.conflicting_columns_preserved(
        rows
    )
    assert [(row.token_ids, row.n_tokens) for row in rows[:2]] == [
        (None, None),
        ([], 0),
    ]
    assert [row.round_trip for row in rows] == [None] + [True] * (len(texts) - 1)
    assert encode(docs.limit(0), model).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, model):
    word_id = model.pieces.index(" the")
    lead_byte_id = model.pieces.index("<0xC3>")
    sequences = [[1, word_id, 2], [0], [-1, None, 10**6], [lead_byte_id, word_id]]
    df = corpus.table(
        spark, list(enumerate(sequences)), "doc_id int, token_ids array<int>"
    )
    assert [row.text for row in corpus.collect_sorted_by_id(decode(df, model))] == [
        "the",
        "�",
        "���",
        "� the",
    ]
