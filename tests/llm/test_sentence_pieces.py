import struct
import time
from unittest import mock

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm import piece_automaton, sentence_pieces
from starweave.llm.piece_automaton import PieceAutomaton
from starweave.llm.piece_model import PieceModel
from starweave.llm.tables import read_piece_model
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
)

TEXTS = st.lists(
    st.text(" aelnt.-=\n▁é日😀𠜎", max_size=60) | st.text(max_size=30), max_size=5
)


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(scores, special_type=3):
    """Serialize a unigram model with <unk>, <s> and then the given pieces, without byte fallback."""
    pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, special_type),
        *((*piece, 1) for piece in scores.items()),
    ]
    return b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def both(request):
    pieces = "▁ a e l n t é ▁a ▁t an ant all le el ten nte ▁tea aa aaa 日 .- -=".split()
    scores = {piece: -1 - (7 * i % 11) / 4 for i, piece in enumerate(pieces)}
    model = (
        read_piece_model() if request.param == "bpe" else build_unigram_model(scores)
    )
    return PieceModel(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    tokenizer, reference = both
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert ids.tolist() == reference.encode(text)
        if "▁" not in text:
            assert tokenizer.decode(ids) == reference.decode(ids.tolist())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", min_size=1, max_size=10),
)
def test_viterbi_finds_optimal_segmentation(scores, text):
    scores = {"a": -4, "b": -3, **scores}

    def get_best_score(suffix):
        candidates = (
            scores[p] + get_best_score(suffix[len(p) :])
            for p in scores
            if suffix.startswith(p)
        )
        return max(candidates, default=0)

    automaton = PieceAutomaton(
        [p.encode() for p in scores], np.array([*scores.values()], float)
    )
    piece_ids, _ = automaton.segment(
        np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
    )
    pieces = [list(scores)[piece_id] for piece_id in piece_ids]
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == get_best_score(
        text
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([0, 2, 10**6]))
def test_vectorized_and_sequential_paths_produce_same_ids(both, texts, threshold):
    tokenizer, reference = both
    with mock.patch.object(piece_automaton, "FEW_STRETCHES", threshold):
        assert [ids.tolist() for ids in tokenizer.encode(texts)] == list(
            map(reference.encode, texts)
        )


def test_encodes_megabyte_without_whitespace_within_time_limit():
    model = read_piece_model()
    text = prose(0, 100) + "a" * 1_000_000
    start_time = time.process_time()
    (ids,) = PieceModel(model).encode([text])
    assert time.process_time() - start_time < 20
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(
        model_proto=model
    ).encode(text)


def test_encode_decode_round_trip(spark):
    model = read_piece_model()
    rows = [prose(0, 50), "  two  spaces\n<s> <0x41>", *make_edge_case_rows()]
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = resolve_texts_by_id(rows)
    encoded_df = sentence_pieces.encode(make_documents_df(spark, rows), model)
    expected_ids = {doc_id: reference.encode(text) for doc_id, text in texts.items()}
    assert collect_by_id(encoded_df) == {
        doc_id: (doc_id, ids, len(ids), True) for doc_id, ids in expected_ids.items()
    }
    assert dict(sentence_pieces.decode(encoded_df, model).collect()) == texts
    assert (
        not sentence_pieces.encode(make_documents_df(spark, ["a▁b"]), model)
        .first()
        .round_trip
    )


def test_decode_handles_null_and_invalid_token_ids(spark):
    rows = [(0, None), (1, []), (2, [1, 2]), (3, [None, 10**6]), (None, [3 + 0xFF])]
    encoded_df = create_literal_table(spark, rows, "doc_id long, token_ids array<int>")
    decoded = dict(sentence_pieces.decode(encoded_df, read_piece_model()).collect())
    assert decoded == {0: "", 1: "", 2: "", 3: " ⁇  ⁇ ", None: "�"}


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_unigram_model({"a": -1}, special_type=4))
