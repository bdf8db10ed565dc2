import hashlib
import json
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer, models

from beatbook.llm import batches, bpe, jobs, unigram
from beatbook.llm.vocabularies import read_vocabulary
from beatbook.workspace import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

PIECE = ModelProto.SentencePiece
LONG_TEXTS = [generate_prose(0, 30_000, "cc"), "ab" * 20_000]
FRAGMENTS = st.text() | st.sampled_from(
    [*" \n\t'.,!", "  ", "'s", "the", "Éª", "µß", "Σ", "<|endoftext|>"]
)
TEXTS = st.lists(FRAGMENTS, max_size=9).map("".join)


def to_binary_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


@pytest.fixture(scope="module", params=[jobs.WORD_VOCABULARY, jobs.BYTE_VOCABULARY])
def pair(request):
    tokenizer_json = read_vocabulary(request.param)
    return bpe.BytePairTokenizer(tokenizer_json), Tokenizer.from_str(
        tokenizer_json.decode()
    )


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = tokenizer.encode(to_binary_array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_bpe_matches_reference_on_edge_case_and_long_texts(pair, monkeypatch):
    monkeypatch.setattr(batches, "CACHED_WORDS", 50)
    assert_matches_reference_tokenizer(
        pair, [*EDGE_CASE_TEXTS, *LONG_TEXTS, *EDGE_CASE_TEXTS]
    )
    assert_matches_reference_tokenizer(
        pair, ["ends in\n\n", "the next\n\n<|endoftext|>", "one.\n\nword,'s\nx"]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_bpe_matches_reference_on_arbitrary_text(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_bpe_decode_matches_reference_on_random_ids(pair):
    tokenizer, reference = pair
    rng = random.Random(0)
    id_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(52_000)]) for _ in range(9)]
        for _ in range(200)
    ]
    decoded = tokenizer.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]


@pytest.mark.parametrize(
    "step",
    [
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"normalizer": {"type": "Prepend", "prepend": "_"}},
    ],
)
def test_bpe_rejects_unsupported_tokenizer_config(step):
    spec = json.loads(read_vocabulary(jobs.BYTE_VOCABULARY))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer(json.dumps(spec | step).encode())


def test_byte_level_bpe_round_trips_in_spark(spark):
    tokenizer_json = read_vocabulary(jobs.BYTE_VOCABULARY)
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2 + LONG_TEXTS]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    for decoded_df in (
        bpe.decode(bpe.encode(docs, tokenizer_json), tokenizer_json),
        bpe.round_trip(docs, tokenizer_json),
    ):
        actual = decoded_df.select("text", "decoded", "weight").collect()
        assert len(actual) == len(rows) and all(
            row == (row.text, row.text or "", "own") for row in actual
        )
    edge_case_ids_df = create_local_df(
        spark, [(None,), ([],), ([None, -1, 64, 10**9],)], "token_ids ARRAY<INT>"
    )
    assert [
        row.decoded for row in bpe.decode(edge_case_ids_df, tokenizer_json).collect()
    ] == ["", "", "a"]
    assert bpe.round_trip(make_documents_df(spark, []), tokenizer_json).isEmpty()


def test_bpe_digests_match_reference(spark, small_dir):
    reference = Tokenizer.from_str(read_vocabulary(jobs.WORD_VOCABULARY).decode())
    expected = []
    for row in jobs.read(spark, small_dir, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(map(tuple, jobs.bpe_digests(spark, small_dir).collect())) == sorted(
        expected
    )


def reference_token_counts(model_bytes, texts):
    """Count tokens in each full normalized text using a ``tokenizers`` unigram model with the same vocabulary."""
    model = ModelProto.FromString(model_bytes)
    normalizer = SentencePieceProcessor(model_proto=model_bytes)
    pieces = [
        (piece.piece, piece.score)
        for piece in model.pieces
        if piece.type == PIECE.NORMAL
    ]
    reference = Tokenizer(models.Unigram([("\U0010ffff", 0.0), *pieces], unk_id=0))
    counts = []
    for text in texts:
        encoded = reference.encode(normalizer.normalize(text or ""))
        byte_fallback = model.trainer_spec.byte_fallback
        tokens = zip(encoded.ids, encoded.tokens)
        counts.append(
            sum(
                len(token.encode()) if byte_fallback and id == 0 else 1
                for id, token in tokens
            )
        )
    return counts


def make_sentencepiece_model(piece_scores, user_defined_pieces=()):
    model = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.UNIGRAM))
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type=PIECE.UNKNOWN)
    model.pieces.extend(
        PIECE(piece=piece, score=score) for piece, score in piece_scores.items()
    )
    model.pieces.extend(
        PIECE(piece=piece, type=PIECE.USER_DEFINED) for piece in user_defined_pieces
    )
    return model.SerializeToString()


@pytest.mark.parametrize("seed", range(12))
def test_unigram_counts_match_both_references_on_ties_and_unknown_characters(seed):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abc▁" if seed % 2 else "abc", k=rng.randint(2, 4)))
        for _ in range(25)
    ]
    piece_scores = {
        piece: -float(len(piece) + rng.randint(0, 1))
        for piece in ["a", "b", "▁", "▁a", *words]
    }
    texts = ["".join(rng.choices("aabbc é", k=rng.randint(0, 30))) for _ in range(300)]
    model_bytes = make_sentencepiece_model(piece_scores)
    counts = unigram.UnigramCounter(model_bytes).count(to_binary_array(texts)).tolist()
    assert counts == reference_token_counts(model_bytes, texts)
    assert counts == [
        len(ids)
        for ids in SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    ]


def test_user_defined_piece_is_not_split():
    model_bytes = make_sentencepiece_model(
        {"▁": -1.0, "a": -1.0, "b": -2.0, "ab": -1.5}, ["bab"]
    )
    texts = ["abab", "bab ab"]
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    ]
    assert (
        unigram.UnigramCounter(model_bytes).count(to_binary_array(texts)).tolist()
        == expected
    )


def test_spark_token_counts_match_reference(spark, small_dir):
    model_bytes = read_vocabulary(jobs.PIECE_VOCABULARY)
    texts = EDGE_CASE_TEXTS * 2 + LONG_TEXTS
    docs = with_conflicting_columns(make_documents_df(spark, list(enumerate(texts))))
    actual = unigram.with_token_count(docs, model_bytes).orderBy("doc_id").collect()
    assert [row.n_tokens for row in actual] == reference_token_counts(
        model_bytes, texts
    )
    assert unigram.with_token_count(make_documents_df(spark, []), model_bytes).isEmpty()

    texts = [
        row.text
        for row in jobs.read(spark, small_dir, "documents").orderBy("doc_id").collect()
    ]
    actual = jobs.token_counts(spark, small_dir).orderBy("doc_id").collect()
    assert [row.n_tokens for row in actual] == reference_token_counts(
        model_bytes, texts
    )
