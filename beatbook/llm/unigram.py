"""Count tokens under a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position. A Viterbi pass over
the matches tracks only the best score and its token count, so no lattice or backtracking is needed.

The rules match the ``tokenizers`` library's unigram model. Scores are summed in double precision. Ties go to
the longest final piece. An out-of-vocabulary character scores 10 below the lowest-scoring piece, and counts as
one token per UTF-8 byte if the model uses byte fallback; otherwise consecutive unknowns form one token. SentencePiece
has the same rules but sums in single precision, so on long texts its rounding can select a different path.

Edge cases: a null or empty text has 0 tokens. Invalid UTF-8 bytes count as U+FFFD. Each row is processed
independently and in full, so a text must fit in a task. An existing ``n_tokens`` column is replaced, and empty input
produces empty output.
"""

import heapq
import math
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from beatbook.llm.batches import WordCache, split_words, map_texts, segment_sums

UNKNOWN_PENALTY = 10.0
USER_PIECE_DISCOUNT = 0.1
CONTINUATION_BYTES = slice(0x80, 0xC0)
# SentencePiece's whitespace marker.
SPACE_MARK = "\u2581"


class UnigramCounter:
    """Unigram token counter built from the pieces, scores and normaliser of a SentencePiece model file."""

    def __init__(self, model_file: bytes):
        model = ModelProto.FromString(model_file)
        piece_types = ModelProto.SentencePiece
        scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece_types.NORMAL
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Score user-defined pieces high enough that they are always selected.
        max_score = max(0.0, *scores.values())
        for piece in model.pieces:
            if piece.type == piece_types.USER_DEFINED:
                scores[piece.piece] = (
                    len(piece.piece.encode()) * max_score - USER_PIECE_DISCOUNT
                )

        scores = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._byte_fallback = model.trainer_spec.byte_fallback
        self._is_gap = self._gaps(scores)
        self._normalise = SentencePieceProcessor(model_proto=model_file).normalize
        self._counts = WordCache(self._count_word)

    def _gaps(self, pieces: Iterable[str]) -> np.ndarray:
        """Build a lookup table of the byte pairs that always have a token boundary between them.

        Text can be split into words between characters that are never adjacent in a piece, unless both could belong
        to one run of unknowns.
        """
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, CONTINUATION_BYTES] = False
        for piece in pieces:
            for pair in pairwise(piece.encode()):
                is_boundary[pair] = False
        in_vocab = np.array(
            [byte < 0x80 and chr(byte) in self._characters for byte in range(256)]
        )
        return (
            is_boundary & (in_vocab[:, None] | in_vocab | self._byte_fallback)
        ).ravel()

    def _unknown_edges(self, word: str) -> list[tuple]:
        return [
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for end, character in enumerate(word)
            if character not in self._characters
        ]

    def _count_word(self, encoded: bytes) -> int:
        word = encoded.decode()
        # Edges are ordered by end position, longest first, so ties go to the longest piece.
        edges = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            edges = heapq.merge(edges, self._unknown_edges(word), key=itemgetter(0))
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown_run_ends = set()
        for end, (length, score, num_tokens) in edges:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = prev_end not in unknown_run_ends
                    unknown_run_ends.add(end)
                best_scores[end], counts[end] = score, counts[prev_end] + num_tokens
        return counts[len(word) - 1]

    def _may_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._is_gap.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def count(self, texts: pa.Array) -> np.ndarray:
        normalised = [
            self._normalise(text.decode(errors="replace")).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        words, word_indices, offsets = split_words(
            pa.array(normalised, pa.string()), self._may_cut
        )
        counts = np.fromiter(map(self._counts.__getitem__, words), np.int64, len(words))
        return segment_sums(counts[word_indices], offsets)


@lru_cache(maxsize=1)
def _load_counter(model_file: bytes) -> UnigramCounter:
    """Build the counter once per Python worker, so its word cache is reused across tasks."""
    return UnigramCounter(model_file)


def with_token_count(
    docs: DataFrame, model_file: bytes, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column, given the contents of a SentencePiece ``.model`` file. Requires no shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_load_counter(broadcast_model.value).count(texts))

    return docs.withColumn(
        "n_tokens", map_texts(docs.sparkSession, text_col, count_tokens, "BIGINT")
    )
