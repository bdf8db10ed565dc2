"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Token boundaries shared by both tokenizers split a text into groups: a sequence of A tokens and the B tokens that
cover the same bytes. Each text is tokenised as a whole, with a leading space. An anchor is an offset where a token
starts with a space and the other tokenizer is verified to have a boundary too. Anchors split both sequences into
windows of about one word. A window's groups depend only on its token ids, so each worker caches them.

An alignment is packed as little-endian 32-bit integers (symbols), group by group: the A ids, then the bitwise
complements of the B ids. :func:`format_alignment` renders it as text, and ``token_links`` counts the linked tokens.

Edge cases: a text has no tokens if it is null or empty, or if it does not round-trip through either tokenizer, as
happens with U+2581 and invalid UTF-8. Special token strings are treated as plain text. Very long texts are
tokenised in chunks, split at spaces that no token in either vocabulary spans, so the tokens are unchanged. A text
without spaces is a single window. Rows are processed independently, an existing ``alignment`` column is
overwritten, and an empty input produces an empty DataFrame.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from beatbook.llm.batches import (
    binary_array,
    byte_view,
    map_texts,
    prepare_workers,
    segment_sums,
    slices,
)
from beatbook.llm.bpe import SPACE, BytePairTokenizer

SYMBOL_DTYPE = np.dtype("<i4")
# Each of a worker's window and word caches is cleared once it exceeds this size.
MEMO_BYTES = 16 * 2**20
# Approximate chunk size for processing long texts and alignments.
PART_BYTES = 2**18
# Matches a single space followed by a non-whitespace character.
_SPACE_BEFORE_WORD = re.compile(rb"(?<=[^ ]) (?=[!-~\xc3-\xe0\xe4-\xf4])")
# Delimiters before an id in a formatted alignment: within one tokenizer's ids, between A and B, and between groups.
_SEPARATORS = (",", "|", ";")


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, b" ")


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack alignments into a flat symbol array and the offsets of each alignment within it."""
    data, offsets = byte_view(packed)
    return data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize


def _pack_symbols(symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(
        symbols.astype(SYMBOL_DTYPE, copy=False).view(np.uint8),
        offsets * SYMBOL_DTYPE.itemsize,
    )


def is_group_start(symbols: np.ndarray) -> np.ndarray:
    return (symbols >= 0) & (np.roll(symbols, 1) < 0)


def iter_symbol_chunks(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`unpack_symbols` output in chunks of complete groups, each with offsets for all alignments."""
    symbols, offsets = unpack_symbols(packed)
    step = PART_BYTES // SYMBOL_DTYPE.itemsize
    split_points = [0]
    for start in range(step, len(symbols), step):
        split_points.extend(
            start
            + np.flatnonzero(is_group_start(symbols[start - 1 : start + step])[1:])[:1]
        )
    for start, end in pairwise([*split_points, len(symbols)]):
        yield symbols[start:end], np.clip(offsets, start, end) - start


def _parts(text: bytes) -> list[bytes]:
    """Split a text into chunks at spaces. Each separator is dropped, as tokenisation restores the leading space."""
    chunks, start = [], 0
    while space := _SPACE_BEFORE_WORD.search(text, start + PART_BYTES):
        chunks.append(text[start : space.start()])
        start = space.end()
    return [*chunks, text[start:]]


def _map_slices(kernel: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [kernel(chunk) for chunk in slices(values, pc.binary_length(values))]
    )


class _ArrowCache:
    """A cache keyed by byte strings, backed by two Arrow arrays so that hits need no per-key Python code."""

    def __init__(self):
        self._keys = self._values = pa.array([], pa.binary())

    def recall(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each key, calling ``compute`` only on the deduplicated cache misses."""
        encoded = keys.dictionary_encode()
        # Cached keys that were not requested all map to an extra slot at the end.
        indices = np.full(len(encoded.dictionary) + 1, -1)
        indices[
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._keys))
        if len(misses := np.flatnonzero(indices[:-1] < 0)):
            new_keys = encoded.dictionary.take(misses)
            indices[misses] = len(self._keys) + np.arange(len(new_keys))
            self._keys, self._values = map(
                pa.concat_arrays,
                ([self._keys, new_keys], [self._values, compute(new_keys)]),
            )
        result = self._values.take(indices[:-1]).take(encoded.indices)
        if self._keys.nbytes + self._values.nbytes > MEMO_BYTES:
            self._keys = self._values = pa.array([], pa.binary())
        return result


def _encode_by_word(
    texts: pa.Array, find_boundaries: Callable, encode: Callable, cache: _ArrowCache
) -> pa.ListArray:
    """Encode each space-prefixed text word by word. No token may span a position marked by ``find_boundaries``."""
    data, offsets = byte_view(_prepend_space(texts))
    is_boundary = np.append(find_boundaries(data, offsets), True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    ids, id_offsets = unpack_symbols(
        cache.recall(binary_array(data, word_offsets), encode)
    )
    return pa.ListArray.from_arrays(
        id_offsets[np.searchsorted(word_offsets, offsets)].astype(np.int32), ids
    )


class ByteLevelVocabulary(BytePairTokenizer):
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file. That library encodes uncached words."""

    def __init__(self, tokenizer_json: bytes):
        without_special_tokens = json.dumps(
            {**json.loads(tokenizer_json), "added_tokens": []}
        )
        self._model = Tokenizer.from_str(without_special_tokens).model
        super().__init__(without_special_tokens.encode())
        self.spellings = self.spellings.fill_null(b"")
        self._memo = _ArrowCache()

    def merge(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.array(list(map(self._encode_run, _as_bytes(words))), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(
            texts, self._between_words, self._encode_words, self._memo
        )


class SentencePieceVocabulary:
    """A SentencePiece model, which adds the leading space itself. ``spellings`` maps each token id to its bytes."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self.spellings = pa.array(
            map(self._spell, range(self._model.get_piece_size())), pa.binary()
        )
        self._ends_at_spaces = not any(
            b" " in token.lstrip(b" ") for token in _as_bytes(self.spellings)
        )
        self._memo = _ArrowCache()

    def _spell(self, id: int) -> bytes:
        piece = self._model.id_to_piece(id)
        return (
            bytes.fromhex(piece[3:-1])
            if self._model.is_byte(id)
            else piece.replace("\u2581", " ").encode()
        )

    def _between_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark a boundary before each run of spaces, if no piece can span one. Never split off a text's last byte."""
        is_boundary = (
            (data == SPACE) & (np.roll(data, 1) != SPACE) & self._ends_at_spaces
        )
        is_boundary[offsets - 1] = False
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.Array:
        without_space = _as_bytes(pc.binary_replace_slice(words, 0, 1, b""))
        ids = pa.array(
            self._model.encode(without_space, num_threads=1), pa.list_(pa.int32())
        )
        return _pack_symbols(ids.values.to_numpy(), ids.offsets.to_numpy())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(
            texts, self._between_words, self._encode_words, self._memo
        )


class Aligner:
    """Aligns two tokenizers, given the contents of their vocabulary files (byte-level BPE or SentencePiece)."""

    def __init__(self, a: bytes, b: bytes):
        self._sides = [
            (
                ByteLevelVocabulary
                if vocab.lstrip().startswith(b"{")
                else SentencePieceVocabulary
            )(vocab)
            for vocab in (a, b)
        ]
        # Append B's tokens in reverse so that a complemented B id works as a negative index.
        tokens = [
            *_as_bytes(self._sides[0].spellings),
            *reversed(_as_bytes(self._sides[1].spellings)),
        ]
        self._lengths = np.array([len(token) for token in tokens])
        self._is_marked = np.array([token.startswith(b" ") for token in tokens])
        self._spans_words = any(
            _SPACE_BEFORE_WORD.search(token + b"word") for token in tokens
        )
        self._memo = _ArrowCache()

    def _tokenise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the A and B symbols of texts that round-trip through both tokenizers, and each text's total count."""
        encoded = [tokenizer.encode(texts) for tokenizer in self._sides]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for tokenizer, ids in zip(self._sides, encoded):
            data, token_offsets = byte_view(tokenizer.spellings.take(ids.values))
            decoded = binary_array(data, token_offsets[ids.offsets.to_numpy()])
            is_valid &= pc.equal(decoded, _prepend_space(texts)).to_numpy(
                zero_copy_only=False
            )
        a, b = (ids.filter(is_valid).flatten().to_numpy() for ids in encoded)
        return (
            a,
            ~b,
            is_valid * sum(pc.list_value_length(ids).to_numpy() for ids in encoded),
        )

    def _windows(self, a: np.ndarray, b: np.ndarray) -> pa.Array:
        """Split at anchors into windows of A symbols followed by B symbols. Every text starts with an anchor."""
        word_starts = [np.flatnonzero(self._is_marked[symbols]) for symbols in (a, b)]
        offsets = [
            np.append(0, np.cumsum(self._lengths[symbols]))[idx]
            for symbols, idx in zip((a, b), word_starts)
        ]
        segments = [
            _pack_symbols(
                symbols,
                np.append(
                    idx[np.isin(own_offsets, other_offsets, kind="table")], len(symbols)
                ),
            )
            for symbols, idx, own_offsets, other_offsets in zip(
                (a, b), word_starts, offsets, reversed(offsets)
            )
        ]
        return pc.binary_join_element_wise(*segments, b"")

    def _interleave(self, windows: pa.Array) -> pa.Array:
        """Reorder each window's symbols by alignment group."""
        symbols, offsets = unpack_symbols(windows)
        is_a = symbols >= 0
        lengths = self._lengths[symbols]
        token_ends = np.where(
            is_a, np.cumsum(lengths * is_a), np.cumsum(lengths * ~is_a)
        )
        group_ids = np.cumsum(np.bincount(token_ends) == 2)
        return _pack_symbols(
            symbols[np.argsort(group_ids[token_ends - 1], kind="stable")], offsets
        )

    def _align_at_once(self, texts: pa.Array) -> pa.Array:
        a, b, symbol_counts = self._tokenise(texts)
        symbols = (
            unpack_symbols(self._memo.recall(self._windows(a, b), self._interleave))[0]
            if len(a)
            else a
        )
        return _pack_symbols(symbols, np.append(0, np.cumsum(symbol_counts)))

    def align(self, texts: pa.Array) -> pa.Array:
        """Return the packed alignment of each text in a binary array."""
        if self._spans_words or pc.binary_length(texts).to_numpy().max() <= PART_BYTES:
            return self._align_at_once(texts)
        chunks = pa.array(map(_parts, _as_bytes(texts)), pa.list_(pa.binary()))
        aligned = _map_slices(self._align_at_once, chunks.values)
        num_failed = segment_sums(
            pc.binary_length(aligned).to_numpy() == 0, chunks.offsets.to_numpy()
        )
        merged = pc.binary_join(
            pa.ListArray.from_arrays(
                chunks.offsets, aligned, mask=pa.array(num_failed > 0)
            ),
            b"",
        )
        return merged.fill_null(b"")


@lru_cache(maxsize=1)
def _load_aligner(a: bytes, b: bytes) -> Aligner:
    """Build the aligner once per Python worker so that its caches are reused across tasks."""
    return Aligner(a, b)


def align(docs: DataFrame, a: bytes, b: bytes, text: str = "text") -> DataFrame:
    """Add a packed ``alignment`` column, given the contents of two vocabulary files. Requires no shuffle."""
    vocabs_bc = docs.sparkSession.sparkContext.broadcast((a, b))
    packed = map_texts(
        docs.sparkSession,
        text,
        lambda texts: _load_aligner(*vocabs_bc.value).align(texts),
        "BINARY",
    )
    return docs.withColumn("alignment", packed)


def map_alignments(
    aligned_df: DataFrame, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to ``alignment``, treating null as empty. Multiple such columns share one Python worker."""
    prepare_workers(aligned_df.sparkSession)

    def apply_kernel(packed: pa.Array) -> pa.Array:
        return _map_slices(kernel, packed)

    return arrow_udf(apply_kernel, return_type)(coalesce("alignment", lit(b"")))


@lru_cache(maxsize=4)
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every id below ``2 ** bits``, prefixed with each separator."""
    return pa.array(
        chain.from_iterable(
            (f"{sep}{id}" for sep in _SEPARATORS) for id in range(2**bits)
        ),
        pa.binary(),
    )


def _spell(packed: pa.Array) -> pa.Array:
    text, text_offsets = bytearray(), 0
    for symbols, offsets in iter_symbol_chunks(packed):
        is_a = symbols >= 0
        separator_indices = np.where(is_a == np.roll(is_a, 1), 0, 1 + is_a)
        ids = np.where(is_a, symbols, ~symbols)
        id_strings = _build_id_strings(int(ids.max(initial=0)).bit_length())
        data, byte_offsets = byte_view(
            id_strings.take(ids * len(_SEPARATORS) + separator_indices)
        )
        text += data.data
        text_offsets += byte_offsets[offsets]
    with_leading_separator = binary_array(np.frombuffer(text, np.uint8), text_offsets)
    return pc.binary_replace_slice(with_leading_separator, 0, 1, b"").view(pa.string())


def format_alignment(aligned_df: DataFrame) -> Column:
    """Format ``alignment`` as a string like ``a1,a2|b1;a3|b2,b3`` with decimal ids; empty if there are no tokens."""
    return map_alignments(aligned_df, _spell, "STRING")
