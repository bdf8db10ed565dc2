"""Byte-pair encoding and decoding, with the same results as the ``tokenizers`` library.

Each word is a doubly linked list of symbols. A priority queue orders adjacent pairs by merge rank, then by
position. A merge relinks the list and pushes the two new pairs; stale entries are skipped when popped.
Decoding concatenates the tokens' vocabulary strings.

Normalisation and pre-tokenisation are delegated to the steps configured in the tokenizer definition, so that
they use the same Unicode tables as the tokenizer itself. Each worker caches the token ids of the words it has seen.

Edge cases: null text is treated as empty and has no tokens. Invalid UTF-8 is replaced with U+FFFD. A special token's
string in the text is encoded as that token. Null and out-of-vocabulary ids are skipped when decoding. Each row is
processed independently, regardless of length, and output columns overwrite existing columns of the same name.
Empty input produces empty output.
"""

import json
import re
import string
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from beatbook.llm import rows
from beatbook.llm.batches import (
    WordCache,
    binary_array,
    byte_view,
    split_words,
    map_texts,
)
from beatbook.workspace import ship_library

ID_BYTES = 4
SPACE, LINE_BREAK = b" \n"
# A heap entry is a packed integer: the left symbol's position in these low bits, and the merge rank above them.
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
TOMBSTONE = -1

# Split pattern for vocabularies with an end-of-word suffix. The others rely on the ByteLevel pre-tokenizer.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# In byte-level vocabularies, printable Latin-1 bytes map to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + offset: byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# First bytes of characters that are never whitespace: printable ASCII, and UTF-8 lead bytes except C2, E1, E2 and E3.
_IS_WORD_START = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation that ends an alphabetic word. Excludes the apostrophe and characters used in special tokens.
_PUNCTUATION = "!#$%&()*,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_is_plain_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch


def _supports_word_splitting(spec: dict) -> bool:
    """Return whether the spec uses one of the two standard pipelines that allow splitting at word boundaries."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    normaliser = spec["normalizer"] or {"normalizers": []}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normaliser_steps = normaliser.get("normalizers", [normaliser])
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    if last_step.get("use_regex", True):
        return not split_steps and all(
            step["type"] == "NFC" for step in normaliser_steps
        )
    safe_steps = ({"type": "NFC"}, {"type": "Lowercase"}, COLLAPSE_WHITESPACE)
    return split_steps == [WORD_SPLIT] and all(
        step in safe_steps for step in normaliser_steps
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    unsupported_model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in spec["added_tokens"]
        )
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
        or not _supports_word_splitting(spec)
        or (spec["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
    ):
        raise ValueError(
            "Only plain byte-level BPE vocabularies are supported, with or without word ends"
        )


class BytePairTokenizer:
    """BPE tokenizer built from the contents of a ``tokenizers`` JSON file. Padding and truncation are not applied.

    ``spellings`` holds the bytes that each token id decodes to.
    """

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        _check_supported(spec)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = {token: id for token, id in vocab.items() if len(token) == 1}
        self._final_ids = {
            token[0]: id for token, id in vocab.items() if token[1:] == suffix
        }
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._starts_a_word = _IS_WORD_START.copy()
        self._starts_a_word[[token.encode()[0] for token in self._special_ids]] = False
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split

        tokens = {id: token for token, id in (vocab | self._special_ids).items()}
        # Allocate one extra entry so that indexing with TOMBSTONE finds no merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(tokens) + 2)]
        self._merged = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])

        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = self._spell_bytes if spec["decoder"] else str.encode
        self.spellings = pa.array(
            [
                to_bytes(tokens[id]) if id in tokens else None
                for id in range(max(tokens) + 1)
            ]
        )

        pipeline_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        pipeline = Tokenizer.from_str(json.dumps(pipeline_spec))
        self._normalise = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._pre_tokenise = pipeline.pre_tokenizer.pre_tokenize_str
        # Most words contain only Latin letters. Precompute their mapping to avoid running the pipeline per word.
        self._plain_spelling = [None] * 256
        for letter in _LATIN_LETTERS:
            [self._plain_spelling[ord(letter)]] = self._words(letter)
        self._plain_spelling[SPACE] = self._words(" a")[0].removesuffix("a")
        self._encoded = WordCache(self._encode_run)

    def _between_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, which no token or normalisation step spans.

        These are before a space that precedes a word, on both sides of a newline that precedes a word, and between
        a letter and punctuation.
        """
        is_word_start = np.append(self._starts_a_word.take(data), False)
        is_word_start[offsets] = False
        is_last_newline = (data == LINE_BREAK) & is_word_start[1:]
        is_trailing_punct = _IS_PUNCTUATION.take(data) & np.roll(
            _IS_LETTER.take(data), 1
        )
        return (
            (data == SPACE) & is_word_start[1:]
            | is_last_newline
            | np.roll(is_last_newline, 1)
            | is_trailing_punct
        )

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._pre_tokenise(self._normalise(text))]

    def _spell_bytes(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self._special_ids
            else token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        )

    def merge(self, word: str) -> list[int]:
        """Apply BPE merges to a word already mapped to the vocabulary's alphabet, and return its token ids."""
        symbols = [*map(self._inner_ids.get, word[:-1]), self._final_ids.get(word[-1])]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        ranks = self._ranks
        merged_ids = self._merged
        num_symbols = len(symbols)
        heap = [
            ranks[left][right] << POSITION_BITS | pos
            for pos, (left, right) in enumerate(pairwise(symbols))
            if right in ranks[left]
        ]
        heapify(heap)
        # A trailing TOMBSTONE is the sentinel for both ends of the list, since index -1 wraps around to it.
        symbols.append(TOMBSTONE)
        next_pos = list(range(1, num_symbols + 2))
        prev_pos = list(range(-1, num_symbols))
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> POSITION_BITS, entry & POSITION_MASK
            right = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right]) != rank:
                continue
            symbol = symbols[pos] = merged_ids[rank]
            symbols[right] = TOMBSTONE
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, rank << POSITION_BITS | left)
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, rank << POSITION_BITS | pos)
        return [symbol for symbol in symbols if symbol != TOMBSTONE]

    def _encode_run(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        parts = self._split_specials(text)
        if len(parts) == 1 and _is_plain_word(text):
            ids = self.merge(text.translate(self._plain_spelling))
        else:
            ids = []
            for part in filter(None, parts):
                if part in self._special_ids:
                    ids.append(self._special_ids[part])
                else:
                    ids += chain.from_iterable(map(self.merge, self._words(part)))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a binary array."""
        segments, segment_indices, text_offsets = split_words(
            texts, self._between_words
        )
        encoded = pa.array(list(map(self._encoded.__getitem__, segments)), pa.binary())
        data, segment_offsets = byte_view(encoded.take(segment_indices))
        return pa.ListArray.from_arrays(
            (segment_offsets[text_offsets] // ID_BYTES).astype(np.int32),
            data.view("<i4"),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens."""
        flat_ids = ids.flatten().fill_null(TOMBSTONE).to_numpy()
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        if tokens.null_count:
            offsets = np.append(
                0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> BytePairTokenizer:
    """Build the tokenizer once per Python worker, so that its word cache is reused across tasks."""
    return BytePairTokenizer(definition)


def broadcast_tokenizer(df: DataFrame, definition: bytes) -> Broadcast:
    """Validate and broadcast a tokenizer definition."""
    _check_supported(json.loads(definition))
    return df.sparkSession.sparkContext.broadcast(definition)


def encode(docs: DataFrame, definition: bytes, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. ``definition`` is the contents of a ``tokenizers`` JSON file."""
    broadcast = broadcast_tokenizer(docs, definition)
    ids = map_texts(
        docs.sparkSession,
        text,
        lambda texts: load_tokenizer(broadcast.value).encode(texts),
        "ARRAY<INT>",
    )
    return docs.withColumn("token_ids", ids)


def decode(docs: DataFrame, definition: bytes, ids: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids."""
    broadcast = broadcast_tokenizer(docs, definition)
    ship_library(docs.sparkSession)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return load_tokenizer(broadcast.value).decode(batch)

    return docs.withColumn(
        "decoded", arrow_udf(decode_batch, "STRING")(col(ids).cast("ARRAY<INT>"))
    )


def round_trip(docs: DataFrame, definition: bytes, text: str = "text") -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``tokens`` and ``decoded``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the layout that training loaders memory-map.
    ``decoded`` is the text as the model sees it, which differs from the input if the tokenizer is lossy.
    """
    broadcast = broadcast_tokenizer(docs, definition)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(broadcast.value)
        ids = tokenizer.encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        packed = binary_array(ids.values.to_numpy().view(np.uint8), offsets * ID_BYTES)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), packed, tokenizer.decode(ids)], output_cols
        )

    output_cols = ["n_tokens", "tokens", "decoded"]
    result_col = map_texts(
        docs.sparkSession,
        text,
        round_trip_batch,
        "n_tokens BIGINT, tokens BINARY, decoded STRING",
    )
    return rows.unwrap_row(
        rows.wrap_row(docs, trip=result_col).select("row", "trip.*"), output_cols
    )
