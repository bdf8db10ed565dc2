"""Text feature extraction: character class ratios, repetition, and trigram and word rarity."""

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterable

import numpy as np

# Byte classes whose ratios are used as features. Non-ASCII bytes mostly encode letters, so they count as letters.
BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" ",
    "line_breaks": b"\n",
    "control": bytes([*range(0x0A), *range(0x0B, 0x20), 0x7F]),
    "sentence_marks": b".,;:",
    "exclamations": b"!?",
    "quotes": b"'\"()-",
    "separators": b"|/\\_=+~^`",
    "markup": b"<>[]{}",
    "symbols": b"#$%&*@",
}
SHAPE_FEATURES = (
    *(
        "log_words",
        "shortness",
        "word_length",
        "wordless",
        "repeated_words",
        "commonest_word",
        "stutter",
    ),
    *("repeated_phrases", "repeated_lines", "unfinished_lines"),
)
NGRAM_FEATURES = ("trigram_rarity", "unknown_trigrams", "word_rarity", "unknown_words")
FEATURES = (
    *BYTE_CLASSES,
    *(f"root_{name}" for name in BYTE_CLASSES),
    *SHAPE_FEATURES,
    *NGRAM_FEATURES,
)
PHRASE_WORDS = 3
# Byte trigrams are hashed into the first 2 ** BUCKET_BITS buckets, and words into the next 2 ** BUCKET_BITS.
BUCKET_BITS = 19
NUM_BUCKETS = 2 * 2**BUCKET_BITS
# Fibonacci hashing multiplier (2 ** 32 divided by the golden ratio), which spreads nearby values evenly.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)


def _extract_shape_features(
    text: bytes, words: list[bytes], word_counts: Counter
) -> tuple[float, ...]:
    if not words:
        return tuple(
            float(name in ("shortness", "wordless")) for name in SHAPE_FEATURES
        )
    num_words = len(words)
    num_phrases = max(num_words - PHRASE_WORDS + 1, 0)
    num_distinct_phrases = len(
        set(zip(*(words[shift:] for shift in range(PHRASE_WORDS))))
    )
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return (
        math.log(num_words),
        1 / math.sqrt(num_words),
        math.log(len(text) / num_words),
        0.0,
        1 - len(word_counts) / num_words,
        (max(word_counts.values()) - 1) / num_words,
        sum(map(bytes.__eq__, words, words[1:])) / num_words,
        (num_phrases - num_distinct_phrases) / max(num_phrases, 1),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(len(line) for line in lines if line[-1] not in b".!?\"'") / len(text),
    )


def _trigram_buckets(text: bytes) -> np.ndarray:
    byte_windows = np.ndarray(max(len(text) - 2, 0), "<u4", text + bytes(4), strides=1)
    return (byte_windows & 0xFFFFFF) * _HASH_MULTIPLIER >> 32 - BUCKET_BITS


def _word_buckets(words: Iterable[bytes]) -> np.ndarray:
    return (
        np.fromiter(map(zlib.crc32, words), np.uint32) >> 32 - BUCKET_BITS
        | 2**BUCKET_BITS
    )


def buckets_of(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of the text's trigrams and words."""
    buckets = np.sort(
        np.append(_trigram_buckets(text), _word_buckets(set(text.split())))
    ).astype(np.int32)
    return buckets[np.diff(buckets, prepend=-1) > 0]


class TextFeatureExtractor:
    """Extract features using each bucket's document frequency (``holders``) over ``num_examples`` positive examples.

    Those examples use leave-one-out frequencies, so their features are comparable to those of unseen texts.
    """

    def __init__(self, holders: np.ndarray, num_examples: int):
        self._holders = holders.astype(np.min_scalar_type(num_examples))
        self._rarity = np.log(
            (num_examples + 1) / np.arange(0.5, num_examples + 1), dtype=np.float32
        )

    def _familiarity(
        self, buckets: np.ndarray, counts: np.ndarray | None, is_example: bool
    ) -> tuple[float, float]:
        if not len(buckets):
            return self._rarity[0], 1.0
        doc_freqs = self._holders.take(buckets) - is_example
        if counts is None:
            return self._rarity.take(doc_freqs).sum(dtype=float) / len(
                doc_freqs
            ), np.mean(doc_freqs == 0)
        return (
            self._rarity.take(doc_freqs) @ counts / counts.sum(),
            (doc_freqs == 0) @ counts / counts.sum(),
        )

    def features(self, text: bytes, is_example: bool = False) -> np.ndarray:
        """Return the feature vector for the full text, in ``FEATURES`` order."""
        words = text.split()
        word_counts = Counter(words)
        ratios = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            / max(len(text), 1)
        )
        trigram_stats = self._familiarity(_trigram_buckets(text), None, is_example)
        word_stats = self._familiarity(
            _word_buckets(word_counts),
            np.fromiter(word_counts.values(), float),
            is_example,
        )
        return np.concatenate(
            [
                ratios,
                np.sqrt(ratios),
                (
                    *_extract_shape_features(text, words, word_counts),
                    *trigram_stats,
                    *word_stats,
                ),
            ]
        )
