"""Byte-level prediction by partial matching (PPM method C, with exclusions) using static counts.

An n-gram is a byte and its preceding context, packed into one integer with the last byte least significant. A
context followed by n bytes in training, d of them distinct, assigns probability c / (n + d) to a byte seen c times.
With probability d / (n + d) it escapes to the context one byte shorter, where the bytes it could have predicted are
excluded. Escaping from the empty context falls back to a uniform distribution over unseen bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from beatbook.llm.batches import byte_view

MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in UTF-8.
START_SYMBOL = 0xFF


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte, and the offsets of the texts within that array."""
    data, offsets = byte_view(texts)
    padded = np.concatenate([np.full(7, START_SYMBOL, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, strides=1)
    ngrams = windows & (1 << 8 * (order + 1)) - 1
    for position in range(order):
        prefix_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[prefix_indices] |= (1 << 8 * (order + 1)) - (1 << 8 * (position + 1))
    return ngrams, offsets


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, inverse, np.bincount(inverse, counts)


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length.

    ``excluded`` holds, for each context, the total count of its predicted bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    different: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """PPM context levels for one language, built from its highest-order n-gram counts. Requires at least one n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels = []
        ngrams, _, counts = _sum_by_key(ngrams, counts)
        for length in range(order, -1, -1):
            contexts, context_idx, totals = _sum_by_key(ngrams >> 8, counts)
            suffixes, suffix_idx, suffix_counts = _sum_by_key(
                ngrams & (1 << 8 * length) - 1, counts
            )
            excluded = np.bincount(context_idx, suffix_counts[suffix_idx])
            self._levels.append(
                _ContextLevel(
                    ngrams, counts, contexts, totals, np.bincount(context_idx), excluded
                )
            )
            ngrams, counts = suffixes, suffix_counts

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        probabilities = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in zip(range(len(self._levels), 0, -1), self._levels):
            ngrams = ngrams & (1 << 8 * length) - 1
            context_idx, context_found = _lookup_sorted(level.contexts, ngrams >> 8)
            ngram_idx, ngram_found = _lookup_sorted(level.grams, ngrams)
            numerator = np.where(
                ngram_found, level.counts[ngram_idx], level.different[context_idx]
            )
            denominator = (
                level.totals[context_idx] - excluded + level.different[context_idx]
            )
            probabilities[pending] *= np.where(
                context_found, numerator / denominator, 1
            )
            excluded = np.where(context_found, level.excluded[context_idx], 0)[
                ~ngram_found
            ]
            pending = pending[~ngram_found]
            ngrams = ngrams[~ngram_found]
        probabilities[pending] /= max(256 - len(self._levels[-1].grams), 1)
        return -np.log2(probabilities)
