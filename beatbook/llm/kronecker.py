"""Exact batched inner products, using Kronecker substitution to reduce the number of multiplications.

The same component of several vectors is packed into the bit fields of one wide integer, each value stored as an
offset from that component's minimum. Multiplying the integer by a query component multiplies every field at once,
and summing over components leaves one inner product per field. Fields are sized so that none carries into the next.
"""

from dataclasses import dataclass

import numpy as np

WORD_BITS = 63
# Values too large for machine words are packed into arbitrary-precision Python ints, which fit any number of fields.
FIELDS_PER_LONG_WORD = 16


@dataclass(frozen=True)
class PackedVectors:
    """Bit-packed integer vectors.

    ``words`` has shape (words, components). ``floors`` and ``spans`` hold each component's minimum and range.
    """

    words: np.ndarray
    floors: np.ndarray
    spans: np.ndarray
    field_bits: int
    fields: int

    @classmethod
    def build(cls, vectors: np.ndarray, queries: np.ndarray) -> "PackedVectors":
        """Pack ``vectors`` into the narrowest fields that can hold their inner products with any of ``queries``.

        Either both arrays hold 64-bit integers whose products cannot overflow, or at least one holds Python ints.
        """
        vectors = vectors.astype(np.result_type(vectors, queries))
        minimums = vectors.min(axis=0)
        ranges = vectors.max(axis=0) - minimums
        field_bits = max(
            int((np.abs(queries) @ ranges).max()), int(ranges.max()), 1
        ).bit_length()
        fields_per_word = (
            FIELDS_PER_LONG_WORD if vectors.dtype == object else WORD_BITS // field_bits
        )
        words = np.zeros(
            (-(-len(vectors) // fields_per_word), len(minimums)), vectors.dtype
        )
        for field in range(fields_per_word):
            offsets = vectors[field::fields_per_word] - minimums
            words[: len(offsets)] |= offsets << field * field_bits
        return cls(words, minimums, ranges, field_bits, fields_per_word)

    def products(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the inner product of each query with each vector in the index range ``[start, end)``."""
        queries = queries.astype(self.words.dtype)
        shifts = range(0, self.fields * self.field_bits, self.field_bits)
        # Negative query components subtract at most this from a field. Adding it prevents borrows between fields.
        bias = np.maximum(-queries, 0) @ self.spans
        words = self.words[start // self.fields : -(-end // self.fields)]
        packed_sums = (
            queries @ words.T + (bias * sum(1 << shift for shift in shifts))[:, None]
        )
        field_values = np.stack(
            [packed_sums >> shift & (2**self.field_bits - 1) for shift in shifts],
            axis=2,
        )
        unpacked = field_values.reshape(len(queries), -1)[:, start % self.fields :][
            :, : end - start
        ]
        return unpacked + (queries @ self.floors - bias)[:, None]
