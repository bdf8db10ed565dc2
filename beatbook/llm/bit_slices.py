"""Arithmetic on bit-sliced integers: slice i is a bitmap of the rows whose value has bit i set."""

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, one flag per row, into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % WORD_BITS)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def sum_bitmaps(columns: list[np.ndarray], num_words: int) -> np.ndarray:
    """Return the bit-sliced sum of the bitmaps, where each bitmap in ``columns[i]`` has weight ``2 ** i``.

    Uses carry-save addition: full adders reduce three bitmaps in a column to one plus a carry, until one remains.
    """
    sum_slices, carries = [], []
    zeros = np.zeros((1, num_words), "<u8")
    while len(sum_slices) < len(columns) or carries:
        addends = np.concatenate(
            [*columns[len(sum_slices) : len(sum_slices) + 1], *carries]
        )
        carries = []
        while len(addends) > 1:
            if len(addends) == 2:
                addends = np.concatenate([addends, zeros])
            third = len(addends) // 3
            a = addends[:third]
            b = addends[third : 2 * third]
            c = addends[2 * third : 3 * third]
            partial_sum = a ^ b
            a &= b
            a |= partial_sum & c
            c ^= partial_sum
            carries.append(a)
            addends = addends[2 * third :]
        sum_slices.append(addends if len(addends) else zeros)
    return np.concatenate(sum_slices or [zeros])


def top_k_rows(slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest-valued candidate rows, scanning from the most significant slice.

    Rows still tied after the last slice have equal values, and those ties are broken by lowest row index.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in slices[::-1]:
        tentative = selected | (tied & bitmap)
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = tentative, tied & ~bitmap
    selected_rows = bitmap_to_indices(selected)
    return np.append(selected_rows, bitmap_to_indices(tied)[: k - len(selected_rows)])


@dataclass(frozen=True)
class BitSlicedIndex:
    """Integer attributes stored as deltas from their minimums (``floors``). ``slices`` is (attribute, bit, word)."""

    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BitSlicedIndex":
        min_values = values.min(axis=0)
        deltas = (values - min_values).T
        bits = range(max(int(deltas.max()).bit_length(), 1))
        return cls(
            min_values,
            np.stack(
                [to_bitmaps((deltas >> bit & 1).astype(bool)) for bit in bits], axis=1
            ),
        )

    def best(
        self, weights: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidate rows and their arbitrary-precision weighted sums; ties go to earlier rows."""
        _, bit_depth, num_words = self.slices.shape
        # For negative weights, use the attribute's complement, which offsets every sum by the same constant.
        flip_mask = np.where(weights < 0, ~np.uint64(0), np.uint64(0))
        offset = int(weights @ self.floors) + int(weights[weights < 0].sum()) * (
            2**bit_depth - 1
        )
        magnitudes = np.abs(weights)
        num_weight_bits = int(magnitudes.max()).bit_length()
        attr_idx, weight_bit = np.nonzero(
            magnitudes[:, None] >> np.arange(num_weight_bits) & 1
        )

        columns = []
        for column in range(bit_depth + num_weight_bits - 1):
            in_range = (weight_bit <= column) & (column < weight_bit + bit_depth)
            selected_attrs = attr_idx[in_range]
            columns.append(
                self.slices[selected_attrs, column - weight_bit[in_range]]
                ^ flip_mask[selected_attrs, None]
            )
        sum_slices = sum_bitmaps(columns, num_words)

        rows = top_k_rows(sum_slices, candidates, k)
        bits = sum_slices[:, rows // WORD_BITS] >> (rows % WORD_BITS).astype(
            np.uint64
        ) & np.uint64(1)
        packed_sums = np.packbits(bits.T.astype(bool), axis=1, bitorder="little")
        return rows, np.array(
            [
                int.from_bytes(packed.tobytes(), "little") + offset
                for packed in packed_sums
            ],
            object,
        )
