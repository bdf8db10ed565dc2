"""Feature bundling: dictionary-encode features with few distinct value combinations as a single column.

Boosting sends every block to a Python worker once per level of every tree, which costs more than computing its
histograms. Correlated features, such as a beat and its district, are therefore sent as one integer and share one
histogram. Bundles are chosen separately for each block and do not affect any sum.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MIN_ROWS_PER_COMBINATION = 24
# Skip bundling two features if the product of their cardinalities exceeds this.
MAX_POSSIBLE_PAIRS = 2**22


class Bundle(NamedTuple):
    """``of_row`` is each row's combination id. ``codes`` maps each feature to its codes in the ``size`` combinations."""

    of_row: np.ndarray
    size: int
    codes: dict[int, np.ndarray]


def downcast(values: np.ndarray, upper_bound: int) -> np.ndarray:
    """Cast ``values`` to the smallest unsigned dtype that holds every integer below ``upper_bound``."""
    return values.astype(np.min_scalar_type(max(upper_bound - 1, 0)))


def _joined(
    bundle: Bundle, column: int, column_codes: np.ndarray, cardinality: int
) -> Bundle | None:
    """Return ``bundle`` extended with one more feature, or None if that creates too many combinations."""
    if bundle.size * cardinality > MAX_POSSIBLE_PAIRS:
        return None
    pairs = bundle.of_row.astype(np.intp) * cardinality + column_codes
    seen = np.zeros(bundle.size * cardinality, bool)
    seen[pairs] = True
    if np.count_nonzero(seen) * MIN_ROWS_PER_COMBINATION > len(column_codes):
        return None
    distinct_pairs = np.flatnonzero(seen)
    id_map = np.empty(len(seen), np.int32)
    id_map[distinct_pairs] = np.arange(len(distinct_pairs))
    codes = {
        other_column: lookup.take(distinct_pairs // cardinality)
        for other_column, lookup in bundle.codes.items()
    }
    codes[column] = downcast(distinct_pairs % cardinality, cardinality)
    return Bundle(
        downcast(id_map.take(pairs), len(distinct_pairs)), len(distinct_pairs), codes
    )


def bundle_features(codes: list[np.ndarray]) -> list[Bundle]:
    """Greedily add each feature to the bundle that grows by the smallest factor, or to a new bundle if none fits."""
    bundles: list[Bundle] = []
    for column, column_codes in enumerate(codes):
        cardinality = int(column_codes.max(initial=0)) + 1
        candidates = {
            i: merged
            for i, bundle in enumerate(bundles)
            if (merged := _joined(bundle, column, column_codes, cardinality))
        }
        if candidates:
            best_index = min(
                candidates, key=lambda i: candidates[i].size / bundles[i].size
            )
            bundles[best_index] = candidates[best_index]
        else:
            bundles.append(
                Bundle(
                    column_codes,
                    cardinality,
                    {column: downcast(np.arange(cardinality), cardinality)},
                )
            )
    return bundles


class UnbundledCodes(dict):
    """Mapping from each feature to its per-row codes, decoded lazily on first access."""

    def __init__(self, bundles: list[Bundle]):
        super().__init__()
        self.bundles = bundles

    def __missing__(self, column: int) -> np.ndarray:
        [bundle] = [
            candidate for candidate in self.bundles if column in candidate.codes
        ]
        self[column] = (
            bundle.of_row
            if len(bundle.codes) == 1
            else bundle.codes[column].take(bundle.of_row)
        )
        return self[column]

    def at(self, column: int, row_indices: np.ndarray) -> np.ndarray:
        """Return a feature's codes at ``row_indices`` without decoding the whole column."""
        if column in self:
            return self[column].take(row_indices)
        [bundle] = [
            candidate for candidate in self.bundles if column in candidate.codes
        ]
        return bundle.codes[column].take(bundle.of_row.take(row_indices))

    def reduced(
        self, row_indices: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Yield each feature with the codes and values that aggregate to its histogram over ``row_indices``."""
        for combination_ids, size, codes in self.bundles:
            selected_ids = (
                combination_ids
                if len(row_indices) == len(combination_ids)
                else combination_ids.take(row_indices)
            ).astype(np.intp)
            if len(codes) == 1:
                yield from ((column, (selected_ids, values)) for column in codes)
            elif len(row_indices) <= size:
                yield from (
                    (column, (lookup.take(selected_ids), values))
                    for column, lookup in codes.items()
                )
            else:
                sums = np.zeros(size, values.dtype)
                np.add.at(sums, selected_ids, values)
                yield from (
                    (column, (lookup, sums)) for column, lookup in codes.items()
                )
