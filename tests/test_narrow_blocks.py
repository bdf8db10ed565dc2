"""Tests for the size of the blocks sent to workers on each boosting pass and the exactness of their aggregates."""

import pickle
from functools import partial

import numpy as np
import pytest

from beatbook.ml import boosting, compact, histograms
from beatbook.ml.bundles import UnbundledCodes, bundle_features
from beatbook.ml.compact import Rows, Shape
from beatbook.ml.histograms import Splits

ROWS = 60_000
UNIT = 2.0**-30


@pytest.fixture
def rows():
    """Build rows with two category hierarchies (family/code, district/location) and an independent numeric feature."""
    rng = np.random.default_rng(0)
    code, location = rng.integers(400, size=(2, ROWS))
    labels = rng.random(ROWS) < 0.2 + 0.5 * (code // 40 == 3) + 0.2 * (
        location // 20 == 7
    )
    category_indices = np.array([code // 40, code, location, location // 20])
    return Rows(
        None,
        category_indices,
        rng.random((1, ROWS)),
        labels,
        np.where(labels, 1.75, 0.625),
    )


@pytest.fixture
def splits():
    return Splits(Shape(ROWS, (10, 400, 400, 20), 1), [np.linspace(0, 1, 499)])


@pytest.mark.parametrize("count", [0, 50, 5000, ROWS])
def test_feature_bundling_preserves_codes_and_histograms(rows, splits, count):
    codes = splits.codes(rows)
    row_indices = np.sort(np.random.default_rng(1).permutation(ROWS)[:count])
    unbundled = UnbundledCodes(bundle_features(codes))
    assert [list(bundle.codes) for bundle in unbundled.bundles] == [[0, 1], [2, 3], [4]]
    reduced = dict(unbundled.reduced(row_indices, row_indices.astype(float)))
    for column, expected in enumerate(codes):
        assert np.array_equal(unbundled[column], expected)
        assert np.array_equal(
            np.bincount(*reduced[column], 500),
            np.bincount(expected[row_indices], row_indices, 500),
        )


def test_weighted_two_model_block_is_compact_and_preserves_margins(
    rows, splits, monkeypatch
):
    monkeypatch.setattr(compact, "summed", lambda block, aggregate: aggregate(block))
    block, margins = boosting._start(splits, UNIT, 2, rows), np.zeros((2, ROWS))
    for step_sizes in ([1.0, 1.0], [0.1, 0.05], [0.1, 0.05]):
        roots = histograms.grow_trees(
            block, partial(boosting._build_sample, UNIT), splits, [2, 4]
        )
        block = boosting._update_block(roots, step_sizes, UNIT, block)
        for model_margins, root, step_size in zip(margins, roots, step_sizes):
            for leaf, leaf_mask in root.reach(splits.codes(rows), np.ones(ROWS, bool)):
                model_margins[leaf_mask] += step_size * leaf.mean
    assert np.array_equal(
        [cohorts.margins[cohorts.of_row] for cohorts in block.cohorts], margins
    )
    assert len(pickle.dumps(block)) < 11 * ROWS
