"""Compare each batch job expressible in SQL with its reference query on sample, edge-case and empty tables."""

import pytest

from beatbook.plans import (
    features,
    profiling,
    profiling_sql,
)
from tests.comparing import assert_matches_sql

# These jobs fit an encoder, which requires non-empty training data.
JOBS_REQUIRING_TRAINING_ROWS = (features.variance_selection, features.feature_vectors)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_quality_snapshot_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_df = profiling.quality_snapshot(spark, data_dir).drop("check_date")
    assert_matches_sql(counts_df, data_dir, profiling_sql.SNAPSHOT_COUNTS)
