"""Tests against hand-calculated results, independent of the reference SQL."""

import hashlib

from beatbook.plans import evaluation, profiling
from beatbook.schema import COLUMNS
from tests.builders import score
from tests.comparing import assert_same_rows


def test_table_checksum_is_sum_of_row_hashes(spark, data):
    minimal_row = dict.fromkeys(COLUMNS) | {
        "id": 7,
        "primary_type": "VOLé",
        "arrest": True,
        "domestic": False,
    }
    geocoded_row = minimal_row | {
        "id": -12,
        "block": "",
        "latitude": 41.5,
        "longitude": -2.5e-9,
    }
    serialized_rows = [
        "1:7|~|~|~|~|4:VOLé|~|~|4:true|5:false|~|~|~|~|~|~|~|~|~|~|~|~",
        "3:-12|~|~|0:|~|4:VOLé|~|~|4:true|5:false|~|~|~|~|~|~|~|~|~|11:41500000000|2:-3|~",
    ]
    checksum = sum(
        int(hashlib.md5(row.encode()).hexdigest()[:15], 16) for row in serialized_rows
    )
    assert profiling.table_checksum(
        spark, data(incidents=[minimal_row, geocoded_row])
    ).collect() == [(None, 2, str(checksum))]


def test_shift_scenarios_reweight_single_false_positive(spark, data):
    rows = [score(1, 1.0, 0.9, primary_type="A"), score(2, 0.0, 0.8, primary_type="B")]
    rows += [score(3, 1.0, 0.7, primary_type="A")]

    def compute_pr_auc(pos_weight, neg_weight):
        """Return the area under the precision-recall curve for the given class weights.

        Precision is 1 up to recall 0.5, then rises linearly from the second point to the third.
        """
        return 0.5 + 0.25 * (
            pos_weight / (pos_weight + neg_weight)
            + 2 * pos_weight / (2 * pos_weight + neg_weight)
        )

    assert_same_rows(
        evaluation.shift_scenarios(spark, data(holdout_scores=rows)).collect(),
        [
            ("m", "observed", 2 / 3, compute_pr_auc(1, 1)),
            ("m", "optimistic", 0.4, compute_pr_auc(0.2, 0.6)),
            ("m", "pessimistic", 0.1, compute_pr_auc(0.05, 0.9)),
            ("m", "shifted", 0.5, compute_pr_auc(0.5, 1)),
        ],
    )
