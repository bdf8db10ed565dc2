"""DuckDB reference query for the train/test split."""

from beatbook.plans.shared_sql import IS_COMPLETE, IS_TRAINING, salted_id_hash

SPLIT_ASSIGNMENT = f"""
    SELECT id, CASE WHEN {IS_TRAINING} THEN 'train' ELSE 'test' END AS split,
        CASE WHEN {IS_TRAINING} THEN ({salted_id_hash("fold")} % 3)::INT END AS fold, arrest::INT::DOUBLE AS label
    FROM incidents WHERE {IS_COMPLETE}
"""
