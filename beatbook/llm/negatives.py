"""Exact hard negative mining for contrastive training, using Kronecker-packed inner products.

An anchor's positives are its nearest neighbours with the same label. A negative has a different label and scores
within a band below the positive. Candidates above the band are likely mislabelled, and those below it are too easy
to be useful for training.

Anchors are compared with all candidates in two tiled passes. The first scores only same-label candidates to find
the positives. The second finds the top negatives within each positive's band. Each tile emits a few rows per anchor.
Rows are assigned to blocks independently of their labels, so a dominant label does not cause skew.

Edge cases: rows with a null id, label or vector, or a null or non-finite component, are skipped. Vectors of any
length are supported, but a positive score that overflows 64 bits raises an error. Shorter vectors are zero-padded.
Ties go to the smaller id. Duplicate rows count as separate candidates and anchors, and an anchor is never paired
with its own id. A positive that scores below 0 has an empty band. Other columns are ignored regardless of their
names. The result is empty if there are no anchors or no candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from beatbook.llm import blocks
from beatbook.llm.kronecker import PackedVectors

# Approximate number of scores a task holds in memory at once.
SCORES_PER_BATCH = 2**20
_POSITIVE_COLUMNS = ("number", "place", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (
    "number",
    "pair",
    "anchor_id",
    "positive_id",
    "positive_score",
    "negative_id",
    "negative_score",
)


@dataclass(frozen=True)
class _Block:
    """A block of vectors sorted by label. ``labels`` maps each label to its ``[start, end)`` row range."""

    ids: np.ndarray
    values: np.ndarray
    labels: dict[str, tuple[int, int]]

    @classmethod
    def build(cls, scale: int, width: int, batch: pa.RecordBatch) -> "_Block":
        batch = batch.sort_by("label")
        runs = pc.run_end_encode(batch["label"])
        label_ranges = dict(
            zip(runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()]))
        )
        return cls(
            batch["id"].to_numpy(),
            blocks.quantise(batch["values"], scale, width),
            label_ranges,
        )


def _score_candidates(
    anchors: _Block, candidates: _Block, same_label: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index with the ids and scores of either its same-label or different-label candidates."""
    queries = blocks.upcast(anchors.values)
    packed = PackedVectors.build(blocks.upcast(candidates.values), queries)
    for label, (anchor_start, anchor_end) in anchors.labels.items():
        label_range = candidates.labels.get(label, (0, 0))
        ranges = (
            [label_range]
            if same_label
            else [(0, label_range[0]), (label_range[1], len(candidates.ids))]
        )
        ids = np.concatenate([candidates.ids[start:end] for start, end in ranges])
        if not len(ids):
            continue
        batch_size = max(SCORES_PER_BATCH // len(ids), 1)
        for offset in range(anchor_start, anchor_end, batch_size):
            batch = queries[offset : min(offset + batch_size, anchor_end)]
            for anchor_idx, scores in enumerate(
                np.hstack([packed.products(batch, *bounds) for bounds in ranges]),
                offset,
            ):
                not_self = ids != anchors.ids[anchor_idx]
                yield (
                    (anchor_idx, ids, scores)
                    if not_self.all()
                    else (anchor_idx, ids[not_self], scores[not_self])
                )


def _top_candidates(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> Iterator[tuple[int, int]]:
    """Return the top ``count`` (id, score) pairs by score, breaking ties by smaller id."""
    if len(ids) > count:
        meets_cutoff = scores >= np.partition(scores, -count)[-count]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    scores = blocks.clip_to_int64(scores) if scores.dtype == object else scores
    top_indices = np.lexsort((ids, -scores))[:count]
    return zip(ids[top_indices].tolist(), scores[top_indices].tolist())


def _to_record_batch(records: list[tuple], columns: tuple[str, ...]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(records, np.int64).reshape(-1, len(columns)).T), list(columns)
    )


def _find_positives(
    count: int, anchors: _Block, candidates: _Block, number: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    scored = _score_candidates(anchors, candidates, same_label=True)
    records = [
        (number.as_py(), anchor_idx, *hit)
        for anchor_idx, ids, scores in scored
        for hit in _top_candidates(ids, scores, count)
    ]
    yield _to_record_batch(records, _POSITIVE_COLUMNS)


def _find_negatives(
    count: int,
    band: tuple[int, int],
    anchors: _Block,
    candidates: _Block,
    number: pa.Scalar,
    pairs: pa.ListScalar,
) -> Iterator[pa.RecordBatch]:
    positives: dict[int, list] = {}
    for pair_idx, (anchor_idx, *positive) in enumerate(
        zip(*(column.to_pylist() for column in pairs.values.flatten()))
    ):
        positives.setdefault(anchor_idx, []).append((pair_idx, *positive))
    records = []
    for anchor_idx, ids, scores in _score_candidates(
        anchors, candidates, same_label=False
    ):
        for pair_idx, positive_id, positive_score in positives.get(anchor_idx, ()):
            min_score = -(-band[0] * positive_score // 100)
            max_score = band[1] * positive_score // 100
            in_band = np.flatnonzero((scores >= min_score) & (scores <= max_score))
            pair_fields = (
                number.as_py(),
                pair_idx,
                anchors.ids[anchor_idx],
                positive_id,
                positive_score,
            )
            records += [
                (*pair_fields, *hit)
                for hit in _top_candidates(ids[in_band], scores[in_band], count)
            ]
    yield _to_record_batch(records, _NEGATIVE_COLUMNS)


def _bigint_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} BIGINT" for column in columns)


def _rank_top_hits(
    hits: DataFrame, count: int, group_col: str, prefix: str
) -> DataFrame:
    """Keep each group's top ``count`` hits across tiles and add ``rank``. Tasks prune locally before the shuffle."""
    rank = f"row_number() OVER (PARTITION BY number, {group_col} ORDER BY {prefix}_score DESC, {prefix}_id) AS rank"
    return hits.selectExpr("*", rank).filter(col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_values: int = blocks.BLOCK_VALUES,
) -> DataFrame:
    """Return training triples: ``anchor_id``, ``positive_id``, ``rank`` (one-based), ``negative_id`` and both scores.

    Selects the top ``positives`` per anchor and, for each, the top ``negatives`` scoring within ``band``, an inclusive
    percentage range of the positive's score. Each component x is quantised to ``floor(scale * x)``. Both DataFrames
    need an integer ``id_col``, a ``vector_col`` and a ``label_col`` of any type, which is compared as a string.
    ``block_values`` limits the number of components per block and does not affect the result.
    """
    if min(positives, negatives) < 1:
        raise ValueError("Ask for at least one positive and one negative")
    labels = col(label_col).cast("string")
    queries, candidates = (
        blocks.filter_valid_vectors(df, id_col, vector_col, label=labels)
        for df in (anchors, vectors)
    )
    tiling = blocks.Tiling.plan(queries, candidates, block_values)
    build_block = partial(_Block.build, scale, tiling.width)
    query_blocks = blocks.build_blocks(queries, tiling.query_blocks, build_block)
    candidate_blocks = blocks.build_blocks(
        candidates, tiling.candidate_blocks, build_block
    )

    positive_hits = tiling.compare(
        query_blocks,
        candidate_blocks,
        partial(_find_positives, positives),
        _bigint_schema(_POSITIVE_COLUMNS),
    )
    pair = struct("place", "positive_id", blocks.exact("positive_score"))
    # Anchors per block are bounded, so collect_list is safe. Sorting keeps pair indices stable across tiles and retries.
    pairs_by_block = (
        _rank_top_hits(positive_hits, positives, "place", "positive")
        .groupBy("number")
        .agg(sort_array(collect_list(pair)).alias("pairs"))
    )
    find_negatives = partial(_find_negatives, negatives, band)
    negative_hits = tiling.compare(
        query_blocks.join(pairs_by_block, "number"),
        candidate_blocks,
        find_negatives,
        _bigint_schema(_NEGATIVE_COLUMNS),
    )
    return _rank_top_hits(negative_hits, negatives, "pair", "negative").select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        blocks.exact("negative_score"),
    )
