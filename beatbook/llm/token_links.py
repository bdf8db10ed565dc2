"""Token co-occurrence statistics between two vocabularies, computed from the alignments of a corpus.

Each token of A is linked to every token of B in its alignment group. Ids are deduplicated within a group before
pairing, so a long run of one character is cheap to process regardless of its link count.

A bounded number of the most frequent pairs is broadcast, which keeps hot keys out of the join. Counts for the
remaining pairs are looked up with a join. The broadcast limit does not affect the results.

Edge cases: a null alignment is treated as empty, and all its metrics are 0. Very long alignments are processed in
chunks of groups. Duplicate rows count as separate documents. All pairs tied for an id's highest count are marked as
best. Existing columns with the same names as the output columns are overwritten. Empty input produces empty output.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from beatbook.llm import rows
from beatbook.llm.alignment import map_alignments, is_group_start, iter_symbol_chunks
from beatbook.llm.batches import prepare_workers, segment_sums, slices
from beatbook.workspace import materialize, store

# A pair is packed into one integer, with the B id in the low ID_BITS bits and the A id in the bits above.
ID_BITS = 20
MAX_BROADCAST_PAIRS = 1_000_000
METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_PAIR_KEY_EXPR = f"shiftleft(CAST(a_id AS BIGINT), {ID_BITS}) + b_id AS pair"
_METRICS_SCHEMA = f"{', '.join(f'{name} BIGINT' for name in METRIC_COLUMNS)}, rare ARRAY<STRUCT<pair: BIGINT, links: BIGINT>>"


def _count_group_ids(
    groups: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (group, id) pairs and their occurrence counts."""
    if ids.max(initial=0) >> ID_BITS:
        raise ValueError(f"Token ids must be below {2**ID_BITS}")
    keys, counts = np.unique(groups << ID_BITS | ids, return_counts=True)
    return keys >> ID_BITS, keys & (2**ID_BITS - 1), counts


def _extract_links(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct pairs, their link counts, and the document offsets into those arrays."""
    is_a = symbols >= 0
    groups_before = np.append(0, np.cumsum(is_group_start(symbols)))
    a_group, a_id, a_counts = _count_group_ids(
        groups_before[1:][is_a] - 1, symbols[is_a]
    )
    b_group, b_id, b_counts = _count_group_ids(
        groups_before[1:][~is_a] - 1, ~symbols[~is_a]
    )
    b_sizes = np.bincount(b_group)
    fanout = b_sizes[a_group]
    first_link = np.append(0, np.cumsum(fanout))
    left = np.repeat(np.arange(len(a_id)), fanout)
    right = (
        np.arange(len(left))
        + ((np.cumsum(b_sizes) - b_sizes)[a_group] - first_link[:-1])[left]
    )
    link_offsets = first_link[np.searchsorted(a_group, groups_before[offsets])]
    return (
        a_id[left] << ID_BITS | b_id[right],
        a_counts[left] * b_counts[right],
        link_offsets,
    )


def _held(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each document's sorted distinct pairs, with the document index packed into the high bits."""
    pairs, _, link_offsets = _extract_links(symbols, offsets)
    doc_pairs = np.sort(
        np.repeat(np.arange(len(offsets) - 1) << 2 * ID_BITS, np.diff(link_offsets))
        | pairs
    )
    return doc_pairs[np.diff(doc_pairs, prepend=-1) != 0]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in slices(batch[0], pc.binary_length(batch[0])):
            doc_pairs = np.sort(
                np.concatenate([_held(*chunk) for chunk in iter_symbol_chunks(packed)]),
                kind="stable",
            )
            counts = pc.value_counts(
                doc_pairs[np.diff(doc_pairs, prepend=-1) != 0] & (4**ID_BITS - 1)
            )
            yield pa.record_batch(counts.flatten(), ["pair", "documents"])


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Count ``documents`` per linked (``a_id``, ``b_id``) pair, flagging each ``a_id``'s highest count as ``is_best``.

    The result is materialized, and is used to transfer embeddings from one vocabulary to the other.
    """
    prepare_workers(aligned.sparkSession)
    return materialize(
        aligned.select(coalesce("alignment", lit(b"")).alias("alignment"))
        .mapInArrow(_count_documents, "pair BIGINT, documents BIGINT")
        .groupBy(
            shiftright("pair", ID_BITS).cast("int").alias("a_id"),
            (col("pair") % 2**ID_BITS).cast("int").alias("b_id"),
        )
        .agg(expr("sum(documents) AS documents"))
        # Each window partition is bounded by the size of vocabulary B.
        .selectExpr(
            "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def _collect_top_pairs(counts: DataFrame, max_pairs: int) -> tuple[np.ndarray, ...]:
    """Collect sorted ``pair``, ``documents`` and ``is_best`` for up to ``max_pairs`` top pairs, plus a sentinel."""
    bit_length = length(F.bin("documents"))
    histogram = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    top_bins = [
        bits
        for (bits, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= max_pairs
    ]
    table = counts.filter(bit_length.isin(top_bins)).toArrow().sort_by("pair")
    return tuple(
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(table.columns, (4**ID_BITS, 0, False))
    )


def _compute_chunk_metrics(
    top_pairs: tuple[np.ndarray, ...], symbols: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return a chunk's partial metrics per alignment, its rare-pair links, and each alignment's offset into them."""
    pair_keys, doc_counts, is_best = top_pairs
    pairs, links, link_offsets = _extract_links(symbols, offsets)
    encoded = pa.array(pairs).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    indices = np.searchsorted(pair_keys, distinct_pairs)
    indices = np.where(pair_keys[indices] == distinct_pairs, indices, -1)[
        encoded.indices.to_numpy()
    ]

    metrics = [
        segment_sums(flags, offsets)
        for flags in (symbols >= 0, symbols < 0, is_group_start(symbols))
    ]
    metrics += [
        segment_sums(values, link_offsets)
        for values in (links, links * is_best[indices], links * doc_counts[indices])
    ]
    rare_indices = np.flatnonzero(indices < 0)
    rare_links = pa.StructArray.from_arrays(
        [pairs[rare_indices], links[rare_indices]], ["pair", "links"]
    )
    return np.array(metrics), rare_links, np.searchsorted(rare_indices, link_offsets)


def _compute_metrics(top_pairs: tuple[np.ndarray, ...], packed: pa.Array) -> pa.Array:
    """Return each alignment's partial metrics based on ``top_pairs``, plus its unresolved links for other pairs."""
    metrics, rare_links, rare_offsets = zip(
        *(
            _compute_chunk_metrics(top_pairs, *chunk)
            for chunk in iter_symbol_chunks(packed)
        )
    )
    rare_link_lists = pa.ListArray.from_arrays(
        sum(rare_offsets).astype(np.int32), pa.concat_arrays(rare_links)
    )
    return pa.StructArray.from_arrays(
        [*sum(metrics), rare_link_lists], [*METRIC_COLUMNS, "rare"]
    )


def compute_link_statistics(
    aligned: DataFrame,
    counts: DataFrame,
    *keep_cols: str | Column,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return ``keep_cols`` and link metrics for each row, using :func:`count_token_pairs` output from any corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count the row's tokens, groups and links. ``n_best`` counts links
    whose pair is the best for its ``a_id``, and ``count_sum`` sums ``documents`` over all links. Pairs missing from
    ``counts`` contribute to neither. The result's lineage no longer depends on ``aligned``.
    """
    counts = counts.selectExpr(_PAIR_KEY_EXPR, "documents", "is_best")
    top_pairs = aligned.sparkSession.sparkContext.broadcast(
        _collect_top_pairs(counts, broadcast_pairs)
    )
    metrics_col = map_alignments(
        aligned,
        lambda packed: _compute_metrics(top_pairs.value, packed),
        _METRICS_SCHEMA,
    )
    partial_metrics = store(
        aligned.select(
            struct(*keep_cols).alias("row"), metrics_col.alias("tally")
        ).select("row", "tally.*", monotonically_increasing_id().alias("row_no")),
        unsettled="count_if(size(rare) > 0)",
    )
    if not partial_metrics.measures["unsettled"]:
        return rows.unwrap_row(partial_metrics.rows, METRIC_COLUMNS)
    rare_metrics = (
        partial_metrics.rows.select("row_no", inline("rare"))
        .join(counts, "pair")
        .groupBy("row_no")
        .agg(
            expr("sum(IF(is_best, links, 0)) AS rare_best"),
            expr("sum(links * documents) AS rare_sum"),
        )
    )
    combined_metrics = partial_metrics.rows.join(
        rare_metrics, "row_no", "left"
    ).withColumns(
        {
            "n_best": expr("n_best + coalesce(rare_best, 0)"),
            "count_sum": expr("count_sum + coalesce(rare_sum, 0)"),
        }
    )
    return rows.unwrap_row(combined_metrics, METRIC_COLUMNS)
