"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
(cumulative tokens in its queue, including its own) / (source weight). All documents are range-sorted by finish
time and cut off at the token budget. Every prefix of the mixture therefore matches the weights to within one
document per source, and an exhausted source's share is redistributed to the others in proportion to their weights.

Only sizes and keys are sorted. This yields a cutoff position per queue that documents are compared against, so
document text is shuffled only when the output is requested in training order.

Edge cases: a null source is treated like any other. A document is never sampled if its size is null or not
positive, or its source has no positive weight. Duplicate weights for a source are summed. Documents with the same
source and key, including a null key, are scheduled as one unit and sampled together. Finish time ties are broken by
source, nulls last. Existing columns with the same names as output columns are overwritten. Documents are never
split, so one larger than its source's target may be excluded, along with those queued after it. Empty input
produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from beatbook.llm import rows
from beatbook.operators import ordering
from beatbook.operators.joins import skew_aware_join, broadcast_if_small
from beatbook.workspace import get_cluster_parallelism, materialize, ship_library, store

TOKENS_PER_PART = 4_000_000


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _source_join_key(source: str) -> Column:
    """Build a non-null join key from the source column."""
    return coalesce(concat(lit("named "), col(source).cast("string")), lit("unnamed"))


def _shuffle_key(seed: int, epoch: Column, key: Column) -> Column:
    """Return a document's pseudorandom sort key for the given epoch."""
    return xxhash64(lit(seed), epoch, key)


def _append_running_total(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        yield batch.append_column("served", pa.array(total + np.cumsum(sizes)))
        total += sizes.sum()


def _with_cumulative_size(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Range-sort by ``sort_cols`` and add ``served``, the running total of ``size`` including the current row."""
    ship_library(df.sparkSession)
    ordered = ordering.range_sort(df, sort_cols).withColumn(
        "part", spark_partition_id().cast("long")
    )
    local_sums = materialize(
        ordered.mapInArrow(
            _append_running_total, ordered.selectExpr("*", "0L AS served").schema
        )
    )
    partition_totals = dict(local_sums.groupBy("part").max("served").collect())
    sums_with_offsets = ordering.with_offsets(
        local_sums, "part", partition_totals, "offset"
    )
    return sums_with_offsets.selectExpr(*df.columns, "served + offset AS served")


@dataclass(frozen=True)
class Mixture:
    """A mixture plan created by :func:`plan_mixture`.

    ``schedule`` lists the mixture in training order, with columns ``source``, ``key``, ``epoch`` (zero-based),
    ``size``, ``finish`` (virtual finish time) and ``served`` (cumulative tokens, including the current row).
    """

    schedule: DataFrame
    queues: DataFrame
    source: str
    size: str
    key: str
    seed: int

    def _joined(self, docs: DataFrame) -> DataFrame:
        keyed = rows.wrap_row(
            docs,
            queue=_source_join_key(self.source),
            key=col(self.key),
            size=col(self.size),
        )
        in_last_epoch = _shuffle_key(self.seed, col("last.epoch"), col("key")) <= col(
            "last.draw"
        )
        sample_count = when(
            col("size") > 0, col("last.epoch") + in_last_epoch.cast("int")
        )
        joined = skew_aware_join(keyed, self.queues, ["queue"], "left", spread_by="key")
        return joined.withColumn("times", coalesce(sample_count, lit(0)))

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, the source's ``target``, and ``times``, the number of times the document is sampled."""
        return rows.unwrap_row(self._joined(docs), ["source_size", "target", "times"])

    def take(self, docs: DataFrame) -> DataFrame:
        """Return one row for each time a document is sampled, with its ``epoch``."""
        sampled = (
            self._joined(docs)
            .filter("times > 0")
            .selectExpr("row", "explode(sequence(0, times - 1)) AS epoch")
        )
        return rows.unwrap_row(sampled, ["epoch"])

    def in_order(self, docs: DataFrame) -> DataFrame:
        """Return the rows of :meth:`take` with ``served`` added, in training order within and across partitions."""
        keyed = rows.wrap_row(
            docs,
            item=struct(
                _source_join_key(self.source).alias("queue"), col(self.key).alias("key")
            ),
        )
        join_key = struct(_source_join_key("source").alias("queue"), "key").alias(
            "item"
        )
        schedule = self.schedule.select(join_key, "epoch", "served")
        total_tokens = self.schedule.selectExpr("coalesce(max(served), 1)").first()[0]
        num_partitions = max(
            math.ceil(total_tokens / TOKENS_PER_PART),
            get_cluster_parallelism(docs.sparkSession),
        )
        # Derive the partition id from the row's position to avoid a range-partitioning sampling pass over the texts.
        partition_id = expr(
            f"int((served - 1) div {math.ceil(total_tokens / num_partitions)}L)"
        )
        ordered = (
            keyed.join(broadcast_if_small(schedule), "item")
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("served")
        )
        return rows.unwrap_row(ordered, ["epoch", "served"])


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's token ``target`` by weighted water-filling of the budget, capped at ``max_epochs`` epochs."""
    capped = sources.selectExpr(
        "*", f"CAST(source_size * {max_epochs} AS DOUBLE) AS cap"
    )
    breakpoints = ordering.running_totals(
        capped.filter("share > 0").selectExpr("cap", "share", "cap / share AS dry_at"),
        groups=[],
        order="dry_at",
        amounts={"cap": "sum(cap)", "share": "sum(share)"},
        descending=True,
    )
    # Each breakpoint gives a candidate level by capping only the sources exhausted earlier. The true level is the max.
    fill_level = breakpoints.selectExpr(
        f"max(({budget}D - (cap_total - cap_so_far)) / share_so_far)"
    ).first()[0]
    return capped.withColumn(
        "target", least("cap", col("share") * (fill_level or 0.0))
    ).drop("cap")


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 42,
    source: str = "source",
    size: str = "size",
    key: str = "doc_id",
) -> Mixture:
    """Plan a mixture of at most ``budget`` tokens, defaulting to the total token count of ``docs``.

    ``weights`` has the columns ``source`` and ``weight``. ``size`` names the token count column and ``key`` the
    column that identifies a document. No document is sampled more than ``max_epochs`` times.
    """
    if max_epochs < 1:
        raise ValueError("A source has at least one epoch")
    sizes = docs.select(
        col(source),
        _source_join_key(source),
        col(key),
        greatest(col(size).cast("long"), lit(0)),
    )
    items = store(
        sizes.toDF("source", "queue", "key", "size")
        .groupBy("source", "queue", "key")
        .agg(expr("sum(size) AS size")),
        tokens="coalesce(sum(size), 0)",
    )
    budget = items.measures["tokens"] if budget is None else budget
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key("source").alias("queue"))
        .agg(expr("sum(weight) AS share"))
    )
    sources = materialize(
        items.rows.groupBy("queue")
        .agg(expr("sum(size) AS source_size"), expr("count(*) AS weight"))
        .join(source_weights, "queue", "left")
        .withColumn("share", expr("CAST(coalesce(share, 0) AS DOUBLE)"))
    )

    queued = (
        skew_aware_join(
            items.rows.filter("size > 0"),
            sources.filter("share > 0"),
            ["queue"],
            "inner",
            spread_by="key",
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", _shuffle_key(seed, col("epoch"), col("key")))
    )
    # Hashes are uniform, so equal-width buckets split each queue evenly and spread a skewed source over many tasks.
    boundaries = np.linspace(
        -(2.0**63), 2.0**63, 2 * get_cluster_parallelism(docs.sparkSession) + 1
    )[1:-1].tolist()
    finish_times = materialize(
        ordering.with_cumulative_sums(
            queued, ["queue", "epoch"], "draw", ["size"], boundaries
        ).selectExpr(
            *("source", "queue", "key", "epoch", "draw", "size"),
            "(epoch * source_size + size_so_far) / share AS finish",
        )
    )
    schedule = _with_cumulative_size(
        finish_times, ["finish", "queue", "epoch", "draw"]
    ).filter(col("served") <= budget)
    cutoffs = schedule.groupBy("queue").agg(expr("max(struct(epoch, draw)) AS last"))
    queues = (
        _with_targets(sources, budget, max_epochs)
        .join(cutoffs, "queue", "left")
        .drop("share")
    )
    return Mixture(schedule.drop("queue", "draw"), queues, source, size, key, seed)
