"""Document quality classifier based on Bradley-Terry ranking and a quantile threshold.

A document's raw score (``merit``) is a weighted sum of its features. Document A is preferred to B with probability
sigmoid(merit_a - merit_b), so the weights are fitted by logistic regression on the feature differences of
preference pairs. Raw scores only define a ranking. To classify, a rejection rate is chosen first, by default the
fraction of labelled documents with label 0, and the corpus is thresholded at that exact quantile of its raw scores.

Edge cases: null text is scored as an empty string. Each text is loaded in full, so it must fit in a task's memory.
Labels other than 0 and 1, labels with no matching document, and documents with conflicting labels are ignored.
Unless both classes are present, all raw scores are 0 and every document is accepted. Documents with equal scores,
including duplicate rows, get the same prediction. Other columns are preserved or ignored regardless of their names.
Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, expr, greatest, least, lit, when

from beatbook.functions.hashing import UNIFORM_HASH_BITS, uniform_hash
from beatbook.llm import rows
from beatbook.llm.batches import map_texts, prepare_workers, to_utf8_bytes
from beatbook.llm.text_features import (
    NUM_BUCKETS,
    FEATURES,
    TextFeatureExtractor,
    buckets_of,
)
from beatbook.operators.joins import broadcast_if_small
from beatbook.operators.ordering import with_row_numbers, running_totals
from beatbook.workspace import ScratchTable, store

LABELLED_PER_CLASS = 5000
PAIRS_PER_EXAMPLE = 4
PAIRS_PER_TASK = 100_000
REGULARISATION = 0.01
_CLASS_SIZES = {"good": "count_if(label = 1)", "bad": "count_if(label = 0)"}


def clean_labels(
    labels: DataFrame, id: str = "doc_id", label: str = "quality"
) -> DataFrame:
    """Return one row of ``id`` and ``label`` (0 or 1) per document, dropping documents with conflicting labels."""
    raw_labels = labels.select(
        col(id).alias("id"), col(label).cast("int").alias("label")
    )
    mean_labels = (
        raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(expr("avg(label) AS label"))
    )
    return mean_labels.filter("label IN (0, 1)").selectExpr(
        "id", "CAST(label AS INT) AS label"
    )


def _sample_examples(
    texts: DataFrame, labels: ScratchTable, per_class: int, seed: int
) -> ScratchTable:
    """Sample ``id``, ``label`` and ``text`` for up to about ``per_class`` documents per class, deduplicated by text."""
    class_size = f"IF(label = 1, {labels.measures['good']}D, {labels.measures['bad']}D)"
    sampled = labels.rows.filter(
        f"{uniform_hash('id', seed, 'labelled')} / {2**UNIFORM_HASH_BITS}D * {class_size} < {per_class}"
    )
    unique_docs = (
        texts.join(broadcast_if_small(sampled), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return store(
        unique_docs.groupBy("label", "text").agg(F.min("id").alias("id")),
        **_CLASS_SIZES,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(NUM_BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            doc_freqs[buckets_of(text)] += 1
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _fit_feature_extractor(examples: ScratchTable) -> TextFeatureExtractor:
    partial_counts = examples.rows.filter("label = 1").mapInArrow(
        _count_document_frequencies, "bucket BIGINT, holders BIGINT"
    )
    buckets, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket").sum("holders").toArrow().columns
    )
    return TextFeatureExtractor(
        np.bincount(buckets, counts, NUM_BUCKETS), examples.measures["good"]
    )


def build_preference_pairs(
    examples: ScratchTable, extractor: Broadcast, seed: int
) -> DataFrame:
    """Build ``winner`` (label 1) and ``loser`` (label 0) feature pairs, sampling ``PAIRS_PER_EXAMPLE`` per example."""

    def extract_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        features = map(extractor.value.features, texts.to_pylist(), labels.to_pylist())
        return pa.array(list(features), pa.list_(pa.float64()))

    features = arrow_udf(extract_features, "ARRAY<DOUBLE>")("text", col("label") == 1)
    feature_table = store(
        examples.rows.select("id", "label", features.alias("features"))
    )
    # Sorting by label gives the negative examples the lowest row numbers.
    numbered = with_row_numbers(feature_table.rows, ["label", "id"], "place", first=0)
    num_neg = examples.measures["bad"]
    num_pos = examples.measures["good"]
    hash_expr = f"xxhash64({seed}L, id, n)"
    paired_index = f"IF(label = 1, pmod({hash_expr}, {max(num_neg, 1)}), {num_neg} + pmod({hash_expr}, {max(num_pos, 1)}))"
    pairings = numbered.selectExpr(
        "1 - label AS label",
        f"explode(transform(sequence(1, {PAIRS_PER_EXAMPLE}), n -> {paired_index})) AS place",
        "features AS rival",
    )
    return pairings.join(numbered, ["label", "place"]).selectExpr(
        "IF(label = 1, features, rival) AS winner",
        "IF(label = 1, rival, features) AS loser",
    )


def fit_weights(pairs: DataFrame, regularisation: float = REGULARISATION) -> np.ndarray:
    """Fit weights to any preference pairs by minimising logistic loss on the feature difference ``winner - loser``."""
    differences = store(
        pairs.selectExpr("zip_with(winner, loser, (a, b) -> a - b) AS difference")
    )
    if not differences.measures["count"]:
        return np.zeros(len(FEATURES))
    # Emit each pair in both orders because logistic regression needs both classes.
    training_df = differences.rows.selectExpr(
        "difference", "explode(array(0D, 1D)) AS label"
    ).select(
        "label",
        array_to_vector(expr("transform(difference, x -> x * (2 * label - 1))")).alias(
            "features"
        ),
    )
    num_partitions = math.ceil(differences.measures["count"] / PAIRS_PER_TASK)
    model = LogisticRegression(
        fitIntercept=False, regParam=regularisation, maxIter=40
    ).fit(training_df.coalesce(num_partitions))
    differences.free()
    # Round so that floating-point summation order across tasks does not affect the scores.
    return model.coefficients.toArray().round(6)


@dataclass(frozen=True)
class Cutoff:
    """Acceptance threshold: the minimum raw score (``merit``) and its ``quantile`` in the scored corpus."""

    merit: float
    quantile: float

    def accepts(self, raw_score: Column) -> Column:
        return raw_score >= self.merit

    def score(self, raw_score: Column, accepted_from: float) -> Column:
        """Rescale a raw score to [0, 1] so that the cutoff maps to ``accepted_from``."""
        odds_against = (1 - accepted_from) / accepted_from * exp(self.merit - raw_score)
        score = 1 / (1 + odds_against)
        # Clamp so that rounding error cannot move a score across the cutoff.
        min_accepted = lit(accepted_from)
        max_rejected = lit(math.nextafter(accepted_from, 0))
        return when(self.accepts(raw_score), greatest(score, min_accepted)).otherwise(
            least(score, max_rejected)
        )


def quantile_cutoff(scored: DataFrame, reject_share: float) -> Cutoff:
    """Return the highest ``merit`` cutoff that rejects at most ``reject_share`` of the rows without splitting ties."""
    cumulative_counts = running_totals(scored, [], "merit", {"docs": "count(*)"})
    quantiles = cumulative_counts.selectExpr(
        "merit", "(docs_so_far - docs) / docs_total AS share"
    )
    cutoff_row = (
        quantiles.filter(col("share") <= reject_share)
        .agg(F.max("merit"), F.max("share"))
        .first()
    )
    return Cutoff(*(value or 0.0 for value in cutoff_row))


@dataclass(frozen=True)
class QualityClassifier:
    """Trained classifier with a weight for each of ``FEATURES`` and the fraction of a corpus to reject."""

    describer: Broadcast
    weights: np.ndarray
    reject_share: float

    def merit(self, docs: DataFrame, text: str = "text") -> Column:
        def compute_raw_scores(texts: pa.Array) -> pa.Array:
            features = np.array(
                [self.describer.value.features(text) for text in texts.to_pylist()]
            )
            return pa.array((features * self.weights).sum(axis=1))

        return map_texts(docs.sparkSession, text, compute_raw_scores, "DOUBLE")

    def scores(
        self,
        docs: DataFrame,
        id: str = "doc_id",
        text: str = "text",
        accepted_from: float = 0.5,
    ) -> DataFrame:
        """Return each document's id, ``score`` in [0, 1] and ``predicted``: 1 if ``score >= accepted_from``, else 0."""
        scored = store(
            docs.select(col(id), self.merit(docs, text)).toDF("id", "merit")
        ).rows
        raw_score = col("merit")
        cutoff = quantile_cutoff(scored, self.reject_share)
        predictions = scored.select(
            "id",
            cutoff.score(raw_score, accepted_from),
            cutoff.accepts(raw_score).cast("int"),
        )
        return predictions.toDF(id, "score", "predicted")

    def keep_accepted(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the accepted documents with their columns unchanged. Each text is scored once and never shuffled."""
        scored = store(rows.wrap_row(docs, merit=self.merit(docs, text))).rows
        return rows.unwrap_row(
            scored.filter(
                quantile_cutoff(scored, self.reject_share).accepts(col("merit"))
            )
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_class: int = LABELLED_PER_CLASS,
    reject_share: float | None = None,
    seed: int = 42,
) -> QualityClassifier:
    """Train a ranking model on a hash-based sample of up to about ``per_class`` documents per class.

    ``reject_share`` defaults to the fraction of labelled documents with label 0. This assumes the labelled documents
    are a random sample of the corpus; set it explicitly if they are not.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(col(id), to_utf8_bytes(text)).toDF("id", "text")
    valid_labels = store(
        clean_labels(labels, id, label).join(
            texts.select("id").distinct(), "id", "semi"
        ),
        **_CLASS_SIZES,
    )
    if reject_share is None:
        reject_share = valid_labels.measures["bad"] / max(
            valid_labels.measures["count"], 1
        )
    examples = _sample_examples(texts, valid_labels, per_class, seed)
    extractor = docs.sparkSession.sparkContext.broadcast(
        _fit_feature_extractor(examples)
    )
    weights = fit_weights(build_preference_pairs(examples, extractor, seed))
    valid_labels.free()
    examples.free()
    return QualityClassifier(extractor, weights, reject_share)
