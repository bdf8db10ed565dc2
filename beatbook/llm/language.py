"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Scores are normalised over all languages plus an uncompressed baseline. A text that no model can compress, such as
one in an unseen script, therefore scores near 0 even if one language clearly outperforms the others.

Edge cases: null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is empty.
Training ignores rows with a null or empty language or text. Ties go to the first language in code point order.
Duplicate rows get the same prediction, and existing ``lang_pred`` or ``score`` columns are overwritten. Long texts
are encoded in windows and never truncated. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from beatbook.functions.hashing import UNIFORM_HASH_BITS, uniform_hash
from beatbook.llm import rows
from beatbook.llm.batches import (
    SLICE_BYTES,
    binary_array,
    byte_view,
    map_texts,
    slices,
    to_utf8_bytes,
)
from beatbook.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from beatbook.workspace import create_local_df, ship_library

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 16 * 2**20
MAX_LANGUAGES = 2000
BASELINE_BITS_PER_BYTE = 8
# A typical slice of texts fits in one window; a very long text spans several.
WINDOW_BYTES = SLICE_BYTES * 5 // 4


def has_letter(text: str = "text") -> Column:
    return coalesce(col(text).rlike(r"\p{L}"), lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, ordered by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (row) under each language (column)."""
        data, offsets = byte_view(texts)
        lengths = np.zeros((len(texts), len(self.trees)))
        for start in range(0, len(data), WINDOW_BYTES):
            # Include the bytes preceding the window as context, without scoring them.
            context_start = max(start - self.order, 0)
            end = min(start + WINDOW_BYTES, len(data))
            ngrams, _ = extract_ngrams(
                binary_array(
                    data[context_start:end],
                    offsets.clip(context_start, end) - context_start,
                ),
                self.order,
            )
            lengths += self._sum_bits(
                ngrams[start - context_start :], offsets.clip(start, end) - start
            )
        return lengths

    def _sum_bits(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        # Lookups are several times faster when the n-grams are sorted.
        order = np.argsort(unique_ngrams)
        non_empty = np.diff(offsets) > 0
        lengths = np.zeros((len(non_empty), len(self.trees)))
        bits = np.zeros(len(unique_ngrams))
        for lang_idx, tree in enumerate(self.trees.values()):
            bits[order] = tree.code_lengths(unique_ngrams[order])
            lengths[non_empty, lang_idx] = np.add.reduceat(
                bits.take(inverse), offsets[:-1][non_empty]
            )
        return lengths

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability.

        The prior is uniform over all languages and the uncompressed baseline.
        """
        labels = [*self.trees, UNDETERMINED]
        best_idx = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.trees:
            lengths = self.code_lengths(texts)
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            log_ratios = lengths.min(axis=1, keepdims=True) - np.column_stack(
                [lengths, BASELINE_BITS_PER_BYTE * sizes]
            )
            best_idx = np.where(sizes == 0, len(self.trees), lengths.argmin(axis=1))
            score = np.where(
                sizes == 0, 0, np.exp2(-np.logaddexp2.reduce(log_ratios, axis=1))
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(best_idx), pa.array(score)], ["lang_pred", "score"]
        )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in slices(texts, pc.binary_length(texts)):
                ngrams, counts = np.unique(
                    extract_ngrams(chunk, order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def train_language_model(
    labelled_docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    training_bytes: int = MAX_TRAINING_BYTES,
    most_languages: int = MAX_LANGUAGES,
    seed: int = 42,
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on a sample of about ``training_bytes`` of whole texts.

    The byte budget is split evenly across languages, with at least one text each. It also bounds the size of the
    broadcast model, since each byte adds at most one n-gram per level. Texts are sampled by hash and deduplicated.
    Raises ``ValueError`` if there are more than ``most_languages`` distinct labels, which suggests the wrong column.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie from 0 to {MAX_ORDER}")
    spark = labelled_docs.sparkSession
    ship_library(spark)
    examples = (
        labelled_docs.select(
            col(lang).cast("string").alias("lang"), to_utf8_bytes(text).alias("text")
        )
        .filter("lang != '' AND length(text) > 0")
        .selectExpr("*", f"{uniform_hash('text', seed, 'language')} AS draw")
    )
    language_stats = examples.groupBy("lang").agg(
        expr("sum(length(text))"), F.min("draw")
    )
    languages = sorted(language_stats.limit(most_languages + 1).collect())
    if len(languages) > most_languages:
        raise ValueError(
            f"The column {lang} has more than {most_languages} different values"
        )

    thresholds = [
        (
            name,
            lang_id,
            max(
                int(
                    min(training_bytes / len(languages) / size, 1)
                    * 2**UNIFORM_HASH_BITS
                ),
                min_hash,
            ),
        )
        for lang_id, (name, size, min_hash) in enumerate(languages)
    ]
    ngram_counts = (
        examples.join(
            broadcast(
                create_local_df(
                    spark, thresholds, "lang STRING, language INT, last_draw BIGINT"
                )
            ),
            "lang",
        )
        .filter("draw <= last_draw")
        .select("language", "text")
        .distinct()
        .mapInArrow(
            partial(_count_ngrams, order), "language INT, gram BIGINT, count BIGINT"
        )
        .groupBy("language", "gram")
        .agg(expr("sum(count) AS count"))
        .toArrow()
    )
    lang_ids, ngrams, counts = (column.to_numpy() for column in ngram_counts.columns)
    trees = {
        name: ContextTree(ngrams[lang_ids == i], counts[lang_ids == i], order)
        for name, i, _ in thresholds
    }
    return LanguageModel(order, trees)


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], based only on each row's full text. Requires no shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    valid_text = when(has_letter(text), col(text))
    prediction = map_texts(
        docs.sparkSession,
        valid_text,
        lambda texts: broadcast_model.value.identify(texts),
        "lang_pred STRING, score DOUBLE",
    )
    return rows.unwrap_row(
        rows.wrap_row(docs, answer=prediction).select("row", "answer.*"),
        ["lang_pred", "score"],
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65, text: str = "text"
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``, preserving the schema.

    An empty model cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.trees:
        return docs.filter(has_letter(text))
    predictions = with_language(rows.wrap_row(docs, text=col(text)), model)
    return rows.unwrap_row(
        predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )
