"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage reads the full output of the previous stage and is materialised before the next one starts. All stages
but the last preserve their input columns, regardless of their names. Texts are never truncated, null ids and
sources are allowed, and empty input produces empty output. The two filters keep or drop identical texts together,
and the same holds for tied quality scores. The third stage keeps the duplicate with the smallest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from beatbook.llm import bpe, jobs, language, mixing, quality, rows, simhash
from beatbook.llm.vocabularies import read_vocabulary
from beatbook.workspace import materialize, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is scored as an empty string. If either label class is missing, all documents are kept.
    """
    return quality.train_quality_classifier(
        docs, jobs.read(spark, sf_dir, "labels")
    ).keep_accepted(docs)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a language in the ``lang`` column."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, treating null as its own source.

    The word budget equals the input word count. Rows are returned in training order: every contiguous range follows
    the weights, with ties broken by source. Texts without words are dropped, and duplicate rows are sampled together.
    """
    sized_df = jobs.prepare_mixture_input(docs)
    sizes_df = materialize(sized_df.drop("row"))
    mixture = mixing.plan_mixture(
        sizes_df, jobs.assign_cyclic_weights(sizes_df), max_epochs=3, key="key"
    )
    return rows.unwrap_row(mixture.in_order(sized_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``tokens``, ``n_tokens`` and the SHA-256 digest of the decoded tokens.

    Null text is treated as empty. ``position`` is the row's index in the stored output of the previous stage.
    """
    tokenized_df = bpe.round_trip(
        rows.with_position(docs), read_vocabulary(jobs.WORD_VOCABULARY)
    )
    return tokenized_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, freeing each stage's output once the next one is written."""
    docs = jobs.read(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        stored = store(stage(spark, docs, sf_dir))
        if previous:
            previous.free()
        docs, previous = stored.rows, stored
    return docs
