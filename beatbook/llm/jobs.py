"""Jobs that run the LLM operators with production settings on the tables in a data directory.

Corpus-sized outputs are summarised as sizes and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from beatbook.llm import (
    alignment,
    bpe,
    chat,
    embedding_dedup,
    language,
    mixing,
    negatives,
    quality,
    rows,
    search,
    secret_scan,
    sharding,
    simhash,
    token_links,
    unigram,
)
from beatbook.llm.batches import to_utf8_bytes
from beatbook.llm.vocabularies import read_vocabulary
from beatbook.operators.ordering import with_row_numbers
from beatbook.sources.tables import table_path
from beatbook.workspace import materialize, scratch_folder, store

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
NUM_SHARDS = 24
ACCEPTANCE_THRESHOLD = 0.3
WEIGHT_CYCLE = 3
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return each document's shard and slot."""
    path = f"{output_dir or scratch_folder(spark)}/shards"
    return sharding.write_shards(
        read(spark, data_dir, "documents"), path, NUM_SHARDS
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return search.top_k(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", first=0
    )
    return sources.selectExpr("source", f"place % {WEIGHT_CYCLE} + 1 AS weight")


def prepare_mixture_input(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add ``source``, ``size`` in words and a hash ``key`` for mixing."""
    return rows.wrap_row(
        docs,
        source=col("source"),
        size=mixing.word_count(),
        key=xxhash64("doc_id", "text"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mixture weighted by :func:`assign_cyclic_weights`."""
    docs = materialize(
        prepare_mixture_input(read(spark, data_dir, "documents")).select(
            "row.doc_id", "source", "size", "key"
        )
    )
    annotated = mixing.plan_mixture(
        docs, assign_cyclic_weights(docs), max_epochs=3, key="key"
    ).annotate(docs)
    return annotated.selectExpr(
        "doc_id", "size", "source_size", "target", "size * times AS taken", "source"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation under a SentencePiece vocabulary."""
    model = read_vocabulary(PIECE_VOCABULARY, tokenizer_dir)
    return unigram.with_token_count(read(spark, data_dir, "documents"), model).select(
        "doc_id", "n_tokens"
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read(spark, data_dir, "documents"),
        read_vocabulary(WORD_VOCABULARY, tokenizer_dir),
    )
    return round_tripped.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack and materialize the conversations, then unpack the stored tokens and return sizes and digests for each."""
    vocabulary = read_vocabulary(BYTE_VOCABULARY, tokenizer_dir)
    sequences = materialize(chat.pack_conversations(turns, vocabulary))
    return chat.unpack_conversations(sequences, vocabulary).selectExpr(
        "conv_id",
        "CAST(size(turns) AS BIGINT) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "CAST(length(loss_text) AS BIGINT) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "CAST(length(formatted) AS BIGINT) AS formatted_chars",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, connected component and ``kept`` flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.9
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents. The rest are flagged ``held_out``."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, training on 80% of the labels. The rest are flagged ``held_out``."""
    held_out = _in_fold(0, 5)
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").filter(~held_out)
    scores = quality.train_quality_classifier(docs, labels).scores(
        docs, accepted_from=ACCEPTANCE_THRESHOLD
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, plus counts and a digest of base-rule findings.

    Pass the ``ledger_dir`` of a previous run to scan incrementally, skipping texts that were already scanned.
    """
    ledger = secret_scan.SecretLedger(
        spark, ledger_dir or f"{scratch_folder(spark)}/ledger"
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    return ledger.scan(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and measure how typical its token pairs are."""
    vocabularies = (
        read_vocabulary(name, tokenizer_dir)
        for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)
    )
    docs = read(spark, data_dir, "documents")
    aligned = store(alignment.align(docs, *vocabularies).select("doc_id", "alignment"))
    digest = sha2(alignment.format_alignment(aligned.rows), 256).alias("digest")
    metrics = token_links.compute_link_statistics(
        aligned.rows, token_links.count_token_pairs(aligned.rows), "doc_id", digest
    )
    aligned.free()
    return metrics.selectExpr(
        "doc_id",
        *token_links.METRIC_COLUMNS,
        "IF(n_groups > 0, digest, '') AS groups_sha256",
    )


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Build training triples, using every vector whose id is divisible by 50 as an anchor.

    Each anchor gets up to five positives, each with up to three negatives scoring 50-95% of the positive's score.
    """
    anchors = embeddings.filter("vec_id % 50 = 0")
    return negatives.mine_hard_negatives(
        embeddings, anchors, positives=5, negatives=3, band=(50, 95), scale=256
    )
