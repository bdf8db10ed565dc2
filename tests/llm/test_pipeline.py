from collections import Counter

import pytest

import corpus_pipeline
from beatbook.workspace import create_local_df, materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    count_rows_by,
    make_documents_df,
    junk,
    generate_prose,
    with_conflicting_columns,
)

CLEAN_DOCS = [
    (id, generate_prose(id, 80, lang), lang, f"source {id % 4}")
    for id, lang in enumerate([*SYLLABLES] * 40)
]
LOW_QUALITY_DOCS = [(id, junk(id), "aa", "source 0") for id in range(200, 230)]
EDGE_CASE_TEXT_DOCS = [
    (id, text, None, None) for id, text in enumerate(EDGE_CASE_TEXTS, 231)
]
NEAR_DUPLICATE_DOCS = [
    (id + 300, text.replace(" ", "  ", 1), lang, source)
    for id, text, lang, source in CLEAN_DOCS[:10]
]
# Keep the low-quality fraction the same in the labelled subset and the full corpus, as random sampling would.
NULL_ID_DOCS = [
    (None, text, None, None)
    for text in (None, "", *map(junk, range(4)), generate_prose(-1))
]
EDGE_CASE_DOCS = [
    *EDGE_CASE_TEXT_DOCS,
    *NULL_ID_DOCS,
    CLEAN_DOCS[0],
    (400, generate_prose(0, 30_000), None, None),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [
        (row[0], int(row[0] < 200))
        for row in CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_TEXT_DOCS
        if row[0] % 2
    ]
    create_local_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, data_dir):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, CLEAN_DOCS + LOW_QUALITY_DOCS + NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCS
        )
    )
    input_dtypes, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    clean_ids, low_quality_ids, duplicate_ids = (
        {row[0] for row in rows}
        for rows in (CLEAN_DOCS, LOW_QUALITY_DOCS, NEAR_DUPLICATE_DOCS)
    )
    assert (
        clean_ids | duplicate_ids <= id_counts["quality"].keys()
        and not low_quality_ids & id_counts["quality"].keys()
    )
    assert clean_ids | duplicate_ids <= id_counts["language"].keys()
    assert (
        all(id_counts["near_duplicates"][id] == 1 for id in clean_ids)
        and not duplicate_ids & id_counts["near_duplicates"].keys()
    )
    assert id_counts["mixing"].keys() <= id_counts["near_duplicates"].keys() and max(
        id_counts["mixing"][id] for id in clean_ids
    ) in (2, 3)
    assert (
        id_counts["tokenize"] == id_counts["mixing"]
        and docs.filter("length(tokens) != 4 * n_tokens").isEmpty()
    )


def test_downstream_stages_handle_null_and_empty_texts(spark, data_dir):
    rows = [(1, None), (2, ""), (None, " "), (3, "a b"), (3, "a b"), (4, "c d")]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS position", "2 AS _metadata"
    )
    assert count_rows_by(
        corpus_pipeline.drop_near_duplicates(spark, docs, data_dir), "doc_id"
    ) == {(1,): 1, (3,): 1, (4,): 1}
    assert count_rows_by(
        corpus_pipeline.mix_sources(spark, docs, data_dir), "doc_id"
    ) == {(3,): 2, (4,): 1}
    encoded = corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    assert sorted(row.position for row in encoded) == list(range(6))
    assert all(row.n_tokens == (2 if row.doc_id in (3, 4) else 0) for row in encoded)


def test_tokenized_output_interleaves_sources_by_weight(spark, data_dir):
    docs = make_documents_df(
        spark, [(id, generate_prose(id, 10), "aa", "abc"[id % 3]) for id in range(300)]
    )
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs, data_dir))
    actual = (
        corpus_pipeline.tokenize(spark, mixed_df, data_dir)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in actual] == list(range(300))
    assert all(
        Counter(row.source for row in actual[start : start + 6]) == Counter("abbccc")
        for start in range(0, 300, 6)
    )
    assert len({row.doc_id for row in actual[:198]}) == 198


def test_language_stage_drops_texts_without_letters(spark, data_dir):
    docs = make_documents_df(
        spark,
        [*CLEAN_DOCS, (500, None, "aa"), (501, "", "aa"), (502, "12 34 !!", "aa")],
    )
    filtered_df = corpus_pipeline.drop_unknown_languages(spark, docs, data_dir)
    assert count_rows_by(filtered_df, "*") == Counter(CLEAN_DOCS)


def test_pipeline_handles_empty_corpus(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
