import hashlib
import random
import re
import tracemalloc
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from beatbook.llm import alignment, jobs, token_links
from beatbook.llm.vocabularies import read_vocabulary
from beatbook.workspace import create_local_df, materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    count_rows_by,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 32
]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(
        byte for byte in range(256) if byte not in PRINTABLE_BYTES
    )
}


def load_vocabularies():
    return read_vocabulary(jobs.BYTE_VOCABULARY), read_vocabulary(jobs.PIECE_VOCABULARY)


@cache
def libraries():
    byte_vocab, piece_vocab = load_vocabularies()
    tokenizer = Tokenizer.from_buffer(byte_vocab)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_proto=piece_vocab)


def piece_to_bytes(piece):
    return (
        bytes.fromhex(piece[3:5])
        if re.fullmatch("<0x[0-9A-F]{2}>", piece)
        else piece.replace("▁", " ").encode()
    )


def reference_groups(text):
    """Compute a text's expected alignment groups directly with the tokenizer libraries, without windowing."""
    tokenizer, model = libraries()
    encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
    piece_ids = model.encode(text or "")
    tokens_a = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoded.tokens]
    tokens_b = [piece_to_bytes(model.id_to_piece(id)) for id in piece_ids]
    if not text or not b"".join(tokens_a) == b"".join(tokens_b) == f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (tokens_a, tokens_b)
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((encoded.ids, piece_ids)):
        group_index = 0
        for id, end in zip(ids, end_offsets[side]):
            groups[group_index][side].append(id)
            group_index += end in shared_boundaries
    return groups


def spell(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_metrics(groups_by_doc):
    links_by_doc = [
        [(a, b) for left, right in groups for a in left for b in right]
        for groups in groups_by_doc
    ]
    counts = Counter(pair for links in links_by_doc for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *(
                len(groups),
                len(links),
                sum(counts[pair] == max_counts[pair[0]] for pair in links),
                sum(map(counts.get, links)),
            ),
        )
        for groups, links in zip(groups_by_doc, links_by_doc)
    ]


def jumbled(seed):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "the",
        "ing",
        "Über",
        "'s",
        "é",
        "語",
        "🙂",
        "12",
        ".",
        "--",
        "\u00a0",
        "\r\n",
    ]
    return "".join(random.Random(seed).choices(parts, k=30))


@pytest.mark.parametrize("broadcast_pairs", [token_links.MAX_BROADCAST_PAIRS, 100, 0])
def test_groups_and_metrics_match_reference(spark, broadcast_pairs):
    repetitive_texts = ["a" * 5000, "日本語" * 900, " " * 700]
    prose_texts = [
        generate_prose(seed, 50, lang) for seed in range(9) for lang in SYLLABLES
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_prose(0, 30_000, "cc"),
        *prose_texts,
        *prose_texts[:5],
        *map(jumbled, range(100)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    ).selectExpr("*", "1 AS alignment")
    aligned_df = materialize(
        alignment.align(docs, *load_vocabularies()).selectExpr(
            "text", "row", "alignment", "7 AS n_a"
        )
    )
    passthrough_columns = (
        "text",
        "row",
        "n_a",
        alignment.format_alignment(aligned_df).alias("groups"),
    )
    counts_df = token_links.count_token_pairs(aligned_df)
    stats_df = token_links.compute_link_statistics(
        aligned_df, counts_df, *passthrough_columns, broadcast_pairs=broadcast_pairs
    )
    groups_by_doc = [reference_groups(text) for text in texts]
    assert count_rows_by(stats_df, "*") == Counter(
        (text, "own", spell(groups), *metrics)
        for text, groups, metrics in zip(
            texts, groups_by_doc, reference_metrics(groups_by_doc)
        )
    )


def test_windows_are_memoized_until_cache_is_full(monkeypatch):
    aligner = alignment.Aligner(*load_vocabularies())
    cache_misses = []
    interleave = aligner._interleave
    monkeypatch.setattr(
        aligner,
        "_interleave",
        lambda windows: cache_misses.append(len(windows)) or interleave(windows),
    )
    first_result = aligner.align(pa.array([b"red green red", b"green blue"]))
    aligner.align(pa.array([b"blue red yellow"]))
    monkeypatch.setattr(alignment, "MEMO_BYTES", 0)
    assert [
        aligner.align(pa.array([b"red green red", b"green blue"])) for _ in range(2)
    ] == [first_result, first_result]
    assert cache_misses == [3, 1, 3]


@pytest.mark.parametrize("part_bytes", [4, 60])
def test_results_are_independent_of_chunk_size(monkeypatch, part_bytes):
    monkeypatch.setattr(alignment, "PART_BYTES", part_bytes)
    prose_texts = [generate_prose(1, 60, lang) for lang in SYLLABLES]
    texts = [
        "",
        *prose_texts,
        f"{prose_texts[0]} ▁ {prose_texts[1]}",
        "",
        "a" * 500,
        *map(jumbled, range(40)),
        " x  y \n z ",
        "",
    ]
    groups_by_doc = [reference_groups(text) for text in texts]
    aligner = alignment.Aligner(*load_vocabularies())
    chunk_counts = []
    tokenise = aligner._tokenise
    monkeypatch.setattr(
        aligner,
        "_tokenise",
        lambda chunks: chunk_counts.append(len(chunks)) or tokenise(chunks),
    )
    packed = aligner.align(pa.array(texts).cast(pa.binary()))
    assert sum(chunk_counts) > len(texts) and alignment._spell(
        packed
    ).to_pylist() == list(map(spell, groups_by_doc))

    links_by_doc = [
        Counter(
            a << token_links.ID_BITS | b
            for left, right in groups
            for a in left
            for b in right
        )
        for groups in groups_by_doc
    ]
    [counts] = token_links._count_documents([pa.record_batch({"alignment": packed})])
    assert dict(zip(*counts.to_pydict().values())) == Counter(
        pair for links in links_by_doc for pair in links
    )
    no_common_pairs = (
        np.array([4**token_links.ID_BITS]),
        np.array([0]),
        np.array([False]),
    )
    for actual, links, expected in zip(
        token_links._compute_metrics(no_common_pairs, packed).to_pylist(),
        links_by_doc,
        reference_metrics(groups_by_doc),
    ):
        assert tuple(actual.values())[:4] == expected[:4]
        assert (
            Counter(
                rare_pair["pair"]
                for rare_pair in actual["rare"]
                for _ in range(rare_pair["links"])
            )
            == links
        )


def test_link_counting_peak_memory_is_below_alignment_size():
    [packed] = (
        alignment.Aligner(*load_vocabularies())
        .align(pa.array([generate_prose(0, 300).encode()]))
        .to_pylist()
    )
    batch = pa.record_batch({"alignment": [packed * (2**24 // len(packed))]})
    tracemalloc.start()
    try:
        [counts] = token_links._count_documents([batch])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert set(counts["documents"].to_pylist()) == {1} and peak < batch.nbytes


def test_vocabularies_can_be_swapped_and_invalid_utf8_yields_no_tokens():
    byte_vocab, piece_vocab = load_vocabularies()
    # The second text is deliberately invalid UTF-8.
    packed = alignment.Aligner(piece_vocab, byte_vocab).align(
        pa.array([generate_prose(1, 20, "bb").encode(), b"a\xff b", b""])
    )
    assert alignment._spell(packed).to_pylist() == [
        spell(map(reversed, reference_groups(generate_prose(1, 20, "bb")))),
        "",
        "",
    ]


def test_counts_links_in_large_group_without_enumerating_them(spark):
    large_group = (
        np.repeat([5, 6, ~7], [400_000, 100_000, 300_000])
        .astype(alignment.SYMBOL_DTYPE)
        .tobytes()
    )
    aligned_df = create_local_df(
        spark, [(1, large_group), (2, None)], "doc_id INT, alignment BINARY"
    )
    counts_df = token_links.count_token_pairs(aligned_df)
    assert count_rows_by(counts_df, "*") == {(5, 7, 1, True): 1, (6, 7, 1, True): 1}
    stats_df = token_links.compute_link_statistics(
        aligned_df, counts_df.filter("a_id = 6"), "doc_id"
    )
    assert sorted(stats_df.collect()) == [
        (1, 500_000, 300_000, 1, 15 * 10**10, 3 * 10**10, 3 * 10**10),
        (2, *[0] * 6),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_alignment_job_handles_tables_without_tokens(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(jobs.token_alignments(spark, str(tmp_path)).collect()) == [
        (id, *[0] * 6, "") for id, _ in rows
    ]


def test_alignment_job_matches_reference(spark, small_dir):
    ids, texts = zip(
        *sorted(
            jobs.read(spark, small_dir, "documents").select("doc_id", "text").collect()
        )
    )
    groups_by_doc = [reference_groups(text) for text in texts]
    digests = [
        hashlib.sha256(spell(groups).encode()).hexdigest() if groups else ""
        for groups in groups_by_doc
    ]
    expected = [
        (id, *metrics, digest)
        for id, metrics, digest in zip(ids, reference_metrics(groups_by_doc), digests)
    ]
    assert sorted(jobs.token_alignments(spark, small_dir).collect()) == expected
