"""Small test inputs. All texts, conversation turns and vectors are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import create_map, lit

from beatbook.workspace import create_local_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Synthetic edge cases: unusual whitespace, length-changing case mappings, combining marks, emoji and special tokens.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r",
        "a",
        "Two words",
        "it's  THEY'LL   we'd\n\n x",
        " lead and trail ",
    ),
    *(
        "ΟΔΟΣ Σ İstanbul ſ ẞ",
        "e\u0301 \u0301a A\u030a \u212b",
        "a\u00a0b \u0085c \u2003d \u3000e \x1cf\x00g",
    ),
    *(
        "日本語のテキスト 한국어",
        "🙂👍🏽 \U0001f1e9\U0001f1ea",
        "12345 3.14 ½ ٣",
        "aaaaaaa aaaa aaa",
        "a ▁ ▁b",
    ),
    *(
        "<|endoftext|>",
        "x<|startoftext|>Y <|ENDOFTEXT|> <|endoftext|><|endoftext|> z",
        "<s> <unk> <0x41>",
    ),
]

SYLLABLES = {
    "aa": ["ka", "ki", "ko", "ma", "mi", "na", "ta", "to"],
    "bb": ["sch", "ung", "ber", "keit", "ein", "lich", "ü", "ver"],
    "cc": ["é", "eau", "oi", "que", "ment", "ç", "elle", "aux"],
}


def generate_prose(seed, num_words=60, lang="aa"):
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def junk(seed):
    """Generate prose with one of three deliberate corruptions, selected by ``seed``."""
    words = generate_prose(seed).split()
    return [
        " ".join(word + "$$$" for word in words),
        " | ".join(words),
        " ".join([words[1]] * 60),
    ][seed % 3]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from tuples of id, text and, optionally, language and source."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal and output columns, plus edge-case names and types."""
    names = (
        *(
            "row",
            "key",
            "id",
            "weight",
            "copy",
            "copies",
            "bucket",
            "queue",
            "last",
            "_salt",
            "_is_hot",
            "merit",
        ),
        *(
            "fingerprint",
            "component_id",
            "SHARD",
            "slot",
            "times",
            "target",
            "epoch",
            "Score",
            "lang_pred",
            "rank",
        ),
        *(
            "n_tokens",
            "tokens",
            "decoded",
            "token_ids",
            "turns",
            "path",
            "values",
            "vector",
            "node",
            "a.b `c`",
        ),
    )
    return df.withColumns({name: lit("own") for name in names}).withColumn(
        "tags", create_map(lit("k"), lit(1))
    )


def count_rows_by(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def find_connected_components(num_nodes, edges):
    """Return the smallest node id in each node's connected component."""
    component_ids = list(range(num_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
