"""Format and pack conversations for training, deduplicating shared prefixes.

A turn is formatted as ``<turn>role<text>text</turn>``. If a role or text contains one of these tags, or the
end-of-text token, it is escaped with a backslash after the ``<``; a string that already looks escaped gets another.

Conversations are sorted by their turns, which is the depth-first order of their prefix tree, and packed into
sequences. Within a sequence a shared turn is emitted once. Each branch's position ids continue from the end of its
parent, and each turn lists the intervals of its ancestors. A token attends to those and causally to its own turn,
so its context is the same as in the unpacked conversation. A prefix shared by many conversations does not become
a hot key: it is emitted once in each of many sequences.

Edge cases: a null role or text is treated as empty. Turns are ordered by number (nulls last), then by role and text;
duplicate rows become repeated turns. Rows with a null id form one conversation. A conversation over the token limit
gets its own sequence and is not truncated, so it must fit in a task. Other columns are ignored, and empty input
produces no sequences.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.llm.batches import prepare_workers, slices
from beatbook.llm.bpe import BytePairTokenizer, load_tokenizer, broadcast_tokenizer
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import with_row_numbers
from beatbook.workspace import store

SEQUENCE_TOKENS = 8192
CONVERSATIONS_PER_SEQUENCE = 1024
SEQUENCES_PER_BATCH = 32
TOKEN_DTYPE = np.dtype("<i4")

_CONTROL = r"\\*(?:turn>|text>|/turn>|\|endoftext\|>)"
_NEEDS_ESCAPE = re.compile(f"<(?={_CONTROL})")
_ESCAPED = re.compile(rf"<\\(?={_CONTROL})")
_TURN = re.compile("<turn>(.*?)<text>(.*?)</turn>", re.DOTALL)
_TURN_END_TAG = "</turn>"

_INTERVAL = "start INT, stop INT"
_SEQUENCE_SCHEMA = f"""
    token_ids BINARY, position_ids BINARY, loss_weights BINARY,
    turns ARRAY<STRUCT<{_INTERVAL}, ancestors ARRAY<STRUCT<{_INTERVAL}>>>>,
    conversations ARRAY<STRUCT<conv_id BIGINT, last_turn INT>>
"""
_CONVERSATION_SCHEMA = "conv_id BIGINT, formatted STRING, turns ARRAY<STRUCT<role STRING, text STRING>>, loss_text STRING"


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


@dataclass
class _Node:
    """A turn in the prefix tree. Header, text and end tag are tokenised separately so the loss covers only the text."""

    content: tuple[str, str]
    parts: tuple[np.ndarray, np.ndarray, np.ndarray]
    number: int
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    conversations: int = 0

    @property
    def length(self) -> int:
        return sum(map(len, self.parts))

    def lineage(self) -> list[tuple[int, int]]:
        """Return the intervals that a child attends to, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [
                *self.ancestors[:-1],
                (self.ancestors[-1][0], self.start + self.length),
            ]
        return [*self.ancestors, (self.start, self.start + self.length)]


class _PrefixTree:
    """Prefix tree for one sequence. Conversations are added in sorted order, so only the latest path can be shared."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self.members: list[dict] = []
        self.length = 0
        self._path: list[_Node] = []

    def _shared(self, turns: list[tuple]) -> int:
        mismatches = (
            depth
            for depth, (node, turn) in enumerate(zip(self._path, turns))
            if node.content != turn[0]
        )
        return next(mismatches, min(len(self._path), len(turns)))

    def has_room(self, turns: list[tuple], max_tokens: int) -> bool:
        new_tokens = sum(
            len(part) for _, parts in turns[self._shared(turns) :] for part in parts
        )
        return (
            self.length + new_tokens <= max_tokens
            and len(self.members) < CONVERSATIONS_PER_SEQUENCE
        )

    def add(self, conv_id: int | None, turns: list[tuple]) -> None:
        del self._path[self._shared(turns) :]
        for content, parts in turns[len(self._path) :]:
            parent = self._path[-1] if self._path else None
            position, ancestors = (
                (parent.position + parent.length, parent.lineage())
                if parent
                else (0, [])
            )
            node = _Node(
                content, parts, len(self.nodes), self.length, position, ancestors
            )
            self.nodes.append(node)
            self._path.append(node)
            self.length += node.length
        for node in self._path:
            node.conversations += 1
        self.members.append({"conv_id": conv_id, "last_turn": self._path[-1].number})

    def sequence(self, learned_role: str) -> dict:
        parts = [part for node in self.nodes for part in node.parts]
        weights = [
            (0, node.conversations * (node.content[0] == learned_role), 0)
            for node in self.nodes
        ]
        offsets = np.repeat(
            [node.position - node.start for node in self.nodes],
            [node.length for node in self.nodes],
        )
        token_columns = {
            "token_ids": np.concatenate(parts),
            "position_ids": np.arange(self.length) + offsets,
            "loss_weights": np.repeat(weights, [len(part) for part in parts]),
        }
        return {
            **{
                name: values.astype(TOKEN_DTYPE).tobytes()
                for name, values in token_columns.items()
            },
            "turns": [
                (node.start, node.start + node.length, node.ancestors)
                for node in self.nodes
            ],
            "conversations": self.members,
        }


def _tokenise_turns(
    tokenizer: BytePairTokenizer, turns: pa.RecordBatch
) -> Iterator[tuple[int | None, tuple]]:
    """Return ``(conv_id, turn)`` pairs. Each turn holds its role and text, and the token ids of its three parts."""
    roles, texts = (
        turns[name].cast(pa.binary()).to_pylist() for name in ("role", "text")
    )
    contents = [
        (role.decode(errors="replace"), text.decode(errors="replace"))
        for role, text in zip(roles, texts)
    ]
    formatted = [
        part
        for role, text in contents
        for part in (f"<turn>{escape(role)}<text>", escape(text), _TURN_END_TAG)
    ]
    ids = tokenizer.encode(pa.array(formatted, pa.string()))
    parts = iter(np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1]))
    return zip(turns["conv_id"].to_pylist(), zip(contents, zip(parts, parts, parts)))


def _pack_batches(
    definition: Broadcast,
    max_tokens: int,
    learned_role: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition.value)
    chunks = (
        chunk
        for batch in batches
        for chunk in slices(batch, pc.binary_length(batch["text"]))
    )
    tree, sequences = _PrefixTree(), []
    for conv_id, group in groupby(
        (turn for chunk in chunks for turn in _tokenise_turns(tokenizer, chunk)),
        key=itemgetter(0),
    ):
        turns = [turn for _, turn in group]
        if tree.members and not tree.has_room(turns, max_tokens):
            sequences.append(tree.sequence(learned_role))
            tree = _PrefixTree()
        tree.add(conv_id, turns)
        if len(sequences) == SEQUENCES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(sequences, schema)
            sequences = []
    if tree.members:
        yield pa.RecordBatch.from_pylist(
            [*sequences, tree.sequence(learned_role)], schema
        )


def _sort_depth_first(turns: DataFrame) -> DataFrame:
    """Sort turns in depth-first prefix tree order, keeping each conversation within one partition.

    The sort order is computed from hashes alone. Texts are shuffled once for the sort, and once before that for the
    join if there are too many conversations to broadcast.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.selectExpr(
        *("struct(bigint(conv_id) AS conv_id) AS conversation", "turn"),
        *("coalesce(string(role), '') AS role", "coalesce(string(text), '') AS text"),
    )
    path_expr = "sort_array(collect_list(struct(isnull(turn), turn, xxhash64(role, text) AS hash))).hash AS path"
    paths = store(
        keyed.groupBy("conversation").agg(expr(path_expr), expr("count(*) AS weight"))
    )
    ranked = with_row_numbers(paths.rows, ["path", "conversation"], "place").drop(
        "path"
    )
    joined = skew_aware_join(keyed, ranked, ["conversation"], "inner", spread_by="turn")
    paths.free()
    sort_keys = ("place", asc_nulls_last("turn"), "role", "text")
    return (
        joined.repartitionByRange("place")
        .sortWithinPartitions(*sort_keys)
        .select("conversation.*", "role", "text")
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def pack_conversations(
    turns: DataFrame,
    definition: bytes,
    max_tokens: int = SEQUENCE_TOKENS,
    learned_role: str = "assistant",
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    ``definition`` is the contents of a lossless byte-level ``tokenizers`` file. Each sequence has per-token
    ``token_ids``, ``position_ids`` and ``loss_weights``. The weight is 0 except in the text of ``learned_role`` turns,
    where it is the number of conversations that share the token, so the loss matches that of the unmerged data.
    ``turns`` lists each turn's ``start``, ``stop`` and the intervals of its ``ancestors``. ``conversations`` lists
    each ``conv_id`` with the index of its ``last_turn`` in ``turns``.

    The per-token columns are packed little-endian 32-bit integers; read them with
    ``np.frombuffer(value, TOKEN_DTYPE)``. Spark copies binary values in bulk but converts arrays element by element.
    """
    prepare_workers(turns.sparkSession)
    pack = partial(
        _pack_batches,
        broadcast_tokenizer(turns, definition),
        max_tokens,
        learned_role,
        _arrow_schema(_SEQUENCE_SCHEMA),
    )
    return _sort_depth_first(turns).mapInArrow(pack, _SEQUENCE_SCHEMA)


def _unpack_batches(
    definition: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition.value)
    for batch in batches:
        for token_ids, weights, turns, members in zip(*batch.columns):
            token_ids = np.frombuffer(token_ids.as_buffer(), TOKEN_DTYPE)
            loss_mask = np.frombuffer(weights.as_buffer(), TOKEN_DTYPE) > 0
            members, conv_tokens, loss_spans, span_counts = members.as_py(), [], [], []
            for member in members:
                last = turns[member["last_turn"]].as_py()
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["stop"])
                        for span in [*last["ancestors"], last]
                    ]
                )
                conv_tokens.append(token_ids[indices])
                # Unescape each loss span separately, since concatenating two texts could form a control tag.
                boundaries = np.flatnonzero(
                    np.diff(loss_mask[indices], prepend=False, append=False)
                )
                loss_spans += np.split(conv_tokens[-1], boundaries)[1::2]
                span_counts.append(len(boundaries) // 2)
            texts = iter(
                tokenizer.decode(
                    pa.array(loss_spans + conv_tokens, pa.list_(pa.int32()))
                ).to_pylist()
            )
            loss_texts = [
                "".join(unescape(next(texts)) for _ in range(count))
                for count in span_counts
            ]
            conversations = [
                {
                    "conv_id": member["conv_id"],
                    "formatted": formatted,
                    "turns": [
                        (unescape(role), unescape(text))
                        for role, text in _TURN.findall(formatted)
                    ],
                    "loss_text": loss_text,
                }
                for member, formatted, loss_text in zip(members, texts, loss_texts)
            ]
            yield pa.RecordBatch.from_pylist(conversations, schema)


def unpack_conversations(sequences: DataFrame, definition: bytes) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` as ``role`` and ``text``, and ``loss_text``: the
    unescaped text of all tokens that contribute to the loss.
    """
    prepare_workers(sequences.sparkSession)
    unpack = partial(
        _unpack_batches,
        broadcast_tokenizer(sequences, definition),
        _arrow_schema(_CONVERSATION_SCHEMA),
    )
    return sequences.select(
        "token_ids", "loss_weights", "turns", "conversations"
    ).mapInArrow(unpack, _CONVERSATION_SCHEMA)
