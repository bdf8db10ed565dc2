"""Steps that remember things in Spark's keyed state, so that a batch touches only the buckets of the keys it brings.

Spark sends all rows of a key to one task. So each step first combines them where they are read, and a key that
fills a third of a batch arrives as a few rows from each task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from beatbook.workspace import ship_library

# Part of a checkpoint's layout: a stream that has started must keep its number.
STATE_BUCKETS = 2**16

# From a key, its rows without the key and its state or None, to its new state and the rows to emit.
StateUpdateFn = Callable[
    [tuple, Iterator[list], tuple | None], tuple[tuple, list[tuple]]
]


def pre_aggregate(stream: DataFrame, **aggregates: str) -> DataFrame:
    """Merge nearby rows that agree in all but these columns, each by 'min', 'max' or 'sum'. Nothing is shuffled."""
    ship_library(stream.sparkSession)
    keys = [column for column in stream.columns if column not in aggregates]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggregates.items()))
            )
            yield from merged.rename_columns([*keys, *aggregates]).to_batches()

    return stream.mapInArrow(merge, stream.select(*keys, *aggregates).schema)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """The stream without repeats, which are identical rows. Only ``keys`` are remembered, if they tell rows apart."""
    return pre_aggregate(stream).dropDuplicates(list(keys or stream.columns))


def with_keyed_state(
    stream: DataFrame, keys: Sequence[str], step: StateUpdateFn, state: str, emits: str
) -> DataFrame:
    """What ``step`` emits for each key of a batch. The keys are the stream's first columns, and no value is null.

    A call from Spark into pandas costs far more than a step. So keys share their row of state by hash, and a batch
    makes at most ``STATE_BUCKETS`` such calls, however many keys it brings.
    """
    columns = pd.Index(StructType.fromDDL(emits).names)
    width = len(keys)
    member = StructType(
        [*stream.select(*keys).schema.fields, *StructType.fromDDL(state).fields]
    )

    def one_bucket(
        _: tuple, frames: Iterator[pd.DataFrame], remembered: GroupState
    ) -> Iterator[pd.DataFrame]:
        arrivals, emitted = defaultdict(list), []
        for frame in frames:
            for row in frame.to_numpy(object).tolist():
                arrivals[tuple(row[:width])].append(row[width:-1])
        states = {
            tuple(own[:width]): tuple(own[width:])
            for own in (remembered.get[0] if remembered.exists else ())
        }
        for key, rows in arrivals.items():
            states[key], own = step(key, iter(rows), states.get(key))
            emitted += own
        remembered.update(([(*key, *own) for key, own in states.items()],))
        if emitted:
            yield pd.DataFrame(np.array(emitted, object), columns=columns, dtype=object)

    bucketed = stream.select(
        "*", pmod(xxhash64(*keys), STATE_BUCKETS).alias("state_bucket")
    )
    members = StructType().add("members", ArrayType(member))
    return bucketed.groupBy("state_bucket").applyInPandasWithState(
        one_bucket, emits, members, "append", GroupStateTimeout.NoTimeout
    )


def _encode_sort_key(column: str, kind: str) -> str:
    """A text or whole number as text without spaces that sorts as it does, null first, also when more is appended."""
    if kind == "string":
        return f"coalesce(concat(hex({column}), '-'), '!')"
    return f"coalesce(lpad(hex(bigint({column}) ^ shiftleft(1L, 63)), 16, '0'), '!')"


def emit_top_row_changes(
    stream: DataFrame, order: Sequence[str], leads: Callable = max
) -> DataFrame:
    """Follow the row that ``leads`` each ``id`` in ``order``, the ``max`` or the ``min``, and add ``change``.

    A row that takes the lead is emitted with 1, and the one that it displaces with -1. A leader that holds out
    against a batch is emitted with 0. The columns are texts, whole numbers or flags.
    """

    def contest(
        _: tuple, rows: Iterator[list], state: tuple | None
    ) -> tuple[tuple, list[tuple]]:
        leader = leads([leads(entry for (entry,) in rows), *(state or ())])
        if state and leader == state[0]:
            return state, [(leader, 0)]
        return (leader,), [(leader, 1), *((displaced, -1) for displaced in state or ())]

    # A row travels as one text, its rank and then its JSON, as pandas would turn whole numbers with nulls into floats.
    rank = ", ".join(
        _encode_sort_key(column, dict(stream.dtypes)[column]) for column in order
    )
    entries = stream.selectExpr(
        "id", f"concat({rank}, ' ', to_json(struct(*))) AS entry"
    )
    hopefuls = pre_aggregate(entries, entry=leads.__name__)
    changes = with_keyed_state(
        hopefuls,
        ["id"],
        contest,
        state="entry STRING",
        emits="entry STRING, change BIGINT",
    )
    row = from_json(expr("substr(entry, instr(entry, ' '))"), stream.schema)
    return changes.select(inline(array(row)), "change")
