"""Folds: groups of records summarised by functions of the caller.

A fold says how a group's state starts, how a record is added to it and how two states merge.  Each task first folds its
own records, so only states are shuffled and a hot group is a few rows by then.  Tables and streams use the same steps.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillstream.session import ship_with_tasks

#: Groups that a task holds before it passes their states on.
MOST_GROUPS = 20_000


@dataclass(frozen=True)
class Fold:
    """``start()`` gives a new state, ``add(state, record)`` and ``merge(state, state)`` return the next one.

    ``state_type`` is the state's Spark type; structs are dicts in Python.  ``columns`` are the fields of a record that
    ``add`` reads.  The order of records and merges is open, so it must not matter to the fold.
    """

    state_type: str
    columns: tuple[str, ...]
    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]


def _keys(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[tuple]:
    """Key values; timestamps as plain numbers."""
    columns = [batch.column(k) for k in keys]
    return zip(*((c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist() for c in columns))


def _rows(groups: Sequence[tuple[tuple, Any]], keys: Sequence[str], schema: pa.Schema) -> pa.RecordBatch:
    columns = []
    for i, key in enumerate(keys):
        kind = schema.field(key).type
        values = [group[i] for group, _ in groups]
        columns.append(pa.array(values, pa.int64()).cast(kind) if pa.types.is_timestamp(kind) else pa.array(values, kind))
    states = pa.array([state for _, state in groups], schema.field("state").type)
    return pa.record_batch([*columns, states], [*keys, "state"])


def _schema(df: DataFrame, keys: Sequence[str], fold: Fold) -> str:
    return ", ".join([*(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys), f"state {fold.state_type}"])


def partial_states(records: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """The keys and ``state`` of each task's own groups; a group may have several rows."""
    add, start, columns = fold.add, fold.start, fold.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = namedtuple("record", columns)
        states: dict[tuple, Any] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for key, values in zip(_keys(batch, keys), zip(*(batch.column(c).to_pylist() for c in columns))):
                states[key] = add(states[key] if key in states else start(), record(*values))
            if len(states) > MOST_GROUPS:
                yield _rows(list(states.items()), keys, schema)
                states = {}
        if states:
            yield _rows(list(states.items()), keys, schema)

    # The empty state tells the task its Arrow type.
    needed = records.select(*dict.fromkeys([*keys, *columns]), F.lit(None).cast(fold.state_type).alias("state"))
    return needed.mapInArrow(run, _schema(records, keys, fold))


def merged_states(states: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """One row per group: its states merged.  They arrive sorted, so a task holds one group at a time."""
    merge = fold.merge

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, schema = None, None
        for batch in batches:
            schema, done = batch.schema, []
            for key, state in zip(_keys(batch, keys), batch.column("state").to_pylist()):
                if last and last[0] == key:
                    last = (key, merge(last[1], state))
                else:
                    if last:
                        done.append(last)
                    last = (key, state)
            yield _rows(done, keys, schema)
        if last:
            yield _rows([last], keys, schema)

    together = states.select(*keys, "state").repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInArrow(run, _schema(states, keys, fold))


def folded(records: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """The state of every group of ``records``.  Null is a key value like any other."""
    return merged_states(partial_states(records, keys, fold), keys, fold)


# Python workers run this module's functions without the package installed.
ship_with_tasks(__name__)
