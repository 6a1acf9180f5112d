"""User-defined mergeable aggregates.

PySpark has no class for an aggregate with partial state, so a user's
aggregate is written as four methods (``initialize``, ``update``, ``merge``,
``evaluate``) and run in two phases:

1. ``mapInArrow`` folds every partition into one state row per key
   (``initialize`` + ``update``), like Spark's own partial aggregation;
2. the state rows are shuffled and sorted by key, and one pass over each
   partition folds them with ``merge`` before ``evaluate``.

A task of the first phase holds at most about ``HELD_STATES`` states: it sends
them on when there are more and starts afresh, so a key can have several states.
A task of the second phase holds one state. A key with a third of all rows thus
costs a few state rows, and the result does not depend on how the input is
partitioned. Values reach
``update`` as ``pyarrow.Array`` so NULL and NaN stay distinct.

:func:`register_aggregator` also makes the aggregate callable by name in SQL,
as an Arrow grouped-aggregate UDF (that form runs in one phase).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Partial states that a task holds before it sends them to the merge.
HELD_STATES = 200_000


class Aggregator:
    """Base class of a mergeable aggregate over one column.

    ``state_schema`` is a DDL string naming the state fields and
    ``result_type`` the DDL type of the result.
    """

    state_schema: str = ""
    result_type: str = ""
    # Optional vectorised form: one pyarrow hash aggregation per state field
    # over the input values (``update_functions``) and over partial states
    # (``merge_functions``), e.g. ``("sum", "count")`` and ``("sum", "sum")``.
    # When both are set, partial states are computed by ``Table.group_by``
    # instead of a Python call per key and batch.
    update_functions: tuple[str, ...] | None = None
    merge_functions: tuple[str, ...] | None = None

    def initialize(self) -> tuple:
        raise NotImplementedError

    def update(self, state: tuple, values: pa.Array) -> tuple:
        raise NotImplementedError

    def merge(self, left: tuple, right: tuple) -> tuple:
        raise NotImplementedError

    def evaluate(self, state: tuple) -> Any:
        raise NotImplementedError


class Average(Aggregator):
    """Arithmetic mean with a ``(sum, count)`` state.

    NULLs are skipped, a NaN makes the mean NaN and a group without values
    gives NULL. SQL name: ``sparkudaf``.
    """

    state_schema = "total double, count long"
    result_type = "double"
    update_functions = ("sum", "count")
    merge_functions = ("sum", "sum")

    def initialize(self) -> tuple:
        return (0.0, 0)

    def update(self, state: tuple, values: pa.Array) -> tuple:
        n = pc.count(values).as_py()
        if n == 0:
            return state
        return (state[0] + pc.sum(values).as_py(), state[1] + n)

    def merge(self, left: tuple, right: tuple) -> tuple:
        return ((left[0] or 0.0) + (right[0] or 0.0), (left[1] or 0) + (right[1] or 0))

    def evaluate(self, state: tuple) -> Any:
        return state[0] / state[1] if state[1] else None


class RowCount(Aggregator):
    """Counts every row of a group, NULL inputs included. SQL name: ``StringCount``."""

    state_schema = "count long"
    result_type = "bigint"
    update_functions = ("count_all",)
    merge_functions = ("sum",)

    def initialize(self) -> tuple:
        return (0,)

    def update(self, state: tuple, values: pa.Array) -> tuple:
        return (state[0] + len(values),)

    def merge(self, left: tuple, right: tuple) -> tuple:
        return (left[0] + right[0],)

    def evaluate(self, state: tuple) -> Any:
        return state[0]


def _state_type(agg: Aggregator) -> T.StructType:
    return T.StructType.fromDDL(agg.state_schema)


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    agg: Aggregator,
    result_name: str = "result",
) -> DataFrame:
    """Group ``df`` by ``keys`` and aggregate ``column`` with ``agg`` in two phases."""
    keys = list(keys)
    source = df.select(*[F.col(k) for k in keys], F.col(column).alias("__value"))
    key_fields = [source.schema[k] for k in keys]
    state_type = _state_type(agg)
    state_names = [f.name for f in state_type.fields]
    partial_schema = T.StructType(key_fields + list(state_type.fields))
    arrow_partial = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in partial_schema.fields]
    )

    def state_batch(states: dict[tuple, tuple]) -> pa.RecordBatch:
        cols = zip(*[k + s for k, s in states.items()])
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), field.type) for c, field in zip(cols, arrow_partial)], schema=arrow_partial
        )

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, tuple] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if not keys:
                values = batch.column(batch.schema.get_field_index("__value"))
                states[()] = agg.update(states.get((), agg.initialize()), values)
                continue
            table = pa.Table.from_batches([batch]).append_column(
                "__row", pa.array(range(batch.num_rows), pa.int64())
            )
            grouped = table.group_by(keys, use_threads=False).aggregate([("__row", "list")])
            key_values = [grouped.column(k).to_pylist() for k in keys]
            rows = grouped.column("__row_list").to_pylist()
            values = table.column("__value").combine_chunks()
            for i, idx in enumerate(rows):
                key = tuple(kv[i] for kv in key_values)
                state = states.get(key)
                if state is None:
                    state = agg.initialize()
                states[key] = agg.update(state, values.take(pa.array(idx, pa.int64())))
            if len(states) > HELD_STATES:
                yield state_batch(states)
                states = {}
        if states:
            yield state_batch(states)

    def vector_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        pending_rows = 0

        def combine(tables: list[pa.Table]) -> list[pa.RecordBatch]:
            merged = pa.concat_tables(tables)
            out = merged.group_by(keys, use_threads=False).aggregate(
                [_hash_aggregation(name, fn) for name, fn in zip(state_names, agg.merge_functions)]
            )
            return _named(out, keys, state_names, agg.merge_functions).cast(arrow_partial).to_batches()

        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            specs = [_hash_aggregation("__value", fn) for fn in agg.update_functions]
            part = table.group_by(keys, use_threads=False).aggregate(specs)
            part = _named(part, keys, state_names, agg.update_functions, source_name="__value")
            pending.append(part)
            pending_rows += part.num_rows
            if pending_rows > HELD_STATES:
                yield from combine(pending)
                pending, pending_rows = [], 0
        if pending:
            yield from combine(pending)

    vectorised = bool(keys) and agg.update_functions is not None and agg.merge_functions is not None
    partial_states = source.mapInArrow(vector_partial if vectorised else partial, partial_schema)

    result_field = T.StructField(result_name, T.DataType.fromDDL(agg.result_type))
    out_schema = T.StructType(key_fields + [result_field])
    arrow_out = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, state = None, None
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                row_key, row_state = row[: len(keys)], row[len(keys) :]
                if state is not None and _same_key(key, row_key):
                    state = agg.merge(state, row_state)
                    continue
                if state is not None:
                    yield (*key, agg.evaluate(state))
                key, state = row_key, row_state
        if state is not None:
            yield (*key, agg.evaluate(state))

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = merged(batches)
        while rows := list(islice(results, 10_000)):
            arrays = [pa.array(list(c), field.type) for c, field in zip(zip(*rows), arrow_out)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    if keys:
        together = partial_states.repartition(*keys).sortWithinPartitions(*keys)
    else:
        together = partial_states.repartition(1)
    return together.mapInArrow(final, out_schema)


def _same_key(left: tuple, right: tuple) -> bool:
    """Whether two keys are one group; NaN equals itself there, as in ``GROUP BY``."""
    return all(a == b or (a != a and b != b) for a, b in zip(left, right))


def _hash_aggregation(column: str, fn: str) -> tuple:
    """A ``Table.group_by().aggregate`` spec; ``count_all`` counts NULLs too."""
    if fn == "count_all":
        return (column, "count", pc.CountOptions(mode="all"))
    return (column, fn)


def _named(table: pa.Table, keys, state_names, functions, source_name: str | None = None) -> pa.Table:
    """Rename pyarrow's ``<column>_<function>`` outputs to the state field names."""
    columns = {}
    for state, fn in zip(state_names, functions):
        produced = f"{source_name or state}_{'count' if fn == 'count_all' else fn}"
        columns[state] = table.column(produced)
    for key in keys:
        columns[key] = table.column(key)
    return pa.table({name: columns[name] for name in [*keys, *state_names]})


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def register_aggregator(spark: SparkSession, name: str, agg: Aggregator):
    """Make ``agg`` callable as ``name(column)`` in SQL and return the UDF."""

    def run(values: pa.Array) -> Any:
        state = agg.update(agg.initialize(), values)
        return agg.evaluate(state)

    fn = F.arrow_udf(run, agg.result_type)
    return spark.udf.register(name, fn)
