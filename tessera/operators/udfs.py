"""Hooks for callers' own Python functions, each run in Arrow batches on the executors.

Built-in column expressions are always faster; these exist for logic that has no built-in equivalent. Each hook
takes a plain Python function and wraps it in the matching vectorised Spark construct.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tessera.session import unique_name


def map_values(column: Column | str, fn: Callable[[int], int], return_type: str = "bigint") -> Column:
    """Apply ``fn`` to every non-null value of ``column`` (nulls stay null).

    Values travel to Python in Arrow batches and arrive as exact Python objects (no float detour for integers
    with nulls), so the result matches the same arithmetic written as a column expression.
    """

    def apply(value):
        return None if value is None else fn(value)

    c = F.col(column) if isinstance(column, str) else column
    return F.udf(apply, return_type, useArrow=True)(c)


def explode_with(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    fn: Callable[[str], Sequence[str]],
    pos_name: str = "pos",
    item_name: str = "token",
) -> DataFrame:
    """One row per item of ``fn(value)``: the ``keep`` columns, the 1-based position and the item.

    ``fn`` runs in a Python table function (UDTF) joined laterally to ``df``; a null value yields no rows.
    """

    @udtf(returnType=f"{pos_name} int, {item_name} string")
    class ItemsOf:
        def eval(self, value: str | None) -> Iterator[tuple[int, str]]:
            if value is None:
                return
            for i, item in enumerate(fn(value), start=1):
                yield i, item

    spark = df.sparkSession
    fn_name, view = unique_name("items_of"), unique_name("rows")
    spark.udtf.register(fn_name, ItemsOf)
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"r.`{c}`" for c in keep)
    return spark.sql(
        f"SELECT {cols}, t.`{pos_name}`, t.`{item_name}` FROM `{view}` r, LATERAL {fn_name}(r.`{column}`) t"
    )


def map_partitions(
    df: DataFrame, make_fn: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run a function over each partition's rows; ``make_fn`` is called once per partition to set it up.

    ``make_fn`` builds whatever per-partition state the function needs (a lookup map, a connection) and returns
    the batch function, which maps each Arrow batch to a batch with the columns of ``schema``.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make_fn()
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(per_partition, schema)


FOLDED_KEYS = 100_000  # keys whose partial states a task holds at once


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    zero: tuple,
    step: Callable[[tuple, pd.Series], tuple],
    merge: Callable[[tuple, tuple], tuple],
    state_schema: str,
    value: str,
) -> DataFrame:
    """Per-key fold with a zero, a step and a merge, combined before the shuffle.

    Each task folds its rows per key (``step`` gets the accumulator and one group's values as a pandas Series, whole
    numbers exact) and passes partial states on whenever it holds ``FOLDED_KEYS`` keys. They are shuffled and sorted
    by key, so merging holds one key at a time. ``merge`` must be associative and commutative and ``zero`` its
    identity; the result then does not depend on how rows are split. Output columns: the keys, then the fields of
    ``state_schema``.
    """
    key_list = list(keys)
    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*key_list).schema.fields)
    out_schema = f"{key_types}, {state_schema}"
    empty = df.sparkSession.createDataFrame([], out_schema).toArrow().schema

    def table(states: dict[tuple, tuple]) -> pa.RecordBatch:
        columns = zip(*((*k, *s) for k, s in states.items())) if states else [[]] * len(empty)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, empty)], schema=empty)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple] = {}
        for batch in batches:
            rows = batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get)
            for key, values in rows.groupby(key_list, dropna=False, sort=False)[value]:
                k = tuple(None if pd.isna(x) else x for x in (key if isinstance(key, tuple) else (key,)))
                held[k] = step(held.get(k, zero), values)
            if len(held) >= FOLDED_KEYS:
                yield table(held)
                held = {}
        yield table(held)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[tuple, tuple] = {}
        for batch in batches:
            done = {}
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                k, state = row[: len(key_list)], row[len(key_list) :]
                if k not in last:
                    done |= last
                    last = {k: zero}
                last[k] = merge(last[k], state)
            yield table(done)
        yield table(last)

    partials = df.select(*key_list, value).mapInArrow(partial, out_schema)
    return partials.repartition(*key_list).sortWithinPartitions(*key_list).mapInArrow(final, out_schema)


def map_records(column: Column | str, fn: Callable[[str], tuple], schema: str) -> Column:
    """Struct column of schema ``schema`` produced by ``fn`` from each value of ``column`` (Arrow batches).

    ``fn`` returns a tuple of the struct's fields; a null input gives a null struct.
    """

    def apply(value):
        return None if value is None else fn(value)

    c = F.col(column) if isinstance(column, str) else column
    return F.udf(apply, _struct_type(schema), useArrow=True)(c)


def _struct_type(schema: str) -> str:
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    return "struct<" + ", ".join(f"{name}: {kind}" for name, kind in fields) + ">"
