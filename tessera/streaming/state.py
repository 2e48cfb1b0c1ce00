"""Per-key state over a stream, updated by a caller's function from each batch of new rows.

This is the general form of a running aggregate: for every key that received rows in a micro-batch, the
function gets those rows (in Arrow-sized pandas chunks) and the key's previous state, and returns the new state,
or None to forget the key. State lives in the query's checkpoint, so a restarted query continues from it. Only
keys with new rows are emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType


def update_state_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    update: Callable[[tuple, Iterator[pd.DataFrame], tuple | None], tuple | None],
    state_schema: str,
) -> DataFrame:
    """Streaming DataFrame of (keys..., state fields...) for every key updated in a batch.

    ``update(key, chunks, old_state)`` returns the new state tuple, or None to drop the key's state (it is then
    not emitted). Use with output mode ``update``.
    """
    key_fields = [f"{f.name} {f.dataType.simpleString()}" for f in stream.select(*keys).schema.fields]
    output_schema = ", ".join([*key_fields, state_schema])
    state_names = [f.name for f in StructType.fromDDL(state_schema).fields]

    def apply(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new_state = update(key, chunks, state.get if state.exists else None)
        if new_state is None:
            state.remove()
            return
        state.update(tuple(new_state))
        yield pd.DataFrame([(*key, *new_state)], columns=[*keys, *state_names])

    return stream.groupBy(*keys).applyInPandasWithState(
        apply, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
