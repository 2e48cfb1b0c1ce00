"""Values per key that a stream keeps current and that can be read while it runs.

After every batch the whole table is written anew: what was stored before, merged with the batch's own rows. Two copies
take turns, so the one before stays whole while the next is written, and a batch that is repeated after a failure is
merged with the state it met the first time. A copy counts from the moment it is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import file_exists


class RunningTable:
    """The stored rows of ``schema``, one per ``keys``, in ``folder``, which belongs to one stream's checkpoint.

    ``merge`` names the aggregate of each value column that joins old and new rows, by default their sum.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self._spark, self._schema, self._keys, self._merge = spark, f"{schema}, batch_id bigint", list(keys), merge or {}
        self._copies = [f"{folder}/{copy}" for copy in ("even", "odd")]

    def _stored(self) -> list[tuple[int, str]]:
        """(batch number, folder) of the complete copies that hold rows, the latest last."""
        found = []
        for copy in self._copies:
            if file_exists(self._spark, f"{copy}/_SUCCESS"):
                row = self._read(copy).select("batch_id").first()
                found += [(row[0], copy)] if row else []
        return sorted(found)

    def _read(self, copy: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(copy)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of batch ``batch_id``. Adding a batch again changes nothing."""
        before = [copy for number, copy in self._stored() if number < batch_id][-1:]
        target = next(copy for copy in self._copies if copy not in before)
        for copy in before:
            rows = rows.unionByName(self._read(copy).drop("batch_id"))
        values = [c for c in rows.columns if c not in self._keys]
        merged = rows.groupBy(*self._keys).agg(*[self._merge.get(c, F.sum)(c).alias(c) for c in values])
        merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(target)

    def read(self) -> DataFrame:
        """The state after the latest complete batch. It has to be used before two more batches are through."""
        stored = self._stored()
        if stored:
            return self._read(stored[-1][1]).drop("batch_id")
        return self._spark.createDataFrame([], self._schema).drop("batch_id")
