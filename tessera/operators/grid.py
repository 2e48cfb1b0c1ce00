"""Complete combinations of two key sets, built from equi-joins only.

Each key set is numbered 0..n-1 with a distributed global position; the grid is ``spark.range(n_a * n_b)``
split into (index // n_b, index % n_b), joined back to both key sets on those numbers. The grid rows are
generated in parallel across partitions and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import with_position


def all_combinations(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every pair of a row of ``a`` with a row of ``b`` (distinct key tables with disjoint column names)."""
    spark = a.sparkSession
    a_idx = with_position(a, [F.col(c).asc_nulls_first() for c in a.columns], "_ia")
    b_idx = with_position(b, [F.col(c).asc_nulls_first() for c in b.columns], "_ib")
    n_a, n_b = a_idx.count(), b_idx.count()
    width = max(n_b, 1)
    cells = spark.range(n_a * n_b).select(
        (F.expr(f"id div {width}") + 1).alias("_ia"),
        (F.col("id") % F.lit(width) + 1).alias("_ib"),
    )
    return cells.join(a_idx, "_ia").join(b_idx, "_ib").select(*a.columns, *b.columns)
