"""Reusable DataFrame-to-DataFrame operators shared by the jobs in ``tessera.plans``.

* ``ranking`` -- global positions, top-k, per-group top-k and per-group positions.
* ``joins`` -- anti joins on flagged keys, lookups, semi joins, co-groups, size-checked broadcasts.
* ``grouping`` -- bounded value lists per key and their inverse.
* ``grid`` -- all combinations of two key sets from equi-joins.
* ``rows`` -- sampling, bounded fetches, literal-list filters, partition tagging and per-partition export.
* ``udfs`` -- hooks that run callers' Python functions in Arrow batches.
"""
