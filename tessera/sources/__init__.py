"""Readers and writers.

* ``files`` -- text lines, raw byte lines, and any file format by name.
* ``catalog`` -- a job database in the shared folder: delimited tables, loads, truncates, inserts, saved tables.
* ``jdbc`` -- whole-table reads, reads split by predicates, batched appends.
"""
