"""Composed jobs and their entry points over a folder of input tables.

Every entry point has the signature ``(spark, root, ...)``: ``root`` is the
folder holding ``feed_rows.parquet``, ``record_store.parquet``,
``api_payloads.parquet`` and the ``sys_*.parquet`` catalog snapshots.
"""
