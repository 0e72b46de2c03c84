"""Structured Streaming jobs over a feed of revision or text files.

Each job reads a folder of Parquet files as a stream, keeps its progress
and state in a checkpoint folder and updates an output table in place from
``foreachBatch``.  Every update is idempotent per micro-batch, so a restart
after a stop neither loses nor doubles rows.
"""
