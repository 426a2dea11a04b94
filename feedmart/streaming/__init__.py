"""Structured Streaming versions of the incremental jobs.

Every stream reads files with a declared schema, keeps its progress in a checkpoint
folder and publishes the current result table as a new warehouse version from
``foreachBatch``. Each batch's merge is idempotent (keyed overwrite of complete
per-key values), so a batch replayed after a failure changes nothing twice.
"""
