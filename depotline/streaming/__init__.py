"""Structured Streaming versions of the incremental loads.

Each stream writes through ``foreachBatch`` into a
:class:`~depotline.plans.writes.TableStore`. Micro-batches are applied as
keyed merges and the last applied batch id is committed with the data, so a
batch replayed after a failure is skipped, and a restart from the checkpoint
resumes where the stream stopped.
"""
