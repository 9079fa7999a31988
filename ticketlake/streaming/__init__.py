"""Structured Streaming jobs.

Every query has its own checkpoint and resumes from it after a restart.
Position de-duplication uses Spark's streaming ``dropDuplicates``, whose
state holds only the keys seen.  Aggregates run in complete mode and are
written with ``foreachBatch``, which rewrites the result table from the
complete state, so replaying a batch after a failure writes the same table.
Appends that go through ``foreachBatch`` write one folder per batch id, so a
replayed batch overwrites its own folder instead of appending twice.
"""
