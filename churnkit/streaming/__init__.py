"""Structured Streaming versions of the retention jobs.

Every stream writes through ``foreachBatch`` into a folder per micro-batch
(``batch=<id>``), overwritten when a batch is replayed, so a restart after a
stop neither loses nor repeats a batch; the stream's checkpoint records source
progress and operator state.  The ``*_result`` readers turn the batch folders
into the job's current table.
"""
