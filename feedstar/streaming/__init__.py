"""Structured Streaming versions of loading, survey ingestion and batch counts.

All three read a folder that new files land in, keep their progress in a
checkpoint folder, and can be stopped and restarted at any point: the file
source records which files each micro-batch took, and every ``foreachBatch``
writer is idempotent per micro-batch id, so a micro-batch that is replayed
after a crash is not applied twice.
"""
