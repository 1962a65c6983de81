"""Structured Streaming jobs over file-backed topics and landed files.

Every job runs ``foreachBatch`` with a checkpoint: progress is saved after
each micro-batch, and every batch writes its output under a folder named by
its batch id.  A file source replays a batch with the same input after a
restart, so a batch whose folder is already committed is skipped instead of
written again; nothing is deleted.  Exceptions inside a batch fail the
query, so the checkpoint never moves past rows that were not written.
"""
