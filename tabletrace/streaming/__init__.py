"""Structured Streaming versions of the jobs and recorders.

Every `start_*` function takes a streaming DataFrame and an output directory, stores its checkpoint
in that directory, and returns the running query. Spark replays interrupted micro-batches and all
writes here are idempotent, so a restart neither loses nor duplicates rows.
"""
