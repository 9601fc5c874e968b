"""Structured Streaming versions of the loaders and aggregates.

Each job reads new files from a landing folder, records its progress in a
checkpoint folder (so a stopped job resumes where it left off) and keeps its
output exactly-once: file sinks commit through their metadata log, and
``foreachBatch`` writers key every write by batch id so a replayed batch
overwrites its own earlier attempt instead of adding to it.
"""
