"""Loaders that turn raw text rows into typed tables, and writers that export them.

Each loader keeps every input row it can parse and sends the rest to a
quarantine frame holding the row id and the reason, so one bad line never
stops a job (or, with ``on_error="fail"``, stops it with that reason).
"""
