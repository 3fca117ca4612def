"""Structured Streaming versions of the incremental reports.

Each stream reads a table folder as a file stream, keeps its state in a
checkpoint folder (so a restart resumes without loss or double counting) and
writes results so that a replayed micro-batch overwrites, never duplicates,
its own output.
"""
