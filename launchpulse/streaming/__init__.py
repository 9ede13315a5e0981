"""Structured Streaming versions of ingest, milestone alerts and the hourly rollup.

Polls are read as a file stream from a landing folder; each landed Parquet
file is a set of new rows. Progress is kept in a checkpoint folder, so a
stopped stream resumes where it committed.
"""

__all__ = []
