"""Structured Streaming jobs: feed ingest, running counts, month phases and scoring.

Each job returns a started ``StreamingQuery`` writing to tables under paths
the caller owns, with a checkpoint so a stopped job resumes without losing or
repeating input.  Readers for the resulting tables sit beside each job.
"""
