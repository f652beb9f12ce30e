"""Structured Streaming versions of the topic jobs.

Each job reads topic records incrementally and keeps its progress in a
checkpoint folder, so a stopped job resumes after the last committed batch.
Stateless jobs write to file sinks, whose commit log makes every record's
rows appear exactly once.  No watermark is set: records with old timestamps
are processed like any other and nothing is dropped as late.
"""
