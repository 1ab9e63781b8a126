"""Structured Streaming jobs for incoming XML files and the post update feed.

Duplicates and late rows can arrive after any delay and no data may be lost, so a watermark can't
bound the state store. Instead, each job keeps its state in the tables it writes, and its writes
are idempotent so that a micro-batch can safely be reprocessed.
"""
