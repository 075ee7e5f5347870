"""Structured Streaming jobs over landed feed files.

Sources are folders of Parquet files that a feed keeps adding to, read in
arrival order. Each job keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off without losing or repeating input.
"""
