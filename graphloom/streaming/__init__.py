"""Structured Streaming jobs over delivered follow rows and text lines.

Every job reads a streaming DataFrame (for example a file stream over a
delivery folder), keeps its progress in a streaming checkpoint and writes its
output so that a restart from the checkpoint neither loses nor repeats rows:
either through the file sink's commit log or through ``foreachBatch`` writes
keyed by the micro-batch id (overwriting the same folder on replay).
"""
