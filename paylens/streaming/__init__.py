"""Structured Streaming jobs over payment messages.

Payments arrive as files in a folder (Parquet payment tables or landing JSON
files); every job keeps its progress in a checkpoint folder and can be stopped
and restarted from it without losing or repeating rows.
"""
