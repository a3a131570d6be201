"""Structured Streaming loads over landing folders of Parquet files.

Every stream keeps its progress in a checkpoint folder and writes through an
idempotent sink, so stopping it at any point and starting it again with the same
checkpoint gives the same final tables.
"""
