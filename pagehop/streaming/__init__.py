"""Structured Streaming jobs that incrementally maintain stored tables.

Each job owns one directory containing its tables and streaming checkpoints. Restarting a job on
the same directory resumes from the last checkpoint without losing or duplicating rows.
"""
