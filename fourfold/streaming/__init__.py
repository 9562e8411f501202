"""Structured Streaming versions of the running counts.

Each stream keeps its progress and state in a checkpoint folder, so a job
that is stopped and started again resumes where it left off without losing
or double counting rows.
"""
