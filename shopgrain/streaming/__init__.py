"""Structured Streaming jobs: review ingest and profile, question prompts, training-log summary.

Every job keeps its progress and state in a checkpoint folder, so a stopped and restarted
query continues where it left off without losing or repeating rows.
"""
