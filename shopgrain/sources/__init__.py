"""Readers and writers: parquet tables, raw review JSON lines, JSONL corpora, knowledge documents."""
