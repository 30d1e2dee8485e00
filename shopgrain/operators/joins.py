"""Join helpers: broadcast a side only after its size has been measured."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000

_SCOPES = threading.local()


def keep(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persist ``df`` until the surrounding :func:`released` block ends, or for good outside of one."""
    kept = df.persist(level)
    if scopes := getattr(_SCOPES, "open", None):
        scopes[-1].append(kept)
    return kept


@contextmanager
def released() -> Iterator[None]:
    """Unpersist at the end of the block what this thread kept in it.

    For jobs that write their result: nothing of them stays in the executors' memory.
    """
    scopes = _SCOPES.__dict__.setdefault("open", [])
    scopes.append([])
    try:
        yield
    finally:
        for df in scopes.pop():
            df.unpersist()


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Persist a derived, usually small frame and mark it for broadcast when it is small.

    The row count is measured (one cheap action over an already reduced frame); above
    ``max_rows`` the frame is returned unhinted so the planner falls back to a shuffle join.
    """
    kept = keep(df)
    rows = kept.count()
    return F.broadcast(kept) if rows <= max_rows else kept
