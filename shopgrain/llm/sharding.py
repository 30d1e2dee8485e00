"""Spread documents over shards of nearly equal bytes, by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard. A partial partition is a tuple of
shard sizes; to begin with, each group is one with a single filled shard. The two partial
partitions with the largest spread are combined again and again, the fullest shard of one with the
emptiest of the other, until one is left. Groups are dealt out to tasks that each do this for their
share; the few partial partitions they leave are then combined in the same way.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, ship_package
from .storage import stored

GROUPS_PER_TASK = 100_000


def combine(partials: list[tuple[int, ...]]) -> list[list[int]]:
    """For each partial partition, the final shard of each of its shards."""
    n = len(partials[0]) if partials else 0
    sizes = [tuple(sorted(p, reverse=True)) for p in partials]
    heap = [(s[-1] - s[0], i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = [x + y for x, y in zip(sizes[a], reversed(sizes[b]))]
        order = sorted(range(n), key=sums.__getitem__, reverse=True)
        sizes[a] = sizes[b] = ()
        heapq.heappush(heap, (sums[order[-1]] - sums[order[0]], len(sizes)))
        sizes.append(tuple(sums[i] for i in order))
        merges.append((a, b, order))
    place: dict[int, list[int]] = {heap[0][1]: list(range(n))} if heap else {}
    for node in range(len(sizes) - 1, len(partials) - 1, -1):
        a, b, order = merges[node - len(partials)]
        shard_of = place.pop(node)
        left, right = [0] * n, [0] * n
        for shard, i in zip(shard_of, order):
            left[i], right[n - 1 - i] = shard, shard
        place[a], place[b] = left, right
    out = []
    for i, p in enumerate(partials):  # places refer to the sorted tuple; undo the sorting
        where = [0] * n
        for shard, j in zip(place[i], sorted(range(n), key=p.__getitem__, reverse=True)):
            where[j] = shard
        out.append(where)
    return out


def assign_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Give each group (``key1``, ``key2``, ``bytes``) a ``shard``, near equal in bytes."""
    tasks = math.ceil(groups.count() / GROUPS_PER_TASK) or 1

    def work(batches):
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks().sort_by([("bytes", "descending"), ("key1", "ascending")])
        places = combine([(size,) + (0,) * (shards - 1) for size in table["bytes"].to_pylist()])
        part = TaskContext.get().partitionId()
        table = (table.append_column("part", pa.array([part] * len(table), pa.int32()))
                 .append_column("place", pa.array([p[0] for p in places], pa.int32())))
        yield from table.to_batches(max_chunksize=50_000)
    placed = stored(groups.select("key1", "key2", "bytes").repartition(tasks, "key1", "key2")
                    .mapInArrow(work, "key1 long, key2 long, bytes long, part int, place int"), "placed-groups")
    # One row per task and shard: a task takes about GROUPS_PER_TASK groups.
    sums: dict[int, list[int]] = {}
    for r in placed.groupBy("part", "place").agg(F.sum("bytes").alias("n")).orderBy("part", "place").collect():
        sums.setdefault(r.part, [0] * shards)[r.place] = r.n
    final = combine([tuple(s) for s in sums.values()])
    rows = [(part, place, shard) for part, where in zip(sums, final) for place, shard in enumerate(where)]
    table = placed.sparkSession.createDataFrame(rows, "part int, place int, shard int")
    return placed.join(F.broadcast(table), ["part", "place"]).select("key1", "key2", "shard")


def number_rows(rows: DataFrame, group: str, groups: int, name: str) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value (0 to ``groups`` - 1) of ``group``.

    Rows are fixed by a checkpoint and counted per partition; each partition then numbers its rows
    from where those before it end. Nothing is shuffled, however large a group is.
    """
    fixed = reliable_checkpoint(rows)
    counts = np.zeros((fixed.rdd.getNumPartitions() + 1, groups), np.int64)
    for r in fixed.groupBy(F.spark_partition_id().alias("p"), group).count().collect():
        counts[r.p + 1, r[group]] = r["count"]
    begins = counts.cumsum(axis=0)

    def work(batches):
        at = begins[TaskContext.get().partitionId()].copy()
        for batch in batches:
            which = batch.column(group).to_numpy(zero_copy_only=False)
            out = np.empty(len(which), np.int64)
            for g in np.unique(which):
                mine = np.flatnonzero(which == g)
                out[mine] = at[g] + np.arange(len(mine))
                at[g] += len(mine)
            yield batch.append_column(name, pa.array(out))
    schema = ", ".join(f"`{c}` {t}" for c, t in fixed.dtypes)
    return fixed.mapInArrow(work, f"{schema}, `{name}` long")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` within it.

    ``size`` is the UTF-8 length of the text plus 1; null texts count as empty. Equal texts share a
    shard, so shards are near equal in bytes unless one text's copies outweigh a shard. Repeated
    rows and ids each get a slot of their own; further columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key1"),
        F.xxhash64(text, F.lit(1)).alias("key2")), "sizes")
    groups = stored(rows.groupBy("key1", "key2").agg(F.sum("size").alias("bytes")), "groups")
    placed = rows.join(assign_shards(groups, shards), ["key1", "key2"])
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (placed.repartition(spread, "id", "key1").sortWithinPartitions("shard", "id", "key1")
              .select(F.col("id").alias(id_col), "size", "text_crc32", "shard"))
    return number_rows(placed, "shard", shards, "slot")
