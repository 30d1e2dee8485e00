"""Retrieval: chunking, exact and approximate k-nearest-neighbour joins, passages, context.

Nearest-neighbour search never materialises query x corpus pairs. A corpus that fits on every
executor is sent there. A larger one is divided into cells around centroids, and a query visits
only some of them: the exact search those that can hold a nearer vector than it has found so far,
the approximate search a measured number of the nearest. Both sides are packed into blocks of some
thousand vectors. Every query block meets every corpus block in one task each, which keeps only the
best rows per query, so vectors are shuffled once, when they are packed, however many the blocks are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import seeded_hash
from ..session import reliable_checkpoint, ship_package
from .joins import keep, small_side

CHUNK_SIZE = 300
TILE_ROWS = 4096
BROADCAST_CORPUS_BYTES = 100_000_000
PARTITION_BYTES = 48_000_000
QUERY_BATCH = 256
VISIT_BATCH = 4096
VECTOR_BATCH = 512
CELL_BATCH = 64
GUESS_BATCH = 2 ** 19
PAIR_BATCH = 2048


def chunk_documents(docs: DataFrame, size: int = CHUNK_SIZE, text: str = "text",
                    keep: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """Consecutive, non-overlapping ``size``-code-point chunks; null or empty text gives none."""
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{size}}}"), 0)
    return docs.select(*keep, F.posexplode(pieces).alias("chunk_no", "chunk")) \
        .withColumn("chunk_no", F.col("chunk_no").cast("int"))


def _tile_kernel(k: int, qkey: str, ckey: str, vec: str, q_extra: Sequence[str], c_extra: Sequence[str]):
    """Function of queries, corpus rows and their vectors (a matrix of doubles): exact top-k of every query.

    Besides its arguments it needs little memory, however large the corpus is.
    """
    out_cols = [qkey, *q_extra, ckey, *c_extra, "distance"]

    def kernel(qdf: pd.DataFrame, cdf: pd.DataFrame, C: np.ndarray) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return pd.DataFrame({c: [] for c in out_cols})
        cids = cdf[ckey].to_numpy()
        cc = np.einsum("ij,ij->i", C, C)
        kk = min(k, len(cids))
        m = min(len(cids), kk + 8)
        frames = []
        # Few at a time: each is compared with the whole corpus.
        step = max(min(QUERY_BATCH, GUESS_BATCH // len(cids)), 1)
        for start in range(0, len(qdf), step):
            part = qdf.iloc[start:start + step]
            Q = np.stack(part[vec].to_numpy()).astype(np.float64)
            qq = np.einsum("ij,ij->i", Q, Q)
            approx = qq[:, None] + cc[None, :] - 2.0 * (Q @ C.T)
            cand = np.argpartition(approx, m - 1, axis=1)[:, :m] if m < len(cids) else \
                np.tile(np.arange(len(cids)), (len(part), 1))
            diff = C[cand] - Q[:, None, :]
            exact = np.einsum("ijk,ijk->ij", diff, diff)
            tol = 1e-9 * (qq + cc.max()) + 1e-12
            rows_q, rows_c, rows_d = [], [], []
            for i in range(len(part)):
                d_i, c_i = exact[i], cand[i]
                order = np.lexsort((cids[c_i], d_i))[:kk]
                kth = d_i[order[-1]]
                if m < len(cids):
                    outside = np.ones(len(cids), dtype=bool)
                    outside[c_i] = False
                    if (approx[i, outside] <= kth + 2 * tol[i]).any():
                        # Near-ties outside the candidates: settle this query exactly.
                        c_i = np.flatnonzero(approx[i] <= kth + 2 * tol[i])
                        d_i = np.concatenate([((C[c_i[j:j + PAIR_BATCH]] - Q[i]) ** 2).sum(axis=1)
                                              for j in range(0, len(c_i), PAIR_BATCH)])
                        order = np.lexsort((cids[c_i], d_i))[:kk]
                rows_q.extend([start + i] * kk)
                rows_c.extend(c_i[order])
                rows_d.extend(d_i[order])
            sel_q = part.iloc[[r - start for r in rows_q]]
            sel_c = cdf.iloc[rows_c]
            frame = pd.DataFrame({qkey: sel_q[qkey].to_numpy()})
            for col in q_extra:
                frame[col] = sel_q[col].to_numpy()
            frame[ckey] = sel_c[ckey].to_numpy()
            for col in c_extra:
                frame[col] = sel_c[col].to_numpy()
            frame["distance"] = np.asarray(rows_d, dtype=np.float64)
            frames.append(frame)
        return pd.concat(frames, ignore_index=True)

    return kernel


def _field(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


@dataclass(frozen=True)
class SearchCorpus:
    """Corpus vectors prepared for any number of searches."""

    rows: DataFrame
    count: int
    shared: Broadcast | None  # the whole corpus, when it is small enough to lie on every executor
    cells: CorpusCells | None = None  # a larger one by cells ...
    blocks: DataFrame | None = None  # ... and packed


def prepare_corpus(corpus: DataFrame, ckey: str = "vec_id", vec: str = "embedding", c_extra: Sequence[str] = (),
                   max_bytes: int = BROADCAST_CORPUS_BYTES, n_cells: int | None = None, tile_rows: int = TILE_ROWS,
                   seed: int = 42, refine_steps: int = 2) -> SearchCorpus:
    """Measure a corpus and send it to all executors if its vectors take at most ``max_bytes``.

    A larger one is divided into ``n_cells`` cells (by default the square root of its size) and
    packed into blocks of at most ``tile_rows`` vectors, which are stored once for all searches.
    """
    rows = corpus.select(ckey, *c_extra, vec)
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size(vec)), F.lit(0)).alias("dim")).first()
    if not size.n:
        return SearchCorpus(rows, 0, None)
    if size.n * size.dim * 8 <= max_bytes:
        table = rows.toArrow()
        # One matrix of doubles, as the search needs it: no task makes a copy of its own.
        vectors = table[vec].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), size.dim)
        local = table.drop_columns([vec]).to_pandas(), vectors.astype(np.float64)
        return SearchCorpus(rows, size.n, corpus.sparkSession.sparkContext.broadcast(local))
    ship_package(corpus.sparkSession)
    rows = reliable_checkpoint(rows)
    cells = CorpusCells.around(rows, pick_centroids(rows, n_cells or math.ceil(math.sqrt(size.n)), ckey, vec, seed, refine_steps), vec)
    # A task holds one of these partitions in memory.
    placed = (cells.members.repartitionByRange(math.ceil(size.n * size.dim * 8 / PARTITION_BYTES), "_cell", ckey)
              .sortWithinPartitions("_cell"))
    return SearchCorpus(rows, size.n, None, cells, _pack(placed, (ckey, *c_extra, "_cell"), vec, tile_rows, "_c"))


def _pack(rows: DataFrame, columns: Sequence[str], vec: str, size: int, side: str) -> DataFrame:
    """Stored blocks of at most ``size`` rows: an array per column, all vectors as bytes, and a block number.

    Their names begin with ``side``.
    """
    names = [f"{side}_{c}" for c in columns]

    def run(batches):
        for batch in batches:
            even = math.ceil(batch.num_rows / max(math.ceil(batch.num_rows / size), 1))
            for start in range(0, batch.num_rows, even or 1):
                part = batch.slice(start, even)
                arrays = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in columns]
                vectors = part.column(vec).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([vectors.tobytes()], pa.binary())], [*names, f"{side}vec"])
    schema = T.StructType([*[T.StructField(n, T.ArrayType(rows.schema[c].dataType)) for n, c in zip(names, columns)],
                           T.StructField(f"{side}vec", T.BinaryType())])
    return reliable_checkpoint(rows.select(*columns, vec).mapInArrow(run, schema)
                               .withColumn(f"{side}no", F.monotonically_increasing_id()))


def _broadcast_topk(queries: DataFrame, corpus: SearchCorpus, k: int, qkey: str, ckey: str, vec: str,
                    q_extra: Sequence[str], c_extra: Sequence[str]) -> DataFrame:
    """Exact top-k against a small corpus that lies on every executor (no shuffle, no merge)."""
    shared = corpus.shared
    kernel = _tile_kernel(k, qkey, ckey, vec, q_extra, c_extra)
    schema = T.StructType([_field(queries, qkey), *[_field(queries, c) for c in q_extra],
                           _field(corpus.rows, ckey), *[_field(corpus.rows, c) for c in c_extra],
                           T.StructField("distance", T.DoubleType()), T.StructField("rank", T.IntegerType())])

    def run(batches):
        corpus_pdf, vectors = shared.value
        for qdf in batches:
            if qdf.empty:
                continue
            out = kernel(qdf, corpus_pdf, vectors)
            out["rank"] = out.groupby(qkey, sort=False).cumcount().astype("int32") + 1
            yield out

    return (queries.select(qkey, *q_extra, vec).mapInPandas(run, schema)
            .select(qkey, *q_extra, "rank", ckey, *c_extra, "distance"))


def _merge_topk(cands: DataFrame, k: int, qkey: str, ckey: str) -> DataFrame:
    w = Window.partitionBy(qkey).orderBy("distance", ckey)
    return cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def knn_join(queries: DataFrame, corpus: DataFrame | SearchCorpus, k: int = 3, qkey: str = "query_vec_id",
             ckey: str = "vec_id", vec: str = "embedding", q_extra: Sequence[str] = (),
             c_extra: Sequence[str] = (), tile_rows: int = TILE_ROWS) -> DataFrame:
    """Exact k nearest corpus vectors per query by squared L2 distance (double precision).

    Nearest first, ranks 1..k, ties broken by the smaller corpus key; fewer than k only
    when the corpus is smaller. ``tile_rows`` is the largest number of vectors in a block.
    Both sides must be unique on their keys. Callers that search
    the same corpus again and again pass what :func:`prepare_corpus` made of it.
    """
    ship_package(queries.sparkSession)
    ready = corpus if isinstance(corpus, SearchCorpus) else prepare_corpus(corpus, ckey, vec, c_extra, tile_rows=tile_rows)
    if ready.shared is not None:
        return keep(_broadcast_topk(queries, ready, k, qkey, ckey, vec, q_extra, c_extra))
    # The hits are small (k per query) and feed several joins and size checks: keep them.
    return keep(_search_blocks(queries, ready, k, qkey, ckey, vec, q_extra, c_extra, tile_rows))


def _search_blocks(queries: DataFrame, corpus: SearchCorpus, k: int, qkey: str, ckey: str, vec: str, q_extra: Sequence[str],
                   c_extra: Sequence[str], tile_rows: int, n_probe: int | None = None) -> DataFrame:
    """Top-k of every query over the packed corpus, or over its ``n_probe`` nearest cells."""
    q_columns, c_columns = (qkey, *q_extra), (ckey, *c_extra)
    schema = T.StructType([*[queries.schema[c] for c in q_columns], *[corpus.rows.schema[c] for c in c_columns],
                           T.StructField("distance", T.DoubleType())])
    spark = queries.sparkSession
    if not corpus.count:
        best = spark.createDataFrame([], schema)
    else:
        sc, parts = spark.sparkContext, corpus.blocks.rdd.getNumPartitions()
        # A little room, as hashing does not fill all partitions alike: each should make one block.
        tasks = max(math.ceil(queries.count() / (0.9 * tile_rows)), math.ceil(sc.defaultParallelism / parts))
        blocks = _pack(queries.repartition(tasks, qkey), q_columns, vec, tile_rows, "_q")
        cells = sc.broadcast((corpus.cells.centroids, corpus.cells.sizes, corpus.cells.inner, corpus.cells.outer))
        types = [np.float32 if df.schema[vec].dataType.elementType == T.FloatType() else np.float64 for df in (queries, corpus.rows)]
        # The hint gives a task one partition of either side; a broadcast would give it all blocks of one.
        best = blocks.hint("shuffle_replicate_nl").crossJoin(corpus.blocks).mapInArrow(
            _block_kernel(cells, k, n_probe, q_columns, c_columns, types), schema)
    return _merge_topk(best, k, qkey, ckey).select(qkey, *q_extra, "rank", ckey, *c_extra, "distance")


def _block_kernel(shared: Broadcast, k: int, n_probe: int | None, q_columns: Sequence[str], c_columns: Sequence[str],
                  types: Sequence[type]):
    """mapInArrow function: the ``k`` best corpus rows per query over all pairs of blocks of a task."""
    def run(batches):
        cells, found, known, corpus, seen = shared.value, {}, {}, [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                def value(name):
                    return batch.column(name)[row]
                dim = cells[0].shape[1]
                Q, C = (np.frombuffer(value(f"{side}vec").as_buffer(), dtype=t).reshape(-1, dim) for side, t in zip(("_q", "_c"), types))
                q_no, c_no = value("_qno").as_py(), value("_cno").as_py()
                if q_no not in found:
                    found[q_no] = Nearest(Q, cells, k, n_probe), [_own(value(f"_q_{c}").values) for c in q_columns]
                if c_no not in known:
                    known[c_no] = seen, len(corpus)
                    corpus.append([_own(value(f"_c_{c}").values) for c in c_columns])
                    seen += len(C)
                cell = value("_c__cell").values.to_numpy()
                offset, number = known[c_no]
                found[q_no][0].compare(Q, C, corpus[number][0].to_numpy(zero_copy_only=False), cell, offset)
        columns = [pa.concat_arrays(parts) for parts in zip(*corpus)]
        for best, queries in found.values():
            query, place = np.nonzero(best.place >= 0)
            at = best.place[query, place]
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(query)) for c in queries], *[c.take(pa.array(at)) for c in columns],
                                              pa.array(best.distance[query, place])],
                                             [*q_columns, *c_columns, "distance"])
    return run


def _own(values: pa.Array) -> pa.Array:
    """A copy that does not hold on to the batch it came in."""
    return values.take(pa.array(np.arange(len(values))))


class Nearest:
    """The ``k`` nearest vectors found so far for each query of a block: distance, key and place in the corpus."""

    def __init__(self, Q: np.ndarray, cells: tuple, k: int, n_probe: int | None):
        self.centroids, self.sizes, self.inner, self.outer = cells
        self.distance = np.full((len(Q), k), np.inf)
        self.place = np.full((len(Q), k), -1)
        self.key = None
        self.norm = np.einsum("ij,ij->i", Q, Q, dtype=np.float64)
        self.reach = np.full(len(Q), np.finfo(np.float64).max)
        self.chosen = None if n_probe is None else np.empty((len(Q), len(self.centroids)), dtype=bool)
        for i in range(0, len(Q), VECTOR_BATCH):
            part = slice(i, i + VECTOR_BATCH)
            apart = _distances(Q[part], self.centroids)
            if n_probe is None:
                # All members of a cell lie within its outer distance, so one with k members bounds the k-th distance.
                self.reach[part] = np.where(self.sizes >= k, (apart + self.outer) ** 2 * (1 + 1e-6) + 1e-6, np.inf).min(axis=1)
            else:
                self.chosen[part] = _first_cells(apart, self.sizes, k, n_probe)

    def compare(self, Q: np.ndarray, C: np.ndarray, keys: np.ndarray, cell: np.ndarray, offset: int) -> None:
        """Take in a block of corpus vectors, sorted by cell."""
        if self.key is None:
            self.key = np.full(self.distance.shape, keys[0], dtype=keys.dtype)
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        norms = np.einsum("ij,ij->i", C, C, dtype=np.float64)
        ends = np.r_[starts[1:], len(cell)]
        for i in range(0, len(starts), CELL_BATCH):
            some = cell[starts[i:i + CELL_BATCH]]
            gap = None if self.chosen is not None else _shell_gap(
                _distances(Q, self.centroids[some]), self.inner[some], self.outer[some])
            for n, (a, b) in enumerate(zip(starts[i:i + CELL_BATCH], ends[i:i + CELL_BATCH])):
                visitors = np.flatnonzero(self.chosen[:, some[n]] if gap is None else gap[:, n] ** 2 <= self.reach)
                # Few at a time: each is compared with all members.
                step = max(GUESS_BATCH // (b - a), 1)
                for j in range(0, len(visitors), step):
                    self._visit(Q, C, visitors[j:j + step], a, b, norms[a:b], keys, offset)

    def _visit(self, Q: np.ndarray, C: np.ndarray, visitors: np.ndarray, a: int, b: int, norms: np.ndarray, keys: np.ndarray,
               offset: int) -> None:
        guess = self.norm[visitors, None] + norms[None, :] - 2 * (Q[visitors] @ C[a:b].T)
        # So much can rounding change a guess; whatever may belong to the best is then compared in full precision.
        slack = 2 * Q.shape[1] * np.finfo(guess.dtype if Q.dtype == C.dtype == np.float64 else np.float32).eps \
            * (self.norm[visitors] + norms.max())
        limit = self.reach[visitors]
        k = self.distance.shape[1]
        if b - a >= k and np.isinf(self.distance[visitors, -1]).any():
            limit = np.minimum(limit, np.partition(guess, k - 1, axis=1)[:, k - 1] + slack)
        query, member = np.divmod(np.flatnonzero(guess <= (limit + slack)[:, None]), b - a)
        for i in range(0, len(query), PAIR_BATCH):
            self._add(Q, C, visitors[query[i:i + PAIR_BATCH]], a + member[i:i + PAIR_BATCH], keys, offset)

    def _add(self, Q: np.ndarray, C: np.ndarray, query: np.ndarray, member: np.ndarray, keys: np.ndarray, offset: int) -> None:
        diff = C[member].astype(np.float64)
        diff -= Q[query]
        touched, k = np.unique(query), self.distance.shape[1]
        owner = np.r_[np.repeat(touched, k), query]
        columns = [np.concatenate([old[touched].ravel(), new]) for old, new in (
            (self.distance, np.einsum("ij,ij->i", diff, diff)), (self.key, keys[member]), (self.place, offset + member))]
        order = np.lexsort((columns[1], columns[0], owner))
        first = np.searchsorted(owner[order], touched)
        best = order[first[:, None] + np.arange(k)]
        self.distance[touched], self.key[touched], self.place[touched] = (c[best] for c in columns)
        self.reach[touched] = np.minimum(self.reach[touched], self.distance[touched, -1])


def _shell_gap(apart: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """How near the members of each cell can be to a query; a little less, as rounding must not hide a neighbour."""
    return np.maximum(np.maximum(apart - outer, inner - apart) - 1e-6 * (1 + apart), 0)


def _first_cells(apart: np.ndarray, sizes: np.ndarray, k: int, n: int = 0) -> np.ndarray:
    """Marks the ``n`` nearest cells of each query, and as many more as it takes to hold ``k`` vectors."""
    order = np.argsort(apart, axis=1, kind="stable")
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    chosen = np.empty(apart.shape, dtype=bool)
    np.put_along_axis(chosen, order, (before < k) | (np.arange(apart.shape[1]) < n), axis=1)
    return chosen


@dataclass(frozen=True)
class CorpusCells:
    """Corpus vectors by nearest centroid (``_cell``), with the size and the shell of every cell.

    All members of a cell lie between ``inner`` and ``outer`` from its centroid.
    """

    members: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def around(cls, corpus: DataFrame, centroids: np.ndarray, vec: str) -> CorpusCells:
        shared = corpus.sparkSession.sparkContext.broadcast(centroids)

        def place(batches):
            for batch in batches:
                cell, near = np.zeros(batch.num_rows, dtype=np.int32), np.zeros(batch.num_rows)
                for start, X in _matrices(batch.column(vec)):
                    apart = _distances(X, shared.value)
                    cell[start:start + len(X)], near[start:start + len(X)] = apart.argmin(axis=1), apart.min(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(near)], [*batch.schema.names, "_cell", "_apart"])
        members = reliable_checkpoint(corpus.mapInArrow(place, T.StructType(
            [*corpus.schema.fields, T.StructField("_cell", T.IntegerType()), T.StructField("_apart", T.DoubleType())])))
        sizes, inner, outer = (np.zeros(len(centroids)) for _ in range(3))
        for r in members.groupBy("_cell").agg(F.count("*").alias("n"), F.min("_apart").alias("a"), F.max("_apart").alias("b")).collect():
            sizes[r["_cell"]], inner[r["_cell"]], outer[r["_cell"]] = r["n"], r["a"], r["b"]
        return cls(members.drop("_apart"), centroids, sizes, inner, outer)

    def visits(self, queries: DataFrame, vec: str, k: int, reach: str | None = None) -> DataFrame:
        """One row per query and ``_cell`` to visit.

        Without ``reach`` these are the nearest cells that together hold ``k`` vectors. With it (a column
        of squared distances) they are all others whose shell comes that close to the query.
        """
        shared = queries.sparkSession.sparkContext.broadcast((self.centroids, self.sizes, self.inner, self.outer))

        def choose(batches):
            centroids, sizes, inner, outer = shared.value
            for pdf in batches:
                apart = _distances(pdf[vec], centroids)
                chosen = _first_cells(apart, sizes, k)
                if reach:
                    chosen = ~chosen & (_shell_gap(apart, inner, outer) <= np.sqrt(pdf[reach].to_numpy())[:, None])
                row, cell = np.nonzero(chosen & (sizes > 0))
                # Few rows at a time: each repeats its query's vector.
                for i in range(0, len(row), VISIT_BATCH):
                    yield pdf.iloc[row[i:i + VISIT_BATCH]].assign(_cell=cell[i:i + VISIT_BATCH].astype(np.int32))
        return queries.mapInPandas(choose, T.StructType([*queries.schema.fields, T.StructField("_cell", T.IntegerType())]))


def _matrices(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """A column of vectors as small matrices, each with the number of its first row."""
    for start in range(0, len(vectors), VECTOR_BATCH):
        part = vectors.slice(start, VECTOR_BATCH)
        yield start, part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _distances(vectors: pd.Series | np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Distance of every vector to every centroid."""
    found = np.zeros((len(vectors), len(centroids)))
    for i in range(0, len(vectors), VECTOR_BATCH):
        part = vectors[i:i + VECTOR_BATCH]
        X = (part if isinstance(part, np.ndarray) else np.stack(part.to_numpy())).astype(np.float64)
        found[i:i + VECTOR_BATCH] = np.sqrt(np.maximum(
            (X * X).sum(1)[:, None] + (centroids * centroids).sum(1)[None, :] - 2.0 * X @ centroids.T, 0))
    return found


def _nearest_cells(shared, vec: str, n: int, out: str):
    """mapInPandas function adding the ``n`` nearest centroid numbers of each vector."""
    def assign(batches):
        centroids = shared.value
        for pdf in batches:
            res = pdf.copy()
            if pdf.empty:
                res[out] = pd.Series([], dtype=object)
                yield res
                continue
            X = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            d = (X * X).sum(1)[:, None] + (centroids * centroids).sum(1)[None, :] - 2.0 * X @ centroids.T
            idx = np.argsort(d, axis=1)[:, :min(n, len(centroids))]
            res[out] = [row.astype(np.int32).tolist() for row in idx]
            yield res
    return assign


def _with_cells(df: DataFrame, shared, vec: str, n: int) -> DataFrame:
    schema = T.StructType([*df.schema.fields, T.StructField("_cells", T.ArrayType(T.IntegerType()))])
    return df.mapInPandas(_nearest_cells(shared, vec, n, "_cells"), schema)


def _partial_sums(shared, vec: str):
    """mapInArrow function: per partition, vector sums and counts per nearest centroid."""
    def run(batches):
        centroids = shared.value
        dim = centroids.shape[1]
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), dtype=np.int64)
        cc = (centroids * centroids).sum(1)
        for batch in batches:
            for _, X in _matrices(batch.column(vec)):
                if X.shape[1] != dim:
                    continue
                X = X.astype(np.float64)
                nearest = np.argmin(cc[None, :] - 2.0 * X @ centroids.T, axis=1)
                np.add.at(sums, nearest, X)
                counts += np.bincount(nearest, minlength=len(centroids))
        used = np.nonzero(counts)[0]
        if len(used):
            starts = pa.array(np.arange(len(used) + 1, dtype=np.int32) * dim, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]),
                                              pa.ListArray.from_arrays(starts, pa.array(sums[used].ravel()))], ["cell", "n", "s"])
    return run


def _combine_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack(pdf["s"].to_numpy()), axis=0)
    return pd.DataFrame({"cell": [pdf["cell"].iloc[0]], "n": [int(pdf["n"].sum())], "s": [total.tolist()]})


def refine_centroids(corpus: DataFrame, centroids: np.ndarray, vec: str = "embedding", steps: int = 2) -> np.ndarray:
    """Lloyd (k-means) steps over the corpus; empty cells keep their centroid.

    Each step is one pass: partial sums per partition, combined per cell (at most one row
    per partition and cell), so only ``cells x dim`` numbers reach the driver.
    """
    schema = "cell int, n long, s array<double>"
    sc = corpus.sparkSession.sparkContext
    for _ in range(steps):
        shared = sc.broadcast(centroids)
        partial = corpus.select(vec).mapInArrow(_partial_sums(shared, vec), schema)
        rows = partial.groupBy("cell").applyInPandas(_combine_sums, schema).collect()
        shared.unpersist()
        updated = centroids.copy()
        for r in rows:
            if r["n"] > 0:
                updated[r["cell"]] = np.asarray(r["s"], dtype=np.float64) / r["n"]
        centroids = updated
    return centroids


def pick_centroids(corpus: DataFrame, cells: int, ckey: str = "vec_id", vec: str = "embedding",
                   seed: int = 42, refine_steps: int = 2) -> np.ndarray:
    """Centroids of ``cells`` cells: corpus vectors picked by seeded hash, then improved by k-means."""
    picked = (corpus.select(ckey, vec).withColumn("_o", seeded_hash(F.col(ckey), "centroid", seed))
              .orderBy("_o", ckey).limit(cells).collect())
    return refine_centroids(corpus, np.stack([np.asarray(r[vec], dtype=np.float64) for r in picked]), vec, refine_steps)


def probes_for_recall(queries: DataFrame, corpus: DataFrame | SearchCorpus, centroids: np.ndarray, k: int = 3,
                      recall: float = 0.95, qkey: str = "query_vec_id", ckey: str = "vec_id",
                      vec: str = "embedding", sample: int = 256, seed: int = 42) -> int:
    """How many of its nearest cells a query must visit to find ``recall`` of its true neighbours.

    Measured on ``sample`` queries, which are also answered by the exact join: for each true
    neighbour, the position of its cell among the query's nearest cells.
    """
    ship_package(queries.sparkSession)
    rows = corpus.rows if isinstance(corpus, SearchCorpus) else corpus
    shared = rows.sparkSession.sparkContext.broadcast(centroids)
    some = reliable_checkpoint(queries.select(qkey, vec).withColumn("_o", seeded_hash(F.col(qkey), "recall", seed))
                               .orderBy("_o", qkey).limit(sample).select(qkey, vec))
    true = knn_join(some, corpus, k, qkey, ckey, vec).select(qkey, ckey)
    found = rows.select(ckey, vec).join(F.broadcast(true.select(ckey).distinct()), ckey)
    cell = _with_cells(found, shared, vec, 1).select(ckey, F.col("_cells")[0].alias("_cell"))
    order = _with_cells(some, shared, vec, len(centroids)).select(qkey, "_cells")
    depth = sorted(r[0] for r in true.join(cell, ckey).join(order, qkey)
                   .select(F.array_position("_cells", F.col("_cell"))).collect())
    return int(depth[min(len(depth), math.ceil(recall * len(depth))) - 1]) if depth else 1


def approx_knn_join(queries: DataFrame, corpus: DataFrame, k: int = 3, qkey: str = "query_vec_id",
                    ckey: str = "vec_id", vec: str = "embedding", q_extra: Sequence[str] = (),
                    c_extra: Sequence[str] = (), n_cells: int | None = None, n_probe: int | None = None,
                    recall: float = 0.95, tile_rows: int = TILE_ROWS, seed: int = 42, refine_steps: int = 2,
                    max_bytes: int = BROADCAST_CORPUS_BYTES) -> DataFrame:
    """Approximate k-NN for large corpora; distances of returned pairs are exact.

    Each corpus vector belongs to the nearest of ``n_cells`` centroids (by default the square
    root of the corpus size); a query visits its ``n_probe`` nearest cells, by default as many
    as reach ``recall`` on some queries (:func:`probes_for_recall`), and more if these hold fewer
    than ``k`` vectors. A corpus of at most ``max_bytes`` is answered by the exact search, which
    is faster there.
    """
    ship_package(queries.sparkSession)
    ready = prepare_corpus(corpus, ckey, vec, c_extra, max_bytes, n_cells, tile_rows, seed, refine_steps)
    if ready.shared is not None or ready.count == 0:
        return knn_join(queries, ready, k, qkey, ckey, vec, q_extra, c_extra, tile_rows)
    n_probe = n_probe or probes_for_recall(queries, ready, ready.cells.centroids, k, recall, qkey, ckey, vec, seed=seed)
    return keep(_search_blocks(queries, ready, k, qkey, ckey, vec, q_extra, c_extra, tile_rows, n_probe))


def attach_passages(hits: DataFrame, chunks: DataFrame, doc: str = "doc_id", chunk_no: str = "chunk_no") -> DataFrame:
    """Resolve hits to chunk text and source by (doc_id, chunk_no); unresolved hits drop out.

    ``chunks`` holds stored chunk rows (doc_id, chunk_no, source, chunk). Only the chunks that
    hits point to are read: the distinct hit keys are measured and broadcast when small.
    """
    wanted = small_side(hits.select(doc, chunk_no).distinct())
    needed = chunks.select(doc, chunk_no, "source", "chunk").join(wanted, [doc, chunk_no], "left_semi")
    return hits.join(needed.filter(F.length("chunk") > 0), [doc, chunk_no], "inner")


def slice_passages(hits: DataFrame, docs: DataFrame, size: int = CHUNK_SIZE, doc: str = "doc_id",
                   chunk_no: str = "chunk_no", source: str = "source", text: str = "text") -> DataFrame:
    """Resolve hits straight from whole documents: chunk = code points [size*no, size*no + size).

    Each chunk that hits point to is cut once, and only the short chunks are joined to the hits,
    however many hits share a document. Hits whose document is missing, has no text or whose
    slice is empty drop out.
    """
    wanted = small_side(hits.select(doc, chunk_no).distinct().groupBy(doc).agg(F.collect_list(chunk_no).alias("_nos")))
    pieces = F.transform("_nos", lambda no: F.struct(
        no.alias(chunk_no), F.substring(F.col(text), no * F.lit(size) + F.lit(1), F.lit(size)).alias("chunk")))
    chunks = (docs.select(doc, F.col(source).alias("source"), text).join(wanted, doc)
              .select(doc, "source", F.inline(pieces)).filter(F.length("chunk") > 0))
    return hits.join(small_side(chunks, 100_000), [doc, chunk_no])


def dedupe_hits(hits: DataFrame, qkey: str = "query_vec_id") -> DataFrame:
    """Per query keep the best-ranked copy of identical chunk text; ranks keep gaps."""
    w = Window.partitionBy(qkey, "chunk").orderBy("rank")
    return hits.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def assemble_context(hits: DataFrame, queries: DataFrame, qkey: str = "query_vec_id") -> DataFrame:
    """One context per query: '[Source: s]' LF chunk blocks in rank order, joined by a blank line.

    ``sources`` lists the distinct sources in it, best hit first. Queries without hits get ''
    and no sources.
    """
    block = F.concat(F.lit("[Source: "), F.col("source"), F.lit("]\n"), F.col("chunk"))
    found = (hits.groupBy(qkey)
             .agg(F.array_sort(F.collect_list(F.struct("rank", block.alias("block"), "source"))).alias("_b"))
             .select(qkey, F.array_join("_b.block", "\n\n").alias("context"),
                     F.array_distinct("_b.source").alias("sources")))
    return (queries.join(found, qkey, "left")
            .withColumn("context", F.coalesce(F.col("context"), F.lit("")))
            .withColumn("sources", F.coalesce("sources", F.array().cast("array<string>"))))
