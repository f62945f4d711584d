"""Nearest neighbours by inner product with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.sampling import sampled


def _centroids(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from a fixed pseudo-random start; empty clusters keep their place."""
    centers = rows[np.random.default_rng(5).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        nearest = np.argmin((centers**2).sum(1) - 2 * rows @ centers.T, 1)
        counts = np.bincount(nearest, minlength=len(centers))
        order = np.argsort(nearest, kind="stable")
        held = counts > 0
        centers[held] = np.add.reduceat(rows[order], (np.cumsum(counts) - counts)[held]) / counts[held, None]
    return centers


class MultiIndex:
    """Centroids of both halves of the vectors and how many vectors each pair of them holds."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.halves = (first, second)
        self.counts = np.zeros((len(first), len(second)), np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the centroid pair nearest to each vector."""
        cut = self.halves[0].shape[1]
        a, b = (
            np.argmin((h**2).sum(1) - 2 * v @ h.T, 1)
            for h, v in zip(self.halves, (vectors[:, :cut], vectors[:, cut:]))
        )
        return a * len(self.halves[1]) + b

    def traverse(self, query: np.ndarray, wanted: int) -> list[int]:
        """Cells in order of summed distance to the halves of ``query``, until they hold ``wanted`` vectors."""
        cut = self.halves[0].shape[1]
        far = [((h - q) ** 2).sum(1) for h, q in zip(self.halves, (query[:cut], query[cut:]))]
        order = [np.argsort(x, kind="stable") for x in far]
        a, b = (x[o].tolist() for x, o in zip(far, order))
        heap, seen, cells, found = [(a[0] + b[0], 0, 0)], {(0, 0)}, [], 0
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            count = int(self.counts[order[0][i], order[1][j]])
            if count:
                cells.append(int(order[0][i]) * len(b) + int(order[1][j]))
                found += count
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(a) and y < len(b) and (x, y) not in seen:
                    seen.add((x, y))
                    heapq.heappush(heap, (a[x] + b[y], x, y))
        return cells


def usable(vectors: DataFrame, size: int) -> DataFrame:
    """Rows whose embedding has ``size`` finite components, not all zero."""
    e = F.col("embedding")
    good = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(e, lambda x: x != 0)
    return vectors.where(e.isNotNull() & (F.size(e) == size)).where(good & some)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    size: int = 64,
    centroids: int = 32,
    share: float = 0.55,
    sample_rows: int = 20_000,
    block: int = 10_000,
) -> DataFrame:
    """The ``k`` vectors of largest inner product found for every query.

    ``vectors`` and ``queries`` hold vec_id and embedding; a query never finds its
    own vec_id.  Returns query_id, rank (from 1; ties to the smaller vec_id),
    vec_id and score, computed in double precision on the original vectors.
    Vectors that are null, of another size, all zero or hold a null or non-finite
    component take no part, and a query without candidates gives no row.

    Centroids come from about ``sample_rows`` vectors; every vector is indexed.  A
    query visits the cells nearest to it until they hold ``share`` of all vectors
    (at least 50 ``k``), which sets recall.  Vectors and queries meet in blocks of
    about ``block`` dealt by id, and a block sends on only the best ``k`` of each
    query, so a crowded cell is no crowded task.
    """
    rows = usable(vectors, size).select("vec_id", "embedding")
    queries = usable(queries, size).select("vec_id", "embedding")
    total = rows.count()
    fitted = sampled(rows, "vec_id", sample_rows).select("embedding").toArrow()
    if not fitted.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    # Large inner product means small distance once vectors have equal length.
    sample = _unit(_matrix(fitted["embedding"].combine_chunks(), size))
    index = MultiIndex(*(_centroids(h, centroids) for h in (sample[:, : size // 2], sample[:, size // 2 :])))
    wanted = max(50 * k, int(share * total))

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_unit(_matrix(batch["embedding"], size))).astype(np.int32)
            columns = [batch["vec_id"], batch["embedding"], pa.array(cells)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "cell"])

    indexed = rows.mapInArrow(celled, "vec_id bigint, embedding array<float>, cell int")
    for row in indexed.groupBy("cell").count().collect():
        index.counts[divmod(row["cell"], len(index.halves[1]))] = row["count"]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = np.zeros((len(batch), index.counts.size), bool)
            for row, query in zip(visited, _unit(_matrix(batch["embedding"], size))):
                row[index.traverse(query, wanted)] = True
            columns = [batch["vec_id"], batch["embedding"], pa.array([np.packbits(x).tobytes() for x in visited])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "visited"])

    def best(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        found = found.sort_values("cell")
        held = np.array(found["embedding"].tolist(), np.float64).reshape(-1, size)
        ids, cells = found["vec_id"].to_numpy(), found["cell"].to_numpy()
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        for i in range(0, len(asked) if len(found) else 0, 500):
            some = asked.iloc[i : i + 500]
            vectors = np.array(some["embedding"].tolist(), np.float64)
            visited = np.array([np.unpackbits(np.frombuffer(v, np.uint8)) for v in some["visited"]], bool)
            near = np.full((len(some), len(held)), -np.inf)
            for start, stop in zip(starts, [*starts[1:], len(held)]):
                visitors = np.flatnonzero(visited[:, cells[start]])  # only these are scored against the cell
                near[visitors, start:stop] = vectors[visitors] @ held[start:stop].T
            for query_id, vector, scores in zip(some["vec_id"], vectors, near):
                places = np.flatnonzero((scores > -np.inf) & (ids != query_id))
                if len(places) > k:
                    least = np.partition(scores[places], -k)[-k]
                    places = places[scores[places] >= least - 1e-9 * abs(least)]
                # Summed row by row, so that equal vectors get equal scores.
                exact = (held[places] * vector).sum(1)
                order = np.lexsort((ids[places], -exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[places][order], "score": exact[order]}))
        return pd.concat(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def blocks(rows: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        """``rows`` dealt into ``n`` blocks, each copied for every block of the other side."""
        dealt = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1))))

    asked = queries.mapInArrow(routed, "vec_id bigint, embedding array<float>, visited binary")
    n_rows, n_queries = -(-total // block), max(1, -(-queries.count() // block))
    left = blocks(indexed, "row_block", n_rows, "query_block", n_queries).groupBy("row_block", "query_block")
    right = blocks(asked, "query_block", n_queries, "row_block", n_rows).groupBy("row_block", "query_block")
    found = left.cogroup(right).applyInPandas(best, "query_id bigint, vec_id bigint, score double")
    ranked = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.select("query_id", ranked.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
