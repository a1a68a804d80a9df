"""Exact top-k inner-product search with vector-approximation files.

Vectors are scaled to integers and stored in blocks beside an approximation of one byte for
each component: the cell that holds it. A block of queries first scans the cells, which bound
every inner product from above, and then reads exact vectors from the highest bound down
until no unread bound can reach the k-th best score. Each task keeps the best of all blocks
it has seen for a query block, so only k rows for each query and task are merged at the end.

Vectors that are null or hold null or non-finite components take no part. Shorter vectors
count as padded with zeros. Scores must fit 53 bits. A repeated row is a candidate of its
own, except to queries with its id. A repeated query row is searched once; query rows that share
an id but not the vector each get a ranking of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upshot.session import materialize

BLOCK, QUERY_BLOCK, SCALE = 2048, 256, 1024
READ = 64
BLOCKS = "ids binary, exact binary, cells binary, shift int"


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` vectors in a row: ids, exact integers, and cells of ``2 ** shift``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                rows = part.column("vector")
                width = np.diff(rows.offsets.to_numpy())
                exact = np.zeros((len(part), int(width.max(initial=0))), np.int64)
                exact[np.arange(exact.shape[1]) < width[:, None]] = rows.flatten().to_numpy()
                shift = max(3, int(np.abs(exact).max(initial=0)).bit_length() - 7)
                cells = (exact >> shift).astype(np.int8)
                ids = part.column("id").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "exact": [exact.tobytes()], "cells": [cells.tobytes()], "shift": pa.array([shift], pa.int32())})

    return vectors.mapInArrow(run, BLOCKS)


def _matrix(raw: bytes, kind: type, rows: int, width: int = 0) -> np.ndarray:
    found = np.frombuffer(raw, kind).reshape(rows, -1)
    return np.pad(found, ((0, 0), (0, max(0, width - found.shape[1])))) if width else found


def search_block(queries: np.ndarray, query_ids: np.ndarray, exact: np.ndarray, cells: np.ndarray, shift: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best rows of a block: positions of queries, ids of rows, scores."""
    side = float(1 << shift)
    bounds = side * (queries @ cells.T.astype(float)) + (side - 1) * np.maximum(queries, 0).sum(1)[:, None]
    found_query, found_id, found_score = [], [], []
    for i, query in enumerate(queries):
        order = np.argsort(-bounds[i], kind="stable")
        order = order[ids[order] != query_ids[i]]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), READ):
            if len(best) == k and bounds[i, order[at]] < best[-1]:
                break
            rows = order[at : at + READ]
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, exact[rows] @ query)
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found_query.append(np.full(len(best), i))
        found_id.append(best_ids)
        found_score.append(best)
    return np.concatenate(found_query), np.concatenate(found_id), np.concatenate(found_score)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id_col`` and ``score`` of each query's k best vectors.

    Scores are inner products of components scaled by 1024 and rounded down; ties go to the
    smaller id.
    """

    def integers(table: DataFrame) -> DataFrame:
        component = F.transform(F.col(vector_col), lambda x: x.cast("double"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        usable = table.select(F.col(id_col).alias("id"), component.alias("vector")).where(F.col("vector").isNotNull() & F.col("id").isNotNull() & sound)
        return usable.select("id", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector"))

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(_blocks(integers(vectors), BLOCK))
    asked = _blocks(integers(queries).distinct().repartition(max(1, parts // 8)), QUERY_BLOCK)
    asked = materialize(asked.select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"), F.col("exact").alias("queries")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, ...]] = {}
        ids_of: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                exact, wanted = _matrix(row["exact"], np.int64, len(ids)), _matrix(row["queries"], np.int64, len(query_ids))
                width = max(exact.shape[1], wanted.shape[1])
                exact, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))).astype(float) for x in (exact, wanted))
                cells = _matrix(row["cells"], np.int8, len(ids), width)
                found = search_block(wanted, query_ids, exact, cells, row["shift"], ids, k)
                if row["block"] in best:
                    found = tuple(np.concatenate(x) for x in zip(best[row["block"]], found, strict=True))
                    order = np.lexsort((found[1], -found[2], found[0]))
                    place = np.arange(len(order)) - np.searchsorted(found[0][order], found[0][order])
                    found = tuple(x[order[place < k]] for x in found)
                best[row["block"]], ids_of[row["block"]] = found, query_ids
        for block, (query, ids, scores) in best.items():
            yield pa.RecordBatch.from_pydict({"query": block * QUERY_BLOCK + query, "query_id": ids_of[block][query], "id": ids, "score": scores.astype(np.int64)})

    found = stored.crossJoin(asked).mapInArrow(run, "query bigint, query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
