"""Exact top-k search by inner product with a threshold algorithm.

Inside a block of candidates every dimension has a list of the rows sorted by
that component. The lists are read from both ends at once, and rows are scored
in the order in which they first turn up. What no list has shown yet cannot
score more than the lists' current values allow together; a query is done once
that bound falls below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.vectors import is_finite, matrix

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048
QUERIES_AT_A_TIME = 256


def top_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``queries`` and ``rows`` with the score, for each query's ``k`` best rows.

    All vectors hold whole numbers. ``ids`` must rise; equal scores go to the
    smaller id, and a row with the query's own id is left out.
    """
    n, width = rows.shape
    lists = np.argsort(rows, axis=0, kind="stable")
    place = np.empty_like(lists)
    np.put_along_axis(place, lists, np.arange(n)[:, None], axis=0)
    first_seen = np.minimum(place, n - 1 - place).min(axis=1, initial=n)
    in_order = np.argsort(first_seen, kind="stable")
    low, high = np.take_along_axis(rows, lists, axis=0), np.take_along_axis(rows, lists[::-1], axis=0)
    kept_scores = np.full((len(queries), 0), 0, np.int64)
    kept_rows = np.full((len(queries), 0), 0, np.int64)
    active, results = np.arange(len(queries)), []
    done, depth = 0, 16
    while len(active):
        upto = int(np.searchsorted(first_seen[in_order], min(depth, n)))
        some = in_order[done:upto]
        scores = np.rint(queries[active] @ rows[some].T).astype(np.int64)
        scores[query_ids[active][:, None] == ids[some]] = np.iinfo(np.int64).min
        kept_scores = np.concatenate([kept_scores, scores], axis=1)
        kept_rows = np.concatenate([kept_rows, np.broadcast_to(some, scores.shape)], axis=1)
        if kept_scores.shape[1] > k:
            best = np.lexsort((kept_rows, -np.maximum(kept_scores, -np.iinfo(np.int64).max)), axis=1)[:, :k]
            kept_scores, kept_rows = np.take_along_axis(kept_scores, best, 1), np.take_along_axis(kept_rows, best, 1)
        done = upto
        if done < n:
            bound = np.maximum(queries[active], 0) @ high[min(depth, n) - 1] + np.minimum(queries[active], 0) @ low[min(depth, n) - 1]
            finished = (bound < kept_scores.min(axis=1, initial=np.iinfo(np.int64).max)) & (kept_scores.shape[1] >= k)
        else:
            finished = np.ones(len(active), bool)
        real = kept_scores[finished] > np.iinfo(np.int64).min
        results.append((np.repeat(active[finished], real.sum(axis=1)), kept_rows[finished][real], kept_scores[finished][real]))
        active, kept_scores, kept_rows = active[~finished], kept_scores[~finished], kept_rows[~finished]
        depth *= 4
    return tuple(np.concatenate(column) for column in zip(*results)) if results else (np.zeros(0, np.int64),) * 3


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    Reads ``vec_id`` and ``embedding``; each component x counts as
    floor(scale * x). Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id, and a query never finds itself. Null vectors and
    those with null or non-finite components take no part; a shorter vector
    counts as zero where it has no component. Repeated rows count once; of
    different vectors with one id, the smallest does. Queries and candidates meet in
    blocks of bounded size, and only each block's best rows are merged.
    """
    sound = vectors.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    asks = F.bool_or(F.coalesce(is_query, F.lit(False))).alias("asks")
    rows = sound.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"), asks)
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-count // CANDIDATE_BLOCK)), max(1, -(-asked // QUERY_BLOCK))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("vec_id", "embedding", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("vec_id", "embedding", dealt(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def search(asking: pa.Table, offered: pa.Table) -> pa.Table:
        offered = offered.sort_by("vec_id")
        wanted, found = matrix(asking["embedding"]), matrix(offered["embedding"])
        width = max(wanted.shape[1], found.shape[1])
        wanted, found = (np.floor(scale * np.pad(m, ((0, 0), (0, width - m.shape[1])))) for m in (wanted, found))
        query_ids, ids = asking["vec_id"].to_numpy(), offered["vec_id"].to_numpy()
        tables = []
        for at in range(0, len(query_ids) if len(ids) else 0, QUERIES_AT_A_TIME):
            some = slice(at, at + QUERIES_AT_A_TIME)
            query, row, score = top_in_block(wanted[some], query_ids[some], found, ids, k)
            tables.append(pa.table({"query_id": query_ids[some][query], "vec_id": ids[row], "score": score}))
        return pa.concat_tables(tables) if tables else pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})

    keys = ("query_block", "block")
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
