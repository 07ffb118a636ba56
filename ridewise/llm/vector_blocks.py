"""Searching all vectors for a stated set of queries, block by block.

Rows are dealt into blocks of bounded size and queries into chunks of bounded
size; every task holds one block and one chunk, and a last step merges each
query's best rows of all blocks. Nothing is broadcast and no row pair is written.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a block and most queries of a chunk, on average.
BLOCK_ROWS = 65_536


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, component: Callable[[Column], Column],
                   *others: Column) -> DataFrame:
    """(id, vector) of the rows whose vector is neither null nor empty and has only finite components.

    ``component`` maps each component, as a double, to what the search works on;
    ``others`` are columns to keep. Rows without an id take no part.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & finite)
        .select(F.col(id_column).cast("long").alias("id"), F.transform(vector, component).alias("vector"), *others)
    )


def by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per vector length: the places of the rows and their vectors as a matrix."""
    column = table.column("vector").combine_chunks()
    offsets = column.offsets.to_numpy()
    lengths, flat = np.diff(offsets), column.values.to_numpy(zero_copy_only=False)
    places = {int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)}
    return {length: (at, flat[offsets[at][:, None] + np.arange(length)]) for length, at in places.items()}


def matrix(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per vector length: row ids and their vectors as a matrix, in ascending order of id."""
    ids, out = table.column("id").to_numpy(), {}
    for length, (at, vectors) in by_length(table).items():
        order = np.argsort(ids[at], kind="stable")
        out[length] = ids[at][order], vectors[order]
    return out


def search_blocks(
    rows: DataFrame, every: int, k: int, score_type: str,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """The ``k`` best rows for each row whose id is divisible by ``every``: query_id, rank, vec_id, score.

    ``rows`` comes from ``usable_vectors``. ``search(ids, vectors, query_ids,
    queries)`` returns, for one block, the positions of queries, the row ids and
    the scores of at least each query's ``k`` best rows that the method finds,
    leaving out rows with the query's own id. Higher scores rank first and ties go to
    the smaller id. Only vectors of equal length are compared. A repeated row
    counts once per repeat as a candidate; equal query rows are answered once, and
    different vectors under one query id are answered one after the other.
    """
    spark = rows.sparkSession
    is_query = F.col("id") % every == 0
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    slots = spark.sparkContext.defaultParallelism
    blocks = max(ceil(total / BLOCK_ROWS), min(slots, ceil(total / 1024)), 1)
    chunks = max(ceil(asked / BLOCK_ROWS), 1)

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def run(block: pa.Table, chunk: pa.Table) -> pa.Table:
        query_ids, query_keys, ids, scores = [], [], [], []
        if block.num_rows and chunk.num_rows:
            candidates = matrix(block)
            keys = dict(zip(zip(chunk.column("id").to_pylist(), map(tuple, chunk.column("vector").to_pylist())),
                            chunk.column("query").to_pylist()))
            for length, (own, queries) in matrix(chunk).items():
                if length in candidates:
                    at, found, score = search(*candidates[length], own, queries)
                    own_keys = np.array([keys[i, tuple(q)] for i, q in zip(own.tolist(), queries.tolist())], np.int64)
                    query_ids.append(own[at])
                    query_keys.append(own_keys[at])
                    ids.append(found)
                    scores.append(score)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pa.table({
            "query_id": join(query_ids, np.int64), "query": join(query_keys, np.int64), "vec_id": join(ids, np.int64),
            "score": join(scores, np.int64 if score_type == "long" else np.float64),
        })

    queries = rows.where(is_query).dropDuplicates().withColumn("query", F.xxhash64("id", "vector"))
    left = rows.select("id", "vector", dealt(blocks).alias("block"), each(chunks).alias("chunk"))
    right = queries.select("id", "vector", "query", dealt(chunks).alias("chunk"), each(blocks).alias("block"))
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    # Every pair of a block and a chunk is a task's worth of work, so small data still use the whole cluster.
    # Dealt by number, each pair gets a task of its own; by hash, some tasks would get several and others none.
    tasks, task = blocks * chunks, (F.col("block") * chunks + F.col("chunk")).cast("int")
    return (
        left.withColumn("task", task).repartitionById(tasks, "task").groupBy("task")
        .cogroup(right.withColumn("task", task).repartitionById(tasks, "task").groupBy("task"))
        .applyInArrow(run, f"query_id long, query long, vec_id long, score {score_type}")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
