"""Exact search for the largest inner products.

Vectors are taken by falling length, in blocks.  All vectors are rotated onto the
principal axes of the table, where few coordinates carry most of a product.  The
first coordinates give a partial sum, and by Cauchy-Schwarz the rest adds at most the
product of the remaining lengths: candidates that cannot reach a query's k-th best
score so far are dropped, the others scored exactly in integers.  By the same bound a
query needs vectors of some length at least; queries of like need share a group, and a
group never meets the blocks that are too short for all of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.session import materialize

#: The floor of a query with fewer than k scores so far.
_NONE = np.iinfo(np.int64).min


def to_integers(rows: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector, length) with every component x as floor(scale * x).

    Rows without an id or a vector, and vectors with a missing or non-finite component, are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(fine)
    length = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    return valid.select(F.col("vec_id").cast("long"), whole.alias("vector")).withColumn("length", F.sqrt(length))


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The vectors of a batch as rows; shorter ones end in zeros."""
    column = batch.column(1)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """The right singular vectors of the whole table, as columns, by falling singular value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            part = _matrix(batch, dims).astype(float)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], ["at", "x"])

    sums = vectors.select("vec_id", "vector").mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
    gram = np.zeros(dims * dims)
    for r in sums:
        gram[r["at"]] = r["x"]
    return np.linalg.eigh(gram.reshape(dims, dims))[1][:, ::-1]


def _blocks(vectors: DataFrame, dims: int, rows: int) -> DataFrame:
    """``vectors`` by falling length, packed into numbered rows of up to ``rows`` vectors each, with the greatest length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held, number = [], [], 0, TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            data = [np.concatenate(ids).astype(np.int64).tobytes(), np.concatenate(parts).tobytes()]
            longest = np.sqrt((parts[0][0].astype(float) ** 2).sum())
            return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([x], pa.binary()) for x in data), pa.array([longest])], ["block", "ids", "vectors", "longest"])

        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                if held + part.num_rows > rows:
                    yield packed()
                    ids, parts, held, number = [], [], 0, number + 1
                ids.append(part.column(0).to_numpy())
                parts.append(_matrix(part, dims))
                held += part.num_rows
        if held:
            yield packed()

    n = max(1, -(-vectors.count() // rows))
    ordered = vectors.repartitionByRange(n, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    return ordered.select("vec_id", "vector").mapInArrow(run, "block long, ids binary, vectors binary, longest double")


def meetings(blocks: DataFrame, needs: Sequence[float]) -> DataFrame:
    """``blocks`` once for each group of queries that one of their vectors may be long enough for.

    ``needs`` holds the least length that any query of each group needs, ascending.
    """
    # Lengths are rounded sums; a little less than the need is let through.
    able = F.size(F.filter(F.lit(list(needs)).cast("array<double>"), lambda need: need <= F.col("longest") * (1 + 1e-9)))
    return blocks.withColumn("part", F.explode(F.sequence(F.lit(0), able - 1))).where(able > 0)


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, found: np.ndarray, ids: np.ndarray, axes: np.ndarray, k: int, first: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of up to ``k`` best candidates of a block that reach the query's floor."""
    q, c = queries @ axes, found @ axes
    rest = np.sqrt((q[:, first:] ** 2).sum(1))[:, None] * np.sqrt((c[:, first:] ** 2).sum(1))
    bound = q[:, :first] @ c[:, :first].T + rest
    # Rounding in the rotation stays far below half a unit; scores are whole numbers.
    able = bound >= floors[:, None] - 0.5
    for i in np.flatnonzero(able.any(axis=1)).tolist():
        near = np.flatnonzero(able[i])
        near = near[ids[near] != query_ids[i]]
        scores = found[near] @ queries[i]
        keep = scores >= floors[i]
        near, scores = near[keep], scores[keep]
        top = np.lexsort((ids[near], -scores))[:k]
        if len(top):
            yield i, ids[near[top]], scores[top]


def top_products(rows: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block_rows: int = 4096, query_rows: int = 1024, first: int = 24) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with all other vectors.

    ``rows`` has vec_id and embedding; ``is_query`` picks the queries by vec_id.  Ties go to
    the smaller vec_id; a query has fewer rows if there are fewer vectors.  Rows that
    share the query's id count as the query itself.  Shorter vectors end in zeros.
    """
    vectors = materialize(to_integers(rows, scale), "vectors")
    dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(vectors, dims)

    # The longest vectors, one block of them, set each query's floor: its k-th best score among them.
    longest = vectors.orderBy(F.desc("length"), "vec_id").limit(block_rows).select("vec_id", "vector").toArrow()
    head = pa.RecordBatch.from_arrays([c.combine_chunks() for c in longest.columns], ["vec_id", "vector"])
    head_ids, head_vectors = head.column(0).to_numpy(), _matrix(head, dims)

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                floors = np.full(part.num_rows, _NONE)
                asked = _matrix(part, dims), part.column(0).to_numpy(), floors.copy()
                for i, _, scores in best_of_block(*asked, head_vectors, head_ids, axes, k, first):
                    if len(scores) == k:
                        floors[i] = scores[-1]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(floors)], ["vec_id", "vector", "floor"])

    asked = vectors.where(is_query).select("vec_id", "vector").dropDuplicates(["vec_id"])
    queries = asked.mapInArrow(with_floors, "vec_id long, vector array<long>, floor long")
    # A product is at most the product of the lengths: a query needs vectors of floor / length, the null vector any.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    queries = materialize(queries.withColumn("need", F.coalesce(F.try_divide(F.col("floor").cast("double"), length), F.lit(float("-inf")))), "queries")
    n_parts = max(1, -(-queries.count() // query_rows))
    ranged = queries.repartitionByRange(n_parts, "need", "vec_id").withColumn("part", F.spark_partition_id())
    grouped = materialize(ranged.groupBy("part").agg(F.min("need").alias("need"), F.collect_list(F.struct("vec_id", "vector", "floor")).alias("queries")), "query-groups")
    needs = sorted((r["need"], r["part"]) for r in grouped.select("need", "part").collect())
    places = F.array_position(F.lit([part for _, part in needs]).cast("array<int>"), F.col("part"))

    # Each block of vectors meets each group of queries that it may serve once, in whichever task has room.
    blocks = materialize(_blocks(vectors, dims, block_rows), "vector-blocks")
    pairs = meetings(blocks, [need for need, _ in needs])
    keys = pairs.select("block", "part")
    pairs = pairs.join(grouped.select((places - 1).cast("int").alias("part"), "queries").join(keys, "part"), ["block", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, found, group in zip(*batch.columns):
                group = pa.RecordBatch.from_struct_array(group.values)
                ids, found = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(found.as_py(), np.int64).reshape(-1, dims)
                asked = _matrix(group, dims), group.column(0).to_numpy(), group.column(2).to_numpy()
                best = list(best_of_block(*asked, found, ids, axes, k, first))
                if best:
                    query_ids = np.concatenate([np.full(len(x), asked[1][i]) for i, x, _ in best])
                    arrays = [query_ids, np.concatenate([x for _, x, _ in best]), np.concatenate([s for _, _, s in best])]
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["query_id", "vec_id", "score"])

    scores = pairs.select("ids", "vectors", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
