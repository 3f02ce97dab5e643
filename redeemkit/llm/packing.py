"""Packing documents into sequences of a fixed length with as little room left as possible.

Best-fit needs the lengths only, and there are few different ones.  So the plan is made
over the histogram of lengths: all pieces of one length are placed together, into the
fullest sequences that still take them.  The plan says where the 1st, 2nd, ... piece of
each length goes, and the pieces then take their places by rank within their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.llm.word_pieces import library_pieces, tokenizer_path
from redeemkit.session import materialize

_PLAN = "length int, from_rank long, to_rank long, first_sequence long, each int, first_offset int"


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length, longest first, each in the fullest sequence with room.

    A row (length, from_rank, to_rank, first_sequence, each, first_offset) places the
    pieces with those ranks: ``each`` of them side by side from ``first_offset`` on, in
    every sequence from ``first_sequence`` on.
    """
    plan = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of (first sequence, how many)
    open_rooms = 0  # bit r is set while some sequence has r tokens free
    used = 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} does not fit sequences of {capacity}")
        left, rank = counts[length], 0
        while left:
            fits = open_rooms >> length
            if fits:
                free = length + (fits & -fits).bit_length() - 1
                first, n = room[free].pop()
                if not room[free]:
                    open_rooms &= ~(1 << free)
            else:
                free = capacity
                first, n = used, -(-left // (capacity // length))
                used += n
            each = min(free // length, left)
            taken = min(n, left // each)
            plan.append((length, rank, rank + taken * each, first, each, capacity - free))
            rank, left = rank + taken * each, left - taken * each
            for start, many, rest in ((first, taken, free - each * length), (first + taken, n - taken, free)):
                if many and rest:
                    room[rest].append((start, many))
                    open_rooms |= 1 << rest
    return plan


def cut_pieces(docs: DataFrame, capacity: int, path: str, end_id: int) -> DataFrame:
    """One row per piece of each encoded document, with its place among the pieces of its length in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = library_pieces(path), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
            columns = list(zip(*rows)) or [()] * len(names)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length int, ids_crc32 long, task int, place long")


def pack_documents(docs: DataFrame, capacity: int = 4096, path: str | None = None, end_id: int = 1) -> DataFrame:
    """Where each piece of ``docs`` (doc_id, text) goes, in sequences of at most ``capacity`` tokens.

    A document is its ids and ``end_id``; a missing text has no ids of its own.  Only
    documents longer than a sequence are cut.  Returns doc_id, piece, start, length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), sequence_id and
    offset.  Repeated rows are packed each; no documents give no rows.
    """
    # Written once, so that a task that runs again cannot number its pieces differently.
    pieces = materialize(cut_pieces(docs, capacity, path or tokenizer_path(), end_id), "pieces")
    per_task = materialize(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = plan_slots(counts, capacity)
    # The plan grows with the number of different lengths and rooms, each at most ``capacity``, not with the pieces.
    plan = F.broadcast(docs.sparkSession.createDataFrame(slots, _PLAN))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(plan, "length").where("rank >= from_rank and rank < to_rank")
    nth = F.col("rank") - F.col("from_rank")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )
