"""Near-duplicate documents by SimHash fingerprints, searched with vantage points.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most
``max_bits``.  Equal fingerprints count once, however many documents share them.

Unrelated fingerprints lie about 32 bits apart, give or take 4, so over all 64 bits a
vantage point's triangle bound rules out next to nothing.  The search therefore
looks first at the Hamming distance within parts of the fingerprint: of
``max_bits + 2`` parts, two at least are equal in any linked pair, so the pair meets
in the shard of those two parts.  Each shard has a vantage point.  Its members are cut
into cells by their distance to that point, and by the triangle inequality a pair
within ``max_bits`` lies in cells whose distances differ by no more than that: only
such cells are compared, bit by bit and exactly.  A cell with more members than
``cell_size`` is dealt into several of about that size, which are compared with each
other in tasks of their own; none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.llm.components import connected_components
from redeemkit.session import drop_written, materialize


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text: lower-case ASCII, words between white space, all ``shingle``-word runs.

    A text with fewer words is one run; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words] if len(words) < shingle else zip(*(words[k:] for k in range(shingle)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _parts(n: int) -> list[tuple[int, int]]:
    """(first bit, mask) of ``n`` parts of 64 bits, as equal as can be."""
    edges = [64 * k // n for k in range(n + 1)]
    return [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)).cast("int")


def _pairs_within(prints: np.ndarray, homes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside one cell: members against each other and against visitors, as many as tie each group together.

    A member is tied to the first member near it; whoever is near two of them ties them.
    Only links that join two groups not yet joined are returned.
    """
    order = np.argsort(~homes, kind="stable")
    prints, members = prints[order], int(homes.sum())
    parent = np.arange(len(prints))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    left, right = [], []
    for i in range(members):
        near = np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= max_bits) + i + 1
        if len(near):
            near = near[parent[near] != parent[i]]
        for j in near.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                left.append(i)
                right.append(j)
    return prints[left], prints[right]


def near_links(prints: DataFrame, max_bits: int = 4, cell_size: int = 2048) -> DataFrame:
    """Links (a, b) between the distinct values of ``prints.fingerprint`` that differ in 1 to ``max_bits`` bits.

    Links that follow from others are left out: any two fingerprints within
    ``max_bits`` are joined by a chain of the links returned.
    """
    value = F.col("fingerprint")
    cut = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit(mask)) for a, mask in _parts(max_bits + 2)]
    keys = [F.xxhash64(F.lit(k), cut[i], cut[j]) for k, (i, j) in enumerate(combinations(range(max_bits + 2), 2))]
    sharded = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("shard"))

    # The vantage point is the smallest member.  Shards that fit one cell need no cutting.
    points = sharded.groupBy("shard").agg(F.count("*").alias("members"), F.min("fingerprint").alias("point")).where("members > 1")
    members = sharded.join(points, "shard").withColumn("ring", F.when(F.col("members") > cell_size, _distance(value, F.col("point"))).otherwise(0))
    large = members.where(F.col("members") > cell_size)
    rings = large.groupBy("shard", "ring").agg(F.ceil(F.count("*") / cell_size).cast("int").alias("cells"))
    # What each ring must meet: itself and the rings up to max_bits further out, cell by cell.
    reach = rings.select("shard", "ring", "cells", F.explode(F.sequence(F.col("ring"), F.col("ring") + max_bits)).alias("other"))
    meets = reach.join(rings.select("shard", F.col("ring").alias("other"), F.col("cells").alias("other_cells")), ["shard", "other"])
    small = members.where(F.col("members") <= cell_size).select(F.col("shard").alias("cell"), "fingerprint", F.lit(True).alias("home"))
    dealt = lambda cells: F.pmod(F.xxhash64("fingerprint"), F.col(cells)).cast("int")
    name = F.xxhash64("shard", "ring", "other", "i", "j")
    home = (
        large.select("shard", "ring", "fingerprint")
        .join(meets, ["shard", "ring"])
        .withColumn("i", dealt("cells"))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("other_cells") - 1)))
        .where("ring != other or j >= i")
        .select(name.alias("cell"), "fingerprint", F.lit(True).alias("home"))
    )
    visiting = (
        large.select("shard", F.col("ring").alias("other"), "fingerprint")
        .join(meets, ["shard", "other"])
        .withColumn("j", dealt("other_cells"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .where("ring != other or j > i")
        .select(name.alias("cell"), "fingerprint", F.lit(False).alias("home"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            flat = batch.column(0).flatten()
            prints = flat.field(0).to_numpy(zero_copy_only=False).view(np.uint64)
            homes = flat.field(1).to_numpy(zero_copy_only=False).astype(bool)
            ends = np.cumsum(sizes)
            found = []
            # Pairs stand in most cells; they are compared all at once.
            two = ends[sizes == 2] - 2
            near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
            found.append((prints[near], prints[near + 1]))
            for end, n in zip(ends[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found.append(_pairs_within(prints[end - n : end], homes[end - n : end], max_bits))
            a, b = (np.concatenate([x[k] for x in found]).astype(np.uint64).view(np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    cells = small.union(home).union(visiting).groupBy("cell").agg(F.collect_list(F.struct("fingerprint", "home")).alias("members"))
    return cells.where(F.size("members") > 1).select("members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, cell_size: int = 2048) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    fingerprint is a signed 64-bit number.  component_id is the smallest doc_id that a
    chain of links reaches from the row, its own included; rows without an id take
    part, and have none only if no row that they reach has one.  Missing texts count as
    empty; all texts without words are equal.  Repeated rows stay.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = materialize(near_links(rows, max_bits, cell_size), "near-links")
    roots = connected_components(links)
    drop_written(links)
    joined = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = joined.where("root is not null").groupBy("root").agg(F.min("first_id").alias("group_id"))
    ids = joined.join(linked, "root", "left").select("fingerprint", F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("group_id")).alias("component_id"))
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows without an id are all kept, as nothing tells them apart.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    kept = materialize(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept-ids")
    # One shuffle of the texts by id serves the join and the choice of one row per id.
    single = docs.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.where("doc_id is null"))
