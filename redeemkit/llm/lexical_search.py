"""Ranked lexical search of all documents for a set of items, on frequency trees.

Documents are reduced to the terms that the items ask for.  Taken most frequent term
first, many of these vectors begin alike, so the documents of a batch form a tree in which
they share the path of their common terms; branches with few documents end in a leaf.
Every node knows the greatest number of occurrences of each term below it and the least
length norm, which bound the score of any document there.  For each item the tree is
searched depth first, best branch first, leaving out branches that cannot reach the item's
k-th best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.session import materialize

#: Upper-case ASCII letters become lower-case; all ASCII that is no letter or digit becomes a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Saturation of repeated terms and weight of the length, in hundredths.
_LENGTH_SHARE = 75


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight; grows with ``tf`` and falls with ``m``."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


class FrequencyTree:
    """The tree of a batch of documents, given as flat arrays of their terms.

    ``sizes`` holds the number of different terms of each document, ``ranks`` these terms as
    numbers by falling frequency, ascending within a document, and ``tf`` their occurrences.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, tf: np.ndarray, leaf_documents: int = 128):
        ends = np.cumsum(sizes)
        packed = ranks.astype(">u4").tobytes()
        paths = [packed[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        paths = [paths[k] for k in order.tolist()]
        self.doc_ids, self.m, sizes = doc_ids[order], m[order], sizes[order]
        self.starts = np.r_[0, np.cumsum(sizes)]
        places = np.arange(self.starts[-1]) + np.repeat((ends - np.diff(np.r_[0, ends]))[order] - self.starts[:-1], sizes)
        self.ranks, self.tf = ranks[places], tf[places]
        self.children: list[list[int]] = []
        self.span: list[tuple[int, int]] = []
        self._grow(paths, leaf_documents)
        self._bound_nodes()

    def _grow(self, paths: list[bytes], leaf_documents: int) -> None:
        """Numbers the nodes, parents before children; a node is a range of the sorted documents."""
        waiting = [(0, len(paths), -1)]
        while waiting:
            low, high, parent = waiting.pop()
            node = len(self.span)
            self.span.append((low, high))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if high - low < 2 * leaf_documents or paths[low] == paths[high - 1]:
                continue
            # All paths agree as far as the first and the last do; they part at the next term.
            first, last = (np.frombuffer(paths[k], ">u4") for k in (low, high - 1))
            shared = min(len(first), len(last))
            differ = np.flatnonzero(first[:shared] != last[:shared])
            at = 4 * (int(differ[0]) if len(differ) else shared)
            branch = low
            for k in range(low + 1, high + 1):
                if k == high or paths[k][at : at + 4] != paths[k - 1][at : at + 4]:
                    # Small neighbouring branches share a leaf, which so has less than twice their size.
                    if k == high or k - branch >= leaf_documents or self._large(paths, k, high, at, leaf_documents):
                        waiting.append((branch, k, node))
                        branch = k

    @staticmethod
    def _large(paths: list[bytes], low: int, high: int, at: int, leaf_documents: int) -> bool:
        """Whether the branch that begins at ``low`` has a leaf's documents or more."""
        end = low + leaf_documents - 1
        return end < high and paths[low][at : at + 4] == paths[end][at : at + 4]

    def _bound_nodes(self) -> None:
        """For each term, the nodes above it with its most occurrences there; for each node, its least m."""
        n = len(self.span)
        self.least_m = np.array([self.m[a:b].min() for a, b in self.span], np.int64)
        node = np.empty(len(self.doc_ids), np.int64)
        for k, (low, high) in enumerate(self.span):
            if not self.children[k]:
                node[low:high] = k
        parent = np.full(n, -1, np.int64)
        for k, below in enumerate(self.children):
            parent[below] = k
        width = int(self.ranks.max(initial=0)) + 1
        codes, most = np.repeat(node, np.diff(self.starts)) * width + self.ranks, self.tf
        found = []
        while len(codes):
            order = np.argsort(codes, kind="stable")
            codes, most = codes[order], most[order]
            first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            codes, most = codes[first], np.maximum.reduceat(most, first)
            found.append((codes, most))
            above = parent[codes // width]
            codes, most = (above * width + codes % width)[above >= 0], most[above >= 0]
        codes, most = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        # A node whose leaves lie at different depths was met several times.
        order = np.lexsort((codes // width, codes % width))
        codes, most = codes[order], most[order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        self._node, self._most = codes[first] // width, np.maximum.reduceat(most, first)
        self._term_at = np.searchsorted(codes[first] % width, np.arange(width + 1))
        self._gains = _gain(self._most, self.least_m[self._node])

    def search(self, asked: Mapping[int, int], best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, doc_id) among ``best`` and this tree, for terms with the given total weights."""
        bounds = np.zeros(len(self.span), np.int64)
        weights = np.zeros(len(self._term_at), np.int64)
        for rank, weight in asked.items():
            if rank + 1 < len(self._term_at):
                at = slice(self._term_at[rank], self._term_at[rank + 1])
                bounds[self._node[at]] += weight * self._gains[at]
                weights[rank] = weight
        bound, stack = bounds.tolist(), [0]
        while stack:
            node = stack.pop()
            if bound[node] <= 0 or len(best) == k and bound[node] < -best[-1][0]:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bound.__getitem__)
                continue
            low, high = self.span[node]
            at = slice(self.starts[low], self.starts[high])
            weight = weights[self.ranks[at]]
            held = np.flatnonzero(weight)
            doc = np.repeat(np.arange(high - low), np.diff(self.starts[low : high + 1]))[held]
            scores = np.zeros(high - low, np.int64)
            np.add.at(scores, doc, weight[held] * _gain(self.tf[at][held], self.m[low + doc]))
            able = np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1))
            if len(able):
                ids, scores = self.doc_ids[low + able], scores[able]
                top = np.lexsort((ids, -scores))[:k]
                best = sorted([*best, *zip((-scores[top]).tolist(), ids[top].tolist())])[:k]
        return best


def restrict(docs: DataFrame, vocabulary: Mapping[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tf) for every row of ``docs`` (doc_id, text): all its terms counted, and those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, found = [], []
                for k, text in enumerate(part.column(1).to_pylist()):
                    words = terms(text)
                    sizes.append(len(words))
                    numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                    found.append(numbers[numbers >= 0] + (k << 32))
                codes, tf = np.unique(np.concatenate(found), return_counts=True)
                offsets = pa.array(np.searchsorted(codes, np.arange(part.num_rows + 1) << 32), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (codes & 0xFFFFFFFF, tf)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<int>")


def _holding(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for r in vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r["term"]] = r["n"]
    return out


def _search_block(docs: DataFrame, items: Sequence[tuple[int, str | None]], k: int) -> DataFrame:
    """(item, doc_id, score): the ``k`` best documents in each task for every one of ``items``, numbered in order."""
    asked = [Counter(terms(text)) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    vectors = materialize(restrict(docs, vocabulary), "term-vectors")
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, length = totals[0], totals[1] or 1
    holding = _holding(vectors, len(vocabulary))
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weigh = lambda t: term_weight(documents, int(holding[vocabulary[t]]))
    queries = [{int(rank[vocabulary[t]]): n * weigh(t) for t, n in words.items()} for words in asked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ranks, tf = rank[batch.column(2).flatten().to_numpy()], batch.column(3).flatten().to_numpy().astype(np.int64)
            order = np.lexsort((ranks, np.repeat(np.arange(len(sizes)), sizes)))
            tree = FrequencyTree(batch.column(0).to_numpy(), batch.column(1).to_numpy(), sizes, ranks[order], tf[order])
            best = [tree.search(query, found, k) for query, found in zip(queries, best)]
        rows = [(item, doc_id, -score) for item, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item", "doc_id", "score"])

    norm = (100 - _LENGTH_SHARE + F.expr(f"({_LENGTH_SHARE} * n * {documents}L) div {length}L")).alias("m")
    held = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return held.select("doc_id", norm, "terms", "tf").mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_characters: int = 1 << 24) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` (doc_id, text) that suit each item best.

    ``items`` has item_id and text.  A term's weight falls with the number of documents that
    hold it; a document's score grows with the occurrences of the item's terms, and falls with its
    length.  Only scores above 0 count; equal ones are in order of doc_id.  Repeated rows of
    ``items`` count once; repeated documents are ranked each.  Documents without an id are
    counted in the statistics but not returned.  Items are taken in blocks of about
    ``block_characters``, each of which reads the documents once.
    """
    wanted = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    characters = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // block_characters
    found = None
    for block in range(blocks):
        chosen = [tuple(r) for r in wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        if not chosen and (found is not None or block + 1 < blocks):
            continue
        names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(chosen)], "item long, item_id long")
        first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = _search_block(docs, chosen, k).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
        part = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    return found
