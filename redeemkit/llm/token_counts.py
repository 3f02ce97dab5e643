"""Token counts that follow edits without encoding the whole text again.

Each document keeps a segment tree.  Its leaves are stretches of some hundred
characters that end at white space, which the tokenizer never merges across; every node
holds the characters and tokens below it.  An edit is led down the tree to the leaves it
touches.  Only those, and a neighbour where the edit joined two words across a leaf's
edge, are encoded again, and the sums above them follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.llm.word_pieces import WordPieces, library_pieces, tokenizer_path

_SPACE = (" ", "\n")


class Edit(NamedTuple):
    """``length`` characters from ``start`` on give way to ``insert``; positions count after the edits before."""

    start: int
    length: int
    insert: str


class CountTree:
    """Two sums per node, root first: node k has the children 2k and 2k+1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, encoder: WordPieces, leaf_chars: int = 512) -> CountTree:
        sizes, counts, at = [], [], 0
        while at < len(text):
            ends = [e for s in _SPACE if (e := text.find(s, at + leaf_chars, at + 3 * leaf_chars)) >= 0]
            ends = ends or [e for s in _SPACE if (e := text.find(s, at + leaf_chars)) >= 0]
            end = min(ends) + 1 if ends else len(text)
            sizes.append(end - at)
            counts.append(encoder.count(text[at:end]))
            at = end
        n = 1 << max(0, len(sizes) - 1).bit_length()
        tree = cls([0] * n + sizes + [0] * (n - len(sizes)), [0] * n + counts + [0] * (n - len(sizes)))
        for k in range(n - 1, 0, -1):
            tree._sum(k)
        return tree

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, or the last one with text, and where it starts."""
        k, start = 1, 0
        while k < self.leaves:
            k *= 2
            if at >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k, start

    def _set(self, k: int, chars: int, tokens: int) -> None:
        self.chars[k], self.tokens[k] = chars, tokens
        while k > 1:
            k //= 2
            self._sum(k)

    def edit(self, text: str, edit: Edit, encoder: WordPieces) -> tuple[str, int]:
        """The text after ``edit``, and how many characters were encoded for it.

        Positions beyond the text mean its end.
        """
        start = min(max(edit.start, 0), len(text))
        stop = min(start + max(edit.length, 0), len(text))
        first, begin = self._find(start)
        last, last_begin = self._find(max(start, stop - 1))
        end = last_begin + self.chars[last]
        after = text[:start] + edit.insert + text[stop:]
        shift = len(after) - len(text)
        # A region that now begins or ends inside a word takes in the leaf beside it.
        while begin and after[begin - 1] not in _SPACE:
            first, begin = self._find(begin - 1)
        while end < len(text) and end + shift > 0 and after[end + shift - 1] not in _SPACE:
            last, last_begin = self._find(end)
            end = last_begin + self.chars[last]
        region = after[begin : end + shift]
        for k in range(first + 1, last + 1):
            if self.chars[k]:
                self._set(k, 0, 0)
        self._set(first, len(region), encoder.count(region))
        return after, len(region)


def count_trees(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with the columns tree_chars and tree_tokens: the count tree of each ``text``.

    The whole text is encoded once; the last step of later counting is ``apply_edits``.
    A missing text has the tree of an empty one.  Columns that already have these names are replaced.
    """
    docs = docs.drop("tree_chars", "tree_tokens")
    path, at = path or tokenizer_path(), docs.columns.index("text")
    schema = docs.select("*", F.array(F.lit(0)).alias("tree_chars"), F.array(F.lit(0)).alias("tree_tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_pieces(path)
        for batch in batches:
            trees = [CountTree.build(t.as_py() or "", encoder) for t in batch.column(at)]
            added = [pa.array([t.chars for t in trees], pa.list_(pa.int32())), pa.array([t.tokens for t in trees], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return docs.mapInArrow(run, schema)


def _edits(values: Iterable[dict] | None) -> Iterator[Edit]:
    for e in values or ():
        if e is not None:
            yield Edit(e["start"] or 0, e["length"] or 0, e["insert"] or "")


def apply_edits(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Counts after the edits in ``rows`` (doc_id, text, tree_chars, tree_tokens, edits).

    ``edits`` is an array of (start, length, insert), applied in order.  Returns doc_id,
    n_tokens_before, n_tokens, n_chars (of the edited text), n_encoded_chars, and the
    edited text with its tree, ready for the next edits.
    """
    path = path or tokenizer_path()
    schema = "doc_id long, n_tokens_before long, n_tokens long, n_chars long, n_encoded_chars long, text string, tree_chars array<int>, tree_tokens array<int>"
    kinds = [*[pa.int64()] * 5, pa.string(), *[pa.list_(pa.int32())] * 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_pieces(path)
        for batch in batches:
            out = []
            for doc_id, text, chars, tokens, edits in zip(*(c.to_pylist() for c in batch.columns)):
                tree, text, read = CountTree(chars, tokens), text or "", 0
                before = tree.tokens[1]
                for e in _edits(edits):
                    text, n = tree.edit(text, e, encoder)
                    read += n
                out.append((doc_id, before, tree.tokens[1], len(text), read, text, tree.chars, tree.tokens))
            columns = list(zip(*out)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in schema.split(", ")])

    named = rows.select(F.col("doc_id").cast("long"), "text", "tree_chars", "tree_tokens", "edits")
    return named.mapInArrow(run, schema)
