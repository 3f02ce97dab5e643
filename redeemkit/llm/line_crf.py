"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are facts about the line and the
lines beside it, and how rarely neighbours differ.  A document's quality is the mean
probability of its lines being good, weighted by their length, brought to the scale of
the document labels by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Facts of a line; each is used for the line itself and for its two neighbours.
FACTS = ("length", "word_length", "symbols", "capitals", "digits", "marks", "repeated_triples", "same_as_before", "no_words")


def line_facts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Facts of all lines of ``texts``, their weights (characters and one), and the number of lines of each text.

    A missing or empty text is one empty line.
    """
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = pc.list_value_length(lines).to_numpy()
    flat = lines.flatten()
    count = lambda pattern: pc.count_substring_regex(flat, pattern).to_numpy().astype(float)
    chars = pc.utf8_length(flat).to_numpy().astype(float)
    words, triples, repeats = np.zeros((3, len(flat)))
    before = None
    for i, line in enumerate(flat.to_pylist()):
        found = line.split()
        words[i], triples[i] = len(found), len(set(zip(found, found[1:], found[2:])))
        repeats[i] = line == before and bool(found)
        before = line
    starts = np.cumsum(counts) - counts
    repeats[starts] = 0
    per = lambda x, y: np.minimum(x / np.maximum(y, 1), 1)
    facts = np.stack(
        [
            np.log1p(chars),
            per(chars, 20 * words),
            per(count(r"[#*$%&|<>]"), words),
            per(count(r"\p{Lu}\p{Lu}+"), words),
            per(count(r"\p{N}+"), words),
            per(count(r"[!?]"), words),
            (words > 2) * (1 - per(triples, words - 2)),
            repeats,
            words == 0,
        ],
        axis=1,
    )
    return facts.astype(np.float32), chars + 1, counts


def _beside(facts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's facts, those of the line before and after it (zeros at the ends of a text), and a constant."""
    starts = np.cumsum(counts) - counts
    before, after = np.roll(facts, 1, axis=0), np.roll(facts, -1, axis=0)
    before[starts], after[starts + counts - 1] = 0, 0
    return np.hstack([facts, before, after, np.ones((len(facts), 1), np.float32)])


@dataclass(frozen=True)
class LineField:
    """A fitted field: weights for a line being good, what equal neighbours add, and the logistic curve."""

    weights: np.ndarray
    bond: float
    curve: tuple[float, float]

    def marginals(self, emissions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of each line being good, by forward-backward over all texts side by side."""
        starts = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        starts, lengths = starts[order], counts[order]
        alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
        # Log-odds passed along the chain: those of the line itself, damped by the bond.
        pass_on = lambda x: np.logaddexp(x + self.bond, 0) - np.logaddexp(x, self.bond)
        left, right = np.zeros(len(emissions)), np.zeros(len(emissions))
        for t in range(1, len(alive)):
            at = starts[: alive[t]] + t
            left[at] = pass_on(left[at - 1] + emissions[at - 1])
            last = starts[: alive[t]] + lengths[: alive[t]] - 1 - t
            right[last] = pass_on(right[last + 1] + emissions[last + 1])
        return _sigmoid(emissions + left + right)

    def quality(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 per text."""
        facts, weight, counts = line_facts(texts)
        if not len(counts):
            return np.zeros(0)
        good = self.marginals(_beside(facts, counts) @ self.weights, counts)
        a, b = self.curve
        return _sigmoid(a * _means(good, weight, counts) + b)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _means(values: np.ndarray, weight: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = np.cumsum(counts) - counts
    return np.add.reduceat(values * weight, starts) / np.add.reduceat(weight, starts)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float, balanced: bool = False, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton's method; ``balanced`` gives both classes the same total weight."""
    w = np.zeros(x.shape[1])
    each = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) if balanced else np.ones(len(y))
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope = x.T @ (each * (p - y)) + ridge * w
        w -= np.linalg.solve((x * (each * p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def fit_field(facts: np.ndarray, weight: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 2) -> LineField:
    """Fits the field to documents labelled 1 (good) or 0 (bad).

    Lines have no labels of their own.  They begin with their document's; then lines of
    bad documents that look good are taken as good, as long as the document keeps its
    worst line.  The weights come first, from the lines alone.  The bond is then the one
    under which each line is likeliest given its neighbours; fitted together with the
    weights it would take their place, as neighbours mostly share a document's label.
    """
    x = _beside(facts, counts).astype(float)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.cumsum(counts) - counts
    lines = labels[owner].astype(float)
    for _ in range(rounds):
        weights = _logistic(x, lines, ridge=0.1, balanced=True)
        score = x @ weights
        worst = np.minimum.reduceat(score, starts)[owner]
        lines = np.where(labels[owner] == 1, 1.0, (score > 0) & (score > worst)).astype(float)
    sides, after = np.zeros(len(lines)), np.ones(len(lines), bool)
    after[starts] = False
    at = np.flatnonzero(after)
    sides[at] += 2 * lines[at - 1] - 1
    sides[at - 1] += 2 * lines[at] - 1
    fit = lambda bond: np.logaddexp(0, -(2 * lines - 1) * (score + bond * sides)).sum()
    field = LineField(weights, min(np.arange(0, 2.01, 0.1).tolist(), key=fit), (1.0, 0.0))
    share = _means(field.marginals(score, counts), weight, counts)
    curve = _logistic(np.column_stack([share, np.ones(len(share))]), labels.astype(float), ridge=0.1)
    return LineField(field.weights, field.bond, (float(curve[0]), float(curve[1])))


def learn_field(docs: DataFrame, labels: DataFrame, max_parts: int = 12_000, part_lines: int = 64) -> LineField:
    """The field fitted to ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    It is fitted on at most ``max_parts`` labelled parts of at most ``part_lines``
    lines, half of them from each class where there are enough, chosen by a hash of the
    document's id.  Without both classes every text gets the share of good labels.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    pick = lambda q: known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_parts // 2)
    chosen = docs.select("doc_id", "text").join(F.broadcast(pick(0).union(pick(1))), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts, weight, counts = line_facts(batch.column(1))
            rows, end = [], 0
            for doc_id, n, label in zip(batch.column(0).to_pylist(), counts.tolist(), batch.column(2).to_pylist()):
                for at in range(end, end + n, part_lines):
                    stop = min(at + part_lines, end + n)
                    rows.append((doc_id, at - end, label, facts[at:stop].tobytes(), weight[at:stop].tobytes()))
                end += n
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "line", "label", "facts", "weight"])

    typed = chosen.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "quality")
    parts = typed.mapInArrow(run, "doc_id long, line long, label int, facts binary, weight binary")
    sample = parts.orderBy(F.xxhash64("doc_id", "line"), "doc_id", "line").limit(max_parts).collect()
    y = np.array([r["label"] for r in sample], int)
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 0.5
        return LineField(np.zeros(3 * len(FACTS) + 1), 0.0, (0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))))
    facts = [np.frombuffer(r["facts"], np.float32).reshape(-1, len(FACTS)) for r in sample]
    weight = np.concatenate([np.frombuffer(r["weight"]) for r in sample])
    return fit_field(np.concatenate(facts), weight, np.array([len(f) for f in facts]), y)


def score_documents(docs: DataFrame, field: LineField, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``columns`` of ``docs`` and the score of its whole text, for every row; missing texts count as empty."""
    rows = docs.select(F.col("text").cast("string"), *[F.col(f"`{c}`") for c in columns])
    schema = docs.select(*[F.col(f"`{c}`") for c in columns], F.lit(0.0).alias("quality_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(field.quality(part.column(0)))], schema.names)

    return rows.mapInArrow(run, schema)


def keep_good(docs: DataFrame, field: LineField, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns only."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield part.filter(pa.array(field.quality(part.column(at)) >= threshold))

    return docs.mapInArrow(run, docs.schema)
