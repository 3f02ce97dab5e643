"""Periodic runs of words, found on a grammar of the texts.

Re-Pair turns the word sequences of a slice of documents into a grammar: pairs of
neighbouring symbols that occur again and again become one symbol each, most frequent
pairs first, until no pair repeats; what is left of each document is then joined two by two.
A run of words that repeats with some period lies across the boundary between the two
halves of a symbol.  Each symbol is therefore searched once, around its boundary, and what
is found there holds wherever the symbol stands.  Of the intervals found, those inside a
longer one of the same period, or of a smaller one, are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: A run repeats its first words at least so many times in all, and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Hashes:
    """Rolling hashes of a sequence; equal stretches have equal hashes."""

    def __init__(self, words: np.ndarray):
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        self.powers = np.ones(len(words) + 1, np.uint64)
        np.cumprod(np.full(len(words), _FACTOR), out=self.powers[1:])
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mixed * self.powers[:-1], out=self.sums[1:])

    def squares(self, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Whether the ``periods`` words from each start are, by their hash, followed by the same again."""
        middle, end = starts + periods, starts + 2 * periods
        first, second = self.sums[middle] - self.sums[starts], self.sums[end] - self.sums[middle]
        return first * self.powers[periods] == second


def _across(words: np.ndarray, hashes: _Hashes, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the boundary ``middle`` of the stretches [start, end): (stretch, first word, end, period).

    A run that repeats four times has two repeats on one side of the boundary at least.
    """
    longest = (end - start) // LEAST_REPEATS
    found: list[tuple[int, int, int, int]] = []
    sides = []
    for right in (True, False):
        room = np.minimum(longest, ((end - middle) if right else (middle - start)) // 2)
        able = np.flatnonzero((room > 0) & (end - start >= LEAST_WORDS))
        room = room[able]
        of = np.repeat(able, room)
        periods = np.arange(len(of)) - np.repeat(np.cumsum(room) - room, room) + 1
        at = middle[of] - (0 if right else 2) * periods
        hit = np.flatnonzero(hashes.squares(at, periods))
        sides.append((of[hit].tolist(), at[hit].tolist(), periods[hit].tolist()))
    for of, at, periods in sides:
        last, covered = -1, (0, 0)
        for x, a, q in zip(of, at, periods):
            if x != last:
                last, covered = x, (0, 0)
            # Inside a run of a smaller period, other periods are its multiples.
            if covered[0] <= a and a + 2 * q <= covered[1]:
                continue
            low, high = int(start[x]), int(end[x])
            ahead = words[a + q : high] != words[a : high - q]
            behind = (words[low:a] != words[low + q : a + q])[::-1]
            stop = a + q + (int(ahead.argmax()) if ahead.any() else len(ahead))
            first = a - (int(behind.argmax()) if behind.any() else len(behind))
            if stop - first < 2 * q:
                continue  # the hashes were equal by chance
            covered = (first, stop)
            if stop - first >= max(LEAST_WORDS, LEAST_REPEATS * q):
                found.append((x, first, stop, q))
    return tuple(np.array(found, np.int64).reshape(-1, 4).T)


def _pairs_to_join(codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Pairs that occur more often than the pairs on both sides of them, at least twice.

    Equal neighbours, as in a a a, are taken every other one from the left.
    """
    hashed = codes.astype(np.uint64) * _FACTOR
    slots = (hashed >> np.uint64(64 - max(10, len(codes).bit_length() + 1))).astype(np.int64)
    # Pairs that share a slot are counted together, which costs a rule now and then, but no run.
    often = np.bincount(slots[inside])
    often = np.where(inside, often[np.minimum(slots, len(often) - 1)], 0) if len(often) else np.zeros(len(codes), np.int64)
    weights = np.where(often > 1, often << 31 | (hashed >> np.uint64(33)).astype(np.int64), 0)
    runs = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    if len(runs) < len(codes):
        weights[(np.arange(len(codes)) - np.repeat(runs, np.diff(np.r_[runs, len(codes)]))) % 2 == 1] = 0
    return np.flatnonzero((weights > np.r_[0, weights[:-1]]) & (weights > np.r_[weights[1:], 0]))


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Maximal runs (document, start, length, period), a row each, of the documents that end at ``ends`` in ``words``.

    ``words`` are numbers below 2**31, equal for equal words; starts count from the document's
    first word.  The period is the smallest.  Runs are in order of document, start and period.
    """
    hashes = _Hashes(words)
    # The symbols of all documents in a row: name, first word, number of words, document.
    symbols, at, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    home = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    names, found, repeats = int(words.max(initial=0)) + 1, [np.empty((3, 0), np.int64)], True
    while len(symbols) > 1:
        inside = home[1:] == home[:-1]
        codes = symbols[:-1] << 32 | symbols[1:]
        left = _pairs_to_join(codes, inside) if repeats else np.empty(0, np.int64)
        if len(left) * 64 < len(symbols):
            # Hardly a pair repeats: from now on neighbours are joined two by two.
            repeats = False
            first = np.flatnonzero(np.r_[True, ~inside])
            place = np.arange(len(symbols)) - np.repeat(first, np.diff(np.r_[first, len(symbols)]))
            left = np.flatnonzero(inside & (place[:-1] % 2 == 0))
            if not len(left):
                break
            once, rule = np.arange(len(left)), np.arange(len(left))
        else:
            _, once, rule = np.unique(codes[left], return_index=True, return_inverse=True)
        middle, end = at[left + 1], at[left + 1] + size[left + 1]
        # Each new symbol is searched where it stands first; what is found moves to all its places.
        of, a, b, q = _across(words, hashes, at[left[once]], middle[once], end[once])
        if len(of):
            order = np.argsort(rule, kind="stable")
            low, high = np.searchsorted(rule[order], of), np.searchsorted(rule[order], of, "right")
            k = np.repeat(np.arange(len(of)), high - low)
            places = order[np.arange(len(k)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            shift = at[left[places]] - at[left[once[of[k]]]]
            found.append(np.stack([a[k] + shift, b[k] + shift, q[k]]))
        symbols[left], size[left] = names + rule, end - at[left]
        names += len(once)
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        symbols, at, size, home = symbols[keep], at[keep], size[keep], home[keep]
    a, b, q = np.concatenate(found, axis=1)
    # An interval inside another one of the same period is part of the same run.
    order = np.lexsort((-b, a, q))
    a, b, q = a[order], b[order], q[order]
    reach = np.maximum.accumulate(q * (len(words) + 1) + b)
    whole = np.r_[True, reach[1:] > reach[:-1]][: len(a)]
    a, b, q = a[whole], b[whole], q[whole]
    of = np.searchsorted(ends, a, "right")
    order = np.lexsort((q, a, of))
    return np.stack([of, a - np.r_[0, ends][of], b - a, q], axis=1)[order]


def runs_of_texts(texts: Sequence[str | None], slice_words: int = 1 << 18) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words of each text, split at ASCII white space, and its runs (start, length, period).

    Texts share a grammar in slices of about ``slice_words`` words.
    """
    held: list[list[bytes]] = []

    def flush() -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
        numbers: dict[bytes, int] = {}
        fresh = count()
        flat = np.concatenate([np.fromiter(map(numbers.setdefault, words, fresh), np.int64, len(words)) for words in held])
        runs: list[list[tuple[int, int, int]]] = [[] for _ in held]
        for of, start, length, period in find_runs(flat, np.cumsum(list(map(len, held)))).tolist():
            runs[of].append((start, length, period))
        yield from zip(held, runs)

    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass").split())
        if sum(map(len, held[-1:])) >= slice_words or len(held) % 64 == 0 and sum(map(len, held)) >= slice_words:
            yield from flush()
            held = []
    if held:
        yield from flush()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: of each run, the first period stays."""
    if not runs:
        return words
    repeated = np.zeros(len(words), bool)
    for start, length, period in runs:
        repeated[start + period : start + length] = True
    return [words[k] for k in np.flatnonzero(~repeated).tolist()]


def _by_document(docs: DataFrame, columns: dict[str, pa.DataType], rows_of: Callable[..., Iterable[tuple]]) -> DataFrame:
    """A table of ``rows_of(doc_id, words, runs)`` over all rows of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column(0).to_pylist(), runs_of_texts(batch.column(1).to_pylist()))
            rows = [row for doc_id, (words, runs) in found for row in rows_of(doc_id, words, runs)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(columns.values())], list(columns))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, from_arrow_schema(pa.schema(columns.items())))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, start, length, period), in words, for every run in ``docs`` (doc_id, text).

    A run is a stretch of words that repeats with its smallest period four times or more,
    has six words or more and cannot be made longer.  Texts without words have none.
    """
    columns = {name: pa.int64() for name in ("doc_id", "start", "length", "period")}
    return _by_document(docs, columns, lambda doc_id, _, runs: ((doc_id, *r) for r in runs))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with each run cut down to its first period; words are joined by single spaces."""
    columns = {"doc_id": pa.int64(), "text": pa.string()}
    return _by_document(docs, columns, lambda doc_id, words, runs: [(doc_id, b" ".join(collapse(words, runs)).decode())])


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its number of runs, the one that repeats most, and two digests.

    start, length, period and exponent_milli (1000 * length / period, rounded down) are those of the
    run with the greatest length / period, the first of equal ones; NULL without runs.  The digests are
    of the list of runs and of the text with its runs cut down.
    """
    kinds = [pa.int64()] * 6 + [pa.string()] * 2
    names = ("doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")

    def digest(doc_id: int | None, words: list[bytes], runs: list[tuple[int, int, int]]) -> list[tuple]:
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()
        most = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        return [(doc_id, len(runs), *most, hashlib.sha256(listed).hexdigest(), hashlib.sha256(b" ".join(collapse(words, runs))).hexdigest())]

    return _by_document(docs, dict(zip(names, kinds)), digest)
