"""SentencePiece BPE by vectorised merge rounds, and decoding with byte fallback.

Texts are cut where no piece of the vocabulary reaches across, as between words.  All
segments not seen before are merged together: their symbols stand in flat arrays, each
round finds the best pair of every segment at once and merges it from the left wherever
it occurs, and the arrays are compacted until no pair remains.  A round stops in a
segment where a merge makes room for a better pair, so the pieces are those that
merging one pair at a time gives.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import compress, count, repeat
from operator import is_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_NEVER = np.iinfo(np.int32).max


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceVocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback, whose normaliser changes only spaces.

    A symbol is a piece's id or, for a character that is no piece, a number from the
    vocabulary's size on.  ``_SLOTS`` hash slots hold what each pair of symbols merges into.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names = model.id_to_piece(list(range(self.size)))
        self.bytes_at = next(i for i in range(self.size) if model.is_byte(i))
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(self.size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        #: What each id stands for in a text; bytes of the fallback are joined before they are read.
        self.surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.controls = np.array([i for i in range(self.size) if model.is_control(i)], np.int64)
        self.spaced = np.array([not s and n.startswith(SPACE) for s, n in zip(special, names)])
        for b in range(256):
            self.surface[self.bytes_at + b] = bytes([b])
        best_first = {s: k for k, s in enumerate(sorted({model.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = np.full(self.size, _NEVER, np.int32)
        for i in self.ids.values():
            self.rank[i] = best_first[model.get_score(i)]
        whole = [n for n in self.ids if len(n) > 1]
        self.symbols = {c: self.ids.get(c, self.size + k) for k, c in enumerate(sorted({c for n in whole for c in n}))}
        inner = lambda part: self.symbols.get(part) if len(part) == 1 else self.ids.get(part)
        pairs = {(a, b): self.ids[n] for n in whole for k in range(1, len(n)) if (a := inner(n[:k])) is not None and (b := inner(n[k:])) is not None}
        self._build_table(np.array(list(pairs), np.int64).reshape(-1, 2), np.array(list(pairs.values()), np.int32))
        #: Spaces begin a segment, and a line break, which no piece holds, is one.
        inside = {n[k : k + 2] for n in whole for k in range(len(n) - 1)}
        if any(b == SPACE != a for a, b in inside) or any("\n" in pair for pair in inside):
            raise ValueError("pieces of this model reach across words")

    def _build_table(self, pairs: np.ndarray, merged: np.ndarray) -> None:
        self._shift = np.uint64(64 - max(4, int(4 * len(pairs)).bit_length()))
        self._keys = np.full((1 << int(np.uint64(64) - self._shift)) + 64, -1, np.int64)
        self._merged = np.full(len(self._keys), -1, np.int32)
        codes = pairs[:, 0] << 32 | pairs[:, 1]
        for code, slot, piece in zip(codes.tolist(), self._slots(codes).tolist(), merged.tolist()):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._merged[slot] = code, piece

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return ((codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, -1 for none."""
        codes = left.astype(np.int64) << 32 | right
        slots = self._slots(codes)
        out = np.full(len(codes), -1, np.int32)
        open_at = np.arange(len(codes))
        while len(open_at):
            keys = self._keys[slots[open_at]]
            hit = keys == codes[open_at]
            out[open_at[hit]] = self._merged[slots[open_at[hit]]]
            open_at = open_at[~hit & (keys >= 0)]
            slots[open_at] += 1
        return out

    def ranks(self, pieces: np.ndarray) -> np.ndarray:
        return np.where(pieces >= 0, self.rank[pieces], _NEVER)


def merge_rounds(vocabulary: PieceVocabulary, symbols: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges the symbols of many segments until no pair remains; ``segment`` numbers each symbol's segment.

    Returns the pieces and their segments, in order.
    """
    done: list[tuple[np.ndarray, np.ndarray]] = []
    made = np.full(len(symbols), -1, np.int32)  # what each symbol makes with the next one
    same = np.flatnonzero(segment[1:] == segment[:-1])
    made[same] = vocabulary.merge(symbols[same], symbols[same + 1])
    order = vocabulary.ranks(made)
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        least = np.minimum.reduceat(order, starts)
        # Segments without a pair are finished and leave.
        if (least == _NEVER).any():
            going = np.repeat(least < _NEVER, sizes)
            done.append((symbols[~going], segment[~going]))
            symbols, segment, made, order = symbols[going], segment[going], made[going], order[going]
            continue
        at = np.flatnonzero(order == np.repeat(least, sizes))
        # Of pairs that overlap in a chain, every other one from the left.
        chain = np.flatnonzero(np.r_[True, np.diff(at) > 1])
        place = np.arange(len(at)) - np.repeat(chain, np.diff(np.r_[chain, len(at)]))
        at = at[place % 2 == 0]
        piece, home = made[at], segment[at]
        # Each merge's new neighbours: on the left what stands there after the merges before it.
        last = len(symbols) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        left = symbols[before]
        joined = np.flatnonzero(np.diff(at) == 2) + 1
        left[joined] = piece[joined - 1]
        has_left, has_right = (at > 0) & (segment[before] == home), (at + 2 <= last) & (segment[after] == home)
        bound = order[at]
        better = has_left & (vocabulary.ranks(vocabulary.merge(left, piece)) <= bound)
        better |= has_right & (vocabulary.ranks(vocabulary.merge(piece, symbols[after])) <= bound)
        if better.any():
            # Merges right of the first one that makes room for a better pair have to wait.
            first = np.r_[True, home[1:] != home[:-1]]
            waits = np.cumsum(better) - better
            waits -= np.repeat(waits[first], np.diff(np.r_[np.flatnonzero(first), len(at)]))
            at, piece = at[waits == 0], piece[waits == 0]
        symbols[at] = piece
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        moved = at - np.arange(len(at))
        symbols, segment, made = symbols[keep], segment[keep], made[keep]
        touched = np.zeros(len(symbols) + 1, bool)
        touched[moved] = touched[moved - 1] = True
        fresh = np.flatnonzero(touched[:-1])
        inside = fresh[fresh < len(symbols) - 1]
        made[fresh] = -1
        inside = inside[segment[inside] == segment[inside + 1]]
        made[inside] = vocabulary.merge(symbols[inside], symbols[inside + 1])
        order = order[keep]
        order[fresh] = vocabulary.ranks(made[fresh])
    pieces, segments = (np.concatenate([d[k] for d in done]) if done else np.empty(0, np.int64) for k in (0, 1))
    by_segment = np.argsort(segments, kind="stable")
    return pieces[by_segment], segments[by_segment]


class PieceEncoder:
    """Texts to ids and back.  Up to ``most_segments`` short segments are remembered, some 150 MB."""

    _SEGMENTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
    _CUT = re.compile(f"(?<![ {SPACE}]) ")
    #: Characters merged at a time, about.
    _SLICE = 1 << 20

    def __init__(self, path: str, most_segments: int = 600_000):
        self.vocabulary = PieceVocabulary(path)
        self._most = most_segments
        self._known: dict[str, bytes] = {}

    def _learn(self, segments: Sequence[str]) -> dict[str, bytes]:
        """The ids of distinct segments as little-endian 32-bit numbers, merged all at once."""
        voc = self.vocabulary
        letters = "".join(segments)
        codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), "<u4")
        distinct = np.flatnonzero(np.bincount(codes))
        # Characters outside the vocabulary get numbers above all symbols; they merge with nothing.
        top = voc.size + len(voc.symbols)
        known = np.array([voc.symbols.get(chr(c), voc.ids.get(chr(c), top + k)) for k, c in enumerate(distinct.tolist())], np.int64)
        symbols = np.zeros(int(distinct[-1]) + 1 if len(distinct) else 0, np.int64)
        symbols[distinct] = known
        pieces, home = merge_rounds(voc, symbols[codes], np.repeat(np.arange(len(segments)), list(map(len, segments))))
        if (pieces >= voc.size).any():
            spelled = {int(s): chr(c).encode("utf-8", "replace") for s, c in zip(known.tolist(), distinct.tolist()) if s >= voc.size}
            counts = np.ones(len(pieces), np.int64)
            odd = np.flatnonzero(pieces >= voc.size)
            found = [spelled[s] for s in pieces[odd].tolist()]
            counts[odd] = list(map(len, found))
            pieces, home = np.repeat(pieces, counts), np.repeat(home, counts)
            pieces[pieces >= voc.size] = np.frombuffer(b"".join(found), np.uint8) + np.int64(voc.bytes_at)
        packed = pieces.astype("<u4").tobytes()
        ends = (4 * np.searchsorted(home, np.arange(len(segments) + 1))).tolist()
        return {s: packed[a:b] for s, a, b in zip(segments, ends, ends[1:])}

    def _slices(self, text: str) -> Iterator[str]:
        """``text`` cut before single spaces into slices of about a million characters."""
        at = 0
        while at < len(text):
            cut = self._CUT.search(text, at + self._SLICE) if len(text) - at > self._SLICE else None
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def _segments(self, text: str) -> list[str]:
        """The segments of a slice of text, spaces marked."""
        if SPACE in text or "  " in text or "\0" in text:
            return self._SEGMENTS.findall(text.replace(" ", SPACE))
        return text.replace(" ", "\0" + SPACE).replace("\n", "\0\n\0").split("\0")

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The packed ids of each part; the segments that are new in any of them are merged together."""
        cut = [self._segments(part) for part in parts]
        found = [list(map(self._known.get, segments)) for segments in cut]
        missing = [list(compress(count(), map(is_, ids, repeat(None)))) for ids in found]
        new = list({segments[k] for segments, places in zip(cut, missing) for k in places})
        fresh = self._learn(new) if new else {}
        for segments, ids, places in zip(cut, found, missing):
            for k in places:
                ids[k] = fresh[segments[k]]
        if len(self._known) + len(fresh) > self._most:
            self._known.clear()
        self._known.update((s, ids) for s, ids in fresh.items() if len(s) <= 64)
        return list(map(b"".join, found))

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        out: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, str]] = []
        size = 0

        def flush() -> None:
            for (i, _), ids in zip(held, self._encode([part for _, part in held])):
                out[i].append(ids)
            held.clear()

        for i, text in enumerate(texts):
            for part in self._slices(" " + text if text else ""):
                held.append((i, part))
                size += len(part)
                if size > self._SLICE:
                    flush()
                    size = 0
        flush()
        return [np.frombuffer(b"".join(ids), "<u4") for ids in out]

    def decode(self, ids: np.ndarray | Sequence[int]) -> str:
        """The text of ``ids``: the first piece loses its leading space, broken byte runs give U+FFFD for each byte."""
        voc = self.vocabulary
        ids = np.asarray(ids, np.int64)
        silent = np.isin(ids, voc.controls)
        try:
            text = b"".join(map(voc.surface.__getitem__, ids.tolist())).decode() if not silent.any() else self._decode_runs(ids)
        except UnicodeDecodeError:
            text = self._decode_runs(ids)
        spoken = ids[~silent][:1]
        return text[1:] if len(spoken) and voc.spaced[spoken[0]] else text

    def _decode_runs(self, ids: np.ndarray) -> str:
        """The text of ids whose bytes may be broken; other pieces end a run of bytes."""
        voc = self.vocabulary
        out, run = [], b""
        for i in [*ids.tolist(), None]:
            if i is not None and 0 <= i - voc.bytes_at < 256:
                run += voc.surface[i]
                continue
            while run:
                good = next((n for n in range(1, 5) if _is_character(run[:n])), 0)
                out.append(run[:good].decode() if good else "\ufffd")
                run = run[good or 1 :]
            if i is not None:
                out.append(voc.surface[i].decode())
        return "".join(out)


def _is_character(data: bytes) -> bool:
    try:
        return len(data.decode()) == 1
    except UnicodeDecodeError:
        return False


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file; one per process."""
    return PieceEncoder(path)


def _encoded(batch: pa.RecordBatch, encoder: PieceEncoder, characters: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of a batch of (doc_id, text) with the ids of their texts, cut so that a part has about ``characters``."""
    sizes = np.cumsum(np.r_[0, pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + characters)))
        part = batch.slice(at, end - at)
        yield part, encoder.encode_all([t or "" for t in part.column(1).to_pylist()])
        at += part.num_rows


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); a missing text has no ids."""
    path = path or model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids in _encoded(batch, piece_encoder(path)):
                found = pa.array([i.astype("int32") for i in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), found], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, text) for every row of ``encoded`` (doc_id, ids); missing ids give an empty text."""
    path = path or model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_encoder(path).decode
        for batch in batches:
            texts = pa.array([decode(ids.values.to_numpy() if ids.is_valid else ()) for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs`` (doc_id, text).

    Every whole text is encoded and decoded again; a missing text counts as empty.  Digests
    are of the decimal ids joined by commas, and of the decoded text in UTF-8.
    """
    path = path or model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        decimal = list(map(str, range(encoder.vocabulary.size)))
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for part, ids in _encoded(batch, encoder):
                digests = [sha(",".join(map(decimal.__getitem__, i.tolist()))) for i in ids]
                texts = [sha(encoder.decode(i)) for i in ids]
                arrays = [part.column(0), pa.array(list(map(len, ids)), pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
