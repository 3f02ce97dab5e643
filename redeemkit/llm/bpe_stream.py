"""BPE encoding and decoding as streams that keep a bounded amount of text in memory.

Merges run in the order of the merge list, so text that comes later can change tokens
before it, but only so far back: every change that reaches one token further left
needs a merge later in the list than the one before.  ``lookahead`` computes the
longest such chain, in characters.  The encoder holds that much text and emits each
token as soon as nothing that follows can change it.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from redeemkit.llm.word_pieces import WordPieces, byte_letters, tokenizer_path

_NEVER = 1 << 60


def lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """How many characters back from the end of what is read a token may still change.

    Seen from a boundary up to which two readings agree, ``reach`` holds how far left
    they can yet come to differ if the token right of the boundary is the given one.
    A later merge takes that token into its left neighbour, which moves the boundary
    by the neighbour's length, or lengthens it to the right, which does not.
    """
    reach: dict[str, int] = {}
    for left, right in reversed(merges):
        after = max(reach.get(left, 0), reach.get(left + right, 0))
        reach[right] = max(reach.get(right, 0), len(left) + after)
        reach[left] = max(reach.get(left, 0), after)
    return 1 + max(reach.values(), default=0)


class Transducer:
    """Turns the characters of one pre-token into tokens, emitting each once it is stable."""

    def __init__(self, merges: Sequence[tuple[str, str]], word_end: str = ""):
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.lookahead = lookahead(merges)
        self.word_end = word_end

    def _merge(self, parts: list[str]) -> list[str]:
        rank = self.ranks.get
        order = [rank(p, _NEVER) for p in zip(parts, parts[1:])]
        while order and (least := min(order)) < _NEVER:
            i = order.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del order[i]
            if i:
                order[i - 1] = rank((parts[i - 1], parts[i]), _NEVER)
            if i < len(order):
                order[i] = rank((parts[i], parts[i + 1]), _NEVER)
        return parts

    def tokens(self, letters: Iterable[str]) -> Iterator[str]:
        """The tokens of a pre-token given in any number of strings; holds about twice the lookahead."""
        held = ""
        for more in letters:
            for at in range(0, len(more), self.lookahead):
                held += more[at : at + self.lookahead]
                if len(held) > 2 * self.lookahead:
                    end = 0
                    for token in self._merge(list(held)):
                        if end + len(token) > len(held) - self.lookahead:
                            break
                        end += len(token)
                        yield token
                    held = held[end:]
        if held:
            yield from self._merge([*held[:-1], held[-1] + self.word_end])


class TextDecoder:
    """Turns ids back into text piece by piece, as the tokenizers library's ``decode`` does in one go.

    A byte-level vocabulary gives bytes, and characters that are cut between two calls
    wait for the rest.  A vocabulary without a decoder gives its tokens, joined by spaces.
    Ids outside the vocabulary give nothing.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        kind = (spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder {kind}")
        self._joined = kind is None
        if self._joined:
            self._bytes = {i: b" " + t.encode() for i, t in names.items()}
        else:
            letters = {c: b for b, c in byte_letters().items()}
            self._bytes = {i: bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for i, t in names.items()}
        self.reset()

    def reset(self) -> None:
        self._started = False
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        found = b"".join([self._bytes.get(i, b"") for i in ids])
        if self._joined and found and not self._started:
            found, self._started = found[1:], True
        return self._utf8.decode(found)

    def finish(self) -> str:
        rest = self._utf8.decode(b"", final=True)
        self.reset()
        return rest


@cache
def stream_encoder(path: str) -> WordPieces:
    """Encoding of whole texts with the transducer; one per process and file."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    vocab = model["vocab"]
    machine = Transducer([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]], model.get("end_of_word_suffix") or "")
    return WordPieces(Tokenizer.from_file(path), lambda piece: [vocab[t] for t in machine.tokens([piece])])


@cache
def text_decoder(path: str) -> TextDecoder:
    return TextDecoder(path)


def digest_round_trip(text: str, encoder: WordPieces, decoder: TextDecoder) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the ids as text, SHA-256 of the text decoded from them."""
    ids_hash, text_hash, n = hashlib.sha256(), hashlib.sha256(), 0
    for run in encoder.runs(text):
        ids = np.frombuffer(run, "<u4").tolist()
        if ids:
            ids_hash.update((" " * (n > 0) + " ".join(map(str, ids))).encode())
            text_hash.update(decoder.feed(ids).encode())
        n += len(ids)
    text_hash.update(decoder.finish().encode())
    return n, ids_hash.hexdigest(), text_hash.hexdigest()


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); a missing text has no ids."""
    path = path or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = stream_encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = pa.array([encoder.encode(t.as_py() or "").astype("int32") for t in part.column(1)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs`` (doc_id, text).

    Every whole text is encoded and decoded again; a missing text counts as empty.
    """
    path = path or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = stream_encoder(path), text_decoder(path)
        for batch in batches:
            found = [digest_round_trip(t.as_py() or "", encoder, decoder) for t in batch.column(1)]
            n, ids, text = zip(*found) if found else ((), (), ())
            arrays = [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
