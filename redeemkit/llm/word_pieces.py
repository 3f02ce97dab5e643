"""Splitting text for a word-level BPE tokenizer, with a bounded memory of words already encoded.

Such a tokenizer drops white space and never merges across it, so the ids of a text
are those of its words in order.  The splitting of unusual words, and everything
about Unicode, is left to the tokenizer's own normalizer and pre-tokenizer.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"

#: ``str.split`` also splits at these four control characters, which are no white space to the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile("[\\S\x1c-\x1f]+")
#: The tokenizer's split pattern, safe to apply here to Latin-1 text only.
_LATIN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SLICE = 1 << 20


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordPieces:
    """Encodes texts word by word; ``merge`` turns one pre-token, in byte letters, into ids.

    Ids are kept as little-endian unsigned 32-bit numbers, so that a text's are its words' joined.
    Up to ``most_pieces`` pre-tokens and half as many words are remembered, some 120 MB.
    """

    def __init__(self, tokenizer: Tokenizer, merge: Callable[[str], Sequence[int]], most_pieces: int = 400_000):
        self._tokenizer, self._merge, self._most = tokenizer, merge, most_pieces
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._specials = re.compile("|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or "(?!)")
        self._latin = {b: "".join(byte_letters()[x] for x in chr(b).encode()) for b in range(256)}

    def _split(self, word: str) -> list[str]:
        if max(word) < "Ā":
            return [p.translate(self._latin) for p in _LATIN.findall(word.lower())]
        normal = self._tokenizer.normalizer.normalize_str(word)
        return [p for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = pack_ids(self._merge(piece))
            if len(piece) <= 64:
                if len(self._pieces) >= self._most:
                    self._pieces.clear()
                self._pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        # Most words are letters alone or end in one sign; they need no pattern.
        if word.isprintable() and (word.isascii() or max(word) < "Ā"):
            body, last = (word, "") if word[-1].isalnum() else (word[:-1], word[-1])
            if body.isalpha():
                body = body.lower()
                if not word.isascii():
                    body, last = body.translate(self._latin), last.translate(self._latin)
                return self._piece(body) + (self._piece(last) if last else b"")
        ids, at = b"", 0
        for m in self._specials.finditer(word):
            ids += self._plain(word[at : m.start()]) + pack_ids([self._special[m.group()]])
            at = m.end()
        return ids + self._plain(word[at:])

    def _plain(self, word: str) -> bytes:
        return b"".join(map(self._piece, self._split(word))) if word else b""

    def _slices(self, text: str) -> Iterator[str]:
        """The text in slices of about a million characters that end at white space."""
        at = 0
        while len(text) - at > _SLICE:
            end = re.compile(r"[ \n]").search(text, at + _SLICE)
            if end is None:
                break
            yield text[at : end.start()]
            at = end.start()
        yield text[at:] if at else text

    def runs(self, text: str) -> Iterator[bytes]:
        """The ids of ``text``, slice by slice."""
        for part in self._slices(text):
            words = _WORDS.findall(part) if _SEPARATORS.search(part) else part.split()
            found = list(map(self._words.get, words))
            k = -1
            for _ in range(found.count(None)):
                k = found.index(None, k + 1)
                word = words[k]
                ids = self._words.get(word)
                if ids is None:
                    ids = self._word(word)
                    if len(word) <= 64:
                        if len(self._words) >= self._most // 2:
                            self._words.clear()
                        self._words[word] = ids
                found[k] = ids
            yield b"".join(found)

    def count(self, text: str) -> int:
        return sum(map(len, self.runs(text))) // 4

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        return np.frombuffer(b"".join(self.runs(text)), "<u4")


@cache
def library_pieces(path: str) -> WordPieces:
    """Encoding with the tokenizers library's own merges; one per process and file."""
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    return WordPieces(tokenizer, lambda piece: [t.id for t in model.tokenize(piece)])
