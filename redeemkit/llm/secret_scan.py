"""Secrets in text: keys and passwords, told from look-alikes by a random forest.

Candidates are all runs of 16 or more letters, digits and ``+/_.-``, the values assigned
to words such as ``password`` at any length and with any signs, passwords in addresses,
known forms of keys, private key blocks, and the parts of runs between ``/``, ``.``, ``-``
and ``_``, so that a key at the end of a long address is judged by itself.  Values without quotes end at white space.
Most candidates are long words, addresses, paths, numbers, checksums or code.  The forest
judges each by its length, how often kinds of characters change, how much of it dictionary
words cover, its form, whether it is part of a path or address, and the words around it.
Hexadecimal runs count as checksums unless a key word is near, and ids named within web
addresses as ids.  After "the password is", plain words are no secrets.  It is trained on labelled
findings: by default on ``example_findings``, to which a table of reviewed ones can be added.
"""

from __future__ import annotations

import json
import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.llm.word_pieces import tokenizer_path

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.\-]{16,}={0,2}")
_PARTS = (re.compile(r"[A-Za-z0-9+_\-]{16,}={0,2}"), re.compile(r"[A-Za-z0-9+]{16,}={0,2}"))
_JOINED = re.compile(r"[A-Za-z0-9+/_.\-]*\Z")
_PASSWORD = r"passwor[dt]|passwd|passphrase|(?<![a-z])pass(?![a-z])|pwd|kennwort|contraseña|mot de passe"
_KEY = rf"(?:{_PASSWORD}|token(?!i[sz])|secret(?!ar)|(?:api|access|private|account|signing|encryption).?key|credential|bearer|auth(?!or(?!i[sz])))"
_KEYS = re.compile(f"(?i){_KEY}")
_OTHER = re.compile(r"(?i)(commit|sha\d*|md5|checksum|digest|hash|uuid|revision|build|order|phone|card|file|path|see|version|base64|integrity)")
_IS = r"(?<=[ \t])(?:is|was|ist|lautet|est|es)(?::|(?=[ \t]))"
#: A key word, the rest of its name, and what assigns a value to it; also ``--password value`` and ``Bearer value``.
_ASSIGNS = (
    rf"(?:{_KEY}[\w.\-]{{0,40}}[\"'`\\\])]{{0,3}}[ \t]{{0,20}}(?::[ \t]?[\w.\[\]|]{{1,30}}[ \t]=[ \t]|:=|=>|={{2,3}}(?=[ \t]*[\"'`])|=(?!=)|:|>|{_IS})[ \t]{{0,20}}(?:(?:basic|bearer|token)[ \t]+)?"
    rf"|(?<![\w\-])--(?:\w[\w\-]{{0,40}})??{_KEY}[\w\-]{{0,40}}[ \t]+|\bbearer[ \t]+)"
)
_QUOTED = r"(?P<quote>[\"'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])+)(?P=quote)"
_BARE = r"[\\\"'`]{0,6}(?P<bare>(?:(?![;&,][\"']?\w+[\"']?[=:]|</)\S)+(?<![.,;:)\]}>\"'`\\]))"
_SAID = re.compile(rf"(?i){_IS}[ \t]+[\"'`]?\Z")
_NAMED_IN_ADDRESS = re.compile(r"[?&][\w.\-]+=\Z")
_ASSIGNED = re.compile(f"(?i){_ASSIGNS}(?:{_QUOTED}|{_BARE})")
_ASSIGNS_HERE = re.compile(rf"(?i){_ASSIGNS}[\\\"'`]{{0,6}}\Z")
#: Part of each key word, in small letters: texts with none of them assign nothing to a key word.
_HINTS = ("pass", "pwd", "kennwort", "contrase", "token", "secret", "key", "credential", "bearer", "auth")
_IN_ADDRESS = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*)-----(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]*-----")
_KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{30,}|github_pat_\w{20,}|glpat-[\w\-]{20,}|xox[abeoprs]-[\w\-]{11,}"
    r"|sk-[\w\-]{20,}|[rs]k_(?:live|test)_\w{16,}|AIza[\w\-]{35}|npm_[A-Za-z0-9]{36}|SG\.[\w\-]{16,}\.[\w\-]{16,}|eyJ[\w\-]{8,}\.eyJ[\w\-]{8,}\.[\w\-]*)"
    r"|-----BEGIN [A-Z0-9 ]*PRIVATE KEY"
)
#: Values that only name, describe or hide a secret; the second kind only without quotes.
_STANDS_IN = re.compile(r"\$\{.*|\$[A-Z_]+|\$\(.*|\{.*|<.*|%[\w(].*|\[.*|[*.x•_\-]+|(?i:none|null|nil|undefined|true|false|yes|no|required|optional|string|redacted|hidden)")
_CODE = re.compile(r"[A-Za-z_][\w.]*[(\[].*|(?:self|this|os|process|config|settings|args|request|env)\..*|str|int|bytes|bool|&?\w+::.*", re.S)
_KINDS = str.maketrans({**dict.fromkeys(string.ascii_lowercase, "a"), **dict.fromkeys(string.ascii_uppercase, "A"), **dict.fromkeys(string.digits, "0"), **dict.fromkeys("+/_=.-", ".")})
_HEX = frozenset("0123456789abcdefABCDEF-")
MARK = "[secret]"


class Finding(NamedTuple):
    """A candidate in its text, and whether it is a secret (1) or not (0)."""

    text: str
    start: int
    length: int
    label: int


@cache
def dictionary(path: str) -> frozenset[str]:
    """The words and word parts of four letters or more in a tokenizer's vocabulary."""
    with open(path, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    return frozenset(w for t in vocab if len(w := t.removesuffix("</w>")) >= 4 and w.isascii() and w.isalpha())


def _covered(value: str, words: frozenset[str]) -> float:
    """The share of ``value`` that dictionary words cover, taken from the left, the longest first."""
    low, at, n = value.lower(), 0, 0
    while at < len(low) - 3:
        size = next((k for k in range(min(12, len(low) - at), 3, -1) if low[at : at + k] in words), 0)
        n, at = n + size, at + (size or 1)
    return n / len(low)


def describe(text: str, start: int, end: int, words: frozenset[str]) -> tuple[float, ...]:
    """What the forest sees of the candidate ``text[start:end]``."""
    named = text[max(0, start - 160) : start].rsplit("\n", 1)[-1]
    key = _ASSIGNS_HERE.search(named)
    password = key and re.search(_PASSWORD, key[0], re.I)
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 2]
    kinds = value.translate(_KINDS)
    n = len(value)
    changes = sum(map(str.__ne__, kinds, kinds[1:]))
    near = before.rsplit("\n", 1)[-1]
    quoted = before[-1:] in ("'", '"', "`") and after[:1] in ("'", '"', "`", "\\")
    joined = _JOINED.search(before)[0]
    address = "://" in named and "://" in named.split()[-1] and not named[-1:].isspace()
    in_address = after[:1] == "@" and _IN_ADDRESS.search(text, max(0, start - 160), end + 1) is not None
    return (
        min(n, 200),
        changes / n,
        kinds.count("0") / n,
        kinds.count("A") / n,
        kinds.count(".") / n,
        len(set(value)) / min(n, 64),
        _covered(value, words),
        value.count("/") + value.count("."),
        before[-1:] in ("/", "@", "~", "\\") or after[:1] in ("@", "\\"),
        _KEYS.search(near) is not None or _KEYS.search(value[:24]) is not None,
        _OTHER.search(near) is not None or re.match(r"(?i)(sha-?\d+|md5)[\-_]", value) is not None,
        re.search(r"[=:]\s*[\"'`]?$", before) is not None,
        quoted,
        2 if password or in_address else 1 if key else 0,
        _KNOWN.search(value) is not None,
        _STANDS_IN.fullmatch(value) is not None or (not quoted and _CODE.fullmatch(value) is not None),
        value.isalpha() and (n < 4 or value.lower() in words),
        re.search(r":[ \t]+$", before) is not None and after[:1] == " ",
        set(value) <= _HEX,
        _covered(joined, words) if joined else -1,
        _SAID.search(before) is not None,
        # An id inside an address; what ends one without a name may be a key.
        value.startswith("//") or (address and (after[:1] == "/" or _NAMED_IN_ADDRESS.search(named) is not None)),
    )


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of all that may be a secret, in order; some lie within others."""
    blocks = [m for m in _BLOCK.finditer(text)] if "-----BEGIN " in text else []
    found = {m.span() for m in blocks if "PRIVATE KEY" in m[1]}
    runs, at = [], 0
    for start, end in [m.span() for m in blocks] + [(len(text), 0)]:
        runs += CANDIDATE.finditer(text, at, start)
        at = end
    for run in runs:
        found.add(run.span())
        for form in (_KNOWN, *_PARTS):
            found.update(m.span() for m in form.finditer(text, *run.span()))
    if "://" in text:
        found.update(m.span(1) for m in _IN_ADDRESS.finditer(text))
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        found.update(m.span(m.lastgroup) for m in _ASSIGNED.finditer(text))
    return sorted(found)


def example_findings(n: int = 12_000, seed: int = 7) -> list[Finding]:
    """Labelled findings made up for training: random secrets and usual look-alikes, in usual places."""
    rng = random.Random(seed)
    pick = lambda chars, a, b: "".join(rng.choices(chars, k=rng.randint(a, b)))
    word = lambda a=2, b=4: "".join(rng.choice(("the", "an", "er", "tion", "ou", "re", "ble", "in", "ment", "st", "ver", "ich", "eau", "cion", "ado")) for _ in range(rng.randint(a, b)))
    hexa, mixed = "0123456789abcdef", string.ascii_letters + string.digits
    random_value = lambda: rng.choice((lambda: pick(hexa, 32, 32), lambda: pick(hexa, 40, 40), lambda: pick(hexa, 64, 64), lambda: pick(mixed, 20, 64), lambda: pick(mixed + "+/", 24, 88), lambda: f"{word(1, 1)}_{pick(mixed, 24, 40)}"))()
    common = ("correct", "horse", "dragon", "summer", "monkey", "winter", "secret", "welcome", "garden", "silver", "master", "orange")
    chosen = lambda: rng.choice((lambda: rng.choice(common) + rng.choice(common), lambda: rng.choice(common), lambda: rng.choice(common).capitalize() + pick(string.digits, 1, 4) + pick("!?#$%&*@", 0, 2), lambda: pick(mixed + "!?#$%&*@+-_^~", 5, 15), lambda: pick(string.digits, 4, 10), lambda: word(2, 4) + pick(string.digits + "!?", 0, 3)))()
    short_key = lambda: pick(mixed, 6, 15) + pick(string.digits, 1, 2)
    known = lambda: rng.choice((lambda: "AKIA" + pick(string.ascii_uppercase + string.digits, 16, 16), lambda: "ghp_" + pick(mixed, 36, 36), lambda: "sk_live_" + pick(mixed, 24, 32), lambda: "xoxb-" + pick(string.digits, 11, 12) + "-" + pick(mixed, 24, 24), lambda: "AIza" + pick(mixed + "-_", 35, 35), lambda: f"eyJ{pick(mixed, 20, 40)}.eyJ{pick(mixed, 40, 90)}.{pick(mixed + '-_', 43, 43)}", lambda: "-----BEGIN PRIVATE KEY-----\n" + "\n".join(pick(mixed + "+/", 64, 64) for _ in range(rng.randint(2, 20))) + "\n-----END PRIVATE KEY-----"))()
    alone = lambda: rng.choice((known, known, lambda: pick(mixed, 24, 64), lambda: pick(mixed + "+/", 40, 88), lambda: pick(mixed + "+/", 64, 64)))()
    stand_ins = ("None", "null", "true", "false", "${SECRET}", "$TOKEN", "<your-key>", "********", "xxxxxxxx", "os.environ['KEY']", "get_value()", "self.value", "str", "required", "{{ value }}", "config.value")
    passwords = ("password", "db_password", "PASSWORD", "Password", "passwd", "pwd", "DB_PASS", "passphrase")
    assigns = (' = "%s"', "='%s'", ": %s\n", '": "%s"', "=%s", " = %s", ": %s")
    keys = ("token", "secret", "password", "api_key", "access_key", "auth", "bearer", "private-key", "credential", "Token", "SECRET")
    others = ("commit", "sha1", "md5", "checksum", "digest", "uuid", "revision", "build", "file", "path", "order", "")
    signs = (' = "%s"', "='%s'", ": %s", '": "%s"', "=%s", " %s")
    harmless = (
        lambda: word(5, 12),
        lambda: word(5, 9).capitalize() + ".",
        lambda: pick(string.digits, 16, 19),
        lambda: f"{word()}.{rng.randint(0, 99):02}@mail{rng.randint(0, 9)}.example.com",
        lambda: "/" + "/".join(word() for _ in range(rng.randint(3, 6))) + rng.choice((".py", ".html", "/", "")),
        lambda: f"www.{word()}.example.{rng.choice(('com', 'net', 'org'))}/{word()}/{rng.randint(1, 9999)}",
        lambda: "-".join(word() for _ in range(rng.randint(3, 6))),
        lambda: rng.choice("x0-=._") * rng.randint(16, 60),
        lambda: "".join(word(2, 3).capitalize() for _ in range(rng.randint(3, 6))),
        lambda: "_".join(word() for _ in range(rng.randint(3, 6))),
        lambda: f"{word()}-{rng.randint(1, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 20)}-{word()}",
    )
    verbs = ("is", "is", "is", "was", "ist", "est", "es")
    said = ("required", "not", "too", "wrong", "case-sensitive", "stored", "at", "the", "valid", "never", "encrypted", "correct", "a", "incorrect", "sent", "set", "falsch", "requis", "obligatorio")
    site = lambda: f"https://{rng.choice(('www', 'docs', word(1, 2)))}.example.{rng.choice(('com', 'net', 'org'))}/{word(1, 2)}"
    item = lambda: site() + rng.choice(("?v=%s", "?list=%s", f"?{word(1, 1)}=1&id=%s", "/d/%s/edit", f"/%s/{word(1, 2)}")) % pick(mixed + "-_", 11, 44)
    found = []
    while len(found) < n:
        secret, kind = len(found) % 2, rng.random()
        if secret and kind < 0.05:
            place, value = f"{rng.choice(passwords + keys)} {rng.choice(verbs)} %s", chosen()
            value += "" if re.search(r"[^A-Za-z]", value) else pick(string.digits, 1, 3)
        elif secret and kind < 0.08:
            place, value = f"{site()}?{rng.choice(keys)}=%s", random_value()
        elif secret and kind < 0.3:
            place, value = rng.choice((*(rng.choice(passwords) + a for a in assigns), "--password %s", "<password>%s</password>")), chosen()
        elif secret and kind < 0.4:
            place, value = rng.choice((*(rng.choice(keys) + a for a in assigns), "--token %s", "Authorization: Bearer %s")), short_key()
        elif secret and kind < 0.45:
            place, value = f"{word(1, 2)}://{word(1, 2)}:%s@{word(1, 2)}.example.com/{word()}", pick(mixed + "!#$%&*", 6, 20)
        elif secret and kind < 0.7:
            place, value = rng.choice(("%s", "%s", '"%s"', "(%s)", f"{word()}: %s", f"{word()} = %s")), alone()
        elif secret and kind < 0.75:
            place, value = rng.choice(("", "https://")) + "/".join(word() for _ in range(rng.randint(3, 30))) + rng.choice("/-_.") + "%s", pick(mixed, 24, 64)
        elif not secret and kind < 0.05:
            place, value = f"{rng.choice(keys + passwords)} {rng.choice(verbs)} %s{rng.choice((' ' + word(), ''))}", rng.choice((*said, word(2, 4), pick(string.digits, 1, 2)))
        elif not secret and kind < 0.1:
            place, value = "%s", item()
        elif not secret and kind < 0.15:
            place, value = rng.choice(keys + passwords) + rng.choice(assigns[2:]), rng.choice(stand_ins)
        elif not secret and kind < 0.25:
            place, value = rng.choice(keys + passwords) + ": %s " + word(), rng.choice(("the", "is", "you", "must", "please", "enter", "your", "this", "with", "when", "never", "some"))
        elif not secret and kind < 0.3:
            place, value = rng.choice(("tokens", "max_tokens", "token_count", "auth")) + rng.choice(assigns), pick(string.digits, 1, 5)
        elif secret or kind < 0.5:
            place, value = rng.choice(keys if secret else others[:-1]) + rng.choice(signs), random_value()
        elif kind < 0.55:
            place, value = rng.choice(("%s", '"%s"', "(%s)", " = %s")), pick(hexa, 32, 64)
        else:
            place, value = rng.choice(("%s", "%s", "%s", '"%s"', f"{rng.choice(others)} %s", f"{rng.choice(keys)} %s")), rng.choice(harmless)()
        left = " ".join(word() for _ in range(rng.randint(0, 6))) + " "
        if secret and not 0.45 <= kind < 0.75 and rng.random() < 0.2:
            left = f"{rng.choice(others)} {left}"
        text = left + place % value + rng.choice((" " + word(), ". " + word(), "\n" + word(), ""))
        at = len(left) + place.index("%s")
        spans = [s for s in candidates(text) if s[0] < at + len(value) and s[1] > at]
        if spans:
            whole = (at, at + len(value))
            span = rng.choice(spans) if not secret else whole if whole in spans else max(spans, key=lambda s: s[1] - s[0])
            found.append(Finding(text, span[0], span[1] - span[0], secret))
            if secret and 0.7 <= kind < 0.75 and span == whole:  # the key is the secret, not its address
                a, b = max(spans, key=lambda s: s[1] - s[0])
                found.append(Finding(text, a, b - a, 0))
    return found[:n]


@dataclass(frozen=True)
class Forest:
    """Trees as rows (feature, threshold, left, right, share of secrets); leaves have feature -1."""

    trees: tuple[np.ndarray, ...]

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for tree in self.trees:
            at = np.zeros(len(x), int)
            while len(open_rows := np.flatnonzero(tree[at, 0] >= 0)):
                node = tree[at[open_rows]]
                right = x[open_rows, node[:, 0].astype(int)] > node[:, 1]
                at[open_rows] = np.where(right, node[:, 3], node[:, 2]).astype(int)
            total += tree[at, 4]
        return total / max(len(self.trees), 1)


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, nodes: list[list[float]]) -> int:
    at = len(nodes)
    nodes.append([-1, 0, 0, 0, float(y.mean())])
    if depth == 0 or len(y) < 8 or y.min() == y.max():
        return at
    best = (1e-12, -1, 0.0)
    whole = y.mean() * (1 - y.mean())
    for f in rng.choice(x.shape[1], size=max(1, int(x.shape[1] ** 0.5) + 1), replace=False):
        marks = np.unique(np.quantile(x[:, f], np.linspace(0.03, 0.97, 24)))
        right = x[:, f][:, None] > marks
        n, ones = right.sum(0), (right * y[:, None]).sum(0)
        ok = (n > 2) & (n < len(y) - 2)
        if ok.any():
            p, q = ones / np.maximum(n, 1), (y.sum() - ones) / np.maximum(len(y) - n, 1)
            gain = np.where(ok, whole - (n * p * (1 - p) + (len(y) - n) * q * (1 - q)) / len(y), -1)
            k = int(gain.argmax())
            best = max(best, (float(gain[k]), int(f), float(marks[k])))
    if best[1] >= 0:
        right = x[:, best[1]] > best[2]
        nodes[at][:2] = best[1:]
        nodes[at][2] = _grow(x[~right], y[~right], rng, depth - 1, nodes)
        nodes[at][3] = _grow(x[right], y[right], rng, depth - 1, nodes)
    return at


def fit_forest(findings: Iterable[Finding], path: str | None = None, trees: int = 40, depth: int = 10, seed: int = 7) -> Forest:
    """A random forest over labelled findings; each tree sees a resampled set and few features per cut."""
    words, found = dictionary(path or tokenizer_path()), list(findings)
    x = np.array([describe(f.text, f.start, f.start + f.length, words) for f in found], float)
    y = np.array([f.label for f in found], float)
    rng, grown = np.random.default_rng(seed), []
    for _ in range(trees if len(y) else 0):
        rows, nodes = rng.integers(0, len(y), len(y)), []
        _grow(x[rows], y[rows], rng, depth, nodes)
        grown.append(np.array(nodes))
    return Forest(tuple(grown))


def train(reviewed: DataFrame | None = None, path: str | None = None, max_rows: int = 20_000) -> Forest:
    """A forest from the example findings and at most ``max_rows`` of ``reviewed`` (text, start, length, label)."""
    found: list[Finding] = example_findings()
    if reviewed is not None:
        rows = reviewed.select("text", "start", "length", "label").dropna().orderBy(F.xxhash64("text", "start")).limit(max_rows)
        found += [Finding(*r) for r in rows.collect()]
    return fit_forest(found, path)


def secrets_in(texts: Sequence[str | None], forest: Forest, words: frozenset[str], threshold: float) -> Iterator[list[tuple[int, int, float]]]:
    """(start, end, probability) of the secrets in each text; those that overlap count as one."""
    spans = [candidates(t or "") for t in texts]
    x = np.array([describe(t, a, b, words) for t, found in zip(texts, spans) for a, b in found], float)
    p = iter(forest.probability(x).tolist() if len(x) else ())
    for found in spans:
        secrets: list[tuple[int, int, float]] = []
        for (a, b), q in zip(found, p) if found else ():
            if q >= threshold and secrets and a < secrets[-1][1]:
                a, end, most = secrets.pop()
                b, q = max(b, end), max(q, most)
            if q >= threshold:
                secrets.append((a, b, q))
        yield secrets


def find_secrets(docs: DataFrame, forest: Forest, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, start, length, probability), one row per secret in ``docs`` (doc_id, text).

    start counts characters from 0.  Missing texts have none; repeated rows repeat theirs.
    """
    path = path or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary(path)
        for batch in batches:
            found = secrets_in(batch.column(1).to_pylist(), forest, words, threshold)
            rows = [(i, a, b - a, p) for i, spans in zip(batch.column(0).to_pylist(), found) for a, b, p in spans]
            columns, kinds = list(zip(*rows)) or [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "probability"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, probability double")


def redact(docs: DataFrame, forest: Forest, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; other columns and rows stay."""
    path, at = path or tokenizer_path(), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary(path)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(secrets_in(texts, forest, words, threshold)):
                for a, b, _ in reversed(spans):
                    texts[i] = texts[i][:a] + MARK + texts[i][b:]
            yield batch.set_column(at, "text", pa.array(texts, batch.column(at).type))

    return docs.mapInArrow(run, docs.schema)
