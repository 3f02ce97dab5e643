"""SentencePiece round trips, periodic runs and ranked search on small made-up rows, against the library and brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from redeemkit.llm import lexical_search, periodic_runs, piece_merges

DOCS = "doc_id long, text string, terms string, n long, item long"
rng = random.Random(11)
TEXTS = [None, "", " ", "  a  b", "One, two.\nThree", "x " * 3000, "a" * 3000, "▁▁x▁ y", "é 你好 \U0001f600\x00\x07", "the cat the cat the cat the cat the", "<s>hi</s><unk>", "\tif (x) {\n        go()" + " " * 33]
TEXTS += ["".join(rng.choice("ethanorsiSTION \n0é▁") for _ in range(400)) for _ in range(40)]
ROWS = [(i, t, "w", 1, 2) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "w", 1, 2), (None, "the cat", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_merges.model_path())


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_equal_the_library(docs, library):
    encoded = piece_merges.encode_documents(docs)
    want = [(i, library.encode(t or "")) for i, t, *_ in ROWS]
    assert sorted(((r["doc_id"], r["ids"]) for r in encoded.collect()), key=str) == sorted(want, key=str)
    decoded = piece_merges.decode_documents(encoded).collect()
    assert Counter(map(tuple, decoded)) == Counter((i, library.decode(ids)) for i, ids in want)
    digests = piece_merges.round_trip_digests(docs).collect()
    assert Counter(map(tuple, digests)) == Counter((i, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids))) for i, ids in want)
    assert piece_merges.round_trip_digests(docs.where("false")).count() == 0


def test_any_ids_decode_as_in_the_library(library):
    encoder = piece_merges.piece_encoder(piece_merges.model_path())
    for _ in range(3000):
        ids = [rng.choice((0, 1, 2, rng.randint(3, 258), rng.randint(3, 258), rng.randint(259, 31999))) for _ in range(rng.randint(0, 7))]
        assert encoder.decode(ids) == library.decode(ids), ids


def test_slices_and_a_full_memory_change_nothing(library):
    encoder = piece_merges.PieceEncoder(piece_merges.model_path(), most_segments=50)
    encoder._SLICE = 70
    for _ in range(3):
        assert [ids.tolist() for ids in encoder.encode_all([t or "" for t in TEXTS])] == [library.encode(t or "") for t in TEXTS]


def _runs(words):
    """All maximal runs, by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive():
    words = [str(rng.randint(0, 3)) for _ in range(rng.choice((0, 1, 5, 6, 30, 120)))]
    for _ in range(rng.randint(0, 3)):
        at, root = rng.randint(0, len(words)), [str(rng.randint(0, 4)) for _ in range(rng.randint(1, 9))]
        words[at:at] = (root * 9)[: rng.randint(1, 80)]
    return words


@pytest.mark.parametrize("slice_words", [60, 1 << 18])
def test_runs_match_brute_force(slice_words):
    texts = [_repetitive() for _ in range(900)]
    texts[100:130] = [texts[7]] * 30
    for words, (_, runs) in zip(texts, periodic_runs.runs_of_texts(map(" ".join, texts), slice_words), strict=True):
        assert runs == _runs(words), words


def test_runs_of_documents(docs):
    runs = {r["doc_id"]: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(runs) == len({r[0] for r in ROWS})
    assert tuple(runs[9])[1:6] == (1, 0, 9, 2, 4500) and runs[9]["runs_sha256"] == _sha("0,9,2\n") and runs[9]["collapsed_sha256"] == _sha("the cat")
    assert tuple(runs[5])[1:6] == (1, 0, 3000, 1, 3000000)
    assert tuple(runs[0]) == (0, 0, None, None, None, None, _sha(""), _sha(""))
    assert {r["text"] for r in periodic_runs.collapse_runs(docs.where("doc_id in (4, 5, 9)")).collect()} == {"One, two. Three", "x", "the cat"}
    assert Counter(map(tuple, periodic_runs.periodic_runs(docs.where("doc_id in (5, 9)")).collect())) == {(5, 0, 3000, 1): 1, (9, 0, 9, 2): 2}
    assert periodic_runs.run_digests(docs.where("false")).count() == 0


def _ranking(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(term.findall(re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))) for i, t in docs]
    n, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    for item, text in items:
        asked = term.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) for w in asked}
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n // total
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in asked)
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]))


def test_ranked_documents_match_brute_force(spark, docs):
    common, rare = [f"w{i}" for i in range(30)], [f"Rare{i}é" for i in range(300)]
    text = lambda n: ", ".join(rng.choice(common if rng.random() < 0.8 else rare) for _ in range(n))
    rows = [(i, text(rng.choice((3, 20, 150)))) for i in range(700)]
    rows += [(1000 + i, rows[5][1]) for i in range(400)] + [(2000, None), (2001, ""), (None, rows[6][1]), (3, rows[3][1])]
    items = [(i, text(12)) for i in range(30)] + [(40, rows[5][1]), (41, None), (42, "unknown"), (43, "w1 w1 W1")]
    found = lexical_search.rank_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), spark.createDataFrame(items + items[:2], "item_id long, text string"), k=10, block_characters=3000)
    assert sorted(map(tuple, found.collect())) == sorted(_ranking(rows, items, 10))
    few = spark.createDataFrame([(1, "the cat")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, few, k=2).orderBy("rank").collect()] == [(1, 1, 9), (1, 2, 9)]
    assert lexical_search.rank_documents(docs.where("false"), few).count() == 0
    assert lexical_search.rank_documents(docs, few.where("false")).count() == 0


def test_small_trees_find_the_same(spark):
    """Trees of any leaf size give the scores of a plain scan."""
    sizes = np.array([rng.randint(0, 12) for _ in range(300)])
    ranks = np.concatenate([np.sort(rng.sample(range(40), n)) for n in sizes]).astype(np.int64)
    tf, m, ids = np.array([rng.randint(1, 5) for _ in ranks]), np.array([rng.randint(25, 300) for _ in sizes]), np.arange(300)
    asked = {3: 50, 7: 900, 20: 4000, 39: 5000, 77: 1}
    document = np.repeat(ids, sizes)
    gain = [asked.get(int(r), 0) * (10**9 * int(t) // (1000 * int(t) + 8 * int(m[d]))) for r, t, d in zip(ranks, tf, document)]
    want = sorted((-s, i) for i in range(300) if (s := sum(g for g, d in zip(gain, document) if d == i)) > 0)[:7]
    for leaf in (1, 3, 50, 1000):
        assert lexical_search.FrequencyTree(ids, m, sizes, ranks, tf, leaf).search(asked, [], 7) == want
