"""Quality rules: a decision list learned from labelled document statistics.

``text_statistics`` turns each whole text into countable facts, all with built-in
SQL functions.  ``learn_rules`` finds an ordered list of rules, each a conjunction of
threshold tests that rejects a document, by sequential covering: grow a rule one
test at a time on two thirds of the labelled rows, cut it back on the last third,
set aside what it covers, repeat.  ``RuleList.keeps`` is the list as one Spark
conditional expression, so applying it costs no more than a few comparisons.

Missing and empty texts have no words and all counts zero.  Labels that are missing,
all alike, or fit no document leave the list empty, which keeps everything.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.session import drop_written, materialize

#: White space between words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: The counts of ``text_statistics``.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_runs", "n_distinct_words")


def text_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` packed into the struct ``row``, beside one long column per name in ``STATISTICS``.

    Packing keeps columns of ``rows`` apart from the counts whatever their names are.
    n_repeat_words counts the words inside 5-word windows that occur twice or more;
    windows are compared by a 64-bit hash.  Each step is its own projection that the
    next one refers to more than once, so that no array is computed again per element.
    """
    body = F.coalesce(text, F.lit(""))
    base = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.array_remove(F.split(body, SPACES), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
    )
    counted = base.select(
        "row",
        "n_symbols",
        "n_capital_runs",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    later = lambda i, k: F.get("hashes", i + k)
    windowed = counted.withColumn(
        "windows",
        F.transform(
            F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[later(i, k) for k in range(1, WINDOW)]),
        ),
    )
    none = F.array().cast("array<struct<window:bigint,at:int>>")
    ordered = windowed.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))),
        ).otherwise(none),
    )
    same = lambda e, i: F.coalesce(F.get("ordered", i)["window"] == e["window"], F.lit(False))
    repeated = ordered.withColumn(
        "starts",
        F.sort_array(F.transform(F.filter("ordered", lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["at"])),
    )
    covered = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return repeated.select("row", total.alias("n_repeat_words"), *[c for c in STATISTICS if c != "n_repeat_words"])


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


#: What rules may test: a name and how the statistics give it.
FEATURES = {
    "words": lambda: F.col("n_words").cast("double"),
    "word_length": lambda: _share("word_chars", "n_words"),
    "symbol_share": lambda: _share("n_symbols", "word_chars"),
    "duplicate_line_share": lambda: _share("n_dup_lines", "n_lines"),
    "repeated_word_share": lambda: _share("n_repeat_words", "n_words"),
    "capital_run_share": lambda: _share("n_capital_runs", "n_words"),
    "distinct_word_share": lambda: _share("n_distinct_words", "n_words"),
}


@dataclass(frozen=True)
class Test:
    """One threshold test: the feature is at least ``threshold``, or below it."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


@dataclass(frozen=True)
class RuleList:
    """Rejecting rules in order; a document that none of them fits is kept."""

    rules: tuple[tuple[Test, ...], ...] = field(default=())

    def keeps(self) -> Column:
        """True for kept documents, over the columns of ``text_statistics``."""
        return F.coalesce(self.fired() == 0, F.lit(True))

    def fired(self) -> Column:
        """The number, from 1, of the first rule that rejects the document; else 0."""
        chain = None
        for k, rule in enumerate(self.rules, 1):
            fits = reduce(lambda a, b: a & b, [t.column() for t in rule])
            chain = F.when(fits, k) if chain is None else chain.when(fits, k)
        return F.lit(0) if chain is None else chain.otherwise(0)

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules) or "keep all"


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    min_precision: float = 0.95,
    max_rules: int = 8,
    max_tests: int = 4,
    n_cuts: int = 24,
) -> RuleList:
    """The decision list that tells documents labelled ``quality`` 0 from those labelled 1.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality.  It is fitted on at
    most ``max_rows`` labelled documents, chosen by a hash of their ids.  A rule must
    reject with at least ``min_precision`` on rows it was not grown on.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    facts = text_statistics(texts, F.col("text")).select(
        (F.col("row.quality") == 0).cast("long").alias("bad"),
        (F.pmod(F.xxhash64("row.doc_id", F.lit(1)), F.lit(3)) > 0).alias("grow"),
        *[f().alias(name) for name, f in FEATURES.items()],
    )
    table = materialize(facts, "labelled-statistics")
    try:
        return _cover(table, min_precision, max_rules, max_tests, n_cuts)
    finally:
        drop_written(table)


def _bin(feature: str, cuts: Sequence[float]) -> Column:
    """How many of the ascending ``cuts`` the feature reaches."""
    reached = F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c <= F.col(feature))
    return F.size(reached)


def _cover(table: DataFrame, min_precision: float, max_rules: int, max_tests: int, n_cuts: int) -> RuleList:
    steps = [k / n_cuts for k in range(n_cuts + 1)]
    marks = table.agg(
        *[F.percentile_approx(F.when(F.col("bad") == b, F.col(f)), steps, 1000).alias(f"{f}_{b}") for f in FEATURES for b in (0, 1)]
    ).first()
    if any(marks[f"{f}_{b}"] is None for f in FEATURES for b in (0, 1)):
        return RuleList()
    # Cuts lie halfway between neighbouring marks, so that values near a mark stay on its side.
    cuts = {}
    for f in FEATURES:
        seen = sorted({*marks[f"{f}_0"], *marks[f"{f}_1"]})
        cuts[f] = [(a + b) / 2 for a, b in zip(seen, seen[1:])]
    binned = materialize(
        table.select("bad", "grow", *[_bin(f, cuts[f]).alias(f) for f in FEATURES]),
        "binned-statistics",
    )

    def holds(test: tuple[str, bool, int]) -> Column:
        f, at_least, k = test
        return F.col(f) > k if at_least else F.col(f) <= k

    def both(tests: Sequence[tuple[str, bool, int]]) -> Column:
        return reduce(lambda a, b: a & b, map(holds, tests), F.lit(True))

    rules: list[list[tuple[str, bool, int]]] = []
    left = F.lit(True)
    try:
        while len(rules) < max_rules:
            tests = _grow(binned.where("grow").where(left), both, cuts, max_tests)
            if not tests:
                break
            tests, good = _prune(binned.where("not grow").where(left), both, tests, min_precision)
            if not good:
                break
            rules.append(tests)
            left = left & ~both(tests)
    finally:
        drop_written(binned)
    return RuleList(tuple(tuple(Test(f, up, cuts[f][k]) for f, up, k in tests) for tests in rules))


def _grow(rows: DataFrame, both, cuts: dict[str, list[float]], max_tests: int) -> list[tuple[str, bool, int]]:
    """Adds the test with the highest information gain until the rule covers bad rows only."""
    tests: list[tuple[str, bool, int]] = []
    while len(tests) < max_tests:
        per_bin = (
            rows.where(both(tests))
            .select("bad", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("bin")) for f in cuts])).alias("x"))
            .groupBy("x.f", "x.bin")
            .agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
            .collect()
        )
        counts: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in cuts}
        for r in per_bin:
            counts[r["f"]][r["bin"]] = (r["bad"], r["n"])
        bad, n = (sum(v[i] for v in next(iter(counts.values())).values()) for i in (0, 1))
        if not bad or bad == n:
            return tests
        best, chosen = 1e-9, None
        for f, bins in counts.items():
            below_bad = below_n = 0
            for k in range(len(cuts[f])):
                b, m = bins.get(k, (0, 0))
                below_bad, below_n = below_bad + b, below_n + m
                for up, p, t in ((True, bad - below_bad, n - below_n), (False, below_bad, below_n)):
                    gain = p * (math.log2(p / t) - math.log2(bad / n)) if p else 0.0
                    if gain > best * (1 + 1e-12):
                        best, chosen = gain, (f, up, k)
        if chosen is None:
            return tests
        tests.append(chosen)
    return tests


def _prune(rows: DataFrame, both, tests: list, min_precision: float) -> tuple[list, bool]:
    """The shortest start of the rule that is best on other rows, and whether it is precise enough."""
    sums = rows.agg(
        *[F.coalesce(F.sum(F.when(both(tests[: k + 1]), F.col("bad"))), F.lit(0)).alias(f"bad{k}") for k in range(len(tests))],
        *[F.count(F.when(both(tests[: k + 1]), 1)).alias(f"n{k}") for k in range(len(tests))],
    ).first()
    worth = [(2 * sums[f"bad{k}"] - sums[f"n{k}"]) / max(sums[f"n{k}"], 1) for k in range(len(tests))]
    k = worth.index(max(worth))
    return tests[: k + 1], sums[f"bad{k}"] > 0 and sums[f"bad{k}"] >= min_precision * sums[f"n{k}"]


def judge(docs: DataFrame, rules: RuleList) -> DataFrame:
    """``docs`` as the struct ``row``, its statistics, and the columns base_failed, rule and kept.

    base_failed: fewer than 10 words, or over a fifth of them in repeated 5-word windows.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # A filter on the verdict that the optimizer moved below the statistics would repeat
    # them many times over.  It cannot move below a row number that the verdict refers to.
    counted = text_statistics(docs, F.col("text")).withColumn("at", F.monotonically_increasing_id())
    kept = ~failed & rules.keeps() & (F.col("at") >= 0)
    return counted.select("row", *STATISTICS, failed.alias("base_failed"), rules.fired().alias("rule"), kept.alias("kept"))


def keep_good(docs: DataFrame, rules: RuleList) -> DataFrame:
    """The documents that pass the base checks and the rules, with their own columns only."""
    return judge(docs, rules).where("kept").select("row.*")
