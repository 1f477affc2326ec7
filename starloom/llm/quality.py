"""Learned decision lists for text quality.

Sequential covering: from labelled statistics, conjunctions of thresholds are grown and pruned
one after another, each for the rejected texts that the earlier ones leave. The list becomes one
ordered conditional expression, so scoring a corpus is a plain projection. Only built-in
functions touch the texts; learning reads counts of binned rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: A text with fewer words fails.
MIN_WORDS = 20
#: A text fails if over so many percent of its words lie in repeated windows.
MAX_REPEATED_PERCENT = 30
_WINDOW = 8
#: What the rules may test, each from the counts that with_text_counts adds.
FEATURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
}


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts of words, lines, symbols and repeats of the whole text; a null text is empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words inside 8-word windows that occur twice or more in the text, the first time included.
    Columns with the names of the counts are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = body
    for c in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    ordered = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twin(s: Column, j: Column) -> Column:
        return (s["h"] == F.get("__ordered", j - 1)["h"]) | (s["h"] == F.get("__ordered", j + 1)["h"])

    starts = F.sort_array(F.array_compact(F.transform("__ordered", lambda s, j: F.when(twin(s, j), s["i"]))))
    reach = F.transform("__starts", lambda p, j: F.least(F.lit(_WINDOW), F.coalesce(F.get("__starts", j + 1) - p, F.lit(_WINDOW))))
    counted = (
        docs.withColumn("__words", F.array_remove(F.split(spaced, " "), ""))
        .withColumn("__lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(body, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_exclamations", F.regexp_count(body, F.lit("!")).cast("long"))
        .withColumn("n_capitals", F.regexp_count(body, F.lit("[A-Z]")).cast("long"))
        .withColumn("n_digits", F.regexp_count(body, F.lit("[0-9]")).cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("__lines")))
        .withColumn("__windows", F.transform("__words", lambda word: F.xxhash64(word)))
    )
    for step in (1, 2, 4):  # hashes of 2, 4, then 8 words, each from two of the hashes before
        counted = counted.withColumn("__windows", _longer("__windows", step))
    whole = F.slice("__windows", 1, F.greatest(F.size("__words") - (_WINDOW - 1), F.lit(0)))
    return (
        counted.withColumn("__windows", whole)
        .withColumn("__ordered", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), ordered))
        .withColumn("__starts", starts)
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .drop("__words", "__lines", "__windows", "__ordered", "__starts")
    )


def _longer(hashes: str, step: int) -> Column:
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def base_failed() -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(f"coalesce({_safe(self.feature)}, 0D)")
        return value > self.threshold if self.above else value <= self.threshold


#: A rule rejects the texts that meet all of its conditions.
Rule = tuple[Condition, ...]


def _safe(feature: str) -> str:
    top, _, bottom = FEATURES[feature].partition(" / ")
    return f"try_divide(double({top}), double({bottom}))" if bottom else f"double({top})"


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    max_rows: int = 20_000,
    bins: int = 24,
    min_precision: float = 0.9,
    min_share: float = 0.005,
    max_rules: int = 12,
) -> list[Rule]:
    """Rules that reject texts like those labelled 0, from at most ``max_rows`` labelled rows.

    ``labels`` has a key and 0 or 1 (rows with nulls don't count). Two thirds of the rows grow a rule, the rest prune it. A rule stays
    only if at least ``min_precision`` of what it rejects is labelled 0, in either part. Without
    rows of both labels there are no rules.
    """
    sample = (
        labels.where(F.col(key).isNotNull() & F.col(quality).isin(0, 1))
        .groupBy(F.col(key).alias("__key"))
        .agg(F.min(quality).alias("good"))
        .orderBy(F.xxhash64("__key"), "__key")
        .limit(max_rows)
    )
    names = list(FEATURES)
    rows = docs.select(F.col(key).alias("__id"), F.col(text).alias("__text"))
    rows = rows.join(F.broadcast(sample), F.col("__id") == F.col("__key"))  # at most max_rows keys
    seen = with_text_counts(rows, "__text").select(
        "good", base_failed().alias("failed"), (F.pmod(F.xxhash64(F.lit(7), "__key"), F.lit(3)) == 0).alias("prunes"), *[F.expr(f"coalesce({_safe(n)}, 0D)").alias(n) for n in names]
    )
    seen = checkpointed(seen).where("not failed")
    levels = [i / bins for i in range(1, bins)]
    found = seen.agg(*[F.percentile_approx(n, levels, 1000).alias(n) for n in names]).first()
    cuts = {n: sorted(set(found[n] or ())) for n in names}
    if not any(cuts.values()):
        return []
    # Halfway to the next value that occurs, a cut parts the same rows and has room on both sides.
    following = seen.agg(*[F.array(*[F.min(F.when(F.col(n) > c, F.col(n))) for c in cuts[n]] or [F.lit(0.0)]).alias(n) for n in names]).first()
    cuts = {n: [(c + after) / 2 for c, after in zip(cuts[n], following[n]) if after is not None] for n in names}
    binned = [sum([(F.col(n) > c).cast("int") for c in cuts[n]], F.lit(0)).alias(n) for n in names]
    rows = seen.select("good", "prunes", *binned).groupBy("prunes", *names).agg(F.sum(1 - F.col("good")).alias("bad"), F.sum("good").alias("good"))
    cells = [(r["prunes"], tuple(r[n] for n in names), r["bad"], r["good"]) for r in rows.collect()]  # at most max_rows
    grow, prune = ([c[1:] for c in cells if c[0] == part] for part in (False, True))
    total = sum(bad + good for _, bad, good in grow)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        tests = _prune(_grow(grow, len(names), cuts, names), prune)
        bad, good = _covered(grow, tests)
        bad_held, good_held = _covered(prune, tests)
        sure = bad >= min_precision * (bad + good) and bad_held >= min_precision * (bad_held + good_held)
        if not tests or not sure or bad < max(3, min_share * total):
            break
        rules.append(tuple(Condition(names[f], above, cuts[names[f]][level]) for f, above, level in tests))
        grow = [c for c in grow if not _meets(c[0], tests)]
        prune = [c for c in prune if not _meets(c[0], tests)]
    return rules


#: A test on binned values: feature, above or not, and the cut that separates the bins.
_Test = tuple[int, bool, int]
_Cell = tuple[tuple[int, ...], int, int]


def _meets(values: tuple[int, ...], tests: Sequence[_Test]) -> bool:
    return all((values[f] > level) == above for f, above, level in tests)


def _covered(cells: list[_Cell], tests: Sequence[_Test]) -> tuple[int, int]:
    inside = [c for c in cells if _meets(c[0], tests)]
    return sum(c[1] for c in inside), sum(c[2] for c in inside)


def _grow(cells: list[_Cell], features: int, cuts: dict[str, list[float]], names: list[str], most: int = 4) -> list[_Test]:
    """Add the test with the best gain until no good text is left inside."""
    tests: list[_Test] = []
    bad, good = _covered(cells, tests)
    while good and bad and len(tests) < most:
        best: tuple[float, _Test | None] = (1e-9, None)
        before = math.log2(bad / (bad + good))
        for f in range(features):
            n = len(cuts[names[f]]) + 1
            bads, goods = [0] * n, [0] * n
            for values, b, g in cells:
                bads[values[f]] += b
                goods[values[f]] += g
            low_bad = low_good = 0
            for level in range(n - 1):
                low_bad, low_good = low_bad + bads[level], low_good + goods[level]
                for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    if b and (gain := b * (math.log2(b / (b + g)) - before)) > best[0]:
                        best = (gain, (f, above, level))
        if best[1] is None:
            break
        tests.append(best[1])
        cells = [c for c in cells if _meets(c[0], tests[-1:])]
        bad, good = _covered(cells, ())
    return tests


def _prune(tests: list[_Test], held: list[_Cell]) -> list[_Test]:
    """Drop last tests while that doesn't make the rule worse on rows that it wasn't grown on."""

    def worth(n: int) -> float:
        bad, good = _covered(held, tests[:n])
        return (bad - good) / (bad + good) if bad + good else -1.0

    return tests[: max(range(1, len(tests) + 1), key=lambda n: (round(worth(n), 3), -n))] if tests else []


def rejecting_rule(rules: Sequence[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects the text; null if none does."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        verdict = F.when(meets, i).otherwise(verdict)
    return verdict


def _judged(docs: DataFrame, rules: Sequence[Rule], text: str) -> DataFrame:
    return (
        with_text_counts(docs, text)
        .withColumn("base_failed", base_failed())
        .withColumn("rule", rejecting_rule(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with their text counts, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the learned rule that rejects the text, or null. Repeated rows are judged alike.
    """
    return _judged(docs, learn_rules(docs, labels, key, text), text)


def accepted(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns as they are."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"), F.col(text).alias("__text"))
    # The row number holds the filter above the projection; pushed below, it would count all words again.
    judged = _judged(rows, learn_rules(docs, labels, key, text), "__text").withColumn("__at", F.monotonically_increasing_id())
    return judged.where("kept and __at >= 0").select("__row.*")
