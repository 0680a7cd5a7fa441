"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes for good, for bad, or
abstains. No rule has the last word: expectation-maximisation estimates from
the votes of the whole corpus how reliable each rule is, and a document is kept
if its probability of being good reaches a threshold. Only the base conditions
(too few words, mostly repeated phrases) reject a document outright.

A NULL text has no words. Documents are measured one by one, so repeated rows
get equal verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.text import SPACES, let, words

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _chars_without(text: Column, unwanted: str) -> Column:
    return F.length(F.translate(text, unwanted, ""))


def repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Window hashes are sorted together with their positions, packed into one
    number each (position in the low bits); equal neighbours are repeats, which
    the full hashes confirm. Sorted positions then tell how far windows overlap."""
    def covered(windows: Column, mask: Column) -> Column:
        def at(packed: Column) -> Column:
            return packed.bitwiseAND(mask).cast("int")

        def repeats(order: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(windows, at(F.get(order, i))) == F.get(windows, at(F.get(order, j))),
                                  F.lit(False))
            return F.sort_array(F.transform(
                F.filter(order, lambda p, i: same(i, i + 1) | same(i, i - 1)), at))

        packed = F.transform(windows, lambda h, i: (h - h.bitwiseAND(mask)).bitwiseOR(i.cast("long")))
        return let(let(F.sort_array(packed), repeats), lambda places: F.aggregate(
            F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def low_bits(windows: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(windows)))) - 1

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda h, i: F.xxhash64(
            h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    return let(let(F.transform(found, lambda w: F.xxhash64(w)), windows_of), lambda windows: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        let(low_bits(windows), lambda mask: covered(windows, mask))).otherwise(0))


def measures(text: str = "text") -> dict[str, Column]:
    """The measures of a text, by name, all over the whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    return {
        "_words": counted,
        "word_chars": _chars_without(body, SPACES).cast("long"),
        "n_symbols": (F.length(body) - _chars_without(body, SYMBOLS)).cast("long"),
        "_lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
    }


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the measures added."""
    return (documents.withColumns(measures(text))
            .withColumns({"n_words": F.col("_words.n").cast("long"),
                          "n_repeat_words": F.col("_words.repeated").cast("long"),
                          "n_lines": F.col("_lines.n").cast("long"),
                          "n_dup_lines": (F.col("_lines.n") - F.col("_lines.distinct")).cast("long")})
            .drop("_words", "_lines"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a measured document: 1 good, -1 bad, 0 abstains."""
    n = F.greatest("n_words", F.lit(1))
    n_lines = F.greatest("n_lines", F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return {
        "markup": vote(F.col("n_symbols") > 0.1 * n, F.col("n_symbols") < 0.02 * n),
        "phrases": vote(F.col("n_repeat_words") > 0.3 * n, F.col("n_repeat_words") < 0.1 * n),
        "lines": vote((F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") > 0.3 * n_lines), F.col("n_dup_lines") < 0.1 * n_lines),
        "word_length": vote(~(F.col("word_chars") / n).between(3, 12), (F.col("word_chars") / n).between(4, 8)),
        "length": vote(F.col("n_words") < 20, F.col("n_words") >= 100),
    }


#: Chance that a rule objects when it votes, on bad and on good documents, as
#: believed before any data, and how many documents that belief is worth. A bad
#: document usually has one fault, which one rule sees and the others pass.
OBJECTS = {"bad": 0.25, "good": 0.005}
BELIEF_WEIGHT = 20.0
#: Share of good documents in the corpus. Votes alone cannot tell it: a corpus of
#: bad documents that no rule sees would look the same as one of good documents.
GOOD_SHARE = 0.8
#: Rules are written to object to at most this share of good documents. Without
#: the bound, the estimate would split the corpus by its most correlated rules
#: and call the faults that a single rule sees good.
MOST_FALSE_ALARMS = 0.005


def _chance(objects: float, vote: int) -> float:
    return {-1: objects, 0: 1.0, 1: 1 - objects}[vote]


def fit_votes(patterns: Iterable[tuple[tuple[int, ...], int]], n_rules: int,
              most_rounds: int = 200) -> list[dict[str, float]]:
    """Expectation-maximisation over (votes, documents) pairs: how often each
    rule objects, when it votes, to good and to bad documents. Abstaining says
    nothing about a document."""
    patterns = list(patterns)
    rules = [dict(OBJECTS) for _ in range(n_rules)]
    for _ in range(most_rounds):
        voted = [{c: BELIEF_WEIGHT for c in OBJECTS} for _ in rules]
        objected = [{c: BELIEF_WEIGHT * p for c, p in OBJECTS.items()} for _ in rules]
        for votes, n in patterns:
            odds = {c: share * math.prod(_chance(r[c], v) for r, v in zip(rules, votes))
                    for c, share in (("good", GOOD_SHARE), ("bad", 1 - GOOD_SHARE))}
            for c in odds:
                part = n * odds[c] / sum(odds.values())
                for i, v in enumerate(votes):
                    voted[i][c] += part * (v != 0)
                    objected[i][c] += part * (v == -1)
        before, rules = rules, [{c: objected[i][c] / voted[i][c] for c in OBJECTS} for i in range(n_rules)]
        for rule in rules:
            rule["good"] = min(rule["good"], MOST_FALSE_ALARMS)
        if all(abs(old[c] - new[c]) < 1e-9 for old, new in zip(before, rules) for c in OBJECTS):
            break
    return rules


def good_probability(rules: list[dict[str, float]]) -> Column:
    """Posterior probability that a measured document is good."""
    odds = F.lit(math.log(GOOD_SHARE / (1 - GOOD_SHARE)))
    for vote, rule in zip(rule_votes().values(), rules):
        gain = {v: math.log(_chance(rule["good"], v) / _chance(rule["bad"], v)) for v in (-1, 1)}
        odds = odds + F.when(vote == -1, gain[-1]).when(vote == 1, gain[1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge(measured_documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (probability of being good) and ``kept``.
    The rules' reliability is estimated from the votes of all given documents;
    only the counts of vote patterns, 3 to the number of rules at most, leave Spark."""
    votes = rule_votes()
    patterns = measured_documents.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    rules = fit_votes([(tuple(r)[:-1], r["count"]) for r in sorted(patterns)], len(votes))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured_documents.withColumn("base_failed", failed)
            .withColumn("quality", good_probability(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
