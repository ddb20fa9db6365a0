"""Quality rules learned as a decision list from labelled text statistics.

Sequential covering: a rule, a conjunction of thresholds, grows on one part of the labelled rows, is
pruned on the other, and takes the rows it covers out of the way of the next.  The list becomes one
ordered Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

#: Labelled rows that the rules are learned from at most, picked by a hash of their id.
MAX_LABELLED = 20_000
#: Thresholds tried for each statistic; rules in a list; conditions in a rule.
THRESHOLDS, MAX_RULES, MAX_CONDITIONS = 16, 12, 4
#: A rule must reject at least so many bad rows of the pruning part, and so large a share of what it covers.
LEAST_COVERED, LEAST_PRECISION = 5, 0.9

_SPACE = r"[\x20\x09-\x0D]+"
#: Ratios that the rules look at, from the columns of ``statistics``.
FEATURES = {
    "words": "n_words",
    "characters a word": "word_chars / n_words",
    "symbols a word": "n_symbols / n_words",
    "marks a word": "n_marks / n_words",
    "capitals a character": "n_capitals / word_chars",
    "repeated lines a word": "n_dup_lines / n_words",
    "repeated words a word": "n_repeat_words / n_words",
}


@dataclass(frozen=True)
class Condition:
    """``feature`` at least (or below) ``threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def holds(self, row) -> bool:
        return (row[self.feature] >= self.threshold) == self.at_least

    def column(self, of: dict[str, Column]) -> Column:
        return of[self.feature] >= self.threshold if self.at_least else of[self.feature] < self.threshold


Rule = tuple[Condition, ...]


def statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 8) -> DataFrame:
    """id and counts of every text; a null or empty one has zeros.

    ``n_words`` words (runs of anything but white space), ``word_chars`` their characters, ``n_symbols``
    of ``#*$%&|<>``, ``n_marks`` of ``!?``, ``n_capitals`` of A-Z, ``n_dup_lines`` lines with a word that
    equal an earlier one, ``n_repeat_words`` words in runs of ``window`` words found twice or more.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Spark evaluates a column once only where it is one: each step below is a projection of its own.
    split = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text", F.array_remove(F.split("text", _SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - window),
                         lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(window))))
    runs = F.when(F.size("words") > window, hashes).otherwise(F.array().cast("array<bigint>"))
    split = split.withColumn("runs", runs)
    repeated = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), _covered(F.col("runs"), window)).otherwise(0)

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")

    return split.select(
        "id", F.size("words").cast("long").alias("n_words"), F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"), count("!?").alias("n_marks"), count("A-Z").alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"))


def _covered(runs: Column, window: int) -> Column:
    """Words covered by runs whose hash occurs twice or more; runs start at consecutive words."""
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Sorted by hash, a repeated run has a neighbour with the same one.
    same = F.zip_with(placed, F.concat(F.slice(placed, 2, F.size(runs)), F.array(F.lit(None).cast("struct<hash:bigint,at:int>"))),
                      lambda a, b: F.struct(a["at"].alias("at"), F.coalesce(a["hash"] == b["hash"], F.lit(False)).alias("next")))
    before = F.concat(F.array(F.lit(False)), F.transform(same, lambda x: x["next"]))
    kept = F.filter(F.zip_with(same, before, lambda x, b: F.when(x["next"] | b, x["at"])), lambda x: x.isNotNull())
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def step(s: Column, at: Column) -> Column:
        return F.struct((at + window).alias("end"), (s["words"] + at + window - F.greatest(s["end"], at)).alias("words"))

    return F.aggregate(F.array_sort(kept), start, step, lambda s: s["words"])


def _ratios() -> dict[str, Column]:
    return {name: F.coalesce(F.expr(f"try_divide({x.replace(' / ', ', ')})") if " / " in x else F.col(x).cast("double"), F.lit(0.0))
            for name, x in FEATURES.items()}


def learn(counted: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that reject texts, from ``statistics`` and labels (doc_id, quality: 1 good, 0 bad).

    Of more than MAX_LABELLED labelled rows those with the least hash of their id are taken; rows
    without a label are left out.  Without bad rows there are no rules, and nothing is rejected.
    """
    picked = labels.filter("quality is not null").select(F.col("doc_id").alias("id"), (F.col("quality") < 1).alias("bad"), F.xxhash64("doc_id").alias("hash"))
    picked = picked.orderBy("hash", "id").limit(MAX_LABELLED)
    names = list(FEATURES)
    rows = counted.join(F.broadcast(picked), "id").select("bad", (F.pmod("hash", F.lit(3)) == 0).alias("prunes"), *(c.alias(n) for n, c in _ratios().items())).collect()
    grows, prunes = [r for r in rows if not r.prunes], [r for r in rows if r.prunes]
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (rule := _pruned(_grown(grows, names), prunes)):
        rules.append(rule)
        grows, prunes = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (grows, prunes))
    return rules


def _grown(rows: list, names: list[str]) -> Rule:
    """Conditions added one by one, each the one of the largest information gain, until only bad rows are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and any(r.bad for r in rows) and not all(r.bad for r in rows):
        bad = sum(r.bad for r in rows)
        base, best, chosen = math.log2(bad / len(rows)), 0.0, None
        for name in names:
            ordered = sorted((r[name], r.bad) for r in rows)
            values = [v for v, b in ordered if b]
            below = [0]
            for _, b in ordered:
                below.append(below[-1] + b)
            marks = {ordered[len(ordered) * k // THRESHOLDS][0] for k in range(1, THRESHOLDS)} | {values[len(values) * k // THRESHOLDS] for k in range(THRESHOLDS)}
            first = {}
            for i, (v, _) in enumerate(ordered):
                first.setdefault(v, i)
            for mark in marks:
                i = first[mark]
                for at_least, hit, size in ((True, bad - below[i], len(rows) - i), (False, below[i], i)):
                    if hit and (gain := hit * (math.log2(hit / size) - base)) > best + 1e-9:
                        best, chosen = gain, Condition(name, at_least, (mark + ordered[max(0, i - 1)][0]) / 2 if i else mark)
        if chosen is None:
            break
        rule += (chosen,)
        rows = [r for r in rows if chosen.holds(r)]
    return rule


def _pruned(rule: Rule, rows: list) -> Rule:
    """The leading conditions that do best on rows the rule hasn't seen; none if they do badly."""
    best, chosen = 0.0, ()
    for n in range(len(rule), 0, -1):
        covered = [r.bad for r in rows if all(c.holds(r) for c in rule[:n])]
        bad = sum(covered)
        if bad >= LEAST_COVERED and bad / len(covered) >= LEAST_PRECISION and (worth := (2 * bad - len(covered)) / len(covered) * math.log(1 + bad)) > best:
            best, chosen = worth, rule[:n]
    return chosen


def verdict(rules: list[Rule]) -> Column:
    """The list as one expression over ``statistics``: the number from 1 of the first rule that rejects a text, else null."""
    of, out = _ratios(), None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(of)
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(None).cast("int") if out is None else out


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``statistics`` of every text with ``rule``, the number of the learned rule that rejects it, or null."""
    counted = checkpointed(statistics(docs))
    return counted.withColumn("rule", verdict(learn(counted, labels)))
