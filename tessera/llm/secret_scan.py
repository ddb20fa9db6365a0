"""Secret scans: a trigram inverted index tells which texts a rule's regular expression can match.

A Boolean query of trigrams that any match must contain is derived from each rule.  Posting lists,
cut into blocks of documents, are intersected and united by that query, and only the documents found
are scanned.  A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_parser = re._parser


@dataclass(frozen=True)
class Rule:
    """Secrets of one kind: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: The kinds always reported.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
#: Well-known forms of keys and tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: Documents in a block of the posting lists, about.
BLOCK_DOCUMENTS = 2_000

#: A query: ("and" or "or", parts), or a trigram.  An empty "and" holds for every text.
Query = tuple | str
ANY: Query = ("and", ())


def trigram_query(pattern: str) -> Query:
    """The trigrams that any match of ``pattern`` has in lower case, as a Boolean query."""
    return _query(_parser.parse(pattern))


def _query(items) -> Query:
    """Runs of certain characters give their trigrams; alternatives are united; the rest demands nothing."""
    parts: list[Query] = []
    run = ""

    def flush() -> None:
        nonlocal run
        parts.extend(run[i:i + 3] for i in range(len(run) - 2))
        run = ""

    for name, value in items:
        name = str(name)
        if name == "LITERAL":
            run += chr(value).lower()
            continue
        if name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] == 1 == value[1] and len(value[2]) == 1 and str(value[2][0][0]) == "LITERAL":
            run += chr(value[2][0][1]).lower()
            continue
        flush()
        if name == "SUBPATTERN":
            parts.append(_query(value[3]))
        elif name == "BRANCH":
            parts.append(_any([_query(x) for x in value[1]]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
            parts.append(_query(value[2]))
    flush()
    flat = dict.fromkeys(y for x in parts for y in (x[1] if isinstance(x, tuple) and x[0] == "and" else (x,)))
    return ("and", tuple(flat))


def _any(parts: list[Query]) -> Query:
    return ANY if ANY in parts else ("or", tuple(parts))


def _trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """block, trigram, ids: posting lists of ``docs`` (id, text), cut into blocks of documents by their id."""
    lower = F.lower("text")
    found = F.array_compact(F.array(*(F.when(F.contains(lower, F.lit(g)), F.lit(g)) for g in trigrams)))
    postings = docs.select("id", F.explode(found).alias("trigram"))
    blocks = F.lit(max(1, docs.select("id").count() // BLOCK_DOCUMENTS))
    return postings.groupBy(F.pmod(F.xxhash64("id"), blocks).alias("block"), "trigram").agg(F.collect_set("id").alias("ids"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """id, kinds: the documents that satisfy the queries of some kinds."""
    trigrams = sorted(set().union(*map(_trigrams, queries.values())))
    column = {g: f"t{i}" for i, g in enumerate(trigrams)}
    none = F.array().cast(index.schema["ids"].dataType)
    lists = index.groupBy("block").agg(*(F.coalesce(F.first(F.when(F.col("trigram") == g, F.col("ids")), ignorenulls=True), none).alias(c)
                                         for g, c in column.items()))

    def evaluate(query: Query) -> Column:
        if isinstance(query, str):
            return F.col(column[query])
        return reduce(F.array_intersect if query[0] == "and" else F.array_union, map(evaluate, query[1]))

    pairs = [lists.select(F.lit(kind).alias("kind"), F.explode(evaluate(q)).alias("id")) for kind, q in queries.items()]
    return reduce(DataFrame.unionAll, pairs).groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Structs (start, number, end) of the rule's matches in code points; matches that are too short are dropped."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
                           F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("own"),
                           F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"))
    empty = F.array().cast("array<struct<start:int,number:int,end:int>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["size"]
        one = F.array(F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"] >= rule.least, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    matches = F.filter(matches, lambda m: m["size"].isNotNull())
    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and spans (array of start, number of the rule, end; in that order) of every row of ``docs``.

    Positions count code points, the end is exclusive.  A null text is empty.  A row without an id
    can't be indexed and is scanned by every rule; rows that share an id are scanned by the rules of either.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) != ANY}
    if queries:
        index = trigram_index(rows, sorted(set().union(*map(_trigrams, queries.values()))))
        rows = rows.join(candidates(index, queries), "id", "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,number:int,end:int>>")

    def of(number: int, rule: Rule) -> Column:
        wanted = F.col("id").isNull() | F.array_contains("kinds", rule.kind) if rule.kind in queries else F.lit(True)
        if rule.group == 0 and rule.pattern.endswith("]+") and rule.least > 1:  # a long run is needed: a quick look first
            wanted = wanted & F.col("text").rlike(f"{rule.pattern[rule.pattern.rindex('['):-1]}{{{max(1, rule.least - rule.pattern.rindex('['))}}}")
        return F.when(wanted, spans(F.col("text"), rule, number)).otherwise(none)

    return rows.select("id", F.array_sort(F.concat(*(of(i, r) for i, r in enumerate(rules)))).alias("spans"))


def written(found: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["number"]), s["start"], s["end"])), ",")
