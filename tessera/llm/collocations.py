"""Collocations: word pairs, triples and quadruples that occur more often together than apart.

Frequent phrases are found in two steps.  First, mergeable Misra-Gries summaries, one for each part of the
phrases' hash space, leave out most rare phrases without ever holding all of them: what they subtract stays
below the threshold, so every frequent phrase survives.  Then the survivors alone are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.words import PHRASE_ENDS, PHRASED, Words, chunks, words_of
from tessera.session import checkpointed, ship_package

#: Words of the longest phrase.
LONGEST = 4
#: A counter holds the leading bits of a phrase's hash and, in the other bits, its count.
COUNT_BITS = 16
MOST = (1 << COUNT_BITS) - 1
#: Counters that a summary starts with; it grows where subtracting more could lose a frequent phrase.
CAPACITY = 1 << 16
#: The hash space has 2 ** PART_BITS parts, a summary each.  Raise it with the corpus, so that a summary fits into a task.
PART_BITS = 10
#: Surviving phrases are known by a map of 2 ** MAP_BITS bits, which is as large for every corpus.  Where it
#: is full, more rare phrases are counted, and left out afterwards.
MAP_BITS = 27


class Summary:
    """A Misra-Gries summary of hashed phrases, into which the counts of all tasks are merged, in any order.

    Counts are too low by ``lost`` at most.  That stays below half the threshold: before it would not, the
    capacity grows, and so it always exceeds the counted mass divided by the threshold.  All phrases with
    ``threshold`` occurrences survive, and none with half as many.
    """

    def __init__(self, threshold: int, capacity: int = CAPACITY):
        self.threshold, self.capacity, self.lost = threshold, capacity, 0
        self.held, self.size = [np.zeros(0, np.uint64)], 0

    def merge(self, counters: np.ndarray) -> None:
        self.held.append(counters)
        self.size += len(counters)
        if self.size > 2 * self.capacity:
            self._shrink()

    def _shrink(self) -> None:
        keys, counts = self._totals()
        if len(keys) > self.capacity:
            least = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            if 2 * (self.lost + least) < self.threshold:
                self.lost += least
                keys, counts = keys[counts > least], counts[counts > least] - least
            else:
                self.capacity = 2 * len(keys)
        self.held, self.size = [keys | counts.astype(np.uint64)], len(keys)

    def _totals(self) -> tuple[np.ndarray, np.ndarray]:
        counters = np.sort(np.concatenate(self.held))
        keys = counters & ~np.uint64(MOST)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        counts = np.add.reduceat((counters & np.uint64(MOST)).astype(np.int64), first) if len(first) else first
        return keys[first], np.minimum(counts, MOST)

    def survivors(self) -> np.ndarray:
        """The hashes of all phrases that may have ``threshold`` occurrences."""
        keys, counts = self._totals()
        return keys[counts + self.lost >= self.threshold]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ b) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


class Phrases:
    """The phrases of a batch of texts: where they begin and their hashes, of one length at a time.

    ``at`` are the first words of the phrases of ``length`` words, ``hashes`` theirs.  ``longer`` goes on to
    the next length, with phrases whose two parts of the present length are both in ``at``.
    """

    def __init__(self, words: Words, languages: pa.Array):
        self.words, self.length = words, 1
        row = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
        known = languages.dictionary_encode()
        self.names = known.dictionary
        tongue = np.array([xxh64_intdigest(x.as_py()) for x in self.names], np.uint64)
        self.language = np.asarray(known.indices)[row]
        self.own = np.array([xxh64_intdigest(w) for w in words.vocabulary.to_pylist()], np.uint64)[words.codes]
        self.at = np.arange(len(words.codes))
        self.hashes = _mixed(tongue[self.language], self.own) if len(row) else self.own

    def keep(self, bitmap: np.ndarray) -> None:
        """Only the phrases that ``bitmap`` knows."""
        place = self.hashes >> np.uint64(64 - MAP_BITS)
        known = (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
        self.at, self.hashes = self.at[known], self.hashes[known]

    def longer(self) -> None:
        last = self.at[:-1] + self.length
        goes_on = (self.at[1:] == self.at[:-1] + 1) & self.words.follows[np.minimum(last, len(self.own) - 1)] & (last < len(self.own))
        self.hashes = _mixed(self.hashes[:-1][goes_on], self.own[last[goes_on]])
        self.at = self.at[:-1][goes_on]
        self.length += 1

    def counters(self) -> np.ndarray:
        keys, counts = np.unique(self.hashes & ~np.uint64(MOST), return_counts=True)
        return keys | np.minimum(counts, MOST).astype(np.uint64)


def _phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[Phrases]:
    for chunk in chunks(batches, "text"):
        yield Phrases(words_of(chunk.column("text"), PHRASED, PHRASE_ENDS), chunk.column("lang"))


def _survivors(docs: DataFrame, threshold: int, bitmap: np.ndarray | None = None) -> np.ndarray:
    """The bitmap of all phrases that may be frequent: of one and two words, or with theirs given, of more."""
    sent = None if bitmap is None else docs.sparkSession.sparkContext.broadcast(bitmap)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _phrases(batches):
            found = []
            if sent is None:
                found.append(phrases.counters())
                phrases.longer()
                found.append(phrases.counters())
            else:
                phrases.longer()
                phrases.keep(sent.value)
                while phrases.length < LONGEST:
                    phrases.longer()
                    found.append(phrases.counters())
            counters = np.sort(np.concatenate(found))
            ends = np.searchsorted(counters >> np.uint64(64 - PART_BITS), np.arange(1, (1 << PART_BITS) + 1))
            parts = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(counters.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << PART_BITS), pa.int32()), parts], ["part", "counters"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, Summary(threshold)

        def known() -> pa.RecordBatch:
            bits = np.zeros(1 << MAP_BITS - PART_BITS, np.uint8)
            bits[(summary.survivors() >> np.uint64(64 - MAP_BITS)) & np.uint64(len(bits) - 1)] = 1
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

        for batch in batches:
            lists = batch.column("counters")
            for number, counters in zip(batch.column("part").to_pylist(), lists):
                if number != part:
                    if part is not None:
                        yield known()
                    part, summary = number, Summary(threshold)
                summary.merge(np.asarray(counters.values).view(np.uint64))
        if part is not None:
            yield known()

    summaries = docs.mapInArrow(summarise, "part int, counters array<long>")
    merged = summaries.filter(F.size("counters") > 0).repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary")
    out = np.zeros((1 << PART_BITS, 1 << MAP_BITS - PART_BITS - 3), np.uint8)
    for row in merged.collect():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    if sent is not None:
        sent.destroy()
    return out.ravel()


def frequent_phrases(docs: DataFrame, threshold: int = 30, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """lang, phrase (words joined by a space), length and n of all phrases of 1 to 4 words with ``threshold`` occurrences.

    A-Z are lower-cased.  Phrases end at punctuation marks and line breaks; occurrences may overlap.  A row
    with phrase null and length 0 holds a language's words.  A null language is ``und``; null and empty
    texts hold no phrase.  ``threshold`` is at most 32,767.
    """
    if not 0 < threshold <= MOST // 2:
        raise ValueError(f"threshold must be from 1 to {MOST // 2}")
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(f"`{text_column}`").cast("string").alias("text"), F.coalesce(F.col(f"`{language_column}`").cast("string"), F.lit("und")).alias("lang"))
    short = _survivors(docs, threshold)
    sent = spark.sparkContext.broadcast((short, _survivors(docs, threshold, short)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long = sent.value
        for phrases in _phrases(batches):
            languages, vocabulary, codes = phrases.language, phrases.words.vocabulary, phrases.words.codes.astype(np.int64)
            names = phrases.names
            own, n = np.unique(languages, return_counts=True)
            yield _counted(names.take(pa.array(own)), pa.nulls(len(own), pa.string()), 0, n)
            # Equal phrases get equal numbers, made of the number of all words but the last and the last word.
            number = languages.astype(np.int64)
            for length in range(1, LONGEST + 1):
                if length > 1:
                    phrases.longer()
                phrases.keep(short if length < 3 else long)
                at = phrases.at
                _, first, same, n = np.unique(number[at] * len(vocabulary) + codes[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
                number = np.zeros(len(codes), np.int64)
                number[at] = same
                first = at[first]
                text = pc.binary_join_element_wise(*(vocabulary.take(pa.array(codes[first + k])) for k in range(length)), b" ")
                yield _counted(names.take(pa.array(languages[first])), text.cast(pa.string()), length, n)

    counted = docs.mapInArrow(count, "lang string, phrase string, length int, n long")
    return counted.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).filter((F.col("length") == 0) | (F.col("n") >= threshold))


def _counted(languages: pa.Array, phrases: pa.Array, length: int, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([languages, phrases, pa.array(np.full(len(n), length), pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "length", "n"])


def _inside(longer: DataFrame) -> DataFrame:
    """lang, phrase and the largest n of a longer phrase around it."""
    words = F.split("phrase", " ")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda begin: F.array_join(F.slice(words, begin, size), " "))))
    return longer.filter("length > 2").select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def _scored(counted: DataFrame) -> DataFrame:
    """All phrases of two words and more with the score, l and r of the cut that scores lowest.

    A cut leaves the first words, counted ``l`` times, and the rest, counted ``r`` times; its score is
    2,000,000 n / (l + r), rounded down.
    """
    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("length") - 1), lambda k: F.struct(
        k.alias("cut"), F.array_join(F.slice(words, 1, k), " ").alias("left"), F.array_join(F.slice(words, k + 1, F.col("length")), " ").alias("right")))
    cut = counted.filter("length > 1").select("lang", "phrase", F.explode(cuts).alias("c"), "n").select("lang", "phrase", "n", "c.*")
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals, as the product may pass 64 bits.
    cut = cut.withColumn("score", F.expr("cast(n as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)"))
    return cut.groupBy("lang", "phrase", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select("lang", "phrase", "n", "least.*")


def collocations(docs: DataFrame, threshold: int = 30, top: int = 2000, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """lang, rank, phrase, a (its occurrences), l, r, n (the language's words) and score of every language's ``top`` collocations.

    Phrases are those of ``frequent_phrases``, of 2 to 4 words.  One that mostly stands inside a longer one,
    at 80 in 100 occurrences, is left out.  They are ranked by score, then occurrences, then alphabet.
    """
    counted = checkpointed(frequent_phrases(docs, threshold, text_column, language_column))
    found = _scored(counted).join(_inside(counted), ["lang", "phrase"], "left").filter("around is null or 100 * around < 80 * n")
    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    # Each part of a language sends on only what may be among the first.
    for parts in ("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))), ("lang",):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*parts).orderBy(*order))).filter(F.col("rank") <= top)
    words = counted.filter("length = 0").select("lang", F.col("n").alias("words"))
    return found.join(words, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
