"""Benchmark decontamination with a distributed positional inverted index.

The training texts are indexed in segments, one row each, so that no posting
list outgrows a task however frequent its word is: a segment holds, for each of
its words, the positions at which it stands.  A phrase is looked up by taking
the positions of its rarest word and intersecting them with those of its other
words, each moved back by the word's place in the phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import ALPHANUMERIC, chunks, words_of
from tessera.session import ship_package, work_dir

#: Phrases looked up in one pass over the index, and so the most that the driver and a task hold.
PHRASES_PER_PASS = 200_000

#: Text bytes in a segment; a longer document has one of its own.
SEGMENT_BYTES = 16 << 20

_MATCH = "segment long, place int, phrase int, begin int, end int"


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The positional index of all texts, stored in the session's shared folder.

    One row per segment of some megabytes of text:

    - ``segment``: its number;
    - ``ids``, ``sizes``: the documents' ids (null where null) and numbers of words, in order;
    - ``words``: its distinct words, joined by spaces;
    - ``counts``: how often each of them occurs;
    - ``gaps``: the positions of the first word in ascending order, then those of the second, and
      so on, each as the difference to the one before.

    Positions count the segment's words from 0.  Every row of ``docs`` is indexed on its own,
    repeated rows and ids too; a null or empty text has no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
        T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("words", T.StringType()),
        T.StructField("counts", T.ArrayType(T.IntegerType())), T.StructField("gaps", T.ArrayType(T.IntegerType())),
    ])

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for chunk in chunks(batches, "text", SEGMENT_BYTES):
            words = words_of(chunk.column("text"), ALPHANUMERIC)
            positions = np.argsort(words.codes, kind="stable").astype(np.int32)
            lists = [chunk.column("id"), pa.array(np.diff(words.starts).astype(np.int32)),
                     pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int32)),
                     pa.array(np.diff(positions, prepend=np.int32(0)))]
            ids, sizes, counts, gaps = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)
            joined = pa.array([b" ".join(words.vocabulary.to_pylist()).decode()])
            yield pa.RecordBatch.from_arrays([pa.array([number]), ids, sizes, joined, counts, gaps],
                                             ["segment", "ids", "sizes", "words", "counts", "gaps"])
            number += 1

    folder = work_dir(spark, "positional-index")
    rows.mapInArrow(segments, schema).write.mode("overwrite").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def documents_of(index: DataFrame) -> DataFrame:
    """segment, place, id, n_words of every indexed document."""
    return index.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("place", "doc")).select(
        "segment", "place", F.col("doc.ids").alias("id"), F.col("doc.sizes").alias("n_words"))


def phrases_of(items: DataFrame, window: int, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """item, words: every run of ``window`` consecutive words of each item.

    An item of fewer words is one phrase, one without words none; equal phrases of an item count once.
    """
    lower = F.translate(F.col(text_column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    split = items.select(F.col(id_column).alias("item"), words.alias("words")).filter(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1))))
    return split.select("item", "words", first.alias("first")).select(
        "item", F.slice("words", F.col("first"), window).alias("words")).distinct()


def find(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where the phrases (item, words) stand in the indexed texts: segment, place, item, begin, end.

    ``begin`` and ``end`` (exclusive) are word positions in the document.  With ``slop`` 0 a match
    is exact; else each word may stand up to ``slop`` words from its place in the phrase, counted
    from the phrase's rarest word.  Any number of phrases is looked up, in passes of
    PHRASES_PER_PASS; a phrase never matches across two documents.
    """
    spark = index.sparkSession
    folder, passes = work_dir(spark, "phrase-matches"), 0
    schema = T.StructType([*T._parse_datatype_string(_MATCH).fields[:2], T.StructField("item", phrases.schema["item"].dataType),
                           *T._parse_datatype_string(_MATCH).fields[3:]])
    block: list = []

    def look_up() -> None:
        nonlocal passes
        items = spark.createDataFrame([(i, r.item) for i, r in enumerate(block)], T.StructType([
            T.StructField("phrase", T.IntegerType()), schema["item"]]))
        sent = spark.sparkContext.broadcast([r.words for r in block])
        found = index.select("segment", "sizes", "words", "counts", "gaps").mapInArrow(_searcher(sent, slop), _MATCH)
        found.join(F.broadcast(items), "phrase").select(*schema.names).write.parquet(f"{folder}/pass={passes}")
        sent.destroy()
        passes += 1

    for row in phrases.toLocalIterator():
        block.append(row)
        if len(block) == PHRASES_PER_PASS:
            look_up()
            block = []
    if block or not passes:
        look_up()
    return spark.read.schema(schema).parquet(*(f"{folder}/pass={i}" for i in range(passes)))


def _searcher(sent, slop: int):
    """A function for ``mapInArrow`` that looks up the broadcast phrases in each segment."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        known = pa.array(sorted({w for p in phrases for w in p}), pa.string())
        code = {w: i for i, w in enumerate(known.to_pylist())}
        coded = [np.array([code[w] for w in p], np.int64) for p in phrases]
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(n)[k] for n in batch.schema.names}
                yield _search_segment(row, known, coded, slop)

    return search


def _search_segment(row: dict, known: pa.Array, coded: list[np.ndarray], slop: int) -> pa.RecordBatch:
    words = pc.split_pattern(pa.array([row["words"].as_py()]), " ").flatten()
    counts = np.asarray(row["counts"].values)
    positions = np.cumsum(np.asarray(row["gaps"].values), dtype=np.int64)
    ends = np.cumsum(counts)
    starts = np.concatenate([[0], np.cumsum(np.asarray(row["sizes"].values))])
    place = np.asarray(pc.fill_null(pc.index_in(known, value_set=words), -1))
    often = np.where(place >= 0, np.append(counts, 0)[place], 0)
    found, apart = [], set()  # apart: two words that never stand so far from each other
    first = np.concatenate([[0], np.cumsum([len(x) for x in coded])[:-1]])
    present = np.minimum.reduceat(often[np.concatenate(coded)], first) > 0 if coded else []
    for number in np.flatnonzero(present):
        codes = coded[number]
        order = np.argsort(often[codes], kind="stable")
        rarest = (codes[order[0]], codes[order[1]], order[1] - order[0]) if len(order) > 1 else None
        if rarest in apart:
            continue
        lists = [positions[ends[p] - counts[p]:ends[p]] for p in place[codes[order]]]
        at = lists[0] - order[0]  # where the phrase would begin, by its rarest word
        doc = np.searchsorted(starts, at + order[0], side="right") - 1
        low, high = at.copy(), at.copy()
        for k, other in zip(order[1:], lists[1:]):
            best = _nearest(other, at + k) - k
            near = (np.abs(best - at) <= slop) & (best + k >= starts[doc]) & (best + k < starts[doc + 1])
            at, doc, low, high, best = at[near], doc[near], low[near], high[near], best[near]
            if not len(at):
                if k == order[1]:
                    apart.add(rarest)
                break
            low, high = np.minimum(low, best), np.maximum(high, best)
        if len(at):
            begin = np.maximum(low - starts[doc], 0)
            end = np.minimum(high + len(codes), starts[doc + 1]) - starts[doc]
            found.append((doc, np.full(len(doc), number), begin, end))
    columns = [np.concatenate(x).astype(np.int32) for x in zip(*found)] if found else [np.zeros(0, np.int32)] * 4
    segment = np.full(len(columns[0]), row["segment"].as_py(), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (segment, *columns)], ["segment", "place", "phrase", "begin", "end"])


def _nearest(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted number the nearest of the ascending ``values``."""
    right = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    left = np.maximum(right - 1, 0)
    return np.where(np.abs(values[left] - wanted) <= np.abs(values[right] - wanted), values[left], values[right])


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """id, n_words, n_hit and items (array) of every row of ``docs`` against benchmark items.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  ``n_hit`` counts the document's
    words inside any occurrence of any run of ``window`` item words; ``items`` holds the ids of the
    items that occur.  Null or empty texts have no words; with no items nothing is hit.
    """
    index = build_index(docs)
    found = find(index, phrases_of(items, window))
    hit = found.select("segment", "place", "item", F.explode(F.sequence("begin", F.col("end") - 1)).alias("at"))
    hits = hit.groupBy("segment", "place").agg(
        F.count_distinct("at").alias("n_hit"), F.collect_set("item").alias("items"))
    return documents_of(index).join(hits, ["segment", "place"], "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))
