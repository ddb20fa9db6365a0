"""Groups of near-duplicate documents: an exact Jaccard join on word shingles with signature trees.

Documents with equal shingle sets are one from the start.  The others meet in groups that share the
least shingles under two hash orders, for one of several such pairs.  Inside a group a signature tree holds, for each
node, the OR of its documents' token bitmaps and their range of sizes; two nodes are compared further
only while their largest possible overlap reaches the similarity and they aren't yet connected.
Every link is decided on the whole shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.graph import components
from tessera.llm.words import SPACED, chunks, words_of
from tessera.session import checkpointed, ship_package, work_dir

#: Pairs of hash orders in which two documents can meet.  At a similarity of 0.75 two documents miss
#: each other in all of them once in 15 million pairs, and less often the more alike they are.
ORDERS = 20
#: Pairs of orders used first; most groups are connected after them and need no second look.
FIRST_ORDERS = 3
#: Shingles that a task compares at once (8 bytes each); a larger group is split into blocks.
BLOCK_SHINGLES = 4_000_000
#: Bits of a document's token bitmap, and documents in a leaf of the tree.
SIGNATURE_BITS, LEAF = 4096, 16

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(1 << 62, 1 << 63, (ORDERS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct runs of ``length`` words.

    A text of fewer words gives one hash of all of them, one without words or a null none.
    """
    words = words_of(texts, SPACED)
    hashes = np.array([int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little")
                       for w in words.vocabulary.to_pylist()], np.uint64)
    tokens = hashes[words.codes] if len(hashes) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(tokens) - length + 1), np.uint64)
    for k in range(length):
        runs = _mixed(runs + tokens[k:k + len(runs)])
    out = []
    for begin, end in zip(words.starts[:-1], words.starts[1:]):
        if end - begin >= length:
            out.append(np.unique(runs[begin:end - length + 1]))
        else:
            one = np.full(min(1, end - begin), end - begin, np.uint64)
            for token in tokens[begin:end]:
                one = _mixed(one + token)
            out.append(one)
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _STEP
    return x ^ (x >> np.uint64(29))


def _sketches(length: int):
    """For ``mapInArrow``: id, n, the fingerprint of the shingle set, and its least hashes in every pair of orders."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            sets = shingle_sets(chunk.column("text"), length)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = sizes > 0
            least = np.zeros((len(sets), ORDERS), np.uint64)
            if full.any():
                joined = np.concatenate(sets)
                first = np.cumsum(sizes)[full] - sizes[full]
                for k, (one, two) in enumerate(_FACTORS):
                    least[full, k] = _mixed(np.minimum.reduceat(joined * one, first)) + np.minimum.reduceat(joined * two, first)
            offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * ORDERS)
            yield pa.RecordBatch.from_arrays([
                chunk.column("id"), pa.array(sizes),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(least.ravel().view(np.int64))),
            ], ["id", "n", "fingerprint", "least"])

    return run


def _sets(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            sets = shingle_sets(chunk.column("text"), length)
            yield pa.RecordBatch.from_arrays([chunk.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "hashes"])

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    length: int = 5, similarity: tuple[int, int] = (3, 4)) -> DataFrame:
    """id, n_shingles and component (the smallest id reachable by links) of every row.

    Two documents link when the Jaccard similarity of their sets of ``length``-word shingles is at
    least ``similarity`` (a fraction: numerator, denominator).  A text of fewer words is one shingle.
    A text without words, or null, links with nothing.  Rows that share an id are one document for
    this purpose; a row without an id has no component and links nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    folder = work_dir(spark, "shingles")
    schema = T.StructType([T.StructField("id", kind), T.StructField("n", T.LongType()),
                           T.StructField("fingerprint", T.BinaryType()), T.StructField("least", T.ArrayType(T.LongType()))])
    rows.mapInArrow(_sketches(length), schema).write.mode("overwrite").parquet(f"{folder}/sketches")
    sketches = spark.read.schema(schema).parquet(f"{folder}/sketches")

    classes = sketches.filter("n > 0 and id is not null").groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("least").alias("least"))
    met = classes.select("id", "n", F.posexplode("least").alias("order", "hash"))
    several = met.groupBy("order", "hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low != high")
    met = checkpointed(met.join(several.select("order", "hash"), ["order", "hash"]))
    label = met.select("id").distinct().withColumn("label", F.col("id"))
    set_schema = T.StructType([T.StructField("id", kind), T.StructField("hashes", T.BinaryType())])
    rows.join(label.select("id"), "id", "left_semi").mapInArrow(_sets(length), set_schema) \
        .write.mode("overwrite").parquet(f"{folder}/sets")
    sets = spark.read.schema(set_schema).parquet(f"{folder}/sets")

    for first in (True, False):
        links = _links(met, label, sets, first, similarity, kind)
        root = components(links).withColumnRenamed("node", "label")
        label = checkpointed(label.join(root, "label", "left").select("id", F.coalesce("root", "label").alias("label")))

    of_class = classes.select("fingerprint", "id").join(label, "id", "left").select(
        "fingerprint", F.coalesce("label", "id").alias("component"))
    return sketches.join(of_class, "fingerprint", "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def _links(met: DataFrame, label: DataFrame, sets: DataFrame, first: bool, similarity: tuple[int, int], kind) -> DataFrame:
    """Links between components found in the groups that still hold more than one.

    At first, groups of the first orders are compared, large ones in random blocks that differ from
    order to order.  Then the groups of the other orders, and every pair of blocks of the large ones.
    """
    now = met.join(label, "id")
    group = now.groupBy("order", "hash").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")).filter("low != high").drop("low", "high")
    group = group.filter(F.col("order") < FIRST_ORDERS if first else (F.col("order") >= FIRST_ORDERS) | (F.col("blocks") > 1))
    rows = now.join(group, ["order", "hash"]).withColumn("block", F.pmod(F.xxhash64("id", "order"), "blocks").cast("int"))
    if first:
        rows = rows.withColumn("other", F.col("block"))
    else:
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.struct("order", "hash", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    rows = rows.select(F.xxhash64(task).alias("task"), "id", "label").join(sets, "id")
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return rows.repartition("task").sortWithinPartitions("task").select("task", "label", "hashes") \
        .mapInArrow(_linker(similarity), schema)


def _linker(similarity: tuple[int, int]):
    """For ``mapInArrow`` over rows sorted by task: links of each label to the least label connected with it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            task = np.asarray(batch.column("task"))
            cuts = [0, *(np.flatnonzero(np.diff(task)) + 1), len(task)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if held and begin == 0 and end and held[-1].column("task")[0].as_py() != task[0]:
                    yield from _group(held, similarity)
                    held = []
                held.append(batch.slice(begin, end - begin))
                if end < len(task):
                    yield from _group(held, similarity)
                    held = []
        if held:
            yield from _group(held, similarity)

    return run


def _group(held: list[pa.RecordBatch], similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    labels = [x for b in held for x in b.column("label").to_pylist()]
    names = sorted(set(labels))
    if len(names) < 2:
        return
    number = {x: i for i, x in enumerate(names)}
    sets = [np.frombuffer(x, np.uint64) for b in held for x in b.column("hashes").to_pylist()]
    joined = connected(sets, np.array([number[x] for x in labels]), similarity)
    pairs = [(a, b) for a, b in {(x, names[k]) for x, k in zip(labels, joined)} if a != b]
    if pairs:
        kind = held[0].column("label").type
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x in zip(*pairs)], ["a", "b"])


class _Node:
    """A range of documents: the OR of their bitmaps, their sizes, and the most shingles that share bits."""

    def __init__(self, low: int, high: int, bits: np.ndarray, sizes: np.ndarray, hidden: np.ndarray, children: list):
        self.low, self.high, self.children = low, high, children
        self.bits = np.bitwise_or.reduce(bits[low:high])
        self.least, self.most, self.hidden = sizes[low:high].min(), sizes[low:high].max(), hidden[low:high].max()


def connected(sets: list[np.ndarray], label: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """For each document the least label reachable from its own by links of sufficient similarity.

    A dual traversal of the signature tree: the intersection of two sets can't exceed the bits that
    their nodes have in common plus the shingles hidden behind a shared bit, so most node pairs
    are passed over, as are those whose documents are all connected already.
    """
    p, q = similarity
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort((sizes, [s[0] if len(s) else 0 for s in sets]))
    sets, sizes, label = [sets[i] for i in order], sizes[order], label[order].copy()
    bits = np.zeros((len(sets), SIGNATURE_BITS // 64), np.uint64)
    for i, s in enumerate(sets):
        one = np.zeros(SIGNATURE_BITS, bool)
        one[s % np.uint64(SIGNATURE_BITS)] = True
        bits[i] = np.packbits(one).view(np.uint64)
    hidden = sizes - np.bitwise_count(bits).sum(axis=1)
    level = [_Node(i, min(i + LEAF, len(sets)), bits, sizes, hidden, []) for i in range(0, len(sets), LEAF)]
    while len(level) > 1:
        level = [_Node(x[0].low, x[-1].high, bits, sizes, hidden, x) for x in (level[i:i + 8] for i in range(0, len(level), 8))]

    def compare(a: _Node, b: _Node) -> None:
        shared = np.bitwise_count(bits[a.low:a.high, None] & bits[None, b.low:b.high]).sum(axis=2, dtype=np.int64)
        most = shared + np.minimum(hidden[a.low:a.high, None], hidden[None, b.low:b.high])
        both = sizes[a.low:a.high, None] + sizes[None, b.low:b.high]
        for i, j in zip(*np.nonzero((p + q) * most >= p * both)):
            i, j = i + a.low, j + b.low
            if i != j and label[i] != label[j]:
                small, large = sorted((sets[i], sets[j]), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                if (p + q) * int((large[at] == small).sum()) >= p * (len(small) + len(large)):
                    low, high = sorted((label[i], label[j]))
                    label[label == high] = low

    pending = [(level[0], level[0])]
    while pending:
        a, b = pending.pop()
        if q * min(a.most, b.most) < p * max(a.least, b.least) or (
                (label[a.low:a.high] == label[b.low]).all() and (label[b.low:b.high] == label[b.low]).all()):
            continue
        most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.hidden, b.hidden)
        if (p + q) * most < p * (a.least + b.least):
            continue
        if not a.children and not b.children:
            compare(a, b)
        elif a is b:
            pending += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        else:
            pending += [(x, y) for x in a.children or [a] for y in b.children or [b]]
    out = np.empty_like(label)
    out[order] = label
    return out
