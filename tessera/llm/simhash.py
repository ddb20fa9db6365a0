"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint is cut into a ring of 2 d + 1 segments, d being the bits that may differ.  Two fingerprints
that near have a place on the ring from which every chain of l segments differs in at most l d / (2 d + 1)
bits.  Fingerprints are therefore joined on the segments that such a chain leaves equal, for every place
and every way to spend the budget, and only those that share one are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tessera.operators.graph import components
from tessera.session import checkpointed, ship_package

BITS = 64
#: The bits that may differ.  Changing it needs another way to link crowded chains, see ``_crowded``.
DIFFER = 2
#: Fingerprints that share a chain and are still compared one by one.
CROWD = 64
#: Parts that the documents of one fingerprint are spread over when they look up their group.
SPREAD = 32

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: The bits of every byte, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def shingle_hashes(text: bytes | None, words: int = 3, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z lower-cased; fewer words are one run, none have none."""
    own = (text or b"").translate(_LOWER).split()
    runs = zip(*(own[k:] for k in range(words))) if len(own) > words else [own] if own else []
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half the hashes, as a signed number; 0 without any."""
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and fingerprint of every row."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").cast("binary").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(run, T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())]))


def segments(differ: int = DIFFER) -> list[int]:
    """Masks of the ring's segments, as even as can be."""
    count = 2 * differ + 1
    ends = [BITS * k // count for k in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]


def chains(differ: int = DIFFER) -> list[int]:
    """Masks of the segments that chains leave equal: two fingerprints that near agree on one of them.

    A chain spends its budget on segments that differ.  It leaves out one segment of the ring, which may
    hold all that the budgets did not allow before.
    """
    ring = segments(differ)
    count = len(ring)
    budget = [length * differ // count for length in range(count)]
    found = set()
    for start in range(count):
        for spent in combinations(range(count - 1), budget[-1]):
            if all(sum(s < length for s in spent) <= budget[length] for length in range(count)):
                found.add(sum(ring[(start + k) % count] for k in range(count - 1) if k not in spent))
    return sorted(found)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _crowded(keys: DataFrame) -> DataFrame:
    """Links within crowded chains, without pairs: two fingerprints two bits apart are each one bit from a third.

    Every fingerprint is listed under itself and under all that differ from it in one of the bits outside
    the chain; those listed together are at most two bits apart and linked with the first of them.
    """
    near = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << k)).cast("long") for k in range(BITS)))
    outside = F.filter(near, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    listed = keys.select("node", "mask", F.explode(F.transform(outside, lambda bit: bit.bitwiseXOR(F.col("fingerprint")))).alias("near"))
    first = listed.groupBy("mask", "near").agg(F.min("node").alias("a"), F.max("node").alias("last")).filter("a < last").drop("last")
    return listed.join(first, ["mask", "near"]).filter("a < node").select("a", F.col("node").alias("b")).distinct()


def links(nodes: DataFrame) -> DataFrame:
    """a, b: links that connect all nodes whose fingerprints differ in at most DIFFER bits.

    ``nodes`` holds a node for every different fingerprint.  In crowded chains only links that keep the
    same nodes connected are listed, elsewhere all.
    """
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in chains()))
    keys = nodes.select("node", "fingerprint", F.explode(masks).alias("mask")) \
        .withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = keys.groupBy("mask", "part").agg(F.count("*").alias("n")).filter("n > 1")
    keys = checkpointed(keys.join(shared, ["mask", "part"]))
    few = keys.filter(F.col("n") <= CROWD)
    a, b = few.alias("a"), few.alias("b")
    apart = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    pairs = a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.part") == F.col("b.part"))
                   & (F.col("a.node") < F.col("b.node")) & (apart <= DIFFER))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).unionAll(_crowded(keys.filter(F.col("n") > CROWD))).distinct()


def _spread(id: Column) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(SPREAD))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, fingerprint and component (the smallest id of its group) of every row.

    Groups hold all documents that links of at most DIFFER bits reach.  A null, empty or blank text has
    fingerprint 0 and is linked as any other.  Rows that share an id each have their row; a row without
    an id takes its group from those that have one, and is alone without them (component null).
    """
    marked = checkpointed(fingerprints(docs, id_column, text_column))
    nodes = checkpointed(marked.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")))
    roots = components(links(nodes))
    groups = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component"))
    # Many documents may share a fingerprint: its group is looked up in several places.
    groups = groups.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    found = marked.withColumn("spread", _spread(F.coalesce(F.col("id").cast("string"), F.lit("")))).join(groups, ["fingerprint", "spread"], "left")
    return found.select("id", "fingerprint", "component")
