"""Toxicity scores from the nearest labelled examples by the exact cosine of weighted TF-IDF vectors.

All words of examples and texts count, also in the vectors' lengths.  A word weighs more, the more it
goes with toxic examples; by plain TF-IDF, neighbours would share a subject rather than a tone.  The examples' vectors, toxic and clean ones
alike, are kept in an inverted index whose posting lists are cut into blocks of examples, with the
largest weight of every word in every block.  A document's neighbours are found in the block that
could hold the largest cosine first, then in all others that could hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import ALPHANUMERIC, Words, chunks, words_of
from tessera.session import checkpointed, ship_package

#: Labelled rows that a model is fitted on at most, picked by a hash of their id.
MAX_EXAMPLES = 20_000
#: Neighbours that vote; the weight of the prior among them.
NEIGHBOURS, PRIOR_WEIGHT = 15, 1.0
#: Examples in a block of a posting list.
BLOCK = 2048
#: The most frequent words, whose weights are also kept as a matrix: nearly every example holds them.
FREQUENT = 1024
#: Documents that are looked up together.
TOGETHER = 256
#: Text bytes whose words a worker holds at once beside the index.
SCORED_BYTES = 2 << 20


class Index:
    """The labelled examples as a block-max inverted index.

    ``words`` and ``idf`` describe the vector space; ``idf`` holds each word's inverse document frequency
    times its relevance, log2(2 + toxic examples with the word / clean ones with it).  Every block holds up to
    BLOCK examples: ``ids``, ``toxic``, and a ``word``, ``example`` (its place in the block) and ``weight`` for
    every word of an example, in the order of words.  ``largest[w, b]`` is the largest weight of word w in block
    b, whose postings begin at ``starts[b, w]``.  ``prior`` is the share of toxic examples.
    """

    def __init__(self, words: Sequence, documents: np.ndarray, hits: np.ndarray, size: int, toxic_size: int):
        """``documents`` and ``hits`` are the examples, and the toxic ones, with each word, of ``size`` and ``toxic_size`` in all."""
        self.words = words if isinstance(words, pa.Array) else pa.array(words, pa.binary())
        self.prior = toxic_size / size if size else 0.0
        self.idf = (np.log((size + 1) / (documents + 1)) + 1) * np.log2(2 + hits / np.maximum(documents - hits, 1))
        self.idf_unknown = np.log(size + 1) + 1
        frequent = np.argsort(-documents, kind="stable")[:FREQUENT]
        self.column = np.full(len(self.words), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.hold([])

    def hold(self, blocks: Sequence[dict[str, np.ndarray]]) -> Index:
        """The index with these blocks of examples."""
        self.blocks = blocks
        self.ids = np.concatenate([np.zeros(0, object), *(b["ids"] for b in blocks)])
        self.toxic = np.concatenate([np.zeros(0), *(b["toxic"] for b in blocks)])
        return self

    def _arrange(self) -> None:
        """Derives what the search needs; postings of frequent words then stand in the matrices alone."""
        self.begins = np.cumsum([0, *(len(b["ids"]) for b in self.blocks)])
        self.starts = np.zeros((len(self.blocks), len(self.words) + 1), np.int32)
        self.largest = np.zeros((len(self.words), len(self.blocks)), np.float16)
        self.matrices = []
        for b, block in enumerate(self.blocks):
            word = block["word"]
            largest = np.zeros(len(self.words), np.float32)
            np.maximum.at(largest, word, block["weight"])
            # Rounded up, so that it stays a bound.
            half = largest.astype(np.float16)
            self.largest[:, b] = np.where(half < largest, np.nextafter(half, np.float16(np.inf)), half)
            often = np.flatnonzero(self.column[word] >= 0)
            self.matrices.append(np.zeros((self.column.max(initial=-1) + 1, len(block["ids"])), np.float32))
            self.matrices[b][self.column[word[often]], block["example"][often]] = block["weight"][often]
            rare = self.column[word] < 0
            self.blocks[b] = block | {k: block[k][rare] for k in ("word", "example", "weight")}
            np.cumsum(np.bincount(word[rare], minlength=len(self.words)), out=self.starts[b, 1:])

    def __setstate__(self, state: dict) -> None:
        """An index is sent to the workers as it was fitted; each arranges its own."""
        self.__dict__.update(state)
        if "matrices" not in state:
            self._arrange()

    def nearest(self, words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines, at most NEIGHBOURS, none of cosine 0."""
        found, cosine = self.search(np.zeros(len(words), int), words, weights, 1)
        return found[0][cosine[0] > 0], cosine[0][cosine[0] > 0]

    def search(self, row: np.ndarray, words: np.ndarray, weights: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The NEIGHBOURS most similar examples of every row and their cosines, the nearest first; a cosine of 0 is none.

        ``row`` (rising), ``words`` and ``weights`` are the entries of the rows' unit vectors.
        """
        found, cosine = np.zeros((rows, NEIGHBOURS), np.int64), np.zeros((rows, NEIGHBOURS))
        if not len(words) or not len(self.blocks):
            return found, cosine
        bound = np.zeros((rows, self.largest.shape[1]))
        own, begin = np.unique(row, return_index=True)
        bound[own] = np.add.reduceat(weights[:, None] * self.largest[words], begin)
        bound *= 1 + 1e-5  # weights are rounded
        column = self.column[words]
        often = column >= 0
        queries = np.zeros((rows, self.column.max(initial=-1) + 1), np.float32)
        queries[row[often], column[often]] = weights[often]
        rare = row[~often], words[~often], weights[~often]
        best = bound.argmax(axis=1)
        for first in (True, False):
            for b in range(bound.shape[1]):
                at = np.flatnonzero(((best == b) == first) & (bound[:, b] > cosine[:, -1]))
                if len(at):
                    sums = self._cosines(queries, rare, at, b)
                    some = np.argpartition(-sums, min(NEIGHBOURS, sums.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
                    both = np.hstack([cosine[at], np.take_along_axis(sums, some, 1)])
                    order = np.argsort(-both, axis=1, kind="stable")[:, :NEIGHBOURS]
                    cosine[at] = np.take_along_axis(both, order, 1)
                    found[at] = np.take_along_axis(np.hstack([found[at], some + self.begins[b]]), order, 1)
        return found, cosine

    def _cosines(self, queries: np.ndarray, rare: tuple[np.ndarray, ...], at: np.ndarray, b: int) -> np.ndarray:
        """The cosines of the rows ``at`` with all examples of a block."""
        sums = queries[at] @ self.matrices[b]
        place = np.full(len(queries), -1)
        place[at] = np.arange(len(at))
        row, words, weights = rare
        begin = self.starts[b][words]
        size = np.where(place[row] >= 0, self.starts[b][words + 1] - begin, 0)
        posting = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        flat = np.repeat(place[row] * sums.shape[1], size) + self.blocks[b]["example"][posting]
        return sums + np.bincount(flat, np.repeat(weights, size) * self.blocks[b]["weight"][posting], sums.size).reshape(sums.shape)


def _counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """row, word and count of all different words of every row, in order."""
    size = max(1, len(words.vocabulary))
    row = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    keys, count = np.unique(row * size + words.codes, return_counts=True)
    return keys // size, keys % size, count


def _vectors(found: Words, index: Index, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """row, word (-1 if no example has it) and weight in the rows' unit vectors, of all different words of every row."""
    row, word, count = _counts(found)
    # Looked up among the few words of the texts, so that no table of all words of the index is built.
    own = np.asarray(pc.fill_null(pc.index_in(index.words, value_set=found.vocabulary), -1))
    known = np.full(len(found.vocabulary), -1, np.int64)
    known[own[own >= 0]] = np.flatnonzero(own >= 0)
    word = known[word]
    weight = (1 + np.log(count)) * np.where(word >= 0, index.idf[word] if len(index.idf) else 0, index.idf_unknown)
    return row, word, weight / np.sqrt(np.bincount(row, weight ** 2, rows))[row]


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word, documents and hits: how many texts, and how many toxic ones, have the word."""
    for chunk in chunks(batches, "text"):
        found = words_of(chunk.column("text"), ALPHANUMERIC)
        row, word, _ = _counts(found)
        counts = [np.bincount(word, w, len(found.vocabulary)).astype(np.int64) for w in (None, np.asarray(chunk.column("toxic"))[row])]
        yield pa.RecordBatch.from_arrays([found.vocabulary, *map(pa.array, counts)], ["word", "documents", "hits"])


def _block(examples: pa.Table) -> pa.Table:
    """The postings of a block's examples."""
    size = np.asarray(pc.list_value_length(examples.column("word")))
    word, weight = (np.asarray(examples.column(c).combine_chunks().flatten()) for c in ("word", "weight"))
    order = np.argsort(word, kind="stable")
    postings = word[order], np.repeat(np.arange(len(size), dtype=np.int16), size)[order], weight[order]
    return pa.table({"ids": [examples.column("id").to_pylist()], "toxic": [examples.column("toxic").to_pylist()],
                     **{k: pa.array([v]) for k, v in zip(("word", "example", "weight"), postings)}}, _BLOCK)


_BLOCK = pa.schema([("ids", pa.list_(pa.string())), ("toxic", pa.list_(pa.int32())), ("word", pa.list_(pa.int32())),
                    ("example", pa.list_(pa.int16())), ("weight", pa.list_(pa.float32()))])


def fit(labelled: DataFrame, docs: DataFrame) -> Index:
    """The index of labelled examples: ``labelled`` has doc_id and toxic (0 or 1), ``docs`` doc_id and text.

    Rows without a label, an id or a text are left out, and of more than MAX_EXAMPLES rows those
    with the least hash of their id are taken, so the model, unlike what it is applied to, is bounded.
    Without any example every score is 0.  Tasks count the words and make the blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    picked = labelled.filter("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")) \
        .distinct().orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
    examples = checkpointed(docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).filter("text is not null")
                            .join(F.broadcast(picked), "id").select(F.col("id").cast("string").alias("id"), "toxic", "text"))
    size, toxic_size = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    words = examples.mapInArrow(_word_counts, "word binary, documents long, hits long").groupBy("word").agg(
        F.sum("documents").alias("documents"), F.sum("hits").alias("hits")).toArrow().sort_by("word")
    index = Index(words.column("word").combine_chunks(), np.asarray(words.column("documents")), np.asarray(words.column("hits")), size, toxic_size)
    sent = spark.sparkContext.broadcast(index)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for chunk in chunks(batches, "text"):
            row, word, weight = _vectors(words_of(chunk.column("text"), ALPHANUMERIC), index, chunk.num_rows)
            # The frequent word that weighs most.
            often = np.flatnonzero(index.column[word] >= 0)
            often = often[np.lexsort((-weight[often], row[often]))]
            own, first = np.unique(row[often], return_index=True)
            lead = np.full(chunk.num_rows, -1, np.int32)
            lead[own] = index.column[word[often[first]]]
            starts = pa.array(np.searchsorted(row, np.arange(chunk.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(v, kind)) for v, kind in ((word, pa.int32()), (weight, pa.float32()))]
            yield pa.RecordBatch.from_arrays([chunk.column("id"), chunk.column("toxic"), pa.array(lead), *lists], ["id", "toxic", "lead", "word", "weight"])

    # Examples with the same leading frequent word lie in the same blocks, which keeps their bounds low.
    vectors = examples.mapInArrow(weigh, "id string, toxic int, lead int, word array<int>, weight array<float>")
    number = F.row_number().over(Window.orderBy("lead", "id", "toxic", F.hash("word"))) - 1
    blocks = vectors.withColumn("block", F.floor(number / BLOCK)).groupBy("block").applyInArrow(
        _block, "ids array<string>, toxic array<int>, word array<int>, example array<smallint>, weight array<float>").toArrow()
    sent.destroy()
    return index.hold([{c: np.asarray(blocks.column(c)[k].values) for c in blocks.column_names} for k in range(len(blocks))])


def score(docs: DataFrame, index: Index) -> DataFrame:
    """row (a struct of all columns), score (0 to 1), and evidence (the nearest examples) of every row of ``docs``.

    The score is the neighbours' vote weighted by cosine, drawn towards the share of toxic examples.
    A text with no word of any example, so also an empty one or a null, has no neighbours; its score
    is the share of toxic examples.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.struct("*").alias("row"))
    place = docs.columns.index("text")
    sent = spark.sparkContext.broadcast(index)
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(
        T.StructType([T.StructField("id", T.StringType()), T.StructField("cosine", T.DoubleType()), T.StructField("toxic", T.IntegerType())])))])
    arrow = pa.list_(pa.struct([("id", pa.string()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        texts = (b.append_column("text", pc.struct_field(b.column("row"), place).cast(pa.string())) for b in batches)
        for chunk in chunks(texts, "text", SCORED_BYTES):
            words = words_of(chunk.column("text"), ALPHANUMERIC)
            row, word, weight = _vectors(words, index, chunk.num_rows)
            known = word >= 0
            row, word, weight = row[known], word[known], weight[known]
            scores, evidence = np.zeros(chunk.num_rows), []
            for begin in range(0, chunk.num_rows, TOGETHER):
                end = min(begin + TOGETHER, chunk.num_rows)
                part = slice(*np.searchsorted(row, [begin, end]))
                near, cosine = index.search(row[part] - begin, word[part], weight[part], end - begin)
                toxic = index.toxic[near] if len(index.toxic) else cosine
                scores[begin:end] = ((cosine * toxic).sum(axis=1) + PRIOR_WEIGHT * index.prior) / (cosine.sum(axis=1) + PRIOR_WEIGHT)
                evidence += [[{"id": index.ids[i], "cosine": c, "toxic": int(index.toxic[i])} for i, c in zip(n, x) if c > 0]
                             for n, x in zip(near[:, :3].tolist(), cosine[:, :3].tolist())]
            yield pa.RecordBatch.from_arrays([chunk.column("row"), pa.array(scores), pa.array(evidence, arrow)], ["row", "score", "evidence"])
        # The worker lives on beside later stages.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)
