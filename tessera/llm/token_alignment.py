"""Aligning two tokenizers: which tokens of one cover the same bytes as which of the other.

The ends of both tokenizers' tokens are rising lists of byte offsets.  The shorter list drives a galloping
search into the longer one: from the last known place it doubles its step until it has passed an end, then
halves the range it passed.  Ends found in both lists cut a text into groups, and the difference of two
neighbouring ranks is the range of tokens that a token overlaps.

Both tokenizers cut a text before the single spaces between its words.  So texts are aligned word by word,
and equal words of many texts once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import chunks
from tessera.session import checkpointed, ship_package, work_dir

#: Text bytes whose equal words are aligned together.
TOGETHER = 2 << 20
#: Pairs of ids whose counts are sent to the workers at once; more are looked up in several passes.
PAIRS_AT_ONCE = 1 << 23
#: Documents in a batch of results.
ROWS = 128
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def gallop(keys: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many of the rising ``ends`` lie below each key, of which ``start`` are known to; one end at least doesn't."""
    low, high = start.copy(), start.copy()
    going, step = np.arange(len(keys)), 1
    while len(going):
        probe = np.minimum(low[going] + step - 1, len(ends) - 1)
        below = ends[probe] < keys[going]
        high[going] = probe
        going = going[below]
        low[going] = probe[below] + 1
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        below = ends[middle] < keys[going]
        low[going[below]], high[going[~below]] = middle[below] + 1, middle[~below]
        going = going[low[going] < high[going]]
    return low


#: How the byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of(name: str) -> bytes:
    """The bytes that a byte-level BPE writes as ``name``: unprintable ones are the characters from U+0100 on."""
    return bytes(_BYTES[c] for c in name)


_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Tokenizers:
    """A byte-level BPE (the text of its JSON file) and a sentencepiece model (its bytes)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level, self.model = byte_level, pieces

    def __reduce__(self):
        return _loaded, (self.byte_level, self.model)

    @cached_property
    def a(self):
        """The byte-level BPE without its special tokens, whose names within a text are ordinary text."""
        from tiktoken import Encoding

        model, split = (json.loads(self.byte_level)[k] for k in ("model", "pre_tokenizer"))
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if split != split | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True} or ids != sorted(ids):
            raise ValueError("the byte-level BPE must split words in the usual way and number its tokens as it merges them")
        return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={_bytes_of(n): i for n, i in model["vocab"].items()}, special_tokens={})

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    def encode_a(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where those of each begin."""
        # No token reaches from a visible ASCII character over a space: up to a word that ends otherwise, words are encoded as one text.
        ends = [k + 1 for k, w in enumerate(words) if not "!" <= w[-1] <= "~"]
        texts = ["".join(words[a:b]) for a, b in pairwise([0, *ends, len(words)])]
        flat = np.concatenate([self.a.encode_to_numpy(t, disallowed_special=()) for t in texts]).astype(np.int64)
        sizes = [len(w.encode()) for w in words]
        return flat, np.searchsorted(np.cumsum(np.append(0, self.sizes_a[flat])), np.cumsum([0, *sizes]))

    def encode_b(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.b.encode([w[1:] for w in words], num_threads=1)  # it adds the first space itself
        first = np.cumsum([0, *map(len, ids)])
        return np.fromiter(chain.from_iterable(ids), np.int64, first[-1]), first

    @cached_property
    def bytes_a(self) -> pa.Array:
        names = {i: n for n, i in json.loads(self.byte_level)["model"]["vocab"].items()}
        return pa.array([_bytes_of(names.get(i, "")) for i in range(max(names) + 1)], pa.binary())

    @cached_property
    def sizes_a(self) -> np.ndarray:
        return np.asarray(pc.binary_length(self.bytes_a)).astype(np.int64)

    @cached_property
    def bytes_b(self) -> pa.Array:
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return pa.array([bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.binary())

    @cached_property
    def cut_words(self) -> bool:
        """Whether no token reaches over a single space between two words; those of the byte-level BPE never do."""
        return not any(re.search(rb"[^ ] ", n) for n in self.bytes_b.to_pylist())

    @cached_property
    def written(self) -> pa.Array:
        """All ids in decimal with a comma, then all with ``|``, then all with ``;``."""
        size = max(len(self.bytes_a), len(self.bytes_b))
        return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())


@lru_cache(maxsize=1)
def _loaded(byte_level: str, pieces: bytes) -> Tokenizers:
    """Read once by every worker."""
    return Tokenizers(byte_level, pieces)


class Aligned:
    """The words of a batch of texts, and how the tokens of every different word align.

    ``words[starts[i]:starts[i + 1]]`` are the numbers of text i's words.  ``counts`` has a column of COUNTS
    for every different word.  ``pairs`` are its links from ``first`` on: an id of each tokenizer, as one number.
    """

    def __init__(self, texts: pa.Array, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ").cast(pa.large_string())
        rows = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
        data = spaced.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[:rows[-1]]
        cut = np.zeros(len(raw) + 1, bool)
        if tokenizers.cut_words:
            plain = (raw > 0x20) & (raw < 0x7F)
            cut[1:-2] = (raw[1:-1] == 0x20) & plain[:-2] & plain[2:]
        cut[rows] = True
        begin = np.flatnonzero(cut)
        coded = pa.Array.from_buffers(pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(begin), data]).dictionary_encode()
        self.words, self.starts = np.asarray(coded.indices), np.searchsorted(begin, rows)
        self._align(coded.dictionary)
        # A text is aligned if it isn't empty and both tokenizers keep all its bytes.
        whole = self.total(~self.same) == 0
        self.whole = whole & (np.diff(rows) > 1)

    def _align(self, words: pa.Array) -> None:
        texts = words.cast(pa.large_string()).to_pylist()
        self.same = np.ones(len(texts), bool)
        sides = []
        for encode, names in ((self.tokenizers.encode_a, self.tokenizers.bytes_a), (self.tokenizers.encode_b, self.tokenizers.bytes_b)):
            flat, first = encode(texts)
            joined = names.take(pa.array(flat)).cast(pa.large_binary())
            ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
            read = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends[first].copy()), joined.buffers()[2]])
            self.same &= np.asarray(pc.equal(read, words))
            sides.append((first, flat, np.diff(ends)))
        # Words that a tokenizer changes have no tokens.
        sides = [_only(self.same, *side) for side in sides]
        (first_a, a, ends_a), (first_b, b, ends_b) = sides
        swap = len(a) > len(b)
        (first_s, short, ends_s), (first_l, long, ends_l) = sides[::-1] if swap else sides
        word = np.repeat(np.arange(len(texts)), np.diff(first_s))
        rank = gallop(ends_s, ends_l, first_l[word])
        common = ends_l[rank] == ends_s if len(rank) else np.zeros(0, bool)
        # A token overlaps those from the one after the last token's end to the one that holds its own end.
        since = np.append(0, (rank + common)[:-1])[:len(rank)]
        size = rank - since + 1
        own = np.repeat(np.arange(len(short)), size)
        other = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - since, size)
        ids = (long[other], short[own]) if swap else (short[own], long[other])
        self.pairs = ids[0] * len(self.tokenizers.bytes_b) + ids[1]
        self.first = np.append(0, np.cumsum(size))[first_s]
        groups = np.append(0, np.cumsum(common))
        self.counts = np.stack([np.diff(first_a), np.diff(first_b), np.diff(groups[first_s]), np.diff(self.first)], axis=1)
        last_s, last_l = common, np.zeros(len(long), bool)
        last_l[rank[common]] = True
        self.tokens = (first_a, a, last_l if swap else last_s), (first_b, b, last_s if swap else last_l)

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of the words' ``values`` in every text."""
        return np.diff(np.append(0, np.cumsum(values[self.words], dtype=np.int64))[self.starts])

    def links(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of each of the texts from ``begin`` to ``end``, where they begin, and how often each stands there."""
        text = np.repeat(np.arange(end - begin), np.diff(self.starts[begin:end + 1]))
        words = self.words[self.starts[begin]:self.starts[end]]
        text, words = text[self.whole[begin:end][text]], words[self.whole[begin:end][text]]
        size = np.diff(self.first)[words]
        link = np.repeat(self.first[words] - np.cumsum(size) + size, size) + np.arange(size.sum())
        space = len(self.tokenizers.bytes_a) * len(self.tokenizers.bytes_b)
        found, times = np.unique(np.repeat(text, size) * space + self.pairs[link], return_counts=True)
        return found % space, np.searchsorted(found, np.arange(end - begin + 1) * space), times

    @cached_property
    def word_groups(self) -> pa.Array:
        """The groups of every different word, as ``a1,a2|b1;`` in decimal ids."""
        (first_a, a, last_a), (first_b, b, last_b) = self.tokens
        size = len(self.tokenizers.written) // 3
        # Before a token stand all earlier ones of its side, and of the other side those of earlier groups, for b also of its own.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]] = a + size * last_a
        order[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[group_b]] = b + 2 * size * last_b
        text = self.tokenizers.written.take(pa.array(order))
        ends = np.frombuffer(text.buffers()[1], np.int64)[:len(order) + 1] if len(order) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(self.same), [None, pa.py_buffer(ends[first_a + first_b].copy()), text.buffers()[2]])

    def groups(self, begin: int, end: int) -> pa.Array:
        """The groups of the texts from ``begin`` to ``end``, as ``a1,a2|b1;a3|b2,b3``; empty if a text isn't aligned.

        They are several times as long as the texts, so they are best written for a few texts at a time.
        """
        starts = self.starts[begin:end + 1]
        words = self.word_groups.take(pa.array(self.words[starts[0]:starts[-1]]))
        at = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1] if len(words) else np.zeros(1, np.int64)
        texts = pa.Array.from_buffers(pa.large_string(), end - begin, [None, pa.py_buffer(at[starts - starts[0]].copy()), words.buffers()[2]])
        return pc.utf8_rtrim(pc.if_else(pa.array(self.whole[begin:end]), texts, ""), ";").cast(pa.string())


def _only(kept: np.ndarray, first: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first token of every word, ids and ends of the tokens of ``kept`` words."""
    own = np.repeat(kept, np.diff(first))
    return np.append(0, np.cumsum(np.diff(first) * kept)), ids[own], np.cumsum(sizes[own])


def _aligned(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """id, COUNTS, groups, and the different pairs of ids that are linked in every text, with their times."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizers)
    schema = T.StructType([docs.schema["id"], *(T.StructField(n, T.LongType()) for n in COUNTS), T.StructField("groups", T.StringType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", TOGETHER):
            found = Aligned(chunk.column("text"), sent.value)
            whole = pa.RecordBatch.from_arrays([chunk.column("id"), *(pa.array(found.total(v) * found.whole) for v in found.counts.T)], schema.names[:-3])
            for begin in range(0, len(chunk), ROWS):
                part = whole.slice(begin, ROWS)
                pairs, first, times = found.links(begin, begin + len(part))
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(v, kind)) for v, kind in ((pairs, pa.int64()), (times, pa.int32()))]
                yield pa.RecordBatch.from_arrays([*part.columns, found.groups(begin, begin + len(part)), *lists], schema.names)

    return docs.mapInArrow(run, schema)


def align(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers align in every text.

    ``byte_level`` is the JSON file of a byte-level BPE (a), ``pieces`` a sentencepiece model (b), both read
    here and sent to the workers.  Both encode the text with a space before it.  Columns: id; n_a, n_b
    (tokens); n_groups; n_links (pairs of tokens that share bytes); groups, such as ``a1,a2|b1;a3|b2,b3``;
    n_best (links whose two ids are linked as often as b's id with any other); count_sum (how often the ids
    of each link are linked in all texts, summed).

    Null and empty texts, and those of which a tokenizer changes a byte, have no tokens: counts 0 and no groups.
    Every row has its own result, also where ids repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        tokenizers = Tokenizers(a.read(), b.read())
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    rows = _stored(_aligned(docs, tokenizers))
    linked = rows.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    second = F.col("pair") % len(tokenizers.bytes_b)
    counts = checkpointed(linked.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second))))
    blocks = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        # Stored after each pass but the last, so that workers hold the counts of one block.
        rows = _with_counts(_stored(rows) if block else rows, counts.filter(F.pmod(F.hash("pair"), F.lit(blocks)) == block))
    return rows.drop("pairs", "times")


def _stored(rows: DataFrame) -> DataFrame:
    folder = work_dir(rows.sparkSession, "aligned")
    rows.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with the counts (at most PAIRS_AT_ONCE) of their pairs added to n_best and count_sum."""
    own = counts.toArrow().sort_by("pair")
    known = rows.sparkSession.sparkContext.broadcast([np.asarray(own.column(c)) for c in ("pair", "n", "best")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            pairs, times = (np.asarray(batch.column(c).flatten()) for c in ("pairs", "times"))
            at = np.searchsorted(pair, pairs)
            at[at == len(pair)] = 0
            times = times * (pair[at] == pairs) if len(pair) else times
            first = np.append(0, np.cumsum(pc.list_value_length(batch.column("pairs"))))
            for name, value in (("n_best", best), ("count_sum", n)):
                sums = np.diff(np.append(0, np.cumsum(value[at] * times, dtype=np.int64) if len(pair) else times)[first])
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(sums + np.asarray(batch.column(name))))
            yield batch

    return rows.mapInArrow(run, rows.schema)
