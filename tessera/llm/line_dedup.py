"""Line dedup by a deletion-neighbourhood join.

Lines made from one template differ in a word or in a field: a date, a name, a page number.  A line's
variants are the line itself, what is left of it without any one of its words, and what is left without
one short field.  All variants are hashed and joined; of lines with a variant in common the earliest stays.

Most keys occur once.  So they are counted first, and only those that may occur again are joined.  Lines
one word apart have all words of their first or of their last half in common, so for single words it is
the halves that are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.repeats import later_parts, parted, place, removed_parts, stored, without

#: Fields end after a punctuation mark and a space.
_FIELD = r" (?<=[.,;:|!?] )"
#: Rows of 64 bits that mark keys; more keys than bits only let more of the others pass.
_MARKS = 1 << 17


def _words(text: Column) -> Column:
    """Words of a text whose words are separated by single spaces."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def _at(values: Column, i: Column) -> Column:
    """The value at a position, 0 beyond either end."""
    return F.coalesce(F.get(values, i), F.lit(0).cast("long"))


def _halves(pair: Column) -> list[Column]:
    """A 64-bit hash as two numbers that can be added up without overflow."""
    return [F.shiftright(pair, 32), pair.bitwiseAND(F.lit(0xFFFFFFFF))]


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a value that Spark computes once a row, however often it is used: exploded from an array of one."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is one of the ``keys``, and a few others; the table of marks has a fixed size."""
    at, bit = F.col("key").bitwiseAND(F.lit(_MARKS - 1)), F.shiftright("key", _MARKS.bit_length() - 1).bitwiseAND(F.lit(63)).cast("int")
    marks = keys.groupBy(at.alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return rows.withColumn("at", at).join(F.broadcast(marks), "at").filter(F.getbit("bits", bit) == 1).drop("at", "bits")


def _known(lines: DataFrame) -> DataFrame:
    """line (without case and outer white space) and words for the ``raw`` lines."""
    lines = _once(lines, "line", F.lower(F.trim("raw"))).drop("raw")
    return _once(lines, "words", _words(F.col("line")))


def _variants(lines: DataFrame, pieces: Column, sizes: Column) -> DataFrame:
    """``lines`` without each of their pieces (number i, of so many words), and whole (size 0), with the keys one and two.

    ``sizes`` are the words of the column ``pieces``.
    """
    columns = lines.columns
    lines = _once(lines, "pieces", pieces)
    lines = _once(lines, "piece", F.struct(F.transform("pieces", lambda x: F.xxhash64(x)).alias("hash"), sizes.alias("words")))
    # A line is the sum of its hashed pairs of neighbouring pieces, from which dropping a piece takes a few additions, however long the line.
    hashes = F.col("piece.hash")
    lines = _once(lines, "pairs", F.transform(F.array_append(hashes, F.lit(0).cast("long")), lambda h, i: F.xxhash64(_at(hashes, i - 1), h)))
    none = F.lit(0).cast("long")
    high = F.aggregate("pairs", none, lambda total, x: total + _halves(x)[0])
    low = F.aggregate("pairs", none, lambda total, x: total + _halves(x)[1])
    lines = _once(lines, "total", F.struct(high.alias("high"), low.alias("low")))
    # The end of the line counts as a piece of no words; the variant without it is the whole line.
    lines = lines.select("*", F.posexplode(F.array_append("piece.words", F.lit(0))).alias("i", "size"))
    i = F.col("i")
    before, after, joined = (_halves(x) for x in (_at(F.col("pairs"), i), _at(F.col("pairs"), i + 1), F.xxhash64(_at(hashes, i - 1), _at(hashes, i + 1))))
    return lines.select(*columns, "i", "size", *((F.col(f"total.{name}") - before[k] - after[k] + joined[k]).alias(key)
                                                for k, (name, key) in enumerate((("high", "one"), ("low", "two")))))


def _line_halves(line: Column, words: Column) -> Column:
    """Keys of a line's first half and last half, with and without one word; those of last halves are odd."""
    keys = []
    for left in (words, words - 1):
        first = F.floor(left / 2).cast("int")
        for odd, size in ((0, first), (1, first - left)):
            key = F.xxhash64(left, F.call_function("substring_index", line, F.lit(" "), size.cast("int")))
            keys.append(key.bitwiseAND(F.lit(-2)).bitwiseOR(F.lit(odd)))
    return F.array(*keys)


def _a_word_apart(lines: DataFrame, whole: DataFrame, least_words: int) -> DataFrame:
    """id, begin and end of lines that an earlier one equals but for one word inserted, dropped or replaced.

    ``whole`` has the keys of all lines of enough words and of their halves.
    """
    halves = whole.select("id", "begin", "one", "two", F.explode("halves").alias("key"))
    shared = halves.groupBy("key").agg(F.min("one").alias("first"), F.max("one").alias("last")).filter("first < last").select("key")
    tail, own = F.col("key").bitwiseAND(F.lit(1)) == 1, place(F.col("id"), F.col("begin"))
    # Later copies of a line go anyway, so its first one stands for all.
    some = _marked(halves, stored(shared)).groupBy("one", "two").agg(F.min(own).alias("place"), F.max(~tail).alias("head"), F.max(tail).alias("tail"))
    some = stored(some.select("place", "head", "tail", F.xxhash64("place").alias("key")))
    lines = lines.withColumn("place", own).withColumn("key", F.xxhash64("place"))
    lines = _known(_marked(lines, some).drop("key").join(some.drop("key"), "place"))
    variants = _variants(lines, F.split("line", " "), F.array_repeat(F.lit(1), F.size("pieces")))
    # If the first halves are equal, the word that differs lies behind them, and the reverse.
    i, middle, is_whole = F.col("i"), F.floor((F.col("words") - 1) / 2), F.col("size") == 0
    variants = variants.filter(is_whole | ((F.col("words") > least_words) & ((F.col("head") & (i >= middle)) | (F.col("tail") & (i <= middle)))))
    variants = variants.select("id", "begin", "place", "one", "two", F.when(is_whole, -1).otherwise(i).alias("dropped"))
    # Lines with a variant in common may still be two edits apart.  They are one apart if both lost the word at
    # the same position, or if one of them is whole.
    left, is_whole = Window.partitionBy("one", "two"), F.col("dropped") == -1
    first = F.least(F.min("place").over(Window.partitionBy("one", "two", "dropped")), F.min(F.when(is_whole, F.col("place"))).over(left),
                    F.when(is_whole, F.min("place").over(left)))
    return variants.withColumn("first", first).filter("place > first").select("id", "begin", F.col("begin").alias("end"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 6, field_words: int = 3, equal_words: int = 3) -> DataFrame:
    """row (a struct of the other columns), text without repeated lines, and removed (their positions), of every row.

    Two lines match if they are equal, if they are one word apart (inserted, dropped or replaced), or if they
    are equal once each has lost at most one field of up to ``field_words`` words: a field inserted, dropped,
    replaced or moved.  At least ``least_words`` words must be left in common, of equal lines ``equal_words``;
    shorter lines are never removed.  Letter case and the white space around a line don't count.  The first of
    matching lines stays, by id (an integer) and position.  Rows that share an id are parts of one document;
    rows without one are left as they are, as are null and empty texts.
    """
    rows = parted(docs, id_column, text_column)
    lines = rows.filter("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("begin", "raw"))
    known = _known(lines).filter(F.col("words") >= equal_words)
    halves = F.when(F.col("words") >= least_words, _line_halves(F.col("line"), F.col("words")))
    variants = _variants(_once(known, "halves", halves), F.split("line", _FIELD), F.transform("pieces", _words))
    variants = variants.filter((F.col("size") == 0) | ((F.col("size") <= field_words) & (F.col("words") - F.col("size") >= least_words)))
    variants = stored(variants.select("id", "begin", F.col("begin").alias("end"), "one", "two", F.when(F.col("size") == 0, F.col("halves")).alias("halves")))
    keys = variants.drop("halves").withColumn("key", F.xxhash64("one", "two"))
    again = keys.groupBy("key").agg(F.count("*").alias("times")).filter("times > 1").select("key")
    later = later_parts(stored(_marked(keys, again).drop("key")))
    return without(rows, removed_parts(later.unionByName(_a_word_apart(lines, variants.filter("halves is not null"), least_words))), "\n", "\n")
