"""Substring dedup on sliding sentence spans.

Every run of consecutive sentences that just holds enough words is hashed and joined with all others;
sentences covered by a run that already stood earlier in the corpus are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.repeats import later_parts, parted, removed_parts, stored, without

#: A sentence ends after a single ``.``, ``!`` or ``?`` and white space, or at a line break, which belong to it.
_BREAK = r"(?<=[^.!?][.!?][\x20\x09\x0B-\x0D])|(?<=\n)"


def _held(sentences: Column, least_words: int) -> Column:
    """n and words of the shortest beginning of ``sentences`` with ``least_words`` words, or of all of them."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
    return F.aggregate(sentences, none, lambda held, x: F.when(held["words"] >= least_words, held).otherwise(
        F.struct((held["n"] + 1).alias("n"), (held["words"] + x["words"]).alias("words"))))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 15) -> DataFrame:
    """row (a struct of the other columns), text without repeated sentences, and removed (their positions), of every row.

    A repeat is a run of consecutive sentences, of at least ``least_words`` words together, that stood
    earlier: in a document of smaller id (an integer), or further up in the same one.  One long sentence
    is enough, short ones count together.  Sentences are compared without the white space around them;
    blank pieces don't count.  A text of fewer than ``least_words`` words is compared as a whole.  The
    first occurrence always stays.  Rows that share an id are parts of one document; rows without one
    are left as they are, as are null and empty texts.
    """
    rows = parted(docs, id_column, text_column)
    pieces = F.transform(F.split("text", _BREAK), lambda x, i: F.struct(i.alias("at"), F.trim(F.translate(x, "\n\r\t", "   ")).alias("own")))
    cut = rows.select("id", F.filter(pieces, lambda x: x["own"] != "").alias("sentences")).filter(F.size("sentences") > 0)
    known = F.transform("sentences", lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["own"]).alias("one"), F.xxhash64(F.lit(1), x["own"]).alias("two"),
        (F.length(x["own"]) - F.length(F.replace(x["own"], F.lit(" "), F.lit(""))) + 1).alias("words")))
    # Exploded from an array of one, it is computed once a text.
    cut = cut.select("id", F.explode(F.array(known)).alias("sentences"))
    # Every sentence has a word, so no run is longer than ``least_words`` sentences.
    places = F.sequence(F.lit(1), F.size("sentences"))
    onward = F.transform(places, lambda i: F.struct(i.alias("first"), _held(F.slice("sentences", i, least_words), least_words).alias("held")))
    onward = F.filter(onward, lambda r: (r["held"]["words"] >= least_words) | (r["first"] == 1))
    # Short sentences after a long one end no run that begins there; those that end with them are found backwards.
    back = F.transform(places, lambda i: F.struct(i.alias("last"), _held(
        F.reverse(F.slice("sentences", F.greatest(F.lit(1), i - (least_words - 1)), F.least(i, F.lit(least_words)))), least_words).alias("held")))
    back = F.filter(back, lambda r: r["held"]["words"] - F.get(F.col("sentences"), r["last"] - 1)["words"] >= least_words)
    back = F.transform(back, lambda r: F.struct((r["last"] - r["held"]["n"] + 1).alias("first"), r["held"].alias("held")))
    runs = cut.select("id", "sentences", F.explode(F.concat(onward, back)).alias("run"))
    runs = runs.select("id", F.slice("sentences", F.col("run.first"), F.col("run.held.n")).alias("run"))
    begin = F.get("run", F.lit(0))["at"]
    keys = runs.select("id", begin.alias("begin"), F.element_at("run", -1)["at"].alias("end"),
                       F.xxhash64("run.one").alias("one"), F.xxhash64("run.two").alias("two"))
    return without(rows, removed_parts(later_parts(stored(keys.filter("id is not null")))), _BREAK, "")
