"""Passages repeated across documents, found by windows of three lines.

Every run of three lines is hashed.  A window that stood earlier, in a document
with a smaller doc_id or further up, is a repetition; the lines that repeated
windows cover are removed.  Of one line repeated many times in a row the first
stays.  A long paragraph is cut into lines of ``LINE_WORDS`` words, so a passage
of more than twice as many is found wherever its paragraphs begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import stored

LINES = 3
LINE_WORDS = 25

#: Up to ``LINE_WORDS`` words of a line with the white space around them, or the white space of an empty one.
_LINE = rf"(?:[^\S\n]*+\S++){{1,{LINE_WORDS}}}+[^\S\n]*+\n?|[^\S\n]*+\n|[^\S\n]++"


def _lines(documents: DataFrame) -> DataFrame:
    """(key, doc_id, text, lines); the lines joined give the text."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.withColumn("key", F.xxhash64("doc_id", "text")).withColumn("lines", F.regexp_extract_all("text", F.lit(_LINE), F.lit(0)))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(key, doc_id, first, end) of the runs of lines that repeat earlier ones.

    Lines are counted from 0 and ``end`` is exclusive.  A text of fewer than
    three lines is one window.  Windows without a letter or digit don't count.
    ``key`` is a hash of doc_id and text; rows that agree in both count as one.
    """
    lines = _lines(documents).select("key", "doc_id", F.transform("lines", lambda x: F.rtrim(x, F.lit("\n"))).alias("lines"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - LINES, F.lit(0)))
    windows = lines.select("key", "doc_id", F.posexplode(F.transform(starts, lambda i: F.array_join(F.slice("lines", i + 1, LINES), "\n"))).alias("line", "window"))
    windows = windows.where(F.col("window").rlike(r"[\p{L}\p{N}]"))
    windows = stored(windows.select(F.xxhash64("window").alias("hash"), F.xxhash64("window", F.lit(1)).alias("check"), "doc_id", "key", "line"), "windows")
    place = F.struct("doc_id", "key", "line")
    first = windows.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = windows.join(first, ["hash", "check"]).where(place > F.col("first")).select("key", "doc_id", "line").distinct()
    order = Window.partitionBy("key").orderBy("line")
    opens = F.coalesce(F.col("line") > F.lag("line").over(order) + LINES, F.lit(True)).cast("int")
    spans = later.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
    return spans.groupBy("key", "doc_id", "span").agg(F.min("line").alias("first"), (F.max("line") + LINES).alias("end")).drop("span")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, removed) for each row of ``documents`` (doc_id, text).

    ``removed`` are the spans of lines taken out (first, end).  A text that
    repeats whole is left empty.  A null text counts as empty.
    """
    spans = repeated_spans(documents).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("removed"))
    lines = _lines(documents).join(spans, "key", "left").withColumn("n", F.size("lines"))
    removed = F.transform("removed", lambda r: F.struct(r["first"].alias("first"), F.least(r["end"], F.col("n")).alias("end")))
    lines = lines.withColumn("removed", F.coalesce(removed, F.expr("cast(array() as array<struct<first: int, end: int>>)")))
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.first"), F.array("n"))
    kept = F.array_join(F.flatten(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda r: F.slice("lines", r["a"] + 1, r["b"] - r["a"]))), "")
    # A text that ended without a line break still does when its last line goes.
    ended = F.when(~F.endswith("text", F.lit("\n")), F.regexp_replace(kept, r"\n\z", "")).otherwise(kept)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(ended)
    return lines.select("doc_id", text.alias("text"), F.col("n").cast("long").alias("n_lines"), "removed")
