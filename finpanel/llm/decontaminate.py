"""Finding passages of benchmark items in documents, with DataFrame operations only.

An item is cut into windows of consecutive words. A window can only occur where all of its
shingles (runs of a few words) do, so it is enough to look it up by its rarest one:

1. One pass over the documents notes the places of shingles that any window has. A bit table of
   fixed size tells most others apart without a join.
2. The shingles are counted over all documents. Each window keeps its rarest shingle; a window with
   a shingle that no document has is gone.
3. Places and windows are joined on that shingle. The window's start follows from the shingle's
   place in it; it must lie within the document, and then the words are compared one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.batches import written
from finpanel.llm.bits import bit_table, may_have

SHINGLE = 3
OTHERS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def plain_words(text: Column) -> Column:
    """Words of letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    plain = F.trim(F.translate(text, string.ascii_uppercase + OTHERS, string.ascii_lowercase + " " * len(OTHERS)))
    return F.when(F.coalesce(plain, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +"))


def shingle(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def item_windows(items: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """``item_id`` and its distinct windows ``words``; a shorter item is one window."""
    words = items.select(F.col(id_column).cast("string").alias("item_id"),
                         plain_words(F.col(text_column)).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (words.select("item_id", "all", F.explode(starts).alias("start"))
            .select("item_id", F.slice("all", F.col("start"), F.lit(window)).alias("words")).distinct())


def window_shingles(windows: DataFrame) -> DataFrame:
    """``words``, ``length``, ``offset`` and ``shingle`` of each shingle of each distinct window."""
    length = F.least(F.size("words"), F.lit(SHINGLE))
    hashed = F.when(length == 1, shingle(F.col("words"), F.col("offset"), 1))
    for k in range(2, SHINGLE + 1):
        hashed = hashed.when(length == k, shingle(F.col("words"), F.col("offset"), k))
    return (windows.select("words").distinct()
            .select("words", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("offset"))
            .withColumn("shingle", hashed))


def find_places(docs: DataFrame, table: Column, lengths: list[int], window: int) -> DataFrame:
    """Each document with its number of words and the places of shingles that windows may have."""
    words, n = F.col("words"), F.size("words")

    def of_length(k: int) -> Column:
        starts = F.when(n >= k, F.sequence(F.lit(0), n - k)).otherwise(F.array().cast("array<int>"))
        found = F.filter(starts, lambda i: may_have(table, shingle(words, i, k)))
        first = lambda i: F.greatest(i - (window - k), F.lit(0))
        return F.transform(found, lambda i: F.struct(
            F.lit(k).alias("length"), i.alias("at"), shingle(words, i, k).alias("shingle"), first(i).alias("first"),
            F.slice(words, first(i) + 1, F.lit(2 * window)).alias("around")))

    places = F.concat(*map(of_length, lengths)) if lengths else F.expr(
        "cast(array() as array<struct<length: int, at: int, shingle: bigint, first: int, around: array<string>>>)")
    return docs.select("id", "text_hash", n.cast("long").alias("n_words"), places.alias("places"))


def contamination(df: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                  text_column: str = "text", item_id_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """Benchmark items of which a window of ``window`` words occurs in a document.

    Returns ``id_column``, ``n_words``, ``n_hit`` (words inside an occurrence) and ``items`` (ids as
    sorted strings). One row for each input row, repeated rows and rows without an id included. A
    NULL or wordless text has no words and no hits; a wordless item never occurs; either table
    may be empty. Other columns are ignored.
    """
    windows = written(item_windows(items, item_id_column, item_text_column, window), "windows")
    shingles = written(window_shingles(windows), "shingles")
    lengths = sorted(r["length"] for r in shingles.select("length").distinct().collect())
    docs = df.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                     plain_words(F.col(text_column)).alias("words"))
    found = written(find_places(docs, bit_table(shingles, "shingle"), lengths, window), "places")

    places = found.select("id", "text_hash", "n_words", F.explode("places").alias("p")).select(
        "id", "text_hash", "n_words", "p.*")
    counts = places.groupBy("length", "shingle").agg(F.count("*").alias("places"))
    rarest = (shingles.join(counts, ["length", "shingle"], "left")
              .groupBy("words").agg(F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "offset", "length",
                                                   "shingle")).alias("least"))
              .filter(F.col("least.places") > 0).select("words", "least.offset", "least.length", "least.shingle"))
    start = F.col("at") - F.col("offset")
    hits = (places.join(rarest, ["length", "shingle"])
            .withColumn("start", start)
            .filter((start >= 0) & (start + F.size("words") <= F.col("n_words"))
                    & (F.slice("around", start - F.col("first") + 1, F.size("words")) == F.col("words")))
            .select("id", "text_hash", "start", (F.col("start") + F.size("words")).alias("end"), "words").distinct())
    hits = written(hits, "hits")

    doc = ["id", "text_hash"]
    before = Window.partitionBy(*doc).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.max("end").over(before), F.lit(0))
    covered = (hits.select(*doc, "start", "end").distinct()
               .withColumn("new", F.greatest(F.col("end") - F.greatest(seen, F.col("start")), F.lit(0)))
               .groupBy(*doc).agg(F.sum("new").alias("n_hit")))
    named = (hits.select(*doc, "words").distinct().join(windows, "words").select(*doc, "item_id").distinct()
             .groupBy(*doc).agg(F.sort_array(F.collect_list("item_id")).alias("items")))
    result = covered.alias("c").join(
        named.alias("n"), F.expr("c.id <=> n.id and c.text_hash = n.text_hash")).select("c.*", "n.items")
    return (found.alias("d").join(result.alias("r"), F.expr("d.id <=> r.id and d.text_hash = r.text_hash"), "left")
            .select(F.col("d.id").alias(id_column), "d.n_words", F.coalesce("r.n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("r.items", F.array().cast("array<string>")).alias("items")))
