"""Finding benchmark questions in documents, also with other numbers and names.

Words become a template: a number, a name (any capitalised word) or a unit gives
way to a typed placeholder.  Windows of the templates are joined by hash.  A
match counts only if its slots are consistent: words that are equal in the
question are equal in the document, and different ones different.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import sent_if_small

UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "min", "h", "hours", "minutes", "seconds",
         "days", "weeks", "months", "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "percent")


def plain(text: Column) -> Column:
    """The words of a text in their original case, with one space for whatever divides them."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def template(words: Column) -> Column:
    """Plain words with typed placeholders for numbers, units after a number, and names."""
    text = F.regexp_replace(words, r"\p{N}+", "#")
    text = F.regexp_replace(text, rf"(?<=# )(?:{'|'.join(UNITS)})(?![^ ])", "%")
    return F.regexp_replace(text, r"\p{Lu}[^ ]*", "@")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not again for each element that ``use`` visits."""
    return F.transform(F.array(value), use)[0]


def _windows(form: Column, size: int) -> Column:
    """A hash of the ``size`` words from each word on; fewer at the end."""
    codes = F.transform(F.split(form, " "), lambda w: F.xxhash64(w))
    return _with(codes, lambda cs: F.transform(cs, lambda c, i: F.xxhash64(c, *[F.get(cs, i + k) for k in range(1, size)])))


def _pattern(words: Column) -> Column:
    """For each word, where it first occurs: equal for texts that differ in renamed words only."""
    return _with(words, lambda ws: F.transform(ws, lambda w: F.array_position(ws, w)))


def _forms(text: Column) -> list[Column]:
    """Plain words as they stand, and then all of them once more in lower case, where names are literal."""
    return [text, F.lower(text)]


def _short_items(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame | None:
    """Documents that hold all words of an item of fewer than ``window``; None if there is no such item."""
    items = benchmark.select("item_id", F.lower(plain(F.col("text"))).alias("text")).filter("text != ''") \
        .select("item_id", F.split("text", " ").alias("words")).filter(F.size("words") < window)
    sizes = sorted(r[0] for r in items.select(F.size("words")).distinct().collect())
    if not sizes:
        return None
    keys = items.select("item_id", _windows(F.array_join("words", " "), window)[0].alias("window")).distinct()
    held = _with(F.lower(plain(F.col("text"))), lambda t: F.array_distinct(F.concat(*[_windows(t, n) for n in sizes])))
    return docs.select("doc_id", "text_hash", F.explode(held).alias("window")).join(sent_if_small(keys), "window") \
        .select("doc_id", "text_hash", "item_id", F.lit(1.0).alias("share"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.3, run: int = 20) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold items (``item_id``, ``text``) of a benchmark.

    Returns (``doc_id``, ``text_hash``, ``item_id``, ``share``), where at least
    ``share`` of the item's windows of ``window`` words occur in the document, or
    ``run`` of its words in a row, however long it is.  A window occurs with other
    names and numbers, or in any case with the same names; one in which fewer than
    half of the words are then literal occurs only with its own words.  The share
    is the highest of those among the windows that allow other names, those that
    allow other numbers, and all.  An item of fewer than ``window`` words is found
    where all of them stand in a row; a null text matches nothing.  Repeated rows
    of a document or item count once.
    """
    items = benchmark.select("item_id", F.posexplode(F.array(*_forms(plain(F.col("text"))))).alias("lower", "text")) \
        .select("item_id", "lower", F.split("text", " ").alias("words"), template(F.col("text")).alias("form"))
    part = F.slice("words", F.col("at") + 1, window)
    literal = F.size(F.filter(F.slice(F.split("form", " "), F.col("at") + 1, window),
                              lambda w: ~w.rlike("[#%@]")))
    free = literal * 2 >= window
    long = F.when((F.col("lower") == 1) & (F.col("at") + run <= F.size("words")),
                  F.xxhash64(F.slice("words", F.col("at") + 1, run)))
    asked = items.select("*", F.posexplode(_windows(F.col("form"), window)).alias("at", "window")) \
        .filter((F.col("at") + window <= F.size("words")) & (free | (F.col("lower") == 1))) \
        .select("item_id", "window", F.xxhash64(F.transform(part, F.lower)).alias("place"),
                F.when(free, 2 - F.col("lower")).otherwise(0).alias("freedom"), F.explode(F.array(
                    F.struct(F.when(free, F.xxhash64(_pattern(part))).otherwise(F.xxhash64(part)).alias("words"),
                             F.lit(False).alias("long")),
                    F.struct(long.alias("words"), F.lit(True).alias("long")))).alias("w")) \
        .select("item_id", "window", "place", "freedom", "w.*").dropna(subset=["words"])
    places = asked.groupBy("item_id", "place").agg(F.max("freedom").alias("freedom"))
    counts = [F.count_if(F.col("freedom") >= i) for i in range(3)]
    sizes = places.groupBy("item_id").agg(F.array(*counts).alias("windows"))
    asked = asked.drop("freedom").distinct().join(places, ["item_id", "place"])
    keys = sent_if_small(asked.select("window").distinct())
    docs = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    windows = lambda text: F.concat(*[_windows(template(t), window) for t in _forms(text)])
    found = docs.select("doc_id", "text_hash", F.posexplode(
        _with(plain(F.col("text")), windows)).alias("at", "window")) \
        .join(keys, "window").groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("places"))
    texts = found.alias("f").join(docs.alias("d"), F.col("f.doc_id").eqNullSafe(F.col("d.doc_id"))
                                  & (F.col("f.text_hash") == F.col("d.text_hash")))
    both = _with(plain(F.col("text")), lambda text: F.struct(
        F.concat(*[F.split(t, " ") for t in _forms(text)]).alias("words"), windows(text).alias("windows")))
    own = lambda t, i, n: F.when(i * 2 >= F.size(t["words"]), F.xxhash64(F.slice(t["words"], i + 1, n)))
    held = texts.select("f.doc_id", "f.text_hash", F.explode(_with(both, lambda t: F.transform(
        "places", lambda i: F.struct(t["windows"][i].alias("window"), F.array(
            F.xxhash64(_pattern(F.slice(t["words"], i + 1, window))), own(t, i, window), own(t, i, run)).alias("words"))))).alias("w")) \
        .select("doc_id", "text_hash", "w.window", F.explode("w.words").alias("words")).dropna(subset=["words"]).distinct()
    leaks = held.join(asked, ["window", "words"]) \
        .groupBy("doc_id", "text_hash", "item_id", "place", "freedom").agg(F.max("long").alias("long")) \
        .groupBy("doc_id", "text_hash", "item_id").agg(F.array(*counts).alias("n"), F.max("long").alias("long")) \
        .join(sizes, "item_id") \
        .select("doc_id", "text_hash", "item_id", "long", F.array_max(F.zip_with(
            "n", "windows", lambda n, of: F.when(of > 0, n / of))).alias("share")) \
        .filter((F.col("share") >= share) | F.col("long")).drop("long")
    short = _short_items(docs, benchmark, window)
    return leaks if short is None else leaks.unionByName(short) \
        .groupBy("doc_id", "text_hash", "item_id").agg(F.max("share").alias("share"))


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with each benchmark item that it holds."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text_hash")
