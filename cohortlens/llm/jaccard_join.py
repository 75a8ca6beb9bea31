"""Exact self-join of documents by Jaccard similarity of their word shingles.

Sets are joined by size.  A small set lists all of its subsets of the sizes that
an intersection with a similar set can have; similar small sets list a common
one.  A large set would have far too many.  Its elements are dealt by hash into
more parts than two similar sets can have differences, so such sets agree on a
part; each set enters the inverted list of each of its parts, and the lists are
scanned.  Similar sets agree on more parts than one, so each set leaves its
longest lists, those of common passages, as far as it still meets every similar
set in another.  The size at which listing subsets becomes dearer than entering and
comparing parts divides small from large.

Sets that share a subset or a part form clusters.  Within these, similarity is
computed exactly, in blocks of bounded size, and only links that connect the
cluster are returned, never all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from math import comb, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.words import each_chunk, mix
from cohortlens.sources.storage import checkpoint_root

_PIECE = np.uint64((1 << 22) - 1)


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles are similar from a Jaccard index of ``over / under``."""

    words: int = 3
    over: int = 90
    under: int = 100
    limits: tuple[int, ...] = field(init=False)
    parts: tuple[int, ...] = field(init=False)
    needed: tuple[int, ...] = field(init=False)
    large: int = field(init=False)

    def __post_init__(self):
        if not 7 * self.under <= 10 * self.over <= 10 * self.under:
            # Below this, sets can differ in more elements than they have parts to fill.
            raise ValueError("the least similarity must be from 0.7 to 1")
        small = 1
        while small < 100 and self.subsets(small + 1) <= 3 * self.differences(small + 1) + small + 3:
            small += 1
        limits, parts, needed = [self.least(small + 1)], [], []
        while limits[-1] < 1 << 40:
            low = limits[-1]
            high = max(low + 1, int(low * max(1.4, self.under / self.over)) + 1)
            most = self.differences(high - 1)
            n = most + 1
            while most and n * (1 - exp(-low / n)) < 1.4 * most + 1.5 and n < 2 * most + 2:
                n += 1 + n // 100
            limits.append(high)
            parts.append(n)
            needed.append(most + 1)
        for name, value in (("large", small + 1), ("limits", tuple(limits)),
                            ("parts", tuple(parts)), ("needed", tuple(needed))):
            object.__setattr__(self, name, value)

    def least(self, n: int) -> int:
        """Size of the smallest set that can be similar to one of ``n`` elements."""
        return -(-n * self.over // self.under)

    def differences(self, n: int) -> int:
        """Most elements that lie in one only of a set of ``n`` and a similar one at least as large."""
        return n * (self.under - self.over) // self.over

    def subsets(self, n: int) -> int:
        """Subsets that a small set of ``n`` elements lists."""
        return sum(comb(n, k) for k in range(n - self.least(n) + 1))


def distinct_shingles(texts: pa.Array, like: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and its sorted distinct shingle hashes."""
    for lo, hi, hashes, at in each_chunk(texts, like.words, lower=True):
        for i in range(hi - lo):
            yield lo + i, np.unique(hashes[at[i]:at[i + 1]])


def set_keys(texts: pa.Array, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """For each text, a key of its shingle set and the number of shingles."""
    keys, sizes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, own in distinct_shingles(texts, like):
        keys[i], sizes[i] = _key(own), len(own)
    return keys, sizes


def _key(own: np.ndarray) -> np.int64:
    total = np.add.reduce(mix(own), dtype=np.uint64) + np.uint64(len(own))
    return mix(np.array([total]))[0].view(np.int64)


def _small(own: np.ndarray, like: Similarity) -> np.ndarray:
    """Keys of the subsets that a small set lists."""
    marks = mix(own)
    total = np.add.reduce(marks, dtype=np.uint64)
    out = []
    for k in range(len(own) - like.least(len(own)) + 1):
        left_out = np.array([sum(int(x) for x in c) % (1 << 64) for c in combinations(marks, k)],
                            np.uint64)
        out.append(mix(total - left_out + np.uint64(len(own) - k)))
    return np.concatenate(out)


def _large(elements: np.ndarray, owner: np.ndarray, sizes: np.ndarray, tags: np.ndarray,
           like: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the filled parts of large sets, the set of each, and its deal.

    ``owner`` is the position of each element's set; ``tags`` is each set's size
    class.  Two similar sets are sure to agree on a filled part if one of them
    has more filled parts than they can have differences.  A set that lacks
    these is dealt out again in another way, and so is its partner if it lacks
    them too.  A deal is a number with the filled parts beyond those needed in
    its bits from 16 on.
    """
    parts, needed = np.array(like.parts)[tags], np.array(like.needed)[tags]
    found, sets, deals, deal = [], [], [], 0
    live = np.arange(len(sizes))
    while len(live):
        salt = mix(np.array([deal * 1_000_003 + 17], np.uint64))[0]
        marks = mix(elements ^ salt)
        count = parts[live]
        base = np.concatenate([[0], np.cumsum(count)])
        at = base[owner] + ((marks >> np.uint64(32)) * count[owner].astype(np.uint64)
                            >> np.uint64(32)).astype(np.int64)
        filled = np.bincount(at, minlength=base[-1]) > 0
        marks = mix(marks)
        total = np.zeros(base[-1], np.uint64)
        for shift, factor in ((0, 0x9E3779B97F4A7C15), (22, 0xC2B2AE3D27D4EB4F), (42, 0x165667B19E3779F9)):
            piece = ((marks >> np.uint64(shift)) & _PIECE).astype(np.float64)
            total += np.bincount(at, piece, base[-1]).astype(np.uint64) * np.uint64(factor)
        holder = np.repeat(np.arange(len(live)), count)
        place = (np.arange(base[-1]) - base[holder]).astype(np.uint64)
        name = mix(place * np.uint64(1024) + tags[live][holder].astype(np.uint64)) ^ salt
        found.append(mix(total ^ name)[filled])
        sets.append(live[holder[filled]])
        beyond = np.bincount(holder[filled], minlength=len(live)) - needed[live]
        deals.append((np.maximum(beyond, 0) << 16 | tags[live] << 8 | min(deal, 255))[holder[filled]])
        short = beyond < 0
        keep = short[owner]
        elements, owner = elements[keep], (np.cumsum(short) - 1)[owner[keep]]
        live, deal = live[short], deal + 1
    return np.concatenate(found), np.concatenate(sets), np.concatenate(deals)


def _entries(keys: list[int], sets: list[np.ndarray], like: Similarity) -> tuple[np.ndarray, ...]:
    """(entry, set key, deal) for all subsets and parts that the sets list."""
    keys = np.array(keys, np.int64)
    sizes = np.array([len(s) for s in sets])
    out, whose, deals = [], [], []
    for i in np.flatnonzero(sizes < like.large):
        out.append(_small(sets[i], like))
        whose.append(np.full(len(out[-1]), keys[i]))
        deals.append(np.zeros(len(out[-1]), np.int64))
    own = np.searchsorted(like.limits, sizes, "right") - 1
    least = -(-sizes * like.over // like.under)
    below = (own > 0) & (least < np.array(like.limits)[np.maximum(own, 0)])
    for chosen, tags in ((own >= 0, own), (below, own - 1)):
        if chosen.any():
            which = np.flatnonzero(chosen)
            elements = np.concatenate([sets[i] for i in which])
            found, of, deal = _large(elements, np.repeat(np.arange(len(which)), sizes[which]),
                                     sizes[which], tags[which], like)
            out.append(found)
            whose.append(keys[which][of])
            deals.append(deal)
    return np.concatenate(out).view(np.int64), np.concatenate(whose), np.concatenate(deals)


def _list_entries(batches: Iterator[pa.RecordBatch], like: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: set[int] = set()
        keys, sets, held = [], [], 0
        for i, own in distinct_shingles(batch.column("text"), like):
            key = int(_key(own)) if len(own) else 0
            if len(own) and key not in seen:
                seen.add(key)
                keys.append(key)
                sets.append(own)
                held += len(own)
            if keys and (held > 200_000 or i == len(batch) - 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in _entries(keys, sets, like)], ["entry", "set", "deal"])
                keys, sets, held = [], [], 0


def _links(a: list[np.ndarray], b: list[np.ndarray], like: Similarity) -> np.ndarray:
    """Which sets of ``a`` are similar to which of ``b``."""
    shared = np.zeros((len(a), len(b)), np.float32)
    values, place = np.unique(np.concatenate(a + b), return_inverse=True)
    sizes = np.array([len(s) for s in a + b])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    in_a = owner < len(a)
    both = (np.bincount(place[in_a], minlength=len(values)) > 0) \
        & (np.bincount(place[~in_a], minlength=len(values)) > 0)
    keep = both[place]
    column, owner, in_a = (np.cumsum(both) - 1)[place[keep]], owner[keep], in_a[keep]
    order = np.argsort(column, kind="stable")
    column, owner, in_a = column[order], owner[order], in_a[order]
    for lo in range(0, int(both.sum()), 2048):
        s = slice(*np.searchsorted(column, [lo, lo + 2048]))
        left, right = (np.zeros((n, 2048), np.float32) for n in shared.shape)
        own, side, col = owner[s], in_a[s], column[s] - lo
        left[own[side], col[side]] = 1
        right[own[~side] - len(a), col[~side]] = 1
        shared += left @ right.T
    union = sizes[:len(a), None] + sizes[None, len(a):] - shared
    return like.under * shared.astype(np.float64) >= like.over * union.astype(np.float64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The least position in each position's component; ``linked`` is symmetric."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            root[start], front = start, linked[start] & (root < 0)
            while front.any():
                root[front] = start
                front = linked[front].any(0) & (root < 0)
    return root


def _compare(group: pa.Table, like: Similarity) -> pa.Table:
    """Links within a block of a cluster, or between two of its blocks.

    A pair counts in the size class of its smaller set only.
    """
    known: dict[int, tuple[int, int, np.ndarray, int]] = {}
    keys, copies, block, size_class = (group.column(c).to_pylist() for c in ("set", "copies", "block", "own"))
    for i, own in distinct_shingles(group.column("text"), like):
        known.setdefault(keys[i], (block[i], copies[i], own, size_class[i]))
    first, second = group.column("first")[0].as_py(), group.column("second")[0].as_py()
    a = [k for k, v in known.items() if v[0] == first]
    b = a if first == second else [k for k, v in known.items() if v[0] == second]
    if not a or not b:
        return pa.table({"set": pa.array([], "int64"), "root": pa.array([], "int64"),
                         "links": pa.array([], "int64")})
    linked = _links([known[k][2] for k in a], [known[k][2] for k in b], like)
    of_a, of_b = (np.array([known[k][3] for k in side]) for side in (a, b))
    linked &= np.minimum(of_a[:, None], of_b) == group.column("tag")[0].as_py()
    number = lambda of: np.array([known[k][1] for k in of], np.int64)
    if a is b:
        np.fill_diagonal(linked, False)
        names, links, square = a, linked @ number(b), linked
    else:
        names, links = a + b, np.concatenate([linked @ number(b), linked.T @ number(a)])
        square = np.zeros((len(names),) * 2, bool)
        square[:len(a), len(a):], square[len(a):, :len(a)] = linked, linked.T
    names, some = np.array(names), links > 0
    return pa.table({"set": names[some], "root": names[_roots(square)][some], "links": links[some]})


def similar_documents(docs: DataFrame, like: Similarity = Similarity(),
                      block: int = 400_000) -> DataFrame:
    """Links documents (``doc_id``, ``text``) whose shingle sets are similar.

    Returns one row per document: ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``n_shingles``, ``component_id``, the least id that links reach, and
    ``n_links``, the number of other documents that it is similar to.  Texts are
    compared with A-Z in lower case.  A text without words, or a null, has no
    shingles and no links.  Repeated rows are copies and linked.  A component
    whose ids are all null has a null id.  ``block`` bounds the shingles that a
    task holds at a time.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def describe(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in set_keys(texts, like)], ["key", "size"])

    sets = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.arrow_udf(describe, "key long, size long")("text").alias("s")) \
        .select("doc_id", "text_hash", F.when(F.col("s.size") > 0, F.col("s.key")).alias("set"),
                F.col("s.size").alias("n_shingles")).checkpoint()
    entries = docs.select("text").mapInArrow(lambda b: _list_entries(b, like), "entry long, set long, deal long")
    shared = entries.withColumn("length", F.count("*").over(Window.partitionBy("entry"))).filter("length > 1")
    # A set's lists, longest first; their number is bounded by its text.
    lists = F.sort_array(F.collect_set(F.struct("length", "entry")), asc=False)
    kept = shared.groupBy("set", "deal").agg(lists.alias("lists")).select("set", F.explode(F.slice(
        "lists", F.shiftright("deal", 16).cast("int") + 1, F.size("lists"))).alias("list")) \
        .select("set", "list.entry")
    scan = Window.partitionBy("entry").orderBy("set").rowsBetween(Window.unboundedPreceding, 0)
    near = kept.select(F.col("set").alias("a"), F.first("set").over(scan).alias("b")) \
        .filter("a <> b").distinct().checkpoint()
    clusters = components(near)

    one = F.min(F.struct("text_hash", "doc_id"))
    chosen = clusters.withColumnRenamed("node", "set").join(
        sets.filter("set is not null").groupBy("set").agg(
            one.alias("one"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")), "set")
    # Only sets of the same size class or neighbouring ones can be similar.
    limits = F.lit(list(like.limits))
    own = F.size(F.filter(limits, lambda x: x <= F.col("size"))) - 1
    least = F.ceil(F.col("size") * like.over / like.under)
    below = (F.col("own") >= 0) & (least <= F.get(limits, F.col("own")))
    classed = chosen.withColumn("own", own).withColumn("tag", F.explode(
        F.when(below, F.array("own", F.col("own") - 1)).otherwise(F.array("own"))))
    blocks = classed.groupBy("root", "tag").agg(
        F.ceil(F.sum(F.col("size") + 300) / block).cast("int").alias("blocks"))
    dealt = classed.join(blocks, ["root", "tag"]).withColumn("block", F.pmod("set", "blocks").cast("int"))
    with_text = docs.withColumn("text_hash", F.xxhash64("text")).alias("d").join(
        dealt.alias("c"), (F.col("d.text_hash") == F.col("c.one.text_hash"))
        & F.col("d.doc_id").eqNullSafe(F.col("c.one.doc_id")))
    pairs = with_text.select(
        "root", "tag", "own", "set", "copies", "block", "text",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("root", "tag", F.least("block", "other").alias("first"),
                F.greatest("block", "other").alias("second"), "own", "set", "copies", "block", "text")
    group = ["root", "tag", "first", "second"]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = pairs.repartition(tasks, *group).groupBy(*group).applyInArrow(
        lambda g: _compare(g, like), "set long, root long, links long").checkpoint()

    joined = components(links.filter("set <> root").select(F.col("set").alias("a"), F.col("root").alias("b")))
    per_set = sets.filter("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")) \
        .join(joined.withColumnRenamed("node", "set"), "set", "left") \
        .join(links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left") \
        .withColumn("root", F.coalesce("root", "set"))
    ids = per_set.groupBy("root").agg(F.min("id").alias("component_id"))
    known = per_set.join(ids, "root").select(
        "set", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sets.join(known, "set", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs).drop("text_hash")
