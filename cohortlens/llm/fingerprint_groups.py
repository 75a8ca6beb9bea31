"""Groups of documents whose SimHash fingerprints differ in a few bits.

The fingerprints are held as a binary trie, and the trie is joined with itself:
pairs of nodes go down together, every bit in which they differ costs an error,
and a pair that has spent more errors than allowed is dropped with all below it.
Spark cuts the trie into nodes of bounded size, however crowded a part of it is,
and each task joins one pair of nodes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.sources.storage import checkpoint_root

_PIECE = 1 << 20
_FRONTIER = 1 << 18


def shingle_hashes(text: str, words: int, seed: int = 42) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``words`` words joined by a space, a piece of the text at a time.

    A to Z count as small letters.  A text with fewer words, but one at least,
    has one run of all its words.
    """
    data = text.encode().lower()
    space, held, at, found = re.compile(rb"[\x20\x09-\x0D]"), [], 0, False
    while at < len(data):
        after = space.search(data, at + _PIECE)
        end = after.start() if after else len(data)
        held += data[at:end].split()
        runs = zip(*(held[i:] for i in range(words)))
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs]
        if hashes:
            found = True
            yield np.array(hashes, np.uint64)
        held, at = held[max(0, len(held) - words + 1):], end
    if held and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), seed)], np.uint64)


def majority_bits(text: Column, words: int = 3) -> Column:
    """A long whose bits are those set in over half of the text's shingle hashes; 0 without words."""

    def votes(texts: pa.Array) -> pa.Array:
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
        place = np.arange(8) * 256
        out = np.zeros((len(texts), 8), np.uint8)
        for i, text in enumerate(texts):
            n, bytes_seen = 0, np.zeros(2048, np.int64)
            for hashes in shingle_hashes(text.as_py() or "", words):
                n += len(hashes)
                bytes_seen += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + place).ravel(), minlength=2048)
            out[i] = np.packbits(2 * (bytes_seen.reshape(8, 256) @ bits) > n, axis=1)[:, 0]
        return pa.array(out.view(np.int64)[:, 0])

    return F.arrow_udf(votes, "long")(text)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of ``a`` and ``b``; each group is named by its least member."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def join_tries(values: np.ndarray, cut: int, errors: int) -> np.ndarray:
    """Joins the sorted distinct ``values[:cut]`` with ``values[cut:]``, or with themselves if ``cut`` is 0.

    Returns for each value the least position of those that it is linked with
    over any number of pairs that differ in at most ``errors`` bits.
    """
    n = len(values)
    root = np.arange(n)
    ones = [np.concatenate([[0], np.cumsum(values >> np.uint64(63 - d) & np.uint64(1))]).astype(np.int32)
            for d in range(64)]
    # A pair of nodes: the ranges of values below them, and the errors spent so far.
    first = [0, cut, cut, n, 0] if cut else [0, n, 0, n, 0]
    stack = [(0, np.array(first)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        lo, hi, lo2, hi2, spent = pairs
        mid, mid2 = hi - ones[depth][hi] + ones[depth][lo], hi2 - ones[depth][hi2] + ones[depth][lo2]
        twice = (lo == lo2) & (hi == hi2)
        pairs = np.concatenate([[lo, mid, lo2, mid2, spent], [mid, hi, mid2, hi2, spent],
                                [lo, mid, mid2, hi2, spent + 1],
                                [x[~twice] for x in (mid, hi, lo2, mid2, spent + 1)]], axis=1)
        lo, hi, lo2, hi2, spent = pairs
        alive = (hi > lo) & (hi2 > lo2) & (spent <= errors)
        leaves = alive & (hi - lo == 1) & (hi2 - lo2 == 1)
        a, b = lo[leaves], lo2[leaves]
        near = np.bitwise_count(values[a] ^ values[b]) <= errors
        root = _merge(root, a[near], b[near])
        rest = pairs[:, alive & ~leaves]
        if rest.shape[1]:
            stack.append((depth + 1, rest))
    return root


def cut_trie(prints: DataFrame, most: int, step: int = 6) -> list[tuple[int, int]]:
    """Nodes (prefix, bits) that hold all fingerprints between them, at most ``most`` each.

    Only counts reach the driver, for at most ``2 ** step`` parts of each node
    that is still too large.
    """
    nodes, large, bits = [], [0], 0
    prefix = lambda n: F.shiftrightunsigned("fingerprint", 64 - n) if n else F.lit(0).cast("long")
    while large:
        inside = prints.filter(prefix(bits).isin(large)) if bits else prints
        bits += step
        level = {r.prefix: r["count"] for r in inside.groupBy(prefix(bits).alias("prefix")).count().collect()}
        large = [p for p, n in level.items() if n > most]
        for depth in range(bits, bits - step, -1):
            above = Counter()
            for p, n in level.items():
                above[p >> 1] += n
            nodes += [(p, depth) for p, n in level.items() if n <= most < above[p >> 1]]
            level = above
        nodes += [(p, 0) for p, n in level.items() if n <= most]
    return sorted(nodes, key=lambda node: node[0] << 64 - node[1])


def near_nodes(nodes: list[tuple[int, int]], errors: int) -> list[tuple[int, int]]:
    """Pairs of positions in ``nodes`` whose prefixes differ in at most ``errors`` bits, each with itself too."""
    starts = [p << 64 - bits for p, bits in nodes]
    order = np.array(starts, np.uint64)
    found = set()
    for i, (_, bits) in enumerate(nodes):
        flips = [sum(1 << 63 - b for b in chosen) for k in range(min(errors, bits) + 1)
                 for chosen in combinations(range(bits), k)]
        for flip, j in zip(flips, np.searchsorted(order, order[i] ^ np.array(flips, np.uint64), "right") - 1):
            if j >= 0 and nodes[j][1] <= bits and (starts[i] ^ flip) >> 64 - nodes[j][1] == nodes[j][0]:
                found.add((min(i, int(j)), max(i, int(j))))
    return sorted(found)


def near_links(prints: DataFrame, errors: int = 2, most: int = 200_000) -> DataFrame:
    """Links (a, b) that connect the distinct long ``fingerprint`` values as all near pairs would.

    Two fingerprints are near if at most ``errors`` bits differ.  A task holds at
    most ``2 * most`` fingerprints and returns at most one link for each.  The trie
    is cut into some 16 nodes at least, so that small tables use many tasks too and
    a fingerprint goes to about as many tasks at every size.
    """
    nodes = cut_trie(prints, min(most, prints.count() // 12 + 1))
    starts = np.array([p << 64 - bits for p, bits in nodes], np.uint64)
    pairs = near_nodes(nodes, errors)
    at: list[list[int]] = [[] for _ in nodes]
    for k, pair in enumerate(pairs):
        for i in set(pair):
            at[i].append(k)
    sizes, tasks = np.array([len(x) for x in at], np.int64), np.array([k for x in at for k in x], np.int64)
    first = np.cumsum(sizes) - sizes

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 4096):
                values = batch.column(0).slice(lo, 4096).to_numpy()
                node = np.searchsorted(starts, values.view(np.uint64), "right") - 1
                n = sizes[node]
                row = np.repeat(np.arange(len(values)), n)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_arrays(
                    [tasks[first[node[row]] + nth], node[row], values[row]], ["task", "node", "fingerprint"])

    def join(group: pa.Table) -> pa.Table:
        node, values = group.column("node").to_numpy(), group.column("fingerprint").to_numpy().view(np.uint64)
        order = np.lexsort((values, node))
        node, values = node[order], values[order]
        pair = pairs[group.column("task")[0].as_py()]
        cut = int(np.searchsorted(node, pair[1])) if pair[0] != pair[1] else 0
        root = join_tries(values, cut, errors)
        linked = root != np.arange(len(root))
        values = values.view(np.int64)
        return pa.table({"a": values[linked], "b": values[root[linked]]})

    return prints.select("fingerprint").mapInArrow(deal, "task long, node long, fingerprint long") \
        .groupBy("task").applyInArrow(join, "a long, b long")


def group_documents(docs: DataFrame, words: int = 3, errors: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the least id that a row reaches over fingerprints that
    differ in at most ``errors`` bits.  Rows without words share the fingerprint
    0.  Repeated rows stay; a group without any id has no component.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", majority_bits(F.col("text"), words).alias("fingerprint")).checkpoint()
    known = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = components(near_links(known, errors)).withColumnRenamed("node", "fingerprint")
    linked = roots.join(known, "fingerprint")
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = linked.join(least, "root").select("fingerprint", "component_id")
    groups = known.join(linked, "fingerprint", "left") \
        .select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group that near fingerprints put it in."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_documents(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
