"""Groups of near fingerprints against brute force over all pairs, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import fingerprint_groups as groups


def fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(values: dict[int, int], errors: int) -> dict[int, int]:
    """For each key the least key reached over values that differ in at most ``errors`` bits."""
    found: dict[int, int] = {}
    for start in sorted(values):
        front = [] if start in found else [start]
        while front:
            a = front.pop()
            found[a] = start
            front += [b for b in values if b not in found and b not in front
                      and (values[a] ^ values[b]).bit_count() <= errors]
    return found


def cluster(rng: random.Random, n: int) -> set[int]:
    """Random values, and a crowd that differs from one value in a few bits."""
    centre = rng.getrandbits(64)
    return {rng.getrandbits(64) for _ in range(n)} | \
        {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(n)} | {0, (1 << 64) - 1}


@pytest.mark.parametrize("errors", [0, 1, 2, 4])
def test_links_connect_what_all_pairs_connect(spark, errors):
    values = sorted(cluster(random.Random(errors), 250))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = groups.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), errors, most=40)
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in links.collect():
        assert (r.a ^ r.b) != 0
        root[top(r.a)] = top(r.b)
    want = least_reachable(dict(enumerate(values)), errors)
    got: dict = {}
    assert [got.setdefault(top(v), i) for i, v in enumerate(signed)] == [want[i] for i in range(len(values))]


def test_cut_nodes_are_small_and_hold_everything(spark):
    values = np.array(sorted(cluster(random.Random(9), 400)), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    nodes = groups.cut_trie(table, 30)
    sizes = [sum(int(v) >> 64 - bits == p for v in values) for p, bits in nodes]
    assert max(sizes) <= 30 and sum(sizes) == len(values)


def test_documents_of_every_kind(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one", "one  two", "ONE\x0btwo", "ÅÄ x y", "åä x y", " ".join(base),
             "\n".join(base).upper(), " ".join(base + ["end"]), " ".join(base[1:]), " ".join(base[:150]), "a\x85b c d e f"]
    rows = [(50 - i, t, 1) for i, t in enumerate(texts)] + [(7, "one", 2), (7, "one", 2), (None, "no id here", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    prints = dict(enumerate(fingerprint(t) for _, t, _ in rows))
    reach = least_reachable(prints, 2)
    ids: dict = {}
    for i, (doc, *_) in enumerate(rows):
        ids.setdefault(reach[i], []).append(doc)
    least = lambda xs: min((x for x in xs if x is not None), default=None)
    want = sorted(((doc, prints[i], least(ids[reach[i]])) for i, (doc, *_) in enumerate(rows)), key=str)
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in groups.group_documents(docs).collect()]
    assert sorted(got, key=str) == want
    assert groups.group_documents(docs.limit(0)).count() == 0


def test_long_text_is_hashed_in_pieces(spark, monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000))
    whole = spark.createDataFrame([(text,)], "text string").select(groups.majority_bits(F.col("text"))).first()[0]
    monkeypatch.setattr(groups, "_PIECE", 100)
    parts = np.concatenate(list(groups.shingle_hashes(text, 3)))
    assert len(parts) == 4998 and whole % (1 << 64) == fingerprint(text)


def test_query_returns_every_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: r for r in groups.group_near_fingerprints(spark, sf001).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == least_reachable(prints, 2)
