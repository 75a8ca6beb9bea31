"""Token alignment against a plain version that walks over the bytes, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import token_alignment as alignment


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain(paths):
    """Groups and links of a text, each byte looked up in both tokenizers' tokens."""
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain_bytes]
    byte = {chr(b): b for b in plain_bytes} | {chr(256 + i): b for i, b in enumerate(rest)}
    pieces = alignment.piece_bytes(second)

    def of(text: str | None) -> tuple[list, Counter]:
        if not text:
            return [], Counter()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, pieces[i]) for i in second.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            return [], Counter()
        owners = [[(k, i) for k, (i, x) in enumerate(side) for _ in x] for side in (a, b)]
        links = Counter((x, y) for (_, x), (_, y) in {(p, q): 0 for p, q in zip(*owners)})
        cuts = [set(), set()]
        for cut, side in zip(cuts, (a, b)):
            at = 0
            for _, x in side:
                at += len(x)
                cut.add(at)
        groups, at = [], 0
        for end in sorted(cuts[0] & cuts[1]):
            groups.append(tuple(tuple(i for _, i in dict.fromkeys(o[at:end])) for o in owners))
            at = end
        return groups, links

    return of


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    signs = "aeiou TES'\n\t .,09éßøд中文🙂́​ ½<>|s\x00\x7f\x85\r"
    odd = [None, "", " ", "   ", "\n", "a", "A<|endoftext|>b", "<s> </s> <unk> <0x41>", "can't won't it'll", "▁", "é",
           " leading", "trailing ", "x" * 3000, " " * 3000, "1234567890" * 40, "øl på 中文字 🙂🙂", "same words", "same words"]
    return odd + ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(300)]


def written(groups: list) -> str:
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_alignment_matches_the_plain_version(spark, paths, plain, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    files = alignment.Vocabularies.read(*paths)
    got = {r.doc_id: r for r in alignment.align(docs, files).collect()}
    for i, text in enumerate(texts):
        groups, links = plain(text)
        r = got[i]
        assert r.groups == written(groups), repr(text)
        assert {(x.a, x.b): x.n for x in r.links} == links
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()))
    assert sum(not r.n_a for r in got.values()) < 60


@pytest.mark.parametrize("small", [True, False])
def test_support_of_links(spark, paths, plain, texts, monkeypatch, small):
    monkeypatch.setattr(alignment, "sent_if_small", lambda t: F.broadcast(t) if small else t)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    aligned = alignment.align(docs, alignment.Vocabularies.read(*paths)).checkpoint()
    links = {i: plain(t)[1] for i, t in enumerate(texts)}
    documents = Counter(pair for found in links.values() for pair in found)
    best: dict = {}
    for (a, _), n in documents.items():
        best[a] = max(best.get(a, 0), n)
    want = {i: (sum(n for p, n in found.items() if documents[p] == best[p[0]]),
                sum(n * documents[p] for p, n in found.items())) for i, found in links.items()}
    assert {r.doc_id: (r.n_best, r.count_sum) for r in alignment.with_support(aligned).collect()} == want


def test_query_over_whole_tables(spark, data_root, plain):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = {r.doc_id: r for r in alignment.align_documents(spark, folder).collect()}
    assert len(got) == len(docs)
    for r in docs:
        groups, links = plain(r.text)
        assert (got[r.doc_id].n_groups, got[r.doc_id].n_links) == (len(groups), sum(links.values()))
        assert (got[r.doc_id].groups_sha256 == "") == (not groups)


def test_empty_and_repeated_rows(spark, paths):
    files = alignment.Vocabularies.read(*paths)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_support(alignment.align(none, files).withColumn("row", F.monotonically_increasing_id())).count() == 0
    twice = spark.createDataFrame([(None, "one"), (None, "one"), (1, None)], "doc_id long, text string")
    rows = alignment.align(twice, files).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    assert sorted((r.n_a, r.count_sum) for r in alignment.with_support(rows).collect()) == [(0, 0), (1, 2), (1, 2)]
