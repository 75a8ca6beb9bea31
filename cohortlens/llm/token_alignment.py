"""Aligning the tokens that two tokenizers give the same text.

Both tokenizers cut the bytes of a text.  A table of each one's tokens is keyed by
document and end, and a full outer join of the two, in order, has one row for each
stretch between neighbouring cuts: it names the token of either side that covers
the stretch, so it is one link.  Where both cut, a group of tokens ends.

The work is done on whole Arrow arrays: ids are flattened with their document's
index, and ends are running sums of token lengths that start anew in each document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import sent_if_small
from cohortlens.llm.words import chunks, text_bytes
from cohortlens.sources.storage import checkpoint_root, job_folder

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINKS = "array<struct<a: int, b: int, n: int>>"
_READ = 1 << 20


@dataclass(frozen=True)
class Vocabularies:
    """Two tokenizers as the contents of their files, which go to the tasks.

    ``byte_level`` is the JSON of a byte-level BPE that splits as ``SPLIT`` says and
    numbers its merged tokens in the order of the merges; ``pieces`` is a
    SentencePiece model that puts a space before the text.
    """

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, byte_level: str, pieces: str) -> Vocabularies:
        with open(byte_level, "rb") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())


def byte_level_tokens(file: bytes) -> dict[bytes, int]:
    """The bytes of each token and its id, without special tokens.

    The file writes printable bytes as the characters of their number, and the
    others, in order, as the characters from 256 on.
    """
    model = json.loads(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"] for x in model.get("added_tokens", [])}
    vocabulary = model["model"]["vocab"]
    tokens = {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens do not follow the order of the merges")
    return tokens


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]


def _encoders(files: Vocabularies) -> list[tuple[Callable[[list[str]], list[list[int]]], pa.Array]]:
    """For either tokenizer the function that encodes texts, and the bytes of its tokens by id."""
    ranks = byte_level_tokens(files.byte_level)
    first = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    known = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        known[i] = token
    second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
    return [(lambda texts: [first.encode_ordinary(" " + t) if t else [] for t in texts], pa.array(known, pa.binary())),
            (lambda texts: second.encode(texts, num_threads=1), pa.array(piece_bytes(second), pa.binary()))]


def _tokens(texts: pa.Array, encode: Callable, known: pa.Array, name: str) -> tuple[pa.Table, pa.Array]:
    """Each token with its document and end, and whether a document's tokens give back its bytes."""
    ids = pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))
    token, document = pc.list_flatten(ids), pc.list_parent_indices(ids)
    parts = pc.take(known, token)
    total = pc.cumulative_sum(pc.binary_length(parts).cast(pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets[:-1])
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, parts), b"")
    whole = pc.binary_join_element_wise(pa.array([" "] * len(texts)), texts, "").cast(pa.binary())
    end = pc.subtract(total, pc.take(before, document))
    return pa.table({"document": document, "end": end, name: token}), pc.equal(joined, whole)


def _nested(rows: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    """Lists of ``rows`` for ``n`` owners; ``owner`` is in order."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def _written(ids: pa.ChunkedArray, group: np.ndarray, n: int) -> pa.Array:
    """The ids of each group in decimal, with commas between them."""
    there = ids.is_valid().to_numpy()
    return pc.binary_join(_nested(ids.drop_null().cast(pa.string()).combine_chunks(), group[there], n), ",")


def align_batch(texts: pa.Array, encoders: list) -> pa.RecordBatch:
    """Alignment of each text: token counts, groups and links."""
    n = len(texts)
    texts = texts.cast(pa.string()).fill_null("")
    (a, a_whole), (b, b_whole) = (_tokens(texts, *e, name) for e, name in zip(encoders, "ab"))
    same = pc.and_(pc.and_(a_whole, b_whole), pc.not_equal(texts, ""))
    a, b = (x.filter(pc.take(same, x["document"])) for x in (a, b))
    cuts = a.join(b, ["document", "end"], join_type="full outer", use_threads=False) \
        .sort_by([("document", "ascending"), ("end", "ascending")])
    document = cuts["document"].to_numpy()
    both = pc.and_(cuts["a"].is_valid(), cuts["b"].is_valid()).to_numpy()
    group = np.cumsum(both) - both
    last = document[both]
    groups = pc.binary_join_element_wise(_written(cuts["a"], group, len(last)), _written(cuts["b"], group, len(last)), "|")
    pairs = pa.table({"document": document, "a": pc.fill_null_backward(cuts["a"]), "b": pc.fill_null_backward(cuts["b"])}) \
        .group_by(["document", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("document")
    links = pa.StructArray.from_arrays(
        [pairs[c].combine_chunks().cast(pa.int32()) for c in ("a", "b", "count_all")], ["a", "b", "n"])
    count = lambda of: pa.array(np.bincount(of, minlength=n), pa.int64())
    return pa.RecordBatch.from_arrays(
        [count(a["document"].to_numpy()), count(b["document"].to_numpy()), count(last), count(document),
         pc.binary_join(_nested(groups, last, n), ";"),
         _nested(links, pairs["document"].to_numpy(), n)],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def align(docs: DataFrame, files: Vocabularies) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, links) for each row of ``docs`` (``doc_id``, ``text``).

    ``groups`` writes the ids between common cuts as ``a1,a2|b1;a3|b2,b3``;
    ``links`` counts each pair of ids whose tokens overlap.  Null and empty texts
    have no tokens, nor have texts whose bytes, after a space, a tokenizer does
    not give back.  Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(files)
        for batch in batches:
            for lo, hi in chunks(text_bytes(batch.column("text"))[1], _READ):
                part = batch.slice(lo, hi - lo)
                found = align_batch(part.column("text"), encoders)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.columns], ["doc_id", *found.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents): in how many rows of ``aligned`` the pair is linked."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.Table.from_struct_array(pc.list_flatten(batch.column(0))).select(["a", "b"])
            counts = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["a", "b", "documents"]).to_batches()

    return aligned.select("links").mapInArrow(partial, "a int, b int, documents long") \
        .groupBy("a", "b").agg(F.sum("documents").alias("documents"))


def with_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``; it is read twice.

    The count of a link is the number of documents that have its pair linked.
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links whose
    pair has the highest count of its first id.  No two rows may be equal.
    """
    counts = pair_counts(aligned).checkpoint()
    # One row for each id of a vocabulary, so its size does not grow with the texts.
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    common = counts.filter("documents > 1")
    own = [c for c in aligned.columns if c != "links"]
    documents = F.coalesce("documents", F.lit(1))
    return aligned.select(*own, F.inline_outer("links")).join(sent_if_small(common), ["a", "b"], "left") \
        .join(F.broadcast(highest), "a", "left").groupBy(*own).agg(
            F.coalesce(F.sum(F.when(documents == F.col("highest"), F.col("n")).otherwise(0)), F.lit(0)).alias("n_best"),
            F.coalesce(F.sum(F.col("n") * documents), F.lit(0)).alias("count_sum"))


def align_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents between a byte-level and a SentencePiece tokenizer.

    ``tokenizers`` is the folder of their files, by default that of ``TOKENIZER_DIR``.
    """
    checkpoint_root(spark)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = Vocabularies.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    out = f"{job_folder(spark, 'alignment')}/documents"
    align(spark.read.parquet(f"{data_dir}/documents.parquet"), files) \
        .withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")) \
        .withColumn("row", F.monotonically_increasing_id()).drop("groups").write.parquet(out)
    return with_support(spark.read.parquet(out)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
