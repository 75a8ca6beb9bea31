"""Finding secrets in texts: fixed patterns, and a small network for the rest.

The patterns find assignments to telling names, access keys and long hex runs.
Every other token of 20 characters, or of 12 with a digit, is a candidate.  A
character-level convolutional network scores it together with its surroundings.
What the patterns find are known secrets; other candidates are not known to be
clean, so those that a first network takes for secrets are left out before the final
one is trained.  Scores are calibrated on findings left out, and the threshold
is the highest that still finds the wanted share of secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import sent_if_small
from cohortlens.sources.storage import checkpoint_root

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?:(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{12,}|[A-Za-z0-9+/_.=-]{20,})")
_WIDTH, _BEFORE = 96, 32
#: A long candidate is seen through several windows, each this much further on.
_STRIDE = 32
_BATCH = 512
_LOWER, _DIGIT = "abcdefghijklmnopqrstuvwxyz", "0123456789"
_ALPHABETS = (_DIGIT + "abcdef", _DIGIT + "ABCDEF", _DIGIT + _LOWER, _DIGIT + _LOWER.upper(), _DIGIT + _LOWER + _LOWER.upper(),
              _DIGIT + _LOWER + _LOWER.upper() + "+/")
_REDRAWN = 2

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the fixed patterns find, in order."""
    out = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        out += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(out)


def _classes() -> np.ndarray:
    """Each character's class: digits, letters by case and range, marks, space, others."""
    out = np.full(129, 11)
    for i, chars in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
                               "+/", "_-", ".", "=:", "\"'", " \t\r\n")):
        out[[ord(c) for c in chars]] = i
    return out


_CLASS = _classes()
_INPUTS = 14


def window(text: str, start: int, end: int, shift: int = 0) -> np.ndarray:
    """Character classes around a candidate from ``shift`` on; the candidate's own are marked."""
    low = start + shift - _BEFORE
    part = text[max(0, low):low + _WIDTH]
    points = np.minimum(np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32), 128)
    out = np.full(_WIDTH, 12)
    at = max(0, -low)
    out[at:at + len(points)] = _CLASS[points]
    place = np.arange(_WIDTH) + low
    return np.where((place >= start) & (place < end), out + 100, out)


def windows_of(text: str, start: int, end: int) -> Iterator[np.ndarray]:
    """Overlapping windows that show all of a candidate."""
    for shift in range(0, max(1, end - start - (_WIDTH - _BEFORE) + _STRIDE), _STRIDE):
        yield window(text, start, end, shift)


def _encode(windows: np.ndarray) -> np.ndarray:
    inputs = np.zeros((*windows.shape, _INPUTS), np.float32)
    np.put_along_axis(inputs, (windows % 100)[..., None], 1, axis=-1)
    inputs[..., -1] = windows >= 100
    return inputs


@dataclass
class Network:
    """Filters over seven characters, the strongest answer of each, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    size = 7

    def _hidden(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = _encode(windows)
        spans = np.lib.stride_tricks.sliding_window_view(x, self.size, axis=1)
        flat = spans.reshape(len(x), spans.shape[1], -1)
        return flat, np.maximum(flat @ self.filters + self.bias, 0)

    def score(self, windows: np.ndarray) -> np.ndarray:
        """Uncalibrated scores, some windows at a time."""
        peaks = [self._hidden(windows[i:i + _BATCH])[1].max(1) for i in range(0, len(windows), _BATCH)]
        return np.concatenate(peaks) @ self.out[:-1] + self.out[-1] if peaks else np.zeros(0)

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * self.score(windows) + self.scale[1])))


def train(windows: np.ndarray, secret: np.ndarray, recall: float = 0.98, filters: int = 16,
          steps: int = 600) -> Network:
    """Trains on labelled windows; a fourth of them sets calibration and threshold.

    Without both secrets and others to learn from, the threshold lies above
    every score, so that nothing is found.
    """
    rng = np.random.default_rng(0)
    net = Network(rng.normal(0, 0.1, (_INPUTS * Network.size, filters)).astype(np.float32),
                  np.zeros(filters, np.float32), np.append(rng.normal(0, 0.1, filters), 0).astype(np.float32),
                  threshold=2.0)
    apart = rng.random(len(secret)) < 0.25
    if any(len(np.unique(secret[part])) < 2 for part in (apart, ~apart)):
        return net
    x, y = windows[~apart], secret[~apart].astype(np.float32)
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    values = [net.filters, net.bias, net.out]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    while step < steps:
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            flat, hidden = net._hidden(x[rows])
            top, peak = hidden.argmax(1), hidden.max(1)
            p = 1 / (1 + np.exp(-(peak @ net.out[:-1] + net.out[-1])))
            error = ((p - y[rows]) * balance[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.out[:-1] * (peak > 0)
            chosen = flat[np.arange(len(rows))[:, None], top]
            slopes = [np.einsum("nf,nfi->if", back, chosen), back.sum(0), np.append(error @ peak, error.sum())]
            step += 1
            for v, m, s, g in zip(values, means, squares, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    raw, truth = net.score(windows[apart]), secret[apart]
    a, b = 1.0, 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-(a * raw + b)))
        a, b = a - 0.1 * ((p - truth) * raw).mean(), b - 0.1 * (p - truth).mean()
    net.scale = (float(a), float(b))
    found = np.sort(net.probability(windows[apart])[truth])
    net.threshold = float(found[int((1 - recall) * len(found))])
    return net


def learn(windows: np.ndarray, matched: np.ndarray) -> Network:
    """Trains on findings of the patterns and on other candidates, of which some may be secrets too."""
    first = train(windows, matched)
    clean = ~matched & (first.probability(windows) < max(0.5, first.threshold))
    return train(windows[matched | clean], matched[matched | clean])


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long tokens that do not overlap a known span."""
    return [m.span() for m in _CANDIDATE.finditer(text)
            if not any(start < m.end() and m.start() < end for start, _, end in known)]


def find_secrets(text: str, net: Network) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that together with what the network adds."""
    base = pattern_spans(text)
    more = candidates(text, base)
    if not more:
        return base, base
    best = np.zeros(len(more))
    seen = ((i, w) for i, span in enumerate(more) for w in windows_of(text, *span))
    while some := list(islice(seen, _BATCH)):
        np.maximum.at(best, [i for i, _ in some], net.probability(np.array([w for _, w in some])))
    return base, sorted(base + [(s, 3, e) for (s, e), p in zip(more, best) if p >= net.threshold])


def redrawn(text: str, start: int, end: int, rng: np.random.Generator) -> tuple[str, int, int]:
    """The text with another secret in place of a token: random characters of another alphabet, in up to three parts."""
    alphabet = list(_ALPHABETS[rng.integers(len(_ALPHABETS))])
    parts = ["".join(rng.choice(alphabet, rng.integers(12, 49))) for _ in range(rng.choice([1, 1, 1, 2, 3]))]
    value = str(rng.choice(list("._-"))).join(parts) + "=" * int(rng.choice([0, 0, 0, 1, 2]))
    return text[:start] + value + text[end:], start, start + len(value)


def labelled_findings(docs: DataFrame, sample: int, per_text: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Windows of long tokens of about ``sample`` texts each with and without a pattern match.

    Tokens inside a match count as secrets.  The patterns know few kinds of secrets and
    telling places, so ``_REDRAWN`` others are also put in the place of each token.  A text
    gives its first ``per_text`` long tokens at most.  Repeated rows count once.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, out, secret = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                known = pattern_spans(text)
                for m in list(_CANDIDATE.finditer(text))[:per_text]:
                    inside = any(s < m.end() and m.start() < e for s, _, e in known)
                    rng = np.random.default_rng(m.start())
                    cases = [(text, *m.span())]
                    cases += [redrawn(text, *m.span(), rng) for _ in range(_REDRAWN)]
                    for k, case in enumerate(cases):
                        at.append(i)
                        out.append(window(*case).tolist())
                        secret.append(inside or k > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank").take(pa.array(at, pa.int64())), pa.array(out, pa.list_(pa.int16())),
                 pa.array(secret, pa.bool_())], ["rank", "w", "secret"])

    checkpoint_root(docs.sparkSession)
    docs = docs.select("text", F.xxhash64("doc_id", "text").alias("rank"))
    with_match = F.col("text").rlike(_HEX.pattern) | F.col("text").rlike("AKIA[A-Z0-9]{16}")
    marked = docs.filter(F.col("text").rlike(_CANDIDATE.pattern)).select("rank", with_match.alias("match")) \
        .distinct().checkpoint()
    sizes = {r["match"]: r["count"] for r in marked.groupBy("match").count().collect()}
    share = F.when(F.col("match"), sample / max(1, sizes.get(True, 0))).otherwise(sample / max(1, sizes.get(False, 0)))
    chosen = marked.filter(F.pmod("rank", F.lit(1 << 30)) / float(1 << 30) < share).select("rank")
    rows = docs.join(sent_if_small(chosen), "rank", "left_semi").dropDuplicates(["rank"]).select("rank", "text") \
        .mapInArrow(windows, "rank long, w array<short>, secret boolean").toArrow().sort_by("rank")
    found = rows.column("w").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, _WIDTH)
    return found, rows.column("secret").to_numpy().astype(bool)


def scan(text: Column, net: Network) -> Column:
    """A struct of ``base`` and ``spans``, arrays of (start, kind, end), and ``clean``.

    Positions are code points, ends exclusive.  ``clean`` is the text with
    ``<secret>`` for each secret, and null if there is none.  A null text counts
    as empty.
    """
    kind = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])
    schema = pa.struct([("base", pa.list_(kind)), ("spans", pa.list_(kind)), ("clean", pa.string())])

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            text = t.as_py() or ""
            base, spans = find_secrets(text, net)
            parts, at = [], 0
            for start, _, end in spans:
                if end > at:
                    parts += [text[at:start], "<secret>"] if start >= at else []
                    at = end
            named = lambda found: [dict(zip(("start", "kind", "end"), s)) for s in found]
            rows.append({"base": named(base), "spans": named(spans),
                         "clean": "".join([*parts, text[at:]]) if spans else None})
        return pa.array(rows, schema)

    spans = "array<struct<start:long,kind:long,end:long>>"
    return F.arrow_udf(run, f"base {spans}, spans {spans}, clean string")(text)


def scan_documents(spark: SparkSession, data_dir: str, sample: int = 1500) -> DataFrame:
    """The secrets of every document; the network learns from about ``2 * sample`` texts."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    net = learn(*labelled_findings(docs, sample))
    found = docs.select("doc_id", scan(F.col("text"), net).alias("found")).select("doc_id", "found.base", "found.spans")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    names = F.lit(list(KINDS))
    text = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"].cast("int") + 1), s["start"], s["end"])), ",")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
