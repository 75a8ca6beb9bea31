"""Queries without a SQL statement, checked against brute-force versions.

Approximate queries are held to their stated error bounds against exact
DuckDB counts; identity groups against a union-find in Python; the 2 x 2
test against its closed form over DuckDB contingency counts.
"""

import math

import pytest

from cohortlens.plans import audit, ecg, tables
from cohortlens.plans.reference import load
from compare import duckdb_connection

SOURCES = ("admissions", "population", "ecg", "devices", "medication")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_patients_within_five_percent(spark, folder):
    got = {r["source"]: r["patients"] for r in audit.approx_patients_per_source(spark, folder).collect()}
    con = duckdb_connection(folder)
    assert set(got) == set(SOURCES)
    for source in SOURCES:
        exact = con.execute(f"SELECT count(DISTINCT CPR) FROM {source}").fetchone()[0]
        assert got[source] >= 0
        assert abs(got[source] - exact) <= 0.05 * exact, (source, got[source], exact)


def test_quantiles_within_one_percent_of_rank(spark, folder):
    got = {r["ECG_NPU"]: r for r in ecg.ecg_measure_quantiles(spark, folder).collect()}
    con = duckdb_connection(folder)
    rows = con.execute(
        "SELECT ECG_NPU, CAST(ECG_TEXT AS DOUBLE) FROM ecg "
        "WHERE ECG_NPU IN (21094, 21095, 21096) AND regexp_full_match(ECG_TEXT, '[+-]?[0-9]+')"
    ).fetchall()
    values: dict[int, list[float]] = {}
    for code, v in rows:
        values.setdefault(code, []).append(v)
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[code]["n"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got[code][name]
            # 1-based ranks held by the value q in the sorted data.
            first = vs.index(q) + 1
            last = n - vs[::-1].index(q)
            target = math.ceil(p * n)
            slack = 0.01 * n
            assert first - slack <= target <= last + slack, (code, name, q, target, first, last)


def _union_find_components(con) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for source in SOURCES:
        for pid, cpr in con.execute(f"SELECT PID, CPR FROM {source}").fetchall():
            nodes = [n for n in (None if pid is None else f"P:{pid}",
                                 None if cpr is None else f"C:{cpr}") if n is not None]
            for n in nodes:
                parent.setdefault(n, n)
            if len(nodes) == 2:
                a, b = find(nodes[0]), find(nodes[1])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        least = min(group)
        for n in group:
            out[n] = (least, len(group))
    return out


def test_identity_components_match_union_find(spark, folder):
    got = {r["node"]: (r["component"], r["size"])
           for r in audit.patient_identity_components(spark, folder).collect()}
    expected = _union_find_components(duckdb_connection(folder))
    assert got == expected


def test_identity_components_stop_when_capped_too_low(spark, folder):
    with pytest.raises(RuntimeError):
        audit.patient_identity_components(spark, folder, max_rounds=0)


def _chi2_1df_upper(x: float) -> float:
    return math.erfc(math.sqrt(x / 2.0))
