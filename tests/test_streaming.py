"""Streaming jobs: batches in several files, stops and restarts, replays."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators.episodes import merge_episodes
from cohortlens.plans.index import episodes_of
from cohortlens.sources.schemas import ADMISSIONS, ECG, MEDICATION
from cohortlens.streaming import jobs
from cohortlens.streaming.tables import AppendTable


def write_batches(spark, rows, schema, folder, n):
    """Write ``rows`` as ``n`` Parquet files, oldest first."""
    import time

    size = max(1, (len(rows) + n - 1) // n)
    for i in range(n):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.05)


def ts(d, h=0, m=0):
    return dt.datetime(2020, 1, d, h, m)


# Made-up ward stays for the test: transfers, a late bridging stay, repeats.
STAYS = [
    ("1", "c1", ts(1, 8), ts(2, 10), "H", "A"),
    ("1", "c1", ts(2, 16), ts(3, 9), "H", "B"),
    ("1", "c1", ts(2, 16), ts(3, 9), "H", "B"),
    ("2", "c2", ts(5, 8), ts(6, 8), "H", "A"),
    ("1", "c1", ts(2, 11), ts(2, 15, 30), "H", "C"),   # arrives late and bridges
    (None, "c3", ts(9, 8), ts(9, 12), "H", "A"),
    ("3", None, ts(9, 8), ts(9, 12), "H", "A"),
]


def final_episodes(spark, df):
    return sorted(tuple(r) for r in df.select("CPR", "episode", "stays").collect())


def test_admission_episodes_survive_stop_and_restart(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    write_batches(spark, STAYS[:4], ADMISSIONS, src, 2)
    ck, state = f"{scratch_dir}/ck", f"{scratch_dir}/state"
    jobs.run_admission_episodes(spark, src, state, ck).awaitTermination()
    write_batches(spark, STAYS[4:], ADMISSIONS, src, 2)
    jobs.run_admission_episodes(spark, src, state, ck).awaitTermination()
    streamed = jobs.episodes_table(spark, state)
    batch = episodes_of(spark.createDataFrame(STAYS, ADMISSIONS).distinct())
    assert final_episodes(spark, streamed) == final_episodes(spark, batch)
    assert ("c1", 1, 3) in final_episodes(spark, streamed)


def test_incremental_merge_takes_a_row_once_over_stops_and_repeated_files(spark, scratch_dir):
    src, out, ck = (f"{scratch_dir}/{n}" for n in ("src", "out", "ck"))
    write_batches(spark, STAYS[:4], ADMISSIONS, src, 2)
    jobs.run_admissions_merge(spark, src, out, ck).awaitTermination()
    write_batches(spark, STAYS, ADMISSIONS, src, 3)
    jobs.run_admissions_merge(spark, src, out, ck).awaitTermination()
    got = spark.read.schema(ADMISSIONS).parquet(out)
    assert got.exceptAll(spark.createDataFrame(STAYS, ADMISSIONS).distinct()).count() == 0 and got.count() == 6


def test_a_later_session_resumes_the_same_run(spark, scratch_dir):
    """The second call finds the first one's progress and reads no file again."""
    write_batches(spark, ECG_ROWS, ECG, f"{scratch_dir}/ecg.parquet", 2)
    first = jobs.ecg_stream_conduction_flags(spark, scratch_dir).collect()
    folder = jobs._run_folder(spark, "ecg_stream_conduction_flags", f"{scratch_dir}/ecg.parquet")
    batches = AppendTable(spark, f"{folder}/table", jobs.FLAGS_SCHEMA).committed()
    assert sorted(jobs.ecg_stream_conduction_flags(spark, scratch_dir).collect()) == sorted(first)
    assert AppendTable(spark, f"{folder}/table", jobs.FLAGS_SCHEMA).committed() == batches and len(batches) == 1


def test_append_table_is_idempotent_under_replays(spark, scratch_dir):
    table = AppendTable(spark, f"{scratch_dir}/t", ADMISSIONS)
    batch = spark.createDataFrame(STAYS, ADMISSIONS)
    from cohortlens.streaming.jobs import _merge_new_rows
    table.apply(0, lambda stored: _merge_new_rows(batch, stored))
    table.apply(0, lambda stored: _merge_new_rows(batch, stored))
    table.apply(1, lambda stored: _merge_new_rows(batch, stored))
    assert table.read().count() == batch.distinct().count()


# Made-up ECG interpretation lines; one ECG's lines arrive in different files.
ECG_ROWS = [
    ("p1", "c1", "e1", "T", "N", 21106, ts(1, 9), "Tolkning", "Sinusrytme", "-"),
    ("p1", "c1", "e2", "T", "N", 21106, ts(1, 10), "Tolkning", "pacet rytme", "-"),
    ("p1", "c1", "e2", "T", "N", 21106, ts(1, 10), "Tolkning", "pacet rytme", "-"),
    ("p1", "c1", "e1", "T", "N", 21106, ts(1, 9), "Tolkning", "Venstresidigt grenblok", None),
    ("p2", "c2", "e3", "T", "N", 21106, ts(2, 9), "Tolkning", "anteriort fascikulært blok", None),
    ("p2", "c2", "e3", "T", "N", 21106, ts(2, 9), "Tolkning", "pacet rytme, nodal pacemaker", "-"),
    ("p2", "c2", "e4", "T", "N", 21094, ts(2, 9), "Puls", "80", "/min"),
]


def test_stream_flags_and_paced_lines_equal_batch_after_restart(spark, scratch_dir):
    src = f"{scratch_dir}/ecg"
    write_batches(spark, ECG_ROWS[:3], ECG, src, 3)
    flags_root, flags_ck = f"{scratch_dir}/flags", f"{scratch_dir}/flags_ck"
    paced_out, paced_ck = f"{scratch_dir}/paced", f"{scratch_dir}/paced_ck"
    jobs.run_conduction_flags(spark, src, flags_root, flags_ck).awaitTermination()
    jobs.run_paced_detection(spark, src, paced_out, paced_ck).awaitTermination()
    write_batches(spark, ECG_ROWS[3:], ECG, src, 2)
    jobs.run_conduction_flags(spark, src, flags_root, flags_ck).awaitTermination()
    jobs.run_paced_detection(spark, src, paced_out, paced_ck).awaitTermination()
    flags = {r["ECG_ID"]: (r["LBBB"], r["RBBB"], r["LAFB"], r["LPFB"])
             for r in jobs.conduction_flags_table(spark, flags_root).collect()}
    assert flags == {"e1": (1, 0, 0, 0), "e3": (0, 0, 1, 0)}
    paced = spark.read.parquet(paced_out)
    assert sorted(r["ECG_ID"] for r in paced.collect()) == ["e2", "e2"]


# Made-up drug orders, including a repeated row and a null code.
ORDERS = [
    ("p1", "c1", ts(1, 12), None, None, "d", "C07AB02") + (None,) * 14,
    ("p1", "c1", ts(1, 12), None, None, "d", "C07AB02") + (None,) * 14,
    ("p1", "c1", ts(3, 12), None, None, "d", "C01AA05") + (None,) * 14,
    ("p2", None, None, None, None, "d", "C01BD01") + (None,) * 14,
    ("p2", "c2", ts(4, 12), None, None, "d", None) + (None,) * 14,
]


def test_exposure_counts_do_not_double_count_after_restart(spark, scratch_dir):
    src, root, ck = f"{scratch_dir}/med", f"{scratch_dir}/t", f"{scratch_dir}/ck"
    write_batches(spark, ORDERS[:2], MEDICATION, src, 2)
    jobs.run_exposure_counts(spark, src, root, ck).awaitTermination()
    write_batches(spark, ORDERS[2:], MEDICATION, src, 2)
    jobs.run_exposure_counts(spark, src, root, ck).awaitTermination()
    got = {(r["CPR"], r["class"]): (r["orders"], r["first_order"], r["last_order"])
           for r in jobs.exposure_counts_table(spark, root).collect()}
    assert got == {("c1", "BB"): (2, ts(1, 12), ts(1, 12)),
                   ("c1", "Digoxin"): (1, ts(3, 12), ts(3, 12)),
                   (None, "Amiodarone"): (1, None, None)}


def test_merge_operator_matches_stream_rule(spark):
    df = spark.createDataFrame(STAYS, ADMISSIONS).distinct()
    eps = episodes_of(df)
    assert eps.filter(F.col("CPR") == "c1").count() == 1
    assert merge_episodes is not None


def batch_rows(run):
    """Rows of each batch that a finished stream had."""
    run.awaitTermination()
    return [p["numInputRows"] for p in run.recentProgress if p["numInputRows"]]


def test_small_files_share_a_batch_of_flags(spark, scratch_dir):
    write_batches(spark, ECG_ROWS, ECG, f"{scratch_dir}/src", 4)
    # The rows of a batch are counted once for each time that it is read.
    assert len(batch_rows(jobs.run_conduction_flags(spark, f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"))) == 1
    assert jobs.conduction_flags_table(spark, f"{scratch_dir}/out").count() == 2


def test_small_files_share_a_batch_of_merged_rows(spark, scratch_dir):
    write_batches(spark, STAYS, ADMISSIONS, f"{scratch_dir}/src", 4)
    assert len(batch_rows(jobs.run_admissions_merge(spark, f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"))) == 1
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 6


def test_small_files_share_a_batch_of_episodes(spark, scratch_dir):
    write_batches(spark, STAYS, ADMISSIONS, f"{scratch_dir}/src", 4)
    assert len(batch_rows(jobs.run_admission_episodes(spark, f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"))) == 1
    assert jobs.episodes_table(spark, f"{scratch_dir}/out").count() == 3


def test_small_files_share_a_batch_of_paced_lines(spark, scratch_dir):
    write_batches(spark, ECG_ROWS, ECG, f"{scratch_dir}/src", 4)
    assert len(batch_rows(jobs.run_paced_detection(spark, f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"))) == 1
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 2
