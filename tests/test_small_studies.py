"""Study rules at their boundaries, on small extracts made up for each test."""

import datetime as dt

import pytest

from cohortlens.config import StudyConfig
from cohortlens.operators.joins import interval_join
from cohortlens.plans import cohort, devices, ecg, followup, index, medication, tables
from cohortlens.sources import schemas

TAVI, PACEMAKER = "KFMD14", "BFCA0"


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture
def extracts(spark, scratch_dir):
    """Writes five extracts from rows given as dicts; what a row leaves out is null."""
    def write(**tables):
        for name in schemas.EXTRACTS:
            schema = getattr(schemas, name.upper())
            rows = [tuple(row.get(f) for f in schema.fieldNames()) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir
    return write


def patient(who, day="2020-03-10", **more):
    return dict(PID=who, CPR=who, PROC_YMD=at(f"{day}T10:00"), AVR_SKS=TAVI, SEX="Mand", DOB=dt.date(1940, 1, 1)) | more


def stay(who, start, end, ward="A"):
    return dict(PID=who, CPR=who, ADM_IN=at(start), ADM_OUT=at(end), ADM_WARD=ward)


def device(who, day, code=PACEMAKER):
    return dict(PID=who, CPR=who, DEV_DATE=dt.date.fromisoformat(day), SKS=code)


def recording(who, ecg_id, time, values=None, cfg=StudyConfig()):
    """An ECG with all listed components."""
    return [dict(PID=who, CPR=who, ECG_ID=ecg_id, ECG_YMDHMS=at(time), ECG_NPU=code,
                 ECG_TEXT=(values or {}).get(code, "1")) for code in cfg.ecg_codes]


def test_late_limit_ends_after_exactly_thirty_days(spark, extracts):
    home = "2020-03-14T12:00"
    folder = extracts(
        population=[patient("exact"), patient("over")],
        admissions=[stay(p, "2020-03-09T08:00", home) for p in ("exact", "over")] + [
            # 13:00 in summer time is 30 days of 24 hours after 12:00 in winter time.
            stay("exact", "2020-04-13T13:00", "2020-04-15T12:00"),
            stay("over", "2020-04-13T14:00", "2020-04-15T12:00")],
        devices=[device("exact", "2020-04-14"), device("over", "2020-04-14")])
    got = {r["PID"]: r["GROUP"] for r in cohort.pacing_timing_groups(spark, folder).collect()}
    assert got == {"exact": "Late", "over": "Censored"}
    days = followup.device_days_after_discharge_by_group(spark, folder).collect()
    assert sorted(map(tuple, days)) == [("Censored", 31, 1, 1, 1), ("Late", 30, 1, 1, 1)]


def test_surgery_before_leaves_out_and_a_paced_ecg_counts_only_before_the_index_date(spark, extracts):
    stays = [stay(p, "2020-03-09T08:00", "2020-03-14T12:00") for p in ("surgery", "before", "same day")]
    paced = {21106: "pacet rytme"}
    folder = extracts(
        population=[patient("surgery"), patient("surgery", "2019-01-01", AVR_SKS="KFMD00"),
                    patient("before"), patient("same day")],
        admissions=stays,
        ecg=recording("before", "e1", "2020-03-09T23:00", paced)
        + recording("same day", "e2", "2020-03-10T00:30", paced))
    assert [r["PID"] for r in cohort.study_cohort_baseline(spark, folder).collect()] == ["same day"]
    assert [tuple(r) for r in cohort.paced_ecg_patients_before_index(spark, folder).collect()] == [
        ("before", dt.date(2020, 3, 10), at("2020-03-09T23:00"), 1)]


def test_components_of_other_patients_do_not_make_an_ecg_usable(spark, extracts):
    half = recording("in", "shared", "2020-03-11T08:00")
    for row in half[8:]:
        row.update(PID="out", CPR="out")
    folder = extracts(
        population=[patient("in")], admissions=[stay("in", "2020-03-09T08:00", "2020-03-14T12:00")],
        ecg=half + recording("in", "own", "2020-03-12T08:00"))
    assert [r["ECG_ID"] for r in tables.index_ecg_selection(spark, folder).collect()] == ["own"]


def test_stay_that_ends_before_it_starts_on_one_day_matches_no_device(spark, extracts):
    folder = extracts(devices=[device("a", "2020-05-05"), device("b", "2020-05-05")],
                      admissions=[stay("a", "2020-05-05T15:00", "2020-05-05T09:00"),
                                  stay("b", "2020-05-05T09:00", "2020-05-05T15:00")])
    assert [r["PID"] for r in devices.device_stay_matches(spark, folder).collect()] == ["b"]
    assert [r["PID"] for r in devices.device_patients_without_stay(spark, folder).collect()] == ["a"]


def test_device_choice_can_be_the_first_implant(spark, extracts):
    folder = extracts(
        devices=[device("a", "2020-05-05"), device("a", "2020-08-05")],
        admissions=[stay("a", "2020-05-05T08:00", "2020-05-05T09:00"), stay("a", "2020-05-05T10:00", "2020-05-06T09:00"),
                    stay("a", "2020-08-04T08:00", "2020-08-06T09:00")])
    chosen = lambda cfg: [r["DEV_DATE"].month for r in devices.device_outcome_episodes(spark, folder, cfg).collect()]
    assert chosen(StudyConfig()) == [8]
    assert chosen(StudyConfig(device_choice="first_implant")) == [5]


def test_transfers_merged_into_an_index_episode(spark, extracts):
    folder = extracts(population=[patient("a")], admissions=[
        stay("a", "2020-03-09T08:00", "2020-03-10T08:00", "Heart "), stay("a", "2020-03-10T10:30", "2020-03-11T08:00", "heart"),
        stay("a", "2020-03-10T10:30", "2020-03-11T08:00", None), stay("a", "2020-03-09T08:00", "2020-03-10T08:00", "Heart ")])
    got = index.index_episode_transfers(spark, folder).select("stays", "wards", "longest_gap").collect()
    assert [tuple(r) for r in got] == [(3, 1, 2.5)]


def test_conduction_change_needs_both_numbers(spark, extracts):
    folder = extracts(population=[patient("a"), patient("b")], ecg=[
        *recording("a", "1", "2020-03-01T08:00", {21095: "160", 21096: " 90 "}),
        *recording("a", "2", "2020-03-10T12:00", {21095: "999"}),
        *recording("a", "3", "2020-03-11T08:00", {21095: "200.5", 21096: "wide"})])
    got = {r["PID"]: tuple(r)[3:] for r in ecg.conduction_change_after_index(spark, folder).collect()}
    assert got == {"a": ("1", "3", 160.0, 200.5, 40.5, 90.0, None, None), "b": (None,) * 8}


def test_exposure_looks_back_one_year_and_is_counted_by_group_and_year(spark, extracts):
    order = lambda who, time: dict(PID=who, CPR=who, ORD_DATE=at(time), ATC_CODE="C07AB02")
    folder = extracts(
        population=[patient("year"), patient("day less"), patient("later", "2021-03-10")],
        admissions=[stay(p, f"{y}-03-09T08:00", f"{y}-03-14T12:00")
                    for p, y in (("year", 2020), ("day less", 2020), ("later", 2021))],
        medication=[order("year", "2019-03-10T12:00"), order("day less", "2019-03-11T12:00"),
                    order("day less", "2019-03-11T12:10")])
    exposed = medication.prior_medication_exposure(spark, folder).collect()
    assert [(r["PID"], r["BB"]) for r in exposed] == [("day less", 1)]
    got = medication.exposure_by_group_and_year(spark, folder).orderBy("year").collect()
    assert [tuple(r) for r in got] == [("None", 2020, 2, 1, 0.5, 0, 0.0, 0, 0.0), ("None", 2021, 1, 0, 0.0, 0, 0.0, 0, 0.0)]


def test_survival_and_timeline(spark, extracts):
    who = {"a": dt.date(2020, 3, 20), "b": None, "c": dt.date(2020, 4, 9), "d": dt.date(2021, 1, 1)}
    folder = extracts(
        population=[patient(p, DOD=dod) for p, dod in who.items()] + [patient("last", "2020-06-01", AVR_SKS="KFMD00")],
        admissions=[stay(p, "2020-03-09T08:00", "2020-03-14T12:00") for p in who])
    got = followup.survival_by_pacing_group(spark, folder).filter("GROUP = 'All'").orderBy("day").collect()
    assert [tuple(r)[1:4] for r in got] == [(10, 4, 1), (30, 3, 1)]
    assert [r["survival"] for r in got] == pytest.approx([0.75, 0.5])
    events = followup.cohort_patient_timeline(spark, folder).filter("PID = 'a'").collect()
    assert sorted((r["kind"], r["code"], r["day"]) for r in events if r["code"]) == [
        ("admission", "A", -1), ("discharge", "A", 4), ("procedure", TAVI, 0)]
    assert [(r["kind"], r["day"]) for r in events if not r["code"]] == [("death", 10)]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_interval_join_equals_comparing_all_pairs(spark, width):
    d = dt.date
    events = [("a", d(2020, 1, 1)), ("a", d(2020, 1, 3)), ("a", d(2020, 1, 3)), ("a", d(2021, 6, 1)), ("b", d(2020, 1, 1)),
              ("c", d(2020, 2, 2)), (None, d(2020, 1, 2)), (None, d(2020, 1, 9)), ("a", None), ("x", d(1969, 12, 31))]
    spans = [("a", d(2020, 1, 1), d(2020, 1, 3)), ("a", d(2020, 1, 1), d(2020, 1, 3)), ("a", d(2019, 1, 1), d(9999, 12, 31)),
             ("b", d(2020, 1, 1), None), ("b", None, d(2020, 1, 1)), ("c", d(2020, 2, 5), d(2020, 2, 1)),
             (None, d(2020, 1, 1), d(2020, 1, 5)), (None, d(2020, 1, 9), d(2020, 1, 9)), ("x", d(1969, 12, 1), d(1970, 1, 1))]
    got = interval_join(spark.createDataFrame(events, "k string, at date"),
                        spark.createDataFrame(spans, "k string, s date, e date"), ["k"], "at", "s", "e", width)
    expected = [(k, t, s, e) for k, t in events for j, s, e in spans if k == j and t and s and e and s <= t <= e]
    assert sorted(map(str, map(tuple, got.select("k", "at", "s", "e").collect()))) == sorted(map(str, expected))
