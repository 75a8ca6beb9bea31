"""What happens to the cohort after the index procedure: devices, survival, events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.time import days_between, instant_date, local_to_instant
from cohortlens.operators.joins import interval_join, join_null_safe, maybe_in
from cohortlens.plans._base import open_study
from cohortlens.sources.storage import checkpoint_root


def device_days_after_discharge_by_group(spark: SparkSession, data_dir: str,
                                         cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cumulative device procedures per timing group by days from index discharge.

    Shows how the late limit cuts them.  Days are rounded up, so a device at
    exactly the limit still falls on its day; before discharge they are 0 or less.
    """
    day = F.ceil(days_between(F.col("TAVI_OUT"), F.col("DEV_IN"))).cast("int")
    rows = open_study(spark, data_dir, cfg).timing.select("GROUP", "CPR", day.alias("day")) \
        .filter("day is not null")
    devices = rows.groupBy("GROUP", "day").agg(F.count(F.lit(1)).alias("devices"))
    first = rows.groupBy("GROUP", "CPR").agg(F.min("day").alias("day")) \
        .groupBy("GROUP", "day").agg(F.count(F.lit(1)).alias("patients"))
    so_far = Window.partitionBy("GROUP").orderBy("day")
    return join_null_safe(devices, first, ["GROUP", "day"], "left").select(
        "GROUP", "day", "devices",
        F.sum("devices").over(so_far).alias("cum_devices"),
        F.sum(F.coalesce("patients", F.lit(0))).over(so_far).alias("cum_patients"))


def survival_by_pacing_group(spark: SparkSession, data_dir: str,
                             cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kaplan-Meier survival after the index date by pacing group and overall.

    One row per day with deaths.  Observation ends with the last recorded
    procedure; patients alive then are censored.  Rows with a death before the
    index date are left out.
    """
    s = open_study(spark, data_dir, cfg)
    rows = s.cohort.filter(F.col("DOD").isNull() | (F.col("DOD") >= F.col("TAVI_YMD"))) \
        .withColumn("end", s.observation_end).withColumn("died", F.coalesce(F.col("DOD") <= F.col("end"), F.lit(False)))
    days = rows.select(
        F.explode(F.array("GROUP", F.lit(cfg.total_label))).alias("GROUP"),
        F.datediff(F.when(F.col("died"), F.col("DOD")).otherwise(F.col("end")), "TAVI_YMD").alias("day"), "died") \
        .groupBy("GROUP", "day").agg(F.count(F.lit(1)).alias("subjects"), F.count_if("died").alias("deaths"))
    by_day = Window.partitionBy("GROUP").orderBy("day")
    return days.withColumn("at_risk", F.sum("subjects").over(by_day.rowsBetween(0, Window.unboundedFollowing))) \
        .filter("deaths > 0") \
        .withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day)) \
        .select("GROUP", "day", "at_risk", "deaths", "survival")


def cohort_patient_timeline(spark: SparkSession, data_dir: str,
                            cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """All events of each cohort patient in the five extracts, in days from the index date.

    For chart review and follow-up analyses.  Repeated rows and the components
    of one ECG give one event; a row without a time gives none.
    """
    s = open_study(spark, data_dir, cfg)
    reg = s.reg

    def events(extract: DataFrame, kind: str, time: str, code: str | None) -> DataFrame:
        when = F.col(time)
        dated = when if time in ("DOD", "DEV_DATE") else instant_date(
            local_to_instant(when, cfg.local_tz), cfg.date_tz)
        return extract.filter(when.isNotNull()).select(
            "PID", "CPR", F.lit(kind).alias("kind"), when.cast("timestamp_ntz").alias("time"),
            (F.col(code) if code else F.lit(None)).cast("string").alias("code"), dated.alias("date"))

    everything = reduce(DataFrame.unionByName, [
        events(reg.population, "procedure", "PROC_YMD", "AVR_SKS"),
        events(reg.population, "death", "DOD", None),
        events(reg.admissions, "admission", "ADM_IN", "ADM_WARD"),
        events(reg.admissions, "discharge", "ADM_OUT", "ADM_WARD"),
        events(reg.devices, "device", "DEV_DATE", "SKS"),
        events(reg.ecg, "ecg", "ECG_YMDHMS", "ECG_ID"),
        events(reg.medication, "order", "ORD_DATE", "ATC_CODE"),
    ])
    patients = s.cohort.select("PID", "CPR", "TAVI_YMD").distinct()
    # Repeats go first: an ECG has a row for each of its components.
    once = maybe_in(everything, patients, ["PID", "CPR"]).distinct()
    return join_null_safe(once, patients, ["PID", "CPR"]).select(
        "PID", "CPR", "kind", "time", "code", F.datediff("date", "TAVI_YMD").alias("day"))


def pacemaker_risk_by_valve_type(spark: SparkSession, data_dir: str,
                                 cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cumulative incidence of a first device after transcatheter and after surgical valve replacement.

    Death competes with a device: who dies first can no longer get one.  One row per
    valve type and day with an event (Aalen-Johansen estimate).  Patients with a
    device or a death before the procedure are left out.
    """
    s = open_study(spark, data_dir, cfg)
    valve = F.when(F.col("AVR_SKS").contains(cfg.tavi_code), "TAVI").otherwise("surgical")
    subjects = s.first_procedures().filter("CPR is not null and AVR_SKS is not null and YMD is not null") \
        .select("CPR", "YMD", valve.alias("valve")) \
        .join(s.kept_devices.groupBy("CPR").agg(F.min("DEV_DATE").alias("device")), "CPR", "left") \
        .join(s.reg.population.groupBy("CPR").agg(F.min("DOD").alias("death")), "CPR", "left") \
        .withColumn("end", s.observation_end) \
        .filter("coalesce(device >= YMD, true) and coalesce(death >= YMD, true)")
    last = F.least("device", "death", "end")
    days = subjects.select("valve", F.datediff(last, "YMD").alias("day"),
                           F.coalesce(F.col("device") == last, F.lit(False)).alias("device"),
                           F.coalesce(F.col("death") == last, F.lit(False)).alias("death")) \
        .groupBy("valve", "day").agg(F.count(F.lit(1)).alias("subjects"), F.count_if("device").alias("devices"),
                                     F.count_if(F.col("death") & ~F.col("device")).alias("deaths"))
    by_day = Window.partitionBy("valve").orderBy("day")
    free = F.product(1 - (F.col("devices") + F.col("deaths")) / F.col("at_risk"))
    return days.withColumn("at_risk", F.sum("subjects").over(by_day.rowsBetween(0, Window.unboundedFollowing))) \
        .filter("devices + deaths > 0") \
        .withColumn("free", F.coalesce(free.over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))) \
        .select("valve", "day", "at_risk", "devices", "deaths",
                F.sum(F.col("devices") / F.col("at_risk") * F.col("free")).over(by_day).alias("risk"))


def nearest_births(cases: DataFrame, others: DataFrame, k: int, most_days: int) -> DataFrame:
    """For each case the ``k`` others of equal sex born nearest to it who are still comparable on its day.

    ``cases`` and ``others`` hold (PID, SEX, DOB); a case has a ``day`` and an other the
    ``last`` day on which it is comparable.  Births lie at most ``most_days`` apart; ties
    go to the smaller PID.  Returns (PID, member, rank).

    Of the others with equal sex, birth date and last day only the first ``k + 1`` can
    ever be chosen, which bounds their table by the calendar.  The search starts among
    close births and widens only for cases that have not found ``k`` there, so its
    work grows with the number of cases and not with its square.
    """
    checkpoint_root(cases.sparkSession)
    latest = cases.select(F.max("day")).scalar()
    one_day = Window.partitionBy("SEX", "DOB", "last").orderBy("PID")
    others = others.withColumn("last", F.least("last", latest)).withColumn("n", F.row_number().over(one_day)) \
        .filter(F.col("n") <= k + 1).select("SEX", F.col("DOB").alias("born"), F.col("PID").alias("member"), "last").checkpoint()
    found, radius = [], max(most_days // 64, 1)
    while True:
        radius = min(radius, most_days)
        spans = cases.select("PID", "SEX", "DOB", "day", F.date_sub("DOB", radius).alias("since"),
                             F.date_add("DOB", radius).alias("until"))
        near = interval_join(others, spans, ["SEX"], "born", "since", "until", 2 * radius + 1) \
            .filter("last >= day and member != PID")
        order = Window.partitionBy("PID").orderBy(F.abs(F.datediff("born", "DOB")), "member")
        ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
            .select("PID", "member", "rank")
        if radius == most_days:
            return reduce(DataFrame.unionByName, found, ranked)
        ranked = ranked.checkpoint()
        done = ranked.filter(F.col("rank") == k).select("PID")
        found.append(ranked.join(done, "PID", "left_semi"))
        cases = cases.join(done, "PID", "left_anti")
        radius *= 8


def matched_pacing_survival(spark: SparkSession, data_dir: str,
                            cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Follow-up of each patient paced after the index procedure beside comparable patients not yet paced.

    Everyone is followed from as many days after the own index date as the paced
    patient waited for the device, so that nobody gains the time that one must
    survive to be paced.  Rank 0 is the paced patient; controls leave when paced.
    Patients with conflicting cohort rows, or without birth date or sex, are left out.
    """
    s = open_study(spark, data_dir, cfg)
    row = F.struct("TAVI_YMD", "GROUP", "DEV_DATE", "DOB", "DOD", "SEX")
    after = lambda day: F.datediff(day, "TAVI_YMD")
    subjects = s.cohort.filter("PID is not null").groupBy("PID").agg(F.min(row).alias("row"), F.max(row).alias("other")) \
        .filter("row <=> other").select("PID", "row.*") \
        .filter("TAVI_YMD is not null and DOB is not null and SEX is not null") \
        .withColumn("end", s.observation_end) \
        .select("PID", "SEX", "DOB", "GROUP", after("DEV_DATE").alias("device"), after("DOD").alias("death"), after("end").alias("end"))
    checkpoint_root(spark)
    subjects = subjects.withColumn("known", F.least("death", "end")).checkpoint()
    cases = subjects.filter(F.col("GROUP").isin("Early", "Late") & (F.col("device") <= F.col("known"))) \
        .withColumn("day", F.col("device"))
    others = subjects.withColumn("last", F.least("known", F.col("device") - 1))
    matched = nearest_births(cases.select("PID", "SEX", "DOB", "day"), others.select("PID", "SEX", "DOB", "last"),
                             cfg.matched_controls, cfg.matched_birth_days)
    members = cases.select("PID", F.lit(0).alias("rank"), F.col("PID").alias("member"), "day").unionByName(
        matched.join(cases.select("PID", "day"), "PID"))
    until = F.when(F.col("rank") == 0, F.col("known")).otherwise(F.least("known", "device"))
    return members.join(subjects.select(F.col("PID").alias("member"), "device", "death", "known"), "member").select(
        "PID", "rank", "member", "day", (until - F.col("day")).alias("days"),
        F.coalesce((F.col("death") == until).cast("int"), F.lit(0)).alias("died"))


__all__ = ["pacemaker_risk_by_valve_type", "matched_pacing_survival", "device_days_after_discharge_by_group", "survival_by_pacing_group", "cohort_patient_timeline"]
