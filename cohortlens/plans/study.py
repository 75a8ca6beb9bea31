"""The study as a composition of DataFrame steps.

``Study`` wires the steps of the cohort study over one ``Registry``.  Each step
is a lazily built DataFrame, cached on the object (not in Spark's memory).
The steps that several later plans read -- index and device episodes,
timing pairs, the cohort, the chosen ECGs, exposed classes and per-patient
findings -- are small next to the extracts they come from; a materialising study checkpoints each of them once
to the session's shared checkpoint folder when first used.  Every later plan then reads the written
rows instead of re-scanning and re-joining the extracts, and a lost executor
costs a re-read of those files rather than a replay of the whole lineage.  Instants inside the steps are ``timestamp_ntz`` values
holding UTC wall clocks (see ``functions.time``); the ``*_output`` methods
convert them to zoned timestamps for callers.

Flow::

    population ── index_patients ── index_episodes ─┬─ timing ── cohort
    devices, admissions ─────────── device_episodes ─┘             │
    ecg ── text_flags, paced ──────────────────────────────────────┤
    medication ──────────────────────── exposure ── baseline_table │
    ecg ── usable ── selection ── findings ── findings/abnormal tables, test
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.codes import in_families, label_by_prefix, starts_with_any
from cohortlens.functions.numeric import (
    nullable_flag, null_skipping_sum, strict_mean, strict_sd, strict_sum, text_to_double,
)
from cohortlens.functions.text import conduction_flags, any_flag, is_paced_text
from cohortlens.functions.time import (
    anniversary, as_timestamp, calendar_years, date_midnight, days_between,
    instant_date, local_to_instant, relabel_as_local, wall_date,
)
from cohortlens.operators.asof import pick_in_window
from cohortlens.operators.episodes import merge_episodes
from cohortlens.operators.joins import anti_join, interval_join, join_null_safe, maybe_in, semi_join
from cohortlens.operators.report import difference, ratio, report_table, summarise_with_total
from cohortlens.operators.reshape import indicator_pivot, value_pivot
from cohortlens.operators.stats import chi_squared, contingency
from cohortlens.operators.topk import first_per_key
from cohortlens.sources.registry import Registry
from cohortlens.sources.storage import checkpoint_root

WIDE_PREFIX = "x"


#: Threshold and text flags of a chosen ECG.
FINDINGS = ("Brady", "AVB", "BBB", "LBBB", "RBBB", "LAFB", "LPFB")

#: The steps that a changed study may share with another, and the steps that each one reads.
READS = {
    "stays": (), "paced": (), "text_flags": (), "index_patients": (),
    "index_episodes": ("index_patients", "stays"),
    "device_episodes": ("stays",),
    "timing": ("index_episodes", "device_episodes"),
    "cohort": ("index_episodes", "timing", "paced"),
    "ecg_candidates": ("cohort", "paced"),
    "chosen_wide": ("cohort", "ecg_candidates"),
    "exposed_classes": ("cohort",),
    "findings": ("cohort", "chosen_wide", "text_flags"),
}


def index_age() -> Column:
    """Age in years at the index date."""
    return calendar_years(F.col("DOB"), F.col("TAVI_YMD"))


def abnormal() -> Column:
    """1 if bradycardia, AV block or bundle-branch block is found; an unmeasured PR counts as normal."""
    return nullable_flag(F.col("Brady") + F.coalesce(F.col("AVB"), F.lit(0)) + F.col("BBB") >= 1)


def _shared_step(build):
    """A cached step that a materialising study writes once to the checkpoint folder."""

    def step(self):
        df = build(self)
        if self.materialize:
            checkpoint_root(df.sparkSession)
            df = df.checkpoint(eager=True)
        return df

    step.__name__ = build.__name__
    step.__doc__ = build.__doc__
    return cached_property(step)


def _instant_out(df: DataFrame, *cols: str) -> DataFrame:
    """Replace internal instants by zoned timestamps."""
    return df.withColumns({c: as_timestamp(F.col(c)) for c in cols})


class Study:
    """All steps of the study over one registry, with one configuration.

    ``overrides`` replaces named steps by given DataFrames (for example tables
    already written by an earlier run), so later steps read them instead of
    recomputing.  ``materialize`` checkpoints the shared steps (see above).
    """

    def __init__(self, registry: Registry, cfg: StudyConfig = DEFAULT_CONFIG,
                 overrides: dict[str, DataFrame] | None = None, materialize: bool = True):
        self.reg = registry
        self.cfg = cfg
        self.materialize = materialize
        for name, df in (overrides or {}).items():
            self.__dict__[name] = df

    def with_steps(self, **steps: DataFrame) -> Study:
        """A study in which the given steps are replaced, all else equal.

        Steps that do not depend on them, directly or through others, are taken from
        this study if it has them already.
        """
        def affected(step: str) -> bool:
            return step in steps or any(map(affected, READS[step]))

        if self.materialize:
            checkpoint_root(self.reg.ecg.sparkSession)
            steps = {name: df.checkpoint() for name, df in steps.items()}
        shared = {name: self.__dict__[name] for name in READS if name in self.__dict__ and not affected(name)}
        return Study(self.reg, self.cfg, shared | steps, self.materialize)

    # ------------------------------------------------------------------ stays
    @cached_property
    def stays(self) -> DataFrame:
        """Distinct admissions with instants and their UTC dates."""
        c = self.cfg
        a = self.reg.stays
        return a.select(
            "PID", "CPR", "ADM_WARD",
            local_to_instant(F.col("ADM_IN"), c.local_tz).alias("IN_I"),
            local_to_instant(F.col("ADM_OUT"), c.local_tz).alias("OUT_I"),
        ).withColumns({
            "IN_D": instant_date(F.col("IN_I"), c.date_tz),
            "OUT_D": instant_date(F.col("OUT_I"), c.date_tz),
        })

    # ------------------------------------------------------------------ index
    def first_procedures(self, local_dates: bool = False) -> DataFrame:
        """Per CPR, the first valve procedure of any kind with its date ``YMD``."""
        c = self.cfg
        pop = self.reg.population.select("PID", "CPR", "PROC_YMD", "AVR_SKS")
        first = first_per_key(pop, ["CPR"], ["PROC_YMD", "AVR_SKS", "PID"])
        if local_dates:
            ymd = wall_date(F.col("PROC_YMD"))
        else:
            ymd = instant_date(local_to_instant(F.col("PROC_YMD"), c.local_tz), c.date_tz)
        return first.select("PID", "CPR", "AVR_SKS", ymd.alias("YMD"))

    @cached_property
    def observation_end(self) -> Column:
        """The day of the last recorded procedure, after which nothing is known of anyone."""
        return self.reg.population.select(F.max(wall_date(F.col("PROC_YMD")))).scalar()

    def _index_patients(self, local_dates: bool) -> DataFrame:
        return self.first_procedures(local_dates).filter(F.col("AVR_SKS").contains(self.cfg.tavi_code)) \
            .select("PID", "CPR", F.col("YMD").alias("TAVI_YMD"))

    @cached_property
    def index_patients(self) -> DataFrame:
        """Per CPR, the first valve procedure, kept if it was a TAVI."""
        return self._index_patients(local_dates=False)

    def index_stays(self, index: DataFrame, stays: DataFrame) -> DataFrame:
        """Every (index patient, stay) pair whose stay dates contain the index date."""
        return join_null_safe(
            index, stays, ["PID", "CPR"],
            residual=lambda i, s: i["TAVI_YMD"].between(s["IN_D"], s["OUT_D"]),
        )

    def _index_episodes(self, index: DataFrame, stays: DataFrame, gap_from: str) -> DataFrame:
        merged = merge_episodes(
            self.index_stays(index, stays), ["PID", "CPR", "TAVI_YMD"], "IN_I", "OUT_I",
            self.cfg.index_gap_hours, gap_from, out_start="TAVI_IN", out_end="TAVI_OUT",
        )
        return merged.select("PID", "CPR", "TAVI_IN", "TAVI_YMD", "TAVI_OUT").distinct()

    @_shared_step
    def index_episodes(self) -> DataFrame:
        """Hospital episode around each index TAVI (instants internal)."""
        return self._index_episodes(self.index_patients, self.stays, self.cfg.gap_from)

    def index_episodes_variant(self, local_dates: bool = False,
                               gap_from: str | None = None) -> DataFrame:
        """Index episodes dated by local calendar dates and/or another gap rule."""
        stays = self.stays
        if local_dates:
            a = self.reg.stays
            stays = a.select(
                "PID", "CPR",
                local_to_instant(F.col("ADM_IN"), self.cfg.local_tz).alias("IN_I"),
                local_to_instant(F.col("ADM_OUT"), self.cfg.local_tz).alias("OUT_I"),
                wall_date(F.col("ADM_IN")).alias("IN_D"),
                wall_date(F.col("ADM_OUT")).alias("OUT_D"),
            )
        index = self._index_patients(local_dates=local_dates)
        return self._index_episodes(index, stays, gap_from or self.cfg.gap_from)

    # ---------------------------------------------------------------- devices
    @cached_property
    def kept_devices(self) -> DataFrame:
        """Device rows other than loop recorders and temporary pacing."""
        return self.reg.devices.filter(in_families(F.col("SKS"), exclude=self.cfg.device_excluded_prefixes))

    @cached_property
    def device_bundles(self) -> DataFrame:
        """Kept device codes bundled per (PID, CPR, DEV_DATE), sorted."""
        return self.kept_devices.groupBy("PID", "CPR", "DEV_DATE").agg(
            F.array_sort(F.collect_list("SKS")).alias("PROCS"),
        )

    def _device_pairs(self, stays: DataFrame) -> DataFrame:
        pairs = interval_join(
            self.device_bundles, stays, ["PID", "CPR"], "DEV_DATE", "IN_D", "OUT_D",
            self.cfg.stay_bucket_days,
        )
        return pairs.withColumn(
            "n", F.count(F.lit(1)).over(Window.partitionBy("CPR", "DEV_DATE"))
        )

    @cached_property
    def device_pairs(self) -> DataFrame:
        """Every (bundle, stay) pair whose stay dates contain the device date."""
        return self._device_pairs(self.stays)

    @cached_property
    def valid_device_pairs(self) -> DataFrame:
        """``device_pairs`` without stays that end before they start, also on one day."""
        return self._device_pairs(self.stays.filter(F.col("OUT_I") >= F.col("IN_I")))

    @_shared_step
    def device_episodes(self) -> DataFrame:
        """The chosen device procedure of each CPR with the hospital episode around it.

        By default one kept pair, widened to any merged episodes of its PID.
        """
        if self.cfg.device_choice == "first_implant":
            return self.device_first_implant
        pairs = self.device_pairs
        kept = first_per_key(
            pairs, ["CPR"], ["n", "IN_I", "DEV_DATE", "OUT_I", "PID"],
            keep=["PID", "DEV_DATE", "PROCS", "IN_I", "OUT_I"],
        )
        episodes = merge_episodes(
            pairs.filter(F.col("n") > 1), ["PID"], "IN_I", "OUT_I",
            self.cfg.device_gap_hours, self.cfg.gap_from,
            out_start="EP_IN", out_end="EP_OUT",
        ).drop("episode")
        joined = join_null_safe(kept, episodes, ["PID"], "left")
        return joined.select(
            "PID", "CPR",
            F.coalesce("EP_IN", "IN_I").alias("DEV_IN"),
            "DEV_DATE",
            F.coalesce("EP_OUT", "OUT_I").alias("DEV_OUT"),
            "PROCS",
        )

    @cached_property
    def device_first_implant(self) -> DataFrame:
        """Per CPR the earliest device date inside a stay, with its own episodes."""
        pairs = self.device_pairs
        first = pairs.groupBy("CPR").agg(F.min("DEV_DATE").alias("__first"))
        on_first = join_null_safe(pairs, first, ["CPR"]).filter(
            F.col("DEV_DATE") == F.col("__first")
        )
        merged = merge_episodes(
            on_first, ["PID", "CPR", "DEV_DATE", "PROCS"], "IN_I", "OUT_I",
            self.cfg.device_gap_hours, self.cfg.gap_from,
            out_start="DEV_IN", out_end="DEV_OUT",
        )
        return merged.select("PID", "CPR", "DEV_IN", "DEV_DATE", "DEV_OUT", "PROCS")

    # ----------------------------------------------------------------- timing
    @_shared_step
    def timing(self) -> DataFrame:
        """Each (index episode, device episode) pair of a patient with its GROUP."""
        c = self.cfg
        pairs = join_null_safe(
            self.index_episodes, self.device_episodes.drop("PROCS"), ["PID", "CPR"]
        )
        gap = days_between(F.col("TAVI_OUT"), F.col("DEV_IN"))
        group = (
            F.when((F.col("DEV_OUT") < F.col("TAVI_IN")) | (F.col("DEV_DATE") < F.col("TAVI_YMD")),
                   F.lit("Known"))
            .when((gap > 0) & (gap <= F.lit(c.late_days)), F.lit("Late"))
            .when(F.col("DEV_DATE") == F.col("TAVI_YMD"), F.lit("Early"))
            .when(date_midnight(F.col("DEV_DATE")).between(
                date_midnight(F.col("TAVI_YMD")), F.col("TAVI_OUT")), F.lit("Early"))
            .when(gap > F.lit(c.late_days), F.lit("Censored"))
        )
        return pairs.select(
            "PID", "CPR", "TAVI_IN", "TAVI_YMD", "TAVI_OUT",
            "DEV_IN", "DEV_DATE", "DEV_OUT", group.alias("GROUP"),
        )

    # -------------------------------------------------------------------- ecg
    @cached_property
    def interpretation_rows(self) -> DataFrame:
        c = self.cfg
        return self.reg.ecg.filter(F.col("ECG_NPU") == c.npu_interpretation)

    @cached_property
    def text_flags(self) -> DataFrame:
        """Conduction-block flags per (PID, ECG_ID) with at least one flag."""
        c = self.cfg
        lines = self.interpretation_rows.filter(F.col("ECG_TEXT").isNotNull())
        text = F.col("ECG_TEXT")
        flags = conduction_flags(text, c)
        flagged = lines.filter(any_flag(text, c)).select(
            "PID", "ECG_ID", *[v.alias(k) for k, v in flags.items()]
        )
        return flagged.groupBy("PID", "ECG_ID").agg(
            *[F.max(k).alias(k) for k in flags]
        )

    @cached_property
    def paced(self) -> DataFrame:
        """Interpretation lines showing a paced rhythm, one row per input row."""
        rows = self.interpretation_rows.filter(is_paced_text(F.col("ECG_TEXT"), self.cfg))
        return rows.select("PID", "ECG_ID", "ECG_YMDHMS", F.lit(1).alias("PM"))

    def _component_bits(self) -> list[Column]:
        """The listed component of a row as a bit, one column for each 63 components.

        OR-ing the bits of an ECG's rows and counting them gives its distinct
        components in one hash aggregation with partial merges.
        """
        out = []
        for lo in range(0, len(self.cfg.ecg_codes), 63):
            codes = F.array(*[F.lit(int(x)) for x in self.cfg.ecg_codes[lo:lo + 63]])
            slot = F.array_position(codes, F.col("ECG_NPU"))
            out.append(F.when(slot > 0, F.call_function(
                "shiftleft", F.lit(1).cast("long"), (slot - 1).cast("int"))).otherwise(F.lit(0).cast("long")))
        return out

    def completeness_of(self, ecg_rows: DataFrame) -> DataFrame:
        """Listed components present per ECG_ID among the given rows."""
        components = sum((F.bit_count(F.bit_or(b)) for b in self._component_bits()), F.lit(0))
        return ecg_rows.filter(F.col("ECG_ID").isNotNull()).groupBy("ECG_ID").agg(
            components.cast("int").alias("components"),
            F.count(F.lit(1)).alias("rows"),
        ).withColumn("usable", F.col("components") >= F.lit(self.cfg.min_components))

    @cached_property
    def completeness(self) -> DataFrame:
        """Listed components present per ECG_ID."""
        return self.completeness_of(self.reg.ecg)

    @cached_property
    def usable_ecgs(self) -> DataFrame:
        """ECG_IDs with enough components and no paced interpretation line."""
        usable = self.completeness.filter("usable").select("ECG_ID")
        return anti_join(usable, self.paced.select("ECG_ID"), ["ECG_ID"])

    def wide(self, ecg_rows: DataFrame) -> DataFrame:
        """One row per (PID, ECG_ID) with a text column per listed component."""
        c = self.cfg
        return value_pivot(
            ecg_rows, ["PID", "ECG_ID"], "ECG_NPU", "ECG_TEXT", c.ecg_codes,
            WIDE_PREFIX, c.absent_component,
        )

    def ecg_times(self, patients: DataFrame | None = None) -> DataFrame:
        """One row per ECG_ID, PID and time of recording, with the listed ``components`` of the whole ECG.

        With ``patients`` only rows of their PIDs appear and count.  The rows of an ECG are
        reduced to one before they are joined, so its single components are not shuffled, and
        most rows of other patients are dropped where they are read.
        """
        bits = {f"__bits{i}": b for i, b in enumerate(self._component_bits())}
        rows = self.reg.ecg.filter(F.col("ECG_ID").isNotNull())
        if patients is not None:
            rows = maybe_in(rows, patients, ["PID"])
        seen = rows.groupBy("ECG_ID", "PID", "ECG_YMDHMS").agg(*[F.bit_or(b).alias(k) for k, b in bits.items()])
        if patients is not None:
            seen = join_null_safe(seen, patients.select("PID").distinct(), ["PID"])
        whole = Window.partitionBy("ECG_ID")
        components = sum((F.bit_count(F.bit_or(k).over(whole)) for k in bits), F.lit(0))
        return seen.select("ECG_ID", "PID", "ECG_YMDHMS", components.alias("components"))

    # ----------------------------------------------------------------- cohort
    @cached_property
    def prior_paced_pids(self) -> DataFrame:
        """PIDs with a paced ECG dated before one of their index dates.

        The first paced ECG and the last index date decide, one row per PID each.
        """
        return join_null_safe(
            self.paced.groupBy("PID").agg(F.min("ECG_YMDHMS").alias("first_paced")),
            self.index_episodes.groupBy("PID").agg(F.max("TAVI_YMD").alias("last_index")), ["PID"],
            residual=lambda p, i: wall_date(p["first_paced"]) < i["last_index"],
        ).select("PID")

    @cached_property
    def cohort_before_washout(self) -> DataFrame:
        timing = self.timing.select("PID", "CPR", "DEV_DATE", "GROUP")
        rows = join_null_safe(self.index_episodes, timing, ["PID", "CPR"], "left")
        group = (
            F.when(F.col("GROUP").isNull() | (F.col("GROUP") == "Censored"), F.lit("None"))
            .otherwise(F.col("GROUP"))
        )
        return rows.select(
            "PID", "CPR", "TAVI_YMD", "DEV_DATE", "TAVI_OUT", group.alias("GROUP")
        ).filter(F.col("GROUP") != "Known")

    @_shared_step
    def cohort(self) -> DataFrame:
        """Study cohort rows with demographics (TAVI_OUT as an internal instant)."""
        kept = anti_join(self.cohort_before_washout, self.prior_paced_pids, ["PID"])
        demo = self.reg.population.select("PID", "DOB", "DOD", "SEX").distinct()
        return join_null_safe(kept, demo, ["PID"], "left").select(
            "PID", "CPR", "TAVI_YMD", "DEV_DATE", "TAVI_OUT", "GROUP", "DOB", "DOD", "SEX"
        )

    # -------------------------------------------------------------- selection
    @_shared_step
    def ecg_candidates(self) -> DataFrame:
        """One row per usable, non-paced ECG of a cohort patient and time, with its instant.

        Only rows of cohort patients count towards an ECG's components.
        """
        c = self.cfg
        usable = self.ecg_times(self.cohort.select("PID")).filter(F.col("components") >= F.lit(c.min_components))
        return anti_join(usable, self.paced, ["ECG_ID"]).select(
            "PID", "ECG_ID", local_to_instant(F.col("ECG_YMDHMS"), c.local_tz).alias("ECG_I"))

    def ecg_windows(self, relabel_discharge: bool) -> DataFrame:
        """The time windows in which each cohort patient's ECG may lie, by kind.

        ``stay``: from the index date to discharge, for patients without an early
        device.  ``before_device``: from the index date to the day of an early device,
        if that is another day.  ``same_day``: the index date, if the device came then.
        """
        c = self.cfg
        midnight = lambda day: local_to_instant(date_midnight(day), c.date_tz)
        index, device = F.col("TAVI_YMD"), F.col("DEV_DATE")
        out = relabel_as_local(F.col("TAVI_OUT"), c.local_tz) if relabel_discharge else F.col("TAVI_OUT")
        window = lambda kind, applies, end: F.when(applies, F.struct(
            F.lit(kind).alias("kind"), midnight(index).alias("since"), end.alias("until")))
        early = F.col("GROUP") == "Early"
        return self.cohort.select("PID", F.explode(F.array_compact(F.array(
            window("stay", ~early, F.least(out, midnight(F.date_add(F.to_date(out), 1)))),
            window("before_device", early & (device != index), midnight(F.date_add(device, 1))),
            window("same_day", device == index, midnight(F.date_add(index, 1))),
        ))).alias("w")).select("PID", "w.*").distinct()

    def chosen_ecgs(self, relabel_discharge: bool | None = None,
                    pick_not_early: str | None = None) -> DataFrame:
        """The (PID, ECG_ID) chosen in each of the three kinds of window."""
        c = self.cfg
        windows = self.ecg_windows(c.relabel_discharge if relabel_discharge is None else relabel_discharge)
        latest = (pick_not_early or c.pick_not_early) == "latest"
        ecg = F.struct("ECG_I", "ECG_ID")

        def chosen(some: DataFrame, pick: str) -> DataFrame:
            found = pick_in_window(some, self.ecg_candidates, ["PID"], "since", "until", "ECG_I", "ECG_ID", pick)
            best = F.min(ecg) if pick == "first" else F.max(ecg)
            return found.groupBy("PID", "kind").agg(best["ECG_ID"].alias("ECG_ID")).select("PID", "ECG_ID")

        if not latest:
            return chosen(windows, "first").distinct()
        stays = F.col("kind") == "stay"
        return chosen(windows.filter(stays), "last").union(chosen(windows.filter(~stays), "first")).distinct()

    def selection(self, relabel_discharge: bool | None = None,
                  pick_not_early: str | None = None) -> DataFrame:
        """Chosen ECGs widened to one text column per listed component."""
        checkpoint_root(self.reg.ecg.sparkSession)
        return self.wide(self.rows_of_ecgs(self.chosen_ecgs(relabel_discharge, pick_not_early).checkpoint()))

    def rows_of_ecgs(self, chosen: DataFrame) -> DataFrame:
        """The ECG rows of the (PID, ECG_ID) in ``chosen``, which are few next to all ECGs."""
        by = ["PID", "ECG_ID"]
        # A semi-join would be moved below the first reduction, and shuffle all rows.
        return join_null_safe(maybe_in(self.reg.ecg, chosen, by), chosen.select(*by).distinct(), by)

    @_shared_step
    def chosen_wide(self) -> DataFrame:
        return self.selection()

    # ------------------------------------------------------------- medication
    @cached_property
    def cv_orders(self) -> DataFrame:
        """Orders in the study's drug families, with the first matching family."""
        c = self.cfg
        m = self.reg.medication
        kept = m.filter(in_families(F.col("ATC_CODE"), c.med_include_prefixes,
                                    c.med_exclude_prefixes))
        fam = F.coalesce(*[F.when(F.col("ATC_CODE").startswith(p), F.lit(p))
                           for p in c.med_include_prefixes])
        return kept.select("PID", "CPR", "ORD_DATE", "ATC_CODE", "DRUG_GEN", fam.alias("family"))

    def lookback(self, anchors: DataFrame, orders: DataFrame) -> DataFrame:
        """Orders (with instants ``ORD_I``) of the year before each anchor's TAVI_YMD, joined on PID."""
        c = self.cfg
        return join_null_safe(
            anchors, orders, ["PID"],
            residual=lambda a, x: (
                (x["ORD_I"] < date_midnight(a["TAVI_YMD"]))
                & (instant_date(x["ORD_I"], c.date_tz) > anniversary(a["TAVI_YMD"], -c.lookback_years))
            ),
        )

    def order_instant(self) -> Column:
        return local_to_instant(F.col("ORD_DATE"), self.cfg.local_tz)

    @_shared_step
    def exposed_classes(self) -> DataFrame:
        """Distinct (PID, class) of cohort patients with a counted order."""
        c = self.cfg
        prefixes = [p for _, p in c.exposure_classes]
        # The lookback goes by dates, so an hour's orders of one class count as one.
        orders = self.reg.medication.filter(
            starts_with_any(F.col("ATC_CODE"), prefixes)
        ).select(
            "PID", label_by_prefix(F.col("ATC_CODE"), c.exposure_classes).alias("class"),
            F.date_trunc("hour", self.order_instant()).cast("timestamp_ntz").alias("ORD_I"),
        ).distinct()
        anchors = self.cohort.select("PID", "TAVI_YMD").distinct()
        return self.lookback(anchors, orders).select("PID", "class").distinct()

    def exposure_levels(self) -> list[str]:
        """Class labels by falling number of exposed patients (ties by label).

        Collects one count per class: bounded by the configured class list.
        """
        c = self.cfg
        counts = {r["class"]: r["n"] for r in
                  self.exposed_classes.groupBy("class").agg(F.count(F.lit(1)).alias("n")).collect()}
        labels = [lbl for lbl, _ in c.exposure_classes]
        declared = {lbl: i for i, lbl in enumerate(labels)}
        return sorted(labels, key=lambda lbl: (-counts.get(lbl, 0), declared[lbl]))

    def exposure(self, levels=None) -> DataFrame:
        """One row per exposed cohort PID, a 0/1 column per class."""
        levels = list(levels or [lbl for lbl, _ in self.cfg.exposure_classes])
        out = indicator_pivot(self.exposed_classes, ["PID"], "class", levels)
        return out.select("PID", *[F.col(lv).cast("int").alias(lv) for lv in levels])

    def male(self) -> Column:
        """1 for men, 0 for women, null for any other or no sex."""
        return F.when(F.col("SEX") == self.cfg.male_label, 1).when(F.col("SEX") == self.cfg.female_label, 0)

    # ----------------------------------------------------------------- tables
    @cached_property
    def baseline_rows(self) -> DataFrame:
        c = self.cfg
        labels = [lbl for lbl, _ in c.exposure_classes]
        rows = join_null_safe(self.cohort, self.exposure(), ["PID"], "left")
        return rows.select(
            "PID", "GROUP", F.year("TAVI_YMD").alias("year"),
            index_age().alias("AGE"), self.male().alias("MALE"),
            *[F.coalesce(F.col(lbl), F.lit(0)).alias(lbl) for lbl in labels],
        )

    BASELINE_NAMES = ("mean_age", "sd_age", "n", "n_male", "frac_m", "bb", "frac_bb",
                      "dig", "frac_dig", "am", "am_frac")

    @cached_property
    def baseline_table(self) -> DataFrame:
        c = self.cfg
        aggs = {
            "mean_age": strict_mean(F.col("AGE")),
            "sd_age": strict_sd(F.col("AGE")),
            "n": F.count(F.lit(1)),
            "n_male": strict_sum(F.col("MALE")),
            "bb": strict_sum(F.col("BB")),
            "dig": strict_sum(F.col("Digoxin")),
            "am": strict_sum(F.col("Amiodarone")),
        }
        derived = {
            "frac_m": ratio("n_male", "n"), "frac_bb": ratio("bb", "n"),
            "frac_dig": ratio("dig", "n"), "am_frac": ratio("am", "n"),
        }
        summary = summarise_with_total(self.baseline_rows, "GROUP", aggs, derived, c.total_label)
        return report_table(summary, "GROUP", self.BASELINE_NAMES,
                            [*c.groups, c.total_label], c.report_digits)

    @cached_property
    def cohort_findings(self) -> DataFrame:
        """Cohort rows with their chosen ECG: its measurements as numbers, its threshold and text flags."""
        c = self.cfg
        rows = join_null_safe(self.cohort, self.chosen_wide, ["PID"], "left")
        # Only the chosen ECGs' lines are searched: the reduction moves below the aggregation.
        flags = self.text_flags.join(self.chosen_wide.select("ECG_ID"), "ECG_ID", "left_semi") \
            .drop("PID").withColumnRenamed("ECG_ID", "__FID")
        rows = rows.join(flags, rows["ECG_ID"] == flags["__FID"], "left").drop("__FID")
        number = lambda npu: text_to_double(F.col(f"{WIDE_PREFIX}{npu}"))
        has_ecg = F.col("ECG_ID").isNotNull()
        text_flag = lambda k: F.coalesce(F.col(k), F.when(has_ecg, F.lit(0))).cast("int").alias(k)
        return rows.select(
            *self.cohort.columns, "ECG_ID", number(c.npu_heart_rate).alias("heart_rate"),
            number(c.npu_pr).alias("PR"), number(c.npu_qrs).alias("QRS"),
            *[text_flag(k) for k in ("LBBB", "RBBB", "LAFB", "LPFB")],
        ).withColumns({
            "Brady": nullable_flag(F.col("heart_rate") < F.lit(c.brady_below)),
            "AVB": nullable_flag(F.col("PR") > F.lit(c.avb_above)),
            "BBB": nullable_flag(F.col("QRS") > F.lit(c.bbb_above)),
        })

    @_shared_step
    def findings(self) -> DataFrame:
        """Per cohort row: threshold flags of the chosen ECG and its text flags."""
        return self.cohort_findings.select("PID", "GROUP", "ECG_ID", *FINDINGS)

    FINDINGS_NAMES = ("miss", "n", "miss_frac", "brady", "frac_brad", "avb", "frac_avb",
                      "bbb", "frac_bbb", "lbbb", "frac_lbbb", "rbbb", "frac_rbbb",
                      "unspec", "frac_unspec")

    @cached_property
    def findings_table(self) -> DataFrame:
        c = self.cfg
        aggs = {
            "miss": F.count_if(F.col("ECG_ID").isNull()),
            "n": F.count(F.lit(1)),
            "brady": null_skipping_sum(F.col("Brady")),
            "avb": null_skipping_sum(F.col("AVB")),
            "bbb": null_skipping_sum(F.col("BBB")),
            "lbbb": null_skipping_sum(F.col("LBBB")),
            "rbbb": null_skipping_sum(F.col("RBBB")),
        }
        derived = {
            "miss_frac": ratio("miss", "n"), "frac_brad": ratio("brady", "n"),
            "frac_avb": ratio("avb", "n"), "frac_bbb": ratio("bbb", "n"),
            "frac_lbbb": ratio("lbbb", "bbb"), "frac_rbbb": ratio("rbbb", "bbb"),
            "unspec": difference("bbb", "lbbb", "rbbb"),
            "frac_unspec": lambda a: F.try_divide(
                (a["bbb"] - a["lbbb"] - a["rbbb"]).cast("double"), a["bbb"].cast("double")),
        }
        summary = summarise_with_total(self.findings, "GROUP", aggs, derived, c.total_label)
        return report_table(summary, "GROUP", self.FINDINGS_NAMES,
                            [*c.groups, c.total_label], c.report_digits)

    @cached_property
    def abnormal_rows(self) -> DataFrame:
        return self.findings.filter(F.col("ECG_ID").isNotNull()).select("PID", "GROUP", abnormal().alias("ABN"))

    ABNORMAL_NAMES = ("abn", "n", "abn_frac", "norm", "norm_frac")

    @cached_property
    def abnormal_table(self) -> DataFrame:
        c = self.cfg
        aggs = {"abn": strict_sum(F.col("ABN")), "n": F.count(F.lit(1))}
        derived = {
            "abn_frac": ratio("abn", "n"),
            "norm": difference("n", "abn"),
            "norm_frac": lambda a: F.try_divide((a["n"] - a["abn"]).cast("double"),
                                                a["n"].cast("double")),
        }
        summary = summarise_with_total(self.abnormal_rows, "GROUP", aggs, derived, c.total_label)
        return report_table(summary, "GROUP", self.ABNORMAL_NAMES,
                            [*c.groups, c.total_label], c.report_digits)

    @cached_property
    def group_abnormal_cells(self) -> DataFrame:
        return contingency(self.abnormal_rows, "GROUP", "ABN")

    @cached_property
    def chi_squared_test(self) -> DataFrame:
        return chi_squared(self.group_abnormal_cells, "GROUP", "ABN").select(
            "statistic", "df", "p_value", "n")

    @cached_property
    def early_vs_late_test(self) -> DataFrame:
        rows = self.abnormal_rows.filter(F.col("GROUP").isin("Early", "Late"))
        cells = contingency(rows, "GROUP", "ABN")
        t = chi_squared(cells, "GROUP", "ABN", yates=True)
        return t.select("statistic", "p_value", "statistic_plain", "p_plain",
                        F.lit(1).alias("df"), "n")

    # ---------------------------------------------------------------- outputs
    def index_episodes_output(self, df: DataFrame | None = None) -> DataFrame:
        return _instant_out(df if df is not None else self.index_episodes, "TAVI_IN", "TAVI_OUT")

    def device_episodes_output(self, df: DataFrame | None = None) -> DataFrame:
        return _instant_out(df if df is not None else self.device_episodes, "DEV_IN", "DEV_OUT")

    def timing_output(self) -> DataFrame:
        return _instant_out(self.timing, "TAVI_IN", "TAVI_OUT", "DEV_IN", "DEV_OUT")

    def cohort_output(self) -> DataFrame:
        return _instant_out(self.cohort, "TAVI_OUT")

