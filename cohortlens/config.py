"""Study constants, gathered in one frozen configuration.

Operators take these as parameters; the defaults reproduce the published study.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    # Wall-clock zone of every time in the extracts.
    local_tz: str = "CET"
    # Zone in which instants are truncated to dates (the study truncates in UTC).
    date_tz: str = "UTC"

    # Procedure code of a transcatheter valve (matched as a substring for the
    # index rule, and as a prefix for attrition counts).
    tavi_code: str = "KFMD14"

    # Device code families left out: loop recorders and temporary pacing.
    device_excluded_prefixes: tuple[str, ...] = ("BFCA5", "BFCA9")

    # Merge thresholds, in hours, for ward stays around the index procedure
    # and around a device procedure.
    index_gap_hours: float = 5.0
    device_gap_hours: float = 3.0

    # Merging all of a patient's stays scans them per time bucket of this
    # many days, so one patient key holding very many stays is split.
    episode_bucket_days: int | None = 31

    # Stays are matched to device dates within time buckets of this many days.
    stay_bucket_days: int = 7

    # Which device procedure of a patient counts: the one on the day with the
    # fewest matching stays, or the first within a stay.
    device_choice: str = "fewest_stays"  # or "first_implant"

    # A device admission up to this many days after index discharge is Late.
    late_days: float = 30.0

    # ECG component codes: the 17 listed components of a recorded ECG.
    ecg_codes: tuple[int, ...] = (
        16985, 21094, 21095, 21096, 21097, 21098, 21099, 21100, 21101,
        21102, 21103, 21104, 21105, 21106, 21107, 21108, 21343,
    )
    # Component codes of heart rate, PR interval, QRS duration and the
    # machine interpretation text.
    npu_heart_rate: int = 21094
    npu_pr: int = 21095
    npu_qrs: int = 21096
    npu_interpretation: int = 21106
    # An ECG is usable with at least this many listed components present.
    min_components: int = 12
    # Filler for a component that is absent from an ECG.
    absent_component: str = "TX"

    # Case-sensitive phrases of the interpretation text (Danish).
    lbbb_phrases: tuple[str, ...] = (
        "Venstresidigt grenblok", "venstresidigt grenblok", "enstre grenblok",
    )
    rbbb_phrases: tuple[str, ...] = ("jresidigt grenblok", "jre grenblok")
    fascicular_phrases: tuple[str, ...] = ("asikul", "ascikul")
    anterior_phrase: str = "nteriort"
    paced_phrases: tuple[str, ...] = ("pacet rytme", "acemaker")
    paced_veto_phrase: str = "nodal pacemaker"
    # Lower-case stems used to audit block mentions in any letter case.
    block_audit_stems: tuple[str, ...] = ("grenblok", "fascikul", "fasikul")

    # Measurement thresholds: bradycardia, AV block, bundle-branch block.
    brady_below: float = 50.0
    avb_above: float = 240.0
    bbb_above: float = 120.0

    # Drug families considered, then excluded sub-families (ATC prefixes).
    med_include_prefixes: tuple[str, ...] = (
        "A10", "B01A", "C01AA05", "C01BD01", "C03", "C07", "C08", "C09", "C10",
    )
    med_exclude_prefixes: tuple[str, ...] = (
        "A10AB05", "B01AX", "B01AB", "B01AC07", "B01AC16", "B01AC30", "B01AD",
    )
    # Exposure classes reported in the baseline table: (label, ATC prefix).
    exposure_classes: tuple[tuple[str, str], ...] = (
        ("BB", "C07"), ("Digoxin", "C01AA05"), ("Amiodarone", "C01BD01"),
    )
    lookback_years: int = 1
    # Drug orders up to this many days apart are one treatment period.
    treatment_gap_days: int = 30

    # A paced patient is compared with this many others, born at most so many days apart.
    matched_controls: int = 4
    matched_birth_days: int = 730

    # Report groups, in column order, and the label of the total column.
    groups: tuple[str, ...] = ("Early", "Late", "None")
    total_label: str = "All"
    report_digits: int = 3

    # Sex labels coded as 1 and 0.
    male_label: str = "Mand"
    female_label: str = "Kvinde"

    # Quirk switches: relabel the index discharge from UTC to local time for
    # ECG selection; how the merge gap is measured; which ECG to take when
    # the patient had no early device.
    relabel_discharge: bool = True
    gap_from: str = "previous"          # or "running_max"
    pick_not_early: str = "earliest"    # or "latest"


DEFAULT_CONFIG = StudyConfig()
