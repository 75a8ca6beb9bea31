"""Declared schemas of the five raw extracts, in extract column order.

Identifiers are text so leading zeros survive; times are local wall-clock
readings (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

_TYPES = {
    "string": StringType, "int": IntegerType, "bigint": LongType, "double": DoubleType,
    "date": DateType, "timestamp": TimestampType, "timestamp_ntz": TimestampNTZType,
    "boolean": BooleanType,
}


def schema_of(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` with simple types.

    Built in Python, so it needs no active Spark session at import time.
    """
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name](), True))
    return StructType(fields)

ADMISSIONS = schema_of(
    "PID string, CPR string, ADM_IN timestamp_ntz, ADM_OUT timestamp_ntz, "
    "ADM_HOSP string, ADM_WARD string"
)

POPULATION = schema_of(
    "PID string, CPR string, REG string, MUN_ID string, MUN string, ZIP string, "
    "CITY string, DOD date, DOB date, SEX string, PROC_YMD timestamp_ntz, "
    "PROC_START string, PROC_END string, AVR_SKS string, SKS_NAME string, "
    "REF_SKS string, REF_TEXT string"
)

ECG = schema_of(
    "PID string, CPR string, ECG_ID string, ECG_TYPE string, TYPE_NAME string, "
    "ECG_NPU int, ECG_YMDHMS timestamp_ntz, COMP_NAME string, ECG_TEXT string, "
    "COMP_UNIT string"
)

DEVICES = schema_of(
    "PID string, CPR string, DEV_DATE date, SKS string, DESCRIPTION string"
)

MEDICATION = schema_of(
    "PID string, CPR string, ORD_DATE timestamp_ntz, START string, STOP string, "
    "DRUG_ID string, ATC_CODE string, DRUG_NAME string, DRUG_GEN string, "
    "SALES_NAME string, FORMULA string, THERA_CLASS string, PHARM_CLASS string, "
    "PHARM_SUBCLASS string, STRENGTH string, STRENGTH_UNIT string, DOSAGE string, "
    "DOSAGE_UNIT string, DOSAGE_TEXT string, FREQ_TEXT string, INDICATION string"
)

EXTRACTS: dict[str, StructType] = {
    "admissions": ADMISSIONS,
    "population": POPULATION,
    "ecg": ECG,
    "devices": DEVICES,
    "medication": MEDICATION,
}

# Order in which extracts are reported.
SOURCE_ORDER = ("admissions", "population", "ecg", "devices", "medication")
