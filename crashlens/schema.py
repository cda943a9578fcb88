"""Column names, types and keys of the six crash extract tables.

A crash has no table of its own: it is a ``CRASH_ID`` value shared by the six
tables. A vehicle is ``(CRASH_ID, UNIT_NBR)`` and a person is
``(CRASH_ID, UNIT_NBR, PRSN_NBR)``. Labels stay strings exactly as delivered;
placeholder labels such as ``NA`` are values, not NULL.
"""

from __future__ import annotations

TABLE_NAMES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")

# Config keys of the job's input section, mapped to our table names.
CONFIG_KEYS = {
    "Units": "units",
    "Primary_Person": "persons",
    "Charges": "charges",
    "Damages": "damages",
    "Endorse": "endorsements",
    "Restrict": "restrictions",
}

# Columns typed by name wherever they appear; every other column is a string.
TYPED_COLUMNS = {
    "CRASH_ID": "bigint",
    "UNIT_NBR": "int",
    "PRSN_NBR": "int",
    "VEH_MOD_YEAR": "int",
    "PRSN_AGE": "int",
    "TOT_INJRY_CNT": "int",
    "DEATH_CNT": "int",
    "CRASH_DATE": "date",
    "LOAD_TS": "timestamp",
}

# Full column lists in delivery order.
COLUMNS = {
    "units": (
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID",
        "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT",
        "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID",
        "FIN_RESP_TYPE_ID", "LOAD_TS",
    ),
    "persons": (
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_INJRY_SEV_ID",
        "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "DEATH_CNT",
        "TOT_INJRY_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP", "LOAD_TS",
    ),
    "charges": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR", "LOAD_TS"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY", "LOAD_TS"),
    "endorsements": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID", "LOAD_TS"),
    "restrictions": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID", "LOAD_TS"),
}

# Columns the ten analyses read; loading fails when one of them is absent.
REQUIRED_COLUMNS = {
    "units": (
        "CRASH_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_HNR_FL",
        "TOT_INJRY_CNT", "DEATH_CNT", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
    ),
    "persons": (
        "CRASH_ID", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_AIRBAG_ID", "DEATH_CNT",
        "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ),
    "charges": ("CRASH_ID", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "endorsements": ("CRASH_ID", "DRVR_LIC_ENDORS_ID"),
    "restrictions": ("CRASH_ID",),
}

# Identity of a record: CRASH_ID everywhere, UNIT_NBR where present, PRSN_NBR in persons.
KEY_COLUMNS = {
    "units": ("CRASH_ID", "UNIT_NBR"),
    "persons": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    "charges": ("CRASH_ID", "UNIT_NBR"),
    "damages": ("CRASH_ID",),
    "endorsements": ("CRASH_ID", "UNIT_NBR"),
    "restrictions": ("CRASH_ID", "UNIT_NBR"),
}

CRASH = "CRASH_ID"
UNIT = "UNIT_NBR"
VEHICLE = (CRASH, UNIT)


def column_type(name: str) -> str:
    """Spark SQL type name of a column, by its name alone."""
    return TYPED_COLUMNS.get(name, "string")


def ddl(table: str) -> str:
    """DDL schema string of a table in delivery order."""
    return ", ".join(f"{c} {column_type(c).upper()}" for c in COLUMNS[table])
