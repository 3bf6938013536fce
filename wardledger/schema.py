"""Schemas for the monthly files and the warehouse tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps each column name to its header in a monthly file. The inconsistent spellings come from the publisher.
FILE_HEADERS = {
    "period": "Period",
    "org_code": "Org Code",
    "parent_org": "Parent Org",
    "org_name": "Org name",
    "att_type1": "A&E attendances Type 1",
    "att_type2": "A&E attendances Type 2",
    "att_other": "A&E attendances Other A&E Department",
    "att_booked_type1": "A&E attendances Booked Appointments Type 1",
    "att_booked_type2": "A&E attendances Booked Appointments Type 2",
    "att_booked_other": "A&E attendances Booked Appointments Other Department",
    "over4h_type1": "Attendances over 4hrs Type 1",
    "over4h_type2": "Attendances over 4hrs Type 2",
    "over4h_other": "Attendances over 4hrs Other Department",
    "over4h_booked_type1": "Attendances over 4hrs Booked Appointments Type 1",
    "over4h_booked_type2": "Attendances over 4hrs Booked Appointments Type 2",
    "over4h_booked_other": "Attendances over 4hrs Booked Appointments Other Department",
    "wait_4_12h": "Patients who have waited 4-12 hs from DTA to admission",
    "wait_12h_plus": "Patients who have waited 12+ hrs from DTA to admission",
    "adm_type1": "Emergency admissions via A&E - Type 1",
    "adm_type2": "Emergency admissions via A&E - Type 2",
    "adm_other": "Emergency admissions via A&E - Other A&E department",
    "direct_admissions": "Other emergency admissions",
}

FILE_COLUMNS = tuple(FILE_HEADERS)
PROVIDER_COLUMNS = ("org_code", "parent_org", "org_name")
MEASURES = FILE_COLUMNS[4:]
ATTENDANCE_COLUMNS = tuple(name for name in MEASURES if name.startswith("att_"))
BREACH_COLUMNS = tuple(name for name in MEASURES if name.startswith("over4h_"))
ADMISSION_COLUMNS = tuple(name for name in MEASURES if name.startswith("adm_"))
DEPARTMENT_TYPES = ("type1", "type2", "other")

# Maximum length of each column, in characters.
FILE_LENGTH_LIMITS = {
    name: 255 if name in ("parent_org", "org_name") else 50 for name in FILE_COLUMNS
}
VERSION_LENGTH_LIMITS = {
    "org_code": 50,
    "parent_org": 255,
    "org_name": 255,
    "reason_status": 255,
}

# Sentinel valid_to for a current SCD2 version.
OPEN_END_DATE = date(9999, 12, 31)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


CSV_LINES = _build_schema(line_id=LongType(), file_name=StringType(), line=StringType())

FOLDER_LISTING = _build_schema(
    **_string_fields(["file_path", "folder", "file_name"]),
    delivered_at=TimestampNTZType(),
)

FILE_ROWS = _build_schema(
    row_id=LongType(), file_name=StringType(), **_string_fields(FILE_COLUMNS)
)

STAGING = _build_schema(**_string_fields(FILE_COLUMNS), report_month=StringType())

STAGED_BATCHES = _build_schema(
    batch_id=LongType(), report_month=StringType(), **_string_fields(PROVIDER_COLUMNS)
)

DIM_PROVIDER = _build_schema(
    provider_key=LongType(),
    **_string_fields(PROVIDER_COLUMNS),
    valid_from=DateType(),
    valid_to=DateType(),
    is_current=BooleanType(),
    reason_status=StringType(),
    load_timestamp=TimestampNTZType(),
    last_seen_month=DateType(),
)
REQUIRED_VERSION_COLUMNS = tuple(
    name for name in DIM_PROVIDER.names if name != "parent_org"
)

DIM_DATE = _build_schema(
    month_start=DateType(),
    month_sequence=IntegerType(),
    calendar_year=IntegerType(),
    month_number=IntegerType(),
    month_name=StringType(),
)

FACTS = _build_schema(
    month_start=DateType(),
    org_code=StringType(),
    provider_key=LongType(),
    **dict.fromkeys(MEASURES, LongType()),
    untyped_values=IntegerType(),
)

REVISIONS = _build_schema(
    revision_id=LongType(),
    revised_at=TimestampNTZType(),
    **_string_fields(["report_month", *PROVIDER_COLUMNS, *MEASURES]),
)

RECODE_REVIEWS = _build_schema(
    review_id=LongType(),
    change_month=DateType(),
    old_name=StringType(),
    old_parent=StringType(),
    old_attendances=LongType(),
    new_name=StringType(),
    new_parent=StringType(),
    new_attendances=LongType(),
    same_provider=BooleanType(),
)
