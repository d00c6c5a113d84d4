"""Declared schemas of the stored tables, and the column names used in the yearly CSV files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cohortflow.conventions import SLOTS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def make_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CHARGE_COLUMNS = tuple(
    f"{prefix}{slot}" for slot in SLOTS for prefix in ("crime", "class")
)

# Columns describing one commitment to prison. All are ingested as strings.
COMMITMENT_COLUMNS = (
    "custody_status",
    "date_received_original",
    "date_received_current",
    "latest_release_date",
    "earliest_release_date",
    "conditional_release_date",
    *CHARGE_COLUMNS,
    "min_sentence",
    "max_sentence",
    "parole_hearing_date",
    "parole_eligibility_date",
    "max_expiration_date",
    "max_expiration_date_parole",
    "post_release_max_expiration",
    "parole_board_discharge_date",
    "dob",
)

# A yearly file is rejected if any of these columns is missing.
REQUIRED_COLUMNS = COMMITMENT_COLUMNS[: COMMITMENT_COLUMNS.index("max_sentence") + 1]

# Date-only columns, and date columns that may also contain the tokens NONE or LIFE.
DATE_COLUMNS = (
    "date_received_original",
    "date_received_current",
    "latest_release_date",
    "parole_hearing_date",
    "max_expiration_date_parole",
    "post_release_max_expiration",
    "parole_board_discharge_date",
    "dob",
)
DATE_OR_TOKEN_COLUMNS = (
    "earliest_release_date",
    "conditional_release_date",
    "parole_eligibility_date",
    "max_expiration_date",
)

RECORDS_SCHEMA = make_schema(
    record_id=TEXT,
    source_year=INT,
    **dict.fromkeys(COMMITMENT_COLUMNS, TEXT),
    person_id=LONG,
    full_name=TEXT,
    sex=TEXT,
    ethnicity=TEXT,
    county=TEXT,
    remarks=TEXT,
)
UPDATES_SCHEMA = make_schema(
    update_id=LONG,
    op=TEXT,
    changed_at=TimestampType(),
    arrived_at=TimestampType(),
    **{field.name: field.dataType for field in RECORDS_SCHEMA},
)
RECORD_LINES_SCHEMA = make_schema(
    delivery_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
)
MINIMUMS_SCHEMA = make_schema(crime=TEXT, mm=DOUBLE)
SAVED_ADMISSIONS_SCHEMA = make_schema(
    export_id=LONG, mo_no=INT, crime=TEXT, mo_bin=LONG
)
SAVED_POPULATIONS_SCHEMA = make_schema(
    export_id=LONG,
    row_no=LONG,
    compartment=TEXT,
    total_population=LONG,
    time_step=INT,
    crime_type=TEXT,
)

# Schema used to store and report stays.
STAYS_SCHEMA = make_schema(
    record_id=TEXT,
    source_year=INT,
    custody_status=TEXT,
    admitted=DateType(),
    end_date=DateType(),
    los_days=INT,
    los_months=INT,
    time_step=INT,
    crime_class=TEXT,
    crime_type=TEXT,
)

# Record columns that may appear in a yearly file after its first column, the record ID.
FILE_COLUMNS = tuple(
    name for name in RECORDS_SCHEMA.names if name not in ("record_id", "source_year")
)


def header_name(column: str) -> str:
    """Convert a record column name to its yearly CSV header name: camelCase, or ``DOB``."""
    if column == "dob":
        return "DOB"
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def year_file_name(year: int) -> str:
    """Return the name of the CSV file containing the given year's records."""
    return f"inmates{year}.csv"
