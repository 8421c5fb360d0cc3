"""Explicit schemas for every table that the warehouse reads or stores. No schema is inferred."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starlot.errors import SchemaMismatchError

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
UTC_TIME = TimestampNTZType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise SchemaMismatchError if an expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


# The fields that a seller reports for each sale, in CSV column order.
SALE_FIELDS_SCHEMA = struct_of(
    branch_id=TEXT,
    dealer_id=TEXT,
    model_id=TEXT,
    revenue=INT,
    units_sold=INT,
    date_id=TEXT,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    branch_name=TEXT,
    dealer_name=TEXT,
    product_name=TEXT,
)
# The source column names for those fields in sellers' files and tables, in the same order.
SALE_HEADER = (
    "Branch_ID",
    "Dealer_ID",
    "Model_ID",
    "Revenue",
    "Units_Sold",
    "Date_ID",
    "Day",
    "Month",
    "Year",
    "BranchName",
    "DealerName",
    "Product_Name",
)
BRONZE_SALES_SCHEMA = struct_of(
    struct_of(sale_ref=BIGINT),
    SALE_FIELDS_SCHEMA,
    source_name=TEXT,
    modified_at=UTC_TIME,
    batch_no=INT,
)
SILVER_DERIVED_SCHEMA = struct_of(
    model_category=TEXT, model_name=TEXT, revenue_per_unit_sold=DOUBLE
)
SILVER_SALES_SCHEMA = struct_of(BRONZE_SALES_SCHEMA, SILVER_DERIVED_SCHEMA)

FILE_LINES_SCHEMA = struct_of(
    line_id=BIGINT, file_name=TEXT, line_no=INT, line_text=TEXT
)
PARTNER_FEED_SCHEMA = struct_of(
    feed_id=BIGINT,
    branch_id=TEXT,
    dealer_id=TEXT,
    model_id=TEXT,
    dealer_name=TEXT,
    product_name=TEXT,
    revenue_text=TEXT,
    units_text=TEXT,
    sale_date_text=TEXT,
    sent_at_text=TEXT,
    remark=TEXT,
)

BRANCH_DETAILS_SCHEMA = struct_of(
    branch_id=TEXT, city=TEXT, sales_region=TEXT, opened_on=DATE
)
DEALER_DETAILS_SCHEMA = struct_of(
    dealer_id=TEXT, dealer_type=TEXT, parent_dealer_id=TEXT
)
PRODUCT_ALIASES_SCHEMA = struct_of(spelling=TEXT, standard_name=TEXT)
WATERMARKS_SCHEMA = struct_of(source_name=TEXT, high_mark=UTC_TIME, updated_at=UTC_TIME)

DIM_BRANCH_SCHEMA = struct_of(dim_branch_key=BIGINT, branch_id=TEXT, branch_name=TEXT)
DIM_DEALER_SCHEMA = struct_of(dim_dealer_key=BIGINT, dealer_id=TEXT, dealer_name=TEXT)
DIM_MODEL_SCHEMA = struct_of(
    dim_model_key=BIGINT, model_id=TEXT, model_category=TEXT, model_name=TEXT
)
DIM_DATE_SCHEMA = struct_of(
    dim_date_key=BIGINT, date_id=TEXT, sale_day=INT, sale_month=INT, sale_year=INT
)

FACT_KEYS_SCHEMA = struct_of(
    dim_branch_key=BIGINT,
    dim_dealer_key=BIGINT,
    dim_model_key=BIGINT,
    dim_date_key=BIGINT,
)
FACT_SALES_SCHEMA = struct_of(FACT_KEYS_SCHEMA, revenue=BIGINT, units_sold=BIGINT)
