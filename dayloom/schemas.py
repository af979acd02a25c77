"""Schemas for the jobs' input records and shared tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

USER_ID = "user_pseudo_id"


def optional(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def required(**columns: DataType) -> StructType:
    """Build a schema of non-nullable columns."""
    return StructType(
        [StructField(name, dtype, False) for name, dtype in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


EVENT_SCHEMA = optional(
    user_pseudo_id=STRING,
    event_timestamp=TIMESTAMP,
    event_name=STRING,
    device=optional(platform=STRING, app_version=STRING),
    event_params=ArrayType(optional(key=STRING, value=STRING)),
)

# The event log stores timestamps as microseconds since the Unix epoch (UTC).
LOGGED_EVENT_SCHEMA = StructType(
    [
        StructField(field.name, BIGINT) if field.dataType == TIMESTAMP else field
        for field in EVENT_SCHEMA
    ]
)

DAU_SCHEMA = required(dt=DATE, paid_users=BIGINT, free_to_play_users=BIGINT)

DAU_BY_USER_TYPE_SCHEMA = required(dt=STRING, is_paid_user=BOOLEAN, users=BIGINT)

RECORD_LINEAGE_SCHEMA = required(file_path=STRING, record_no=BIGINT)

LINE_LINEAGE_SCHEMA = required(file_path=STRING, line_no=BIGINT)

# The columns of a service request export, in file order.
SERVICE_REQUEST_SCHEMA = optional(
    unique_key=STRING,
    complaint_description=STRING,
    source=STRING,
    status=STRING,
    status_change_date=TIMESTAMP,
    created_date=TIMESTAMP,
    last_update_date=TIMESTAMP,
    close_date=TIMESTAMP,
    incident_address=STRING,
    street_number=STRING,
    street_name=STRING,
    city=STRING,
    incident_zip=STRING,
    county=STRING,
    state_plane_x_coordinate=DOUBLE,
    state_plane_y_coordinate=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    location=STRING,
    council_district_code=STRING,
    map_page=STRING,
    map_tile=STRING,
)

# The columns of a forum export, in file order.
FORUM_POST_SCHEMA = optional(
    by=STRING,
    score=BIGINT,
    time=BIGINT,
    title=STRING,
    type=STRING,
    url=STRING,
    text=STRING,
    parent=BIGINT,
    deleted=BOOLEAN,
    dead=BOOLEAN,
    descendants=BIGINT,
    id=BIGINT,
    ranking=BIGINT,
)

# Maps the customer master's Japanese headers to table column names.
CUSTOMER_COLUMN_NAMES = {
    "顧客 Id": "customer_id",
    "名前": "name",
    "性別": "sex",
    "年齢": "age",
    "誕生日": "birth_day",
    "婚姻": "married_flag",
    "血液型": "blood",
    "都道府県": "prefecture",
    "キャリア": "career",
    "カレーの食べ方": "eating",
}

# Types of the non-string customer columns.
CUSTOMER_COLUMN_TYPES = {"age": INT}
