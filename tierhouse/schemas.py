"""Table schemas for the bronze, silver and etl layers, and expected categorical values.

Schemas are never inferred: every read and write uses one of these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
COUNT = LongType()
INT = IntegerType()
SMALL = ShortType()
FLAG = BooleanType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
RATE = DecimalType(18, 4)
COORDINATE = DecimalType(9, 6)

LOAD_TIME = "dwh_create_date"

# Partition column added to fact rows before writing; it determines their output directory.
STORAGE_MONTH = "storage_month"


@dataclass(frozen=True)
class Field:
    """A column spec. ``max_length`` is in code points; ``default`` fills missing or null values."""

    name: str
    type: DataType = TEXT
    max_length: int | None = None
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table's qualified name (``layer.table``), columns and primary key."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All column names except the primary key and the load timestamp."""
        return [name for name in self.columns if name not in (self.key, LOAD_TIME)]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _text_fields(**max_lengths: int | None) -> tuple[Field, ...]:
    return tuple(
        Field(name, TEXT, max_length) for name, max_length in max_lengths.items()
    )


# The fields of an order file, in file order, with their maximum lengths.
ORDER_LINES = Table(
    "bronze.order_lines",
    _text_fields(
        payment_type=50,
        days_for_shipping_real=50,
        days_for_shipping_scheduled=50,
        benefit_per_order=100,
        sales_per_customer=100,
        delivery_status=100,
        late_delivery_risk=10,
        category_id=50,
        category_name=200,
        customer_city=200,
        customer_country=100,
        customer_email=200,
        customer_fname=200,
        customer_id=50,
        customer_lname=200,
        customer_password=200,
        customer_segment=100,
        customer_state=50,
        customer_street=300,
        customer_zipcode=50,
        department_id=50,
        department_name=200,
        latitude=50,
        longitude=50,
        market=100,
        order_city=200,
        order_country=100,
        order_customer_id=50,
        order_date=100,
        order_id=50,
        order_item_cardprod_id=50,
        discount_amount=100,
        discount_rate=100,
        order_item_id=50,
        item_price=100,
        profit_ratio=100,
        quantity=50,
        sales_amount=100,
        item_total=100,
        profit_per_order=100,
        order_region=200,
        order_state=200,
        order_status=100,
        order_zipcode=50,
        product_card_id=50,
        product_category_id=50,
        product_description=None,
        product_image=None,
        product_name=500,
        list_price=100,
        product_status=50,
        shipping_date=100,
        shipping_mode=100,
    ),
)

# The fields of an access-log file, in file order, with their maximum lengths.
ACCESS_LOGS = Table(
    "bronze.access_logs",
    _text_fields(
        product=500,
        category=300,
        event_date=100,
        event_month=20,
        event_hour=20,
        department=300,
        ip=100,
        url=None,
    ),
)

FIELD_DICTIONARY = Table(
    "etl.field_dictionary", _text_fields(field_name=400, field_description=1000)
)

# Schema for raw source files: one row per line, numbered from 1, without the line feed.
FILE_LINES = StructType(
    [
        StructField("file_name", TEXT),
        StructField("line_no", COUNT),
        StructField("line_bytes", BinaryType()),
    ]
)

REJECTED_LINES = Table(
    "etl.rejected_lines",
    (
        Field("source"),
        Field("file_name"),
        Field("line_no", COUNT),
        Field("reason"),
        Field("field_count", INT),
        Field("line_text"),
        Field("line_bytes", BinaryType()),
    ),
)

SOURCE_SPECS = Table(
    "etl.source_specs",
    (
        Field("source_name", max_length=400, required=True),
        Field("source_description", max_length=1000),
        Field("source_file_name", max_length=600, required=True),
        Field("source_folder", max_length=1000),
        Field("file_extension", max_length=10, required=True),
        Field("destination_schema", max_length=128, required=True),
        Field("destination_table", max_length=128, required=True),
        Field("field_terminator", max_length=10, required=True),
        Field("row_terminator", max_length=10, required=True),
        Field("first_row", INT, required=True, default=2),
        Field("text_qualifier", max_length=5),
        Field("file_encoding", max_length=50),
        Field("load_type", max_length=30, required=True, default="FULL"),
        Field("is_header_present", FLAG, required=True, default=True),
    ),
)

SOURCE_METADATA = Table(
    "etl.source_metadata",
    (
        Field("source_id", ID),
        *SOURCE_SPECS.fields,
        Field("is_active", FLAG, required=True, default=True),
        Field("created_date", TIME, required=True),
        Field("created_by", max_length=400, required=True),
        Field("row_count", COUNT),
    ),
    key="source_id",
)

DIM_DEPARTMENT = Table(
    "silver.dim_department",
    (
        Field("department_id", ID),
        Field("department_name", max_length=200),
        Field(LOAD_TIME, TIME),
    ),
    key="department_id",
)

DIM_CUSTOMER = Table(
    "silver.dim_customer",
    (
        Field("customer_id", ID),
        *_text_fields(
            first_name=200,
            last_name=200,
            customer_segment=100,
            customer_city=200,
            customer_state=50,
            customer_country=100,
            customer_zipcode=50,
        ),
        Field("latitude", COORDINATE),
        Field("longitude", COORDINATE),
        Field(LOAD_TIME, TIME),
    ),
    key="customer_id",
)

DIM_PRODUCT = Table(
    "silver.dim_product",
    (
        Field("product_key", ID),
        Field("product_card_id", ID),
        Field("product_name", max_length=500),
        Field("product_price", AMOUNT),
        Field("product_desc"),
        Field("category_id", ID),
        Field("category_name", max_length=200),
        Field("department_id", ID),
        Field("department_name", max_length=200),
        Field("is_in_catalog", FLAG, required=True, default=True),
        Field(LOAD_TIME, TIME),
    ),
    key="product_key",
)

DIM_DATE = Table(
    "silver.dim_date",
    (
        Field("date_key", INT),
        Field("full_date", DateType(), required=True),
        Field("year", SMALL),
        Field("quarter", SMALL),
        Field("month", SMALL),
        Field("month_name", max_length=20),
        Field("week_of_year", SMALL),
        Field("day_of_month", SMALL),
        Field("day_of_week", SMALL),
        Field("day_name", max_length=20),
        Field("is_weekend", FLAG),
    ),
    key="date_key",
)

FACT_SALES = Table(
    "silver.fact_sales",
    (
        Field("sales_id", ID),
        Field("order_id", ID),
        Field("order_item_id", ID),
        Field("customer_id", ID),
        Field("product_key", ID),
        Field("order_date_key", INT),
        Field("shipping_date_key", INT),
        Field("days_for_shipping_real", INT),
        Field("days_for_shipping_scheduled", INT),
        Field("late_delivery_risk", FLAG),
        *_text_fields(
            delivery_status=100,
            order_status=100,
            shipping_mode=100,
            market=100,
            order_region=200,
            order_state=200,
            order_city=200,
            order_country=100,
            order_zipcode=50,
        ),
        Field("benefit_per_order", AMOUNT),
        Field("sales_per_customer", AMOUNT),
        Field("product_price", AMOUNT),
        Field("quantity", INT),
        Field("discount_amount", AMOUNT),
        Field("discount_rate", RATE),
        Field("sales_amount", AMOUNT),
        Field("item_total", AMOUNT),
        Field("profit_per_order", AMOUNT),
        Field("profit_ratio", RATE),
        Field(LOAD_TIME, TIME),
    ),
    key="sales_id",
)

FACT_ACCESS_LOG = Table(
    "silver.fact_access_log",
    (
        Field("log_id", ID),
        Field("product_key", ID),
        Field("event_timestamp", TIME),
        Field("date_key", INT),
        Field("event_hour", SMALL),
        Field("ip", max_length=100),
        Field("url"),
        Field(LOAD_TIME, TIME),
    ),
    key="log_id",
)

SILVER_TABLES = (
    DIM_DEPARTMENT,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_DATE,
    FACT_SALES,
    FACT_ACCESS_LOG,
)

# The documented values of each categorical column.
EXPECTED_VALUES = {
    "customer_country": ("EE.UU.", "Puerto Rico"),
    "customer_segment": ("Consumer", "Corporate", "Home Office"),
    "market": ("Africa", "Europe", "LATAM", "Pacific Asia", "USCA"),
    "shipping_mode": ("Standard Class", "First Class", "Second Class", "Same Day"),
    "delivery_status": (
        "Advance shipping",
        "Late delivery",
        "Shipping canceled",
        "Shipping on time",
    ),
    "order_status": (
        "COMPLETE",
        "PENDING",
        "CLOSED",
        "PENDING_PAYMENT",
        "CANCELED",
        "PROCESSING",
        "SUSPECTED_FRAUD",
        "ON_HOLD",
        "PAYMENT_REVIEW",
    ),
}
