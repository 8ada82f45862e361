"""Table schemas and the lookup constants of the expense-bill warehouse.

Every table the jobs read or write is declared here once, so that staged
Parquet, warehouse appends and catalog tables all share one column order and
one set of types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the application's bill table, in source order.
BILL_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("store_id", LongType()),
        StructField("bill_path", StringType()),
        StructField("type", LongType()),
        StructField("date", StringType()),
        StructField("issuer", StringType()),
        StructField("items", StringType()),
        StructField("price", DoubleType()),
        StructField("discount_price", DoubleType()),
        StructField("service_price", DoubleType()),
        StructField("transport_price", DoubleType()),
        StructField("vat_price", DoubleType()),
        StructField("total_price", DoubleType()),
        StructField("is_analyzed", LongType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("deleted_at", TimestampType()),
    ]
)
BILL_COLUMNS = [f.name for f in BILL_SCHEMA.fields]

# The raw extract of one run: the bill columns plus the time of the extract.
RAW_SCHEMA = StructType(BILL_SCHEMA.fields + [StructField("extract_timestamp", TimestampType())])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The kept archive of raw extracts adds the id of the run that wrote each row.
ARCHIVE_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("run_id", StringType())])
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]

# One warehouse row per bill line.
LINE_SCHEMA = StructType(
    [
        StructField("bill_id", LongType()),
        StructField("store_id", LongType()),
        StructField("date", DateType()),
        StructField("issuer", StringType()),
        StructField("name", StringType()),
        StructField("amount", DoubleType()),
        StructField("unit", StringType()),
        StructField("price", DoubleType()),
        StructField("total", DoubleType()),
        StructField("type", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("extract_timestamp", TimestampType()),
        StructField("transform_timestamp", TimestampType()),
    ]
)
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

# Lines in a lake folder partitioned by receipt month.
MONTH_LINE_SCHEMA = StructType(LINE_SCHEMA.fields + [StructField("month", DateType())])

# Bills set aside because they cannot load cleanly, with the first failing check.
QUARANTINE_SCHEMA = StructType([StructField("id", LongType()), StructField("reason", StringType())])

# The second job keeps the receipt day as repaired text rather than a date.
TEXT_DATE_LINE_SCHEMA = StructType(
    [StructField("date", StringType()) if f.name == "date" else f for f in LINE_SCHEMA.fields]
)

# Spend columns of the daily table, in warehouse order. "invesment" is the
# warehouse's own spelling of the column; no label maps to it.
OUTCOME_COLUMNS = [
    "inventory",
    "material",
    "invesment",
    "equipment",
    "operation",
    "rent",
    "employee",
    "utilities",
    "personal",
    "none",
]

DAILY_SCHEMA = StructType(
    [StructField("store_id", LongType()), StructField("date", DateType())]
    + [StructField(c, DoubleType()) for c in OUTCOME_COLUMNS]
    + [StructField("total", DoubleType()), StructField("process_timestamp", TimestampType())]
)
DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]

# Item objects are read with every field as text, so that quoted numbers and
# junk survive parsing and can be judged field by field.
ITEM_FIELDS = ["name", "amount", "unit", "price", "total", "type"]
ITEMS_JSON_SCHEMA = ArrayType(StructType([StructField(n, StringType()) for n in ITEM_FIELDS]))

# Thai item-type labels and the spend category each one stands for. Matching is
# on the whole label; anything else is "none".
CATEGORY_OF_LABEL = {
    "วัตถุดิบ": "inventory",
    "วัตถุดิบทางตรง": "inventory",
    "วัตถุดิบทางอ้อม": "inventory",
    "ทางตรง": "inventory",
    "ทางอ้อม": "inventory",
    "อุปกรณ์": "equipment",
    "อุปกรณ์ใช้งาน": "equipment",
    "วัสดุ": "material",
    "วัสดุใช้งาน": "material",
    "สาธารณูปโภค": "utilities",
    "บริหาร": "operation",
    "ส่วนตัว": "personal",
    "ค่าเช่า": "rent",
    "ค่าตอบแทนพนักงาน": "employee",
}

# The eight categories a label can map to (the spend columns minus the two
# that no label reaches).
LABELLED_CATEGORIES = [
    "inventory",
    "equipment",
    "material",
    "utilities",
    "operation",
    "personal",
    "rent",
    "employee",
]

# Full Thai month names and their month numbers. July is accepted in both the
# standard spelling and the variant typed with U+0E0F.
THAI_MONTHS = {
    "มกราคม": 1,
    "กุมภาพันธ์": 2,
    "มีนาคม": 3,
    "เมษายน": 4,
    "พฤษภาคม": 5,
    "มิถุนายน": 6,
    "กรกฎาคม": 7,
    "กรกฏาคม": 7,
    "สิงหาคม": 8,
    "กันยายน": 9,
    "ตุลาคม": 10,
    "พฤศจิกายน": 11,
    "ธันวาคม": 12,
}

# Buddhist-era years are Gregorian years plus this offset.
BUDDHIST_ERA_OFFSET = 543
# Four-digit years from this value up are read as Buddhist era.
BUDDHIST_ERA_FROM = 2400


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.

    A column the frame lacks becomes a typed NULL, which is how files written
    before a column existed read back.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)
