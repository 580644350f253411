"""Column lists and schemas of every relation, in published column order."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The nine data columns of a landing CSV file, in file order (also its header).
CSV_COLUMNS: tuple[str, ...] = (
    "date_text",
    "salesperson",
    "customer_name",
    "car_make",
    "car_model",
    "car_year",
    "sale_price",
    "commission_rate",
    "commission_earned",
)
# Lineage columns that the landing step adds to every row.
LINEAGE_COLUMNS: tuple[str, ...] = ("file_name", "load_time")
RAW_COLUMNS: tuple[str, ...] = CSV_COLUMNS + LINEAGE_COLUMNS

CSV_SCHEMA = StructType([StructField(c, StringType(), True) for c in CSV_COLUMNS])
RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

PRICE = DecimalType(12, 2)
RATE = DecimalType(10, 5)
COMMISSION = DecimalType(10, 2)
PRICE_SUM = DecimalType(22, 2)
COMMISSION_SUM = DecimalType(20, 2)

STAGED_SCHEMA = StructType(
    [
        StructField("sale_date", DateType()),
        StructField("sales_person", StringType()),
        StructField("customer_name", StringType()),
        StructField("car_make", StringType()),
        StructField("car_model", StringType()),
        StructField("car_year", IntegerType()),
        StructField("sale_price", PRICE),
        StructField("comm_rate", RATE),
        StructField("comm_earned", COMMISSION),
        StructField("loaded_at", TimestampNTZType()),
        StructField("source_file", StringType()),
    ]
)
KEY_COLUMNS: tuple[str, ...] = ("sale_id", "sales_person_id", "car_id")
KEYED_SCHEMA = StructType(list(STAGED_SCHEMA.fields) + [StructField(k, StringType()) for k in KEY_COLUMNS])

FACT_COLUMNS: tuple[str, ...] = (
    "sale_id",
    "sales_person_id",
    "car_id",
    "sale_date",
    "customer_name",
    "sale_price",
    "comm_rate",
    "comm_earned",
    "loaded_at",
)
FACT_SCHEMA = StructType([KEYED_SCHEMA[c] for c in FACT_COLUMNS])

CAR_DIM_COLUMNS: tuple[str, ...] = ("car_id", "car_make", "car_model", "car_year")
CAR_DIM_SCHEMA = StructType([KEYED_SCHEMA[c] for c in CAR_DIM_COLUMNS])
SELLER_DIM_COLUMNS: tuple[str, ...] = ("sales_person_id", "sales_person")
SELLER_DIM_SCHEMA = StructType([KEYED_SCHEMA[c] for c in SELLER_DIM_COLUMNS])

WIDE_COLUMNS: tuple[str, ...] = (
    "sale_id",
    "sale_date",
    "customer_name",
    "comm_rate",
    "comm_earned",
    "sale_price",
    "car_make",
    "car_model",
    "car_year",
    "sales_person_name",
    "loaded_at",
)
WIDE_SCHEMA = StructType(
    [KEYED_SCHEMA[c] for c in WIDE_COLUMNS if c != "sales_person_name"][:9]
    + [StructField("sales_person_name", StringType()), KEYED_SCHEMA["loaded_at"]]
)

# Make spellings that the car dimension accepts without a warning (exact, case-sensitive).
ACCEPTED_MAKES: tuple[str, ...] = (
    "Toyota",
    "Honda",
    "Ford",
    "Chevrolet",
    "Nissan",
    "BMW",
    "Mercedes-Benz",
    "Audi",
    "Volkswagen",
)

# Published table names of the marts.
FACT_TABLE = "fct_car_sales"
CAR_DIM_TABLE = "dim_cars"
SELLER_DIM_TABLE = "dim_salespeople"
WIDE_TABLE = "obt_car_sales"
RAW_TABLE = "car_sales"
STAGED_VIEW = "stg_car_sales"
KEYED_VIEW = "int_sales_prep"
