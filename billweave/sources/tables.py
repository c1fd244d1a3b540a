"""Small stored tables: approved invoice lines, headed text tables and the account list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.functions import period_from_staged_name
from billweave.schema import KEPT_COLUMNS, LINE_ITEM_TYPES, MONEY

APPROVED_COLUMNS = [
    "bill_invoice_id",
    "bill_payer_account_id",
    "bill_billing_period_start_date",
    "bill_billing_period_end_date",
    "line_item_usage_account_id",
    "usage_account_name",
    "product_product_name",
    "charges",
    "discount_spp",
    "credits",
    "tax",
    "total",
]
APPROVED_ID_COLUMNS = ["bill_invoice_id", "bill_payer_account_id", "line_item_usage_account_id"]
APPROVED_DATE_COLUMNS = ["bill_billing_period_start_date", "bill_billing_period_end_date"]
APPROVED_MONEY_COLUMNS = ["charges", "discount_spp", "credits", "tax", "total"]


def load_approved_lines(approved: DataFrame) -> DataFrame:
    """Approved invoice lines typed: ids as text, dates as timestamps, amounts as money.

    Ids keep their leading zeros; an empty account name becomes null. Amounts
    are rounded to money's 10 places from their stored value.
    """
    cols = []
    for c in APPROVED_COLUMNS:
        if c in APPROVED_ID_COLUMNS or c == "product_product_name":
            cols.append(F.col(c).cast("string").alias(c))
        elif c == "usage_account_name":
            cols.append(F.when(F.col(c) != "", F.col(c)).alias(c))
        elif c in APPROVED_DATE_COLUMNS:
            cols.append(F.col(c).cast(T.TimestampType()).alias(c))
        else:
            cols.append(F.col(c).cast(MONEY).alias(c))
    return approved.select(*cols)


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed text table read with a declared schema.

    Columns are checked against the header by name, so a reordered file is an
    error rather than silently swapped values.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .csv(path)
    )


def read_typed_csv(spark: SparkSession, path: str, types: dict[str, T.DataType]) -> DataFrame:
    """A headed text table read as text, then cast by column name."""
    text = spark.read.option("header", True).option("escape", '"').csv(path)
    return text.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in text.columns]
    )


def _text_writer(rows: DataFrame, mode: str):
    # Spark trims spaces around values when writing text tables unless told
    # not to; names such as a product with a trailing space must survive.
    return (
        rows.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_headed_csv(rows: DataFrame, path: str) -> None:
    """Replace a headed text table, with no index column; values are written untrimmed."""
    _text_writer(rows, "overwrite").csv(path)


def append_headed_csv(rows: DataFrame, path: str) -> None:
    """Append rows to a headed text table (a folder; each part file has a header)."""
    _text_writer(rows, "append").csv(path)


def read_account_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Account pairs of a headed text table as text; an empty value and a missing one stay apart."""
    return (
        spark.read.schema("account_id string, name string")
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        # Missing values are blank and empty ones quoted; no text equals this mark.
        .option("nullValue", "\0")
        .csv(path)
    )


ACCOUNT_LIST_SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("name", T.StringType())]
)


def append_account_list(rows: DataFrame, path: str) -> None:
    """Append typed account rows to a stored account list (Parquet), without checking for repeats."""
    rows.select("account_id", "name").write.mode("append").parquet(path)


# Equivalent SQL (DuckDB dialect) over `approved_invoice_lines`.
LOAD_APPROVED_LINES_SQL = """
SELECT bill_invoice_id, bill_payer_account_id, bill_billing_period_start_date, bill_billing_period_end_date,
       line_item_usage_account_id, CASE WHEN usage_account_name = '' THEN NULL ELSE usage_account_name END
       AS usage_account_name, product_product_name,
       CAST(charges AS DECIMAL(28,10)) AS charges, CAST(discount_spp AS DECIMAL(28,10)) AS discount_spp,
       CAST(credits AS DECIMAL(28,10)) AS credits, CAST(tax AS DECIMAL(28,10)) AS tax,
       CAST(total AS DECIMAL(28,10)) AS total
FROM approved_invoice_lines"""


def read_staged_csv(spark: SparkSession, folder: str, tenant: str) -> DataFrame:
    """Staged line items kept as headed text files named 'yyyy_MM_<report>-NNNNN.csv'.

    Reads the files with the kept columns as declared types (account ids stay
    text with their leading zeros), checks the header by name, and takes the
    month from each file's name; a name that does not fit fails the read.
    Empty text and NA-like tokens in key columns are handled later, by the
    rollup's missing-key rule, as for any line items.
    """
    schema = T.StructType([T.StructField(c, LINE_ITEM_TYPES[c]) for c in KEPT_COLUMNS])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    name = F.col("_metadata.file_name")
    return rows.select(
        F.lit(tenant).alias("tenant"),
        name.alias("source_file"),
        period_from_staged_name(name).alias("period"),
        *KEPT_COLUMNS,
    )
