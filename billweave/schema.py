"""Column lists, key lists, stage types and options shared by every job.

Raw usage reports are wide (hundreds of columns) and drift over time. The
engine keeps a fixed list of columns, conforms every layout to it once at
ingest, and from then on works on typed, narrow tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Money is summed as a decimal so that totals do not depend on the order in
# which partitions are added up.
MONEY = T.DecimalType(28, 10)

# Width account ids are padded to with leading zeros.
ACCOUNT_ID_WIDTH = 12

# The columns kept from a raw usage report, in output order.
KEPT_COLUMNS = [
    "identity_line_item_id",
    "bill_invoice_id",
    "bill_billing_entity",
    "bill_invoicing_entity",
    "line_item_legal_entity",
    "bill_payer_account_id",
    "line_item_usage_account_id",
    "line_item_line_item_type",
    "bill_billing_period_start_date",
    "bill_billing_period_end_date",
    "line_item_usage_start_date",
    "line_item_usage_end_date",
    "line_item_usage_amount",
    "line_item_product_code",
    "product_product_name",
    "line_item_usage_type",
    "line_item_operation",
    "product_from_location_type",
    "product_from_region_code",
    "line_item_tax_type",
    "line_item_currency_code",
    "line_item_unblended_cost",
    "discount_spp_discount",
    "discount_total_discount",
]

COST = "line_item_unblended_cost"
SPP = "discount_spp_discount"
TOTAL_DISCOUNT = "discount_total_discount"
ITEM_TYPE = "line_item_line_item_type"
PAYER_ID = "bill_payer_account_id"
USAGE_ID = "line_item_usage_account_id"

MONEY_COLUMNS = [COST, SPP, TOTAL_DISCOUNT]
DISCOUNT_COLUMNS = [SPP, TOTAL_DISCOUNT]
DATE_COLUMNS = [
    "bill_billing_period_start_date",
    "bill_billing_period_end_date",
    "line_item_usage_start_date",
    "line_item_usage_end_date",
]
# A layout without these cannot be conformed: no default could stand in.
REQUIRED_COLUMNS = [COST, *DATE_COLUMNS]
ACCOUNT_ID_COLUMNS = [c for c in KEPT_COLUMNS if "account_id" in c]

# Columns that carry where a row came from. Every stored stage keeps them.
TENANT = "tenant"
SOURCE_FILE = "source_file"
PERIOD = "period"
FILE_MODIFIED_AT = "file_modified_at"

# Types of the kept columns after ingest.
LINE_ITEM_TYPES: dict[str, T.DataType] = {
    c: T.StringType() for c in KEPT_COLUMNS
}
LINE_ITEM_TYPES.update({c: T.TimestampType() for c in DATE_COLUMNS})
LINE_ITEM_TYPES["line_item_usage_amount"] = T.DoubleType()
LINE_ITEM_TYPES.update({c: MONEY for c in MONEY_COLUMNS})

LINE_ITEM_COLUMNS = [TENANT, SOURCE_FILE, PERIOD, *KEPT_COLUMNS]

# The column of the tag that names the team a resource belongs to; kept only where asked for.
TEAM_TAG = "resource_tags_user_team"

# The keys of the monthly rollup: a plain GROUP BY, not SQL ROLLUP.
ROLLUP_KEYS = [
    "bill_invoice_id",
    "bill_billing_period_start_date",
    "bill_billing_period_end_date",
    "bill_billing_entity",
    "bill_invoicing_entity",
    "bill_payer_account_id",
    "line_item_usage_account_id",
    "line_item_line_item_type",
    "line_item_usage_start_date",
    "line_item_usage_end_date",
    "product_product_name",
    "line_item_currency_code",
]
ROLLUP_TEXT_KEYS = [k for k in ROLLUP_KEYS if k not in DATE_COLUMNS]

# One invoice line per value of these keys (within a tenant and month).
INVOICE_KEYS = [
    "bill_invoice_id",
    "bill_payer_account_id",
    "bill_billing_period_start_date",
    "bill_billing_period_end_date",
    "line_item_usage_account_id",
    "usage_account_name",
    "product_product_name",
]

# Item types that get a cost column in the pivot.
ITEM_TYPES = ["Credit", "Fee", "Refund", "Tax", "Usage"]

# Whole text values that a text table round trip turns into missing values.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"]

# Text written for a kept column that a report layout does not have.
MISSING_TEXT = "missing"

INVOICE_MEASURES = ["charges", "discount_spp", "credits", "tax", "total"]

# Raw report columns of the current layout, in table order, with their types.
RAW_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("identity_line_item_id", T.StringType()),
        T.StructField("identity_time_interval", T.StringType()),
        T.StructField("bill_invoice_id", T.StringType()),
        T.StructField("bill_billing_entity", T.StringType()),
        T.StructField("bill_invoicing_entity", T.StringType()),
        T.StructField("line_item_legal_entity", T.StringType()),
        T.StructField("bill_payer_account_id", T.StringType()),
        T.StructField("line_item_usage_account_id", T.StringType()),
        T.StructField("line_item_line_item_type", T.StringType()),
        T.StructField("bill_billing_period_start_date", T.TimestampType()),
        T.StructField("bill_billing_period_end_date", T.TimestampType()),
        T.StructField("line_item_usage_start_date", T.TimestampType()),
        T.StructField("line_item_usage_end_date", T.TimestampType()),
        T.StructField("line_item_usage_amount", T.DoubleType()),
        T.StructField("line_item_product_code", T.StringType()),
        T.StructField("product_product_name", T.StringType()),
        T.StructField("line_item_usage_type", T.StringType()),
        T.StructField("line_item_operation", T.StringType()),
        T.StructField("line_item_line_item_description", T.StringType()),
        T.StructField("line_item_resource_id", T.StringType()),
        T.StructField("product_instance_type", T.StringType()),
        T.StructField("pricing_unit", T.StringType()),
        T.StructField("product_from_location_type", T.StringType()),
        T.StructField("product_from_region_code", T.StringType()),
        T.StructField("line_item_tax_type", T.StringType()),
        T.StructField("line_item_currency_code", T.StringType()),
        T.StructField("line_item_unblended_cost", T.DoubleType()),
        T.StructField("line_item_blended_cost", T.DoubleType()),
        T.StructField("discount_spp_discount", T.DoubleType()),
        T.StructField("discount_total_discount", T.DoubleType()),
        T.StructField("resource_tags_user_team", T.StringType()),
    ]
)



def kept_type(column: str) -> T.DataType:
    """The type of a kept column after ingest; a further kept column has its report type, or text."""
    if column in LINE_ITEM_TYPES:
        return LINE_ITEM_TYPES[column]
    return RAW_REPORT_SCHEMA[column].dataType if column in RAW_REPORT_SCHEMA.fieldNames() else T.StringType()


# Columns every stored raw row carries besides the report's own.
RAW_PATH_FIELDS = [
    T.StructField(TENANT, T.StringType()),
    T.StructField(SOURCE_FILE, T.StringType()),
    T.StructField(FILE_MODIFIED_AT, T.TimestampType()),
]

# The old report layout: four columns fewer, account ids as 64-bit integers.
LEGACY_ABSENT_COLUMNS = [
    "bill_invoicing_entity",
    "product_from_region_code",
    "discount_spp_discount",
    "discount_total_discount",
]
LEGACY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.LongType()) if f.name in ACCOUNT_ID_COLUMNS else f
        for f in RAW_REPORT_SCHEMA.fields
        if f.name not in LEGACY_ABSENT_COLUMNS
    ]
)

# Stored raw tables: the report columns of a layout followed by the path columns.
CURRENT_TABLE_SCHEMA = T.StructType([*RAW_REPORT_SCHEMA.fields, *RAW_PATH_FIELDS])
LEGACY_TABLE_SCHEMA = T.StructType([*LEGACY_REPORT_SCHEMA.fields, *RAW_PATH_FIELDS])


@dataclass(frozen=True)
class InvoiceOptions:
    """Choices that change invoice amounts.

    discount: "sum_distinct" adds the distinct per-item-type SPP subtotals, so
        two item types with equal subtotals count once (the established rule);
        "sum" adds every row.
    null_keys: "drop" leaves out rows with a missing key, so an unnamed usage
        account never reaches an invoice; "keep" keeps them as their own lines,
        from the rollup on. A stored rollup keeps the choice it was made with
        until its month is refreshed.
    keys: the columns that identify an invoice line within a tenant and month.
    """

    discount: str = "sum_distinct"
    null_keys: str = "drop"
    keys: tuple[str, ...] = field(default=tuple(INVOICE_KEYS))
    item_types: tuple[str, ...] = field(default=tuple(ITEM_TYPES))
