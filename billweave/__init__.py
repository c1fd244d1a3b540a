"""billweave: cloud billing analytics on Spark.

Raw usage reports become clean line items, monthly rollups, account-named
rollups and invoice lines (charges, SPP discount, credits, tax, total) per
account and product, with spend reports, data-quality checks, reconciliation
against approved figures and incremental stored runs.
"""

__version__ = "0.1.0"
