"""Table operators: ingest, accounts, rollup, invoices, reports and quality checks."""
