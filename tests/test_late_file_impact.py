"""Late-file impact against invoice totals computed by DuckDB on filtered copies of the raw tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

from billweave.operators.invoices import INVOICE_LINES_SQL
from billweave.plans import jobs
from billweave.plans.incremental import FILES_CTE

from sqlcheck import TABLES

STAGED_NAME_FILTER = f"""
WITH {FILES_CTE}
SELECT r.* FROM {{table}} r
JOIN files f ON f.tenant = r.tenant AND f.source_file = r.source_file
WHERE EXISTS (SELECT 1 FROM staged_files s WHERE s.tenant = f.tenant AND s.output_name = f.output_name)
"""


def totals(folder: str, staged_only: bool) -> dict:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW raw_{t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
        if t not in ("cur_lines", "cur_lines_legacy"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM raw_{t}")
    for t in ("cur_lines", "cur_lines_legacy"):
        if staged_only:
            # The file list is built from both raw tables, so both are bound before filtering.
            inner = STAGED_NAME_FILTER.replace("FROM cur_lines\n", "FROM raw_cur_lines\n").replace(
                "FROM cur_lines_legacy)", "FROM raw_cur_lines_legacy)"
            )
            con.execute(f"CREATE VIEW {t} AS {inner.format(table='raw_' + t)}")
        else:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM raw_{t}")
    rows = con.sql(f"SELECT tenant, period, sum(total) FROM ({INVOICE_LINES_SQL}) GROUP BY ALL").fetchall()
    return {(r[0], r[1]): Decimal(r[2]) for r in rows}


def test_totals_match_invoices_of_staged_and_of_all_files(spark, sf001):
    impact = {(r["tenant"], r["period"]): r for r in jobs.late_file_impact(spark, sf001).collect()}
    assert impact
    every = totals(sf001, staged_only=False)
    staged = totals(sf001, staged_only=True)
    for key, row in impact.items():
        assert row["total_all"] == every.get(key, Decimal(0))
        assert row["total_staged"] == staged.get(key, Decimal(0))
        assert row["difference"] == row["total_all"] - row["total_staged"]
        assert row["late_files"] + row["restated_files"] >= 1
