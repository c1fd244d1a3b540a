"""Accounts: the id-to-name dimension, where it comes from, and attaching names.

The dimension is small (one row per account and name), so it is checked and
counted eagerly and joined by broadcast behind that count. Facts are never
shuffled for enrichment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions import null_if_token, pad_account_id
from billweave.functions.sql import pad_account_id_sql
from billweave.operators import rollup as rollup_sql
from billweave.schema import PAYER_ID, USAGE_ID
from billweave.session import BROADCAST_MAX_ROWS


class AccountNameConflict(ValueError):
    """The dimension maps one account id to more than one name."""


def prepare_accounts(account_list: DataFrame) -> DataFrame:
    """Account list to dimension: ids padded to 12 characters, exact repeats removed.

    Padding happens before deduplication; an empty name becomes null. A null id
    fails the job when the result is computed.
    """
    account_id = (
        "CASE WHEN account_id IS NULL THEN raise_error('account list holds a null account id') "
        f"ELSE {pad_account_id_sql('account_id')} END"
    )
    return account_list.selectExpr(f"{account_id} AS account_id", "CASE WHEN name <> '' THEN name END AS name").distinct()


def account_name_conflicts(dimension: DataFrame) -> DataFrame:
    """Account ids with more than one (distinct) name; null counts as one name."""
    return (
        dimension.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("names"))
        .where(F.col("names") > 1)
        .select("account_id", F.col("names").cast("long"))
    )


def check_dimension(dimension: DataFrame) -> int:
    """Row count of the dimension; raises if any id has two names.

    One small aggregation gives both the conflict list and the size that decides
    whether the dimension may be broadcast.
    """
    stats = (
        dimension.groupBy("account_id")
        .agg(F.expr("count(1) AS n"))
        .agg(
            F.expr("coalesce(sum(n), 0) AS rows"),
            F.expr("count_if(n > 1) AS conflicts"),
            F.expr("min(CASE WHEN n > 1 THEN account_id END) AS example"),
        )
        .first()
    )
    if stats["conflicts"]:
        raise AccountNameConflict(
            f"{stats['conflicts']} account id(s) carry more than one name, e.g. {stats['example']}"
        )
    return int(stats["rows"])


def enrich_accounts(rollup: DataFrame, dimension: DataFrame, dimension_rows: int | None = None) -> DataFrame:
    """Attach payer and usage account names to every rollup row, row count unchanged.

    Adds account_id and payer_account_name (matched on the payer id), then
    account_id_usage and usage_account_name (matched on the usage id). Ids
    match as exact text. Fails first if the dimension is not one name per id;
    a caller that already ran `check_dimension` passes its row count instead.
    """
    rows = check_dimension(dimension) if dimension_rows is None else dimension_rows
    payer = dimension.selectExpr("account_id AS _payer_key", "account_id", "name AS payer_account_name")
    usage = dimension.selectExpr(
        "account_id AS _usage_key", "account_id AS account_id_usage", "name AS usage_account_name"
    )
    if rows <= BROADCAST_MAX_ROWS:
        payer, usage = F.broadcast(payer), F.broadcast(usage)
    out = rollup.join(payer, rollup[PAYER_ID] == payer["_payer_key"], "left")
    out = out.join(usage, out[USAGE_ID] == usage["_usage_key"], "left")
    return out.drop("_payer_key", "_usage_key")


def extract_accounts(export: DataFrame) -> DataFrame:
    """Account list from a billing export: payer pairs and complete linked pairs, distinct.

    Payer pairs are kept even with a null side; linked pairs need both id and
    name. Values compare exactly as stored, so an unpadded id is another id.
    """
    payer = export.select(F.col("payer_account_id").alias("account_id"), F.col("payer_account_name").alias("name"))
    linked = export.where(
        F.col("linked_account_id").isNotNull() & F.col("linked_account_name").isNotNull()
    ).select(F.col("linked_account_id").alias("account_id"), F.col("linked_account_name").alias("name"))
    return payer.unionByName(linked).distinct()


def accounts_for_append(extracted: DataFrame) -> DataFrame:
    """Extracted pairs typed as the account list: ids as 64-bit integers.

    An id that is not all digits fails the job.
    """
    raw_id = F.col("account_id")
    wrong = F.raise_error(F.concat(F.lit("account id is not all digits: "), raw_id)).cast("boolean")
    # The check stands in a filter, which runs even where the id isn't asked for.
    checked = extracted.where(F.when(raw_id.isNull() | raw_id.rlike(r"\A[0-9]+\z"), True).otherwise(wrong))
    return checked.select(raw_id.cast("long").alias("account_id"), F.col("name"))


def append_accounts(account_list: DataFrame, extracted: DataFrame) -> DataFrame:
    """The account list after appending extracted pairs, repeats kept."""
    return account_list.select("account_id", "name").unionByName(accounts_for_append(extracted))


def export_account_renames(export: DataFrame) -> DataFrame:
    """Linked accounts that appear under more than one name in the billing export.

    Ids are compared after padding to 12 characters. The name list of one id is
    built from its distinct names only, after a distinct on (id, name).
    """
    pairs = export.where(
        F.col("linked_account_id").isNotNull() & F.col("linked_account_name").isNotNull()
    ).select(
        pad_account_id(F.col("linked_account_id")).alias("linked_account_id"),
        F.col("linked_account_name").alias("name"),
        F.col("billing_period_start"),
    )
    per_name = pairs.groupBy("linked_account_id", "name").agg(
        F.min("billing_period_start").alias("first_period"),
        F.max("billing_period_start").alias("last_period"),
    )
    return (
        per_name.groupBy("linked_account_id")
        .agg(
            F.count(F.lit(1)).alias("_names"),
            F.array_sort(F.collect_list("name")).alias("names"),
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
        )
        .where(F.col("_names") > 1)
        .drop("_names")
    )


def complete_account_list(reports: DataFrame, account_list: DataFrame, export: DataFrame) -> DataFrame:
    """One row per account known anywhere, with at most one name, so that enrichment accepts it.

    `reports` are raw report rows with payer and usage account ids. The kept list's name
    holds where it is the only one (source 'list'). Otherwise the billing export's latest
    name counts ('export'), then the first of the kept list's names in order ('conflict').
    An account without any name stays, with a null name ('none'). Null and empty ids are
    left out; null, empty and NA-like names don't count.
    """

    def known(rows: DataFrame, account: Column, listed: Column, exported: Column, since: Column) -> DataFrame:
        found = rows.select(
            account.cast("string").alias("account_id"),
            null_if_token(listed).alias("listed"),
            null_if_token(exported).alias("exported"),
            since.cast("timestamp").alias("since"),
        )
        return found.where("account_id <> ''").withColumn("account_id", pad_account_id(F.col("account_id"))).distinct()

    nothing, start = F.lit(None).cast("string"), F.col("billing_period_start")
    ids = reports.select(F.explode(F.array(F.col(PAYER_ID), F.col(USAGE_ID))).alias("id"))
    rows = (
        known(ids, F.col("id"), nothing, nothing, nothing)
        .unionByName(known(account_list, F.col("account_id"), F.col("name"), nothing, nothing))
        .unionByName(known(export, F.col("payer_account_id"), nothing, F.col("payer_account_name"), start))
        .unionByName(known(export, F.col("linked_account_id"), nothing, F.col("linked_account_name"), start))
    )
    latest_first = F.struct((-F.unix_micros("since")).alias("age"), F.col("exported").alias("name"))
    names = rows.groupBy("account_id").agg(
        F.min("listed").alias("first"), F.max("listed").alias("last"), F.min(F.when(F.col("exported").isNotNull(), latest_first)).alias("export")
    )
    return names.selectExpr(
        "account_id",
        "CASE WHEN first = last THEN first ELSE coalesce(export.name, first) END AS name",
        "CASE WHEN first = last THEN 'list' WHEN export IS NOT NULL THEN 'export' "
        "WHEN first IS NOT NULL THEN 'conflict' ELSE 'none' END AS source",
    )


# Equivalent SQL (DuckDB dialect) over `account_list` and `billing_export`; the
# enriched rollup builds on the rollup's common table expression.
_PAD_SQL = "lpad({c}, CAST(greatest(12, length({c})) AS INTEGER), '0')"

DIMENSION_CTE = f"""dimension AS (
    SELECT DISTINCT {_PAD_SQL.format(c="CAST(account_id AS VARCHAR)")} AS account_id,
           CASE WHEN name = '' THEN NULL ELSE name END AS name
    FROM account_list
)"""

PREPARE_ACCOUNTS_SQL = f"WITH {DIMENSION_CTE}\nSELECT * FROM dimension"

ACCOUNT_NAME_CONFLICTS_SQL = f"""WITH {DIMENSION_CTE}
SELECT account_id, count(*) AS names FROM dimension GROUP BY account_id HAVING count(*) > 1"""

ENRICHED_CTE = f"""{rollup_sql.ROLLUP_CTE},
{DIMENSION_CTE},
enriched AS (
    SELECT r.*, p.account_id AS account_id, p.name AS payer_account_name,
           u.account_id AS account_id_usage, u.name AS usage_account_name
    FROM monthly_rollup r
    LEFT JOIN dimension p ON r.bill_payer_account_id = p.account_id
    LEFT JOIN dimension u ON r.line_item_usage_account_id = u.account_id
)"""

ENRICH_ACCOUNTS_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM enriched"

EXTRACT_ACCOUNTS_CTE = """extracted AS (
    SELECT payer_account_id AS account_id, payer_account_name AS name FROM billing_export
    UNION
    SELECT linked_account_id, linked_account_name FROM billing_export
    WHERE linked_account_id IS NOT NULL AND linked_account_name IS NOT NULL
)"""

EXTRACT_ACCOUNTS_SQL = f"WITH {EXTRACT_ACCOUNTS_CTE}\nSELECT * FROM extracted"

APPEND_ACCOUNTS_SQL = f"""WITH {EXTRACT_ACCOUNTS_CTE}
SELECT account_id, name FROM account_list
UNION ALL
SELECT CAST(account_id AS BIGINT), name FROM extracted"""

EXPORT_ACCOUNT_RENAMES_SQL = f"""
WITH pairs AS (
    SELECT {_PAD_SQL.format(c="linked_account_id")} AS linked_account_id, linked_account_name AS name,
           billing_period_start
    FROM billing_export
    WHERE linked_account_id IS NOT NULL AND linked_account_name IS NOT NULL
)
SELECT linked_account_id, list_sort(list(DISTINCT name)) AS names,
       min(billing_period_start) AS first_period, max(billing_period_start) AS last_period
FROM pairs GROUP BY linked_account_id HAVING count(DISTINCT name) > 1"""

COMPLETE_ACCOUNT_LIST_SQL = f"""
WITH known AS (
    SELECT CAST(account_id AS VARCHAR) AS id, {rollup_sql.null_token_sql("name")} AS listed, NULL AS exported, NULL AS since FROM account_list
    UNION ALL SELECT payer_account_id, NULL, {rollup_sql.null_token_sql("payer_account_name")}, billing_period_start FROM billing_export
    UNION ALL SELECT linked_account_id, NULL, {rollup_sql.null_token_sql("linked_account_name")}, billing_period_start FROM billing_export
    UNION ALL SELECT bill_payer_account_id, NULL, NULL, NULL FROM cur_lines
    UNION ALL SELECT line_item_usage_account_id, NULL, NULL, NULL FROM cur_lines
    UNION ALL SELECT CAST(bill_payer_account_id AS VARCHAR), NULL, NULL, NULL FROM cur_lines_legacy
    UNION ALL SELECT CAST(line_item_usage_account_id AS VARCHAR), NULL, NULL, NULL FROM cur_lines_legacy
),
padded AS (SELECT {_PAD_SQL.format(c="id")} AS account_id, * FROM known WHERE id <> ''),
listed AS (SELECT account_id, count(DISTINCT listed) AS names, min(listed) AS name FROM padded GROUP BY ALL),
exported AS (
    SELECT account_id, exported AS name FROM padded WHERE exported IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY since DESC, exported) = 1
)
SELECT account_id, CASE WHEN names = 1 THEN l.name ELSE coalesce(e.name, l.name) END AS name,
       CASE WHEN names = 1 THEN 'list' WHEN e.name IS NOT NULL THEN 'export' WHEN names > 1 THEN 'conflict' ELSE 'none' END AS source
FROM listed l LEFT JOIN exported e USING (account_id)"""
