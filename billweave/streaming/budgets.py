"""Budget alerts: watch report files as they arrive and tell when an account's month costs too much.

An account's budget for a month is what it cost in the calendar month before. Each
micro-batch sums its new files' cost per account and day, stores these sums by file, and
judges anew the months they touch: their own and the ones whose budgets they make up.
The verdicts are appended, and the latest one of each account and month stands. So a late
file revises earlier alerts, and the order in which files arrive does not matter.

Files are recorded after their verdicts. A batch that stopped midway is therefore taken
again: it overwrites its own sums and appends the same verdicts once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billweave.functions import money_sum, period_from_path
from billweave.functions.sql import utc_date_sql
from billweave.operators.ingest import dedup_within_file, finish_line_items
from billweave.operators.trends import ACCOUNT_SERIES
from billweave.plans.store import StageStore, new_run_id, path_exists
from billweave.schema import COST, PERIOD, SOURCE_FILE, TENANT
from billweave.session import join_small
from billweave.streaming.ingest import FILES_PER_BATCH, LandingFolder, rows_of_new_files, start_line_item_stream

DAILY_COSTS, VERDICTS = "daily_costs", "budget_verdicts"
SERIES_SCHEMA = ", ".join(f"{c} string" for c in [*ACCOUNT_SERIES, PERIOD])
DAILY_COSTS_SCHEMA = f"{SERIES_SCHEMA}, {SOURCE_FILE} string, day date, cost decimal(28,10)"
VERDICTS_SCHEMA = f"{SERIES_SCHEMA}, alert_date date, cost_to_date decimal(28,10), budget decimal(28,10), revision long"
FIRST_DAY = "to_date(period, 'yyyy_MM')"


def daily_costs(line_items: DataFrame) -> DataFrame:
    """Cost per file, account and day; usage from before the month counts on its first day."""
    day = F.expr(f"greatest({utc_date_sql('line_item_usage_start_date')}, {FIRST_DAY}) AS day")
    dated = line_items.where(F.col(PERIOD).isNotNull() & F.col(COST).isNotNull())
    return dated.groupBy(*ACCOUNT_SERIES, PERIOD, SOURCE_FILE, day).agg(money_sum(F.col(COST)).alias("cost"))


def judge_months(costs: DataFrame) -> DataFrame:
    """Per account and month, its budget and the first day on which the cost to date was above it.

    Without such a day, or without a budget above 0, the date and the cost are null.
    """
    month = F.expr(f"CAST(year({FIRST_DAY}) * 12 + month({FIRST_DAY}) AS INT) AS month")
    daily = costs.groupBy(*ACCOUNT_SERIES, PERIOD, month, "day").agg(F.sum("cost").alias("cost"))
    account = Window.partitionBy(*ACCOUNT_SERIES)
    judged = daily.withColumns(
        {
            "budget": F.sum("cost").over(account.orderBy("month").rangeBetween(-1, -1)),
            "to_date": F.sum("cost").over(Window.partitionBy(*ACCOUNT_SERIES, "month").orderBy("day")),
        }
    )
    over = (F.col("budget") > 0) & (F.col("to_date") > F.col("budget"))
    return judged.groupBy(*ACCOUNT_SERIES, PERIOD).agg(
        F.min(F.when(over, F.col("day"))).alias("alert_date"),
        F.min(F.when(over, F.struct("day", "to_date")))["to_date"].cast("decimal(28,10)").alias("cost_to_date"),
        F.max("budget").cast("decimal(28,10)").alias("budget"),
    )


def watch_budgets(store: StageStore, batch: DataFrame) -> None:
    """Take in the new files of a micro-batch and judge the months that they touch."""
    fresh = rows_of_new_files(store, batch)
    files = fresh.select(TENANT, SOURCE_FILE).distinct().checkpoint()
    if files.isEmpty():
        return
    costs = daily_costs(finish_line_items(dedup_within_file(fresh)))
    store.write_partitions(costs, DAILY_COSTS, [TENANT, PERIOD, SOURCE_FILE])

    def months(first: int, last: int) -> DataFrame:
        """The files' months, moved by `first` to `last` months."""
        moved = f"transform(sequence({first}, {last}), n -> date_format(add_months({FIRST_DAY}, n), 'yyyy_MM'))"
        own = files.select(TENANT, period_from_path(F.col(SOURCE_FILE)).alias(PERIOD)).distinct()
        return own.select(TENANT, F.expr(f"explode({moved})").alias(PERIOD)).distinct()

    stored = batch.sparkSession.read.schema(DAILY_COSTS_SCHEMA).parquet(store.path(DAILY_COSTS))
    judged = judge_months(join_small(stored, months(-1, 1), [TENANT, PERIOD], "left_semi"))
    run_id = new_run_id()
    verdicts = join_small(judged, months(0, 1), [TENANT, PERIOD], "left_semi").withColumn("revision", F.lit(run_id).cast("long"))
    verdicts.write.mode("append").parquet(store.path(VERDICTS))
    store.record_staged(files, run_id)


def start_budget_stream(
    spark: SparkSession,
    folders: list[LandingFolder],
    store_root: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start one stream over all landing folders that keeps the budget alerts of a store up to date.

    The store must be one of its own: files that it records count as taken.
    """
    return start_line_item_stream(
        spark, folders, store_root, checkpoint_location, available_now, max_files_per_trigger, take_batch=watch_budgets
    )


def budget_alerts(spark: SparkSession, store_root: str) -> DataFrame:
    """The alerts that stand after all files taken so far: one row per account and month over budget."""
    path = StageStore(spark, store_root).path(VERDICTS)
    verdicts = spark.read.schema(VERDICTS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], VERDICTS_SCHEMA)
    verdict = F.struct("alert_date", "cost_to_date", "budget")
    latest = verdicts.groupBy(*ACCOUNT_SERIES, PERIOD).agg(F.max_by(verdict, "revision").alias("verdict"))
    return latest.select(*ACCOUNT_SERIES, PERIOD, "verdict.*").where("alert_date IS NOT NULL")
