"""The nightly report job and the additive merge of report increments.

Each run reads the prize files of one or more arrival days, keeps the lines
with exactly 42 fields, counts the rejects, and computes the five report
tables in one pass (one scan, one shuffle). The increments are stored per
report and arrival day; a rerun replaces that day's increments, so it adds
nothing, and the stored tables are the sums over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import folder_day, money, of_days
from ..layouts import PRIZE
from ..operators import reports as R
from . import reports as RS
from ..session import new_work_dir
from ..sources.batchstore import BatchStore
from ..sources.logs import has_layout, parse_layout
from ..sources.tables import read_table

REPORT_INCREMENTS = T.StructType(
    [
        T.StructField("ecode", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("activity_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("prize_id", T.StringType()),
        T.StructField("shop_id", T.StringType()),
        T.StructField("dealer_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("value", T.DecimalType(38, 8)),
        T.StructField("is_money", T.BooleanType()),
        T.StructField("report", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

LINE_AUDIT = T.StructType(
    [
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

OUTPUT_KEY = ("report", "ecode", "date", "activity_id", "product_id", "prize_id", "shop_id",
              "dealer_id", "measure")


def arrival_days(lines: DataFrame) -> list[str]:
    """Arrival days present (one small row per day)."""
    return sorted(r.d for r in lines.select(folder_day("src_file").alias("d")).distinct().collect())


def report_increments(lines: DataFrame, specs=R.STORED_REPORTS) -> DataFrame:
    """Report increments per arrival day (``batch_id``), in long form, from raw lines."""
    rows = parse_layout(
        lines.where(has_layout("line", PRIZE)).withColumn("batch_id", folder_day("src_file")),
        PRIZE, keep=("batch_id",), columns=R.FACT_SOURCE_COLUMNS,
    )
    summary = R.summarize(R.prize_facts(rows, keep=("batch_id",)), specs, by=("batch_id",))
    return R.unpivot_measures(summary, specs, by=("batch_id",))


class ReportTables:
    """The stored report tables of a report root: increments, rejected-line audit and ledger."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.reports = BatchStore(spark, f"{path}/reports", REPORT_INCREMENTS, ("report",))
        self.audit = BatchStore(spark, f"{path}/line_audit", LINE_AUDIT)

    def run(self, lines: DataFrame, run_days: list[str]) -> list[str]:
        """Applies the given arrival days (``yyyyMMdd``) not applied before; returns those applied.

        Several days can run together (a backfill); each still is its own batch.
        """
        done = self.reports.applied()
        run_days = [d for d in run_days if d not in done]
        if not run_days:
            return []
        todays = lines.where(of_days("src_file", "prize", run_days))
        self.reports.write(report_increments(todays), run_days)
        ok = has_layout("line", PRIZE)
        audit = todays.groupBy(folder_day("src_file").alias("batch_id")).agg(
            F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")
        )
        self.audit.write(audit, run_days)
        return run_days

    def totals(self) -> DataFrame:
        """Stored tables: one row per report group and measure, summed over days."""
        inc = self.reports.read()
        t = inc.groupBy(*OUTPUT_KEY).agg(
            F.sum("value").alias("value"), F.max("is_money").alias("is_money")
        )
        value = F.when(F.col("is_money"), money(F.col("value"))).otherwise(
            F.col("value").cast("double")
        )
        return t.select(*OUTPUT_KEY[:-1], "measure", value.alias("value"))


def daily_prize_reports(
    spark: SparkSession, root: str, store: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Runs the nightly job for one arrival day (yyyyMMdd; default: every day) and returns the stored tables."""
    lines = read_table(spark, root, "prize_lines")
    days = [run_date] if run_date else arrival_days(lines)
    tables = ReportTables(spark, store or new_work_dir(spark, "reports"))
    tables.run(lines, days)
    return tables.totals().select(*OUTPUT_KEY[:1], *OUTPUT_KEY[1:-1], "measure", "value")


def merge_additive(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merges per-arrival-day draw report increments into stored totals, each batch once.

    Batches that the ledger lists are skipped. Totals are sums over distinct batches; ``id`` is the one the
    first batch with that key stored.
    """
    lines = read_table(spark, root, "prize_lines")
    days = arrival_days(lines)
    batches = BatchStore(spark, store or new_work_dir(spark, "draw-totals"), DRAW_INCREMENTS)
    increments = draw_increments(lines)
    batches.write(increments, days)
    return draw_totals(batches.read())


DRAW_INCREMENTS = T.StructType(
    [
        T.StructField("ecode", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("activity_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("prize_draw_count", T.LongType()),
        T.StructField("not_winning_count", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def draw_increments(lines: DataFrame, batch: F.Column | None = None) -> DataFrame:
    """Draw report rows per batch (default: per arrival day of the file)."""
    rows = parse_layout(
        lines.where(has_layout("line", PRIZE)).withColumn(
            "batch_id", batch if batch is not None else folder_day("src_file")
        ),
        PRIZE, keep=("batch_id",), columns=R.FACT_SOURCE_COLUMNS,
    )
    summary = R.summarize(R.prize_facts(rows, keep=("batch_id",)), [R.DRAW], by=("batch_id",))
    return summary.select(
        "ecode", R.report_id(R.DRAW).alias("id"), "date", "activity_id", "product_id",
        F.col("c0").cast("bigint").alias("prize_draw_count"),
        F.col("c1").cast("bigint").alias("not_winning_count"),
        "batch_id",
    )


def draw_totals(increments: DataFrame) -> DataFrame:
    """Stored draw totals: measures summed over batches, id from the first batch."""
    key = ("ecode", "date", "activity_id", "product_id")
    t = increments.groupBy(*key).agg(
        F.min_by("id", "batch_id").alias("id"),
        F.sum("prize_draw_count").cast("bigint").alias("prize_draw_count"),
        F.sum("not_winning_count").cast("bigint").alias("not_winning_count"),
    )
    return t.select("ecode", "id", "date", "activity_id", "product_id",
                    "prize_draw_count", "not_winning_count")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the stored tables equal the reports over all lines.

MERGE_ADDITIVE_SQL = RS.DRAW_SUMMARY_SQL


def _unpivot_sql(report: str, sql: str, dims: tuple[str, ...], measures: tuple[str, ...]) -> str:
    cols = []
    for d in ("activity_id", "product_id", "prize_id", "shop_id", "dealer_id"):
        cols.append(d if d in dims else f"CAST(NULL AS VARCHAR) AS {d}")
    parts = [
        f"SELECT '{report}' AS report, ecode, date, {', '.join(cols)}, '{m}' AS measure, "
        f"CAST({m} AS DOUBLE) AS value FROM ({sql}) AS {report}_{i}"
        for i, m in enumerate(measures)
    ]
    return "\nUNION ALL\n".join(parts)


DAILY_PRIZE_REPORTS_SQL = "\nUNION ALL\n".join(
    [
        _unpivot_sql("draw", RS.DRAW_SUMMARY_SQL, R.DRAW.dimensions, R.DRAW.measures),
        _unpivot_sql("conversion", RS.CONVERSION_SUMMARY_SQL, R.CONVERSION.dimensions,
                     R.CONVERSION.measures),
        _unpivot_sql("shop", RS.SHOP_SUMMARY_SQL, R.SHOP.dimensions, R.SHOP.measures),
        _unpivot_sql("dealer", RS.DEALER_SUMMARY_SQL, R.DEALER.dimensions, R.DEALER.measures),
        _unpivot_sql("account", RS.ACCOUNT_SUMMARY_SQL, R.ACCOUNT.dimensions, R.ACCOUNT.measures),
    ]
)
