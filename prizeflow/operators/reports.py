"""Daily prize reports: draws, wins, redemptions, shops, dealers and cash.

Every report follows the same rules:

* rows are prize-log rows; group values (tenant, activity, product, prize,
  shop, dealer) are raw text compared exactly;
* each report dates a row by one of its time fields; a missing time becomes
  the default report time, and a time that cannot be read gives a NULL date,
  which is a group of its own;
* conditions sit inside the sums, so a group with no qualifying row still
  appears, with zeros;
* money is summed in exact cents and divided by 100 once.

A report is declared as a :class:`ReportSpec`. ``summarize`` computes any
number of reports in one pass over the rows: each row emits one small struct
per report side, and a single ``groupBy`` (with map-side partial aggregation)
produces every report's groups. The nightly job uses this to parse once and
shuffle once for all five reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import (
    DEFAULT_REPORT_TIME,
    cents,
    day_key_of_text,
    day_text,
    money,
    number,
    present,
    report_time,
)

DIMENSIONS = ("activity_id", "product_id", "prize_id", "shop_id", "dealer_id")
GROUP_COLUMNS = ("report", "ecode", "date") + DIMENSIONS
CASH_PRIZE_TYPES = (2, 6)
WHOLE_CENTS = 100

# Prize-log columns the reports read; everything else is pruned at the scan.
FACT_SOURCE_COLUMNS = (
    "ecode", "activity_id", "product_id", "prize_id", "shop_id", "dealer_id", "is_status",
    "is_prize", "prize_type", "prize_amount", "create_time", "accept_time", "get_time",
)


def prize_facts(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The narrow typed view the reports share: raw group values, numeric codes, cents, raw times."""
    return parsed.select(
        *keep,
        "ecode", "activity_id", "product_id", "prize_id", "shop_id", "dealer_id",
        number("is_status").alias("status"),
        number("is_prize").alias("prize_flag"),
        number("prize_type").alias("type_code"),
        number("shop_id").alias("shop_code"),
        number("dealer_id").alias("dealer_code"),
        cents("prize_amount").alias("cents"),
        "create_time", "accept_time", "get_time",
    )


# Conditions over the facts view. They are built lazily (columns need a session).
def status(n: int) -> Column:
    return F.col("status") == n


def cash() -> Column:
    return F.col("type_code").isin(*CASH_PRIZE_TYPES)


Condition = Callable[[], Column]


@dataclass(frozen=True)
class Side:
    """Rows dated by one time field, and the measures they feed (others get 0)."""

    time_field: str
    measures: dict[str, Condition]


@dataclass(frozen=True)
class ReportSpec:
    name: str
    dimensions: tuple[str, ...]
    counts: tuple[str, ...]
    amounts: tuple[str, ...]
    sides: tuple[Side, ...]
    required: tuple[str, ...] = ()
    with_id: bool = True

    @property
    def measures(self) -> tuple[str, ...]:
        return self.counts + self.amounts

    def output_columns(self) -> list[str]:
        ids = ["id"] if self.with_id else []
        return ["ecode", *ids, "date", *self.dimensions, *self.measures]


BASE = ("activity_id", "product_id")

DRAW = ReportSpec(
    "draw", BASE,
    counts=("prize_draw_count", "not_winning_count"), amounts=(),
    sides=(Side("create_time", {
        "prize_draw_count": lambda: status(0),
        "not_winning_count": lambda: status(0) & (F.col("prize_flag") == 0),
    }),),
)

REDEEMED = ReportSpec(
    "redeemed", BASE + ("prize_id",),
    counts=("count_pat_mode",), amounts=("sum_prize_amount",),
    sides=(Side("get_time", {
        "count_pat_mode": lambda: status(2),
        "sum_prize_amount": lambda: status(2),
    }),),
)

WON = ReportSpec(
    "won", BASE + ("prize_id",),
    counts=("count_drawn_mode",), amounts=("sum_possess_amount",),
    sides=(Side("accept_time", {
        "count_drawn_mode": lambda: status(1),
        "sum_possess_amount": lambda: status(1),
    }),),
)

CONVERSION = ReportSpec(
    "conversion", BASE + ("prize_id",),
    counts=("count_drawn_mode", "count_pat_mode"),
    amounts=("sum_possess_amount", "sum_prize_amount"),
    sides=(
        Side("accept_time", {
            "count_drawn_mode": lambda: status(1),
            "sum_possess_amount": lambda: status(1),
        }),
        Side("get_time", {
            "count_pat_mode": lambda: status(2),
            "sum_prize_amount": lambda: status(2),
        }),
    ),
)

SHOP = ReportSpec(
    "shop", BASE + ("prize_id", "shop_id"),
    counts=("count_pat_mode",), amounts=(),
    sides=(Side("get_time", {
        "count_pat_mode": lambda: status(2) & (F.col("shop_code") > 0),
    }),),
    required=("shop_id",),
)

DEALER = ReportSpec(
    "dealer", BASE + ("prize_id", "dealer_id"),
    counts=("count_pat_mode",), amounts=("sum_prize_amount",),
    sides=(Side("get_time", {
        "count_pat_mode": lambda: status(2) & (F.col("dealer_code") > 0),
        "sum_prize_amount": lambda: status(2) & cash(),
    }),),
    required=("dealer_id",),
)

ACCOUNT = ReportSpec(
    "account", BASE,
    counts=(), amounts=("sum_money", "tidy_money", "change_money"),
    sides=(Side("get_time", {
        "sum_money": lambda: status(2) & cash(),
        "tidy_money": lambda: status(2) & cash() & (F.col("cents") >= WHOLE_CENTS),
        "change_money": lambda: status(2) & cash() & (F.col("cents") < WHOLE_CENTS),
    }),),
)

# Cash paid per account key, next to the part of it that dealer rows explain.
CASH_RECONCILIATION = ReportSpec(
    "cash_reconciliation", BASE,
    counts=(), amounts=("account_money", "dealer_money"),
    sides=(Side("get_time", {
        "account_money": lambda: status(2) & cash(),
        "dealer_money": lambda: status(2) & cash() & present("dealer_id"),
    }),),
    with_id=False,
)

# Draws, wins and redemptions per tenant and day.
FUNNEL = ReportSpec(
    "funnel", (),
    counts=("draws", "wins", "redemptions"), amounts=(),
    sides=(
        Side("create_time", {"draws": lambda: status(0)}),
        Side("accept_time", {"wins": lambda: status(1)}),
        Side("get_time", {"redemptions": lambda: status(2)}),
    ),
    with_id=False,
)

# The five report tables the nightly job keeps.
STORED_REPORTS = (DRAW, CONVERSION, SHOP, DEALER, ACCOUNT)


def _slots(specs: Sequence[ReportSpec]) -> tuple[int, int]:
    return max(len(s.counts) for s in specs), max(len(s.amounts) for s in specs)


def _side_struct(
    spec: ReportSpec, side: Side, n_counts: int, n_amounts: int, default_time: str,
    by: Sequence[str] = (),
):
    zero_cents = F.lit(0).cast("decimal(28,8)")
    counts = []
    for i in range(n_counts):
        name = spec.counts[i] if i < len(spec.counts) else None
        cond = side.measures.get(name) if name else None
        counts.append(
            (F.when(cond(), F.lit(1)).otherwise(F.lit(0)) if cond else F.lit(0)).alias(f"c{i}")
        )
    amounts = []
    for i in range(n_amounts):
        name = spec.amounts[i] if i < len(spec.amounts) else None
        cond = side.measures.get(name) if name else None
        amounts.append(
            (F.when(cond(), F.coalesce(F.col("cents"), zero_cents)).otherwise(zero_cents) if cond
             else zero_cents).alias(f"a{i}")
        )
    dims = [
        (F.col(d) if d in spec.dimensions else F.lit(None).cast("string")).alias(d)
        for d in DIMENSIONS
    ]
    body = [
        *[F.col(b).alias(b) for b in by],
        F.lit(spec.name).alias("report"),
        F.col("ecode").alias("ecode"),
        day_text(report_time(side.time_field, default_time)).alias("date"),
        *dims, *counts, *amounts,
    ]
    keep = None
    for r in spec.required:
        keep = present(r) if keep is None else keep & present(r)
    return body, keep


def summarize(
    facts: DataFrame,
    specs: Sequence[ReportSpec],
    default_time: str = DEFAULT_REPORT_TIME,
    by: Sequence[str] = (),
) -> DataFrame:
    """All groups of several reports in one aggregation.

    Output: ``report``, ``ecode``, ``date``, the five dimension columns (NULL
    where a report does not use them), count slots ``c0..`` (bigint) and exact
    cent slots ``a0..`` (decimal). Slot ``i`` of a report is its i-th count or
    amount in declaration order. ``by`` adds grouping columns in front (for
    example a batch id).
    """
    n_counts, n_amounts = _slots(specs)
    sides = [(spec, side) for spec in specs for side in spec.sides]
    if len(sides) == 1:
        body, keep = _side_struct(sides[0][0], sides[0][1], n_counts, n_amounts, default_time, by)
        rows = facts.where(keep) if keep is not None else facts
        rows = rows.select(*body)
    else:
        structs = []
        for spec, side in sides:
            body, keep = _side_struct(spec, side, n_counts, n_amounts, default_time, by)
            s = F.struct(*body)
            structs.append(F.when(keep, s) if keep is not None else s)
        rows = facts.select(
            F.inline(F.filter(F.array(*structs), lambda x: x.isNotNull()))
        )
    aggs = [F.sum(f"c{i}").alias(f"c{i}") for i in range(n_counts)]
    aggs += [F.sum(f"a{i}").alias(f"a{i}") for i in range(n_amounts)]
    return rows.groupBy(*by, *GROUP_COLUMNS).agg(*aggs)


def report_id(spec: ReportSpec) -> Column:
    """``yyyyMMdd`` of the date ('null' when NULL), then the dimensions, unseparated."""
    return F.concat(day_key_of_text(F.col("date")), *[F.col(d) for d in spec.dimensions])


def shape(summary: DataFrame, spec: ReportSpec) -> DataFrame:
    """One report's rows, with its own column names, from a ``summarize`` output."""
    cols = [F.col("ecode")]
    if spec.with_id:
        cols.append(report_id(spec).alias("id"))
    cols.append(F.col("date"))
    cols += [F.col(d) for d in spec.dimensions]
    cols += [F.col(f"c{i}").cast("bigint").alias(n) for i, n in enumerate(spec.counts)]
    cols += [money(F.col(f"a{i}")).alias(n) for i, n in enumerate(spec.amounts)]
    return summary.where(F.col("report") == spec.name).select(*cols)


def report(facts: DataFrame, spec: ReportSpec, default_time: str = DEFAULT_REPORT_TIME) -> DataFrame:
    return shape(summarize(facts, [spec], default_time), spec)


def draw_summary(facts: DataFrame) -> DataFrame:
    return report(facts, DRAW)


def redeemed_summary(facts: DataFrame) -> DataFrame:
    return report(facts, REDEEMED)


def won_summary(facts: DataFrame) -> DataFrame:
    return report(facts, WON)


def conversion_summary(facts: DataFrame) -> DataFrame:
    return report(facts, CONVERSION)


def shop_summary(facts: DataFrame) -> DataFrame:
    return report(facts, SHOP)


def dealer_summary(facts: DataFrame) -> DataFrame:
    return report(facts, DEALER)


def account_summary(facts: DataFrame) -> DataFrame:
    return report(facts, ACCOUNT)


def dealer_cash_reconciliation(facts: DataFrame) -> DataFrame:
    """Cash per account key, the dealer report's cash for the same key, and the gap.

    Summing the dealer report over its dealers equals summing the cash of rows
    that name a dealer, so one aggregation gives both sides exactly.
    """
    s = summarize(facts, [CASH_RECONCILIATION])
    return s.select(
        "ecode", "date", "activity_id", "product_id",
        money(F.col("a0")).alias("account_money"),
        money(F.col("a1")).alias("dealer_money"),
        money(F.col("a0") - F.col("a1")).alias("gap"),
    )


def tenant_daily_funnel(facts: DataFrame) -> DataFrame:
    """Draws, wins and redemptions per tenant and day, with win and redemption rates."""
    s = summarize(facts, [FUNNEL])
    draws, wins, reds = F.col("c0"), F.col("c1"), F.col("c2")
    return s.select(
        "ecode", "date",
        draws.cast("bigint").alias("draws"),
        wins.cast("bigint").alias("wins"),
        reds.cast("bigint").alias("redemptions"),
        F.when(draws != 0, wins / draws).alias("win_rate"),
        F.when(wins != 0, reds / wins).alias("redeem_rate"),
    )


def unpivot_measures(
    summary: DataFrame, specs: Sequence[ReportSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Long form of a ``summarize`` output: one row per report group and measure.

    ``value`` is exact: a count, or cents for money measures (``is_money``).
    """
    entries = []
    for spec in specs:
        for i, n in enumerate(spec.counts):
            entries.append((spec.name, n, f"c{i}", False))
        for i, n in enumerate(spec.amounts):
            entries.append((spec.name, n, f"a{i}", True))
    picks = [
        F.when(
            F.col("report") == r,
            F.struct(F.lit(n).alias("measure"), F.col(c).cast("decimal(38,8)").alias("value"),
                     F.lit(m).alias("is_money")),
        )
        for r, n, c, m in entries
    ]
    ids = F.coalesce(*[
        F.when(F.col("report") == spec.name, report_id(spec)) for spec in specs
    ])
    return summary.select(
        *by,
        *GROUP_COLUMNS,
        ids.alias("id"),
        F.inline(F.filter(F.array(*picks), lambda x: x.isNotNull())),
    )
