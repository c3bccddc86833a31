"""Worked examples and laws of the prize reports, on small rows built here."""

import duckdb
import pytest
from pyspark.sql import functions as F

from prizeflow.layouts import PRIZE
from prizeflow.operators import reports as R
from prizeflow.plans import reports as RS
from prizeflow.sources.logs import parse_valid

D1, D2, D3 = "2024-01-01 10:00:00", "2024-01-02 10:00:00", "2024-01-03 10:00:00"

# (isStatus, isPrize, prizeType, prizeAmount, createTime, acceptTime, getTime, shopId, dealerId)
EXAMPLE = [
    ("0", "0", "0", "", D1, "", "null", "", ""),
    ("0", "1", "2", "100", D1, "", "null", "", ""),
    ("1", "1", "2", "100", D1, D2, "null", "", ""),
    ("2", "1", "2", "100", D1, D2, D3, "5", "9"),
    ("2", "1", "6", "99", D1, D2, D3, "0", "0"),
    ("2", "1", "1", "500", D1, D2, D3, "null", "9"),
    ("0", "0", "0", "null", "null", "", "", "", ""),
]


def line(status, is_prize, ptype, amount, create, accept, get, shop, dealer):
    f = {n: "x" for n in PRIZE.fields}
    f.update(ecode="t1", activityId="1", productId="7", prizeId="3", isStatus=status,
             isPrize=is_prize, prizeType=ptype, prizeAmount=amount, createTime=create,
             acceptTime=accept, getTime=get, shopId=shop, dealerId=dealer)
    return "|".join(f[n] for n in PRIZE.fields)


@pytest.fixture(scope="module")
def facts(spark):
    lines = spark.createDataFrame([(line(*r),) for r in EXAMPLE], "line string")
    return R.prize_facts(parse_valid(lines, PRIZE))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_draw(facts):
    out = R.draw_summary(facts)
    assert rows(out, "date", "prize_draw_count", "not_winning_count", "id") == [
        ("2016-02-12", 1, 1, "2016021217"), ("2024-01-01", 2, 1, "2024010117")]


def test_redeemed_and_won(facts):
    assert rows(R.redeemed_summary(facts), "date", "count_pat_mode", "sum_prize_amount") == [
        ("2016-02-12", 0, 0.0), ("2024-01-03", 3, 6.99)]
    assert rows(R.won_summary(facts), "date", "count_drawn_mode", "sum_possess_amount") == [
        ("2016-02-12", 0, 0.0), ("2024-01-02", 1, 1.0)]


def test_conversion(facts):
    out = rows(R.conversion_summary(facts), "date", "count_drawn_mode", "count_pat_mode",
               "sum_possess_amount", "sum_prize_amount")
    assert out == [("2016-02-12", 0, 0, 0.0, 0.0), ("2024-01-02", 1, 0, 1.0, 0.0),
                   ("2024-01-03", 0, 3, 0.0, 6.99)]


def test_shop_dealer_account(facts):
    assert rows(R.shop_summary(facts), "shop_id", "count_pat_mode") == [("0", 0), ("5", 1)]
    assert rows(R.dealer_summary(facts), "dealer_id", "count_pat_mode", "sum_prize_amount") == [
        ("0", 0, 0.99), ("9", 2, 1.0)]
    assert rows(R.account_summary(facts), "date", "sum_money", "tidy_money", "change_money") == [
        ("2016-02-12", 0.0, 0.0, 0.0), ("2024-01-03", 1.99, 1.0, 0.99)]


def test_one_pass_equals_single_reports(facts):
    both = R.summarize(facts, [R.DRAW, R.ACCOUNT])
    assert rows(R.shape(both, R.DRAW), "date", "prize_draw_count") == rows(
        R.draw_summary(facts), "date", "prize_draw_count")


def test_reports_match_reference_sql(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW prize_lines AS SELECT * FROM read_parquet('{data_root}/prize_lines.parquet')")
    for name in ("draw_summary", "conversion_summary", "dealer_summary", "account_summary"):
        df = getattr(RS, name)(spark, data_root)
        expected = con.execute(getattr(RS, name.upper() + "_SQL")).fetchall()
        got = [tuple(r) for r in df.collect()]
        norm = lambda rs: sorted(repr(tuple(round(x, 6) if isinstance(x, float) else x for x in r)) for r in rs)
        assert norm(got) == norm(expected), name


def test_plans_have_no_python_udf(spark, data_root):
    plan = RS.draw_summary(spark, data_root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Scan parquet" in plan
