"""Order statuses, open prizes, and scans before draws, on rows made up for the tests."""

import datetime as dt

from prizeflow.layouts import PRIZE
from prizeflow.operators.players import open_prizes, product_affinity, scan_to_draw


def prize_line(order, status, **values):
    values = {"ecode": "t", "prizeOrderId": order, "isStatus": status} | values
    return "|".join(values.get(name, "") for name in PRIZE.fields)


def test_a_prize_is_owed_from_win_to_redemption(spark):
    columns = "ecode string, prize_order_id string, is_status string, prize_type string, prize_amount string, accept_time string, get_time string"
    at = lambda day: f"2024-01-0{day} 12:00:00"
    rows = [
        ("t", "1", "1", "2", "150", at(1), ""), ("t", "1", "2", "2", "150", at(1), at(3)), ("t", "2", "1", "6", "abc", at(1), at(2)),
        ("t", "3", "2", "2", "100", at(3), at(2)), ("t", "4", "2", "5", "900", at(4), "null"), ("t", "5", "2", "2", "70", "", at(4)), ("t", "6", "0", "2", "70", at(5), ""),
    ]
    found = sorted(tuple(r) for r in open_prizes(spark.createDataFrame(rows * 2, columns)).collect())
    assert found == [("t", "2024-01-01", 2, 0, 2, 1.5), ("t", "2024-01-03", 1, 2, 1, 0.0), ("t", "2024-01-04", 1, 1, 1, 0.0)]


def test_the_latest_scan_leads_to_a_draw(spark):
    draw = lambda order, at, user="u": ("t", order, user, "0", at)
    draws = [draw("1", "2024-01-01 10:00:00"), draw("1", "2024-01-01 11:00:00"), draw("2", "2024-01-05 00:00:01"), draw("3", "2023-12-31 00:00:00"), draw("4", "junk"), draw("5", "2024-01-05 00:00:00", "null"), draw("6", "2024-01-05 00:00:00", "v")]
    scans = [("t", "u", "9", "2024-01-01 10:00:00"), ("t", "u", "10", "2024-01-01 10:00:00"), ("t", "u", "a", "2024-01-01 10:00:00.5"), ("t", "u", "b", "2024-01-05 00:00:02"), ("x", "v", "c", "2024-01-01 00:00:00"), ("t", "null", "d", "2024-01-01 00:00:00")]
    prizes = spark.createDataFrame(draws * 2, "ecode string, prize_order_id string, open_id string, is_status string, create_time string")
    found = scan_to_draw(prizes, spark.createDataFrame(scans * 2, "ecode string, open_id string, logid string, scan_time string"))
    assert sorted((r.prize_order_id, r.scan_logid, r.wait_s) for r in found.collect()) == [("1", "9", 0.0), ("2", "a", 309600.5), ("3", None, None), ("6", None, None)]


def test_products_of_the_same_players(spark):
    draws = [("t", "u", "a"), ("t", "u", "B"), ("t", "v", "a"), ("t", "v", "B"), ("t", "w", "a"), ("t", "x", "c"), ("t", "x", "null"), ("t", "", "B"), ("s", "u", "c")]
    rows = spark.createDataFrame([(*x, "0") for x in draws * 2] + [("t", "w", "B", "1")], "ecode string, open_id string, product_id string, is_status string")
    assert [tuple(r) for r in product_affinity(rows).collect()] == [("t", "B", "a", 2, 3, 2, 2 * 4 / 6)]
