"""Jobs on users, against plain versions. All users, phones and points are made up for the tests."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from prizeflow.layouts import POINTS, USER
from prizeflow.operators import players as P
from prizeflow.plans.players import account_rings, daily_points_ledger, daily_user_merge, points_report

FILES = "src_file string, line_no long, line string"


def line(layout, **values):
    return "|".join(values.get(name, "x") for name in layout.fields)


def files(spark, path, kind, days):
    rows = [(f"{kind}/{day}/a.log", k, text) for day, lines in days.items() for k, text in enumerate(lines)]
    spark.createDataFrame(rows, FILES).write.parquet(f"{path}/{kind}_files.parquet")
    return str(path)


def test_rings_equal_those_of_a_union_find(spark, tmp_path):
    rng = random.Random(3)
    users = [(f"u{k}", f"p{k // 2}" if k < 60 else rng.choice(["", "null"]), f"u{k + 1}" if k % 2 and k < 59 else "") for k in range(80)]  # one long chain
    users += [(f"h{k}", "desk", "null") for k in range(300)] + [(f"s{k}", "", "payee") for k in range(3)] + [("", "p1", "u70"), ("null", "p1", "u71"), ("u79", "", "u79")]
    lines = [line(USER, openId=a, phone=b, payOpenId=c) for a, b, c in users * 2] + ["short|line"]
    rng.shuffle(lines)
    leader = {}

    def find(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    accounts = {a for a, _, _ in users} - {"", "null"}
    for a, phone, payee in users:
        for other in ([("phone", phone)] if phone not in ("", "null") else []) + ([payee] if payee not in ("", "null") else []):
            if a in accounts:
                leader[find(a)] = find(other)
    rings = defaultdict(list)
    for a in accounts:
        rings[find(a)].append(a)
    expected = {a: (min(ring), len(ring)) for ring in rings.values() for a in ring}
    found = account_rings(spark, files(spark, tmp_path, "user", {"20240101": lines})).collect()
    assert {r.open_id: (r.ring_id, r.ring_size) for r in found} == expected and len(found) == len(accounts)


def test_profiles_merged_by_day_equal_one_merge(spark, tmp_path):
    rng = random.Random(5)
    pick = lambda *values: rng.choice(values)
    one = lambda: line(USER, ecode=pick("t1", "007"), openId=pick("a", "b", "c", "", "null"), logid=pick("1", "2", "10"), phone=pick("", "null", "12", "34"), sex=pick("1", "", "0"),
                       nickName=pick(" Ann", "null"), logTime=pick("junk", "2024-01-02 10:00:00", "2024-01-02T10:00:00.5", "2024-02-01 00:00:00", ""))
    days = {f"2024010{d}": [one() for _ in range(12)] + ["too|short"] for d in range(1, 5)}
    root = files(spark, tmp_path, "user", days)
    store = str(tmp_path / "store")
    for day in ("20240103", "20240101", "20240104", "20240101", "20240102", "20240103"):
        stepwise = daily_user_merge(spark, root, day, store)
    at_once = sorted(map(tuple, daily_user_merge(spark, root).collect()), key=str)
    assert sorted(map(tuple, stepwise.collect()), key=str) == at_once and at_once
    assert spark.read.parquet(f"{store}/rejected").where("line IS NOT NULL").count() == 4


def test_each_field_keeps_its_own_newest_value(spark):
    lines = [("2024-01-01 00:00:00", "5", "111", "1"), ("2024-01-03 00:00:00", "1", "", "null"), ("2024-01-02 00:00:00", "9", "222", ""), ("unreadable", "99", "333", "2")]
    users = spark.createDataFrame([("t", "u", *x) for x in lines], "ecode string, open_id string, log_time string, logid string, phone string, sex string")
    users = users.withColumns({c: F.lit("null") for c in ("birth_year", "nick_name", "now_province", "now_city")})
    row = P.profiles(P.profile_states(users)).first()
    assert (row.phone, row.sex, row.city, row.first_day, row.last_day) == ("222", "1", None, "2024-01-01", "2024-01-03")


def test_an_entry_is_credited_once_whatever_the_day(spark, tmp_path):
    entry = lambda k, score, user="u": line(POINTS, ecode="t", userId=user, logId=str(k), score=score, time="2024-01-01 10:00:00", ip="0.0.0.5")
    days = {"20240101": [entry(1, "3.5"), entry(1, "3.5"), entry(2, "abc"), "bad"], "20240102": [entry(1, "3.5"), entry(3, "-1"), entry(4, "9", "null")], "20240103": [entry(3, "-1")]}
    root = files(spark, tmp_path, "points", days)
    ranges = "ip_from long, ip_to long, province_id string, city_id string, district_id string, province string, city string, district string"
    spark.createDataFrame([(1, 9, "1", "2", "3", "P", "C", "D")], ranges).write.parquet(f"{root}/ip_ranges.parquet")
    store = str(tmp_path / "store")
    run = lambda day: [tuple(r) for r in daily_points_ledger(spark, root, day, store).collect()]
    assert run("20240102") == [("t", "u", 2, 2.5)]
    assert run("20240103") == run("20240102") == [("t", "u", 2, 2.5)]
    assert run("20240101") == run("20240102") == run(None) == [("t", "u", 3, 2.5)]
    assert [(r.province, r["count"], r.person_count) for r in points_report(spark, store).collect()] == [("P", 11.5, 4)]


def test_retention_starts_with_the_whole_cohort(spark):
    draws = [("a", "2024-01-01"), ("a", "2024-01-07"), ("b", "2024-01-03"), ("a", "2024-01-15"), ("c", "2024-01-08"), ("c", "2024-01-08"), ("", "2024-01-01")]
    rows = spark.createDataFrame([("t", u, "0", f"{d} 09:00:00") for u, d in draws] + [("t", "b", "1", "2024-01-09 09:00:00"), ("t", "b", "0", "junk")], "ecode string, open_id string, is_status string, create_time string")
    found = sorted(tuple(r) for r in P.player_retention(rows).collect())
    assert found == [("t", "2024-01-01", 0, 2, 2, 1.0), ("t", "2024-01-01", 2, 1, 2, 0.5), ("t", "2024-01-08", 0, 1, 1, 1.0)]
