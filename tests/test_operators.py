"""Small cases of the log, cell, enrichment and detail operators, on rows built here."""

from pyspark.sql import functions as F

from prizeflow.functions import agents
from prizeflow.layouts import PRIZE
from prizeflow.operators import cells as C
from prizeflow.operators import enrich as E
from prizeflow.sources.logs import filter_field_count


def test_field_count_keeps_trailing_empty(spark):
    good = "|".join(["a"] * 41) + "|"
    lines = spark.createDataFrame([("|".join(["a"] * 41),), (good,), (good + "|",)], "line string")
    ok, bad = filter_field_count(lines, PRIZE)
    assert [r.line for r in ok.collect()] == [good]
    assert ok.count() + bad.count() == 3


def test_ip_geo_no_match(spark):
    ranges = spark.createDataFrame([(1, 2, "p", "c", "d", "P", "C", "D")],
                                   "ip_from long, ip_to long, province_id string, city_id string, "
                                   "district_id string, province string, city string, district string")
    users = spark.createDataFrame([("-1950089216",), ("0.0.0.1",), ("junk",)], "ip string")
    out = {r.ip: r.geo for r in E.enrich_ip_geo(users, "ip", ranges).collect()}
    assert out["-1950089216"] == "######139.196.0.0"
    assert out["0.0.0.1"] == "p#c#d#P#C#D#0.0.0.1"
    assert out["junk"] == "######junk"


def test_user_agents(spark):
    uas = [
        ("Mozilla/5.0 (Linux; Android 6.0; Acme X1 Build/AB12) Kit/1 (KHTML)", "andriod", "Acme-X1"),
        ("Mozilla/5.0 (Linux; U; Android 4.4; zh-cn; X2 Build/CD34)", "andriod", "4.4;-zh-cn;-X2"),
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 10_0_2 like Mac OS X)", "iphone", "OS-10_0_2"),
        ("Mozilla/5.0 (Windows NT 10.0; Win64)", "website", "win|mac"),
        ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_12)", "other", "other"),
        ("curl/7.50", "other", "other"),
    ]
    df = spark.createDataFrame([(u,) for u, _, _ in uas], "ua string")
    t = agents.agent_tokens("ua")
    got = df.select(agents.platform_label(t), agents.phone_model(t)).collect()
    assert [(a, b) for a, b in got] == [(l, m) for _, l, m in uas]


def test_current_cells_ties_and_duplicates(spark):
    cells = spark.createDataFrame(
        [("t", "r", "f", "q", "a", "2024-01-01 00:00:00"), ("t", "r", "f", "q", "b", "2024-01-01 00:00:00"),
         ("t", "r", "f", "q", "b", "2024-01-01 00:00:00"), ("t", "r", "f", "q", "z", "2023-01-01 00:00:00")],
        "table_name string, row_key string, family string, qualifier string, value string, w string",
    ).withColumn("written_at", F.col("w").cast("timestamp_ntz")).drop("w")
    assert [r.value for r in C.current_cells(cells).collect()] == ["b"]
