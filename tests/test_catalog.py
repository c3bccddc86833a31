"""The lake's catalog tables, on log lines made up for the tests."""

import datetime as dt

from prizeflow.layouts import PRIZE, REWARD, SCAN
from prizeflow.plans.catalog import create_tables, daily_reward_refile
from prizeflow.sources.laketables import ARRIVAL, Lake, lake_tables

FILES, MESSAGES = "src_file string, line_no long, line string", "topic string, partition_no int, msg_offset long, arrived_at timestamp_ntz, value string"


def line(layout, **values):
    return "|".join(values.get(name, "x") for name in layout.fields)


def written(spark, path, prizes=(), scans=(), rewards=()):
    lines = lambda kind, layout, some: [(f"{kind}/{day}/a.log", k, line(layout, **v)) for k, (day, v) in enumerate(some)]
    spark.createDataFrame(lines("prize", PRIZE, prizes) + [("prize/20240102/a.log", 99, "too|short")], FILES).write.parquet(f"{path}/prize_lines.parquet")
    spark.createDataFrame(lines("scan", SCAN, scans), FILES).write.parquet(f"{path}/scan_lines.parquet")
    sent = [("t", 0, k, dt.datetime(2024, 1, day), line(REWARD, **v)) for k, (day, v) in enumerate(rewards)]
    spark.createDataFrame(sent * 2, MESSAGES).write.parquet(f"{path}/log_messages.parquet")
    return str(path)


def test_six_tables_show_the_rows_and_running_again_changes_nothing(spark, tmp_path):
    prizes = [("20240102", {"ecode": "007", "createTime": "2024-01-01 10:00:00"}), ("20240103", {"ecode": "7", "createTime": "junk"})]
    root = written(spark, tmp_path / "in", prizes, [("2024-01-02", {"ecode": "o'k", "scanTime": ""})], [(2, {"ecode": "007", "create_time": "null"})])
    run = lambda: sorted(map(tuple, create_tables(spark, root, str(tmp_path / "lake"), "six").collect()))
    expected = sorted(
        [(n, t, 44, 1) for n in ("prize_details", "prize_details_tmp") for t in ("007", "7")]
        + [(n, "007", 25, 1) for n in ("prize_number_details", "prize_number_details_tmp")] + [(n, "o'k", 25, 1) for n in ("scan_details", "tmp_scan_details")]
    )
    assert run() == expected and run() == expected
    days = spark.sql("SELECT ee, dt FROM six.prize_details UNION ALL SELECT ecodeId, `date` FROM six.tmp_scan_details").collect()
    assert set(map(tuple, days)) == {("007", "20240101"), ("7", None), ("o'k", "2024-01-02")}


def counted(spark, table, rows):
    """Rows of (tenant, arrival day) for a table, and a counter of how many of them were read."""
    seen, columns = spark.sparkContext.accumulator(0), [*table.layout.columns, ARRIVAL]

    def read(row):
        seen.add(1)
        return row

    filled = [tuple({"ecode": tenant, ARRIVAL: day}.get(c, "x") for c in columns) for tenant, day in rows]
    return spark.createDataFrame(spark.sparkContext.parallelize(filled, 2).map(read), ", ".join(f"{c} string" for c in columns)), seen


def test_first_rows_of_a_table_are_read_once(spark, tmp_path):
    lake, (staging, _) = Lake(spark, str(tmp_path / "lake"), "first_rows"), lake_tables()["scan"]
    lake.create()
    rows, seen = counted(spark, staging, [("a", "2024-01-02"), ("a", "2024-01-02"), ("", "2024-01-03"), (None, "2024-01-03"), ("a", None)])
    lake.file_days(rows, staging)
    assert seen.value == 5
    found = spark.sql("SELECT ecode, ecodeId, `date` FROM first_rows.tmp_scan_details").collect()
    assert sorted(map(tuple, found), key=str) == [("", None, "2024-01-03"), ("a", "a", "2024-01-02"), ("a", "a", "2024-01-02"), (None, None, "2024-01-03")]


def test_rows_of_a_day_that_comes_again_are_read_once(spark, tmp_path):
    lake, (_, final) = Lake(spark, str(tmp_path / "lake"), "again"), lake_tables()["scan"]  # filed by the day in scan_time, here always "x"
    lake.create()
    lake.file_days(counted(spark, final, [("a", "2024-01-02"), ("a", "2024-01-03"), ("b", "2024-01-02"), (None, "2024-01-02"), (None, "2024-01-03")])[0], final)
    rows, seen = counted(spark, final, [("a", "2024-01-02"), ("a", "2024-01-02"), ("c", "2024-01-02"), ("a", None)])
    lake.file_days(rows, final)
    assert seen.value == 4
    found = sorted(map(tuple, lake.rows(final).select("ecodeId", "date", ARRIVAL).collect()), key=str)
    assert found == [("a", "x", "2024-01-02")] * 2 + [("a", "x", "2024-01-03"), ("c", "x", "2024-01-02"), (None, "x", "2024-01-03")]
    assert spark.table(lake.sql_name(final)).count() == 5


def test_a_day_run_again_replaces_its_own_rows_only(spark, tmp_path):
    rewards = [(2, {"ecode": "a", "create_time": "2024-01-01 10:00:00"}), (2, {"ecode": "a", "create_time": "bad"}), (3, {"ecode": "a", "create_time": "2024-01-01T11:00:00"})]
    first = written(spark, tmp_path / "a", rewards=rewards)
    run = lambda root, day: sorted(((r.ee, r.dt, r.rows) for r in daily_reward_refile(spark, root, day, str(tmp_path / "lake"), "rewards").collect()), key=lambda r: r[1] or "9")
    run(first, "20240102")
    both = [("a", "20240101", 2), ("a", None, 1)]
    assert run(first, "20240103") == both and run(first, "20240102") == both
    fewer = written(spark, tmp_path / "b", rewards=[(2, {"ecode": "b", "create_time": "2024-01-05 10:00:00"})])
    assert run(fewer, "20240102") == [("a", "20240101", 1), ("b", "20240105", 1)]
