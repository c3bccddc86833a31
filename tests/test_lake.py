"""Re-filing by event day, on log lines made up for the test."""

from prizeflow.layouts import PRIZE, SCAN
from prizeflow.plans.catalog import daily_refile, promote_prize_day
from prizeflow.plans.lake import PRIZE_STAGING, compact, crowded_partitions, land, read_staging, staged_prize_rows


def line(layout, **values):
    fields = ["x"] * layout.size
    for name, value in values.items():
        fields[layout.fields.index(name)] = value
    return "|".join(fields)


def root(spark, path, created):
    rows = [(f"prize/2024010{d}/a.log", k, line(PRIZE, ecode="t1", createTime=f"{day} 10:00:00")) for k, (d, day) in enumerate(created, 1)]
    spark.createDataFrame(rows, "src_file string, line_no long, line string").write.parquet(f"{path}/prize_lines.parquet")
    scans = [("scan/2024-01-02/a.log", 1, line(SCAN, ecode="t1", scanTime="2024-01-01 09:00:00"))]
    spark.createDataFrame(scans, "src_file string, line_no long, line string").write.parquet(f"{path}/scan_lines.parquet")
    return str(path)


def test_running_again_replaces_whole_days(spark, tmp_path):
    lake = str(tmp_path / "lake")
    first = root(spark, tmp_path / "a", [(2, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-02")])
    run = lambda source: {(r.kind, r.event_day): r.rows for r in daily_refile(spark, source, path=lake).collect()}
    expected = {("prize", "20240101"): 2, ("prize", "20240102"): 1, ("scan", "2024-01-01"): 1}
    assert run(first) == expected and run(first) == expected
    corrected = root(spark, tmp_path / "b", [(2, "2023-12-31")])  # the day comes again with one row, dated anew
    assert run(corrected) == {("prize", "20231231"): 1, ("prize", "20240102"): 1, ("scan", "2024-01-01"): 1}


def test_promoting_a_day_again_leaves_the_others(spark, tmp_path):
    run = lambda source, day: {(r.ee, r.dt): r.rows for r in promote_prize_day(spark, source, day, str(tmp_path / "lake"), "promoted").collect()}
    first = root(spark, tmp_path / "a", [(2, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-01")])
    assert run(first, "20240102") == {("t1", "20240101"): 2} and run(first, "20240103") == {("t1", "20240101"): 1}
    assert run(root(spark, tmp_path / "b", [(2, "2024-01-01")]), "20240102") == {("t1", "20240101"): 1}
    assert spark.table("promoted.prize_details").count() == 2


def test_compaction_rewrites_only_partitions_of_small_files(spark, tmp_path):
    path = str(tmp_path / "staging")
    lines = lambda day, n: spark.createDataFrame([(f"prize/{day}/a.log", k, line(PRIZE, ecode="007", logid=str(k))) for k in range(n)], "src_file string, line_no long, line string")
    land(staged_prize_rows(lines("20240102", 5)), path)
    for _ in range(3):
        land(staged_prize_rows(lines("20240103", 4)), path)
    files = lambda day: {p.name for p in (tmp_path / "staging" / "ee=007" / f"dt={day}").glob("*.parquet")}
    rows, alone = sorted(map(tuple, read_staging(spark, path).collect())), files("20240102")
    assert len(files("20240103")) == 3
    compact(spark, path, PRIZE_STAGING, ("ee", "dt"))
    assert len(files("20240103")) == 1 and files("20240102") == alone
    assert sorted(map(tuple, read_staging(spark, path).collect())) == rows


def test_crowded_partitions_are_told_without_reading_rows(spark, tmp_path):
    path = str(tmp_path / "staging")
    for tenants in (["007", "", "7"], ["007", ""]):
        lines = [(f"prize/20240102/{len(tenants)}.log", k, line(PRIZE, ecode=t)) for k, t in enumerate(tenants)]
        land(staged_prize_rows(spark.createDataFrame(lines, "src_file string, line_no long, line string")), path)
    crowded = crowded_partitions(spark, path, PRIZE_STAGING, ("ee", "dt"), 1 << 20)
    assert sorted(map(tuple, crowded.collect()), key=str) == [("007", "20240102"), (None, "20240102")]
    assert crowded_partitions(spark, path, PRIZE_STAGING, ("ee", "dt"), 1).isEmpty()
    plan = crowded._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan and "content" not in plan
