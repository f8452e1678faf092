"""Report and ingest jobs: byte-exact text, key order, refused reruns, quarantine and counts."""

import datetime as dt
import glob
import os
import uuid

import pytest

from gradewise.plans import exam_reports, incremental, ingest, text_reports
from gradewise.plans.incremental import current_store_lines, ingest_new_landings, lines_of, pending_landings, quarantine, score_table

T0 = dt.datetime(2026, 11, 1, 8, 0, 0)

# Made-up score files for the tests: one clean file, one with a header, a bad
# score and a Windows line end, and one that lands again with a correction.
FILES = {
    ("incoming/math.csv", T0): ["math,Ann,90,女,20", "math,Bob,90,男,21", "math,Cai,100,男,19", "math,Dee,59,女,22"],
    ("incoming/art.csv", T0): [
        "course,name,score,gender,age",
        "art,Ann,75,女,20",
        "art,Bob,缺考,男,21",
        "art,Eve,59,女,20\r",
    ],
    ("incoming/re.csv", T0): ["re,Zed,10,男,30"],
    ("incoming/re.csv", T0 + dt.timedelta(days=2)): ["re,Zed,20,男,30", "re,Zed,20,男,30"],
}


@pytest.fixture()
def tables_dir(spark, scratch):
    root = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    rows, landings = [], []
    for (file, landed_at), lines in FILES.items():
        offset = 0
        for text in lines:
            rows.append((file, landed_at, offset, text))
            offset += len(text.encode()) + 1
        landings.append((file, landed_at, offset, "t00001"))
    rows.append(rows[0])  # a loader redelivery
    spark.createDataFrame(rows, "file STRING, landed_at TIMESTAMP, offset BIGINT, line STRING").write.parquet(
        os.path.join(root, "score_lines.parquet")
    )
    spark.createDataFrame(landings, "file STRING, landed_at TIMESTAMP, bytes BIGINT, uploader STRING").write.parquet(
        os.path.join(root, "landed_files.parquet")
    )
    return root


def read_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


def test_fail_mode_writes_nothing(spark, scratch, tables_dir):
    out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
    with pytest.raises(ValueError, match="invalid score"):
        text_reports.write_line_reports(spark, tables_dir, out, reports=("course_stats",), on_invalid="fail")
    assert not os.path.exists(os.path.join(out, "course_stats"))
    assert not glob.glob(os.path.join(scratch, "checkpoints", "*", "job-*"))


def test_jobs_leave_no_staged_data(spark, scratch, tables_dir):
    out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
    text_reports.write_line_reports(spark, tables_dir, out, reports=("course_stats",), on_invalid="drop")
    ingest.run_ingest(spark, tables_dir, f"{out}/typed", f"{out}/quarantine")
    assert not glob.glob(os.path.join(scratch, "checkpoints", "*", "job-*"))


def test_all_reports_text_and_refused_rerun(spark, scratch, tables_dir):
    out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
    quarantine = os.path.join(scratch, f"q-{uuid.uuid4().hex[:8]}")
    rejects = os.path.join(scratch, f"r-{uuid.uuid4().hex[:8]}")
    run = text_reports.write_all_reports(spark, tables_dir, out, rejects_dir=rejects, quarantine_dir=quarantine)
    assert run.lines == 10 and run.invalid == 2
    assert sorted(os.listdir(out)) == sorted(text_reports.render.REPORT_TEXT)

    stats = read_text(os.path.join(out, "course_stats"))
    assert stats == (
        "art\t的最高分:75    最低分:59    平均分:67.0\n"
        "math\t的最高分:100    最低分:59    平均分:84.0\n"
        "re\t的最高分:20    最低分:20    平均分:20.0\n"
    ).encode()
    ties = read_text(os.path.join(out, "score_ties"))
    assert ties == "math\t90\t一共有2名学生,他们的名字是：Ann,Bob,\nre\t20\t一共有2名学生,他们的名字是：Zed,Zed,\n".encode()
    transcripts = read_text(os.path.join(out, "student_transcripts")).decode().split("\n")
    keys = [line.split("\t")[0] for line in transcripts if "\t" in line]
    assert keys == sorted(keys, key=str.encode)
    assert "Eve-女-20\r\tart-59   " in transcripts
    roster = read_text(os.path.join(out, "course_roster")).decode()
    assert roster.startswith("art\t\nAnn：75   Bob：缺考   Eve：59   \ncourse\t\nname：score   \n")

    assert sorted(r["score_text"] for r in spark.read.parquet(quarantine).collect()) == ["score", "缺考"]
    assert spark.read.parquet(rejects).count() == 0

    before = read_text(os.path.join(out, "course_stats"))
    with pytest.raises(FileExistsError):
        text_reports.write_all_reports(spark, tables_dir, out)
    assert read_text(os.path.join(out, "course_stats")) == before


def test_tagged_reports_writer(spark, scratch, tables_dir):
    typed = ingest.ingest_grades(spark, tables_dir).select("course", "name", "score", "gender", "age")
    typed.write.parquet(os.path.join(tables_dir, "exam_results.parquet"))
    out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
    records = exam_reports.exam_results_reports_text(spark, tables_dir)
    text_reports.write_tagged_reports(records, out, spark)
    stats = read_text(os.path.join(out, "course_stats")).decode()
    # The header and 缺考 lines were quarantined, so art keeps two scores.
    assert stats.splitlines()[0] == "art\t的最高分:75    最低分:59    平均分:67.0"
    with pytest.raises(FileExistsError):
        text_reports.write_tagged_reports(records, out, spark)


def test_ingest_job_counts(spark, scratch, tables_dir):
    table = os.path.join(scratch, f"t-{uuid.uuid4().hex[:8]}")
    quarantine = os.path.join(scratch, f"q-{uuid.uuid4().hex[:8]}")
    counts = ingest.run_ingest(spark, tables_dir, table, quarantine)
    assert (counts.read, counts.written, counts.quarantined) == (10, 8, 2)
    rows = {(r["file"], r["offset"]): r for r in spark.read.parquet(table).collect()}
    assert rows[("incoming/re.csv", 0)]["score"] == 20 and len([k for k in rows if k[0] == "incoming/re.csv"]) == 2
    assert rows[("incoming/art.csv", 69)]["age"] == "20\r"


def test_incremental_store_reruns(spark, scratch, tables_dir):
    store = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    lines = spark.read.parquet(os.path.join(tables_dir, "score_lines.parquet"))
    landings = spark.read.parquet(os.path.join(tables_dir, "landed_files.parquet")).where("file <> 'incoming/math.csv'")  # not logged
    late = "landed_at > timestamp'2026-11-02'"
    assert score_table(current_store_lines(spark, store)).count() == 0
    assert ingest_new_landings(spark, landings.where(late), lines.where(late), store).read == 2
    assert ingest_new_landings(spark, landings, lines, store).read == 9
    assert ingest_new_landings(spark, landings, lines, store).read == 0
    # A run that stopped before it recorded its landing, and an empty landing that replaces a file.
    spark.read.parquet(f"{store}/lines").where("file = 'incoming/art.csv'").coalesce(1).write.mode("append").partitionBy("quarantined").parquet(f"{store}/lines")
    current = current_store_lines(spark, store)
    got = sorted((r["file"], r["offset"], r["score"]) for r in score_table(current).collect())
    expected = sorted((r["file"], r["offset"], r["score"]) for r in ingest.ingest_grades(spark, tables_dir).collect())
    assert got == expected
    assert sorted(r["score_text"] for r in quarantine(current).collect()) == ["score", "缺考"]
    empty = spark.createDataFrame([("incoming/art.csv", T0 + dt.timedelta(days=9))], "file STRING, landed_at TIMESTAMP")
    assert ingest_new_landings(spark, empty, lines.limit(0), store).read == 0
    assert score_table(current_store_lines(spark, store)).where("file = 'incoming/art.csv'").count() == 0


def test_a_run_reads_its_lines_twice(spark, scratch, tables_dir, counted):
    """Once to find the new landings and once to take their lines; the counts come from the write itself."""
    store = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    table = spark.read.parquet(os.path.join(tables_dir, "score_lines.parquet"))
    landings = spark.read.parquet(os.path.join(tables_dir, "landed_files.parquet"))
    lines, rows_read = counted(table)
    counts = ingest_new_landings(spark, landings, lines, store)
    assert (counts.read, counts.written, counts.quarantined) == (11, 9, 2)
    assert rows_read.value == 2 * table.count()
    assert spark.read.parquet(f"{store}/lines").count() == 11
    assert len(glob.glob(f"{store}/lines/*/part-*")) == 2  # a small run leaves few files


def test_large_runs_are_dealt_to_more_tasks(spark, scratch, tables_dir, monkeypatch):
    """What a task holds while it writes does not grow with the run."""
    monkeypatch.setattr(incremental, "LINES_PER_TASK", (1, 1))
    store = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    lines = spark.read.parquet(os.path.join(tables_dir, "score_lines.parquet"))
    assert lines_of(pending_landings(spark, lines, lines, store), lines).rdd.getNumPartitions() == 12


def test_store_reads_only_the_pending_landing_times(spark, scratch, tables_dir):
    store = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    lines = spark.read.parquet(os.path.join(tables_dir, "score_lines.parquet"))
    landings = spark.read.parquet(os.path.join(tables_dir, "landed_files.parquet"))
    late = "landed_at > timestamp'2026-11-02'"
    taken = lines_of(pending_landings(spark, landings.where(late), lines.where(late), store).checkpoint(eager=True), lines)
    saved = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = taken._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", saved)
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    scan = scan[scan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(landed_at," in scan and "LessThanOrEqual(landed_at," in scan
    assert sorted((r["file"], r["offset"]) for r in taken.collect()) == [("incoming/re.csv", 0), ("incoming/re.csv", 17)]


def test_command_line_runs_a_query_and_an_ingest(spark, scratch, tables_dir):
    from gradewise.__main__ import main
    from gradewise.plans import line_checks
    from gradewise.session import recommended_conf

    saved = {k: spark.conf.get(k, None) for k in recommended_conf() if spark.conf.isModifiable(k)}
    run = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    try:
        out = os.path.join(run, "relanding_summary")
        assert main(["query", "relanding_summary", "--tables", tables_dir, "--out", out]) == 0
        expected = sorted(tuple(r) for r in line_checks.relanding_summary(spark, tables_dir).collect())
        assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == expected
        store = os.path.join(run, "store")
        assert main(["ingest-incremental", "--tables", tables_dir, "--store", store]) == 0
        assert score_table(current_store_lines(spark, store)).count() == ingest.ingest_grades(spark, tables_dir).count()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
