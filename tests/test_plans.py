"""Plan shapes: pruned scans, no Python evaluation, shared exchanges, and the no-broadcast path."""

import os
import re
from collections import Counter

import pytest

from gradewise.plans import exam_reports, history, ingest, line_checks, text_reports
from gradewise.sources import lines as line_sources
from gradewise.sources.tables import read_score_lines
from tests.oracle import normalise

BATCH = [
    getattr(exam_reports, n)
    for n in (
        "course_stats", "student_totals", "student_ranking", "student_transcripts", "score_ties", "score_ties_long",
        "gender_roster", "gender_roster_long", "course_roster", "course_roster_long", "course_score_percentiles_approx",
        "gender_distinct_names_approx", "course_distinct_students_approx", "ambiguous_names", "duplicate_results",
        "exam_results_reports_text",
    )
] + [
    getattr(line_checks, n)
    for n in (
        "split_score_lines", "invalid_score_lines", "short_line_rejects", "report_acceptance_counts",
        "duplicate_lines", "line_quality_by_file", "relanding_changes", "uploader_line_quality", "course_retakes",
        "relanding_summary",
    )
] + [text_reports.all_reports, ingest.ingest_grades, history.course_stats_by_landing_day]


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_evaluation(spark, tables_dir, query):
    plan = query(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_course_stats_reads_two_columns_with_one_exchange(spark, tables_dir):
    plan = executed_plan(exam_reports.course_stats(spark, tables_dir))
    assert "ReadSchema: struct<course:string,score:int>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query", [exam_reports.student_totals, exam_reports.student_transcripts, exam_reports.score_ties, exam_reports.course_roster]
)
def test_list_reports_need_one_exchange(spark, tables_dir, query):
    assert executed_plan(query(spark, tables_dir)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("query", [exam_reports.student_totals, exam_reports.student_transcripts, exam_reports.score_ties])
def test_lists_are_built_once_and_behind_the_exchange(spark, tables_dir, query):
    plan = executed_plan(query(spark, tables_dir))
    assert "ObjectHashAggregate" in plan and "ObjectHashAggregate" not in plan[plan.index("Exchange hashpartitioning") :]


@pytest.mark.parametrize("query", [ingest.ingest_grades, line_checks.split_score_lines])
def test_lines_are_split_once_and_file_filters_reach_the_scan(spark, tables_dir, query):
    plan = query(spark, tables_dir).where("file = 'x' and score is not null")._jdf.queryExecution()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(file,x\)", plan.executedPlan().toString())
    text = plan.optimizedPlan().toString()
    assert text.count("split(") == 1 and not re.search(r"Filter .*split\(", text)


def test_tasks_of_the_scan_hold_no_lines(spark, tables_dir):
    """Copies are removed after the lines are dealt, so no task keeps its whole piece of the scan."""
    plan = executed_plan(line_checks.current_score_lines(spark, tables_dir))
    dealt = re.search(r"Exchange hashpartitioning\(file#\d+, landed_at#\d+, offset#\d+L?, line#\d+", plan)
    assert "HashAggregate(keys=[file" in plan[: dealt.start()]
    assert "HashAggregate(keys=[file" not in plan[dealt.end() :]


@pytest.mark.parametrize("query", [line_checks.current_score_lines, history.grade_history, line_checks.landing_audit])
def test_larger_tables_are_dealt_to_more_tasks(spark, tables_dir, query, monkeypatch):
    """What a task holds while it removes copies does not grow with the table."""
    monkeypatch.setattr(line_sources, "HELD", 100)
    tasks = -(-read_score_lines(spark, tables_dir).count() // 100)
    assert tasks > 8
    plan = executed_plan(query(spark, tables_dir))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan
    # The audit's lines are dealt a second time, by blocks of bytes.
    assert query is not line_checks.landing_audit or re.search(rf"block#\d+L?, {tasks}\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("query", [history.grade_history, history.course_stats_by_landing_day])
def test_histories_deal_lines_before_they_remove_copies(spark, tables_dir, query):
    assert re.search(r"Exchange hashpartitioning\(file#\d+, landed_at#\d+, offset#\d+L?, line#\d+, \d+\), REPARTITION_BY_NUM", executed_plan(query(spark, tables_dir)))


def test_copied_uploads_compare_results_and_never_whole_lines(spark, tables_dir):
    plan = executed_plan(line_checks.copied_uploads(spark, tables_dir))
    assert not re.search(r"Exchange hashpartitioning\([^)]*line#", plan)


@pytest.mark.parametrize("report", [text_reports.course_roster_report, text_reports.gender_roster_report])
def test_rosters_are_sorted_and_written_in_parts(spark, tables_dir, report):
    """No task sorts all names of a large course or gender."""
    assert re.search(r"Exchange hashpartitioning\((course|gender)#\d+, _groupingexpression#\d+", executed_plan(report(spark, tables_dir)))


def test_the_audit_deals_lines_before_it_counts_copies(spark, tables_dir):
    plan = executed_plan(line_checks.landing_audit(spark, tables_dir))
    assert re.search(r"Exchange hashpartitioning\(file#\d+, landed_at#\d+, offset#\d+L?, \d+\), REPARTITION_BY_NUM", plan)


def test_all_reports_split_the_lines_once(spark, tables_dir):
    plan = executed_plan(text_reports.all_reports(spark, tables_dir))
    assert len(re.findall(r"Generate explode\(array\(struct\(fields", plan)) == 1


def test_reports_on_students_use_the_shared_exchange(spark, tables_dir):
    """Totals, transcripts and the names of a gender need no shuffle of their own behind the shared one."""
    plan = executed_plan(text_reports.all_reports(spark, tables_dir))
    own = [line for line in plan.split("\n") if "ReusedExchange" not in line]
    assert len(re.findall(r"Exchange hashpartitioning\((?:gender#\d+, )?name#", "\n".join(own))) == 1


def test_line_reports_share_one_scan_and_exchange(spark, tables_dir):
    plan = executed_plan(text_reports.all_reports(spark, tables_dir))
    assert plan.count("ReusedExchange") >= 5


@pytest.mark.parametrize(
    "query",
    [
        line_checks.duplicate_lines,
        line_checks.relanding_changes,
        line_checks.course_retakes,
        line_checks.relanding_summary,
        text_reports.all_reports,
        ingest.ingest_grades,
    ],
)
def test_same_rows_without_broadcast(spark, data_root, query):
    tables_dir = os.path.join(data_root, "odd")
    expected = Counter(map(normalise, query(spark, tables_dir).collect()))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = query(spark, tables_dir)
        plan = executed_plan(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert Counter(map(normalise, df.collect())) == expected
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_lines_spread_on_the_whole_line_key_before_an_unbroadcast_join(spark, data_root):
    """Without a broadcast, the de-duplication shuffles on all four line columns
    before the latest-landing join, so a file holding most lines is not one task."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = executed_plan(line_checks.current_score_lines(spark, os.path.join(data_root, "odd")))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    spread = re.search(r"Exchange hashpartitioning\(file#\d+, landed_at#\d+, offset#\d+L?, line#\d+", plan)
    assert spread is not None
    assert plan.index("SortMergeJoin") < spread.start()


def test_a_file_holding_most_lines_is_split_at_the_join(spark):
    """One file with 30 times the lines of all others: adaptive execution splits it."""
    import datetime as dt

    from pyspark.sql import functions as F

    from gradewise.sources.lines import current_lines

    landed = F.lit(dt.datetime(2026, 11, 1)).cast("timestamp")
    # Made-up lines: a hot file of 60,000 results and 200 small files.
    hot = spark.range(60000).select(
        F.lit("hot.csv").alias("file"),
        landed.alias("landed_at"),
        (F.col("id") * 20).alias("offset"),
        F.concat(F.lit("math,s"), F.col("id").cast("string"), F.lit(",70,女,20")).alias("line"),
    )
    small = spark.range(2000).select(
        F.concat(F.lit("f"), (F.col("id") % 200).cast("string"), F.lit(".csv")).alias("file"),
        landed.alias("landed_at"),
        F.col("id").alias("offset"),
        F.concat(F.lit("art,c"), F.col("id").cast("string"), F.lit(",70,男,19")).alias("line"),
    )
    lines = hot.unionByName(small.unionByName(small))
    expected = sorted(current_lines(lines).collect())
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = current_lines(lines)
        plan = executed_plan(df)
        assert "SortMergeJoin(skew=true)" in plan
        assert sorted(df.collect()) == expected
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
