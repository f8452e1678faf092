"""Tables fed by streams whose batches cut landings anywhere."""

import datetime as dt

import pytest

from gradewise.operators import reports
from gradewise.plans.incremental import quarantine, score_table
from gradewise.plans.text_reports import report_rows
from gradewise.sources.lines import current_lines, typed_fields
from gradewise.sources.tables import SCORE_LINES_SCHEMA
from gradewise.streaming.ingest_stream import STREAM_REPORTS, current_stream_lines, report_result, score_line_stream, start_ingest_stream

DAY = dt.datetime(2026, 9, 1)


def landing(spark, scores, day=0, start=0, file="incoming/a.csv"):
    """Made-up lines for the test: one course, a student per line."""
    rows = {"file": file, "landed_at": DAY + dt.timedelta(days=day)}
    lines = [{**rows, "offset": start + i * 30, "line": f"math,s{start + i},{s},男,20"} for i, s in enumerate(scores)]
    return spark.createDataFrame(lines, SCORE_LINES_SCHEMA)


@pytest.fixture()
def stream(spark, tmp_path):
    """Deliver lines to a feed and run the stream until it has taken them; returns the feed so far and the table."""
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")

    def deliver(lines, files=1):
        lines.repartition(files).write.mode("append").parquet(feed)
        query = start_ingest_stream(score_line_stream(spark, feed, 1), table, str(tmp_path / "checkpoint"), available_now=True)
        query.awaitTermination()
        return spark.read.parquet(feed), table

    return deliver


def test_a_landing_in_several_files_arrives_whole(spark, stream):
    lines = landing(spark, [*range(90), "x"] * 2)
    for files in (4, 2):  # the second time everything is delivered again
        current = current_stream_lines(spark, stream(lines, files)[1])
        assert (score_table(current).count(), quarantine(current).count()) == (180, 2)
        assert quarantine(current).where("line like 'math,s%,x,%'").count() == 2


def test_the_table_is_packed_tightly(spark, stream):
    files = spark.read.parquet(stream(landing(spark, range(30)))[1]).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_reports_follow_every_delivery(spark, stream):
    deliveries = [
        landing(spark, [i % 7 for i in range(30)]), landing(spark, [99, 5, "x"], file="incoming/b.csv"),
        landing(spark, [10], day=1, file="incoming/b.csv"), landing(spark, [77], day=-1, file="incoming/b.csv"),  # a correction, then an old copy
    ]
    for lines in deliveries:
        so_far, table = stream(lines)
        for report in STREAM_REPORTS:
            want = getattr(reports, report)(report_rows(typed_fields(current_lines(so_far)), report, "drop"))
            want = want.drop("names") if report in ("score_ties", "gender_roster") else want
            assert sorted(map(str, report_result(spark, report, table).collect())) == sorted(map(str, want.collect()))
