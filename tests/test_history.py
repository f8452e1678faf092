"""Course statistics by landing day: the interval cover and small landing histories."""

import datetime as dt

from pyspark.sql import functions as F

from gradewise.operators import history
from tests.oracle import normalise

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 9, 1, 9, 0, 0)


def test_block_cover_is_exact_for_every_interval(spark):
    n_days = 70
    levels = n_days.bit_length()
    spans = spark.range(n_days).select(
        F.col("id").alias("first"), F.explode(F.sequence(F.col("id") + 1, F.lit(n_days))).alias("end")
    )
    covers = spans.select("first", "end", history._blocks(levels).alias("blocks")).collect()
    assert len(covers) == n_days * (n_days + 1) // 2
    for row in covers:
        days = []
        per_level = {}
        for block in row["blocks"]:
            size = 1 << block["level"]
            days.extend(range(block["block"] * size, (block["block"] + 1) * size))
            per_level[block["level"]] = per_level.get(block["level"], 0) + 1
        assert sorted(days) == list(range(row["first"], row["end"]))
        assert max(per_level.values()) <= 2


def lines(spark, landings):
    rows = []
    for file, landed_at, texts in landings:
        offset = 0
        for text in texts:
            rows.append((file, landed_at, offset, text))
            offset += len(text.encode()) + 1
    return spark.createDataFrame(rows, "file STRING, landed_at TIMESTAMP, offset BIGINT, line STRING")


def test_statistics_follow_relandings_day_by_day(spark):
    # Made-up landings: a.csv is corrected on day 2 and twice on day 4 (the
    # later copy wins), b.csv lands on day 1 and moves its lines to another
    # course on day 3, and a line with a bad score never counts.
    landings = [
        ("a.csv", T0, ["math,Ann,50,女,20", "math,Bob,70,男,21"]),
        ("b.csv", T0 + DAY, ["math,Cai,90,男,19", "art,Cai,x,男,19"]),
        ("a.csv", T0 + 2 * DAY, ["math,Ann,60,女,20", "math,Bob,70,男,21"]),
        ("b.csv", T0 + 3 * DAY, ["art,Cai,80,男,19"]),
        ("a.csv", T0 + 4 * DAY, ["math,Ann,10,女,20"]),
        ("a.csv", T0 + 4 * DAY + dt.timedelta(hours=3), ["math,Ann,20,女,20", "math,Bob,-1,男,21"]),
    ]
    got = sorted(normalise(r) for r in history.course_stats_by_landing_day(lines(spark, landings)).collect())
    d = [(T0 + i * DAY).date() for i in range(5)]
    assert got == [
        (d[0], "math", 70, 50, 60.0, 2),
        (d[1], "math", 90, 50, 70.0, 3),
        (d[2], "math", 90, 60, 73.0, 3),
        (d[3], "art", 80, 80, 80.0, 1),
        (d[3], "math", 70, 60, 65.0, 2),
        (d[4], "art", 80, 80, 80.0, 1),
        (d[4], "math", 20, -1, 9.0, 2),
    ]


def test_an_empty_landing_in_the_log_empties_its_file(spark):
    # Made-up landings: a.csv lands with two scores, then lands empty a day
    # later (only the landing log knows), while b.csv stays.
    data = lines(spark, [("a.csv", T0, ["math,Ann,50,女,20", "math,Bob,70,男,21"]), ("b.csv", T0, ["math,Cai,90,男,19"])])
    log = spark.createDataFrame(
        [("a.csv", T0, 10, "t1"), ("b.csv", T0, 10, "t1"), ("a.csv", T0 + DAY, 0, "t1")],
        "file STRING, landed_at TIMESTAMP, bytes BIGINT, uploader STRING",
    )
    got = sorted(normalise(r) for r in history.course_stats_by_landing_day(data, log).collect())
    assert got == [(T0.date(), "math", 90, 50, 70.0, 3), ((T0 + DAY).date(), "math", 90, 90, 90.0, 1)]
    lines_only = sorted(normalise(r) for r in history.course_stats_by_landing_day(data).collect())
    assert lines_only == [(T0.date(), "math", 90, 50, 70.0, 3)]


def test_last_day_equals_the_course_statistics_of_the_current_lines(spark, data_root):
    import os

    from gradewise.operators import reports
    from gradewise.plans import history as history_plans
    from gradewise.plans.text_reports import current_split_lines, report_rows

    tables_dir = os.path.join(data_root, "odd")
    by_day = history_plans.course_stats_by_landing_day(spark, tables_dir)
    last = by_day.agg(F.max("day")).first()[0]
    got = by_day.where(F.col("day") == last).select("course", "max_score", "min_score", "avg_score")
    current = reports.course_stats(report_rows(current_split_lines(spark, tables_dir), "course_stats"))
    assert sorted(map(normalise, got.collect())) == sorted(map(normalise, current.collect()))
