"""The reports on small hand-made tables: clean rows, shared names, ragged lines, odd numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradewise.functions.scores import parse_score
from gradewise.operators import quality, reports
from gradewise.plans.text_reports import report_rows
from gradewise.sources.lines import current_lines, split_score_lines, typed_fields
from tests.oracle import normalise

LANDED = dt.datetime(2026, 11, 1, 8, 0, 0)

# Made-up exam lines for the tests.
CLEAN = [
    "math,Ann,90,女,20",
    "math,Bob,90,男,21",
    "math,Cai,100,男,19",
    "math,Dee,59,女,22",
    "art,Ann,75,女,20",
    "art,Bob,59,男,21",
    "art,Cai,100,男,19",
    "art,Dee,100,女,22",
    "art,Eve,59,女,20",
    "语文,张三,88,男,20",
]


def lines_df(spark, lines, file="incoming/a.csv", landed_at=LANDED):
    rows, offset = [], 0
    for text in lines:
        rows.append((file, landed_at, offset, text))
        offset += len(text.encode()) + 1
    return spark.createDataFrame(rows, "file STRING, landed_at TIMESTAMP, offset BIGINT, line STRING")


def typed_table(spark, lines):
    split = typed_fields(lines_df(spark, lines))
    return split.select("course", "name", F.col("score_value").alias("score"), "gender", "age")


def rows(df):
    return sorted(normalise(r) for r in df.collect())


def test_clean_course_stats(spark):
    got = rows(reports.course_stats(typed_table(spark, CLEAN)))
    assert got == [("art", 100, 59, 78.0), ("math", 100, 59, 84.0), ("语文", 88, 88, 88.0)]


def test_clean_student_totals(spark):
    got = rows(reports.student_totals(typed_table(spark, CLEAN)))
    assert got == [
        ("Ann", 165, 82.0, (75, 90)),
        ("Bob", 149, 74.0, (59, 90)),
        ("Cai", 200, 100.0, (100, 100)),
        ("Dee", 159, 79.0, (59, 100)),
        ("Eve", 59, 59.0, (59,)),
        ("张三", 88, 88.0, (88,)),
    ]


def test_clean_transcripts_ties_and_rosters(spark):
    g = typed_table(spark, CLEAN)
    assert rows(reports.student_transcripts(g))[0] == ("Ann", "女", "20", (("art", 75), ("math", 90)))
    assert rows(reports.score_ties(g)) == [
        ("art", 59, 2, ("Bob", "Eve")),
        ("art", 100, 2, ("Cai", "Dee")),
        ("math", 90, 2, ("Ann", "Bob")),
    ]
    assert rows(reports.gender_roster(g)) == [("女", 3, ("Ann", "Dee", "Eve")), ("男", 3, ("Bob", "Cai", "张三"))]
    assert rows(reports.course_roster(g))[1] == ("math", (("Ann", 90), ("Bob", 90), ("Cai", 100), ("Dee", 59)))


# Made-up ragged lines: blank, short, trailing empty fields, only commas, an extra
# field, empty keys, and a quoted name whose comma shifts the later fields.
RAGGED = [
    "",
    "math,Bob",
    "math,Cai,70",
    "math,Dee,60,女",
    "math,Eve,50,女,",
    "math,Fay,,,",
    ",,,,",
    "math,Gus,40,男,20,extra",
    ",,30,,20",
    'math,"Lee, Jo",80,男,20',
]


def test_ragged_line_fields(spark):
    got = {r["line"]: r for r in typed_fields(lines_df(spark, RAGGED)).collect()}
    assert got[""]["n_fields"] == 1 and got[""]["course"] == "" and got[""]["name"] is None
    assert got[",,,,"]["n_fields"] == 0 and got[",,,,"]["course"] is None
    assert got["math,Eve,50,女,"]["n_fields"] == 4 and got["math,Eve,50,女,"]["age"] is None
    assert got["math,Fay,,,"]["n_fields"] == 2
    assert got["math,Gus,40,男,20,extra"]["age"] == "20"
    assert got[",,30,,20"]["course"] == "" and got[",,30,,20"]["gender"] == ""
    assert got['math,"Lee, Jo",80,男,20']["score"] == ' Jo"' and got['math,"Lee, Jo",80,男,20']["gender"] == "80"


def test_ragged_line_acceptance(spark):
    counts = {r["report"]: r for r in quality.report_acceptance_counts(lines_df(spark, RAGGED)).collect()}
    # Used by the score-parsing reports: Cai, Dee, Eve, Gus and the empty-key line.
    assert (counts["course_stats"]["n_short"], counts["course_stats"]["n_bad_score"]) == (4, 1)
    assert counts["course_stats"]["n_used"] == 5
    # Transcripts need five fields: Gus, the empty-key line and the quoted name.
    assert counts["student_transcripts"]["n_used"] == 3
    assert counts["gender_roster"]["n_used"] == 5
    assert counts["score_ties"]["n_used"] == 6
    assert all(r["n_short"] + r["n_bad_score"] + r["n_used"] == r["n_lines"] == 10 for r in counts.values())
    rejects = quality.short_line_rejects(lines_df(spark, RAGGED))
    assert rejects.where(F.col("report") == "student_transcripts").count() == 7


def test_raw_scores_are_text_for_ties(spark):
    split = typed_fields(lines_df(spark, ["c,a,87,男,1", "c,b,087,男,1", "c,d,087,女,1", "c,e,缺考,女,1"]))
    ties = rows(reports.score_ties(report_rows(split, "score_ties")))
    assert ties == [("c", "087", 2, ("b", "d"))]
    typed = rows(reports.score_ties(report_rows(split, "course_stats")))
    assert typed == [("c", 87, 3, ("a", "b", "d"))]


@pytest.mark.parametrize(
    "text,value",
    [
        ("90", 90), ("+90", 90), ("090", 90), ("-3", -3), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        (" 90", None), ("90 ", None), ("90.5", None), ("", None), ("score", None), ("2147483648", None),
        ("９０", None), ("90\r", None), ("--", None), ("+", None), ("\ufeff90", None),
    ],
)
def test_score_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "t STRING").select(parse_score(F.col("t")).alias("v")).first()["v"]
    assert got == value


def test_truncation_and_wide_sums(spark):
    g = spark.createDataFrame(
        [("a", "x", -3, "男", "1"), ("a", "x", -4, "男", "1"), ("b", "y", 2147483647, "男", "1"), ("b", "y", 1, "男", "1")],
        "course STRING, name STRING, score INT, gender STRING, age STRING",
    )
    stats = {r["course"]: r for r in reports.course_stats(g).collect()}
    assert stats["a"]["avg_score"] == -3.0
    totals = {r["name"]: r for r in reports.student_totals(g).collect()}
    assert totals["y"]["total_score"] == 2147483648
    exact = {r["course"]: r["avg_score"] for r in reports.course_stats_exact_mean(g).collect()}
    assert exact["a"] == -3.5


def test_current_lines_take_latest_landing_and_drop_redeliveries(spark):
    old = lines_df(spark, ["m,a,50,男,1", "m,b,60,女,1"], landed_at=LANDED)
    new = lines_df(spark, ["m,a,55,男,1", "m,a,55,男,1"], landed_at=LANDED + dt.timedelta(days=3))
    redelivered = new.limit(1)
    other = lines_df(spark, ["m,c,70,男,1"], file="incoming/b.csv")
    cur = current_lines(old.unionByName(new).unionByName(redelivered).unionByName(other))
    got = sorted((r["file"], r["offset"], r["line"]) for r in cur.collect())
    assert got == [("incoming/a.csv", 0, "m,a,55,男,1"), ("incoming/a.csv", 13, "m,a,55,男,1"), ("incoming/b.csv", 0, "m,c,70,男,1")]
    assert split_score_lines(old.unionByName(new)).count() == 4


def test_current_lines_are_read_twice(spark, counted):
    """Once for the newest landings and the number of lines, once for the lines."""
    lines, rows_read = counted(lines_df(spark, ["m,a,50,男,1", "m,b,60,女,1", "", "m,a,50,男,1"]))
    assert current_lines(lines).count() == 4
    assert rows_read.value == 2 * 4


def test_current_lines_of_nothing(spark):
    assert current_lines(lines_df(spark, ["m,a,50,男,1"]).limit(0)).collect() == []


def test_ranking_positions_and_order(spark):
    g = spark.createDataFrame(
        [(f"n{i:03d}", i % 7, "男", "1", "c") for i in range(300)] + [("n000", 6, "男", "1", "c")],
        "name STRING, score INT, gender STRING, age STRING, course STRING",
    )
    ranked = reports.student_ranking(g, partitions=5).collect()
    assert [r["position"] for r in ranked] == list(range(1, 301))
    keys = [(-r["total_score"], -r["avg_score"], r["name"].encode()) for r in ranked]
    assert keys == sorted(keys)


def test_relanding_summary_counts_corrections(spark):
    hour = dt.timedelta(hours=1)
    # Made-up landings of one file: the first copy, an identical resend, a
    # copy with a corrected score and one new line, then an empty copy.
    copies = [
        (LANDED, ["math,Ann,55,女,20", "math,Bob,70,男,21", "header"]),
        (LANDED + hour, ["math,Ann,55,女,20", "math,Bob,70,男,21", "header"]),
        (LANDED + 3 * hour, ["math,Ann,65,女,20", "math,Bob,70,男,21", "header", "math,Cai,80,男,19"]),
    ]
    lines = None
    for landed_at, texts in copies:
        df = lines_df(spark, texts, file="incoming/m.csv", landed_at=landed_at)
        lines = df if lines is None else lines.unionByName(df)
    log = [(ts, 1) for ts, _ in copies] + [(LANDED + 5 * hour, 0)]
    landings = spark.createDataFrame(
        [("incoming/m.csv", ts, size, "t1") for ts, size in log],
        "file STRING, landed_at TIMESTAMP, bytes BIGINT, uploader STRING",
    )
    got = sorted(normalise(r) for r in quality.relanding_summary(lines, landings).collect())
    assert [r[4:] for r in got] == [
        (2, 1.0, 1.0, 3, 0, 0, 0),
        (3, 2.0, 3.0, 4, 2, 1, 1),
        (4, 2.0, 5.0, 0, 0, 4, 0),
    ]
