"""Whole landings on tables made up for the tests: audit, history, copies, unusual scores, plain files."""

import datetime as dt
import glob
import os
import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from gradewise.operators import landings
from gradewise.plans import history, ingest, score_export, text_reports
from tests.oracle import normalise

T0 = dt.datetime(2026, 11, 1, 8)
LINES = "file STRING, landed_at TIMESTAMP, offset BIGINT, line STRING"
LOG = "file STRING, landed_at TIMESTAMP, bytes BIGINT"


def day(n):
    return T0 + dt.timedelta(days=n)


def placed(file, landed_at, texts):
    """Line rows with the offsets that the texts have in a file."""
    rows, at = [], 0
    for text in texts:
        rows.append((file, landed_at, at, text))
        at += len(text.encode()) + 1
    return rows


@pytest.fixture()
def folder(scratch):
    return os.path.join(scratch, f"landings-{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("block", [7, 64, landings.BLOCK])
def test_audit_finds_every_uncovered_byte(spark, block):
    rng = random.Random(block)
    log, rows, want = [], [], {}
    for i in range(40):
        size = rng.choice([0, 1, 30, 200, 500])
        covered = set()
        for offset in rng.sample(range(-5, 520), rng.randrange(0, 40)):
            text = rng.choice("a好") * rng.randrange(0, 30)
            copies = rng.choice([1, 1, 3])
            rows += [(f"f{i}", T0, offset, text)] * copies
            covered |= set(range(offset, offset + len(text.encode()) + 1))
            n, extra = want.get(i, (0, 0))[:2]
            want[i] = (n + 1, extra + copies - 1)
        logged = i % 9 != 0
        if logged:
            log.append((f"f{i}", T0, size))
        missing = [p for p in range(size) if p not in covered]
        if logged or i in want:
            want[i] = (*want.get(i, (0, 0)), *((size, len(missing)) if logged else (None, None)), missing[0] if logged and missing else None)
    found = landings.landing_audit(spark.createDataFrame(log, LOG), spark.createDataFrame(rows, LINES), block).collect()
    assert {int(r.file[1:]): (r.n_lines, r.n_redelivered, r.logged_bytes, r.missing_bytes, r.first_missing) for r in found} == want


def test_history_at_any_moment_is_the_ingest_of_that_moment(spark, folder):
    rows = [
        *placed("a", day(0), ["c,Ann,1", "c,Bob,x", "", ",,"]),
        *placed("a", day(2), ["c,Ann,2,女,20"]),
        *placed("b", day(1), ["c,Cai,3", "c,Cai,3"]),
    ]
    log = [("a", day(0), 30), ("a", day(2), 15), ("a", day(5), 0), ("b", day(1), 16)]  # the file comes back empty
    spark.createDataFrame([*rows, rows[0]], LINES).write.parquet(f"{folder}/score_lines.parquet")
    spark.createDataFrame(log, LOG).withColumn("uploader", F.lit(None).cast("string")).write.parquet(f"{folder}/landed_files.parquet")
    counts = history.write_grade_history(spark, folder, f"{folder}/history", f"{folder}/bad")
    assert (counts.read, counts.written, counts.quarantined) == (7, 6, 1)
    assert [r.line for r in spark.read.parquet(f"{folder}/bad").collect()] == ["c,Bob,x"]
    table = spark.read.parquet(f"{folder}/history")
    lines, landed = spark.read.parquet(f"{folder}/score_lines.parquet"), spark.createDataFrame(log, LOG)
    for n, size in ((-1, 0), (0, 3), (1, 5), (2, 3), (4, 3), (5, 2)):
        moment = F.lit(day(n))
        then = ingest.ingest_lines(ingest.current_lines(lines.where(F.col("landed_at") <= moment), landed.where(F.col("landed_at") <= moment)))
        now = history.as_of(table, moment).withColumnRenamed("valid_from", "landed_at").select(*then.columns)
        assert sorted(map(str, now.collect())) == sorted(map(str, then.collect()))
        assert now.count() == size
    with pytest.raises(FileExistsError):
        history.write_grade_history(spark, folder, f"{folder}/history", f"{folder}/bad2")


def test_copies_with_a_few_changed_lines_are_found(spark):
    rng = random.Random(4)

    def score_list(n):
        return [(f"c{rng.randrange(3)}", f"student {rng.randrange(10**6)}", rng.randrange(101)) for _ in range(n)]

    lists = {"first": score_list(60), "other": score_list(60), "small": score_list(5)}
    lists["changed"] = [*lists["first"][:55], *score_list(5)]
    lists["half"] = [*lists["first"][:30], *score_list(30)]
    lists["again"] = lists["changed"] + lists["changed"][:9]  # repeated lines don't matter
    lists["small too"] = [*lists["small"][:4]]  # 4 of 5 is just enough
    lists["part"] = lists["small"][:3]
    rows = [(name, day(i), *r) for i, (name, results) in enumerate(lists.items()) for r in results]
    rows.append(("empty", day(3), "c", "nobody", None))
    found = landings.copied_uploads(spark.createDataFrame(rows, "file STRING, landed_at TIMESTAMP, course STRING, name STRING, score INT")).collect()
    sets = {name: set(results) for name, results in lists.items()}
    names = list(lists)
    want = {}
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both / len(sets[a] | sets[b]) >= 0.8:
                want[b, a] = both
    assert {(r.file, r.source_file): r.n_shared for r in found} == want
    assert want.keys() == {("changed", "first"), ("again", "first"), ("again", "changed"), ("small too", "small")}


RESULTS_SCHEMA = "file STRING, landed_at TIMESTAMP, course STRING, name STRING, score INT"


def test_copies_of_lists_with_missing_names_and_repeated_results(spark):
    """Made-up lists: missing fields are equal to each other, repeats count once, and no lines give no pairs."""
    lists = {"a": [(None, None, 1), ("c", None, 2), ("c", "", 3)] * 3, "b": [(None, None, 1), ("c", None, 2), ("c", "", 3)], "c": [("c", "", 3), ("c", None, None)]}
    typed = spark.createDataFrame([(name, day(0), *r) for name, results in lists.items() for r in results], RESULTS_SCHEMA)
    assert [(r.file, r.source_file, r.n_shared, r.likeness) for r in landings.copied_uploads(typed).collect()] == [("b", "a", 3, 1.0)]
    assert landings.copied_uploads(typed.limit(0)).collect() == []


def test_results_are_dealt_before_tasks_hold_them_and_compared_once(spark, monkeypatch):
    typed = spark.range(100).selectExpr(
        "concat('f', id % 2) AS file", "timestamp'2026-11-01' AS landed_at", "'math' AS course", "concat('s', id div 2) AS name", "int(id div 2) AS score"
    )
    dealt = []

    def kept(results, tasks, original=landings.shared_results):
        dealt.append((tasks, original(results, tasks)))
        return dealt[0][1]

    monkeypatch.setattr(landings, "shared_results", kept)
    monkeypatch.setattr(landings, "COMPARED", 5)
    found = landings.copied_uploads(typed)
    assert [(r.file, r.source_file, r.n_shared) for r in found.collect()] == [("f1", "f0", 50)]
    # What follows reads the compared results and does not sort them again.
    assert "course#" not in found._jdf.queryExecution().optimizedPlan().toString()
    [(tasks, results)] = dealt
    plan = results._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan)
    assert tasks == 20 and [int(n) for _, n in exchanges] == [20, 20]
    assert "HashAggregate" not in plan[plan.rindex("Exchange hashpartitioning") :]


def test_a_file_on_another_scale_stands_out(spark):
    rng = random.Random(1)
    rows = [(f"f{i}", day(i), "math", min(100, round(rng.gauss(70, 10))) // (20 if i == 3 else 1)) for i in range(8) for _ in range(200)]
    typed = spark.createDataFrame([*rows, ("g", T0, "alone", 5)], "file STRING, landed_at TIMESTAMP, course STRING, score INT")
    found = landings.unusual_landings(typed).collect()
    assert found[0].file == "f3" and found[0].distance == 1 and found[0].strength > 10
    assert len(found) == 8 and all(r.strength < 4 and r.n_scores == 200 and r.n_others == 1400 for r in found[1:])


# One file with Windows line ends and a byte-order mark, and one with old Macintosh line ends; made up for the test.
WINDOWS = "﻿art,Ann,90,女,20\r\nart,Bob,71,男,21\r\n\r\nart,Ann,90,女,20\r\nart,Cy,x,男\r\n"
MACINTOSH = "art,﻿Dee,71\rart,Bob\r﻿art,Eve,-7,女,19"
TEXTS = {
    "course_stats": ["art\t的最高分:90    最低分:71    平均分:80.0", "﻿art\t的最高分:-7    最低分:-7    平均分:-7.0"],
    "student_totals": [
        "Ann\t的总分:180 平均分:90.0 该生的成绩从低到高排序是:90  90  ",
        "Bob\t的总分:71 平均分:71.0 该生的成绩从低到高排序是:71  ",
        "Eve\t的总分:-7 平均分:-7.0 该生的成绩从低到高排序是:-7  ",
        "﻿Dee\t的总分:71 平均分:71.0 该生的成绩从低到高排序是:71  ",
    ],
    "student_transcripts": ["Ann-女-20\tart-90   art-90   ", "Bob-男-21\tart-71   ", "Eve-女-19\t﻿art--7   "],
    "score_ties": ["art\t71\t一共有2名学生,他们的名字是：Bob,﻿Dee,", "art\t90\t一共有2名学生,他们的名字是：Ann,Ann,"],
    "gender_roster": ["女\t生一共有2名,他们的名字是：Ann,Eve,", "男\t生一共有2名,他们的名字是：Bob,Cy,"],
    "course_roster": ["art\t\nAnn：90   Ann：90   Bob：71   Cy：x   ﻿Dee：71   ", "﻿art\t\nEve：-7   "],
}


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_reports_on_plain_files_byte_for_byte(spark, folder, split_bytes):
    os.makedirs(f"{folder}/in/2026/11")
    for name, text in (("windows (1).csv", WINDOWS), ("2026/11/旧.csv", MACINTOSH)):
        with open(f"{folder}/in/{name}", "wb") as out:
            out.write(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        with pytest.raises(ValueError, match="invalid score"):
            text_reports.write_line_reports(spark, None, f"{folder}/out", score_files=f"{folder}/in")
        assert not os.path.exists(f"{folder}/out")
        run = text_reports.write_line_reports(
            spark, None, f"{folder}/out", on_invalid="drop", quarantine_dir=f"{folder}/bad", score_files=f"{folder}/in"
        )
        lazy = text_reports.score_file_reports(spark, f"{folder}/in").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert run.lines == 8 and run.invalid == 1 and run.short["course_stats"] == 2 and run.short["student_transcripts"] == 4
    assert [r.line for r in spark.read.parquet(f"{folder}/bad").collect()] == ["art,Cy,x,男"]
    for report, lines in TEXTS.items():
        parts = sorted(glob.glob(f"{folder}/out/{report}/part-*"))
        assert b"".join(open(p, "rb").read() for p in parts).decode() == "".join(line + "\n" for line in lines)
        assert sorted(f"{r.key}\t{r.value}" for r in lazy if r.report == report) == sorted(lines)


def test_exported_files_read_back_exactly(spark, folder):
    # Made-up rows: ones that fit the layout, then ones that don't.
    fits = [("c", "n", 70, None, None), ("", None, None, None, None), ("c", "", 1, "", "20"), (" c ", "n", -5, "女", "x"), ("c", "n", 70, None, None)]
    unfit = [
        (None, "n", 70, "女", "20"), ("c", "n", None, "女", "20"), (None,) * 5, ("c", "n", 70, "女", ""), ("c", "", None, None, None),
        ("a,b", "n", 1, "女", "20"), ("c", "n\r", 1, "女", "20"), ("c", "n", 1, "女\n", "20"), ("﻿c", "n", 1, "女", "20"),
    ]
    g = spark.createDataFrame([*fits, *unfit], "course STRING, name STRING, score INT, gender STRING, age STRING")
    with pytest.raises(ValueError, match="do not fit"):
        score_export.write_score_files(g, f"{folder}/out")
    score_export.write_score_files(g, f"{folder}/out", f"{folder}/bad")
    back = ingest.ingest_lines(text_reports.read_score_files(spark, f"{folder}/out").withColumn("offset", F.lit(0)))
    assert sorted(map(str, map(normalise, back.select(*g.columns).collect()))) == sorted(map(str, fits))
    assert sorted(map(str, map(normalise, spark.read.parquet(f"{folder}/bad").collect()))) == sorted(map(str, unfit))
    with pytest.raises(FileExistsError):
        score_export.write_score_files(g, f"{folder}/out", f"{folder}/bad2")
    assert not os.path.exists(f"{folder}/bad2")
