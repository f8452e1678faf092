"""Comparable student scores against a dense least-squares solution."""

import math
import uuid

import numpy as np
import pytest

from gradewise.plans import exam_reports
from gradewise.sources.tables import EXAM_RESULTS_SCHEMA


def solved(rows):
    """Levels and offsets of the complete rows, by a dense solver with one more equation for each group."""
    rows = [r for r in rows if None not in r]
    students, courses = sorted({(r[1], r[3], r[4]) for r in rows}), sorted({r[0] for r in rows})
    at = {**{s: i for i, s in enumerate(students)}, **{(c,): len(students) + i for i, c in enumerate(courses)}}
    group = list(range(len(at)))
    for r in rows:  # groups by relabelling
        a, b = group[at[r[1], r[3], r[4]]], group[at[(r[0],)]]
        group = [a if g == b else g for g in group]
    used = np.zeros((len(rows) + len(set(group)), len(at)))
    scores = np.zeros(len(used))
    for i, r in enumerate(rows):
        used[i, [at[r[1], r[3], r[4]], at[(r[0],)]]] = 1
        scores[i] = r[2]
        used[len(rows) + sorted(set(group)).index(group[at[(r[0],)]]), at[(r[0],)]] += 1
    answer = np.linalg.lstsq(used, scores, rcond=None)[0]
    return {s: answer[at[s]] for s in students}, {c: answer[at[(c,)]] for c in courses}


def written(spark, scratch, rows):
    root = f"{scratch}/adjusted-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(rows, EXAM_RESULTS_SCHEMA).write.parquet(f"{root}/exam_results.parquet")
    return root


def test_scores_and_offsets_are_the_least_squares_solution(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(f"c{c}", f"s{s}", int(60 + s % 30 + 2 * c + rng.integers(-9, 9)), "f", "20") for s in range(80) for c in rng.choice(12, 4)]
    rows += [(f"chain{i + d}", f"link{i}", 50 + 7 * i * d, "m", "") for i in range(15) for d in (0, 1)]  # a group held together by single students
    rows += [("alone", "s0", 70, "m", "31"), ("alone", "s0", 75, "m", "31"), ("alone", "x", 999, "m", "31")]  # one course
    rows += [("c1", "s1", None, "f", "20"), (None, "s1", 5, "f", "20"), ("c1", None, 5, "f", "20"), ("c1", "s1", 5, None, "20"), rows[0]]
    root = written(spark, scratch, rows)
    exam_reports.write_comparable_scores(spark, root, f"{root}/scores", f"{root}/offsets")
    levels, offsets = solved(rows)
    found = {(r.name, r.gender, r.age): r for r in spark.read.parquet(f"{root}/scores").collect()}
    assert found.keys() == levels.keys()
    assert all(math.isclose(found[s].adjusted_score, levels[s], abs_tol=0.001) for s in levels)
    alone = found["s0", "m", "31"]
    assert (alone.n_results, alone.avg_score) == (2, 72.5) and math.isclose(alone.adjusted_score, 72.5)
    found_offsets = {r.course: r.offset for r in spark.read.parquet(f"{root}/offsets").collect()}
    assert found_offsets.keys() == offsets.keys()
    assert all(math.isclose(found_offsets[c], offsets[c], abs_tol=0.001) for c in offsets)
    with pytest.raises(FileExistsError):
        exam_reports.write_comparable_scores(spark, root, f"{root}/scores", f"{root}/offsets2")


def test_best_students_come_first_and_nothing_gives_nothing(spark, scratch):
    rows = [("hard", "a", 60, "f", "20"), ("hard", "b", 50, "f", "20"), ("easy", "b", 90, "f", "20"), ("easy", "c", 95, "f", "20")]
    found = exam_reports.comparable_student_scores(spark, written(spark, scratch, rows)).collect()
    assert found[0].asDict().keys() == {"name", "gender", "age", "n_results", "avg_score", "adjusted_score"}
    assert [r.name for r in found] == ["a", "c", "b"]
    assert exam_reports.comparable_student_scores(spark, written(spark, scratch, [(None, "a", 1, "f", "20")])).count() == 0
