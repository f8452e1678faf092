"""Reports and profiles over the typed ``exam_results`` table.

Each function takes a Spark session and the folder holding the tables
(``<tables_dir>/exam_results.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators import adjusted_scores, profiles, publication, render, reports, spellings
from gradewise.plans.storage import job_stages, refuse_existing
from gradewise.session import staged
from gradewise.sources.tables import read_exam_results


def course_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: highest, lowest and truncated mean score."""
    return reports.course_stats(read_exam_results(spark, tables_dir))


def course_stats_exact_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: highest, lowest and untruncated mean score."""
    return reports.course_stats_exact_mean(read_exam_results(spark, tables_dir))


def student_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: total, truncated mean and ascending scores."""
    return reports.student_totals(read_exam_results(spark, tables_dir))


def student_totals_exact_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: total, untruncated mean and ascending scores."""
    return reports.student_totals_exact_mean(read_exam_results(spark, tables_dir))


def student_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names ranked by total, then truncated mean, in position order."""
    return reports.student_ranking(read_exam_results(spark, tables_dir))


def student_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (name, gender, age): every course and score."""
    return reports.student_transcripts(read_exam_results(spark, tables_dir))


def score_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: scores reached by more than one row, with the names."""
    return reports.score_ties(read_exam_results(spark, tables_dir))


def score_ties_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score ties, one row per member."""
    return reports.score_ties_long(read_exam_results(spark, tables_dir))


def gender_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gender: number and sorted list of distinct names."""
    return reports.gender_roster(read_exam_results(spark, tables_dir))


def gender_roster_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender roster, one row per distinct (gender, name)."""
    return reports.gender_roster_long(read_exam_results(spark, tables_dir))


def course_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: every name with its score."""
    return reports.course_roster(read_exam_results(spark, tables_dir))


def course_roster_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course roster, one row per result."""
    return reports.course_roster_long(read_exam_results(spark, tables_dir))


def course_score_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (course, score): number of rows."""
    return reports.course_score_counts(read_exam_results(spark, tables_dir))


def course_score_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: exact count and approximate quartiles and 90th percentile."""
    return profiles.course_score_percentiles_approx(read_exam_results(spark, tables_dir))


def gender_distinct_names_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gender: estimated number of distinct names."""
    return profiles.gender_distinct_names_approx(read_exam_results(spark, tables_dir))


def course_distinct_students_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: estimated number of distinct (name, gender, age)."""
    return profiles.course_distinct_students_approx(read_exam_results(spark, tables_dir))


def ambiguous_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names used by more than one (gender, age) identity."""
    return profiles.ambiguous_names(read_exam_results(spark, tables_dir))


def duplicate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam results present more than once, with their number of copies."""
    return profiles.duplicate_results(read_exam_results(spark, tables_dir))


def exam_results_reports_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports over the typed table as tagged text records (report, key, value).

    The six branches read the same scan; write them with
    :func:`gradewise.plans.text_reports.write_tagged_reports`.
    """
    g = read_exam_results(spark, tables_dir)
    parts = [render.tagged(name, fn(g)) for name, fn in render.REPORT_TEXT.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def course_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: its mean score, and the mean of what its students score in their other courses."""
    return profiles.course_difficulty(read_exam_results(spark, tables_dir))


def unify_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``exam_results`` with one spelling for each course and name."""
    return spellings.unified_spellings(read_exam_results(spark, tables_dir))


def write_unified_spellings(spark: SparkSession, tables_dir: str, table_path: str, replaced_path: str) -> None:
    """Write ``exam_results`` with one spelling for each course and name, and the list of what was replaced.

    The list has column_name, spelling, replacement and n_rows. Existing
    output folders are refused before anything is read.
    """
    refuse_existing(spark, [table_path, replaced_path])
    results = read_exam_results(spark, tables_dir)
    columns = ("course", "name")
    found = [spellings.replaced_spellings(results, c).select(F.lit(c).alias("column_name"), "spelling", "replacement", "n_rows") for c in columns]
    found[0].unionByName(found[1]).write.mode("errorifexists").parquet(replaced_path)
    replaced = spark.read.parquet(replaced_path)
    unified = results
    for column in columns:
        unified = spellings.with_replaced(unified, column, replaced.where(F.col("column_name") == column))
    unified.write.mode("errorifexists").parquet(table_path)


def public_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results that can be published: no names, and rare genders and ages blanked."""
    results = read_exam_results(spark, tables_dir)
    return publication.published(results, publication.publication_levels(results))


def write_public_results(spark: SparkSession, tables_dir: str, path: str, k: int = 5) -> dict[str, int]:
    """Write the publishable results; return how many rows are unchanged, blanked and withheld.

    An existing output folder is refused before anything is read.
    """
    refuse_existing(spark, [path])
    results = read_exam_results(spark, tables_dir)
    with job_stages(spark) as stage:
        levels = stage(publication.publication_levels(results, k))
        publication.published(results, levels).write.mode("errorifexists").parquet(path)
        sizes = results.groupBy(F.struct("course", "gender", "age").alias("group")).agg(F.count(F.lit(1)).alias("n"))
        fate = F.when(F.col("blanked") == 0, "unchanged").when(F.col("blanked") > 0, "blanked").otherwise("withheld")
        counts = sizes.join(levels, "group").groupBy(fate.alias("fate")).agg(F.sum("n").alias("n")).collect()
    return {"unchanged": 0, "blanked": 0, "withheld": 0} | {r["fate"]: r["n"] for r in counts}


def comparable_student_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: the mean score, and the score without what the courses taken add or take away; best first."""
    taken = adjusted_scores.taken_courses(read_exam_results(spark, tables_dir))
    with job_stages(spark) as stage:
        offsets = staged(adjusted_scores.course_offsets(taken, stage))
    return adjusted_scores.adjusted_scores(taken, offsets).orderBy(F.desc("adjusted_score"))


def write_comparable_scores(spark: SparkSession, tables_dir: str, scores_path: str, offsets_path: str) -> None:
    """Write the comparable scores of all students, best first, and the offset of each course.

    Existing output folders are refused before anything is read.
    """
    refuse_existing(spark, [scores_path, offsets_path])
    with job_stages(spark) as stage:
        taken = stage(adjusted_scores.taken_courses(read_exam_results(spark, tables_dir)))
        adjusted_scores.course_offsets(taken, stage).write.mode("errorifexists").parquet(offsets_path)
        scores = adjusted_scores.adjusted_scores(taken, spark.read.parquet(offsets_path))
        scores.orderBy(F.desc("adjusted_score")).write.mode("errorifexists").parquet(scores_path)


# --- reference SQL -------------------------------------------------------------
# Plain SQL statements of what each exact query returns, over a table named
# exam_results. The tests run them in DuckDB and compare the results.

COURSE_STATS_SQL = """
SELECT course, max(score) AS max_score, min(score) AS min_score,
       CAST(CAST(sum(score) AS BIGINT) // count(*) AS DOUBLE) AS avg_score
FROM exam_results WHERE course IS NOT NULL AND score IS NOT NULL
GROUP BY course
"""

COURSE_STATS_EXACT_MEAN_SQL = """
SELECT course, max(score) AS max_score, min(score) AS min_score,
       CAST(sum(score) AS DOUBLE) / count(*) AS avg_score
FROM exam_results WHERE course IS NOT NULL AND score IS NOT NULL
GROUP BY course
"""

STUDENT_TOTALS_SQL = """
SELECT name, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(CAST(sum(score) AS BIGINT) // count(*) AS DOUBLE) AS avg_score,
       list(score ORDER BY score) AS scores
FROM exam_results WHERE name IS NOT NULL AND score IS NOT NULL
GROUP BY name
"""

STUDENT_TOTALS_EXACT_MEAN_SQL = """
SELECT name, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(sum(score) AS DOUBLE) / count(*) AS avg_score,
       list(score ORDER BY score) AS scores
FROM exam_results WHERE name IS NOT NULL AND score IS NOT NULL
GROUP BY name
"""

STUDENT_RANKING_SQL = """
WITH totals AS (
  SELECT name, CAST(sum(score) AS BIGINT) AS total_score,
         CAST(CAST(sum(score) AS BIGINT) // count(*) AS DOUBLE) AS avg_score
  FROM exam_results WHERE name IS NOT NULL AND score IS NOT NULL
  GROUP BY name)
SELECT name, total_score, avg_score,
       row_number() OVER (ORDER BY total_score DESC, avg_score DESC, name) AS position
FROM totals ORDER BY position
"""

STUDENT_TRANSCRIPTS_SQL = """
SELECT name, gender, age, list({'course': course, 'score': score} ORDER BY course, score) AS results
FROM exam_results
WHERE course IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
GROUP BY name, gender, age
"""

SCORE_TIES_SQL = """
SELECT course, score, count(*) AS n_students, list(name ORDER BY name) AS names
FROM exam_results WHERE course IS NOT NULL AND score IS NOT NULL AND name IS NOT NULL
GROUP BY course, score HAVING count(*) > 1
"""

SCORE_TIES_LONG_SQL = """
WITH g AS (SELECT course, score, name FROM exam_results
           WHERE course IS NOT NULL AND score IS NOT NULL AND name IS NOT NULL),
     ties AS (SELECT course, score, count(*) AS n_students FROM g GROUP BY course, score HAVING count(*) > 1)
SELECT g.course, g.score, ties.n_students, g.name
FROM g JOIN ties ON g.course = ties.course AND g.score = ties.score
"""

GENDER_ROSTER_SQL = """
WITH pairs AS (SELECT DISTINCT gender, name FROM exam_results WHERE gender IS NOT NULL AND name IS NOT NULL)
SELECT gender, count(*) AS n_students, list(name ORDER BY name) AS names
FROM pairs GROUP BY gender
"""

GENDER_ROSTER_LONG_SQL = """
WITH pairs AS (SELECT DISTINCT gender, name FROM exam_results WHERE gender IS NOT NULL AND name IS NOT NULL),
     counts AS (SELECT gender, count(*) AS n_students FROM pairs GROUP BY gender)
SELECT pairs.gender, counts.n_students, pairs.name FROM pairs JOIN counts ON pairs.gender = counts.gender
"""

COURSE_ROSTER_SQL = """
SELECT course, list({'name': name, 'score': score} ORDER BY name, score) AS results
FROM exam_results WHERE course IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL
GROUP BY course
"""

COURSE_ROSTER_LONG_SQL = """
SELECT course, name, score FROM exam_results
WHERE course IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL
"""

COURSE_SCORE_COUNTS_SQL = """
SELECT course, score, count(*) AS n_rows FROM exam_results
WHERE course IS NOT NULL AND score IS NOT NULL GROUP BY course, score
"""

AMBIGUOUS_NAMES_SQL = """
WITH identities AS (SELECT DISTINCT name, gender, age FROM exam_results
                    WHERE name IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL)
SELECT name, count(*) AS n_identities, list({'gender': gender, 'age': age} ORDER BY gender, age) AS identities
FROM identities GROUP BY name HAVING count(*) > 1
"""

DUPLICATE_RESULTS_SQL = """
SELECT course, name, score, gender, age, count(*) AS n_copies
FROM exam_results GROUP BY course, name, score, gender, age HAVING count(*) > 1
"""

EXAM_RESULTS_REPORTS_TEXT_SQL = """
WITH stats AS (
  SELECT 'course_stats' AS report, course AS key,
         '的最高分:' || max(score) || '    最低分:' || min(score) || '    平均分:'
           || CAST(CAST(CAST(sum(score) AS BIGINT) // count(*) AS DOUBLE) AS VARCHAR) AS value
  FROM exam_results WHERE course IS NOT NULL AND score IS NOT NULL GROUP BY course),
totals AS (
  SELECT 'student_totals' AS report, name AS key,
         '的总分:' || CAST(sum(score) AS BIGINT) || ' 平均分:'
           || CAST(CAST(CAST(sum(score) AS BIGINT) // count(*) AS DOUBLE) AS VARCHAR)
           || ' 该生的成绩从低到高排序是:' || string_agg(score || '  ', '' ORDER BY score) AS value
  FROM exam_results WHERE name IS NOT NULL AND score IS NOT NULL GROUP BY name),
transcripts AS (
  SELECT 'student_transcripts' AS report, name || '-' || gender || '-' || age AS key,
         string_agg(course || '-' || score || '   ', '' ORDER BY course, score) AS value
  FROM exam_results
  WHERE course IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
  GROUP BY name, gender, age),
ties AS (
  SELECT 'score_ties' AS report, course || chr(9) || score AS key,
         '一共有' || count(*) || '名学生,他们的名字是：' || string_agg(name || ',', '' ORDER BY name) AS value
  FROM exam_results WHERE course IS NOT NULL AND score IS NOT NULL AND name IS NOT NULL
  GROUP BY course, score HAVING count(*) > 1),
genders AS (
  SELECT 'gender_roster' AS report, gender AS key,
         '生一共有' || count(*) || '名,他们的名字是：' || string_agg(name || ',', '' ORDER BY name) AS value
  FROM (SELECT DISTINCT gender, name FROM exam_results WHERE gender IS NOT NULL AND name IS NOT NULL)
  GROUP BY gender),
rosters AS (
  SELECT 'course_roster' AS report, course AS key,
         chr(10) || string_agg(name || '：' || score || '   ', '' ORDER BY name, score) AS value
  FROM exam_results WHERE course IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL GROUP BY course)
SELECT * FROM stats UNION ALL SELECT * FROM totals UNION ALL SELECT * FROM transcripts
UNION ALL SELECT * FROM ties UNION ALL SELECT * FROM genders UNION ALL SELECT * FROM rosters
"""

COURSE_DIFFICULTY_SQL = """
WITH g AS (
  SELECT row_number() OVER () AS id, * FROM exam_results
  WHERE course IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL),
elsewhere AS (
  SELECT a.id, any_value(a.course) AS course, any_value(a.score) AS score, avg(b.score) AS other
  FROM g a JOIN g b ON a.name = b.name AND a.gender = b.gender AND a.age = b.age AND a.course <> b.course
  GROUP BY a.id)
SELECT course, count(*) AS n_results, avg(score) AS avg_score, avg(other) AS avg_elsewhere FROM elsewhere GROUP BY course
"""

_SPACES = "' ' || " + " || ".join(f"chr({c})" for c in (*range(9, 14), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288))

UNIFY_SPELLINGS_SQL = f"""
WITH courses AS (
  SELECT course AS old, first_value(course) OVER (
    PARTITION BY lower(trim(nfc_normalize(course), {_SPACES})) ORDER BY count(*) DESC, encode(course)) AS new
  FROM exam_results WHERE course IS NOT NULL GROUP BY course),
names AS (
  SELECT name AS old, first_value(name) OVER (
    PARTITION BY lower(trim(nfc_normalize(name), {_SPACES})) ORDER BY count(*) DESC, encode(name)) AS new
  FROM exam_results WHERE name IS NOT NULL GROUP BY name)
SELECT c.new AS course, n.new AS name, e.score, e.gender, e.age
FROM exam_results e LEFT JOIN courses c ON e.course = c.old LEFT JOIN names n ON e.name = n.old
"""

PUBLIC_RESULTS_SQL = """
WITH one AS (
  SELECT course, gender, age FROM exam_results WHERE gender IS NOT NULL AND age IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT name) >= 5),
left1 AS (
  SELECT e.* FROM exam_results e LEFT JOIN (SELECT *, 1 AS hit FROM one) o
    ON e.course IS NOT DISTINCT FROM o.course AND e.gender = o.gender AND e.age = o.age WHERE hit IS NULL),
two AS (SELECT course, gender FROM left1 WHERE gender IS NOT NULL GROUP BY ALL HAVING count(DISTINCT name) >= 5),
left2 AS (
  SELECT e.* FROM left1 e LEFT JOIN (SELECT *, 1 AS hit FROM two) o
    ON e.course IS NOT DISTINCT FROM o.course AND e.gender = o.gender WHERE hit IS NULL),
three AS (SELECT course FROM left2 GROUP BY ALL HAVING count(DISTINCT name) >= 5)
SELECT e.course, e.gender, e.age, e.score FROM exam_results e JOIN one o
  ON e.course IS NOT DISTINCT FROM o.course AND e.gender = o.gender AND e.age = o.age
UNION ALL SELECT e.course, e.gender, NULL, e.score FROM left1 e JOIN two o
  ON e.course IS NOT DISTINCT FROM o.course AND e.gender = o.gender
UNION ALL SELECT e.course, NULL, NULL, e.score FROM left2 e JOIN three o ON e.course IS NOT DISTINCT FROM o.course
"""
