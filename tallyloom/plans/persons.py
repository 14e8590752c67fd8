"""Person records: parsing, quarantine, de-duplication, ordering and
per-age statistics.

Lines are parsed by :mod:`tallyloom.sources.staff`.  Unless a report says
that repeated rows (same ``line_id``) count once, every input row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.records import person_record
from tallyloom.operators.aggregate import dedup_by_sort_key, dedup_copies
from tallyloom.operators.joins import join_small, materialize
from tallyloom.operators.layout import sort_within_hash_partitions, spread
from tallyloom.operators.sketches import approx_quantiles
from tallyloom.operators.topk import top_k
from tallyloom.plans import jobs
from tallyloom.session import default_tasks, fresh_dir, tasks_for
from tallyloom.sources.staff import OTHER_DIGITS, THEIR_VALUES, quarantine_staff, replay_quarantine, scan_tsv_records
from tallyloom.sources.tables import read_table
from tallyloom.sources.text import write_lines

person_order = jobs.person_order

# Parsing in DuckDB: split on TAB, name = field 1, age and salary strictly
# an optional sign and ASCII digits that fit a 32-bit integer.
PARSED_SQL = """
SELECT line_id, source_file, line, f, len(f) AS nf,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INT) END AS age,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INT) END AS salary
FROM (SELECT *, string_split(line, chr(9)) AS f FROM staff_lines)
"""

STAFF_PARSE_SQL = f"""
SELECT line_id, f[1] AS name, age, salary FROM ({PARSED_SQL})
WHERE nf >= 3 AND age IS NOT NULL AND salary IS NOT NULL
"""


def staff(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staff_lines")


def persons(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the good lines: ``line_id, source_file, name, age, salary``."""
    return scan_tsv_records(staff(spark, base)).select("line_id", "source_file", "name", "age", "salary")


def staff_parse(spark: SparkSession, base: str) -> DataFrame:
    """Good person lines as typed rows; bad lines are written to a
    quarantine table (id, file, text, reason) in a fresh folder."""
    staff_quarantine(spark, base).write.parquet(fresh_dir(spark, "staff_parse_quarantine"))
    return persons(spark, base).select("line_id", "name", "age", "salary")


STAFF_QUARANTINE_SQL = f"""
SELECT line_id, source_file, line,
       CASE WHEN nf < 3 THEN 'few_fields' WHEN age IS NULL THEN 'bad_age' ELSE 'bad_salary' END AS reason
FROM ({PARSED_SQL}) WHERE nf < 3 OR age IS NULL OR salary IS NULL
"""


def staff_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Person lines that do not parse, with id, file, text and reason, ready
    to inspect and replay."""
    return quarantine_staff(staff(spark, base)).select("line_id", "source_file", "line", "reason")


STAFF_QUARANTINE_REPORT_SQL = f"""
SELECT source_file, reason, count(*) AS n_lines, count(DISTINCT line_id) AS n_distinct
FROM ({STAFF_QUARANTINE_SQL}) GROUP BY ALL
"""


def staff_quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Unparseable person lines per file and reason."""
    return (
        staff_quarantine(spark, base)
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("line_id").alias("n_distinct"))
    )


STAFF_QUARANTINE_REPLAY_SQL = f"""
WITH t AS (SELECT line_id, CASE WHEN contains(line, chr(9)) THEN line ELSE replace(line, ',', chr(9)) END AS line
           FROM ({STAFF_QUARANTINE_SQL})),
f AS (SELECT line_id, string_split(line, chr(9)) AS f FROM t),
d AS (SELECT line_id, f[1] AS name, translate(trim(f[2], ' ' || chr(13)), '{OTHER_DIGITS}', '{THEIR_VALUES}') AS a,
             translate(trim(f[3], ' ' || chr(13)), '{OTHER_DIGITS}', '{THEIR_VALUES}') AS s FROM f),
n AS (SELECT line_id, name, CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INT) END AS age,
             CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS INT) END AS salary FROM d),
r AS (SELECT *, age IS NOT NULL AND salary IS NOT NULL AS is_repaired FROM n)
SELECT line_id, is_repaired, CASE WHEN is_repaired THEN name END AS name, CASE WHEN is_repaired THEN age END AS age,
       CASE WHEN is_repaired THEN salary END AS salary
FROM r
"""


def staff_quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """Mend the quarantined lines whose only fault is formatting.

    Writes the person table with the repaired persons added, and what is left
    of the quarantine with its untouched text; returns every quarantined line
    with its outcome."""
    work = fresh_dir(spark, "staff_quarantine_replay")
    replayed = materialize(replay_quarantine(staff_quarantine(spark, base)))
    repaired = replayed.where("is_repaired").select("line_id", "source_file", "name", "age", "salary")
    persons(spark, base).unionByName(repaired).write.parquet(f"{work}/persons")
    replayed.where("not is_repaired").select("line_id", "source_file", "line").write.parquet(f"{work}/quarantine")
    return replayed.select("line_id", "is_repaired", "name", "age", "salary")


PERSON_DEDUP_SQL = f"""
SELECT salary, age, decode(min(encode(name))) AS name, count(*) AS n_rows FROM ({STAFF_PARSE_SQL})
GROUP BY salary, age
"""


def person_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One person per (salary, age): the smallest name, and how many rows
    collapsed into it."""
    return dedup_by_sort_key(persons(spark, base), ["salary", "age"], "name", count_col="n_rows").select(
        "salary", "age", "name", "n_rows"
    )


def person_global_order(spark: SparkSession, base: str) -> DataFrame:
    """Every good row with its position when ordered by salary descending,
    then age ascending.

    The line id breaks ties, so a (salary, age) pair held by a third of all
    rows is still cut over several tasks.
    """
    rows = persons(spark, base)
    laid = spread(rows, F.lit(0), tasks_for(rows), [*person_order(), F.asc("line_id")], positions="global")
    return laid.select("line_id", "name", "age", "salary", "pos")


def person_hash_sorted_files(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Every good row in one of n text outputs chosen by a hash of
    (salary, age), each output ordered by salary descending, age ascending;
    rows carry their output and position in it.

    Each output is a folder ``file=<i>/`` that several tasks fill.  The line id
    breaks ties, whose order is free.
    """
    rows = persons(spark, base)
    order = [*person_order(), F.asc("line_id")]
    laid = sort_within_hash_partitions(rows, ["salary", "age"], order, n=n, tasks_per_output=-(-tasks_for(rows) // n))
    record = person_record(F.col("name"), F.col("age"), F.col("salary"))
    write_lines(laid, fresh_dir(spark, "person_hash_sorted_files"), record, partition_by="file")
    return laid.select("line_id", "name", "age", "salary", "file", "pos")


PERSON_RECORD_TEXT_SQL = f"""
SELECT line_id, 'Person{{name=''' || name || ''', age=' || age || ', salary=' || salary || '}}' AS record
FROM ({STAFF_PARSE_SQL})
"""


def person_record_text(spark: SparkSession, base: str) -> DataFrame:
    """Good rows rendered as ``Person{name='..', age=.., salary=..}`` and
    written as text lines."""
    rows = persons(spark, base).select(
        "line_id", person_record(F.col("name"), F.col("age"), F.col("salary")).alias("record")
    )
    write_lines(rows, fresh_dir(spark, "person_record_text"), "record")
    return rows


PERSON_SECONDARY_SORT_SQL = f"""
SELECT name, age, salary,
       'Person{{name=''' || name || ''', age=' || age || ', salary=' || salary || '}}' AS record,
       row_number() OVER (ORDER BY salary DESC, age) AS rank
FROM (SELECT salary, age, decode(min(encode(name))) AS name FROM ({STAFF_PARSE_SQL}) GROUP BY ALL)
"""


def person_secondary_sort(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The secondary sort job: de-duplicate on (salary, age), write n text
    outputs of records in order (replacing the destination) and quarantine
    bad lines.  Rows carry their record and their rank in the global order."""
    work = fresh_dir(spark, "person_secondary_sort")
    source = f"{base.rstrip('/')}/staff_lines.parquet"
    laid = jobs.secondary_sort(
        staff(spark, base), f"{work}/out", n=n, quarantine=f"{work}/quarantine", sources=(source,)
    )
    persons_once = laid.select("name", "age", "salary")
    ranked = spread(persons_once, F.lit(0), default_tasks(spark), person_order(), positions="global")
    return ranked.select(
        "name",
        "age",
        "salary",
        person_record(F.col("name"), F.col("age"), F.col("salary")).alias("record"),
        F.col("pos").alias("rank"),
    )


def person_top_earners(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k highest-paid persons in secondary-sort order (then name and id);
    a repeated line counts once."""
    order = [*person_order(), F.asc("name"), F.asc("line_id")]
    best = top_k(persons(spark, base), order, k, copies_of="line_id")
    return best.select("rank", "line_id", "name", "age", "salary")


PERSON_TOP_EARNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY salary DESC, age, encode(name), line_id) AS INT) AS rank,
       line_id, name, age, salary
FROM (SELECT DISTINCT * FROM ({STAFF_PARSE_SQL})) QUALIFY rank <= 10
"""


PERSON_SALARY_RANK_BY_AGE_SQL = f"""
SELECT line_id, age, salary, CAST(dense_rank() OVER (PARTITION BY age ORDER BY salary DESC) AS INT)
       AS salary_rank
FROM (SELECT DISTINCT line_id, age, salary FROM ({STAFF_PARSE_SQL}))
"""


def person_salary_rank_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of each person's salary within their age (highest first).

    The ranks come from the small table of distinct (age, salary) pairs and
    are joined back, so no age group is ever sorted in one task.
    """
    rows = dedup_copies(persons(spark, base).select("line_id", "age", "salary"), "line_id", None)
    pairs = rows.select("age", "salary").distinct()
    ranks = pairs.withColumn(
        "salary_rank", F.dense_rank().over(Window.partitionBy("age").orderBy(F.desc("salary"))).cast("int")
    )
    return join_small(rows, ranks, on=["age", "salary"]).select("line_id", "age", "salary", "salary_rank")


PERSON_SALARY_STATS_BY_AGE_SQL = f"""
SELECT age, count(*) AS n, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS mean_salary, count(DISTINCT name) AS n_distinct_names
FROM ({STAFF_PARSE_SQL}) GROUP BY age
"""


def person_salary_stats_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Per age: count, salary range, mean salary and distinct names."""
    return persons(spark, base).groupBy("age").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("mean_salary"),
        F.count_distinct("name").alias("n_distinct_names"),
    )


def person_salary_median_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per age the exact count and a median salary within 1/accuracy of
    the true rank."""
    return approx_quantiles(persons(spark, base), ["age"], "salary", [0.5], ["median_salary"], accuracy)

