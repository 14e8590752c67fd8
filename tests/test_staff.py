"""Person parsing, ordering, de-duplication and rendering on built lines."""

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.records import person_record
from tallyloom.operators.aggregate import dedup_by_sort_key
from tallyloom.operators.layout import sort_within_hash_partitions
from tallyloom.sources.staff import decode_staff, quarantine_staff, replay_quarantine, scan_tsv_records

# Made-up person lines, some deliberately malformed;
# line, expected (name, age, salary) or the quarantine reason
PARSE_CASES = [
    ("a\t+30\t007", ("a", 30, 7)),
    ("a\t1\t2\textra", ("a", 1, 2)),
    ("\t1\t2", ("", 1, 2)),
    ('"a"\t1\t2', ('"a"', 1, 2)),
    ("a \t-5\t-0", ("a ", -5, 0)),
    ("a\t1", "few_fields"),
    ("", "few_fields"),
    ("a,1,2", "few_fields"),
    ("a\t 1\t2", "bad_age"),
    ("a\t1.5\t2", "bad_age"),
    ("a\t٤٢\t2", "bad_age"),
    ("a\t1\t2147483648", "bad_salary"),
    ("a\t1\t2\r", "bad_salary"),
    ("a\t1\t", "bad_salary"),
    ("a\t2147483647\t-2147483648", ("a", 2147483647, -2147483648)),
]


def staff_df(spark, lines):
    return spark.createDataFrame(
        [(i, "f.tsv", s) for i, s in enumerate(lines)], "line_id bigint, source_file string, line string"
    )


def test_parse_cases(spark):
    df = decode_staff(staff_df(spark, [c[0] for c in PARSE_CASES]))
    got = {r["line_id"]: r for r in df.collect()}
    for i, (_, expected) in enumerate(PARSE_CASES):
        row = got[i]
        if isinstance(expected, str):
            assert row["reason"] == expected, PARSE_CASES[i]
        else:
            assert row["reason"] is None, PARSE_CASES[i]
            assert (row["name"], row["age"], row["salary"]) == expected


def test_good_and_quarantine_partition_the_input(spark):
    df = staff_df(spark, [c[0] for c in PARSE_CASES])
    good = scan_tsv_records(df).count()
    bad = quarantine_staff(df).count()
    assert good + bad == len(PARSE_CASES)
    assert set(quarantine_staff(df).columns) == {"line_id", "source_file", "line", "reason"}


def test_fail_mode_names_the_line(spark):
    df = staff_df(spark, ["a\t1\t2", "broken line"])
    with pytest.raises(Exception, match="broken line"):
        scan_tsv_records(df, on_error="fail").collect()


def test_order_dedup_and_render(spark):
    # names, ages and salaries are made up for the test
    lines = ["ann\t30\t5000", "bo\t25\t5000", "cy\t40\t9000", "di\t25\t5000", "ed\t22\t-100"]
    persons = scan_tsv_records(staff_df(spark, lines))
    ordered = [r["name"] for r in persons.orderBy(F.desc("salary"), F.asc("age"), F.asc("name")).collect()]
    assert ordered == ["cy", "bo", "di", "ann", "ed"]
    unique = dedup_by_sort_key(persons, ["salary", "age"], "name", count_col="n_rows")
    kept = sorted((r["name"], r["n_rows"]) for r in unique.collect())
    assert kept == [("ann", 1), ("bo", 2), ("cy", 1), ("ed", 1)]
    first = persons.where("name = 'cy'").select(person_record(F.col("name"), F.col("age"), F.col("salary"))).first()[0]
    assert first == "Person{name='cy', age=40, salary=9000}"


def test_smallest_name_is_byte_order(spark):
    # composed and decomposed forms of the same name differ
    lines = ["Zoë\t30\t100", "Zoë\t30\t100", "Zz\t30\t100"]
    unique = dedup_by_sort_key(scan_tsv_records(staff_df(spark, lines)), ["salary", "age"], "name")
    assert unique.first()["name"] == min(["Zoë", "Zoë", "Zz"], key=lambda s: s.encode("utf-8"))


def test_hash_sorted_outputs_keep_ties_together(spark):
    rows = [(i, f"n{i}", 20 + i % 7, 500 * (i % 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "line_id bigint, name string, age int, salary int").repartition(5)
    laid = sort_within_hash_partitions(df, ["salary", "age"], [F.desc("salary"), F.asc("age")], n=2)
    out = laid.collect()
    assert len(out) == 300
    file_of = {}
    for r in out:
        assert file_of.setdefault((r["salary"], r["age"]), r["file"]) == r["file"]
    for f in (0, 1):
        seq = sorted((r for r in out if r["file"] == f), key=lambda r: r["pos"])
        assert [r["pos"] for r in seq] == list(range(1, len(seq) + 1))
        keys = [(-r["salary"], r["age"]) for r in seq]
        assert keys == sorted(keys)


def test_quarantined_lines_with_faults_of_format_are_repaired(spark):
    # made-up lines, damaged on purpose
    lines = {
        "Ann,30,500": ("Ann", 30, 500),
        "Bo \t 31\r\t500 \r": ("Bo ", 31, 500),
        "Cy\t\u0663\u0660\t\U0001d7d3\U0001d7ce\U0001d7ce": ("Cy", 30, 500),
        "Di,x\t30": None,
        "Ed\t3 0\t500": None,
        "": None,
        "Flo\t30.5\t500": None,
        ",1,2,3": ("", 1, 2),
    }
    bad = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "line_id bigint, line string")
    rows = sorted(replay_quarantine(bad).collect())
    assert [r.line for r in rows] == list(lines)
    assert [(r.name, r.age, r.salary) if r.is_repaired else None for r in rows] == list(lines.values())
