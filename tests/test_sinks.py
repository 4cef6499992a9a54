"""Tests for the text report sink and the upsertable KeyedTable."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.errors import JobError, OutputExistsError, StateMismatchError
from tallymill.session import sql_settings
from tallymill.sinks import keyed_table
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sinks.layouts import render_report
from tallymill.sinks.text import renumber_part_files, write_results
from tests.compare import list_report_files, read_report_lines, collect_sorted_rows


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


def test_fields_are_unquoted_and_null_is_empty(spark, out):
    write_results(pairs(spark, (' "a",\\ ', None), (None, 1)), out, order=["key"])
    assert read_report_lines(out) == ["\t1", ' "a",\\ \t']


@pytest.mark.parametrize("single_file", [False, True])
def test_report_is_range_partitioned_and_optionally_concatenated(
    spark, tmp_path, out, single_file
):
    numbers = spark.range(1000).selectExpr("id * 7 % 500 AS n")
    with sql_settings(spark, {"spark.sql.adaptive.enabled": False}):
        write_results(numbers, out, order=["n"], single_file=single_file)
    assert len(list_report_files(out)) == (1 if single_file else 8)
    assert read_report_lines(out) == [str(i // 2) for i in range(1000)]
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_part_file_names_sort_correctly_beyond_five_digits(spark, text_file, out):
    part_numbers = ["00002", "10001", "99999", "100000", "100001"]
    for number in part_numbers:
        text_file(f"out/part-{number}-job-c000.txt", number)
    renumber_part_files(spark, out)
    assert read_report_lines(out) == part_numbers


def test_replace_backs_up_existing_report(spark, tmp_path, out):
    write_results(pairs(spark, ("old", 1)), out)
    with pytest.raises(OutputExistsError):
        write_results(pairs(spark, ("new", 2)), out)
    write_results(pairs(spark, ("new", 2)), out, replace=True)
    assert read_report_lines(out) == ["new\t2"]
    assert [read_report_lines(backup) for backup in tmp_path.glob("out.*")] == [
        ["old\t1"]
    ]


def test_failed_replace_preserves_existing_report(spark, out):
    write_results(pairs(spark, ("old", 1)), out)
    with pytest.raises(PySparkException):
        write_results(
            spark.range(1).select(F.raise_error("stop").alias("line")),
            out,
            replace=True,
        )
    assert read_report_lines(out) == ["old\t1"]


def test_tag_means_are_rounded_half_up_or_written_at_full_precision(spark):
    schema = "tag string, n_solved long, mean_answers_solved double, n_unsolved long, mean_answers_unsolved double"
    stats = spark.createDataFrame(
        [(None, 8, 0.125, 0, None), ("x", 200, 201 / 200, 3, 1 / 3)], schema
    )
    rounded, plain = (
        render_report(stats, layout).select("report_line")
        for layout in ("tag_rounded", "tag_plain")
    )
    assert collect_sorted_rows(rounded) == [
        ("\t8\t0.13\t|\t0\tNaN",),
        ("x\t200\t1.01\t|\t3\t0.33",),
    ]
    assert collect_sorted_rows(plain) == [
        ("\t8\t0.125\t0\tNaN",),
        ("x\t200\t1.005\t3\t0.3333333333333333",),
    ]


def test_upsert_replaces_all_rows_with_matching_keys(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    table = KeyedTable(spark, out, ["key"])
    table.upsert(pairs(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1)))
    first_version = table.read()
    table.upsert(pairs(spark, ("a", 3), (None, 2)))
    table.upsert(pairs(spark, (None, 3), (None, 4), ("c", 1)))
    assert collect_sorted_rows(KeyedTable(spark, out).read()) == [
        (None, 3),
        (None, 4),
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]

    table.upsert(pairs(spark, ("c", 2)))
    compacted_df = KeyedTable(spark, out).read()
    assert collect_sorted_rows(compacted_df) == [
        (None, 3),
        (None, 4),
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]
    assert len({path.rsplit("/", 1)[0] for path in compacted_df.inputFiles()}) == 1
    assert collect_sorted_rows(first_version) == [
        (None, 1),
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]


@pytest.mark.parametrize("key", [["id"], []])
def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, out, monkeypatch, key
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    table = KeyedTable(spark, out, key)
    table.upsert(spark.range(100, numPartitions=1))
    base_files = table.read().inputFiles()
    for start in (99, 100, 101):
        table.upsert(spark.range(start, start + 2, numPartitions=1))
    assert table.read().count() == (103 if key else 106)
    assert set(base_files) < set(table.read().inputFiles())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_lookup_prunes_files_in_large_table(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_ROWS", 100)
    table = KeyedTable(spark, out, ["key"])
    table.upsert(pairs(spark, (None, 0), *((str(i), 0) for i in range(3000))))
    table.upsert(pairs(spark, *(("7", i) for i in range(1, 300))))
    table.upsert(pairs(spark, ("7", 1), ("8", 1)))
    matched_df = KeyedTable(spark, out).lookup(
        pairs(spark, ("7", 0), ("9", 0), (None, 0), ("new", 0))
    )
    assert collect_sorted_rows(matched_df) == [(None, 0), ("7", 1), ("9", 0)]
    assert len(matched_df.inputFiles()) <= 6 and len(table.read().inputFiles()) == 34
    assert (
        table.read().count() == 3001
        and collect_sorted_rows(table.lookup(pairs(spark))) == []
    )


def test_finds_latest_version_across_version_directories(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_FOLDER", 2)
    for value in (1, 2, 3):
        KeyedTable(spark, out, ["key"]).replace(pairs(spark, ("a", value)))
    # Simulate a writer that crashed just before committing the first version in a new directory.
    (tmp_path / "out/versions/0000002").mkdir()
    assert collect_sorted_rows(KeyedTable(spark, out).read()) == [("a", 3)]


def test_table_rejects_key_mismatch_schema_mismatch_and_concurrent_write(spark, out):
    table = KeyedTable(spark, out, ["key"])
    concurrent_writer = KeyedTable(spark, out, ["key"])
    with pytest.raises(JobError, match="no table"):
        table.read()
    table.upsert(pairs(spark, ("a", 1)), {"by": "first"})
    with pytest.raises(StateMismatchError):
        KeyedTable(spark, out, ["value"])
    with pytest.raises(StateMismatchError):
        table.upsert(pairs(spark, ("a", 1)).drop("value"))
    with pytest.raises(OutputExistsError):
        concurrent_writer.upsert(pairs(spark, ("a", 2)), {"by": "rival"})
    reopened = KeyedTable(spark, out)
    assert (collect_sorted_rows(reopened.read()), reopened.notes) == (
        [("a", 1)],
        {"by": "first"},
    )
