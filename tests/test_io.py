"""Round trips through every reader and writer, each in a fresh folder."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from duckdb_compare import bag_difference, spark_rows

from langpulse.operators import conversions
from langpulse.plans import queries as q
from langpulse.schemas import COMMIT_EXTRACT, QUESTION_EXTRACT
from langpulse.sources import readers, sinks
from langpulse.sources.tables import Tables


def test_commit_extract_csv_round_trip(spark, sf001, tmp_path):
    extract = q.commit_extract(spark, sf001)
    sinks.write_csv(extract.repartition(3), str(tmp_path / "extract"))
    back = readers.read_csv_by_header(spark, str(tmp_path / "extract"), COMMIT_EXTRACT)
    assert back.schema == COMMIT_EXTRACT
    assert bag_difference(spark_rows(back), spark_rows(extract)) == ([], [])


def test_positional_csv_drops_repeated_headers(spark, tmp_path):
    # Made-up export: two part files, each starting with the header line.
    (tmp_path / "part-1.csv").write_text(
        'id,creation_date,tags,owner_user_id\n1,2016-01-02 03:04:05,"c|""quoted""",7\n2,2016-02-03 00:00:00,,\n')
    (tmp_path / "part-2.csv").write_text(
        'id,creation_date,tags,owner_user_id\n3,2016-03-04 05:06:07.123456, padded ,9\n')
    rows = sorted(readers.read_csv_positional(spark, str(tmp_path), QUESTION_EXTRACT).collect())
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[0].tags == 'c|"quoted"' and rows[1].tags is None and rows[1].owner_user_id is None
    assert rows[2].tags == " padded " and rows[2].creation_date.microsecond == 123456


def test_questions_positional_round_trip(spark, sf001, tmp_path):
    rows = Tables(spark, sf001).questions.select("id", "creation_date", "tags", "owner_user_id")
    sinks.write_csv(rows.repartition(4), str(tmp_path / "q"))
    back = readers.read_csv_positional(spark, str(tmp_path / "q"), QUESTION_EXTRACT)
    expected = rows.withColumn("tags", F.when(F.col("tags") != "", F.col("tags")))
    assert bag_difference(spark_rows(back), spark_rows(expected)) == ([], [])


def test_latin1_multiline_csv(spark, tmp_path):
    # Made-up advert with an accented, quoted, multi-line description.
    text = 'uniq_id,date_added,sector,location,job_description,extra\n"a1","1/2/2016","Java, SQL","Austin, TX","Caf\xe9 ""team""\nline two",x\n'
    (tmp_path / "adverts.csv").write_bytes(text.encode("latin-1"))
    rows = readers.read_latin1_csv(spark, str(tmp_path), ["uniq_id", "job_description", "sector"]).collect()
    assert rows[0].job_description == 'Caf\xe9 "team"\nline two' and rows[0].sector == "Java, SQL"


def test_tuple_lines_round_trip(spark, sf001, tmp_path):
    day = q.commits_by_day(spark, sf001)
    sinks.write_tuple_text(day, str(tmp_path / "lines"), "event_date", True,
                           F.date_format("event_date", "MM/dd/yyyy"))
    (tmp_path / "lines" / "blank.txt").write_text("\n\n")
    wide = conversions.day_report_from_lines(readers.read_tuple_text(spark, str(tmp_path / "lines")))
    assert spark_rows(wide) == spark_rows(q.commits_day_wide(spark, sf001))


def test_tuple_line_shapes(spark, tmp_path):
    (tmp_path / "l.txt").write_text("((6, 'C#'), 7)\n(('01/03/2016', 'C++'), 5)\n\ngarbage\n")
    rows = readers.read_tuple_text(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [("6", "C#", 7), ("01/03/2016", "C++", 5), (None, None, None)]


def test_report_csv_keeps_order_and_json_records(spark, sf001, tmp_path):
    report = q.jobs_zone_wide(spark, sf001)
    sinks.write_report_csv(report, str(tmp_path / "zone"), ("timezone",))
    files = list((tmp_path / "zone").glob("part-*.csv"))
    assert len(files) == 1
    back = readers.read_report_csv(spark, str(tmp_path / "zone"))
    assert [r.timezone for r in back.orderBy("position").collect()] == [r.timezone for r in report.collect()]
    records = conversions.report_json_records(back, "timezone")
    sinks.write_json_records(records, str(tmp_path / "zone_json"))
    text = "".join(p.read_text() for p in (tmp_path / "zone_json").glob("part-*"))
    parsed = json.loads(text)
    assert [list(o)[:2] for o in parsed] == [["timezone", "javascript"]] * len(parsed)
    assert parsed[0]["c#"] == report.collect()[0]["c_sharp"]


def test_list_csv_quotes_languages(spark, sf001, tmp_path):
    combined = q.combine_repo_languages(spark, sf001)
    sinks.write_csv(combined, str(tmp_path / "repos"))
    raw = "".join(p.read_text() for p in (tmp_path / "repos").glob("part-*.csv"))
    assert raw.startswith("repo,languages\n") and ',"' in raw
    back = spark.read.options(header=True, escape='"').csv(str(tmp_path / "repos"))
    assert bag_difference(spark_rows(back), spark_rows(combined)) == ([], [])


def test_register_views_names_the_tables(spark, sf0001):
    from langpulse.sources.tables import register_views

    names = register_views(spark, sf0001, ["commit_log", "state_zones"])
    assert names == ["commit_log", "state_zones"]
    assert spark.sql("SELECT count(*) AS n FROM state_zones").first().n == \
        Tables(spark, sf0001).state_zones.count()
    assert spark.table("commit_log").schema["author"].dataType.fieldNames() == ["name", "email", "date", "tz_offset"]


def test_latin1_scan_keeps_empty_text_apart_from_null(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes('a,b\n"",x\n,"é\nz"\n'.encode("latin-1"))
    rows = readers.read_latin1_csv(spark, str(tmp_path / "rows.csv"), ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("", "x"), (None, "é\nz")]


def test_latin1_scan_reads_one_file_in_many_blocks(spark, tmp_path):
    """Blocks of 64 bytes cut records, quoted line breaks and doubled quotes anywhere."""
    # Made-up adverts; some fields are longer than a block, and blank lines stand between records.
    rows = [(str(i), None if i % 7 == 0 else "", 'é "q"\r\n,\n\n' * (i % 13)) for i in range(200)]
    quoted = lambda field: "" if field is None else '"' + field.replace('"', '""') + '"'
    text = '"id","no\nte","text"\n' + "\n".join(",".join(map(quoted, row)) + "\n" * (row[0] == "5") for row in rows)
    (tmp_path / "rows.csv").write_bytes(text.encode("latin-1"))
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        read = readers.read_latin1_csv(spark, str(tmp_path / "rows.csv"), ["id", "no\nte", "text"])
        assert sorted(map(tuple, read.collect()), key=lambda row: int(row[0])) == rows
        assert spark.read.text(str(tmp_path / "rows.csv")).rdd.getNumPartitions() > 100
        assert len(read.inputFiles()) == 1 and "Scan text" in read._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_count_lines_find_languages_in_any_case_and_reject_the_rest(spark):
    schema = "bucket string, language string, n long"
    lines = spark.createDataFrame([("01/03/2016", "C++", 5), ("1/3/16", "c#", 2)], schema)
    row, = conversions.day_report_from_lines(lines).collect()
    assert (row.cpp, row.c_sharp, row.java) == (5, 2, 0)
    with pytest.raises(Exception, match="13/45/2016"):
        conversions.day_report_from_lines(spark.createDataFrame([("13/45/2016", "c", 1)], schema)).collect()


def test_intermediate_tables_are_packed_tightly(spark):
    from langpulse.sources.intermediate import saved

    kept = saved(spark.range(10), "numbers")
    assert kept.count() == 10 and all(name.endswith(".zstd.parquet") for name in kept.inputFiles())
