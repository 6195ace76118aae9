"""Report files of every layout are read back, and what can't be read is kept aside."""

import pytest

from langpulse import cli
from langpulse.plans import queries as q
from langpulse.sources import report_files


@pytest.mark.parametrize("dimension,text,rows,unreadable", [
    ("day", "date,C#, ruby,nodejs\n1/2/16,3,,0\n13/45/16,1,1,0\n2016-01-03,1.0,0,0\n1/4/16,x,1,0\n1/5/16,2\n",
     {("2016-01-02", "c#", 3), ("2016-01-03", "c#", 1)}, {"13/45/16,1,1,0", "1/4/16,x,1,0", "1/5/16,2"}),
    ("day", "c_sharp,date\n16.0,09/08/2016\n1.5,09/09/2016\n", {("2016-09-08", "c#", 16)}, {"1.5,09/09/2016"}),
    ("month", "Month,Java\n1,5\n13,1\nTotal number in 2016,6\n", {("1", "java", 5)}, {"13,1"}),
    ("weekday", "Day of Week,Java\nMonday,5\nsunday,2\nNoday,1\n", {("0", "java", 5), ("6", "java", 2)}, {"Noday,1"}),
    ("timezone", "Timezone,Objective-C\npst,5\n,1\n", {("PST", "objective-c", 5)}, {",1"}),
    ("total", ",Java,perl\nNumber Per Year,5,2\n", {(None, "java", 5), (None, "perl", 2)}, set()),
    ("total", "java\n\n7\n,\n", {(None, "java", 7)}, {","}),
])
def test_layouts(spark, tmp_path, dimension, text, rows, unreadable):
    (tmp_path / "report.csv").write_text(text)
    found = report_files.import_reports(spark, {("x", dimension): str(tmp_path / "report.csv")}, str(tmp_path / "aside"))
    assert {tuple(r)[2:] for r in found.collect()} == rows
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert {r.text for r in aside} == unreadable and all(r.file.endswith("report.csv") for r in aside)


def test_files_without_their_key_column_are_refused(spark, tmp_path):
    (tmp_path / "report.csv").write_text("java,ruby\n1,2\n")
    with pytest.raises(ValueError, match="no single column"):
        report_files.read_report_lines(spark, str(tmp_path / "report.csv"), "day")


def test_published_reports_read_back(spark, sf0001, tmp_path):
    cli.publish(spark, sf0001, str(tmp_path / "out"))
    assert cli.main(["import-reports", "--input", str(tmp_path / "out"), "--suffix", "_wide",
                     "--output", str(tmp_path / "in")]) == 0
    long = lambda df: {tuple(r) for r in df.collect() if r.dimension != "weekday"}
    assert long(spark.read.parquet(str(tmp_path / "in" / "reports"))) == long(q.all_source_reports(spark, sf0001))
    assert spark.read.parquet(str(tmp_path / "in" / "unreadable")).count() == 0
    clean = next((tmp_path / "out" / "questions" / "clean_day_wide").glob("part-*.csv")).read_text().splitlines()
    assert clean[0].startswith("date,javascript") and len(clean) > 100
