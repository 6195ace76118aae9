"""Coverage, state and scope rules on hand-made rows."""

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from langpulse import cli, scope
from langpulse.functions import places
from langpulse.operators import coverage
from langpulse.plans import queries as q
from langpulse.schemas import TABLE_SCHEMAS

DAY = dt.datetime(2016, 5, 4)


def table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def events(df):
    return {r.rule: r.events for r in df.collect()}


def test_commit_coverage(spark):
    author = lambda date, offset: {"name": "a", "email": "e", "date": date, "tz_offset": offset}
    commits = table(spark, "commit_log", [
        {"commit": "1", "author": author(DAY, -480), "repo_name": ["x", "y", "none", None]},
        {"commit": "2", "author": author(DAY, 60), "repo_name": ["x"]},
        {"commit": "3", "author": author(dt.datetime(2015, 1, 1), -480), "repo_name": ["x"]},
        {"commit": "4", "author": None, "repo_name": ["x"]}, {"commit": "5", "author": author(DAY, -480)}])
    listing = table(spark, "repo_languages", [
        {"repo_name": "x", "language": [{"name": "Java", "bytes": 1}, {"name": None, "bytes": 1}]},
        {"repo_name": "x", "language": None}, {"repo_name": "y", "language": [{"name": "Perl", "bytes": 1}]}])
    assert events(coverage.commit_coverage(commits, listing)) == {
        "all": 7, "period": 5, "place": 4, "listing": 2, "language": 1}
    nothing = coverage.commit_coverage(commits.where("false"), listing).collect()
    assert len(nothing) == 5 and all(r.events == 0 and r.share is None for r in nothing)


def test_question_and_advert_coverage(spark):
    users = table(spark, "qa_users", [{"id": 1, "location": "Austin, TX"}, {"id": 2, "location": "Idaho"},
                                      {"id": 3, "location": "Paris"}])
    asked = table(spark, "questions", [
        {"id": i, "creation_date": DAY, "tags": tags, "owner_user_id": user}
        for i, (tags, user) in enumerate([("mysql|x", 1), (" c ", 2), ("perl", 1), ("java", 3), ("java", None), (None, 1)])])
    assert events(coverage.question_coverage(asked, users)) == {"all": 6, "period": 6, "place": 4, "language": 2, "zone": 1}
    zones = spark.createDataFrame([("TX  Central Time Zone",)], "value string")
    adverts = table(spark, "job_adverts", [
        {"uniq_id": str(i), "date_added": date, "sector": skills, "location": place}
        for i, (date, skills, place) in enumerate([("1/2/2016", "Java", "Waco, TX"), ("1/2/2016", "Java", None),
                                                   ("1/2/2016", None, "Waco, TX"), ("13/45/2016", "Java", "Waco, TX")])])
    assert events(coverage.advert_coverage(adverts, zones)) == {"all": 4, "date": 3, "language": 2, "zone": 1}


@pytest.mark.parametrize("location,state", [
    ("Austin, TX", "TX"), ("austin,tx", "TX"), (" Austin, Texas 78701 ", "TX"), ("Austin, TX 78701, USA", "TX"), ("new york", "NY"),
    ("Washington, District of Columbia", "DC"), ("Pune, INDIA", None), ("Remote", None), ("TX-ish", None), (None, None),
    ("", None), ("Guam, GU", None), ("TX 787011", None), ("Texas, ", None)])
def test_us_states(spark, location, state):
    row = spark.createDataFrame([(location,)], "location string").select(places.us_state(F.col("location"))).first()
    assert row[0] == state


def test_reports_of_a_chosen_scope(spark, sf0001, tmp_path):
    stated = {"start": "2016-03-01", "end": "2016-03-31", "languages": ["python", "asp.net"],
              "needle_zones": [["TX", "CST"], ["CA", "PST"]]}
    (tmp_path / "scope.json").write_text(json.dumps(stated))
    chosen = scope.read_scope(str(tmp_path / "scope.json"))
    rows = q.reports_for_chosen_scope(spark, sf0001, chosen).collect()
    assert {r.bucket for r in rows if r.dimension == "month"} == {"3"}
    assert {r.language for r in rows} <= {"python", "asp.net"} and {r.source for r in rows} == {"commits", "questions", "jobs"}
    cli.publish(spark, sf0001, str(tmp_path / "out"), scope=chosen)
    wide = list((tmp_path / "out").glob("*/*_wide"))
    assert len(wide) == 16
    for report in wide:
        with next(report.glob("part-*.csv")).open() as file:
            heading = next(csv.reader(file))
        assert {"python", "asp_net"} <= set(heading) and "java" not in heading


def test_scopes_refuse_names_that_share_a_column():
    with pytest.raises(ValueError):
        scope.plain_scope("2016-01-01", "2016-12-31", ["a.b", "a-b"])
    with pytest.raises(ValueError):
        scope.plain_scope("2016-01-01", "2016-12-31", ["Java"])
