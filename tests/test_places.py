"""Place rules: the US member filter, question zones, job state zones, offsets."""

from __future__ import annotations

from pyspark.sql import functions as F

from langpulse.functions import places
from langpulse.operators import extracts

# (location, kept by the member filter, question zone, job advert zone)
LOCATIONS = [
    ("San Francisco, CA", True, "PST", "PST"),
    ("Portland, Oregon", True, "PST", None),
    ("California", False, None, None),
    ("New York", True, None, None),
    ("New York, NY", True, "EST", "EST"),
    ("Austin, TX", True, "CST", "CST"),
    ("Denver, CO", True, "MST", "MST"),
    ("Miami, FL", True, "CST", "EST"),
    ("St. Louis, MO", True, None, "CST"),
    ("Omaha, NE", False, None, "CST"),
    ("Washington, DC", False, None, None),
    ("washington, dc", True, "PST", None),
    ("Toronto, CANADA", True, "PST", None),
    ("Pune, INDIA", True, "CST", None),
    ("Sioux Falls, SD", True, "MST", "CST"),
    ("Honolulu, HI", True, None, None),
    ("Boston, MA 02110", True, "EST", None),
    ("Berlin, Germany", False, None, None),
    (None, False, None, None),
    ("Austin,TX", True, "CST", None),
    ("Austin, TX ", True, "CST", None),
]

STATE_LINES = [
    "CA    Pacific Time Zone", "OR    Pacific Time Zone, Mountain Time Zone",
    "CO  Mountain Time Zone ", "TX   Central Time Zone, Mountain Time Zone",
    "NE  Central Time Zone, Mountain Time Zone", "MO  Central Time Zone",
    "SD Central Time Zone, Mountain Time Zone", "FL    Eastern Time Zone, Central Time Zone",
    "NY   Eastern Time Zone", "AK  Alaska Time Zone, Hawaii-Aleutian Time Zone",
    "HI    Hawaii-Aleutian Time Zone", "DC   Eastern Time Zone",
]


def test_member_filter_and_zone(spark):
    df = spark.createDataFrame([(i, loc) for i, (loc, *_) in enumerate(LOCATIONS)], "id long, location string")
    kept = {r.id for r in extracts.us_users(df).collect()}
    zones = {r.id: r.timezone for r in extracts.user_zones(df).collect()}
    for i, (loc, keep, zone, _) in enumerate(LOCATIONS):
        assert (i in kept) == keep, loc
        assert zones.get(i) == (zone if keep else None), loc


def test_job_state_zone(spark):
    zones = spark.createDataFrame([(v,) for v in STATE_LINES], "value string")
    # DC is listed in these made-up lines, so Washington, DC gets a zone here.
    expected_extra = {"Washington, DC": "EST"}
    adverts = spark.createDataFrame(
        [(str(i), loc) for i, (loc, *_) in enumerate(LOCATIONS)], "uniq_id string, location string")
    got = {r.uniq_id: r.timezone for r in extracts.advert_zones(adverts, zones).collect()}
    for i, (loc, _, _, zone) in enumerate(LOCATIONS):
        assert got[str(i)] == expected_extra.get(loc, zone), loc


def test_state_lookup_keeps_first_mainland_zone(spark):
    zones = spark.createDataFrame([(v,) for v in STATE_LINES], "value string")
    lookup = {r.state: r.timezone for r in extracts.state_zone_lookup(zones).collect()}
    assert lookup["OR"] == "PST" and lookup["SD"] == "CST" and lookup["FL"] == "EST"
    assert "AK" not in lookup and "HI" not in lookup
    assert lookup["CO"] == "MST"


def test_offset_zone(spark):
    df = spark.createDataFrame([(-480,), (-420,), (-360,), (-300,), (-240,), (60,), (None,)], "o int")
    got = [r.z for r in df.select(places.offset_zone(F.col("o")).alias("z")).collect()]
    assert got == ["PST", "MST", "CST", "EST", None, None, None]
