"""Vocabularies and place rules that define the published counts.

Everything here is plain data.  Operators take these values as default
arguments, so a caller can pass other lists without touching code.  The
values are kept exactly as the study used them, quirks included (see the
comments), because changing them changes the counts.
"""

from __future__ import annotations

import re

# The ten tracked languages, lower case, in commit and job report order.
TRACKED_LANGUAGES = (
    "javascript", "sql", "java", "c#", "php", "python", "c++", "c", "ruby", "objective-c",
)

# Question reports list ruby before c.
QUESTION_REPORT_ORDER = (
    "javascript", "sql", "java", "c#", "php", "python", "c++", "ruby", "c", "objective-c",
)

# Report column names for languages whose names are not valid identifiers.
COLUMN_NAMES = {"c#": "c_sharp", "c++": "cpp", "objective-c": "objective_c"}


def column_name(language: str) -> str:
    """Report column name of a language (c# -> c_sharp, asp.net -> asp_net, ...)."""
    return COLUMN_NAMES.get(language) or re.sub(r"[^\w ]", "_", language)


def report_column(heading: str) -> str:
    """Column name for a heading of a report file: ``C#``, `` c#`` and ``c_sharp`` are one language."""
    return column_name(heading.strip().lower())


# Question tags: keywords tested as lower-case substrings of each tag, in the
# study's order; "js" is reported as javascript.  The bare "c" is not among
# them: it is tested as a whole stripped tag and weighted ten times, because
# the study's test sat inside its ten-keyword loop.
QUESTION_KEYWORDS = (
    "javascript", "sql", "java", "c#", "php", "python", "c++", "js", "ruby", "objective-c",
)
QUESTION_ALIASES = {"js": "javascript"}
QUESTION_WHOLE_TAG = "c"
QUESTION_WHOLE_TAG_WEIGHT = 10

# Job advert skills: whole stripped lower-case tokens; node.js counts as javascript.
JOB_ALIASES = {"node.js": "javascript"}

# Commits: the four US standard-time UTC offsets in minutes and their zones.
US_OFFSET_ZONES = {-480: "PST", -420: "MST", -360: "CST", -300: "EST"}

# Zone labels in chart order, and the state-zone names that map to them.
ZONE_ORDER = ("PST", "MST", "CST", "EST")
STATE_ZONE_NAMES = {
    "Pacific Time Zone": "PST",
    "Mountain Time Zone": "MST",
    "Central Time Zone": "CST",
    "Eastern Time Zone": "EST",
}

# Postal codes and English names of the 50 states and the District of Columbia.
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky",
    "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire",
    "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota",
    "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont", "VA": "Virginia",
    "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}

# Question askers: a member is kept when the location contains, case-sensitively
# and anywhere, one of these needles.  Some state names are capitalised and
# some are not, and "MT" and "NE" are fused into "MTNE", as in the study.
US_USER_NEEDLES = (
    "washington", "regon", "california", "nevada", "montana", "Idaho", "utah",
    "Arizona", "new mexico", "colorado", "wyoming", "dakota", "nebraska", "kansas",
    "oklahoma", "texas", "minnesota", "iowa", "missouri", "arkansas", "louisiana",
    "wisconsin", "illinois", "tennessee", "alabama", "mississippi", "Michigan",
    "Indiana", "virginia", "Ohio", "Pennsylvania", "New York", "Vermont", "Maine",
    "New Hampshire", "Massachusetts", "Rhode Island", "Connecticut", "New Jersey",
    "Delaware", "Maryland", "District of Columbia", "georgia", "florida", "carolina",
    "Kentucky", "hawaii", "alaska",
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN",
    "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MTNE", "NV", "NH",
    "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX",
    "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

# Question asker zones: the first group, in this order, with a case-sensitive
# substring in the location wins.  "MS" and "MO" are fused into "MSMO", and
# code groups disagree with name groups (FL, KY, SD), as in the study.
USER_ZONE_RULES = (
    ("PST", ("washington", "regon", "california", "nevada")),
    ("MST", ("montana", "idaho", "utah", "arizona", "new mexico", "colorado", "wyoming")),
    ("CST", ("dakota", "nebraska", "kansas", "oklahoma", "texas", "minnesota", "iowa",
             "missouri", "arkansas", "louisiana", "wisconsin", "illinois", "tennessee",
             "alabama", "mississippi")),
    ("EST", ("michigan", "indiana", "virginia", "ohio", "pennsylvania", "new york",
             "vermont", "maine", "new hampshire", "massachusetts", "rhode island",
             "connecticut", "new jersey", "delaware", "maryland", "district of columbia",
             "georgia", "florida", "carolina", "kentucky")),
    ("PST", ("CA", "NV", "OR", "WA")),
    ("CST", ("AR", "AL", "FL", "IL", "IA", "KS", "KY", "LA", "MN", "MSMO", "NE", "ND",
             "OK", "TX", "WI")),
    ("EST", ("CT", "DE", "GA", "IN", "ME", "MD", "MA", "MI", "NH", "NJ", "NY", "NC", "OH",
             "PA", "RI", "SC", "TN", "VT", "VA", "DC", "WV")),
    ("MST", ("AZ", "CO", "ID", "MT", "NM", "SD", "UT", "WY")),
)

# The study period: calendar year 2016, both ends inclusive.
PERIOD_START = "2016-01-01"
PERIOD_END = "2016-12-31"

# The day whose commit spike the repository ranking explains.
SPIKE_DAY = "2016-01-03"

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June", "July", "August",
    "September", "October", "November", "December",
)

SOURCES = ("commits", "questions", "jobs")
