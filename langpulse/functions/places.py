"""Column functions that place an event in a US time zone.

* commits: the author's UTC offset in minutes (four standard-time offsets).
* questions: ordered, case-sensitive substring rules over the asker's
  free-text location; an earlier group wins.
* jobs: the text after the last space of the location is looked up as a
  state code (see ``operators.extracts.state_zone_lookup``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.functions.matching import strip_ws


def contains_any(text: Column, needles: Sequence[str]) -> Column:
    """True when ``text`` contains one of the needles, case-sensitively.

    An OR of ``contains`` tests compiles to tight generated code and, unlike a
    regex alternation, does no backtracking.  NULL text gives False.
    """
    test = None
    for needle in needles:
        hit = text.contains(needle)
        test = hit if test is None else test | hit
    return F.coalesce(test, F.lit(False))


def offset_zone(offset: Column, zones: Mapping[int, str] = rules.US_OFFSET_ZONES) -> Column:
    """Zone label of a UTC offset in minutes; NULL for any other offset."""
    expr = None
    for minutes, zone in zones.items():
        expr = F.when(offset == minutes, zone) if expr is None else expr.when(offset == minutes, zone)
    return expr


def is_us_location(location: Column, needles: Sequence[str] = rules.US_USER_NEEDLES) -> Column:
    """Whether a free-text location looks like a US place under the needle list."""
    return location.isNotNull() & contains_any(location, needles)


def location_zone(
    location: Column,
    zone_rules: Sequence[tuple[str, Sequence[str]]] = rules.USER_ZONE_RULES,
) -> Column:
    """Zone of the first rule group with a case-sensitive substring hit, else NULL."""
    expr = None
    for zone, needles in zone_rules:
        test = contains_any(location, needles)
        expr = F.when(test, zone) if expr is None else expr.when(test, zone)
    return expr


def last_word(location: Column) -> Column:
    """Text after the last space, or the whole text when there is none; kept as is."""
    return F.substring_index(location, " ", -1)


def us_state(location: Column, states: Mapping[str, str] = rules.STATE_NAMES) -> Column:
    """Postal code of the state that a location ends in, else NULL.

    ``Austin, TX``, ``Austin, Texas 78701``, ``TX, USA`` and ``texas`` give TX.
    The last part must be a state's whole name or code in any case, so
    ``Pune, INDIA`` and ``Remote`` give none.
    """
    place = F.regexp_replace(strip_ws(location), r", USA$", "")
    place = strip_ws(F.substring_index(F.regexp_replace(place, " [0-9]{5}$", ""), ",", -1))
    codes = {text.upper(): code for code, name in states.items() for text in (code, name)}
    return F.try_element_at(F.create_map(*(F.lit(x) for pair in codes.items() for x in pair)), F.upper(place))
