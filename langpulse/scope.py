"""What a run of the reports counts: a period, languages and places.

``STUDY`` holds the published rules.  Other scopes run the same reports over
another period, for other languages or by other place rules.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping, Sequence

from langpulse import rules


@dataclasses.dataclass(frozen=True)
class Scope:
    """The rules of one run.

    Commits and adverts name a language by its whole name, questions by a
    ``tag_keywords`` substring of a tag.  An asker counts if the location holds
    one of ``asker_needles`` and gets the zone of the first of ``asker_zones``
    with a needle in it.  Adverts keep the zones of the state table.
    """

    start: str = rules.PERIOD_START
    end: str = rules.PERIOD_END
    adverts_in_period: bool = False  # the study counts adverts of any date
    languages: Sequence[str] = rules.TRACKED_LANGUAGES
    question_order: Sequence[str] = rules.QUESTION_REPORT_ORDER
    skill_aliases: Mapping[str, str] = dataclasses.field(default_factory=lambda: rules.JOB_ALIASES)
    tag_keywords: Sequence[str] = rules.QUESTION_KEYWORDS
    tag_aliases: Mapping[str, str] = dataclasses.field(default_factory=lambda: rules.QUESTION_ALIASES)
    whole_tag: str | None = rules.QUESTION_WHOLE_TAG
    offset_zones: Mapping[int, str] = dataclasses.field(default_factory=lambda: rules.US_OFFSET_ZONES)
    asker_needles: Sequence[str] = rules.US_USER_NEEDLES
    asker_zones: Sequence[tuple[str, Sequence[str]]] = rules.USER_ZONE_RULES


STUDY = Scope()


def plain_scope(start: str, end: str, languages: Sequence[str], offset_zones: Mapping[int, str] = rules.US_OFFSET_ZONES,
                needle_zones: Sequence[tuple[str, str]] | None = None) -> Scope:
    """A scope without the study's exceptions: one period for all sources, no aliases, no weights.

    ``needle_zones`` lists (needle, zone) pairs for askers' locations, the
    first that occurs wins; without it the study's place rules stay.
    """
    unknown = [name for name in languages if name != name.strip().lower() or not name]
    if unknown or len(set(map(rules.column_name, languages))) < len(languages):
        raise ValueError(f"languages must be lower-case names with columns of their own: {list(languages)}")
    places = {} if needle_zones is None else {
        "asker_needles": [needle for needle, _ in needle_zones],
        "asker_zones": [(zone, [needle]) for needle, zone in needle_zones]}
    return Scope(start, end, True, tuple(languages), tuple(languages), {}, tuple(languages), {}, None,
                 dict(offset_zones), **places)


def read_scope(path: str) -> Scope:
    """The scope that a JSON file states.

    ``{"start": "2015-07-01", "end": "2016-06-30", "languages": ["python"],
    "offset_zones": {"-480": "PST"}, "needle_zones": [["CA", "PST"]]}``; the last
    two may be left out.
    """
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    if "offset_zones" in stated:
        stated["offset_zones"] = {int(minutes): zone for minutes, zone in stated["offset_zones"].items()}
    return plain_scope(**stated)
