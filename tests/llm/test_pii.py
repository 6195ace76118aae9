"""All addresses, numbers and names here are made up for the tests."""

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from langpulse.llm import pii

# The plain rules as single expressions, as slow as they are clear.
RULES = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def by_rules(text):
    out = []
    for kind, rule in enumerate(RULES):
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and pii.passes_luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


@given(st.text(alphabet="a@.-+ 0149()é%", max_size=60))
def test_plain_spans_follow_the_rules(text):
    assert pii.plain_spans(text) == by_rules(text)


@pytest.mark.parametrize("text,found,kind", [
    ("write to jo [at] mail [dot] example [dot] org now", "jo [at] mail [dot] example [dot] org", "email"),
    ("ask ann at example dot com today", "ann at example dot com", "email"),
    ("ask jane (at) example dot com today", "jane (at) example dot com", "email"),
    ("ask jane@example dot com today", "jane@example dot com", "email"),
    ("ask jane@mail.example dot com today", "jane@mail.example dot com", "email"),
    ("ask jane at mail.example [dot] com today", "jane at mail.example [dot] com", "email"),
    ("host 10 dot 0 dot 0 dot 1 up", "10 dot 0 dot 0 dot 1", "ip"),
    ("host 10.0 dot 0 [dot] 1 up", "10.0 dot 0 [dot] 1", "ip"),
    ("mail аnn@example.com", "аnn@example.com", "email"),
    ("card ４１１１ 1111 1111 1111.", "４１１１ 1111 1111 1111", "card"),
    ("card four one one one 1111 1111 1111", "four one one one 1111 1111 1111", "card"),
    ("host 10.0​.0.1 up", "10.0​.0.1", "ip"),
    ("call plus one five five five 010 0199 now", "plus one five five five 010 0199", "phone"),
])
def test_disguises_map_back_to_the_source(text, found, kind):
    _, spans = pii.find_spans(text)
    assert (found, kind) in [(text[a:b], pii.KINDS[k]) for a, b, k in spans]


@pytest.mark.parametrize("text", ["meet me at noon", "one two three go", "été à 10 h", "", "a dot b", "look at example.com",
                                  "1 dot 2 dot 3", "300 dot 1 dot 1 dot 1"])
def test_clean_texts_stay_clean(text):
    assert pii.find_spans(text) == ([], [])


@pytest.mark.parametrize("text", [" " * 300_000, "a@b.cc" + " " * 300_000 + "[dot] x dot y", "( " * 100_000, "one " + "-" * 300_000,
                                  "a" + " " * 300_000 + "at b dot c", "+1" + " " * 300_000, "1 dot " * 50_000])
def test_long_runs_take_linear_time(text):
    start = time.process_time()
    pii.find_spans(text)
    assert time.process_time() - start < 3  # a quadratic search takes minutes


def test_redaction_and_odd_rows(odd_docs, no_docs):
    text = "a@b.cc, 10.0.0.1"
    assert pii.redact(text, pii.find_spans(text)[1]) == "[EMAIL], [IP]"
    assert pii.find_personal_data(odd_docs).count() == odd_docs.count()
    assert pii.find_personal_data(no_docs).count() == 0
    assert odd_docs.select(pii.redact_column()).count() == odd_docs.count()
