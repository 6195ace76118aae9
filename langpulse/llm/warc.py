"""Plain-text and metadata records derived from WARC response records.

Every response yields two records that refer to it: a ``conversion`` with the
page's text and a ``metadata`` record with what the page says about itself.
Both keep the response's record id (``WARC-Refers-To``), target address and
date, its HTTP headers and its payload digest, so a text can be traced to the
bytes that it came from.  Record ids depend on the response's id alone: a job
that runs again makes the same records.

A response without a payload yields an empty text and metadata without a title.
A response without a record id can't be referred to; its records leave
``WARC-Refers-To`` out and take their ids from address and date.  Repeated
responses yield repeated records.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_COLUMNS = ("record_id", "target_uri", "date", "http_headers", "payload")
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
                 "content_type string, headers map<string,string>, source_headers string, source_digest string, "
                 "block_digest string, content_length long, content string")

_HIDDEN = re.compile(r"<(?:!(--)|(script|style|noscript|template|svg|head|title)\b)", re.I)
_ENDS = {"--": re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I)
                                    for name in ("script", "style", "noscript", "template", "svg", "head", "title")}}
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|header|footer|nav|aside|main"
                    r"|form|pre|blockquote|figure|figcaption|title)\b", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_BLANK = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
_LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
STATED_WITHIN = 1024  # bytes of a page that may name its character set


def decode(payload: bytes, http_headers: str | None) -> str:
    """A payload as text, by the character set that its headers or its first bytes name, else as UTF-8.

    Bytes that the character set doesn't know become replacement characters.
    """
    stated = _CHARSET.search(http_headers or "") or _CHARSET.search(payload[:STATED_WITHIN].decode("latin-1"))
    try:
        return payload.decode(stated[1] if stated else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def elements(page: str, kinds: frozenset[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each comment (``--``) and element of these kinds.

    A kind whose end is missing once is not looked for again, so a page is read
    once for each kind at most, however many of them it leaves open.
    """
    at, endless = 0, set()
    while start := _HIDDEN.search(page, at):
        kind, at = (start[1] or start[2]).lower(), start.end()
        if kind in kinds and kind not in endless:
            if end := _ENDS[kind].search(page, at):
                at = end.end()
                yield start.start(), at
            else:
                endless.add(kind)


def tags(page: str) -> Iterator[re.Match]:
    """Every tag; what follows the last ">" holds none."""
    return _TAG.finditer(page, 0, page.rfind(">") + 1)


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    parts, at = [], 0
    for start, end in elements(page, frozenset(_ENDS) - {"title"}):
        parts += [page[at:start], " "]
        at = end
    page, parts, at = "".join([*parts, page[at:]]), [], 0
    for tag in tags(page):
        parts += [page[at:tag.start()], "\n" if _BREAK.match(tag[0]) else ""]
        at = tag.end()
    return _LINES.sub("\n", _BLANK.sub(" ", html.unescape("".join([*parts, page[at:]])))).strip()


def page_fields(page: str) -> list[tuple[str, str]]:
    """Title, language and outgoing links of a page as WARC fields."""
    one_line = lambda value: " ".join(html.unescape(value).split())
    titles = (page[start:end] for start, end in elements(page, frozenset({"title"})))
    fields = [("title", one_line(_TAG.sub("", title))) for title in islice(titles, 1)]
    links = []
    for tag in tags(page):
        name = tag[0][1:6].lower()
        if name.startswith("html") and len(fields) < 2 and (m := _LANGUAGE.search(tag[0])):
            fields.append(("languages-html", m[1]))
        elif name[0] == "a" and not name[1:2].isalnum() and (m := _LINK.search(tag[0])):
            links.append(("outlink", one_line(next(filter(None, m.groups()), ""))))
    return fields + links


def digest(block: bytes) -> str:
    """A digest as WARC headers write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record(kind: str, response, content: str, content_type: str, source_digest: str) -> dict:
    named = response.record_id or f"{response.target_uri} {response.date}"
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {named}')}>"
    block = content.encode()
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": response.record_id,
        "WARC-Target-URI": response.target_uri, "WARC-Date": response.date, "Content-Type": content_type,
        "WARC-Block-Digest": digest(block), "Content-Length": str(len(block)),
        "WARC-Refers-To-Target-URI": response.target_uri, "WARC-Refers-To-Date": response.date}
    return {"record_id": record_id, "record_type": kind, "refers_to": response.record_id,
            "target_uri": response.target_uri, "date": response.date, "content_type": content_type,
            "headers": {k: v for k, v in headers.items() if v is not None},
            "source_headers": response.http_headers, "source_digest": source_digest,
            "block_digest": headers["WARC-Block-Digest"], "content_length": len(block), "content": content}


def derive_records(responses: DataFrame) -> DataFrame:
    """A conversion and a metadata record for every response record.

    ``payload`` is binary or text.  A ``payload_digest`` that the response
    record has is kept; else the digest of its bytes is taken.
    """
    def derive(batches):
        for batch in batches:
            records = []
            for response in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                payload = response.payload or b""
                page, source = decode(payload, response.http_headers), response.payload_digest or digest(payload)
                fields = [*page_fields(page), ("source-payload-digest", source)]
                records += [
                    _record("conversion", response, page_text(page), "text/plain", source),
                    _record("metadata", response, "".join(f"{k}: {v}\r\n" for k, v in fields),
                            "application/warc-fields", source)]
            yield pd.DataFrame(records)

    stated = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    return responses.select(*(F.col(c).cast("binary" if c == "payload" else "string") for c in RESPONSE_COLUMNS),
                            stated.cast("string").alias("payload_digest")).mapInPandas(derive, RECORD_SCHEMA)
