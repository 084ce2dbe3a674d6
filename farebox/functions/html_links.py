"""Scan one stored listing page for its links and year sections.

This is the small per-page helper behind ``farebox.operators.links``; it runs
inside Spark tasks, page by page. It uses the standard library's
tolerant ``html.parser``: comments and script text hold no elements, attribute
values have their entities decoded, single and double quotes both work, the
first of repeated attributes counts, and broken markup never raises. Sections are
nested ``div`` elements, so only these are followed: ``</div>`` closes the last
one, no other end tag closes any, and ``<div />`` opens one as in every browser.

For each anchor with an ``href`` the scan records its index among such anchors
(``pos``), its ``title`` as written (None when absent), its ``href`` and the
years of the answer sections that enclose it. An answer section is a ``div``
whose class is exactly ``faq-answers`` and whose id is ``faq`` plus a four-digit year;
only the first such ``div`` of each id on a page counts. ``listed`` keeps the same
years for sections that may have further classes, as an opened one has
(``faq-answers open``); their first ``div`` is found on its own. Headings are ``div``
elements whose class is exactly ``faq-questions collapsed`` and whose
``data-answer`` is ``faq20`` plus two digits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

ANSWER_CLASS = "faq-answers"
HEADING_CLASS = "faq-questions collapsed"
_SECTION_ID = re.compile(r"faq([0-9]{4})")
_HEADING_ANSWER = re.compile(r"faq20([0-9]{2})")


@dataclass
class PageScan:
    """Links and section headings found on one page."""

    anchors: list[tuple[int, str | None, str, list[int]]] = field(default_factory=list)
    listed: list[list[int]] = field(default_factory=list)
    headings: list[int] = field(default_factory=list)


class _Scanner(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[int | None, int | None]] = []
        self.seen_ids: tuple[set[str], set[str]] = set(), set()
        self.scan = PageScan()
        self._headings: set[int] = set()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments to a browser."""
        return self.parse_bogus_comment(i)

    def _section(self, seen: set[str], ident: str) -> int | None:
        """The year of an answer section if it is the first with its id."""
        m = _SECTION_ID.fullmatch(ident)
        if ident in seen or not m:
            return None
        seen.add(ident)
        return int(m.group(1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = {k: v or "" for k, v in reversed(attrs)}
        exact = listed = None
        if tag == "div":
            cls = values.get("class", "")
            if ANSWER_CLASS in cls.split():
                listed = self._section(self.seen_ids[1], values.get("id", ""))
                if cls == ANSWER_CLASS:
                    exact = self._section(self.seen_ids[0], values.get("id", ""))
            elif cls == HEADING_CLASS:
                m = _HEADING_ANSWER.fullmatch(values.get("data-answer", ""))
                if m and (year := 2000 + int(m.group(1))) not in self._headings:
                    self._headings.add(year)
                    self.scan.headings.append(year)
        elif tag == "a" and "href" in values:
            years, listed_years = ([y for y in kind if y is not None] for kind in zip(*self.open, (None, None)))
            self.scan.anchors.append((len(self.scan.anchors), values.get("title"),
                                      values["href"], years))
            self.scan.listed.append(listed_years)
        if tag == "div":
            self.open.append((exact, listed))

    def handle_endtag(self, tag: str) -> None:
        if tag == "div" and self.open:
            self.open.pop()


def scan_page(html: str) -> PageScan:
    """Links and headings of one page."""
    scanner = _Scanner()
    scanner.feed(html)
    scanner.close()
    return scanner.scan
