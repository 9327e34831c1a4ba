"""Reading industry and sector out of a company profile page.

The profile header is the first ``div`` whose class list holds the token
``companyProfileHeader``; inside it, the first link's text is the industry and
the second link's text the sector. Real pages are not well-formed XML (XPath
functions fail on an unclosed tag) and regular expressions cannot follow
nested ``div`` elements, so this one step runs the standard library's
tolerant HTML tokenizer in a vectorised pandas UDF. Everything around it
(status gate, pre-filter, choosing a symbol's latest page) stays in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

HEADER_CLASS = "companyProfileHeader"

# HTTP statuses whose body counts as a profile page; 203 (non-authoritative)
# does not.
ACCEPTED_STATUS = (200, 201, 202, 204, 205)


# Elements that never have an end tag.
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                 "source", "track", "wbr"}


class _HeaderLinks(HTMLParser):
    """Collects the texts of the first two links inside the first header element.

    An end tag also closes the elements left open inside its own element, links included.
    """

    def __init__(self, tag: str, css_class: str | None):
        super().__init__(convert_charrefs=True)
        self.tag, self.css_class = tag, css_class
        self.elements: list[str] = []      # open elements, outermost first
        self.header = 0                    # how many of them hold the header
        self.state = "before"              # before -> inside -> done
        self.texts: list[list[str]] = []   # link texts in document order
        self.open: list[tuple[int, int]] = []  # links not yet closed: place in texts, in elements

    def _is_header(self, tag, attrs) -> bool:
        if tag != self.tag:
            return False
        if self.css_class is None:
            return True
        classes = dict(attrs).get("class") or ""
        return self.css_class in classes.split()

    def handle_starttag(self, tag, attrs):
        if self.state == "before" and self._is_header(tag, attrs):
            self.state, self.header = "inside", len(self.elements)
        elif self.state == "inside" and tag == "a":
            self.open.append((len(self.texts), len(self.elements)))
            self.texts.append([])
        if tag not in VOID_ELEMENTS:
            self.elements.append(tag)

    def handle_startendtag(self, tag, attrs):
        if self.state == "before":
            if self._is_header(tag, attrs):
                self.state = "done"          # a self-closed header holds nothing
        elif self.state == "inside" and tag == "a":
            self.texts.append([])
            self._maybe_done()

    def handle_endtag(self, tag):
        if tag not in self.elements:
            return
        while self.elements.pop() != tag:
            pass
        if self.state == "inside":
            self.open = [link for link in self.open if link[1] < len(self.elements)]
            self._maybe_done()
            if len(self.elements) <= self.header:
                self.state = "done"

    def handle_data(self, data):
        if self.state == "inside":
            for i, _ in self.open:
                self.texts[i].append(data)

    def _maybe_done(self):
        if len(self.texts) >= 2 and not self.open:
            self.state = "done"

    def result(self):
        if len(self.texts) < 2:
            return None, None
        return "".join(self.texts[0]), "".join(self.texts[1])


def header_links(html: str | None, tag: str = "div", css_class: str = HEADER_CLASS):
    """(industry, sector) of one page, or (None, None)."""
    if html is None or (css_class is not None and css_class not in html):
        return None, None
    parser = _HeaderLinks(tag, css_class)
    # Feed in chunks and stop once the header is complete: the tokenizer keeps
    # unfinished constructs between feeds, and the rest of the page cannot
    # change the answer.
    chunk = 8192
    try:
        for at in range(0, len(html), chunk):
            parser.feed(html[at:at + chunk])
            if parser.state == "done":
                break
        else:
            parser.close()
    except Exception:  # a tokenizer error on broken markup means no header
        return None, None
    return parser.result()


_FIELDS = StructType([StructField("industry", StringType()), StructField("sector", StringType())])


@pandas_udf(_FIELDS)
def _profile_fields(html: pd.Series) -> pd.DataFrame:
    pairs = [header_links(h) if isinstance(h, str) else (None, None) for h in html]
    return pd.DataFrame(pairs, columns=["industry", "sector"], dtype=object)


def profile_fields(status_col: str = "status_code", html_col: str = "html") -> Column:
    """Struct column (industry, sector) read from a fetched page.

    Pages with a non-accepted status, no body, or no header class anywhere in
    the text are settled natively and never reach Python.
    """
    candidate = (F.col(status_col).isin(*ACCEPTED_STATUS) & F.col(html_col).isNotNull()
                 & F.col(html_col).contains(HEADER_CLASS))
    # Python UDFs run on every row, so non-candidates send a null, not a page.
    return _profile_fields(F.when(candidate, F.col(html_col)))
