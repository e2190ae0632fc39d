"""The main text of web pages.

A page's blocks of text pass points for their length and commas to the part of the page
that holds them, and half as many to each part further out.  A part's points shrink with
the share of its text that lies in links.  The best part is the article, together with
the siblings that also score well; an enclosing ``article`` element settles where it ends.
Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left
out by their elements, roles and class names.

A NULL or empty page, or one without text, gives an empty text.  Broken markup is read as
far as it goes: open elements end where their parent ends.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements without readable text, or that never belong to an article.
SILENT = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "button", "select",
          "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
METADATA = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Parts of a page that can hold an article; other blocks hand their points on.
PARTS = {"html", "body", "main", "article", "section", "div", "td", "center", "header", "form"}
#: Elements that begin and end a block of text; all others stand within one.
BLOCKS = PARTS | HEADINGS | {"address", "aside", "blockquote", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
                             "hr", "legend", "li", "menu", "nav", "ol", "p", "pre", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that end an open one of their kind within the same list or table.
SELF_ENDING = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}}

NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "form", "menu", "menubar"}
NOISE_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|advertising|sponsor(ed|s)?|promo(tion)?s?|banners?|cookies?|consent|gdpr|notices?|alerts?|popups?|modal"
    r"|newsletters?|subscribe|subscription|sidebars?|menus?|nav|navbar|navigation|breadcrumbs?|footers?|comments?|disqus|respond|replies"
    r"|share|sharing|social|related|recommended|pagination|pager|login|signup)(?![a-z])"
)
COMMENT_NAMES = {"comment", "comments", "disqus", "respond", "replies"}

#: A sibling of the best part stays from this share of its points on.
SIBLING_SHARE = 0.2


class Part:
    """A possible container: the text it holds, and its points."""

    def __init__(self, tag: str, parent: Part | None, noise: str | None):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        self.holds_article, self.held = False, 0
        self.points, self.length, self.linked = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


def noise_of(attrs: dict) -> str | None:
    """How an element is marked as no part of the article, or None."""
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attrs.get("style") or ""):
        return "hidden"
    if (attrs.get("role") or "").lower() in NOISE_ROLES:
        return "role"
    named = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", f"{attrs.get('class') or ''} {attrs.get('id') or ''}").lower()
    found = {m[1] for m in NOISE_NAMES.finditer(named)}
    return ("comments" if found & COMMENT_NAMES else "name") if found else None


class Page(HTMLParser):
    """Collects a page's blocks of text, each with the part that holds it and whether it is free of links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts = [Part("html", None, None)]
        self.blocks: list[tuple[str, Part, bool]] = []
        self.open: list[tuple[str, Part]] = []  # elements that have not ended, with the part they lie in
        self.count: Counter[str] = Counter()  # the same elements by name
        self.silent = self.linked = 0
        self.line: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def part(self) -> Part:
        return self.open[-1][1] if self.open else self.parts[0]

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            part = self.part()
            self.blocks.append((text, part, not self.linked))
            part.points += 1 + text.count(",") + len(text) / 100
            part.length += len(text)
            part.linked += min(self.linked, len(text))
        self.line, self.linked = [], 0

    def end_open(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` with all it holds, unless one of ``within`` lies between."""
        if any(self.count[t] for t in tags):
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in tags:
                    for tag, _ in self.open[depth:]:
                        self.count[tag] -= 1
                        self.silent -= tag in SILENT
                    del self.open[depth:]
                    return
                if self.open[depth][0] in within:
                    return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in METADATA:
            self.end_open({"head"})
        if tag == "br":
            self.line.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self.end_open({tag}, SELF_ENDING[tag]) if tag in SELF_ENDING else self.end_open({"p"} | HEADINGS, PARTS)
        if tag == "a":
            self.end_open({"a"}, PARTS)
        if tag in VOID:
            return
        part = self.part()
        noise = noise_of(dict(attrs)) if attrs and tag not in HEADINGS and tag not in ("html", "body") else None
        if tag in PARTS or noise:
            part = Part(tag, part, noise)
            self.parts.append(part)
        self.open.append((tag, part))
        self.count[tag] += 1
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        # an end tag of a paragraph or of words within one never ends the part around it
        self.end_open({tag}, frozenset() if tag in BLOCKS and tag != "p" else PARTS)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.line.append(data)
            if self.count["a"]:
                self.linked += len(data.strip())


def readable(parts: list[Part]) -> list[Part]:
    """The parts that may belong to the article; parents come before what they hold."""
    for part in reversed(parts):
        part.held += part.length
        if part.parent:
            part.parent.held += 0 if part.noise else part.held
            part.parent.holds_article |= part.holds_article or part.tag in ("article", "main")
    gone: set[Part] = set()
    for part in parts:
        frame = part.holds_article or part.tag in ("article", "main")
        if (
            part.parent in gone
            # a frame may be named after its sidebar, and a form may span the page
            or part.noise and not (part.noise == "name" and frame)
            or part.tag == "header" and not part.in_article
            or part.tag == "form" and not frame and 2 * part.held < parts[0].held
        ):
            gone.add(part)
    return [p for p in parts if p not in gone]


def article_text(html: str | None) -> str:
    """The article of a page, one line for each block of text."""
    if not html:
        return ""
    page = Page(html)
    parts = readable(page.parts)
    for part in reversed(parts):
        if part.parent:
            part.parent.points += part.points / 2
            part.parent.length += part.length
            part.parent.linked += part.linked
    best = max(parts, key=Part.score, default=None)
    if best is None or not best.length:
        return ""
    article = best
    while article and article.tag != "article":
        article = article.parent
    best = article or best
    kept = {best} | {p for p in parts if p.parent and p.parent is best.parent and p.score() >= SIBLING_SHARE * best.score()}
    for part in parts:
        # a part of the article that is mostly links is a menu within it
        if part.parent in kept and 2 * part.linked <= part.length:
            kept.add(part)
    # Headings and paragraphs that stand beside the best part are siblings too.
    beside = None if article else best.parent
    return "\n".join(text for text, part, plain in page.blocks if part in kept or plain and part is beside)


@F.pandas_udf(StringType())
def _article_texts(html: pd.Series) -> pd.Series:
    return html.map(article_text, na_action=None)


def main_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page as ``text``, in place of its markup."""
    kept = [c for c in pages.columns if c not in (html, "text")]
    return pages.select(*kept, _article_texts(html).alias("text"))
