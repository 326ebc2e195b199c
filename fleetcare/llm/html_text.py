"""Extract the main text of web pages by two passes of block rules.

A page is read into blocks: runs of text between block-level tags. The first pass decides the
clear blocks: those in menus, notices, adverts and the like, those made of links, and long ones
with few links or rich in stop words. The second pass gives each undecided block the label of its
nearest decided neighbours. Where a page marks its article (``article``, ``main``), only blocks
inside count. There a block that is no text, such as a link or a line for sharing, says nothing about
the blocks around it; headings are text even if they are links, and so are lists of links.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches

#: Elements whose content is never article text.
SKIPPED = frozenset("head script style noscript template iframe object svg canvas select button textarea".split())
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav aside footer header form dialog menu".split())
#: Words in class names and ids that mark what surrounds an article.
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices notification pagination"
    " popup promo promotion related replies reply respond share sharing sidebar social sponsor sponsored subscribe"
    " toolbar widget widgets".split()
)
#: A class name that starts with one of these tells what a page is about or how it looks.
TOPIC_NAMES = frozenset("category cat tag tagged topic post type format status has no with without".split())
#: Short lines that pages put between the parts of an article.
ASIDES = re.compile(
    r"(share|tweet|print|save|e?mail)( (this|on|via|by)\b.{0,30})?|share|advertisement|continue reading|read more|back to top|skip to content"
    r"|(reading time|read)?:? ?(about )?\d+[ -]min(ute)?s?( read)?",
    re.IGNORECASE,
)
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
CONTENT = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
#: A start tag closes an open element of these, as far as the nearest of its parents.
CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])), "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
PARAGRAPH_ENDS = (frozenset(["p"]), BLOCKS - {"p"})
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from he in is it of on or she that the this to was were which with you"
    " au aux avec ce dans de des du elle en est et il la le les ne on par pas pour que qui se sur un une"
    " als auf aus das dem den der die ein eine er es für ich im ist mit nicht sich sie und von zu"
    " al como con del el ella los las lo más no para por se su una y".split()
)
LONG = 70
MANY_STOP_WORDS = 0.2
FEW_LINKS = 0.2
MOSTLY_LINKS = 0.5
NAME = re.compile(r"[a-z]+")


def surrounds(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element holds something other than article text."""
    if tag in AROUND:
        return True
    if tag in ("html", "body"):
        return False
    for key, value in attrs:
        if key == "hidden" or key == "role" and (value or "").strip().lower() in AROUND_ROLES:
            return True
        if key == "style" and re.search(r"display\s*:\s*none", value or "", re.I):
            return True
        if key in ("class", "id") and tag not in CONTENT:  # an article's names tell its topics
            for name in (value or "").lower().split():
                words = NAME.findall(name)
                if words and not (len(words) > 1 and words[0] in TOPIC_NAMES) and not AROUND_NAMES.isdisjoint(words):
                    return True
    return False


class Blocks(HTMLParser):
    """Reads a page into ``found``: blocks as [text, share of link characters, place, kind], where the
    place is 0 outside any marked article and else the number of that article, and the kind is
    ``heading``, ``item`` (of a list) or empty."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, bool]] = []  # tag, the tag that put it outside the text, place, inside a link
        self.found: list[list] = []
        self.parts: list[str] = []
        self.linked = 0
        self.articles = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                tags = [entry[0] for entry in self.open[-6:]]
                kind = "heading" if not HEADINGS.isdisjoint(tags) else "item" if "li" in tags or "dd" in tags else ""
                self.found.append([text, min(1.0, self.linked / len(text)), self.open[-1][2] if self.open else 0, kind])
            self.parts, self.linked = [], 0

    def close_until(self, tags: frozenset[str], stops: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in stops:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self.close_until(*PARAGRAPH_ENDS)
            if tag in CLOSES:
                self.close_until(*CLOSES[tag])
        if tag in VOID:
            return
        _, outside, place, link = self.open[-1] if self.open else ("", "", 0, False)
        around = surrounds(tag, attrs)
        if tag in CONTENT and not around:
            outside = "" if outside == "form" else outside  # some pages are one large form
            if not place:
                self.articles += 1
                place = self.articles
        elif tag in HEADINGS and place and outside == "header":
            outside = ""  # the title of the article itself
        elif not outside and (around or tag in SKIPPED):
            outside = tag
        self.open.append((tag, outside, place, link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.open and self.open[-1][3]:
            self.linked += len(data)


def decide(text: str, links: float) -> bool | None:
    """Whether a block is article text, as far as the block alone shows it. Long blocks with few
    links are, in whatever language; stop words only speak for those with more."""
    if links > MOSTLY_LINKS or len(text) < LONG and ASIDES.fullmatch(text):
        return False
    if len(text) >= LONG:
        if links <= FEW_LINKS:
            return True
        words = text.lower().split()
        if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= MANY_STOP_WORDS * len(words):
            return True
    return None


def settle(labels: list[bool | None]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; at equal distance, or if none
    is decided, they count as article text."""
    n, far = len(labels), len(labels) + 1
    before, after = [(far, True)] * n, [(far, True)] * n
    for order, near in ((range(n), before), (range(n - 1, -1, -1), after)):
        last = (far, True)
        for i in order:
            last = (0, labels[i]) if labels[i] is not None else (min(far, last[0] + 1), last[1])
            near[i] = last
    return [b[1] if b[0] < a[0] else a[1] if a[0] < b[0] else b[1] or a[1] for b, a in zip(before, after)]


def main_text(html: str) -> str:
    """The blocks of a page's main text in page order, joined by line feeds."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    by_place: dict[int, list[int]] = {}
    for i, (_, _, place, _) in enumerate(page.found):
        by_place.setdefault(place, []).append(i)
    if len(by_place) > 1:
        by_place.pop(0, None)
    kept: list[int] = []
    for place, blocks in by_place.items():
        labels = [decide(*page.found[i][:2]) for i in blocks]
        # In a marked article, a block that is no text says nothing about its neighbours.
        labels = [label is not False or page.found[i][1] > MOSTLY_LINKS and page.found[i][3] != "" for i, label in zip(blocks, labels)] if place else settle(labels)
        kept += [i for i, good in zip(blocks, labels) if good]
    return "\n".join(page.found[i][0] for i in sorted(kept))


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of every page and ``text``, its main text ('' if it has none).

    A null page counts as empty; broken markup is read as far as it goes; repeated rows are each
    extracted. A page column named ``text`` is not kept."""

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*keep, "text"])

    rows = pages.select(*keep, F.coalesce(F.col(html_col), F.lit("")).alias("text"))
    return map_batches(rows, run, rows.schema)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
