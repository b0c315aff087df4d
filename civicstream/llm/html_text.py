"""Main text of web pages by consensus of their hosts.

Pages of a host share a template. Each page scores its containers and votes
for the path of the best one; the host's winning paths then extract every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices
from civicstream.llm.shared import materialise
from civicstream.sources.landed import read_table

#: Elements that group others and so make up a path.
CONTAINERS = set("html body main article section div td table ul ol dl blockquote figure details nav header footer aside form dialog".split())
#: Elements that are never main text.
LEFT_OUT = set("nav header footer aside form dialog button select menu head noscript template svg iframe object canvas".split())
#: Words in a class, id or role that mark what isn't main text either.
MARKED_OUT = set("nav navigation navbar menu header footer sidebar aside complementary ad ads advert adverts advertisement sponsor sponsored promo promotion banner notice cookie cookies consent gdpr newsletter subscribe signup login popup modal overlay alert comment comments disqus discussion replies respond share sharing social related recommended breadcrumb breadcrumbs pagination pager search".split())
#: Those of them that mark what readers wrote, which may be longer than the main text.
READERS = set("comment comments disqus discussion replies respond".split())
#: Elements inside a line; all others end a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: A comment, an element whose content isn't markup, or a tag. Comments and such elements may be cut off by the end of the page.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: A marked container with more than this share of a page's text outside links isn't boilerplate: it wraps the main text.
WRAPS = 0.5
#: The same for readers' text and on pages with an article or a main part.
SURELY_WRAPS = 0.9
#: Share of the text outside links that the main text's container has at least on a page without an article or main part.
NEARLY_ALL = 0.9
#: A path wins a place if it has this share of its host's votes.
LEAST_SHARE = 0.1


class Page:
    """The containers of a page in order, with their paths and texts."""

    def __init__(self, html: str):
        self.tags, self.paths, self.parents = ["html"], ["html"], [-1]
        self.left_out, self.marks = [False], [set()]  # by element, the parents' included; words that mark the container itself
        self.texts: list[tuple[int, str, bool]] = []  # container, text, inside a link
        self.titles: list[int] = []  # containers of first-level headings
        stack, linked, at = [("html", 0)], False, 0
        for m in TAG.finditer(html):
            if m.start() > at:
                self.texts.append((stack[-1][1], unescape(html[at : m.start()]), linked))
            at = m.end()
            tag = (m[3] or "").lower()
            if not tag:
                continue
            if tag == "a":
                linked = not m[2]
            elif tag not in INLINE:
                self.texts.append((stack[-1][1], " ", False))
                linked = False
                if tag == "h1" and not m[2]:
                    self.titles.append(stack[-1][1])
            if tag not in CONTAINERS and tag not in LEFT_OUT or tag == "html":
                continue
            if m[2]:
                if any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif not m[4].endswith("/") or tag in CONTAINERS:
                # The body, an article and the main part end a menu or head that nobody closed.
                while len(stack) > 1 and (tag == "body" or tag in ("article", "main") and stack[-1][0] in LEFT_OUT):
                    stack.pop()
                self._open(stack, tag, m[4])
        self.texts.append((stack[-1][1], unescape(html[at:]), linked))
        self.out = self._left_out()

    def _open(self, stack: list[tuple[str, int]], tag: str, attributes: str) -> None:
        names = {k.lower(): v.strip("\"'") for k, v in NAMES.findall(attributes)} if attributes else {}
        words = set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", " ".join(names.values())).lower()))
        parent = stack[-1][1]
        kind = re.sub(r"\d+", "0", (names.get("class") or "").split(" ")[0].lower())
        stack.append((tag, len(self.tags)))
        self.tags.append(tag)
        self.paths.append(f"{self.paths[parent]}>{tag}" + f".{kind}" * bool(kind))
        self.parents.append(parent)
        self.left_out.append(self.left_out[parent] or tag in LEFT_OUT)
        self.marks.append(set() if tag in ("body", "main", "article") else words & MARKED_OUT)

    def _left_out(self) -> list[bool]:
        """Whether each container is left out: by its element or a mark, its own or a parent's.

        Names such as "has-sidebar" also mark wrappers of the main text. So a
        mark doesn't count around the longest article or main part, nor on a
        container with most of the page's text.
        """
        if any(self.marks):
            total, readers = [0] * len(self.tags), [False]
            for i, text, linked in self.texts:
                total[i] += 0 if linked or self.left_out[i] else len(text.strip())
            for i in range(len(total) - 1, 0, -1):
                total[self.parents[i]] += total[i]
            for i in range(1, len(total)):
                readers.append(readers[self.parents[i]] or not self.marks[i].isdisjoint(READERS))
            parts = [i for i, tag in enumerate(self.tags) if tag in ("article", "main") and total[i]]
            for i, marks in enumerate(self.marks):
                if marks and total[i] > (SURELY_WRAPS if parts or marks & READERS else WRAPS) * total[0]:
                    self.marks[i] = set()
            i = max(parts, key=lambda i: (not readers[i], total[i]), default=0)
            while i > 0:
                self.marks[i] = set()
                i = self.parents[i]
        out = [False]
        for i in range(1, len(self.tags)):
            out.append(out[self.parents[i]] or self.left_out[i] or bool(self.marks[i]))
        return out

    def best(self) -> int | None:
        """The article or main part around the container with most text of its own outside links.

        Without one, the lowest container with nearly all such text and the
        first-level headings, or its highest parent below the body.
        """
        own = [0] * len(self.tags)
        for i, text, linked in self.texts:
            own[i] += 0 if linked or self.out[i] else len(text.strip())
        if not any(own):
            return None
        i = max(range(len(own)), key=lambda i: (own[i], -i))
        while i > 0:
            if self.tags[i] in ("article", "main"):
                return i
            i = self.parents[i]
        total, titles = own[:], [0] * len(own)
        for i in self.titles:
            titles[i] += not self.out[i]
        all_titles = sum(titles)
        for i in range(len(own) - 1, 0, -1):
            total[self.parents[i]] += total[i]
            titles[self.parents[i]] += titles[i]
        # Parents come before what they hold, so the last one that holds enough is the lowest.
        best = max(i for i in range(len(own)) if total[i] >= NEARLY_ALL * total[0] and titles[i] == all_titles or i == 0)
        while self.parents[best] > 0 and self.tags[self.parents[best]] != "body":
            best = self.parents[best]
        return best

    def on(self, path: str) -> set[int]:
        """The containers on a path; of several articles only the longest, as the others are teasers."""
        found = [i for i, p in enumerate(self.paths) if p == path]
        if len(found) > 1 and self.tags[found[0]] in ("article", "main"):
            found = [max(found, key=lambda i: len(self.text({i})))]
        return set(found)

    def text(self, chosen: set[int]) -> str:
        """The text of the chosen containers and all in them but what is left out, white space taken as one space."""
        within = []
        for i, parent in enumerate(self.parents):
            within.append(i in chosen or parent >= 0 and within[parent])
        return " ".join("".join(text for i, text, _ in self.texts if within[i] and not self.out[i]).split())


def votes(pages: DataFrame) -> DataFrame:
    """``host, path`` of the best container of each page that has text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            paths = []
            for html in batch.column("html").to_pylist():
                page = Page(html or "")
                best = page.best()
                paths.append(None if best is None else page.paths[best])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    return pages.select("host", "html").mapInArrow(run, "host string, path string").filter("path IS NOT NULL")


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host, paths``: each host's paths with enough of its votes, most votes first."""
    counted = votes(pages).groupBy("host", "path").agg(F.count("*").alias("n"))
    counted = materialise(counted, "votes")
    hosts = counted.groupBy("host").agg(F.sum("n").alias("all"))
    winners = counted.join(hosts, "host").filter(F.col("n") >= LEAST_SHARE * F.col("all"))  # ten paths a host at most
    ranked = winners.groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "path"))).alias("ranked"))
    return materialise(ranked.select("host", F.col("ranked.path").alias("paths")), "paths")


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row's ``page_id, url, text, n_chars``.

    A page is read with the path of its own best container if that is one of its
    host's, or else with the first of these that gives text, or else with its
    own best container. Pages without main text, null ones included,
    have an empty text. Pages without a host in their address count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).withColumn("host", host)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for html, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist(), strict=True):
                page, text = Page(html or ""), ""
                best = page.best()
                own = None if best is None else page.paths[best]
                for path in sorted(paths or [], key=lambda path: path != own):
                    if text := page.text(page.on(path)):
                        break
                texts.append(text or page.text({best}))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.join(winning_paths(pages), "host", "left").select("page_id", "url", "html", "paths").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
