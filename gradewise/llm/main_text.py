"""The main text of web pages, by the ratios of their tag paths.

A page is cut into blocks of text, each with the path of block elements from
the root to it. Content paths hold long blocks with much punctuation; menus
and link lists hold short ones. Text and punctuation per block are added up
for every path, smoothed over the paths beside it under the same parent, fused
into one ratio, and compared with a threshold from the page's own ratios. The
blocks found this way show which elements hold the article; all text in those
stays, short lists, tables and links too. Elements that by their tag, role or
class are no article text are left out before.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never part of an article. A form isn't either, unless it holds the page; see :func:`main_text`.
NEVER = frozenset("aside button datalist dialog footer head menu nav select".split())
#: Elements whose id names a place to link to.
LABELLED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements that hold an article as a whole.
WHOLE = frozenset({"article", "main"})
#: Elements that group blocks. What stands in none of them is grouped by the page.
GROUPS = frozenset("blockquote center details div fieldset figure header section".split()) | WHOLE
#: Words in an element's class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them whose elements hold articles of their own, such as comments and teasers.
OTHERS = frozenset("advert adverts advertisement advertising comment comments disqus newsletter popup promo related replies sponsor sponsored".split())
#: Names that begin so tell what a page has beside the element, not what the element is.
STATES = ("has-", "has_", "with-", "with_", "no-", "no_", "without-", "without_")
#: How firmly an element is left out. A layout's name can hold a mark ("content-sidebar-wrap"), so an article inside
#: ends LAYOUT, and the page's main element NAMED too; nothing ends ALWAYS.
KEPT, LAYOUT, NAMED, ALWAYS = range(4)
#: Which open elements an element closes when it begins, and where the search for them ends.
CLOSES = {
    name: (frozenset(closed.split()), frozenset(bounds.split()))
    for names, closed, bounds in (("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("tr", "tr", "table"), ("td th", "td th", "tr table"))
    for name in names.split()
}
PARAGRAPH, OTHER_BLOCKS = frozenset({"p"}), BLOCKS - {"p"}
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title|object)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.IGNORECASE | re.DOTALL,
)
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？…]")
#: A path is content if its ratio reaches this share of the page's mean ratio, weighted by text.
SHARE = 0.1


@lru_cache(10_000)
def named(names: str, inside: bool) -> int:
    """How firmly an element with these classes, id and role is left out.

    Inside an article a name has to be a mark as a whole: a "share-price" belongs to the text.
    """
    out = KEPT
    for name in names.lower().split():
        marks = MARKS.intersection([name] if inside else re.split(r"[^a-z0-9]+", name))
        if marks and not name.startswith(STATES):
            out = max(out, ALWAYS if marks & OTHERS else NAMED if name in marks else LAYOUT)
    return out


def left_out(tag: str, attributes: str, inside: bool) -> int:
    """How firmly an element is left out for its names."""
    names = []
    for kind, *values in NAMING.findall(attributes):
        value = "".join(values)
        # Headings and sections have ids to link to them; inside an article only ids such as "comments" tell of more.
        if kind.lower() != "id" or (tag not in LABELLED and (not inside or value.lower() in OTHERS)):
            names.append(value)
    return named(" ".join(names), inside) if names else KEPT


class Block(NamedTuple):
    """A block of text, with the numbers of its path and of the group it is in, its linked characters, and whether a form has it."""

    path: int
    group: int
    text: str
    linked: int
    form: bool


class Open(NamedTuple):
    """An open element: how firmly its text is left out, its path and group, and whether an article or a form is around it."""

    tag: str
    out: int = KEPT
    path: int = 0
    group: int = 0
    inside: bool = False
    form: bool = False


class Page:
    """The blocks of a page that may be article text, in page order.

    Paths and groups are numbers, and each is above those that it holds;
    number 0 is the page itself. So a page's cost doesn't grow with its depth.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.path_above, self.group_above, self.group_tag = [0], [0], [""]
        self.paths: dict[tuple[int, str], int] = {}
        self.stack = [Open("")]
        self.opened: Counter[str] = Counter()
        self.read(html)

    def close(self, names: frozenset[str], bounds: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these names, and all in it, unless one of ``bounds`` is further in."""
        if not any(self.opened[name] for name in names):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in names:
                self.opened.subtract(e.tag for e in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i].tag in bounds:
                return

    def begin(self, tag: str, attributes: str) -> None:
        """Open an element."""
        _, out, path, group, inside, form = self.stack[-1]
        if tag in NEVER or (tag == "header" and not inside):
            out = ALWAYS
        elif tag in WHOLE and out <= (NAMED if tag == "main" else LAYOUT):
            out, form = KEPT, False
        elif out < ALWAYS and attributes and tag not in ("html", "body", "article", "main"):
            out = max(out, left_out(tag, attributes, inside))
        if tag in BLOCKS:
            known = len(self.path_above)
            path = self.paths.setdefault((path, tag), known)
            if path == known:
                self.path_above.append(self.stack[-1].path)
        if tag in GROUPS:
            self.group_above.append(group)
            self.group_tag.append(tag)
            group = len(self.group_above) - 1
        self.stack.append(Open(tag, out, path, group, inside or tag in WHOLE, form or tag == "form"))
        self.opened[tag] += 1

    def read(self, html: str) -> None:
        text: list[str] = []
        linked, at, link = 0, 0, False
        around = self.stack[-1]  # the element of the text that is being read

        def add(piece: str) -> None:
            nonlocal linked
            if piece and not self.stack[-1].out:
                text.append(piece)
                linked += len(piece) if link else 0

        def finish() -> None:
            nonlocal linked
            if text and (block := " ".join(unescape("".join(text)).split())):
                self.blocks.append(Block(around.path, around.group, block, linked, around.form))
            text.clear()
            linked = 0

        for found in MARKUP.finditer(html, 0, html.rfind(">") + 1):  # what follows the last tag has none
            add(html[at : found.start()])
            at = found.end()
            ending, tag, attributes = found.group(2, 3, 4) if found.group(3) else found.group(5, 6, 7)
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                link = not ending
            if tag == "br":
                add(" ")
                continue
            block = tag in BLOCKS
            if block:
                finish()
            if ending:
                self.close(frozenset({tag}))
            else:
                if block:
                    self.close(PARAGRAPH, OTHER_BLOCKS)
                    if tag in CLOSES:
                        self.close(*CLOSES[tag])
                if tag not in VOID:
                    self.begin(tag, attributes)
            if block:
                around = self.stack[-1]
        add(html[at:])
        finish()


def holders(page: Page, blocks: list[Block], content: set[int]) -> set[int]:
    """The groups that hold the article, found from its content blocks.

    An article or main element, if there is one. Else a block's own group,
    widened as long as the blocks this adds to it, content aside, are not
    mostly links: a menu beside the article ends it.
    """
    above, tags = page.group_above, page.group_tag
    other = [[0, 0] for _ in above]  # characters and linked characters in each group that are no content
    for block in blocks:
        if block.path not in content:
            other[block.group][0] += len(block.text)
            other[block.group][1] += min(block.linked, len(block.text))
    for group in range(len(above) - 1, 0, -1):  # what a group holds has higher numbers
        for i in (0, 1):
            other[above[group]][i] += other[group][i]
    holder = [0] * len(above)
    for group in range(1, len(above)):
        wider = above[group]
        if tags[holder[wider]] in WHOLE:
            holder[group] = holder[wider]
        elif tags[group] in WHOLE or not wider:
            holder[group] = group
        else:
            length, linked = (a - b for a, b in zip(other[wider], other[group], strict=True))
            holder[group] = group if linked * 2 > length else holder[wider]
    return {holder[block.group] for block in blocks if block.path in content}


def main_text(html: str) -> str:
    """The page's article: all blocks of the elements that hold its content, in page order, one a line.

    Forms are left out. But some servers put a form around the whole page: one
    that holds most of the text, where no article element stands outside, counts
    as part of the layout.
    """
    page = Page(html)
    above, tags = page.group_above, page.group_tag
    whole = [False] * len(above)  # whether an article or main element is a group or around it
    for group in range(1, len(above)):
        whole[group] = whole[above[group]] or tags[group] in WHOLE
    free = [b for b in page.blocks if not b.form]
    inside = sum(len(b.text) for b in page.blocks) - sum(len(b.text) for b in free)
    found = page.blocks if inside > sum(len(b.text) for b in free) and not any(whole[b.group] for b in free) else free

    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])  # blocks, characters outside links, punctuation
    for block in found:
        own = sums[block.path]
        own[0] += 1
        own[1] += max(len(block.text) - block.linked, 0)
        own[2] += len(PUNCTUATION.findall(block.text)) if block.linked < len(block.text) else 0
    beside: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for path, own in sums.items():
        around = beside[page.path_above[path]]
        for i, value in enumerate(own):
            around[i] += value
    ratio = {}
    for path, own in sums.items():
        around = beside[page.path_above[path]]
        # Half a path's own ratio, half that of all paths under its parent.
        length, marks = ((own[i] / own[0] + around[i] / around[0]) / 2 for i in (1, 2))
        ratio[path] = sqrt(length * (1 + marks))
    total = sum(own[1] for own in sums.values())
    least = SHARE * sum(ratio[path] * own[1] for path, own in sums.items()) / total if total else 0
    content = {path for path in sums if ratio[path] > 0 and ratio[path] >= least}
    holding = holders(page, found, content)
    held = [group in holding for group in range(len(above))]
    for group in range(1, len(above)):
        held[group] |= bool(above[group]) and held[above[group]]
    if not content:  # nothing but links
        held = whole
    return "\n".join(b.text for b in found if b.path in content or held[b.group])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; null html gives empty text. Repeated rows stay."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(per_batch, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages, with its length in code points."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
