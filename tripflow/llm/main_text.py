"""Main text of web pages: structural rules plus removal of each site's recurring template parts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripflow.llm.common import stored, with_membership

# A part is a template if it stands on this share of a host's pages that differ in their text,
# and on no fewer than this many.
TEMPLATE_SHARE = 0.25
TEMPLATE_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Content of these is never text of the page; markup inside them does not count.
RAW = frozenset("script style title textarea noscript iframe template svg math object".split())
# Parts around the article, by tag and by word of their class, id or role.
ASIDE_TAGS = frozenset("nav footer aside form button select menu dialog head".split())
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay
    pager pagination popup promo promotion recommended related replies respond share sharing sidebar signup skip
    social sponsor sponsored subscribe toolbar topbar widget widgets complementary contentinfo search alert""".split()
)
# Words that make a class describe the whole page: "has-sidebar", "no-comments".
STATE_WORDS = frozenset("has with without no is".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
PARTS = frozenset("div section ul ol dl table details figure center header".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PROSE = frozenset([*HEADINGS, "p", "blockquote", "pre"])
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S
)
BROKEN_OFF = re.compile(r"<[a-zA-Z/!?]")
CLASS = re.compile(r"""\bclass\s*=\s*["']?([^"'>]*)""", re.I)
ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


@dataclass
class Element:
    tag: str
    aside: bool
    article: bool
    main: bool
    heading: str = ""
    part: int | None = None
    digest: int = 0
    prose: bool = False
    filled: bool = False
    # Markup without text: tag and class, then the children's, equal neighbours once.
    shape: int = 0
    last_shape: int = 0
    link: bool = False
    size: int = 0
    linked: int = 0


@dataclass
class Block:
    """Text of one block, and the numbers of the parts around it."""

    text: str
    article: bool
    main: bool
    heading: str
    parts: tuple[int, ...]


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    digests: dict[int, int] = field(default_factory=dict)
    # Of parts that are mostly links: menus keep their shape when their links change.
    shapes: dict[int, int] = field(default_factory=dict)

    def text(self, templates: frozenset[int] = frozenset()) -> str:
        """The blocks of the part that holds most of the text, with its headings; templates left out.

        That is the article, else the main part, else the whole page.
        """
        known = [*self.digests.items(), *self.shapes.items()]
        dropped = {part for part, digest in known if digest in templates}
        blocks = [block for block in self.blocks if not dropped.intersection(block.parts)]
        size = sum(len(block.text) for block in blocks)
        for chosen in ("article", "main"):
            if 2 * sum(len(block.text) for block in blocks if getattr(block, chosen)) > size:
                blocks = with_headings(blocks, chosen)
                break
        return "\n\n".join(block.text for block in blocks)


def with_headings(blocks: list[Block], chosen: str) -> list[Block]:
    """Blocks inside the chosen part, and the headings before it that belong to it.

    These are the headings right before it and, as the page's title, any of the first level.
    """
    kept, inside, adjacent = [], False, False
    for block in reversed(blocks):
        if getattr(block, chosen):
            inside = adjacent = True
            kept.append(block)
        elif block.heading and (adjacent or inside and block.heading == "h1"):
            kept.append(block)
        else:
            adjacent = False
    return kept[::-1]


def is_aside(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_content:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role"):
            for label in value.split():
                words = re.findall(r"[a-z]+", label)
                if words and words[0] not in STATE_WORDS and not ASIDE_WORDS.isdisjoint(words):
                    return True
    return False


def parse(html: str) -> Page:
    """Blocks of text outside the page's furniture, and a hash of each part's whole content.

    Broken markup is read as browsers do: blocks end an open paragraph, a closing tag ends
    what is open inside it, and a page may stop anywhere.
    """
    page, open_elements, words = Page(), [Element("", False, False, False)], []
    # What follows the last tag's end is text, up to a tag that the page breaks off in.
    size = html.rfind(">") + 1
    tail = BROKEN_OFF.split(html[size:], maxsplit=1)[0]
    position = 0

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            top = open_elements[-1]
            parts = tuple(e.part for e in open_elements if e.part is not None)
            page.blocks.append(Block(text, top.article, top.main, top.heading, parts))
            top.digest = xxh3_64_intdigest(text, top.digest)
            top.filled = True

    def close() -> None:
        element = open_elements.pop()
        above = open_elements[-1]
        above.digest = xxh3_64_intdigest(f"{element.tag} {element.digest}", above.digest)
        above.filled |= element.filled
        above.prose |= element.prose or element.tag in PROSE
        above.size += element.size
        above.linked += element.linked
        if element.shape != above.last_shape:
            above.last_shape = element.shape
            above.shape = xxh3_64_intdigest(f"{element.shape}", above.shape)
        # Prose inside an article is never a template, however often it is quoted.
        if element.part is not None and element.filled and not (element.article and element.prose):
            page.digests[element.part] = xxh3_64_intdigest(element.tag, element.digest) >> 1
            if 4 * element.linked > 3 * element.size:
                page.shapes[element.part] = xxh3_64_intdigest(element.tag, element.shape) >> 1

    while position < size:
        found = TAG.search(html, position, size)
        if not open_elements[-1].aside:
            words.append(html[position : found.start() if found else size])
            length = len(words[-1].strip())
            open_elements[-1].size += length
            open_elements[-1].linked += length * open_elements[-1].link
        if not found:
            break
        position = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            words.append(" ")
        if found[1]:
            if any(element.tag == tag for element in open_elements):
                while open_elements[-1].tag != tag:
                    close()
                close()
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, position)
            position = end.end() if end else size + 1
            continue
        if tag in VOID or found[3].endswith("/") and tag not in BLOCKS:
            continue
        while tag in CLOSED_BY.get(open_elements[-1].tag, ()):
            close()
        top = open_elements[-1]
        aside = top.aside or is_aside(tag, found[3], top.article or top.main)
        article = top.article or tag == "article" or "articleBody" in found[3]
        heading = tag if tag in HEADINGS else top.heading
        element = Element(tag, aside, article, top.main or tag == "main", heading, link=top.link or tag == "a")
        label = CLASS.search(found[3])
        element.shape = xxh3_64_intdigest(f"{tag} {label[1] if label else ''}")
        if tag in PARTS and not aside:
            element.part = len(page.digests) + len(open_elements) + position
        open_elements.append(element)
    if not open_elements[-1].aside and position <= size:
        words.append(tail)
    flush()
    while len(open_elements) > 1:
        close()
    return page


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col`` and ``text`` (blocks joined by two line feeds).

    Menus, headers, footers, notices, adverts, forms, comments and the like go by their
    markup.  Other parts of a page are hashed with all they contain, and link lists also by their
    tags and classes alone; those that recur on a quarter of a host's pages with different texts
    (and on five at least) are its template and go too.  Counting is a plain
    aggregation by host and hash.  Only pages with a template part are shuffled whole.

    Null or empty html gives an empty text.  Pages without url share one host.  Repeated
    pages count once towards a template, so copies of an article never remove it.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {"row": [], "host": [], "part": [], "text": []}
            for row, name, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = parse(html)
                text = xxh3_64_intdigest(page.text()) >> 1
                for digest in {WHOLE_PAGE, *page.digests.values(), *page.shapes.values()}:
                    for column, value in zip(found.values(), (row, name, digest, text), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(found, PART_ROWS)

    row_key = F.xxhash64("id", "url", "html")
    seen = rows.select(row_key, host, "html").mapInArrow(parts, "row long, host string, part long, text long")
    seen = stored(seen, "page-parts")
    counts = seen.groupBy("host", "part", "text").agg(F.lit(1).alias("one"))
    counts = stored(counts.groupBy("host", "part").agg(F.count("*").alias("pages")), "part-counts")
    hosts = counts.where(F.col("part") == WHOLE_PAGE).select("host", F.col("pages").alias("of"))
    many = F.greatest(F.lit(TEMPLATE_PAGES), F.col("of") * TEMPLATE_SHARE)
    recurring = counts.where((F.col("part") != WHOLE_PAGE) & (F.col("pages") >= TEMPLATE_PAGES)).join(hosts, "host")
    templates = stored(recurring.where(F.col("pages") >= many).select("host", "part"), "templates")
    hits = seen.join(templates, ["host", "part"]).groupBy("row").agg(F.collect_set("part").alias("parts"))
    hits = stored(hits, "page-templates")
    split = with_membership(rows.withColumn("row", row_key), F.col("row"), hits.select("row"), "suspect")
    affected = split.where("suspect").join(hits, "row", "left").select("id", "url", "html", "parts")
    others = split.where("not suspect").select("id", "url", "html").withColumn("parts", F.lit(None).cast("array<long>"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                parse(html).text(frozenset(known or ()))
                for html, known in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    return others.unionByName(affected).mapInArrow(extract, schema).toDF(id_col, url_col, "text")


# Stands for the page itself among its parts, to count a host's pages.
WHOLE_PAGE = 0
PART_ROWS = pa.schema([("row", pa.int64()), ("host", pa.string()), ("part", pa.int64()), ("text", pa.int64())])
