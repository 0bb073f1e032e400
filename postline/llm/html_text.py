"""The main text of web pages, without the template that a site repeats.

Every element is hashed with all it contains. Spark counts beside how many
different texts of a host each subtree stands; those that recur beside many are
template and are deleted, inside article and main elements as well. A story
published at many addresses stands beside the same text at each and stays.
Elements marked as navigation, adverts or comments go too, so pages of small
sites come out clean; but no mark deletes a wrapper that holds the article, or
most of the text of a page without one.

Article and main elements are only hints. Articles quote each other and are
published at several addresses, so single paragraphs, headings and lists of an
article, and the article itself, stay however often they recur; boxes inside
it do not. If a page would be left without text, that of its article stays.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import open_table, per_value
from postline.session import run_dir

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.DOTALL)
LABELS = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: A start tag closes these open elements.
CLOSES = {**dict.fromkeys(BLOCKS - {"body", "html", "head"}, frozenset(["p"])), "li": frozenset(["li", "p"]),
          "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]), "tr": frozenset(["tr", "td", "th"]),
          "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "option": frozenset(["option"])}
#: Elements that an open one is not closed through.
SCOPES = frozenset("article main section div nav aside header footer form table ul ol dl blockquote td th li body".split())

CONTENT = frozenset(["article", "main"])
#: Elements that group others for layout; inside an article only these are compared between pages.
BOXES = frozenset("address center details div fieldset footer header section".split())
DROPPED = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg "
                    "template textarea title".split())
DROPPED_LABELS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice popup promo related respond share sharing "
    "sidebar social sponsored subscribe widget complementary contentinfo search alertdialog".split())
#: Elements whose ids are often made from headings.
HEADED = frozenset("h1 h2 h3 h4 h5 h6 section".split())

PAGE = pa.struct([("blocks", pa.list_(pa.struct([("text", pa.string()), ("content", pa.bool_())]))),
                  ("subtrees", pa.list_(pa.struct([("tree", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                                                   ("beside", pa.list_(pa.int64()))])))])
PAGE_DDL = ("struct<blocks:array<struct<text:string,content:boolean>>,"
            "subtrees:array<struct<tree:long,first:int,last:int,beside:array<long>>>>")

#: A subtree is template if it stands beside this many different texts of a host, however many pages the host has.
LEAST_PAGES = 8
#: The longest blocks outside a subtree; it stands beside different texts if any of them differs.
BESIDE = 3
#: Blocks much shorter than the subtree's longest, such as dates and page numbers, do not make a different text.
SHORTEST_BESIDE = 0.25


class Element:
    """An open element: what its hash covers, and whether its text is wanted.

    A block that only its labels or a form tag speak against is ``suspect``
    until the whole page is known.
    """

    __slots__ = ("compared", "content", "dropped", "first_block", "holds_content", "in_article", "labelled", "parts", "suspect", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None, first_block: int) -> None:
        self.tag, self.parts, self.first_block = tag, [f"{tag}{attributes}"], first_block
        self.content = tag in CONTENT or (parent is not None and parent.content)
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.compared = not self.in_article or tag in BOXES
        self.holds_content = self.suspect = False
        self.labelled = tag == "article" and not DROPPED_LABELS.isdisjoint(re.split(r"[^a-z]+", attributes.lower()))
        self.dropped = (parent is not None and parent.dropped) or tag in DROPPED or (tag == "header" and not self.content)
        if attributes and not self.dropped and tag not in ("article", "main", "body", "html"):
            for name, value in LABELS.findall(attributes):
                name, value = name.lower(), value.lower().strip("\"'")
                suspect = not DROPPED_LABELS.isdisjoint(re.split(r"[^a-z]+", value))
                if self.content:  # labels may speak of the subject here, and ids of sections repeat their headings
                    self.compared |= suspect
                    suspect = not DROPPED_LABELS.isdisjoint(value.split()) and not (name == "id" and tag in HEADED)
                self.dropped |= name == "hidden"
                self.suspect |= suspect
        if tag == "form" and not self.dropped:
            self.suspect = True
        if self.suspect and (self.content or tag not in BLOCKS):  # part of an article, or too small to hold one
            self.dropped, self.suspect = True, False


def parse_page(html: str) -> dict:
    """The text blocks of a page in order, and the subtrees that hold them.

    Each block says whether it lies in an article or main element. Each subtree
    that is compared between pages names its first and last block and hashes of
    the longest blocks beside it; of nested ones with the same blocks only the innermost is listed, as it recurs
    wherever the others do.
    """
    blocks: list[dict] = []
    subtrees: list[dict] = []
    suspects: list[tuple[int, int]] = []
    stack = [Element("", "", None, 0)]
    text: list[str] = []

    def end_block() -> None:
        if text:
            if joined := " ".join(unescape("".join(text)).split()):
                blocks.append({"text": joined, "content": stack[-1].content})
            text.clear()

    def hashed(element: Element) -> bytes:
        return blake2b("\x00".join(element.parts).encode("utf-8", "replace"), digest_size=8).digest()

    def close() -> None:
        element = stack.pop()
        digest = hashed(element)
        stack[-1].parts.append(digest.hex())
        first, last = element.first_block, len(blocks) - 1
        stack[-1].holds_content |= element.holds_content or (element.tag in CONTENT and not element.labelled)
        if element.suspect and not element.holds_content:
            suspects.append((first, last))
        if element.compared and first <= last and not (subtrees and (subtrees[-1]["first"], subtrees[-1]["last"]) == (first, last)):
            subtrees.append({"tree": int.from_bytes(digest, "big", signed=True), "first": first, "last": last})

    def add_text(piece: str) -> None:
        stack[-1].parts.append(piece)
        if not stack[-1].dropped:
            text.append(piece)

    at = 0
    while token := TOKEN.search(html, at):
        if token.start() > at:
            add_text(html[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in BLOCKS:
            end_block()
        elif tag in ("br", "td", "th"):
            add_text(" ")
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth].tag in SCOPES and tag not in SCOPES:
                    break
            continue
        closes = CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closes:
                while len(stack) > depth:
                    close()
                break
            if stack[depth].tag in SCOPES:
                break
        if tag in VOID or token[3].endswith("/"):
            continue
        stack.append(Element(tag, token[3], stack[-1], len(blocks)))
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            stop = end.start() if end else len(html)
            add_text(html[at:stop])
            at = stop
    add_text(html[at:])
    end_block()
    while len(stack) > 1:
        close()
    has_content = stack[0].holds_content
    chars = [len(block["text"]) for block in blocks]
    for first, last in suspects:
        if has_content or 2 * sum(chars[first:last + 1]) <= sum(chars):
            for block in blocks[first:last + 1]:
                block["text"] = ""
    longest = sorted(range(len(blocks)), key=lambda at: (-chars[at], blocks[at]["text"]))
    names = {}
    for tree in subtrees:
        least = SHORTEST_BESIDE * max(chars[tree["first"]:tree["last"] + 1])
        beside = islice((at for at in longest if not tree["first"] <= at <= tree["last"] and chars[at] >= least), BESIDE)
        tree["beside"] = [names.setdefault(at, int.from_bytes(blake2b(blocks[at]["text"].encode("utf-8", "replace"), digest_size=8).digest(),
                                                              "big", signed=True)) for at in beside]
    return {"blocks": blocks, "subtrees": subtrees}


def _prepare():
    empty = {"blocks": [], "subtrees": []}
    return lambda pages: pa.array([parse_page(html) if html else empty for html in pages], PAGE)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def template_subtrees(parsed: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The subtrees (host, tree) that recur beside many different texts of their host. parsed: host, page."""
    beside = (parsed.select("host", F.explode("page.subtrees").alias("t"))
              .select("host", "t.tree", F.posexplode("t.beside").alias("place", "text")).distinct())
    return (beside.groupBy("host", "tree", "place").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
            .select("host", "tree").distinct())


def extract_text(pages: DataFrame, result: str = "text", least_pages: int = LEAST_PAGES) -> DataFrame:
    """Add the main text of each page: its blocks in order, joined by an empty line.

    pages: url, html, and any other columns. All but html are kept; an
    existing column named ``result`` is replaced. A null or empty page has an
    empty text. Pages without a host are counted together. Each page is parsed
    once; the parsed pages go to the shared folder, where the counts and the
    final texts read them.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "parsed-pages")
    kept = [c for c in pages.columns if c.lower() not in (result.lower(), "html")]
    pages.select(*kept, F.monotonically_increasing_id().alias("_row"), host_of(F.col("url")).alias("_host"),
                 per_value(_prepare, PAGE_DDL)(F.col("html")).alias("_page")).write.parquet(f"{folder}/pages")
    parsed = spark.read.parquet(f"{folder}/pages")
    template = template_subtrees(parsed.select(F.col("_host").alias("host"), F.col("_page").alias("page")), least_pages)
    # stored, so that Spark knows its size and moves the texts only if many pages hold template parts
    (parsed.select("_row", F.col("_host").alias("host"), F.inline("_page.subtrees")).drop("beside").join(template, ["host", "tree"])
     .groupBy("_row").agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("_template"))
     .write.parquet(f"{folder}/template"))
    blocks = F.col("_page.blocks")
    unique = F.filter(blocks, lambda b, at: ~F.array_contains("_template", at))
    wanted = (F.when(F.col("_template").isNull(), blocks).when(F.exists(unique, lambda b: b["text"] != ""), unique)
              .otherwise(F.filter(blocks, lambda b: b["content"])))
    return parsed.join(spark.read.parquet(f"{folder}/template"), "_row", "left").select(
        *kept, F.array_join(F.filter(F.transform(wanted, lambda b: b["text"]), lambda text: text != ""), "\n\n").alias(result))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = extract_text(open_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
