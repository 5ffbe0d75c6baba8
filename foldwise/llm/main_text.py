"""Main text of web pages, found by deducing each host's page template.

Pages of one host are filled-in copies of a template.  Elements and fixed texts of the
template occur equally often on the same pages, so tokens with equal occurrence vectors form
the template's classes.  Classes nest as their elements do, and what they leave open are the
template's slots.  Every slot that holds prose belongs to the article, also where the template
spreads it over several containers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import join_few, read_table
from foldwise.session import cut_lineage

#: A slot holds the article on a page if this share of the prose and all main headings lie in it ...
PROSE = 0.6
#: ... and counts for the host if that is so on this share of the pages that have the slot.
AGREED = 0.8
#: A slot beside the article's belongs to it if its blocks have so many characters on average,
#: and most of them outside links.
SENTENCE = 60
#: Fixed text occurs on so many pages at least, and on more than half of its host's.
SUPPORT = 5

#: Elements that end a block of text; all others are part of the running text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav
    noscript object ol optgroup option p pre search section select summary table tbody td template textarea tfoot th thead
    title tr ul""".split())
#: Elements without end tag.
VOID = frozenset(["hr"])
#: Elements that never hold the article's text.
ASIDE = frozenset("""aside button dialog footer form head iframe menu nav noscript object search select template textarea
    title""".split())
#: First words of classes and ids that mark the same things on other elements.
ASIDE_NAMES = re.compile(r"""(?:^|\s)(?:(?:site|page|global|top|bottom|main|user|reader|post|article|left|right)[-_])?
    (?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|gdpr
    |masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promotion|related|share|sharing
    |sidebar|social|sponsor|sponsored|subscribe|subscription|widget)(?:[-_][\w-]*)?(?=\s|$)""", re.I | re.X)
#: Elements that templates divide pages with; text elsewhere belongs to the one around it.
FRAMES = frozenset("body center div dl ol section table td ul".split())
#: Elements that announce what follows them.
HEADINGS = frozenset("caption dt h1 h2 h3 h4 h5 h6 legend summary th".split())
#: Elements of which one closes the last, and what keeps them apart.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table"), "option": ("select",)}

TAG = re.compile(r"""<!--.*?(?:-->|\Z) | <(script|style|svg|math)\b(?:[^>"']++|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)> | <[/!?a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    """An element: its path from the root, and whether it lies aside or within an article."""

    __slots__ = ("name", "parent", "path", "aside", "article", "depth")

    def __init__(self, name: str, attributes: str, parent: Node | None):
        names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if attributes else ""
        self.name, self.parent, self.depth = name, parent, parent.depth + 1 if parent else 0
        self.path = f"{parent.path if parent else ''}/{name} {re.sub('[0-9]+', '0', names)}"
        within = parent is not None and parent.article
        self.article = within or name in ("article", "main")
        self.aside = (parent is not None and parent.aside) or name in ASIDE or (name == "header" and not within) or (
            bool(names) and name not in ("html", "body", "article", "main") and ASIDE_NAMES.search(names) is not None) or (
            "hidden" in attributes and re.search(r"""(?:^|\s)hidden(?:\s|=|$)""", attributes) is not None)


def read_page(html: str) -> tuple[list[Node], list[tuple[Node, str]], list[int]]:
    """All elements that end blocks, the blocks of text in page order, and how much of each is linked."""
    node = root = Node("", "", None)
    nodes, blocks, links, run, at = [root], [], [], [], 0
    link, linked = False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            run.append(unescape(text) if "&" in text else text)
            linked += len(text) if link else 0

    def flush() -> None:
        nonlocal linked
        if run and (text := " ".join("".join(run).split())):
            blocks.append((node, text))
            links.append(min(linked, len(text)))
        linked = 0
        run.clear()

    for tag in TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            run.append(" ")
        elif name == "a":
            link = not tag[2]
        if name not in BLOCKS:
            continue
        flush()
        if tag[2]:
            up = node
            while up is not root and up.name != name:
                up = up.parent
            node = up.parent if up is not root else node
            continue
        if node.name == "p":
            node = node.parent
        if name in SIBLINGS:
            up = node
            while up is not root and up.name != name and up.name not in SIBLINGS[name]:
                up = up.parent
            node = up.parent if up.name == name else node
        new = Node(name, tag[4], node)
        nodes.append(new)
        node = node if name in VOID else new
    add(html[at:])
    flush()
    return nodes, blocks, links


def token(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode("utf-8", "surrogatepass")) - 2**63


def page_tokens(page: str, html: str) -> list[tuple[int, bool, bool, int, int, int, int]]:
    """``(token, is an element, holds the article, mark, longest text, prose, blocks)`` of a page.

    The mark hashes the page with the token's count: marks of all pages together stand for
    the token's occurrence vector.  Prose counts the characters of an element outside links, less
    those inside; it and the number of blocks are given for frames that may be slots.
    """
    nodes, blocks, links = read_page(html)
    seen = [(node, text) for node, text in blocks if not node.aside]
    prose, heads, free, parts = Counter(), Counter(), Counter(), Counter()
    for (node, text), linked in zip(blocks, links, strict=True):
        up = None if node.aside else node
        while up:
            prose[up] += len(text)
            heads[up] += node.name == "h1"
            free[up] += len(text) - 2 * linked
            parts[up] += 1
            up = up.parent
    longest = token(max((text for _, text in seen), key=len, default=""))
    root, counts = nodes[0], Counter(node.path for node in nodes)
    out = {}
    for node in nodes:
        open_ = counts[node.path] == 1 and not node.aside and not (node.parent and node.parent.article)
        fits = open_ and prose[node] > 0 and prose[node] >= PROSE * prose[root] and heads[node] == heads[root]
        frame = open_ and node.name in FRAMES
        out[token(node.path)] = (True, fits, token(page, str(counts[node.path])), longest, free[node] * frame, parts[node] * frame)
    for text, n in Counter(token(node.path, text) for node, text in seen).items():
        out[text] = (False, False, token(page, str(n)), longest, 0, 0)
    return [(t, *rest) for t, rest in out.items()]


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``(host, slots, beside, fixed)`` for ``pages(page, host, html)``: where articles lie, and fixed texts.

    ``slots`` hold most of an article, ``beside`` are slots with prose of their own.

    Tokens of a host with equal occurrence vectors are one class of its template.  Classes
    nest as their elements do.  Text belongs to the template if elements share its class;
    text that only copies of one page have in common does not.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                yield pd.DataFrame([(host, *found) for page, host, html in part.itertuples(index=False, name=None)
                                    for found in page_tokens(page, html)],
                                   columns=["host", "token", "element", "fits", "mark", "longest", "prose", "blocks"])
    found = "host string, token long, element boolean, fits boolean, mark long, longest long, prose long, blocks long"
    tokens = cut_lineage(pages.mapInPandas(run, found)
                         .groupBy("host", "token", "element").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("fits").cast("long")).alias("fits"), F.bit_xor("mark").alias("vector"),
        F.sum("prose").alias("prose"), F.sum("blocks").alias("blocks"), (F.min("longest") < F.max("longest")).alias("varied")).where(f"element or n >= {SUPPORT}"))
    root = token(Node("", "", None).path)
    hosts = tokens.where(F.col("token") == root).select("host", F.col("n").alias("pages"))
    classes = tokens.where("element").select("host", "vector").distinct()
    fixed = (tokens.where("not element and varied").join(hosts, "host").where("n * 2 > pages")
             .join(classes, ["host", "vector"], "left_semi").groupBy("host").agg(F.collect_list("token").alias("fixed")))
    slots = tokens.where(F.col("element") & (F.col("fits") >= AGREED * F.col("n"))).groupBy("host").agg(F.collect_list("token").alias("slots"))
    beside = tokens.where(f"element and blocks > 0 and prose >= {SENTENCE} * blocks").groupBy("host").agg(F.collect_list("token").alias("beside"))
    return hosts.select("host").join(slots, "host", "left").join(beside, "host", "left").join(fixed, "host", "left")


def fill_of_slots(html: str, slots: set[int], beside: set[int], fixed: set[int]) -> str:
    """The text in the innermost slot that the page has and in those beside it, without fixed text.

    An article element is whole, so nothing beside it counts.  Fixed headings stay where text of
    the article follows them.
    """
    nodes, blocks, _ = read_page(html)
    slot = max((node for node in nodes if token(node.path) in slots), key=lambda node: node.depth, default=nodes[0])
    counts = Counter(node.path for node in nodes if node.name in FRAMES)
    inner, holds = {slot}, {}
    for node in nodes:  # in page order, so the element around one comes first
        if node.parent in inner:
            inner.add(node)
        if node in inner:
            holds[node] = True
        elif not slot.article and counts[node.path] == 1:
            holds[node] = token(node.path) in beside
        else:
            holds[node] = holds.get(node.parent, False)

    out, follows = [], False
    for node, text in reversed(blocks):
        inside = not node.aside and holds[node]
        if inside and fixed and token(node.path, text) in fixed:
            inside = follows and node.name in HEADINGS
        if inside:
            out.append(text)
        follows = inside
    return "\n\n".join(reversed(out))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page, without what surrounds it.

    Returns per row of ``pages`` its id, its address, ``text`` (blocks in page order with an
    empty line between, references decoded, white space as one space) and ``n_chars``.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out.  Null and empty pages have an empty text; pages without an address
    form one host; repeated rows are treated alike; an empty table gives an empty result;
    other columns are not used.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    templates = cut_lineage(deduce_templates(rows.select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"), "host", "html")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            as_set = lambda found: set() if found is None else set(found)
            text = [fill_of_slots(html, as_set(slots), as_set(beside), as_set(fixed)) for html, slots, beside, fixed
                    in zip(batch["html"], batch["slots"], batch["beside"], batch["fixed"], strict=True)]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": text, "n_chars": [len(t) for t in text]})
    out = join_few(rows, templates, "host").select("id", "url", "html", "slots", "beside", "fixed").mapInPandas(
        run, f"id {rows.dtypes[0][1]}, url string, text string, n_chars long")
    return out.withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
