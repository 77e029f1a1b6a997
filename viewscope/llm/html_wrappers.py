"""Main text of web pages by inferred wrappers.

Pages of a host share a template.  Aligning their token streams one after another gives a
union-free regular expression, the wrapper (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001):
tokens that match stay, text that differs becomes a text slot, elements that follow each other
become a repeated group, and elements that only some pages have become optional.  The part of
the wrapper whose slots hold most text is where the host keeps its articles.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.shared import map_text, read_table, stage_table
from viewscope.llm.url_filters import host_of

# Elements whose content is no text, and comments and declarations.
# A tag that is cut off reaches to the end of the page.  No part can be read in two ways, so time
# grows with the length of the page only.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong "
             "sub sup time tt u var wbr".split())
# Opening one of these ends an open one of the same group.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
MAIN_TAGS, MAIN_NAMES = {"article", "main"}, {"main", "articlebody"}
# Parts of a page that are not its article: by element, and by words in class, id or role.
ASIDE_TAGS = set("nav footer aside form button dialog menu".split())
ASIDE_NAMES = set("nav navigation navbar menu breadcrumb breadcrumbs sidebar footer contentinfo complementary search ad ads advert adverts "
                  "advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice alert popup modal newsletter "
                  "subscribe subscription signup login share sharing social related recommended comment comments respond discussion".split())
# Words for the containers of such parts, as in comment-list, and words that only mention one, as in with-sidebar.
CONTAINERS = set("area articles bar block box button buttons container content count form group header icons inner item items link links list "
                 "panel post posts section slot thread title unit widget wrap wrapper".split())
MENTIONS = {"has", "no", "with", "without"}
# Columns of a layout grid, such as col-md-8: numbered, but the same on every page.
GRID = re.compile(r"(?:col|cols|column|columns|grid|span|width|w|size)(?:-[a-z]+)*-?\d{1,2}")
SLOT = -1


class Element:
    """An element of a page: its label (tag and names), and its texts and elements in order."""

    __slots__ = ("label", "parts")

    def __init__(self, label: str):
        self.label, self.parts = label, []


def names_aside(name: str) -> bool:
    """Whether a class, id or role names a part that is no article.

    Its last word counts, as in post-comments, or its first before a container, as in ad-slot.
    So neither content-with-sidebar nor social-policy does.
    """
    words = [w for w in re.split(r"[^a-z]+", name) if len(w) > 1 or w in ASIDE_NAMES]
    while len(words) > 1 and words[-1] in CONTAINERS:
        words.pop()
    return bool(words) and words[-1] in ASIDE_NAMES and not MENTIONS & set(words[:-1])


@lru_cache(maxsize=100_000)
def shared_name(name: str) -> str:
    """A name without what may differ on each page: of one with digits, such as post-123, only known words stay."""
    if name.isalpha() or not re.search(r"\d", name) or GRID.fullmatch(name):
        return name
    return "-".join(w for w in re.split(r"[^a-z]+", name) if w in ASIDE_NAMES or w == "header")


def label_of(tag: str, attributes: str) -> str:
    """Tag and names of an element, equal on all pages of a template."""
    names = " ".join(html.unescape(m.strip("\"'")) for m in NAMED.findall(attributes)) if attributes else ""
    return " ".join([tag, *filter(None, map(shared_name, names.lower().split()))])


def read_page(source: str | None) -> Element:
    """The elements of a page; ends that are missing or have no start are tolerated."""
    root = Element("#page")
    stack, at = [root], 0
    opened = Counter()  # how often each tag is open

    def close(depth: int):
        for element in stack[depth:]:
            opened[element.label.split(" ", 1)[0]] -= 1
        del stack[depth:]

    source = source or ""
    for m in TOKEN.finditer(source):
        if m.start() > at:
            stack[-1].parts.append(source[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].label.split(" ", 1)[0] == tag))
            continue
        closes = SIBLINGS.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
        if any(opened[name] for name in closes):
            for i in range(len(stack) - 1, 0, -1):
                name = stack[i].label.split(" ", 1)[0]
                if name in closes:
                    close(i)
                    break
                if name not in INLINE:
                    break
        element = Element(label_of(tag, m[4]))
        stack[-1].parts.append(element)
        if tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    stack[-1].parts.append(source[at:])
    open_layout(root)
    return root


def without_aside_names(label: str) -> str:
    """``label`` of a layout element: without the names that would make it an aside; a form is a div."""
    tag, *names = label.split(" ")
    tag = "div" if tag in ("form", "header") else tag
    return " ".join([tag, *(n for n in names if not names_aside(n) and "header" not in re.split(r"[^a-z]+", n))])


def open_layout(root: Element):
    """Relabel elements that are named like an aside but hold the page's article.

    Page, body and main elements are never asides.  Others, such as "sidebar-wrap", are
    layout if an article or main element in them has more text than all that is not in asides;
    so comments and teasers, which can be article elements too, stay asides.
    """
    # Elements in page order with the number of their parent; asides by tag are left out.
    order, todo = [(root, -1, False)], [(0, root)]
    while todo:
        above, element = todo.pop()
        for part in element.parts:
            if isinstance(part, str):
                continue
            tag = part.label.split(" ", 1)[0]
            if tag in ("html", "body", "main"):
                part.label = without_aside_names(part.label)
            if tag not in ASIDE_TAGS or tag == "form":
                order.append((part, above, order[above][2] or is_aside(part.label, False)))
                todo.append((len(order) - 1, part))
    size = [sum(len(p.strip()) for p in element.parts if isinstance(p, str)) for element, _, _ in order]
    for i in range(len(order) - 1, 0, -1):
        element, above, _ = order[i]
        if not is_aside(element.label, False):
            size[above] += size[i]
    hidden = [(size[i], -i) for i, (element, _, out) in enumerate(order) if out and element.label.split(" ", 1)[0] in MAIN_TAGS]
    if hidden and max(hidden)[0] > size[0]:
        i = -max(hidden)[1]
        while i > 0:
            element, above, _ = order[i]
            if is_aside(element.label, False):
                element.label = without_aside_names(element.label)
            i = above


@lru_cache(maxsize=100_000)
def is_aside(label: str, inside: bool) -> bool:
    """Whether an element is no part of an article; a header counts as one only outside of it."""
    tag, *names = label.split(" ")
    return (tag in ASIDE_TAGS or any(map(names_aside, names))
            or not inside and (tag == "header" or any("header" in re.split(r"[^a-z]+", n) for n in names)))


def finish(steps):
    """The result of a function that yields its recursive calls, however deep they go."""
    calls, value = [steps], None
    while calls:
        try:
            calls.append(calls[-1].send(value))
            value = None
        except StopIteration as done:
            calls.pop()
            value = done.value
    return value


def shape(page: Element) -> list:
    """A wrapper for one page: ``[label, optional, repeated, text, characters, children]``.

    ``text`` is 0 without text, a checksum of fixed text, or SLOT.
    """
    order = [(page, None)]
    for element, _ in order:
        order += [(part, element) for part in element.parts if isinstance(part, Element)]
    children = defaultdict(list)
    for element, above in reversed(order):  # elements before what holds them, and the last of each first
        text = " ".join("".join(p for p in element.parts if isinstance(p, str)).split())
        own = finish(fold(children.pop(element, [])[::-1]))
        children[above].append([element.label, False, False, zlib.crc32(text.encode()) if text else 0, len(text), own])
    return children[None][0]


def fold(children: list[list]):
    """Neighbours with the same labels, one or up to four each, become a repeated group."""
    folded = []
    for child in children:
        folded.append(child)
        for size in range(1, 5):
            old, new = folded[-2 * size:-size], folded[-size:]
            if len(old) == size and all(a[0] == b[0] for a, b in zip(old, new)):
                del folded[-2 * size:]
                for a, b in zip(old, new):
                    both = yield align(a, b)
                    both[2] = True
                    folded.append(both)
                break
    return folded


def align(a: list, b: list):
    """One wrapper that fits whatever ``a`` or ``b`` fits."""
    ours, theirs, children = a[5], b[5], []
    labels = [c[0] for c in ours], [c[0] for c in theirs]
    same = [("equal", 0, len(ours), 0, len(theirs))] if labels[0] == labels[1] else SequenceMatcher(None, *labels).get_opcodes()
    for kind, i, j, k, n in same:
        if kind == "equal":
            for x, y in zip(ours[i:j], theirs[k:n]):
                children.append((yield align(x, y)))
        else:
            children += [[c[0], True, *c[2:]] for c in ours[i:j] + theirs[k:n]]
    if len(children) > 1:
        children = yield fold(children)
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] if a[3] == b[3] else SLOT, a[4] + b[4], children]


def wrapper_text(wrapper: list) -> str:
    """A wrapper as JSON: its elements in page order, each with its depth in place of children."""
    rows, todo = [], [(wrapper, 0)]
    while todo:
        node, depth = todo.pop()
        rows.append([*node[:5], depth])
        todo += [(child, depth + 1) for child in reversed(node[5])]
    return json.dumps(rows)


def read_wrapper(text: str) -> list:
    above = [[None] * 5 + [[]]]
    for *node, depth in json.loads(text):
        node.append([])
        del above[depth + 1:]
        above[-1][5].append(node)
        above.append(node)
    return above[0][5][0]


def article_path(wrapper: list, pages: int) -> list[str]:
    """Labels from the page down to the element that holds the articles of a host."""
    order = [(wrapper, -1)]  # what is not an aside, with the number of the element above
    for i, (node, _) in enumerate(order):
        order += [(child, i) for child in node[5] if not is_aside(child[0], False)]
    varied = [node[4] if node[3] == SLOT or pages == 1 else 0 for node, _ in order]
    depth = [0] * len(order)
    for i in range(1, len(order)):
        depth[i] = depth[order[i][1]] + 1
    for i in range(len(order) - 1, 0, -1):
        varied[order[i][1]] += varied[i]

    def path(i: int) -> list[str]:
        labels = []
        while i >= 0:
            labels.append(order[i][0][0])
            i = order[i][1]
        return labels[::-1]

    marked = [i for i, (node, _) in enumerate(order) if node[0].split(" ", 1)[0] in MAIN_TAGS or MAIN_NAMES & set(node[0].split(" ")[1:])]
    if marked:
        text = {i: varied[i] + (0 if order[i][0][3] == SLOT or pages == 1 else order[i][0][4]) for i in marked}
        most = max(text.values())
        return path(max((i for i in marked if 2 * text[i] >= most), key=lambda i: (depth[i], -i)))  # the innermost that holds most of it
    below = defaultdict(list)
    for i in range(1, len(order)):
        below[order[i][1]].append(i)
    at = 0
    while below[at]:
        child = max(below[at], key=varied.__getitem__)
        if 10 * varied[child] < 7 * varied[at] or order[child][0][0].split(" ", 1)[0] in INLINE | {"p", "li", "tr", "td"}:
            break
        at = child
    return path(at)


def blocks(elements: list[Element]) -> list[str]:
    """Texts of the blocks in page order, character references decoded and white space single."""
    found, line = [], []

    def end():
        if text := " ".join(html.unescape("".join(line)).split()):
            found.append(text)
        line.clear()

    todo = elements[::-1]  # what is still to be read, the next part last; None ends a block
    while todo:
        part = todo.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        else:
            tag = part.label.split(" ", 1)[0]
            if tag == "br":
                line.append(" ")
            if tag in VOID:
                continue
            if tag not in INLINE:
                end()
                todo.append(None)
            todo += [p for p in reversed(part.parts) if isinstance(p, str) or not is_aside(p.label, True)]
    end()
    return found


def at_path(page: Element, path: list[str]) -> list[Element]:
    level = [page]
    for label in path[1:]:
        level = [p for element in level for p in element.parts if isinstance(p, Element) and p.label == label]
    return level


def main_text(source: str | None, path: list[str] | None) -> str:
    """The article of a page: where its host keeps articles, else where its own text is."""
    page = read_page(source)
    found = blocks(at_path(page, path)) if path else []
    return "\n".join(found or blocks(at_path(page, article_path(shape(page), 1))))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, n_pages`` from ``url`` and ``html``, for each host.

    Every task first aligns the pages of a host that it reads; partial wrappers are then aligned
    in groups, and the groups with each other, so a large host is never in one task.
    """
    fields = "host string, part int, wrapper string, n_pages long"
    names = ["host", "part", "wrapper", "n_pages"]

    def table(found: dict) -> pa.Table:
        rows = [(host, part, wrapper_text(wrapper), n) for (host, part), (wrapper, n) in found.items()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.string(), pa.int32(), pa.string(), pa.int64()))], names=names)

    def add(found: dict, key: tuple, wrapper: list, n: int):
        old = found.get(key)
        found[key] = (finish(align(old[0], wrapper)), old[1] + n) if old else (wrapper, n)

    def read(batches):
        for batch in batches:
            found = {}
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html")):
                add(found, (host, zlib.crc32((source.as_py() or "").encode()) % 16), shape(read_page(source.as_py())), 1)
            yield from table(found).to_batches()

    def combine(level):
        def run(rows):
            found = {}
            for row in rows.to_pylist():
                add(found, (row["host"], row["part"] if level else 0), read_wrapper(row["wrapper"]), row["n_pages"])
            return table(found)
        return run

    partial = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(read, fields)
    grouped = partial.groupBy("host", "part").applyInArrow(combine(1), fields)
    return grouped.groupBy("host").applyInArrow(combine(0), fields).drop("part")


def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments.  Blocks are joined by one line break.  A null or empty page has an empty text.
    Pages without an address share a wrapper like those of a host; a page that has nothing where
    its host keeps articles is read by its own structure.
    """
    def start():
        return lambda rows: [pa.array([json.dumps(article_path(read_wrapper(r["wrapper"]), r["n_pages"])) for r in rows], pa.string())]

    wrappers = infer_wrappers(pages).select("host", F.struct("wrapper", "n_pages").alias("found"))
    places = stage_table(map_text(wrappers, "found", [T.StructField("path", T.StringType())], start)
                         .select(F.col("host").alias("__host"), F.col("path").alias("__path")), "article-paths")

    def read():
        return lambda rows: [pa.array([main_text(r["html"], json.loads(r["__path"]) if r["__path"] else None) for r in rows], pa.string())]

    joined = pages.join(places, host_of(pages["url"]) == places["__host"], "left")
    packed = joined.withColumn("__page", F.struct("html", "__path")).drop("__host", "__path", "html")
    return map_text(packed, "__page", [T.StructField("text", T.StringType())], read).drop("__page")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
