"""Main text of web pages, located with wrappers inferred from the pages of each host.

Pages of one host come from few templates.  Their streams of text blocks are aligned
one after another into a wrapper, a regular expression without unions (after
Crescenzi et al., 2001): where streams differ, texts become slots, runs of the same
element become a repeated group, and what only some pages have becomes optional.  The
article or main element that holds most of the wrapper's changing text is the host's
article, or else the smallest section that holds all of it; each page's text is what
stands inside it, without menus, notices and other page furniture.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, ship, small_side

BROADCAST_ROWS = 1_000_000
SALTS = 64  # parts in which a host's partial wrappers are aligned first
MAJORITY = 0.6  # share of the changing text that an article or main element must hold

RAW = "script|style|noscript|template|svg|iframe|textarea|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attrs>(?:[^"'<>]|"[^"]*"|'[^']*')*)(?:>|\Z)|(?P<text>[^<]+|<)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article main section div td body html".split())
FRAME = frozenset("html body main article".split())
FURNITURE = frozenset("nav header footer aside form button select dialog menu head".split())
# Words in class, id and role by which pages mark their furniture.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|header|footer|"
                    r"cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|comments?|replies|respond|share|social|related)"
                    r"(?:$|[\s_-])", re.I)

ship(__name__)


@dataclass(frozen=True)
class Block:
    """A run of text in one block element: its path of elements, how many of them are sections, and whether it is furniture."""
    path: tuple[str, ...]
    text: str
    furniture: bool


@dataclass(frozen=True)
class Part:
    """One element of a wrapper; ``text`` is None for a slot, else as ``short`` gives it, ``size`` the characters that pages put there."""
    path: str
    text: str | None
    size: int
    repeated: bool = False
    optional: bool = False


def is_hidden(attrs: str) -> bool:
    """Whether attributes hide an element; what other attributes say, such as a title with the word hidden, does not."""
    if not HIDDEN.search(attrs):
        return False
    values = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attrs)}
    return ("hidden" in values or values.get("aria-hidden", "").strip() == "true"
            or "display:none" in "".join(values.get("style", "").split()))


def is_furniture(tag: str, attrs: str, in_article: bool = False) -> bool:
    """Whether an element never belongs to the article; the header inside an article holds its headline and does."""
    return (tag in FURNITURE and not (in_article and tag == "header")) or bool(attrs and is_hidden(attrs))


def is_marked(tag: str, attrs: str) -> bool:
    """Whether class, id or role call an element furniture; on the page's frame they only describe its layout."""
    names = " ".join(next(filter(None, found), "") for found in NAMES.findall(attrs))
    return tag not in FRAME and bool(MARKED.search(names))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; broken markup is read as browsers do.

    A marked element that holds most of the page's text is no furniture, unless the page
    has an article or main element beside it.
    """
    stack: list[tuple[str, int]] = []  # open elements: 0 for content, -1 for furniture, else the number of a marked one
    found: list[tuple[tuple[str, ...], str, frozenset[int]]] = []
    held, place = [], ((), frozenset())
    sizes: dict[int, int] = defaultdict(int)  # characters in each marked element, and under 0 in all but sure furniture
    articles: set[int] = set()  # marked elements with text in an article or main element; 0 for such text without marks
    n_marked = 0

    def close() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            found.append((place[0], text, place[1]))
            if -1 not in place[1]:
                for number in place[1] | {0}:
                    sizes[number] += len(text)
                if "article" in place[0] or "main" in place[0]:
                    articles.update(place[1] or {0})
        held.clear()

    for token in TOKEN.finditer(page):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            if not held:
                place = tuple(name for name, _ in stack if name not in INLINE), frozenset(bad for _, bad in stack if bad)
            held.append(token["text"])
        elif tag == "br":
            held.append(" ")
        elif tag and not token["end"]:
            bad = -1 if is_furniture(tag, token["attrs"], any(name == "article" for name, _ in stack)) else 0
            if not bad and is_marked(tag, token["attrs"]):
                bad = n_marked = n_marked + 1
            if tag not in INLINE or bad:
                close()
                open_tags = [name for name, _ in stack]
                if tag not in INLINE and "p" in open_tags:  # a block element ends an open paragraph
                    del stack[len(open_tags) - 1 - open_tags[::-1].index("p"):]
            if tag not in VOID and not token["attrs"].endswith("/"):
                stack.append((tag, bad))
        elif tag:
            open_tags = [name for name, _ in stack]
            if tag not in INLINE or (tag in open_tags and stack[len(open_tags) - 1 - open_tags[::-1].index(tag)][1]):
                close()
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
    close()
    furniture = lambda marks: any(number < 0 or 2 * sizes[number] <= sizes[0] or (0 in articles and number not in articles) for number in marks)
    return [Block(path, text, furniture(marks)) for path, text, marks in found]


def short(text: str) -> str:
    """A text to compare with others: itself, or a hash of all of it if it is long."""
    return text if len(text) <= 80 else hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def stream(found: list[Block]) -> list[Part]:
    """A page as a wrapper of its own: runs of blocks in the same element are one repeated group."""
    parts: list[Part] = []
    for block in found:
        path = "/".join(block.path) + "!" * block.furniture
        if parts and parts[-1].path == path:
            parts[-1] = replace(parts[-1], text=short(f"{parts[-1].text}\n{block.text}"), size=parts[-1].size + len(block.text), repeated=True)
        else:
            parts.append(Part(path, short(block.text), len(block.text)))
    return parts


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """The wrapper that fits what both ``a`` and ``b`` fit."""
    out = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, [p.path for p in a], [p.path for p in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [Part(x.path, x.text if x.text == y.text else None, x.size + y.size, x.repeated or y.repeated, x.optional or y.optional)
                    for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            for part in (*a[a0:a1], *b[b0:b1]):
                part = replace(part, optional=True)
                if out and out[-1].optional and out[-1].path == part.path:
                    part = replace(part, text=None, size=out.pop().size + part.size, repeated=True)
                out.append(part)
    return out


def article_path(wrapper: list[Part]) -> str:
    """The innermost article or main element with most of the text that changes between pages, else the smallest section with all of it.

    Text that only some pages have counts as changing; if no text changes, all of it counts.
    """
    usable = [p for p in wrapper if not p.path.endswith("!")]
    changing = [p for p in usable if p.text is None or p.optional] or usable
    held: dict[str, int] = defaultdict(int)
    for part in changing:
        names = part.path.split("/")
        for depth in range(1, len(names) + 1):
            if names[depth - 1] in SECTIONS:
                held["/".join(names[:depth])] += part.size
    total = sum(p.size for p in changing)
    named = [path for path, size in held.items() if path.rsplit("/", 1)[-1] in ("article", "main") and size >= MAJORITY * total]
    return max(named or [path for path, size in held.items() if size == total], key=lambda path: path.count("/"), default="")


def article_text(page: str, path: str) -> str:
    """The page's blocks inside the host's article; a page without that element is its own wrapper."""
    found = [b for b in blocks(page) if not b.furniture]
    inside = lambda place: [b.text for b in found if place and f"{'/'.join(b.path)}/".startswith(place + "/")]
    return "\n\n".join(inside(path) or inside(article_path(stream(found))) or [b.text for b in found])


def dumps(wrapper: list[Part]) -> str:
    return json.dumps([list(asdict(p).values()) for p in wrapper])


def loads(text: str) -> list[Part]:
    return [Part(*values) for values in json.loads(text)]


def aligned(wrappers: Iterable[list[Part]]) -> list[Part]:
    out = None
    for wrapper in wrappers:
        out = wrapper if out is None else align(out, wrapper)
    return out or []


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): ``pages`` (host, html) aligned within each batch, then within parts of a host, then per host."""
    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            known: dict[str, list[Part]] = {}
            for host, page in zip(batch.column(0), batch.column(1)):
                own = stream(blocks(page.as_py() or ""))
                known[host.as_py()] = align(known[host.as_py()], own) if host.as_py() in known else own
            yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array([dumps(w) for w in known.values()], pa.string())],
                                             ["host", "wrapper"])

    def in_group(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group.host[:1], "wrapper": [dumps(aligned(map(loads, sorted(group.wrapper))))]})

    partial = pages.select("host", "html").mapInArrow(in_batches, "host string, wrapper string")
    salted = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS))).applyInPandas(in_group, "host string, wrapper string")
    return salted.groupBy("host").applyInPandas(in_group, "host string, wrapper string")


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every row of ``pages``.  A page without text, or null, has an empty text; null urls form one host."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [article_path(loads(w.as_py())) for w in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["site", "path"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.as_py() or "", path.as_py() or "") for page, path in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    places = saved(host_wrappers(rows).mapInArrow(regions, "site string, path string"), "articles")
    kind = pages.schema[id_col].dataType.simpleString()
    return (rows.join(small_side(places, BROADCAST_ROWS), F.col("host") == F.col("site"), "left").select("id", "url", "html", "path")
            .mapInArrow(extract, f"id {kind}, url string, text string")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return page_texts(documents(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
