"""Main text of web pages through wrappers inferred for each host.

Pages of one host come from a few templates. Each page is read as a row of
blocks; those that stand in the same elements form a group. Merging the groups
of a host's pages gives a wrapper without alternatives: groups that some pages
lack become optional, those with several blocks repeated, those with differing
text slots. Text that all pages with a group have in it is fixed template text,
if these are different pages and not copies or versions of one.

Wrappers are merged within each task first and per host afterwards, so a host
with very many pages sends one wrapper per task; the order of merging doesn't
matter. A page's text is what the template doesn't fix: inside the article (or
main) element where the page has one, else outside of menus, notices, forms and
the like. A page that has nothing but fixed text keeps it.

Defined results for odd input: null, empty and textless pages give an empty
text; pages without a readable host share one wrapper; unclosed and misnested
elements end with their parent.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded
from salescope.session import materialize

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|select|svg(?![^>]*/>))\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements within a line of text; they neither end a block nor name it.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup svg time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind starts.
SELF_ENDING = frozenset("p li td tr dd dt option".split())
CONTENT = frozenset(["article", "main"])
# Class words never mark these, as they hold the article.
HOLDERS = CONTENT | {"html", "body"}
BOILERPLATE = frozenset("nav header footer aside form button dialog menu head".split())
# Names in class, id or role that mark a part as not belonging to the article. Only whole names count: compound ones such as
# "with-sidebar" or "article-header" often stand on the article itself.
BOILERPLATE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                              "cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo "
                              "related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split())
# Inside an article, compound names that start with these do so too, such as "comment-list" or "ad-slot".
LEADING_WORDS = frozenset("ad ads advert advertisement comment comments cookie newsletter popup promo related share sharing social subscribe".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAX_HOSTS_HELD = 10_000
# Pages that have most blocks in common may be versions of one text. From so many different pages on, what they share is template;
# inside an article, which the host itself marks as text, it takes more of them.
SURE_PAGES, MANY_PAGES = 3, 10
WRAPPER_SCHEMA = "host string, wrapper string"


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """Blocks of a page in order: the path of block elements (``!`` marks boilerplate) and the text."""
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append(("/".join(label for _, label in stack), joined))

    at = 0
    page = page or ""
    for token in TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in VOID - {"hr"}:
            continue
        # Inline elements count only if marked as boilerplate, and within one of the same name, to find its end.
        if name in INLINE and all(n != name for n, _ in stack) and (token[2] or not _words(token[4]) & BOILERPLATE_WORDS):
            continue
        end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name != "hr" and not token[4].endswith("/"):
            if name in SELF_ENDING:
                block = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
                if block is not None and stack[block][0] == name:
                    del stack[block:]
            inside = any(n in CONTENT for n, _ in stack)
            if name in CONTENT and not inside:  # what holds the article is no boilerplate, whatever its class says
                stack[:] = [(n, n if n not in BOILERPLATE else label) for n, label in stack]
            # An article within an article is a comment or a teaser if its class says so.
            named = name not in HOLDERS or name == "article" and any(n == "article" for n, _ in stack)
            bad = name in BOILERPLATE and not (name == "header" and inside) or named and bool(_words(token[4]) & BOILERPLATE_WORDS)
            bad |= named and inside and name not in HEADINGS and any(
                re.split("[-_]", word)[0] in LEADING_WORDS for word in _words(token[4]))
            stack.append((name, name + "!" * bad))
    text.append(page[at:])
    end_block()
    return blocks


def _words(attributes: str | None) -> set[str]:
    if not attributes or "=" not in attributes:
        return set()
    return {w for m in NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}


def page_wrapper(blocks: list[tuple[str, str]]) -> list[list]:
    """Wrapper of a single page: ``[path, optional, repeated, text or None for a slot, shared, pages]`` per group of blocks.

    Texts are hashes. ``shared`` has those that all pages with the group have in it; ``pages`` has hashes of different
    pages with the group (copies count once), ``MANY_PAGES`` at most.
    """
    page = xxhash.xxh64_hexdigest("\n".join(text for _, text in blocks))
    groups: dict[str, list] = {}
    for path, text in blocks:
        name = xxhash.xxh64_hexdigest(text)
        if path in groups:
            groups[path][2:4] = [True, None]
            groups[path][4].append(name)
        else:
            groups[path] = [path, False, False, name, [name], [page]]
    return list(groups.values())


def merge_wrappers(a: list[list], b: list[list]) -> list[list]:
    """Smallest common generalisation of two wrappers."""
    def both(x: list, y: list) -> list:
        return [x[0], x[1] or y[1], x[2] or y[2], x[3] if x[3] == y[3] else None, sorted(set(x[4]).intersection(y[4])),
                sorted({*x[5], *y[5]})[:MANY_PAGES]]

    only_b = {y[0]: y for y in b}
    merged = [both(x, only_b.pop(x[0])) if x[0] in only_b else [x[0], True, *x[2:]] for x in a]
    return merged + [[y[0], True, *y[2:]] for y in only_b.values()]


def fixed_texts(wrapper: list[list]) -> dict[str, dict[str, int]]:
    """Hashes of the template text by path, with the number of different pages that share it (``MANY_PAGES`` at most)."""
    return {path: dict.fromkeys(shared, len(pages)) for path, _, _, _, shared, pages in wrapper if shared and len(pages) > 1}


def _merged(batches: Iterator[pa.RecordBatch], wrapper_of, result_of=list) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host; hands on what it holds when a new host would exceed ``MAX_HOSTS_HELD``."""
    held: dict[str, list[list]] = {}

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.string()), pa.array([json.dumps(result_of(w)) for w in held.values()], pa.string())],
            ["host", "wrapper"])
    for batch in batches:
        for host, value in zip(batch.column(0), batch.column(1), strict=True):
            host, wrapper = host.as_py(), wrapper_of(value.as_py())
            if host not in held and len(held) >= MAX_HOSTS_HELD:
                yield out()
                held.clear()
            held[host] = merge_wrappers(held[host], wrapper) if host in held else wrapper
    yield out()


def host_templates(pages: DataFrame) -> DataFrame:
    """The fixed texts of each host of ``pages`` (``host, html``): ``host, wrapper`` (as JSON)."""
    def of_pages(batches):
        return _merged(batches, lambda page: page_wrapper(main_blocks(page_blocks(page))))

    def of_wrappers(batches):
        return _merged(batches, json.loads, fixed_texts)

    partial = pages.select("host", "html").mapInArrow(of_pages, WRAPPER_SCHEMA)
    # In the order of hosts, all wrappers of one are merged before the next host comes.
    return partial.repartition("host").sortWithinPartitions("host").mapInArrow(of_wrappers, WRAPPER_SCHEMA)


def main_blocks(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Blocks that may hold a page's main text: inside article or main where this page has some, else all but boilerplate."""
    clean = [block for block in blocks if "!" not in block[0]]
    return [block for block in clean if CONTENT & set(block[0].split("/"))] or clean


def heads_article(path: str) -> bool:
    elements = path.split("/")
    return elements[-1] in HEADINGS and bool(CONTENT & set(elements))


def main_text(page: str | None, fixed: dict[str, dict[str, int]]) -> str:
    """Text of the main blocks that is not ``fixed``, or of all of them if nothing else is left.

    Headings of an article belong to it, also those that all pages of the host have.
    """
    blocks = main_blocks(page_blocks(page))
    sharing = [fixed[path].get(xxhash.xxh64_hexdigest(text), 0) if path in fixed else 0 for path, text in blocks]
    sure = MANY_PAGES if any(CONTENT & set(path.split("/")) for path, _ in blocks[:1]) else SURE_PAGES
    fixed_from = sure if sum(0 < pages < sure for pages in sharing) > sharing.count(0) else 2
    own = [text for (path, text), pages in zip(blocks, sharing, strict=True) if pages < fixed_from or heads_article(path)]
    return "\n".join(own or [text for _, text in blocks])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``; ``url`` tells the host."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    wrappers = materialize(host_templates(pages.select(host.alias("host"), "html")))
    wrappers = wrappers.select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))

    templates: dict[str | None, dict[str, dict[str, int]]] = {}

    @F.arrow_udf("string")
    def extract(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        texts = []
        for source, rule in zip(page.to_pylist(), wrapper.to_pylist(), strict=True):
            if rule not in templates:
                if len(templates) >= MAX_HOSTS_HELD:
                    templates.clear()
                templates[rule] = json.loads(rule or "{}")
            texts.append(main_text(source, templates[rule]))
        return pa.array(texts, pa.string())

    joined = pages.join(bounded(wrappers), host == F.col("_host"), "left")
    return joined.select(*[pages[c] for c in pages.columns if c != "text"], extract(pages["html"], F.col("_wrapper")).alias("text"))
