"""Main text of web pages, found with wrappers that are inferred for each host.

Pages of one host share a template.  Their element streams are aligned one after another
into a wrapper, an expression without alternatives: siblings that recur become a repeated
group, elements that only some pages have become optional, and texts that differ become
slots.  Text that every page repeats belongs to the template, so the innermost element
with all slots holds the article; pages that mark articles as such need no guess.  Wrappers
are merged within each partition first and then per host, so a host may have any number
of pages.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.storage import join_small, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|title|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>", re.S | re.I)
CUT_OFF = re.compile(r"</?[a-z!?]", re.I)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
EMPTY = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that a new one of the same kind ends when their end tag is missing.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ASIDE_WORDS = (r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|modal|nav\w*|newsletter|"
               r"notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar")
ASIDE_NAME = re.compile(rf"(?:{ASIDE_WORDS})", re.I)
# Names such as "share-buttons" or "site-footer", but not "market-share".
ASIDE_PART = re.compile(rf"(?:{ASIDE_WORDS})[_-].*|.*[_-](?:ads?|banner|comments|footer|menu|nav\w*|newsletter|notice|sidebar|toolbar)", re.I)
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "td", "th", "article", "main"} | INLINE
DEEPEST = 100  # elements further inside are treated as if they lay side by side


class Element:
    """An element of a page: name, signature for alignment, whether it is an aside, and its parts in order."""

    __slots__ = ("name", "signature", "aside", "parts")

    def __init__(self, name: str, labels: str = ""):
        self.name, self.parts = name, []
        self.aside = is_aside(name, labels)
        # Numbers in labels tell pages apart rather than kinds of elements.
        self.signature = " ".join([name, *(x for x in labels.split() if not any(map(str.isdigit, x)))])


def parse(page: str) -> Element:
    """The element tree of a page; unclosed, stray and cut-off tags do no harm."""
    root = Element("")
    stack, at, deeper = [root], 0, 0
    complete = page.rfind(">") + 1
    for token in TOKEN.finditer(page, 0, complete):
        if token.start() > at:
            stack[-1].parts.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["close"] and deeper and name not in INLINE:
            deeper -= 1
            continue
        if token["close"] or name in SELF_ENDING:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
                if not token["close"] and stack[depth].name not in INLINE:
                    break  # a list item holds a list of its own, for example
            if token["close"]:
                continue
        element = Element(name, " ".join(filter(None, (g for m in LABEL.finditer(token["rest"]) for g in m.groups()))))
        stack[-1].parts.append(element)
        if name not in EMPTY and not token["rest"].endswith("/"):
            if len(stack) < DEEPEST:
                stack.append(element)
            elif name not in INLINE and name not in SELF_ENDING:
                deeper += 1
    rest = page[at:]
    cut = CUT_OFF.search(rest)
    stack[-1].parts.append(rest[:cut.start()] if cut else rest)
    return root


@lru_cache(maxsize=10_000)
def is_aside(name: str, labels: str) -> bool:
    """Whether an element is a menu, footer, advert, form or the like, by its name and labels.

    Paragraphs, headings and the like are asides only if a label says so outright.
    """
    if name in ASIDE_TAGS or name in ("", "html", "body"):
        return name in ASIDE_TAGS
    return any(ASIDE_NAME.fullmatch(x) or (name not in TEXT_TAGS and ASIDE_PART.fullmatch(x)) for x in labels.split())


SLOT = "?"  # in place of a text that differs between pages


# A wrapper node is [signature, repeated, optional, digest of its text or SLOT, nodes].
def page_wrapper(element: Element) -> list:
    text = " ".join(" ".join(p for p in element.parts if isinstance(p, str)).split())
    nodes = [page_wrapper(p) for p in element.parts if isinstance(p, Element) and not p.aside and p.name not in EMPTY]
    return [element.signature, False, False, f"{crc32(text.encode()):08x}" if text else "", fold(nodes)]


def fold(nodes: list) -> list:
    """Merge neighbouring groups with the same signatures into one repeated group."""
    out: list = []
    for node in nodes:
        out.append(node)
        for size in (1, 2, 3):
            last, before = out[-size:], out[-2 * size:-size]
            if len(before) == size and all(a[0] == b[0] for a, b in zip(before, last)):
                merged = [merge(a, b, _in_turn) for a, b in zip(before, last)]
                out[-2 * size:] = [[n[0], True, *n[2:]] for n in merged]
                break
    return out


def _in_turn(a: str, b: str) -> str:
    """Text of two neighbours: fixed if both are."""
    return SLOT if SLOT in (a, b) else f"{crc32((a + b).encode()):08x}" if a and b else a or b


def _either(a: str, b: str) -> str:
    """Text at one place in two pages: fixed if it is the same."""
    return a if a == b else SLOT


def merge(a: list, b: list, text=_either) -> list:
    """One wrapper that fits what either fits."""
    return [a[0], a[1] or b[1], a[2] or b[2], text(a[3], b[3]), align(a[4], b[4], text)]


def _optional(node: list) -> list:
    """A node that some pages lack, so that its texts are no fixed part of the template."""
    return [*node[:2], True, node[3] and SLOT, [_optional(n) for n in node[4]]]


def align(first: list, second: list, text=_either) -> list:
    """Align two lists of nodes; those that only one side has become optional."""
    if [n[0] for n in first] == [n[0] for n in second]:
        return [merge(a, b, text) for a, b in zip(first, second)]
    lengths = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i in range(len(first) - 1, -1, -1):
        for j in range(len(second) - 1, -1, -1):
            lengths[i][j] = lengths[i + 1][j + 1] + 1 if first[i][0] == second[j][0] else max(
                lengths[i + 1][j], lengths[i][j + 1])
    lone = _optional if text is _either else lambda n: [*n[:2], True, *n[3:]]
    out, i, j = [], 0, 0
    while i < len(first) or j < len(second):
        if i < len(first) and j < len(second) and first[i][0] == second[j][0]:
            out.append(merge(first[i], second[j], text))
            i, j = i + 1, j + 1
        elif j == len(second) or i < len(first) and lengths[i + 1][j] >= lengths[i][j + 1]:
            out.append(lone(first[i]))
            i += 1
        else:
            out.append(lone(second[j]))
            j += 1
    return fold(out)


def article_path(wrapper: list) -> list[str]:
    """Signatures that lead to the innermost element with all slots (all texts, if no text differs)."""
    def holds(node: list, any_text: bool) -> bool:
        return node[3] == SLOT or (any_text and bool(node[3])) or any(holds(n, any_text) for n in node[4])

    any_text = not holds(wrapper, False)
    path, node = [], wrapper
    while not holds([*node[:4], []], any_text):
        holders = [n for n in node[4] if holds(n, any_text)]
        if len(holders) != 1 or holders[0][1] or holders[0][0].split(" ")[0] in INLINE:
            break
        node = holders[0]
        path.append(node[0])
    return path


def _marked(root: Element) -> list[Element]:
    """Outermost article elements of a page outside its asides, or else its main elements."""
    found: dict[str, list[Element]] = {"article": [], "main": []}
    for name, elements in found.items():
        waiting = [root]
        while waiting:
            element = waiting.pop()
            if element.name == name:
                elements.append(element)
            else:
                waiting += [p for p in reversed(element.parts) if isinstance(p, Element) and not p.aside]
    return found["article"] or found["main"]


def _elements(root: Element, path: list[str]) -> list[Element]:
    found = [root]
    for signature in path:
        found = [p for e in found for p in e.parts if isinstance(p, Element) and p.signature == signature]
    return found


def _blocks(element: Element) -> str:
    """Text of an element without its asides, a blank line between blocks."""
    blocks: list[list[str]] = [[]]

    def walk(element: Element) -> None:
        for part in element.parts:
            if isinstance(part, str):
                blocks[-1].append(html.unescape(part))
            elif part.name == "br":
                blocks[-1].append(" ")
            elif not part.aside:
                if part.name not in INLINE:
                    blocks.append([])
                walk(part)
                if part.name not in INLINE:
                    blocks.append([])

    walk(element)
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def main_text(page: str | None, path: list[str]) -> str:
    """Text of all articles that the page marks, or else of the element at ``path``, or of the whole page."""
    root = parse(page or "")
    for elements in (_marked(root), _elements(root, path)):
        if text := "\n\n".join(filter(None, map(_blocks, elements))):
            return text
    return _blocks(root)


def host_of(url: Column) -> Column:
    """Host of a URL in lower case without port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The path to the article for each host of ``pages`` (host, html), as JSON."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                own = page_wrapper(parse(page or ""))
                known[host] = merge(known[host], own) if host in known else own
        yield pa.record_batch({"host": pa.array(known, pa.string()),
                               "wrapper": pa.array(map(json.dumps, known.values()), pa.string())})

    def join(group: pa.Table) -> pa.Table:
        wrapper = None
        for text in group["wrapper"].to_pylist():
            wrapper = json.loads(text) if wrapper is None else merge(wrapper, json.loads(text))
        return pa.table({"host": group["host"][:1], "path": [json.dumps(article_path(wrapper))]})

    return pages.mapInArrow(combine, "host string, wrapper string").groupBy("host").applyInArrow(
        join, "host string, path string")


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of each page's ``html``; pages need ``url`` too.

    Null and empty pages, and pages without text, get an empty string. Pages without a
    host are treated as one site. An existing column of that name is replaced.
    """
    keyed = pages.withColumn("__host", host_of(F.col("url")))
    paths = stored(infer_wrappers(keyed.select(F.col("__host").alias("host"), "html")), "page-wrappers")

    @F.arrow_udf("string")
    def extract(sources: pa.Array, routes: pa.Array) -> pa.Array:
        return pa.array([main_text(s, json.loads(r or "[]")) for s, r in zip(
            sources.to_pylist(), routes.to_pylist())], pa.string())

    found = join_small(keyed, paths.withColumnsRenamed({"host": "__host", "path": "__path"}), ["__host"])
    return found.withColumn(column, extract("html", "__path")).drop("__host", "__path")
