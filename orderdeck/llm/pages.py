"""Main text of web pages by tag-path ratios.

Every text block belongs to the path of tags above it.  Blocks of an article
share a path, so text length and punctuation are summed per path, smoothed
over neighbouring paths, and fused into one score.  The best path names the
part of the page that holds the article.

Menus, adverts and comments are told by element names, roles and class names.
Layouts use such names too, so a mark does not count on what wraps the article.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
PARTS = re.compile(r"[\s_-]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，！？؟]")

#: Elements whose content is not text, that hold no content, and that flow within a block.
RAW = {"script", "style", "textarea", "template", "noscript", "title", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that end an open element of these kinds when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = {"article", "main"}
#: Elements, roles and words in class names or ids that mark what is not part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
MARKS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav navbar navigation newsletter notice pagination popup promo related reply share sharing sidebar social sponsor sponsored subscribe toolbar".split())


def beside_article(name: str, attributes: str) -> str:
    """Whether an element holds a menu, an advert, comments or the like: "" for no, "loose" if a layout may say so too."""
    if name in ASIDE:
        return "form" if name == "form" else "firm"
    for key, value in NAMES.findall(attributes) if attributes.strip(" /") else ():
        key, value = key.lower(), value.strip("\"' ").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in ROLES:
            return "firm"
        if key in ("class", "id") and (value == "header" or name != "body" and not MARKS.isdisjoint(PARTS.split(value))):
            return "loose"
    return ""


class Blocks:
    """Text blocks of a page in order, each with the number of its tag path; -1 for blocks beside the article."""

    def __init__(self, html: str):
        self.paths: dict[tuple[int, str], int] = {}
        self.parents: list[int] = []
        self.found: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.linked = 0
        self.stack: list[tuple[str, int, int]] = []
        #: Marked elements in page order: kind, the marked element around it, whether it is or holds an article, and the path above.
        self.kinds: list[str] = []
        self.around: list[int] = []
        self.holds: list[bool] = []
        self.above: list[int] = []
        self.marks: list[int] = []
        self.read(html)
        self.leave_out()

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split()) if self.text else ""
        if text:
            _, path, mark = self.stack[-1] if self.stack else ("", self.path(-1, ""), -1)
            self.found.append((path, text, min(self.linked, len(text))))
            self.marks.append(mark)
        self.text, self.linked = [], 0

    def path(self, parent: int, name: str) -> int:
        if (parent, name) not in self.paths:
            self.paths[parent, name] = len(self.parents)
            self.parents.append(parent)
        return self.paths[parent, name]

    def close(self, names: set[str], within: set[str] = frozenset()) -> None:
        """Close the nearest open element of these kinds, unless one of ``within`` lies between."""
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] in names:
                del self.stack[k:]
                return
            if self.stack[k][0] in within:
                return

    def open(self, name: str, attributes: str) -> None:
        _, parent, mark = self.stack[-1] if self.stack else ("", -1, -1)
        if kind := beside_article(name, attributes):
            self.kinds.append(kind)
            self.around.append(mark)
            self.holds.append(False)
            self.above.append(parent)
            mark = len(self.kinds) - 1
        if name in ARTICLE and mark >= 0:
            self.holds[mark] = True
        self.stack.append((name, parent if name in INLINE else self.path(parent, name), mark))

    def leaves_mark(self, name: str) -> bool:
        """Whether the end of the nearest open element of this name ends a marked part."""
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == name:
                return self.stack[-1][2] != (self.stack[k - 1][2] if k else -1)
        return False

    def leave_out(self) -> None:
        """Take marked blocks off their paths, unless the mark is on a wrapper of the article.

        If every article element is marked or inside a marked element, these
        marks say nothing; comments inside an article may be articles too and stay
        out.  The same goes for a form around most of the page,
        and for class names around most of it if no sentence is left elsewhere.
        """
        if not self.kinds:
            return
        inside: list[bool] = []
        nested: list[bool] = []
        for (_, name), parent in zip(self.paths, self.parents, strict=True):
            inside.append(name in ARTICLE or parent >= 0 and inside[parent])
            nested.append(name == "article" or parent >= 0 and nested[parent])
        size = [0] * len(self.kinds)
        for (_, text, _), mark in zip(self.found, self.marks, strict=True):
            if mark >= 0:
                size[mark] += len(text)
        for k in range(len(size) - 1, -1, -1):
            if (up := self.around[k]) >= 0:
                size[up] += size[k]
                self.holds[up] |= self.holds[k]
        void = [False] * len(size)

        def out() -> list[bool]:
            gone: list[bool] = []
            for k, up in enumerate(self.around):
                gone.append(not void[k] or up >= 0 and gone[up])
            return [mark >= 0 and gone[mark] for mark in self.marks]

        def article_left() -> bool:
            return any(inside[path] and not gone for (path, _, _), gone in zip(self.found, out(), strict=True))

        if not article_left():
            void = [held and not (up >= 0 and nested[up]) for held, up in zip(self.holds, self.above, strict=True)]
        if not article_left():
            half = sum(len(text) for _, text, _ in self.found) / 2
            void = [v or kind == "form" and n > half for v, kind, n in zip(void, self.kinds, size, strict=True)]
            if not any(PUNCTUATION.search(text) for (_, text, _), gone in zip(self.found, out(), strict=True) if not gone):
                void = [v or kind == "loose" and n > half for v, kind, n in zip(void, self.kinds, size, strict=True)]
        self.found = [(-1 if gone else path, text, linked) for (path, text, linked), gone in zip(self.found, out(), strict=True)]

    def read(self, html: str) -> None:
        at, size, links = 0, len(html), 0
        while at < size:
            tag = MARKUP.search(html, at)
            piece = html[at : tag.start()] if tag else html[at:]
            if piece:
                self.text.append(piece)
                self.linked += len(piece) if links else 0
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if name == "br":
                self.text.append(" ")
                continue
            if name in RAW and not tag[1]:
                end = re.compile(f"</{name}", re.I).search(html, at)
                at = end.start() if end else size
                continue
            if name in VOID and name != "hr" or name in RAW:
                continue
            if name not in INLINE:
                self.end_block()
                links = 0
            if tag[1]:
                if name in INLINE and self.kinds and self.leaves_mark(name):
                    self.end_block()
                self.close({name}, set() if name not in INLINE else {"p", "div", "li", "td"})
                links = max(0, links - (name == "a"))
                continue
            if name == "hr":
                continue
            if name not in INLINE:
                self.close({"p"}, ARTICLE | {"div", "section", "td", "li", "blockquote"})
                if name in ENDS:
                    self.close(ENDS[name], {"ul", "ol", "dl", "table", "select"})
            elif beside_article(name, tag[3]):
                self.end_block()
            self.open(name, tag[3])
            links += name == "a"
        self.end_block()


def article_paths(page: Blocks) -> set[int]:
    """The tag paths that hold the article."""
    seen = sorted({path for path, _, _ in page.found if path >= 0})
    if not seen:
        return set()
    sums = {p: np.zeros(4) for p in seen}
    for path, text, linked in page.found:
        if path >= 0:
            sums[path] += (1, len(text), len(PUNCTUATION.findall(text)), linked)
    count, length, marks, linked = np.array([sums[p] for p in seen]).T
    ratios = np.stack([length / np.sqrt(count), 1 + marks / np.sqrt(count)])
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = 0.8 * ratios + 0.1 * padded[:, :-2] + 0.1 * padded[:, 2:]
    score = smooth[0] * smooth[1] * (1 - linked / length) ** 2
    kinds = {number: name for (_, name), number in page.paths.items()}

    def above(path: int) -> list[int]:
        out = [path]
        while (path := page.parents[path]) >= 0:
            out.append(path)
        return out

    lines = {p: above(p) for p in seen}
    marked = {p for p in seen if any(kinds[a] in ARTICLE for a in lines[p])}
    best = max(marked or seen, key=lambda p: score[seen.index(p)])
    if marked:
        top = [a for a in lines[best] if kinds[a] in ARTICLE][0]
    else:  # no element names the article: its paragraphs' parent does, with what scores like them elsewhere
        top = page.parents[best] if page.parents[best] >= 0 else best
    strong = set() if marked else {p for p, s in zip(seen, score, strict=True) if s >= 0.5 * score.max()}
    return strong | {p for p in seen if top in lines[p]}


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order with an empty line between them."""
    page = Blocks(html or "")
    inside = article_paths(page)
    return "\n\n".join(text for path, text, _ in page.found if path in inside)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    White space within a block becomes one space and character references are
    decoded.  A page without any article text, or with NULL html, gives an empty
    text.  Repeated pages and NULL ids or urls come through as they are.
    """

    def read(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch["html"].to_pylist()]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(read, "page_id long, url string, text string, n_chars long")
