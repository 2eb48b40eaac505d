"""Extract the main text of web pages by tag-path ratios.

A page's text blocks are grouped by tag path, the block elements from the root
down to the text. For each path the text outside links and the punctuation per
block are measured, smoothed with those of the paths around it in the tree, and
fused into one score. Paths that come near the score of the path with the most
text hold the article; their blocks are the main text, in page order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is not text of the page.
UNSEEN = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp", "noembed", "noframes"}
# Elements around the article rather than of it.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "object", "canvas", "audio", "video"}
# Words that say the same as an element's class, id or role.
ASIDE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination pager header masthead footer contentinfo sidebar aside complementary comment comments disqus respond reply replies "
    "notice notices cookie cookies consent gdpr banner popup modal sharing social related recommended newsletter subscribe signup login".split()
)
# Words that make it likely, but also stand at elements around a whole article.
DOUBTFUL_NAMES = set("widget alert share search toolbar skip".split())
# Words that may stand beside them in such a name, as in "comments-area".
HOLDERS = set("area bar block body box buttons container content form inner item items links list message posts section site text wrap wrapper".split())
# Elements that begin and end a block of text.
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre "
    "figure figcaption address details summary hr center fieldset legend".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening element of a kind ends an open one of these, up to the given container.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr"}),
    "th": ({"td", "th"}, {"tr"}),
}
STRUCTURE = BLOCKS | ASIDE
# Elements that an unclosed paragraph doesn't reach out of.
AROUND_PARAGRAPHS = ASIDE | {"article", "div", "section", "td", "li", "blockquote"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟।]")


class Scanner:
    """Takes a page apart in one pass: a mark is never searched twice over the same stretch."""

    def __init__(self, html: str):
        self.html = html
        self.found: dict[str, int] = {}
        self.quotes = True

    def find(self, mark: str, at: int) -> int:
        """The next place of `mark` from `at` on, or the page's length."""
        if self.found.get(mark, -1) < at:
            place = self.html.find(mark, at)
            self.found[mark] = len(self.html) if place < 0 else place
        return self.found[mark]

    def tag_end(self, at: int) -> int:
        """Where the tag that is open at `at` ends; a `>` within quotes doesn't end it."""
        first, size = self.find(">", at), len(self.html)
        while self.quotes:
            end, quote = self.find(">", at), min((self.find(q, at), q) for q in "\"'")
            if end < quote[0] or (closing := self.find(quote[1], quote[0] + 1)) == size:
                break
            at = closing + 1
        else:
            return first
        if end == size:  # quotes don't pair up on this page
            self.quotes = False
            return first
        return end

    def parts(self):
        """The page's texts as `(text, None, None)` and its tags as `(None, name, attributes)`, with a / before a closing tag's name."""
        html, at, size = self.html, 0, len(self.html)
        while at < size:
            start = self.find("<", at)
            if start > at:
                yield unescape(html[at:start]), None, None
            if start == size:
                return
            if html.startswith("<!--", start):
                at = self.find("-->", start + 4) + 3
            elif html.startswith("<![CDATA[", start):
                at = self.find("]]>", start + 9)
                yield html[start + 9 : at], None, None
                at += 3
            elif html.startswith(("<!", "<?"), start):
                at = self.find(">", start) + 1
            elif self.find(">", start) == size:
                yield unescape(html[start:]), None, None
                return
            elif tag := TAG_NAME.match(html, start):
                end = self.tag_end(tag.end())
                name, closing = tag[1].lower(), html[start + 1] == "/"
                yield None, "/" * closing + name, html[tag.end() : end]
                at = end + 1
                if name in UNSEEN and not closing and html[end - 1] != "/":
                    ending = re.compile(rf"</{re.escape(name)}\b", re.I).search(html, at)
                    at = self.find(">", ending.end()) + 1 if ending else size
            else:
                yield "<", None, None
                at = start + 1


def names_one_of(values: str, listed: set[str]) -> bool:
    """Whether one of the names in `values`, as a whole, consists of `listed` words and those of HOLDERS."""
    for name in values.split():
        words = {w for w in re.split(r"[^a-z0-9]+", name) if w.isalpha()}
        if not words.isdisjoint(listed) and words <= listed | HOLDERS:
            return True
    return False


@dataclass
class TagPath:
    """The elements from the root down to some text, with what stands there and anywhere below."""

    element: str
    parent: TagPath | None
    doubtful: bool = False
    own: list[int] = field(default_factory=lambda: [0, 0, 0, 0])  # blocks, characters outside links and in them, punctuation marks
    below: list[int] = field(default_factory=lambda: [0, 0, 0, 0])


@dataclass
class Element:
    name: str
    path: TagPath
    aside: str | None  # the element around that is no article text, if there is one
    in_article: bool


def text_blocks(html: str) -> list[tuple[TagPath, str]]:
    """The blocks of text outside menus, forms, adverts and the like, in page order, each with its tag path."""
    root = TagPath("", None)
    paths: dict[tuple[int, str], TagPath] = {}
    stack = [Element("", root, None, False)]
    is_open: dict[str, int] = {}
    blocks: list[tuple[TagPath, str]] = []
    text: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        if (joined := " ".join("".join(text).split())) and stack[-1].aside is None:
            path = stack[-1].path
            blocks.append((path, joined))
            in_links = min(linked, len(joined))
            counts = (1, len(joined) - in_links, in_links, len(PUNCTUATION.findall(joined)))
            for total in (path.own, *(p.below for p in (path.parent, path.parent and path.parent.parent) if p)):
                for k, n in enumerate(counts):
                    total[k] += n
        text.clear()
        linked = 0

    def close(names: set[str], within: set[str]) -> None:
        if not names.isdisjoint(is_open):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name in names:
                    for element in stack[k:]:
                        is_open[element.name] -= 1
                        if not is_open[element.name]:
                            del is_open[element.name]
                    del stack[k:]
                    return
                if stack[k].name in within:
                    return

    for piece, name, attributes in Scanner(html).parts():
        if piece is not None:
            text.append(piece)
            linked += len(piece) if in_link else 0
        elif name == "br":
            text.append(" ")
        elif name in ("a", "/a"):
            in_link = name == "a"
        elif name.removeprefix("/") in STRUCTURE:
            flush()
            in_link = False
            if name[0] == "/":
                name = name[1:]
                close({name}, set() if name in ASIDE or name in {"body", "html", "article", "main"} else ASIDE)
                continue
            close({"p"}, AROUND_PARAGRAPHS)
            if name in ENDS:
                close(*ENDS[name])
            if name in VOID:
                continue
            around = stack[-1]
            values = " ".join("".join(v) for v in ATTRIBUTE.findall(attributes)).lower() if attributes else ""
            aside = around.aside
            if name not in {"html", "body"} and (name in ASIDE or names_one_of(values, ASIDE_NAMES)):
                aside = aside or ("article header" if name == "header" and around.in_article else name)
            elif aside == "article header" and name in HEADINGS:  # an article's title may stand in a header of its own
                aside = None
            elif name in {"html", "body"}:
                aside = None
            key = (id(around.path), f"{name} {values}")
            if key not in paths:
                paths[key] = TagPath(name, around.path, around.path.doubtful or names_one_of(values, DOUBTFUL_NAMES))
            stack.append(Element(name, paths[key], aside, around.in_article or name in {"article", "main"}))
            is_open[name] = is_open.get(name, 0) + 1
    flush()
    return blocks


def path_score(path: TagPath) -> float:
    """Text outside links per block times punctuation, each the mean over the path (twice) and the two elements around it."""
    near = [path.own, path.own]
    for around in (path.parent, path.parent and path.parent.parent):
        near.append(around.below if around and around.element not in ("", "html", "body") else path.own)
    length, marks = (sum(total[k] / total[0] for total in near) / len(near) for k in (1, 3))
    return length * (1 + min(marks, 3.0)) * (0.3 if path.doubtful else 1.0)


def main_text(html: str | None, share: float = 0.2) -> str:
    """The article of one page, its blocks joined by an empty line.

    A tag path belongs to the article if it scores at least `share` of the path
    with the most text; 0 takes every block that no element sets aside.
    """
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    used = {id(path): path for path, _ in blocks}
    scores = {k: path_score(path) for k, path in used.items()}
    weight = lambda path: path.own[1] * (0.3 if path.doubtful else 1.0)
    main = max(used.values(), key=weight)
    enclosing = main.parent if main.parent and main.parent.element not in ("", "html", "body") else None
    inside = {id(main.parent): True, id(None): False}
    for k, path in used.items():  # headings and short items inside the article's own element stand with its paragraphs
        passed, around = [], path.parent
        while id(around) not in inside:
            passed.append(id(around))
            around = around.parent
        inside |= dict.fromkeys(passed, inside[id(around)])
        if inside[id(path.parent)] and (enclosing or path.element in HEADINGS):
            plain = path.own[1] / max(1, path.own[1] + path.own[2])
            scores[k] = max(scores[k], plain * scores[id(main)] / 2)
    least = share * scores[id(main)]
    return "\n\n".join(text for path, text in blocks if scores[id(path)] >= least)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page's whole `html`: `page_id`, `url`, `text`, `n_chars`.

    Character references are decoded and white space inside a block is one space.
    A missing or empty page, or one without article text, has an empty text. Repeated
    rows are extracted each for itself; other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
