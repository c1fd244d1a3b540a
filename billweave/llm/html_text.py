"""Extracts the main text of web pages by scoring their element trees.

Every paragraph earns points for its length and its commas and passes them to
its ancestors: all of them to its parent, half to the next one up, less further
up. An element's score is then discounted by its link density, the share of its
text inside links. The best element leads to the main container: the article
around it, or the widest element around it that holds headings or paragraphs of
its own. So short sections aren't lost beside a long one. Siblings that score well
beside the container, and headings before it, are kept with it.

Parts that are never main text are left out before scoring: scripts, styles,
navigation, forms, page headers and footers, asides, hidden elements and
elements whose class, id or role names a menu, sidebar, advert, notice or reader
comments. But a form or an element with such a name stays if it wraps the main text,
and only the parts inside it are left out. Pages may be cut off or leave elements unclosed.

Defined results for odd rows: a null, empty or text-free page has an empty text;
repeated rows are extracted each on their own; other columns are not looked at.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end an open paragraph, and elements that end an open one of their own kind.
SELF_ENDING = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
NEVER_TEXT = frozenset("head nav footer aside form button select dialog menu object canvas audio video".split())
SIDE_WORDS = (
    r"(?:ads?|adsbygoogle|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo|banner|sidebar|side-bar|rail|menu|nav|navbar|"
    r"navigation|breadcrumbs?|pagination|pager|comments?|commentlist|disqus|reply|replies|respond|cookies?|cookiebar|consent|gdpr|"
    r"notice|notification|alert|newsletter|subscribe|subscription|signup|login|popup|modal|overlay|share|sharing|social|related|"
    r"recommended|footer|masthead|site-header|page-header|topbar|toolbar|search|widget|skip-link|complementary|contentinfo)"
)
SIDE_NAMES = re.compile(rf"(?:^|[\s_-]){SIDE_WORDS}(?=$|[\s_-])", re.I)
SIDE_NAME = re.compile(SIDE_WORDS, re.I)
# Names that say what a wrapper has or lacks, not what it is.
LAYOUT_NAMES = re.compile(
    r"(?<!\S)(?:(?:has|with|no|without)[_-]\S+|elementor-widget(?:-(?:container|wrap|text-editor|heading|theme-post-\S+))?(?!\S))", re.I
)
# Names of parts that can hold more text than the article beside them.
BESIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|reply|replies|respond|related|recommended)(?=$|[\s_-])", re.I)
NEW_WORD = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story|body-text)(?=$|[\s_-])", re.I)
# Blocks that pass their points to the element around them.
PARAGRAPHS = HEADINGS | frozenset("p pre td li blockquote".split())
PROSE = HEADINGS | frozenset("p ul ol table pre blockquote".split())
SIDE_SCORE, SIDE_SHARE, MOST_LINKED = 10.0, 0.2, 0.25


class Element:
    __slots__ = ("tag", "parent", "inside", "side", "wraps", "beside", "bonus", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, side: bool = False, bonus: float = 0.0):
        self.tag, self.parent, self.side, self.bonus = tag, parent, side, bonus
        self.wraps = self.beside = False  # left out by name only, so it may wrap the main text; named like a part beside it
        self.inside: list[Element | str] = []
        self.points, self.chars, self.link_chars = 0.0, 0, 0


def start_element(tag: str, attributes: str, parent: Element) -> Element:
    named = beside = False
    side, bonus = tag in NEVER_TEXT and tag != "form", 25.0 if tag in ("article", "main") else 0.0
    if tag == "header" and not within(parent, ("article", "main")):
        side = True
    if attributes.strip(" /"):
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id", "role") and tag not in ("html", "body", "main"):
                value = LAYOUT_NAMES.sub("", NEW_WORD.sub("-", value))
                if tag == "article":
                    side = side or any(SIDE_NAME.fullmatch(word) for word in value.split())
                elif SIDE_NAMES.search(value) or "header" in value.lower().split() and not within(parent, ("article", "main")):
                    named, beside = True, beside or bool(BESIDE_NAMES.search(value))
                elif MAIN_NAMES.search(value):
                    bonus = 10.0
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                side = True
            elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                side = True
    wraps = not side and (named or tag == "form")
    element = Element(tag, parent, side or wraps, bonus)
    element.wraps, element.beside = wraps, beside
    return element


def within(element: Element | None, tags: tuple[str, ...]) -> bool:
    while element is not None:
        if element.tag in tags:
            return True
        element = element.parent
    return False


def close(element: Element, tag: str, barriers: tuple[str, ...] = ()) -> Element:
    """The parent of the nearest open `tag`, or the element itself if none is open."""
    at: Element | None = element
    while at is not None and at.parent is not None and at.tag not in barriers:
        if at.tag == tag:
            return at.parent
        at = at.parent
    return element


def parse(page: str) -> Element:
    """The element tree of a page; text stays as written."""
    root = at = Element("", None)
    done = 0
    for token in TOKEN.finditer(page):
        if token.start() > done:
            at.inside.append(page[done : token.start()])
        done = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if token[2]:
            at = close(at, tag, ("td", "th", "table") if tag in INLINE or tag == "p" else ())
            continue
        if tag not in INLINE:
            if within(at, ("p",)):
                at = close(at, "p", ("td", "th", "table"))
            if tag in SELF_ENDING:
                at = close(at, tag, SELF_ENDING[tag])
        element = start_element(tag, token[4], at)
        at.inside.append(element)
        if tag not in VOID and not token[4].rstrip().endswith("/"):
            at = element
    if done < len(page):
        at.inside.append(re.sub(r"<[^<>]*\Z", "", page[done:]))
    return root


def keep_wrappers(root: Element) -> None:
    """Let elements be scored that were left out by their name or as a form but wrap the main text.

    Such an element holds `main`, or most of the page's text outside links while no article stands elsewhere.
    """
    # Each element with its place in the list of the one around it, whether a part around it is left out, and the articles around it.
    found: list[tuple[Element, int, bool, int]] = []
    steps, articles = [(root, -1, False, 0)], 0
    while steps:
        element, above, out, around = steps.pop()
        out = out or element.side
        if element.tag in ("article", "main") and not out:
            articles, around = articles + 1, around + 1
        found.append((element, above, out, around))
        steps += [(x, len(found) - 1, out, around) for x in element.inside if isinstance(x, Element)]
    if not any(element.wraps for element, *_ in found):
        return
    held = [[0, 0, 0] for _ in found]  # characters, h1 and main elements
    for i in range(len(found) - 1, -1, -1):
        element, above, _, _ = found[i]
        held[i][0] += sum(len(x.strip()) for x in element.inside if isinstance(x, str))
        held[i][1] += element.tag == "h1"
        held[i][2] += element.tag == "main"
        if above >= 0 and element.tag != "a" and (not element.side or element.wraps and (not element.beside or any(held[i][1:]))):
            held[above] = [a + b for a, b in zip(held[above], held[i])]
    for (element, _, _, around), (chars, titles, mains) in zip(found, held):
        most = 2 * chars > held[0][0]
        if element.wraps and (mains or most and (titles or not element.beside and articles == around)):
            element.side = False


def blocks_of(element: Element) -> Iterator[tuple[Element, str, int]]:
    """Blocks of text below an element in page order: the holding element, the text, characters in links."""
    parts: list[str] = []
    linked = 0
    # Each step is an element to open, the end of one, or a text; a deep page can't exhaust Python's stack.
    steps: list[tuple[str, Element | str, Element, bool]] = [("open", element, element, False)]

    def block(holder: Element) -> Iterator[tuple[Element, str, int]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield holder, text, min(linked, len(text))
        parts.clear()
        linked = 0

    while steps:
        kind, what, holder, in_link = steps.pop()
        if kind == "text":
            parts.append(what)
            linked += len(what) if in_link else 0
        elif kind == "end":
            yield from block(holder)
        elif not what.side:
            if what.tag == "br":
                parts.append(" ")
                continue
            inline = what.tag in INLINE
            if not inline:
                yield from block(holder)
                steps.append(("end", what, what, False))
                holder = what
            in_link = in_link or what.tag == "a"
            for x in reversed(what.inside):
                steps.append(("text" if isinstance(x, str) else "open", x, holder, in_link))


def pass_points(blocks: list[tuple[Element, str, int]]) -> list[Element]:
    """Give every element the points, text length and link length of the blocks below it; returns those elements."""
    scored: dict[int, Element] = {}
    for holder, text, linked in blocks:
        if holder.tag in HEADINGS or len(text) < 25:
            points = 0.1
        else:
            points = 1 + text.count(",") + min(len(text) / 100, 3.0)
        above: Element | None = holder
        while above is not None:
            above.chars += len(text)
            above.link_chars += linked
            above = above.parent
        at, level = holder.parent if holder.tag in PARAGRAPHS and holder.parent else holder, 0
        while at is not None:
            at.points += points / (1 if level == 0 else 2 if level == 1 else 3 * level)
            scored[id(at)] = at
            at, level = at.parent, level + 1
    return list(scored.values())


def link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def score(element: Element) -> float:
    return (element.points + (element.bonus if element.points else 0.0)) * (1 - link_density(element))


def holds_page_parts(element: Element) -> bool:
    """Whether an element wraps a whole page: navigation, a page header or a footer stands right in it."""
    return any(isinstance(x, Element) and x.side and x.tag in ("nav", "header", "footer") for x in element.inside)


def container(best: Element) -> Element:
    """The element that holds the whole text of which `best` is the best part."""
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        if same := [x for x in around if x.tag == tag]:
            return same[-1]
    widest = best
    for element in around[1:]:
        rest, linked = element.chars - widest.chars, element.link_chars - widest.link_chars
        if element.tag in ("", "html", "body") or linked > MOST_LINKED * rest or holds_page_parts(element) and not element.bonus:
            break
        if element.bonus or any(isinstance(x, Element) and x.tag in PROSE and x.chars for x in element.inside):
            widest = element
    return widest


def kept_siblings(main: Element) -> list[Element]:
    """Siblings of the main container that belong to the text: good scores, long paragraphs, and headings before it."""
    beside = [x for x in main.parent.inside if isinstance(x, Element)] if main.parent is not None else []
    at = next((i for i, x in enumerate(beside) if x is main), 0)
    least = max(SIDE_SCORE, score(main) * SIDE_SHARE)
    return [
        x
        for i, x in enumerate(beside)
        if score(x) >= least
        or x.tag == "p" and x.chars > 80 and link_density(x) < MOST_LINKED
        or (x.tag == "h1" and i < at or x.tag in HEADINGS and i == at - 1) and link_density(x) < 0.5
    ]


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in page order, separated by an empty line."""
    root = parse(page or "")
    keep_wrappers(root)
    blocks = list(blocks_of(root))
    if not blocks:
        return ""
    main = container(max(pass_points(blocks), key=score))
    kept = {id(x) for x in (main, *kept_siblings(main))}

    def is_kept(element: Element | None) -> bool:
        while element is not None:
            if id(element) in kept:
                return True
            element = element.parent
        return False

    return "\n\n".join(text for holder, text, _ in blocks if is_kept(holder))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, text and n_chars, its code points."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.record_batch(
                {
                    "page_id": batch.column("page_id"),
                    "url": batch.column("url"),
                    "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                }
            )

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
