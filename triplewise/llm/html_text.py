"""Main text of web pages by block rules in two passes.

A page is split into blocks at its block-level tags.  The first pass decides blocks
by link density, length and stop-word density, and drops those within parts that
are named as page furniture.  Short blocks, and those of links within an article, stay
open; in the second pass each takes the label of the nearest decided block of its section.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from triplewise.llm.text import per_text
from triplewise.session import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it its not of on or she that the their they this to was
    were which with you aber als auch auf aus bei das dem den der des die ein eine einem einen einer es für ist mit
    nicht sich sie sind und von war wie zu zum zur au aux avec ce dans de du elle en est et il la le les mais ne nous
    ou par pas pour qui que sa se ses son sur un une vous al como con del el ella las lo los más no para pero por su
    sus una unos y""".split()
)
#: Comments, declarations and tags; a quote opens a value only right after an equals sign.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""", re.S)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
RAW_TAGS = frozenset("script style title textarea noscript template iframe svg math object select canvas audio video".split())
SECTION_TAGS = frozenset(("article", "main"))
#: Elements, and words in class, id or role, that mark page furniture and reader comments.
FURNITURE_TAGS = frozenset(("nav", "aside", "footer", "form", "menu", "dialog", "button"))
FURNITURE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that may follow a furniture word in a name, as in "comment-list"; "share-price-table" names no furniture.
HOLDER_WORDS = frozenset(
    """area bar block body bottom box button buttons container content form icons inner item items left link links list
    overlay panel posts right section slot top unit wrap wrapper""".split()
)
CONTAINERS = BLOCK_TAGS | FURNITURE_TAGS
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Element:
    """An open element; ``words`` are the furniture words of its names, ``furniture`` whether it was marked otherwise."""

    tag: str
    section: int
    furniture: bool
    words: frozenset[str]
    parent: Element | None
    size: int = 0


@dataclass
class Block:
    text: str
    section: int
    furniture: bool
    linked: int
    part: int = 0
    keep: bool | None = None


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, white space made single blanks."""
    found: list[Block] = []
    stack: list[Element] = []
    elements: list[Element] = []
    holders: list[Element | None] = []  # of each block
    main_parts: set[str] = set()
    open_tags: Counter[str] = Counter()
    words: list[tuple[str, bool]] = []
    links = sections = at = 0

    def close() -> None:
        text = " ".join(unescape("".join(w for w, _ in words)).split())
        if text:
            linked = len(" ".join("".join(w for w, link in words if link).split()))
            found.append(Block(text, stack[-1].section if stack else 0, False, linked))
            holders.append(stack[-1] if stack else None)
        words.clear()

    def leave() -> str:
        tag = stack.pop().tag
        open_tags[tag] -= 1
        return tag

    while at < len(html):
        tag = MARKUP.search(html, at)
        if tag is None:
            words.append((html[at:], links > 0))
            break
        words.append((html[at : tag.start()], links > 0))
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW_TAGS and not tag[1]:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "br":
            words.append((" ", False))
        elif name == "a":
            links = 0 if tag[1] else 1
        elif name in CONTAINERS:
            close()
            links = 0
        if name not in CONTAINERS or name in EMPTY_TAGS:
            continue
        if name == "p":  # a paragraph ends where the next block begins, so only marked ones are kept open
            while stack and stack[-1].tag == "p":
                leave()
            if tag[1] or not (is_furniture(name, tag[3], False) or furniture_words(tag[3])):
                continue
        if tag[1]:
            if open_tags[name]:
                while leave() != name:
                    pass
        else:
            section = stack[-1].section if stack else 0
            in_section = any(open_tags[t] for t in SECTION_TAGS)
            named = furniture_words(tag[3]) if name != "body" else frozenset()
            if name in SECTION_TAGS:
                sections += 1
                section = sections
                # Comments and teasers are articles too, but lie in an article or in a part named like them.
                named_alike = bool(named) and any(named & e.words for e in stack)
                if name == "main" or not named_alike and not open_tags["article"]:
                    named = frozenset()
                    if name not in main_parts and not named_alike:
                        main_parts.add(name)
                        for e in stack:
                            e.words, e.furniture = frozenset(), e.furniture and e.tag != "form"
            stack.append(Element(name, section, is_furniture(name, tag[3], in_section), named, stack[-1] if stack else None))
            open_tags[name] += 1
            elements.append(stack[-1])
    close()
    for block, holder in zip(found, holders):
        if holder:
            holder.size += len(block.text)
    for e in reversed(elements):  # parents come before their children
        if e.parent:
            e.parent.size += e.size
    whole = sum(len(b.text) for b in found)
    for e in elements:
        if e.tag == "form" and 2 * e.size > whole:  # some sites wrap the page in one form
            e.furniture = False
    for e in elements:
        e.furniture = e.furniture or bool(e.words) or e.parent is not None and e.parent.furniture
    for block, holder in zip(found, holders):
        block.furniture = holder is not None and holder.furniture
        while holder and holder.tag == "p":
            holder = holder.parent
        block.part = id(holder) if holder else 0
    return found


def is_furniture(name: str, attributes: str, in_section: bool) -> bool:
    """Whether an element's tag starts page furniture or it is hidden; a header within an article belongs to it."""
    if name in FURNITURE_TAGS or name == "header" and not in_section:
        return True
    return name not in ("html", "body") and bool(HIDDEN.search(attributes))


def furniture_words(attributes: str) -> frozenset[str]:
    """The furniture words that an element's classes, id or role end in, without a plural s."""
    if not attributes.strip():
        return frozenset()
    found = set()
    for name in " ".join("".join(m.groups("")) for m in NAMES.finditer(attributes)).lower().split():
        words = [w for w in re.split(r"[^a-z0-9]+", name) if w.isalpha()]
        while len(words) > 1 and words[-1] in HOLDER_WORDS:
            words.pop()
        found.update(words[-1:])
    return frozenset(w.removesuffix("s") for w in found & FURNITURE_WORDS)


def main_text(html: str, short: int = 70, stop_density: float = 0.1, link_density: float = 0.4) -> str:
    """The text of the blocks that both passes keep, one block a line.

    An open block takes the nearest decided label of its own section, the following
    block's on a tie; a section with none decided counts as text only if it is an
    article or main part.  Where no long block has the stop words of a known language,
    long blocks with few links are text.  A page of short blocks only gives those of its largest part.
    """
    page = blocks(html)
    is_links = lambda block: block.linked > link_density * len(block.text)
    for block in page:
        if block.furniture or is_links(block):
            block.keep = None if block.section and not block.furniture else False
        elif len(block.text) >= short:
            words = [w.strip(".,;:!?()[]\"'#%$&*|").lower() for w in block.text.split()]
            if sum(w in STOP_WORDS for w in words) >= stop_density * len(words):
                block.keep = True
    if not any(block.keep for block in page):
        for block in page:
            if block.keep is None and len(block.text) >= short and not is_links(block):
                block.keep = True
    sections: dict[int, list[int]] = {}
    for i, block in enumerate(page):
        sections.setdefault(block.section, []).append(i)
    labels = [block.keep for block in page]
    for section, own in sections.items():
        near, k = [i for i in own if page[i].keep is not None and not page[i].furniture], 0
        for i in own:
            if page[i].keep is not None:
                continue
            while k + 1 < len(near) and near[k + 1] - i <= i - near[k]:
                k += 1
            labels[i] = page[near[k]].keep if near else section > 0
    if not any(labels):
        sizes: Counter[int] = Counter()
        for block in page:
            if block.part and not block.furniture and not is_links(block):
                sizes[block.part] += len(block.text)
        largest, size = sizes.most_common(1)[0] if sizes else (0, 0)
        if size >= short:
            labels = [b.part == largest and not b.furniture and not is_links(b) for b in page]
    return "\n".join(b.text for b, keep in zip(page, labels) if keep)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the column ``main_text``: the page's article text, empty if there is none or the html is null."""

    def start():
        return lambda value: main_text(value or "")

    return pages.withColumn("main_text", per_text(F.col(html), StringType(), start))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
