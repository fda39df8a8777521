"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  Page furniture (menus,
footers, adverts, forms, comments and the like) is recognised by its element.
In the first pass the other blocks are judged by length, stop-word density and
link density; in the second, short blocks that say too little by themselves
take the label of the nearest decided blocks around them.  Where the page marks
its article, only blocks inside it can be main text, and there the doubtful
ones are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_batches, named, texts

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which with you "
    "als auf aus bei das dass dem den der des die ein eine einer es für hat ich im ist mit nicht sich sie sind und von war wie zu zum "
    "au aux avec ce dans de du elle en est et il la le les mais ne ou par pas pour qui que sa se son sur un une "
    "al como con del el es esta fue las lo los más no o para pero por su sus una y".split()
)

# Elements that hold no main text, and those that break it into blocks.
_FURNITURE = frozenset("aside button datalist dialog footer form head iframe input menu nav noscript object select svg template textarea".split())
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe li main menu nav object ol option p pre search section select summary table tbody td template textarea tfoot th thead title tr ul".split()
)
_HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of their kind or of the given kinds closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Words in a class, id or role that mark page furniture: anywhere, and those that
# do so outside the article only.  A name counts if it has no words but these and
# the ones for places and boxes, so "related-work" is no mark.
_CLEAR = frozenset(
    "ad ads advert adverts advertisement advertisements advertising breadcrumb breadcrumbs comment comments disqus footer menu nav navbar navigation newsletter pagination promo promotion replies share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
_MARKS = _CLEAR | frozenset("banner consent contentinfo cookie cookies header modal notice notices popup related search widget".split())
_PLACES = frozenset("area bar block bottom box buttons container content form global inner item items left links list main outer page primary right secondary section site top wrap wrapper".split())
_WORD = re.compile(r"[a-z]+")
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# A slash that closes the tag, not one that ends an unquoted value.
_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)>?|[^<]+|<""",
    re.I | re.S,
)


@dataclass
class Block:
    """A stretch of text without a block-level tag inside."""

    furniture: bool
    article: bool
    tag: str = ""
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _is_furniture(tag: str, more: str, article: bool) -> bool:
    if tag in _FURNITURE or tag == "header" and not article:
        return True
    if not more or tag in ("html", "body", "article", "main"):
        return False
    marks = _CLEAR if article else _MARKS
    names = (_WORD.findall(name.lower()) for m in _NAMED.finditer(more) for name in "".join(m.groups("")).split())
    return bool(_HIDDEN.search(more)) or any(not marks.isdisjoint(words) and all(w in marks or w in _PLACES for w in words) for words in names)


def blocks(html: str) -> list[Block]:
    """The page's blocks in order, empty ones left out."""
    found: list[Block] = []
    # Open elements: name, whether it or an outer one is furniture, in the article, a link.
    inside: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
    now = Block(False, False)
    for m in _TOKEN.finditer(html):
        tag = m["tag"]
        if tag is None:
            text = m[0]
            if m["raw"] is None and (text[0] != "<" or text == "<"):
                text = unescape(text)
                now.parts.append(text)
                if inside[-1][3]:
                    now.linked += len("".join(text.split()))
            continue
        tag = tag.lower()
        if tag == "br":
            now.parts.append(" ")
            continue
        if m["end"]:
            at = next((i for i in range(len(inside) - 1, 0, -1) if inside[i][0] == tag), 0)
            if at:
                del inside[at:]
        elif tag not in _VOID:
            closed = _CLOSES.get(tag, ()) if tag in _CLOSES else {"p"} if tag in _BLOCKS else ()
            while inside[-1][0] in closed or (tag in _BLOCKS and inside[-1][0] == "p"):
                inside.pop()
            _, furniture, article, link = inside[-1]
            article |= tag in ("article", "main")
            if tag in _BLOCKS or not _CLOSED.search(m["more"]):
                inside.append((tag, furniture or _is_furniture(tag, m["more"], article), article, link or tag == "a"))
        if tag in _BLOCKS:
            found.append(now)
            now = Block(*inside[-1][1:3], inside[-1][0])
        elif inside[-1][1] != now.furniture:  # an inline element may be furniture too
            found.append(now)
            now = Block(*inside[-1][1:3], inside[-1][0])
    return [b for b in [*found, now] if b.text()]


def _judged(block: Block, text: str) -> bool | None:
    """First pass: main text, furniture, or None for a block that is too short
    or too plain to tell."""
    if block.furniture:
        return False
    links = block.linked / max(1, len("".join(text.split())))
    if links > 0.5:
        # A linked headline is no menu, nor is a paragraph of an article.
        return None if block.tag in _HEADLINES or block.article and (links < 1 or block.tag == "p") else False
    words = [w.strip(".,;:!?()\"'").lower() for w in text.split()]
    stop = sum(w in STOP_WORDS for w in words) / len(words)
    if len(text) >= 70 and stop >= 0.2 and links < 0.2:
        return True
    # Without links it may be text in another language.
    return None if len(text) < 70 or stop >= 0.1 or links == 0 or block.article else False


def main_text(html: str) -> str:
    """The page's main text: one line for each block."""
    found = [(b, b.text()) for b in blocks(html)]
    marked = any(b.article and not b.furniture for b, _ in found)
    found = [(b, t) for b, t in found if not b.furniture and (b.article or not marked)]
    first = [_judged(b, t) for b, t in found]
    # Nearest decided label on either side; the page's edges say nothing.
    before, after, label = [], [], None
    for x in first:
        label = x if x is not None else label
        before.append(label)
    label = None
    for x in reversed(first):
        label = x if x is not None else label
        after.append(label)
    # Where nothing is surely main text, what may be counts.
    doubt = marked or True not in first
    kept = [x if x is not None else doubt or bool(p) or bool(n) for x, p, n in zip(first, before, reversed(after))]
    return "\n".join(t for (_, t), k in zip(found, kept) if k)


def extract_main_text(pages: DataFrame, *, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, the main text
    of each page: its blocks joined by line feeds, white space inside a block
    turned into single spaces.

    A null or empty page, and one without main text, gives an empty text.  An
    existing column ``text`` is replaced; others come back as they are.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    source = pages.select(*map(named, kept), F.col(html).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(t.decode("utf-8", "replace")) for t in texts(batch, len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())], names=[*kept, text])

    return map_batches(source, run, source.schema)
