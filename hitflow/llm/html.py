"""Main text of web pages by two passes over their text blocks.

The first pass decides the clear blocks: those in parts of a page that are furniture by their markup, those
made of links, and longer ones by how many of their words are stop words, or in languages without a list of
these, by not being made of links.  The second pass gives the short blocks left over the verdict of the nearest
decided block in the same part of the page; if that keeps nothing, they are the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Common words of the languages that pages are written in.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it its not of on or that the they this to was were which will with you
    au aux avec ce dans de des du elle en est et il la le les leur mais ne ou par pas pour que qui se son sur un une
    al como con del el es las lo los no para pero por se su sus una y
    als am auch auf aus bei das dem den der die ein eine er ich im ist mit nicht sich sie sind und von war werden zu zum""".split()
)
#: A block with more of its characters in links is a menu; one with this many words is long enough to be judged
#: by its stop words, of which running text has at least this share.
MAX_LINKS, LONG_WORDS, MIN_STOP_WORDS = 0.6, 12, 0.05

HIDDEN = frozenset("head title script style template noscript iframe object svg math canvas select datalist textarea button".split())
FURNITURE = frozenset("nav footer aside form menu dialog header".split())
MAIN = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output progress q
    ruby rp rt s samp small span strike strong sub sup time tt u var wbr""".split()
)
#: Elements whose end tag may be missing, and the elements that end them when they begin.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words that class names, ids and roles of furniture are made of.  The whole name must be made of them, with words for
#: its place in front and for its form behind: "site-footer" is furniture, "has-sidebar" and "entry-header" are not.
_FURNITURE_WORD = (
    r"(?:ads?|adverts?|advertisements?|advertising|banner|promo(?:tion)?|sponsor(?:ed)?|nav|navbar|navigation|menu|breadcrumbs?"
    r"|sidebar|side-bar|footer|header|masthead|comments?|commentlist|disqus|respond|replies|reviews?|cookies?|consent|notice|notices|popup|modal"
    r"|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|widget|pagination|pager|search"
    r"|contentinfo|complementary|alert|dialog)"
)
FURNITURE_NAME = re.compile(
    rf"(?:(?:site|global|main|primary|secondary|top|bottom|left|right)[_-]+)*{_FURNITURE_WORD}"
    rf"(?:[_-]+(?:{_FURNITURE_WORD}|area|bar|box|buttons?|container|form|inner|items?|links?|list|posts|section|wrap|wrapper|\d+))*",
    re.I,
)
#: Letters of scripts other than Latin, and those of scripts without spaces, of which about two make a word.
_OTHER_SCRIPT = re.compile("[\u0370-\u1dff\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_WHITE = re.compile(r"\s+")
#: A tag that the end of the page breaks off; it is no text.
_BROKEN_TAG = re.compile(r"</?[a-zA-Z][^<>]*\Z")


@dataclass
class Block:
    """A run of text between block borders; `part` numbers the part of the page that it stands in."""

    part: int
    furniture: bool
    main: bool
    text: list[str] = field(default_factory=list)
    linked: int = 0


class _Blocks(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []  # name, furniture, main, part
        self.hidden, self.links, self.parts = 0, 0, 0
        self.blocks: list[Block] = []
        self.border = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.border = True
            self.links = 0
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        while self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self._close()
        if tag in INLINE:
            self.links += tag == "a"
            return
        _, furniture, main, part = self.open[-1] if self.open else ("", False, False, 0)
        given = dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role")).split()
        hidden = "hidden" in given or (given.get("aria-hidden") or "").lower() == "true"
        # An article's own header holds its title.
        content = tag in MAIN or tag in ("html", "body") or tag == "header" and main
        own = hidden or not content and (tag in FURNITURE or any(map(FURNITURE_NAME.fullmatch, names)))
        if tag in MAIN and not own and not furniture:
            main = True
        if own or tag in MAIN:
            self.parts += 1
            part = self.parts
        self.open.append((tag, furniture or own, main, part))
        self.hidden += tag in HIDDEN

    def _close(self) -> None:
        self.hidden -= self.open.pop()[0] in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.border, self.links = True, 0
        if any(name == tag for name, *_ in self.open):
            while self.open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        _, furniture, main, part = self.open[-1] if self.open else ("", False, False, 0)
        if self.border:
            if not data.strip():
                return
            self.blocks.append(Block(part, furniture, main))
            self.border = False
        self.blocks[-1].text.append(data)
        if self.links:
            self.blocks[-1].linked += len(_WHITE.sub("", data))


def _common(text: str) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _verdict(block: Block, text: str, listed: bool) -> bool | None:
    """True for running text, False for furniture, None for what the block alone does not show.

    `listed` tells whether the page is in a language whose stop words are listed.
    """
    if block.furniture:
        return False
    ink = len(_WHITE.sub("", text))
    if block.linked > MAX_LINKS * ink and not block.main:
        return False
    common, words = _common(text)
    if words + len(_UNSPACED.findall(text)) // 2 < LONG_WORDS:
        return None
    if not listed or 2 * len(_OTHER_SCRIPT.findall(text)) > ink:
        return True
    return True if common >= MIN_STOP_WORDS * words else None


def main_text(html: str) -> str:
    """The text of a page's article, one line for each block.

    If the page marks an article or main part, only blocks in it are taken, and undecided ones with no
    decided neighbour there belong to it.  If no block outside furniture is kept, the undecided ones are.
    """
    parser = _Blocks()
    parser.feed(_BROKEN_TAG.sub("", html))
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := _WHITE.sub(" ", "".join(b.text)).strip())]
    marked = any(b.main and not b.furniture for b, _ in blocks)
    counts = [_common(text) for b, text in blocks if not b.furniture]
    listed = sum(c for c, _ in counts) >= MIN_STOP_WORDS * sum(n for _, n in counts)
    verdicts = [False if marked and not b.main else _verdict(b, text, listed) for b, text in blocks]
    decided = [i for i, v in enumerate(verdicts) if v is not None]
    kept = []
    for i, (block, text) in enumerate(blocks):
        verdict = verdicts[i]
        if verdict is None:
            near = [j for j in decided if blocks[j][0].part == block.part]
            verdict = verdicts[min(near, key=lambda j: (abs(j - i), j))] if near else block.main
        if verdict:
            kept.append(text)
    return "\n".join(kept or [text for (_, text), verdict in zip(blocks, verdicts) if verdict is None])


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages' other columns, `text` and `n_chars`, its number of code points.

    A null or empty page, or one without an article, has an empty text.  Every row is read on its own.
    """
    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*others, "text", "n_chars"]
            )

    rows = pages.select(html, *others)
    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(extract, f"{kinds}text string, n_chars long")


def run_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of the `pages` table."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
