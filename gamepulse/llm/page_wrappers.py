"""Main text of web pages, with the help of what the pages of each host share.

Pages of one host come from a few templates. A block of text lies in a slot: the path of elements around
it, with their classes and ids. Text that most pages with a slot have in common there belongs to the
template, not to any article; so do notices that only some pages have. Copies of a page count once.

Slots are counted over whole pages by aggregations that start before the shuffle, so no host's pages are
ever gathered. A page's text is then read from its content element: what lies in menus, headers, footers,
sidebars, notices, adverts, forms, comments and template text is left out.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.common import unused_name, written

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"<>]*"|'[^'<>]*')*)>|<[/!?][^>]*>|([^<]+|<)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: An opening tag that ends an open element of the same kind.
SINGLE = set("p li dt dd tr td th option".split())
CONTENT = {"article", "main"}
LEFT_OUT = set("nav footer aside form button dialog menu".split())
#: Words that mark an element as no part of the article, where its class, id or role says nothing else.
LEFT_OUT_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer gdpr header masthead menu nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted related replies respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Words that say where such an element is or what it looks like, but not what it is.
PLACE_NAMES = set(
    "area bar block bottom box buttons container content form global inner item left links list main outer page panel "
    "posts primary right row secondary section signup site slot top unit wrap wrapper".split())
#: Pages that must differ before the text they share counts as part of the template.
DIFFERENT_PAGES = 3


def _names(attributes: str) -> set[str]:
    """An element's classes, id and role."""
    return {name for found in NAMES.findall(attributes) for name in found.lower().strip("\"'").split()}


def _left_out(tag: str, names: set[str], in_content: bool) -> bool:
    """Whether an element is no part of the article: ``site-header`` is none, ``entry-header`` and ``market-share`` are."""
    if tag in LEFT_OUT or tag == "header" and not in_content:
        return True
    if tag in ("html", "body", *CONTENT) or tag == "header" and names <= {"header"}:
        return False
    words = [set(re.findall("[a-z]+", name)) for name in names]
    return any(own & LEFT_OUT_NAMES and own <= LEFT_OUT_NAMES | PLACE_NAMES for own in words)


def _hash(*parts: int | str) -> int:
    joined = "\0".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(joined, digest_size=8).digest(), "little", signed=True)


def blocks(page: str) -> list[tuple[int, bool, str]]:
    """The page's blocks of text that may belong to an article: slot, whether in content, and text."""
    found: list[tuple[int, bool, str]] = []
    stack: list[tuple[str, bool, int]] = []  # open elements, whether they are left out, and their slots
    text: list[str] = []
    content = out = 0

    def end_block() -> None:
        joined = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if joined and not out:
            found.append((stack[-1][2] if stack else 0, content > 0, joined))

    def close(place: int) -> None:
        nonlocal content, out
        for tag, left, _ in stack[place:]:
            content -= tag in CONTENT
            out -= left
        del stack[place:]

    for match in TOKENS.finditer(page):
        closing, tag, attributes, words = match.group(2, 3, 4, 5)
        if words is not None:
            text.append(words)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            if closing or not _left_out(tag, _names(attributes), content > 0):
                continue
        end_block()
        if closing:
            place = next((at for at in range(len(stack) - 1, -1, -1) if stack[at][0] == tag), None)
            if place is not None:
                close(place)
        elif tag not in VOID:
            if tag in SINGLE and stack and stack[-1][0] == tag:
                close(len(stack) - 1)
            names = _names(attributes)
            left = _left_out(tag, names, content > 0)
            stack.append((tag, left, _hash(stack[-1][2] if stack else 0, tag, *sorted(names))))
            content += tag in CONTENT
            out += left
    end_block()
    return found


def _count_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its host, a hash of its text, and the slots with the texts in them."""
    kinds = pa.list_(pa.struct([("slot", pa.int64()), ("text", pa.int64())]))
    for batch in batches:
        pages, found = [], []
        for page in batch.column(1).to_pylist():
            own = blocks(page)
            pages.append(_hash(*(text for _, _, text in own)))
            # A text of 0 stands for the slot itself.
            pairs = {(slot, text) for slot, _, words in own for text in (0, _hash(slot, words))}
            found.append([{"slot": slot, "text": text} for slot, text in pairs])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pages, pa.int64()), pa.array(found, kinds)],
                                         ["host", "page", "found"])


def template_texts(pages: DataFrame) -> DataFrame:
    """(host, fixed): hashes of the texts, with their slots, that belong to each host's templates.

    ``pages`` has a host and the page in that order. A text is fixed if it is in a slot on at least
    DIFFERENT_PAGES pages with different texts, and on more than half of those that have the slot.
    """
    counts = written(pages.mapInArrow(_count_pages, "host string, page bigint, found array<struct<slot:bigint,text:bigint>>")
                     .dropDuplicates(["host", "page"]).select("host", F.inline("found"))
                     .groupBy("host", "slot", "text").agg(F.count("*").alias("n"))
                     .filter(F.col("n") >= DIFFERENT_PAGES), "slots")
    slots = counts.filter("text = 0").select("host", "slot", F.col("n").alias("pages"))
    return (counts.filter("text != 0").join(slots, ["host", "slot"]).filter("2 * n > pages")
            .groupBy("host").agg(F.collect_list("text").alias("fixed")))


def main_text(page: str, template: set[int]) -> str:
    """The article's blocks, one per line.

    Where most of an article is on other pages too, those are versions of it, and it is kept whole.
    """
    found = blocks(page)
    own = [block for block in found if _hash(block[0], block[2]) not in template] if template else found
    article = [block for block in found if block[1]]
    if article:
        own = [block for block in own if block[1]]
        if 2 * sum(len(text) for _, _, text in own) < sum(len(text) for _, _, text in article):
            own = article
    return "\n".join(text for _, _, text in own)


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; empty for missing pages and pages without any.

    Pages without an address are one host. Repeated rows get equal texts. An empty table gives an empty
    result. If there is a column ``text`` already, the new one gets an underscore in front.
    """
    host_name, text = unused_name(pages, "_host"), unused_name(pages, "text")
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    hosted = pages.withColumn(host_name, host)
    fixed = written(template_texts(hosted.select(F.col(host_name), F.coalesce(F.col(html), F.lit(""))))
                    .select(F.struct("host", "fixed").alias(unused_name(pages, "_template"))), "templates")
    template = fixed.columns[0]

    def read(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", set(known or ())) for page, known in zip(
            htmls.to_pylist(), texts.to_pylist(), strict=True)], pa.string())

    return (hosted.join(fixed, hosted[host_name] == fixed[template]["host"], "left")
            .withColumn(text, F.arrow_udf(read, "string")(F.col(html), F.col(template)["fixed"]))
            .drop(host_name, template))
