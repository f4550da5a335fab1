"""Main text of web pages by inferred wrappers.

Pages of a host come from few templates. A page is read as a stream of block tags and text
slots, and repeated neighbours are folded into one repeated group. The streams of a host
are aligned one after the other: what both have stays, what only one has becomes an
optional group. The result is the host's wrapper, a regular expression without unions.

The texts that the pages have in each slot of the wrapper are then compared. What most pages
with the slot share belongs to the template, such as menus and notices; the rest is variable.
The main text is the variable text outside of marked parts such as ``<nav>``. If a page marks
its article, only text inside counts, and paragraphs, headings, lists and tables stay there
even if most pages have them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b"
                   r"[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*>|[^<]+|<",
                   re.DOTALL | re.IGNORECASE)
#: Tags that do not end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
             "strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
#: Parts of a page that are not its article, by tag and by words of class, id and role.
ASIDE_TAGS = set("nav header footer aside form button dialog menu head".split())
ASIDE_WORDS = re.compile(r"(?<![a-z])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|gdpr|header|menu|modal|"
                         r"nav|navbar|navigation|newsletter|notice|popup|promo\w*|related(?!.?work)|replies|search|share|sharing|sidebar|social|sponsor\w*|"
                         r"subscribe|toolbar|widget)(?![a-z])")
ARTICLE = re.compile(r"^(article|main)\b|\b(role-main|articlebody)\b")
#: What an author writes in an article; other tags there may hold text of the template.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Parts that a form holds only if it is put around the whole page.
FRAMED = set("h1 header footer nav main article".split())
PROSE = set("h1 h2 h3 h4 h5 h6 p blockquote pre li dt dd td th caption figcaption".split())
SLOT = "#"
#: What a text slot holds.
ASIDE, VARIABLE, HEADING, AUTHORED = range(4)
LONGEST_REPEAT = 12


def read(page: str) -> tuple[list[str], list[str]]:
    """The stream of a page: opened blocks such as ``div.ad``, ``/`` for closed ones and
    ``#`` for text; and the text of each slot, with references decoded and white space
    turned into single spaces."""
    stream: list[str] = []
    texts: list[str] = []
    open_tags: list[str] = []
    run: list[str] = []

    def close_text() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            stream.append(SLOT)
            texts.append(text)

    def close_to(depth: int) -> None:
        stream.extend("/" * (len(open_tags) - depth))
        del open_tags[depth:]

    for m in TOKEN.finditer(page):
        ends, tag, rest = m.group(2), (m.group(3) or "").lower(), m.group(4) or ""
        if not tag:
            if m.group()[0] != "<" or m.group() == "<":
                run.append(m.group())
        elif tag in INLINE:
            if tag == "br":
                run.append(" ")
        elif tag in EMPTY:
            close_text()
        elif ends:
            close_text()
            if tag in open_tags:
                close_to(len(open_tags) - 1 - open_tags[::-1].index(tag))
        else:
            close_text()
            if open_tags and (open_tags[-1] == "p" or open_tags[-1] == tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                close_to(len(open_tags) - 1)
            marks = re.findall(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", rest, re.IGNORECASE)
            words = [("role-" if name.lower() == "role" else "") + w for name, *values in marks for w in "".join(values).lower().split()]
            open_tags.append(tag)
            stream.append(".".join([tag, *(re.sub(r"\d+", "0", w) for w in words)]))
    close_text()
    close_to(0)
    return stream, texts


def fold(stream: list[str]) -> tuple[list[str], list[int]]:
    """The stream with repeated neighbours reduced to one, and for each item of the input
    its place in the result. Only whole elements and texts count as neighbours."""
    out: list[str] = []
    place: list[int] = []
    depths: list[int] = []  # open tags after each item of the result
    depth = 0
    for item in stream:
        depth += (item != SLOT) - 2 * (item == "/")
        out.append(item)
        depths.append(depth)
        place.append(len(out) - 1)
        if item != SLOT and item != "/":
            continue
        for length in range(1, min(LONGEST_REPEAT, len(out) // 2) + 1):
            if out[-length:] == out[-2 * length:-length] and depths[-length - 1] == depth == min(depths[-length:]):
                del out[-length:], depths[-length:]
                for i in range(len(place) - 1, -1, -1):
                    if place[i] < len(out):
                        break
                    place[i] -= length
                break
    return out, place


def ends(stream: list[str]) -> list[int]:
    """For each opened tag the place after its closing one, for other items the next place."""
    found, opened = list(range(1, len(stream) + 1)), []
    for i, item in enumerate(stream):
        if item == "/":
            found[opened.pop()] = i + 1
        elif item != SLOT:
            opened.append(i)
    return found


def match(wrapper: list[str], stream: list[str]) -> list[int]:
    """For each item of the stream its place in the wrapper, or -1. Elements are placed whole:
    an opened tag together with its closing one, and only inside the element around it."""
    places = [-1] * len(stream)
    after = ends(wrapper), ends(stream)
    todo = [(0, len(wrapper), 0, len(stream))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        if wrapper[a:a_end] == stream[b:b_end]:
            places[b:b_end] = range(a, a_end)
            continue
        sides = []
        for items, end_of, start, end in ((wrapper, after[0], a, a_end), (stream, after[1], b, b_end)):
            side = []
            while start < end:
                side.append((start, end_of[start], "\n".join(items[start:end_of[start]])))
                start = end_of[start]
            sides.append(side)
        left, right = sides
        # Equal elements first, then between them those that only begin alike.
        for kind, i, i_end, j, j_end in SequenceMatcher(None, [x[2] for x in left], [x[2] for x in right], autojunk=False).get_opcodes():
            if kind == "equal":
                places[right[j][0]:right[j_end - 1][1]] = range(left[i][0], left[i_end - 1][1])
            elif kind == "replace":
                names = [wrapper[x[0]] for x in left[i:i_end]], [stream[x[0]] for x in right[j:j_end]]
                for k, m, n in SequenceMatcher(None, *names, autojunk=False).get_matching_blocks():
                    for (a, a_end, _), (b, b_end, _) in zip(left[i + k:i + k + n], right[j + m:j + m + n], strict=True):
                        places[b], places[b_end - 1] = a, a_end - 1
                        todo.append((a + 1, a_end - 1, b + 1, b_end - 1))
    return places


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper that matches all that either matches. Elements that one side lacks are kept
    whole and in order; they are the optional groups."""
    merged: list[str] = []
    done = 0
    for item, at in zip(stream, match(wrapper, stream), strict=True):
        if at >= 0:
            merged += wrapper[done:at]
            done = at + 1
        merged.append(item)
    return merged + wrapper[done:]


def named_aside(item: str) -> bool:
    return item.split(".")[0] not in ("html", "body", "article", "main") and bool(ASIDE_WORDS.search(item))


def asides(stream: list[str]) -> set[int]:
    """The places of elements that are not part of the article, by tag or by class words. An
    element around the page's article is none, such as ``div.has-sidebar``, a form around the
    whole page or a menu that is never closed. Of several articles the one with the fewest such
    elements around it counts."""
    after = ends(stream)
    tags = [item.split(".")[0] for item in stream]
    frame = lambda i: tags[i] == "form" and not FRAMED.isdisjoint(tags[i:after[i]])
    found = {i for i, item in enumerate(stream) if item not in (SLOT, "/") and (tags[i] in ASIDE_TAGS and not frame(i) or named_aside(item))}
    opened: list[int] = []
    articles = []
    for i, item in enumerate(stream):
        while opened and after[opened[-1]] <= i:
            opened.pop()
        if item not in (SLOT, "/") and ARTICLE.search(item):
            articles.append((tags[i] == "main" or "role-main" in item, len(opened), opened.copy()))
        if i in found:
            opened.append(i)
    return found - set(min(articles)[2] if articles else ())


def main_slots(stream: list[str]) -> list[int]:
    """For each item :data:`ASIDE`, or for text slots that can be main text :data:`VARIABLE`
    if only variable text is, :data:`HEADING` if a text before such text is too, and
    :data:`AUTHORED` if all is."""
    inside: list[tuple[bool, bool, int]] = []
    has_article = any(ARTICLE.search(x) for x in stream)
    excluded = asides(stream)
    marks = []
    for i, item in enumerate(stream):
        article, aside, mark = inside[-1] if inside else (not has_article, False, VARIABLE)
        if item == "/":
            inside.pop()
        elif item != SLOT:
            tag = item.split(".")[0]
            heading = tag == "header" and has_article and article
            if tag in PROSE:
                mark = AUTHORED if has_article else max(mark, HEADING) if tag in HEADINGS else mark
            inside.append((article or bool(ARTICLE.search(item)), aside or not heading and i in excluded, mark))
        marks.append(mark if item == SLOT and article and not aside else ASIDE)
    return marks


@lru_cache(maxsize=1000)
def layout(wrapper: str, stream: str) -> list[tuple[int, int]]:
    """For each item of a folded stream its place in the wrapper and its mark."""
    items = stream.split("\n") if stream else []
    return list(zip(match(wrapper.split("\n"), items), main_slots(items), strict=True))


def page_slots(page: str | None, wrapper: str) -> list[tuple[int, int, int, str]]:
    """For each text of a page its slot in the wrapper, a hash of slot and text, the mark of
    the slot, and the text."""
    stream, texts = read(page or "")
    folded, place = fold(stream)
    slots = layout(wrapper, "\n".join(folded))
    found = [slots[place[i]] for i, item in enumerate(stream) if item == SLOT]
    return [(at, xxhash.xxh3_64_intdigest(f"{at} {text}".encode()) >> 1, mark, text)
            for (at, mark), text in zip(found, texts, strict=True)]


def extract(page: str | None, wrapper: list[str], template: Collection[int] = ()) -> str:
    """The main text of a page under its host's wrapper, blocks joined by empty lines.
    ``template`` has the hashes of the texts that belong to the template. A page that has
    no other text keeps them."""
    main = [x for x in page_slots(page, "\n".join(wrapper)) if x[2] != ASIDE]
    own = []
    for x in reversed(main):  # a heading of the template stays before text that stays
        if x[2] == AUTHORED or x[1] not in template or x[2] == HEADING and own and own[-1] is last:
            own.append(x)
        last = x
    own.reverse()
    return "\n\n".join(text for *_, text in own or main)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``(key, url, text)`` for every row; the text is empty for null or empty pages and
    where no article is found. Pages without a host share one wrapper."""
    host = F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.lower(host).alias("host"), F.col(page).alias("page"))

    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            folded = ["\n".join(fold(read(x or "")[0])[0]) for x in batch["page"]]
            yield pd.DataFrame({"host": batch["host"], "stream": folded}).drop_duplicates()

    def infer(group: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[str] = []
        for stream in sorted(filter(None, group["stream"]), key=lambda s: (-len(s), s)):
            wrapper = fold(align(wrapper, stream.split("\n")))[0] if wrapper else stream.split("\n")
        return pd.DataFrame({"host": group["host"].iloc[:1], "stream": ["\n".join(wrapper)]})

    found = rows.select("host", "page").mapInPandas(streams, "host string, stream string").distinct()
    # Wrappers of parts of a host's streams are aligned again, so no task needs all of them.
    found = found.withColumn("part", F.pmod(F.hash("stream"), F.lit(32)))
    found = found.groupBy("host", "part").applyInPandas(infer, "host string, stream string")
    wrappers = stored(found.groupBy("host").applyInPandas(infer, "host string, stream string"), "wrappers")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for page, stream in zip(batch["page"], batch["stream"], strict=True):
                texts = {(at, text) for at, text, *_ in page_slots(page, stream)}
                both = sorted(texts) + [(at, -1) for at in sorted({at for at, _ in texts})]  # -1 counts the page itself
                found.append((xxhash.xxh3_64_intdigest(repr(both)) >> 1, [at for at, _ in both], [text for _, text in both]))
            yield pd.DataFrame(found, columns=["page", "slot", "text"]).assign(host=batch["host"].to_numpy())

    # Copies of a page say nothing about the template, so pages with the same texts count once.
    texts = rows.join(wrappers, "host").mapInPandas(compare, "page long, slot array<int>, text array<long>, host string")
    texts = texts.dropDuplicates(["host", "page"]).select("host", F.explode(F.arrays_zip("slot", "text")).alias("x"))
    counts = stored(texts.groupBy("host", "x.slot", "x.text").agg(F.count("*").alias("n")).where("n > 1"), "slot-texts")
    totals = counts.where("text = -1").select("host", "slot", F.col("n").alias("pages"))
    shared = counts.where("text != -1").join(totals, ["host", "slot"]).where("2 * n > pages")
    templates = shared.groupBy("host").agg(F.collect_list("text").alias("template"))
    wrappers = stored(wrappers.join(templates, "host", "left"), "templates")

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[list[str], set[int]]] = {}
        for batch in batches:
            texts = []
            for host, page, stream, template in zip(batch["host"], batch["page"], batch["stream"], batch["template"], strict=True):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = stream.split("\n"), set() if template is None else set(template.tolist())
                texts.append(extract(page, *known[host]))
            yield pd.DataFrame({"key": batch["key"], "url": batch["url"], "text": texts})

    kind = rows.schema["key"].dataType.simpleString()
    return (rows.join(wrappers, "host").mapInPandas(take, f"key {kind}, url string, text string")
            .withColumnRenamed("key", key).withColumnRenamed("url", url))
