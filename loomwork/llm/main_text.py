"""Main text of web pages, by the containers that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.staging import free_name, lookup
from loomwork.session import stage

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S,
)
_CLASS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is code or form values, not markup.
_RAW = frozenset("script style noscript template textarea title svg iframe math object".split())
#: Elements that hold blocks; their path names a place in a page.
_CONTAINERS = frozenset(
    "html body main article section div td th table tbody tr ul ol dl center blockquote details "
    "figure nav header footer aside form menu dialog fieldset select button".split()
)
#: Elements that start and end a block of text.
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr figcaption address caption summary".split())
#: Elements and words in class, id or role names that mark what isn't main text.
_ASIDE_TAGS = frozenset("nav header footer aside form menu dialog fieldset select button".split())
_ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising advertorial alert banner breadcrumb "
    "breadcrumbs byline comment comments commentlist complementary consent contentinfo cookie "
    "cookies copyright disqus footer gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notification pager pagination popup promo promotion related "
    "replies reply respond search share sharing sidebar signup skyscraper social sponsor "
    "sponsored subscribe subscription teaser toolbar widget".split()
)
#: A name such as has-sidebar tells about the page, not about the element.
_ABOUT_PAGE = frozenset("has with no without".split())
_NEVER_ASIDE = frozenset("html body main article".split())


def page_blocks(html: str) -> list[tuple[str, str, bool, int]]:
    """Blocks of text in page order: container path, text, whether it is an aside, and the
    number of characters in links.

    A path joins the containers' tags, each with its first class name without digits;
    containers of the same name directly within one another share one part of it.
    Unclosed and stray tags are tolerated; a tag cut off by the end of the page is dropped.
    """
    blocks: list[tuple[str, str, bool, int]] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    parts: list[str] = []
    linked, in_link, position, n = 0, False, 0, len(html)

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1], text, stack[-1][2], min(linked, len(text))))
        parts.clear()
        linked = 0

    while position < n:
        tag = _TAG.search(html, position)
        if tag is None:
            parts.append(html[position:])
            break
        if tag.start() > position:
            parts.append(html[position : tag.start()])
            linked += in_link * (tag.start() - position)
        position = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if not name:
            continue
        if name in _RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(name)}\\s*(?:>|$)", re.I).search(html, position)
                position = end.end() if end else n
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name not in _BLOCKS:
            continue
        close()
        if name not in _CONTAINERS:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif not attributes.endswith("/"):
            part, aside = _describe(name, attributes)
            path = stack[-1][1]
            if path.rpartition("/")[2] != part:
                path = f"{path}/{part}"
            stack.append((name, path, stack[-1][2] or aside))
    close()
    return blocks


def _describe(name: str, attributes: str) -> tuple[str, bool]:
    path, aside = name, name in _ASIDE_TAGS
    for attribute, *values in _CLASS.findall(attributes):
        value = "".join(values)
        if attribute.lower() == "class" and value.split():
            path = f"{name}.{re.sub('[0-9]+', '', value.split()[0])}"
        if name not in _NEVER_ASIDE:
            for word in value.split():
                words = {part.lower() for part in _NAME_PART.findall(word)}
                aside |= bool(words & _ASIDE_NAMES) and not words & _ABOUT_PAGE
    return path, aside or bool(_HIDDEN.search(attributes) and name not in ("html", "body"))


def container_scores(blocks: list[tuple[str, str, bool, int]]) -> dict[str, int]:
    """Characters of running text below each container, less those of links.

    Asides don't count, however long: they are left out of the text anyway. Containers that
    hold nothing else have no score.
    """
    scores: dict[str, int] = defaultdict(int)
    for path, text, aside, linked in blocks:
        while path and not aside:
            scores[path] += len(text) - 2 * linked
            path = path.rpartition("/")[0]
    return scores


def best_container(scores: dict[str, int]) -> str:
    """The best container; of equal ones the innermost, so that nothing beside it is read."""
    return max(scores, key=lambda path: (scores[path], path.count("/"), path), default="")


def chosen_containers(scores: dict[str, int], agreed: str | None) -> list[str]:
    """The containers to extract, given the one that the pages of the host agree on.

    Either that one or the page's own best container may hold only a part of the text, so
    both are taken, unless the host's has more links than running text on this page. A page
    without running text of its own, such as a short text full of links, follows the host;
    if it has nothing there, all of it but the asides is taken.
    """
    own = best_container(scores)
    if scores.get(own, 0) <= 0:
        return [agreed if agreed in scores else ""]
    return [own, agreed] if scores.get(agreed, 0) > 0 else [own]


def text_within(blocks: list[tuple[str, str, bool, int]], paths: list[str]) -> str:
    """Text of all blocks in any of the containers, without asides, in page order."""
    inside = tuple(f"{path}/" for path in paths)
    return "\n\n".join(
        text for own, text, aside, _ in blocks if not aside and f"{own}/".startswith(inside)
    )


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text that is no aside: where it stands, what it is and on which kind of page.

    Pages with the same longest text count as one, so copies of an article don't make it look
    like text that different pages share.
    """
    names = ("page_host", "path", "block", "page", "score")
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
    for batch in batches:
        found: dict[tuple, int] = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            blocks = [block for block in page_blocks(html.as_py() or "") if not block[2]]
            page = _hash(max((text for _, text, _, _ in blocks), key=lambda t: (len(t), t), default=""))
            for path, text, _, linked in blocks:
                found[host, path, _hash(text), page] = len(text) - 2 * linked
        rows = [(*key, score) for key, score in found.items()]
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(names))


def host_containers(pages: DataFrame, shared_by: int = 3) -> DataFrame:
    """Per ``page_host`` of ``pages`` (page_host, html): ``winner``, the container that holds
    most running text of all its pages, and ``shared_paths``, where mostly the same texts stand
    on ``shared_by`` or more different pages, as in footers, whatever their class is called."""
    texts = (
        pages.select("page_host", "html")
        .mapInArrow(_votes, "page_host string, path string, block long, page long, score long")
        .groupBy("page_host", "path", "block", "page")
        .agg(F.max("score").alias("score"))
        .groupBy("page_host", "path", "block")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("score").alias("score"))
    )
    repeated = F.sum(F.when(F.col("pages") >= shared_by, F.col("pages")).otherwise(0))
    paths = texts.groupBy("page_host", "path").agg(
        F.sum("score").alias("score"), (2 * repeated > F.sum("pages")).alias("shared")
    )
    paths = stage(paths, "host-paths")
    parts = F.split("path", "/")
    ends = F.sequence(F.lit(2), F.greatest(F.size(parts), F.lit(2)))
    above = F.transform(ends, lambda end: F.array_join(F.slice(parts, 1, end), "/"))
    winners = (
        paths.where("not shared and path != ''")
        .select("page_host", "score", F.explode(above).alias("path"))
        .groupBy("page_host", "path")
        .agg(F.sum("score").alias("score"))
        .where("score > 0")
        .groupBy("page_host")
        # Of equal containers the innermost wins, so that nothing beside it is read.
        .agg(F.max_by("path", F.struct("score", F.size(F.split("path", "/")), "path")).alias("winner"))
    )
    shared = paths.groupBy("page_host").agg(
        F.collect_list(F.when(F.col("shared"), F.col("path"))).alias("shared_paths")
    )
    return stage(shared.join(winners, "page_host", "left"), "host-containers")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each whole ``html`` page, to ``pages`` (url, html).

    The pages of a host vote on the container that holds their running text, and on places
    that hold the same text on different pages. Each page is then extracted again: from the
    winning container, without those places. Text in a page's own best container is kept too:
    some pages of a host are built differently, or go on beside the usual container. Blocks
    are joined by an empty line. Null html gives empty text; pages with a null url or no host
    vote together. Repeated rows are all returned. A column ``text`` in ``pages`` is replaced,
    all others are passed on.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.\-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.drop("text")
    page_host, winner, shared = (free_name(pages, name) for name in ("page_host", "winner", "shared_paths"))
    containers = host_containers(pages.select(host.alias("page_host"), "html")).withColumnsRenamed(
        {"page_host": page_host, "winner": winner, "shared_paths": shared}
    )

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, best, common = (batch.column(batch.schema.get_field_index(n)) for n in ("html", winner, shared))
            texts = []
            for page, agreed, places in zip(html, best.to_pylist(), common.to_pylist()):
                left_out = set(places or ())
                blocks = [
                    (path, text, aside or path in left_out, linked)
                    for path, text, aside, linked in page_blocks(page.as_py() or "")
                ]
                texts.append(text_within(blocks, chosen_containers(container_scores(blocks), agreed)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"]
            )

    joined = lookup(pages.withColumn(page_host, host), containers, page_host, "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema)
    return joined.mapInArrow(extracted, f"{fields}, text string").drop(page_host, winner, shared)
