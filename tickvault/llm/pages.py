"""Main text of web pages, with a suffix array per host against boilerplate.

Markup comes first: a page is cut into blocks, and menus, footers, adverts,
forms, comments and the like go by their element, role, class or id.  What
templates repeat without saying so is found by comparing pages: the words of a
host's pages are concatenated, their suffixes sorted, and word runs that stand on
several distinct pages are marked.

A block mostly covered by such runs is boilerplate when it lies outside the
page's article and a few pages share it.  Inside an article, quotes and reprints
are content, so there a run must stand on most pages of the host, and an article
that consists mainly of such runs stays whole.
"""

from __future__ import annotations

import html as html_entities
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staging import staged

LONG_RUN = 8  # words, a power of two
PAGES_TOGETHER = 256
SHARED_BY = 3
PARTS_TOGETHER = 16  # parts of a host whose runs one task adds up
PAGE_SCHEMA = "page_id long, url string, host string, part int, parts int, blocks array<string>, in_article array<boolean>"
RUN_SCHEMA = "host string, part int, slice int, runs binary, on_pages binary"
_MIX = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio, a customary hash multiplier

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S)
_MARK = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style|itemprop)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_LEAF = {"p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr", "option", "figcaption"}
_BOX = {
    "address", "article", "aside", "blockquote", "body", "details", "dialog", "div", "dl", "fieldset", "figure",
    "footer", "form", "head", "header", "html", "main", "menu", "nav", "ol", "pre", "section", "table", "tbody",
    "thead", "ul",
}  # fmt: block elements that hold others
_INLINE_BOX = {"span", "label", "button", "small"}
_AWAY = {"nav", "footer", "aside", "form", "head", "dialog", "menu", "button", "label", "fieldset"}
_AWAY_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright",
    "dialog", "disclaimer", "disqus", "footer", "form", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo", "promotion", "recommended",
    "related", "reply", "replies", "respond", "responses", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget",
}  # fmt: words of class, id and role that name page furniture
_NAMED, _HIDDEN = 1, 2


def _marked(attributes: str) -> tuple[int, bool]:
    """How surely an element's attributes name furniture (``_HIDDEN``, ``_NAMED`` or 0),
    and whether they name the main text."""
    away, main = 0, False
    for name, value in _MARK.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            away = _HIDDEN
        elif name in ("class", "id", "role"):
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
            away = max(away, _NAMED if words & _AWAY_WORDS else 0)
            main |= name == "role" and value == "main"
        elif name == "itemprop":
            main |= value == "articleBody"
    return away, main


def page_blocks(page: str | None) -> tuple[list[str], list[bool]]:
    """Blocks of text in page order without marked furniture, and whether each
    lies in the page's article.  If there is an article or main part, nothing else counts.

    A class like ``no-sidebar`` may stand on an element that holds the article itself.  So
    articles within elements that only their names mark are kept aside, and they count if the
    page has no other."""
    blocks: list[tuple[str, int, int]] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # element, away, 0 page / 1 main / 2 article
    held: list[str] = []
    leaf_away, at, page = 0, 0, page or ""

    def close_block():
        text = " ".join("".join(held).split())
        if text:
            blocks.append((text, *stack[-1][1:]))
        held.clear()

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        _, away, level = stack[-1]
        if text and not leaf_away and (not away or away == _NAMED and level):
            held.append(html_entities.unescape(text))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in _RAW and not closing:
            end = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in _VOID:
            held.append("" if name == "wbr" else " ")  # wbr only allows a break inside a word
        elif name in _LEAF:
            close_block()
            leaf_away = 0 if closing or "=" not in tag[3] else _marked(tag[3])[0]
        elif name in _BOX or name in _INLINE_BOX:
            if name in _BOX:
                close_block()
                leaf_away = 0
            if closing:
                opened = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), None)
                if opened:
                    del stack[opened:]
            else:
                own, main = _marked(tag[3]) if tag[3] else (0, False)
                _, above, outer = stack[-1]
                level = max(outer, 2 if name == "article" or main and outer else 1 if name == "main" or main else 0)
                if name in _AWAY or name == "header" and outer < 2 or own and outer and level == outer:
                    own = _HIDDEN  # by its element, or furniture within the main text
                stack.append((name, 0 if name in ("html", "body") else max(own, above), level))
    close_block()
    found = [(text, level) for text, away, level in blocks if not away]
    if not any(level for _, level in found):
        found = [(text, level) for text, away, level in blocks if away] or found
    most = max((level for _, level in found), default=0)
    kept = [(text, level) for text, level in found if level or not most]
    return [text for text, _ in kept], [0 < level == most for _, level in kept]


def repeated_runs(words: np.ndarray, page: np.ndarray, on_host: np.ndarray | None = None) -> np.ndarray:
    """For each word on how many distinct pages its most widespread run of
    ``LONG_RUN`` words stands.

    ``words`` are the numbered words of all pages in a row and ``page`` their
    pages.  ``on_host`` may tell for the run from each word on how many pages have
    it when others than these count too.  Suffixes are sorted by doubling up to ``LONG_RUN`` words: any longer
    repetition is a chain of such runs.
    """
    n, rank, length = len(words), words.astype(np.int64), 1
    while length < LONG_RUN:
        following = np.r_[rank[length:], np.full(min(length, n), -1)][:n] + 1
        key = rank * (following.max(initial=0) + 1) + following
        rank = np.unique(key, return_inverse=True)[1]
        length *= 2
    starts = np.arange(max(0, n - LONG_RUN + 1))
    starts = starts[page[starts] == page[starts + LONG_RUN - 1]]
    order = starts[np.lexsort((page[starts], rank[starts]))]
    shared = np.zeros(n, np.int64)
    if len(order):
        new_run = np.r_[True, rank[order[1:]] != rank[order[:-1]]]
        new_page = new_run | np.r_[True, page[order[1:]] != page[order[:-1]]]
        run = np.cumsum(new_run) - 1
        on_pages = np.bincount(run, new_page)[run]
        if on_host is not None:
            on_pages = np.maximum(on_pages, on_host[order])
        for k in range(LONG_RUN):
            np.maximum.at(shared, order + k, on_pages.astype(np.int64))
    return shared


def run_hashes(vocabulary: Iterable[str], words: np.ndarray) -> np.ndarray:
    """A hash of the ``LONG_RUN`` words from each word on, the same in every task."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in vocabulary], np.uint64)[words]
    hashes, mixed = np.r_[hashes, np.zeros(LONG_RUN, np.uint64)], np.zeros(len(words), np.uint64)
    for k in range(LONG_RUN):
        mixed = (mixed ^ hashes[k : k + len(words)]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed


def runs_of_part(pages: list[list[str]], counted: list[bool], in_article: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of distinct pages that other parts of the host need to know,
    sorted, and on how many of the ``counted`` pages each stands.

    Within articles only runs on most pages of a host matter.  Such runs repeat within
    each part, so a run that only one page of a part has, inside its article, is left out.
    """
    vocabulary: dict[str, int] = {}
    numbered = [[vocabulary.setdefault(w, len(vocabulary)) for block in blocks for w in block.split()] for blocks in pages]
    runs, page = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    hashes = run_hashes(vocabulary, np.array([w for own in numbered for w in own], np.int64))
    for k, end in enumerate(np.cumsum([len(own) for own in numbered])):
        own = np.unique(hashes[end - len(numbered[k]) : max(end - len(numbered[k]), end - LONG_RUN + 1)])
        runs.append(own)
        page.append(np.full(len(own), k))
    found, which = np.unique(np.concatenate(runs), return_inverse=True)
    page = np.concatenate(page)
    on_pages = np.bincount(which, np.array([*counted, 0])[page], len(found)).astype(np.int64)
    outside = np.bincount(which, ~np.array([*in_article, True])[page], len(found)) > 0
    shared = outside | (np.bincount(which, minlength=len(found)) > 1)
    return found[shared], on_pages[shared]


def without_boilerplate(
    pages: list[list[str]],
    in_article: list[list[bool]],
    pages_on_host: int = 0,
    host_runs: tuple[np.ndarray, np.ndarray] | None = None,
) -> list[str]:
    """Texts of one host's pages without the blocks that its templates repeat.
    Pages with the same blocks count as one.

    For a part of a host, ``pages_on_host`` is the number of its distinct pages and
    ``host_runs`` has hashes of runs that other parts share, sorted, with the number
    of pages they stand on."""
    distinct: dict[tuple[str, ...], int] = {}
    number = [distinct.setdefault(tuple(blocks), len(distinct)) for blocks in pages]
    kept: list[str] = []
    n_pages = max(len(distinct), pages_on_host)
    if n_pages >= SHARED_BY:
        vocabulary: dict[str, int] = {}
        words, sizes = [], []
        for blocks in distinct:
            for block in blocks:
                own = [vocabulary.setdefault(w, len(vocabulary)) for w in block.split()]
                words += own
                sizes.append(len(own))
        of_page = np.repeat(np.arange(len(distinct)), [sum(len(b.split()) for b in blocks) for blocks in distinct])
        words, on_host = np.array(words, np.int64), None
        if host_runs is not None and len(host_runs[0]):
            hashes = run_hashes(vocabulary, words)
            at = np.minimum(np.searchsorted(host_runs[0], hashes), len(host_runs[0]) - 1)
            on_host = np.where(host_runs[0][at] == hashes, host_runs[1][at], 0)
        shared, ends = repeated_runs(words, of_page, on_host), np.cumsum(sizes)
        spread = [np.median(shared[end - size : end]) if size else 0 for size, end in zip(sizes, ends)]
        firsts = np.cumsum([0, *map(len, distinct)])
    for blocks, inside, k in zip(pages, in_article, number):
        if n_pages >= SHARED_BY:
            most = max(2 * SHARED_BY, n_pages // 2)
            own = spread[firsts[k] : firsts[k + 1]]
            unique = [b for b, article, n in zip(blocks, inside, own) if n < (most if article else SHARED_BY)]
            if not any(inside) or 2 * sum(map(len, unique)) >= sum(map(len, blocks)):
                blocks = unique
        kept.append("\n\n".join(blocks))
    return kept


def _host_runs(pages: DataFrame, facts: DataFrame, together: Column) -> DataFrame:
    """Runs that several parts of a large host share (``RUN_SCHEMA``): for each part
    its own ones, with the number of distinct pages of the whole host they stand on, and
    the largest such number (``most``) among all runs of the slice.  ``facts`` has the same
    pages without their text.

    A page that several parts have counts in the first of them."""
    places = facts.groupBy("host", "content", "part").agg(F.lit(1).alias("one"))
    first = staged(places.groupBy("host", "content").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last"), "copied-pages")
    again = places.join(first, ["host", "content"]).where("part > first").select("host", "content", "part", F.lit(False).alias("counted"))

    def count(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (host, part), own in batch.groupby(["host", "part"]):
            own = own.drop_duplicates("content")
            runs, on_pages = runs_of_part(own["blocks"].map(list).tolist(), own["counted"].tolist(), own["all_in_article"].tolist())
            slices = -(-int(own["parts"].iloc[0]) // PARTS_TOGETHER)
            of_run = runs % np.uint64(slices)
            for k in range(slices):
                here = of_run == k
                found.append((host, part, k, runs[here].tobytes(), on_pages[here].astype(np.int32).tobytes()))
        return pd.DataFrame(found, columns=["host", "part", "slice", "runs", "on_pages"])

    def add(batch: pd.DataFrame) -> pd.DataFrame:
        runs = [np.frombuffer(part, np.uint64) for part in batch["runs"]]
        own = [np.frombuffer(part, np.int32) for part in batch["on_pages"]]
        which = np.unique(np.concatenate(runs), return_inverse=True)[1]
        total = np.bincount(which, np.concatenate(own)).astype(np.int32)[which]
        total = np.split(total, np.cumsum([len(part) for part in runs])[:-1])
        more = [t > o for t, o in zip(total, own)]
        most = max((int(t.max(initial=0)) for t in total), default=0)
        return batch.assign(most=most, runs=[x[m].tobytes() for x, m in zip(runs, more)], on_pages=[t[m].tobytes() for t, m in zip(total, more)])

    return (
        pages.join(staged(again, "pages-counted-elsewhere"), ["host", "content", "part"], "left")
        .select(
            "host", "part", "parts", "content", "blocks",
            F.forall("in_article", lambda inside: inside).alias("all_in_article"),
            F.coalesce("counted", F.lit(True)).alias("counted"),
        )
        .groupBy(together.alias("together"))
        .applyInPandas(count, RUN_SCHEMA)
        .groupBy("host", "slice")
        .applyInPandas(add, f"{RUN_SCHEMA}, most int")
    )


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page (``page_id``,
    ``url``, ``html``): its blocks in page order, parted by an empty line.

    A null or empty page has an empty text.  Hosts with many pages are compared in
    parts of about ``PAGES_TOGETHER`` pages, so no task holds a whole large host;
    repeated runs are counted over all parts.

    Blocks are cut anew from the html by each step that needs their text: storing them
    would take more room than half of the pages do.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^(?:[a-zA-Z]+:)?//(?:[^/@]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    sizes = pages.groupBy("host").count().where(f"count > {PAGES_TOGETHER}")
    large = staged(sizes.select("host", F.ceil(F.col("count") / PAGES_TOGETHER).cast("int").alias("parts")), "large-hosts")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("page_id", "url"), parts).cast("int").alias("part")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks, inside = zip(*map(page_blocks, batch["html"])) if len(batch) else ((), ())
            yield batch.drop(columns="html").assign(blocks=blocks, in_article=inside).astype({"page_id": "Int64"})

    def compare(batch: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        found, of_part = [], dict(list(runs.groupby(["host", "part"])))
        for key, own in batch.groupby(["host", "part"]):
            host_runs = None
            if key in of_part:
                hashes = np.frombuffer(b"".join(of_part[key]["runs"]), np.uint64)
                order = np.argsort(hashes)
                host_runs = hashes[order], np.frombuffer(b"".join(of_part[key]["on_pages"]), np.int32)[order]
            texts = without_boilerplate(
                own["blocks"].map(list).tolist(), own["in_article"].tolist(), int(own["on_host"].iloc[0]), host_runs
            )
            found.append(own[["page_id", "url"]].assign(text=texts))
        if not found:
            return pd.DataFrame({"page_id": pd.Series(dtype="Int64"), "url": [], "text": []})
        return pd.concat(found).astype({"page_id": "Int64"})

    together = F.pmod(F.xxhash64("host", "part"), F.lit(1 + pages.count() // PAGES_TOGETHER))
    # Lists of large hosts have at most a row per PAGES_TOGETHER pages; joined in place, no html is shuffled.
    laid = pages.join(F.broadcast(large), "host", "left").select("page_id", "url", "host", part, parts.alias("parts"), "html")

    def blocks_of(some: DataFrame) -> DataFrame:
        return some.mapInPandas(cut, PAGE_SCHEMA).withColumn("content", F.xxhash64("blocks"))

    inside = F.forall("in_article", lambda inside: inside).alias("all_in_article")
    of_large = staged(blocks_of(laid.where("parts > 1")).select("host", "part", "content", inside), "page-facts")
    on_host = staged(of_large.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("on_host")), "host-sizes")
    runs = staged(_host_runs(blocks_of(laid.where("parts > 1")), of_large, together), "host-runs")
    # Where all text lies in articles and no run stands on most pages, nothing can go.
    only_articles = of_large.groupBy("host").agg(F.bool_and("all_in_article").alias("only_articles"))
    widest = runs.groupBy("host").agg(F.max("most").alias("most"))
    limit = F.greatest(F.lit(2 * SHARED_BY), F.floor(F.col("on_host") / 2))
    settled = only_articles.where("only_articles").join(on_host, "host").join(widest, "host", "left").where(F.coalesce("most", F.lit(0)) < limit)
    settled = staged(settled.select("host"), "settled-hosts")
    whole = blocks_of(laid.join(F.broadcast(settled), "host", "left_semi")).select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
    return whole.union(
        blocks_of(laid.join(F.broadcast(settled), "host", "left_anti"))
        .join(on_host, "host", "left")
        .select("page_id", "url", "host", "part", "blocks", "in_article", F.coalesce("on_host", F.lit(0)).alias("on_host"))
        .groupBy(together.alias("together"))
        .cogroup(runs.join(settled, "host", "left_anti").drop("most").groupBy(together.alias("together")))
        .applyInPandas(compare, "page_id long, url string, text string")
    )
