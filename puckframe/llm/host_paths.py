"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a template. Each page scores its containers and names
the one around its article by a generalised path of tags and classes. Where no
main or article element marks its limits, the pages of the host settle how far
it reaches: a wider container is left out if what it adds is mostly links, or
text that stands beside other articles too. The paths are counted for each
host, and every page is then extracted again from the container that its host
agreed on, without its boilerplate. A page that has most of its text elsewhere
uses its own container.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.session import cut_lineage, read_table

#: Elements whose content is never article text.
HIDDEN = "script|style|noscript|template|textarea|title|iframe|select|svg|object|button|annotation-xml|annotation"
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog"}
#: Words in a class or id that mark a part as something other than the article.
BOILERPLATE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsored", "subscribe", "widget"}
#: Of these, words for parts that can be longer than the article or hold articles of their own.
OTHER_TEXTS = {"comment", "comments", "disqus", "related", "respond"}
#: Words that mark a single paragraph or a part of a line as an advert.
ADVERT_WORDS = {"ad", "ads", "advert", "advertisement", "promo", "sponsored"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {"span", "a", "b", "i", "em", "strong", "small", "ins", "font"}
CONTAINERS = {"body", "article", "main", "section", "div", "table", "tbody", "tr", "td", "ul", "ol", "dl", "blockquote", "figure", "details", "center"} | BOILERPLATE_TAGS
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "th", "thead", "tfoot", "caption", "figcaption", "address", "summary", "legend", "fieldset", "html"}
#: The deepest container with at least this share of a page's text is part of the article.
MOST_TEXT = 0.75
#: A host's path is used on pages that have at least this share of their text there.
LEAST_HELD = 0.5
#: A wider container is not part of the article if at least this share of what it adds are links or repeated text.
LEAST_FOREIGN = 0.5
#: Paths that at least this share of a host's pages chose are tried, most votes first.
LEAST_VOTES = 0.05

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?>(?:[^>"']+|"[^"]*"|'[^']*')*))(?:>|\Z)|</?[a-z!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_ARTICLE = re.compile(r">(?:main|article)(?![^.>])")
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _step(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's part of the path (tag and classes, digits as #), whether it is boilerplate, and whether it is so for certain.

    Names such as ``has-sidebar`` and forms may also wrap the article.
    """
    names = [word for found in _NAMES.findall(attributes) for word in "".join(found).lower().split()] if attributes else []
    words = {part for name in names for part in re.split(r"[^a-z]+", name)}
    boilerplate = tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_WORDS) and tag not in ("body", "article", "main")
    certain = boilerplate and (tag in BOILERPLATE_TAGS - {"form"} or not words.isdisjoint(OTHER_TEXTS))
    return ".".join([tag, *(re.sub(r"\d+", "#", name) for name in names[:2])]), boilerplate, certain


def _is_advert(attributes: str) -> bool:
    names = " ".join("".join(found).lower() for found in _NAMES.findall(attributes)) if attributes else ""
    return not ADVERT_WORDS.isdisjoint(re.split(r"[^a-z]+", names))


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """The page's blocks outside boilerplate, in order: path of the container, text, and whether it mostly links elsewhere.

    A main or article inside a part that only looks like boilerplate is none,
    and neither is such a part that holds most of the text.
    """
    blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
    stack: list[tuple[str, str, tuple[int, ...] | None]] = [("", "", ())]  # tag, path, possible boilerplate around it (None: certain)
    marked: list[str] = []  # paths of possible boilerplate
    articles = False
    pieces: list[str] = []
    done = linked = 0
    link = 0  # number of containers around the open link
    advert, inner = "", 0  # element of the open advert, and how many of its kind are open in it

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and stack[-1][2] is not None:
            blocks.append((stack[-1][1], text, 2 * linked > len(text), stack[-1][2]))
        linked = 0

    for found in _MARKUP.finditer(page):
        if not advert:
            pieces.append(page[done : found.start()])
            linked += len(pieces[-1].strip()) if link else 0
        done = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            link = 0 if found[2] else len(stack)
        if tag not in BLOCKS:
            if advert and tag == advert:
                inner += -1 if found[2] else 1
                advert = advert if inner else ""
            elif not advert and tag in INLINE and not found[2] and _is_advert(found[4]):
                advert, inner = tag, 1
            continue
        close()
        advert = ""  # any block ends an advert inside a paragraph
        if tag not in CONTAINERS:
            if not found[2] and tag not in HEADINGS and _is_advert(found[4]):
                advert, inner = tag, 1
            continue
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            del stack[depth or len(stack) :]
            link = link if link <= len(stack) else 0
        elif not found[4].endswith("/"):
            step, boilerplate, certain = _step(tag, found[4])
            path, around = f"{stack[-1][1]}>{step}", stack[-1][2]
            if tag == "main" or tag == "article" and around is not None:
                around, articles = (), True
            elif certain:
                around = None
            elif boilerplate and around is not None:
                around = (*around, len(marked))
                marked.append(path)
            stack.append((tag, path, around))
    if not advert:
        pieces.append(page[done:])
    close()
    held = [0] * len(marked)
    for _, text, _, around in blocks:
        for i in around:
            held[i] += len(text)
    least = MOST_TEXT * sum(len(text) for _, text, _, _ in blocks)
    # Beside an article, only parts inside it can wrap its text.
    wraps = {i for i, path in enumerate(marked) if held[i] >= least and (not articles or _ARTICLE.search(path))}
    return [(path, text, links) for path, text, links, around in blocks if wraps.issuperset(around)]


def _inside(own: str, path: str) -> bool:
    return own == path or own.startswith(path + ">")


def _sizes(blocks: list[tuple[str, str, bool]]) -> list[int]:
    """What each block counts for: its length, or nothing for links, unless there is nothing else."""
    sizes = [0 if links else len(text) for _, text, links in blocks]
    return sizes if any(sizes) else [len(text) for _, text, _ in blocks]


def article_container(blocks: list[tuple[str, str, bool]]) -> tuple[str | None, bool]:
    """Path of the container around the page's article, and whether its limits are certain.

    The deepest container with most of the text may leave out the title or the
    lead, so the outermost main or article around it is taken. Without one, the
    article may reach further than the path.
    """
    totals: dict[str, int] = defaultdict(int)
    for (path, _, _), size in zip(blocks, _sizes(blocks), strict=True):
        steps = path.split(">")
        for i in range(1, len(steps) + 1):
            totals[">".join(steps[:i])] += size
    whole = totals.get("", 0)
    deepest = max((path for path, size in totals.items() if size >= MOST_TEXT * whole), key=lambda p: (p.count(">"), totals[p], p), default=None)
    if deepest is None:
        return None, True
    steps = deepest.split(">")
    outer = next((i for i, step in enumerate(steps) if step.split(".")[0] in ("main", "article")), None)
    return (deepest, False) if outer is None else (">".join(steps[: outer + 1]), True)


def surroundings(blocks: list[tuple[str, str, bool]], path: str) -> list[tuple[str, str, bool]]:
    """Blocks outside the path: the smallest container that holds both, text, and whether it mostly links elsewhere."""
    steps, found = path.split(">"), []
    for own, text, links in blocks:
        if not _inside(own, path):
            shared = next((i for i, (a, b) in enumerate(zip(steps, own.split(">"))) if a != b), len(own.split(">")))
            found.append((">".join(steps[:shared]), text, links))
    return found


def own_container(blocks: list[tuple[str, str, bool]]) -> str | None:
    """The container around the article as far as one page alone can tell."""
    path, certain = article_container(blocks)
    if path is None or certain:
        return path
    added: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for outer, text, links in surroundings(blocks, path):
        added[outer][0] += len(text) if links else 0
        added[outer][1] += len(text)
    foreign = [outer for outer, (links, size) in added.items() if links >= LEAST_FOREIGN * size]
    return ">".join(path.split(">")[: max(map(len, (outer.split(">") for outer in foreign))) + 1]) if foreign else ""


def main_text(page: str, paths: list[str]) -> str:
    """Text of the first of these containers that holds most of the page's text, else of its own best one."""
    blocks = text_blocks(page)
    sizes = _sizes(blocks)
    for path in [*paths, own_container(blocks)]:
        inside = [i for i, (own, _, _) in enumerate(blocks) if path is not None and _inside(own, path)]
        if inside and sum(sizes[i] for i in inside) >= LEAST_HELD * sum(sizes):
            return " ".join(blocks[i][1] for i in inside)
    return ""


_VOTES = pa.schema({"host": pa.string(), "path": pa.string(), "outer": pa.string(), "block": pa.binary(), "article": pa.binary(), "size": pa.int64(), "links": pa.bool_()})


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=12).digest()


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    Only page_id, url and html are read. A null or empty page has an empty text.
    Pages without a host, or with a null url, form a group of their own.
    Repeated rows give repeated rows.
    """
    pages = pages.select("page_id", "url", "html")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each page's container, and one for each block around it where its limits are open."""
        for batch in batches:
            rows = []
            for host_name, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks = text_blocks(page.as_py() or "")
                path, certain = article_container(blocks)
                if path is None:
                    continue
                rows.append((host_name, path, None, None, None, 0, False))
                if not certain:
                    article = _digest(" ".join(text for own, text, _ in blocks if _inside(own, path)))
                    rows += [(host_name, path, outer, _digest(text), article, len(text), links) for outer, text, links in surroundings(blocks, path)]
            yield pa.RecordBatch.from_pylist([dict(zip(_VOTES.names, row, strict=True)) for row in rows], _VOTES)

    votes = pages.select(host.alias("host"), "html").mapInArrow(vote, "host string, path string, outer string, block binary, article binary, size long, links boolean")
    votes = votes.groupBy("host", "path", "outer", "block", "links").agg(F.count("*").alias("votes"), F.sum("size").alias("size"), (F.min("article") < F.max("article")).alias("repeated"))
    votes = cut_lineage(votes)
    # The smallest container that adds mostly links and repeated text bounds the article.
    added = votes.where("outer IS NOT NULL").groupBy("host", "path", "outer").agg(F.sum("size").alias("size"), F.sum(F.when(F.col("links") | F.col("repeated"), F.col("size")).otherwise(0)).alias("foreign"))
    bounds = added.where(F.col("foreign") >= LEAST_FOREIGN * F.col("size")).groupBy("host", "path").agg(F.max(F.size(F.split("outer", ">"))).alias("bound"))
    steps = F.split("path", ">")
    open_path = ~F.exists(steps, lambda step: F.split(step, r"\.")[0].isin("main", "article"))
    reach = F.when(open_path, F.array_join(F.slice(steps, 1, F.coalesce(F.col("bound") + 1, F.lit(1))), ">")).otherwise(F.col("path"))
    counted = votes.where("outer IS NULL").join(bounds, ["host", "path"], "left").groupBy("host", reach.alias("path")).agg(F.sum("votes").alias("votes"))
    totals = counted.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    chosen = counted.join(totals, "host").where(F.col("votes") >= LEAST_VOTES * F.col("all_votes"))
    ranked = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)  # at most 1 / LEAST_VOTES paths
    agreed = cut_lineage(chosen.groupBy("host").agg(F.transform(ranked, lambda x: x["path"]).alias("paths")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", paths.as_py() or []) for page, paths in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    joined = pages.withColumn("host", host).join(agreed, "host", "left").select("page_id", "url", "html", "paths")
    return joined.mapInArrow(extract, f"page_id {page_id}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all stored web pages."""
    return extract_pages(read_table(spark, data_dir, "pages"))
