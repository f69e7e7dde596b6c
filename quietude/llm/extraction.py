"""Main text of web pages, from the container that the pages of a host agree on."""

from __future__ import annotations

import html as entities
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm.shared import lookup, parts, settle
from quietude.session import ship_package

# Comments, declarations and tags. Quotes count only after an equals sign; a tag with stray quotes ends at its first ">".
# No part is tried twice and a "<" outside quotes ends every try, so the time is linear in the length of a page.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)(?:
    ((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>"'])*+)>|([^<>]*+)>)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LEADING_ZEROS = re.compile(r"&#0+(?=\d)")
NO_CHARACTER = re.compile(r"&#\d{8,};?")
SPACE = re.compile(r"\s+")
# elements whose content is never shown as text
RAW = frozenset("script style noscript template iframe svg canvas object head title textarea annotation annotation-xml".split())
# elements that are not part of an article
APART = frozenset("nav aside footer form menu dialog button select".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
# class and id names of such parts
APART_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice popup promo
promoted recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split())
# words that only say where or how such a part stands, as in "site-footer" or "social-links"
PLACE_NAMES = frozenset("""area articles bar block bottom box button buttons container form global header icons inner inline item
items left links list main middle nav outer page panel posts primary right row secondary section site slot stories sub thread
top unit wrap wrapper""".split())
CONTAINERS = frozenset("html body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset("""address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
header hgroup hr li ol p pre summary table tbody tfoot th thead tr ul""".split()) | APART
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME_PART = re.compile(r"[a-z]+")
PROSE_WORDS = 5  # of a block that is more than a label
LONGEST_LABEL = 60  # of a tag with its classes; longer ones are named by a checksum
LONGEST_PATH = 6_000  # containers nested deeper share the path of the one around them


@dataclass
class Container:
    """A part of a page: its path, its parent and the length of the text directly in its blocks.

    fluent counts what is unlinked and a heading or prose; apart marks what looks like a side part.
    """

    path: str
    parent: int
    own: int = 0
    linked: int = 0
    fluent: int = 0
    apart: bool = False
    article: bool = False


@dataclass
class Page:
    """The containers of a page and its text blocks, each with the container it stands in."""

    containers: list[Container] = field(default_factory=lambda: [Container("", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _is_apart(tag: str, names: dict[str, str], inside_article: bool) -> bool:
    if tag in APART or tag == "header" and not inside_article or names.get("role", "").lower() in APART_ROLES:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name in {n for key in ("class", "id") for n in names.get(key, "").lower().split()}:
        words = set(NAME_PART.findall(name))
        if words & APART_NAMES and words <= APART_NAMES | PLACE_NAMES:
            return True
    return False


def _characters(text: str) -> str:
    """Text with its character references decoded; numbers beyond every character give the replacement character."""
    if "&#" in text:
        text = NO_CHARACTER.sub("\ufffd", LEADING_ZEROS.sub("&#", text))
    return entities.unescape(text)


def _label(tag: str, classes: str) -> str:
    """A tag with its sorted classes, digits left out."""
    label = ".".join([tag, *sorted({re.sub(r"\d+", "#", c).replace(">", "") for c in classes.lower().split()})])
    return label if len(label) <= LONGEST_LABEL else f"{tag}.{zlib.crc32(label.encode('utf-8', 'replace')):08x}"


def read_page(source: str) -> Page:
    """Split a page into containers and blocks. Side parts (menus, forms, ...) are containers that are marked as such.

    Unclosed and misplaced tags are tolerated: a closing tag ends everything opened since its partner,
    and one without a partner is ignored. The time is linear in the length of the page, however broken it is.
    """
    page, at = Page(), 0
    stack: list[tuple[str, int]] = []  # tag, container
    opened: Counter[str] = Counter()  # tags on the stack
    endless: set[str] = set()  # tags that are not closed any more
    paths: dict[tuple[str, str], str] = {}
    container, link, linked = 0, 0, 0
    text: list[str] = []

    def close_block():
        nonlocal linked
        joined = SPACE.sub(" ", "".join(text)).strip()
        text.clear()
        if joined:
            page.blocks.append((container, joined))
            holder = page.containers[container]
            holder.own += len(joined)
            holder.linked += linked
            if stack and stack[-1][0] in HEADINGS or joined.count(" ") >= PROSE_WORDS - 1:
                holder.fluent += max(0, len(joined) - 2 * linked)
        linked = 0

    def add(part: str):
        nonlocal linked
        if part:
            part = _characters(part)
            text.append(part)
            if link:
                linked += len(part)

    def leave(place: int):
        nonlocal container
        opened.subtract(tag for tag, _ in stack[place:])
        del stack[place:]
        container = stack[-1][1] if stack else 0

    while match := TOKEN.search(source, at):
        add(source[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if tag == "a":
                link = 0
            if tag in BLOCKS:
                close_block()
                if opened[tag]:
                    leave(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        inner = match[3] if match[3] is not None else match[4]
        if tag in RAW:
            if not inner.endswith("/"):
                end = None if tag in endless else re.compile(rf"</{tag}\b[^<>]*+>", re.I).search(source, at)
                if not end:
                    endless.add(tag)
                at = end.end() if end else len(source) if tag in ("script", "style") else at
            continue
        if tag == "a":
            link = 1
        elif tag == "br":
            add(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        link = 0
        if tag in VOID:
            continue
        if tag == "p" and stack and stack[-1][0] == "p" or tag == "li" and stack and stack[-1][0] == "li":
            leave(len(stack) - 1)
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(inner)}
        apart = _is_apart(tag, names, opened["article"] + opened["main"] > 0)
        if tag in CONTAINERS or apart:
            above, label = page.containers[container].path, _label(tag, names.get("class", ""))
            longer = len(above) + len(label) < LONGEST_PATH
            path = paths.setdefault((above, label), f"{above}>{label}") if longer else above
            page.containers.append(Container(path, container, apart=apart, article=tag in ("article", "main")))
            container = len(page.containers) - 1
        stack.append((tag, container))
        opened[tag] += 1
    add(source[at:])
    close_block()
    return page


def _left_out(page: Page) -> list[bool]:
    """Which containers are side parts or stand in one.

    What looks like a side part but holds an article or most of the page's unlinked text is only a wrapper.
    """
    prose = [max(0, c.own - 2 * c.linked) for c in page.containers]
    article = [c.article for c in page.containers]
    for i in range(len(page.containers) - 1, 0, -1):
        above = page.containers[i].parent
        prose[above] += prose[i]
        article[above] |= article[i]
    out: list[bool] = []
    for i, part in enumerate(page.containers):
        out.append(part.parent >= 0 and out[part.parent] or part.apart and not article[i] and 2 * prose[i] <= prose[0])
    return out


def container_scores(page: Page) -> dict[str, float]:
    """How well each generalised path fits as the article: unlinked text in it, half of it credited to the parent.

    The scores of a page add up to 1, so every page has the same say.
    """
    scores: dict[str, float] = {}
    for part, out in zip(page.containers, _left_out(page)):
        worth = 0 if out else max(0, part.own - 2 * part.linked)
        if worth:
            scores[part.path] = scores.get(part.path, 0) + worth
            if part.parent >= 0:
                above = page.containers[part.parent].path
                scores[above] = scores.get(above, 0) + worth / 2
    for path in scores:
        if re.search(r">(article|main)(\.[^>]*)?$", path):
            scores[path] *= 2
    total = sum(scores.values())
    return {path: score / total for path, score in scores.items()}


def wider_votes(page: Page) -> dict[str, int]:
    """For each path, whether its parent adds to the article: 1 if what it has beside the path is mostly headings and prose, else -1.

    Paths whose parent has no other text are left out.
    """
    text = [[0, 0] if out else [c.own, c.fluent] for c, out in zip(page.containers, _left_out(page))]
    total: dict[str, list[int]] = {}
    for i in range(len(page.containers) - 1, -1, -1):
        part = page.containers[i]
        known = total.setdefault(part.path, [0, 0])
        shared = part.parent >= 0 and page.containers[part.parent].path == part.path
        for k in (0, 1):
            if not shared:
                known[k] += text[i][k]
            if part.parent >= 0:
                text[part.parent][k] += text[i][k]
    votes = {}
    for path, (own, fluent) in total.items():
        above = total.get(path.rpartition(">")[0]) if path else None
        if own and above and above[0] > own:
            votes[path] = 1 if 2 * (above[1] - fluent) > above[0] - own else -1
    return votes


def widened(path: str, votes: dict[str, float]) -> str:
    """The highest ancestor that the votes lead to from a path, or the path itself."""
    best = path
    while path and votes.get(path, 0) >= 0:
        above = path.rpartition(">")[0]
        if votes.get(path, 0) > 0:
            best = above
        path = above
    return best


def main_text(source: str, core: str | None, path: str | None) -> str:
    """The blocks in all containers of the given path, or of the page's own best one if it has none there.

    Side parts in them are left out, but for those on the way to the core, the path with most of the text.
    """
    page = read_page(source)
    if core is None or not any(c.path == path for c in page.containers):
        own = container_scores(page)
        core = max(own, key=lambda p: (own[p], p)) if own else ""
        path = widened(core, wider_votes(page))
    inside, out = [], []
    for part in page.containers:
        inside.append(part.path == path or part.parent >= 0 and inside[part.parent])
        out.append(part.parent >= 0 and out[part.parent] or part.apart and not f"{core}>".startswith(f"{part.path}>"))
    return "\n".join(text for container, text in page.blocks if inside[container] and not out[container])


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Every page scores its containers and votes for their paths of tags and classes, digits left out.
    Votes are summed per host, and the winning path says where the pages of that host have most of their
    article. Ancestors whose further text is mostly headings and prose on most pages, such as a title or a lead,
    belong to it. Pages without that path use their own best container.

    Returns page_id, url, text and n_chars. Blocks are joined by a line feed; white space within a block
    becomes one space. Null or empty html gives an empty text; a null url is a host of its own; repeated rows
    stay repeated; an empty table gives an empty result. Other columns are ignored.
    """
    ship_package(spark)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def vote(batches):
        for batch in batches:
            total: dict[tuple[str, str], list[float]] = {}
            for name, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = read_page(source)
                for i, found in enumerate((container_scores(page), wider_votes(page))):
                    for path, score in found.items():
                        total.setdefault((name, path), [0.0, 0.0])[i] += score
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.string()),
                *[pa.array([v[i] for v in total.values()], pa.float64()) for i in (0, 1)]], ["host", "path", "votes", "wider"])

    def widen(batches):
        for batch in batches:
            paths = [widened(core, {s["path"]: s["wider"] for s in steps}) for core, steps in zip(
                batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(paths, pa.string())],
                                             ["host", "core", "path"])

    votes = settle(spark, hosted.select("host", "html").mapInArrow(
        vote, "host string, path string, votes double, wider double").groupBy("host", "path").agg(
        F.round(F.sum("votes"), 6).alias("votes"), F.sum("wider").alias("wider")), "host-votes")
    cores = votes.where("votes > 0").groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("core"))
    # the steps from the core to the root of the page
    steps = votes.join(cores, "host").where(F.startswith(F.concat("core", F.lit(">")), F.concat("path", F.lit(">"))))
    winners = settle(spark, steps.groupBy("host", "core").agg(F.collect_list(F.struct("path", "wider")).alias("steps"))
                     .mapInArrow(widen, "host string, core string, path string"), "host-paths")

    def extract(batches):
        for batch in parts(batches):
            texts = [main_text(*page) for page in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(
                [len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(lookup(winners), "host", "left").select("page_id", "url", "html", "core", "path").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
