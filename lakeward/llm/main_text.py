"""Main text of web pages, by what changes between pages of a host.

Pages of a host have one layout if most of their text is at the same place. A
few pages of each layout are aligned as trees. Elements that stay the same
belong to the template, and those that vary are its content. The
smallest element around the varying text is where every page of the host has
its article. Menus, adverts and the like inside it are known by their tags,
roles and class names.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeward.llm.storage import read, saved
from lakeward.llm.urls import host_of

# Pages of each layout of a host that are aligned with one another.
ALIGNED = 4

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp noembed noframes iframe".split())
BLOCKS = set(("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
              "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody "
              "tfoot thead tr ul caption").split())
HEADINGS = ("h1", "h2", "h3")
# Texts that may well recur inside articles, such as the same heading on all recipes.
RUNNING = set("h1 h2 h3 h4 h5 h6 p li dt dd td th pre blockquote figcaption caption b i em strong a span".split())
# Never part of an article.
LEFT_OUT = set(("head script style template noscript nav footer aside form dialog menu iframe object svg canvas button select "
                "option textarea input audio video noembed noframes xmp title search").split())
KEPT = ("html", "body", "article", "main")
ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
# Whole class names and ids that tell the same, without their hyphens.
NAMES = set(("ad ads advert advertisement advertisements advertising adsense banner breadcrumb breadcrumbs comment comments "
             "consent cookie cookies copyright disclaimer disqus footer menu modal nav navbar navigation newsletter notice "
             "notices notification outbrain pagination pager popup popups promo promotion related reply replies respond search "
             "share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar widget "
             "adbanner adcontainer adslot adunit adwrapper adsbygoogle commentform commentlist commentrespond commentsarea "
             "commentssection cookiebanner cookieconsent cookienotice disqusthread footernav leftsidebar mainmenu mainnav "
             "mainnavigation navmenu newsletterform newslettersignup pagefooter postcomments postnavigation primarymenu "
             "relatedarticles relatedlinks relatedposts relatedstories rightsidebar searchbox searchform sharebar sharebuttons "
             "sharelinks sidebarleft sidebarright sitefooter siteheader sitenav sitenavigation skiplink socialicons sociallinks "
             "socialmedia socialshare sponsoredcontent topbar widgetarea").split())
# Only these are named by their ids; on headings, sections and inline elements an id is the target of a link.
BOXES = ("div", "ul", "ol", "table")
# A form with one of these inside is a frame around the whole page.
PAGE_PARTS = ("article", "main", "h1", "nav", "header", "footer", "aside")
# An opening tag of these ends an open element of the same set.
ENDS = {t: {"p"} for t in BLOCKS} | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
                                     "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                 r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


class Element:
    """An element with its texts and child elements in order."""

    __slots__ = ("children", "frame", "label", "names", "parent", "role", "tag")

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        self.tag, self.parent, self.children, self.names, self.role, self.frame = tag, parent, [], frozenset(), "", False
        self.label = tag
        if attributes:
            # The first of several attributes of one name counts.
            found = {k.lower(): a or b or c for k, a, b, c in reversed(ATTRIBUTE.findall(attributes))}
            classes = found.get("class", "").split()
            self.label += "".join(f".{c}" for c in classes)
            own = [found["id"]] if "id" in found and tag in BOXES and "section" not in classes else []
            self.names = frozenset(re.sub("[-_]", "", c).lower() for c in (*classes, *own))
            role = found.get("role", "").strip().lower()
            # Browsers show what is hidden "until-found" when it is searched for.
            self.role = "hidden" if found.get("hidden", "until-found").lower() != "until-found" else role if role in ROLES else ""

    def below(self) -> Iterator[Element]:
        """This element and all below it, in page order."""
        stack = [self]
        while stack:
            e = stack.pop()
            yield e
            stack += [c for c in reversed(e.children) if isinstance(c, Element)]

    def path(self) -> str:
        labels, e = [], self
        while e is not None:
            labels.append(e.label)
            e = e.parent
        return "/".join(reversed(labels))

    def left_out(self) -> bool:
        """Whether the element is no part of an article."""
        if self.tag in LEFT_OUT and not self.frame or (self.role or self.names & NAMES) and self.tag not in KEPT and not self.frame:
            return True
        # A header counts if it holds the article's own heading.
        return (self.tag == "header" or "header" in self.names and self.tag not in HEADINGS) and not (
            self.inside("article", "main") and any(e.tag in HEADINGS for e in self.below()))

    def beside(self) -> bool:
        """Whether even a whole article inside the element is not the page's own; names and forms don't tell that."""
        return self.tag == "header" or self.tag in LEFT_OUT and self.tag != "form" or self.role not in ("", "form") and self.tag not in KEPT

    def inside(self, *tags: str) -> bool:
        e = self.parent
        while e is not None:
            if e.tag in tags:
                return True
            e = e.parent
        return False


def parse(page: str) -> Element:
    """The tree of a page, whatever tags are left open or closed twice."""
    root = at = Element("")
    open_tags: dict[str, int] = {}
    place = 0
    while True:
        m = TAG.search(page, place)
        text = page[place:m.start() if m else len(page)]
        if text:
            at.children.append(text)
        if not m:
            return root
        place = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing = m[1] or m[4]
        if closing or tag in ENDS:
            ends = {tag} if closing else ENDS[tag]
            if any(open_tags.get(t) for t in ends):
                e = at
                # A new item never ends one outside its own list, table or block.
                while e.parent is not None and e.tag not in ends and (closing or e.tag not in BLOCKS or e.tag == "p"):
                    e = e.parent
                if e.tag in ends and e.parent is not None:
                    while at is not e.parent:
                        open_tags[at.tag] -= 1
                        at = at.parent
        if closing:
            continue
        new = Element(tag, m[3] or m[6] or "", at)
        at.children.append(new)
        if tag in PAGE_PARTS and open_tags.get("form"):
            e = at
            while e is not None:
                e.frame = e.frame or e.tag == "form"
                e = e.parent
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, place)
            place = end.end() if end else len(page)
        elif tag not in VOID:
            at = new
            open_tags[tag] = open_tags.get(tag, 0) + 1


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def blocks(root: Element, template: frozenset[str] = frozenset()) -> list[str]:
    """The texts of an element's blocks; elements of the host's template are passed over."""
    out, now = [], []

    def close() -> None:
        text = clean("".join(now))
        if text:
            out.append(text)
        now.clear()
    stack: list = [root]
    while stack:
        e = stack.pop()
        if e is None:
            close()
        elif isinstance(e, str):
            now.append(e)
        elif e is root or not e.left_out() and not (template and signature(e) in template):
            if e.tag in BLOCKS:
                close()
                stack.append(None)
            elif e.tag in ("br", "td", "th"):
                now.append(" ")
            stack += reversed(e.children)
    close()
    return out


def signature(e: Element) -> str:
    """An element's path and own text, by which a template knows it."""
    return f"{e.path()} {clean(''.join(c for c in e.children if isinstance(c, str)))}"


class Shapes:
    """Numbers for trees of labels, equal for equal trees, and how many elements two of them have in common."""

    def __init__(self):
        self.numbers, self.labels, self.below, self.sizes, self.known = {}, [], [], [], {}

    def add(self, root: Element) -> dict[int, int]:
        """The number of each element's tree, by the element's id."""
        own = {}
        for e in reversed(list(root.below())):
            below = tuple(own[id(c)] for c in e.children if isinstance(c, Element))
            own[id(e)] = n = self.numbers.setdefault((e.label, below), len(self.labels))
            if n == len(self.labels):
                self.labels.append(e.label)
                self.below.append(below)
                self.sizes.append(1 + sum(self.sizes[c] for c in below))
        return own

    def rows(self, xs: tuple[int, ...], ys: tuple[int, ...]) -> Iterator[np.ndarray]:
        """The best order-preserving match of the first trees of two lists: a row for each number of ``xs``, from none."""
        kinds, at = np.unique(np.array(ys, int), return_inverse=True)
        best, weights = np.zeros(len(ys) + 1, np.int32), {}
        yield best
        for x in xs:
            if x not in weights:
                weights[x] = np.array([self.sizes[x] if x == y else self.known.get((x, y), 0) for y in kinds.tolist()], np.int32)[at]
            new = best.copy()
            np.maximum(best[1:], best[:-1] + weights[x], out=new[1:])
            best = np.maximum.accumulate(new)
            yield best

    def match(self, xs: tuple[int, ...], ys: tuple[int, ...]) -> None:
        """Find what each tree of one list has in common with each of the other, by simple tree matching."""
        def unknown(xs: tuple[int, ...], ys: tuple[int, ...]) -> list[tuple[int, int]]:
            return [(x, y) for x in set(xs) for y in set(ys) if x != y and self.labels[x] == self.labels[y] and (x, y) not in self.known]
        work = unknown(xs, ys)
        while work:
            x, y = work[-1]
            first = [] if (x, y) in self.known else unknown(self.below[x], self.below[y])
            if first:
                work += first
                continue
            work.pop()
            if (x, y) not in self.known:
                for last in self.rows(self.below[x], self.below[y]):
                    pass
                self.known[x, y] = 1 + int(last[-1])


def align(a: Element, b: Element, shapes: Shapes, own: dict[int, int]) -> list[tuple[Element, Element]]:
    """Pairs of elements in the largest order-preserving match of two trees with equal roots."""
    pairs, work = [], [(a, b)]
    while work:
        x, y = work.pop()
        pairs.append((x, y))
        xs, ys = ([c for c in e.children if isinstance(c, Element)] for e in (x, y))
        # Equal trees at both ends always belong to a largest match.
        while xs and ys and own[id(xs[-1])] == own[id(ys[-1])]:
            work.append((xs.pop(), ys.pop()))
        n = next((i for i, (c, d) in enumerate(zip(xs, ys)) if own[id(c)] != own[id(d)]), min(len(xs), len(ys)))
        work += zip(xs[:n], ys[:n])
        xs, ys = xs[n:], ys[n:]
        if not xs or not ys:
            continue
        left, right = (tuple(own[id(c)] for c in es) for es in (xs, ys))
        shapes.match(left, right)
        best = list(shapes.rows(left, right))
        i, j = len(xs), len(ys)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                work.append((xs[i], ys[j]))
    return pairs


def content(tree: Element, same: dict[int, int], others: int) -> tuple[Element | None, bool, list[Element]]:
    """What holds the varying text of a page, whether by an article's tag, and the elements that all pages have."""
    told = [e for e in tree.below() if any(isinstance(c, str) and c.strip() for c in e.children)]
    constant = [e for e in told if same[id(e)] == others]
    varying = []
    for e in told:
        chain, up = [], e
        while up is not None:
            chain.append(up)
            up = up.parent
        if same[id(e)] < others and not any(x.left_out() for x in chain):
            varying.append(chain[::-1])
    if not varying:
        return None, False, constant
    shared = varying[0]
    for chain in varying[1:]:
        shared = [x for x, y in zip(shared, chain) if x is y]
    articles = [next((x for x in chain if x.tag in ("article", "main")), None) for chain in varying]
    named = [x for x in articles if x is not None]
    if 2 * len(named) > len(varying):
        return named[0], True, constant
    # Text stands in blocks, and the content is what holds these.
    return next((x for x in reversed(shared) if x.tag in BLOCKS and x.tag not in ("p", "pre", "li", *HEADINGS)), shared[0]), bool(named), constant


def layout(page: str) -> str:
    """The path of the blocks with most of a page's text, which pages of one layout share."""
    tree = parse(page)
    sizes, stack = Counter(), [(tree, "")]
    while stack:
        e, path = stack.pop()
        if e.tag in BLOCKS and e.tag not in ("p", "pre", "li", *HEADINGS):
            path = e.path()
        for c in e.children:
            if isinstance(c, str):
                sizes[path] += len(c.strip())
            elif not c.left_out():
                stack.append((c, path))
    return max(sizes, key=lambda p: (sizes[p], p), default="")


def induce(pages: list[str]) -> tuple[list[str], list[str]]:
    """Where pages of one host have their content, and the signatures of their template.

    Each page tells a path; of two paths one inside the other, the outer one
    holds the content of both pages. There is no path if the pages don't show
    it: one page alone, or equal pages.
    """
    trees = [parse(p) for p in dict.fromkeys(pages)]
    if len(trees) < 2:
        return [], []
    shapes, own = Shapes(), {}
    for tree in trees:
        own |= shapes.add(tree)
    same = dict.fromkeys(own, 0)
    for a, b in combinations(trees, 2):
        for x, y in align(a, b, shapes, own):
            if signature(x) == signature(y):
                same[id(x)] += 1
                same[id(y)] += 1
    found = [content(tree, same, len(trees) - 1) for tree in trees]
    every = {root.path() for root, _, _ in found if root is not None}
    paths = sorted(p for p in every if not any(p != q and p.startswith(q + "/") for q in every))
    # What two pages have in common inside their content may be chance, and headings and sentences belong to it.
    chance = len(trees) < 3 or any(named for _, named, _ in found)
    template = {signature(e) for _, _, constant in found for e in constant
                if not ((chance or e.tag in RUNNING) and any(f"{e.path()}/".startswith(p + "/") for p in paths))}
    return [p for p in paths if p], sorted(template)


def main_text(page: str, paths: Iterable[str], template: frozenset[str]) -> str:
    """The article of a page; the paths and template of its host may be empty."""
    tree = parse(page)
    elements, wanted = list(tree.below()), set(paths)
    tags = {p.rpartition("/")[2].split(".")[0] for p in wanted}
    roots = [e for e in elements if e.tag in tags and e.path() in wanted]
    roots = roots or [e for e in elements if e.tag in ("article", "main")] or [tree]
    known = {id(e) for e in roots}
    out = []
    for e in roots:
        up, inner = e.parent, False
        while up is not None:
            inner = inner or id(up) in known or up.beside()
            up = up.parent
        if not inner:
            out += blocks(e, template)
    return "\n".join(out)


def _induce(pages: pd.DataFrame) -> pd.DataFrame:
    paths, template = induce(pages.sort_values("key")["html"].tolist())
    return pd.DataFrame({"host": [pages["host"].iloc[0]], "shared": [pages["shared"].iloc[0]], "paths": [paths], "template": [template]})


def _layouts(batches):
    for batch in batches:
        found = pa.array([layout(h or "") for h in batch.column(batch.schema.get_field_index("html")).to_pylist()], pa.string())
        yield batch.append_column("layout", found)


def _extract(batches):
    for batch in batches:
        texts = [main_text(h or "", p or (), frozenset(t or ())) for h, p, t in
                 zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article in each whole page, a line for each block.

    ``pages`` has page_id, url and html. Character references are decoded, and
    white space inside a block becomes one blank. A null page, or one without an
    article, has an empty text. A host's only page, and pages without a host,
    are read by their tags alone.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.xxhash64("page_id", "url", "html").alias("key"))
    laid_out = hosted.mapInArrow(_layouts, StructType([*hosted.schema, StructField("layout", StringType())]))
    places = saved(laid_out.where((F.col("host") != "") & F.col("html").isNotNull()).select("host", "layout", "key").distinct(), "layouts")
    # Pages that share their layout with no other are aligned with one another.
    layouts = saved(places.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("n"))
                    .select("host", "layout", F.when(F.col("n") > 1, F.col("layout")).otherwise("").alias("shared")), "shared_layouts")
    first = W.partitionBy("host", "shared").orderBy("key")
    chosen = (places.join(layouts, ["host", "layout"]).select("host", "shared", "key")
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= ALIGNED).select("key", "shared"))
    wrappers = saved(hosted.select("host", "key", "html").join(chosen, "key").dropDuplicates(["key"]).groupBy("host", "shared").applyInPandas(
        _induce, "host string, shared string, paths array<string>, template array<string>").join(layouts, ["host", "shared"]).drop("shared"), "wrappers")
    return (laid_out.join(wrappers, ["host", "layout"], "left").select("page_id", "url", "html", "paths", "template")
            .mapInArrow(_extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages"))
