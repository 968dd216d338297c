"""Main text of web pages by wrapper induction.

Pages of one host share a template. Every page's element tree is aligned with
one reference page of its host by simple tree matching. Elements whose text is
the same on nearly all pages are template; the others are slots that pages fill.
What remains of a page after its template, and after parts that are no article
by their kind (menus, adverts, forms, comments), is its main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from fraudlake.llm.texts import map_slices, sent_if_small, slices, stored

#: An element is template if at least this share of so many pages (at least) has its text.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 5
#: A page whose own text is a smaller share than this is a copy of its host's reference page.
COPY_SHARE = 0.05
#: Elements nested deeper count as children of the last one within.
DEEPEST = 100

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_DIGITS = re.compile(r"\d+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
#: Elements whose content is no text.
RAW = frozenset("script style noscript template textarea title svg math iframe object canvas".split())
#: Elements that are part of a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in class names, ids and roles, of parts that are no article.
OTHER_PARTS = frozenset("nav footer aside form button select dialog head menu".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Words for reader comments, which are left out even where they hold or are marked as articles.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
#: A name with such a word, like no-sidebar or with-ads, tells what surrounds an element, not what it is.
_ABOUT_OTHERS = frozenset("no not with without has open closed enabled disabled".split())
#: Elements that an element of the same group closes.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(4096)
def _names_and_hidden(attributes: str) -> tuple[str, bool]:
    """The class, id and role of an element in lower case, and whether it is hidden."""
    found = [(name.lower(), "".join(value)) for name, *value in _ATTRIBUTE.findall(attributes)]
    hidden = any(name == "hidden" or (name == "aria-hidden" and value.strip().lower() == "true") or (name == "style" and _NOT_SHOWN.search(value)) for name, value in found)
    return " ".join(value for name, value in found if value and name in ("class", "id", "role")).lower(), hidden


@lru_cache(4096)
def _named_parts(names: str) -> frozenset[str]:
    """The words in an element's names that say which other part of a page it is."""
    words = (set(re.split(r"[_-]+", name)) for name in names.split())
    return frozenset().union(*(found for found in words if _ABOUT_OTHERS.isdisjoint(found))) & OTHER_NAMES


class Page:
    """The elements of a page in order (parent, label) and its text blocks (element, text)."""

    def __init__(self, source: str) -> None:
        self.parents, self.labels, self.other, self.named, self.article = [-1], ["page"], [False], [False], [False]
        self.blocks: list[tuple[int, str]] = []
        stack, line, done, raw = [(0, "page")], [], 0, None

        def end_block() -> None:
            if line:
                if text := " ".join(html.unescape("".join(line)).split()):
                    self.blocks.append((stack[-1][0], text))
                line.clear()

        for match in _MARKUP.finditer(source):
            tag = (match["tag"] or "").lower()
            if raw:
                if not (match["close"] and tag == raw):
                    # Markup inside a script is no markup, and its end may lie within what matched.
                    if (inside := match[0].lower().find(f"</{raw}")) >= 0:
                        done, raw = source.find(">", match.start() + inside) + 1 or len(source), None
                    continue
                raw, done = None, match.end()
                continue
            line.append(source[done : match.start()])
            done = match.end()
            if not tag:
                continue
            if tag in INLINE:
                if tag == "br":
                    line.append(" ")
                continue
            end_block()
            if match["close"]:
                if any(open_ == tag for _, open_ in stack):
                    while stack.pop()[1] != tag:
                        pass
                continue
            if tag in RAW:
                raw = tag
                continue
            if tag in VOID:
                continue
            closes = _SIBLINGS.get(tag, {"p"})
            if stack[-1][1] in closes:
                stack.pop()
            parent = stack[-1][0]
            if len(stack) < DEEPEST:
                names, hidden = _names_and_hidden(match["attributes"] or "")
                named = _named_parts(names) if tag not in ("html", "body", "main") else frozenset()
                comments = not COMMENT_NAMES.isdisjoint(named)
                article = self.article[parent] or tag in ("article", "main")
                whole = tag in ("html", "body", "article", "main")
                other = tag in OTHER_PARTS or (tag == "header" and not article) or (hidden and not whole) or comments
                self.parents.append(parent)
                # Numbers in names, as in post-17, differ between pages of one template.
                self.labels.append(f"{tag}.{_DIGITS.sub('', names)}".replace("\n", " ") if names else tag)
                self.other.append(self.other[parent] or other)
                self.named.append(self.named[parent] or (bool(named) and not whole))
                self.article.append(article)
                parent = len(self.parents) - 1
            stack.append((parent, tag))
        if not raw:
            line.append(source[done:])
            end_block()

    def article_blocks(self, constant: set[int]) -> list[tuple[int, str]]:
        """The blocks that are neither in ``constant`` elements nor in other parts; those of marked articles only, if there are any.

        The text of a marked article is never template. If all marked articles lie
        in elements named like other parts, those names belong to wrappers.
        """
        blocks = [(node, text) for node, text in self.blocks if not self.other[node]]
        if marked := [(node, text) for node, text in blocks if self.article[node]]:
            return [(node, text) for node, text in marked if not self.named[node]] or marked
        return [(node, text) for node, text in blocks if node not in constant and not self.named[node]]

    def skeleton(self) -> tuple[str, list[int]]:
        """The tree with runs of equal siblings as one element, as text, and each element's place in it."""
        children: list[list[int]] = [[] for _ in self.parents]
        for node, parent in enumerate(self.parents[1:], 1):
            children[parent].append(node)
        shapes: list[int] = [0] * len(self.parents)
        known: dict[tuple, int] = {}
        for node in range(len(self.parents) - 1, -1, -1):
            runs = [shapes[child] for child in children[node]]
            runs = [shape for at, shape in enumerate(runs) if not at or shape != runs[at - 1]]
            shapes[node] = known.setdefault((self.labels[node], *runs), len(known))
        places, found, rows = [0] * len(self.parents), {}, ["-1 page"]
        for node, below in enumerate(children):
            run = 0
            for at, child in enumerate(below):
                run += at > 0 and shapes[child] != shapes[below[at - 1]]
                key = (places[node], run, self.labels[child])
                if key not in found:
                    found[key] = len(rows)
                    rows.append(f"{places[node]} {self.labels[child]}")
                places[child] = found[key]
        return "\n".join(rows), places

    def sizes(self, places: list[int], size: int) -> list[int]:
        """How many characters of text each element of the skeleton has."""
        found = [0] * size
        for node, text in self.blocks:
            found[places[node]] += len(text)
        return found

    def texts(self, places: list[int], size: int) -> list[int]:
        """A hash of the text in each element of the skeleton; 0 where it has none."""
        found: dict[int, list[str]] = {}
        for node, text in self.blocks:
            found.setdefault(places[node], []).append(text)
        return [xxhash.xxh3_64_intdigest("\n".join(found[place])) >> 1 if place in found else 0 for place in range(size)]


def _tree(skeleton: str) -> tuple[list[str], list[list[int]]]:
    labels, children = [], []
    for number, row in enumerate(skeleton.split("\n")):
        parent, label = row.split(" ", 1)
        labels.append(label)
        children.append([])
        if number:
            children[int(parent)].append(number)
    return labels, children


@lru_cache(2048)
def align(page: str, reference: str) -> dict[int, int]:
    """Simple tree matching: the largest order-preserving match of two skeletons, as page element -> reference element."""
    (labels_a, below_a), (labels_b, below_b) = _tree(page), _tree(reference)

    def match(a: int, b: int) -> tuple[int, list[tuple[int, int]]]:
        left, right = below_a[a], below_b[b]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        inner = {}
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                here = 0
                if labels_a[x] == labels_b[y]:
                    inner[i, j] = match(x, y)
                    here = inner[i, j][0]
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + here)
        pairs, i, j = [(a, b)], len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs += inner[i, j][1]
        return best[-1][-1] + 1, pairs

    return dict(match(0, 0)[1])


def _outline(part: pa.RecordBatch) -> pa.RecordBatch:
    skeletons, texts, sizes = [], [], []
    for source in part.column("text").to_pylist():
        page = Page(source)
        skeleton, places = page.skeleton()
        skeletons.append(skeleton)
        texts.append(page.texts(places, skeleton.count("\n") + 1))
        sizes.append(page.sizes(places, skeleton.count("\n") + 1))
    columns = [pa.array(skeletons, pa.string()), pa.array(texts, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays([part.column("id"), part.column("host"), *columns], ["id", "host", "skeleton", "texts", "sizes"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each element of a host's reference page: pages that have it, and those with the same text."""
    for batch in batches:
        met, same = Counter(), Counter()
        for row in batch.to_pylist():
            texts, reference, sizes = row["texts"], row["reference_texts"], row["sizes"]
            matched = align(row["skeleton"], row["reference"])
            shared = sum(sizes[a] for a, b in matched.items() if texts[a] == reference[b])
            # A copy of the reference page, but for a counter or a date, says nothing about what is template.
            if sum(sizes) - shared > COPY_SHARE * sum(sizes):
                for a, b in matched.items():
                    if reference[b]:
                        met[row["host"], b] += 1
                        same[row["host"], b] += texts[a] == reference[b]
        keys = list(met)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), pa.array([met[k] for k in keys], pa.int64()), pa.array([same[k] for k in keys], pa.int64())], ["host", "element", "met", "same"]
        )


def page_text(source: str, reference: str | None, template: dict[int, int]) -> str:
    """Main text of a page: article blocks if it marks an article, else all blocks, without template and other parts."""
    page = Page(source)
    constant = set()
    if template:
        skeleton, places = page.skeleton()
        texts = page.texts(places, skeleton.count("\n") + 1)
        matched = align(skeleton, reference)
        constant = {node for node, place in enumerate(places) if texts[place] and template.get(matched.get(place)) == texts[place]}
    return "\n".join(text for _, text in page.article_blocks(constant))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            columns = (part.column(name).to_pylist() for name in ("text", "reference", "template"))
            texts = [page_text(source, reference, {t["element"]: t["hash"] for t in template or ()}) for source, reference, template in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its id, ``url``, ``text`` and ``n_chars``.

    Blocks are joined by line breaks, with single spaces inside. Null and empty
    pages have an empty text. Pages without a host in their URL share one group.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].alias("url"), host.alias("host"), F.coalesce(html_col, F.lit("")).alias("text"))
    outlines = stored(map_slices(rows.select("id", "host", "text"), _outline, "id long, host string, skeleton string, texts array<long>, sizes array<int>"))
    # A page with its host's most frequent outline stands for the host; of equally frequent ones the shortest, so aligning stays cheap.
    shapes = outlines.groupBy("host", "skeleton").agg(F.count("*").alias("pages"), F.min(F.struct("id", "texts")).alias("first"))
    usual = shapes.groupBy("host").agg(F.min(F.struct(-F.col("pages"), F.length("skeleton"), "skeleton", F.col("first.texts").alias("texts"))).alias("page"))
    references = usual.select("host", F.col("page.skeleton").alias("reference"), F.col("page.texts").alias("reference_texts"))
    # Sent to the pages where that is possible, so that a host with many pages is no single task.
    references = sent_if_small(references, F.octet_length("reference") + 8 * F.size("reference_texts"))
    agreement = outlines.join(references, "host").select("host", "skeleton", "texts", "sizes", "reference", "reference_texts").mapInArrow(_agreement, "host string, element int, met long, same long")
    constant = agreement.groupBy("host", "element").agg(F.sum("met").alias("met"), F.sum("same").alias("same")).filter((F.col("met") >= TEMPLATE_PAGES) & (F.col("same") >= TEMPLATE_SHARE * F.col("met")))
    hashes = constant.join(references, "host").select("host", "reference", F.struct("element", F.col("reference_texts")[F.col("element")].alias("hash")).alias("template"))
    templates = hashes.groupBy("host").agg(F.first("reference").alias("reference"), F.collect_list("template").alias("template"))
    templates = sent_if_small(templates, F.octet_length("reference") + 16 * F.size("template"))
    found = rows.join(templates, "host", "left").select("id", "url", "text", "reference", "template")
    return found.mapInArrow(_extract, "id long, url string, text string, n_chars long").withColumnRenamed("id", id_col)
