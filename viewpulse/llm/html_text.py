"""Main text of web pages by wrappers inferred from each site's own pages.

Pages of one site come from few templates. A wrapper describes them as a regular expression without unions:
a tree of elements, each once, optional or repeated, whose texts are either the same on every page or a
slot. Two wrappers are merged by aligning their elements in order: what only one side has becomes optional,
neighbours of the same kind become a repeated group, and differing texts become slots. Every page is first
a wrapper of its own. Tasks merge those of their pages, and the results are merged per site in two further
steps, so no task sees all pages of a large site.

The wrapper then tells where the site keeps its articles: the article or main element, or else the
innermost element that holds all text but that of outside parts. The text is taken from there, without
navigation, forms, notices, adverts and comments inside it; no other text is dropped.

Defined results for odd input: NULL or empty pages give an empty text; NULL or hostless URLs count as one
site; truncated pages and unclosed tags are read as far as they go; a page without its site's article
element is judged by its own structure; repeated rows give repeated results. Other columns pass through.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import staged, text_chunks

#: Elements without content, elements inside a line of text, and elements whose content is no text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
RAW = "script|style|noscript|template|iframe|textarea|title|select|svg|math|object"

#: Elements, and words in class, id or role, that mark what is not the article.
OUTSIDE_TAGS = frozenset("nav aside form footer dialog menu button fieldset head".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promotion related reply replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())

#: Elements that end an open element of the second kind when they start.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*(?:>|\Z)|([^<]+|<)", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MAX_DEPTH = 200  # deeper elements belong to the one at this depth


def _label(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role, without numbers."""
    if not attributes:
        return tag
    named = " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
    return ".".join([tag, *dict.fromkeys(x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named))])


def _outside(label: str, in_article: bool) -> bool:
    """Whether the element and all in it stand outside the article's text."""
    tag, *names = label.split(".")
    if tag in ("html", "body", "main", "article"):
        return False
    return tag in OUTSIDE_TAGS or tag == "header" and not in_article or not OUTSIDE_WORDS.isdisjoint(names)


def page_texts(page: str) -> Iterator[tuple[tuple[str, ...], int, str, bool]]:
    """(path of labels, element number, text, whether in a link) of each piece of text, in order."""
    path, number, count, links = ["html"], [0], 0, 0
    tags, opened = ["html"], Counter()  # all open elements, also those too deep for the path

    def close() -> str:
        tag = tags.pop()
        opened[tag] -= 1
        del path[len(tags):], number[len(tags):]
        return tag

    for token in TOKEN.finditer(page):
        _, closing, tag, attributes, text = token.groups()
        if text:
            yield tuple(path), number[-1], text, links > 0
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE or tag in VOID:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag in ("br", "hr"):
                yield tuple(path), number[-1], " ", False
            continue
        links, count = 0, count + 1
        if closing:
            while opened[tag] and close() != tag:
                pass
            number[-1] = count
            continue
        while len(tags) > 1 and (tags[-1] == "p" or tags[-1] in ENDS_OPEN.get(tag, ())):
            close()
        number[-1] = count  # text after a child element is another block
        if tag == "html":
            continue
        tags.append(tag)
        opened[tag] += 1
        if len(path) < MAX_DEPTH:
            path.append(_label(tag, attributes))
            number.append(count)


def page_wrapper(page: str) -> dict:
    """The wrapper of one page: {tag, text, chars, parts}, a part being [wrapper, optional, repeated]."""
    root, last_path, nodes = _node("html"), (), []
    for path, _, text, link in page_texts(page):
        words = "" if link else " ".join(html.unescape(text).split())
        same = next((i for i, (a, b) in enumerate(zip(path, last_path)) if a != b), min(len(path), len(last_path)))
        nodes = nodes[:same] or [root]
        for label in path[len(nodes):]:
            child = _node(label)
            nodes[-1]["parts"].append([child, False, False])
            nodes.append(child)
        last_path = path
        if words:
            nodes[-1]["chars"] += len(words)
            nodes[-1]["text"] = (nodes[-1]["text"] + " " + words)[:200].strip()
    return _folded(root)


def _node(tag: str) -> dict:
    return {"tag": tag, "text": "", "chars": 0, "parts": []}


def _folded(node: dict) -> dict:
    """node with neighbours of one kind, or the same run of kinds again, as one repeated part."""
    parts = [[_folded(part), optional, repeated] for part, optional, repeated in node["parts"]]
    for run in (1, 2, 3):
        out: list = []
        for part in parts:
            out.append(part)
            tags = [x[0]["tag"] for x in out[-2 * run:]]
            if len(tags) == 2 * run and tags[:run] == tags[run:]:
                again, out = out[-run:], out[:-run]
                for k, (other, optional, _) in enumerate(again):
                    mine = out[k - run]
                    out[k - run] = [merged(mine[0], other), mine[1] or optional, True]
        parts = out
    return node | {"parts": parts}


def merged(a: dict, b: dict) -> dict:
    """The wrapper that matches what either of two wrappers with the same tag matches."""
    tags = [[x[0]["tag"] for x in side["parts"]] for side in (a, b)]
    parts: list = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, *tags, autojunk=False).get_opcodes():
        if kind == "equal":
            parts += [[merged(x, y), p or q, r or s]
                      for (x, p, r), (y, q, s) in zip(a["parts"][i:i_end], b["parts"][j:j_end])]
        else:
            parts += [[x, True, r] for x, _, r in a["parts"][i:i_end] + b["parts"][j:j_end]]
    text = a["text"] if a["text"] == b["text"] else None  # None: a slot
    return _shallow_fold({"tag": a["tag"], "text": text, "chars": a["chars"] + b["chars"], "parts": parts})


def _shallow_fold(node: dict) -> dict:
    """Join neighbouring parts of one kind, which an alignment can bring together."""
    out: list = []
    for part in node["parts"]:
        if out and out[-1][0]["tag"] == part[0]["tag"]:
            out[-1] = [merged(out[-1][0], part[0]), out[-1][1] and part[1], True]
        else:
            out.append(part)
    return node | {"parts": out}


def article_path(wrapper: dict) -> tuple[str, ...]:
    """Labels from the root to the element that holds the articles of the pages a wrapper describes."""
    def weigh(node: dict, inside: bool) -> tuple[int, list]:
        """Characters of article text in node, and [path, characters] of its article or main element."""
        tag = node["tag"].partition(".")[0]
        if _outside(node["tag"], inside):
            node["weight"] = 0
            return 0, []
        below = [weigh(part, inside or tag == "article") for part, _, _ in node["parts"]]
        node["weight"] = node["chars"] + sum(x for x, _ in below)
        named = [[(node["tag"], *path), weight] for _, found in below for path, weight in found]
        if tag == "article" or tag == "main" and not named:
            named = [[(node["tag"],), node["weight"]]]
        return node["weight"], named

    total, named = weigh(wrapper, False)
    best = max(named, key=lambda x: x[1], default=None)
    if best and best[1]:
        return best[0]
    path, node = [wrapper["tag"]], wrapper
    while whole := [part for part, _, repeated in node["parts"] if not repeated and part["weight"] == total > 0]:
        node = whole[0]
        path.append(node["tag"])
    return tuple(path) if node["parts"] or len(path) < 2 else tuple(path[:-1])


def article_text(page: str | None, root: tuple[str, ...] | None) -> str:
    """The text below root, one line per block; below the page's own article element if root is missing."""
    if not page:
        return ""
    blocks, last, seen, state = [], None, False, {}
    for path, number, text, _ in page_texts(page):
        if path not in state:
            inside = root is not None and path[:len(root)] == root
            below = path[len(root or ()):]
            state[path] = inside, inside and not any(_outside(x, True) for x in below)
        inside, wanted = state[path]
        seen |= inside
        if not wanted:
            continue
        if number != last:
            blocks.append([])
            last = number
        blocks[-1].append(html.unescape(text))
    if not seen:
        own = article_path(page_wrapper(page))
        return "" if own == root else article_text(page, own)
    lines = (" ".join("".join(x).split()) for x in blocks)
    return "\n".join(x for x in lines if x)


def site_of(url: Column) -> Column:
    """Lower-case host name of a URL, empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def site_articles(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """One row per site: _site and _root, the path of its article element."""
    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, dict] = {}
        for batch in batches:
            for site, text in zip(batch["_site"], batch["page"]):
                own = page_wrapper(text)
                held[site] = merged(held[site], own) if site in held else own
                if len(held) >= 1000:
                    yield rows(held)
                    held = {}
        yield rows(held)

    def rows(held: dict[str, dict]) -> pd.DataFrame:
        return pd.DataFrame([(site, json.dumps(x)) for site, x in held.items()], columns=["_site", "wrapper"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        whole, *others = map(json.loads, group["wrapper"].sort_values())
        for other in others:
            whole = merged(whole, other)
        return rows({group["_site"].iloc[0]: whole})

    def locate(wrapper: pd.Series) -> pd.Series:
        return wrapper.map(lambda x: list(article_path(json.loads(x))))

    schema = "_site string, wrapper string"
    wrappers = pages.select(site_of(F.col(url)).alias("_site"), F.col(page).alias("page")).filter(
        "page IS NOT NULL").mapInPandas(of_pages, schema)
    spread = F.pmod(F.xxhash64("wrapper"), F.lit(64))
    merged_once = wrappers.groupBy("_site", spread.alias("_part")).applyInPandas(merge, schema)
    per_site = merged_once.groupBy("_site").applyInPandas(merge, schema)
    return per_site.select("_site", F.pandas_udf(locate, "array<string>")("wrapper").alias("_root"))


def extract_text(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """pages with text, the main text of each page, and n_chars, its length."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, roots in batches:
            yield pd.Series([article_text(x, None if roots[i] is None else tuple(roots[i]))
                             for chunk in text_chunks(texts) for i, x in chunk.items()], dtype=object)

    sites = staged(site_articles(pages, page, url), "site-articles")
    located = pages.withColumn("_of", site_of(F.col(url))).join(sites, F.col("_of") == F.col("_site"), "left")
    return (located.withColumn("text", extract.asNondeterministic()(F.col(page), F.col("_root")))
            .withColumn("n_chars", F.length("text").cast("long")).drop("_of", "_site", "_root"))
