"""Main text of web pages.

A page becomes a flat list of text blocks. Each is described by its words and link
density, those of its neighbours, the link density of its container, and the kind and
names of the elements that it stands in; a decision tree, trained on the blocks of a few
labelled pages beside this module, tells main text from menus, notices, adverts, forms
and comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.operators.local_trees import Tree, fit_local_boost
from sparkrisk.session import share_package

#: Attributes of a tag. A quote starts a value only after an equals sign, and only if the next one ends it, which
#: space or the end of the tag must follow: text after a forgotten quote is not lost.
VALUE = r"""(?:"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>])|[^\s>]*+)"""
ATTRIBUTES = rf"(?:[^>=]++|=\s*+{VALUE})*+"
#: Comments, empty drawings, elements whose content is no text, other markup (also cut off at the end), text.
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    | <svg(?=[\s/>]){ATTRIBUTES}(?<=/)>
    | <(script|style|noscript|template|svg|title|select|textarea|iframe)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | [^<]+ | <""", re.I | re.S | re.X)
ATTRIBUTE = re.compile(rf"([^\s=/>]++)(?:\s*+=\s*+({VALUE}))?")
#: Elements that do not end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s
    samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their kind starts, and the elements that keep the two apart.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"})}
#: Elements that hold one piece of text; the others are containers.
PIECES = frozenset("p li dt dd td th tr h1 h2 h3 h4 h5 h6 blockquote pre".split())
ASIDE = frozenset("nav header footer aside button menu dialog address".split())
#: A form is an aside too, unless it holds one of these: some sites wrap whole pages in a form.
PAGE_PARTS = frozenset("nav header footer article h1".split())
#: Words for asides in class names, ids and roles, and words that may stand beside them there. A name
#: with any other word, such as share-price, tells what the text is about.
ASIDE_WORDS = """advertisements advertisement advertising adverts advert ads ad sponsored sponsors sponsor promotions promotion
    promos promo banners banner cookies cookie consent gdpr popup modal newsletter subscribe subscription comments comment replies
    reply disqus sidebar menu navigation navbar nav breadcrumbs breadcrumb footer header masthead related recommended share sharing
    social copyright complementary contentinfo""".split()
PART_WORDS = """area articles bar block body bottom box btn button buttons center container content global group holder icons inner
    item items left links list logo main message mobile notice outer overlay page panel posts primary right row secondary section site slot
    small sticky text thread top unit widget wrapper wrap""".split()
ASIDE_NAME = re.compile(r"(?>(?:{0}|[\W\d_])*)(?:{1})(?>(?:{2}|[\W\d_])*)".format(*(
    "|".join(sorted(words, key=len, reverse=True)) for words in (PART_WORDS, ASIDE_WORDS, ASIDE_WORDS + PART_WORDS))), re.I)
#: Names that tell how a page is laid out or what state it is in, such as has-sidebar or
#: nav-open. They stand on containers of everything.
LAYOUT_NAME = re.compile(r"""(?<![a-z])(?:has|with|without|no|layout)[_-][\w-]*
    | (?<![\w-])[\w-]*[_-](?:layout|open|closed|enabled|disabled|visible|hidden|fixed)(?![a-z])[\w-]*
    | (?<![a-z])content-sidebar[\w-]*""", re.I | re.X)
MAIN = frozenset(("article", "main"))
#: Elements that are no aside, whatever their names say.
NEVER_ASIDE = MAIN | {"html", "body"}
#: An aside counts 1 by its name and 2 by the kind of its element.
FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "links_around", "aside", "main")


def named_aside(attributes: str) -> bool:
    """Whether the class, id or role of an element names an aside."""
    return any(ASIDE_NAME.fullmatch(name) for key, value in ATTRIBUTE.findall(attributes + " ") if key.lower() in ("class", "id", "role")
               for name in LAYOUT_NAME.sub("", value.strip("\"'")).split())


class Element(NamedTuple):
    """An open element: its nearest container, whether it is in an aside by its kind, by a name, or in a main element,
    and the container of the form around it."""

    name: str = ""
    container: int = 0
    aside: bool = False
    named: bool = False
    main: bool = False
    form: int = 0


def blocks(page: str) -> tuple[list[str], np.ndarray, list[bool]]:
    """Text, ``FEATURES`` and label of every block with text, in page order. The label
    tells whether the tag that opened the block has the attribute data-keep."""
    texts, facts, labels = [], [], []
    parts: list[str] = []
    linked = 0
    in_link = keep = False
    opened = [Element()]
    names: Counter = Counter()
    sizes = [[0, 0]]  # words and linked words by container
    forms: set[int] = set()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            n, at = text.count(" ") + 1, opened[-1]
            linked = min(linked, n)
            texts.append(text)
            facts.append((n, linked / n, 2 if at.aside else int(at.named), at.main, at.container, at.form))
            labels.append(keep)
            sizes[at.container][0] += n
            sizes[at.container][1] += linked
        parts.clear()
        linked = 0

    def end(kinds: Container[str], within: Container[str] = ()) -> None:
        """End the innermost open element of ``kinds`` and all inside it, if none of ``within`` is closer."""
        if any(names[k] for k in kinds):
            for i in range(len(opened) - 1, 0, -1):
                if opened[i].name in within:
                    break
                if opened[i].name in kinds:
                    names.subtract(e.name for e in opened[i:])
                    del opened[i:]
                    break

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                parts.append(text)
                if in_link:
                    linked += len(text.split())
            continue
        name, ends = name.lower(), bool(token[2])
        if name == "a":
            in_link = not ends
        if name in INLINE or name.endswith("-icon"):
            if name == "br":
                parts.append(" ")
            continue
        close()
        keep = not ends and "data-keep" in token[4]
        if ends:
            # An end tag closes the elements left open inside; without a start it closes nothing.
            end({name})
        elif name not in VOID:
            if opened[-1].name == "p":
                end({"p"})
            if name in SIBLINGS:
                end(*SIBLINGS[name])
            above = opened[-1]
            if name not in PIECES:
                sizes.append([0, 0])
            form = 0 if name == "main" else above.form
            if name in PAGE_PARTS:
                forms.discard(form)
            elif name == "form" and not form:
                form = len(sizes) - 1
                forms.add(form)
            # The heading of an article may stand in a header of its own. A page has one main element, and that is in no aside.
            opened.append(Element(
                name, above.container if name in PIECES else len(sizes) - 1,
                name != "main" and (above.aside or name in ASIDE and not (name == "header" and above.main)),
                name != "main" and (above.named or name not in NEVER_ASIDE and named_aside(token[4])), above.main or name in MAIN, form))
            names[name] += 1
    close()
    x = np.zeros((len(texts), len(FEATURES)))
    if texts:
        own = np.array(facts, dtype=float)
        own[np.isin(own[:, 5], list(forms)), 2] = 2
        around = np.array(sizes, dtype=float)[own[:, 4].astype(int)]
        x[:, :2], x[:, 7:] = own[:, :2], own[:, 2:4]
        x[1:, 2:4], x[:-1, 4:6] = own[:-1, :2], own[1:, :2]
        x[:, 6] = around[:, 1] / around[:, 0]
    return texts, x, labels


@lru_cache(maxsize=1)
def block_tree() -> Tree:
    """The decision tree for blocks, grown on the labelled pages."""
    pages = files("sparkrisk.llm").joinpath("labelled_pages.html").read_text("utf-8").split("<page>")[1:]
    found = [blocks(p) for p in pages]
    return fit_local_boost(np.concatenate([x for _, x, _ in found]), np.concatenate([k for *_, k in found]).astype(int),
                           2, rounds=1, depth=5, learning_rate=1.0, min_child_weight=0.4).rounds[0][1]


def main_text(page: str | None) -> str:
    """Main text of a page, one line for each block; empty if there is none."""
    texts, x, _ = blocks(page or "")
    if not texts:
        return ""
    return "\n".join(t for t, v in zip(texts, block_tree().predict(x), strict=True) if v > 0)


def extract_main_text(page: Column) -> Column:
    """Main text of a column of pages; null pages give an empty text."""
    share_package(SparkSession.active())

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(p) for p in batch], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length of every page."""
    return spark.read.parquet(f"{data_dir}/pages.parquet") \
        .select("page_id", "url", extract_main_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
