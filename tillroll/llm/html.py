"""Main text of web pages from a probabilistic model over the page's tree.

Every block element and every run of text is a node that either belongs to the
article or not. Nodes carry evidence (tag, words of class, id and role, length,
share of link text), and a parent and its child tend to agree. Messages passed
up and then down the tree give each node's probability of being article text
given the whole page. Both kinds of potentials are counted on pages that mark
their article, and start from the prior odds below where pages show nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import pages

#: A comment, a declaration, a tag or text. Quotes count only where an attribute's value begins.
TOKENS = r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)(%s)>|([^<]+|<)"""
TOKEN = re.compile(TOKENS % r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?)*+""", re.DOTALL)
#: The same for the rest of a page in which a quote never ends.
UNQUOTED_TOKEN = re.compile(TOKENS % "[^>]*+", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is never text of the page; the text around them runs on. Annotations repeat a formula in a form that is not shown.
SKIPPED = frozenset("script style noscript template svg iframe object select textarea button title annotation annotation-xml".split())
#: Of these, the ones whose content runs to the end of the page if no end tag follows.
RAW = frozenset({"script", "style"})
#: Elements of formulas, which stand inside a line of text.
MATH = frozenset("math maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
                 "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Elements inside a line of text; all others start a new block.
INLINE = MATH | frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Inline elements that part the words around them.
PARTING = frozenset("br mspace mtd mtr".split())
#: Elements that a slash at the end of their tag closes.
FOREIGN = frozenset({"svg", "annotation", "annotation-xml"})
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A paragraph ends where another block starts; a list item, row or cell ends at the next of its kind.
SELF_ENDING = {"li": "li", "tr": "tr", "td": "td", "th": "th", "dt": "dd", "dd": "dt", "option": "option"}
#: Words of class, id and role that name something other than the article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie footer form header menu modal nav navbar navigation newsletter "
    "notice popup promo related reply share sidebar social sponsored subscribe widget".split())
#: Prior odds that a node with this evidence is article text.
PRIOR_ODDS = {"article": 20, "main": 20, "p": 3, "h1": 3, "blockquote": 3, "pre": 3, "side": 0.02, "nav": 0.02, "footer": 0.02, "header": 0.05,
              "aside": 0.02, "form": 0.02, "menu": 0.02, "dialog": 0.02, "long": 3, "links": 0.1}
KNOWN = frozenset("article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tr td th blockquote pre figure figcaption nav footer "
                  "header aside form menu dialog body html head address details summary fieldset".split())
ARTICLE, SIDE = frozenset({"article", "main"}), frozenset({"nav", "footer", "header", "aside", "form", "menu", "dialog", "side"})
#: Weight of the priors against observed shares.
SMOOTHING = 1e-3


@dataclass
class Node:
    parent: int
    evidence: tuple[str, ...]
    text: str | None = None


def parse(page: str | None) -> list[Node]:
    """The block elements and text runs of a page in page order, the root first.

    Tolerates missing and stray end tags. A hidden element without an end tag
    of its own hides the text up to the next block.
    """
    page = page or ""
    last_tag_end, token = page.rfind(">"), TOKEN
    ends: dict[str, list[re.Match[str]]] = {}
    open_names: Counter[str] = Counter()
    muted = False
    nodes = [Node(-1, ("other",))]
    opened: list[tuple[str, int]] = [("", 0)]
    parts: list[str] = []
    links = linked = 0

    def close_run() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            length = "short" if len(text) < 25 else "line" if len(text) < 100 else "long"
            nodes.append(Node(opened[-1][1], (length, "links" if 2 * linked > len(text) else "plain"), text))
        parts.clear()
        linked = 0

    def close_to(depth: int) -> None:
        close_run()
        open_names.subtract(name for name, _ in opened[depth:])
        del opened[depth:]

    def hidden_until(name: str, at: int) -> int | None:
        """Where the element that has just begun ends; None if it has no end tag of its own."""
        if name not in ends:
            ends[name] = list(re.finditer(rf"<(/?){name}\b[^>]*>", page, re.IGNORECASE))
        following = bisect_left(ends[name], at, key=re.Match.start)
        if name in RAW:
            following = next((i for i in range(following, len(ends[name])) if ends[name][i][1]), len(ends[name]))
        if following == len(ends[name]):
            return len(page) if name in RAW else None
        return ends[name][following].end() if ends[name][following][1] else None

    at = 0
    while match := token.match(page, at):
        if match[4] == "<" and at < last_tag_end and token is TOKEN and page[at + 1:at + 2].strip("/").isalpha():
            token = UNQUOTED_TOKEN
            continue
        if at > last_tag_end:
            parts.append("" if muted else unescape(page[at:]))
            break
        at = match.end()
        ending, name, attributes, text = match.groups()
        if text is not None:
            if muted:
                continue
            parts.append(unescape(text))
            linked += len(text) if links else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links = 0 if ending else 1
            elif name in PARTING:
                parts.append(" ")
            continue
        if name in SKIPPED:
            if not ending and not (name in FOREIGN and attributes.endswith("/")):
                end = hidden_until(name, at)
                muted, at = end is None, end or at
            continue
        links, muted = 0, False
        if ending:
            if open_names[name] > 0:
                close_to(next(i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name))
            else:
                close_run()
            continue
        if opened[-1][0] == "p" or opened[-1][0] in (name, SELF_ENDING.get(name)) and name in SELF_ENDING:
            close_to(len(opened) - 1)
        close_run()
        if name not in VOID:
            words = {word for groups in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(groups).lower())} if attributes else set()
            evidence = (name if name in KNOWN else "other", *(("side",) if words & SIDE_WORDS else ()))
            nodes.append(Node(opened[-1][1], evidence))
            opened.append((name, len(nodes) - 1))
            open_names[name] += 1
    close_run()
    return nodes


def marked_labels(nodes: list[Node]) -> list[bool] | None:
    """Whether each node lies in the element a page marks as its article, side matter excepted; None if it marks none."""
    labels: list[bool] = []
    for node in nodes:
        inside = node.parent >= 0 and labels[node.parent] or not ARTICLE.isdisjoint(node.evidence)
        labels.append(inside and SIDE.isdisjoint(node.evidence))
    return labels if any(labels) else None


class TreeModel:
    """Odds of the evidence, and how likely a child is article text given its parent."""

    def __init__(self, counts: dict[str, int]):
        inside, outside = max(counts.get("1", 0), 1), max(counts.get("0", 0), 1)
        evidence = {name for names in (KNOWN, PRIOR_ODDS, ("other", "short", "line", "plain")) for name in names}
        self.odds = {}
        for name in evidence:
            prior = PRIOR_ODDS.get(name, 1)
            self.odds[name] = ((counts.get("1" + name, 0) / inside + SMOOTHING * prior / (1 + prior))
                               / (counts.get("0" + name, 0) / outside + SMOOTHING / (1 + prior)))
        # a run of text follows its element more closely than an element follows the one around it
        self.links = {kind: self._link(counts, kind, enter) for kind, enter in (("run", 0.5), ("element", 5))}

    @staticmethod
    def _link(counts: dict[str, int], kind: str, enter: float) -> tuple[float, float]:
        """Chance of a child being article text below a parent that is, and below one that is not."""
        inside, entered, left, outside = (counts.get(pair + kind, 0) for pair in ("11", "01", "10", "00"))
        return (inside + 95) / (inside + left + 100), (entered + enter) / (entered + outside + 100)

    def probabilities(self, nodes: list[Node]) -> list[float]:
        """Probability of each node being article text, by sum-product over the tree."""
        up, links = [], [self.links["element" if node.text is None else "run"] for node in nodes]
        for node in nodes:
            odds = 1.0
            for name in node.evidence:
                odds *= self.odds.get(name, 1.0)
            up.append(odds)
        sent = [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = odds = min(max(up[i], 1e-30), 1e30)
            stay, enter = links[i]
            sent[i] = (stay * odds + 1 - stay) / (enter * odds + 1 - enter)
            up[nodes[i].parent] *= sent[i]
        down = [0.0] * len(nodes)
        down[0] = up[0] = min(max(up[0], 1e-30), 1e30) * 0.01
        for i in range(1, len(nodes)):
            rest = down[nodes[i].parent] / sent[i]
            stay, enter = links[i]
            down[i] = min(max(up[i] * (rest * stay + enter) / (rest * (1 - stay) + 1 - enter), 1e-30), 1e30)
        return [odds / (1 + odds) for odds in down]

    def main_text(self, page: str | None) -> str:
        nodes = parse(page)
        return "\n".join(node.text for node, chance in zip(nodes, self.probabilities(nodes)) if node.text and chance > 0.5)


def train(table: DataFrame, max_pages: int = 2_000) -> TreeModel:
    """Count the potentials on at most ``max_pages`` pages, chosen by a hash of their id, that mark their article."""
    chosen = table.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for page in batch["html"]:
                nodes = parse(page)
                labels = marked_labels(nodes)
                for node, label in zip(nodes, labels or []):
                    own = str(int(label))
                    counts.update([own, *(own + name for name in node.evidence)])
                    if node.parent >= 0:
                        counts[str(int(labels[node.parent])) + own + ("element" if node.text is None else "run")] += 1
        yield pd.DataFrame({"name": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})

    rows = table.join(F.broadcast(chosen), "page_id").select("html").mapInPandas(count, "name string, n long")
    # the names are the known tags and a few kinds of evidence
    return TreeModel({row["name"]: row["n"] for row in rows.groupBy("name").agg(F.sum("n").alias("n")).collect()})


def extract_text(table: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length; null and text-free pages give an empty text."""
    model = model or train(table)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [model.main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(text) for text in texts]})

    return table.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(pages(spark, root))
