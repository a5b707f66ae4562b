"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

A leaf block is the text between two block-level tags. Its features are the
tags, classes and ids around it and the shape of its text. The field labels the
blocks of a page as article or not, together, and Viterbi decoding picks the
best sequence.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# A quote opens a value only after an equals sign. Nothing that matched is tried in another way, so long broken pages take no longer.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^<>]*+>""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")

# Elements whose content is no text of the page.
HIDDEN = {"script", "style", "title", "template", "svg", "textarea", "select", "iframe"}
NESTING = {"template", "svg", "select"}  # those whose content is markup; that of the others runs to the next closing tag
# Elements that stand inside a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr", "br", "object", "param"}
# The elements of formulas, which stand inside a line as well.
INLINE |= {"math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded",
           "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable",
           "mtd", "mtext", "mtr", "munder", "munderover", "none", "semantics", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An opening tag of the key closes open elements of the listed kinds.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Block:
    text: str
    tags: tuple[str, ...]
    names: frozenset[str]
    linked: int
    main: bool


def _is_empty(tag: str, attributes: str) -> bool:
    return tag == "svg" and attributes.endswith("/")


def _hidden_ends(page: str, tag: str) -> dict[int, int]:
    """Where the content of each hidden element of a kind ends, by where it starts; unclosed ones are left out."""
    ends, opened = {}, []
    for m in TOKEN.finditer(page):
        if not m.group(2) or m.group(2).lower() != tag:
            continue
        if not m.group(1):
            if not _is_empty(tag, m.group(3)):
                opened.append(m.end())
        elif opened:
            ends[opened.pop()] = m.end()
    return ends


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, character references decoded, white space turned into single spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], bool]] = []
    parts: list[str] = []
    state = {"linked": 0, "link": 0}
    page = page or ""
    ends: dict[str, dict[int, int]] = {}
    unclosed: set[str] = set()

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            names = frozenset().union(*(names for _, names, _ in stack))
            blocks.append(Block(text, tuple(t for t, _, _ in stack), names, state["linked"], any(m for _, _, m in stack)))
        parts.clear()
        state["linked"] = 0

    at = 0
    while m := TOKEN.search(page, at):
        plain = page[at:m.start()]
        at = m.end()
        parts.append(plain)
        if state["link"]:
            state["linked"] += len(plain)
        if not m.group(2):
            continue
        tag, closing, attributes = m.group(2).lower(), bool(m.group(1)), m.group(3)
        if tag in NESTING and not closing:
            if tag not in ends:
                ends[tag] = _hidden_ends(page, tag)
            at = ends[tag].get(at, at)
        elif tag in HIDDEN and not closing:
            end = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                at = len(page)
            else:
                unclosed.add(tag)
        elif tag in INLINE:
            if tag == "a":
                state["link"] = int(not closing)
            elif tag == "br":
                parts.append(" ")
        else:
            end_block()
            if closing:
                if any(t == tag for t, _, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in VOID:
                if stack and stack[-1][0] in CLOSES.get(tag, {"p"}):
                    stack.pop()
                names = frozenset(p for v in NAMED.findall(attributes) for p in NAME_PART.findall("".join(v).lower())) if attributes else frozenset()
                stack.append((tag, names, "data-main" in attributes))
    parts.append(page[at:])
    end_block()
    return blocks


def features(blocks: list[Block]) -> list[list[str]]:
    out = []
    for i, b in enumerate(blocks):
        n = len(b.text)
        sentences = sum(b.text.count(c) for c in ".!?")
        own = ["bias", f"leaf {b.tags[-1] if b.tags else ''}", f"length {min(n, 2000).bit_length()}",
               f"links {round(4 * min(b.linked / n, 1))}", f"sentences {min(sentences, 3)}", f"ends {b.text[-1] in '.!?:'}",
               f"first {i == 0}", f"last {i == len(blocks) - 1}"]
        own += [f"in {t}" for t in set(b.tags)]
        own += [f"named {n}" for n in b.names]
        if "©" in b.text:
            own.append("copyright")
        out.append(own)
    return out


@dataclass
class Model:
    """Scores that favour the label article: by feature, and by the labels of neighbours."""

    weights: dict[str, float]
    moves: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """Viterbi: the best sequence of labels for the whole page."""
        (stay_out, enter), (leave, stay_in) = self.moves.tolist()
        out, inside, back = 0.0, 0.0, []
        for i, own in enumerate(features(blocks)):
            score = sum(self.weights.get(f, 0.0) for f in own)
            if i:
                from_out, from_in = (out + stay_out, inside + leave), (out + enter, inside + stay_in)
                back.append((from_out[1] > from_out[0], from_in[1] > from_in[0]))
                out, inside = max(from_out), max(from_in)
            inside += score
        labels = [inside > out] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[str], steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> Model:
    """Fit the field to pages whose article blocks carry ``data-main``, by gradient ascent on its likelihood."""
    parsed = [b for b in map(leaf_blocks, pages) if b]
    rows = [features(b) for b in parsed]
    index = {f: i for i, f in enumerate(sorted({f for page in rows for own in page for f in own}))}
    longest = max(map(len, parsed))
    x = np.zeros((len(parsed), longest, len(index)), np.float32)
    y = np.zeros((len(parsed), longest), np.int64)
    here = np.zeros((len(parsed), longest), bool)
    for p, (blocks, page) in enumerate(zip(parsed, rows, strict=True)):
        for i, (b, own) in enumerate(zip(blocks, page, strict=True)):
            x[p, i, [index[f] for f in own]] = 1
            y[p, i], here[p, i] = b.main, True
    flat = x[here]
    pairs = here[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)], float)
    w, moves = np.zeros(len(index)), np.zeros((2, 2))
    momentum = [np.zeros_like(w), np.zeros_like(moves), np.zeros_like(w), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        scores = np.zeros((*here.shape, 2))
        scores[here, 1] = flat @ w
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for i in range(1, longest):
            reach = np.logaddexp.reduce(forward[:, i - 1, :, None] + moves, axis=1) + scores[:, i]
            forward[:, i] = np.where(here[:, i, None], reach, forward[:, i - 1])
        for i in range(longest - 2, -1, -1):
            reach = np.logaddexp.reduce(moves + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], axis=2)
            backward[:, i] = np.where(here[:, i + 1, None], reach, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        inside = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
        both = np.exp(forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None])
        gradients = [((y - inside)[here] @ flat) / len(parsed) - penalty * w,
                     (seen - both[pairs].sum(axis=0)) / len(parsed) - penalty * moves]
        for k, (value, g) in enumerate(zip((w, moves), gradients, strict=True)):
            momentum[k] = 0.9 * momentum[k] + 0.1 * g
            momentum[k + 2] = 0.99 * momentum[k + 2] + 0.01 * g * g
            value += rate * (momentum[k] / (1 - 0.9 ** step)) / (np.sqrt(momentum[k + 2] / (1 - 0.99 ** step)) + 1e-8)
    return Model({f: float(w[i]) for f, i in index.items()}, moves)


def main_text(page: str | None, model: Model) -> str:
    """The article's blocks, joined by an empty line."""
    blocks = leaf_blocks(page)
    return "\n\n".join(b.text for b, keep in zip(blocks, model.decode(blocks), strict=True) if keep)


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """page_id, url and the main text of every row of ``pages``; empty for a null page or one without an article."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(p, model) for p in batch["html"]]})

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInPandas(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
