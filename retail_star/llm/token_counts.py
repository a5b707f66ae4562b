"""Token counts that survive edits: only what an edit touches is encoded again.

A text is cut into pieces at places no pre-token can cross. The pieces are the
leaves of a segment tree that sums characters and tokens. An edit finds its
pieces by descending the tree, encodes their new text, with a neighbour where the
cut between them no longer holds, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

# How byte-level BPE of this family splits text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 500

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+\d{1,3}[ (]{1,2}\d{2,4}[) -]{1,2}\d{3}[ -]\d{2,4}")


class Edit(NamedTuple):
    """Replace the characters from ``start`` up to ``end`` by ``text``."""

    start: int
    end: int
    text: str


def load_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """The vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def _may_cut(before: str, after: str) -> bool:
    """True between a word and a single space that leads the next word."""
    return bool(before) and not before[-1].isspace() and after[:1] == " " and len(after) > 1 and not after[1].isspace()


def _pieces(text: str) -> list[str]:
    pieces, start = [], 0
    while start < len(text):
        at = start + PIECE_CHARS
        while (at := text.find(" ", at)) > 0 and not _may_cut(text[at - 1], text[at:at + 2]):
            at += 1
        pieces.append(text[start:at] if at > 0 else text[start:])
        start = at if at > 0 else len(text)
    return pieces


class TokenTree:
    """The token count of one text, kept up to date through edits."""

    def __init__(self, text: str, count: Callable[[str], int]) -> None:
        self.count = count
        self.pieces = _pieces(text) or [""]
        self.leaves = 1 << (len(self.pieces) - 1).bit_length()
        self.chars, self.sums = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        self.encoded_chars = 0
        for i, piece in enumerate(self.pieces):
            self._encode(i, piece)
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)
        self.encoded_chars = 0

    @property
    def tokens(self) -> int:
        return self.sums[1]

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def _encode(self, i: int, piece: str) -> None:
        self.pieces[i] = piece
        self.chars[self.leaves + i], self.sums[self.leaves + i] = len(piece), self.count(piece) if piece else 0
        self.encoded_chars += len(piece)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The piece that holds character ``at``, and the place in it; a text's end belongs to its last piece."""
        at, node = min(at, self.chars[1]), 1
        while node < self.leaves:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.leaves, at

    def _next(self, i: int, step: int) -> int | None:
        """The nearest piece with text on one side."""
        i += step
        while 0 <= i < len(self.pieces):
            if self.pieces[i]:
                return i
            i += step
        return None

    def edit(self, change: Edit) -> None:
        """Apply one edit; offsets refer to the text as it is now."""
        first, start = self._find(change.start)
        last, end = self._find(max(change.end, change.start))
        new = self.pieces[first][:start] + change.text + self.pieces[last][end:]
        touched = set(range(first, last + 1))
        while (i := self._next(min(touched), -1)) is not None and not _may_cut(self.pieces[i], new):
            new = self.pieces[i] + new
            touched.add(i)
        while (i := self._next(max(touched), 1)) is not None and not _may_cut(new, self.pieces[i]):
            new += self.pieces[i]
            touched.add(i)
        for i in touched:
            self._encode(i, new if i == first else "")
        nodes = {(self.leaves + i) // 2 for i in touched} - {0}
        while nodes:
            for node in nodes:
                self._add_up(node)
            nodes = {node // 2 for node in nodes} - {0}


def personal_data_masks(text: str) -> list[Edit]:
    """Edits that replace e-mail addresses and international telephone numbers."""
    found = [Edit(m.start(), m.end(), "<email>") for m in EMAIL.finditer(text)]
    return found + [Edit(m.start(), m.end(), "<phone>") for m in PHONE.finditer(text)]


def token_counts(docs: DataFrame, ranks: dict[bytes, int],
                 find_edits: Callable[[str], list[Edit]] = personal_data_masks) -> DataFrame:
    """Tokens of every text before and after its edits.

    Returns doc_id, n_tokens, n_edits, n_tokens_edited and encoded_chars, the
    characters encoded again. Needs doc_id and text; a null text has no tokens.
    Edits must not overlap; they are applied from the last to the first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tree = TokenTree(text or "", count)
                before, edits = tree.tokens, sorted(find_edits(text or ""), reverse=True)
                for change in edits:
                    tree.edit(change)
                rows.append((before, len(edits), tree.tokens, tree.encoded_chars))
            part = pd.DataFrame(rows, columns=["n_tokens", "n_edits", "n_tokens_edited", "encoded_chars"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), part], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_tokens long, n_edits long, n_tokens_edited long, encoded_chars long")
