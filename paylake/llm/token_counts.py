"""Counts word pieces by greedy longest match, in time linear in the text.

The vocabulary is a trie. Where a text leaves the trie, a failure link leads to
the node for what is still unmatched, and the number of pieces given up on the
way is stored with the link. So no character is read twice and no piece is built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CACHED_WORDS = 1 << 18  # words whose count a Python worker remembers


class PieceCounter:
    """Greedy longest-match counts for a vocabulary of byte strings that holds every single byte."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.child: dict[int, int] = {}  # node * 256 + byte -> node; the root is 0
        whole = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                step = node << 8 | byte
                if step not in self.child:
                    self.child[step] = len(whole)
                    whole.append(False)
                node = self.child[step]
            whole[node] = True
        self.link = [0] * len(whole)
        self.popped = [0] * len(whole)
        by_parent: dict[int, list[tuple[int, int]]] = {}
        for step, node in self.child.items():
            by_parent.setdefault(step >> 8, []).append((step & 255, node))
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in by_parent.get(parent, ()):
                    below.append(node)
                    if whole[node]:
                        self.popped[node] = 1  # the node's string is itself a piece; nothing remains
                        continue
                    count, at = self.popped[parent], self.link[parent]
                    while at << 8 | byte not in self.child:
                        count += self.popped[at]
                        at = self.link[at]
                    self.link[node], self.popped[node] = self.child[at << 8 | byte], count
            level = below

    def count(self, word: bytes) -> int:
        child, link, popped = self.child, self.link, self.popped
        node = total = 0
        for byte in word:
            while (after := child.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
            node = after
        while node:
            total += popped[node]
            node = link[node]
        return total


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every document.

    A text splits at spaces, and every word but the first keeps the space before
    it, as the vocabulary's pieces do. A null or empty text has no tokens.
    Repeated rows each return a row; other columns are ignored.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter(base64.b64decode(line.split()[0]) for line in ranks.value.splitlines() if line)

        class Words(dict):
            def __missing__(self, word: str) -> int:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                found = self[word] = pieces.count(b" " + word.encode("utf-8", "surrogatepass"))
                return found

        known = Words().__getitem__
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                first, *rest = (text.as_py() or "").split(" ")
                words.append(len(rest) + 1 if first or rest else 0)
                tokens.append(pieces.count(first.encode("utf-8", "surrogatepass")) + sum(map(known, rest)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
