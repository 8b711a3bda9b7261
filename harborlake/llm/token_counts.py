"""Token counts by greedy longest match, in time linear in the text.

The vocabulary's trie gets failure links: where no longer match exists, the
link leads to the node of what is left after the tokens found so far, and the
node knows how many those are.  Counting therefore never builds a token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = 256
MEMO_WORDS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def read_vocabulary(path: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """Tokens of a tokenizer file as byte sequences, those that close a word with ``WORD_END`` last."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    out = []
    for token in vocabulary:
        stem = token.removesuffix(word_end)
        if all(x in letters for x in stem) and token:
            out.append((*(letters[x] for x in stem), *[WORD_END] * (stem != token)))
    return out


class Matcher:
    """Counts tokens of single words; a word that cannot be matched counts as one."""

    def __init__(self, tokens: list[tuple[int, ...]]):
        self.step: dict[int, int] = {}
        self.link, self.popped = [-1], [0]
        order, whole = [(0, 0, 0)], set()
        for token in sorted({*tokens, (WORD_END,)}, key=len):
            node = 0
            for symbol in token:
                key = node << 9 | symbol
                if key not in self.step:
                    self.step[key] = len(self.link)
                    order.append((len(self.link), node, symbol))
                    self.link.append(-1)
                    self.popped.append(0)
                node = self.step[key]
            whole.add(node)
        depth = [0] * len(order)
        for node, parent, _ in order[1:]:
            depth[node] = depth[parent] + 1
        for node, parent, symbol in sorted(order[1:], key=lambda x: depth[x[0]]):
            if node in whole:
                # A word may end after any token: an end mark that is left over costs nothing.
                self.link[node], self.popped[node] = 0, int(node != self.step[WORD_END])
                continue
            at, popped = self.link[parent], self.popped[parent]
            while at >= 0 and (at << 9 | symbol) not in self.step:
                popped += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.step[at << 9 | symbol], popped

    def count(self, word: bytes) -> int:
        step, link, popped = self.step, self.link, self.popped
        node = total = 0
        for symbol in (*word, WORD_END):
            while (following := step.get(node << 9 | symbol)) is None:
                if link[node] < 0:
                    return 1
                total += popped[node]
                node = link[node]
            node = following
        while node:
            if link[node] < 0:
                return 1
            total += popped[node]
            node = link[node]
        return total


class _Memo(dict):
    """Counts of words already met by the task."""

    def __init__(self, matcher: Matcher):
        super().__init__()
        self.matcher = matcher

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = n = self.matcher.count(word)
        return n


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_tokens`` of the lower-cased text.

    Words end at ASCII white space.  ``vocabulary`` is a tokenizer file with byte-level tokens
    and marked word ends; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.  Null
    and empty texts have no tokens.  Repeated rows are counted alike.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Memo(Matcher(shared.value))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").lower().encode().split()
                words.append(len(found))
                tokens.append(sum(map(memo.__getitem__, found)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                  names=["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_tokens long")
