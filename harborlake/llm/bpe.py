"""Byte-pair encoding of texts with a tokenizer file, and decoding of the tokens.

A word's parts lie in one list of boundaries with a list of ranks beside it, one
for each pair of neighbours.  The pair of least rank is merged by deleting the
boundary between its parts, which changes at most the two ranks next to it.
Words too long for scanning the list again and again keep their ranks in a heap.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from harborlake.llm.token_counts import byte_letters

# The words of byte-level tokenizers: contractions, letters, digits, other signs, white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_WORD = 100
MEMO_WORDS = 1 << 19
BATCH_BYTES = 1 << 25
NEVER = 1 << 60


class Memo(dict):
    """The token ids of words, worked out when first asked for."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        ids = self.codec.word_ids(data)
        if len(data) <= SHORT_WORD:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes with the vocabulary and the merges of one tokenizer file.

    It remembers the token ids of short words, for as long as its process lives.
    """

    def __init__(self, tokenizer: dict):
        if tokenizer["normalizer"] or tokenizer["pre_tokenizer"]["type"] != "ByteLevel" \
                or tokenizer["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level tokenizers are supported")
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[x] for x in token) if all(x in letters for x in token) else token.encode()

        model = tokenizer["model"]
        self.ids = {raw(token): k for token, k in model["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(merges)}
        self.added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.pieces = {k: token for token, k in self.ids.items()} | {k: raw(x) for x, k in self.added.items()}
        self.words = regex.compile(WORD)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.known: set[str] = set()
        self.memo = Memo(self)

    def boundaries(self, word: bytes) -> list[int]:
        """Where the tokens of a word begin, and its end."""
        if len(word) > SHORT_WORD:
            return self._long_boundaries(word)
        ranks, at = self.ranks, list(range(len(word) + 1))
        near = [ranks.get((word[k:k + 1], word[k + 1:k + 2]), NEVER) for k in range(len(word) - 1)]
        while near and (least := min(near)) < NEVER:
            k = near.index(least)
            del at[k + 1], near[k]
            if k:
                near[k - 1] = ranks.get((word[at[k - 1]:at[k]], word[at[k]:at[k + 1]]), NEVER)
            if k < len(near):
                near[k] = ranks.get((word[at[k]:at[k + 1]], word[at[k + 1]:at[k + 2]]), NEVER)
        return at

    def _long_boundaries(self, word: bytes) -> list[int]:
        """The same for a word of any length: parts are linked by their begins, ranks lie in a heap."""
        size, ranks = len(word), self.ranks
        after, before = list(range(1, size + 2)), list(range(-1, size))

        def rank(k: int) -> int:
            middle = after[k]
            return ranks.get((word[k:middle], word[middle:after[middle]]), NEVER) if middle < size else NEVER

        near = [rank(k) for k in range(size)]
        heap = [(r, k) for k, r in enumerate(near) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            r, k = heapq.heappop(heap)
            if near[k] != r:
                continue
            gone = after[k]
            near[gone], after[k] = NEVER, after[gone]
            before[after[k]] = k
            for changed in (before[k], k):
                if changed >= 0:
                    near[changed] = rank(changed)
                    if near[changed] < NEVER:
                        heapq.heappush(heap, (near[changed], changed))
        at = [0]
        while at[-1] < size:
            at.append(after[at[-1]])
        return at

    def word_ids(self, word: bytes) -> bytes:
        """The token ids of a word as little-endian 32-bit numbers."""
        return np.array([self.ids[word[a:b]] for a, b in pairwise(self.boundaries(word))], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit token ids; incomplete characters become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def split(self, text: str) -> list[str]:
        """The words of a text.

        Whether a new character is a letter depends on the Unicode version, so texts with
        characters that this Python does not know are split by the tokenizer library.
        """
        if not text.isascii() and not self.known.issuperset(text):
            used = set(text)
            if any(unicodedata.category(x) == "Cn" for x in used - self.known):
                return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
            self.known |= used
        return self.words.findall(text)

    def encode(self, text: str) -> bytes:
        """The token ids of a text; added tokens written in it are single tokens."""
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += map(self.memo.__getitem__, self.split(text[at:found.start()]))
            out.append(np.array([self.added[found.group()]], "<u4").tobytes())
            at = found.end()
        out += map(self.memo.__getitem__, self.split(text[at:]))
        return b"".join(out)


def _in_parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in pieces of bounded size, or of one row."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + BATCH_BYTES)))
        yield batch.slice(first, last - first)
        first = last


def _codec(df: DataFrame, tokenizer: str | None):
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(Codec(json.load(file)))


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and ``token_ids``.

    The ids are little-endian unsigned 32-bit numbers in one binary value.  ``tokenizer`` is
    a file of a byte-level tokenizer; by default ``byte_bpe_50k.json`` in the folder
    TOKENIZER_DIR.  Null and empty texts have no tokens, repeated rows are encoded alike, and
    other columns are ignored.
    """
    shared = _codec(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch, "text"):
                ids = [shared.value.encode(text.as_py() or "") for text in part.column("text")]
                yield pa.record_batch([part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                       pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "token_ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, token_ids binary")


def decode_texts(rows: DataFrame, tokenizer: str | None = None, ids_col: str = "token_ids",
                 text_col: str = "text") -> DataFrame:
    """``rows`` with the text of their token ids in place of the ids (null: empty); other columns stay."""
    shared = _codec(rows, tokenizer)
    kept = [c for c in rows.columns if c not in (ids_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch, ids_col):
                texts = [shared.value.decode(ids.as_py() or b"") for ids in part.column(ids_col)]
                yield pa.record_batch([*map(part.column, kept), pa.array(texts, pa.string())], names=[*kept, text_col])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.select(*kept).dtypes)
    return rows.select(*kept, ids_col).mapInArrow(run, f"{schema}, `{text_col}` string")
