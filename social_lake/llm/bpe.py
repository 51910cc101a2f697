"""Byte-level BPE encoding and decoding, given a vocabulary file.

Texts are split into short words, and each distinct word of a task is merged
once. A word's parts are held as an array of boundaries with the rank of each
adjacent pair beside it: the smallest rank is found by a scan, its boundary is
deleted, and only the ranks next to it are looked up again.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from social_lake.llm.texts import with_text_columns

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = 1 << 62
CACHED_WORDS = 400_000
CACHED_BYTES = 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary in the tokenizers library's JSON format."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the JSON text of the file."""
        spec = json.loads(vocabulary)
        letters = {c: b for b, c in enumerate(byte_letters())}
        raw = lambda token: bytes(letters[c] for c in token)
        ids = {raw(token): i for token, i in spec["model"]["vocab"].items()
               if all(c in letters for c in token)}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: token for token, i in ids.items()}
        self.token_bytes.update({i: content.encode() for content, i in self.specials.items()})
        self.single = [ids[bytes([b])] for b in range(256)]
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            left, right = raw(left), raw(right)
            self.ranks[ids[left], ids[right]] = (rank, ids[left + right])
        self.words = regex.compile(WORDS)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.cache: dict[str, tuple[str, int, bytes]] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [self.single[b] for b in word]
        look = self.ranks.get
        no = (NONE, -1)
        ranks = [look(pair, no) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest is no:
                break
            i = ranks.index(lowest)
            parts[i] = lowest[1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = look((parts[i - 1], parts[i]), no)
            if i < len(ranks):
                ranks[i] = look((parts[i], parts[i + 1]), no)
        return parts

    def merge_long(self, word: bytes) -> list[int]:
        """As :meth:`merge`, for words too long to scan again for every merge: a heap finds the minimum."""
        import heapq

        parts: list[int] = [self.single[b] for b in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (found := self.ranks.get((parts[i], parts[after[i]]))):
                heap.append((found[0], i, parts[i], parts[after[i]])) if not ready else heapq.heappush(
                    heap, (found[0], i, parts[i], parts[after[i]]))

        ready = False
        for i in range(len(parts) - 1):
            offer(i)
        heapq.heapify(heap)
        ready = True
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j] = self.ranks[left, right][1], -1
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p >= 0]

    def word(self, word: str) -> tuple[str, int, bytes]:
        """A word's ids joined by commas, their number, and the bytes they decode to."""
        raw = word.encode()
        ids = self.merge(raw) if len(raw) <= CACHED_BYTES else self.merge_long(raw)
        made = ",".join(map(str, ids)), len(ids), b"".join(map(self.token_bytes.__getitem__, ids))
        if len(raw) <= CACHED_BYTES:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[word] = made
        return made

    def encoded(self, text: str) -> list[tuple[str, int, bytes]]:
        """The words of a whole text, encoded; a special token's own spelling gives that token."""
        out = []
        for piece in self.special_split.split(text) if self.special_split else [text]:
            if piece in self.specials:
                out.append((str(self.specials[piece]), 1, piece.encode()))
            else:
                get, word = self.cache.get, self.word
                out += [get(w) or word(w) for w in self.words.findall(piece)]
        return out

    def encode(self, text: str) -> list[int]:
        return [int(i) for ids, _, _ in self.encoded(text) for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``, special tokens included; broken UTF-8 becomes replacement characters."""
        return b"".join(self.token_bytes[i] for i in ids).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def kept_bpe(vocabulary: str) -> ByteBpe:
    """One encoder for all tasks that a Python worker runs, so that they share its words."""
    return ByteBpe(vocabulary)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", with_ids: bool = True,
                 keep_text: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    ``vocabulary`` is the path of the vocabulary file on the machine that
    builds the query; its content travels with the job. Adds ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256``
    (of the decoded text in UTF-8) and, if ``with_ids``, ``token_ids``. Null
    and empty texts have no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids

    def make():
        bpe = kept_bpe(shared.value)

        def work(texts: list[str]) -> list[list]:
            rows = []
            for text in texts:
                words = bpe.encoded(text)
                ids = ",".join([w[0] for w in words])
                decoded = b"".join([w[2] for w in words]).decode("utf-8", "replace").encode()
                row = [sum([w[1] for w in words]), hashlib.sha256(ids.encode()).hexdigest(),
                       hashlib.sha256(decoded).hexdigest()]
                rows.append(row + [[int(i) for i in ids.split(",")] if ids else []] * with_ids)
            return [list(column) for column in zip(*rows)]

        return work

    return with_text_columns(docs, text, schema, make, keep_text)
