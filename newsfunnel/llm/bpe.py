"""Byte-level BPE encoding and decoding with a compiled tokenization automaton.

The automaton reads tokens and accepts exactly the token sequences that BPE
produces.  It starts with one state in which every byte may follow every byte.
Each merge `left + right -> joined`, in order, adds an arc for the joined token
(entered wherever `left` was, leading to the state behind `right`) and forbids
`right` directly behind `left`.  States and arc labels that stay alike share a
row or a column of one bit table.

A word is encoded by following the table over its bytes: every prefix has
exactly one accepted path.  Decoding emits the bytes that label the arcs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.llm.common import text_or_empty, worker_object

# The split pattern of byte-level BPE vocabularies: contractions, words,
# numbers and signs with the blank before them, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank that does not begin a word; texts without one can be cut at every blank.
_LOOSE_BLANK = re.compile(r" (?=\s|\Z)")
_MEMO_ENTRIES = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, as letter -> byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The compiled automaton of one vocabulary."""

    def __init__(self, definition: str):
        """`definition`: the JSON text of a `tokenizers` file with a byte-level BPE model."""
        spec = json.loads(definition)
        letters = byte_letters()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(t): i for t, i in vocab.items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.labels = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.starts = {b[:n] for b in self.ids for n in range(1, len(b) + 1)}
        self._compile([(self.ids[to_bytes(a)], self.ids[to_bytes(b)], self.ids[to_bytes(a + b)]) for a, b in merges])
        self._memo: dict[str, bytes] = {}

    def _compile(self, merges: list[tuple[int, int, int]]) -> None:
        size = max(self.labels, default=0) + 1
        state, label = np.zeros(size, np.int32), np.zeros(size, np.int32)
        in_state, in_label = [sum(len(b) == 1 for b in self.ids)], [sum(len(b) == 1 for b in self.ids)]
        states, labels = self._table_size(merges, in_state[0])
        allowed = np.ones((states, labels), bool)

        def own(of: np.ndarray, token: int, members: list[int], copy) -> None:
            """Give `token` a row or column that no other token shares."""
            if members[of[token]] > 1:
                members[of[token]] -= 1
                copy(len(members), of[token])
                of[token] = len(members)
                members.append(1)

        def copy_state(new: int, old: int) -> None:
            allowed[new] = allowed[old]

        def copy_label(new: int, old: int) -> None:
            allowed[:, new] = allowed[:, old]

        for left, right, joined in merges:
            state[joined], label[joined] = state[right], label[left]
            in_state[state[right]] += 1
            in_label[label[left]] += 1
            own(state, left, in_state, copy_state)
            own(label, right, in_label, copy_label)
            allowed[state[left], label[right]] = False
            if left == right:  # a run is joined from its start, so a single never stands before a pair
                own(label, joined, in_label, copy_label)
                allowed[state[left], label[joined]] = False
        self.state, self.label = state.tolist(), label.tolist()
        self.allowed = [row.tobytes() for row in np.packbits(allowed, axis=1, bitorder="little")]

    @staticmethod
    def _table_size(merges: list[tuple[int, int, int]], singles: int) -> tuple[int, int]:
        """Rows and columns that compiling `merges` needs at most."""
        state: dict[int, int] = {}
        label: dict[int, int] = {}
        sizes = []
        for groups, source, target in ((state, 1, 0), (label, 0, 1)):
            members = [singles]
            for merge in merges:
                group = groups.get(merge[source], 0)
                groups[merge[2]] = group
                members[group] += 1
                for token in (merge[target], merge[2])[: 2 if merge[0] == merge[1] else 1]:
                    if members[groups.get(token, 0)] > 1:
                        members[groups.get(token, 0)] -= 1
                        groups[token] = len(members)
                        members.append(1)
            sizes.append(len(members))
        return sizes[0], sizes[1]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word: the only accepted path over its bytes.

        Longer arcs are tried first.  A state from which a place leads nowhere
        is remembered, so no place is tried twice from one state.
        """
        ids, state, label, allowed = self.ids, self.state, self.label, self.allowed
        path, at, end, row, dead = [], 0, len(word), None, set()
        to = self._reach(word, 0)
        while at < end:
            while to > at:
                token = ids.get(word[at:to])
                if token is not None and (row is None or row[label[token] >> 3] >> (label[token] & 7) & 1) and (
                        not dead or (to, state[token]) not in dead):
                    break
                to -= 1
            else:
                if not path:
                    raise ValueError(f"the vocabulary has no tokens for {word!r}")
                last = path.pop()
                dead.add((at, state[last]))
                to = at - 1
                at -= len(self.labels[last])
                row = allowed[state[path[-1]]] if path else None
                continue
            path.append(token)
            row = allowed[state[token]]
            at = to
            to = self._reach(word, at)
        return path

    def _reach(self, word: bytes, at: int) -> int:
        """An end that no token starting at `at` goes beyond."""
        to = len(word)
        if to - at > 16:
            to = at + 1
            while to < len(word) and word[at:to + 1] in self.starts:
                to += 1
        return to

    def _part(self, text: str) -> bytes:
        """Ids of a stretch that no token crosses, as 32-bit integers."""
        found = self._memo.get(text)
        if found is None:
            if len(self._memo) >= _MEMO_ENTRIES:
                self._memo.clear()
            found = b"".join(self._word(w) for w in PIECES.findall(text))
            self._memo[text] = found
        return found

    def _word(self, word: str) -> bytes:
        found = self._memo.get(word)
        if found is None:
            found = self._memo[word] = np.array(self.encode_word(word.encode()), "<i4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as consecutive 32-bit integers.

        The strings of special tokens stand for those tokens.
        """
        if self.special and any(s in text for s in self.special):
            cut = re.split("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
            return b"".join(np.array([self.special[c]], "<i4").tobytes() if i % 2 else self.encode_plain(c)
                            for i, c in enumerate(cut))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if _LOOSE_BLANK.search(text):
            return b"".join(self._word(w) for w in PIECES.findall(text))
        first, *rest = text.split(" ")
        return b"".join([self._part(first), *map(self._part, [" " + r for r in rest])])

    def decode(self, ids: list[int]) -> str:
        """The text of a token sequence; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")

    def __getstate__(self):
        return {**self.__dict__, "_memo": {}}


def compile_file(path: str) -> TokenAutomaton:
    with open(path, encoding="utf-8") as file:
        return TokenAutomaton(file.read())


def encode_texts(docs: DataFrame, automaton: TokenAutomaton) -> DataFrame:
    """(doc_id, ids, decoded) for every row: the token ids of the whole text, and the text they decode to.

    NULL counts as the empty text, which has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_object(("automaton", len(shared.value.labels), hash(shared.value.allowed[-1])), lambda: shared.value)
        for batch in batches:
            for start in range(0, max(1, batch.num_rows), 1000):
                part = batch.slice(start, 1000)
                codes = [model.encode(t) for t in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype=np.int32)
                ids = np.frombuffer(b"".join(codes), "<i4")
                texts = [model.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(texts, pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>, decoded string"))
