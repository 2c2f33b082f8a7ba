"""Pack tokenized documents into fixed-length training sequences.

Documents are tokenized, cut where they exceed a sequence, and dealt at random
into groups of bounded size.  Each group is packed on its own by first-fit
decreasing: the longest piece first, into the first sequence with room for it.
A tournament tree over the free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.llm.bpe import byte_letters
from newsfunnel.llm.common import scale, text_or_empty, worker_object
from newsfunnel.session import stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_PARTING = "|"
_WORD_END = "</w>"
_BYTE_LETTERS = {byte: letter for letter, byte in byte_letters().items() if byte != ord(" ")}
_WORDS_AT_ONCE = 200
_TEXTS_AT_ONCE = 1000


class RoomTree:
    """A tournament tree of free room: every inner node holds the larger room of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """(first bin with room for `length`, room it had); takes the room."""
        room, node = self.room, 1
        while node < self.leaves:
            node = 2 * node if room[2 * node] >= length else 2 * node + 1
        found, had = node - self.leaves, room[node]
        room[node] = had - length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, had


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece, the longest placed first, equal lengths in the order given."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    if not len(lengths):
        return bins, offsets
    # First-fit leaves at most one sequence half empty, which bounds how many it opens.
    most = min(len(lengths), 2 * int(-(-lengths.sum() // capacity)) + 1)
    tree = RoomTree(most, capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        found, had = tree.place(int(lengths[i]))
        bins[i], offsets[i] = found, capacity - had
    return bins, offsets


class WordMemo:
    """Token ids of blank-separated stretches, as 32-bit integers.

    A worker keeps the words that it met lately, at most about twice
    `generation` of them: most words of a corpus occur once and need no place.
    """

    def __init__(self, definition: str, generation: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.generation = generation
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        [self.parting] = self.tokenizer.encode(_PARTING, add_special_tokens=False).ids
        letters = plain_letters(self.tokenizer, definition)
        self.plain = re.compile(f"([{letters}]+)([{re.escape(string.punctuation)}]*)" if letters else r"(?!)")
        self.unruled = Tokenizer.from_str(without_rules(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.ending = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ending[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Ids of each whole text.  The tokenizer only sees the words that are new."""
        if len(self.known) > self.generation:
            self.known, self.older = {}, self.known
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        # Lower-casing first is only safe without letters that combine.
        words = pc.if_else(pc.string_is_ascii(coded.dictionary), pc.ascii_lower(coded.dictionary), coded.dictionary)
        words = words.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        missing = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if missing:
            self._learn(self._new(missing))
            found = [self.known[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        data = ids.buffers()[2]
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [data[a:b].to_pybytes() for a, b in pairwise(ends)]

    def _new(self, words: Iterable[str]) -> set[str]:
        """The words to tokenize; those of the generation before are taken over."""
        known, older, new = self.known, self.older, set()
        for word in words:
            if word in older:
                known[word] = older[word]
            elif word not in known:
                new.add(word)
        return new

    def _learn(self, new: set[str]) -> None:
        # A word of plain letters and the signs behind it are always separate tokens.
        plain, cut, others = set(), [], []
        for word in new:
            if not (found := self.plain.fullmatch(word)):
                others.append(word)
            elif found[2]:
                cut.append((word, *found.groups()))
            else:
                plain.add(word)
        plain |= self._new(stem for _, stem, _ in cut)
        others += self._new(signs for _, _, signs in cut) - set(others)
        self._tokenize_plain(list(plain))
        self._tokenize([w for w in others if _PARTING not in w])
        for word in others:
            if _PARTING in word:
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        for word, stem, signs in cut:
            self.known[word] = self.known[stem] + self.known[signs]

    def _tokenize(self, words: list[str]) -> None:
        """Learn words.  A text of many words, parted by a sign that none holds, costs less than many short texts."""
        groups = [words[i:i + _WORDS_AT_ONCE] for i in range(0, len(words), _WORDS_AT_ONCE)]
        texts = [f" {_PARTING} ".join([*group, ""]) for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(ids == self.parting)
            self._keep(group, ids, [0, *(ends[:-1] + 1).tolist()], ends.tolist())

    def _tokenize_plain(self, words: list[str]) -> None:
        """Learn words of plain letters, whose last tokens show where they end."""
        groups = [words[i:i + _WORDS_AT_ONCE] for i in range(0, len(words), _WORDS_AT_ONCE)]
        texts = [t if t.isascii() else t.encode().decode("latin-1").translate(_BYTE_LETTERS) for t in map(" ".join, groups)]
        for group, encoded in zip(groups, self.unruled.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            ends = (np.flatnonzero(self.ending[ids]) + 1).tolist()
            self._keep(group, ids, [0, *ends[:-1]], ends)

    def _keep(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        data = ids.tobytes()
        for word, start, end in zip(words, starts, ends, strict=True):
            self.known[word] = data[4 * start:4 * end]


def plain_letters(tokenizer: Tokenizer, definition: str) -> str:
    """Latin, Greek and Cyrillic letters that `tokenizer` neither changes nor parts from each other.

    There are none in vocabularies of another kind than byte-level BPE with
    marked ends of words, or with special tokens made of letters.
    """
    spec = json.loads(definition)
    rules = spec["pre_tokenizer"] or {}
    if (spec["model"].get("end_of_word_suffix") != _WORD_END or any(t["content"].isalpha() for t in spec["added_tokens"])
            or not any(r.get("type") == "ByteLevel" for r in rules.get("pretokenizers", [rules]))):
        return ""
    letters = [c for c in map(chr, range(0x530)) if c.isalpha()]
    if tokenizer.normalizer:
        letters = [c for c in letters if tokenizer.normalizer.normalize_str(c) == c]
    found = "".join(letters)
    return found if len(tokenizer.pre_tokenizer.pre_tokenize_str(found)) == 1 else ""


def without_rules(definition: str) -> str:
    """The same vocabulary for words of plain letters: they need no normalizing, and no rules to split them."""
    return json.dumps({**json.loads(definition), "normalizer": None, "truncation": None, "padding": None, "added_tokens": [],
                       "post_processor": None, "pre_tokenizer": {"type": "CharDelimiterSplit", "delimiter": " "}})


def tokenized_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document with its end token, cut at `capacity`.

    `definition` is the JSON text of a `tokenizers` file whose tokens never
    hold white space.  NULL counts as the empty text: one piece, the end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_object(("words", zlib.crc32(shared.value.encode())), lambda: WordMemo(shared.value))
        for batch in (b.slice(i, _TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, _TEXTS_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), memo.encode(batch.column(1)), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"))


def pack(pieces: DataFrame, capacity: int, group_pieces: int = 20_000) -> DataFrame:
    """`pieces` (with a `length`) plus sequence_id and offset.

    Groups hold about `group_pieces` pieces, dealt by a hash of the piece, so
    that every group sees the same mix of lengths.
    """
    pieces = stored(pieces, "pieces")
    groups = scale(pieces, group_pieces)
    kept = pieces.columns
    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        group = table["pack_group"].to_numpy()
        return (table.select(kept).append_column("sequence_id", pa.array(group * (1 << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return pieces.withColumn("pack_group", spread).groupBy("pack_group").applyInArrow(run, schema)
