"""Language identification by compression.

A text compresses best with a dictionary in its own language.  For each
language a zstandard raw-content dictionary is built from a bounded sample of
labelled documents.  A text is cut into chunks, every chunk is compressed with
every dictionary, and the language with the smallest total wins.  Where the
two smallest totals are nearly equal the guess is marked as not accepted; how
near is too near is learned from texts that the dictionaries don't hold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNDETERMINED = "und"
CHUNK_BYTES = 4096
DICTIONARY_BYTES = 128 << 10
LEVEL = 5
#: Text lengths, in bytes of letters, at which margins and savings are measured.
LENGTHS = (24, 64, 256, 1024, 4096)
_LOG_LENGTHS = [math.log(n) for n in LENGTHS]
#: The least margin is half of what all but this share of the right guesses on held-out
#: texts reach.  A text with a quarter in another language has about half the usual margin.
LOW_MARGINS = 0.05
_OTHERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> str:
    """The lower-case words of a text, without digits and signs, each after one space."""
    return _OTHERS.sub(" ", text.lower())


def sample_texts(labelled: DataFrame, per_language: int = 300, excerpt: int = 1000) -> dict[str, list[str]]:
    """At most `per_language` excerpts of `excerpt` characters for each label in `lang`.

    The sample is the same on every run: the documents with the smallest hash
    of their id.  Rows with NULL text or lang are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("doc_id", "lang", F.substring("text", 1, excerpt).alias("text"))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language))
    found: dict[str, list[str]] = {}
    for row in rows.orderBy("lang", "_n").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return found


class CompressionClassifier:
    """Per-language dictionaries; pickles as plain bytes and compiles them on first use.

    `savings` maps dictionary lengths to what is left, at each of LENGTHS, of a
    text in another language; `margins` are the least margins at LENGTHS.
    """

    def __init__(self, dictionaries: dict[str, bytes], savings: dict[int, list[float]] | None = None,
                 margins: tuple[float, ...] = (0.0,) * len(LENGTHS)):
        self.dictionaries = dictionaries
        self.savings = savings or {}
        self.margins = margins
        self._compressors: dict[str, zstandard.ZstdCompressor] | None = None
        longest = max(map(len, dictionaries.values()), default=0)
        self._levelling = {lang: self._left(longest) / self._left(len(d)) for lang, d in dictionaries.items() if len(d) < longest}

    def __reduce__(self):
        return CompressionClassifier, (self.dictionaries, self.savings, self.margins)

    def _left(self, length: int) -> np.ndarray:
        """What a dictionary of `length` bytes leaves of texts in other languages, at each of LENGTHS."""
        known = sorted(self.savings)
        if not known:
            return np.ones(len(LENGTHS))
        return np.array([np.interp(math.log(length + 1), [math.log(n + 1) for n in known], [self.savings[n][i] for n in known])
                         for i in range(len(LENGTHS))])

    @classmethod
    def train(cls, texts: dict[str, list[str]], rounds: int = 2) -> CompressionClassifier:
        """Build the dictionaries, then rebuild them without the texts that look mislabelled.

        A text whose smallest size falls to another language is left out of
        the next round, unless that would empty its language.  The least
        margins come from one half of the texts, judged by the other half.
        """
        kept = texts
        for _ in range(rounds):
            model = cls._of(kept)
            agreeing = {lang: [t for t in own if model.classify(t)[0] == lang] for lang, own in texts.items()}
            kept = {lang: own or texts[lang] for lang, own in agreeing.items()}
        model = cls._of(kept)
        half = cls._of({lang: own[::2] for lang, own in kept.items()})
        return cls(model.dictionaries, model.savings, half._least_margins({lang: own[1::2] for lang, own in texts.items()}))

    @classmethod
    def _of(cls, texts: dict[str, list[str]]) -> CompressionClassifier:
        joined = {lang: letters_of("\n".join(own)).encode() for lang, own in sorted(texts.items())}
        dictionaries = {lang: b[:DICTIONARY_BYTES].ljust(8) for lang, b in joined.items()}
        return cls(dictionaries, _savings(dictionaries, joined))

    def _least_margins(self, held_out: dict[str, list[str]]) -> tuple[float, ...]:
        """For each of LENGTHS half the margin that all but LOW_MARGINS of the right guesses reach."""
        least = []
        for length in LENGTHS:
            found = [(lang, self.classify(piece.decode(errors="ignore")))
                     for lang, own in held_out.items() for piece in _pieces(letters_of("\n".join(own)).encode(), length, 150)]
            right = [guess[2] for lang, guess in found if guess[0] == lang]
            least.append(float(np.quantile(right, LOW_MARGINS)) / 2 if right else 0.0)
        return tuple(least)

    def _compile(self) -> dict[str, zstandard.ZstdCompressor]:
        return {lang: _compressor(content) for lang, content in self.dictionaries.items()}

    def sizes(self, letters: str) -> dict[str, float]:
        """Compressed bytes of a whole text, reduced to its letters, with each language's dictionary.

        A longer dictionary also saves more on texts in other languages.  The
        sizes of shorter ones are lowered by that difference, so that no
        language wins or loses by the amount of its training text.
        """
        if self._compressors is None:
            self._compressors = self._compile()
        data = letters.encode()
        chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        found: dict[str, float] = {lang: sum(len(c.compress(chunk)) for chunk in chunks) for lang, c in self._compressors.items()}
        for lang, factors in self._levelling.items():
            found[lang] *= _at_length(min(len(data), CHUNK_BYTES), factors)
        return found

    def classify(self, text: str | None, min_margin: float | None = None) -> tuple[str, float, float, bool]:
        """(language, score, margin, accepted).

        The score lies in [0, 1].  The margin is how much larger the runner-up
        is, as a share of the smallest size; ties go to the first language in
        alphabetical order.  A guess is accepted if it is no tie and its margin
        reaches `min_margin`, by default the one learned for the text's length.
        NULL, or a text without letters, is `und`: score 0, not accepted.
        """
        letters = letters_of(text or "")
        # Some numbers, like fractions and Roman numerals, count as word characters.
        if not any(map(str.isalpha, letters)) or not self.dictionaries:
            return UNDETERMINED, 0.0, 0.0, False
        sizes = sorted((size, lang) for lang, size in self.sizes(letters).items())
        best, lang = sizes[0]
        margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
        score = 1.0 / sum(math.exp(0.25 * max(best - size, -1000)) for size, _ in sizes)
        least = _at_length(len(letters.encode()), self.margins) if min_margin is None else min_margin
        return lang, score, margin, margin > 0 and margin >= least


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)


def _at_length(length: int, values: Sequence[float]) -> float:
    """The value for a text of `length` bytes, between those measured at LENGTHS."""
    return float(np.interp(math.log(length), _LOG_LENGTHS, values))


def _pieces(data: bytes, length: int, most: int) -> list[bytes]:
    """At most `most` pieces of `length` bytes, spread over `data`; all of it if it is shorter."""
    starts = range(0, max(len(data) - length, 0) + 1, length)
    return [data[i:i + length] for i in starts[::-(-len(starts) // most)] if data[i:i + length].strip()]


def _savings(dictionaries: dict[str, bytes], texts: dict[str, bytes]) -> dict[int, list[float]]:
    """{dictionary length: compressed share, at each of LENGTHS, of texts in other languages}; empty if all lengths are equal."""
    longest = sorted(dictionaries, key=lambda lang: (-len(dictionaries[lang]), lang))[:4]
    if len(set(map(len, dictionaries.values()))) < 2:
        return {}
    plain = zstandard.ZstdCompressor(level=LEVEL)
    top = len(dictionaries[longest[0]])
    found = {0: [1.0] * len(LENGTHS)}
    for cut in sorted({top, *(n for n in (64 << 2 * i for i in range(6)) if n < top)}):
        makers = {lang: _compressor(dictionaries[lang][:cut]) for lang in longest if 2 * len(dictionaries[lang]) > cut}
        left = []
        for length in LENGTHS:
            pairs = [(len(maker.compress(piece)), len(plain.compress(piece))) for lang, maker in makers.items()
                     for other in longest if other != lang for piece in _pieces(texts[other], length, 20)]
            left.append(min(1.0, sum(a for a, _ in pairs) / sum(b for _, b in pairs)) if pairs else 1.0)
        found[cut] = left
    return found


def guesses(spark: SparkSession, model: CompressionClassifier, text: str | Column = "text", min_margin: float | None = None) -> Column:
    """A struct column for each text: lang_pred, score, margin, accepted."""
    shared = spark.sparkContext.broadcast(model)
    fields = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64()), ("accepted", pa.bool_())])

    @arrow_udf("struct<lang_pred:string,score:double,margin:double,accepted:boolean>")
    def guess(texts: pa.Array) -> pa.Array:
        found = [shared.value.classify(t.as_py(), min_margin) for t in texts]
        columns = list(zip(*found, strict=True)) if found else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=list(fields))

    return guess(text)
