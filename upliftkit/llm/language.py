"""Language of whole texts and of the spans inside them.

Each word gets a score for each language: the log-likelihood of its letter
triples. The scripts of its letters narrow the languages first: a language
whose texts never use a word's script is ruled out for it. The best labelling
of a text's words then follows from Viterbi's algorithm, where each change of
language costs ``SWITCH``, so a few odd words do not start a new span while a
foreign passage does. The text's language is the one that labels most letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import table_path

#: Cost of a change of language between two words, in the scores' unit (nats).
SWITCH = 12.0

#: Labelled texts for each language that a model learns from, about.
LEARN_TEXTS = 1500

UNKNOWN = "und"
RESULT = "lang string, score double, spans array<struct<start: int, words: int, lang: string>>"

_SLOTS = 1 << 17
_CHUNK_BYTES = 2_000_000

#: First bytes of the UTF-8 letters of each script.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCD, 0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "hebrew": [0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "indic and southeast asian": [0xE0, 0xE1],
    "kana": [0xE3],
    "han": [0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9],
    "hangul": [0xEA, 0xEB, 0xEC, 0xED],
}
_SCRIPT_BIT = np.zeros(256, dtype=np.uint16)
for _i, _leads in enumerate(SCRIPTS.values()):
    _SCRIPT_BIT[_leads] = 1 << _i

#: Place of each first byte's script, and one behind them for other bytes.
_SCRIPT_PLACE = np.full(256, len(SCRIPTS))
for _i, _leads in enumerate(SCRIPTS.values()):
    _SCRIPT_PLACE[_leads] = _i

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _triples(data: np.ndarray) -> np.ndarray:
    """Slot of the three bytes around each byte but the first and last."""
    b = data.astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1) ^ (b[1:-1] * 0x85EBCA77) ^ (b[2:] * 0xC2B2AE3D)) >> 7 & (_SLOTS - 1)


def letter_counts(texts: Iterable[str]) -> np.ndarray:
    """How often each slot of letter triples occurs inside words, and behind them the letters of each script."""
    total = np.zeros(_SLOTS + len(SCRIPTS), dtype=np.int64)
    for text in texts:
        data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
        space = _SPACE[data]
        slots = _triples(np.where(space, np.uint8(32), data))[~space[1:-1]]
        total[:_SLOTS] += np.bincount(slots, minlength=_SLOTS)
        total[_SLOTS:] += np.bincount(_SCRIPT_PLACE[data], minlength=len(SCRIPTS) + 1)[: len(SCRIPTS)]
    return total


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of letter triples and the scripts in use, by language."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    @classmethod
    def learn(cls, counts: list[tuple[str, int, int]]) -> LanguageModel:
        """From ``(language, place, count)``, the counts of ``letter_counts`` that are not 0."""
        languages = sorted({lang for lang, _, _ in counts})
        table = np.zeros((_SLOTS + len(SCRIPTS), len(languages)))
        for lang, place, n in counts:
            table[place, languages.index(lang)] = n
        seen, scripts = table[:_SLOTS], table[_SLOTS:]
        # Half a sighting for triples never seen keeps every score finite.
        scores = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * _SLOTS)).astype(np.float32)
        in_use = scripts >= 0.001 * np.maximum(scripts.sum(axis=0), 1)
        return cls(languages, scores, (in_use * (1 << np.arange(len(SCRIPTS)))[:, None]).sum(axis=0).astype(np.uint16))

    def label(self, texts: list[str | None]) -> list[dict]:
        """Language, score and spans of each text."""
        out: list[dict] = [{"lang": UNKNOWN, "score": 0.0, "spans": []} for _ in texts]
        if not self.languages:
            return out
        data = {i: (" " + t.lower() + " ").encode("utf-8", "replace") for i, t in enumerate(texts) if t}
        # Texts of similar length are labelled side by side.
        chunk, size = [], 0
        for i in sorted(data, key=lambda i: len(data[i])):
            chunk.append(i)
            size += len(data[i])
            if size >= _CHUNK_BYTES:
                self._label(chunk, data, texts, out)
                chunk, size = [], 0
        if chunk:
            self._label(chunk, data, texts, out)
        return out

    def _label(self, chunk: list[int], data: dict[int, bytes], texts: list, out: list[dict]) -> None:
        scores, letters, words = [], [], []
        for i in chunk:
            own = self._word_scores(np.frombuffer(data[i], dtype=np.uint8))
            scores.append(own[0])
            letters.append(own[1])
            words.append(len(own[1]))
        for i, path, weight in zip(chunk, _best_paths(scores, words), letters):
            if not len(path) or not any(c.isalpha() for c in texts[i]):
                continue
            if not weight.any():
                # Letters of other scripts only: every word counts alike.
                weight = np.ones(len(path))
            share = np.bincount(path, weights=weight, minlength=len(self.languages)) / weight.sum()
            best = int(share.argmax())
            cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
            spans = [{"start": a, "words": b - a, "lang": self.languages[path[a]]} for a, b in zip(cuts, cuts[1:])]
            out[i] = {"lang": self.languages[best], "score": float(share[best]), "spans": spans}

    def _word_scores(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each word: its score for each language, and its number of letters' first bytes."""
        space = _SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:])
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(0)
        bits = _SCRIPT_BIT[data]
        letters = np.add.reduceat((bits > 0).astype(np.int32), starts)
        script = np.bitwise_or.reduceat(bits, starts)
        slots = np.where(space, np.uint8(32), data)
        per_byte = self.triples[_triples(slots)]
        # Triples between words belong to neither.
        per_byte[space[1:-1]] = 0
        scores = np.add.reduceat(np.vstack([per_byte, per_byte[-1:] * 0]), starts)
        scores[letters == 0] = 0
        ruled_out = (script[:, None] & self.scripts[None, :]) == 0
        ruled_out[ruled_out.all(axis=1)] = False
        return np.where(ruled_out, scores - 50, scores), letters


def _best_paths(scores: list[np.ndarray], words: list[int]) -> list[np.ndarray]:
    """Best labels of the words of each text; ``scores`` come in order of any length, and all texts advance together."""
    order = np.argsort([-n for n in words], kind="stable")
    sizes = np.array(words)[order]
    if not len(sizes) or not sizes[0]:
        return [np.zeros(0, np.int64) for _ in words]
    flat = np.vstack([scores[i] for i in order])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    kept = np.zeros(flat.shape, dtype=bool)
    came = np.zeros(len(flat), dtype=np.uint8)
    value = np.zeros((len(sizes), flat.shape[1]), np.float32)
    for t, n in enumerate(active.tolist()):
        at, now = first[:n] + t, value[:n]
        best = now.argmax(axis=1)
        switch = now.max(axis=1) - np.float32(SWITCH)
        kept[at] = now >= switch[:, None]
        came[at] = best
        value[:n] = np.maximum(now, switch[:, None]) + flat[at]
    path = np.zeros(len(flat), dtype=np.int64)
    label = value.argmax(axis=1)
    for t in range(int(sizes[0]) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        path[at] = label[:n]
        label[:n] = np.where(kept[at, label[:n]], label[:n], came[at])
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
    for i, a, n in zip(order.tolist(), first.tolist(), sizes.tolist()):
        out[i] = path[a : a + n]
    return out


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model from texts with known languages.

    About ``LEARN_TEXTS`` texts of each language are drawn by a hash of the
    text, so the same table gives the same model. Their letter triples are
    counted on the executors, in a fixed number of slots for each language.
    Rows whose text or language is null are left out. A model that learned from
    no text knows no language, so every text gets ``und``.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = known.groupBy("lang").count()
    drawn = known.join(F.broadcast(sizes), "lang").where(
        F.expr(f"pmod(xxhash64(text), 1000000) < 1000000.0 * {LEARN_TEXTS} / count")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                totals[lang] = totals.get(lang, 0) + letter_counts(texts)
        for lang, total in totals.items():
            places = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "place": places, "n": total[places]})

    counts = drawn.select("lang", "text").mapInPandas(count, "lang string, place long, n long")
    return LanguageModel.learn(sorted(map(tuple, counts.groupBy("lang", "place").agg(F.sum("n")).collect())))


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct ``(lang, score, spans)`` of a text column.

    ``score`` is the share of letters that ``lang`` labels; ``spans`` list the
    runs of words of one language. A text that is null or has no letter gets
    ``und``, score 0 and no spans.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(sent.value.label(texts.tolist()), columns=["lang", "score", "spans"])

    return label(text.cast("string"))


def held_out(folds: int) -> Column:
    """Remainder of the CRC-32 of ``doc_id`` by ``folds``: a split that any tool can repeat."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of the training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_languages(docs.where(held_out(5) != 0))
    found = docs.select("doc_id", (held_out(5) == 0).alias("held_out"), identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
