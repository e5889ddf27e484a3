"""Periodic runs in texts: stretches that say the same few words over and over.

The search is online. Every completed block of a power-of-two number of words becomes a
catcher, which waits for a copy of its block at the distances that its size answers for. A
copy makes a square, two equal stretches side by side; each further word that fits its period
completes another square, and all squares of one period in a row merge into one run.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.texts import map_texts

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SquareCatcher:
    """Finds the runs of a sequence of words while it grows.

    A run is a stretch with the smallest period ``p`` that no neighbouring word extends, at
    least ``exponent`` times ``p`` and ``shortest`` words long. ``runs`` holds those that have
    ended, as (start, length, period); ``finish`` also ends those that reach the last word.
    """

    def __init__(self, exponent: int = 2, shortest: int = 2):
        if exponent < 2:
            raise ValueError("a run repeats at least once: exponent must be 2 or more")
        self.exponent, self.shortest = exponent, shortest
        self.words: list[bytes] = []
        self.runs: list[tuple[int, int, int]] = []
        self._live: dict[int, int] = {}  # period -> first word of a repetition that still goes on
        self._waiting: dict[bytes, list[tuple[int, int, int, int]]] = {}  # by the last word of the block
        self._least = next(c for c in (1, 2, 4) if self._distances(c)[0] <= self._distances(c)[1])

    def _distances(self, size: int) -> tuple[int, int]:
        """Periods whose runs surely hold a whole block of ``size`` with a copy, and none of twice the size."""
        return -(-(2 * size - 1) // (self.exponent - 1)), -(-(4 * size - 1) // (self.exponent - 1)) - 1

    def feed(self, words: Iterable[bytes]) -> None:
        """Append words one after the other."""
        text, live, waiting, least = self.words, self._live, self._waiting, self._least
        blocks_of = waiting.get
        at = len(text)
        for word in words:
            text.append(word)
            if live:
                self._advance(at)
            catchers = blocks_of(word)
            if catchers:
                late = False
                for first, last, end, size in catchers:
                    if first <= at:
                        if at <= last:
                            self._compare(at, at - end, size)
                        else:
                            late = True
                if late:
                    catchers[:] = [c for c in catchers if c[1] > at]
            at += 1
            if not at % least:
                size = least
                while not at % size:
                    near, far = self._distances(size)
                    waiting.setdefault(word, []).append((at - 1 + near, at - 1 + far, at - 1, size))
                    size *= 2

    def finish(self) -> list[tuple[int, int, int]]:
        """All runs, by start and period, with the text taken as complete."""
        self._end(sorted(self._live), len(self.words))
        self._live.clear()
        return sorted(self.runs, key=lambda r: (r[0], r[2]))

    def _advance(self, at: int) -> None:
        """End the repetitions that the word at ``at`` does not continue."""
        text = self.words
        over = [p for p in self._live if text[at] != text[at - p]]
        if over:
            self._end(sorted(over), at)
            for p in over:
                del self._live[p]

    def _end(self, periods: list[int], end: int) -> None:
        for k, p in enumerate(periods):
            start = self._live[p]
            if end - start >= max(self.shortest, self.exponent * p):
                # With a shorter period that divides it, the same stretch ends here under that one.
                if not any(p % q == 0 and self._live[q] <= start for q in periods[:k]):
                    self.runs.append((start, end - start, p))

    def _compare(self, at: int, period: int, size: int) -> None:
        """Start a repetition if the block that ended ``period`` words ago has its copy here."""
        live = self._live
        if period in live:
            return
        for p, start in live.items():  # the copy lies in a repetition of a shorter part of the block
            if period % p == 0 and start <= at - period - size + 1:
                return
        same = self._common_suffix(at - period, at)
        if same >= size:
            live[period] = at - period - same + 1

    def _common_suffix(self, a: int, b: int) -> int:
        """How many words up to and with ``a`` equal those up to ``b``, compared in growing pieces."""
        text, same, piece = self.words, 0, 1
        while same <= a:
            piece = min(piece, a + 1 - same)
            if text[a + 1 - same - piece:a + 1 - same] == text[b + 1 - same - piece:b + 1 - same]:
                same, piece = same + piece, 2 * piece
            elif piece == 1:
                break
            else:
                piece //= 2
                while piece:  # the difference lies within the last piece
                    if text[a + 1 - same - piece:a + 1 - same] == text[b + 1 - same - piece:b + 1 - same]:
                        same += piece
                    piece //= 2
                break
        return same


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without what a run repeats: of every run its first period stays."""
    kept, done = [], 0
    for a, b in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:max(a, done)]
        done = max(done, b)
    return kept + words[done:]


def repeated_stretches(docs: DataFrame, exponent: int = 4, shortest: int = 6, id_col: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every whole text.

    ``runs`` lists the periodic runs by start and period (``start``, ``length``, ``period``, in
    words from 0); ``collapsed`` is the text with each run cut to its first period and its words
    joined by one space. Words are what white space parts. NULL and empty texts have no run and
    an empty ``collapsed``. Every input row gives one row, repeated ones and those with a NULL id
    too; other columns are ignored, whatever their names; an empty table gives an empty result.
    """
    def run(texts: list[bytes]) -> dict[str, pa.Array]:
        sizes, runs, collapsed = [], [], []
        for t in texts:
            catcher = SquareCatcher(exponent, shortest)
            catcher.feed(t.split())
            found = catcher.finish()
            sizes.append(len(catcher.words))
            runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            collapsed.append(b" ".join(collapse(catcher.words, found)))
        return {"n_words": pa.array(sizes, pa.int64()), "runs": pa.array(runs, pa.list_(RUN)),
                "collapsed": pa.array(collapsed, pa.binary())}

    found = map_texts(docs, {"doc_id": F.col(id_col)}, text, run,
                      f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, "
                      "runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
