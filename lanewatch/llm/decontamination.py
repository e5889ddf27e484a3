"""Benchmark items that leaked into a corpus, also when reworded.

Passages are compared in a latent semantic space: TF-IDF vectors of short passages are
reduced by a distributed randomised singular value decomposition, and what a term has outside
of the leading directions is kept as a random sketch, since rare words tell most about a
passage and lie almost wholly outside. Every stretch of every document is compared with all
items by cosine. An item with many of its words replaced is no longer near, so each place of
its answer, or of a few of its words in a row, is looked up as well. All these places are checked
word by word, by the longest common subsequence and by the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.session import materialize_at, release

TERMS = 1 << 14
STEP = 4  # words; windows start and end at multiples of it
PASSAGE = 32  # words of a passage while the space is learned
WINDOWS = (12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
RUN = 4  # words in a row that are looked up at most
# Letters and digits; other ASCII signs end a word.
LETTERS = bytes(c if c >= 128 or 97 <= c < 123 or 48 <= c < 58 else 32 for c in range(256))


def find_leaks(docs: DataFrame, items: DataFrame, near: float = 0.6, same: float = 0.8, reworded: float = 0.6,
               answer_words: int = 4, rank: int = 8, items_at_once: int = 10_000, id_col: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``,
    ``cosine``, ``similarity`` and ``answer_found``.

    ``similarity`` is the share of the item's words that stand in the document in the same
    order, within a stretch of about twice the item's length. A pair is a leak from ``same``
    on, or from ``reworded`` on if the item's answer (its last ``answer_words`` words) stands
    there too. No item is missed whose answer stands in the text, nor one with at most a share of
    1 - ``same`` of its words replaced; with words put in between as well, and without its answer,
    an item is found from a cosine of ``near`` on. Whole texts are searched. Items are compared in rounds of ``items_at_once``.
    Texts and items that are NULL or have no word match nothing; repeated rows give repeated pairs.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), _lower(text).alias("text"))
    wanted = items.select(F.col(item_id).cast("long").alias("item_id"), _lower(item_text).alias("text"))
    space = latent_space(texts, rank)
    rounds = max(1, -(-wanted.count() // items_at_once))
    out = None
    for k in range(rounds):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k).collect()
        search = _Search(space, [(r.item_id, r.text.translate(LETTERS).split()) for r in part], near, same, reworded, answer_words)
        shared = docs.sparkSession.sparkContext.broadcast(search)
        found = texts.mapInArrow(lambda batches, s=shared: s.value.run(batches),
                                 "doc_id long, item_id long, cosine double, similarity double, answer_found boolean")
        out = found if out is None else out.unionByName(found)
    return out


def latent_space(texts: DataFrame, rank: int, rest: int = 40, powers: int = 2, seed: int = 5) -> np.ndarray:
    """Weighted vector of every hashed term: ``rank`` latent values and ``rest`` sketched ones.

    Inverse document frequencies and singular vectors are fitted on the passages of all texts,
    whose terms are written once. Each round multiplies the passage matrix with a narrow random
    basis in the tasks, and Spark sums what they found.
    """
    hashed, written = materialize_at(texts.select("text").mapInArrow(_hash_terms, "terms binary"))
    seen = {r.term: r.n for r in hashed.mapInArrow(_count_terms, "term int, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # TERMS + 1 rows at most
    total = seen.pop(TERMS, 0)
    idf = np.array([np.log((total + 1) / (seen.get(t, 0) + 1)) for t in range(TERMS)])
    rng = np.random.default_rng(seed)
    basis = np.linalg.qr(rng.normal(size=(TERMS, rank + 8)))[0]
    for left in range(powers, -1, -1):
        product = np.zeros_like(basis)
        for r in (hashed.mapInArrow(_multiply(basis, idf), "part int, sums binary").groupBy("part")
                  .applyInArrow(_add, "part int, sums binary").collect()):
            product[r.part * 256:(r.part + 1) * 256] = np.frombuffer(r.sums).reshape(256, -1)
        if left:
            basis = np.linalg.qr(product)[0]
    release(texts.sparkSession, written)
    return term_vectors(basis, product, idf, rank, rest, rng)


def term_vectors(basis: np.ndarray, product: np.ndarray, idf: np.ndarray, rank: int, rest: int,
                 rng: np.random.Generator) -> np.ndarray:
    """Leading singular directions within ``basis``, and a sketch of what they leave of each term."""
    values, turn = np.linalg.eigh(basis.T @ product)
    latent = basis @ turn[:, np.argsort(-values)[:rank]]
    left = np.sqrt(np.maximum(1 - (latent ** 2).sum(axis=1), 0))
    sketch = _unit(rng.normal(size=(TERMS, rest))) * left[:, None]
    return (idf[:, None] * np.hstack([latent, sketch])).astype(np.float32)


class _Runs:
    """Places at which ``length`` words of an item stand in a row, by their hashed terms."""

    def __init__(self, length: int, runs: list[tuple[list[int], int, tuple[int, ...]]]):
        """``runs`` holds terms, the item, and where stretches to check begin, seen from the first term."""
        self.length = length
        keys = self._keys(np.array([terms for terms, _, _ in runs]).ravel())[::length]
        self.known: dict[int, list] = {}
        for key, (_, item, begins) in zip(keys.tolist(), runs):
            self.known.setdefault(key, []).append((item, begins))
        bits = (16 * len(self.known)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.marks = np.zeros(1 << bits, bool)  # most places of a text are ruled out by it
        self.marks[self._slots(keys)] = True

    def find(self, at: np.ndarray) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        if len(at) < self.length:
            return
        keys = self._keys(at)
        places = np.flatnonzero(self.marks[self._slots(keys)])
        for place, key in zip(places.tolist(), keys[places].tolist()):
            for item, begins in self.known.get(key, ()):
                yield place, item, begins

    def _keys(self, at: np.ndarray) -> np.ndarray:
        at, n = at.astype(np.uint64), len(at) - self.length + 1
        keys = at[:n]
        for k in range(1, self.length):
            keys = keys << np.uint64(15) | at[k:k + n]
        return keys

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift


def _item_runs(items: list, same: float) -> list[_Runs]:
    """The answer of every item, and so short runs of its words that one is left whole if a
    share of up to 1 - ``same`` of the words is replaced."""
    runs: dict[int, list] = {}
    for i, (_, words, answer, _) in enumerate(items):
        terms, n = list(map(_term, words)), len(words)
        k = max(1, min(RUN, n // (int((1 - same) * n + 1e-9) + 1)))
        for at in range(0, n - k + 1, k):
            runs.setdefault(k, []).append((terms[at:at + k], i, (-at,)))
        k, at = min(RUN, len(answer)), n - len(answer)
        # The rest of a reworded item may stand before its answer, around it or behind it.
        begins = (len(answer) - n - n // 2, -(n // 2), n // 2)
        runs.setdefault(k, []).append((terms[at:at + k], i, begins))
    return [_Runs(k, found) for k, found in runs.items()]


class _Search:
    """Search of all document windows for a set of items, by cosine and by runs of words, then the word-by-word checks."""

    def __init__(self, space: np.ndarray, items: list, near: float, same: float, reworded: float, answer_words: int):
        self.space = np.vstack([space, np.zeros((1, space.shape[1]), np.float32)])  # the last row is padding
        self.near, self.same, self.reworded = near, same, reworded
        self.items = [(i, words, words[-answer_words:], _masks(words)) for i, words in items if words]
        self.runs = _item_runs(self.items, same)
        # Items longer than the largest window are searched by sections: item, first word, words.
        sections = [(i, int(cut[0]), w[cut[0]:cut[-1] + 1]) for i, (_, w, _, _) in enumerate(self.items)
                    for cut in np.array_split(np.arange(len(w)), -(-len(w) // WINDOWS[-1]))]
        sizes = np.array([len(w) for _, _, w in sections], float)
        vectors = np.array([self._vector(w) for _, _, w in sections], np.float32)
        nearest = np.abs(np.log(sizes[:, None] / np.array(WINDOWS))).argmin(axis=1)
        self.classes = [(WINDOWS[c], [sections[k][:2] for k in np.flatnonzero(nearest == c)], _unit(vectors[nearest == c]).T) for c in np.unique(nearest)]

    def _vector(self, words: list[bytes]) -> np.ndarray:
        return self.space[[_term(w) for w in words]].sum(axis=0)

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts, found = b.column(0).to_pylist(), b.column(1).to_pylist(), []
            if not texts:
                continue
            terms, sizes = map(np.concatenate, zip(*map(_terms, _blocks(texts))))
            padded = sizes + -sizes % STEP
            starts = np.cumsum(padded) - padded
            at = np.full(padded.sum(), TERMS, np.uint16)
            at[np.arange(len(terms)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)] = terms
            first = words = 0
            for end, n in enumerate(padded.tolist(), 1):
                words += n
                if words > 1 << 16 or end == len(texts):
                    lo = starts[first]
                    found += self._search(ids[first:end], texts[first:end], at[lo:lo + words], starts[first:end] - lo)
                    first, words = end, 0
            if found:
                cols = list(zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.float64()),
                     pa.array(cols[3], pa.float64()), pa.array(cols[4], pa.bool_())],
                    ["doc_id", "item_id", "cosine", "similarity", "answer_found"])

    def _search(self, ids: list[int], texts: list[bytes], at: np.ndarray, starts: np.ndarray) -> list[tuple]:
        steps = sum(self.space.take(at[k::STEP], axis=0) for k in range(STEP))
        sums = [steps]  # of 1, 2, 4, ... steps from each step on
        candidates: dict[tuple[int, int], list] = {}
        for size, which, items in self.classes:
            stride = max(1, size // (4 * STEP))
            windows = _unit(_window_sums(sums, size // STEP)[::stride])
            for lo in range(0, len(windows), 512):
                cosine = windows[lo:lo + 512] @ items
                if cosine.max() < self.near:
                    continue
                for w, i in zip(*np.nonzero(cosine >= self.near)):
                    place = (lo + int(w)) * stride * STEP
                    doc = int(np.searchsorted(starts, place, side="right")) - 1
                    item, first = which[i]
                    reach = max(size, len(self.items[item][1]))
                    candidates.setdefault((doc, item), []).append((-float(cosine[w, i]), place - starts[doc] - first, reach))
                    # A window near the end of a text may belong to the next one's beginning.
                    if doc + 1 < len(texts) and place + size > starts[doc + 1]:
                        candidates.setdefault((doc + 1, item), []).append((-float(cosine[w, i]), -first, reach))
        for runs in self.runs:
            for place, item, begins in runs.find(at):
                doc = int(np.searchsorted(starts, place, side="right")) - 1
                size = len(self.items[item][1])
                candidates.setdefault((doc, item), []).extend((0.0, place - starts[doc] + b, size) for b in begins)
        out = []
        split = {doc: texts[doc].translate(LETTERS).split() for doc in {doc for doc, _ in candidates}}
        for (doc, item), places in candidates.items():
            item_id, wanted, answer, masks = self.items[item]
            best = None
            # Of places that lie close together for the item's length, the nearest one stands for all.
            grain = max(1, len(wanted) // 64)
            places = {place // grain: (cosine, place, size) for cosine, place, size in sorted(places, reverse=True)}
            for cosine, place, size in sorted(places.values()):
                region = split[doc][max(0, place - size // 2):max(0, place + size + size // 2)]
                if len(region) < min(self.same, self.reworded) * len(wanted):
                    continue
                share = _common(masks, len(wanted), region) / len(wanted)
                there = share >= self.reworded and _follows(answer, region)
                if (share >= self.same or there) and (best is None or share > best[3]):
                    if not cosine:  # found by a run of words
                        a, b = _unit(np.array([self._vector(wanted), self._vector(split[doc][max(0, place):max(0, place) + size])]))
                        cosine = -float(a @ b)
                    best = (ids[doc], item_id, -cosine, share, there)
                if share == 1:
                    break
            if best:
                out.append(best)
        return out


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))


def _lower(text: str) -> Column:
    return F.lower(F.coalesce(F.col(text), F.lit(""))).cast("binary")


def _term(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42) % TERMS


def _blocks(texts: list[bytes], size: int = 1 << 19) -> Iterator[list[bytes]]:
    """The texts in groups of about ``size`` bytes."""
    group = np.cumsum([0, *map(len, texts)])[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (texts[lo:hi] for lo, hi in zip(cuts, cuts[1:]) if lo < hi)


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``_term`` of every word of the texts, and how many words each text has.

    Words of one length are hashed together, by the steps of XXH64 for short input.
    """
    joined = b" ".join([b"", *texts, bytes(8)]).translate(LETTERS)
    edges = np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) != 32)) + 1
    begins, lengths = edges[::2], edges[1::2] - edges[::2]
    out = np.empty(len(begins), np.uint16)
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        which = np.flatnonzero(lengths == length)
        at = begins[which]
        if length < 32:
            out[which] = _hash(joined, at, length) % np.uint64(TERMS)
        else:
            out[which] = [_term(joined[k:k + length]) for k in at.tolist()]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return out, np.diff(np.searchsorted(begins, ends, side="right"), prepend=0)


def _hash(data: bytes, at: np.ndarray, length: int) -> np.ndarray:
    """XXH64 with seed 42 of the ``length`` bytes, fewer than 32, from each place on."""
    a, b, c, d, e = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                            0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def read(kind: str, k: int) -> np.ndarray:
        width = np.dtype(kind).itemsize
        return np.ndarray(len(data) - width + 1, kind, data, strides=(1,))[at + k].astype(np.uint64)

    def turn(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    h, k = np.full(len(at), 42 + int(e) + length, np.uint64), 0
    while k + 8 <= length:
        h = turn(h ^ turn(read("<u8", k) * b, 31) * a, 27) * a + d
        k += 8
    if k + 4 <= length:
        h = turn(h ^ read("<u4", k) * a, 23) * b + c
        k += 4
    for k in range(k, length):
        h = turn(h ^ read("u1", k) * e, 11) * a
    h = (h ^ h >> np.uint64(33)) * b
    h = (h ^ h >> np.uint64(29)) * c
    return h ^ h >> np.uint64(32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]


def _window_sums(sums: list[np.ndarray], steps: int) -> np.ndarray:
    """Sum of ``steps`` rows from each row on, put together from sums of 1, 2, 4, ... rows."""
    out, done = None, 0
    for k in range(steps.bit_length()):
        if k == len(sums):
            longer = sums[-1].copy()
            longer[:-(1 << k - 1)] += sums[-1][1 << k - 1:]
            sums.append(longer)
        if steps >> k & 1:
            if out is None:
                out = sums[k].copy()
            else:
                out[:max(0, len(out) - done)] += sums[k][done:]
            done += 1 << k
    return out


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every text, two bytes each."""
    for b in batches:
        found = []
        for texts in _blocks(b.column(0).to_pylist()):
            terms, sizes = _terms(texts)
            found += [t.tobytes() for t in np.split(terms, np.cumsum(sizes)[:-1])]
        yield pa.RecordBatch.from_pydict({"terms": pa.array(found, pa.binary())})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of this task's texts each term stands; the last row counts the texts."""
    n = np.zeros(TERMS + 1, np.int64)
    for b in batches:
        for text in b.column(0).to_pylist():
            n[np.unique(np.frombuffer(text, np.uint16))] += 1
        n[TERMS] += b.num_rows
    yield pa.RecordBatch.from_pydict({"term": pa.array(range(TERMS + 1), pa.int32()), "n": n})


def _multiply(basis: np.ndarray, idf: np.ndarray):
    """This task's part of A'(A basis), A being its TF-IDF passages."""
    weighted, squares = np.ascontiguousarray((idf[:, None] * basis).T), idf ** 2  # sums run along the memory

    def add(out: np.ndarray, texts: list[np.ndarray]) -> None:
        at = np.concatenate(texts).astype(np.intp)
        ends = np.cumsum([len(t) for t in texts])
        cuts = np.concatenate([np.arange(end - len(t), end, PASSAGE) for t, end in zip(texts, ends)])
        scale = np.maximum(np.add.reduceat(squares.take(at), cuts), 1e-9)
        passage = np.repeat(np.arange(len(cuts)), np.diff(np.append(cuts, len(at))))
        for total, column in zip(out, weighted):
            sums = np.add.reduceat(column.take(at), cuts) / scale
            total += np.bincount(at, sums.take(passage), TERMS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros_like(weighted)
        for b in batches:
            texts, words = [], 0
            for text in b.column(0).to_pylist():
                for lo in range(0, len(text), 1 << 17):  # a very long text is added in pieces
                    texts.append(np.frombuffer(text[lo:lo + (1 << 17)], np.uint16))
                    words += len(texts[-1])
                    if words >= 1 << 16:
                        add(out, texts)
                        texts, words = [], 0
            if texts:
                add(out, texts)
        out = idf[:, None] * out.T
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(TERMS // 256), pa.int32()),
                                          "sums": [out[p * 256:(p + 1) * 256].tobytes() for p in range(TERMS // 256)]})
    return run


def _add(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(p) for p in parts["sums"].to_pylist())
    return pa.table({"part": parts["part"][:1], "sums": [total.tobytes()]})


def _masks(words: list[bytes]) -> dict[bytes, int]:
    masks: dict[bytes, int] = {}
    for k, w in enumerate(words):
        masks[w] = masks.get(w, 0) | 1 << k
    return masks


def _common(masks: dict[bytes, int], size: int, region: list[bytes]) -> int:
    """Length of the longest common subsequence, a whole item at a time in the bits of a number."""
    full = (1 << size) - 1
    free = full
    for w in region:
        hit = free & masks.get(w, 0)
        if hit:
            free = (free + hit | free - hit) & full
    return size - free.bit_count()


def _follows(answer: list[bytes], region: list[bytes]) -> bool:
    n = len(answer)
    return any(region[k:k + n] == answer for k in range(len(region) - n + 1))
