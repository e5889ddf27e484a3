import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewatch.llm.repetitions import SquareCatcher, collapse, repeated_stretches


def all_runs(words, exponent, shortest):
    """Every run, by trying every period at every place."""
    found = []
    for p in range(1, len(words) // exponent + 1):
        i = p
        while i < len(words):
            start = i - p
            while i < len(words) and words[i] == words[i - p]:
                i += 1
            stretch = words[start:i]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, p))
            if len(stretch) >= max(shortest, exponent * p) and not shorter:
                found.append((start, len(stretch), p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_of(words, exponent, shortest):
    catcher = SquareCatcher(exponent, shortest)
    catcher.feed(words)
    return catcher.finish()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), st.integers(2, 5), st.sampled_from([2, 6]))
def test_runs_equal_brute_force(words, exponent, shortest):
    assert runs_of(words, exponent, shortest) == all_runs(words, exponent, shortest)


def test_runs_of_planted_periods_equal_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.choice([b"x", b"y", b"z", b"u"]) for _ in range(rng.randint(20, 120))]
        at, period = rng.randrange(15), rng.randint(1, 20)
        words[at:] = [words[at + (i - at) % period] for i in range(at, len(words))]
        words[rng.randrange(len(words))] = b"x"
        assert runs_of(words, 4, 6) == all_runs(words, 4, 6)


def test_words_can_arrive_in_pieces():
    words = b"so it goes on and on and on and on and on until it ends".split()
    pieces = SquareCatcher(4, 6)
    for w in words:
        pieces.feed([w])
    assert pieces.finish() == runs_of(words, 4, 6) == [(3, 9, 2)]
    assert b" ".join(collapse(words, [(3, 9, 2)])) == b"so it goes on and until it ends"


def test_exponent_below_two_is_refused():
    with pytest.raises(ValueError):
        SquareCatcher(1)


def test_repeated_stretches_of_odd_rows(spark):
    long = "one two three " * 50_000
    rows = [(1, "la la la la la la", "x"), (1, "la la la la la la", "x"), (2, None, None), (3, "", "y"), (None, "ha\tha\n" * 3, "z"),
            (4, long, "v"), (5, "la la la la la", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_stretches(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 6, [(0, 6, 1)], "la"), (1, 6, [(0, 6, 1)], "la"), (2, 0, [], ""), (3, 0, [], ""), (None, 6, [(0, 6, 1)], "ha"),
        (4, 150_000, [(0, 150_000, 3)], "one two three"), (5, 5, [], "la la la la la")], key=str)
    assert repeated_stretches(docs.limit(0)).count() == 0
