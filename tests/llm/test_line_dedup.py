import random
from collections import defaultdict

from lanewatch.llm.line_dedup import SPACE, LineRuns, drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least_docs=3, least_length=20):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                if len(key(line)) >= least_length:
                    holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(docs, **options):
    return sorted(map(tuple, drop_repeated_lines(docs, **options).collect()), key=str)


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(2)
    pool = [f"line number {i} of the pool of lines" for i in range(60)] + ["short", "", "ÄÖ is not changed to lower case", "äö is not changed to lower case"]
    change = [str, str.upper, lambda x: f"\t {x}\r", lambda x: x]
    rows = [(i, "\n".join(rng.choice(change)(rng.choice(pool)) for _ in range(rng.randint(1, 12)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = by_hand(rows)
    assert found(docs) == want and sum(r[2] for r in want) > 300
    assert found(docs, least_docs=5, least_length=3, batches=2) == by_hand(rows, 5, 3)


def test_line_dedup_of_odd_rows(spark):
    menu = "Home | About | Contact | Terms of use"
    long = "\n".join([menu] * 30_000 + ["the only other line of this text"])
    rows = [(1, menu), (1, menu), (1, f"{menu}\nsomething else"), (2, f"a\n{menu}\n{menu}"), (3, None), (4, ""), (None, menu), (5, long),
            (6, f"{menu}\n{menu.upper()}\n"), (7, "\n\n")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lines string, mark int")
    assert found(docs) == by_hand(rows)
    assert found(docs.limit(0)) == []


def test_compacted_runs_hold_every_line_once(spark):
    runs = LineRuns(spark, 2)
    for doc_id in range(9, 0, -1):  # line k stands in the documents up to k
        runs.add(spark.createDataFrame([(k, k, doc_id) for k in range(doc_id, 10)], "h1 long, h2 long, doc_id long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert sorted((r.h1, r.docs) for r in runs.merged().collect()) == [(k, [k, k - 1][:k]) for k in range(1, 10)]
    runs.release()
