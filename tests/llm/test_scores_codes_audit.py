"""Language-model scores, vector codes and the filter audit against plain versions, on small invented rows."""

import hashlib
import math
import random
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from postline.llm import filter_audit, vector_codes

WORDS = "the of and Sun moon river stone light grass wind rain over under again é日本 a\0b".split(" ")


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Invented texts with nulls, blanks, copies, symbols and capitals; repeated and null ids; a clashing column.
TEXTS = [None, "", " \n\t", "one", prose(1, 300), prose(1, 300), prose(2, 20_000), "A B $", "x" * 5000, "of " * 300,
         *(prose(seed, 40 * seed) for seed in range(3, 12))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, prose(1, 300), "en", "k"), (None, "alone", "", "k")],
                                 "doc_id long, text string, lang string, key string").repartition(3)


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    usable = sorted((r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)),
                    key=lambda r: (r.vec_id is None, r.vec_id or 0, [math.floor(1024 * x) for x in r.embedding]))
    points = np.array([[math.floor(1024 * x) for x in r.embedding] for r in usable], np.int64).reshape(len(usable), 4, -1)
    books = points[:256].swapaxes(0, 1).copy()
    for step in range(5):
        distance = [((points[:, p, None] - books[p]) ** 2).sum(-1) for p in range(4)]
        codes = [d.argmin(1) for d in distance]
        for p, entry in ((p, e) for p in range(4) for e in range(books.shape[1]) if step < 4):
            if (codes[p] == entry).any():
                books[p, entry] = points[codes[p] == entry, p].sum(0) // (codes[p] == entry).sum()
    errors = sum(d.min(1) for d in distance)
    of_label = Counter()
    for r, error in zip(usable, errors):
        of_label[r.label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    return Counter((r.vec_id, "".join(f"{codes[p][i]:02x}" for p in range(4)), int(errors[i]), of_label[r.label], digest)
                   for i, r in enumerate(usable))


# Invented vectors in clumps, with repeated, null, short and non-finite ones, and null ids and labels.
@pytest.mark.parametrize("n", [1, 100, 700])
def test_vector_codes_equal_full_comparison(spark, n):
    dice = random.Random(n)
    rows = [(i, [dice.gauss(i % 5, 0.3) for _ in range(16)], i % 3 or None, "c") for i in range(n)]
    rows += [rows[0], (None, rows[0][1], 1, "c"), (-1, None, 1, "c"), (-2, [], 1, "c"), (-3, [float("nan")] * 16, 1, "c"),
             (-4, [None] + [1.0] * 15, 1, "c"), (-5, [float("-inf")] * 16, 1, "c")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    assert Counter(map(tuple, vector_codes.compress_vectors(df).collect())) == plain_codes(df.collect())
    assert vector_codes.compress_vectors(df.where("false")).collect() == []


def test_a_cell_keeps_few_entries_and_never_the_wrong_ones():
    dice = np.random.default_rng(3)
    entries, points = dice.integers(-500, 500, (256, 4)), dice.integers(-700, 700, (3000, 4))
    cells = vector_codes.Cells(entries)
    code, error = cells.nearest(points)
    distance = ((points[:, None] - entries) ** 2).sum(-1)
    assert (code == distance.argmin(1)).all() and (error == distance.min(1)).all()
    assert np.mean([len(near) for near in cells.known.values()]) < 64


def plain_audit(rows, good, toxic):
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)

    def faults(r):
        text, words = r.text or "", (r.text or "").encode().split()
        smallest = first.get(text)
        return {letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": bool(set(text) & set("#$%&*|")),
            "E": smallest is not None and (r.doc_id is None or smallest < r.doc_id)}.items() if fails}
    failed = [(r.lang or "", faults(r), r.doc_id) for r in rows]
    out, shares = {}, Counter()
    for part in {part for part, _, _ in failed}:
        mine = [(f, i) for p, f, i in failed if p == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order):
                before = set(order[:step])
                removed = [i for f, i in mine if letter in f and not f & before]
                shares[part, letter] += len(removed)
                out[part, "".join(order), step + 1] = [
                    sum(not f & (before | {letter}) for f, _ in mine), len(removed), sum(letter in f and bool(f & before) for f, _ in mine),
                    sum(f == {letter} for f, _ in mine), sum(i in good for i in removed), sum(i in toxic for i in removed)]
    return {(*key, *counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_filter_audit_equals_running_every_order(spark, docs):
    labels = spark.createDataFrame([(0, 1, 0), (4, 1, 1), (4, 1, 1), (7, 0, 1), (9, 1, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, labels)
    assert set(map(tuple, got.collect())) == plain_audit(docs.collect(), {0, 4, 9}, {4, 7}) and got.count() == 3 * 600
    assert filter_audit.filter_interactions(docs.where("false"), labels).count() == 0
    unlabelled = filter_audit.filter_interactions(docs, labels.where("false"))
    assert set(map(tuple, unlabelled.collect())) == plain_audit(docs.collect(), set(), set())
