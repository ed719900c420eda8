"""Exact and near duplicates against brute force on small rows."""

import random
import re

import pytest

from tallyhouse.llm import near_duplicates as near
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.exact_duplicates import CHUNK_BYTES, combine, exact_duplicates, fingerprint

SCHEMA = "doc_id long, text string, kept string, component_id string"


def docs(spark, rows):
    """Documents with two further columns named like results."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def test_fingerprints_combine():
    rng = random.Random(1)
    for _ in range(30):
        left, right = (rng.randbytes(rng.choice([0, 1, 7, CHUNK_BYTES - 1, CHUNK_BYTES, 3 * CHUNK_BYTES + 5]))
                       for _ in range(2))
        assert (combine(fingerprint(left), fingerprint(right), len(right)) == fingerprint(left + right)).all()


ODD_TEXTS = [(5, "a  b\tc"), (2, "a b c"), (9, " a b c"), (3, None), (4, ""), (7, "\n"), (8, "x" * 50_000),
             (1, "x" * 50_000), (6, "x" * 49_999 + "y"), (None, "a b c"), (None, "alone"), (2, "a b c")]


def test_exact_duplicates_on_odd_rows(spark):
    got = exact_duplicates(docs(spark, ODD_TEXTS)).collect()
    groups = {}
    for doc_id, text in ODD_TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = sorted(((d, min((i for i in ids if i is not None), default=None), len(ids))
                   for ids in groups.values() for d in ids), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    from tallyhouse.llm import exact_duplicates as module

    def same_for_all(frame):
        from pyspark.sql import functions as F
        text = module.normalised(frame)
        return text.select("doc_id", F.lit(1).cast("long").alias("fingerprint"), F.lit(1).cast("long").alias("n_bytes"),
                           F.sha2("text", 256).alias("text_sha256"))
    monkeypatch.setattr(module, "fingerprints", same_for_all)
    got = {r.doc_id: r.keep_id for r in exact_duplicates(docs(spark, [(1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")])).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 2, 5: 5}


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(100 + i, 101 + i) for i in range(12)]
    home = {x: x for link in links for x in link}
    for _ in home:
        for a, b in links:
            home[a] = home[b] = min(home[a], home[b])
    linked = {x for a, b in links if a != b for x in (a, b)}
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(frame).collect()} == {x: home[x] for x in linked}


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc_id] = set(zip(*(w[i:] for i in range(words)), strict=False)) if len(w) >= words else {tuple(w)} - {()}
    home = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    home[a] = home[b] = min(home[a], home[b])
    return {d: (len(sets[d]), home[d]) for d in sets}


@pytest.mark.parametrize("rule", [near.NearDuplicateRule(3, 85), near.NearDuplicateRule()])
def test_near_duplicates_match_brute_force(spark, rule):
    rng = random.Random(rule.words)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "two one"), (6, "Ä b c"), (7, "ä b c")]
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 120, 400]))] for _ in range(6)]
    for doc_id in range(10, 70):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
            text[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
        rows.append((doc_id, " ".join(text)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs(spark, rows), rule).collect()}
    assert got == brute_force(rows, rule.words, rule.percent)


def test_near_duplicates_of_missing_and_repeated_ids(spark):
    text = "one two three four five six seven"
    got = near.near_duplicates(docs(spark, [(None, text), (4, text), (4, text), (None, "another text altogether here now")]))
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got.collect()), key=str) == sorted(
        [(None, 4, False), (4, 4, True), (4, 4, True), (None, None, True)], key=str)


@pytest.mark.parametrize("operator", [exact_duplicates, near.near_duplicates])
def test_no_documents(spark, operator):
    assert operator(docs(spark, [])).collect() == []
