"""Mixing, packing, quality rules, site quality and repeated lines."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.llm import tables
from tallyhouse.llm.mixture import Mix, mixed_corpus, mixed_documents, shard_share, targets
from tallyhouse.llm.packing import HarmonicPacker, cut, packed_sequences
from tallyhouse.llm.quality_ratio import quality_verdicts
from tallyhouse.llm.repeated_lines import without_repeated_lines
from tallyhouse.llm.site_quality import classified_documents, good_labels
from tallyhouse.llm.tables import corpus_table

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
DOCS = "doc_id long, text string, source string, size string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_targets_share_what_full_sources_leave():
    sizes = [100, 1000, 10, 0]
    got = targets(sizes, Mix())
    assert got.sum() == pytest.approx(1.5 * sum(sizes))
    assert (got <= 2 * np.array(sizes) + 1e-9).all() and got[2] == 20


def test_shards_share_all_draws():
    draws = np.array([17, 0, 250, 1])
    shares = [shard_share(draws, 7, shard, seed=3) for shard in range(7)]
    assert sum(count for _, count in shares).tolist() == draws.tolist()
    for source in range(4):
        ends = sorted((int(first[source]), int(count[source])) for first, count in shares if count[source])
        assert [first for first, _ in ends] == [sum(n for _, n in ends[:i]) for i in range(len(ends))]
    totals = [int(count.sum()) for _, count in shares]
    assert max(totals) - min(totals) <= 3


def test_mixture_comes_close_to_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice([None, "", "a", "a", "a", "b"]), "x") for i in range(900)]
    rows += [(1000, None, "a", "x"), (1001, "", "empty source", "x")]
    frame, mix = spark.createDataFrame(rows, DOCS), Mix(block_words=500, shard_blocks=4)
    got = mixed_documents(frame, mix).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    taken, target = collections.Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r["size"] * len(r.shards)
        target[source[r.doc_id]] = r.target
        assert len(r.shards) <= 2
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    again = mixed_documents(frame.repartition(5), mix).collect()
    assert {r.doc_id: r.shards for r in got} == {r.doc_id: r.shards for r in again}
    corpus = mixed_corpus(frame, mix)
    assert corpus.columns == frame.columns and corpus.count() == sum(len(r.shards) for r in got)


def test_mixed_corpus_keeps_rows_without_ids_apart(spark):
    rows = [(None, "one two", "a", "x"), (None, "three four", "b", "x"), (7, "five six", None, "x"), (7, "seven", "b", "x")]
    got = collections.Counter(r.text for r in mixed_corpus(spark.createDataFrame(rows, DOCS), Mix(share=2)).collect())
    assert got == {text: 2 for _, text, *_ in rows}


def test_mixture_of_nothing(spark):
    assert mixed_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_pieces_fill_sequences_without_padding():
    assert cut(1024 * 2 + 5) == [1024, 1024, 4, 1]
    rng, packer, lengths = random.Random(2), HarmonicPacker(), []
    documents = [np.arange(rng.randrange(1, 5000), dtype=np.uint32) for _ in range(200)]
    sequences = [s for i, ids in enumerate(documents) for s in packer.add(i, ids)] + list(packer.finish())
    pieces = collections.defaultdict(list)
    for sequence in sequences:
        lengths.append(sum(len(ids) for *_, ids in sequence))
        for doc_id, _, start, ids in sequence:
            pieces[doc_id].append((start, ids))
    assert all(n & (n - 1) == 0 for n in lengths) and sum(n < 1024 for n in lengths) <= 10
    for i, ids in enumerate(documents):
        assert np.concatenate([p for _, p in sorted(pieces[i], key=lambda x: x[0])]).tolist() == ids.tolist()


def test_packed_tokens_are_the_tokenizers(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    texts = ["", None, "Hello  world \n\n x", "ß漢字 🙂 <|endoftext|>", "a" * 3000, " \t\n", "it's 12345",
             "a" + " " * 1_100_000 + "b"]
    frame = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)] + [(None, "no id", "s", "x")], DOCS)
    rows = packed_sequences(frame, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(texts):
        own = sorted((r.start, r.tokens) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(t for _, t in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    many = collections.Counter(windows)
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}))


def test_quality_counts_on_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c", "x\nx\n\n \nx", "#<é>| b", "w " * 3000]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(40))) for _ in range(60)]
    frame = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    rows = quality_verdicts(frame, frame.where("false")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: base_counts(t) for i, t in enumerate(texts)}
    assert all(r.kept == (not r.base_failed) for r in rows)


def held_out(spark, judge):
    """Accuracy on labelled documents that weren't learnt from, clean ones first."""
    docs, labels = (corpus_table(spark, SF, name) for name in ("documents", "labels"))
    learnt, rest = labels.where("doc_id % 4 <> 0"), good_labels(labels.where("doc_id % 4 = 0"))
    rows = judge(docs, learnt).join(rest, "doc_id").select("good", "kept").collect()
    return [np.mean([r.kept == r.good for r in rows if r.good == good]) for good in (True, False)]


def test_quality_ratio_separates_junk(spark):
    docs, labels = (corpus_table(spark, SF, name) for name in ("documents", "labels"))
    trusted = labels.where("quality = 1 AND toxic = 0 AND doc_id % 4 <> 0")
    rows = quality_verdicts(docs, trusted).join(labels.where("doc_id % 4 = 0"), "doc_id").where("NOT base_failed").collect()
    assert len(rows) > 50 and all(r.kept == (r.quality == 1) for r in rows)


def test_site_quality_on_held_out_documents(spark):
    clean, bad = held_out(spark, lambda docs, learnt: classified_documents(docs, good_labels(learnt)))
    assert clean >= 0.95 and bad >= 0.5


def test_site_quality_without_labels_keeps_all(spark):
    frame = spark.createDataFrame([(1, None, None, None), (2, "a", "s", "x"), (None, "b", "s", "x")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    rows = classified_documents(frame, labels, host="source", path="size").collect()
    assert len(rows) == 3 and all(r.kept for r in rows)
    assert classified_documents(frame.where("false"), labels, host="source", path="size").collect() == []


def test_repeated_passages_go_and_first_ones_stay(spark):
    rows = [(1, "a\nb\n c\nd\nown"), (2, "x\na\n\nb\nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "q\nq\nq\nq\nq"),
            (None, "z"), (7, "b\nc\nd")]
    frame = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], DOCS)
    got = without_repeated_lines(frame)
    assert got.columns == ["doc_id", "source", "size", "text", "removed"]
    assert {r.doc_id: (r.text, r.removed) for r in got.collect()} == {
        1: ("a\nb\n c\nd\nown", []), 2: ("x\n\ny", [1, 3, 4, 5]), 3: ("a\nb", []), 4: (None, []), 5: ("", []),
        6: ("q\nq\nq", [3, 4]), None: ("z", []), 7: ("", [0, 1, 2])}
    assert without_repeated_lines(frame.where("false")).collect() == []


def test_repeated_passages_go_wherever_lines_break(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    passage, own = words[:60], [words[100:140], words[200:240], words[300:340]]
    texts = [" ".join(own[0] + passage + own[0][:9]),
             " ".join(own[1] + passage + own[1][:9]) + "\n last ",
             " ".join(own[2] + passage[:31]) + "\n" + " ".join(passage[31:] + own[2][:9]),
             "a " * 80, "b\n" + "a " * 80, "漢字" + "".join(chr(0x4e00 + rng.randrange(5000)) for _ in range(70))]
    texts.append("前" + texts[-1])
    frame = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in without_repeated_lines(frame).collect()}
    assert (got[0].text, got[0].removed) == (texts[0], [])
    for i, lines in ((1, [0]), (2, [0, 1])):
        left = got[i].text.split()
        assert got[i].removed == lines and len(set(left) & set(passage)) <= 30
        assert [w for w in left if w not in passage and w != "last"] == own[i] + own[i][:9]
    assert got[1].text.endswith("\n last ")
    assert len(got[3].text.split()) == 20 and len(got[4].text.split()) <= 8 and len(got[6].text) <= 30


def test_members_are_marked_exactly_without_shuffling_texts(spark, monkeypatch):
    monkeypatch.setattr(tables, "FILTER_BITS", 1 << 15)  # so small that it takes many others for members
    docs = spark.range(20_000).selectExpr("if(id = 7, null, id % 19000) AS doc_id", "repeat('x', 50) AS text")
    members = spark.range(0, 30_000, 3).withColumnRenamed("id", "doc_id").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    marked = tables.marked_among(docs, members, "doc_id", "member")
    assert "hashpartitioning(doc_id" not in marked._jdf.queryExecution().executedPlan().toString()
    wrong = marked.where("member != coalesce(doc_id % 3 = 0, false)").count()
    assert (marked.count(), wrong) == (20_000, 0)


def test_site_quality_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    docs = corpus_table(spark, SF, "documents").limit(200)
    assert seen.get["n"] == 3
    assert classified_documents(docs, good_labels(corpus_table(spark, SF, "labels"))).count() == 200
