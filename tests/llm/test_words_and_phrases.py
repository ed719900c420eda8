"""Byte-pair encoding, spelling variants and collocations against plain versions of each, on made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import byte_pairs, collocations
from tallyhouse.llm.packing import WORD_PATTERN
from tallyhouse.llm.spelling_variants import spelling_variants, word_occurrences

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "a" * 5000, " " * 5000 + "x", "ab" * 3000, "don't  stop\r\n\n<|endoftext|>", "\x1c\x85　é\U0001f600Ᲊ\U00010d40"]


def test_ids_are_those_of_the_tokenizer_library(spark):
    import tiktoken
    vocabulary = byte_pairs.byte_pairs(RANKS)
    library = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(3)
    letters = "abehinrst  '\n.,019éß漢 \U0001f601"
    texts = ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 290, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, tokens int")
    rows = byte_pairs.decoded_documents(byte_pairs.encoded_documents(docs, RANKS), RANKS).collect()
    expected = Counter((i % 290, tuple(library.encode_ordinary(text or "")), (text or "").encode()) for i, text in enumerate(texts))
    assert Counter((row.doc_id, tuple(row.tokens), bytes(row.bytes)) for row in rows) == expected
    assert byte_pairs.encoded_documents(docs.limit(0), RANKS).count() == 0


def test_every_token_merges_to_itself():
    vocabulary = byte_pairs.byte_pairs(RANKS)
    parted = byte_pairs.BytePairs(vocabulary.ranks)
    parted.ranks = {}  # no word is looked up whole
    _, starts = parted.merge(list(vocabulary.ranks))
    assert (np.diff(starts) == 1).all()


def test_long_texts_are_cut_between_words():
    text = "one  two\n\nthree, four " * 50
    parts = list(byte_pairs.text_parts(text, 7))
    assert "".join(parts) == text and len(parts) > 50
    assert [word for part in parts for word in re.findall(r" ?\w+|\s+(?!\S)|\s+|\W", part)] == re.findall(r" ?\w+|\s+(?!\S)|\s+|\W", text)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_are_all_words_one_edit_apart(spark):
    draw = random.Random(5)
    counts = Counter({"ordinary": 400, "ordinarx": 30, "ordinaxx": 3, "évidence": 50, "evidence": 5, "short": 90, "single-": 1})
    for _ in range(150):
        counts["".join(draw.choices("abé", k=draw.randint(6, 9)))] += draw.choice([1, 2, 3, 40])
    rows = [(i, " ".join([word.capitalize()] * n)) for i, (word, n) in enumerate(counts.items())] + [(1, None), (None, "")]
    found = spelling_variants(word_occurrences(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    words = Counter()
    for _, text in rows:
        # Only A-Z are lower-cased.
        words.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {word: n for word, n in words.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    form = {word: best for word in words if near[word]
            if words[best := min(near[word], key=lambda other: (-words[other], other))] >= 10 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    assert {tuple(row) for row in found} == {
        (word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}
    assert root("ordinaxx") == "ordinary"


@pytest.mark.parametrize("small", [False, True])
def test_collocations_match_plain_counts(spark, monkeypatch, small):
    if small:  # containers burst and leave the trie early
        monkeypatch.setattr(collocations, "CONTAINER_SIZE", 2)
        monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    draw = random.Random(7)
    rows = [(draw.choice(["en", None, "fr"]), "".join(draw.choice(
        ["New York city ", "new  york ", "a\tb, ", "the ", "é ", "of the. ", "x\n"]) for _ in range(60))) for _ in range(40)]
    rows += [("en", None), ("en", ""), ("de", "only once")] + rows[:5]
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), 5).collect()
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for width in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(width))))
    expected = set()
    for lang, times in counts.items():
        n = sum(c for phrase, c in times.items() if len(phrase) == 1)
        phrases = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= 30}
        covered = {phrase[i:i + width] for phrase, a in phrases.items() for width in range(2, len(phrase))
                   for i in range(len(phrase) - width + 1) if 100 * a >= 80 * times[phrase[i:i + width]]}
        scored = []
        for phrase, a in phrases.items():
            if phrase not in covered:
                score, k = min((2_000_000 * a // (times[phrase[:k]] + times[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        expected |= {(lang, rank, phrase.decode(), -a, left, right, n, -score)
                     for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:5], 1)}
    assert {tuple(row) for row in found} == expected and len(expected) > 8
