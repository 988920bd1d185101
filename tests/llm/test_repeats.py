"""Removal of repeated passages against a direct search over all windows."""

import hashlib
import random
from collections import Counter

import pytest

from eventsieve.llm.repeated_bytes import cut_repeated_bytes
from eventsieve.llm.repeated_words import cut_repeated_words, difference_cover

SCHEMA = "doc_id long, text string, spans string, key_id string"


def covered(rows: list, window: int) -> list[list[bool]]:
    """For each unit of each row, whether a window that occurs twice covers it."""
    seen = Counter(tuple(r[i : i + window]) for r in rows for i in range(len(r) - window + 1))
    out = []
    for r in rows:
        hit = [False] * len(r)
        for i in range(len(r) - window + 1):
            if seen[tuple(r[i : i + window])] > 1:
                hit[i : i + window] = [True] * window
        out.append(hit)
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random prose with shared passages of lengths around the limits, copies with
    single edits, runs of one letter, and odd rows. All made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aäbcdé😀") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (19, 20, 21, 22, 30, 60)]
    texts: list[str | None] = []
    for _ in range(40):
        texts.append(" ".join(x for _ in range(3) for x in (prose(rng.randint(0, 25)), rng.choice(shared))))
    long = prose(120).split(" ")
    for _ in range(12):
        copy = list(long)
        copy[rng.randrange(120)] = word()
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, "", " ", "a" * 300, "b" * 90, "x y " * 40, shared[5] + "\n\t" + shared[5], prose(3)]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_like_direct_search(spark, seed):
    texts = made_up_texts(seed)
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    data = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in cut_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window=60).collect()}
    assert len(got) == len(rows)
    for i, hit in enumerate(covered(data, 60)):
        assert bytes(got[i].kept) == bytes(b for b, h in zip(data[i], hit) if not h), texts[i]
        starts = sum(h and not before for h, before in zip(hit, [False, *hit]))
        assert len(got[i].spans) == starts


@pytest.mark.parametrize("seed", [3, 4])
def test_words_like_direct_search(spark, seed):
    texts = made_up_texts(seed)
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    words = [(t or "").encode().split() for t in texts]
    got = {r.doc_id: r for r in cut_repeated_words(spark.createDataFrame(rows, SCHEMA), window=20).collect()}
    assert len(got) == len(rows)
    for i, hit in enumerate(covered(words, 20)):
        assert got[i].n_words == len(words[i])
        assert got[i].kept.encode() == b" ".join(w for w, h in zip(words[i], hit) if not h), texts[i]


@pytest.mark.parametrize("cut", [cut_repeated_bytes, cut_repeated_words])
def test_odd_tables(spark, cut):
    assert cut(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(1000, 1200)))
    rows = [(1, text, None, None), (1, text, None, None), (None, "single", None, None), (None, None, None, None), (2, text[:500], None, None), (2, "other", None, None)]
    got = cut(spark.createDataFrame(rows, SCHEMA)).collect()
    digests = Counter((r.doc_id, hashlib.sha256(bytes(r.kept, "utf-8") if isinstance(r.kept, str) else bytes(r.kept)).hexdigest()) for r in got)
    none, left = hashlib.sha256(b"").hexdigest(), lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert digests == {(1, none): 2, (None, left("single")): 1, (None, none): 1, (2, none): 1, (2, left("other")): 1}


def test_difference_cover_aligns_any_two_places():
    for period in (2, 3, 7, 13, 21):
        cover = set(difference_cover(period))
        for i in range(period):
            for j in range(period):
                assert any((i + s) % period in cover and (j + s) % period in cover for s in range(period))
