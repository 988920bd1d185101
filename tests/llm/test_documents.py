"""Operators that look at one document or compare whole documents, against direct
versions. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from eventsieve.llm import decontaminate, simhash
from eventsieve.llm.components import components
from eventsieve.llm.decontaminate import with_leaks
from eventsieve.llm.mixing import mixed, mixed_copies
from eventsieve.llm.quality_rules import judged
from eventsieve.llm.token_counts import Counter as TokenCounter
from eventsieve.llm.token_counts import token_count

ODD = [None, "", " \n\t ", "x", "É É b\x0bc", "a  b\n\nc ", "😀 😀😀 ▁ ▁▁ a", "# * | <>", "the the the the the the the the the the"]


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 90])
def test_leaks_like_direct_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    words = ["un", "É", "deux", "3", "four", "五"]
    item = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(str(i), item(n)) for i, n in enumerate([12, 25, 10, 11, 3, 1])] + [("6", None), ("7", "?!"), (None, "zz yy")]
    items[5] = ("5", "rare")
    texts = [*ODD, "so RARE!", "zz--yy"] + [item(30).upper().replace(" ", ", ") + items[i % 4][1].replace(" ", "\n") + item(5) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, leaks string")
    got = {r.doc_id: r for r in with_leaks(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = lambda t: [m for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))]
    for i, text in enumerate(texts):
        found, hit, names = split(text), set(), set()
        for name, x in items:
            w = [m[0] for m in split(x)]
            for k in range(max(1, len(w) - 9) if w else 0):
                part = w[k : k + 10]
                for a in range(len(found) - len(part) + 1):
                    if [m[0] for m in found[a : a + len(part)]] == part:
                        hit |= set(range(a, a + len(part)))
                        names.add(name or "")
        leaks = got[i].leaks
        assert leaks.n_words == len(found) and list(leaks["items"]) == sorted(names)
        assert {k for s in leaks.spans for k in range(s.first_word, s.end_word)} == hit
        for s in leaks.spans:
            assert (s.start, s.end) == (found[s.first_word].start(), found[s.end_word - 1].end())
    clean = with_leaks(docs, spark.createDataFrame([], "item_id string, text string")).select("leaks.*")
    assert clean.where("size(spans) > 0").count() == 0 and clean.count() == len(texts)


def test_blocks_keep_every_window(monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    items = [(str(n), " ".join(f"w{n}x{i}" for i in range(n)).encode()) for n in (0, 3, 10, 11, 200, 1, 25)] + [("long", b"y" * 300 + b" z")]
    blocks = list(decontaminate.blocks_of(items, 10))
    assert all(sum(len(text) + 1 for _, text in block) <= 100 for block in blocks if block[0][0] != "long")
    windows = lambda rows: {(item, *words[i : i + 10]) for item, text in rows if (words := text.split()) for i in range(max(1, len(words) - 9))}
    assert windows(row for block in blocks for row in block) == windows(items)


def test_token_counts_do_not_depend_on_chunks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeéß五😀\n") for _ in range(rng.randint(1, 9)))
    texts = [t for t in ODD if t] + [(" " * rng.randint(1, 3)).join(word() for _ in range(60)) for _ in range(40)] + ["ab" * 300, " " * 200, "a" * 99 + " b" * 99]
    with open(path, "rb") as file:
        tokens = TokenCounter(file.read())
    for text in texts:
        for chunk, overlap in ((40, 4), (30, 12), (150, 10)):
            assert tokens.count(text, chunk, overlap) == len(whole.encode(text)), (text, chunk)
    got = spark.createDataFrame([(t,) for t in ODD], "text string").select("text", token_count(F.col("text"), path).alias("n")).collect()
    assert [r.n for r in got] == [len(whole.encode(t or "")) for t in ODD]


def direct_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_groups_like_all_pairs(spark):
    rng = random.Random(7)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(150)] for _ in range(8)]
    texts = list(ODD)
    for _ in range(150):
        copy = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(150)] = "new"
        texts.append(" ".join(copy))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "alone in the world", 1), (3, "x", 1)]
    prints = [direct_fingerprint(t) for _, t, _ in rows]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (name, _, _) in enumerate(rows):
        least[find(i)] += [name] if name is not None else []
    docs = spark.createDataFrame(rows, "doc_id int, text string, fingerprint int")
    want = Counter((name, prints[i], min(least[find(i)], default=None)) for i, (name, _, _) in enumerate(rows))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_groups(docs).collect()) == want
    stay = Counter(r.doc_id for r in simhash.one_of_each_group(docs).collect())
    assert stay == Counter({name for name, _, c in want if name == c})
    assert simhash.near_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("slices", [3, 4, 5])
def test_tree_searches_find_every_pair(spark, slices, monkeypatch):
    monkeypatch.setattr(simhash, "LEVELS", 3)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(5):
            p ^= sum({1 << rng.randrange(64) for _ in range(4)})
            prints.add(p)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.near_prints(spark.createDataFrame(signed, "print long"), 4, slices)
    roots = {r.node: r.root for r in components(links).collect()}
    for (a,) in signed:
        for (b,) in signed:
            if ((a ^ b) % 2**64).bit_count() <= 4:
                assert roots.get(a, a) == roots.get(b, b)


def test_components_of_a_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 300)] + [(7, 7), (400, 400), (500, 499), (499, 500)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 300)} | {499: 499, 500: 499}


def test_rules_count_like_python(spark):
    rng = random.Random(9)
    texts = ODD + [" ".join(rng.choice("ab#") for _ in range(n)) for n in (7, 8, 9, 25, 60)] + ["\n".join(rng.choice(["x y", "z", " "]) for _ in range(9))]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], "doc_id int, text string, lang string, n_words int")
    got = {r.doc_id: r for r in judged(docs, spark.createDataFrame([], "doc_id int, quality int")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        twice = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
        assert tuple(got[i])[1:] == (*want, failed, not failed), text


def test_cutoffs_reject_few_good_documents(spark):
    rng = random.Random(10)
    words = lambda share: " ".join(str(rng.random()) + "#" * (rng.random() < share) for _ in range(50))
    rows = [(i, words(0.1), "a") for i in range(3000)] + [(i, words(0.9), "a") for i in range(3000, 3100)] + [(i, words(0.9), "few") for i in range(3100, 3120)]
    labels = [(i, int(i % 2 == 0)) for i in range(3000)] + [(i, 0) for i in range(3000, 3100)] + [(i, 1) for i in range(3100, 3120)]
    got = judged(spark.createDataFrame(rows, "doc_id int, text string, lang string"), spark.createDataFrame(labels, "doc_id int, quality int"), risk=0.04)
    lost = Counter(min(r.doc_id // 1000, 3) + (r.doc_id >= 3100) for r in got.where("not kept").collect())
    assert lost[3] == 100 and lost[4] == 0 and lost[0] + lost[1] + lost[2] <= 120


def test_cutoffs_of_languages_with_few_labels(spark):
    rng = random.Random(12)
    words = lambda end: " ".join(str(rng.random()) + end for _ in range(30))
    rows = [(f"{lang}{i}", words("#" * (i >= 440)), lang) for lang in "abcd" for i in range(460)]
    labels = [(name, int(int(name[1:]) < 440)) for name, _, _ in rows]
    got = judged(spark.createDataFrame(rows, "doc_id string, text string, lang string"), spark.createDataFrame(labels, "doc_id string, quality int"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {name for name, good in labels if not good}


def test_a_rule_that_good_documents_break_leaves_the_others_in_force(spark):
    rng = random.Random(13)
    lines = lambda end, after: "\n".join(" ".join(str(rng.random()) + end for _ in range(8)) + after for _ in range(5))
    rows = [(i, lines("##" * (i % 30 == 0), "\nagain" * (i >= 2000))) for i in range(2050)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("lang", F.lit("code"))
    got = judged(docs, spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")))
    assert {r.doc_id for r in got.where("not kept").collect()} == set(range(2000, 2050))


def test_symbols_are_told_apart_however_many(spark):
    rng = random.Random(14)
    words = lambda n: " ".join("".join(rng.choices("#*$%&|<>", k=n)) for _ in range(30))
    docs = spark.createDataFrame([(i, words(300 if i >= 400 else 6), "markup") for i in range(410)], "doc_id int, text string, lang string")
    got = judged(docs, spark.range(400).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")))
    assert {r.doc_id for r in got.where("not kept").collect()} == set(range(400, 410))


def test_mix_meets_its_targets(spark):
    rng = random.Random(11)
    sources = [None, "b", "a", "é", "big", "tiny"]
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(sources + ["big"] * 6), 0) for i in range(600)] + [(900, None, "empty", 0)] + [(901, "w w w", "a", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    got = mixed(docs).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        over = {s for s in order if s not in full and want[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 2 for s in order)
    again = {(r.doc_id, r.taken) for r in mixed(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}
    copies = Counter(r.doc_id for r in mixed_copies(docs).collect())
    assert copies == sum((Counter({r.doc_id: -(-r.taken // r.size)}) for r in got if r.taken), Counter())
    assert mixed(docs.limit(0)).count() == 0
