"""Links between similar lines connect the same lines as a comparison of all pairs."""

import random

import numpy as np

from eventsieve.llm import similar_lines
from eventsieve.llm.similar_lines import bands_of, links_within, shingles


def groups(n, links):
    group = list(range(n))
    for a, b in links:
        group = [group[b] if g == group[a] else g for g in group]
    return [group.index(g) for g in group]


def test_links_connect_what_all_pairs_connect(monkeypatch):
    rng = random.Random(1)
    for _ in range(60):
        base = ["".join(rng.choices("abcde ", k=rng.choice([3, 9, 10, 11, 15, 40, 120]))) for _ in range(5)]
        lines = []
        for _ in range(40):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = rng.choice("xyz")
            lines.append("".join(line) + rng.choice(["", "", "!", "?? and more"]))
        hashed, starts = shingles(lines)
        sets = [set(x.tolist()) for x in np.split(hashed, starts[1:])]
        pairs = [(i, j) for i in range(40) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        for table in (0, similar_lines.TABLE):  # both ways to search
            monkeypatch.setattr(similar_lines, "TABLE", table)
            assert groups(40, links_within(lines, 0.8)) == groups(40, pairs)


def test_unlike_lines_of_the_same_words_share_no_bucket():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 4))) for _ in range(60)]
    buckets = bands_of([" ".join(rng.choices(words, k=60)) for _ in range(500)])
    assert len(np.unique(buckets)) == buckets.size
