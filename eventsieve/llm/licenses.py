"""Finding license notices by a positional index of their rarest words.

Every notice is indexed by the words of it that the fewest documents hold, each with its
place in the notice. A document looks up those of its words that the index holds. A word
at place i of the document and at place p of a notice says that the notice would start at
i - p. Where the words of one notice agree on its start, nearly if words were added or
dropped, the notice is likely there; phrases that it can't do without then settle it.
Common words are never looked up, and no document is compared with a whole notice.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.license_texts import NAMES, NOTICES, Notice
from eventsieve.llm.shared import text_of

#: Bytes outside of words become spaces, capital letters small ones; all else stays.
PLAIN = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of other characters beyond ASCII, lower-cased in ASCII."""
    return text.encode().translate(PLAIN).split()


def documents_with(texts: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """How many rows of the column ``text`` hold each of ``words``, over the whole table."""
    numbered = sorted(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words.intersection(words_of(text)))
        yield pd.DataFrame({"word": range(len(numbered)), "n": [found[w] for w in numbered]})

    totals = texts.mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {numbered[r["word"]]: r["n"] for r in totals.collect()}  # a row per word of the notices at most


class Index:
    """Notices by their ``rarest`` words: for each word, the notices and places that hold it."""

    def __init__(self, notices: Sequence[Notice], documents: dict[bytes, int], rarest: int):
        self.labels = [n.label for n in notices]
        self.phrases = [[words_of(p) for p in n.phrases] for n in notices]
        self.lengths, self.indexed = [], []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, notice in enumerate(notices):
            words = words_of(notice.text)
            rare = sorted(set(words), key=lambda w: (documents.get(w, 0), w))[:rarest]
            self.lengths.append(len(words))
            self.indexed.append(len(rare))
            for place, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((k, place))

    def find(self, words: list[bytes]) -> Iterator[dict]:
        """Each place of each notice: its label, first word, and the share of its rare words found."""
        starts: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for i, word in enumerate(words):
            if word in self.postings:
                for k, place in self.postings[word]:
                    starts[k].append((i - place, word))
        for k, found in starts.items():
            found.sort()
            slack = self.lengths[k] // 10
            cuts = [i for i in range(1, len(found)) if found[i][0] - found[i - 1][0] > slack]
            for a, b in zip([0, *cuts], [*cuts, len(found)]):
                share = len({w for _, w in found[a:b]}) / self.indexed[k]
                low, high = max(0, found[a][0] - slack), found[b - 1][0] + self.lengths[k] + slack
                if 2 * share >= 1 and all(holds(words, phrase, low, high) for phrase in self.phrases[k]):
                    yield {"label": self.labels[k], "notice": k, "start": max(0, found[a][0]), "share": share}


def holds(words: list[bytes], phrase: list[bytes], low: int, high: int) -> bool:
    """Whether ``phrase`` stands between two places of ``words``."""
    return any(words[i : i + len(phrase)] == phrase for i in range(low, min(high, len(words)) - len(phrase) + 1) if words[i] == phrase[0])


def find_licenses(docs: DataFrame, text_column: str = "text", notices: Sequence[Notice] = NAMES + NOTICES, rarest: int = 12) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, an array of the notices found, by their start.

    Each has its ``label``, its number in ``notices``, the word where it ``start``s and the
    ``share`` of its rare words that stand there. At least half of them must, and every
    phrase of the notice. All places count, however many. A notice of under ten words has
    to stand exactly in its order; a text that equals one of the notice's phrases is found
    wherever it stands. A missing or empty text has no words and no notices; repeated rows
    are searched alike; columns of ``docs`` named like the new ones are replaced.
    """
    texts = docs.select(text_of(text_column).alias("text"))
    vocabulary = frozenset(w for n in notices for w in words_of(n.text))
    index = Index(notices, documents_with(texts, vocabulary), rarest)

    @F.pandas_udf("n_words long, licenses array<struct<label: string, notice: int, start: long, share: double>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            rows.append((len(words), sorted(index.find(words), key=lambda f: (f["start"], f["notice"]))))
        return pd.DataFrame(rows, columns=["n_words", "licenses"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "licenses")]
    return docs.select(*rest, F.inline(F.array(search(text_of(text_column)))))


def labels_of(licenses: Column) -> Column:
    """The distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(licenses, lambda n: n["label"]))), ",")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Per document, the licenses that it names or states, and where it names them."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    named = F.filter("licenses", lambda n: n["notice"] < len(NAMES))
    starts = F.transform(named, lambda n: n["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels_of(named).alias("base_labels"),
        labels_of(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
