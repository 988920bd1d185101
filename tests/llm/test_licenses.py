"""License notices against a search by regular expressions, and changed notices."""

import re

import pytest

from eventsieve.llm.license_texts import NAMES, NOTICES
from eventsieve.llm.licenses import document_licenses, find_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def places(text):
    found, w = [], words(text)
    for name in NAMES:
        phrase = name.text.split()
        found += [(i, name.label) for i in range(len(w)) if w[i : i + len(phrase)] == phrase]
    return found


TEXTS = [
    None,
    "",
    " \n",
    "MIT",
    "license mit",
    "The MIT-License. mit\x00LICENSE, MIT License, mit license!",
    "Apache License Apache License; GNU General Public License and the general\npublic license",
    "général public license ＭＩＴ license ÀPACHE license",
    "word " * 50_000 + "Mit License",
    "mit " * 3000 + "license " * 3000,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("licenses"))
    rows = [*enumerate(TEXTS), (5, TEXTS[5])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_every_name_is_found_where_it_stands(spark, tables):
    folder, rows = tables
    got = sorted(tuple(r)[:6] for r in document_licenses(spark, folder).collect())
    expected = []
    for i, text in rows:
        at = places(text)
        starts = [p for p, _ in at]
        labels = ",".join(sorted({label for _, label in at}))
        expected.append((i, len(words(text)), len(at), min(starts, default=None), max(starts, default=None), labels))
    assert got == sorted(expected)


@pytest.mark.parametrize("notice", NOTICES, ids=lambda n: n.text[:30])
def test_notices_are_found_whole_and_changed(spark, notice):
    """The notice stands among other words; then one in ten of its words is gone."""
    parts = notice.text.split()
    settled = {w for p in notice.phrases for w in p.split()}
    gone = [w for i, w in enumerate(parts) if i % 10 != 7 or set(words(w)) & settled]
    texts = ["one two three " + " ".join(p) + " four five" for p in (parts, gone)]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, LICENSES string")
    found = find_licenses(docs).collect()
    assert all(notice.label in {n["label"] for n in r["licenses"]} for r in found)


def test_ordinary_text_has_no_license(spark):
    text = "You may use this software with a public library; its terms permit copies, and a license is granted to any person."
    found = find_licenses(spark.createDataFrame([(text, 7)], "text string, start int")).first()
    assert found["licenses"] == [] and found["start"] == 7 and found["n_words"] == len(words(text))


def test_an_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "text string")).count() == 0
