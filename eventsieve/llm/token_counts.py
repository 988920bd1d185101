"""Counting tokens exactly, also in documents too long to encode at once.

A long document is encoded in overlapping chunks. The ends of a chunk may be wrong,
because a merge can depend on text beyond them. Two neighbouring chunks are spliced
where both begin a token at the same place and no piece of the vocabulary could span
that place: right before a space that follows another character. If the overlap has no
such place, it is widened until it has one or the document ends.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.shared import text_of

#: How the model writes a space inside pieces.
SPACE = "▁"


class Counter:
    """Counts a text's pieces as the model gives them, without added begin or end."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i).lstrip(SPACE) for i in range(self.model.get_piece_size()))
        #: Whether spaces stand only at the start of pieces, which makes a splice safe.
        self.spliceable = not any(SPACE in p for p in pieces)

    def starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of a chunk begin in ``text``."""
        return [begin + at for at, _ in self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]]

    def count(self, text: str, chunk: int, overlap: int) -> int:
        if len(text) <= chunk or not self.spliceable:
            return len(self.model.encode(text))
        total, since, end = 0, 0, chunk
        tokens = self.starts(text, 0, end)
        while end < len(text):
            back, seam = overlap, None
            while seam is None and end < len(text):
                again = max(since - 1, end - back, 0)  # a chunk's first word gets a space in front
                further = min(len(text), again + chunk + back)
                after = self.starts(text, again, further)
                common = set(tokens) & set(after)
                seam = max((i for i in common if i > max(since, again) and text[i] == " " and text[i - 1] not in (" ", SPACE)), default=None)
                if seam is None:
                    back *= 2
                    if again <= since:  # nothing to splice at so far: the chunk itself grows
                        tokens, end = after, further
            if seam is None:
                break
            total += sum(since <= i < seam for i in tokens)
            tokens, since, end = [i for i in after if i >= seam], seam, further
        return total + sum(i >= since for i in tokens)


@lru_cache(maxsize=2)
def counter(model: bytes) -> Counter:
    return Counter(model)


def token_count(text: Column, model_file: str, chunk: int = 50_000, overlap: int = 500) -> Column:
    """Number of tokens of each text under a SentencePiece model; a missing text has none.

    The model file is read here and travels with the job, so executors need no copy.
    Texts of up to ``chunk`` characters are encoded whole.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokens = counter(model)
        return texts.map(lambda t: tokens.count(t, chunk, overlap) if t else 0).astype("int64")

    return count(text)


def document_tokens(spark, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document, its tokens, and whether it is longer than a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = docs.select("doc_id", F.octet_length(text_of("text")).cast("long").alias("n_bytes"), token_count(text_of("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
