"""A corpus as token ids, in compressed shards that can be searched.

Documents are encoded in the order of their ids and written as shards. A shard is one
row of a Parquet table: the ids of its documents, where each begins, and all their tokens
as a wavelet matrix (:mod:`eventsieve.llm.wavelet`).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from eventsieve.llm.shared import text_of
from eventsieve.llm.wavelet import WaveletMatrix, pack
from eventsieve.session import fresh_folder

#: A shard is closed when it has so many tokens.
SHARD_TOKENS = 1_000_000
#: Pieces whose tokens an encoder remembers; beyond them it forgets the less used half.
MOST_PIECES = 300_000
#: Bytes given to the tokenizer, and bytes of text handled, at a time. Both bound memory.
BYTES_TO_TOKENIZE, BYTES_AT_ONCE = 100_000, 4_000_000


def slices(edges: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the elements of the ``chosen`` slices stand, in order, and each slice's first
    place among them, with the end. ``edges`` are the slices' bounds."""
    sizes = np.diff(edges)[chosen]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return np.repeat((edges[chosen] - ends[:-1]).astype(np.int32), sizes) + np.arange(ends[-1], dtype=np.int32), ends


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary array's bytes and its elements' bounds in them."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def cuts(data: np.ndarray) -> np.ndarray:
    """Before which bytes, the end included, UTF-8 text can be cut without changing its tokens."""
    white = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = white[1:] & ~white[:-1]
    # no cut after other white space: U+0085 and U+00A0 have the lead byte C2, the rest E1 to E3
    cut[2:-1] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0xA0) | (data[1:-1] == 0x85)))
    cut[3:-1] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    letter = (data[:-1] | 32) - np.uint8(97) < 26
    cut[1:-1] |= letter & ((data[1:] == 44) | (data[1:] == 46))
    return cut


class Encoder:
    """Encodes many texts, each distinct piece once.

    A byte-level BPE tokenizer splits a text before white space that follows another
    character, and before a comma or full stop that follows a letter, and what stands
    before never changes the tokens after. So texts are cut
    at those places, and the tokenizer sees each distinct piece once. Pieces that can
    follow each other in a text are tokenized as one, which is much faster than one by
    one; the tokens' lengths in bytes tell where each piece's tokens end.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        lengths = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}  # one character a byte
        lengths |= {i: len(token.content.encode()) for i, token in added.items()}
        self.lengths = np.zeros(max(lengths) + 1, np.int64)
        self.lengths[list(lengths)] = list(lengths.values())
        self.known, self.uses = pa.array([], pa.binary()), np.zeros(0, np.int64)
        self.tokens, self.edges = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def tokenize(self, texts: list[bytes]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return np.concatenate([np.array(e.ids, np.uint32) for e in found])

    def learn(self, pieces: pa.Array) -> None:
        """Adds new pieces and their tokens to those known."""
        data, bounds = raw(pieces)
        joins = cuts(data)[bounds]
        tokens, first = [], 0
        while first < len(pieces):
            # as many pieces as fit, or one; those that can't follow their neighbour stand apart
            last = int(np.searchsorted(bounds, bounds[first] + BYTES_TO_TOKENIZE, "right")) - 1
            apart = np.flatnonzero(~joins[first + 1 : last]) + first + 1
            edges = [first, *apart.tolist(), max(last, first + 1)]
            tokens.append(self.tokenize([data[bounds[a] : bounds[b]].tobytes() for a, b in zip(edges, edges[1:])]))
            first = edges[-1]
        every = np.concatenate(tokens)
        ends = np.concatenate(([0], np.cumsum(self.lengths[every])))
        edges = np.searchsorted(ends, bounds)
        if not np.isin(bounds, ends).all():
            raise ValueError("the tokenizer is not a byte-level one that splits at white space and after words")
        self.known = pa.concat_arrays([self.known, pieces])
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int64)])
        self.edges = np.concatenate([self.edges, self.edges[-1] + edges[1:]])
        self.tokens = np.concatenate([self.tokens, every])

    def forget(self) -> None:
        kept = np.sort(np.argpartition(-self.uses, MOST_PIECES // 2)[: MOST_PIECES // 2])
        places, edges = slices(self.edges, kept)
        self.known, self.uses, self.tokens, self.edges = self.known.take(pa.array(kept)), self.uses[kept], self.tokens[places], edges

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens in one array, and where each text's begin, with the end."""
        data, bounds = raw(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = cuts(data)
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.known)
        place = found.fill_null(-1).to_numpy().copy()
        if found.null_count:
            place[place < 0] = np.arange(len(self.known), len(self.known) + found.null_count)
            self.learn(coded.dictionary.filter(found.is_null()))
        place = place[coded.indices.to_numpy()]
        places, ends = slices(self.edges, place)
        tokens = self.tokens[places]
        self.uses += np.bincount(place, minlength=len(self.uses))
        if len(self.known) > MOST_PIECES:
            self.forget()
        return tokens, ends[np.searchsorted(edges, bounds)]


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut between rows, so that the texts (column 1) of a part are small."""
    part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> Encoder:
    return Encoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_token: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes all texts and writes them to the new folder ``path``, in ascending order of ids.

    ``end_token`` follows each document. Missing texts are empty, missing ids come first,
    and documents with one id stand next to each other. The tokenizer's file is read here
    and travels with the job.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    kind = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(kind)), T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("tokens", T.BinaryType())])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, names, tokens, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def close() -> pa.RecordBatch:
            starts = np.cumsum([0, *np.concatenate(sizes)[:-1]])
            every = np.concatenate(tokens)
            ids = pa.concat_arrays(names)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, pa.array(starts, pa.int64()))]
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(every)], pa.int64()), *lists, pa.array([pack(every)], pa.binary())], names=schema.names)

        for batch in (part for whole in batches for part in parts(whole)):
            ids, found = batch.column(0), encoder(definition).encode(batch.column(1).cast(pa.binary()))
            ends = found[1][1:]
            every = np.insert(found[0], ends, end_token)
            edges = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
            first = 0
            while first < len(ids):
                room = SHARD_TOKENS - sum(map(len, tokens))
                last = min(len(ids), max(first + 1, int(np.searchsorted(edges, edges[first] + room, "right")) - 1))
                names.append(ids[first:last])
                tokens.append(every[edges[first] : edges[last]])
                sizes.append(np.diff(edges[first : last + 1]))
                first = last
                if first < len(ids) or sum(map(len, tokens)) >= SHARD_TOKENS:
                    yield close()
                    number, names, tokens, sizes = number + 1, [], [], []
        if names:
            yield close()

    rows = docs.select(F.col(f"`{id_column}`").alias("id"), text_of(text_column).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(shards, schema).write.parquet(path)


def read_documents(spark, path: str) -> DataFrame:
    """Per document of a token store: ``id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (checksum of its ids as 32-bit little-endian)."""
    store = spark.read.parquet(path)
    kind = store.schema["ids"].dataType.elementType
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard")) - F.col("n_tokens")
    places = store.select("part", "shard", before.alias("before"))
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()), T.StructField("id", kind), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, shard, ids, starts, data = (batch.column(name)[i] for name in ("part", "shard", "ids", "starts", "tokens"))
                tokens = WaveletMatrix(data.as_py()).values().astype("<u4")
                edges = np.append(starts.values.to_numpy(), len(tokens))
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(edges.tolist(), edges[1:].tolist())]
                n = len(sums)
                yield pa.record_batch([pa.repeat(part, n), pa.repeat(shard, n), ids.values, pa.array(edges[:-1]), pa.array(np.diff(edges)), pa.array(sums, pa.int64())], names=schema.names)

    read = store.mapInArrow(documents, schema)
    return read.join(places, ["part", "shard"]).select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes ``docs`` to a new token store in the shared folder and reads it back."""
    path = fresh_folder(docs.sparkSession, "token-store")
    write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_token=2)
    return read_documents(docs.sparkSession, path).withColumnRenamed("id", "doc_id")


def document_token_ids(spark, sf_dir: str) -> DataFrame:
    """Per document, its place in the token store and a checksum of its ids."""
    return stored_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
