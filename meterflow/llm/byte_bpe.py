"""Byte-level BPE encoding and decoding of whole corpora.

Encoding splits texts into words with positions, brings each distinct word to one place,
encodes it there once, sends its ids back to the blocks of documents that use it, and joins
them in order of position. Decoding looks ids up in the table of token bytes, whose size is
that of the vocabulary.

A NULL or empty text has no tokens. Every input row gives one output row, repeated rows too.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.memory import leaves_no_memory, release_memory
from meterflow.llm.word_blocks import pack, text_blocks, unpack

#: Split pattern of the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same in ``regex``, whose \s also holds the separators U+001C to U+001F.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
#: A space that the next word does not take along, so that cutting before spaces would part a run of white space.
LOOSE_SPACE = (
    r" (?:[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|\z)"
)
#: Packing takes many times the memory of its numbers.
PACKED_AT_ONCE = 100_000
ID = np.dtype("<u4")
#: Words are dealt to so many buckets; one task encodes all words of a bucket.
BUCKETS = 4096


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts, the numbers of all words in order, and where each text ends in these.

    Texts are cut before their spaces, where no match of the split pattern can cross, and each
    distinct piece is split into words once. A text with loose spaces is a single piece.
    """
    loose = pc.match_substring_regex(texts, LOOSE_SPACE)
    cut = pc.split_pattern(pc.if_else(loose, "", texts), " ")
    offsets = cut.offsets.to_numpy()
    coded = cut.flatten().dictionary_encode()
    pieces = [piece for part in (coded.dictionary, texts.filter(loose)) for piece in part.to_numpy(zero_copy_only=False)]
    # Even keys are pieces at the start of a text, odd ones those after a space.
    keys = coded.indices.to_numpy() * np.int32(2) + np.int32(1)
    keys[offsets[:-1]] -= 1
    whole = np.flatnonzero(loose.to_numpy(zero_copy_only=False))
    keys[offsets[:-1][whole]] = 2 * np.arange(len(pieces) - len(whole), len(pieces))
    used = np.flatnonzero(np.bincount(keys, minlength=2 * len(pieces)))
    number: dict[str, int] = {}
    found, sizes = [], []
    for key in used.tolist():
        piece, before = pieces[key >> 1], len(found)
        after_space = f" {piece}" if key & 1 else piece
        if piece.isalpha():  # letters alone are one word
            found.append(number.setdefault(after_space, len(number)))
        else:
            found.extend([number.setdefault(word, len(number)) for word in WORDS.findall(after_space)])
        sizes.append(len(found) - before)
    size, first = np.zeros((2, 2 * len(pieces)), np.int32)
    size[used] = sizes
    first[used] = np.cumsum(size[used]) - size[used]
    flat, n = np.array(found, np.uint32), size[keys]
    ends = np.cumsum(n, dtype=np.int32)
    places = np.repeat(first[keys] - ends + n, n)
    places += np.arange(len(places), dtype=np.int32)
    return list(number), flat[places], ends[offsets[1:] - 1]


def pack_parts(numbers: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """``numbers`` packed and cut at ``ends``."""
    data = b"".join(map(pack, np.array_split(numbers, 1 + len(numbers) // PACKED_AT_ONCE)))
    # The last byte of a number is the one below 128.
    stops = np.concatenate([[0], np.flatnonzero(np.frombuffer(data, np.uint8) < 128) + 1])
    return [data[start:stop] for start, stop in pairwise(stops[np.concatenate([[0], ends])].tolist())]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file: a base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    @leaves_no_memory
    def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, table in text_blocks(batches):
            words = np.array(split_words(table["text"].combine_chunks())[0], object)
            buckets = np.fromiter((crc32(word.encode()) % BUCKETS for word in words), np.int32, len(words))
            order = np.argsort(buckets, kind="stable")
            words, buckets = words[order], buckets[order]
            ends = np.append(np.flatnonzero(np.diff(buckets)) + 1, len(words))[: len(words)]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array(buckets[ends - 1], pa.int32()),
                    "block": pa.array([name] * len(ends), pa.binary()),
                    "places": pa.array(pack_parts(order, ends), pa.binary()),
                    "sizes": pa.array(pack_parts(sizes, ends), pa.binary()),
                    "words": pa.array(["".join(words[start:end]) for start, end in pairwise([0, *ends])], pa.string()),
                }
            )

    @leaves_no_memory
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, table in text_blocks(batches):
            _, numbers, ends = split_words(table["text"].combine_chunks())
            places = pa.array(pack_parts(numbers, ends), pa.binary())
            columns = [table["id"].combine_chunks(), pa.array([name] * len(table), pa.binary()), places]
            yield pa.RecordBatch.from_arrays(columns, ["id", "block", "places"])

    @leaves_no_memory
    def encode_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        known, current = {}, None
        for batch in batches:
            sizes, ids = [], []
            for bucket, text, lengths in zip(batch["bucket"], batch["words"], map(unpack, batch["sizes"])):
                if bucket != current:
                    known, current = {}, bucket
                ends = np.cumsum(lengths).tolist()
                words = [text[start:end] for start, end in zip([0, *ends], ends)]
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word), ID).tobytes()
                found = [known[word] for word in words]
                sizes.append(pack(np.fromiter(map(len, found), np.int64, len(found)) // ID.itemsize))
                ids.append(pack(np.frombuffer(b"".join(found), ID)))
            yield pd.DataFrame({"block": batch["block"], "places": batch["places"], "sizes": sizes, "ids": ids})

    def in_order(documents: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        places, sizes, ids = (unpack(b"".join(words[name])) for name in ("places", "sizes", "ids"))
        size, start = (np.zeros(places.max(initial=-1) + 1, np.int64) for _ in range(2))
        size[places], start[places], ids = sizes, np.cumsum(sizes) - sizes, ids.astype(ID)
        found = []
        for places in map(unpack, documents["places"]):
            n = size[places]
            before = np.cumsum(n) - n
            found.append(ids[np.repeat(start[places] - before, n) + np.arange(n.sum())].tobytes())
        return pd.DataFrame({"id": documents["id"], "n_tokens": [len(data) // ID.itemsize for data in found], "ids": found})

    def reassemble(documents: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        found = in_order(documents, words)
        release_memory()
        return found

    encoded = (
        texts.select("text")
        .mapInArrow(word_lists, "bucket int, block binary, places binary, sizes binary, words string")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(encode_words, "block binary, places binary, sizes binary, ids binary")
    )
    placed = texts.mapInArrow(documents, f"id {id_type}, block binary, places binary")
    return (
        placed.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInPandas(reassemble, f"id {id_type}, n_tokens long, ids binary")
        .withColumnRenamed("id", id_column)
    )


def decode(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of encoded ids stands for."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    @F.pandas_udf("binary")
    @leaves_no_memory
    def token_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield column.map(lambda data: b"".join(map(table.__getitem__, np.frombuffer(data, ID).tolist())), na_action="ignore")

    return token_bytes(ids)
