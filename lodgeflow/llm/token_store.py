"""Writes token ids as raw binary shards with an index for access by document key.

A shard is two files: ``NNNNNN.ids`` holds the ids of its documents one after another as
little-endian unsigned integers (two bytes if the vocabulary allows, else four), and
``NNNNNN.index.npz`` a minimal perfect hash from keys to documents, with a fingerprint of
each key and the place of each document. ``manifest`` is a Parquet table with one row per
shard. Documents lie in ascending key order across shards.
"""

from __future__ import annotations

import io
import os
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.batches import text_runs
from lodgeflow.llm.byte_level import WordEncoder
from lodgeflow.llm.perfect_hash import PerfectHash, mixed
from lodgeflow.llm.word_cache import held_by_worker

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_KEY = -(1 << 63)
SPACE_RUN = re.compile(r"\s\s")
WORD_CUT = re.compile(r"(?<=\S)(?: (?=\S)|(?=\n\S))")  # a space or before a line feed, alone between words
MOST_WORDS = 1_250_000  # to keep encoded; about 200 bytes each
MOST_CHARS = 300_000  # to encode at once
MANIFEST = "shard int, first_key long, documents long, tokens long, id_bytes int"


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder that all executors can reach."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def byte_level_encoder(tokenizer: Tokenizer, end_id: int, dtype: type) -> Callable[[list[str]], list[bytes]]:
    """Encodes texts to raw ids with the end id last.

    A byte-level tokenizer cuts before every space and on both sides of every line feed that
    stand alone between words, so words with the space or line feed before them are encoded
    once each. Runs of white space stay whole with the words around them, as one token can
    stand for a run.
    """
    encoder = WordEncoder(tokenizer, np.dtype(dtype).char, MOST_WORDS)
    end = np.array([end_id], dtype).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        parts = [WORD_CUT.split(t) if SPACE_RUN.search(t) else t.replace("\n", " \n").split(" ") for t in texts]
        whole = encoder.whole([p.pop(0) for p in parts])  # what remains are words with a space or line feed before them
        return [first + b"".join(encoder.words(p)) + end for first, p in zip(whole, parts, strict=True)]

    return encode


def shard_writer(root: str, tokenizer_json: str, key: str, text: str, end_id: int) -> Callable:
    """Writes one partition, which is sorted by key, as a shard and returns its manifest row.

    Files get their names only when they are complete, and a repeated task writes the
    same bytes again.
    """
    def make_encoder() -> tuple[Callable, np.dtype]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        dtype = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        return byte_level_encoder(tokenizer, end_id, dtype), dtype

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, dtype = held_by_worker(("token store", zlib.crc32(tokenizer_json.encode()), end_id), make_encoder)
        files, folder = file_system(root)
        files.create_dir(folder, recursive=True)
        shard = TaskContext.get().partitionId()
        name, part = f"{folder}/{shard:06d}", f"{folder}/_{shard:06d}-{uuid.uuid4().hex}"
        keys, lengths = [], []
        with files.open_output_stream(f"{part}.ids") as out:
            for batch in batches:
                keys.append(batch[key].to_numpy(np.int64))
                for run in text_runs(batch[text], MOST_CHARS):
                    encoded = encode(run)
                    lengths += [len(e) // dtype.itemsize for e in encoded]
                    out.write(b"".join(encoded))
        keys = np.concatenate(keys or [np.zeros(0, np.int64)])
        different, first, count = np.unique(keys, return_index=True, return_counts=True)
        table = PerfectHash.of(different)
        order = np.argsort(table.slots(different))
        index = io.BytesIO()
        np.savez(index, sizes=table.sizes, packed=table.packed, starts=np.append(0, np.cumsum(lengths, dtype=np.int64)),
                 fingerprint=mixed(different, -1).astype(np.uint32)[order], first=first[order], count=count[order])
        with files.open_output_stream(f"{part}.index.npz") as out:
            out.write(index.getvalue())
        for kind in ("ids", "index.npz"):
            files.move(f"{part}.{kind}", f"{name}.{kind}")
        if len(keys):
            yield pd.DataFrame({"shard": [shard], "first_key": [keys[0]], "documents": [len(keys)],
                                "tokens": [sum(lengths)], "id_bytes": [dtype.itemsize]})

    return write


def write_token_store(docs: DataFrame, root: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 2, shards: int | None = None) -> None:
    """Encode every whole text and store the ids under ``root``, a new folder on shared storage.

    Null texts count as empty and hold the end id alone. A null key comes first. Documents
    with the same key stay side by side, in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        writer = shard_writer(root, f.read(), key, text, end_id)
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.coalesce(F.col(key), F.lit(NULL_KEY)).cast("long").alias(key), F.coalesce(text, F.lit("")).alias(text))
               .repartitionByRange(shards, key).sortWithinPartitions(key, text))
    ordered.mapInPandas(writer, MANIFEST).write.parquet(f"{root}/manifest")


class Shard:
    """An open shard; documents are read one by one at their place in the file."""

    def __init__(self, root: str, shard: int, id_bytes: int):
        files, folder = file_system(root)
        with files.open_input_file(f"{folder}/{shard:06d}.index.npz") as f:
            self.index = dict(np.load(io.BytesIO(f.read())))
        self.hash = PerfectHash(self.index["sizes"], self.index["packed"])
        self.ids, self.dtype = files.open_input_file(f"{folder}/{shard:06d}.ids"), np.dtype(f"<u{id_bytes}")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position in ``keys``, start, length) of every document that has one of the keys."""
        slot = self.hash.slots(keys)
        known = np.flatnonzero((slot >= 0) & (self.index["fingerprint"][slot] == mixed(keys, -1).astype(np.uint32)))
        first, count = self.index["first"][slot[known]], self.index["count"][slot[known]]
        doc = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        starts = self.index["starts"]
        return np.repeat(known, count), starts[doc], starts[doc + 1] - starts[doc]

    def read(self, start: int, length: int) -> bytes:
        """Ids of one document as little-endian unsigned 32-bit integers."""
        size = self.dtype.itemsize
        return np.frombuffer(self.ids.read_at(length * size, start * size), self.dtype).astype("<u4").tobytes()


def read_token_store(spark: SparkSession, root: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, ``start``, ``n_tokens``, ``ids``) of every stored document with one of ``keys``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds little-endian
    unsigned 32-bit integers. Keys that the store lacks give no row, except for one in about
    four billion whose fingerprint happens to fit. Keys may repeat; each counts once.
    """
    shards = spark.read.parquet(f"{root}/manifest").orderBy("shard").toPandas()  # one row per shard
    before = np.append(0, np.cumsum(shards["tokens"].to_numpy(np.int64)))
    firsts, numbers, widths = (shards[c].to_numpy() for c in ("first_key", "shard", "id_bytes"))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, shard = -1, None
        for batch in batches:
            wanted = batch[key].to_numpy(np.int64)
            homes = np.searchsorted(firsts, wanted, side="right") - 1
            for home in np.unique(homes[homes >= 0]):
                if home != at:
                    at, shard = home, Shard(root, int(numbers[home]), int(widths[home]))
                own = wanted[homes == home]
                row, start, length = shard.find(own)
                for part in np.array_split(np.arange(len(row)), 1 + int(length.sum()) // 4_000_000):
                    yield pd.DataFrame({key: own[row[part]], "start": before[home] + start[part], "n_tokens": length[part],
                                        "ids": [shard.read(s, n) for s, n in zip(start[part], length[part], strict=True)]})

    wanted = keys.select(F.coalesce(F.col(key), F.lit(NULL_KEY)).cast("long").alias(key)).distinct()
    found = (wanted.repartitionByRange(max(1, len(shards)), key).sortWithinPartitions(key)
             .mapInPandas(look_up, f"`{key}` long, start long, n_tokens long, ids binary"))
    return found.withColumn(key, F.when(F.col(key) != NULL_KEY, F.col(key)))
