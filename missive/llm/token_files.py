"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds, for each part number: ``N.ids``, the ids of its documents one
after another, as unsigned integers of 16 bits if the vocabulary allows and
else 32; ``N.offsets``, 64-bit, where each document begins in the file and
where the last one ends; and ``N.docs``, the doc_ids.  ``parts.json`` names the
integer type and gives each part's documents, tokens and base, the tokens of
all parts before it.  Parts and documents are in ascending doc_id order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.llm.tokens import encoder
from missive.llm.words import filled, in_chunks

END = 1
NO_ID = -2**63  # stands for a null doc_id


def local_folder(url: str) -> str:
    """The path of a folder that every machine mounts, as memory mapping needs files."""
    scheme, _, path = url.rpartition("://") if "://" in url else url.rpartition("file:")
    if scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder, not {url}")
    return path


class _Part:
    """Writes one part under a name of its own attempt; ``close`` puts it in place whole."""

    def __init__(self, folder: str, number: int, attempt: int, kind: str):
        self.name = os.path.join(folder, f"{number:06d}")
        self.tail = f".{attempt}.part"
        self.files = {end: open(f"{self.name}.{end}{self.tail}", "wb") for end in ("ids", "offsets", "docs")}
        self.kind, self.documents, self.tokens = kind, 0, 0
        self.files["offsets"].write(np.uint64(0).tobytes())

    def add(self, doc_ids: list[int | None], texts: list[np.ndarray]) -> None:
        sizes = np.cumsum([len(ids) for ids in texts], dtype=np.uint64)
        self.files["ids"].write(np.concatenate(texts).astype(self.kind).tobytes())
        self.files["offsets"].write((sizes + np.uint64(self.tokens)).astype("<u8").tobytes())
        self.files["docs"].write(np.array([NO_ID if d is None else d for d in doc_ids], "<i8").tobytes())
        self.documents += len(texts)
        self.tokens += int(sizes[-1])

    def close(self) -> None:
        for end, file in self.files.items():
            file.close()
            os.replace(file.name, f"{self.name}.{end}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end`` and write the files.

    ``folder`` must be new and on storage that all machines mount.  Null texts
    count as empty.  Null doc_ids come first; rows that repeat a doc_id are
    written each.  A repeated task replaces its own files with the same content.
    """
    path = local_folder(folder)
    os.makedirs(path)
    kind = "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part = _Part(path, task.partitionId(), task.taskAttemptId(), kind)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), filled(batch["text"])
            for rows in in_chunks(texts):
                part.add(doc_ids[rows], [np.append(ids, np.uint32(end)) for ids in encoder(tokenizer).encode(texts[rows])])
        part.close()
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "documents": [part.documents], "tokens": [part.tokens]})

    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(write, "part long, documents long, tokens long").collect())
    rows = sorted(tuple(row) for row in rows)
    bases = accumulate((tokens for _, _, tokens in rows), initial=0)
    parts = [{"part": part, "documents": documents, "tokens": tokens, "base": base}
             for (part, documents, tokens), base in zip(rows, bases)]
    with open(os.path.join(path, "parts.json"), "w") as file:
        json.dump({"type": kind, "parts": parts}, file)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a folder of token files, mapping each part into memory.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids
    (unsigned 32-bit, little-endian).
    """
    path = local_folder(folder)
    with open(os.path.join(path, "parts.json")) as file:
        parts = json.load(file)["parts"]
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(os.path.join(path, "parts.json")) as file:
            about = json.load(file)
        for number in (n for batch in batches for n in batch["id"].to_pylist()):
            part = about["parts"][number]
            if not part["documents"]:
                continue
            name = os.path.join(path, f"{part['part']:06d}")
            ids, offsets, docs = (np.memmap(f"{name}.{end}", dtype=kind, mode="r") for end, kind in (
                ("ids", about["type"]), ("offsets", "<u8"), ("docs", "<i8")))
            for begin in range(0, len(docs), 1000):
                bounds = offsets[begin:begin + 1001].astype(np.int64)
                own = docs[begin:begin + 1000]
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(bounds[:-1] + part["base"]), pa.array(np.diff(bounds)),
                     pa.array(texts, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, schema)
