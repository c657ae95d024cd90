"""Packing token sequences of equal length by harmonic classes.

Texts longer than a sequence first fill whole sequences.  What remains of a
text, or all of a shorter one, belongs to the class k of lengths between
capacity / (k + 1) and capacity / k, and every k texts of class k share a
sequence.  The room left in a full sequence is filled by cutting up a later
text that fits into all such room.  Each worker packs its partition on its own
and holds at most one open sequence a class.  At the end it joins what open
sequences hold; the last tokens form sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.tokens import encoder
from missive.llm.words import filled, in_chunks

CAPACITY = 4096
END = 2

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class Packer:
    """Packs the texts of one partition.

    A piece is (doc_id, ids, start, length).  Finished pieces, with their
    sequence and offset there, wait in ``done``.
    """

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self.sequence = capacity, first_sequence
        self.classes: dict[int, list] = defaultdict(list)
        self.room: deque[tuple[int, int]] = deque()  # full sequences' (sequence, offset) up to capacity
        self.free = 0
        self.done: list[tuple] = []

    def _fill(self, pieces: list, close: bool = True) -> None:
        """Put whole pieces into a new sequence."""
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.sequence, offset))
            offset += piece[3]
        if close and offset < self.capacity:
            self.room.append((self.sequence, offset))
            self.free += self.capacity - offset
        self.sequence += 1

    def _cut_up(self, doc, ids, start: int, length: int) -> int:
        """Put tokens into the room of full sequences; return how many found some."""
        placed = 0
        while placed < length and self.room:
            sequence, offset = self.room.popleft()
            part = min(length - placed, self.capacity - offset)
            self.done.append((doc, ids, start + placed, part, sequence, offset))
            placed += part
            if offset + part < self.capacity:
                self.room.appendleft((sequence, offset + part))
        self.free -= placed
        return placed

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._fill([(doc, ids, start, self.capacity)])
        rest = len(ids) - whole
        if not rest:
            return
        if rest <= self.free:
            self._cut_up(doc, ids, whole, rest)
            return
        count = self.capacity // rest
        self.classes[count].append((doc, ids, whole, rest))
        if len(self.classes[count]) == count:
            self._fill(self.classes.pop(count))

    def finish(self) -> None:
        pieces, held = [], 0
        for doc, ids, start, length in (piece for own in self.classes.values() for piece in own):
            placed = self._cut_up(doc, ids, start, length)
            while placed < length:
                part = min(length - placed, self.capacity - held)
                pieces.append((doc, ids, start + placed, part))
                placed, held = placed + part, held + part
                if held == self.capacity:
                    self._fill(pieces)
                    pieces, held = [], 0
        self.classes.clear()
        while held:
            size, taken = 1 << (held.bit_length() - 1), []
            held -= size
            while size:
                doc, ids, start, length = pieces.pop(0)
                part = min(size, length)
                taken.append((doc, ids, start, part))
                if part < length:
                    pieces.insert(0, (doc, ids, start + part, length - part))
                size -= part
            self._fill(taken, close=False)

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = [[r[0] for r in rows], [r[2] for r in rows], [r[3] for r in rows], [len(r[1]) for r in rows],
                   [r[4] for r in rows], [r[5] for r in rows]]
        ids = [r[1][r[2]:r[2] + r[3]].astype("<u4").tobytes() for r in rows]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())],
                                          names=[part.split()[0] for part in PIECES.split(", ")])


def pack_texts(docs: DataFrame, tokenizer: str, end: int = END, capacity: int = CAPACITY) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), append ``end`` and pack the ids.

    Returns one row per piece: doc_id, start (ids of the text ahead of it),
    length, doc_tokens (ids of the whole text with its end), sequence_id,
    offset (in the sequence) and ids (unsigned 32-bit, little-endian).  Every
    id lies in one piece.  Null texts count as empty and give one id.  Rows
    that repeat a doc_id are packed each.  Other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 36, capacity)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), filled(batch["text"])
            for part in in_chunks(texts):
                for doc, ids in zip(doc_ids[part], encoder(tokenizer).encode(texts[part])):
                    packer.add(doc, np.append(ids, np.uint32(end)))
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(pack, PIECES)
