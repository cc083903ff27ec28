"""Packing tokenised documents into training sequences of one size.

A document longer than a sequence is first cut into full ones. The rests, and
shorter documents, are packed by best-fit decreasing: from the longest on, each
goes to the open sequence with the least room that still holds it, which a
segment tree over the room left finds. Sequences with notable room after that
are filled by cutting the rests in the emptiest ones. What is left at the end
is laid out in sequences whose lengths are powers of two, which need no padding.

Each task packs its own documents in lots of ``LOT`` tokens, so no text is
shuffled and a task never holds more than a lot beside the batch it reads.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from upliftkit.config import table_path

#: Tokens of a sequence.
SEQUENCE = 2048

#: Tokens that are packed at once.
LOT = 4_000_000

#: Room in a sequence that is not worth cutting a document for.
SLACK = 8

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Piece = tuple[int, int, int]


class OpenSequences:
    """Sequences by the room left in them, under a segment tree that counts those below each node."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``, and that room."""
        node = self.leaves + need
        while not self.below[node]:
            # On to the next subtree to the right, from the first ancestor that has one.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.below[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def pack(lengths: list[int], size: int = SEQUENCE, slack: int = SLACK) -> list[list[Piece]]:
    """Sequences of pieces ``(document, start, length)`` that hold each token of each document once."""
    packed, rests = [], []
    for document, length in enumerate(lengths):
        cut = length - length % size
        packed += [[(document, start, size)] for start in range(0, cut, size)]
        if length > cut:
            rests.append((document, cut, length - cut))
    rests.sort(key=lambda piece: -piece[2])
    sequences: list[list[Piece]] = []
    rooms: list[int] = []
    unfilled = OpenSequences(size)
    for piece in rests:
        found = unfilled.take_tightest(piece[2])
        if found is None:
            found = len(sequences), size
            sequences.append([])
            rooms.append(size)
        at, room = found
        sequences[at].append(piece)
        rooms[at] = room - piece[2]
        if rooms[at]:
            unfilled.add(at, rooms[at])
    packed += [s for s, room in zip(sequences, rooms) if room <= slack]
    ragged = sorted((room, at) for at, room in enumerate(rooms) if room > slack)
    return packed + _fill([sequences[at] for _, at in ragged], [room for room, _ in ragged], size)


def _fill(sequences: list[list[Piece]], rooms: list[int], size: int) -> list[list[Piece]]:
    """Move pieces from the emptiest sequences, which come last, into the room of the others."""
    first, last = 0, len(sequences) - 1
    while first < last:
        document, start, length = sequences[last].pop()
        moved = min(length, rooms[first])
        sequences[first].append((document, start, moved))
        rooms[first] -= moved
        if moved < length:
            sequences[last].append((document, start + moved, length - moved))
        elif not sequences[last]:
            last -= 1
        first += not rooms[first]
    if first > last:
        return sequences[: last + 1]
    return sequences[:first] + _powers_of_two(sequences[first])


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Lay the pieces out in sequences whose lengths are different powers of two."""
    out, total = [], sum(length for *_, length in pieces)
    pieces = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room = total & 1 << bit
        if room:
            out.append([])
        while room:
            document, start, length = pieces.pop()
            moved = min(length, room)
            out[-1].append((document, start, moved))
            room -= moved
            if moved < length:
                pieces.append((document, start + moved, length - moved))
    return out


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible ones for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(description: str) -> Callable[[str], np.ndarray]:
    """From a text to its token ids, by a tokenizer in the JSON form of ``tokenizers``; special tokens in a text are ordinary text.

    Byte-level vocabularies with ids in merge order go through ``tiktoken``,
    which gives the same ids in a fifth of the time.
    """
    tokenizer = Tokenizer.from_str(description)
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    parts = json.loads(description)
    model, before = parts["model"], parts["pre_tokenizer"] or {}
    plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
    if not plain or model["type"] != "BPE" or parts["normalizer"] or model.get("ignore_merges"):
        return encode
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    if merged != sorted(merged):
        return encode
    letters, special = _byte_of_letter(), {t["content"] for t in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    quick = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_quickly(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text)
        except ValueError:
            # Its splitting gives up on very long runs of white space.
            return encode(text)

    return encode_quickly


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1, size: int = SEQUENCE
) -> DataFrame:
    """Pieces of documents in sequences of up to ``size`` tokens, by the tokenizer in the JSON file ``tokenizer``.

    Each document ends with the token ``end_id``; a null or empty text is that
    token alone. A piece has the document's ``id``, its ``start`` in the
    document and its ``length``, its token ids as little-endian 32-bit numbers
    (``tokens``), the document's length (``doc_tokens``), its ``sequence_id``
    and its ``offset`` there. Repeated rows are documents of their own. Other
    columns are left out, so their names do not matter.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    long = T.LongType()
    schema = T.StructType(
        [T.StructField("id", id_type), T.StructField("start", long), T.StructField("length", long), T.StructField("tokens", T.BinaryType())]
        + [T.StructField(name, long) for name in ("doc_tokens", "sequence_id", "offset")]
    )

    def packed(ids: list, tokens: list[np.ndarray], first: int, kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(t) for t in tokens], size)
        rows = [(d, a, n, first + s) for s, pieces in enumerate(sequences) for d, a, n in pieces]
        offsets = [o for pieces in sequences for o in np.cumsum([0] + [n for *_, n in pieces[:-1]]).tolist()]
        columns = [
            pa.array([ids[d] for d, *_ in rows], kind),
            pa.array([a for _, a, *_ in rows], pa.int64()),
            pa.array([n for *_, n, _ in rows], pa.int64()),
            pa.array([tokens[d][a : a + n].tobytes() for d, a, n, _ in rows], pa.binary()),
            pa.array([len(tokens[d]) for d, *_ in rows], pa.int64()),
            pa.array([s for *_, s in rows], pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, schema.names), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(description.value)
        end = np.array([end_id], dtype="<u4")
        ids, tokens, held, kind = [], [], 0, None
        # Sequences of different tasks get different numbers.
        following = TaskContext.get().partitionId() << 33
        for batch in batches:
            kind = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                ids.append(key)
                tokens.append(np.concatenate([encode(text).astype("<u4"), end]) if text else end)
                held += len(tokens[-1])
                if held >= LOT:
                    out, following = packed(ids, tokens, following, kind)
                    yield out
                    ids, tokens, held = [], [], 0
        if tokens:
            yield packed(ids, tokens, following, kind)[0]

    return docs.selectExpr(f"`{id_col}` AS id", f"CAST(`{text_col}` AS STRING) AS text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.selectExpr(
        "id AS doc_id", "start", "length", "crc32(tokens) AS ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
