"""Packing tokenised documents into sequences of one fixed capacity.

Every document becomes its token ids and an end id.  Runs of a full capacity
are sequences by themselves.  The remainders of a bounded group of documents
are spread over sequences by Karmarkar-Karp differencing: the two partial
partitions with the largest imbalance are merged so that the fullest window of
one meets the emptiest of the other, until one partition is left.  Its windows
are nearly equal; if one exceeds the capacity, the group gets more windows.

Nothing is shuffled: each task packs the documents that it reads.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlens.llm.words import type_of

# Splits text before byte-level merges: contractions, letters, digits, other signs, white space.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` file, whose ids are also its merge ranks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    # The file writes bytes that print as themselves and the others as code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )


@lru_cache(maxsize=2)
def patient_tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, tokenizer_file: str) -> np.ndarray:
    """Ids of ``text``.

    The fast encoder gives up on white space hundreds of thousands of
    characters long; the slower one takes such texts and gives the same ids.
    """
    encoder = byte_level_encoder(tokenizer_file)
    try:
        return encoder.encode_to_numpy(text, allowed_special=encoder.special_tokens_set)
    except ValueError:
        return np.array(patient_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids, np.uint32)


def difference_partition(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Item numbers of each of ``windows`` groups with nearly equal sums.

    A partial partition keeps the sums and members of its occupied windows,
    largest first, less what all of its windows hold in common.
    """
    heap = [(-int(s), i, np.array([s]), [[i]]) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        shared = max(0, len(sums) + len(other) - windows)
        merged = np.concatenate([sums, other[: len(other) - shared][::-1]])
        groups = members + others[: len(other) - shared][::-1]
        for j in range(shared):  # the fullest windows of one on the emptiest of the other
            at = len(sums) - shared + j
            merged[at] += other[len(other) - 1 - j]
            groups[at] = groups[at] + others[len(other) - 1 - j]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        spread = int(merged[0])
        if len(merged) == windows:
            merged = merged - merged[-1]
            spread = int(merged[0])
        heapq.heappush(heap, (-spread, made, merged, [groups[j] for j in order]))
        made += 1
    return heap[0][3] if heap else []


def fit_windows(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Groups that each sum to ``capacity`` at most, in as few windows as differencing reaches."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        groups = difference_partition(sizes, windows)
        if all(int(sizes[g].sum()) <= capacity for g in groups):
            return groups
        windows += 1 + windows // 500


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    capacity: int = 1024,
    end_id: int = 0,
    group_documents: int = 1000,
    fragment: int = 64,
) -> DataFrame:
    """Every token of ``docs`` in exactly one piece of one sequence.

    A document's remainder is cut at most once, into a multiple of
    ``fragment`` and the rest, because differencing needs a few small items to
    level its windows.  ``group_documents`` bounds how many remainders a task
    holds at a time.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``tokens`` (ids as little-endian unsigned 32-bit
    integers), ``doc_tokens`` (with the end id), ``sequence_id`` (unique) and
    ``offset`` in the sequence, where pieces follow each other without a gap.

    Null and empty texts are a single end id.  Ids may be null or repeated;
    every row is packed.  An empty table gives no rows.  Other columns are
    ignored.
    """
    id_type = type_of(docs, id_column)
    schema = (
        f"`{id_column}` {id_type}, start long, length long, tokens binary,"
        " doc_tokens long, sequence_id long, offset long"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() << 33
        sequences = 0
        rest: list[tuple] = []  # (id, start, ids, tokens of the document)
        held = 0
        arrow_type = pa.int64()

        def rows_of(pieces: list[tuple]) -> pa.RecordBatch:
            ids, starts, tokens, totals, seqs, offsets = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, arrow_type),
                    pa.array(starts, pa.int64()),
                    pa.array([len(t) for t in tokens], pa.int64()),
                    pa.array([t.tobytes() for t in tokens], pa.binary()),
                    pa.array(totals, pa.int64()),
                    pa.array(seqs, pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                names=[id_column, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
            )

        def packed_rest() -> list[tuple]:
            nonlocal sequences
            out = []
            for group in fit_windows(np.array([len(r[2]) for r in rest]), capacity):
                offset = 0
                for i in group:
                    doc, start, ids, total = rest[i]
                    out.append((doc, start, ids, total, first_sequence + sequences, offset))
                    offset += len(ids)
                sequences += 1
            return out

        for batch in batches:
            arrow_type = batch.schema.field(0).type
            full: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", tokenizer_file), end_id).astype("<u4")
                total = len(ids)
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    full.append((doc, start, ids[start : start + capacity], total, first_sequence + sequences, 0))
                    sequences += 1
                cut = total - total % fragment
                for start, end in ((whole, cut), (cut, total)):
                    if end > start:
                        rest.append((doc, start, ids[start:end].copy(), total))
                held += 1
                if held == group_documents:
                    full += packed_rest()
                    rest, held = [], 0
                    yield rows_of(full)
                    full = []
            if full:
                yield rows_of(full)
        if rest:
            yield rows_of(packed_rest())

    return docs.select(id_column, "text").mapInArrow(pack, schema)
