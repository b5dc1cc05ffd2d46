"""Scoring text with a word model kept as a weighted backoff automaton.

States are word pairs and words that training text continues in some way, and a
root.  An arc from a state carries the smoothed probability of the next word.
Where a state has no arc for it, its failure arc leads to a state that knows one
word less, at a price: from a pair to its last word, from a word to the root.
The root knows every word.  One pass over a text follows the arcs and adds
up their log-probabilities.

No machine holds the whole automaton.  Documents form blocks of bounded size,
which keep numbers in place of words, so that texts are split once and never
shuffled.  Each block counts its own words, pairs and triples; counts of the same one meet
in one bucket, which sums them over all blocks and sends the totals back.  A
block thus gets just the part of the automaton that its texts can reach.  A
pair or triple counts once a block before anything is shuffled, so frequent words do not
pile up.  Words and pairs are summed first and triples after them; what the first
sums shuffled is off the disks by then.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored
from ledgerlens.llm.words import Numbering, split_words, type_of
from ledgerlens.session import shuffles_freed

END = b"\n"  # no word has white space, so this is free to close every text
WORD, PAIR, TRIPLE = 1, 2, 3


@dataclass
class Block:
    """The texts of a block as one stream of token numbers, each closed by the end token."""

    tokens: np.ndarray
    ends: np.ndarray  # of each text in the stream
    words: np.ndarray  # sorted hashes of the distinct tokens
    pairs: np.ndarray  # sorted hashes of the distinct pairs
    pair_of: np.ndarray  # for each token, its pair with the token before
    inner: np.ndarray  # whether a token has another before it in its text

    @classmethod
    def of(cls, tokens: np.ndarray, hashes: np.ndarray) -> Block:
        """From a stream of numbers and the hash of the word that each number stands for."""
        hashes, tokens = in_order(hashes, tokens)
        end = np.searchsorted(hashes, np.uint64(xxhash.xxh3_64_intdigest(END)))
        before = np.concatenate([[end], tokens[:-1]])  # every text starts where one ended
        codes, pair_of = np.unique(before * len(hashes) + tokens, return_inverse=True)
        first, second = np.divmod(codes, len(hashes))
        pairs, pair_of = in_order(mixed(hashes[first] * np.uint64(3) + mixed(hashes[second])), pair_of)
        return cls(tokens, np.flatnonzero(tokens == end), hashes, pairs, pair_of, before != end)

    @cached_property
    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct triples, and for each inner token its triple with the pair before."""
        before, tokens = np.roll(self.pair_of, 1)[self.inner], self.tokens[self.inner]
        codes, triple_of = np.unique(before * len(self.words) + tokens, return_inverse=True)
        first, second = np.divmod(codes, len(self.words))
        return in_order(mixed(self.pairs[first] * np.uint64(3) + mixed(self.words[second])), triple_of)

    def grams(self, order: int, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct words, pairs or triples, and how often ``taught`` tokens end each."""
        if order == TRIPLE:
            keys, places = self.triples
            seen = places[taught[self.inner]]
        else:
            keys, places = (self.words, self.tokens) if order == WORD else (self.pairs, self.pair_of)
            seen = places[taught]
        return keys, np.bincount(seen, minlength=len(keys))


def in_order(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``keys``, and where what ``places`` pointed to is now."""
    order = np.argsort(keys)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return keys[order], place[places]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all first bytes before all second ones, as the high bytes are mostly zero."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(value: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def one_list(rows: list[pa.RecordBatch], column: int) -> pa.ListArray:
    """The column's values in all ``rows`` as a single list."""
    values = pa.concat_arrays([r.column(column) for r in rows])
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def numbered_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """A row for about ``block_bytes`` of text each, from columns id, training and text."""

    def block() -> pa.RecordBatch:
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in numbering), np.uint64, len(numbering))
        numbers = [pa.array([packed(part)], pa.binary()) for part in (np.concatenate(streams), hashes)]
        return pa.RecordBatch.from_arrays(
            [one_list(rows, 0), one_list(rows, 1), *numbers, pa.array([size], pa.int64())],
            names=["ids", "training", "tokens", "hashes", "size"],
        )

    numbering, streams, rows, size = Numbering(), [], [], 0
    for batch in batches:
        start = 0
        sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_pylist()
        for i, (text, length) in enumerate(zip(batch.column(2), sizes), 1):
            words = split_words(text.as_py())
            words.append(END)
            streams.append(numbering.ids(words))
            size += length
            if size >= block_bytes or i == len(batch):
                rows.append(batch.slice(start, i - start))
                start = i
            if size >= block_bytes:
                yield block()
                numbering, streams, rows, size = Numbering(), [], [], 0
    if rows:
        yield block()


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of hashes begins in sorted ``keys``."""
    begins = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, begins), len(keys))


@dataclass
class BackoffAutomaton:
    """The part of the model that a block can reach.

    ``word_counts``, ``pair_counts`` and ``triple_counts`` are training counts,
    ``total`` and ``distinct`` those of all training tokens.  ``strength`` is how
    many observations the opinion behind a state's failure arc is worth.
    """

    word_counts: np.ndarray
    pair_counts: np.ndarray
    triple_counts: np.ndarray
    total: int
    distinct: int
    strength: float

    def root(self) -> np.ndarray:
        """Probability of each word at the root; unseen words share half an observation."""
        return (self.word_counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def smoothed(self, arcs: np.ndarray, left: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Probabilities from states left ``left`` times; without an arc, the price of failure times ``behind``."""
        return (arcs + self.strength * behind) / (left + self.strength)

    def walk(self, block: Block) -> np.ndarray:
        """Log10 probability of each token on one pass from left to right.

        The state before a token is the pair before it, or the end token where
        a text starts, so all arcs of the pass can be looked up at once.
        """
        state = np.roll(block.tokens, 1)
        state[0] = block.tokens[-1]  # the end token, as before every text
        by_word = self.smoothed(self.pair_counts[block.pair_of], self.word_counts[state], self.root()[block.tokens])
        left = self.pair_counts[np.roll(block.pair_of, 1)[block.inner]]
        by_word[block.inner] = self.smoothed(self.triple_counts[block.triples[1]], left, by_word[block.inner])
        return np.log10(by_word)


def score_texts(
    docs: DataFrame,
    training: Column,
    *,
    id_column: str = "doc_id",
    block_bytes: int = 2_000_000,
    strength: float = 200.0,
) -> DataFrame:
    """Log10 probabilities of every text under a model of the rows where ``training`` holds.

    Returns per row of ``docs``: id, ``training``, ``n_tokens`` (words and one
    end), ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (words
    alone) and ``score`` (the automaton's).

    ``block_bytes`` is the text one task holds at a time; a single longer text
    still goes in whole.  Words are told apart by 64-bit hashes.  Null and
    empty texts are a single end token.  Null or repeated ids keep a row each.
    Without training rows every token is unseen.
    """
    id_type = type_of(docs, id_column)
    rows = docs.select(id_column, F.coalesce(training, F.lit(False)).alias("training"), "text")
    blocks = stored(
        rows.mapInArrow(
            lambda batches: numbered_blocks(batches, block_bytes),
            f"ids array<{id_type}>, training array<boolean>, tokens binary, hashes binary, size long",
        ).withColumn("block", F.monotonically_increasing_id())
    )
    size = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = parts = 1 + size // (2 * block_bytes)  # tasks stay small, however few partitions the session asks for

    def count(batches: Iterator[pa.RecordBatch], orders: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = Block.of(*(unpacked(row[name][0].as_py()) for name in ("tokens", "hashes")))
            taught = row["training"][0].values.to_numpy(zero_copy_only=False)
            taught = np.repeat(taught, np.diff(block.ends, prepend=-1))
            made = []
            for order in orders:
                keys, counts = block.grams(order, taught)
                edges = bucket_edges(keys, buckets)
                for bucket, (a, b) in enumerate(zip(edges, edges[1:])):
                    if b > a:
                        gaps = np.diff(keys[a:b], prepend=np.uint64(0))
                        made.append((order, bucket, row["block"][0].as_py(), packed(gaps), packed(counts[a:b])))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            if made:  # texts without words have no triples
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*made), kinds)], names=["gram", "bucket", "block", "keys", "counts"]
                )

    def total(table: pa.Table) -> pa.Table:
        """Sum equal keys over all blocks; each block gets the sums in the order of its keys."""
        parts_of = [np.cumsum(unpacked(gaps.as_py()), dtype=np.uint64) for gaps in table["keys"]]
        counts = np.concatenate([unpacked(part.as_py()) for part in table["counts"]])
        distinct, place = np.unique(np.concatenate(parts_of), return_inverse=True)
        sums = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
        ends = np.cumsum([len(part) for part in parts_of])
        back = [packed(part) for part in np.split(sums[place], ends[:-1])]
        n = len(table)
        return pa.Table.from_arrays(
            [
                table["gram"],
                table["bucket"],
                table["block"],
                pa.array(back, pa.binary()),
                pa.array([int(sums.sum())] + [0] * (n - 1), pa.int64()),
                pa.array([int((sums > 0).sum())] + [0] * (n - 1), pa.int64()),
            ],
            names=["gram", "bucket", "block", "sums", "tokens", "distinct"],
        )

    def summed(*orders: int) -> DataFrame:
        with shuffles_freed(docs.sparkSession):
            return stored(
                blocks.mapInArrow(
                    lambda batches: count(batches, orders), "gram int, bucket long, block long, keys binary, counts binary"
                )
                .repartition(parts, "gram", "bucket")
                .groupBy("gram", "bucket")
                .applyInArrow(total, "gram int, bucket long, block long, sums binary, tokens long, distinct long")
            )

    short = summed(WORD, PAIR)
    sums = short.union(summed(TRIPLE))
    seen = short.where(F.col("gram") == WORD).agg(F.sum("tokens"), F.sum("distinct")).first()
    train_tokens, distinct = seen[0] or 0, seen[1] or 0

    def score(row: pa.Table, sums: pa.Table) -> pa.Table:
        block = Block.of(*(unpacked(row[name][0].as_py()) for name in ("tokens", "hashes")))
        ordered = sums.sort_by([("gram", "ascending"), ("bucket", "ascending")])
        counts = np.concatenate([unpacked(part.as_py()) for part in ordered["sums"]]).astype(np.int64)
        by_order = np.split(counts, np.cumsum([len(block.words), len(block.pairs)]))
        automaton = BackoffAutomaton(*by_order, train_tokens, distinct, strength)
        starts = np.concatenate([[0], block.ends[:-1] + 1])
        by_token = {
            "n_tokens": np.ones(len(block.tokens), np.int64),
            "n_known": (automaton.word_counts > 0)[block.tokens].astype(np.int64),
            "base_score": np.log10(automaton.root())[block.tokens],
            "score": automaton.walk(block),
        }
        sums_of = {name: pa.array(np.add.reduceat(values, starts)) for name, values in by_token.items()}
        return pa.Table.from_arrays([row["ids"][0].values, row["training"][0].values, *sums_of.values()], names=[id_column, "training", *sums_of])

    scored = (
        blocks.repartition(parts, "block")
        .groupBy("block")
        .cogroup(sums.select("block", "gram", "bucket", "sums").repartition(parts, "block").groupBy("block"))
        .applyInArrow(
            score,
            f"`{id_column}` {id_type}, training boolean, n_tokens long, n_known long,"
            " base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
