"""Token counts of whole texts by byte-pair merges on ragged arrays, many words at a time."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tokens import byte_characters, share_tokenizer, tokenizer_path
from farelane.sources.tables import read_table

# How a byte-level tokenizer cuts a text into pre-tokens, which are merged on their own.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same cuts at white space alone; each part is a whole number of pre-tokens.
PARTS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
# Parts whose counts a worker remembers, in the younger half of its memory.
KNOWN_PARTS = 900_000
# Bytes of text counted at once, and bytes of new pre-tokens merged at once.
STEP_BYTES, STEP_SYMBOLS = 1 << 21, 1 << 19
# Pre-tokens of more bytes are merged rank by rank instead of round by round.
LONG_SYMBOLS = 1024

NO_RANK = np.iinfo(np.int32).max


class PairMerges:
    """The merges of a byte-level vocabulary: which two symbols join into one, in order of rank."""

    def __init__(self, definition: str):
        found = json.loads(definition)
        model, cuts = found["model"], found["pre_tokenizer"]
        if (model["type"], cuts["type"], cuts["add_prefix_space"], found["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("counts are defined for byte-level BPE without a normalizer or prefix space")
        self.special = [t["content"] for t in found["added_tokens"]]
        ids = model["vocab"]
        self.of_byte = np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            self.of_byte[byte] = ids[character]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)
        # Ranks by a hash of the pair; the few pairs whose place is taken are searched for.
        self.bits = np.uint64(64 - 21)
        place = self._place(keys)
        _, first = np.unique(place, return_index=True)
        self.key_at, self.rank_at = np.full(1 << 21, -1, np.int64), np.full(1 << 21, NO_RANK, np.int32)
        self.key_at[place[first]], self.rank_at[place[first]] = keys[first], first
        rest = np.setdiff1d(np.arange(len(keys)), first)
        rest = rest[np.argsort(keys[rest])]
        self.rest_keys, self.rest_ranks = np.append(keys[rest], -1), np.append(rest, NO_RANK).astype(np.int32)
        self.shared = np.zeros(1 << 21, bool)
        self.shared[place[rest]] = True

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; ``NO_RANK`` if they never join."""
        keys = left << 32 | right
        place = self._place(keys)
        found = np.where(self.key_at[place] == keys, self.rank_at[place], NO_RANK)
        other = np.flatnonzero((found == NO_RANK) & self.shared[place])
        if len(other):
            at = np.searchsorted(self.rest_keys[:-1], keys[other])
            found[other] = np.where(self.rest_keys[at] == keys[other], self.rest_ranks[at], NO_RANK)
        return found

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols that are left of each non-empty word once no pair of it joins any more.

        All words are one array of symbols. In every round each word joins its
        pair of the lowest rank, wherever that pair stands in it; words without
        one are done and leave the array.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        counts = sizes.copy()
        for at in np.flatnonzero(sizes > LONG_SYMBOLS):
            counts[at] = self._count_long(words[at])
        active = np.flatnonzero((sizes > 1) & (sizes <= LONG_SYMBOLS))
        symbols = self.of_byte[np.frombuffer(b"".join([words[i] for i in active]), np.uint8)]
        sizes = sizes[active]
        while len(active):
            starts = np.cumsum(sizes) - sizes
            ranks = np.full(len(symbols), NO_RANK, np.int32)
            ranks[:-1] = self.ranks(symbols[:-1], symbols[1:])
            ranks[starts + sizes - 1] = NO_RANK  # the next symbol belongs to another word
            lowest = np.minimum.reduceat(ranks, starts)
            of_word = np.repeat(lowest, sizes)
            joins = _every_other(np.flatnonzero((ranks == of_word) & (of_word != NO_RANK)))
            symbols[joins] = self.joined[ranks[joins]]
            keep = np.repeat(lowest != NO_RANK, sizes)
            keep[joins + 1] = False
            sizes = sizes - np.add.reduceat(np.bincount(joins, minlength=len(symbols)), starts)
            counts[active] = sizes
            open_words = lowest != NO_RANK
            active, sizes, symbols = active[open_words], sizes[open_words], symbols[keep]
        return counts

    def _count_long(self, word: bytes) -> int:
        """The same joins for one long word, each rank once in ascending order.

        A join makes pairs of higher ranks only, so that the places of every
        rank are complete when its turn comes.
        """
        symbols = self.of_byte[np.frombuffer(word, np.uint8)]
        after, before = np.arange(1, len(word) + 1), np.arange(-1, len(word) - 1)
        waiting: dict[int, list[np.ndarray]] = {}

        def wait(places: np.ndarray) -> None:
            ranks = self.ranks(symbols[places], symbols[after[places]])
            order = np.argsort(ranks, kind="stable")
            found, first = np.unique(ranks[order], return_index=True)
            for rank, group in zip(found.tolist(), np.split(places[order], first[1:])):
                if rank != NO_RANK:
                    waiting.setdefault(rank, []).append(group)

        wait(np.arange(len(word) - 1))
        left = len(word)
        alive = np.ones(len(word) + 1, bool)
        while waiting:
            rank = min(waiting)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[alive[places] & (after[places] < len(word))]
            places = places[self.ranks(symbols[places], symbols[after[places]]) == rank]
            if not len(places):
                continue
            # Of pairs that overlap, as in a run of one letter, every other one joins.
            linked = np.append(False, after[places[:-1]] == places[1:])
            since = np.arange(len(places)) - np.maximum.accumulate(np.where(linked, 0, np.arange(len(places))))
            places = places[since % 2 == 0]
            gone = after[places]
            symbols[places], alive[gone] = self.joined[rank], False
            after[places] = after[gone]
            inner = after[places] < len(word)
            before[after[places][inner]] = places[inner]
            left -= len(places)
            previous = before[places]
            ends = np.unique(np.concatenate([places[inner], previous[previous >= 0]]))
            wait(ends[after[ends] < len(word)])
        return left


def _every_other(places: np.ndarray) -> np.ndarray:
    """Ascending places without those right after one that is kept."""
    number = np.arange(len(places))
    begins = np.append(True, np.diff(places) != 1)[: len(places)]
    return places[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]


class TokenCounter:
    """Counts the tokens of texts; a part between spaces is counted once while it is remembered."""

    def __init__(self, definition: str):
        self.merges = PairMerges(definition)
        self.special = regex.compile("|".join(map(regex.escape, self.merges.special)) or r"(?!)")
        self.young: dict[str, int] = {}
        self.old: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string is one token, as the tokenizer has it."""
        totals, split = [], []
        for text in texts:
            between = self.special.split(text) if "<" in text or not self.merges.special else [text]
            totals.append(len(between) - 1)
            split.append([part for piece in between for part in PARTS.findall(piece)])
        self._learn(set().union(*split))
        known = self.young.__getitem__
        return [total + sum(map(known, parts)) for total, parts in zip(totals, split)]

    def _learn(self, parts: set[str]) -> None:
        if len(self.young) > KNOWN_PARTS:
            self.young, self.old = {}, self.young
        new = []
        for part in parts.difference(self.young):
            if part in self.old:
                self.young[part] = self.old[part]
            else:
                new.append(part)
        words, owners, size = [], [], 0
        for part in new:
            self.young[part] = 0
            for word in PRE_TOKENS.findall(part):
                words.append(word.encode())
                owners.append(part)
                size += len(words[-1])
            if size > STEP_SYMBOLS:
                self._add(words, owners)
                words, owners, size = [], [], 0
        self._add(words, owners)

    def _add(self, words: list[bytes], owners: list[str]) -> None:
        for part, n in zip(owners, self.merges.count(words).tolist()):
            self.young[part] += n


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """The worker's counter for a tokenizer definition, kept from task to task."""
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text under a byte-level BPE tokenizer file.

    Counts equal the tokenizer's own, without tokens at the beginning or end. A
    NULL or empty text has none. Repeated rows are counted again, other columns
    are left out, and an empty table gives no rows.
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value).count
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            group = (np.cumsum(sizes) - sizes) // STEP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            tokens = []
            for low, high in zip(cuts, cuts[1:]):
                tokens.extend(count(batch.column(1).slice(low, high - low).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    source = documents.select(F.col(id_column).cast("long"), text, F.octet_length(text).cast("long"))
    return source.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    found = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
