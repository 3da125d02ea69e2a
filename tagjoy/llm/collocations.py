"""Phrases whose words occur together more often than chance, counted with tries of word sequences.

1. Every text yields keys of its words and phrases.  Their totals, added up in pages of
   keys, rule out what is too rare; no part of a frequent phrase is, being as frequent.
2. For each key that passes, a task that has it in its texts spells out the phrase.
3. These make a double-array trie, which is broadcast.  In each slice of text all
   positions step through it at once, word by word, and the states reached are counted.
   Sums over all slices are the exact counts.

A trie holds a bounded number of phrases.  Where more pass, the texts are read once more
for each further trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx
from tagjoy.operators.ranking import top_n_per_group

BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + BREAKS
WORD = r"[^\x20\x09-\x0D.,;:!?]+"
#: Keys that one trie is made for; each takes about 40 bytes in a task.
TRIE_KEYS = 1 << 21
#: Bytes of text whose keys are added up in one page.
PAGE = 4 << 20
SLICE = 1 << 20
#: A word is so many bits at a time on its way through the trie, which keeps the trie dense.
DIGIT = 10
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Slice:
    """Lower-cased words of some texts, hashed by language, and whether the next word continues the phrase."""

    data: np.ndarray
    words: tx.Words
    hashes: np.ndarray
    goes_on: np.ndarray
    owner: np.ndarray
    langs: pa.Array

    def keys(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two words and so on: where such phrases begin, and their keys."""
        at, keys = np.arange(len(self.hashes)), self.hashes
        yield at, keys
        for size in range(1, longest):
            more = self.goes_on[at + size - 1]
            at = at[more]
            keys = tx.mixed(keys[more] * _PRIME + self.hashes[at + size])
            yield at, keys


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in tx.slices(batches, "text", SLICE):
        data, offsets = tx.utf8(batch.column("text"))
        data = tx.LOWER[data]
        words = tx.find_words(data, offsets, SEPARATORS)
        breaks = np.append(0, np.cumsum(np.isin(data, np.frombuffer(BREAKS, np.uint8)), dtype=np.int32))
        owner = words.owner
        goes_on = np.zeros(len(owner), bool)
        goes_on[:-1] = (owner[1:] == owner[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
        langs = batch.column("lang").dictionary_encode()
        salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()]
        salt = np.array(salts, np.uint64)[langs.indices.to_numpy(zero_copy_only=False)]
        yield Slice(data, words, tx.mixed(tx.hash_words(data, words) ^ salt[owner]), goes_on, owner, batch.column("lang"))


def _sift(longest: int, least: int, pages: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each slice by page, and how often each occurs; beyond ``least`` that doesn't matter."""
    task = TaskContext.get().partitionId()
    for part in _slices(batches):
        keys, counts = np.unique(np.concatenate([k for _, k in part.keys(longest)]), return_counts=True)
        cuts = np.searchsorted(keys, np.arange(1, pages, dtype=np.uint64) * np.uint64(2**64 // pages)).tolist()
        cuts = [0, *cuts, len(keys)]
        full = [p for p in range(pages) if cuts[p] < cuts[p + 1]]
        column = lambda values: pa.array([values[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary())
        yield pa.RecordBatch.from_pydict({
            "page": pa.array(full, pa.int64()), "task": pa.array([task] * len(full), pa.int32()), "keys": column(keys),
            "counts": column(np.minimum(counts, least).astype(np.min_scalar_type(least)))})


def _passing(least: int, page: pa.Table) -> pa.Table:
    """The keys that may be frequent enough, and one task that knows each."""
    keys = np.frombuffer(b"".join(page.column("keys").to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(page.column("counts").to_pylist()), np.min_scalar_type(least))
    tasks = np.repeat(page.column("task").to_numpy(), pc.binary_length(page.column("keys")).to_numpy() // 8)
    order = np.argsort(keys)
    keys, counts, tasks = keys[order], counts[order], tasks[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    passing = np.add.reduceat(counts, heads, dtype=np.int64) >= least
    binary = lambda values: pa.array([values[heads][passing].tobytes()], pa.binary())
    return pa.table({"page": page.column("page")[:1], "passing": pa.array([int(passing.sum())]), "keys": binary(keys), "tasks": binary(tasks)})


def _spell(longest: int, passing, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases behind the keys that are this task's to spell; without tasks, those that are in its texts."""
    keys, tasks = passing.value
    left = keys if tasks is None else keys[tasks == TaskContext.get().partitionId()]
    for part in _slices(batches):
        # Most keys are told by 20 of their bits not to be wanted.
        wanted = np.zeros(1 << 20, bool)
        wanted[left & np.uint64(0xFFFFF)] = True
        for size, (at, found) in enumerate(part.keys(longest), 1):
            maybe = wanted[found & np.uint64(0xFFFFF)]
            fresh, first = np.unique(found[maybe], return_index=True)
            hit = np.isin(fresh, left, assume_unique=True)
            fresh, at = fresh[hit], at[maybe][first[hit]]
            left = np.setdiff1d(left, fresh, assume_unique=True)
            each = (at[:, None] + np.arange(size)).ravel()
            # Words are taken with the byte behind them, which becomes a blank, but for the last of a phrase.
            sizes = (part.words.ends - part.words.starts)[each] + (np.arange(len(each)) % size != size - 1)
            ends = np.cumsum(sizes)
            letters = tx.gathered(part.data, part.words.starts[each], sizes)
            letters[np.delete(ends, np.s_[size - 1::size]) - 1] = 0x20
            hashes = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * size, pa.array(part.hashes[each].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fresh.view(np.int64)), part.langs.take(pa.array(part.owner[at])),
                 tx.as_text(letters, np.append(0, ends[size - 1::size])).cast(pa.string()), hashes],
                names=["key", "lang", "phrase", "hashes"])


class Trie:
    """A double-array trie of word sequences: from a state s, digit d leads to base[s] + d if that one's check is s."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, keys: np.ndarray):
        """``hashes`` holds the words of all phrases in a row; phrase i has ``sizes[i]`` of them."""
        first = np.cumsum(sizes) - sizes
        self.symbols = np.unique(hashes)
        self.digits = max(1, -(-int(len(self.symbols)).bit_length() // DIGIT))
        self.base, self.check = np.zeros(1 << DIGIT, np.int32), np.full(1 << DIGIT, -2, np.int32)
        state = np.zeros(len(sizes), np.int64)
        for word in range(sizes.max()):
            alive = np.flatnonzero(sizes > word)
            symbol = np.searchsorted(self.symbols, hashes[first[alive] + word])
            for shift in self._shifts():
                digit = symbol >> shift & (1 << DIGIT) - 1
                edges, which = np.unique(state[alive] << DIGIT | digit, return_inverse=True)
                state[alive] = self._place(edges >> DIGIT, edges & (1 << DIGIT) - 1)[which]
        self.keys = np.zeros(len(self.base), np.uint64)
        self.keys[state] = keys

    def _shifts(self) -> range:
        return range(0, self.digits * DIGIT, DIGIT)

    def _grow(self, length: int) -> None:
        if length > len(self.base):
            more = max(length, len(self.base) * 3 // 2) - len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Give each parent's children free places at one distance from their digits."""
        heads = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(heads, len(parents)))
        places = np.zeros(len(parents), np.int64)
        at, rank = 0, None
        for group in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts > 1)].tolist():
            head, count = int(heads[group]), int(counts[group])
            if count.bit_length() != rank:  # Families of half the size may fit where larger ones didn't.
                at, rank = 0, count.bit_length()
            wanted = digits[head:head + count] - digits[head]
            while True:
                self._grow(at + (3 << DIGIT))
                free = (self.check[at:at + 256] == -1).nonzero()[0][:48] + at
                fits = (self.check[free[:, None] + wanted] == -1).all(axis=1).nonzero()[0]
                if len(fits):
                    break
                at += 256
            at = int(free[fits[0]])
            places[head:head + count] = at + wanted
            self.check[places[head:head + count]] = parents[head]
        single = heads[counts == 1]
        free = np.flatnonzero(self.check[:len(self.check) - (1 << DIGIT)] == -1)
        if len(free) < len(single):
            self._grow(len(self.check) + len(single) + (1 << DIGIT))
            free = np.flatnonzero(self.check[:len(self.check) - (1 << DIGIT)] == -1)
        places[single] = free[:len(single)]
        self.check[places[single]] = parents[single]
        self.base[parents] = places - digits
        return places

    def count(self, part: Slice, longest: int, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each state is reached at the end of a word."""
        symbol = np.minimum(np.searchsorted(self.symbols, part.hashes), len(self.symbols) - 1)
        known = self.symbols[symbol] == part.hashes
        at = np.flatnonzero(known)
        state = np.zeros(len(at), np.int64)
        for word in range(longest):
            if word:
                more = part.goes_on[at + word - 1]
                at, state = at[more], state[more]
                more = known[at + word]
                at, state = at[more], state[more]
            for shift in self._shifts():
                ahead = self.base[state] + (symbol[at + word] >> shift & (1 << DIGIT) - 1)
                there = self.check[ahead] == state
                at, state = at[there], ahead[there]
            counts += np.bincount(state, minlength=len(counts))


def _count(longest: int, trie, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = trie.value
    counts = np.zeros(len(trie.base), np.int64)
    for part in _slices(batches):
        trie.count(part, longest, counts)
    found = np.flatnonzero((counts > 0) & (trie.keys > 0))
    yield pa.RecordBatch.from_pydict({"key": trie.keys[found].view(np.int64), "count": counts[found]})


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, count`` of every word and phrase of up to ``longest`` words that occurs ``least`` times in a language.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, then at blanks and tabs;
    phrases don't cross such cuts.  A null text has no words; a null language is ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    pages = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PAGE + 8
    sifted = docs.mapInArrow(partial(_sift, longest, least, pages), "page long, task int, keys binary, counts binary")
    passed = sifted.groupBy("page").applyInArrow(lambda page: _passing(least, page), "page long, passing long, keys binary, tasks binary").checkpoint()
    found = docs.sparkSession.createDataFrame([], "lang string, phrase string, count long")
    for low, high in _rounds(sorted(map(tuple, passed.select("page", "passing").collect()))):
        found = found.unionByName(_counted(docs, passed.where(F.col("page").between(low, high)), longest, least))
    return found


def _rounds(pages: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """First and last page of stretches of pages that hold some keys, but no more than a trie may."""
    low, held, last = None, 0, None
    for page, keys in pages:
        if low is not None and held + keys > TRIE_KEYS:
            yield low, last
            low, held = None, 0
        if keys:
            low, held, last = page if low is None else low, held + keys, page
    if low is not None:
        yield low, last


def _counted(docs: DataFrame, passed: DataFrame, longest: int, least: int) -> DataFrame:
    """The phrases behind some pages of keys, with their exact counts."""
    context = docs.sparkSession.sparkContext
    rows = passed.orderBy("page").select("keys", "tasks").toArrow()
    keys, tasks = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in (("keys", np.uint64), ("tasks", np.int32)))

    def spelled(*wanted) -> DataFrame:
        shared = context.broadcast(wanted)
        rows = docs.mapInArrow(partial(_spell, longest, shared), "key long, lang string, phrase string, hashes array<long>")
        found = rows.dropDuplicates(["key"]).checkpoint()
        shared.destroy()
        return found

    phrases = spelled(keys, tasks)
    if phrases.count() < len(keys):  # The texts are dealt to tasks in another way than before, so every task looks for the rest.
        known = phrases.select("key").toArrow().column("key").to_numpy().view(np.uint64)
        phrases = phrases.unionByName(spelled(np.setdiff1d(keys, known), None))
    table = phrases.select("key", "hashes").toArrow()
    words = table.column("hashes").combine_chunks()
    trie = context.broadcast(Trie(words.flatten().to_numpy().view(np.uint64), pc.list_value_length(words).to_numpy(),
                                  table.column("key").to_numpy().view(np.uint64)))
    counts = docs.mapInArrow(partial(_count, longest, trie), "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    exact = phrases.join(counts, "key").select("lang", "phrase", "count").where(F.col("count") >= least).checkpoint()
    trie.destroy()
    return exact


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase that occurs ``a`` times is cut in two where that explains it best: with parts
    that occur ``l`` and ``r`` times its score is a million times a * a / (l * r), rounded
    down, at the cut where this is least.  A phrase is left out where at least ``inside``
    percent of its occurrences lie within one longer phrase.  ``n`` is the language's
    number of words.  Equal scores are ordered by a, then by phrase.
    """
    counts = count_phrases(docs, longest, least)
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("count").alias(name))
    words = F.size(F.split("phrase", " "))
    phrases = counts.where(F.instr("phrase", " ") > 0).withColumnRenamed("count", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1))).withColumn(
        "l_part", F.expr("substring_index(phrase, ' ', k)")).withColumn("r_part", F.expr("substring(phrase, length(l_part) + 2)"))
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * exact("a") * exact("a"), exact("l") * exact("r"))
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Every shorter phrase that a longer one contains.
    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))")
    longer = phrases.withColumn("words", words).where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    best = top_n_per_group(free, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top, "rank")
    n = docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("n"))
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
