"""Token-id files compressed by grammar.

Documents are tokenised in the order of their ids and packed into shards of
about half a million tokens.  In each shard the frequent pairs of neighbouring
ids are replaced by new ids (nonterminals), again and again (Re-Pair).  A
shard stores its rules, how many tokens each stands for and where each
document begins, so any document can be decoded without the others.

The files are Parquet with one row for each shard: ``shard`` (ascending in
the documents' order), ``doc_ids``, ``n_tokens`` and ``begins`` by document,
and the packed ``rules``, ``lengths`` and ``sequence``.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from retailstar.llm.portions import joined_ids, portions
from retailstar.llm.scratch import once_a_worker

#: Ends every document.
END = 2
SHARD_TOKENS = 1 << 19
#: Passes over a shard, new rules in each, and how frequent a pair must be.
ROUNDS, RULES, FREQUENT = 5, 2_048, 64
#: Distinct words after which a task forgets those that its last texts lack.
REMEMBERED = 300_000
#: Bytes of text that are tokenised at a time.
PORTION = 16 << 20
#: Marks that often follow a word.
_MARKS = ",.;:!?%&#*"
_BUCKETS = 1 << 18

SHARD_SCHEMA = (
    "shard bigint, doc_ids array<bigint>, n_tokens array<bigint>, begins array<bigint>,"
    " first_rule bigint, rules binary, lengths binary, sequence binary"
)


def _is_letters(word: str) -> bool:
    """Whether ``word`` is letters only, also once normalised."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


def _parts(word: str) -> tuple[str, str]:
    """The letters of ``word`` and the marks behind them, which are a run of
    their own and have their own ids; any other word whole."""
    if word.isascii() and word.isalpha():
        return word.lower(), ""
    stem = word.rstrip(_MARKS)
    if not _is_letters(stem):
        return word, ""
    return stem.lower() if stem.isascii() else stem, word[len(stem) :]


class WordTokenizer:
    """Tokenises texts word by word with a tokenizer that ignores case and
    never joins or looks across white space, remembering what it has seen.

    Each different word of the texts is looked up once.  New words of letters
    only are tokenised as one line, which costs a fraction of a call for each.
    The tokenizer marks the last token of every run of letters, and that is
    where the line's ids are cut into words.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text, none for NULL, and ``END``."""
        return self.encode_column(pa.array(texts, pa.string()))

    def encode_column(self, texts: pa.Array) -> list[np.ndarray]:
        """``encode`` for an Arrow column of texts."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        parts = [_parts(word) for word in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        self._learn({"", *chain.from_iterable(parts)})
        packed = [self.known[stem] + self.known[marks] for stem, marks in parts]
        ids, ends = joined_ids(packed, words.indices, np.uint32)
        bounds = ends[split.offsets.to_numpy()].tolist()
        return [np.append(ids[a:b], np.uint32(END)) for a, b in pairwise(bounds)]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {w: ids for w, ids in self.known.items() if w in words}
        new = words.difference(self.known)
        letters = [w for w in new if _is_letters(w)]
        self._learn_one_by_one(list(new.difference(letters)))
        for i in range(0, len(letters), 1024):
            self._learn_line(letters[i : i + 1024])

    def _learn_line(self, words: list[str]) -> None:
        line = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(line.ids, np.uint32)
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):  # some word is more than one run once normalised
            self._learn_one_by_one(words)
            return
        packed, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = packed[start:end]
            start = end

    def _learn_one_by_one(self, words: list[str]) -> None:
        for word, e in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.known[word] = array("I", e.ids).tobytes()


def repair(ids: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The compressed sequence, which of its ids end a document, the rules
    (one pair a row) and the id of the first rule.

    ``final`` marks the last id of each document; no pair reaches over it.
    Each pass counts all pairs, takes the most frequent ones and replaces
    those occurrences that do not overlap a more frequent one.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    seq, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    for _ in range(ROUNDS):
        if len(seq) < 2:
            break
        pair = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        bucket = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int32)
        inside = ~final[:-1]
        # A pair is at most as frequent as its bucket: only full ones are sorted.
        full = np.bincount(bucket[inside], minlength=_BUCKETS) >= FREQUENT
        at = np.flatnonzero(full[bucket] & inside)
        found, of, count = np.unique(pair[at], return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")[:RULES]
        order = order[count[order] >= FREQUENT]
        if not len(order):
            break
        none = len(order)
        rank_of = np.full(len(found), none)
        rank_of[order] = np.arange(none)
        rank = np.full(len(seq) + 1, none)
        rank[at + 1] = rank_of[of]
        here = rank[1:]
        start = np.flatnonzero((here < none) & (here < rank[:-1]) & (here <= np.r_[here[1:], none]))
        chosen = found[order]
        seq[start] = first + len(rules) + here[start]
        final[start] = final[start + 1]
        kept = np.ones(len(seq), bool)
        kept[start + 1] = False
        seq, final = seq[kept], final[kept]
        rules = np.vstack([rules, np.c_[chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)].astype(np.uint32)])
    return seq, final, rules, first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many tokens each rule stands for."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - first] if a >= first else 1) + (lengths[b - first] if b >= first else 1))
    return np.array(lengths, np.uint32)


def expand(seq: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The tokens that a compressed sequence, or any part of it, stands for."""
    while len(rules) and (rule := seq >= first).any():
        at = np.cumsum(1 + rule) - 1 - rule
        out = np.repeat(seq, 1 + rule)
        pairs = rules[seq[rule] - first]
        out[at[rule]], out[at[rule] + 1] = pairs[:, 0], pairs[:, 1]
        seq = out
    return seq


def _pack(values: np.ndarray) -> bytes:
    small = not len(values) or values.max() < 1 << 16
    return bytes([2 if small else 4]) + values.astype("<u2" if small else "<u4").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.uint32)


def _shard(number: int, doc_ids: list, docs: list[np.ndarray]) -> dict:
    sizes = np.array([len(d) for d in docs])
    final = np.zeros(sizes.sum(), bool)
    final[np.cumsum(sizes) - 1] = True
    seq, final, rules, first = repair(np.concatenate(docs), final)
    begins = np.r_[0, np.flatnonzero(final) + 1]
    return {
        "shard": number, "doc_ids": doc_ids, "n_tokens": sizes, "begins": begins, "first_rule": first,
        "rules": _pack(rules.ravel()), "lengths": _pack(rule_lengths(rules, first)), "sequence": _pack(seq),
    }


def write_token_files(docs: DataFrame, path: str, definition: str) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) with a tokenizer ``definition``
    (the content of its JSON file) and write the token files to ``path``.

    Documents are stored by ascending id, those without an id first; a NULL
    or empty text is stored as its end alone, a repeated row again.
    """

    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))
    made = once_a_worker(docs.sparkSession, lambda: WordTokenizer(definition))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = made()
        number = TaskContext.get().partitionId() << 32
        doc_ids, ready, size = [], [], 0
        for batch in batches:
            for part in portions(batch, "text", PORTION):
                encoded = tokenizer.encode_column(part.column("text"))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    doc_ids.append(doc_id)
                    ready.append(ids)
                    size += len(ids)
                    if size >= SHARD_TOKENS:
                        yield pa.RecordBatch.from_pylist([_shard(number, doc_ids, ready)], schema)
                        doc_ids, ready, size, number = [], [], 0, number + 1
        if ready:
            yield pa.RecordBatch.from_pylist([_shard(number, doc_ids, ready)], schema)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian 32-bit integers) of every
    document, decoded from the files in ``path``."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                rules, seq = _unpack(s.rules).reshape(-1, 2), _unpack(s.sequence)
                ids = expand(seq, rules, s.first_rule).astype("<u4")
                ends = np.cumsum(s.n_tokens)
                starts = ends - s.n_tokens
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                doc_ids = pd.array(s.doc_ids, dtype="Int64")
                yield pd.DataFrame(
                    {"doc_id": doc_ids, "start": starts + s.before, "n_tokens": s.n_tokens, "ids_crc32": crc}
                )

    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One number a shard: the only thing that must be in order as a whole.
    sizes = files.select("shard", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    counted = files.join(sizes.select("shard", before.alias("before")), "shard")
    return counted.mapInPandas(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_document(shard: dict, doc_id: int) -> np.ndarray:
    """The tokens of one document of a shard (a row of the files as a dict),
    decoded without the others."""
    i = list(shard["doc_ids"]).index(doc_id)
    part = _unpack(shard["sequence"])[shard["begins"][i] : shard["begins"][i + 1]]
    return expand(part, _unpack(shard["rules"]).reshape(-1, 2), shard["first_rule"])
