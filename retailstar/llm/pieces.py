"""SentencePiece encoding and decoding by an automaton over the pieces.

An Aho-Corasick automaton finds all pieces that end at each character in one
pass.  Each relaxes the best score up to that character (Viterbi), so the
result is the segmentation with the largest sum of piece scores.  Characters
that no piece covers become byte pieces, and decoding gives back the text
character for character.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from weakref import WeakKeyDictionary, proxy

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

from retailstar.llm.portions import joined_ids, portions
from retailstar.llm.scratch import once_a_worker

SPACE = "▁"
#: Distinct words after which a task forgets those not met lately.
REMEMBERED = 100_000
#: Bytes of text that are encoded, and rows that are decoded, at a time.
PORTION, SLICE = 4 << 20, 128
#: Texts whose words do not all stand between single spaces.
_SPACED = "^$|^ |  | $"
#: What ``_with_column`` gave, with the table it read and its function of batches.
_PASSES: WeakKeyDictionary[DataFrame, tuple[DataFrame, Callable]] = WeakKeyDictionary()


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as (text, score, id), and the ids of the 256 byte pieces."""

    pieces: list[tuple[str, float, int]]
    byte_ids: list[int]

    @classmethod
    def from_model(cls, model: bytes) -> Vocabulary:
        """The ordinary and the byte pieces of a SentencePiece model file."""
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces, byte_ids = [], [0] * 256
        for i in range(m.get_piece_size()):
            if m.is_byte(i):
                byte_ids[int(m.id_to_piece(i)[1:-1], 16)] = i
            elif not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i)):
                pieces.append((m.id_to_piece(i), m.get_score(i), i))
        return cls(pieces, byte_ids)


class _Memory(dict):
    """The results of ``make``, made when first asked for; those of long
    strings, which seldom come again, are not kept."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(key) < 40:
            self[key] = found
        return found

    def forget(self) -> None:
        """Once there is much, sets it aside.  What is asked for again comes
        back; the rest goes the next time."""
        if len(self) > REMEMBERED:
            self.older = self.copy()
            self.clear()


class Encoder:
    """Encodes texts with a ``Vocabulary``, word by word.

    No piece holds a space after another character, so the best segmentation
    of a text is that of its words, each with the spaces before it, and the
    words that come again need no second search.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.automaton = ahocorasick.Automaton()
        for text, score, i in vocabulary.pieces:
            if SPACE in text.lstrip(SPACE):
                raise ValueError(f"piece {text!r} crosses a word boundary")
            self.automaton.add_word(text, (len(text), score, i))
        self.automaton.make_automaton()
        self.byte_ids = vocabulary.byte_ids
        # A character in bytes scores less than any path through pieces.
        self.unknown = min((s for _, s, _ in vocabulary.pieces), default=0.0) * 4 - 10
        # Characters that stand for themselves only: the space mark where the
        # text has one of its own, and the line break where no piece has it.
        breaks = SPACE if any("\n" in text for text, _, _ in vocabulary.pieces) else SPACE + "\n"
        self.breaks = re.compile(f"([{breaks}])")
        self.joined = {text[i : i + 2] for text, _, _ in vocabulary.pieces for i in range(len(text) - 1)}
        # Without a cycle, all that is remembered goes as soon as the encoder does.
        me = proxy(self)
        self.parts = _Memory(lambda part: me._part(part))
        self.words = _Memory(lambda word: me.word(SPACE, word))

    def viterbi(self, word: str) -> list[int]:
        """The ids of the best segmentation of ``word``; of equal ones the one
        whose last piece is longest."""
        n, unknown = len(word), self.unknown
        best, last = [0.0] * (n + 1), [None] * (n + 1)
        done = 0
        for at, piece in self.automaton.iter(word):
            end = at + 1
            while done < end:  # until a piece is found, a character costs its bytes
                best[done + 1] = best[done] + unknown
                done += 1
            total = best[end - piece[0]] + piece[1]
            if total > best[end]:
                best[end], last[end] = total, piece
        ids: list[int] = []
        while n:
            piece = last[n]
            if piece is None:
                ids += self.bytes_of(word[n - 1])[::-1]
                n -= 1
            else:
                ids.append(piece[2])
                n -= piece[0]
        return ids[::-1]

    def bytes_of(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode("utf-8", "surrogatepass")]

    def _part(self, part: str) -> bytes:
        """The packed ids of a string without breaks.  Last characters that
        no piece joins to the one before are encoded by themselves, so that a
        word before a comma is the word known without it."""
        end = len(part)
        while end > 1 and part[end - 2 : end] not in self.joined:
            end -= 1
        if end < len(part):
            return b"".join(map(self.parts.__getitem__, [part[:end], *part[end:]]))
        return _packed(self.viterbi(part))

    def word(self, spaces: str, word: str) -> bytes:
        """The packed ids of ``word`` behind the space marks ``spaces``."""
        pieces = self.breaks.split(word)
        pieces[0] = spaces + pieces[0]
        return b"".join([_packed(self.bytes_of(p)) if i % 2 else self.parts[p] for i, p in enumerate(pieces) if p])

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole ``text`` behind a space that marks its start;
        none for an empty text."""
        self.parts.forget()
        self.words.forget()
        words = text.split(" ") if text else []
        found, spaces = [], SPACE
        for word in words:
            if word:
                found.append(self.words[word] if spaces == SPACE else self.word(spaces, word))
                spaces = SPACE
            else:
                spaces += SPACE
        if words and not words[-1]:
            found.append(self.word(spaces[1:], ""))
        return np.frombuffer(b"".join(found), np.int32)

    def encode_column(self, texts: pa.Array) -> list[np.ndarray | None]:
        """``encode`` for an Arrow column of texts, NULL for NULL.  Each
        different word of the texts with single spaces is looked up once."""
        self.parts.forget()
        self.words.forget()
        spaced = pc.match_substring_regex(texts, _SPACED)
        split = pc.split_pattern(texts.filter(pc.invert(spaced)), " ")
        words = split.flatten().dictionary_encode()
        packed = list(map(self.words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False).tolist()))
        ids, ends = joined_ids(packed, words.indices, np.int32)
        found = (ids[a:b] for a, b in pairwise(ends[split.offsets.to_numpy()].tolist()))
        return [
            None if apart is None else self.encode(text.as_py()) if apart else next(found)
            for text, apart in zip(texts, spaced.to_pylist(), strict=True)
        ]


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Decoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.bytes = {i: text.replace(SPACE, " ").encode("utf-8", "surrogatepass") for text, _, i in vocabulary.pieces}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def _with_column(df: DataFrame, name: str, kind: DataType, values: Callable[[], Callable], parts: Callable) -> DataFrame:
    """``df`` with the column ``name``, replaced if there is one.

    ``values`` is called once a task and gives a function from some rows to
    the new column's values.  ``parts`` cuts a batch into such rows, so that a
    task holds few texts and results at a time, however large Spark's batches
    are.  If ``df`` is itself a result of this function, one pass makes both
    columns: a second one would need Python workers and batches of its own.
    """
    kept = df.drop(name)
    source, before = _PASSES.get(df, (kept, iter))
    schema = StructType([*kept.schema.fields]).add(name, kind)
    kept_names, out_type = kept.columns, to_arrow_type(kind)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = values()
        for batch in before(batches):
            for part in parts(batch):
                columns = {n: part.column(n) for n in kept_names}
                yield pa.RecordBatch.from_pydict(columns | {name: pa.array(of(part), out_type)})

    added = source.mapInArrow(add, schema)
    _PASSES[added] = source, add
    return added


def with_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of ``text``: NULL for NULL, empty
    for an empty text.  An ``ids`` column of ``docs`` is replaced."""

    made = once_a_worker(docs.sparkSession, lambda: Encoder(Vocabulary.from_model(model)))

    def encoder() -> Callable:
        encode = made().encode_column
        return lambda part: encode(part.column("text"))

    return _with_column(docs, "ids", ArrayType(IntegerType()), encoder, lambda batch: portions(batch, "text", PORTION))


def with_decoded(docs: DataFrame, model: bytes, name: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids`` stand for as column ``name``: NULL
    for NULL."""

    def decoder() -> Callable:
        decode = Decoder(Vocabulary.from_model(model)).decode

        def texts(part: pa.RecordBatch) -> list[str | None]:
            # NumPy makes the numbers of a list at once, Arrow one by one.
            lists = part.column("ids")
            return [decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in lists]

        return texts

    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (batch.slice(i, SLICE) for i in range(0, batch.num_rows, SLICE))

    return _with_column(docs, name, StringType(), decoder, slices)
