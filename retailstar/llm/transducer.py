"""Exact token counts by a finite-state transducer.

A byte-pair tokenizer merges all over a word, but how it tokenises what has
been read changes with the next character in a limited way only.  A state of
the transducer holds that knowledge: every ending of the text that may grow
into a longer piece, the token before it, and how many tokens ago that was.
Each transition tells by how many the count of tokens rises or falls.  States
are compiled when a text first leads to them.

Long texts are cut into chunks that are counted on different machines.  No
piece reaches over the start of a word, so there the state no longer depends
on where a chunk was entered.  A chunk's state map is therefore its text
before the first such place, the tokens from there to the last, and the text
behind it.  A prefix scan over a document's chunks finds what leads into each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import inf

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailstar.llm.scratch import saved

MARK = "▁"
#: Characters of a chunk; texts of no more bytes are counted in one go.
CHUNK = 1 << 18
#: States and words that a Python worker holds before it starts afresh.
STATES, WORDS = 150_000, 300_000
#: Rows of an Arrow batch that are Python strings at the same time.
SLICE = 128


class State(dict):
    """Transitions by character: (next state, change of the token count)."""

    __slots__ = ("compiler", "endings")

    def __missing__(self, c: str) -> tuple[State, int]:
        self[c] = found = self.compiler.step(self.endings, c)
        return found


class Transducer:
    """Counts tokens as a byte-pair model with the given pieces does.

    ``ranks`` has each piece's place in the order of merging; equal ones are
    merged from left to right.  A character that is no piece costs its bytes.
    """

    def __init__(self, ranks: dict[str, float]) -> None:
        self.ranks = ranks
        self.joined = {p[i : i + 2] for p in ranks for i in range(len(p) - 1)}
        if any(c not in ranks for pair in self.joined for c in pair):
            raise ValueError("a piece holds a character that is not a piece itself")
        if any(a != MARK and b == MARK for a, b in self.joined):
            raise ValueError("a piece reaches over the start of a word")
        #: What can still grow into a longer piece.
        self.growing = {p[:i] for p in ranks for i in range(1, len(p))}
        self.borders: dict[tuple[str, bool], list[tuple[str, float]]] = {}
        self.words: dict[str, int] = {}
        self.reset()

    @classmethod
    def from_model(cls, model: bytes) -> Transducer:
        """The transducer of a SentencePiece byte-pair model file."""
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (m.is_byte, m.is_control, m.is_unknown, m.is_unused)
        ids = [i for i in range(m.get_piece_size()) if not any(test(i) for test in special)]
        return cls({m.id_to_piece(i): -m.get_score(i) for i in ids})

    def reset(self) -> None:
        """Forget all states but the start."""
        self.states: dict[tuple, State] = {}
        self.start = self.state((("", None, 0),))

    def state(self, endings: tuple) -> State:
        found = self.states.get(endings)
        if found is None:
            found = self.states[endings] = State()
            found.compiler, found.endings = self, endings
        return found

    def step(self, endings: tuple, c: str) -> tuple[State, int]:
        """The transition on ``c`` from the state with these ``endings``, each
        (text, token before it or None, change of the count since then)."""
        c = MARK if c == " " else c
        if c not in self.ranks:
            return self.start, len(c.encode("utf-8", "surrogatepass"))
        last, grown = "", []
        for text, before, since in endings:
            longer = text + c
            if not text and before is not None and before[-1] + c not in self.joined:
                before = None  # no piece reaches over this place
            # Exactly one token fits; a single character is left if no longer one does.
            if not last and (not text or (longer in self.ranks and (before is None or self.adjacent(before, longer)))):
                last, rise = longer, since + 1
            if longer in self.growing:
                grown.append((longer, before, since))
        moved = [(text, before, since - rise) for text, before, since in grown]
        return self.state((*moved, ("", last, 0))), rise

    def border(self, piece: str, right: bool) -> list[tuple[str, float]]:
        """The symbols that stand at an end of ``piece`` while it is merged,
        each with the rank of the merge that ends it."""
        found = self.borders.get((piece, right))
        if found is None:
            parts = list(piece)
            at, found = -1 if right else 0, []
            while len(parts) > 1:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], inf), i) for i in range(len(parts) - 1))
                before = parts[at]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if parts[at] != before:
                    found.append((before, rank))
            found.append((piece, inf))
            self.borders[piece, right] = found
        return found

    def adjacent(self, left: str, right: str) -> bool:
        """Whether two tokens can follow each other: nothing is merged over
        the place between them before both are complete."""
        ends, begins = self.border(left, True), self.border(right, False)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            if a + b in self.ranks and self.ranks[a + b] < a_until and self.ranks[a + b] <= b_until:
                return False
            if a_until == b_until == inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def run(self, text: str) -> int:
        """The tokens of ``text``, character by character from the start."""
        state, n = self.start, 0
        for c in text:
            state, rise = state[c]
            n += rise
        return n

    def count(self, text: str) -> int:
        """The tokens of ``text``, whose first character is a space.

        Every word leads from the start back to it, which makes known words
        transitions of their own.
        """
        text = text.replace(MARK, " ")
        words = text[1:].split(" ")
        if "" in words:  # further spaces belong to the word behind them
            words = [w[1:] for w in re.findall(" +[^ ]*", text)]
        known = self.words
        for word in set(words).difference(known):
            known[word] = self.run(" " + word)
        n = sum(map(known.__getitem__, words))
        # Each is forgotten by itself: states serve new words, and the counts
        # of words hold without the states.
        if len(known) > WORDS:
            self.words = {}
        if len(self.states) > STATES:
            self.reset()
        return n

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What ``chunk`` does after any text: its part before the first word
        that begins in it, the tokens of all further words but the last, and
        the last one.  Without a new word all of the chunk comes first and
        the tokens are None."""
        chunk = chunk.replace(MARK, " ")
        first = re.search("[^ ] ", chunk)
        if first is None:
            return chunk, None, ""
        end = first.start() + 1
        final = re.search(" +[^ ]*$|$", chunk[end:]).start() + end
        return chunk[:end], self.count(chunk[end:final]) if final > end else 0, chunk[final:]


def _counting(df: DataFrame, model: Broadcast, schema: str, new: Callable[[Transducer, str], tuple]) -> DataFrame:
    """``df`` with its last column, a text, replaced by what ``new`` makes of
    it; ``schema`` declares the result."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps the broadcast value, and so the states, for its next tasks.
        held = model.value
        transducer = held.get("transducer") or held.setdefault("transducer", Transducer.from_model(held["model"]))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                *kept, texts = batch.slice(start, SLICE).columns
                made = zip(*(new(transducer, t) for t in texts.to_pylist()), strict=True)
                made = [pa.array(v, types.field(len(kept) + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays([*kept, *made], schema=types)

    return df.mapInArrow(add, schema)


def _long_counts(docs: DataFrame, model: Broadcast, chunk: int) -> DataFrame:
    """The counts of texts that are cut into chunks."""
    text = F.concat(F.lit(" "), "text")
    starts = F.sequence(F.lit(1), F.length(text), F.lit(chunk))
    chunks = docs.withColumn("row", F.monotonically_increasing_id()).select(
        "row",
        "doc_id",
        "n_bytes",
        F.posexplode(F.transform(starts, lambda i: text.substr(i, F.lit(chunk)))).alias("nth", "chunk"),
    )
    maps = saved(
        _counting(
            chunks.repartition("row", "nth"),
            model,
            "row bigint, doc_id bigint, n_bytes bigint, nth int, head string, inner bigint, tail string",
            lambda t, part: t.state_map(part),
        ),
        "state-maps",
    )
    # The scan: how many chunks before this one have a place from which the
    # state is known again.  What lies between two such places is one run.
    before = Window.partitionBy("row").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = maps.withColumn("run", F.count("inner").over(before))
    nth = F.col("nth") * 2
    parts = placed.select("row", "run", nth.alias("nth"), F.col("head").alias("part")).union(
        placed.where("inner IS NOT NULL").select("row", F.col("run") + 1, nth + 1, "tail")
    )
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("nth", "part"))), lambda p: p["part"]), "")
    runs = parts.groupBy("row", "run").agg(whole.alias("text")).select("row", "text")
    counted = _counting(runs, model, "row bigint, n bigint", lambda t, run: (t.count(run) if run else 0,))
    ids = F.struct("doc_id", "n_bytes")
    every = maps.select("row", F.coalesce("inner", F.lit(0)).alias("n"), ids.alias("ids")).unionByName(
        counted, allowMissingColumns=True
    )
    return every.groupBy("row").agg(F.max("ids").alias("ids"), F.sum("n").alias("n_tokens")).select("ids.*", "n_tokens")


def token_counts(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of
    ``docs`` (``doc_id``, ``text`` and any more columns).

    ``model`` is the content of a SentencePiece byte-pair model file, whose
    library gives the same counts.  A NULL text counts as an empty one, which
    has no tokens.  Repeated rows come out as often as they went in, rows
    without an id too.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    short = _counting(
        sized.where(F.col("n_bytes") <= chunk),
        shared,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
        lambda t, text: (t.count(" " + text) if text else 0,),
    )
    return short.union(_long_counts(sized.where(F.col("n_bytes") > chunk), shared, chunk))
