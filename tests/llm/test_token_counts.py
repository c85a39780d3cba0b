"""Token counts by transducer against the tokenizer library."""

import random

import pytest
import sentencepiece

from retailstar.llm import jobs, transducer


@pytest.fixture(scope="module")
def model():
    return jobs.piece_model()


def some_texts(library):
    """Made-up texts that mix pieces, repeated letters, spaces and other scripts."""
    rng = random.Random(7)
    pieces = [library.id_to_piece(i).replace(transducer.MARK, " ") for i in range(259, 32000)]
    letters = "abeinrst  \n\t▁é́ж一😀0-="
    for n in range(4000):
        if n % 2:
            yield "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        else:
            yield "".join(rng.choice(letters) * rng.choice((1, 1, 1, 2, 17)) for _ in range(rng.randint(0, 12)))


def test_counts_equal_the_library(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), transducer.Transducer.from_model(model)
    for text in some_texts(library):
        assert (own.count(" " + text) if text else 0) == len(library.encode(text)), repr(text)


def test_full_memory_of_words_or_states_leaves_the_other(model, monkeypatch):
    own = transducer.Transducer.from_model(model)
    monkeypatch.setattr(transducer, "WORDS", 3)
    n = own.count(" one two three four")
    assert not own.words and len(own.states) > 1
    monkeypatch.setattr(transducer, "WORDS", 300)
    monkeypatch.setattr(transducer, "STATES", 3)
    assert own.count(" one two three four") == n
    assert len(own.words) == 4 and len(own.states) == 1


def test_a_model_whose_pieces_reach_over_words_is_refused():
    with pytest.raises(ValueError):
        transducer.Transducer({"a": 1, "▁": 2, "a▁": 3})


@pytest.mark.parametrize("chunk", [7, 1 << 18])
def test_counts_of_documents_do_not_depend_on_chunks(spark, model, chunk):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    # Made up: the long texts have no space, spaces only, or a few.
    texts = [None, "", " ", "one", "no" * 40, " " * 50, "a few  words </s> here▁ and   there ", "x" * 7 + " " * 7 + "y", "é" * 30]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(1, "", 1), (None, "no id at all", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    got = transducer.token_counts(docs, model, chunk)
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert transducer.token_counts(docs.limit(0), model, chunk).count() == 0
