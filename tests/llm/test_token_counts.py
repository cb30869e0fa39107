import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import text as tx
from cardwatch.llm import token_counts
from cardwatch.llm.token_counts import count_tokens, read_tokenizer
from cardwatch.llm.token_machine import TokenMachine, character_classes, split

ODD = [
    "", " ", "a", "''s", "don't 'll'll'sabc 's 're x'", "'re", "'r", "'r e", "1a'2", "  a", "\n\n a \n", "\t\tb  ", "\x85a　b\x1cc",
    "½²x \U0001F600'd\U0001F600", "<|endoftext|>", "a <|endoftext|><|endoftext|> b  <|endoftext|>", "  <|endoftext|", "<|endof", "text|>",
    "a" * 5000, "ab" * 777, "-" * 999 + "x", " " * 700 + "x", "中文汉字" * 400, "ß中 é x" * 60,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(path, texts):
    return [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_equals_the_library(spark, path, sf0001):
    texts = ODD + [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    pick = random.Random(3)
    texts += ["".join(pick.choice(" '\n\tabcdelrstvmé1²_-中") for _ in range(pick.randint(1, 60))) for _ in range(3000)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "two words", 2), (-5, None, 3), (0, "a b", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    got = count_tokens(documents, path).collect()
    want = [(i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, library_counts(path, [t or "" for _, t, _ in rows]))]
    order = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_long_texts_in_windows(spark, path, monkeypatch):
    """The library counts the same when windows end within words, runs of
    blanks, contractions and special strings."""
    text = "".join(t for t in ODD * 3 if t)
    merges, added = read_tokenizer(path)
    machine = TokenMachine(merges, most_states=500)
    count = lambda data, offsets: token_counts._count(machine, character_classes(), token_counts.re.compile(token_counts.re.escape(added[0])), data, offsets)
    for width in (64, 101, 1000):
        monkeypatch.setattr(token_counts, "_WINDOW", width)
        data, _ = tx.text_buffer(pa.array([text]))
        assert token_counts._count_long(count, data, 29) == library_counts(path, [text])[0]


def test_character_classes_and_pieces(path):
    """Every code point is classed as the library does it."""
    cut = Tokenizer.from_file(path).pre_tokenizer
    text = "".join(f"a{chr(c)}1 {chr(c)}-{chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    data, offsets = tx.text_buffer(pa.array([text]))
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    assert np.searchsorted(lead, split(data, offsets[:1], character_classes())).tolist() == [place[0] for _, place in cut.pre_tokenize_str(text)]


def test_other_tokenizers_are_refused(path):
    with pytest.raises(ValueError):
        read_tokenizer(path.replace("byte_bpe", "word_bpe").replace("50k", "49k"))


def test_empty_table(spark, path):
    assert not count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect()
