"""Token counts of whole texts, as a byte-level BPE tokenizer gives them, from
two compiled transducers (see ``token_machine``)."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.token_machine import TokenMachine, character_classes, split

#: Longer texts are read in windows of about so many bytes.
_WINDOW = 1 << 22
_machines: dict[bytes, TokenMachine] = {}


def read_tokenizer(path: str) -> tuple[np.ndarray, list[bytes]]:
    """The merges of a tokenizer file and the strings that are one token wherever
    they stand.  Takes byte-level BPE files with the usual split pattern and no
    normalizer; others give a ValueError."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, cut, added = settings["model"], settings["pre_tokenizer"] or {}, settings["added_tokens"]
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    plain = plain and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and not settings["normalizer"]
    if not plain or any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    # Files write printable Latin-1 characters for their own bytes and the
    # characters from code point 256 on for the other bytes, in order.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    token = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    merges = []
    for pair in model["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.append((token[left], token[right]))
        token[left + right] = 255 + len(merges)
    return np.array(merges, np.int32).reshape(-1, 2), [t["content"].encode() for t in added]


def _count(machine: TokenMachine, classes: np.ndarray, whole: re.Pattern | None, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of the texts start, and how many tokens each has."""
    marks = []
    if whole and whole.search(data.tobytes()):
        marks = [(a + m.start(), a + m.end()) for a, b in zip(offsets, offsets[1:]) for m in whole.finditer(data[a:b].tobytes())]
    start, stop = np.array(marks, np.int64).reshape(-1, 2).T
    starts = np.unique(np.concatenate([offsets, start, stop]))
    pieces = split(data, starts[starts < len(data)], classes)
    special = np.searchsorted(start, pieces, "right") > np.searchsorted(stop, pieces, "right")
    pieces, special = (x[~special | np.isin(pieces, start)] for x in (pieces, special))
    ends = np.append(pieces[1:], len(data))
    _, first, same = np.unique(tx.hash_words(data, pieces, ends), return_index=True, return_inverse=True)
    tokens = machine.count(data, pieces[first], ends[first])[same]
    return pieces, np.where(special, 1, tokens)


def _count_long(count: Callable, data: np.ndarray, margin: int) -> int:
    """Reads a long text in windows.  The next one begins with a piece that ends
    far enough from the window's end to be sure of its start."""
    at, total, width = 0, 0, _WINDOW
    while at < len(data):
        window = data[at : at + width]
        pieces, tokens = count(window, np.array([0, len(window)]))
        done = len(pieces)
        if at + width < len(data):
            done = int(np.searchsorted(pieces, width - margin, "right")) - 1
            if done < 1:
                width *= 2
                continue
            at -= len(window) - int(pieces[done])
        at += len(window)
        total += int(tokens[:done].sum())
    return total


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer`` is the path of a tokenizer file that the driver can read.
    Special strings of the tokenizer count as one token; no tokens are added at
    the ends.  Null and empty texts have 0 bytes and tokens, a null doc_id stays
    null, repeated rows are counted each, an empty table gives an empty result.
    Long texts are read in windows; other columns are ignored.  Rows stay in their
    partitions, so nothing is shuffled.
    """
    (merges, added), classes = read_tokenizer(tokenizer), character_classes()
    pattern = b"|".join(map(re.escape, sorted(filter(None, added), key=len, reverse=True)))
    margin = 16 + max(map(len, added), default=0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = merges.tobytes()
        if key not in _machines:
            _machines.clear()
            _machines[key] = TokenMachine(merges)
        whole = re.compile(pattern) if pattern else None
        count = lambda data, offsets: _count(_machines[key], classes, whole, data, offsets)
        for batch in (part for every in batches for part in tx.pieces(every, _WINDOW)):
            data, offsets = tx.text_buffer(batch.column("text"))
            if len(data) > _WINDOW:
                total = np.array([_count_long(count, data[a:b], margin) for a, b in zip(offsets, offsets[1:])], np.int64)
            else:
                pieces, tokens = count(data, offsets)
                total = np.diff(np.append(0, np.cumsum(tokens))[np.searchsorted(pieces, offsets)])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_tokens": total})

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(read, "doc_id long, n_bytes long, n_tokens long")
