"""Search for short licence notices, with a few spelling errors allowed.

A notice that occurs with up to k errors has, of k + 1 parts of its text, at least one that is
intact. Those parts are looked up as they are; around each find a regular expression with
bounded errors checks the whole notice and gives its place and the number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.batches import small_batches, utf8

# Phrases that name a licence, with its label; they count only as written.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Short notices with their label and the number of errors allowed.
NOTICES = {
    "gnu general public license": ("gpl", 2),
    "gnu lesser general public license": ("lgpl", 2),
    "apache license": ("apache", 1),
    "mit license": ("mit", 1),
    "mozilla public license": ("mpl", 2),
    "licensed under the apache license version 2 0": ("apache", 4),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 6),
    "redistribution and use in source and binary forms with or without modification": ("bsd", 6),
    "this work is licensed under a creative commons attribution": ("cc-by", 5),
}
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                   for b in range(256))


def parts(notice: bytes, errors: int) -> list[tuple[int, bytes]]:
    """``notice`` in ``errors`` + 1 parts, each with its offset."""
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def patterns() -> list[tuple[str, bytes, int, list[tuple[int, bytes]], regex.Pattern]]:
    out = []
    for notice, (label, errors) in NOTICES.items():
        padded = f" {notice} ".encode()
        # Errors are allowed inside the notice only: it starts and ends where words do.
        fuzzy = regex.compile(b"(?b) (?:" + regex.escape(notice.encode(), literal_spaces=True) + b"){e<=%d} " % errors)
        out.append((label, padded, errors, parts(padded, errors), fuzzy))
    return out


def places(text: bytes, phrase: bytes) -> list[int]:
    found, at = [], text.find(phrase)
    while at >= 0:
        found.append(at)
        at = text.find(phrase, at + 1)
    return found


def scan(raw: bytes) -> tuple[int, list[tuple[str, int, int, int, float]]]:
    """The number of words, and (label, first word, words, errors, score) of each find.

    Errors are -1 for a phrase found as written. A score is the share of intact characters.
    """
    words = raw.translate(WORD_BYTES).split()
    text = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    word_at = lambda space: int(np.searchsorted(spaces, space))
    found = []
    for phrase, label in PHRASES.items():
        key = f" {phrase} ".encode()
        found += [(label, word_at(at), phrase.count(" ") + 1, -1, 1.0) for at in places(text, key)]
    for label, notice, errors, seeds, fuzzy in patterns():
        seen = set()
        for offset, seed in seeds:
            for at in places(text, seed):
                low = max(0, at - offset - errors)
                match = fuzzy.search(text, low, min(len(text), at - offset + len(notice) + errors))
                if match and match.span() not in seen:
                    seen.add(match.span())
                    start, end = match.span()
                    wrong = sum(match.fuzzy_counts)
                    found.append((label, word_at(start), len(text[start:end].split()), wrong,
                                  1 - wrong / len(notice)))
    return len(words), found


def find_notices(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every text.

    Returns ``id_column``, ``n_words`` and ``notices``, an array of (label, first_word, words,
    errors, score); errors is -1 for a phrase as written. One row for each input row; a NULL
    text is empty and has none; further columns are ignored.
    """
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    item = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()),
                      ("errors", pa.int64()), ("score", pa.float64())])
    names = [f.name for f in item]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            counts, found = zip(*map(scan, utf8(b["text"])))
            rows = [[dict(zip(names, x)) for x in one] for one in found]
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(counts, pa.int64()), pa.array(rows, pa.list_(item))],
                                             names=["id", "n_words", "notices"])

    out = (f"id {kind}, n_words long, notices array<struct<label: string, first_word: long, words: long, "
           "errors: long, score: double>>")
    return docs.mapInArrow(run, out).withColumnRenamed("id", id_column)
