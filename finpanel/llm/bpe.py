"""Byte-pair encoding of whole texts, long ones by tree concatenation.

A text of up to ``leaf_chars`` characters is encoded in one piece. A longer one is cut in
halves, and these again, until every leaf fits; the leaves are encoded by different tasks.
Neighbours are then joined pair by pair up the tree. A cut may fall inside a word, a letter
with its accents or a special token, so the join encodes a window around the cut and widens it
until its tokens agree with those of both neighbours, or it covers them. Two encodings that
have the same run of tokens at the same place go on alike from there, hence the joined tokens
are those of the whole text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from finpanel.llm.batches import lists, small_batches, utf8

# A tokenizer that drops white space before the merges starts afresh behind these characters.
SPACES = " \t\n\r\x0b\x0c"
KNOWN_PIECES = 600_000
AGREEING = 4
AGREEING_INSIDE = 24
FIRST_WINDOW = 64


class Encoder:
    """Encodes texts piece by piece, remembering the ids of frequent pieces.

    For tokenizers that drop white space before the merges: the encoding of a text is then that
    of its pieces between white space, one after the other. Ids are int32 arrays.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[bytes, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        self.names = np.array([self.tokenizer.id_to_token(k) or "" for k in range(size)], object)

    def learn(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, as the bytes of an int32 array."""
        new = [p for p in pieces if p not in self.known]
        found = self.known
        if len(self.known) + len(new) > KNOWN_PIECES:
            found = {p: self.known[p] for p in pieces if p in self.known}
        for at in range(0, len(new), 8192):
            part = new[at:at + 8192]
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
            found.update((p, array("i", e.ids).tobytes()) for p, e in zip(part, encoded))
        return found

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [t.split() for t in texts]
        known = self.learn(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join([known[p] for p in pieces]), np.int32) for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokenizer's decode() with special tokens kept; without a decoder that is the tokens' names."""
        if self.tokenizer.decoder is None:
            return " ".join(self.names[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def tokens(self, text: str, offset: int = 0) -> np.ndarray:
        """Rows of (id, start, end), in characters of ``text`` and counted from ``offset``."""
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return np.column_stack([np.array(e.ids, np.int64), np.array(e.offsets, np.int64).reshape(-1, 2) + offset])

    def last_tokens(self, text: str, width: int) -> np.ndarray:
        """The tokens of ``text`` from a fresh start at least ``width`` characters before its end."""
        start = max(0, len(text) - width)
        while start and text[start - 1] not in SPACES:
            start -= 1
        return self.tokens(text[start:], start)

    def first_tokens(self, text: str, width: int) -> np.ndarray:
        """The tokens of ``text`` up to a fresh start at least ``width`` characters from its start."""
        end = min(len(text), width)
        while end < len(text) and text[end] not in SPACES:
            end += 1
        return self.tokens(text[:end])


@lru_cache(maxsize=2)
def encoder(name: str) -> Encoder:
    return Encoder(SparkFiles.get(name))


def _agreement(text: str, offset: int, a: np.ndarray, b: np.ndarray, last: bool) -> tuple[int, int] | None:
    """Where a run of equal tokens starts in ``a`` and in ``b``: the last such run or the first.

    ``text`` begins at ``offset``. Behind white space both encodings start afresh, so a short run will do there.
    """
    at = {tuple(t): k for k, t in enumerate(b.tolist())}
    rows, others = a.tolist(), b.tolist()
    for i in reversed(range(len(rows))) if last else range(len(rows)):
        j = at.get(tuple(rows[i]))
        if j is None:
            continue
        start = rows[i][1] - offset
        need = AGREEING if start > 0 and text[start - 1] in SPACES else AGREEING_INSIDE
        run = rows[i:i + need]
        if len(run) == need and run == others[j:j + need]:
            return i, j
    return None


def join(enc: Encoder, texts: tuple[str, str], ids: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of two neighbouring texts taken together, from the ids of each."""
    cut, width = len(texts[0]), FIRST_WINDOW
    while True:
        low, high = max(0, cut - width), min(width, len(texts[1]))
        around = texts[0][low:] + texts[1][:high]
        window = enc.tokens(around, low)
        head, tail = ids[0][:0], ids[1][:0]
        i0, j0, agree = 0, len(window), True
        if low:
            left = enc.last_tokens(texts[0], width)
            inside, inner = left[left[:, 1] > low], window[window[:, 1] > low]
            found = _agreement(around, low, inside, inner, last=False)
            agree = found is not None
            if found:
                head = ids[0][:len(ids[0]) - len(inside) + found[0]]
                i0 = len(window) - len(inner) + found[1]
        if agree and high < len(texts[1]):
            right = enc.first_tokens(texts[1], width) + [0, cut, cut]
            found = _agreement(around, low, right[right[:, 2] < cut + high], window[window[:, 2] < cut + high], last=True)
            agree = found is not None and found[1] >= i0
            if agree:
                tail, j0 = ids[1][found[0]:], found[1]
        if agree:
            return np.concatenate([head, window[i0:j0, 0].astype(np.int32), tail])
        width *= 4


def concatenate(enc: Encoder, texts: list[str], ids: list[np.ndarray]) -> np.ndarray:
    """Join neighbouring leaves, then their parents, up to the whole text."""
    while len(texts) > 1:
        pairs = range(0, len(texts) - 1, 2)
        odd = len(texts) % 2
        ids = [join(enc, (texts[k], texts[k + 1]), (ids[k], ids[k + 1])) for k in pairs] + ids[len(ids) - odd:]
        texts = [texts[k] + texts[k + 1] for k in pairs] + texts[len(texts) - odd:]
    return ids[0]


def halves(text: str, leaf_chars: int) -> list[str]:
    """``text`` cut in halves until no part is longer than ``leaf_chars``."""
    parts = 1
    while len(text) > parts * leaf_chars:
        parts *= 2
    cuts = [len(text) * k // parts for k in range(parts + 1)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def encode(df: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
           leaf_chars: int = 32_768, decode: bool = False) -> DataFrame:
    """Encode every text with the tokenizer file at ``tokenizer_path``.

    Returns ``id_column``, ``ids`` (array of int) and, with ``decode``, ``decoded`` (the text that
    the tokenizer makes of the ids, special tokens kept). One row for each input row: repeated
    rows and rows without an id stay, a NULL text is encoded as an empty one, other columns
    of ``df`` are ignored. The file is sent to the executors with the job.
    """
    spark = df.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]
    docs = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    out = f"id {kind}, ids array<int>" + (", decoded string" if decode else "")
    long = F.length("text") > leaf_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(name)
        for b in small_batches(batches, "text", 2 << 20):
            ids = enc.ids(utf8(b["text"]))
            columns = {"id": b["id"], "ids": lists(ids, pa.int32())}
            if decode:
                columns["decoded"] = pa.array([enc.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            for k, text in enumerate(b["text"].to_pylist()):
                parts = halves(text, leaf_chars)
                one = b.slice(k, 1)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.concat_arrays([one["id"]] * len(parts)),
                    "text_hash": pa.concat_arrays([one["text_hash"]] * len(parts)),
                    "part": pa.array(range(len(parts)), pa.int32()), "text": parts})

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text", 1 << 20):
            ids = pa.array([x.tobytes() for x in encoder(name).ids(utf8(b["text"]))], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns, ids], names=[*b.schema.names, "ids"])

    def together(group: pd.DataFrame) -> pd.DataFrame:
        copies = int((group["part"] == 0).sum())
        group = group.drop_duplicates("part").sort_values("part")
        enc = encoder(name)
        ids = concatenate(enc, list(group["text"]), [np.frombuffer(x, np.int32) for x in group["ids"]])
        one = {"id": group["id"].iloc[0], "ids": ids} | ({"decoded": enc.decode(ids)} if decode else {})
        return pd.DataFrame([one] * copies)

    short = docs.filter(~long).mapInArrow(whole, out)
    # Two rows may have the same id: the text's hash keeps their leaves apart.
    parts = (docs.filter(long).withColumn("text_hash", F.sha2("text", 256))
             .mapInArrow(cut, f"id {kind}, text_hash string, part int, text string")
             .repartition("id", "text_hash", "part")
             .mapInArrow(leaves, f"id {kind}, text_hash string, part int, text string, ids binary"))
    joined = parts.groupBy("id", "text_hash").applyInPandas(together, out)
    return short.unionByName(joined).withColumnRenamed("id", id_column)
