"""Search for credentials, also inside encoded and compressed parts of a text.

A text is a first layer. A layer with percent-encoded parts or Unicode escapes gives a further layer
that has them decoded in place, so that a key and its value stay together; parts in base64 or
compressed become layers of their own. These go on a worklist and are searched and decoded in turn
until nothing new comes up. A layer seen before is not taken again, so encodings
that decode to each other end. Every find carries the span of the original text it came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from finpanel.llm.batches import small_batches

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
PERCENT_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64_LEAST = 16
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % BASE64_LEAST)
# The next line of wrapped base64, which may be indented or quoted as in a mail.
BASE64_NEXT = re.compile(r"[ \t]*\r?\n[ \t>]*([A-Za-z0-9+/_-]+={0,2})")
BLOCK, OVERLAP = 1 << 20, 1 << 16


class Layer(NamedTuple):
    """A text in pieces: where each starts, and (start, end, plain) of its source in the original.

    A plain piece stands in the original as it is; any other was decoded from the whole of its source.
    """
    text: str
    at: list[int]
    sources: list[tuple[int, int, bool]]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Credentials that stand in ``text`` as they are: (kind, start, end)."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def source(layer: Layer, start: int, end: int) -> tuple[int, int]:
    """The original span of ``layer.text[start:end]``."""
    first, last = (bisect_right(layer.at, k) - 1 for k in (start, end - 1))
    low, _, plain = layer.sources[first]
    begin, high, exact = layer.sources[last]
    return low + (start - layer.at[first] if plain else 0), begin + end - layer.at[last] if exact else high


def rewritten(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """``layer`` with every match of ``pattern`` decoded; None if nothing changes."""
    out, pieces, sources, size, at = [], [], [], 0, 0

    def keep(start: int, end: int) -> None:
        nonlocal size
        k = bisect_right(layer.at, start) - 1
        while start < end and k < len(layer.at) and layer.at[k] < end:
            low, high, plain = layer.sources[k]
            pieces.append(size + max(layer.at[k] - start, 0))
            sources.append((low + max(start - layer.at[k], 0) if plain else low, high, plain))
            k += 1
        out.append(layer.text[start:end])
        size += end - start

    for m in pattern.finditer(layer.text):
        new = decode(m[0])
        if new is None:
            continue
        keep(at, m.start())
        out.append(new)
        pieces.append(size)
        sources.append((*source(layer, *m.span()), False))
        size += len(new)
        at = m.end()
    if not out:
        return None
    keep(at, len(layer.text))
    return Layer("".join(out), pieces, sources)


def percent_text(run: str) -> str | None:
    try:
        return bytes.fromhex(run.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def escape_text(run: str) -> str:
    units = b"".join(int(x, 16).to_bytes(2, "big") for x in run.split("\\u")[1:])
    return units.decode("utf-16-be", "replace")


def readable(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and sum(c.isprintable() or c.isspace() for c in text) == len(text) else None


def unpacked(data: bytes) -> Iterator[str]:
    """The text of ``data``, read as text and as zlib or gzip streams, one after the other.

    Inflated text comes in overlapping blocks so that memory stays bounded.
    """
    while data:
        if text := readable(data):
            yield text
        if data[:2] != b"\x1f\x8b" and (data[0] & 15 != 8 or int.from_bytes(data[:2], "big") % 31):
            return
        unpack = zlib.decompressobj(zlib.MAX_WBITS | 32)
        kept = b""
        try:
            while data and not unpack.eof:
                block = unpack.decompress(data, BLOCK)
                data = unpack.unconsumed_tail
                if not block:
                    break
                kept += block
                yield kept.decode("utf-8", "replace")
                kept = kept[-OVERLAP:]
        except zlib.error:
            return
        data = unpack.unused_data


def base64_lines(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of base64 runs; those on lines that follow each other come together."""
    at = 0
    while m := BASE64.search(text, at):
        lines = [m.span()]
        while text[m.end() - 1] != "=" and lines[-1][1] - lines[-1][0] >= BASE64_LEAST and (
                m := BASE64_NEXT.match(text, lines[-1][1])):
            lines.append(m.span(1))
        yield lines
        at = lines[-1][1]


def joins(lines: list[tuple[int, int]], k: int) -> list[int]:
    """Where a block that starts with line ``k`` may end (exclusive), the likeliest first.

    All lines may be one block. Else lines wrapped at one width and a shorter last one are, unless the last is a
    word that only follows them. Lines within such a block start none, so each line is in a few blocks at most.
    """
    width = [b - a for a, b in lines[max(k - 1, 0):k + 2]]
    if k and width[0] == width[1]:
        return [k + 1]
    end = k + 1
    while end < len(lines) and lines[end][1] - lines[end][0] == width[-1]:
        end += 1
    if end < len(lines) and lines[end][1] - lines[end][0] < width[-1]:
        end += 1
    return list(dict.fromkeys([*([] if k else [len(lines)]), end, max(end - 1, k + 1), k + 1]))


def base64_texts(text: str, lines: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """Texts in base64 ``lines`` and the span of ``text`` that each comes from."""
    k = 0
    while k < len(lines):
        for end in joins(lines, k):
            body = "".join(text[a:b] for a, b in lines[k:end]).rstrip("=").replace("-", "+").replace("_", "/")
            if len(body) < BASE64_LEAST or len(body) % 4 == 1:
                continue
            found = False
            for new in unpacked(base64.b64decode(body + "=" * (-len(body) % 4))):
                found = True
                yield new, lines[k][0], lines[end - 1][1]
            if found:
                break
        k = end


def decoded(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside ``layer``."""
    text = layer.text
    for mark, run, decode in (("%", PERCENT_BYTES, percent_text), ("\\u", ESCAPES, escape_text)):
        if mark in text and (new := rewritten(layer, run, decode)):
            yield new
    for lines in base64_lines(text):
        for new, start, end in base64_texts(text, lines):
            yield Layer(new, [0], [(*source(layer, start, end), False)])


def find_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans (kind, start, end) that stand in ``text``, and those found only by decoding it."""
    order = lambda x: (x[1], KINDS.index(x[0]), x[2])
    plain = sorted(plain_spans(text), key=order)
    deep: set[tuple[str, int, int]] = set()
    seen: set[tuple[bytes, int, int]] = set()
    # Layers are made one at a time, so that at most one for each level of nesting is held.
    work = [decoded(Layer(text, [0], [(0, len(text), True)]))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        key = (hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), *source(layer, 0, len(layer.text)))
        if key in seen:
            continue
        seen.add(key)
        deep.update((kind, *source(layer, a, b)) for kind, a, b in plain_spans(layer.text))
        work.append(decoded(layer))
    return plain, sorted(deep - set(plain), key=order)


def find_secrets(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Credentials of every text.

    Returns ``id_column`` and ``secrets``, an array of (kind, start, end, encoded) ordered by start
    and kind, in characters with the end exclusive. One row for each input row; a NULL text has
    none; further columns are ignored.
    """
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encoded", pa.bool_())])

    def spans(text: str | None) -> list[dict]:
        plain, deep = find_spans(text or "")
        rows = [(*x, False) for x in plain] + [(*x, True) for x in deep]
        rows.sort(key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
        return [dict(zip(("kind", "start", "end", "encoded"), x)) for x in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            found = pa.array(list(map(spans, b["text"].to_pylist())), pa.list_(item))
            yield pa.RecordBatch.from_arrays([b["id"], found], names=["id", "secrets"])

    out = f"id {kind}, secrets array<struct<kind: string, start: long, end: long, encoded: boolean>>"
    return docs.mapInArrow(run, out).withColumnRenamed("id", id_column)


def masked(text: str, mask: str) -> str:
    out, at = [], 0
    plain, deep = find_spans(text)
    for _, start, end in sorted(plain + deep, key=lambda x: x[1:]):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(df: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``df`` with every credential in ``text_column`` replaced by ``mask``; all else stays."""
    @F.pandas_udf(StringType())
    def clean(texts):
        return texts.map(lambda t: masked(t, mask), na_action="ignore")

    return df.withColumn(text_column, clean(F.col(text_column)))
