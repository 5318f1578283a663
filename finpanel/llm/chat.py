"""Chats in many layouts, formatted with one template.

Data sets of chats come as JSON records with different fields: a prompt and its completion, an instruction with
an input, lists of messages under various names. The nested field paths of a record are its
fingerprint. It selects a layout, which says declaratively where the turns stand; the choice is made once for
each fingerprint, not for each record. The turns are then written with a template that can be read back exactly:
control strings inside a text are broken by a backslash, which reading takes out again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.batches import small_batches

TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
TURNS = "array<struct<role: string, text: string>>"
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
Turn = tuple[str, str]
# Fingerprints whose layout a task remembers, and chats it holds at once.
KNOWN = 10_000
CHATS = 200


@dataclass(frozen=True)
class Messages:
    """Turns in a list: the path of the list and the names of its elements' fields. ``roles`` translates role names."""

    path: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def needs(self) -> set[str]:
        return {f"{self.path}[].{self.text}", f"{self.path}[].{self.role}"}

    def turns(self, record: object) -> list[Turn]:
        out = []
        for m in value_at(record, self.path) or []:
            if isinstance(m, dict):
                role = as_text(m.get(self.role))
                out.append((self.roles.get(role, role), as_text(m.get(self.text))))
        return out


@dataclass(frozen=True)
class Fields:
    """One turn per entry: a role and the paths whose texts make it up, parted by an empty line.

    Paths that end in ``?`` may be missing; a turn of which nothing is there is left out.
    """

    entries: tuple[tuple[str, tuple[str, ...]], ...]

    def needs(self) -> set[str]:
        return {p for _, paths in self.entries for p in paths if not p.endswith("?")}

    def turns(self, record: object) -> list[Turn]:
        out = []
        for role, paths in self.entries:
            found = [as_text(value_at(record, p.rstrip("?"))) for p in paths if not p.endswith("?") or value_at(record, p[:-1])]
            if found:
                out.append((role, "\n\n".join(found)))
        return out


# In order of preference, for records that several layouts fit.
LAYOUTS: dict[str, Messages | Fields] = {
    "messages": Messages("messages", "role", "content"),
    "conversations": Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "dialogue turns": Messages("dialogue.turns", "speaker", "utterance"),
    "instruction": Fields((("system", ("system?",)), ("user", ("instruction", "input?")), ("assistant", ("output",)))),
    "prompt": Fields((("system", ("system?",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    "prompt and response": Fields((("system", ("system?",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "question": Fields((("system", ("system?",)), ("user", ("question",)), ("assistant", ("answer",)))),
}


@dataclass(frozen=True)
class Template:
    """The strings around a turn. ``reserved`` are more strings that a tokenizer takes for control tokens.

    Control strings have two characters at least and no backslash, and none may begin as another one ends.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        strings = self.strings()
        for a in strings:
            if len(a) < 2 or "\\" in a:
                raise ValueError(f"not usable as a control string: {a!r}")
            for b in strings:
                if any(b.startswith(a[k:]) for k in range(1, len(a))) or (a != b and a in b):
                    raise ValueError(f"control strings overlap: {a!r} and {b!r}")

    def strings(self) -> list[str]:
        return list(dict.fromkeys((self.turn, self.text, self.end, *self.reserved)))

    def pattern(self, broken: bool) -> re.Pattern:
        """The first character of each control string; if ``broken``, with the backslash to take out."""
        rests: dict[str, list[str]] = {}
        for s in self.strings():
            rests.setdefault(s[0], []).append(re.escape(s[1:]))
        return re.compile("|".join(re.escape(first) + (r"\\" if broken else "") + rf"(?=\\*(?:{'|'.join(rest)}))"
                                   for first, rest in rests.items()))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield from (b.slice(k, CHATS) for k in range(0, b.num_rows, CHATS))


def value_at(record: object, path: str) -> object:
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def as_text(value: object) -> str:
    """Strings as they are, nothing for null, other values as JSON. Half a surrogate pair becomes U+FFFD."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    try:
        text.encode()
    except UnicodeEncodeError:
        text = text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return text


def field_paths(record: object) -> set[str]:
    """The nested field paths of a JSON value, such as ``messages[].role``."""
    found, todo = set(), [("", record)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            own = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
            found.update(p for p, _ in own)
            todo += own
        elif isinstance(value, list):
            todo += [(path + "[]", v) for v in value]
    return found


def fingerprint(paths: set[str]) -> str:
    return xxhash.xxh3_64_hexdigest("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"))


def parsed(record: str | None) -> object:
    try:
        return json.loads(record) if record is not None else None
    except (ValueError, RecursionError):
        return None


def to_turns(df: DataFrame, id_column: str = "id", record_column: str = "record",
             layouts: dict[str, Messages | Fields] | None = None) -> DataFrame:
    """The turns of JSON records, whatever their layout.

    Returns ``id_column``, ``fingerprint`` of the record's field paths, ``layout`` (the first of ``layouts``
    whose paths are all there) and ``turns`` (role and text), one row for each input row. Further fields of a
    record are ignored. Where no layout fits, or the record is NULL or no JSON, ``layout`` and ``turns`` are NULL;
    grouping by ``fingerprint`` then shows which layouts are still to be described.
    """
    layouts = LAYOUTS if layouts is None else layouts
    rows = df.select(F.col(id_column).alias("id"), F.col(record_column).alias("record"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: dict[str, str | None] = {}
        for b in small_batches(batches, "record"):
            out = []
            for record in map(parsed, b["record"].to_pylist()):
                paths = field_paths(record)
                mark = fingerprint(paths)
                if mark not in chosen:
                    if len(chosen) >= KNOWN:
                        chosen.clear()
                    chosen[mark] = next((name for name, x in layouts.items() if x.needs() <= paths), None)
                name = chosen[mark]
                turns = layouts[name].turns(record) if name else None
                out.append((mark, name, turns and [{"role": r, "text": t} for r, t in turns]))
            marks, names, turns = zip(*out)
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(marks), pa.array(names, pa.string()), pa.array(turns, pa.list_(TURN))],
                                             names=["id", "fingerprint", "layout", "turns"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(convert, f"id {kind}, fingerprint string, layout string, turns {TURNS}")
            .withColumnRenamed("id", id_column))


def format_turns(df: DataFrame, template: Template = Template(), id_column: str = "id", turns_column: str = "turns") -> DataFrame:
    """Each chat as one text, and the parts of it that a model is trained on.

    Returns ``id_column``, ``formatted`` and ``loss_spans``: start and end, in code points, of every text
    of the trained role, marks not included. Roles and texts that are NULL count as empty. Chats that
    are NULL stay NULL.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(turns_column).alias("turns"))
    find = template.pattern(broken=False)

    def escaped(text: str | None) -> str:
        return find.sub(lambda m: m[0] + "\\", text or "")

    def write(turns: list[dict] | None) -> tuple[str | None, list | None]:
        if turns is None:
            return None, None
        parts, spans, at = [], [], 0
        for t in turns:
            head, text = template.turn + escaped(t["role"]) + template.text, escaped(t["text"])
            if t["role"] == template.trained_role:
                spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts += [head, text, template.end]
            at += len(head) + len(text) + len(template.end)
        return "".join(parts), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts, spans = zip(*map(write, b["turns"].to_pylist()))
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(texts, pa.string()), pa.array(spans, pa.list_(SPAN))],
                                             names=["id", "formatted", "loss_spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_column))


def read_turns(df: DataFrame, template: Template = Template(), id_column: str = "id") -> DataFrame:
    """What ``format_turns`` wrote, read back from ``formatted`` and ``loss_spans`` alone.

    Returns ``id_column``, ``turns``, ``loss_texts`` (the text under each span) and ``chars``, the length of
    the formatted text. NULL stays NULL.
    """
    rows = df.select(F.col(id_column).alias("id"), "formatted", "loss_spans")
    find = template.pattern(broken=True)

    def plain(text: str) -> str:
        return find.sub(lambda m: m[0][0], text)

    def read(text: str | None) -> list[dict] | None:
        if text is None:
            return None
        turns = (t.removeprefix(template.turn).partition(template.text) for t in text.split(template.end)[:-1])
        return [{"role": plain(role), "text": plain(body)} for role, _, body in turns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = b["formatted"].to_pylist()
            under = [spans and [plain(text[s["start"]:s["end"]]) for s in spans] for text, spans in zip(texts, b["loss_spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(map(read, texts), pa.list_(TURN)), pa.array(under, pa.list_(pa.string())),
                                              pa.array([None if text is None else len(text) for text in texts], pa.int64())],
                                             names=["id", "turns", "loss_texts", "chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, turns {TURNS}, loss_texts array<string>, chars long").withColumnRenamed("id", id_column))
