"""Turning chat records of many layouts into one training format.

Records are JSON objects that hold a conversation as a prompt with an answer, as an instruction, or as a list of
messages under various names.  The nested field paths of a record are hashed to a fingerprint, and the fingerprint
selects a declarative mapping from fields to turns, worked out once per layout and not once per record.

A formatted turn is ``<|start|>role<|message|>text<|end|>`` and a line feed.  Texts can't be taken for these marks:
wherever a text has ``<``, any number of backslashes and ``|``, it gets one backslash more.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from docshift.llm.text import column
from docshift.session import spread
from docshift.udf import ship_by_value

ship_by_value(__name__)

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>\n"
KNOWN_LAYOUTS = 100_000  # fingerprints remembered in a task; others are worked out anew


@dataclass(frozen=True)
class Mapping:
    """How the fields of a layout become turns; it fits records that have all the fields of ``needs``.

    ``turns`` lists roles with the dotted field of their text; missing and null fields give no turn, and fields
    joined by ``+`` are put together with a blank line between those that have text.  Or ``each`` names a list of
    messages, with their ``role`` and ``text`` fields, and ``names`` translates the roles.
    """

    name: str
    needs: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = "role"
    text: str = "content"
    names: tuple[tuple[str, str], ...] = ()


# The first that fits a layout is taken.
MAPPINGS = (
    Mapping("messages", ("messages",), each="messages"),
    Mapping("conversations", ("conversations",), each="conversations", role="from", text="value", names=(("human", "user"), ("gpt", "assistant"))),
    Mapping("instruction", ("instruction", "output"), (("system", "system"), ("user", "instruction+input"), ("assistant", "output"))),
    Mapping("prompt", ("prompt", "completion"), (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Mapping("prompt and response", ("prompt", "response"), (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Mapping("question", ("question", "answer"), (("system", "system"), ("user", "question"), ("assistant", "answer"))),
)


def field_paths(record: dict) -> set[str]:
    """The dotted paths of all fields in a parsed record; the elements of a list share the path ``name[]``."""
    found, waiting = set(), [("", record)]
    while waiting:
        path, value = waiting.pop()
        if path:
            found.add(path)
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def fingerprint(paths: set[str]) -> int:
    """A 64-bit hash of a set of field paths."""
    digest = hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(digest.digest(), "big", signed=True)


def choose_mapping(paths: set[str], mappings=MAPPINGS) -> Mapping | None:
    return next((m for m in mappings if paths.issuperset(m.needs)), None)


def _field(record, path: str):
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: dict, mapping: Mapping) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a record; values that are no texts are written as JSON, null ones are empty."""
    if mapping.each:
        messages = _field(record, mapping.each)
        names = dict(mapping.names)
        turns = [(_text(_field(m, mapping.role)), _text(_field(m, mapping.text))) for m in (messages if isinstance(messages, list) else [])]
        return [(names.get(role, role), text) for role, text in turns]
    turns = []
    for role, fields in mapping.turns:
        values = [value for f in fields.split("+") if (value := _field(record, f)) is not None]
        if values:
            turns.append((role, _text(values[0]) if len(values) == 1 else "\n\n".join(filter(None, map(_text, values)))))
    return turns


_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MESSAGE) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[dict]]:
    """The formatted conversation, and the spans of characters in it that the loss is taken over: the texts of one role."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MESSAGE}", escape(text)
        if role == trained:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`format_turns` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


FORMATTED = "fingerprint long, layout string, formatted string, loss_spans array<struct<start:long,end:long>>"


def _format(key: str, mappings: tuple[Mapping, ...], trained: str):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        known: dict[int, Mapping | None] = {}
        for batch in batches:
            out = []
            for text in column(batch, "record").to_pylist():
                try:
                    record = json.loads(text) if text else None
                except (ValueError, RecursionError):
                    record = None
                if not isinstance(record, dict):
                    out.append((None, None, None, None))
                    continue
                paths = field_paths(record)
                layout = fingerprint(paths)
                if layout not in known:
                    if len(known) >= KNOWN_LAYOUTS:
                        known.clear()
                    known[layout] = choose_mapping(paths, mappings)
                mapping = known[layout]
                out.append((layout, None, None, None) if mapping is None else (layout, mapping.name, *format_turns(canonical_turns(record, mapping), trained)))
            ids, names, texts, spans = zip(*out) if out else ((),) * 4
            columns = [column(batch, key), pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(spans, spans_type)]
            yield pa.RecordBatch.from_arrays(columns, [key, "fingerprint", "layout", "formatted", "loss_spans"])

    return run


def format_chats(records: DataFrame, key: str, mappings: tuple[Mapping, ...] = MAPPINGS, trained: str = "assistant") -> DataFrame:
    """Format every chat of ``records``: its ``key`` column and ``record``, a JSON object; other columns are ignored.

    Columns: ``key``; ``fingerprint`` of the layout; ``layout``, the name of the mapping used; ``formatted``; and
    ``loss_spans``, the characters of ``formatted`` to train on, which are the texts of the role ``trained``.  Records
    of a layout that no mapping fits have a fingerprint but no text, and records that are null or no JSON object have
    neither.  Repeated rows are formatted alike; an empty table gives an empty result.
    """
    rows = spread(records.select(key, "record"))
    return rows.mapInArrow(_format(key, mappings, trained), f"`{key}` {rows.schema[key].dataType.simpleString()}, {FORMATTED}")


def _read(key: str):
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches):
        for batch in batches:
            turns, trained = [], []
            for text, spans in zip(column(batch, "formatted").to_pylist(), column(batch, "loss_spans").to_pylist()):
                turns.append(None if text is None else [{"role": role, "text": body} for role, body in read_turns(text)])
                trained.append(None if text is None else [unescape(text[s["start"] : s["end"]]) for s in spans or []])
            columns = [column(batch, key), pa.array(turns, turns_type), pa.array(trained, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [key, "turns", "trained"])

    return run


def read_chats(chats: DataFrame, key: str) -> DataFrame:
    """Read the output of :func:`format_chats` back: ``key``, its ``turns``, and the texts ``trained`` on."""
    rows = chats.select(key, "formatted", "loss_spans")
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, turns array<struct<role:string,text:string>>, trained array<string>"
    return rows.mapInArrow(_read(key), schema)
