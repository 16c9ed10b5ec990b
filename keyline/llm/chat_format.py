"""Conversations as training text, with the spans a model should learn from.

A template is any function from turns to text; nothing is assumed about how it marks them. It renders ever longer
prefixes of a conversation, and what each turn adds to the output before it is that turn's span. Where an assistant's
words stand inside its span is found by rendering one-letter replies in their place. A template that changes what it
wrote for earlier turns is noticed, as such a conversation has no fixed spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import StepTables

Turns = Sequence[tuple[str, str]]  # role and text of each turn
Template = Callable[[Turns], str]

#: Turns rendered together. A longer conversation comes in several parts.
PART_TURNS = 64
#: Turns before a part that are rendered with it, so that the template sees what came before.
CONTEXT_TURNS = 2

SPAN = pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text_start", pa.int32()), ("text_end", pa.int32()), ("learn", pa.bool_())])
PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("spans", pa.list_(SPAN)), ("in_parts", pa.bool_())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


class MarkedTurns:
    """A template that marks roles, texts and ends of turns, and can be read back.

    Strings that are marks, here or in other common formats, may occur in what people write. They get a backslash after
    their first character, and one more if they have some already; taking one away restores the text.
    """

    ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"
    CONTROLS = ("<|role|>", "<|text|>", "<|end|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __init__(self) -> None:
        # No mark has "<" or "[" after its first character, so no two of them overlap in a text.
        tails = "|".join(re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in self.CONTROLS)
        self._plain = re.compile(tails)
        self._escaped = re.compile("|".join("(?<=" + re.escape(c[0]) + r")\\(?=\\*" + re.escape(c[1:]) + ")" for c in self.CONTROLS))
        self._turn = re.compile(re.escape(self.ROLE) + "(.*?)" + re.escape(self.TEXT) + "(.*?)" + re.escape(self.END), re.DOTALL)

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)

    def __call__(self, turns: Turns) -> str:
        return "".join(f"{self.ROLE}{self.escape(role)}{self.TEXT}{self.escape(text)}{self.END}" for role, text in turns)

    def read(self, formatted: str) -> list[tuple[str, str]]:
        return [(self.unescape(role), self.unescape(text)) for role, text in self._turn.findall(formatted)]


def locate(template: Template, turns: Turns, context: int, learn: Iterable[str]) -> tuple[str, list[dict]] | None:
    """The text that `turns[context:]` add to the first ones, and their spans in it; None if the template rewrites history."""
    before = template(turns[:context]) if context else ""
    first, spans = len(before), []
    for i in range(context, len(turns)):
        role, after = turns[i][0], template(turns[: i + 1])
        if not after.startswith(before):
            return None
        span = {"role": role, "start": len(before) - first, "end": len(after) - first, "text_start": None, "text_end": None, "learn": role in learn}
        if span["learn"]:
            one, other = (template([*turns[:i], (role, letter)]) for letter in "xy")
            at = next((j for j in range(len(before), min(len(one), len(other))) if one[j] != other[j]), None)
            if at is None or not (after.startswith(one[:at]) and after.endswith(one[at + 1 :]) and len(after) >= len(one) - 1):
                return None
            span["text_start"], span["text_end"] = at - first, len(after) - (len(one) - at - 1) - first
        spans.append(span)
        before = after
    return before[first:], spans


def needs_more(template: Template, turns: Turns, formatted: str, spans: list[dict]) -> bool:
    """Whether the last turn looks different when the template sees only the CONTEXT_TURNS before it."""
    near = turns[-CONTEXT_TURNS - 1 :]
    return template(near)[len(template(near[:-1])) :] != formatted[spans[-1]["start"] :]


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 200) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def columns(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The rows of all batches, some at a time as Python values."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from zip(*(batch.column(n).slice(at, 500).to_pylist() for n in names), strict=True)


def format_conversations(turns: DataFrame, template: Template, learn: Sequence[str] = ("assistant",)) -> DataFrame:
    """Renders `turns(conv_id, turn, role, text)` and marks the words of the roles in `learn`.

    Returns per conversation: conv_id, part, formatted, spans (of each turn, in characters of `formatted`; text_start and
    text_end enclose what a model should learn, null for other roles) and in_parts. A conversation with turn numbers
    outside 0 to PART_TURNS - 1 comes in parts, spread over tasks (in_parts is true); so does one with more rows than
    that under fewer numbers, within a task. Ascending parts follow one another.

    `formatted` and `spans` are null where the template rewrites earlier turns, or where what it writes for a turn of a
    later part depends on more than the CONTEXT_TURNS before it. Null roles and texts are empty. Turns without a number
    come first; rows that repeat a number stay, ordered by role and text. Other columns are ignored.
    """
    steps = StepTables(turns.sparkSession, "conversations")
    piece = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).cast("long")
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), piece.alias("piece"))
    split = steps.write(turns.where("piece != 0").select("conv_id").distinct().withColumn("in_parts", F.lit(True)), "split")
    turns = turns.join(split, "conv_id", "left").withColumn("in_parts", F.coalesce("in_parts", F.lit(False)))
    # The last turns of a piece also go to the next one, as its context.
    leads = F.col("in_parts") & (F.pmod("turn", F.lit(PART_TURNS)) >= PART_TURNS - CONTEXT_TURNS)
    pieces = F.explode(F.when(leads, F.array("piece", F.col("piece") + 1)).otherwise(F.array("piece")))
    dealt = turns.select("*", pieces.alias("goes_to")).withColumn("own", F.col("goes_to") == F.col("piece"))
    ordered = dealt.repartition("conv_id", "goes_to").sortWithinPartitions("conv_id", "goes_to", "own", "turn", "role", "text")

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        key, in_parts, held, context, number = None, False, [], 0, 0

        def part() -> tuple:
            found = locate(template, held, context, learn)
            if found and context and needs_more(template, held, *found):
                found = None
            return (key[0], (key[1] << 20) + number, *(found or (None, None)), in_parts)

        for conv_id, piece, own, role, text, spread in columns(batches, "conv_id", "goes_to", "own", "role", "text", "in_parts"):
            if key != (conv_id, piece):
                if len(held) > context:
                    yield part()
                key, in_parts, held, context, number = (conv_id, piece), spread, [], 0, 0
            elif len(held) - context == PART_TURNS:
                yield part()
                held, context, number = held[-CONTEXT_TURNS:], CONTEXT_TURNS, number + 1
            if not own:  # these come before the part's own turns
                held, context = [*held, (role, text)][-CONTEXT_TURNS:], min(context + 1, CONTEXT_TURNS)
            else:
                held.append((role, text))
        if len(held) > context:
            yield part()

    schema = "conv_id long, part long, formatted string, spans array<struct<role:string,start:int,end:int,text_start:int,text_end:int,learn:boolean>>, in_parts boolean"
    return ordered.select("conv_id", "goes_to", "own", "role", "text", "in_parts").mapInArrow(lambda batches: in_batches(parts(batches), PARTS), schema)


def read_back(formatted: DataFrame, template: MarkedTurns) -> DataFrame:
    """What a training job finds in formatted conversations: their turns, and the words it learns from, as digests.

    Turns are read from `formatted` alone, the words to learn from its marked spans. Both digests run over a conversation
    in order: the parts of one that was spread over tasks come together again, in a stream that holds one at a time.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        now = None
        for conv_id, text, spans in columns(batches, "conv_id", "formatted", "spans"):
            if now is None or conv_id != now:
                if now is not None:
                    yield now, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                now, n_turns, loss_chars, chars, turns, loss = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, said in template.read(text or ""):
                n_turns += 1
                turns.update(f"{role}\n{said}\n".encode())
            for span in spans or ():
                if span["learn"]:
                    said = template.unescape(text[span["text_start"] : span["text_end"]])
                    loss_chars += len(said)
                    loss.update(said.encode())
            chars += len(text or "")
        if now is not None:
            yield now, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    whole, split = formatted.where("not in_parts"), formatted.where("in_parts").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.unionByName(split).select("conv_id", "formatted", "spans").mapInArrow(lambda batches: in_batches(digests(batches), DIGESTS), schema)


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations, then reads them back as a training job would."""
    template = MarkedTurns()
    return read_back(format_conversations(conversations, template), template)
