"""Format conversations for training with a chat template, and validate role order with a state machine."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swellframe.functions.sql import constant, let, literal, is_in
from swellframe.llm.corpus import TEXT
from swellframe.operators.aggregate import grouped
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Absorbing state, entered when a role appears out of order.
REJECTED = "rejected"

_ESCAPE = "\\"
_PART_CHARS = 2**20
_BLOCKS_PER_CHAIN = 4096
_ROWS_PER_BATCH = 128
_DIGEST_COLUMNS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# Replacements that convert Spark's form encoding to the plain percent-encoding used for roles.
_URL_ENCODING_REPLACEMENTS = {"+": "%20", "*": "%2A", "%7E": "~"}


@dataclass(frozen=True)
class Segment:
    """A template fragment rendered for every turn, with ``{role}`` and ``{text}`` placeholders.

    It is included in the loss for turns whose role is in ``loss_for``.
    """

    pattern: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn and the allowed order of roles.

    ``transitions`` maps a state and a role to the next state. A conversation begins in the first state, and is valid
    if it ends in an ``accepting`` one. ``control_strings`` are the special tokens that must be escaped in turn text.
    """

    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]

    def __post_init__(self) -> None:
        layout = self._layout()
        controls = self.control_strings
        if (
            not re.fullmatch(r"(?s).*\{role\}[^\w.~%-].*", layout)
            or layout.count("{text}") != 1
        ):
            raise ValueError("A turn needs {role}, followed by a separator, and {text}")
        if not layout.partition("{text}")[2].startswith(controls):
            raise ValueError(
                "A control string must follow {text}, or turns could not be read back"
            )
        suffixes = [
            control[start:] for control in controls for start in range(1, len(control))
        ]
        has_overlap = any(
            s.startswith(control) or control.startswith(s)
            for s in suffixes
            for control in controls
        )
        if has_overlap or any(
            len(control) < 2 or _ESCAPE in control for control in controls
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and must not overlap"
            )

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control string, including already escaped ones."""
        for control in self.control_strings:
            text = re.sub(
                rf"({re.escape(control[0])})(?=\\*{re.escape(control[1:])})",
                r"\1\\",
                text,
            )
        return text

    def unescape(self, text: str) -> str:
        """Reverse `escape`."""
        for control in self.control_strings:
            text = re.sub(
                rf"({re.escape(control[0])})\\(?=\\*{re.escape(control[1:])})",
                r"\1",
                text,
            )
        return text

    def run(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[list[dict], dict[str, str]]:
        """Return the rendered segments of ``(role, text)`` turns and the end state reached from each start state.

        This formats one prompt, without Spark, exactly as `format_chats` formats the training data.
        """
        segments, states = [], {state: state for state in self.transitions}
        for role, text in turns:
            states = {
                start: self.transitions.get(state, {}).get(role, REJECTED)
                for start, state in states.items()
            }
            for segment in self.segments:
                prefix, placeholder, suffix = segment.pattern.replace(
                    "{role}", quote(role, safe="")
                ).partition("{text}")
                rendered = (
                    prefix + self.escape(text) + suffix if placeholder else prefix
                )
                segments.append({"text": rendered, "loss": role in segment.loss_for})
        return segments, states

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into ``(role, text)`` turns."""
        regex = re.escape(self._layout()).replace(
            r"\{role\}", r"(?P<role>[\w.~%-]*)", 1
        )
        regex = regex.replace(r"\{role\}", "(?P=role)").replace(
            r"\{text\}", "(?P<text>.*?)"
        )
        return [
            (unquote(match["role"]), self.unescape(match["text"]))
            for match in re.finditer(regex, formatted, re.S)
        ]

    def _layout(self) -> str:
        return "".join(segment.pattern for segment in self.segments)


# The ChatML template. The loss covers only assistant text, and a conversation must end with an assistant turn.
CHATML = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", loss_for=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=("answered",),
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``segments`` of ``text`` and a ``loss`` flag.

    Each conversation is split into parts of bounded size, ordered by ``block`` and ``part``; most have just one. Blocks
    of turn numbers are formatted in parallel, so each part has a ``moves`` map from start state to end state, which
    `validate_chats` composes. Conversations whose roles are out of order are still formatted in full.

    A null text or role is treated as empty, and a very long text stays in one segment and ends its part. Null turn
    numbers sort last, with ties broken by role and then text. Duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    normalized = turns.selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}L) AS _turn",
        f"_turn DIV {turns_per_part} AS block",
        "make_valid_utf8(coalesce(string(role), '')) AS role",
        f"{TEXT} AS text",
    )
    window = "PARTITION BY conv_id, block ORDER BY _turn, role, text"
    offset = f"sum(length(text)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranked = normalized.selectExpr(
        "*",
        f"row_number() OVER ({window}) - 1 AS _n",
        f"coalesce({offset}, 0) AS _n_before",
    )
    keys = {
        "conv_id": "conv_id",
        "block": "block",
        "part": f"_n DIV {turns_per_part} + _n_before DIV {_PART_CHARS}",
    }
    turn_struct = f"struct(_n, role, {_segments_sql(template)} AS segments)"
    return grouped(
        ranked, keys, {"turns": f"sort_array(collect_list({turn_struct}))"}
    ).selectExpr(
        *keys,
        "bigint(size(turns)) AS n_turns",
        "flatten(turns.segments) AS segments",
        f"{_transitions_sql(template, 'turns.role')} AS moves",
    )


def validate_chats(parts: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return the ``end_state`` and a ``valid`` flag for each conversation in the output of `format_chats`.

    Transitions of adjacent blocks are composed first, so that no task collects all parts of a very long conversation.
    """
    partials = _compose_transitions(
        parts.selectExpr("*", f"block DIV {_BLOCKS_PER_CHAIN} AS stretch"),
        ["stretch"],
        "block, part",
    )
    start = literal(next(iter(template.transitions)))
    end_states = _compose_transitions(partials, [], "stretch").selectExpr(
        "conv_id", f"moves[{start}] AS end_state"
    )
    return end_states.selectExpr(
        "*", f"end_state IN ({', '.join(map(literal, template.accepting))}) AS valid"
    )


def digest_chats(parts: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Compute checksums of the output of `format_chats`, to verify that it keeps every turn and masks the right text.

    For each conversation, return ``n_turns`` and ``turns_sha256`` of the parsed turns (role, newline, text, newline),
    ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the loss, and ``formatted_chars``. Hashing is
    sequential, so the parts of a conversation stream through one task, with one part in memory at a time.
    """

    def digest_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id} | _digest(
                (row["segments"] for row in conv_rows), template
            )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return _map_rows(
        sorted_parts.select("conv_id", "segments"), digest_partition, _DIGEST_COLUMNS
    )


def _compose_transitions(
    parts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Compose the ``moves`` transition maps in order, grouped by conversation and ``keys``."""
    sorted_maps = f"sort_array(collect_list(struct({order_by}, map_entries(moves) AS moves))).moves"
    next_state = (
        f"coalesce(try_element_at(map_from_entries(next), state), {literal(REJECTED)})"
    )
    merge = (
        f"(so_far, next) -> transform_values(so_far, (first, state) -> {next_state})"
    )
    composed = let(
        f"aggregate(slice(steps, 2, size(steps)), map_from_entries(steps[0]), {merge})",
        steps=sorted_maps,
    )
    return grouped(parts, ["conv_id", *keys], {"moves": composed})


def _segments_sql(template: ChatTemplate) -> str:
    """Build SQL that renders the template's segments from a row's ``role`` and ``text``."""
    role_expr, text_expr = "url_encode(role)", "text"
    for form_encoded, percent_encoded in _URL_ENCODING_REPLACEMENTS.items():
        role_expr = (
            f"replace({role_expr}, {literal(form_encoded)}, {literal(percent_encoded)})"
        )
    for control in template.control_strings:
        first, *rest = (f"\\x{{{ord(character):x}}}" for character in control)
        pattern = rf"{first}(?=\\*{''.join(rest)})"
        text_expr = f"regexp_replace({text_expr}, {literal(pattern)}, {literal('$0' + 2 * _ESCAPE)})"

    def render_segment(segment: Segment) -> str:
        placeholders = {"{role}": role_expr, "{text}": text_expr}
        exprs = (
            placeholders.get(part) or literal(part)
            for part in re.split(r"(\{role\}|\{text\})", segment.pattern)
        )
        return f"struct(concat({', '.join(exprs)}) AS text, {is_in('role', segment.loss_for)} AS loss)"

    return f"array({', '.join(map(render_segment, template.segments))})"


def _transitions_sql(template: ChatTemplate, roles_expr: str) -> str:
    """Build SQL that maps each start state to the state reached after an array of roles."""
    transitions = {
        state: dict(next_states) for state, next_states in template.transitions.items()
    }
    table = constant(transitions, "map<string, map<string, string>>")
    merge = f"(state, said) -> coalesce(try_element_at(try_element_at({table}, state), said), {literal(REJECTED)})"
    return f"transform_values({table}, (first, onward) -> aggregate({roles_expr}, first, {merge}))"


def _digest(parts: Iterable[Sequence[dict]], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segments in parts:
        formatted = "".join(segment["text"] for segment in segments)
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in segments
            if segment["loss"]
        )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Stream each partition's rows in order through ``transform``, which yields ``conv_id`` and ``columns_ddl``."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = enumerate(
            transform(row for batch in batches for row in batch.to_pylist())
        )
        for _, batch_rows in groupby(
            rows, lambda indexed_row: indexed_row[0] // _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [row for _, row in batch_rows], arrow_schema
            )

    return df.mapInArrow(transform_batches, schema)
