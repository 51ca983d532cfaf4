"""Render conversations as training text that is guaranteed to parse back to the same turns.

The grammar is::

    conversation = turn*
    turn         = START role "\\n" text END "\\n"

where neither role nor text contains a control token, and a role contains no newline. Conflicting
characters are escaped as numeric character references such as ``&#60;``. Each turn is rendered,
parsed and compared with its source at increasing escape levels until it round-trips, so turns
without conflicts stay verbatim. Everything runs as Spark SQL expressions.
"""

import re
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    greatest,
    instr,
    least,
    left,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from moodmix.operators.joins import materialize_for_joins
from moodmix.operators.ordered import with_running_measures, total

_VERBATIM, _CONTROLS, _CONTROLS_AND_REFERENCES = range(3)
_NO_SPANS = "named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, stop: int>>))"


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that delimit a turn, plus ``reserved`` tokens that must not appear in text."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        tail_chars = set("".join(control[1:] for control in self.controls))
        has_prefix = any(a.startswith(b) for a, b in permutations(self.controls, 2))
        if (
            has_prefix
            or first_chars & (tail_chars | set("&#;0123456789\n"))
            or tail_chars & set("&\n")
        ):
            raise ValueError(
                "Control strings must not overlap each other or numeric references"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens."""
        return self.start, self.end, *self.reserved

    def render(self, turns: Column) -> Column:
        """Render an array of already escaped (``role``, ``text``) structs as one string."""
        rendered = transform(
            turns, lambda turn: concat(self._head(turn), turn["text"], lit(self._foot))
        )
        return array_join(rendered, "")

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into unescaped turns. Anything malformed becomes null."""
        chunks = split(rendered, re.escape(self.start))
        bodies = transform(
            F.filter(chunks, lambda _, index: index > 0), self._without_foot
        )
        return when(
            rendered.startswith(self.start), transform(bodies, self._parse_body)
        )

    def make_safe(self, turn: Column) -> Column:
        """Escape a turn at the lowest level that round-trips through rendering and parsing."""
        candidates = [
            self._escape_turn(turn, level) for level in (_VERBATIM, _CONTROLS)
        ]
        validated = [
            when(self.parse(self.render(array(candidate))) == array(turn), candidate)
            for candidate in candidates
        ]
        return coalesce(*validated, self._escape_turn(turn, _CONTROLS_AND_REFERENCES))

    def unescape(self, text: Column) -> Column:
        """Decode the character references produced by escaping, with the ampersand decoded last."""
        for character in [
            *sorted({control[0] for control in self.controls}),
            "\n",
            "&",
        ]:
            text = _replace(text, _char_reference(character), character)
        return text

    def spans_of(self, turns: Column, role: str) -> Column:
        """Return ``start``/``stop`` code point offsets of a role's texts in ``render`` output."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + length(self._head(turn))
            stop = start + length(turn["text"])
            span = struct(start.alias("start"), stop.alias("stop"))
            appended = array_append(acc["spans"], span)
            spans = when(turn["role"] == role, appended).otherwise(acc["spans"])
            return struct((stop + len(self._foot)).alias("at"), spans.alias("spans"))

        return aggregate(turns, expr(_NO_SPANS), accumulate_spans)["spans"]

    def texts_under(self, rendered: Column, spans: Column) -> Column:
        """Extract and unescape the text of each span. No span may start at offset 0."""

        def extract_span(utf32: Column, span: Column) -> Column:
            # Include the preceding character so the first one is never read as a byte order mark.
            raw = substring(
                utf32, 4 * span["start"] - 3, 4 * (span["stop"] - span["start"] + 1)
            )
            return self.unescape(substr(decode(raw, "UTF-32"), lit(2)))

        # Encode once as fixed-width UTF-32; UTF-8 would need a scan from the start for each span.
        encoded = array(encode(rendered, "UTF-32"))
        return transform(
            encoded, lambda utf32: transform(spans, partial(extract_span, utf32))
        )[0]

    @property
    def _foot(self) -> str:
        return self.end + "\n"

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.start), turn["role"], lit("\n"))

    def _without_foot(self, chunk: Column) -> Column:
        return when(
            chunk.endswith(self._foot), left(chunk, length(chunk) - len(self._foot))
        )

    def _parse_body(self, body: Column) -> Column:
        is_valid = reduce(
            lambda acc, control: acc & ~body.contains(control),
            self.controls,
            body.contains("\n"),
        )
        role = substring_index(body, "\n", 1)
        text = substr(body, instr(body, "\n") + 1)
        return when(is_valid, _turn_struct(self.unescape(role), self.unescape(text)))

    def _escape_turn(self, turn: Column, level: int) -> Column:
        conflicts = [[], [*self.controls], ["&#", *self.controls]][level]
        role_conflicts = [*conflicts, "\n"] if conflicts else []
        return _turn_struct(
            _escape(turn["role"], role_conflicts), _escape(turn["text"], conflicts)
        )


CHATML = ChatTemplate()


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    trained_role: str = "assistant",
    part_turns: int = 2000,
    part_bytes: int = 1 << 22,
) -> DataFrame:
    """Render each conversation from its rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, the rendered ``text``, the ``loss_spans`` of the
    trained role's texts, and whether the full text passed the ``round_trip`` check. To bound the
    group size per task, a part has at most ``part_turns`` rows, regardless of turn numbering, and
    exceeds ``part_bytes`` by at most one row. Long texts are never split. Concatenating a
    conversation's parts in order gives its full text.

    A null role or text is treated as empty, null turns sort last, and rows with a null id form one
    conversation. Rows sharing a turn number, including duplicates, are all kept and ordered by
    role, then text. Other columns are ignored, and empty input gives an empty result.
    """
    entries = conversations.selectExpr(
        "conv_id",
        """struct(turn IS NULL AS is_last, turn, coalesce(role, '') AS role,
            coalesce(text, '') AS text) AS entry""",
    )
    ordered = sort_array(collect_list("entry"))
    return (
        _with_parts(entries, part_turns, part_bytes)
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            transform(
                ordered, lambda row: _turn_struct(row["role"], row["text"])
            ).alias("turns")
        )
        .withColumn("escaped", transform("turns", template.make_safe))
        .withColumn("text", template.render(col("escaped")))
        .withColumn("loss_spans", template.spans_of(col("escaped"), trained_role))
        .withColumn("round_trip", template.parse(col("text")).eqNullSafe(col("turns")))
        .drop("turns", "escaped")
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute audit digests of ``format_chats`` output using only its rendered texts and spans.

    Returns one row per conversation: ``n_turns``, ``turns_sha256`` over the newline-terminated
    roles and texts, ``loss_chars`` and ``loss_sha256`` over all text in the loss spans, and
    ``formatted_chars``. SHA-256 digests cannot be merged, so a conversation's parts are
    concatenated first and must fit in a single string of under 2 GB.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = chats.withColumn("turns", template.parse(col("text"))).select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").alias("n_turns"),
        length("text").alias("formatted_chars"),
        array_join(lines, "").alias("transcript"),
        array_join(template.texts_under(col("text"), col("loss_spans")), "").alias(
            "loss"
        ),
    )
    merged = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            expr("listagg(transcript) WITHIN GROUP (ORDER BY part) AS transcript"),
            expr("listagg(loss) WITHIN GROUP (ORDER BY part) AS loss"),
        )
    )
    return merged.unionByName(
        parts.filter("n_parts = 1").drop("part", "n_parts")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def _with_parts(df: DataFrame, part_turns: int, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns. Only multi-part conversations need to be sorted."""
    # Weight each row by the larger of its share of the row limit and its share of the byte limit.
    capacity = part_turns * part_bytes
    n_bytes = expr("bigint(octet_length(entry.role)) + octet_length(entry.text)")
    weight = least(greatest(n_bytes * part_turns, lit(part_bytes)), lit(capacity))
    # Wrap the id in a struct to get a null-safe join key.
    df = df.withColumn("chat", struct("conv_id"))
    sizes = df.groupBy("conv_id").agg(ceil(F.sum(weight) / capacity).alias("n_parts"))
    long_chats = materialize_for_joins(
        sizes.filter("n_parts > 1").selectExpr("struct(conv_id) chat", "n_parts")
    )
    single_part = df.join(long_chats, "chat", "left_anti").selectExpr(
        "*", "1L AS n_parts", "1L AS part"
    )
    cumulative = with_running_measures(
        df.join(long_chats, "chat"), ["chat"], ["entry"], so_far=total(weight)
    )
    multi_part = cumulative.withColumn("part", ceil(col("so_far") / capacity)).drop(
        "so_far"
    )
    return single_part.unionByName(multi_part)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _escape(text: Column, conflicts: list[str]) -> Column:
    for conflict in conflicts:
        text = _replace(text, conflict, _char_reference(conflict[0]) + conflict[1:])
    return text
