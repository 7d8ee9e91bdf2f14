"""Reconstruct conversations from event logs and render them for training.

An event log has the columns ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``.
``seq`` orders events within a conversation, and ``turn`` identifies the target message:

- ``message`` and ``edit`` set the message's text, and ``delta`` appends to it.
- ``regenerate`` also sets the text, and discards all prior events for later turns.
- ``delete`` removes the message until a later event sets it again.

Logs are partitioned by conversation. Long conversations are split into parts with a fixed number
of turns, which are replayed and rendered in separate tasks. Concatenating the parts in order
gives the full text.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    replace,
    sort_array,
    struct,
    when,
)

from tallygrove.llm.tables import column
from tallygrove.llm.texts import sanitise_text
from tallygrove.operators.frames import aggregate
from tallygrove.operators.joins import join_lookup, checkpoint_and_measure
from tallygrove.operators.ordering import with_row_number
from tallygrove.validation import require

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_PART_KEY = ["conv_id", "part"]
_PART_COLUMNS = [*_PART_KEY, "whole"]
_ESCAPED = re.compile(r"\\(.)")


def events_from_turns(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Convert a table of completed turns to an event log with one ``message`` event per row.

    Conversations with NULL or duplicate turn numbers are renumbered from 0. NULL turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns.
    """
    df = turns.select(
        column(id_column).alias("conv_id"),
        column(order_column).cast("long").alias("turn"),
        sanitise_text(role_column).alias("role"),
        sanitise_text(text_column).alias("text"),
    )
    invalid_turns = (
        df.groupBy("conv_id", "turn").count().filter("count > 1 OR turn IS NULL")
    )
    invalid_ids = checkpoint_and_measure(invalid_turns.select("conv_id").distinct())
    if invalid_ids.facts["rows"]:
        valid_df, invalid_df = (
            join_lookup(df, invalid_ids, ["conv_id"], how) for how in ("anti", "semi")
        )
        # Sort keys must be short, so sort on a text prefix and break remaining ties by hash.
        sort_keys = ["turn IS NULL", "turn", "role", "left(text, 64)", "xxhash64(text)"]
        df = valid_df.unionByName(
            with_row_number(invalid_df, sort_keys, ["conv_id"], "turn")
        )
    return df.selectExpr(
        "conv_id", "turn AS seq", "turn", "'message' AS kind", "role", "text"
    )


def replay_events(events: DataFrame, *, turns_per_part: int = 256) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``whole``, ``turn``, ``role`` and ``text``.
    ``whole`` is true when the conversation has only one part.

    Duplicate events are applied once, and unknown event kinds are ignored. NULL sequence numbers
    sort first, and ties are broken by kind and text. Each message keeps its latest non-null role;
    NULL roles and texts default to empty strings. A NULL ``conv_id`` or ``turn`` is treated as a
    regular key, and a NULL turn sorts first. Other columns are ignored, and empty input produces
    no rows.
    """
    require(turns_per_part >= 1, "a part needs at least one turn")
    event_log = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        expr(f"bigint(turn) DIV {turns_per_part}").alias("part"),
        col("turn").cast("long"),
        coalesce(col("seq").cast("long"), lit(-(2**63))).alias("seq"),
        "kind",
        make_valid_utf8("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    last_regen_seq = F.max(when(col("kind") == "regenerate", col("seq")))
    preceding = Window.unboundedPreceding, -1

    # Only the latest regenerate event in each part needs to be propagated to later parts.
    conv_window = Window.partitionBy("conv_id")
    parts = event_log.groupBy(*_PART_KEY).agg(last_regen_seq.alias("latest"))
    parts = parts.select(
        *_PART_KEY,
        F.max("latest")
        .over(conv_window.orderBy("part").rowsBetween(*preceding))
        .alias("inherited"),
        count("*").over(conv_window).alias("parts"),
    )
    event_log = join_lookup(event_log, parts.filter("parts > 1"), _PART_KEY, "left")
    event_log = event_log.withColumn("whole", col("parts").isNull())

    prior_turns_window = (
        Window.partitionBy(*_PART_COLUMNS).orderBy("turn").rangeBetween(*preceding)
    )
    cutoff_seq = greatest("inherited", last_regen_seq.over(prior_turns_window))
    deduped_df = (
        event_log.repartition(*_PART_COLUMNS)
        .distinct()
        .withColumn("rewound", cutoff_seq)
    )
    histories = aggregate(
        deduped_df.filter("rewound IS NULL OR seq >= rewound"),
        [*_PART_COLUMNS, "turn"],
        "sort_array(collect_list(struct(seq, kind = 'delta' AS adds, kind, text, role))) AS events",
    )
    last_reset = (
        "array_max(transform(events, (event, place) -> if(event.adds, 0, place)))"
    )
    current_df = histories.selectExpr(
        "*", f"slice(events, {last_reset} + 1, size(events)) AS current"
    )
    return current_df.filter("current[0].kind <> 'delete'").selectExpr(
        *_PART_COLUMNS,
        "turn",
        "coalesce(try_element_at(array_compact(events.role), -1), '') AS role",
        "array_join(current.text, '') AS text",
    )


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as ``<|start|>role\ntext<|end|>\n``.

    In roles and texts, backslashes are doubled and ``<|`` is escaped as ``<\|``. Newlines in roles
    are escaped as ``\n``. This prevents content from injecting a turn or any other control token,
    and lets ``parse`` restore the original exactly.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned_roles: Collection[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self.start, self.end
        require(
            all(re.fullmatch(r"<\|\w+\|>", marker) for marker in markers),
            "write markers as <|x|>",
        )

    @staticmethod
    def _escape(text: Column) -> Column:
        escaped = replace(text, lit("\\"), lit("\\\\"))
        return replace(escaped, lit("<|"), lit("<\\|"))

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)

    def render(self, messages: DataFrame) -> DataFrame:
        """Render the output of ``replay_events`` without an additional shuffle.

        Returns one row per conversation part with ``n_turns``, the ``formatted`` text and
        ``loss_spans``. Each span holds the zero-based ``start`` and ``stop`` code point offsets
        of the text of a turn whose role is in ``learned_roles``.
        """
        role = replace(self._escape(col("role")), lit("\n"), lit("\\n"))
        text = self._escape(col("text"))
        suffix = f"{self.end}\n"
        turns = messages.withColumns(
            {
                "written": concat(lit(self.start), role, lit("\n"), text, lit(suffix)),
                "length": length(text),
            }
        )
        end_offset = F.sum(length("written")).over(
            Window.partitionBy(*_PART_COLUMNS).orderBy("turn")
        )
        turns_with_offsets = turns.withColumn("stop", end_offset - len(suffix))
        span = struct((col("stop") - col("length")).alias("start"), "stop")
        loss_span = when(col("role").isin(list(self.learned_roles)), span)
        sorted_turns = sort_array(collect_list(struct("turn", "written")))
        return turns_with_offsets.groupBy(*_PART_COLUMNS).agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["written"], "").alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn in a rendered part."""
        for turn in formatted.split(f"{self.end}\n")[:-1]:
            role, _, text = turn.removeprefix(self.start).partition("\n")
            yield self.unescape(role), self.unescape(text)
