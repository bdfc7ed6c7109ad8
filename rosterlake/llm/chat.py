"""Chat formatting: rebuild conversations from their event logs and render them for training.

An event has ``conv_id``, ``seq`` (its place in the conversation's log), the ``turn`` and
``message_id`` of the message that it concerns, ``kind``, ``role`` and ``text``. The id may be null
where a turn has one message. The kinds are:

``message``     begins a message with its text
``delta``       appends a streamed piece to it
``edit``        replaces its text
``regenerate``  begins it anew, and voids all that later turns had logged until then
``delete``      withdraws it

Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.general import let

# Events with the same ``seq`` take effect in this order.
EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")
_REGENERATE, _DELTA, _DELETE = (
    EVENT_KINDS.index(kind) + 1 for kind in ("regenerate", "delta", "delete")
)

TURNS_PER_PART = 1024
_PART_KEY = ("conv_id", "part")
_LAST_TURN = 1 << 60


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, ``divider``, text and ``closing``.

    Within roles and texts, backslashes are doubled, and the markers and ``reserved`` strings get a
    backslash after their first character. So no text can forge a turn, and each can be restored.
    """

    opening: str = "<|turn|>"
    divider: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        markers = self.controls[:3]
        if any(a[0] in b[1:] for a in markers for b in markers):
            raise ValueError(
                "The character that begins a marker must not recur within one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.divider, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        ahead = "|".join(map(_quote_regex, self.controls))
        return F.regexp_replace(text, rf"(?s)(?=\\|{ahead})(.)", r"$1\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a rendered conversation, each with its ``role`` and ``text`` restored."""

        def turn(piece: Column) -> Column:
            halves = F.split(
                F.substr(piece, F.lit(len(self.opening) + 1)),
                _quote_regex(self.divider),
            )
            role, text = (self.unescape(halves[i]) for i in range(2))
            return F.struct(role.alias("role"), text.alias("text"))

        pieces = F.filter(
            F.split(formatted, _quote_regex(self.closing)), lambda piece: piece != ""
        )
        return F.transform(pieces, turn)

    def learned_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All that lies under the loss mask, unescaped and joined."""
        pieces = F.transform(
            loss_spans,
            lambda span: self.unescape(formatted.substr(span.start + 1, span.length)),
        )
        return F.array_join(pieces, "")


def _filter_active_events(events: DataFrame) -> DataFrame:
    """The events that no regeneration of an earlier turn has voided, partitioned by part."""
    rewind = F.when(F.col("kind") == _REGENERATE, F.col("seq"))
    conversation = Window.partitionBy("conv_id")
    earlier_parts = conversation.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    long_ones = (
        events.groupBy(*_PART_KEY)
        .agg(F.max(rewind).alias("rewind"))
        .select(
            F.struct(*_PART_KEY).alias("place"),
            F.max("rewind").over(earlier_parts).alias("inherited"),
            F.count("*").over(conversation).alias("parts"),
        )
        .filter(F.col("parts") > 1)
    )
    earlier_turns = (
        Window.partitionBy("place")
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.withColumn("place", F.struct(*_PART_KEY))
        .join(long_ones, "place", "left")
        .withColumn("whole", F.col("parts").isNull())
        .withColumn(
            "rewound", F.greatest("inherited", F.max(rewind).over(earlier_turns))
        )
        .filter(F.col("rewound").isNull() | (F.col("seq") >= F.col("rewound")))
    )


def _final_text(log: Column) -> Column:
    """The text of the last event that set it anew, followed by the deltas since."""
    starts = F.transform(
        log, lambda event, i: F.when(event.kind != _DELTA, i).otherwise(0)
    )
    return F.array_join(F.slice(log.text, F.array_max(starts) + 1, F.size(log)), "")


def _reconstruct_messages(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Fold the log of each message into its final ``role`` and ``text``."""
    turn = F.coalesce("turn", F.lit(_LAST_TURN))
    known = events.select(
        "conv_id",
        F.floor(turn / turns_per_part).alias("part"),
        turn.alias("turn"),
        "message_id",
        "seq",
        F.array_position(
            F.lit(list(EVENT_KINDS)), F.coalesce("kind", F.lit("message"))
        ).alias("kind"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    ).filter(F.col("kind") > 0)
    log = F.col("log")
    last_change = F.try_element_at(F.array_remove(log.kind, _DELTA), F.lit(-1))
    last_role = F.try_element_at(F.array_compact(log.role), F.lit(-1))
    return (
        _filter_active_events(known)
        .groupBy("place", "turn", "message_id", "whole")
        .agg(
            F.sort_array(F.collect_set(F.struct("seq", "kind", "role", "text"))).alias(
                "log"
            )
        )
        .filter(~last_change.eqNullSafe(_DELETE))
        .select(
            "place",
            "whole",
            "turn",
            F.coalesce(last_role, F.lit("")).alias("role"),
            let(log, _final_text).alias("text"),
        )
    )


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    role, pieces = F.col("role"), F.col("pieces")
    head = F.concat(
        F.lit(template.opening), template.escape(role), F.lit(template.divider)
    )
    body = F.concat(template.escape(F.col("text")), F.lit(template.closing))
    in_order = Window.partitionBy("place").orderBy("turn", "head", "body")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("body").cast("long")
    span = F.struct(
        (F.sum(F.length("head") + length).over(so_far) - length).alias("start"),
        (length if template.learn_closing else length - len(template.closing)).alias(
            "length"
        ),
    )
    piece = F.struct("turn", F.concat("head", "body").alias("text"), "span")
    return (
        messages.withColumns({"head": head, "body": body})
        .withColumn("span", F.when(role.isin(*template.learned_roles), span))
        .groupBy("place", "whole")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "place.*",
            "whole",
            F.array_join(pieces.text, "").alias("formatted"),
            F.array_compact(pieces.span).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``conv_id``, ``part``, if that is the ``whole`` log, ``formatted`` and ``loss_spans``.

    A span has a ``start``, from 0, and a ``length``, both in code points. Each part holds a range
    of ``turns_per_part`` turn numbers, so that an endless conversation is spread over many tasks;
    its parts in order are its whole text. The texts are shuffled once.

    An event that was delivered twice counts once. Events that tie in ``seq`` are ordered by kind,
    role and text, and messages that tie in ``turn`` by role and text. A null text or role is empty,
    a null kind is ``message``, and other kinds than the known ones are ignored. A null ``seq`` is
    first and a null ``turn`` last; null is a ``conv_id`` like any other. A part with no message
    left gives no row.
    """
    return _render_messages(_reconstruct_messages(events, turns_per_part), template)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """The log of a table of finished messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Every row becomes a message of its own, a repeated row too. No result depends on their ids.
    """
    return turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(_LAST_TURN)).alias("seq"),
        "turn",
        F.monotonically_increasing_id().alias("message_id"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
