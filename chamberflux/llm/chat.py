"""Chat formatting: conversations as text segments with a loss flag each, from a declarative template."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings start with "<|". Inside texts, a backslash goes between these two characters, also where
# some already stand there; removing one restores the text, and all other texts stay as they are.
_ESCAPE = (r"<(\\*)\|", r"<$1\\|")
_UNESCAPE = (r"<(\\*)\\\|", r"<$1|")


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are learned from, and which role may follow which."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    #: From a state to the next; the state is the last role, "start" at first. "end" lists where a conversation may stop.
    turns: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    ends: tuple[str, ...] = ("user", "assistant")


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` gives the original back."""
    return F.regexp_replace(text, *_ESCAPE)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *_UNESCAPE)


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, segments, valid_order`` per conversation of ``turns(conv_id, turn, role, text)``.

    Rows are taken by turn; rows of the same turn follow by role and text, and
    repeated rows are all kept. A null role or text is empty. segments are structs
    of text and loss; joined they are the formatted conversation. valid_order says
    whether the template's state machine accepts the order of roles; nothing is
    left out for it, so callers decide.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def written(x: Column) -> Column:
        head = F.concat(F.lit(template.before_role), _escape_role(x["role"]), F.lit(template.after_role))
        parts = ((head, F.lit(False)), (escape(x["text"]), x["role"].isin(*template.learned_roles)), (F.lit(template.after_text), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    allowed = F.array(*(F.lit(f"{state}\n{role}") for state, roles in template.turns.items() for role in roles))
    state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda at, x: F.when(F.array_contains(allowed, F.concat(at, F.lit("\n"), x["role"])), x["role"]).otherwise(F.lit("invalid")),
    )
    return talks.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"), state.isin(*template.ends).alias("valid_order"))


def read_formatted(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """All columns of ``format_conversations`` and what its text says: ``formatted_text, turns, learned_text``.

    turns are structs of role and text as they were; learned_text is all text with a loss flag.
    """
    text = F.array_join(F.transform("segments", lambda x: x["text"]), "")
    pieces = F.split("formatted_text", rf"\Q{template.after_text}\E", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def parsed(piece: Column) -> Column:
        border = F.locate(template.after_role, piece)
        start = len(template.before_role) + 1
        role = F.substring(piece, F.lit(start), border - start)
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substring(piece, border + len(template.after_role), F.length(piece))).alias("text"))

    learned = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"]))
    return (
        formatted.withColumn("formatted_text", text)
        .withColumn("turns", F.transform(pieces, parsed))
        .withColumn("learned_text", F.array_join(learned, ""))
    )


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned text as read back from its formatted form."""
    read = read_formatted(format_conversations(turns))
    spoken = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted_text").cast("long").alias("formatted_chars"),
        "valid_order",
    )
