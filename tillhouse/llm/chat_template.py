"""Format conversations as training text with a loss mask, and parse them back into turns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tillhouse.llm.reply_trees import select_top_branches


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, the role, ``separator``, the text and ``end``.

    To prevent turn injection, these special tokens and those in ``reserved`` are escaped in roles
    and text by inserting a backslash after their first character. Tokens that already look escaped
    get an extra backslash, which keeps escaping reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        for token in self._controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(f"{token!r} could not be escaped without ambiguity")

    def escape(self, text: Column) -> Column:
        """Escape the special tokens in ``text``."""
        return regexp_replace(text, self._opener(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, self._opener(r"\\++") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            body = substring(turn, len(self.start) + 1, length(turn))
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss mask span."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                substring(formatted, span["start"] + 1, span["length"])
            )

        return transform(spans, extract_span)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _opener(self, backslash_pattern: str) -> str:
        """Return a regex that captures the first character of a special token."""
        alternatives = []
        for first_char in sorted({token[0] for token in self._controls}):
            suffixes = "|".join(
                rf"\Q{t[1:]}\E" for t in self._controls if t[0] == first_char
            )
            alternatives.append(
                rf"\Q{first_char}\E(?={backslash_pattern}(?:{suffixes}))"
            )
        return f"({'|'.join(alternatives)})"


def format_reply_trees(
    messages_df: DataFrame,
    branches_per_tree: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format each branch returned by ``select_top_branches`` as one conversation.

    Returns ``tree_id``, ``branch_rank``, ``branch_score``, ``formatted`` and ``loss_spans``: the
    zero-based ``start`` and the ``length``, in code points, of each message from the trained role.
    A null role or text is treated as an empty string, and messages are never truncated.
    """
    keys = ["tree_id", "branch_rank", "branch_score"]
    return _format_conversations(
        select_top_branches(messages_df, branches_per_tree), keys, template
    )


def _format_conversations(
    turns_df: DataFrame, keys: Sequence[str], template: ChatTemplate
) -> DataFrame:
    role, text = (template.escape(coalesce(name, lit(""))) for name in ("role", "text"))
    escaped_df = turns_df.select(
        *keys,
        "position",
        (col("role") == template.trained_role).alias("trained"),
        concat(lit(template.start), role, lit(template.separator)).alias("head"),
        text.alias("body"),
    )
    turn = concat("head", "body", lit(template.end))
    end_offset = F.sum(length(turn)).over(Window.partitionBy(*keys).orderBy("position"))
    body_start = (end_offset - len(template.end) - length("body")).cast("int")
    span = struct(body_start.alias("start"), length("body").alias("length"))
    rendered_df = escaped_df.withColumns(
        {"turn": turn, "span": when(col("trained"), span)}
    )
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return rendered_df.groupBy(*keys).agg(
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )
