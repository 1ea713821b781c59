"""Chat conversations as training text with a loss mask.

A template says how a turn begins and ends, which roles are learned from, and
which role may follow which.  Control strings inside a text are escaped, so the
output can always be read back turn by turn.  All steps are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    ``follows`` gives, for every state, the roles that may come next; a role's
    turn leads to the state of its name.  A conversation begins in ``start``
    and may end in any state of ``ends``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = ""
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)


CHATML = Template()


def _replace(column: Column, old: str, new: str) -> Column:
    return F.replace(column, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Write a text so that it holds no ``<|``: backslashes are doubled first,
    so a single one after ``<`` can only come from here."""
    return _replace(_replace(text, "\\", "\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return _replace(_replace(text, "<\\|", "<|"), "\\\\", "\\")


def _is_valid(roles: Column, template: Template) -> Column:
    """Run the roles through the template's state machine."""
    moves = [F.lit(f"{state}\n{role}") for state, after in template.follows.items() for role in after]

    def step(state: Column, role: Column) -> Column:
        allowed = F.array_contains(F.array(*moves), F.concat(state, F.lit("\n"), role))
        return F.when(allowed, role)

    end = F.aggregate(roles, F.lit(template.start), step)
    return F.coalesce(end.isin(*template.ends), F.lit(False))


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row for each conversation: conv_id, valid, segments and formatted.

    ``turns`` has conv_id, turn, role and text.  ``segments`` is an array of
    (text, loss): each turn gives its opening with the role, its text and its
    closing, and only texts of learned roles carry loss.  ``formatted`` is the
    segments joined.  Null roles and texts are empty, null turns come last,
    equal turns are sorted by role and text, and repeated rows are turns of
    their own.  ``valid`` tells whether the roles follow the template; what
    isn't valid is formatted all the same.  Rows without conv_id are one
    conversation.
    """
    ordered = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("turn").isNull().alias("late"),
                F.col("turn"),
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            )
        )
    )

    def written(turn: Column) -> Column:
        role = _replace(escape(turn["role"]), "\n", "<\\n>")
        return F.array(
            F.struct(F.concat(F.lit(template.opening), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
        )

    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            _is_valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
            F.flatten(F.transform("turns", written)).alias("segments"),
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_turns(formatted: Column, template: Template = CHATML) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.split(formatted, f"\\Q{template.opening}\\E")

    def read(part: Column) -> Column:
        line = F.locate("\n", part)
        role = F.substring(part, F.lit(1), line - 1)
        text = F.substring(part, line + 1, F.length(part) - line - len(template.closing))
        return F.struct(
            unescape(_replace(role, "<\\n>", "\n")).alias("role"), unescape(text).alias("text")
        )

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), read)
