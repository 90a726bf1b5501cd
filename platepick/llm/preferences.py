"""Training text for preference tuning from pairs of conversations.

The turns that a chosen and a rejected conversation share from the start are
rendered once as the prompt; what follows becomes two completions. Only what
the assistant says is to be learned, so each completion comes with the
character spans of its assistant turns. Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How one turn is written; the assistant's learned part is its text and the end mark.
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def unmarked(text: str) -> Column:
    """A text that can't hold a turn's marks: ``<|`` gets a backslash inside, as does ``<\\|``, so taking one out restores it."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def turns_of(conversations: DataFrame, name: str) -> DataFrame:
    """One row for each ``pair_id`` with its turns in order, as structs of role and text."""
    turn = F.struct("turn", unmarked("role").alias("role"), unmarked("text").alias("text"))
    ordered = F.expr("transform(array_sort(turns), t -> struct(t.role as role, t.text as text))")
    return conversations.groupBy("pair_id").agg(F.collect_list(turn).alias("turns")).select("pair_id", ordered.alias(name))


def rendered(turns: str) -> Column:
    """The turns as one text."""
    start = TURN_START.replace("{role}", "', t.role, '")
    return F.expr(f"array_join(transform({turns}, t -> concat('{start}', t.text, '{TURN_END}')), '')")


def learned_spans(turns: str) -> Column:
    """Start and stop of each assistant text with its end mark, in characters of the rendered turns."""
    head, tail = len(TURN_START) - len("{role}"), len(TURN_END)
    return F.expr(f"""aggregate({turns}, struct(0 as at, cast(array() as array<struct<start:int,stop:int>>) as spans),
        (s, t) -> struct(s.at + {head + tail} + length(t.role) + length(t.text) as at,
            if(t.role = 'assistant', concat(s.spans, array(struct(s.at + {head} + length(t.role) as start,
                s.at + {head + tail} + length(t.role) + length(t.text) as stop))), s.spans) as spans), s -> s.spans)""")


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and masked completions of every pair.

    Both inputs have one row for each turn: ``pair_id``, ``turn`` (its order),
    ``role`` and ``text``; other columns are ignored, null roles and texts are
    empty. Returns ``pair_id``, ``n_shared`` (turns in the prompt), ``prompt``,
    ``chosen`` and ``rejected`` (completions) and ``chosen_learned`` and
    ``rejected_learned`` (spans to learn). Pairs with only one side, or whose
    sides are equal, have nothing to compare and are left out; if one side is
    the other's beginning, its completion is empty. Turns of one number are
    ordered by role and text. Turn marks inside a text are written so that they
    don't read as marks.
    """
    pairs = turns_of(chosen, "a").join(turns_of(rejected, "b"), "pair_id")
    differs = "filter(sequence(0, least(size(a), size(b))), i -> not (get(a, i) <=> get(b, i)))"
    pairs = (pairs.where("a != b").withColumn("n_shared", F.expr(f"coalesce(get({differs}, 0), least(size(a), size(b)))"))
             .select("pair_id", "n_shared", F.expr("slice(a, 1, n_shared)").alias("shared"),
                     F.expr("slice(a, n_shared + 1, size(a))").alias("a"), F.expr("slice(b, n_shared + 1, size(b))").alias("b")))
    return pairs.select("pair_id", "n_shared", rendered("shared").alias("prompt"),
                        rendered("a").alias("chosen"), rendered("b").alias("rejected"),
                        learned_spans("a").alias("chosen_learned"), learned_spans("b").alias("rejected_learned"))
