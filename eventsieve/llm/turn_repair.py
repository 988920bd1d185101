"""Repairing the structure of conversations at the least cost.

A good conversation may start with a system turn, and then user and assistant take turns,
the assistant last. What a repair costs depends only on each turn's role and fault, so a
conversation becomes a string of such signs, and there are far fewer strings than
conversations. The distinct strings form an automaton that shares suffixes: a node stands
for all places, in any conversation, behind which the same signs follow. For each node and
each state of the grammar, the cheapest way to the end and its edits are found once, from
the node after it.

Strings come sorted from their ends, so those that share a suffix meet in one task. Long
conversations are cut into pieces. A first pass finds what each piece costs between any
two states, from which follows what the rest costs behind each piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.ordered import carried, in_order, piece_of
from eventsieve.llm.shared import WHITE, text_of, written

#: By state, which role may follow and the state it leads to: at the start, after a system
#: turn, after the user, after the assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Costs of edits; a truncated turn that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where no turns follow: cost, edits and last state from each state.
END = ((0, "", 0), (2 * INSERT, "II", 3), (INSERT, "I", 3), (0, "", 3))
NEVER = 1 << 40

Node = tuple[tuple[int, str, int], ...]


def before(sign: str, node: Node) -> Node:
    """The node for ``sign`` followed by what ``node`` stands for.

    A sign is the initial of a role, a capital if the turn is truncated, or ``-`` for a
    turn that has to go. Of equally cheap edits the first in ASCII order wins.
    """
    extra = TRUNCATED if sign.isupper() else 0
    consumed = []
    for state, follows in enumerate(FOLLOWS):
        cost, edits, end = node[state]
        ways = [(cost + DELETE, "D" + edits, end)]
        for role, to in follows.items() if sign != "-" else ():
            cost, edits, end = node[to]
            if role == sign.lower():
                ways.append((cost + extra, "K" + edits, end))
            elif role != "s":
                ways.append((cost + extra + REROLE, "R" + edits, end))
        consumed.append(min(ways))
    found = []
    for state in range(4):
        ways, to = [consumed[state]], state
        for n in (1, 2):  # a third insertion would lead back to the same state
            to = 3 if to == 2 else 2
            cost, edits, end = consumed[to]
            ways.append((cost + n * INSERT, n * "I" + edits, end))
        found.append(min(ways))
    return tuple(found)


def nodes_of(signs: Iterator[tuple[str, Node]]) -> Iterator[Node]:
    """The node of each string before its end node; neighbours share those of common suffixes."""
    last, stack = "", [None]
    for text, end in signs:
        if stack[0] != end:
            last, stack = "", [end]
        shared = 0
        while shared < min(len(last), len(text)) and last[-1 - shared] == text[-1 - shared]:
            shared += 1
        del stack[shared + 1 :]
        for sign in reversed(text[: len(text) - shared]):
            stack.append(before(sign, stack[-1]))
        last = text
        yield stack[-1]


def passages(signs: DataFrame) -> DataFrame:
    """Per distinct text ``signs``, its costs from each state (rows) to each (columns), as text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = []
            for to in range(4):
                end = tuple((0 if s == to else NEVER, "", to) for s in range(4))
                columns.append([[n[s][0] for s in range(4)] for n in nodes_of((t, end) for t in batch["signs"])])
            told = [" ".join(str(c[i][s]) for s in range(4) for c in columns) for i in range(len(batch))]
            yield pd.DataFrame({"signs": batch["signs"], "costs": pd.Series(told, dtype=object)})

    return from_the_end(signs.select("signs").distinct(), "signs").mapInPandas(run, "signs string, costs string")


def repairs(signs: DataFrame) -> DataFrame:
    """Per distinct ``signs`` and ``rest``, the cheapest cost, edits and last state from each state.

    ``rest`` has the costs behind the signs from each state, or is empty at the very end.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = {r: tuple((int(c), "", s) for s, c in enumerate(r.split())) or END for r in batch["rest"].unique()}
            nodes = list(nodes_of((t, ends[r]) for t, r in zip(batch["signs"], batch["rest"])))
            found = {name: pd.Series([[way[i] for way in n] for n in nodes], dtype=object) for i, name in enumerate(("cost", "edits", "end"))}
            yield pd.DataFrame({"signs": batch["signs"], "rest": batch["rest"], **found})

    distinct = from_the_end(signs.select("rest", "signs").distinct(), "rest", "signs")
    return distinct.mapInPandas(run, "signs string, rest string, cost array<long>, edits array<string>, end array<int>")


def from_the_end(signs: DataFrame, *by: str) -> DataFrame:
    order = [F.reverse(c) if c == "signs" else F.col(c) for c in by]
    return signs.repartitionByRange(*order).sortWithinPartitions(*order)


def cost_behind(costs: list[int] | None, told: str) -> tuple[list[int], str]:
    """For :func:`carried`, from the last piece on: what the rest costs behind each piece."""
    after = costs or [cost for cost, _, _ in END]
    table = [int(c) for c in told.split()]
    return [min(table[4 * s + t] + after[t] for t in range(4)) for s in range(4)], " ".join(map(str, costs or []))


def state_before(state: int, told: str) -> tuple[int, str]:
    """For :func:`carried`: the state of the grammar in which each piece begins."""
    return int(told.split()[state]), str(state)


class Repaired(NamedTuple):
    """What :func:`repair` returns."""

    #: One row per conversation.
    report: DataFrame
    #: The repaired turns, in the order of ``at`` and ``nth``.
    turns: DataFrame


def steps(first: pd.Series, signs: pd.Series, edits: pd.Series, state: pd.Series) -> pd.Series:
    """The turns that a piece keeps or gains: their place, and their role where it is new."""
    pieces = []
    for start, text, letters, now in zip(first, signs, edits, state):
        rows, i, inserted = [], 0, 0
        for edit in letters:
            if edit == "I":  # before the next turn, or behind the last one
                now = 3 if now == 2 else 2
                place = (start + i, inserted) if i < len(text) else (start + i - 1, 3 + inserted)
                rows.append((*place, "user" if now == 2 else "assistant"))
                inserted += 1
                continue
            if edit == "R":
                now = 3 if now == 2 else 2
                rows.append((start + i, 2, "user" if now == 2 else "assistant"))
            elif edit == "K":
                now = FOLLOWS[now][text[i].lower()]
                rows.append((start + i, 2, None))
            i, inserted = i + 1, 0
        pieces.append([dict(zip(("at", "nth", "new_role"), row)) for row in rows])
    return pd.Series(pieces, dtype=object)


def signs_of(turns: DataFrame) -> DataFrame:
    """Per piece of a conversation, its turns' signs and roles' initials as text, and counts."""
    seen = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    thin = turns.select(
        "conv", "turn", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.xxhash64("role", "text").alias("print"), F.xxhash64("text", "role", F.lit(1)).alias("print2"),
    )
    firsts = thin.groupBy("conv", "print", "print2").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated")
    known = thin.join(firsts, "at", "left").withColumn("fault", fault)
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    pieces = known.groupBy("conv", piece_of("at").alias("piece")).agg(
        F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", sign.alias("sign"), "initial"))).alias("rows"), *counts,
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
    )
    text = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    pieces = pieces.withColumn("signs", text("sign")).withColumn("initials", text("initial")).drop("rows", "piece")
    return pieces.withColumn("illegal", F.regexp_count("initials", F.lit("(?=..)(?!su|ua|au)")))


def repair(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> Repaired:
    """Finds the faults of conversations and the cheapest edits that mend their structure.

    Rows count by turn, a missing one first, then by role and text. A row is blank if it has
    no visible character, else a duplicate if its role and text came earlier, else truncated
    if it doesn't end with ``.``, ``!`` or ``?``. The first two kinds have to go. Edits are
    K (keep), R (change the role), D (delete) and I (insert an empty turn).

    The report has, per conversation, ``gaps`` (numbers missing between its turns), how many
    rows are ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (neighbours whose roles
    can't follow each other), the ``cost`` and the ``audit`` (all edits in order). The
    repaired turns have the id, ``at`` and ``nth`` (their order), ``role`` and ``text``.

    Missing roles and texts count as empty, rows without an id as one conversation. Other
    columns are not returned. An empty table gives empty results.
    """
    rows = conversations.select(
        F.col(f"`{id_column}`").alias("conv"), F.col(f"`{turn_column}`").alias("turn"), text_of(role_column).alias("role"), text_of(text_column).alias("text")
    )
    turns = in_order(rows, "conv", "turn", "role", "text")
    pieces = written(signs_of(turns), "signs")
    ends = pieces.select("conv", "first", "low", "high", F.left("initials", F.lit(1)).alias("left"), F.right("initials", F.lit(1)).alias("right"))
    near = Window.partitionBy("conv").orderBy("first")
    borders = ends.select(
        "first",
        F.min("first").over(near).alias("head"),
        F.lead("first").over(near).isNull().alias("last"),
        F.coalesce((F.lag("high").over(near) == F.col("low")).cast("int"), F.lit(0)).alias("shared_turn"),
        F.coalesce((~F.concat(F.lag("right").over(near), "left").isin("su", "ua", "au")).cast("int"), F.lit(0)).alias("illegal_border"),
    )
    pieces = written(pieces.join(borders, "first"), "signs")

    long = ~(F.col("last") & (F.col("first") == F.col("head")))
    told = pieces.where(long).join(passages(pieces.where(long)), "signs").withColumnRenamed("costs", "told")
    rest = carried(told, None, cost_behind, descending=True)
    pieces = pieces.join(rest, "first", "left").withColumn("rest", F.coalesce("given", F.lit(""))).drop("given")
    solved = written(pieces.join(repairs(pieces), ["signs", "rest"]), "repairs")
    states = carried(solved.where(long).withColumn("told", F.array_join("end", " ")), 0, state_before)
    state = F.coalesce(F.col("given").cast("int"), F.lit(0))
    solved = solved.join(states, "first", "left").withColumn("state", state).withColumn("edits", F.get("edits", "state")).withColumn("cost", F.get("cost", "state"))
    solved = written(solved.drop("given"), "repairs")

    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "edits"))), lambda p: p["edits"]), "")
    report = solved.groupBy(F.col("conv").alias(id_column)).agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum(F.col("turns") - F.col("shared_turn")), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.sum(F.col("illegal") + F.col("illegal_border")).alias("illegal"),
        F.sum(F.when(F.col("first") == F.col("head"), F.col("cost"))).alias("cost"),
        audit.alias("audit"),
    )
    stay = F.pandas_udf(steps, "array<struct<at: long, nth: int, new_role: string>>")
    kept = solved.select("conv", F.inline(stay("first", "signs", "edits", "state")))
    texts = turns.select("at", F.lit(2).alias("nth"), "role", "text")
    mended = kept.join(texts, ["at", "nth"], "left").select(
        F.col("conv").alias(id_column), "at", "nth", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repaired(report, mended)
