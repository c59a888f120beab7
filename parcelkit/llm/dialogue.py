"""Repair the turn structure of conversations with as few changes as possible.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn.  A generalised LR parser reads the turns of a conversation in order.  At each turn it follows
all actions at once: keep the turn, give it another role, delete it, or insert a turn before it.
Each action has a cost.  Parses that reach the same stack are merged, and the cheapest one goes on;
of equally cheap ones, that whose actions sort first.

Only a few stacks are possible, so a turn costs the same in a long conversation as in a short one.
The turns stream through the parser, which remembers a few bytes of each.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.work import keep

# The role grammar: a conversation is nothing or a "talk".
RULES = {("s", "u", "a"): "talk", ("u", "a"): "talk", ("talk", "u", "a"): "talk"}
WHOLE = [(), ("talk",)]
# Roles that a turn can be given, by their initials.
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = r"\x20\x09-\x0D"


def push(stack: tuple[str, ...], role: str) -> tuple[str, ...] | None:
    """The stack after a turn of ``role``, reduced by the rules; None if no conversation goes on like that."""
    stack = (*stack, role)
    stack = (RULES[stack],) if stack in RULES else stack
    return stack if any(rule[: len(stack)] == stack for rule in RULES) else None


def inserted(stack: tuple[str, ...]) -> Iterator[tuple[int, tuple[str, ...]]]:
    """The stacks after inserting 0, 1, 2... turns, until they repeat."""
    seen: list[tuple[str, ...]] = []
    while stack not in seen:
        yield len(seen), stack
        seen.append(stack)
        stack = next(after for role in ROLES if (after := push(stack, role)) is not None)


def all_stacks() -> list[tuple[str, ...]]:
    found: list[tuple[str, ...]] = [()]
    for stack in found:
        found += [after for role in "sua" if (after := push(stack, role)) is not None and after not in found]
    return found


STACKS = all_stacks()


def steps(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """Every way to take one turn: stack before, stack after (by number), cost and actions."""
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    out = []
    for before, start in enumerate(STACKS):
        for count, stack in inserted(start):
            paid, actions = count * INSERT_COST, INSERT * count
            out.append((before, STACKS.index(stack), paid + DELETE_COST, actions + DELETE))
            if fault in (BLANK, DUPLICATE):
                continue
            if (after := push(stack, initial)) is not None:
                out.append((before, STACKS.index(after), paid + extra, actions + KEEP))
            for role in ROLES:
                if (after := push(stack, role)) is not None:
                    out.append((before, STACKS.index(after), paid + extra + REROLE_COST, actions + REROLE))
    return out


def advance(tops: tuple[tuple[int, int, int], ...], initial: str, fault: str | None) -> tuple:
    """The cheapest parses after one more turn, what all of them cost more, and the steps that led to them.

    ``tops`` holds the stack of each parse, its cost beyond the cheapest, and its place in the order
    of the action strings.  All of these strings end with the action of the last turn, so none is the
    start of another: their order and the actions that the turn adds give the order after it.
    Costs stay close together, so few different ``tops`` occur, and their results can be kept.
    """
    now = {stack: (cost, place) for stack, cost, place in tops}
    best: dict[int, tuple] = {}
    for number, (before, after, cost, actions) in enumerate(steps(initial, fault)):
        if before in now:
            found = (now[before][0] + cost, now[before][1], actions, number)
            best[after] = min(found, best.get(after, found))
    least = min(found[0] for found in best.values())
    order = sorted(best, key=lambda stack: best[stack][1:3])
    links = [best[stack][3] if stack in best else -1 for stack in range(len(STACKS))]
    return tuple((stack, best[stack][0] - least, place) for place, stack in enumerate(order)), least, links


class Parse:
    """The parses of one conversation: the cheapest for each stack, linked to the one it came from."""

    def __init__(self, advance: Callable):
        self.advance, self.tops, self.cost = advance, ((0, 0, 0),), 0
        self.links = array("h")  # for each turn and stack: number of the step that led there

    def take(self, initial: str, fault: str | None) -> None:
        self.tops, more, links = self.advance(self.tops, initial, fault)
        self.cost += more
        self.links.extend(links)

    def finish(self) -> tuple[int, int, int]:
        """Cost, last stack and number of turns inserted at the end."""
        ends = []
        for stack, cost, place in self.tops:
            ends += [
                (self.cost + cost + count * INSERT_COST, place, count, stack)
                for count, after in inserted(STACKS[stack]) if after in WHOLE
            ]
        cost, _, count, stack = min(ends)
        return cost, stack, count


EDITS = "_conv long, step long, action string, new_role string, position long, cost long"
SUMMARY = "_conv long, cost long, audit string, repaired_sha256 string"


def frames(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pd.DataFrame]:
    """The rows in tables of bounded size."""
    names = [column.split()[0] for column in schema.split(", ")]
    while chunk := list(islice(rows, size)):
        yield pd.DataFrame(chunk, columns=names)


def find_edits(turns: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest edits of each conversation, from turns sorted by ``_conv`` and ``position``."""
    ways, ahead = cache(steps), cache(advance)
    conversation, parse, kinds = None, Parse(ahead), []

    def edits():
        cost, stack, count = parse.finish()
        path = []
        for turn in range(len(kinds) - 1, -1, -1):
            number = parse.links[turn * len(STACKS) + stack]
            path.append(number)
            stack = kinds[turn][number][0]
        now, step = (), 0
        for position, number in enumerate(reversed(path), 1):
            _, after, _, actions = kinds[position - 1][number]
            for action in actions:
                role = None
                if action == INSERT or action == REROLE:
                    role = next(r for r in ROLES if push(now, r) is not None)
                    now = push(now, role)
                elif action == KEEP:
                    now = STACKS[after]
                step += 1
                yield conversation, step, action, ROLES.get(role), None if action == INSERT else position, cost
        for _ in range(count):
            role = next(r for r in ROLES if push(now, r) is not None)
            now, step = push(now, role), step + 1
            yield conversation, step, INSERT, ROLES[role], None, cost

    def all_edits():
        nonlocal conversation, parse, kinds
        for batch in turns:
            for conv, initial, fault in zip(batch["_conv"], batch["initial"], batch["fault"]):
                if conv != conversation:
                    if kinds:
                        yield from edits()
                    conversation, parse, kinds = conv, Parse(ahead), []
                initial = initial if initial in ("s", "u", "a") else ""
                parse.take(initial, fault)
                kinds.append(ways(initial, fault))
        if kinds:
            yield from edits()

    yield from frames(all_edits(), EDITS)


def judged_turns(conversations: DataFrame) -> DataFrame:
    """``_conv, position, turn, role, text, initial, fault, illegal``: each turn with its first fault.

    A turn is ``blank`` without a visible character, a ``duplicate`` when an earlier turn has the
    same role and text, and ``truncated`` when its last visible character ends no sentence.
    ``illegal`` says that its role cannot follow the one before.
    """
    turns = conversations.select(
        F.col("conv_id").alias("_conv"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    in_order = Window.partitionBy("_conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.withColumn("position", F.row_number().over(in_order).cast("long")).withColumn("initial", F.substring("role", 1, 1))
    again = F.row_number().over(Window.partitionBy("_conv", "role", "text").orderBy("position")) > 1
    pair = F.concat(F.lag("initial").over(Window.partitionBy("_conv").orderBy("position")), "initial")
    last = F.regexp_extract("text", f"([^{SPACE}])[{SPACE}]*\\z", 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(F.col("again"), DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    return placed.withColumns({"again": again, "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))}).select(
        "_conv", "position", "turn", "role", "text", "initial", fault.alias("fault"), "illegal"
    )


def by_conversation(rows: DataFrame, order: str) -> DataFrame:
    """The rows of each conversation in one task, in order.  The number of tasks is fixed, as few bytes can be much work."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "_conv").sortWithinPartitions("_conv", order)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest repair of :func:`judged_turns` rows, action by action: ``_conv, step, action, role, text, cost``.

    ``action`` is K (keep), R (another role), D (delete) or I (insert), and ``cost`` is that of the
    whole conversation.  Without the deleted turns, whose ``role`` and ``text`` are null, this is the
    repaired conversation in order of ``step``.  Inserted turns have an empty text.
    """
    narrow = by_conversation(turns.select("_conv", "position", "initial", "fault"), "position")
    edits = keep(narrow.mapInPandas(find_edits, EDITS), "edits")
    stays = F.col("action") != DELETE
    return edits.join(turns.select("_conv", "position", "role", "text"), ["_conv", "position"], "left").select(
        "_conv", "step", "action", F.when(stays, F.coalesce("new_role", "role")).alias("role"),
        F.when(stays, F.coalesce("text", F.lit(""))).alias("text"), "cost",
    )


def summarise(edits: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per conversation its cost, its actions and a digest of its lines, from edits sorted by ``_conv`` and ``step``."""
    def rows():
        conversation, cost, actions, digest = None, 0, [], None
        for batch in edits:
            for conv, paid, action, role, text in zip(*(batch[c] for c in ("_conv", "cost", "action", "role", "text"))):
                if conv != conversation:
                    if actions:
                        yield conversation, cost, "".join(actions), digest.hexdigest()
                    conversation, cost, actions, digest, border = conv, paid, [], hashlib.sha256(), ""
                actions.append(action)
                if action != DELETE:
                    digest.update(f"{border}{role}:{text}".encode())
                    border = "\n"
        if actions:
            yield conversation, cost, "".join(actions), digest.hexdigest()

    yield from frames(rows(), SUMMARY)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and what the cheapest repair costs and gives.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate``,
    ``truncated`` the turns with that fault, and ``illegal`` the turns whose role cannot follow the
    one before.  ``audit`` lists the actions, and ``repaired_sha256`` is a digest of the repaired
    ``role:text`` lines.

    Turns without a number come first, and turns of one number are taken by role and text.  A null
    role or text counts as one space.  Conversations need an id.
    """
    turns = keep(judged_turns(conversations), "turns")
    count = [F.count_if(F.col("fault") == f).alias(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
    faults = turns.groupBy("_conv").agg(*count, F.count_if("illegal").alias("illegal"))
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    gaps = turns.select("_conv", "turn").distinct().groupBy("_conv").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    repairs = by_conversation(repair(turns), "step").mapInPandas(summarise, SUMMARY)
    return gaps.join(faults, "_conv").join(repairs, "_conv").select(
        F.col("_conv").alias("conv_id"), "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"
    )
