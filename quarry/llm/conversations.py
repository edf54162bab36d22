"""Repair of conversations whose turns do not alternate as a chat model expects.

A sound conversation is empty, or an optional system message followed by pairs
of a user and an assistant message.  The cheapest edits that make it so are
found by iterative-deepening A*: a depth-first search that tries edits in the
order of their letters under a cost bound, which grows to the least cost not
yet ruled out.  States that failed are remembered with what they still need at
least.  The first path to the end is thus the cheapest one, and of several
cheapest the one whose letters come first.

Conversations are sorted over all tasks and cut into parts of at most
`PART_ROWS` messages.  One that lies in a single part is repaired there.  The
parts of the others are searched apart, from every state in which a part can
begin, and with the costs of what follows it, which are summed from the end of
the conversation.  So no task holds a long conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

PART_ROWS = 64
PART_CHARACTERS = 4 << 20
NEVER = 1 << 40

# What stands before the next message: nothing, a system message, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: By state: the state after a message that is kept, by the first letter of its role.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: By state: the state after an inserted or renamed message, and the role it gets.
ADDED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 4, 3, 3, 3
#: By state: messages still to be inserted at the end of a conversation.
MISSING = (0, 2, 1, 0)
AT_THE_END = tuple(INSERT_COST * n for n in MISSING)
SOUND_PAIRS = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
INK = re.compile(r"[^\x20\x09-\x0D]")

MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
NUMBERS = pa.list_(pa.int64())
TURNS = [("low", pa.int64()), ("high", pa.int64()), ("turns", pa.int64())]
PART = [("conv_id", pa.string()), ("part", pa.int64()), ("whole", pa.bool_()), *TURNS]
COUNTS = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
GATHERED = [*PART, ("messages", MESSAGES)]
WEIGHED = [*PART, ("initials", pa.list_(pa.string())), ("faults", pa.string()), ("costs", NUMBERS)]
AHEAD = [*WEIGHED, ("ahead", NUMBERS), ("last", pa.bool_())]
SEARCHED = [*AHEAD, ("edits", pa.list_(pa.string())), ("ends", NUMBERS)]
CHOSEN = [("part", pa.int64()), ("turns", pa.int64()), *COUNTS, ("state", pa.int64()), ("edits", pa.string())]
REPAIRED = [*PART, *COUNTS, ("edits", pa.string()), ("messages", MESSAGES)]
SUMMED = [("conv_id", pa.string()), ("gaps", pa.int64()), *COUNTS, ("audit", pa.string()), ("repaired_sha256", pa.string())]

SQL_TYPES = {pa.int64(): "bigint", pa.string(): "string", pa.bool_(): "boolean", NUMBERS: "array<bigint>", pa.list_(pa.string()): "array<string>", MESSAGES: "array<struct<role: string, text: string>>"}


def mapped(df: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], fields: list[tuple]) -> DataFrame:
    """Apply a generator over rows, as dictionaries, to each partition."""
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for row in work(row for batch in batches for row in batch.to_pylist()):
            some.append(row)
            size += sum(len(m["text"]) for m in row.get("messages") or [])
            if len(some) == 1000 or size > PART_CHARACTERS:
                yield pa.RecordBatch.from_pylist(some, schema)
                some, size = [], 0
        yield pa.RecordBatch.from_pylist(some, schema)

    return df.mapInArrow(run, ", ".join(f"`{name}` {SQL_TYPES[kind]}" for name, kind in fields))


def cheapest_edits(initials: list[str], faults: str, start: int, exits: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, letters and last state of the cheapest edits from `start` on.

    Letters are Delete, Insert, Keep and Rename, the first one in this order
    where costs are equal.  `exits` holds what follows from each last state.
    """
    n = len(initials)
    keep = [NEVER if x in (BLANK, DUPLICATE) else TRUNCATED_COST if x == TRUNCATED else 0 for x in faults]
    rest = [min(exits)] * (n + 1)
    for i in reversed(range(n)):
        rest[i] = rest[i + 1] + min(DELETE_COST, keep[i])
    needed = {(n, state): exits[state] for state in STATES}

    def visit(i: int, state: int, budget: int) -> tuple[str, int] | None:
        if i == n:
            return "", state
        added = ADDED[state]
        moves = [("D", DELETE_COST, i + 1, state), ("I", INSERT_COST, i, added)]
        if keep[i] < NEVER:
            if initials[i] in KEPT[state]:
                moves.append(("K", keep[i], i + 1, KEPT[state][initials[i]]))
            moves.append(("R", keep[i] + RENAME_COST, i + 1, added))
        least = NEVER
        for letter, cost, to, after in moves:
            need = cost + needed.get((to, after), rest[to])
            if need <= budget:
                found = visit(to, after, budget - cost)
                if found:
                    return letter + found[0], found[1]
                need = cost + needed[to, after]
            least = min(least, need)
        needed[i, state] = least
        return None

    bound, most = rest[0] if n else exits[start], DELETE_COST * n + 3 * INSERT_COST + max(x for x in exits if x < NEVER)
    while bound <= most:
        found = visit(0, start, bound)
        if found:
            return bound, *found
        bound = needed[0, start]
    return NEVER, "", start


def crossing_costs(initials: list[str], faults: str) -> list[int]:
    """Least cost from each first state to each last state of a part, `NEVER` where there is no way."""
    system = any(role == "s" and fault in (TRUNCATED, SOUND) for role, fault in zip(initials, faults, strict=True))
    costs = []
    for start in STATES:
        for end in STATES:
            open_way = end in (USER, ASSISTANT) or end == start or (start == START and end == SYSTEM and system)
            exits = tuple(0 if state == end else NEVER for state in STATES)
            costs.append(cheapest_edits(initials, faults, start, exits)[0] if open_way else NEVER)
    return costs


def fault_of(text: str, duplicate: bool) -> str:
    """The first fault of a message: blank, a duplicate of an earlier one, or without an end to its last sentence."""
    ink = INK.search(text) and text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1]
    return BLANK if not ink else DUPLICATE if duplicate else SOUND if ink in ".!?" else TRUNCATED


def edited(messages: list[dict], edits: str, state: int) -> list[dict]:
    """The messages after the edits."""
    out, at = [], iter(messages)
    for letter in edits:
        message = {"role": "", "text": ""} if letter == "I" else next(at)
        if letter == "D":
            continue
        if letter == "K":
            state = KEPT[state][message["role"][:1]]
        else:
            state = ADDED[state]
            message = {"role": ROLES[state], "text": message["text"]}
        out.append(message)
    return out


def counted(initials: list[str], faults: str, cost: int) -> dict:
    pairs = zip(initials, initials[1:])
    return {
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in pairs),
        "cost": cost,
    }


def gather(rows: Iterator[dict]) -> Iterator[dict]:
    """Sorted messages as parts of one conversation each.

    A part is `whole` if its conversation surely has no other part: it neither
    begins nor ends the partition and holds all messages in between.
    """
    number = TaskContext.get().partitionId() << 33
    part, size, opened = None, 0, True
    for row in rows:
        same = part is not None and part["conv_id"] == row["conv_id"]
        if part is not None and (not same or len(part["messages"]) == PART_ROWS or size > PART_CHARACTERS):
            part["whole"] = not (opened or same)
            yield part
            part, opened = None, same
        if part is None:
            number, size = number + 1, 0
            part = {"conv_id": row["conv_id"], "part": number, "whole": False, "low": None, "high": None, "turns": 0, "messages": []}
        turn = row["turn"]
        if turn is not None:
            part["turns"] += turn != part["high"]
            part["low"], part["high"] = turn if part["low"] is None else part["low"], turn
        part["messages"].append({"role": row["role"], "text": row["text"]})
        size += len(row["text"])
    if part is not None:
        yield part


def repair_whole(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        seen, faults = set(), ""
        for message in row["messages"]:
            key = message["role"], message["text"]
            faults += fault_of(message["text"], key in seen)
            seen.add(key)
        initials = [m["role"][:1] for m in row["messages"]]
        cost, edits, end = cheapest_edits(initials, faults, START, AT_THE_END)
        edits += "I" * MISSING[end]
        yield row | counted(initials, faults, cost) | {"edits": edits, "messages": edited(row["messages"], edits, START)}


def weigh(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        new = set(row.pop("new") or [])
        faults = "".join(fault_of(m["text"], i not in new) for i, m in enumerate(row["messages"]))
        initials = [m["role"][:1] for m in row.pop("messages")]
        yield row | {"initials": initials, "faults": faults, "costs": crossing_costs(initials, faults)}


def look_ahead(rows: Iterator[dict]) -> Iterator[dict]:
    """Add the least cost of all that follows a part; parts come in order from a conversation's last."""
    conversation, ahead = (), AT_THE_END
    for row in rows:
        last = conversation != (row["conv_id"],)
        conversation = (row["conv_id"],)
        ahead = AT_THE_END if last else ahead
        yield row | {"ahead": list(ahead), "last": last}
        ahead = [min(NEVER, *(row["costs"][4 * start + end] + ahead[end] for end in STATES)) for start in STATES]


def search_parts(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        found = [cheapest_edits(row["initials"], row["faults"], start, tuple(row["ahead"])) for start in STATES]
        yield row | {"edits": [x[1] for x in found], "ends": [x[2] for x in found]}


def choose(rows: Iterator[dict]) -> Iterator[dict]:
    """Follow a conversation from its first part and take the edits for the state in which each part begins."""
    conversation, state, before, turn, ahead = (), START, None, None, 0
    for row in rows:
        if conversation != (row["conv_id"],):
            conversation, state, before, turn = (row["conv_id"],), START, None, None
        edits, end = row["edits"][state], row["ends"][state]
        if row["last"]:
            edits += "I" * MISSING[end]
        cost = sum({"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": RENAME_COST}[x] for x in edits)
        cost += sum(TRUNCATED_COST for edit, fault in zip(edits.replace("I", ""), row["faults"], strict=True) if edit != "D" and fault == TRUNCATED)
        counts = counted(row["initials"], row["faults"], cost)
        counts["illegal"] += before is not None and before + row["initials"][0] not in SOUND_PAIRS
        turns = row["turns"] - (row["low"] is not None and row["low"] == turn)
        yield counts | {"part": row["part"], "turns": turns, "state": state, "edits": edits}
        state, before, turn = end, row["initials"][-1], row["high"]


def apply_edits(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        yield row | {"messages": edited(row["messages"], row["edits"], row.pop("state"))}


def repair_apart(parts: DataFrame) -> DataFrame:
    """Repair conversations that may have several parts."""
    messages = parts.select("conv_id", "part", F.posexplode("messages").alias("at", "message"))
    first = messages.groupBy("conv_id", "message.role", F.sha2("message.text", 256)).agg(F.min(F.struct("part", "at")).alias("_first"))
    new = first.groupBy("_first.part").agg(F.collect_list("_first.at").alias("new"))
    weighed = mapped(parts.join(new, "part", "left"), weigh, WEIGHED)
    backward = weighed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"))
    ahead = mapped(backward, look_ahead, AHEAD).repartition("part")
    forward = mapped(ahead, search_parts, SEARCHED).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    chosen = stored(mapped(forward, choose, CHOSEN), "edits")
    return mapped(parts.drop("turns").join(chosen, "part"), apply_edits, REPAIRED)


def repair(conversations: DataFrame) -> DataFrame:
    """Repaired conversations, in parts of at most 64 messages before the repair.

    Takes `conv_id, turn, role, text`.  Messages are taken by `turn`, nulls
    first; those of one turn by role and then in an order that depends only on
    their texts, so copies stand together.  A message that is blank or repeats
    an earlier one is deleted; one whose last sentence has no end stays, at a
    cost.  Messages are kept, renamed to user or assistant, deleted, or
    inserted without a text.  A null role or text counts as one space, and rows
    without `conv_id` are one conversation.  An empty table gives no rows.

    Returns `conv_id` (as a string), `part` (ascending within a conversation),
    `messages`, the letters of the `edits`, their `cost`, and the numbers of
    blank, duplicate and truncated messages and of illegal neighbours (`illegal`).
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # The last two sort keys split even a turn that is repeated in most of the rows.
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.col("_text"), F.col("_row")]
    keyed = rows.withColumns({"_text": F.xxhash64("text"), "_row": F.monotonically_increasing_id()})
    parts = stored(mapped(keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_text", "_row"), gather, GATHERED), "parts")
    return mapped(parts.where("whole"), repair_whole, REPAIRED).unionByName(repair_apart(parts.where("not whole")))


def sum_up(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for each run of parts of a conversation; texts are hashed as they pass."""
    total = None

    def finished() -> dict:
        gaps = 0 if total["low"] is None else total["high"] - total["low"] + 1 - total["turns"]
        return total | {"gaps": gaps, "audit": "".join(total["edits"]), "repaired_sha256": total["hash"].hexdigest()}

    for row in rows:
        if total is None or total["conv_id"] != row["conv_id"]:
            if total is not None:
                yield finished()
            total = {"conv_id": row["conv_id"], "low": None, "high": None, "turns": 0, "edits": [], "hash": hashlib.sha256(), "begun": False}
            total |= {name: 0 for name, _ in COUNTS}
        for name, _ in [*COUNTS, ("turns", None)]:
            total[name] += row[name]
        if row["low"] is not None:
            total["low"], total["high"] = row["low"] if total["low"] is None else total["low"], row["high"]
        total["edits"].append(row["edits"])
        for message in row["messages"]:
            total["hash"].update(f"{'\n' if total['begun'] else ''}{message['role']}:{message['text']}".encode())
            total["begun"] = True
    if total is not None:
        yield finished()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repair`.

    `gaps` counts missing turns between the first and the last; `audit` holds
    the letters of all edits; `repaired_sha256` is the hash of the repaired
    messages as `role:text` lines.  A conversation in many parts is hashed by
    one task, part by part, as a hash needs its text in order.
    """
    apart = repaired.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return mapped(repaired.where("whole"), sum_up, SUMMED).unionByName(mapped(apart, sum_up, SUMMED))
