"""Least-cost repair of conversations whose turns are damaged.

A repaired conversation has an optional system turn and then user and assistant turns in
pairs.  Turns may be kept, given another role, deleted, or inserted without text, each at a
whole-number cost.  Every choice of edits is a path through a lattice of nodes (turns
handled, last role), and the cheapest repair is a shortest path.

The paths are found by an auction (Bertsekas, 1991).  Every node has a price that never
exceeds the cost of an arc plus the price at its end.  A path grows from its origin: if the
last node's price is below its best offer (cost plus price of a successor) the price is
raised and the path contracts by one node, otherwise the path extends to that successor.
Once the prices have settled, the shortest paths are those made of tight arcs (price equals
offer), and following these by their first letter gives the first of all cheapest repairs in
alphabetical order.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, groupby
from tempfile import SpooledTemporaryFile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbaspark.llm.common import ship

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Last role of the repaired turns so far: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the user or assistant turn that may follow each state
ROLES = {USER: "user", ASSISTANT: "assistant"}
TO_END = (0, 6, 3, 0)  # cost of completing the last pair by insertions alone

BLOCK_TURNS = 16  # turns whose prices are settled together
SPOOL_BYTES = 16 << 20  # texts of a conversation held in memory; the rest waits in the task's temporary file
OUT_ROWS, OUT_BYTES = 4096, 8 << 20
SPACE = " \t\n\x0b\x0c\r"

REPAIRED = "turn long, old_role string, fault string, edit string, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")

ship(__name__)


@cache
def arcs(initial: str, fault: str | None) -> tuple:
    """Per state, the edits (letter, cost, step to the node reached) of a turn; nodes are numbered 4 * turns + state."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    found = []
    for state in STATES:
        onward = NEXT[state]
        options = [(DELETE, DELETE_COST, 4), (INSERT, INSERT_COST, onward - state)]
        if fault not in ("blank", "duplicate"):
            options.append((REROLE, REROLE_COST + extra, 4 + onward - state))
            if initial == ROLES[onward][0]:
                options.append((KEEP, extra, 4 + onward - state))
            elif initial == "s" and state == NONE:
                options.append((KEEP, extra, 4 + SYSTEM - state))
        found.append(tuple(sorted(options)))
    return tuple(found)


AFTER_LAST = tuple(((INSERT, INSERT_COST, NEXT[state] - state),) for state in STATES)


def auction(origin: int, settled: int, turns: list, prices: array) -> None:
    """Raise prices until tight arcs lead from ``origin`` to a node numbered ``settled`` or higher."""
    path = [origin]
    while path[-1] < settled:
        node = path[-1]
        offer, best = min((cost + prices[node + step], node + step) for _, cost, step in turns[node >> 2][node & 3])
        if prices[node] == offer:
            path.append(best)
        else:
            prices[node] = offer
            if len(path) > 1:
                path.pop()


def settled_prices(turns: list) -> array:
    """Prices of all nodes, from the last block of turns to the first.

    Each state in which a block may begin is an origin of its own.  The nodes of a block
    start at the lowest settled price behind it, which no path from them can undercut.
    """
    prices = array("q", bytes(32 * len(turns))) + array("q", TO_END)
    for stop in range(len(turns), 0, -BLOCK_TURNS):
        start = max(stop - BLOCK_TURNS, 0)
        lowest = min(prices[4 * stop:4 * stop + 4])
        for node in range(4 * start, 4 * stop):
            prices[node] = lowest
        for state in reversed(STATES):
            auction(4 * start + state, 4 * stop, turns, prices)
    return prices


def cheapest_edits(turns: list) -> str:
    """Letters of the cheapest repair, the first in alphabetical order if several cost the same."""
    prices, turns = settled_prices(turns), [*turns, AFTER_LAST]
    tight = lambda node: [(letter, node + step) for letter, cost, step in turns[node >> 2][node & 3]
                          if prices[node] == cost + prices[node + step]]
    leads_on = bytearray(len(prices))  # whether tight arcs lead to the end
    leads_on[-4], leads_on[-1] = 1, 1
    for place in reversed(range(len(turns))):
        for state in (USER, ASSISTANT, USER, SYSTEM, NONE):  # an insertion stays at its place
            node = 4 * place + state
            leads_on[node] |= any(leads_on[to] for _, to in tight(node))
    edits, nodes, ends = [], {0}, {len(prices) - 4, len(prices) - 1}
    while not nodes & ends:
        options = [(letter, to) for node in nodes for letter, to in tight(node) if leads_on[to]]
        edits.append(min(options)[0])
        nodes = {to for letter, to in options if letter == edits[-1]}
    return "".join(edits)


def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns (turn, role, text) of one conversation, edited: rows of REPAIRED."""
    marks, sizes, turns, seen = [], array("q"), [], set()
    with SpooledTemporaryFile(SPOOL_BYTES) as spool:
        for turn, role, text in rows:
            body, known = text.encode(), xxhash.xxh3_128_digest(f"{len(role)} {role}{text}")
            end = text.rstrip(SPACE)[-1:]
            fault = "blank" if not end else "duplicate" if known in seen else "truncated" if end not in ".!?" else None
            seen.add(known)
            marks.append((turn, role, fault))
            sizes.append(spool.write(body))
            turns.append(arcs(role[:1], fault))
        edits = cheapest_edits(turns)
        spool.seek(0)
        state, old = NONE, zip(marks, sizes)
        for edit in edits:
            if edit == INSERT:
                state = NEXT[state]
                yield None, None, None, edit, ROLES[state], ""
                continue
            (turn, role, fault), size = next(old)
            text = spool.read(size).decode()
            if edit == DELETE:
                yield turn, role, fault, edit, None, text
            else:
                state = SYSTEM if edit == KEEP and role[:1] == "s" else NEXT[state]
                yield turn, role, fault, edit, role if edit == KEEP else ROLES[state], text


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, rows) per conversation of sorted batches whose first column is the id."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, OUT_ROWS)
            for row in zip(*batch.slice(part, OUT_ROWS).to_pydict().values()))
    return groupby(rows, key=lambda row: row[0])


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of at most OUT_ROWS rows and, unless a single row is longer, about OUT_BYTES of text."""
    pack = lambda held: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= OUT_ROWS or size >= OUT_BYTES:
            yield pack(held)
            held, size = [], 0
    if held:
        yield pack(held)


def by_conversation(turns: DataFrame, handle: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Run ``handle`` on the rows of each conversation, without their id; returns id and ``columns``.

    The rows of a conversation must follow each other in one partition.
    """
    kinds = {"long": pa.int64(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("id", first.schema.types[0]), *((name, kinds[kind]) for name, kind in map(str.split, columns.split(", ")))])
            found = ((key, *row) for key, rows in conversations(chain([first], batches)) for row in handle(r[1:] for r in rows))
            yield from in_batches(found, schema)

    return turns.mapInArrow(run, f"id {turns.schema['id'].dataType.simpleString()}, {columns}")


def repair_conversations(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of every conversation with the edits that repair it at the least cost.

    Returns (id, turn, old_role, fault, edit, role, text), conversation by conversation and in
    order.  ``edit`` is K for a turn that is kept (free), R for one that gets another role (3),
    I for an inserted one without text (3) and D for a deleted one (4), whose role is null.
    ``fault`` is blank, duplicate (of an earlier turn's role and text), truncated (no final
    ``.``, ``!`` or ``?``) or null.  Blank and duplicate turns are always deleted; keeping a
    truncated one costs 3 more.  The repaired conversation is the rows whose role is not null.

    Turns are taken by number, nulls first, ties by role and text.  Null roles and texts
    count as ''; rows without an id form one conversation; other columns are ignored.  Rows
    are dealt by conversation and streamed: a task holds the texts of one conversation up to
    16 MB and about 200 bytes for each of its turns.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = df.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                     blank(role_col).alias("role"), blank(text_col).alias("text"))
    return by_conversation(rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text"), repaired, REPAIRED)


def summary(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The figures of REPORT for the edited turns of one conversation."""
    faults, letters, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256()
    cost = illegal = distinct = written = 0
    low = high = before = None
    for turn, old_role, fault, edit, role, text in rows:
        letters.append(edit)
        cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if edit != INSERT:
            if before is not None:
                illegal += before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if fault:
                faults[fault] += 1
                cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            if turn is not None:
                distinct += turn != high
                low, high = turn if low is None else low, turn
        if edit != DELETE:
            digest.update(f"{chr(10) * bool(written)}{role}:{text}".encode())
            written += 1
    gaps = 0 if low is None else high - low + 1 - distinct
    yield gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose result is to be passed on directly.

    (id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256): turn
    numbers missing between the first and the last, turns per fault, neighbouring old roles
    that may not follow each other, the cost and letters of the edits, and the SHA-256 of the
    repaired ``role:text`` lines.
    """
    return by_conversation(turns, summary, REPORT)
