"""Repair of the structure of conversations by the cheapest edits.

A sound conversation is empty or has an optional system turn, then user and assistant in turn.
Rows are kept, given another role or deleted, and turns without text are inserted; each edit has
a cost. The costs of the best way on are computed from the last row to the first. Of all
cheapest ways that with the alphabetically least audit, a letter for each edit, is taken: every
point on an optimal way gets a rank by its next letter, then by its next two, four and so on, as
its rank and that of the point its pointer leads to make the rank for twice the length. The
doubled pointers then lead to any place on the way without walking there, and equal ranks mean
equal audits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = b"DIKR"  # in the order that breaks ties
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
BLANKS = " \t\n\v\f\r"
NEVER = 1 << 40
# What came last: nothing, system, user or assistant. A user's turn follows all but a user's.
STATES, USER, ASSISTANT = 4, 2, 3
NEXT = np.array([USER, USER, ASSISTANT, USER])
ROWS = 20_000  # worked on at a time, more if a conversation is longer


@dataclass
class Repairs:
    """The edits of several conversations; those of conversation i lie between ``edges[i]`` and ``edges[i + 1]``."""

    costs: np.ndarray
    edits: np.ndarray  # letters
    rows: np.ndarray  # the row that an edit is about; for an insertion the one after it
    states: np.ndarray  # what the edit leaves as the last turn
    edges: np.ndarray
    ranks: np.ndarray  # of the audits among those of all points; equal ones have equal ranks


def cheapest_edits(initials: np.ndarray, banned: np.ndarray, truncated: np.ndarray, starts: np.ndarray) -> Repairs:
    """The cheapest edits of conversations whose rows begin at ``starts``, the least audit where several cost the same.

    ``initials`` are the first letters of the rows' roles; ``banned`` rows must be deleted.
    """
    many, total = len(starts), len(initials)
    lengths = np.diff(np.append(starts, total))
    # Points lie before each row and after the last one of a conversation, once for each state.
    first = starts + np.arange(many)
    row_point = np.arange(total) + np.repeat(np.arange(many), lengths)
    points = total + many
    letters = np.array([KEEP, REROLE, DELETE, INSERT])
    price = np.full((points, STATES, 4), NEVER)
    leads = np.zeros((points, STATES, 4), np.int64)  # to the point and state, as one number
    place = np.arange(points)
    stays = ~banned
    extra = np.where(truncated, TRUNCATED_COST, 0)
    for state in range(STATES):
        expected = {0: b"su", 1: b"u", 2: b"a", 3: b"u"}[state]
        fits = stays & np.isin(initials, list(expected))
        price[row_point, state, 0] = np.where(fits, extra, NEVER)
        leads[row_point, state, 0] = (row_point + 1) * STATES + np.where(initials == ord("s"), 1, NEXT[state])
        price[row_point, state, 1] = np.where(stays, extra + REROLE_COST, NEVER)
        leads[row_point, state, 1] = (row_point + 1) * STATES + NEXT[state]
        price[row_point, state, 2] = DELETE_COST
        leads[row_point, state, 2] = (row_point + 1) * STATES + state
        price[:, state, 3] = INSERT_COST
        leads[:, state, 3] = place * STATES + NEXT[state]
    # The cost of the best way on, from the ends backwards, for all conversations at once.
    best = np.full((points, STATES), NEVER)
    ends = first + lengths
    best[np.ix_(ends, [0, ASSISTANT])] = 0
    by_length = np.argsort(-lengths, kind="stable")
    longer = np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0) + 1), side="right")
    for back in range(lengths.max(initial=0) + 1):
        at = ends[by_length[: longer[back]]] - back
        if back:
            best[at] = (price[at, :, :3] + best.reshape(-1)[leads[at, :, :3]]).min(axis=2)
        for _ in range(3):  # no cheapest way inserts more than three turns in one place
            best[at] = np.minimum(best[at], INSERT_COST + best[at][:, NEXT])
    # Of the arcs that keep to the best cost, the least letter; where the way has ended, none.
    best = best.reshape(-1)
    price, leads = price.reshape(-1, 4), leads.reshape(-1, 4)
    optimal = (price < NEVER) & (price + best[leads] == best[:, None])
    letter = np.where(optimal, letters, 255).min(axis=1)
    ended = ~optimal.any(axis=1)
    letter[ended] = 0
    pointer = np.where(ended, np.arange(len(best)), leads[np.arange(len(best)), np.where(optimal, letters, 255).argmin(axis=1)])
    rank, steps, pointers = letter.astype(np.int64), (~ended).astype(np.int64), [pointer]
    starts = first * STATES
    while not ended[pointer[starts]].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        steps = steps + steps[pointer]
        pointer = pointer[pointer]
        pointers.append(pointer)
    # Each place of each audit, by the pointers whose lengths add up to its distance from the start.
    size = steps[starts]
    edges = np.concatenate([[0], np.cumsum(size)])
    offset = np.arange(edges[-1]) - np.repeat(edges[:-1], size)
    on_way = np.repeat(starts, size)
    for bit, jump in enumerate(pointers):
        on_way = np.where(offset >> bit & 1, jump[on_way], on_way)
    conversation = np.repeat(np.arange(many), size)
    rows, states = on_way // STATES - conversation, pointers[0][on_way] % STATES
    return Repairs(best[starts], letter[on_way].astype(np.uint8), rows, states, edges, rank[starts])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in tables that end where a conversation does."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if sum(map(len, waiting)) >= ROWS and len(table):
            last, ids = waiting[-1].column("id")[-1].as_py(), table.column("id").to_pylist()
            cut = next((i for i, id in enumerate(ids) if id != last), None)
            if cut is not None:
                yield pa.concat_tables([*waiting, table.slice(0, cut)]).combine_chunks()
                waiting, table = [], table.slice(cut)
        waiting.append(table)
    if sum(map(len, waiting)):
        yield pa.concat_tables(waiting).combine_chunks()


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(column.combine_chunks().dictionary_encode().indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)


def _repaired(table: pa.Table) -> pa.RecordBatch:
    ids, text, role = _codes(table.column("id")), table.column("text"), table.column("role")
    starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    many = len(starts)
    conversation = np.repeat(np.arange(many), np.diff(np.append(starts, len(ids))))
    trimmed = pc.ascii_trim(text, BLANKS)
    blank = pc.equal(trimmed, "").to_numpy()
    complete = np.logical_or.reduce([pc.ends_with(trimmed, mark).to_numpy() for mark in ".!?"])
    texts_code, roles_code = _codes(text), _codes(role)
    seen = np.unique((conversation * (roles_code.max() + 1) + roles_code) * (texts_code.max() + 1) + texts_code, return_index=True)[1]
    repeated = np.ones(len(ids), bool)
    repeated[seen] = False
    duplicate = repeated & ~blank
    truncated = ~complete & ~blank & ~duplicate
    roles, texts = role.to_pylist(), text.to_pylist()
    initials = np.array([ord(r[0]) if r else 0 for r in roles])
    sound = np.isin((initials[:-1] << 21) + initials[1:], [(ord(a) << 21) + ord(b) for a, b in ("su", "ua", "au")])
    illegal = ~sound & (conversation[1:] == conversation[:-1])
    turns = table.column("turn").to_numpy()
    given = ~np.isnan(turns.astype(float))
    gaps = np.zeros(many, np.int64)
    if given.any():
        where, turn = conversation[given], table.column("turn").combine_chunks().drop_null().to_numpy().astype(np.int64)
        new = np.concatenate([[True], where[1:] != where[:-1]])
        last = np.append(np.flatnonzero(new)[1:] - 1, len(where) - 1)
        distinct = np.bincount(where[new | np.concatenate([[True], turn[1:] != turn[:-1]])], minlength=many)
        gaps[where[new]] = turn[last] - turn[new] + 1 - distinct[where[new]]
    found = cheapest_edits(initials, blank | duplicate, truncated, starts)
    name = {USER: "user", ASSISTANT: "assistant"}
    _, one, same = np.unique(found.ranks, return_index=True, return_inverse=True)
    audits = pa.array([found.edits[found.edges[i] : found.edges[i + 1]].tobytes().decode() for i in one], pa.string()).take(pa.array(same))
    kept = []
    for a, b in zip(found.edges[:-1], found.edges[1:], strict=True):
        turns_left = []
        for edit, row, state in zip(found.edits[a:b].tolist(), found.rows[a:b].tolist(), found.states[a:b].tolist(), strict=True):
            if edit != DELETE:
                turns_left.append({"role": roles[row] if edit == KEEP else name[state], "text": "" if edit == INSERT else texts[row]})
        kept.append(turns_left)
    count = [np.bincount(conversation[flag], minlength=many) for flag in (blank, duplicate, truncated)]
    count.append(np.bincount(conversation[1:][illegal], minlength=many))
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    columns = [table.column("id").combine_chunks().take(pa.array(starts)), *map(pa.array, (gaps, *count, found.costs)), audits]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(kept, turn_type)], ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    )


def repair_conversations(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``id``, its faults, the ``cost`` and ``audit`` of its repair, and the
    ``repaired`` turns (role, text).

    Rows are taken by ``turn``, nulls first, then by role and text. A row's first fault counts:
    ``blank`` text, ``duplicate`` of an earlier role and text, or ``truncated``, without a closing
    mark at its end. ``gaps`` is the number of missing turns between the first and the last one,
    ``illegal`` that of neighbours whose roles may not follow each other. The audit has K for a kept
    row, R for one with a new role, D for a deleted one and I for an inserted turn without text.
    Null roles and texts count as one space. Rows without an id are one conversation. Other columns
    are not used, and an empty table gives no rows. The turns of one conversation are one value of
    the result, so a conversation has to fit into a task.
    """
    filled = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(to) for name, to in ((role, "role"), (text, "text"))]
    ordered = rows.select(F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"), *filled)
    ordered = ordered.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_conversations(batches):
            yield _repaired(table)

    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    kind = ordered.schema["id"].dataType.simpleString()
    found = ordered.mapInArrow(repair, f"id {kind}, {counts}, audit string, repaired array<struct<role:string,text:string>>")
    return found.withColumnRenamed("id", id)
