"""Repairs the structure of conversations at the least cost.

A conversation should be an optional system turn and then user and assistant turns in
alternation, each with a text that is new and complete.  Rows are kept, given another
role or deleted, and empty turns are inserted.  What can follow each row is a lattice: its
nodes are a row and the role seen last, its arcs are edits with whole-number costs.

The cheapest edits are found with the auction algorithm for shortest paths.  Every node
has a price, and a path grows from a node along an arc that is worth its cost (extension)
or, if there is none, raises the price of its last node and steps back (contraction).
The nodes of later rows come first, so paths soon meet nodes whose prices are final.  In
the end a node's price is its distance to the end, and the arcs that are exactly worth
their cost are those of the cheapest repairs; of these the alphabetically first is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\v\f\r"
#: Costs of giving another role, deleting, keeping an incomplete text, and inserting an empty turn.
REROLE, DELETE, INCOMPLETE, INSERT = 1, 2, 5, 5
#: For what was seen last (nothing, system, user, assistant), what each role that may follow leads to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that another role or an inserted turn gets there.
DUE = ("user", "user", "assistant", "user")
#: A conversation may end after these.
LAST = (0, 3)
#: Adjacent roles that are in order.
IN_ORDER = frozenset(("su", "ua", "au"))


def _edits(rows: str, node: int) -> list[tuple[str, int, int]]:
    """The arcs of a node: letter, cost and the node it leads to.  Node 4 * i + s is row i after state s."""
    row, state = divmod(node, 4)
    due = FOLLOWS[state][DUE[state][0]]
    arcs = [("I", INSERT, 4 * row + due)]
    if row == len(rows):
        return arcs + [("", 0, 4 * row + 4)] if state in LAST else arcs
    arcs.append(("D", DELETE, node + 4))
    if rows[row] != "-":
        extra = INCOMPLETE if rows[row].isupper() else 0
        arcs.append(("R", REROLE + extra, 4 * row + 4 + due))
        kept = FOLLOWS[state].get(rows[row].lower())
        if kept is not None:
            arcs.append(("K", extra, 4 * row + 4 + kept))
    return arcs


def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and the edits in order: Keep, Rerole, Delete, Insert.

    A row is written as the first letter of its role (``s``, ``u``, ``a``, else ``x``), as a capital
    if its text is incomplete, or as ``-`` if it must be deleted.
    """
    end = 4 * len(rows) + 4
    prices = [0] * (end + 1)
    final = bytearray(end + 1)
    final[end] = 1
    for first in range(end - 4, -1, -4):
        # No arc from these nodes is worth less than the cheapest later node.
        prices[first : first + 4] = [min(prices[first + 4 : first + 8])] * 4
        for start in range(first, first + 4):
            path = [start]
            while not final[path[-1]]:
                price, onward = min((cost + prices[to], to) for _, cost, to in _edits(rows, path[-1]))
                if price == prices[path[-1]]:
                    path.append(onward)
                else:
                    prices[path[-1]] = price
                    if len(path) > 1:
                        path.pop()
            for node in path:
                final[node] = 1
    letters, node = [], 0
    while node != end:
        letter, node = min((letter, to) for letter, cost, to in _edits(rows, node) if prices[node] == cost + prices[to])
        letters.append(letter)
    return prices[0], "".join(letters)


_short_repairs = lru_cache(maxsize=100_000)(cheapest_edits)


def repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple[list[int], str, list[tuple[str, str]]]:
    """One conversation's counts, edits and repaired rows; see :func:`repair_conversations`."""
    seen, rows = set(), []
    for role, text in zip(roles, texts):
        stripped = text.strip(WHITE_SPACE)
        if not stripped:
            rows.append("-b")
        elif (role, text) in seen:
            rows.append("-d")
        else:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
            rows.append(initial if stripped[-1] in ".!?" else initial.upper() + "t")
        seen.add((role, text))
    faults = [row[1:] for row in rows]
    letters = "".join(row[0] for row in rows)
    cost, audit = (_short_repairs if len(letters) <= 40 else cheapest_edits)(letters)
    repaired, state, at = [], 0, 0
    for edit in audit:
        if edit == "K":
            repaired.append((roles[at], texts[at]))
        elif edit != "D":
            repaired.append((DUE[state], texts[at] if edit == "R" else ""))
        if edit != "D":
            state = FOLLOWS[state][repaired[-1][0][0]]
        at += edit != "I"
    known = {turn for turn in turns if turn is not None}
    counts = [
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(faults.count(fault) for fault in "bdt"),
        sum(a[:1] + b[:1] not in IN_ORDER for a, b in zip(roles, roles[1:])),
        cost,
    ]
    return counts, audit, repaired


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, list[list]]]:
    """Each conversation's id and its columns of turns, roles and texts, from rows in order."""
    current, columns = None, None
    for batch in batches:
        ids = batch.column(0)
        if not len(ids):
            continue
        names = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(names)) + 1).tolist(), len(names)]
        rows = [column.to_pylist() for column in batch.columns[1:]]
        for a, b in zip(starts, starts[1:]):
            if columns is not None and current.as_py() == ids[a].as_py():
                for column, more in zip(columns, rows):
                    column += more[a:b]
            else:
                if columns is not None:
                    yield current, columns
                current, columns = ids[a], [column[a:b] for column in rows]
    if columns is not None:
        yield current, columns


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repair every conversation: an optional system turn, then pairs of user and assistant turns, or nothing.

    Rows count in the order of their turns, nulls first; equal turns by role and text.  A
    row's first fault counts: blank (only white space), duplicate (role and text seen
    earlier) or truncated (does not end with ``.``, ``!`` or ``?``).  Blank and duplicate rows
    are deleted.  Null roles and texts are taken as empty, so such texts are blank.

    Returns the id column; ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles are out of
    order), ``cost``; ``audit``, the edits' initials; and ``repaired``, an array of role and text.
    Rows with a null id are one conversation.  An empty table gives an empty result.  Other
    columns are not carried, so their names cannot clash.

    Rows are sorted by Spark and read one conversation at a time.  A repaired conversation is one
    value, so each must fit in a task's memory.
    """
    rows = conversations.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType(
        [rows.schema["id"], *(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("audit", T.StringType()),
         T.StructField("repaired", T.ArrayType(turn))]
    )

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, results, size = [], [], 0
        for name, columns in _conversations(batches):
            ids.append(name)
            results.append(repair(*columns))
            size += sum(map(len, columns[2])) + 100 * len(columns[2])
            if size > 4 << 20:
                yield _record_batch(ids, results, schema.names)
                ids, results, size = [], [], 0
        if ids:
            yield _record_batch(ids, results, schema.names)

    return ordered.mapInArrow(repair_all, schema).withColumnRenamed("id", id_col)


def _record_batch(ids: list[pa.Scalar], results: list[tuple], names: list[str]) -> pa.RecordBatch:
    counts, audits, repaired = zip(*results)
    ends = np.cumsum([0, *map(len, repaired)])
    turns = [turn for rows in repaired for turn in rows]
    fields = [pa.array([turn[i] for turn in turns], pa.string()) for i in (0, 1)]
    turns = pa.StructArray.from_arrays(fields, names=["role", "text"])
    columns = [pa.array([name.as_py() for name in ids], ids[0].type), *(pa.array(column, pa.int64()) for column in zip(*counts))]
    columns += [pa.array(audits, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), turns)]
    return pa.RecordBatch.from_arrays(columns, names=names)
