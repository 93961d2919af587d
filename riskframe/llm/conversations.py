"""Repair of chat transcripts by the cheapest edits.

A good transcript is empty, or alternates between user and assistant, with a
system message first at most, and ends with the assistant. Turns are kept,
given another role, deleted or inserted, each at a cost.

Costs to the end are worked out backwards. The edits of all cheapest ways are
then ranked by their first letter, by two letters, by four, and so on, each
time from pairs of earlier ranks, while pointers double their reach. Equal
ranks mean equal audits, so each different audit is spelled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of edits, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: States: nothing yet, after system, after user, after assistant. A transcript may end in the first and last.
NEXT = np.array([2, 2, 3, 2])
ENDS = np.array([0, 2 * INSERT, INSERT, 0])
#: State after keeping a system, user, assistant or other turn in each state; -1 where it does not fit.
KEEP = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
BLANK = " \t\n\x0b\x0c\r"
FINDINGS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def settle(costs: np.ndarray) -> np.ndarray:
    """Costs by state when turns may also be inserted; two in a row lead back to the same state."""
    user, assistant = np.minimum(costs[..., 2], costs[..., 3] + INSERT), np.minimum(costs[..., 3], costs[..., 2] + INSERT)
    return np.stack([np.minimum(costs[..., 0], user + INSERT), np.minimum(costs[..., 1], user + INSERT), user, assistant], -1)


def cheapest_edits(sizes: np.ndarray, role: np.ndarray, lost: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and least audit of each transcript.

    ``sizes`` are their numbers of turns; the other arrays hold the turns of all:
    role (0 system, 1 user, 2 assistant, 3 other), whether a turn must go, and whether it is truncated.
    """
    high = 1 << 60
    spots = sizes + 1  # places between turns, with both ends
    last = np.cumsum(spots) - 1
    first = last - sizes
    turn = np.setdiff1d(np.arange(spots.sum()), last, assume_unique=True)  # the place before each turn
    kept = np.full((spots.sum(), 4), -1)
    kept[turn] = np.where(lost[:, None], -1, KEEP[:, role].T)
    rerole, keep = np.full(spots.sum(), high), np.zeros(spots.sum(), np.int64)
    keep[turn] = cut * TRUNCATED
    rerole[turn] = np.where(lost, high, REROLE + cut * TRUNCATED)

    costs = np.full((spots.sum(), 4), high)
    costs[last] = ENDS
    longest = np.argsort(-sizes, kind="stable")
    for back in range(1, int(sizes.max(initial=0)) + 1):
        at = last[longest[:np.searchsorted(-sizes[longest], -back, side="right")]] - back
        after = costs[at + 1]
        stay = np.where(kept[at] < 0, high, np.take_along_axis(after, np.maximum(kept[at], 0), 1) + keep[at, None])
        costs[at] = settle(np.minimum(np.minimum(after + DELETE, after[:, NEXT] + rerole[at, None]), stay))

    # nodes are (place, state); of a node's cheapest edits the one with the least letter begins its least audit
    node = np.arange(costs.size).reshape(costs.shape)
    rank, jump = np.zeros_like(node), node.copy()

    def offer(letter: int, rows: np.ndarray, target: np.ndarray, cost: np.ndarray) -> None:
        best = cost == costs[rows]
        rank[rows] = np.where(best, letter, rank[rows])
        jump[rows] = np.where(best, target, jump[rows])

    after = costs[turn + 1]
    everywhere = np.arange(len(costs))
    offer(4, turn, node[turn + 1][:, NEXT], after[:, NEXT] + rerole[turn, None])
    stay = np.maximum(kept[turn], 0)
    offer(3, turn, np.take_along_axis(node[turn + 1], stay, 1),
          np.where(kept[turn] < 0, high, np.take_along_axis(after, stay, 1) + keep[turn, None]))
    offer(2, everywhere, node[:, NEXT], costs[:, NEXT] + INSERT)
    offer(1, turn, node[turn + 1], after + DELETE)

    letter, rank, jump, start = rank.ravel(), rank.ravel(), jump.ravel(), node[first, 0]
    jumps = [jump]
    while letter[jumps[-1][start]].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    _, one, same = np.unique(rank[start], return_index=True, return_inverse=True)
    path = start[one][:, None]
    for jump in jumps:
        path = np.concatenate([path, jump[path]], axis=1)
    audits = [row.tobytes().rstrip(b"\0").decode() for row in LETTERS[letter[path]]]
    return costs[first, 0], [audits[i] for i in same]


def examine(turns: pd.DataFrame) -> pd.DataFrame:
    """The columns of ``FINDINGS`` for whole transcripts; ``turns`` are ordered, with ``chat`` numbered from 0."""
    chat, role = turns["chat"].to_numpy(), turns["_role"].to_numpy(np.int64)
    blank = turns["_blank"].to_numpy(bool)
    twice = turns.duplicated(["chat", "_digest"]).to_numpy() & ~blank
    cut = turns["_cut"].to_numpy(bool) & ~blank & ~twice
    sizes = np.bincount(chat)
    pair = role[:-1] * 4 + role[1:]
    illegal = (chat[:-1] == chat[1:]) & ~np.isin(pair, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
    number = turns.groupby("chat")["_turn"].agg(["min", "max", "nunique"])
    total = lambda flags, of=chat: np.bincount(of, flags, len(sizes)).astype(np.int64)
    out = pd.DataFrame({"gaps": (number["max"] - number["min"] + 1 - number["nunique"]).fillna(0).astype("int64"), "blank": total(blank),
                        "duplicate": total(twice), "truncated": total(cut), "illegal": total(illegal, chat[:-1]), "cost": 0, "audit": ""})
    width = np.frexp(sizes)[1]  # transcripts of like length go together, so that a long one doesn't widen the others' table
    for bits in np.unique(width):
        some = np.flatnonzero(width == bits)
        mine = width[chat] == bits
        out.loc[some, "cost"], out.loc[some, "audit"] = cheapest_edits(sizes[some], role[mine], (blank | twice)[mine], cut[mine])
    return out


def whole_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut only where ``_chat`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column("_chat")
        if held and held[-1].column("_chat")[-1] != names[0]:
            yield pa.Table.from_batches(held)
            held = []
        codes = names.dictionary_encode().indices.to_numpy()
        at = int(np.flatnonzero(codes != codes[-1]).max(initial=-1)) + 1
        if at:
            yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held = []
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def ordered_turns(turns: DataFrame, chat: str, *columns: Column | str, order: tuple[str, ...] = ()) -> DataFrame:
    """Turns by transcript and turn number, nulls first; turns that share a number go by role and text.

    ``order`` names columns that count before the turn number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(chat).cast("string")), F.lit("")).alias("_chat"), F.col("turn").alias("_turn"),
        role.alias("_name"), F.substring(text, 1, 40).alias("_start"), F.md5(F.concat(role, F.lit("\0"), text)).alias("_digest"), *columns)
    return known.repartition("_chat").sortWithinPartitions("_chat", *order, "_turn", "_name", "_start", "_digest")


def find_edits(turns: DataFrame, chat: str = "conv_id") -> DataFrame:
    """One row per transcript: what is wrong with it, the least cost of repair, and the edits.

    ``turns`` has turn, role and text beside the transcript's id; other columns are
    ignored. ``audit`` has a letter for each edit in order: Keep, Rerole, Delete or
    Insert. Of equally cheap ways the one first in the alphabet counts. Null
    texts are blank, null roles unknown, and rows without an id are one transcript.
    A turn's first fault counts: blank, duplicate of an earlier turn, truncated.
    Only some 50 bytes of each turn are held, whatever its length.
    """
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANK))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    small = ordered_turns(turns, chat, role.alias("_role"), (body == "").alias("_blank"),
                          (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("_cut"), F.col(chat).alias("_id"))
    names = [c.split()[0] for c in FINDINGS.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_chats(batches):
            codes = table.column("_chat").combine_chunks().dictionary_encode().indices.to_numpy()
            found = examine(table.select(["_turn", "_digest", "_role", "_blank", "_cut"]).to_pandas(
                types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int64Dtype()}.get).assign(chat=codes))
            ids = table.column("_id").combine_chunks().take(pa.array(np.unique(codes, return_index=True)[1]))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[c]) for c in names)], [chat, *names])

    kind = turns.schema[chat].dataType.simpleString()
    return small.select("_chat", "_turn", "_digest", "_role", "_blank", "_cut", "_id").mapInArrow(find, f"`{chat}` {kind}, {FINDINGS}")


def apply_edits(turns: DataFrame, edits: DataFrame, chat: str = "conv_id") -> DataFrame:
    """The repaired turns (id, place, role, text), given what ``find_edits`` found in them.

    A transcript's turns stand together and in order. Texts pass through one by one,
    so a very long transcript needs no more memory than others.
    """
    kind = turns.schema[chat].dataType.simpleString()
    rows = turns.select(chat, "turn", "role", "text", F.lit(None).cast("string").alias("_audit")).unionByName(
        edits.select(chat, F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("role"),
                     F.lit(None).cast("string").alias("text"), F.col("audit").alias("_audit")))
    ordered = ordered_turns(rows, chat, F.col(chat).alias("_id"), "role", "text", "_audit", F.isnull("_audit").alias("_is_turn"),
                            order=("_is_turn",))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ident, audit, at, tail, place, last = None, "", 0, 0, 0, ""
        out: list[tuple] = []

        def add(role: str | None, text: str) -> None:
            nonlocal place, last
            last = role or ("assistant" if last[:1] == "u" else "user")
            out.append((ident, place, last, text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                add(None, "")
                at += 1

        def done(kinds: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (kinds, pa.int64(), pa.string(), pa.string()))],
                                              [chat, "place", "role", "text"])

        for batch in batches:
            for row_id, role, text, edits_here in zip(*(batch.column(c).to_pylist() for c in ("_id", "role", "text", "_audit"))):
                if edits_here is not None:
                    ident, audit, at, place, last = row_id, edits_here, 0, 0, ""
                    tail = len(audit.rstrip("I"))
                else:
                    insert()
                    if audit[at] != "D":
                        add(role if audit[at] == "K" else None, text or "")
                    at += 1
                if at == tail:
                    insert()
            yield done(batch.column("_id").type)

    return ordered.select("_id", "role", "text", "_audit").mapInArrow(apply, f"`{chat}` {kind}, place long, role string, text string")


def digest_turns(repaired: DataFrame, chat: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired transcript's ``role:text`` lines; takes what ``apply_edits`` returns, as it is."""
    kind = repaired.schema[chat].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, ident, out = None, None, []
        for batch in batches:
            for row_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if state:
                        out.append((ident, state.hexdigest()))
                    state, ident = hashlib.sha256(), row_id
                state.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield as_batch(out, batch.column(0).type)
            out = []
        if state:
            yield as_batch([(ident, state.hexdigest())], batch.column(0).type)

    def as_batch(rows: list[tuple], kinds: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*rows) if rows else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, kinds), pa.array(digests, pa.string())], [chat, "repaired_sha256"])

    return repaired.mapInArrow(digest, f"`{chat}` {kind}, repaired_sha256 string")
