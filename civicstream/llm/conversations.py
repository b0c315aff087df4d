"""Repair of conversations whose turns don't alternate as they should.

A good conversation is empty, or has pairs of a user's and an assistant's turn,
with a system turn before them or not. Faulty rows are deleted, and the cheapest
edits make a good conversation of the rest. Several repairs may cost the same;
then the one whose audit (the initials of its edits in order) comes first counts.

All rows are sorted once. A conversation's repair needs one letter a row, and
its texts pass by as a stream afterwards, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstream.llm.shared import materialise

REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: Rows whose letters are put together at once.
BLOCK_ROWS = 1 << 16

KINDS = "sua"  # initials of roles; any other is kind 3
FAULTS = ["", "blank", "duplicate", "truncated"]
#: What a repair may be waiting for: a system turn, the first user turn after one, an assistant's turn, a user's turn or the end.
SYSTEM, FIRST, ANSWER, NEXT = range(4)
#: Where a turn of each kind leads from each of these; -1 where it can't stand.
AFTER = np.array([[FIRST, -1, -1, -1], [-1, ANSWER, -1, -1], [-1, -1, NEXT, -1], [-1, ANSWER, -1, -1]])
#: The edits in the order of their initials.
EDITS = "DIKR"
FAR = 1 << 60


def _costs(kind: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """The cheapest repair of the rows from each place on, for each state before them."""
    away = [FAR, 0, 0, 0]
    places = [[FAR, 2 * INSERT, INSERT, 0]]
    deleted, truncated = (fault == 1) | (fault == 2), fault == 3
    for k, gone, extra in zip(kind[::-1].tolist(), deleted[::-1].tolist(), truncated[::-1].tolist(), strict=True):
        system, first, answer, following = places[-1]
        away = [system + DELETE, first + DELETE, answer + DELETE, following + DELETE]
        if not gone:
            keep = UNFINISHED if extra else 0
            if k == 0:
                away[SYSTEM] = min(away[SYSTEM], first + keep)
            away[FIRST] = min(away[FIRST], answer + keep + (0 if k == 1 else REROLE))
            away[ANSWER] = min(away[ANSWER], following + keep + (0 if k == 2 else REROLE))
            away[NEXT] = min(away[NEXT], answer + keep + (0 if k == 1 else REROLE))
        for _ in range(2):  # an inserted turn, or two of them
            away[FIRST] = min(away[FIRST], away[ANSWER] + INSERT)
            away[NEXT] = min(away[NEXT], away[ANSWER] + INSERT)
            away[ANSWER] = min(away[ANSWER], away[NEXT] + INSERT)
        places.append(away)
    return np.array(places[::-1])


def least_audits(conversations: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, str]]:
    """Cost and audit of each conversation's cheapest repair, given the kinds and faults of its rows.

    A node is a place between rows and a state. Its arcs are the edits that
    keep to the cheapest cost, and the one with the least initial is its first
    step. Nodes are ranked by the first letter of their audit, then by two, four
    and so on: the rank of the letters up to there and that of the node they lead
    to. So the ranks of the two states a conversation may begin in tell which
    has the lesser audit, and the doubled pointers give all its steps.
    """
    sizes = np.array([len(kind) + 1 for kind, _ in conversations])
    ends = np.cumsum(sizes)
    costs = np.concatenate([_costs(*c) for c in conversations])
    pad = lambda part: np.concatenate([np.append(c[part], 0) for c in conversations]).astype(np.int64)
    kind, fault = pad(0), pad(1)
    last = np.zeros(len(kind), bool)
    last[ends - 1] = True
    place = np.arange(len(kind))
    beyond = np.where(last, place, place + 1)

    letter = np.full((len(kind), 4), len(EDITS))
    target = place[:, None] * 4 + np.arange(4)
    kept = ~last & (fault != 1) & (fault != 2)
    extra = np.where(fault == 3, UNFINISHED, 0)
    for state in range(4):
        role = 2 if state == ANSWER else 1  # what a changed or an inserted turn would be
        after, stays = AFTER[state][kind], AFTER[state][role]
        arcs = {
            "R": (kept & (state != SYSTEM), beyond, np.full(len(kind), stays), REROLE + extra),
            "K": (kept & (after >= 0), beyond, after, extra),
            "I": (np.full(len(kind), state != SYSTEM), place, np.full(len(kind), stays), INSERT),
            "D": (~last, beyond, np.full(len(kind), state), DELETE),
        }
        for edit, (allowed, to, into, cost) in arcs.items():  # the least initial comes last and stays
            best = allowed & (costs[to, into] + cost == costs[:, state]) & (costs[:, state] < FAR)
            letter[best, state] = EDITS.index(edit)
            target[best, state] = (to * 4 + into)[best]
    # The end of an audit comes before any letter, and leads to itself.
    end = (ends - 1) * 4 + NEXT
    letter, jump = letter.ravel() + 1, target.ravel()
    letter[end] = 0

    rank, jumps = letter, []
    while True:
        jumps.append(jump)
        rank = np.unique(rank * (len(rank) + len(EDITS) + 2) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        starts = (ends - sizes) * 4
        paths = np.where(costs[ends - sizes, SYSTEM] < costs[ends - sizes, NEXT], SYSTEM, NEXT)
        tied = costs[ends - sizes, SYSTEM] == costs[ends - sizes, NEXT]
        paths = starts + np.where(tied & (rank[starts + SYSTEM] < rank[starts + NEXT]), SYSTEM, paths)
        if (jump[paths] == end).all() and (~tied | (jump[starts + SYSTEM] == end)).all():
            break

    total = costs.ravel()[paths]
    steps = paths[:, None]
    for jump in jumps[::-1]:
        steps = np.stack([steps, jump[steps]], axis=2).reshape(len(steps), -1)
    initials = np.frombuffer(b"\0" + EDITS.encode(), np.uint8)[letter[steps]]
    return [(int(cost), row.tobytes().rstrip(b"\0").decode()) for cost, row in zip(total, initials, strict=True)]


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and audit of conversations given by the letters of their rows."""
    for batch in batches:
        codes = [np.frombuffer(letters.encode(), np.uint8) - ord("A") for letters in batch.column("letters").to_pylist()]
        rows: list[dict] = [{} for _ in codes]
        # Conversations of about one length go together: paths are laid out side by side.
        groups: dict[int, list[int]] = {}
        for i, code in enumerate(codes):
            groups.setdefault(len(code).bit_length(), []).append(i)
        for members in groups.values():
            for i, (cost, audit) in zip(members, least_audits([(codes[i] // 4, codes[i] % 4) for i in members]), strict=True):
                kind, fault = codes[i] // 4, codes[i] % 4
                pairs = kind[:-1] * 4 + kind[1:]
                rows[i] = {name: int((fault == n).sum()) for n, name in enumerate(FAULTS) if n}
                rows[i] |= {"illegal": int((~np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])).sum()), "cost": cost, "audit": audit}
        schema = pa.schema([(name, pa.int64()) for name in [*FAULTS[1:], "illegal", "cost"]] + [("audit", pa.string())])
        done = pa.RecordBatch.from_pylist(rows, schema)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *done.columns], ["conv_id", *schema.names])


def repaired_turns(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of every turn of the repaired conversation, given its edits and rows in order."""
    expected = "user"
    for edit in audit:
        if edit == "I":
            role, text = expected, ""
        else:
            role, text = next(rows)
            if edit == "D":
                continue
            role = role if edit == "K" else expected
        expected = "assistant" if role[:1] == "u" else "user"
        yield f"{role}:{text}"


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each repaired conversation: its audit comes first and its rows follow in order."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True))
    done: list[tuple] = []
    for conv_id, audit, _, _ in rows:
        digest, between = hashlib.sha256(), b""
        for turn in repaired_turns(audit, ((role, text) for _, _, role, text in rows)):
            digest.update(between + turn.encode())
            between = b"\n"
        done.append((conv_id, digest.hexdigest()))
        if len(done) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done])], ["conv_id", "repaired_sha256"])
            done = []
    yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])


def _letter(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "", 3).otherwise((F.position(initial, F.lit(KINDS)) + 3) % 4)
    return F.char(F.lit(ord("A")) + kind * 4 + fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; rows are taken by turn, those
    without one first and equal ones by role and text. Each row has one fault at
    most: ``blank``, ``duplicate`` (role and text as in an earlier row) or
    ``truncated`` (no full stop, exclamation or question mark at the end).
    ``gaps`` counts turns that are missing between the first and the last,
    ``illegal`` neighbours that can't follow one another. ``cost`` is that of
    the edits in ``audit``: Keep 0, Rerole 2, Insert an empty turn 2, Delete 3,
    and 1 for every truncated row that stays. Blank and duplicate rows are
    deleted. ``repaired_sha256`` is taken of the repaired turns as lines of
    ``role:text``.

    Null roles and texts count as empty. Rows without a conv_id are one conversation.
    """
    ordered = ["conv_id", "turn", "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    # Ranges of rows, not of conversations: a very long one is sorted by several tasks.
    rows = rows.repartitionByRange(*ordered).sortWithinPartitions(*ordered).withColumn("at", F.monotonically_increasing_id())
    rows = materialise(rows, "turns")

    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), -1, 1)
    marked = rows.select("conv_id", "turn", "role", "at", last.alias("last"), F.sha2(F.encode(F.concat("role", F.lit("\0"), "text"), "UTF-8"), 256).alias("content"))
    first = marked.groupBy("conv_id", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = F.when(F.col("last") == "", 1).when(F.col("is_first").isNull(), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    marked = marked.join(first, "at", "left").select("conv_id", "at", _letter(F.col("role"), fault).alias("letter"))

    def joined(value: str, *keys: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*keys, value))), lambda s: s[value]), "")

    blocks = marked.groupBy("conv_id", F.floor(F.col("at") / BLOCK_ROWS).alias("block")).agg(joined("letter", F.col("at")).alias("letters"))
    letters = blocks.groupBy("conv_id").agg(joined("letters", F.col("block")).alias("letters"))
    counts = ", ".join(f"{name} long" for name in [*FAULTS[1:], "illegal", "cost"])
    audits = materialise(letters.mapInArrow(_audit_batches, f"conv_id long, {counts}, audit string"), "audits")

    stream = audits.select("conv_id", F.lit(-1).cast("long").alias("at"), "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    stream = stream.unionByName(rows.select("conv_id", "at", F.lit("").alias("audit"), "role", "text"))
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", "at")
    digests = stream.select("conv_id", "audit", "role", "text").mapInArrow(_digest_batches, "conv_id long, repaired_sha256 string")

    numbers = rows.filter("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.lit(1).alias("n"))
    gaps = numbers.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    found = audits.alias("a").join(digests.alias("d"), F.expr("a.conv_id <=> d.conv_id")).join(gaps.alias("g"), F.expr("a.conv_id <=> g.conv_id"), "left")
    return found.select("a.conv_id", F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), *FAULTS[1:], "illegal", "cost", "audit", "repaired_sha256")
