"""Repairs of made-up conversations against a search through all edits."""

import hashlib
import random
import re

import numpy as np

from civicstream.llm import conversations

COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def all_repairs(rows: list[tuple[str, str, str]], most: int):
    """Every edit of ``role, text, fault`` rows up to a cost: cost, audit and turns."""

    def go(i: int, cost: int, audit: str, turns: tuple, inserted: int):
        if cost > most:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join((role or "?")[0] for role, _ in turns)):
            yield cost, audit, turns
        if inserted < 2:
            for role in ("user", "assistant"):
                yield from go(i, cost + 2, audit + "I", (*turns, (role, "")), inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            yield from go(i + 1, cost + 3, audit + "D", turns, 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                yield from go(i + 1, cost + extra, audit + "K", (*turns, (role, text)), 0)
                for other in ("user", "assistant"):
                    yield from go(i + 1, cost + 2 + extra, audit + "R", (*turns, (other, text)), 0)

    return go(0, 0, "", (), 0)


def plain_repair(rows: list[tuple]) -> tuple:
    """``turn, role, text`` rows of one conversation to what is expected of them."""
    rows = sorted([(t is not None, t or 0, role or "", text or "") for t, role, text in rows])
    seen, marked = set(), []
    for _, _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
    most = 3
    while not (repairs := list(all_repairs(marked, most))):
        most += 3
    cost, audit, turns = min(repairs)
    assert {t for c, a, t in repairs if (c, a) == (cost, audit)} == {turns}
    numbers = {n for known, n, _, _ in rows if known}
    initials = [(role or "?")[0] for _, _, role, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(sum(f == fault for _, _, f in marked) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest(),
    )


def made_up_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(5)
    found: dict[int | None, list[tuple]] = {
        1: [(0, "system", "Be brief."), (1, "user", "Late?"), (2, "assistant", "No.")],
        2: [(0, "system", "Be brief.")],
        3: [(None, None, None)],
        4: [(None, "user", "b."), (None, "user", "a."), (7, "assistant", "é"), (3, "assistant", "c. \n")],
        5: [(0, "", "x."), (0, "", "x."), (0, " ", "\t")],
        None: [(1, "user", "Who?"), (5, "assistant", "a\nb:c!")],
    }
    for i in range(10, 90):
        texts = ["Yes.", "No!", "Why", "", "\x0b ", "中文。", "Tram?"]
        found[i] = [(rng.choice([n, n, n, 2, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts)) for n in range(rng.randint(1, 5))]
    return found


def test_repairs(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_ROWS", 2)
    made_up = made_up_conversations()
    rows = [(conv_id, *row, "x") for conv_id, turns in made_up.items() for row in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in conversations.repair_conversations(table).collect()}
    assert found == {conv_id: plain_repair(turns) for conv_id, turns in made_up.items()}


def test_long_conversations():
    """The least of all audits by direct comparison, for each place and role that may come next."""
    rng = np.random.default_rng(3)
    for size in (0, 1, 300, 2000):
        kind, fault = rng.integers(0, 4, size), rng.choice([0, 0, 0, 1, 2, 3], size)
        # Cost and audit from a place on by what may come next: s, u of a pair that must come, a, or u or the end.
        least = {"s": (9**9, ""), "u!": (4, "II"), "a": (2, "I"), "u": (0, "")}
        following = {"u!": "a", "a": "u", "u": "a"}
        for k, f in zip(kind[::-1], fault[::-1], strict=True):
            after, least = least, {}
            for state in ("s", "u!", "a", "u"):
                options = [(after[state][0] + 3, "D" + after[state][1])]
                if f in (0, 3):
                    if "sua?"[k] == state[0]:
                        cost, audit = after["u!" if state == "s" else following[state]]
                        options.append((cost + (f == 3), "K" + audit))
                    if state != "s":
                        cost, audit = after[following[state]]
                        options.append((cost + 2 + (f == 3), "R" + audit))
                least[state] = min(options)
            for _ in range(2):
                for state, into in following.items():
                    least[state] = min(least[state], (least[into][0] + 2, "I" + least[into][1]))
        assert conversations.least_audits([(kind, fault)]) == [min(least["s"], least["u"])]


def test_no_rows(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
