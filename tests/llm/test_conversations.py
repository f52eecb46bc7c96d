"""Repairs of conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

from kestrel.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string, nth int"


def cheapest(messages):
    """(cost, letters, lines) of the cheapest repair, the least letters first: every way, by cost."""
    seen, kinds = set(), []
    for role, text in messages:
        body = text.rstrip(" \t\n\v\f\r")
        kinds.append(("gone" if not body or (role, text) in seen else "cut" if body[-1] not in ".!?" else "", role, text))
        seen.add((role, text))
    heap, best = [(0, "", 0, ())], None
    done = set()
    while heap:
        cost, letters, at, out = heapq.heappop(heap)
        if best and cost > best[0]:
            break
        initials = "".join(role[:1] for role, _ in out)
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best or (cost, letters, out), (cost, letters, out))
        if (at, letters) in done or not re.fullmatch("(s?(ua)*u?)", initials):
            continue
        done.add((at, letters))
        follow = "assistant" if initials[-1:] == "u" else "user"
        if len(out) < len(kinds) + 3:
            heapq.heappush(heap, (cost + 5, letters + "I", at, (*out, (follow, ""))))
        if at < len(kinds):
            kind, role, text = kinds[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, out))
            if kind != "gone":
                extra = 5 * (kind == "cut")
                heapq.heappush(heap, (cost + extra, letters + "K", at + 1, (*out, (role, text))))
                heapq.heappush(heap, (cost + extra + 1, letters + "R", at + 1, (*out, (follow, text))))
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    # Messages made up for the test, most of them damaged.
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", "Well. \n", "One.", "Two.", "Three.", "Four."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " "]
    convs = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 8))] for c in range(250)}
    convs |= {1000 + c: [(("assistant", "user")[i % 2 == c % 2], f"{i}.") for i in range(c)] for c in range(1, 9)}
    data = [(c, t, role, text, "x", 1) for c, rows in convs.items() for t, (role, text) in enumerate(rows)]
    rng.shuffle(data)
    got = {r["conv_id"]: r for r in conversations.repair_summaries(spark.createDataFrame(data, SCHEMA)).collect()}
    assert len(got) == len(convs)
    for c, rows in convs.items():
        cost, letters, out = cheapest(rows)
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert (got[c]["cost"], got[c]["audit"], got[c]["repaired_sha256"]) == (cost, letters, hashlib.sha256(lines.encode()).hexdigest()), rows


def test_edits_of_odd_conversations(spark):
    # Messages made up for the test.
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", None), (1, 3, "assistant", "Hello."), (1, 9, "assistant", "Hello."),
            (None, 0, None, "Lost."), (2, 0, "user", "Alone?")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    edits = {}
    for r in conversations.repair_conversations(docs).orderBy("step").collect():
        edits.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"], r["fault"]))
    assert edits == {
        1: [("K", "user", "Hi.", None), ("D", None, None, "blank"), ("K", "assistant", "Hello.", None), ("D", None, None, "duplicate")],
        2: [("D", None, None, None)], None: [("D", None, None, None)]}
    one = conversations.repair_summaries(docs).where("conv_id = 1").collect()[0]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"], one["cost"]) == (5, 1, 1, 0, 2, 4)
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_summaries(empty).count() == conversations.repair_conversations(empty).count() == 0


def test_certain_edits_leave_memory():
    repair = conversations.Repair()
    for i in range(20_000):
        repair.add(i, ("user", "assistant")[i % 2] if i % 7 else "user", f"{i}.", i % 5 == 0)
        assert len(repair.waiting) < 50
    assert len(repair.finish()) < 60
