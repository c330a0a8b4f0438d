import hashlib
import itertools
import random
import re

import pytest

from clinigrid.llm.conversations import END, cheapest_chain, cheapest_edits, conversation_digests, repair_conversations, segment_plans


def plain_best(roles, marks):
    """Cheapest edits by dynamic programming over all rows, with the edits of every state compared in full."""
    order = {"": "u", "s": "u", "u": "a", "a": "u"}

    def insert(ways):
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                new = cost + 2, edits + "I"
                if new < ways.get(order[last], (1 << 30, "")):
                    ways[order[last]] = new
        return ways

    ways = insert({"": (0, "")})
    for role, mark in zip(roles, marks):
        after = {}
        for last, (cost, edits) in ways.items():
            steps = [(last, cost + 3, "D")]
            if mark != "x":
                if role == order[last] or role == "s" and last == "":
                    steps.append((role, cost + (mark == "t"), "K"))
                steps.append((order[last], cost + 2 + (mark == "t"), "R"))
            for state, total, edit in steps:
                after[state] = min(after.get(state, (1 << 30, "")), (total, edits + edit))
        ways = insert(after)
    return min(ways[s] for s in ("", "a") if s in ways)


def test_search_matches_dynamic_programming():
    pick = random.Random(3)
    cases = [("".join(r), "-" * n) for n in range(6) for r in itertools.product("sua", repeat=n)]
    cases += [("".join(pick.choices("suuuaaa-", k=n)), "".join(pick.choices("---tx", k=n))) for n in range(1, 14) for _ in range(60)]
    for roles, marks in cases:
        assert cheapest_edits(roles, marks) == plain_best(roles, marks), (roles, marks)


@pytest.mark.parametrize("roles", ["ua" * 250, "u" * 500, "s" * 500, "uaa" * 166, "-" * 500])
def test_segments_of_any_kind_end_soon(roles):
    assert cheapest_edits(roles, "-" * len(roles)) == plain_best(roles, "-" * len(roles))


def test_chained_segments_equal_the_whole():
    pick = random.Random(5)
    for _ in range(200):
        n, size = pick.randint(1, 20), pick.randint(1, 6)
        roles, marks = "".join(pick.choices("suuaa", k=n)), "".join(pick.choices("---tx", k=n))
        plans = [segment_plans(roles[k:k + size], marks[k:k + size], k == 0, k + size <= n) for k in range(0, n, size)]
        cost, chain = cheapest_chain(plans)
        assert (cost, "".join(p[k]["edits"] for p, k in zip(plans, chain))) == plain_best(roles, marks), (roles, marks, size)
        assert plans[-1][chain[-1]]["goal"] == END


def plain_repair(rows):
    """Faults, edits and repaired text of one conversation."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, marks, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1][-1] not in ".!?" else None
        seen.add((role, text))
        marks += {None: "-", "truncated": "t"}.get(fault, "x")
        if fault:
            faults[fault] += 1
    letters = [role[:1] or "-" for _, _, role, _ in rows]
    cost, audit = plain_best(letters, marks)
    lines, last, k = [], "", 0
    for edit in audit:
        if edit != "D":
            last = letters[k] if edit == "K" else "a" if last == "u" else "u"
            role = rows[k][2] if edit == "K" else {"u": "user", "a": "assistant"}[last]
            lines.append(f"{role}:{'' if edit == 'I' else rows[k][3]}")
        k += edit != "I"
    turns = {t for known, t, _, _ in rows if known}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("segment", [500, 4])
def test_conversations_match_plain_version(spark, segment):
    # Made-up chat turns, some of them broken on purpose.
    pick = random.Random(7)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why? ", "well", "", None, " \n", "Fine.\n", "ñ »"]
    rows = [(c, pick.choice([None, *range(6)]), pick.choices(roles, [9, 9, 2, 1, 1, 1])[0],
             pick.choice(texts) if pick.random() < 0.5 else f"Turn {pick.random()}.", "extra", 1)
            for c in range(60) for _ in range(pick.choice([1, 2, 5, 9, 30]))]
    rows += [(99, k, ("user", "assistant")[k % 2], "ok." if k % 3 else f"{k}", "extra", 1) for k in range(1300)]
    rows += [(None, 1, "user", "Lost.", "extra", 1)]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string, seq int"), segment)
    digests = conversation_digests(found.messages).withColumnRenamed("conv", "c")
    joined = found.conversations.join(digests, digests["c"] == found.conversations["conv"], "left").drop("c").collect()
    empty = hashlib.sha256(b"").hexdigest()
    expected = {c: plain_repair([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows} - {None}}
    assert len(joined) == len(expected)
    for row in joined:
        assert (*row[1:-1], row["sha256"] or empty) == expected[row["conv"]], row["conv"]


def test_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert not found.conversations.collect() and not conversation_digests(found.messages).collect()
