import random
import re
from itertools import product

from verbaspark.llm.conversations import arcs, cheapest_edits, repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns: list, most: int) -> dict:
    """Cheapest cost of each edit string by trying all edits, with at most ``most`` turns inserted at a place."""
    gaps = ["".join(g) for n in range(most + 1) for g in product("ua", repeat=n)]
    found = {}

    def extend(place: int, roles: str, letters: str, cost: int) -> None:
        for gap in gaps:
            grown, written, paid = roles + gap, letters + "I" * len(gap), cost + 3 * len(gap)
            if place == len(turns):
                if SOUND.fullmatch(grown):
                    found[written] = min(paid, found.get(written, paid))
                continue
            initial, fault = turns[place]
            extend(place + 1, grown, written + "D", paid + 4)
            if fault in (None, "truncated"):
                late = 3 * (fault == "truncated")
                extend(place + 1, grown + initial, written + "K", paid + late)
                for role in "ua":
                    extend(place + 1, grown + role, written + "R", paid + late + 3)

    extend(0, "", "", 0)
    return found


def test_edits_are_the_first_of_the_cheapest():
    draw = random.Random(11)
    for _ in range(120):
        turns = [(draw.choice("uuaas "), draw.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 3))]
        costs = every_repair(turns, 2)
        cheapest = min(costs.values())
        assert cheapest_edits([arcs(*t) for t in turns]) == min(letters for letters, cost in costs.items() if cost == cheapest), turns


def least_cost(turns: list) -> int:
    """Cost of the cheapest repair by dynamic programming over prefixes."""
    best = {"": 0}
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def inserted(costs):
        for _ in range(3):
            for state, cost in list(costs.items()):
                costs[follow[state]] = min(costs.get(follow[state], 10**9), cost + 3)
        return costs

    for initial, fault in turns:
        after = {}
        for state, cost in inserted(best).items():
            options = [(state, 4)]
            if fault in (None, "truncated"):
                late = 3 * (fault == "truncated")
                options.append((follow[state], 3 + late))
                if initial == follow[state] or (initial == "s" and state == ""):
                    options.append((initial, late))
            for to, more in options:
                after[to] = min(after.get(to, 10**9), cost + more)
        best = after
    best = inserted(best)
    return min(best.get("", 10**9), best["a"])


def cost_of(edits: str, turns: list) -> int:
    rows = iter(turns)
    return sum(3 if e == "I" else {"K": 0, "R": 3, "D": 4}[e] + 3 * (next(rows)[1] == "truncated" and e != "D") for e in edits)


def test_long_conversations_cost_the_least():
    draw = random.Random(7)
    for size in (15, 16, 17, 33, 400, 3000):
        turns = [(draw.choice("uaua us"), draw.choice([None] * 8 + ["truncated", "blank"])) for _ in range(size)]
        assert cost_of(cheapest_edits([arcs(*t) for t in turns]), turns) == least_cost(turns)


def test_repaired_turns_and_report(spark):
    """The conversations are made up for the test."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"), (1, 5, "user", " \n"),
            (2, None, "assistant", None), (2, 3, None, "Who am I?"), (None, 1, "user", "No id."), (3, 0, "user", "A" * 50_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "turn AS fault", "role AS id")
    turns = repair_conversations(table)
    by_id = {key: [(r.edit, r.fault, r.role, r.text) for r in turns.collect() if r.id == key] for key in (1, 2, 3, None)}
    assert by_id[1] == [("K", None, "system", "Be kind."), ("K", None, "user", "Hello?"), ("D", "duplicate", None, "Hello?"),
                        ("K", "truncated", "assistant", "Hi"), ("D", "blank", None, " \n")]
    assert by_id[2] == [("D", "blank", None, ""), ("D", None, None, "Who am I?")]
    assert by_id[3] == [("K", None, "user", "A" * 50_000 + "."), ("I", None, "assistant", "")]
    report = {r.id: r.asDict() for r in repair_report(turns).collect()}
    assert {k: report[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 11, "audit": "KKDKD"}
    assert set(report) == {1, 2, 3, None}
    assert repair_report(repair_conversations(table.limit(0))).collect() == []
