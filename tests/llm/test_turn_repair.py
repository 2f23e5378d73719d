import hashlib
import re
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from lossrun.llm.turn_repair import audits, cheapest_edits, repaired_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
BLANK = re.compile(r"[^\x20\x09-\x0D]")


def plain_repair(codes):
    """Cheapest (cost, letters) by trying every edit, without bounds."""

    @lru_cache(None)
    def rest(at, roles):
        """``roles``: the last role written ('' before the first)."""
        options = [(0, "")] if at == len(codes) and roles in ("", "a") else []
        due = "a" if roles == "u" else "u"
        if roles != "a" or at < len(codes):
            # More than two insertions in a row never help.
            options += [(3 + c, "I" + e) for c, e in [inserted(at, due, 1)]]
        if at < len(codes):
            role, fault = "?sua"[codes[at] // 4], codes[at] % 4
            options += [(4 + c, "D" + e) for c, e in [rest(at + 1, roles)]]
            extra = 3 if fault == 1 else 0
            if fault < 2 and (role == due or (role == "s" and roles == "")):
                options += [(extra + c, "K" + e) for c, e in [rest(at + 1, role)]]
            if fault < 2:
                options += [(3 + extra + c, "R" + e) for c, e in [rest(at + 1, due)]]
        return min(options)

    @lru_cache(None)
    def inserted(at, roles, count):
        options = [(0, "")] if at == len(codes) and roles == "a" else []
        due = "a" if roles == "u" else "u"
        if count < 2:
            options += [(3 + c, "I" + e) for c, e in [inserted(at, due, count + 1)]]
        if at < len(codes):
            role, fault = "?sua"[codes[at] // 4], codes[at] % 4
            extra = 3 if fault == 1 else 0
            options += [(4 + c, "D" + e) for c, e in [rest(at + 1, roles)]]
            if fault < 2:
                options += [((0 if role == due else 3) + extra + c, ("K" if role == due else "R") + e) for c, e in [rest(at + 1, due)]]
        return min(options, default=(10**9, ""))

    return rest(0, "")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=9))
def test_search_equals_trying_everything(codes):
    assert cheapest_edits(bytes(codes)) == plain_repair(tuple(codes))


def test_long_conversations_take_linear_time():
    cost, audit = cheapest_edits(bytes([8, 12, 8, 14, 4, 9, 13, 0, 8, 8, 12, 12] * 20_000))
    assert len(audit) > 200_000 and cost > 0


def plain_audit(rows):
    """Counts and repaired digest of one conversation's (turn, role, text) rows."""
    turns = sorted({t for t, _, _ in rows if t is not None})
    gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
    faults, seen = [], set()
    for _, role, text in rows:
        filled = text.rstrip(" \t\n\v\f\r")
        faults.append(2 if not filled else 3 if (role, text) in seen else 0 if filled[-1] in ".!?" else 1)
        seen.add((role, text))
    initials = [r[:1] if r[:1] in ("s", "u", "a") else "?" for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = plain_repair(tuple(4 * "?sua".index(i) + f for i, f in zip(initials, faults, strict=True)))
    out, left = [], list(rows)
    for letter in audit:
        due = "assistant" if out and out[-1][0][0] == "u" else "user"
        row = left.pop(0) if letter != "I" else (None, "", "")
        if letter != "D":
            out.append((row[1] if letter == "K" else due, row[2]))
    text = "\n".join(f"{r}:{t}" for r, t in out)
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out))
    return (gaps, faults.count(2), faults.count(3), faults.count(1), illegal, cost, audit), hashlib.sha256(text.encode()).hexdigest(), out


def test_conversations_equal_plain_version(spark):
    # Made-up turns for the test, damaged on purpose.
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "One."), (1, "user", "Two"), (4, "assistant", "Three. \n"), (4, "assistant", "Three. \n")],
        3: [(None, " ", "lost."), (2, "assistant", ""), (3, "user", "Why? ")],
        4: [(5, "user", " \t")],
        5: [(i, ("user", "assistant")[i % 2], f"turn {i}" + "." * (i % 7 > 0)) for i in range(9, 60) if i % 11],
        6: [(0, "", "no role."), (1, "tool", "other role."), (2, "system", "late.")],
        7: [(0, "user", "x" * 2_000_000 + ".")],
    }
    rows = [(c, t, None if r == " " else r, x) for c, turns in talks.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows[::-1], SCHEMA).selectExpr("*", "1 AS code", "'x' AS digest", "'y' AS audit")
    found = audits(frame)
    want = {c: plain_audit(turns) for c, turns in talks.items()}
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {c: w[0] for c, w in want.items()}
    assert {r.conv_id: r.repaired_sha256 for r in repaired_digests(frame, found).collect()} == {c: w[1] for c, w in want.items()}
    turns = sorted(repaired_turns(frame, found).collect(), key=lambda r: (r.conv_id, r.turn))
    assert [(r.conv_id, r.role, r.text) for r in turns] == [(c, *t) for c, w in sorted(want.items()) for t in w[2]]


def test_rows_without_conversation_and_empty_table(spark):
    frame = spark.createDataFrame([(None, 0, "user", "Hi."), (None, 1, None, None)], SCHEMA)
    found = audits(frame)
    assert [tuple(r) for r in found.collect()] == [(None, 0, 1, 0, 0, 1, 7, "KDI")]
    assert repaired_digests(frame, found).count() == 1
    assert audits(frame.limit(0)).count() == 0
