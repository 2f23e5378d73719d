"""Repair of conversations at the least cost, by depth-first branch and bound.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Turns can be kept, given the other role,
deleted or inserted.  The search keeps an explicit stack of prefixes; a lower
bound on the cost of the remaining turns, the best repair found so far and the
least cost at which each state was reached cut off every prefix that can't win.
Letters of edits are tried in alphabetical order, so equally cheap repairs are met in
that order and the first one counts.

Turns stream through the tasks in order: a conversation costs a few bytes a turn
while its edits are searched, and its texts are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of giving a turn the other role, of deleting and of inserting one, and of leaving one cut off.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What the repaired conversation ends with so far: nothing, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = (START, ASSISTANT)
#: Faults of a turn; one that is blank or repeated must go.
SOUND, CUT, BLANK, REPEATED = range(4)
_LETTERS = "sua"
_FOLLOW = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Characters that a complete turn ends with.
ENDINGS = ".!?"
AUDIT_COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
BATCH_ROWS, BATCH_CHARS = 4096, 1 << 22
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

Move = tuple[str, int, int, int]


def _moves(code: int, state: int) -> list[Move]:
    """(letter, cost, turns used, next state) of every edit at a turn, by letter."""
    role, fault = divmod(code, 4)
    due = ASSISTANT if state == USER else USER
    out = [("D", DELETE, 1, state), ("I", INSERT, 0, due)]
    if fault in (SOUND, CUT):
        extra = TRUNCATED if fault == CUT else 0
        if role == due or (role == SYSTEM and state == START):
            out.append(("K", extra, 1, role))
        if role != due:
            out.append(("R", REROLE + extra, 1, due))
    return out


#: Moves by turn code (4 * role + fault; role 0 is any other one) and state.
MOVES = [[_moves(code, state) for state in range(4)] for code in range(16)]
#: After the last turn only insertions remain.
_LAST = [[("I", INSERT, 0, ASSISTANT if state == USER else USER)] for state in range(4)]


def _bounds(codes: bytes) -> list[list[int]]:
    """Least cost of the turns from each place on, by state, if a repair might end after any role."""
    out = [[0] * 4]
    for code in reversed(codes):
        after = out[-1]
        row = [min(cost + after[then] for _, cost, used, then in moves if used) for moves in MOVES[code]]
        due = (row[USER] + INSERT, row[ASSISTANT] + INSERT)
        out.append([min(row[START], due[0]), min(row[SYSTEM], due[0]), min(row[USER], due[1]), min(row[ASSISTANT], due[0])])
    out.reverse()
    return out


def _first_repair(codes: bytes, bounds: list[list[int]]) -> int:
    """Cost of the repair that always takes the edit with the least bound."""
    at, state, total = 0, START, 0
    while at < len(codes) or state not in _ENDS:
        moves = MOVES[codes[at]][state] if at < len(codes) else _LAST[state]
        _, cost, used, state = min(moves, key=lambda m: m[1] + bounds[at + m[2]][m[3]])
        at, total = at + used, total + cost
    return total


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns given by their codes; of equal ones the first by letters."""
    bounds = _bounds(codes)
    best, audit = _first_repair(codes, bounds), None
    reached = [[best + 1] * 4 for _ in bounds]
    path = bytearray()
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, state, total, depth, letter = stack.pop()
        # Prefixes come in alphabetical order: one that costs as much as an earlier one here is worse.
        if total >= reached[at][state] or total + bounds[at][state] > best - (audit is not None):
            continue
        reached[at][state] = total
        del path[max(depth - 1, 0) :]
        path += letter.encode()
        if at == len(codes) and state in _ENDS:
            best, audit = total, path.decode()
            continue
        for name, cost, used, then in reversed(MOVES[codes[at]][state] if at < len(codes) else _LAST[state]):
            stack.append((at + used, then, total + cost, depth + 1, name))
    return best, audit or ""


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with their code (4 * role + fault, repetition aside) and a digest of role and text."""
    plain = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), plain("role"), plain("text"))
    role, text = F.col("role"), F.col("text")
    last = F.substring(F.rtrim(F.translate(text, "\t\n\x0b\x0c\r", " " * 5)), -1, 1)
    fault = F.when(last == "", BLANK).when(last.isin(*ENDINGS), SOUND).otherwise(CUT)
    kind = F.when(role == "", 0).otherwise(F.instr(F.lit(_LETTERS), F.substring(role, 1, 1)))
    return turns.withColumns({"code": (4 * kind + fault).cast("int"), "digest": F.unhex(F.sha2(F.concat_ws("\x00", role, text), 256))})


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one task, its turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")


def _batches(rows: Iterator[tuple], kinds: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_CHARS`` characters of text and at most ``BATCH_ROWS`` rows."""
    schema, held, size = pa.schema(kinds), [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) == BATCH_ROWS or size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held, strict=True), kinds, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held, strict=True), kinds, strict=True)], schema=schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conv_id, its rows) of sorted rows whose first column is conv_id."""
    return groupby((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)), key=itemgetter(0))


def _audit(turns: Iterator[tuple]) -> tuple:
    """Gaps, faults, cost and edits of one conversation's (conv_id, turn, code, digest) rows."""
    codes, seen, counts = bytearray(), set(), [0] * 4
    first = last = None
    distinct = illegal = 0
    for _, turn, code, digest in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if digest in seen and code % 4 != BLANK:
            code = code // 4 * 4 + REPEATED
        seen.add(digest)
        counts[code % 4] += 1
        illegal += bool(codes) and (codes[-1] // 4, code // 4) not in _FOLLOW
        codes.append(code)
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, counts[BLANK], counts[REPEATED], counts[CUT], illegal, *cheapest_edits(bytes(codes))


def _audit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(((conv_id, *_audit(turns)) for conv_id, turns in _conversations(batches)), [(n, pa.string() if n == "audit" else pa.int64()) for n in AUDIT_COLUMNS])


def audits(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``conversations`` (conv_id, turn, role, text).

    Turns are taken by number, those without one first, equal numbers by role and
    then by a digest of the text.  NULL roles and texts count as one space.  Returns
    one row a conversation: conv_id; gaps, the numbers missing between the smallest and
    the largest; blank, duplicate and truncated, the turns whose first fault that is;
    illegal, neighbours whose roles can't follow each other; cost; and audit, a letter
    for each edit: Keep, Rerole, Delete or Insert.  Rows with a NULL conv_id are one
    conversation; other columns are ignored.
    """
    ordered = _in_order(_turns(conversations).select("conv_id", "turn", F.substring("role", 1, 32).alias("role"), "code", "digest"))
    return ordered.select("conv_id", "turn", "code", "digest").mapInArrow(_audit_all, ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in AUDIT_COLUMNS))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple[str, str]]]]:
    """(conv_id, its repaired (role, text) turns) of sorted (conv_id, role, text, audit) rows, the audit's row first."""

    def edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state = START
        for letter in next(rows)[3]:
            _, role, text, _ = next(rows) if letter != "I" else (None, "", "", None)
            if letter == "K":
                state = _LETTERS.index(role[0]) + 1
                yield role, text
            elif letter != "D":
                state = ASSISTANT if state == USER else USER
                yield ROLE_NAMES[state], text

    for conv_id, rows in _conversations(batches):
        yield conv_id, edited(rows)


def _repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((conv_id, place, role, text) for conv_id, turns in _repaired(batches) for place, (role, text) in enumerate(turns))
    yield from _batches(rows, [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _digest(turns: Iterator[tuple[str, str]]) -> str:
    digest, between = hashlib.sha256(), ""
    for role, text in turns:
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return digest.hexdigest()


def _repaired_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(((conv_id, _digest(turns)) for conv_id, turns in _repaired(batches)), [("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _with_audits(conversations: DataFrame, found: DataFrame) -> DataFrame:
    turns = _turns(conversations).drop("code").withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(found.select("conv_id", "audit"), allowMissingColumns=True)
    first = F.col("audit").isNull()
    return both.repartition("conv_id").sortWithinPartitions("conv_id", first, "turn", F.substring("role", 1, 32), "digest").select("conv_id", "role", "text", "audit")


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """``conversations`` repaired by the edits in ``found`` (see :func:`audits`): conv_id, turn (from 0), role, text."""
    return _with_audits(conversations, found).mapInArrow(_repaired_turns, "conv_id long, turn long, role string, text string")


def repaired_digests(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each repaired conversation's ``role:text`` lines."""
    return _with_audits(conversations, found).mapInArrow(_repaired_digests, "conv_id long, repaired_sha256 string")
