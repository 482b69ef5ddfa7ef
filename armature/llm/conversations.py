"""Conversations repaired so that system, user and assistant take their turns.

Rows of a conversation stream through a Viterbi search in order. It keeps the
cheapest edits that lead to each state (nothing yet, or the last turn's role) in a
tree of back-pointers with reference counts. Edits are given out as soon as the
paths to all states share them, so memory follows the stretch still undecided and
not the length of the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.llm.words import CHUNK_BYTES

RE_ROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"

#: By the initial of the last role ("" for none): the initials that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

EDITS = (
    "conv_id long, step long, edit string, role string, text string, cost long, turn long, given_role string, fault string"
)
EDIT_FIELDS = [
    ("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
    ("cost", pa.int64()), ("turn", pa.int64()), ("given_role", pa.string()), ("fault", pa.string()),
]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = f"conv_id long, {', '.join(f'{x} long' for x in COUNTS)}, audit string, repaired_sha256 string"


@dataclass(slots=True, eq=False)
class Edit:
    """The last edit of a path; ``uses`` counts the edits and states that build on it."""

    before: Edit | None
    letter: str = ""
    role: str | None = None
    price: int = 0
    row: dict | None = None
    uses: int = 0
    depth: int = 0


def sorts_first(a: Edit, b: Edit) -> bool:
    """Whether the undecided letters of one path sort before those of another."""
    left, right = [], []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.letter)
            a = a.before
        else:
            right.append(b.letter)
            b = b.before
    return left[::-1] < right[::-1]


class Repair:
    """The search over one conversation."""

    def __init__(self):
        self.root = Edit(None)
        self.paths: dict[str, tuple[int, Edit]] = {}
        self._move_to({"": (0, self.root)})

    def add(self, row: dict) -> list[Edit]:
        """Take the next row, a dict with role and fault; returns the edits that are now certain."""
        found: dict[str, tuple[int, Edit]] = {}
        extra = CUT_SHORT if row["fault"] == "truncated" else 0
        for state, path in self.paths.items():
            self._offer(found, state, path, "D", None, DELETE, row)
            if row["fault"] in ("blank", "duplicate"):
                continue
            for initial in FOLLOWS[state]:
                if row["role"][:1] == initial:
                    self._offer(found, initial, path, "K", row["role"], extra, row)
                if initial in ROLES:
                    self._offer(found, initial, path, "R", ROLES[initial], RE_ROLE + extra, row)
        self._move_to(found)
        return self._certain()

    def finish(self) -> list[Edit]:
        """The remaining edits of the best path that ends a conversation rightly."""
        last = {}
        for state in ENDS:
            if state in self.paths:
                cost, edit = self.paths[state]
                if not last or cost < last[0] or (cost == last[0] and sorts_first(edit, last[1])):
                    last = cost, edit
        return self._back_to_root(last[1])

    def _offer(self, found, state, path, letter, role, price, row=None) -> bool:
        """Keep the path with one more edit if it is the cheapest to its state, or ties and sorts first."""
        cost, before = path[0] + price, path[1]
        if state in found and cost > found[state][0]:
            return False
        edit = Edit(before, letter, role, price, row, depth=before.depth + 1)
        if state in found and cost == found[state][0] and not sorts_first(edit, found[state][1]):
            return False
        found[state] = cost, edit
        return True

    def _move_to(self, found: dict[str, tuple[int, Edit]]) -> None:
        """Add inserted turns, leave out states that cannot win, and count the uses anew."""
        fresh = list(found)
        while fresh:
            state = fresh.pop(0)
            fresh += [
                x for x in FOLLOWS[state] if x in ROLES and self._offer(found, x, found[state], "I", ROLES[x], INSERT)
            ]
        # After an assistant turn all may follow that may follow a system turn. What may
        # follow nothing costs at most one deletion more there, that of a system turn.
        for state, margin in (("s", 0), ("", DELETE)):
            if state in found and found[state][0] > found["a"][0] + margin:
                del found[state]
        for _, edit in found.values():
            edit.uses += 1
            while edit.uses == 1 and edit.before:
                edit = edit.before
                edit.uses += 1
        for _, edit in self.paths.values():
            edit.uses -= 1
            while edit.uses == 0 and edit.before:
                edit = edit.before
                edit.uses -= 1
        self.paths = found

    def _back_to_root(self, edit: Edit) -> list[Edit]:
        edits = []
        while edit is not self.root:
            edits.append(edit)
            edit = edit.before
        return edits[::-1]

    def _certain(self) -> list[Edit]:
        """Take off the edits at the root that all paths share."""
        if self.root.uses > 1:
            return []
        edits = self._back_to_root(next(iter(self.paths.values()))[1])
        shared = next((i for i, x in enumerate(edits) if x.uses > 1), len(edits) - 1) + 1
        self.root = edits[shared - 1]
        self.root.before = None
        return edits[:shared]


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and each row's first fault: blank, duplicate, truncated or none.

    A row is a duplicate if an earlier one of its conversation has the same role and
    text, and truncated if its last character other than white space ends no sentence.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    stripped = F.rtrim("text", F.lit(SPACE))
    return turns.withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "text",
        F.when(stripped == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation an optional system turn and pairs of user and assistant.

    ``turns`` holds conv_id, turn, role and text; rows are taken by turn (NULL first),
    then role and text. Role and text count as empty where they are NULL, further
    columns are left out, and rows with a NULL conv_id form one conversation. An edit
    keeps a row (K), gives it another role (R, cost 1), deletes it (D, 2; always for
    blank and duplicate rows) or inserts an empty turn (I, 5); a truncated row that
    stays costs 5 more. Among equally cheap edits those with the least letters in
    ASCII order win.

    Returns one row per edit: conv_id, step (from 1), edit, role (NULL if deleted),
    text, cost, and the row's own turn, given_role and fault. The rows of one
    conversation lie in order in one partition, through which they only stream.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, search, step, rows, size = None, None, 0, [], 0

        def take(edits: list[Edit]) -> None:
            nonlocal step, size
            for x in edits:
                step += 1
                row = x.row or {"text": "", "turn": None, "role": None, "fault": None}
                size += len(row["text"]) + 100
                rows.append((current, step, x.letter, x.role, row["text"], x.price, row["turn"], row["role"], row["fault"]))

        def batch_of_rows() -> pa.RecordBatch:
            nonlocal rows, size
            columns = zip(zip(*rows, strict=True), EDIT_FIELDS, strict=True)
            rows, size = [], 0
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, (_, t) in columns], [x for x, _ in EDIT_FIELDS])

        for batch in batches:
            for row in batch.to_pylist():
                if search is None or row["conv_id"] != current:
                    if search:
                        take(search.finish())
                    current, search, step = row["conv_id"], Repair(), 0
                take(search.add(row))
                if size > CHUNK_BYTES:
                    yield batch_of_rows()
        if search:
            take(search.finish())
        if rows:
            yield batch_of_rows()

    ordered = with_faults(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text"
    )
    return ordered.mapInArrow(run, EDITS)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of ``repair_conversations``, as that returns them.

    gaps counts the turn numbers missing between the first and the last; blank,
    duplicate and truncated count rows by fault; illegal counts neighbouring rows whose
    roles may not follow each other; audit joins the letters of the edits; and
    repaired_sha256 is the digest of the repaired lines ``role:text``.
    """

    class Summary:
        def __init__(self):
            self.counts = dict.fromkeys(COUNTS, 0)
            self.letters, self.digest, self.lines = [], hashlib.sha256(), 0
            self.role = self.turn = None

        def add(self, x: dict) -> None:
            self.letters.append(x["edit"])
            self.counts["cost"] += x["cost"]
            if x["edit"] != "I":
                role = x["given_role"][:1]
                if self.role is not None and self.role + role not in ("su", "ua", "au"):
                    self.counts["illegal"] += 1
                if self.turn is not None and x["turn"] > self.turn:
                    self.counts["gaps"] += x["turn"] - self.turn - 1
                self.role, self.turn = role, x["turn"]
                if x["fault"]:
                    self.counts[x["fault"]] += 1
            if x["role"] is not None:
                self.digest.update(f"{chr(10) if self.lines else ''}{x['role']}:{x['text']}".encode())
                self.lines += 1

        def row(self, conversation: int | None) -> dict:
            return {"conv_id": conversation, **self.counts, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}

    types = pa.schema([(x, pa.int64()) for x in ["conv_id", *COUNTS]] + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            done = []
            for x in batch.to_pylist():
                if summary is None or x["conv_id"] != current:
                    if summary:
                        done.append(summary.row(current))
                    current, summary = x["conv_id"], Summary()
                summary.add(x)
            yield pa.RecordBatch.from_pylist(done, types)
        if summary:
            yield pa.RecordBatch.from_pylist([summary.row(current)], types)

    return edits.mapInArrow(run, REPORT)


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The summary of every conversation in ``conversations``, zeros and no edits for those without ``turns``."""
    found = summarise_repairs(repair_conversations(turns)).withColumnRenamed("conv_id", "found_id")
    given = conversations.select(F.col("conv_id").cast("long")).distinct()
    empty = hashlib.sha256().hexdigest()
    return given.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[F.coalesce(x, F.lit(0)).alias(x) for x in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"),
    )
