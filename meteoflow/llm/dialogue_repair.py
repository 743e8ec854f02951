"""Repair of conversations: blank, repeated and cut-off turns, and turns out of order.

A repaired conversation is empty, or holds user and assistant turns by turns, after a system turn if it has one.
Rows are numbered in the order of their conversation and cut into stretches of bounded length. What each stretch
can do is worked out by ``repair_grammar``; a conversation only adds up the few matrices of its stretches. So one
that holds a third of all rows is spread like many small ones, and its text never gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm import repair_grammar as G
from meteoflow.llm.common import map_batches, written

SPACES = " \t\n\x0b\x0c\r"
#: Rows of a stretch, as a power of two.
STRETCH_BITS = 12
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
STEPS = "array<struct<state: int, after: int, cost: long, edits: string>>"
STRETCHES = (
    "stretch long, rows long, blank long, duplicate long, truncated long, illegal long, first string, last string, "
    f"least_turn long, most_turn long, turns long, steps {STEPS}"
)
COUNTS = ("blank", "duplicate", "truncated", "illegal")
REPORT = ("gaps", *COUNTS, "cost", "audit")
PLAN = "turns long, edits array<struct<stretch: long, place: long, edits: string>>"
REPAIRED = "turn long, role string, text string"


def in_order(turns: DataFrame) -> DataFrame:
    """The rows numbered by conversation, turn (null first), role and text, as a written table. Numbers may skip."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    return written(turns.sparkSession, rows.withColumn("stretch", F.shiftright("id", STRETCH_BITS)))


def with_faults(rows: DataFrame) -> DataFrame:
    """(conv_id, stretch, id, turn, initial, fault) of numbered rows; the first fault of a row counts."""
    seen = F.rtrim("text", F.lit(SPACES))
    light = rows.select(
        "conv_id", "stretch", "id", "turn", F.substring("role", 1, 1).alias("initial"), F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256).alias("said"),
        F.when(seen == "", BLANK).when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE).alias("fault"))
    first = light.where(F.col("fault") != BLANK).groupBy("conv_id", "said").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), "first")
    both = light.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
    return both.select("conv_id", "stretch", "id", "turn", "initial", F.when(F.col("id") > F.col("first"), DUPLICATE).otherwise(F.col("fault")).alias("fault"))


def _illegal(initials: list[str]) -> int:
    return sum(pair not in LEGAL for pair in zip(initials, initials[1:]))


def measured(faults: DataFrame) -> DataFrame:
    """Each stretch of each conversation with its counts and its transfer matrix (``steps``)."""
    rows = F.array_sort(F.collect_list(F.struct("id", "turn", "initial", "fault"))).alias("rows")
    grouped = faults.groupBy("conv_id", "stretch").agg(rows)  # at most 2 ** STRETCH_BITS rows each

    def run(batch: pa.RecordBatch) -> dict:
        found, sequences = [], []
        for stretch, rows in zip(batch["stretch"].to_pylist(), batch["rows"].to_pylist()):
            faults, initials = [r["fault"] for r in rows], [r["initial"] for r in rows]
            turns = {r["turn"] for r in rows} - {None}
            sequences.append(bytes(
                G.GONE if f in (BLANK, DUPLICATE) else G.ROW_SYMBOLS[i if i in ("s", "u", "a") else "?", int(f == TRUNCATED)]
                for f, i in zip(faults, initials)))
            found.append((stretch, len(rows), *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), _illegal(initials), initials[0], initials[-1],
                          min(turns, default=None), max(turns, default=None), len(turns)))
        different = {s: k for k, s in enumerate(dict.fromkeys(sequences))}
        steps = [[(p, q, cost, G.text_of(edits)) for (p, q), (cost, edits) in m.items()] for m in G.transfer_matrices(list(different))]
        names = [c.split()[0] for c in STRETCHES.split(", steps")[0].split(", ")]
        columns = dict(zip(names, map(list, zip(*found))))
        fields = ("state", "after", "cost", "edits")
        return {"conv_id": batch["conv_id"], **columns, "steps": [[dict(zip(fields, x)) for x in steps[different[s]]] for s in sequences]}

    return map_batches(grouped, run, f"conv_id {dict(faults.dtypes)['conv_id']}, {STRETCHES}")


def _share_out(audit: str, stretches: list[dict]) -> list[dict]:
    """The edits of each stretch, with the number of repaired turns before it. The last one gets what follows all rows."""
    out, at, place = [], 0, 0
    for s in stretches:
        start, left = at, s["rows"]
        while left:
            left -= audit[at] != G.INSERT
            at += 1
        at = len(audit) if s is stretches[-1] else at
        out.append({"stretch": s["stretch"], "place": place, "edits": audit[start:at]})
        place += at - start - audit.count(G.DELETE, start, at)
    return out


def _whole(stretches: list[dict]) -> dict:
    """The report of a conversation, and its edits by stretch."""
    cost, audit = G.cheapest([{(s["state"], s["after"]): (s["cost"], s["edits"]) for s in x["steps"]} for x in stretches])
    counts = {c: sum(x[c] for x in stretches) for c in COUNTS}
    counts["illegal"] += sum((a["last"], b["first"]) not in LEGAL for a, b in zip(stretches, stretches[1:]))
    timed = [x for x in stretches if x["turns"]]
    distinct = sum(x["turns"] for x in timed) - sum(a["most_turn"] == b["least_turn"] for a, b in zip(timed, timed[1:]))
    gaps = timed[-1]["most_turn"] - timed[0]["least_turn"] + 1 - distinct if timed else 0
    turns = len(audit) - audit.count(G.DELETE)
    return {"gaps": gaps, **counts, "cost": cost, "audit": audit, "turns": turns, "edits": _share_out(audit, stretches)}


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation of numbered ``rows``, as a written table: REPORT, the turns left and the edits by stretch.

    A conversation's audit has a letter for each of its rows, so it has to fit one value.
    """
    stretches = measured(with_faults(rows))
    fields = F.struct(*[c for c in stretches.columns if c != "conv_id"])
    whole = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(fields)).alias("stretches"))

    def run(batch: pa.RecordBatch) -> dict:
        made = [_whole(x.as_py()) for x in batch["stretches"]]
        return {"conv_id": batch["conv_id"]} | {c: [m[c] for m in made] for c in made[0]}

    numbers = ", ".join(f"{c} long" for c in REPORT[:-1])
    return written(rows.sparkSession, map_batches(whole, run, f"conv_id {dict(rows.dtypes)['conv_id']}, {numbers}, audit string, {PLAN}"))


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the turns of the repaired conversations, numbered from 0."""
    kind = dict(rows.dtypes)["conv_id"]
    edits = plans.select("conv_id", "turns", F.inline("edits"))
    head = edits.selectExpr("conv_id", "stretch", "-1L AS id", "'' AS role", "edits AS text", "place", "turns")
    body = rows.selectExpr("conv_id", "stretch", "id", "role", "text", "0L AS place", "0L AS turns")
    both = head.unionByName(body).repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, letters, at, end, place, turns = None, "", 0, 0, 0, 0

        def put_in() -> Iterator[tuple]:
            nonlocal at, place
            while at < len(letters) and letters[at] == G.INSERT:
                yield conversation, place, role_at(), ""
                at, place = at + 1, place + 1

        def role_at() -> str:
            return "assistant" if (turns - place) % 2 else "user"  # the last turn is the assistant's

        for batch in batches:
            out: list[tuple] = []
            for conv, id_, role, text, first, n in zip(*[batch[c].to_pylist() for c in ("conv_id", "id", "role", "text", "place", "turns")]):
                if id_ < 0:
                    conversation, letters, at, place, turns = conv, text, 0, first, n
                    end = len(letters.rstrip(G.INSERT))
                    continue
                out += put_in()
                edit, at = letters[at], at + 1
                if edit != G.DELETE:
                    out.append((conv, place, role if edit == G.KEEP else role_at(), text))
                    place += 1
                if at == end:  # nothing but insertions is left
                    out += put_in()
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn", "role", "text"])

    return both.mapInArrow(run, f"conv_id {kind}, {REPAIRED}")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (conv_id, turn, role, text) at the least cost; returns a report and the repaired turns.

    Keeping a turn is free, giving it the role user or assistant costs 3, deleting it 4, putting in an empty user
    or assistant turn 3, and a turn that was cut off costs 3 more unless it is deleted. Blank and repeated turns
    have to go. Among equally cheap repairs the one whose edits (K, R, D, I) sort first is taken.

    The report has a row per conversation: missing turn numbers (gaps), blank, duplicate and truncated turns, illegal
    neighbours, cost and audit (the edits in order). Rows of one turn go by role and text, those without a turn come
    first, and null role and text read as empty. Rows without a conv_id form a conversation of their own.
    """
    rows = in_order(turns)
    plans = plan_repairs(rows)
    return plans.select("conv_id", *REPORT), apply_repairs(rows, plans)


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in order of turn.

    The digest runs over the turns in order, so a conversation passes one task, as a stream.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = kind = None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text")]):
                if digest is None or conv != current:
                    done += [] if digest is None else [(current, digest.hexdigest())]
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return ordered.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
