"""Repairing conversations, so that after an optional system turn the user and the assistant take turns.

Faults are found and edits applied in SQL; only two letters a turn go to the search in ``edit_search``. A long
conversation is cut into pieces that are searched in different tasks, once for every state in which they may begin
and end. A tree over these results then settles the states, which gives exactly the repair of the whole.
"""

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, literal, with_sql_columns
from tallyhouse.llm import edit_search
from tallyhouse.llm.edit_search import BLANK, DUPLICATE, END, SOUND, START, TRUNCATED
from tallyhouse.llm.frames import (
    LARGE_ROW_WRITE_OPTIONS,
    WORD_PATTERN,
    arrow_type,
    column,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import running_totals
from tallyhouse.sources.scratch import Scratch

SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# A turn weighs its bytes and this much more, so that one limit bounds both the turns and the bytes of a piece.
TURN_WEIGHT = 128 * 1024
TRANSITIONS_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: bigint, states: array<int>>>"
)


def repair_conversations(
    scratch: Scratch,
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    piece_turns: int = 32,
    fan_in: int = 256,
) -> DataFrame:
    """The repaired conversations, one row per piece of at most ``piece_turns`` turns; most have a single piece.

    A row has the ``conv_id``, the ``piece`` that orders it, ``is_whole``, the repaired ``messages`` (role and
    text), the ``audit`` and the ``COUNTS``, which add up over pieces. It is readable as long as ``scratch`` is.

    A turn's first fault counts: it is blank, a duplicate of an earlier role and text, or truncated if it does not
    end with ``.``, ``!`` or ``?``. Keep costs 0, Rerole and Insert 3, and Delete, which blank and duplicate turns
    require, 4. A truncated turn that stays adds 3. Of equally cheap audits the least in ASCII order wins.

    Turns are ordered by number, nulls first, and ties by role and text; a repeated row is a duplicate. A null role
    or text is empty, and rows without an id form one conversation. A very long text gets a piece of its own and
    never leaves the JVM. Other columns are ignored; an empty table gives no rows.
    """
    rows = turns.select(
        F.struct(column(id_column).alias("id")).alias("conv"),
        column(turn_column).cast("long").alias("turn"),
        *(
            F.coalesce(column(name).cast("string"), F.lit("")).alias(alias)
            for name, alias in ((role_column, "role"), (text_column, "text"))
        ),
    )
    rows = with_sql_columns(
        rows, weight=f"{TURN_WEIGHT}L + octet_length(role) + octet_length(text)"
    )
    limit = piece_turns * TURN_WEIGHT
    long = scratch.materialize(
        aggregate(rows, ["conv"], total="sum(weight)").filter(f"total > {limit}")
    )
    (heaviest,) = long.selectExpr("max(total)").first()
    if heaviest is None:
        return _repair_chunks(_build_single_chunks(rows))
    marked = lookup(rows, long, ["conv"], "left")
    pieces = scratch.materialize(
        _split_into_chunks(scratch, marked.filter("total IS NOT NULL"), limit),
        LARGE_ROW_WRITE_OPTIONS,
    )
    crossed = scratch.materialize(
        pieces.select("conv", "piece", _compute_transitions().alias("crossings"))
    )
    states = _resolve_boundary_states(scratch, crossed, heaviest // limit + 1, fan_in)
    before = pieces.selectExpr(
        "conv",
        "stop AS start",
        "right(speakers, 1) AS speaker_before",
        "array_max(turns.turn) AS turn_before",
    )
    placed = pieces.join(states, ["conv", "piece"]).join(
        before, ["conv", "start"], "left"
    )
    return _repair_chunks(_build_single_chunks(marked.filter("total IS NULL"))).union(
        _repair_chunks(with_sql_columns(placed, is_whole="false"))
    )


def explode_repaired_turns(pieces: DataFrame) -> DataFrame:
    """The repaired conversations as rows of ``conv_id``, ``turn``, ``role`` and ``text``, numbered from 0 without gaps.

    The pieces of a long conversation are numbered along sorted ranges, in many tasks. A conversation of which nothing
    is left has no rows.
    """
    parts = pieces.filter("NOT is_whole").selectExpr(
        "struct(conv_id) AS conv", "piece", "messages"
    )
    placed = running_totals(parts, ["piece"], {"stop": "size(messages)"}, ["conv"])
    starts = (
        pieces.filter("is_whole")
        .selectExpr("conv_id", "0L AS start", "messages")
        .union(
            placed.selectExpr(
                "conv.conv_id", "stop - size(messages) AS start", "messages"
            )
        )
    )
    messages = starts.selectExpr(
        "conv_id", "start", "posexplode(messages) AS (place, message)"
    )
    return messages.selectExpr(
        "conv_id", "start + place AS turn", "message.role", "message.text"
    )


def build_repair_report(pieces: DataFrame) -> DataFrame:
    """Per conversation its ``COUNTS``, whole ``audit`` and the SHA-256 of its ``role:text`` lines.

    A digest cannot be made from parts, so the pieces of a long conversation stream through one task in turn.
    """
    lines = "array_join(transform(messages, message -> concat(message.role, ':', message.text)), '\n')"
    whole = pieces.filter("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", f"sha2({lines}, 256) AS repaired_sha256"
    )
    parts = pieces.filter("NOT is_whole").selectExpr(
        "conv_id", "piece", *COUNT_COLUMNS, "audit", f"binary({lines}) AS lines"
    )
    schema = pa.schema(arrow_type(whole.schema))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, run in groupby(rows, lambda row: row["conv_id"]):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for part in run:
                counts = {name: count + part[name] for name, count in counts.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
            report = {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], schema)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return whole.union(ordered.mapInArrow(fold, whole.schema))


def _collect_turns(rows: DataFrame, keys: list[str], **measures: str) -> DataFrame:
    """One row per piece with its ordered ``turns``, ``speakers`` and ``faults``; ``seen`` marks known duplicates."""
    pieces = aggregate(
        rows,
        keys,
        turns="sort_array(collect_list(struct(turn, role, text, seen)))",
        **measures,
    )
    echo = "exists(slice(turns, 1, at), other -> other.role = this.role AND other.text = this.text)"
    fault = f"""CASE WHEN NOT this.text RLIKE {literal(WORD_PATTERN)} THEN '{BLANK}'
                     WHEN this.seen OR {echo} THEN '{DUPLICATE}'
                     WHEN NOT this.text RLIKE {literal(SENTENCE_END_PATTERN)} THEN '{TRUNCATED}' ELSE '{SOUND}' END"""
    speaker = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?')"
    return with_sql_columns(
        pieces,
        speakers=f"array_join(transform(turns.role, role -> {speaker}), '')",
        faults=f"array_join(transform(turns, (this, at) -> {fault}), '')",
    )


def _build_single_chunks(rows: DataFrame) -> DataFrame:
    return with_sql_columns(
        _collect_turns(with_sql_columns(rows, seen="false"), ["conv"]),
        piece="0L",
        is_whole="true",
        entry=str(START),
        exit=str(END),
        speaker_before="string(NULL)",
        turn_before="bigint(NULL)",
    )


def _split_into_chunks(scratch: Scratch, rows: DataFrame, limit: int) -> DataFrame:
    """Long conversations as pieces that ``start`` and ``stop`` at a running weight, summed along sorted ranges."""
    weighed = running_totals(
        rows, ["turn", "role", "text"], {"stop": "weight"}, ["conv"]
    )
    placed = with_sql_columns(
        weighed,
        start="stop - weight",
        piece=f"(stop - weight) DIV {limit}",
        said="unhex(sha2(concat(octet_length(role), ':', role, text), 256))",
    )
    echoes = aggregate(
        placed, ["conv", "said"], first_start="min(start)", times="count(*)"
    ).filter("times > 1")
    marked = lookup(placed, scratch.materialize(echoes), ["conv", "said"], "left")
    return _collect_turns(
        with_sql_columns(marked, seen="coalesce(start > first_start, false)"),
        ["conv", "piece"],
        start="min(start)",
        stop="max(stop)",
        is_last="bool_or(stop = total)",
    )


def _compute_transitions() -> Column:
    kind = arrow_type(TRANSITIONS_SCHEMA)

    @F.arrow_udf(TRANSITIONS_SCHEMA)
    def search_crossings(
        speakers: pa.Array, faults: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        runs = (values.to_pylist() for values in (speakers, faults, is_last))
        return pa.array(map(cache(edit_search.crossings), *runs), kind)

    return search_crossings("speakers", "faults", "is_last")


def _resolve_boundary_states(
    scratch: Scratch, crossed: DataFrame, most_pieces: int, fan_in: int
) -> DataFrame:
    """The ``entry`` and ``exit`` state of every piece in its conversation's best repair.

    Up the tree, so many neighbours at a time are chained into one piece; down the tree, each passes on the states
    of the crossing that was chosen for it.
    """
    if most_pieces == 1:
        return crossed.selectExpr(
            "conv", "piece", f"{START} AS entry", f"{END} AS exit"
        )
    kind = arrow_type(TRANSITIONS_SCHEMA)

    @F.arrow_udf(TRANSITIONS_SCHEMA)
    def chain_crossings(runs: pa.Array) -> pa.Array:
        return pa.array(
            [
                edit_search.compose_transitions(neighbours.as_py())
                for neighbours in runs
            ],
            kind,
        )

    families = aggregate(
        crossed.selectExpr(
            "conv",
            f"piece DIV {int(fan_in)} AS piece",
            "struct(piece, crossings) AS child",
        ),
        ["conv", "piece"],
        family="sort_array(collect_list(child))",
    )
    parents = scratch.materialize(
        families.select(
            "conv",
            "piece",
            F.col("family.piece").alias("children"),
            chain_crossings("family.crossings").alias("crossings"),
        )
    )
    settled = parents.join(
        _resolve_boundary_states(scratch, parents, -(-most_pieces // fan_in), fan_in),
        ["conv", "piece"],
    )
    chosen = with_sql_columns(
        settled,
        states="filter(crossings, way -> way.entry = entry AND way.exit = exit)[0].states",
    )
    child = "struct(piece AS piece, states[at] AS entry, states[at + 1] AS exit)"
    return chosen.selectExpr(
        "conv", f"inline(transform(children, (piece, at) -> {child}))"
    )


def _repair_chunks(pieces: DataFrame) -> DataFrame:
    """Search every piece between its two states, apply the edits and count the faults."""
    plan_type = "struct<cost: bigint, audit: string, slots: array<struct<source: int, role: string>>>"
    kind = arrow_type(plan_type)

    @F.arrow_udf(plan_type)
    def search_edits(*columns: pa.Array) -> pa.Array:
        @cache
        def plan(speakers: str, faults: str, entry: int, exit: int) -> tuple:
            cost, audit = edit_search.find_min_cost_edits(speakers, faults, entry, exit)
            return (
                cost,
                audit,
                list(edit_search.apply_edits(speakers, faults, entry, audit)),
            )

        return pa.array(map(plan, *(values.to_pylist() for values in columns)), kind)

    # As the output of a generator, the plan is never copied into the expressions of a later aggregate.
    planned = with_sql_columns(
        pieces.withColumn(
            "plan",
            F.explode(F.array(search_edits("speakers", "faults", "entry", "exit"))),
        ),
        numbers="array_distinct(array_compact(array_prepend(turns.turn, turn_before)))",
    )
    message = """struct(coalesce(slot.role, get(turns, slot.source).role) AS role,
                        coalesce(get(turns, slot.source).text, '') AS text)"""
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return planned.selectExpr(
        "conv.id AS conv_id",
        "piece",
        "is_whole",
        "IF(size(numbers) = 0, 0, try_subtract(array_max(numbers) - (size(numbers) - 1), array_min(numbers))) AS gaps",
        *(
            f"bigint(regexp_count(faults, '{letter}')) AS {name}"
            for name, letter in faults.items()
        ),
        "bigint(regexp_count(concat_ws('', speaker_before, speakers), '(?!su|ua|au).(?=.)')) AS illegal",
        "plan.cost",
        "plan.audit",
        f"transform(plan.slots, slot -> {message}) AS messages",
    )
