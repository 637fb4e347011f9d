"""Repair conversations so that user and assistant roles alternate, after at most one system turn.

Spark classifies each turn's fault and applies the edits. The edit search (``edit_search``) receives two characters
per turn and no text. The parts of a long conversation are searched in parallel for every pair of start and end
states. Only the transition costs are then aggregated, with bounded fan-in, to choose the states at part boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    left,
    lit,
    posexplode,
    right,
    rtrim,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions.expressions import aliased_columns, struct_expr
from ledgerloom.llm import edit_search
from ledgerloom.llm.columns import (
    WHITESPACE_CHARS,
    expand_struct,
    let,
    select_exact_columns,
)
from ledgerloom.llm.conversations import TURNS_PER_PART, combine_parts, group_turns
from ledgerloom.llm.edit_search import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
)
from ledgerloom.llm.workers import map_rows
from ledgerloom.operators.frames import collect_scalar
from ledgerloom.operators.joins import repartition_evenly
from ledgerloom.operators.ranking import add_running_aggregate
from ledgerloom.sources.scratch import materialize

SENTENCE_ENDS = (".", "!", "?")
FINDING_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Maximum number of parts whose transition costs are collected into one row.
PARTS_PER_STRETCH = 128

_GAP_COUNT_SQL = "IF(size(numbers) = 0, 0L, try_subtract(array_max(numbers), array_min(numbers)) - size(numbers) + 1)"
_PART_KEY = ["conversation", "part"]
_REPAIR_SCHEMA = "cost long, audit string, steps array<struct<place int, role string>>"
_TRANSITIONS_SCHEMA = "array<struct<first string, last string, cost long>>"
_STATES_SCHEMA = "array<struct<first string, last string>>"
_FULL_CONVERSATION_STATES = (f"'{START}' AS first", f"'{END}' AS last")


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with the repaired ``turns``, edit ``audit`` and ``FINDING_COLUMNS``.

    Each turn is assigned the first fault that applies: ``blank`` if it is only whitespace, ``duplicate`` if its role
    and text appeared earlier in the conversation, or ``truncated`` if it lacks sentence-ending punctuation. Blank and
    duplicate turns are always deleted. ``gaps`` counts missing turn numbers (null on long overflow), and ``illegal``
    counts adjacent turns with an invalid role order. Roles are identified by their first letter. Inserted turns have
    a null turn number and empty text. Findings can be summed across parts, and ``turns_per_part`` does not affect
    which edits are chosen.

    Ordering, nulls and ties are handled as in ``group_turns``. Repeated rows count as duplicates, texts are read in
    full regardless of length, other columns are ignored, and empty input produces empty output.
    """
    short_df, long_df = group_turns(df, turns_per_part)
    contents = transform("turns", lambda turn: struct(turn["role"], turn["text"]))
    is_new = let(
        contents,
        lambda arr: transform(arr, lambda turn, i: array_position(arr, turn) > i),
    )
    parts = _add_turn_diagnostics(short_df, is_new).selectExpr(
        "*", *_FULL_CONVERSATION_STATES, "NULL AS turn_before", "'' AS initial_before"
    )
    if not long_df.isEmpty():
        parts = parts.unionByName(_add_part_context(long_df, costs))

    def repair_part(initials: str, faults: str, first: str, last: str) -> tuple:
        plan = edit_search.cheapest_plan(initials, faults, first, last, costs)
        return (
            plan.cost,
            plan.audit,
            list(edit_search.apply_edits(initials, first, plan.audit)),
        )

    def count_matches(expr: str, pattern: str) -> str:
        return f"bigint(regexp_count({expr}, '{pattern}'))"

    old_turn = "get(turns, step.place)"
    new_turn = struct_expr(
        turn=f"{old_turn}.turn",
        role=f"coalesce(step.role, {old_turn}.role)",
        text=f"coalesce({old_turn}.text, '')",
    )
    repairs = map_rows(
        df.sparkSession,
        repair_part,
        _REPAIR_SCHEMA,
        "initials",
        "faults",
        "first",
        "last",
    )
    turn_numbers = "array_distinct(array_compact(array_prepend(turns.turn, turn_before))) AS numbers"
    return (
        parts.selectExpr("*", turn_numbers)
        .select("*", expand_struct(repairs))
        .select(
            "conversation.conv_id",
            "part",
            "parts",
            *aliased_columns(
                turns=f"transform(steps, step -> {new_turn})",
                gaps=_GAP_COUNT_SQL,
                blank=count_matches("faults", BLANK),
                duplicate=count_matches("faults", DUPLICATE),
                truncated=count_matches("faults", TRUNCATED),
                illegal=count_matches(
                    "concat(initial_before, initials)", "(?!su|ua|au).(?=.)"
                ),
            ),
            "cost",
            "audit",
        )
    )


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode repaired conversations to one row per turn, renumbered consecutively from 0.

    The original turn number is kept as ``old_turn``. Only the parts of long conversations are shuffled.
    A conversation whose turns were all deleted produces no rows.
    """
    parts = select_exact_columns(
        repaired_df, "conv_id", "part", "parts", "turns"
    ).selectExpr("*", "bigint(size(turns)) AS own")
    short_df = parts.filter("parts = 1").selectExpr("*", "own AS so_far")
    long_df = add_running_aggregate(
        parts.filter("parts > 1"), ["conv_id"], "part", "own", "so_far"
    )
    turns = short_df.unionByName(long_df).selectExpr(
        "conv_id", "so_far - own AS first", "posexplode(turns) AS (place, said)"
    )
    return turns.selectExpr(
        "conv_id",
        "first + place AS turn",
        "said.role",
        "said.text",
        "said.turn AS old_turn",
    )


def build_repair_report(
    repaired_df: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's ``FINDING_COLUMNS``, full ``audit`` and the hash of its repaired ``role:text`` lines.

    A ``conv_id`` that appears only in ``expected`` is reported as an empty conversation.
    """
    transcript_expr = r"array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n') AS repaired_sha256"
    report = combine_parts(
        repaired_df.selectExpr("*", transcript_expr),
        FINDING_COLUMNS,
        ["repaired_sha256"],
        ["audit"],
        separator="\n",
    )
    if expected is None:
        return report
    numeric_aggs = {
        name: f"IF(count(audit) = 0, 0L, max({name}))" for name in FINDING_COLUMNS
    }
    string_aggs = dict(
        audit="coalesce(max(audit), '')",
        repaired_sha256="coalesce(max(repaired_sha256), sha2('', 256))",
    )
    with_expected = report.unionByName(
        select_exact_columns(expected, "conv_id"), allowMissingColumns=True
    )
    return with_expected.groupBy("conv_id").agg(
        *aliased_columns(**numeric_aggs, **string_aggs)
    )


def _add_turn_diagnostics(parts: DataFrame, is_new: Column) -> DataFrame:
    """Add ``initials`` and ``faults``, one character per turn. ``is_new`` flags first occurrences of a role and text."""

    def role_initial(turn: Column) -> Column:
        letter = left(turn["role"], lit(1))
        return when(letter.isin("s", "u", "a"), letter).otherwise("x")

    def fault_code(turn: Column, is_first_occurrence: Column) -> Column:
        def classify(last_char: Column) -> Column:
            blank_or_duplicate = when(last_char == "", BLANK).when(
                ~is_first_occurrence, DUPLICATE
            )
            return blank_or_duplicate.when(
                last_char.isin(*SENTENCE_ENDS), SOUND
            ).otherwise(TRUNCATED)

        return let(right(rtrim(turn["text"], lit(WHITESPACE_CHARS)), lit(1)), classify)

    code_arrays = {
        "initials": transform("turns", role_initial),
        "faults": zip_with("turns", is_new, fault_code),
    }
    code_strings = (
        concat_ws("", codes).alias(name) for name, codes in code_arrays.items()
    )
    return parts.select(*_PART_KEY, "parts", "turns", *code_strings)


def _add_part_context(long_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add turn diagnostics, boundary states and the preceding turn's number and initial to long-conversation parts."""
    content_hash = "sha2(concat(sha2(role, 256), text), 256)"
    first_occurrences = (
        long_df.selectExpr(*_PART_KEY, "posexplode(turns) AS (place, said)")
        .selectExpr(*_PART_KEY, "place", "said.*")
        .groupBy("conversation", *aliased_columns(content=content_hash))
        .agg(*aliased_columns(debut="min(struct(part, place))"))
        .groupBy("conversation", "debut.part")
        .agg(*aliased_columns(debuts="collect_list(debut.place)"))
    )
    is_new = F.expr(
        "transform(turns, (turn, place) -> array_contains(debuts, place) IS TRUE)"
    )
    parts = materialize(
        _add_turn_diagnostics(
            long_df.join(first_occurrences, _PART_KEY, "left"), is_new
        )
    )

    transitions = map_rows(
        long_df.sparkSession,
        lambda *args: edit_search.crossings(*args, costs),
        _TRANSITIONS_SCHEMA,
        *("initials", "faults", F.expr("part = 0"), F.expr("part = parts - 1")),
    )
    # Each part is only a few bytes here but needs many searches, so partitioning by file size would not balance the work.
    repartitioned = repartition_evenly(parts.drop("turns"), _PART_KEY)
    states = _resolve_boundary_states(
        repartitioned.select(*_PART_KEY, transitions.alias("crossings")),
        collect_scalar(parts, "max(parts)"),
    )
    previous_turns = parts.select(
        "conversation",
        *aliased_columns(
            part="part + 1",
            turn_before="element_at(turns.turn, -1)",
            initial_before="right(initials, 1)",
        ),
    )
    return parts.join(
        states.join(previous_turns, _PART_KEY, "left").fillna({"initial_before": ""}),
        _PART_KEY,
    )


def _resolve_boundary_states(transitions_df: DataFrame, max_parts: int) -> DataFrame:
    """Return each part's ``first`` and ``last`` state on the cheapest path through its conversation's ``crossings``.

    This is a tree aggregation: consecutive parts are grouped into a *stretch*, which acts as one part at the next
    level, until a single stretch covers the conversation. Each stretch's boundary states are then propagated back
    down to resolve the states within it.
    """
    spark = transitions_df.sparkSession
    sorted_transitions = "sort_array(collect_list(struct(part, crossings))).crossings"
    by_stretch = transitions_df.groupBy(
        "conversation", *aliased_columns(stretch=f"part DIV {PARTS_PER_STRETCH:d}")
    )
    stretches = by_stretch.agg(
        *aliased_columns(within=sorted_transitions)
    ).withColumnRenamed("stretch", "part")
    if max_parts <= PARTS_PER_STRETCH:
        stretches = stretches.selectExpr("*", *_FULL_CONVERSATION_STATES)
    else:
        stretches = materialize(stretches)
        composed = map_rows(
            spark,
            lambda parts: edit_search.compose_transitions(_to_transition_tuples(parts)),
            _TRANSITIONS_SCHEMA,
            "within",
        )
        stretch_states = _resolve_boundary_states(
            stretches.select(*_PART_KEY, composed.alias("crossings")),
            (max_parts - 1) // PARTS_PER_STRETCH + 1,
        )
        stretches = stretches.join(stretch_states, _PART_KEY)

    def find_state_path(
        parts: list[list[dict]], first: str, last: str
    ) -> list[tuple[str, str]]:
        return edit_search.find_best_state_path(
            _to_transition_tuples(parts), first, last
        )

    exploded_states = posexplode(
        map_rows(spark, find_state_path, _STATES_SCHEMA, "within", "first", "last")
    ).alias("place", "states")
    part_index_expr = f"part * {PARTS_PER_STRETCH:d} + place AS part"
    return stretches.select(*_PART_KEY, exploded_states).selectExpr(
        "conversation", part_index_expr, "states.*"
    )


def _to_transition_tuples(parts: list[list[dict]]) -> list[list[Transition]]:
    return [
        [tuple(transition.values()) for transition in transitions]
        for transitions in parts
    ]
