"""Reconcile the store's current rows against the node's block documents.

Both sides are unioned and aggregated from outputs to transactions to blocks, with each level passing its results
to the next. This scans each table once and allows partial aggregation before every shuffle. The collected result
arrays are bounded by the contents of one document, regardless of how many rows the store has at that height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.audit.checks import (
    Check,
    CheckEvaluator,
    build_equality_check,
    format_comparison,
)
from ledgerloom.functions.amounts import sum_amount_array, total
from ledgerloom.functions.expressions import (
    case_when_label,
    aliased_columns,
    quote_literals,
    struct_expr,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.versions import get_latest_rows
from ledgerloom.sources.replies import parse_replies, get_valid_blocks
from ledgerloom.sources.tables import HEADERS, INPUTS, OUTPUTS, TRANSACTIONS

# Fields that must match between the node document and the store.
HEADER_FIELDS = (
    "hash",
    "time",
    "mediantime",
    "ntx",
    "size",
    "weight",
    "strippedsize",
    "versionhex",
    "merkleroot",
    "bits",
    "chainwork",
)
HEADER_LINK_FIELDS = {
    "BLOCK_PREVHASH": "previousblockhash",
    "BLOCK_NEXTHASH": "nextblockhash",
}
TX_FIELDS = ("hash", "version", "size", "vsize", "weight", "locktime")
DIFFICULTY_TOLERANCE = 1e-12

# Columns the checks read from each table, in addition to its key and height.
COMPARED_COLUMNS = {
    HEADERS: (*HEADER_FIELDS, "difficulty", *HEADER_LINK_FIELDS.values()),
    TRANSACTIONS: (*TX_FIELDS, "fee"),
    INPUTS: ("prevout_value",),
    OUTPUTS: ("n", "value", "scriptpubkey_type", "scriptpubkey_address"),
}

_HEADER_STRUCT = f"struct({', '.join(COMPARED_COLUMNS[HEADERS])})"
_IGNORED_FIELDS = ("hex", "asm", "descriptor", "scriptsig", "txinwitness", "coinbase")
_ON_BOTH_SIDES = "node IS NOT NULL AND stored IS NOT NULL"
_HAS_SINGLE_HEADER = "header_rows = 1"
_TX_COUNTS_MATCH = "node_txs = stored_txs"


def _build_field_check(
    prefix: str, field: str, applies: str = _ON_BOTH_SIDES, soft: bool = False
) -> Check:
    return build_equality_check(
        f"{prefix}_{field.upper()}", f"node.{field}", f"stored.{field}", applies, soft
    )


BLOCK_ROW_CHECK = build_equality_check("BLOCK_ROW_EXISTS", "1", "header_rows")
HEADER_CHECKS = (
    *(
        _build_field_check("BLOCK", field, _HAS_SINGLE_HEADER)
        for field in HEADER_FIELDS
    ),
    Check(
        "BLOCK_DIFFICULTY",
        f"abs(node.difficulty - stored.difficulty) < {DIFFICULTY_TOLERANCE}",
        _HAS_SINGLE_HEADER,
        detail=format_comparison("node.difficulty", "stored.difficulty"),
    ),
    *(
        build_equality_check(
            code,
            f"coalesce(node.{field}, '')",
            f"coalesce(stored.{field}, '')",
            _HAS_SINGLE_HEADER,
        )
        for code, field in HEADER_LINK_FIELDS.items()
    ),
)

TX_SET_CHECKS = (
    build_equality_check("TX_COUNT", "node_txs", "stored_txs"),
    Check("TXID_SET", "matched_txs = node_txs", _TX_COUNTS_MATCH),
)
PREVOUT_SUM_CHECK = build_equality_check(
    "BLOCK_SUM_PREVOUTS",
    "node_prevouts",
    "stored_prevouts",
    _TX_COUNTS_MATCH,
    soft=True,
)

TX_EXISTS_CHECK = Check("TX_MISSING", "stored IS NOT NULL")
TX_FIELD_CHECKS = tuple(_build_field_check("TX", field) for field in TX_FIELDS)
TX_FEE = _build_field_check("TX", "fee", soft=True)
_TX_CHECKS = (TX_EXISTS_CHECK, *TX_FIELD_CHECKS, TX_FEE)

COUNT_CHECKS = (
    build_equality_check("VIN_COUNT", "node.inputs", "stored_inputs"),
    build_equality_check("VOUT_COUNT", "node_outputs", "stored_outputs"),
    Check("VOUT_N_SET", "unmatched_numbers = 0"),
)
# The ledger identifies a UTXO by its array position while a spend references its n, so the two must match.
OUTPUT_POSITION_CHECK = Check("VOUT_POSITION", "misplaced_outputs = 0")

OUTPUT_EXISTS_CHECK = Check("VOUT_MISSING", "stored IS NOT NULL")
OUTPUT_FIELD_CHECKS = (
    _build_field_check("VOUT", "value"),
    _build_field_check("VOUT", "type"),
)
OUTPUT_ADDRESS_CHECK = _build_field_check("VOUT", "address", soft=True)

# Ordered from coarsest to finest. A block is classified by the first stage with a mismatch.
CHECKS_BY_STAGE = {
    "block_row": (BLOCK_ROW_CHECK,),
    "header": HEADER_CHECKS,
    "tx_set": (*TX_SET_CHECKS, TX_EXISTS_CHECK),
    "tx": TX_FIELD_CHECKS,
    "counts": (*COUNT_CHECKS, OUTPUT_EXISTS_CHECK),
    "output": OUTPUT_FIELD_CHECKS,
    "soft": (TX_FEE, OUTPUT_ADDRESS_CHECK, PREVOUT_SUM_CHECK),
}


def node_headers(replies: DataFrame) -> DataFrame:
    """Return the header of the latest valid document per height. The full document is still validated."""
    blocks = get_valid_blocks(parse_replies(replies, omit=["tx"]))
    return get_latest_rows(blocks, ["height"]).selectExpr(
        "height", f"{_HEADER_STRUCT} AS node"
    )


def node_blocks(replies: DataFrame) -> DataFrame:
    """Return the latest valid document per height, pruned to the compared fields before the shuffle."""
    output_struct = struct_expr(
        n="o.n",
        value="o.value",
        type="o.scriptpubkey.type",
        address="o.scriptpubkey.address",
    )
    tx_struct = struct_expr(
        **{field: f"t.{field}" for field in ("txid", *TX_FIELDS, "fee")},
        inputs="size(t.vin)",
        prevouts=sum_amount_array("t.vin.prevout.value"),
        outputs=f"transform(t.vout, o -> {output_struct})",
    )
    blocks = get_valid_blocks(parse_replies(replies, omit=_IGNORED_FIELDS)).selectExpr(
        "height",
        f"{_HEADER_STRUCT} AS node",
        f"transform(tx, t -> {tx_struct}) AS tx",
        "revision",
        "ingest_seq",
    )
    return get_latest_rows(blocks, ["height"])


def check_headers(
    blocks: DataFrame, headers: DataFrame, grading: CheckEvaluator
) -> DataFrame:
    """Check each node block's header. Fields are compared only at heights with exactly one stored header."""
    return (
        union_all(
            blocks.select("height", "node"),
            headers.selectExpr("height", f"{_HEADER_STRUCT} AS stored"),
        )
        .groupBy("height")
        .agg(
            *aliased_columns(
                node="max(node)", stored="max(stored)", header_rows="count(stored)"
            )
        )
        .filter("node IS NOT NULL")
        .selectExpr(
            "height",
            "header_rows",
            f"inline({grading.results([BLOCK_ROW_CHECK, *HEADER_CHECKS])})",
        )
    )


def check_transactions(
    blocks: DataFrame, transactions: DataFrame, grading: CheckEvaluator
) -> DataFrame:
    """Check each node block's transactions. If the transaction counts differ, only that mismatch is reported."""
    joined_df = _join_transactions(blocks, transactions)
    return _aggregate_block_results(
        blocks,
        joined_df,
        grading.results(_TX_CHECKS, "txid"),
        grading.results(TX_SET_CHECKS),
    )


def check_contents(
    blocks: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    grading: CheckEvaluator,
) -> DataFrame:
    """Check the inputs and outputs of each transaction present on both sides at the same height."""
    results_expr = f"concat({grading.results([*COUNT_CHECKS, OUTPUT_POSITION_CHECK], 'txid')}, output_results)"
    joined_df = _join_transactions_with_contents(
        blocks, transactions, inputs, outputs, grading
    )
    return joined_df.filter(_ON_BOTH_SIDES).selectExpr(
        "height", f"inline({results_expr})"
    )


def check_everything(
    blocks: DataFrame,
    headers: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    grading: CheckEvaluator,
) -> DataFrame:
    """Run the checks for all stages and return their results."""
    content_results_expr = (
        f"concat({grading.results(COUNT_CHECKS, 'txid')}, output_results)"
    )
    body_results = _aggregate_block_results(
        blocks,
        _join_transactions_with_contents(
            blocks, transactions, inputs, outputs, grading
        ),
        f"concat({grading.results(_TX_CHECKS, 'txid')}, IF({_ON_BOTH_SIDES}, {content_results_expr}, array()))",
        grading.results([*TX_SET_CHECKS, PREVOUT_SUM_CHECK]),
        node_prevouts=total("node.prevouts", _ON_BOTH_SIDES),
        stored_prevouts=total("stored_prevouts", _ON_BOTH_SIDES),
    )
    return (
        check_headers(blocks, headers, grading).drop("header_rows").union(body_results)
    )


def summarize_block_results(blocks: DataFrame, results: DataFrame) -> DataFrame:
    """Return each node block's first mismatched ``stage`` and its most severe status as ``verdict``."""
    codes_by_stage = {
        name: quote_literals(check.code for check in checks)
        for name, checks in CHECKS_BY_STAGE.items()
    }
    stage_expr = case_when_label(
        **{
            name: f"bool_or(code IN ({codes}))"
            for name, codes in codes_by_stage.items()
        }
    )
    verdict_expr = case_when_label(
        "PASS", FAIL="bool_or(status = 'FAIL')", WARN="bool_or(status = 'WARN')"
    )
    return (
        union_all(blocks.select("height"), results.filter("status <> 'PASS'"))
        .groupBy("height")
        .agg(*aliased_columns(stage=stage_expr, verdict=verdict_expr))
    )


def compare_block_sums(
    blocks: DataFrame,
    headers: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    grading: CheckEvaluator,
) -> DataFrame:
    """Compare output and prevout totals at each shared height. The prevout check is soft, as a node may omit prevouts."""
    verdict_expr = f"""CASE
        WHEN node_outputs <> stored_outputs THEN 'FAIL'
        WHEN node_prevouts <> stored_prevouts THEN '{grading.soft_status}'
        ELSE 'PASS'
    END"""
    output_total = sum_amount_array("flatten(transform(tx, t -> t.outputs.value))")
    sum_aggs = {
        name: total(name)
        for name in (
            "node_outputs",
            "stored_outputs",
            "node_prevouts",
            "stored_prevouts",
        )
    }
    return (
        union_all(
            blocks.select(
                "height",
                *aliased_columns(
                    node_outputs=output_total,
                    node_prevouts=sum_amount_array("tx.prevouts"),
                ),
            ),
            headers.selectExpr("height", "true AS is_header"),
            inputs.selectExpr(
                "block_height AS height", "prevout_value AS stored_prevouts"
            ),
            outputs.selectExpr("block_height AS height", "value AS stored_outputs"),
        )
        .groupBy("height")
        .agg(
            *aliased_columns(
                **sum_aggs, is_shared="count(node_outputs) > 0 AND count(is_header) > 0"
            )
        )
        .filter("is_shared")
        .selectExpr("height", *sum_aggs, f"{verdict_expr} AS verdict")
    )


def _join_transactions(
    blocks: DataFrame,
    transactions: DataFrame,
    *content_dfs: DataFrame,
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per (height, txid) on either side, with ``node`` and ``stored`` structs and any extra aggregates."""
    fields = ", ".join([*TX_FIELDS, "fee"])
    node_transactions = blocks.selectExpr("height", "inline(tx)")
    return (
        union_all(
            node_transactions.selectExpr(
                "height", "txid", f"struct({fields}, inputs, prevouts) AS node"
            ),
            transactions.selectExpr(
                "block_height AS height", "txid", f"struct({fields}) AS stored"
            ),
            *content_dfs,
        )
        .groupBy("txid", "height")
        .agg(*aliased_columns(node="max(node)", stored="max(stored)", **extra_aggs))
    )


def _join_outputs(
    blocks: DataFrame, outputs: DataFrame, grading: CheckEvaluator
) -> DataFrame:
    """Return one row per (height, txid, n) on either side. If stored rows share an n, the last by position is compared."""
    stored_struct = "struct(vout_index, value, scriptpubkey_type AS type, scriptpubkey_address AS address)"
    transactions = blocks.selectExpr("height", "inline(tx)")
    results_expr = grading.results(
        [OUTPUT_EXISTS_CHECK, *OUTPUT_FIELD_CHECKS, OUTPUT_ADDRESS_CHECK],
        txid="txid",
        n="n",
    )
    return (
        union_all(
            transactions.selectExpr(
                "height", "txid", "explode(outputs) AS node"
            ).selectExpr("*", "node.n"),
            outputs.selectExpr(
                "block_height AS height", "txid", "n", f"{stored_struct} AS stored"
            ),
        )
        .groupBy("txid", "height", "n")
        .agg(
            *aliased_columns(
                node="max(node)",
                stored="max(stored)",
                stored_rows="count(stored)",
                misplaced="bool_or(stored.vout_index <> n)",
            )
        )
        .selectExpr(
            "* EXCEPT (n, node, stored)",
            "node IS NOT NULL AS in_node",
            f"IF(node IS NULL, NULL, {results_expr}) AS output_results",
        )
    )


def _join_transactions_with_contents(
    blocks: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    grading: CheckEvaluator,
) -> DataFrame:
    return _join_transactions(
        blocks,
        transactions,
        inputs.selectExpr(
            "block_height AS height", "txid", "true AS is_input", "prevout_value"
        ),
        _join_outputs(blocks, outputs, grading),
        stored_inputs="count(is_input)",
        stored_prevouts="sum(prevout_value)",
        node_outputs="count_if(in_node)",
        stored_outputs="coalesce(sum(stored_rows), 0)",
        unmatched_numbers="count_if(NOT in_node OR stored_rows = 0)",
        misplaced_outputs="count_if(misplaced)",
        output_results="flatten(collect_list(output_results))",
    )


def _aggregate_block_results(
    blocks: DataFrame,
    joined_df: DataFrame,
    tx_results_expr: str,
    block_results_expr: str,
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per check result. Transaction results are included only if the block's transaction counts match."""
    evaluated_df = joined_df.selectExpr(
        "*", f"IF(node IS NULL, NULL, {tx_results_expr}) AS tx_results"
    )
    return (
        union_all(evaluated_df, blocks.selectExpr("height", "true AS is_node_block"))
        .groupBy("height")
        .agg(
            *aliased_columns(
                is_node_block="bool_or(is_node_block)",
                node_txs="count(node)",
                stored_txs="count(stored)",
                matched_txs=f"count_if({_ON_BOTH_SIDES})",
                tx_results="flatten(collect_list(tx_results))",
                **extra_aggs,
            )
        )
        .filter("is_node_block")
        .selectExpr(
            "height",
            f"inline(concat({block_results_expr}, IF({_TX_COUNTS_MATCH}, tx_results, array())))",
        )
    )
