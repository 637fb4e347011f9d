"""Define and evaluate audit checks, and aggregate their results."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns, struct_expr

STATUS_COUNT_AGGS = dict(
    passed="count_if(status = 'PASS')",
    warned="count_if(status = 'WARN')",
    failed="count_if(status = 'FAIL')",
    total="count(status)",
)


@dataclass(frozen=True)
class Check:
    """A SQL predicate (``holds``) that must be true for every row matching ``applies``. Soft checks only warn."""

    code: str
    holds: str
    applies: str = "true"
    soft: bool = False
    detail: str = "CAST(NULL AS STRING)"


def format_comparison(node_expr: str, stored_expr: str) -> str:
    """Build a SQL expression that formats the node and stored values as a message."""
    node_text, stored_text = (
        f"coalesce(try_cast({expr} AS STRING), 'null')"
        for expr in (node_expr, stored_expr)
    )
    return f"concat('node: ', {node_text}, ', stored: ', {stored_text})"


def build_equality_check(
    code: str,
    node_expr: str,
    stored_expr: str,
    applies: str = "true",
    soft: bool = False,
) -> Check:
    """Build a null-safe equality check between the node value and the stored value."""
    return Check(
        code,
        f"{node_expr} <=> {stored_expr}",
        applies,
        soft,
        format_comparison(node_expr, stored_expr),
    )


@dataclass(frozen=True)
class CheckEvaluator:
    """Compiles checks to SQL. ``strict`` turns warnings into failures; ``keep_passed`` retains passes for counting."""

    strict: bool = False
    keep_passed: bool = False

    @property
    def soft_status(self) -> str:
        return "FAIL" if self.strict else "WARN"

    def results(self, checks: Iterable[Check], txid: str = "''", n: str = "-1L") -> str:
        """Build a SQL array with the ``txid``, ``n``, ``code``, ``status`` and ``detail`` of each check on a row."""
        array_exprs = []
        for check in checks:
            passed = f"(({check.holds}) IS TRUE)"
            result = struct_expr(
                txid=txid,
                n=n,
                code=f"'{check.code}'",
                status=f"IF({passed}, 'PASS', '{self.soft_status if check.soft else 'FAIL'}')",
                detail=f"IF({passed}, NULL, {check.detail})",
            )
            should_emit = (
                f"({check.applies})"
                if self.keep_passed
                else f"({check.applies}) AND NOT {passed}"
            )
            array_exprs.append(f"IF({should_emit}, array({result}), array())")
        return f"concat({', '.join(array_exprs)})"


def count_results_by_code(results: DataFrame) -> DataFrame:
    """Count passed, warned, failed and total checks per code. Expects results evaluated with ``keep_passed``."""
    return results.groupBy("code").agg(*aliased_columns(**STATUS_COUNT_AGGS))
