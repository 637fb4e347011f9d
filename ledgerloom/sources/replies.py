"""Parse a node's JSON replies into typed blocks.

The parse schema and the validation and normalisation expressions are all derived from the block schema.
Everything runs in the JVM, and each document is parsed only once.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    regexp_replace,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from ledgerloom.functions.amounts import string_to_amount
from ledgerloom.functions.expressions import (
    case_when_label,
    aliased_columns,
    struct_expr,
)
from ledgerloom.operators.frames import use_all_cores
from ledgerloom.operators.versions import first_per_key
from ledgerloom.sources.tables import BLOCK_SCHEMA, COIN_AMOUNT, TEXT, struct

# Maps column names to the node's JSON field names where they differ.
NODE_FIELD_NAMES = {
    "versionhex": "versionHex",
    "ntx": "nTx",
    "scriptsig": "scriptSig",
    "scriptpubkey": "scriptPubKey",
    "descriptor": "desc",
}

# A field is optional if its path starts with one of these prefixes; all other fields are required.
OPTIONAL_PATHS = (
    "block.target",
    "block.previousblockhash",
    "block.nextblockhash",
    "block.tx.fee",
    "block.tx.vin.",
    "block.tx.vout.scriptpubkey",
)

# SQL default values for missing fields. Fields not listed here default to null.
FIELD_DEFAULTS = {
    "target": "''",
    "previousblockhash": "''",
    "nextblockhash": "''",
    "txinwitness": "array()",
    "sequence": "0L",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

AMOUNT_FIELDS = ("value", "fee")
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

# Tags the text that the parser injects into a document. It is random so that input data cannot spoof it.
_SENTINEL = f"s{uuid.uuid4().hex[:12]}"


def parse_replies(replies_df: DataFrame, omit: Collection[str] = ()) -> DataFrame:
    """Parse each reply into ``fetch_seq``, ``height`` and either a ``block`` or a rejection ``reason`` and ``doc``.

    A valid reply is a single JSON object in which all required fields are present and all known fields
    have the expected type. Unknown fields are ignored and nulls are treated as missing. Fields listed in
    ``omit`` are validated but excluded from the block.
    """
    raw_expr = f"get(parsed.{_SENTINEL}, 0)"
    has_sentinel = (
        f"try_cast(get(parsed.{_SENTINEL}, 1).hash AS STRING) <=> '{_SENTINEL}'"
    )
    reason_expr = case_when_label(
        no_document="doc IS NULL OR doc = ''",
        malformed=f"parsed.corrupt IS NOT NULL OR NOT {has_sentinel}",
        invalid_member=f"NOT {_build_validation_expr(raw_expr, BLOCK_SCHEMA, 'block', required=True)}",
    )
    # Each explode acts as an optimizer barrier, so the expensive expression is not inlined into downstream filters.
    return (
        use_all_cores(replies_df, "fetch_seq")
        .select(
            "fetch_seq",
            "height",
            "doc",
            explode(array(_parse_json_strict(col("doc")))).alias("parsed"),
        )
        .selectExpr("*", f"explode(array({reason_expr})) AS reason")
        .select(
            "fetch_seq",
            "height",
            "reason",
            *aliased_columns(
                block=f"IF(reason IS NULL, {_build_normalisation_expr(raw_expr, BLOCK_SCHEMA, 'block', omit)}, NULL)",
                doc="IF(reason IS NULL, NULL, doc)",
            ),
        )
    )


def select_best_replies(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid reply for each height, or the latest reply if none is valid."""
    return first_per_key(
        parsed_df, ["height"], ["reason IS NULL DESC", "fetch_seq DESC"]
    )


def get_rejected_replies(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid replies with their rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop("block")


def get_valid_blocks(parsed_df: DataFrame, ingest_offset: int = 0) -> DataFrame:
    """Return the valid replies as nested blocks with revision 0 and the requested height.

    ``ingest_seq`` is ``fetch_seq`` plus ``ingest_offset``, so a later reply supersedes an earlier one.
    """
    columns = [
        name if name == "height" else f"block.{name}"
        for name in parsed_df.schema["block"].dataType.names
    ]
    return parsed_df.filter("reason IS NULL").selectExpr(
        *columns, "0L AS revision", f"fetch_seq + {ingest_offset:d} AS ingest_seq"
    )


def _parse_json_strict(doc: Column) -> Column:
    """Parse a JSON document, working around two limitations of Spark's JSON reader.

    The reader ignores anything after the first value, so the document is wrapped in an array in which a sentinel
    object must directly follow it. The reader also accepts quoted numbers as decimals and rounds decimals while
    parsing, so amounts that are JSON numbers are rewritten as sentinel-prefixed strings.
    """
    # JSON allows any character in a field name to be written as a Unicode escape.
    name_pattern = "|".join(
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in AMOUNT_FIELDS
    )
    tagged_doc = regexp_replace(
        doc,
        rf'("(?:{name_pattern})"\s*:\s*)({JSON_NUMBER_PATTERN})',
        f'$1"{_SENTINEL}$2"',
    )
    wrapped_doc = concat(
        lit(f'{{"{_SENTINEL}":['), tagged_doc, lit(f',{{"hash":"{_SENTINEL}"}}]}}')
    )
    return from_json(
        wrapped_doc,
        struct(**{_SENTINEL: ArrayType(_get_parse_type(BLOCK_SCHEMA))}, corrupt=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _extract_number_text(raw_expr: str) -> str:
    """Build a SQL expression for an amount's original text, or null if the amount was not a JSON number."""
    return f"IF(startswith({raw_expr}, '{_SENTINEL}'), substr({raw_expr}, {len(_SENTINEL) + 1}), NULL)"


def _get_node_field_name(name: str) -> str:
    return NODE_FIELD_NAMES.get(name, name)


def _lambda_var_name(path: str) -> str:
    """Return the SQL lambda variable name for the elements of the array at ``path``."""
    return f"{path.replace('.', '_')}_item"


def _get_parse_type(data_type: DataType) -> DataType:
    """Return the type to parse a field as. Strings are parsed as variants because StringType accepts any JSON value."""
    if isinstance(data_type, StructType):
        return struct(
            **{
                _get_node_field_name(field.name): _get_parse_type(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_get_parse_type(data_type.elementType))
    return {TEXT: VariantType(), COIN_AMOUNT: TEXT}.get(data_type, data_type)


def _build_validation_expr(
    raw_expr: str, data_type: DataType, path: str, required: bool
) -> str:
    """Build a SQL predicate that recursively checks that a field is present if required and has the expected type."""
    type_check = "true"
    if isinstance(data_type, StructType):
        conditions = []
        for field in data_type:
            field_expr = f"{raw_expr}.`{_get_node_field_name(field.name)}`"
            field_path = f"{path}.{field.name}"
            conditions.append(
                _build_validation_expr(
                    field_expr,
                    field.dataType,
                    field_path,
                    not field_path.startswith(OPTIONAL_PATHS),
                )
            )
        type_check = " AND ".join(conditions)
    elif isinstance(data_type, ArrayType):
        item = _lambda_var_name(path)
        type_check = f"forall({raw_expr}, {item} -> {_build_validation_expr(item, data_type.elementType, path, required=True)})"
    elif data_type == TEXT:
        type_check = f"schema_of_variant({raw_expr}) IN " + (
            "('STRING')" if required else "('STRING', 'VOID')"
        )
    elif data_type == COIN_AMOUNT:
        type_check = f"{string_to_amount(_extract_number_text(raw_expr))} IS NOT NULL"
    return (
        f"({raw_expr} IS NOT NULL AND {type_check})"
        if required
        else f"({raw_expr} IS NULL OR {type_check})"
    )


def _build_normalisation_expr(
    raw_expr: str, data_type: DataType, path: str, omit: Collection[str]
) -> str:
    """Build a SQL expression that casts a validated field to its declared type and fills in defaults."""
    if isinstance(data_type, StructType):
        field_exprs = {}
        for name in (name for name in data_type.names if name not in omit):
            value_expr = _build_normalisation_expr(
                f"{raw_expr}.`{_get_node_field_name(name)}`",
                data_type[name].dataType,
                f"{path}.{name}",
                omit,
            )
            field_exprs[name] = (
                f"coalesce({value_expr}, {FIELD_DEFAULTS[name]})"
                if name in FIELD_DEFAULTS
                else value_expr
            )
        return struct_expr(**field_exprs)
    if isinstance(data_type, ArrayType):
        item = _lambda_var_name(path)
        return f"transform({raw_expr}, {item} -> {_build_normalisation_expr(item, data_type.elementType, path, omit)})"
    return {
        TEXT: f"CAST({raw_expr} AS STRING)",
        COIN_AMOUNT: string_to_amount(_extract_number_text(raw_expr)),
    }.get(data_type, raw_expr)
