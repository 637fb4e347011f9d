"""Test parsing of the node's JSON documents. The malformed documents are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from ledgerloom.sources.replies import parse_replies, get_valid_blocks
from ledgerloom.sources.tables import NESTED_BLOCKS, NODE_REPLIES
from tests.chain import (
    make_block,
    document,
    make_replies,
    make_reply,
    make_valid_chain,
    make_input,
    tx,
)
from tests.comparing import rows

VALID_DOC = document(
    make_block(
        1, [tx("t1", [make_input("t0", 0, "ann", "50")], [("bob", "20")], fee="30")]
    )
)


def mutate_valid_doc(old: str, new: str) -> str:
    assert old in VALID_DOC
    return VALID_DOC.replace(old, new, 1)


@pytest.fixture
def parse(warehouse):
    def parse_documents(docs):
        store = warehouse(
            node_replies=[make_reply(seq, 1, doc) for seq, doc in enumerate(docs)]
        )
        return parse_replies(store.read(NODE_REPLIES))

    return parse_documents


def test_blocks_round_trip_through_json(warehouse):
    chain = [
        block | {"previousblockhash": "p", "nextblockhash": "n"}
        for block in make_valid_chain()
    ]
    store = warehouse(node_replies=make_replies(chain), rich_blocks=chain)
    parsed_df = get_valid_blocks(parse_replies(store.read(NODE_REPLIES)))
    assert parsed_df.dtypes == store.read(NESTED_BLOCKS).dtypes
    assert (
        parsed_df.orderBy("height").collect()
        == store.read(NESTED_BLOCKS).orderBy("height").collect()
    )


def test_invalid_replies_get_rejection_reason(parse):
    expected_reasons = {
        None: "no_document",
        "": "no_document",
        " ": "malformed",
        "<p>busy</p>": "malformed",
        VALID_DOC[:-1]: "malformed",
        VALID_DOC + " and more": "malformed",
        VALID_DOC + "}": "malformed",
        VALID_DOC + "]}": "malformed",
        VALID_DOC + '],"x":[1': "malformed",
        VALID_DOC + '],"closed":true} junk': "malformed",
        f'{VALID_DOC}],"blocks":[{VALID_DOC}': "malformed",
        VALID_DOC + VALID_DOC: "malformed",
        f"{VALID_DOC},{VALID_DOC}": "malformed",
        f"[{VALID_DOC}]": "malformed",
        VALID_DOC.replace('"', "'"): "malformed",
        mutate_valid_doc('"nonce": 9', '"nonce": "9"'): "malformed",
        mutate_valid_doc('"nonce": 9', '"nonce": 9.5'): "malformed",
        mutate_valid_doc('"version": 4', '"version": 4294967296'): "malformed",
        mutate_valid_doc('"difficulty": 1.5', '"difficulty": NaN'): "malformed",
        mutate_valid_doc('"value": 20', '"value": 020'): "malformed",
        mutate_valid_doc('"value": 20', '"value": 20.'): "malformed",
        mutate_valid_doc('"generated": false', '"generated": 0'): "malformed",
        mutate_valid_doc('["aa", "bb"]', '"aa"'): "malformed",
        "null": "invalid_member",
        '{"result": null, "error": {"code": -1}}': "invalid_member",
        mutate_valid_doc('"nTx"', '"ntx"'): "invalid_member",
        mutate_valid_doc('"merkleroot": "m"', '"merkleroot": null'): "invalid_member",
        mutate_valid_doc('"merkleroot": "m"', '"merkleroot": 5'): "invalid_member",
        mutate_valid_doc('"target": "ff"', '"target": {}'): "invalid_member",
        mutate_valid_doc('"value": 20', '"value" : "20"'): "invalid_member",
        mutate_valid_doc('"value": 20', r'"val\u0075e": "20"'): "invalid_member",
        mutate_valid_doc('"value": 20', '"value": [20]'): "invalid_member",
        mutate_valid_doc('"value": 20', '"value": 1e12'): "invalid_member",
        mutate_valid_doc('"fee": 30', '"fee": "30"'): "invalid_member",
        mutate_valid_doc('"vsize": 150, ', ""): "invalid_member",
        mutate_valid_doc('"n": 0, ', ""): "invalid_member",
        mutate_valid_doc(
            '"value": 20', '"value": 999999999999.999999999'
        ): "invalid_member",
        mutate_valid_doc('"address": "bob"', '"address": ["bob"]'): "invalid_member",
        mutate_valid_doc('["aa", "bb"]', '["aa", null]'): "invalid_member",
        mutate_valid_doc('"vin": [', '"vin": [null, '): "invalid_member",
    }
    parsed_rows = rows(
        parse(expected_reasons), "fetch_seq", "doc", "reason", "block IS NULL"
    )
    assert parsed_rows == [
        (seq, doc, reason, True)
        for seq, (doc, reason) in enumerate(expected_reasons.items())
    ]


def test_ignores_formatting_and_unknown_fields(parse):
    variants = [
        VALID_DOC,
        "\n " + json.dumps(json.loads(VALID_DOC), indent=2, sort_keys=True) + "\n",
        mutate_valid_doc(
            '"nonce"',
            '"note": {"value": "x", "hash": [1, "\\"fee\\": \\""]}, "Hash": 1, "nonce"',
        ),
        mutate_valid_doc('"nonce"', '"nextblockhash": null, "nonce"'),
        mutate_valid_doc('"value": 20', r'"va\u006C\u0075e": 20'),
        mutate_valid_doc('"sequence"', '"coinbase": null, "sequence"'),
    ]
    assert rows(
        parse(variants).groupBy("reason", "block").count(), "reason", "count"
    ) == [(None, len(variants))]


def test_amounts_round_half_even_to_eight_decimal_places(parse):
    expected_amounts = {
        "1e-8": "0.00000001",
        "0.000000005": "0",
        "0.000000015": "0.00000002",
        "2.5E-8": "0.00000002",
        "0.0000000250000000000001": "0.00000003",
        "0.000000025000000000000000000001": "0.00000003",
        "0.000000034" + "9" * 60: "0.00000003",
        "25" + "0" * 60 + "e-69": "0.00000002",
        "-0.000000015": "-0.00000002",
        "123456789012.123456785": "123456789012.12345678",
        "1.23456789012123456795e+11": "123456789012.12345680",
        "7": "7",
    }
    parsed_df = parse(
        mutate_valid_doc('"value": 20', f'"value": {literal}')
        for literal in expected_amounts
    )
    assert rows(parsed_df, "fetch_seq", "block.tx[0].vout[0].value") == list(
        enumerate(map(Decimal, expected_amounts.values()))
    )


def test_missing_fields_get_default_values(parse):
    minimal_doc = json.loads(mutate_valid_doc('"target": "ff", ', ""))
    minimal_doc["tx"][0] |= {"vin": [{}], "vout": [{"value": 1, "n": 0}]}
    (block,) = parse([json.dumps(minimal_doc)]).select("block.*").collect()
    (tx_input,), (tx_output,) = block.tx[0].vin, block.tx[0].vout
    assert (
        block.target,
        block.nextblockhash,
        tx_input.txinwitness,
        tx_input.sequence,
    ) == ("", "", [], 0)
    assert (
        tx_input.prevout.scriptpubkey.address is None
        and tx_output.scriptpubkey.address is None
    )
