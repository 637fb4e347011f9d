"""Tests for loading external text dumps. The malformed lines and fields are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from ledgerloom.cli.main import main
from ledgerloom.sources.dumps import (
    DUMP_COLUMNS,
    UNKNOWN_HEIGHT,
    load_ledger_dump,
    read_documents,
)
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.tables import LEDGER
from tests.chain import (
    SECONDS_PER_DAY,
    END_OF_JANUARY,
    START_OF_FEBRUARY,
    document,
    make_valid_chain,
    make_store_rows,
)
from tests.comparing import rows


def test_read_documents_preserves_order_and_keeps_truncated_lines(spark, tmp_path):
    first_doc, second_doc = map(document, make_valid_chain()[1:3])
    lines = [
        json.dumps(dict(reversed(json.loads(first_doc).items()))),
        second_doc[:90],
        "<p>busy</p>",
    ]
    (tmp_path / "blocks.jsonl").write_text("\n".join(lines))
    replies_df = read_documents(spark, str(tmp_path), first_fetch_seq=7)
    assert rows(replies_df, "fetch_seq", "height", "doc") == list(
        zip([7, 8, 9], [1, 2, UNKNOWN_HEIGHT], lines)
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_ledger_dump_round_trip(warehouse, target, tmp_path, file_format):
    ledger_df = warehouse(**make_store_rows(make_valid_chain())).read(LEDGER)
    dump_path = write_report(ledger_df, str(tmp_path), "dump", file_format)
    assert (
        main(
            [
                "add-ledger",
                dump_path,
                "--format",
                file_format,
                "--store",
                target.root.path,
            ]
        )
        == 0
    )
    assert rows(target.read(LEDGER)) == rows(ledger_df)


def test_coerces_field_types_and_counts_defaulted_values(spark, tmp_path):
    cases = [
        (str(END_OF_JANUARY), "1e-8", END_OF_JANUARY, "0.00000001"),
        ("2023-01-31 23:59:59", "0.000000025", END_OF_JANUARY, "0.00000002"),
        ("2023-01-31T23:59:59.900Z", "7", END_OF_JANUARY, "7"),
        ("2023-02-01", "NaN", START_OF_FEBRUARY, "0"),
        ("yesterday", "", 0, "0"),
    ]
    lines = [
        f"{index},{time},{value}" for index, (time, value, _, _) in enumerate(cases)
    ]
    (tmp_path / "dump.csv").write_text(
        "\n".join(["source_index,block_time,value", *lines])
    )
    dump = load_ledger_dump(spark, str(tmp_path), "csv", exact_amounts=True)
    expected = [
        (index, time, Decimal(value), "")
        for index, (_, _, time, value) in enumerate(cases)
    ]
    assert rows(dump.rows, "source_index", "block_time", "value", "address") == expected
    assert [
        dump.defaulted[name]
        for name in ("source_index", "block_time", "value", "revision")
    ] == [0, 1, 2, 5]


VALID_ROW = (
    " ann ",
    "input",
    "",
    'q"uo',
    "b,1",
    7,
    END_OF_JANUARY,
    "two\nlines",
    2,
    0,
    1.5,
    -1.5,
    3,
    9,
)

# Each case is (input overrides, expected overrides after loading, number of defaulted fields), relative to VALID_ROW.
MUTATION_CASES = [
    ({}, {}, 0),
    ({"block_time": "2023-01-31 23:59:59"}, {}, 0),
    ({"block_time": "2023-01-31T23:59:59.750Z"}, {}, 0),
    (
        {"block_time": "2023-01-31"},
        {"block_time": START_OF_FEBRUARY - SECONDS_PER_DAY},
        0,
    ),
    ({"block_time": "1969-12-31T23:59:58.750Z"}, {"block_time": -2}, 0),
    (
        {"block_time": "1970-01-01", "value": "0", "revision": "-0"},
        {"block_time": 0, "value": 0, "revision": 0},
        0,
    ),
    ({"value": "NaN", "value_delta": "-inf"}, {"value": 0, "value_delta": 0}, 2),
    ({"value": "1d", "value_delta": "1e999"}, {"value": 0, "value_delta": 0}, 2),
    ({"value": "+15E-1", "value_delta": "-.15e1", "utxo_vout": "+02"}, {}, 0),
    ({"utxo_vout": "", "revision": None}, {"utxo_vout": 0, "revision": 0}, 2),
    (
        {"block_height": "7.5", "ingest_seq": str(2**63)},
        {"block_height": 0, "ingest_seq": 0},
        2,
    ),
    (
        {
            "block_height": " 7 ",
            "block_time": f"\t{END_OF_JANUARY} ",
            "value": " 1.5 ",
            "ingest_seq": " 9",
        },
        {},
        0,
    ),
    *(
        ({"block_time": text}, {"block_time": 0}, 1)
        for text in (
            "unknown",
            "2023-01",
            "2023-1-5",
            "2023-02-30",
            "2023-01-01 24:00:00",
            "2023-01-01T00:00:00+02:00",
        )
    ),
]


def test_mutated_rows_load_with_expected_values_and_default_counts(spark, tmp_path):
    def make_row(index: int, overrides: dict) -> dict:
        return dict(zip(DUMP_COLUMNS, VALID_ROW)) | {"source_index": index} | overrides

    lines = [
        json.dumps(make_row(index, raw))
        for index, (raw, _, _) in enumerate(MUTATION_CASES)
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines * 2))
    dump = load_ledger_dump(spark, str(tmp_path), "json")
    expected = [
        (*make_row(index, parsed).values(), count)
        for index, (_, parsed, count) in enumerate(MUTATION_CASES)
    ]
    assert sorted(rows(dump.rows)) == sorted(expected * 2)
    assert dump.defaulted == dict(
        block_height=2,
        block_time=12,
        utxo_vout=2,
        source_index=0,
        value=4,
        value_delta=4,
        revision=2,
        ingest_seq=2,
    )
