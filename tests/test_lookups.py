"""Lookup filters must be pushed down to the scan, while still honoring corrections in any month partition."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

from ledgerloom.functions.calendar import calendar_columns
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.ledger.lookups import match_current_rows, match_requests
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import LEDGER, LOOKUP_REQUESTS
from ledgerloom.sources.warehouse import Warehouse
from tests.chain import END_OF_JANUARY, START_OF_FEBRUARY, make_ledger_row
from tests.comparing import get_executed_plan, measured, rows

MONTHS, ROWS_PER_MONTH = 12, 20_000


@pytest.fixture
def ledger(warehouse, target):
    """A ledger partitioned by month, in which a revision moves one credit from January to February."""
    ledger_rows = [
        make_ledger_row("ann", "output", "stays", 0, 1, block_height=7),
        make_ledger_row("ann", "output", "moves", 0, 1, block_height=7),
        make_ledger_row(
            "ann",
            "output",
            "moves",
            0,
            1,
            block_height=7 + 8192,
            block_time=START_OF_FEBRUARY,
            revision=1,
        ),
    ]
    target.append(LEDGER, warehouse(address_ledger=ledger_rows).read(LEDGER))
    return target.read(LEDGER)


@pytest.fixture
def ask(warehouse):
    def make_requests(*conditions):
        request_rows = [
            {"request_id": request_id, **condition}
            for request_id, condition in enumerate(conditions)
        ]
        return warehouse(lookup_requests=request_rows).read(LOOKUP_REQUESTS)

    return make_requests


@pytest.mark.parametrize(
    ("condition", "filters", "expected"),
    [
        (
            dict(height_from=7, height_to=7),
            "PushedFilters",
            "LessThanOrEqual(block_height,7)",
        ),
        (dict(txid="stays"), "PushedFilters", "EqualTo(txid,stays)"),
        (dict(time_from=START_OF_FEBRUARY), "PartitionFilters", ">= 202302)"),
    ],
)
def test_request_is_pushed_down_to_single_scan(
    ledger, ask, condition, filters, expected
):
    plan = get_executed_plan(match_requests(ledger, ask(condition), LEDGER.month))
    (scan,) = (line for line in plan.splitlines() if "address_ledger.parquet" in line)
    assert (
        expected in scan.partition(filters)[2].partition("]")[0]
        and "Generate" not in plan
    )


def test_row_superseded_in_another_partition_does_not_match(ledger, target, ask):
    requests_df = ask(
        dict(time_from=0, time_to=END_OF_JANUARY),
        dict(height_from=7, height_to=7),
        dict(height_from=-(2**63), height_to=2**63 - 1),
        dict(height_from=8),
    )
    matches_df = match_current_rows(target.stored(LEDGER), requests_df, ["txid"])
    assert rows(matches_df) == [
        (0, "stays"),
        (1, "stays"),
        (2, "moves"),
        (2, "stays"),
        (3, "moves"),
    ]
    (version_check_scan,) = (
        line
        for line in get_executed_plan(matches_df).splitlines()
        if "address_ledger.parquet" in line
    )
    assert "value" not in version_check_scan.partition("ReadSchema")[2]


def sha256_hex(number: int) -> str:
    return hashlib.sha256(str(number).encode()).hexdigest()


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory):
    """A ledger with one file per month, ten rows per block, and too many txids per file for dictionary encoding."""
    store = Warehouse(spark, str(tmp_path_factory.mktemp("year")))
    time_expr = f"unix_date(add_months(DATE '2023-01-01', int(id DIV {ROWS_PER_MONTH}))) * 86400L + id % {ROWS_PER_MONTH}"
    id_columns = aliased_columns(
        address="'a' || id % 999",
        txid="sha2(string(id), 256)",
        block_hash="sha2(string(-id DIV 10), 256)",
    )
    constant_exprs = dict(
        direction="'output'",
        hash="''",
        utxo_txid="''",
        value="1.0::DECIMAL(20, 8)",
        value_delta="1.0::DECIMAL(20, 8)",
    )
    zero_exprs = dict.fromkeys(
        ("utxo_vout", "source_index", "revision", "ingest_seq"), "0L"
    )
    other_columns = aliased_columns(
        block_height="id DIV 10",
        block_time=time_expr,
        **calendar_columns("address", f"({time_expr})"),
        **constant_exprs,
        **zero_exprs,
    )
    store.append(
        LEDGER, spark.range(MONTHS * ROWS_PER_MONTH).select(*id_columns, *other_columns)
    )
    return store


def test_sparse_id_lookups_read_only_matching_row_groups(year, ask):
    sample_file, *_ = year.read(LEDGER).inputFiles()
    txid_metadata = (
        pq.read_metadata(sample_file.removeprefix("file://"))
        .row_group(0)
        .column(LEDGER.columns.index("txid"))
    )
    assert not txid_metadata.has_dictionary_page
    requests_df = ask(
        dict(txid=sha256_hex(5)),
        dict(txid=sha256_hex(230_000)),
        dict(txid=sha256_hex(10**9)),
        dict(block_hash=sha256_hex(-7_000)),
    )
    with measured("address_ledger.parquet") as metrics:
        matches_df = materialize(
            match_current_rows(year.stored(LEDGER), requests_df, ["block_height"])
        )
    assert rows(matches_df.distinct()) == [(0, 0), (1, 23_000), (3, 7_000)]
    # The matches span three month partitions, and each is scanned a second time to check for newer versions.
    assert 0 < metrics.rows <= 2 * 3 * ROWS_PER_MONTH


def test_sparse_height_lookups_prune_partitions_of_compacted_table(
    year, target, warehouse, ask
):
    target.replace(LEDGER, year.read(LEDGER), compacted=True)
    requests_df = ask(
        dict(height_from=3, height_to=4),
        dict(height_from=23_998),
        dict(height_from=9_000, height_to=10),
    )

    def run_lookup():
        with measured("address_ledger.parquet") as metrics:
            matches_df = materialize(
                match_current_rows(target.stored(LEDGER), requests_df, ["txid"])
            )
        return rows(matches_df.groupBy("request_id").count()), metrics

    counts, metrics = run_lookup()
    expected_files = [
        file
        for file in target.read(LEDGER).inputFiles()
        if "=202301/" in file or "=202312/" in file
    ]
    assert counts == [(0, 20), (1, 20)] and metrics.files == len(expected_files)

    moved_row = make_ledger_row(
        "a30",
        "output",
        sha256_hex(30),
        0,
        1,
        block_height=24_000,
        block_time=START_OF_FEBRUARY,
        revision=1,
    )
    stale_row = make_ledger_row(
        "a31", "output", sha256_hex(31), 0, 1, block_height=24_000, revision=-1
    )
    target.append(LEDGER, warehouse(address_ledger=[moved_row, stale_row]).read(LEDGER))
    counts, metrics = run_lookup()
    assert counts == [(0, 19), (1, 21)] and metrics.rows < 4 * ROWS_PER_MONTH
