"""Copies, deletes and streaming jobs must not shuffle entire tables. All data is synthetic."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pytest

from ledgerloom.operators import joins
from ledgerloom.plans.rollback import roll_back_stale_blocks
from ledgerloom.session import SORTABLE_BYTES, session_settings, sortable_splits
from ledgerloom.sources.tables import LEDGER, OUTPUT_EDGES
from ledgerloom.sources.warehouse import MONTHS_PER_TASK, Warehouse
from ledgerloom.streaming import graph, views
from ledgerloom.streaming.runner import StreamRunner
from tests.chain import (
    SECONDS_PER_DAY,
    START_OF_FEBRUARY,
    add_file,
    make_block,
    make_ledger_row,
    make_store_rows,
)
from tests.comparing import column, rows, count_rows_read, collect_execution_metrics

NUM_PAYMENTS = 6000


def digest(*parts: object) -> str:
    return sha256(repr(parts).encode()).hexdigest()


def payment(number: int, value: int = 1, **columns) -> dict:
    columns = {"hash": digest("witness", number), "block_hash": "b0", **columns}
    return make_ledger_row(
        f"payee {number % 10}", "output", digest(number), 0, value, **columns
    )


def make_payment_rows() -> list[dict]:
    """Return one output row per transaction, plus a next-month revision that corrects the first row's value to 5."""
    return [
        *map(payment, range(NUM_PAYMENTS)),
        payment(0, 5, revision=1, block_time=START_OF_FEBRUARY),
    ]


def measure_shuffle_bytes(store: Warehouse, job: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        spark_context = store.spark._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_single_shuffle_bytes(store: Warehouse, *columns: str) -> int:
    shuffled_df = store.read(LEDGER).select(*columns).repartition("txid")
    return measure_shuffle_bytes(
        store, shuffled_df.write.format("noop").mode("append").save
    )


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 256)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def store(warehouse):
    return warehouse(address_ledger=make_payment_rows())


def test_copy_partitions_by_month_without_shuffling_rows(store, target):
    assert (
        measure_shuffle_bytes(store, lambda: target.adopt(store, [LEDGER]))
        < measure_single_shuffle_bytes(store, "*") / 10
    )
    assert rows(target.read(LEDGER)) == rows(store.read(LEDGER))
    assert (target.root / "address_ledger.parquet").partitions(LEDGER.month) == [
        202301,
        202302,
    ]


def test_copy_repartitions_when_months_are_spread_across_tasks(
    spark, warehouse, target, tmp_path
):
    num_months = MONTHS_PER_TASK + 4
    source = warehouse(
        address_ledger=[
            payment(
                n, block_time=START_OF_FEBRUARY + n % num_months * 31 * SECONDS_PER_DAY
            )
            for n in range(600)
        ]
    )
    source.read(LEDGER).repartition(3, "txid").write.parquet(
        str(tmp_path / "address_ledger.parquet")
    )
    target.adopt(Warehouse(spark, str(tmp_path)), [LEDGER])
    assert (
        len(target.read(LEDGER).inputFiles()) == num_months
        and target.read(LEDGER).count() == 600
    )


@pytest.mark.parametrize(
    ("setting", "within"), [("1g", str(SORTABLE_BYTES)), ("1m", "1m")]
)
def test_sortable_splits_only_lowers_split_size_and_restores_it_on_exit(
    spark, setting, within
):
    config_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {config_key: setting}):
        with sortable_splits(spark):
            assert spark.conf.get(config_key) == within
        assert spark.conf.get(config_key) == setting


@pytest.mark.parametrize("condition", [None, "block_height BETWEEN 10 AND 30"])
def test_prefiltering_does_not_change_latest_rows(spark, rough_root, condition):
    stored_ledger = Warehouse(spark, rough_root).stored(LEDGER)
    assert rows(stored_ledger.current(condition, sifted=True)) == rows(
        stored_ledger.current(condition)
    )


def test_balances_are_refreshed_without_shuffling_every_key(store, target):
    shuffle_bytes = measure_shuffle_bytes(
        store,
        lambda: views.track(views.BALANCES, store, StreamRunner(target, once=True)),
    )
    assert shuffle_bytes < measure_single_shuffle_bytes(store, *LEDGER.key) / 2
    expected = [
        ("payee 0", NUM_PAYMENTS // 10 + 4),
        *((f"payee {number}", NUM_PAYMENTS // 10) for number in range(1, 10)),
    ]
    assert rows(target.read(views.BALANCES), "address", "balance") == expected


def test_unspent_coins_view_does_not_reread_versions_already_in_batch(
    spark, store, target
):
    rows_read = count_rows_read(
        spark,
        lambda: views.track(
            views.UNSPENT_COINS, store, StreamRunner(target, once=True)
        ),
    )
    assert rows_read < 12 * NUM_PAYMENTS
    expected = sorted(
        [(digest(0), 5), *((digest(number), 1) for number in range(1, NUM_PAYMENTS))]
    )
    assert rows(target.read(views.UNSPENT_COINS), "txid", "value") == expected


@pytest.mark.parametrize("named_values", [0, joins.NAMED_VALUES])
def test_unspent_coins_view_handles_edge_case_rows_consistently_across_batches(
    spark, tmp_path, monkeypatch, named_values
):
    def make_credit(txid: str, **columns) -> dict:
        return make_ledger_row("ann", "output", txid, 0, 1) | columns

    def make_debit(txid: str | None, utxo_txid: str, **columns) -> dict:
        return make_ledger_row(
            "ann", "input", txid, 0, 1, utxo_txid=utxo_txid, **columns
        )

    def process_batch(*ledger_rows: dict) -> list[str]:
        add_file(tmp_path / "store", LEDGER, list(ledger_rows))
        views.track(views.UNSPENT_COINS, store, StreamRunner(target, once=True))
        return column(target.read(views.UNSPENT_COINS), "txid")

    monkeypatch.setattr(joins, "NAMED_VALUES", named_values)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", named_values << 20)
    store, target = (
        Warehouse(spark, str(tmp_path / name)) for name in ("store", "target")
    )
    credits = [make_credit(txid) for txid in ("", "a", "a", "b", "c", "d", "e", "f")]
    invalid_credits = [
        make_credit("g", value=None),
        make_credit("h", utxo_vout=None),
        make_credit("i"),
        make_credit("i", revision=1, ingest_seq=None),
    ]
    tied_debits = [make_debit("tied", "b"), make_debit("tied", "c")]
    ignored_debits = [
        make_debit(None, "a"),
        make_debit("unversioned", "a", revision=None),
        make_debit("moved", "d"),
    ]
    assert process_batch(
        *credits,
        *invalid_credits,
        *tied_debits,
        *ignored_debits,
        make_debit("moved", "e", revision=1),
    ) == ["", "a", "d", "f"]
    assert process_batch(*credits[:-1], *invalid_credits, make_debit("late", "f")) == [
        "",
        "a",
        "d",
    ]


def test_graph_ingests_rewritten_partition_without_shuffling_it_and_is_read_in_one_shuffle(
    spark, store, target
):
    store_copy = Warehouse.scratch(spark)
    store_copy.adopt(store, [LEDGER])
    with store_copy.changing(LEDGER) as changes:
        changes.remove(
            LEDGER, store.read(LEDGER).filter(f"txid = '{digest(1)}'").select("txid")
        )
    shuffle_bytes = measure_shuffle_bytes(
        store,
        lambda: graph.follow_ledger_into_graph(
            store_copy, StreamRunner(target, once=True)
        ),
    )
    # Each row is a separate transaction here, so the vertices alone cost about one full shuffle of the ledger.
    assert shuffle_bytes < 2 * measure_single_shuffle_bytes(store, "*")
    expected = sorted(
        [(digest(0), 5), *((digest(number), 1) for number in range(2, NUM_PAYMENTS))]
    )
    assert rows(target.read(OUTPUT_EDGES), "utxo_txid", "value") == expected
    assert (
        collect_execution_metrics(target.read(OUTPUT_EDGES)).shuffled_rows
        == NUM_PAYMENTS
    )


def test_replacing_keys_above_broadcast_limit_does_not_shuffle_retained_rows(
    store, target, warehouse
):
    delete_keys_df = (
        warehouse(address_ledger=[*map(payment, range(50))])
        .read(LEDGER)
        .select(*LEDGER.key)
    )
    replacements_df = warehouse(address_ledger=[payment(7, 3)]).read(LEDGER)

    def replace_rows() -> None:
        with target.changing(LEDGER) as changes:
            changes.remove(LEDGER, delete_keys_df, replacements_df)

    target.adopt(store, [LEDGER])
    assert (
        measure_shuffle_bytes(store, replace_rows)
        < measure_single_shuffle_bytes(store, "*") / 4
    )
    expected = sorted(
        [(digest(7), 3), *((digest(number), 1) for number in range(50, NUM_PAYMENTS))]
    )
    assert rows(target.read(LEDGER), "txid", "value") == expected


def test_anti_join_keeps_bloom_false_positives_and_null_keys_including_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    df = spark.range(400).selectExpr("nullif(id % 100, 0) AS a", "id % 2 AS b")
    delete_keys_df = df.filter("a < 20 OR a IS NULL")
    assert rows(joins.lookup_anti_join(df, delete_keys_df, ["a", "b"])) == rows(
        df.filter("a >= 20 OR a IS NULL")
    )


def test_rollback_copies_deletes_and_reports_without_shuffling_every_key(
    warehouse, target
):
    chain = [
        make_block(0, []),
        make_block(1, []),
        make_block(2, []),
        make_block(1, [], hash="loser", ingest_seq=10),
    ]
    ledger_rows = [
        *make_payment_rows(),
        payment(1, 9, block_hash="loser", ingest_seq=10),
    ]
    store = warehouse(
        block_headers=make_store_rows(chain)["block_headers"],
        address_ledger=ledger_rows,
    )

    def run_rollback() -> None:
        blocks_df = roll_back_stale_blocks(store, target).blocks
        assert rows(blocks_df, "block_hash", "ledger_rows", "value_change") == [
            ("b0", NUM_PAYMENTS, 1),
            ("b1", 0, 0),
            ("b2", 0, 0),
            ("loser", 0, -9),
        ]

    assert measure_shuffle_bytes(store, run_rollback) < measure_single_shuffle_bytes(
        store, *LEDGER.key
    )
