"""Tests that reloads and purges are atomic and affect only the targeted files."""

import shutil

import pytest

from tests.support import (
    LocalLandingZone,
    Stopped,
    make_bronze_df,
    make_landing_path,
    collect_sorted_rows,
    sale,
    make_transaction_line,
    stop_at_commit,
)
from tillhouse.feeds import TRANSACTION
from tillhouse.operators.deliveries import current_rows
from tillhouse.operators.loader_reports import stale_files
from tillhouse.plans.corrections import (
    InvalidFeedError,
    InvalidFileError,
    InvalidPatternError,
    NothingLoadedError,
    purge_superseded_loads,
    reload_files,
)
from tillhouse.plans.loading import load_new_files
from tillhouse.sources.warehouse import Warehouse

INITIALLY_LOADED_IDS = ["a1", "a2", "b", "c", "gone", "other", "same"]


def ids(warehouse):
    return collect_sorted_rows(warehouse.bronze("transaction").rows(), "transaction_id")


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corrections")
    shop = LocalLandingZone(spark, root / "landing")
    warehouse = Warehouse(spark, root / "warehouse")
    shop.deliver(
        "transaction", 1, make_transaction_line("a1"), make_transaction_line("a2")
    )
    shop.deliver("transaction", 2, make_transaction_line("b"))
    shop.deliver("transaction", 3, make_transaction_line("c"))
    shop.deliver("transaction", 4, make_transaction_line("same"))
    shop.deliver("transaction", 1, make_transaction_line("other"), env="kiosk")
    load_new_files(warehouse, shop.landing, "transaction")
    warehouse.bronze("transaction").add(
        make_bronze_df(spark, TRANSACTION, [sale("gone", file="left landing.csv")])
    )

    shop.deliver("transaction", 1, make_transaction_line("A"))
    shop.deliver("transaction", 2)
    shop.deliver("transaction", 3, make_transaction_line("C"), "cut off")
    shop.deliver("transaction", 4, make_transaction_line("same"))
    shop.deliver("transaction", 1, make_transaction_line("OTHER"), env="kiosk")
    return warehouse, shop.landing


@pytest.fixture
def overwritten(spark, loaded_once, tmp_path):
    """Return a warehouse copy and a landing zone whose files were overwritten after being loaded."""
    warehouse, landing = loaded_once
    return Warehouse(spark, shutil.copytree(warehouse.root, tmp_path / "copy")), landing


def test_reload_does_not_rewrite_files_of_other_environments(overwritten):
    warehouse, landing = overwritten

    def get_data_files(env):
        df = warehouse.bronze("transaction").rows_of([env])
        return set(collect_sorted_rows(df.selectExpr("input_file_name()")))

    shop_files = get_data_files("shop")
    kiosk_files = get_data_files("kiosk")
    reload_files(warehouse, landing, "transaction", "shop/.*2026-01-01/.*[.]csv")
    assert get_data_files("kiosk") == kiosk_files
    assert shop_files - get_data_files("shop") == {
        file for file in shop_files if "=2026-01-01/" in file
    }


def test_reload_replaces_only_files_that_yield_rows(overwritten):
    warehouse, landing = overwritten
    for expected_removed in (2, 1):
        result = reload_files(
            warehouse, landing, "TRANSACTION", "shop/.*2026-01-0[12]/.*[.]csv"
        )
        assert (result.rows_loaded, result.rows_removed) == (1, expected_removed)
        assert ids(warehouse) == ["A", "b", "c", "gone", "other", "same"]


@pytest.mark.parametrize(
    ("feed", "pattern", "refusal"),
    [
        ("transaction", ".*a'b[.]csv", InvalidPatternError),
        ("transaction", ".*[.]csv\n", InvalidPatternError),
        ("transaction", "*[[.]csv", InvalidPatternError),
        ("returns", ".*[.]ctrl", InvalidPatternError),
        ("returns", ".*[.]csv", InvalidFeedError),
        ("transaction", ".*[.]csv", InvalidFileError),
        ("transaction", ".*2026-01-02/.*[.]csv", NothingLoadedError),
        ("transaction", "2026-01-01/a[.]csv", NothingLoadedError),
    ],
)
def test_rejected_reload_leaves_table_unchanged(overwritten, feed, pattern, refusal):
    warehouse, landing = overwritten
    version = warehouse.bronze("transaction").table.version
    with pytest.raises(refusal):
        reload_files(warehouse, landing, feed, pattern)
    assert warehouse.bronze("transaction").table.version == version


def test_interrupted_reload_leaves_table_unchanged(overwritten):
    warehouse, landing = overwritten
    with pytest.raises(Stopped), stop_at_commit():
        reload_files(warehouse, landing, "transaction", ".*2026-01-01/.*[.]csv")
    assert ids(warehouse) == INITIALLY_LOADED_IDS


def test_per_environment_reload_skips_only_environment_with_invalid_file(overwritten):
    warehouse, landing = overwritten
    result = reload_files(
        warehouse, landing, "transaction", ".*[.]csv", per_environment=True
    )
    assert collect_sorted_rows(result.bad_files, "object_path") == [
        make_landing_path("transaction", 3)
    ]
    assert ids(warehouse) == ["OTHER", "a1", "a2", "b", "c", "gone", "same"]


def test_overwritten_files_are_stale_only_if_content_changed(overwritten):
    warehouse, landing = overwritten
    assert collect_sorted_rows(
        stale_files(warehouse.history(), landing), "object_path", "reloadable"
    ) == [
        (make_landing_path("transaction", 1, env="kiosk"), True),
        (make_landing_path("transaction", 1), True),
        (make_landing_path("transaction", 2), False),
        (make_landing_path("transaction", 3), False),
    ]


def test_identical_overwrite_among_many_bom_files_is_not_stale(shop, warehouse):
    content = f"\ufeffheader\n{make_transaction_line('a')}\n".encode()
    paths = [
        shop.write(make_landing_path("transaction", 1, f"{index}.csv"), content)
        for index in range(257)
    ]
    load_new_files(warehouse, shop.landing, "transaction")
    shop.write(paths[0], content)
    shop.write(paths[1], content[3:])
    assert collect_sorted_rows(
        stale_files(warehouse.history(), shop.landing), "object_path"
    ) == [paths[1]]


def test_purge_keeps_latest_load_per_file_and_leaves_silver_unchanged(spark, warehouse):
    rows = [
        sale("old"),
        sale("old"),
        sale("new", loaded=5),
        sale("outranked", file="0.csv"),
        sale("once", day=2),
    ]
    bronze = warehouse.bronze("transaction").add(
        make_bronze_df(spark, TRANSACTION, rows)
    )
    with pytest.raises(Stopped), stop_at_commit():
        purge_superseded_loads(bronze)
    assert len(ids(warehouse)) == 5

    assert collect_sorted_rows(
        purge_superseded_loads(bronze), "loads_removed", "rows_removed"
    ) == [(0, 0), (0, 0), (1, 2)]
    purged = warehouse.bronze("transaction")
    assert ids(warehouse) == ["new", "once", "outranked"]
    assert collect_sorted_rows(
        current_rows(purged.rows(), TRANSACTION)
    ) == collect_sorted_rows(current_rows(bronze.rows(), TRANSACTION))
    assert collect_sorted_rows(purge_superseded_loads(purged), "rows_removed") == [
        0,
        0,
        0,
    ]
    assert warehouse.bronze("transaction").table.version == purged.table.version
