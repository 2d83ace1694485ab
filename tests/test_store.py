from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from sirenlake.schemas import Table
from sirenlake.sources import store as store_module
from sirenlake.sources.store import Store, open_store
from tests.comparison import rows

NAMES_TABLE = Table("names", {"id": "bigint", "name": "string"}, key=("id",))
OTHER_TABLE = Table("other", NAMES_TABLE.columns)


@pytest.fixture
def names(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id int, name string"
    ).coalesce(1)


def test_missing_table_reads_as_empty_with_declared_schema(store):
    df = store.read(NAMES_TABLE)
    assert (df.dtypes, df.collect()) == ([("id", "bigint"), ("name", "string")], [])


def test_append_preserves_rows_and_replace_overwrites_them(store, names):
    for record in [(1, "a"), (1, "a")]:
        with store.transaction() as transaction:
            transaction.append_all(
                {NAMES_TABLE: names(record), OTHER_TABLE: names(record)}
            )
    before_replace_df = store.read(NAMES_TABLE)
    with store.transaction() as transaction:
        transaction.replace(NAMES_TABLE, names((2, "b")))
    assert rows(store.read(NAMES_TABLE)) == [(2, "b")]
    assert (
        rows(before_replace_df) == rows(store.read(OTHER_TABLE)) == [(1, "a"), (1, "a")]
    )


def test_empty_append_preserves_last_id(store, names):
    with store.transaction() as transaction:
        for new_rows, expected_last_id in [
            ([], 0),
            ([(-4, "a")], -4),
            ([(7, "b"), (3, "c")], 7),
            ([], 7),
        ]:
            transaction.append(NAMES_TABLE, names(*new_rows))
            assert (
                transaction.last_id("id", NAMES_TABLE, OTHER_TABLE) == expected_last_id
            )


def test_aborted_transaction_leaves_no_visible_changes(store, names):
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.claim(NAMES_TABLE, "monday")
        transaction.append(NAMES_TABLE, names((1, "a")))
        assert (
            transaction.read(NAMES_TABLE).count(),
            store.read(NAMES_TABLE).count(),
        ) == (1, 0)
        raise KeyboardInterrupt
    assert store.read(NAMES_TABLE).count() == 0
    assert store.snapshot().last_claimed(NAMES_TABLE, "monday") is None


def test_second_concurrent_commit_fails(store, names):
    with pytest.raises(FileExistsError), store.transaction() as slow_transaction:
        slow_transaction.append(NAMES_TABLE, names((1, "slow")))
        with store.transaction() as fast_transaction:
            fast_transaction.append(NAMES_TABLE, names((1, "fast")))
    assert rows(store.read(NAMES_TABLE)) == [(1, "fast")]


def test_batch_is_claimed_once_and_replay_commits_nothing(store):
    for batch_id in range(10):
        for is_first_attempt in (True, False):
            with store.transaction() as transaction:
                assert (
                    transaction.claim(NAMES_TABLE, "stream", batch_id)
                    == is_first_attempt
                )
        assert store.snapshot().version == batch_id + 1


def test_replace_preserves_batch_claims_and_drop_clears_them(store, names):
    with store.transaction() as transaction:
        assert transaction.claim(NAMES_TABLE, "monday") and transaction.claim(
            OTHER_TABLE, "monday"
        )
        transaction.replace(NAMES_TABLE, names((1, "a")))
        transaction.drop(OTHER_TABLE)
        assert not transaction.claim(NAMES_TABLE, "monday") and transaction.claim(
            OTHER_TABLE, "monday"
        )


@pytest.mark.parametrize("max_patches", [1, 16])
def test_upsert_inserts_updates_and_deletes_rows(
    store, names, monkeypatch, max_patches
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", max_patches)
    steps = [
        ([(1, "a"), (2, "b"), (3, "c")], [], [(1, "a"), (2, "b"), (3, "c")]),
        ([(2, None), (4, "d")], [(1, "a")], [(2, None), (3, "c"), (4, "d")]),
        ([(1, "back")], [(4, "d")], [(1, "back"), (2, None), (3, "c")]),
        ([(2, "B")], [], [(1, "back"), (2, "B"), (3, "c")]),
    ]
    for upserts, deletes, expected in steps:
        with store.transaction() as transaction:
            transaction.upsert(NAMES_TABLE, names(*upserts), names(*deletes))
        assert rows(store.read(NAMES_TABLE)) == expected


def test_append_fails_on_missing_column(store, names):
    with pytest.raises(AnalysisException), store.transaction() as transaction:
        transaction.append(NAMES_TABLE, names((1, "a")).drop("name"))


def test_seed_data_is_loaded_once_and_never_modified(spark, store, names, tmp_path):
    seed_dir = tmp_path / "seed"
    names((1, "a")).write.parquet(str(seed_dir))
    original_files = sorted(seed_dir.iterdir())
    for row_id in (2, 3):
        with open_store(
            spark, store.root, {NAMES_TABLE: str(seed_dir)}
        ).transaction() as transaction:
            transaction.append(NAMES_TABLE, names((row_id, "new")))
    assert rows(store.read(NAMES_TABLE), "id") == [(1,), (2,), (3,)]
    assert sorted(seed_dir.iterdir()) == original_files


def test_stale_paths_exclude_current_data_and_uncommitted_writes(store, names):
    written_paths = []
    for _ in range(3):
        with store.transaction() as transaction:
            transaction.replace(NAMES_TABLE, names((1, "a")))
            assert store.snapshot().stale_paths() == written_paths[:-1]
        written_paths += store.snapshot().tables()[NAMES_TABLE.name]
    assert store.snapshot().stale_paths() == written_paths[:2]


def test_store_is_readable_after_moving_root_dir(spark, store, names, tmp_path):
    with store.transaction() as transaction:
        transaction.append(NAMES_TABLE, names((1, "a")))
    new_root = Path(store.root).rename(tmp_path / "new place")
    assert rows(Store(spark, str(new_root)).read(NAMES_TABLE)) == [(1, "a")]
