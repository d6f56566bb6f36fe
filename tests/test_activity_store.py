"""Test file withdrawal and quarantine replay. All lines are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from tallyfold.plans.activity_store import ActivityStore, commas_to_tabs
from tallyfold.sources.tables import inline_table
from tests.support import to_multiset, run_with_crash_after_each_write, write_text_files

FILES = {
    "a": ["c\ts\tu\t5", "c,s,v,1", "c,s,w,2", "broken"],
    "b": ["c\ts\tu\t9", "c\ts\tv\t30", "d,s,u,4", "c;s;u;100"],
    "c resent": ["c\ts\tu\t5", "broken", "c,s,v,1"],
    "d": ["c\ts\tv\t30", "new but broken"],
}


@pytest.fixture
def inbox(tmp_path):
    return write_text_files(tmp_path / "inbox", FILES)


@pytest.fixture
def store(spark, tmp_path):
    return ActivityStore(spark, f"{tmp_path}/store")


def test_withdrawal_restores_overwritten_counts(spark, like_a_cluster, store, inbox):
    store.load(inbox)
    assert to_multiset(store.totals()) == to_multiset([("c", 2, 35)])
    for _ in range(2):
        store.withdraw(store.resent_files())
        assert to_multiset(store.withdrawn_files()) == to_multiset([("c resent",)])
    changes_df = store.changes().select("total_before", "total_after", "restored_users")
    assert to_multiset(changes_df) == to_multiset([(35, 39, 1)])
    store.withdraw(inline_table(spark, [(name,) for name in FILES], "file_name string"))
    assert to_multiset(store.totals()) == to_multiset([])


def test_replay_is_idempotent_and_preserves_line_order(store, inbox, tmp_path):
    store.load(inbox)
    write_text_files(tmp_path / "inbox", dict.fromkeys(FILES, []))
    for _ in range(2):
        store.replay(commas_to_tabs)
        assert to_multiset(store.totals()) == to_multiset(
            [("c", 3, 5 + 30 + 2), ("d", 1, 4)]
        )
    store.replay(lambda line: F.translate(line, ";", "\t"))
    changes_df = store.changes().select(
        "city_id", "recovered_lines", "total_before", "total_after"
    )
    assert to_multiset(changes_df) == to_multiset([("c", 4, 35, 37), ("d", 1, 0, 4)])
    assert to_multiset(store.quarantine()) == to_multiset(
        [("a", 4, "broken"), ("c resent", 2, "broken"), ("d", 2, "new but broken")]
    )


def test_corrections_recover_from_crash_after_each_write(store, inbox, monkeypatch):
    def apply_corrections():
        store.load(inbox)
        store.replay(commas_to_tabs)
        store.withdraw(store.resent_files())

    assert run_with_crash_after_each_write(apply_corrections, monkeypatch) >= 5
    assert to_multiset(store.totals()) == to_multiset(
        [("c", 3, 9 + 30 + 2), ("d", 1, 4)]
    )
