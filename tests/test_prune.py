"""Pruned version tables show the same state as before for every recent instant, and hold nothing else."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ledgerflow.operators.versions import ITEM_TIE_BREAK, VERSION_ORDER
from ledgerflow.sinks.prune import prune_versions
from ledgerflow.sources.tables import read_table
from tests.compare import rows_of_spark


def test_exactly_the_versions_of_recent_states_stay(spark, tables, tmp_path):
    folder = tables["odd"]
    report = prune_versions(spark, folder, str(tmp_path / "once"), keep_days=30)
    rows = read_table(spark, folder, "item_versions").collect()
    newest = max(r[0] for t in ("item_versions", "order_versions") for r in read_table(spark, folder, t).select("updated_at").collect())
    cutoff, by_id, want = newest - dt.timedelta(days=30), defaultdict(list), set()
    for r in rows:
        by_id[r.id].append(r)
    place = lambda r: [(r[c] is not None, r[c]) for c in VERSION_ORDER + ITEM_TIE_BREAK]
    for versions in by_id.values():
        for instant in {cutoff, *(r.updated_at for r in versions if r.updated_at >= cutoff)}:
            known = [r for r in versions if r.updated_at <= instant]
            want |= {max(known, key=place)} if known else set()
    kept = read_table(spark, str(tmp_path / "once"), "item_versions").collect()
    assert len(kept) == len(want) < len(rows) and set(kept) == want
    assert {r.id: r.stored_rows for r in report.where("table_name = 'item_versions'").collect()} == {i: len(v) for i, v in by_id.items()}
    prune_versions(spark, str(tmp_path / "once"), str(tmp_path / "twice"), keep_days=30)
    for table in ("order_versions", "item_versions"):
        once, twice = (rows_of_spark(read_table(spark, str(tmp_path / t), table)) for t in ("once", "twice"))
        assert once == twice
