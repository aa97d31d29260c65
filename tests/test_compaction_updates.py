"""Compaction of changes alone gives what a run over all annotations gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldlog.plans.compaction import compact_metadata
from fieldlog.plans.compaction_updates import compact_updates
from fieldlog.session import write_scratch
from fieldlog.sources.tables import read_table


def _same(got, want):
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_updates_equal_a_full_run(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    meta = read_table(spark, folder, "metadata")
    catalog = [read_table(spark, folder, name) for name in ("archive_series", "locations", "parameters")]
    marks = str(tmp_path / "marks")

    def check(table, catalog=catalog):
        update, full = compact_updates(table, *catalog, marks), compact_metadata(table, *catalog)
        assert _same(update.changes, full.changes)
        assert _same(update.cleaned, full.cleaned)
        return update

    late = F.coalesce(F.pmod(F.xxhash64("meta_id"), F.lit(50)) == 0, F.lit(False))
    first = check(meta.where(~late))
    assert first.compared.count() == meta.where(~late).count()

    table = write_scratch(first.cleaned.unionByName(meta.where(late)), "annotations")
    second = check(table)
    n_new = meta.where(late).count()
    assert n_new <= second.compared.count() <= 2 * n_new + 5 < table.count() / 4
    # The change set was not applied, so a run over the same table finds it again.
    again = check(table)
    assert again.changes.count() == second.changes.count() > 0

    table = write_scratch(again.cleaned, "annotations")
    idle = check(table)
    assert idle.compared.count() == 0 and idle.changes.count() == 0
    # One archive series leaves the catalog: its annotations alone are looked at again.
    series = table.join(catalog[0], "archive_series_id", "left_semi").agg(F.min("archive_series_id")).first()[0]
    gone = check(table, [catalog[0].where(F.col("archive_series_id") != series), *catalog[1:]])
    assert gone.compared.select("archive_series_id").distinct().collect() == [(series,)]
