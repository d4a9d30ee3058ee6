from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from bidtrail import schemas
from bidtrail.plans import maintenance, quarantine
from bidtrail.session import settings
from bidtrail.sources import workspace
from bidtrail.sources.folders import Dataset
from bidtrail.sources.store import Store
from bidtrail.sources.tables import GRACE_SETTING
from tests.helpers import track_row_reads, make_df
from tests.made_up import lot, sale_list


def lots(spark, title, count=8):
    """Build a DataFrame of lots for a single sale."""
    return make_df(
        spark, schemas.LOTS, [lot(str(n * 10_000), title=title) for n in range(count)]
    )


def exists(uri):
    return Path(urlparse(uri).path).exists()


def collect_titles(df):
    return sorted(row.title for row in df.collect())


def test_main_tables_are_created_with_declared_schemas(spark, store):
    store.create_main_tables()
    expected = {
        "sales": schemas.SALES,
        "lots": schemas.LOTS,
        "lot_prices": schemas.LOT_PRICES,
    }
    for name, schema in expected.items():
        assert spark.sql(f"SELECT * FROM {store.namespace}.{name}").schema == schema


def test_reopened_store_preserves_rows(spark, tmp_path):
    original = Store(spark, "kept", "spark_catalog", str(tmp_path / "it's here"))
    original.lots.upsert(lots(spark, "old"))
    reopened = Store(spark, "kept")
    reopened.lots.upsert(lots(spark, "new", 2))
    assert collect_titles(reopened.lots.published()) == ["new"] * 2 + ["old"] * 6


def test_upsert_writes_only_incoming_rows(spark, store):
    store.load(lots=lots(spark, "old"))
    snapshot_df = store.lots.read()
    assert store.lots.upsert(lots(spark, "new", 1)) == 1
    assert collect_titles(store.lots.on_disk()) == ["new", *["old"] * 8]
    assert collect_titles(store.lots.written_since(1, schemas.LOT_KEY)) == ["new"]
    assert collect_titles(snapshot_df) == ["old"] * 8


def test_export_is_read_in_place_and_never_changed(spark, tmp_path):
    lots(spark, "old").write.parquet(str(tmp_path / "lots.parquet"))
    export = Dataset(spark, str(tmp_path))
    store = Store(spark, "adopted", export=export)
    store.lots.upsert(lots(spark, "new", 1))
    store.lots.append(make_df(spark, schemas.LOTS, [lot("70001", title="added")]))

    reopened = Store(spark, "adopted").lots
    assert (
        collect_titles(reopened.read())
        == collect_titles(reopened.published())
        == ["added", "new", *["old"] * 7]
    )
    assert spark.table("adopted.lots_data").count() < 8
    assert collect_titles(export.lots) == ["old"] * 8


def test_failed_write_leaves_table_unchanged(spark, store):
    store.load(lots=lots(spark, "old"))
    failing_expr = F.when(
        F.col("lot_id") == "70000", F.raise_error("made up for the test")
    )
    with pytest.raises(SparkRuntimeException):
        store.lots.replace(
            lots(spark, "new").withColumn("url", failing_expr.otherwise("u"))
        )
    assert collect_titles(store.lots.published()) == ["old"] * 8


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    stale, concurrent = (
        Store(spark, "contested", location=str(tmp_path)).lots for _ in range(2)
    )
    concurrent.upsert(lots(spark, "quick", 1))
    with pytest.raises(RuntimeError, match="another job"):
        stale.upsert(lots(spark, "slow", 1))
    assert collect_titles(stale.published()) == ["quick"]


def test_vacuum_deletes_purged_rows_after_grace_period_and_preserves_export(
    spark, tmp_path
):
    export = Dataset(spark, str(tmp_path))
    lots(spark, "exported").write.parquet(export.path("lots"))
    make_df(spark, schemas.SALES, []).write.parquet(export.path("stored_sales"))
    make_df(spark, schemas.LOT_PRICES, []).write.parquet(export.path("lot_prices"))
    new_lots = [lot(title="purged"), lot(auction_id="8", title="kept")]
    Store(spark, "vacuumed", export=export).lots.upsert(
        make_df(spark, schemas.LOTS, new_lots)
    )

    store = Store(spark, "vacuumed")
    maintenance.purge_sales(store, make_df(spark, schemas.SALES, [lot()]))
    assert maintenance.vacuum(store) == []
    assert not store.lots.on_disk().filter("title = 'purged'").isEmpty()
    files = (
        store.lots.on_disk()
        .filter("title = 'purged'")
        .select(F.input_file_name())
        .collect()
    )
    assert maintenance.vacuum(store, grace_seconds=0) == []
    assert (
        collect_titles(store.lots.on_disk())
        == collect_titles(store.lots.published())
        == ["kept"]
    )
    assert not exists(files[0][0]) and collect_titles(export.lots) == ["exported"] * 8


def test_vacuum_only_returns_drop_sql_for_partitions_from_other_process(
    spark, store, monkeypatch
):
    store.load(lots=lots(spark, "foreign", 1))
    monkeypatch.setattr("bidtrail.sources.tables._written_here", defaultdict(set))
    store.lots.upsert(lots(spark, "own", 1))
    [statement] = store.lots.vacuum(grace_seconds=0)
    assert collect_titles(store.lots.on_disk()) == ["foreign", "own"]
    spark.sql(statement)
    assert (
        collect_titles(store.lots.on_disk())
        == collect_titles(store.lots.published())
        == ["own"]
    )


def test_small_deltas_are_compacted_without_rewriting_base_file(
    spark, store, monkeypatch
):
    monkeypatch.setattr("bidtrail.sources.tables.MAX_DELTAS", 4)
    store.load(lots=lots(spark, "old", 100))
    [base] = store.lots.read().select(F.input_file_name()).distinct().collect()
    with settings(spark, {GRACE_SETTING: "0"}):
        store.lots.delete(lots(spark, "", 9).select(*schemas.LOT_KEY))
        for count, title in zip(range(6, 0, -1), "abcdef"):
            store.lots.upsert(lots(spark, title, count))
    assert collect_titles(store.lots.published()) == [*"abcdef", *["old"] * 91]
    assert (
        exists(base[0])
        and store.lots.on_disk().select("version").distinct().count() <= 5
    )


def test_staging_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with workspace.staged(spark, lots(spark, "x")) as staged_df:
        path = staged_df.inputFiles()[0]
        assert workspace.get_shared_folder(spark) in path and staged_df.count() == 8
    assert not exists(path)


def test_quarantine_evaluates_rejected_rows_once_and_deduplicates(spark, store):
    pages = [sale_list(run_id, reason="no_sales") for run_id in range(5)]
    schema = quarantine.PAGES.schema
    quarantine.quarantine_rows(
        store, quarantine.PAGES, make_df(spark, schema, pages[:2])
    )
    rejected_df, reads = track_row_reads(make_df(spark, schema, pages))
    assert quarantine.quarantine_rows(store, quarantine.PAGES, rejected_df) == 3
    assert reads.value == store.table(quarantine.PAGES).published().count() == 5
