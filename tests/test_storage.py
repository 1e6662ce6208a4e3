"""Stage tables are write-once, partial writes are rebuilt, and typed reads fail on mismatches."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tokolens.plans.ingest import ingest_tables
from tokolens.plans.job import ALL_STAGES, DirectoryJob
from tokolens.plans.queries import shop_directory_build
from tokolens.plans.stages import StageExistsError, StageStore
from tokolens.sources import (
    SNAPSHOTS_SCHEMA,
    SchemaMismatchError,
    read_listing_history,
    read_reseller_listings,
    read_shops,
    read_snapshots,
    read_typed,
    table_path,
)
from tokolens.sources.tables import LISTING_HISTORY_SCHEMA, SHOPS_SCHEMA


def test_stage_is_write_once(spark):
    store = StageStore.new_run(spark, "t")
    store.put("s", spark.range(3))
    with pytest.raises(StageExistsError):
        store.put("s", spark.range(3))


def test_only_own_tables_are_discarded(spark):
    first = StageStore.new_run(spark, "t")
    first.put("a", spark.range(3))
    second = StageStore(spark, first.root, resume=True)
    second.put("a", spark.range(3))
    second.put("b", spark.range(3))
    second.discard("a", "b", "c")
    assert second.folders(first.root) == ["a"] and first.read("a").count() == 3
    first.discard(*first.written)
    assert not second.folders(first.root)


def test_partial_attempt_is_ignored_and_rebuilt(spark):
    store = StageStore.new_run(spark, "t")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.range(2).write.parquet(f"{store.root}/s/attempt-0")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert store.complete_path("s") is None
    assert store.put("s", spark.range(5)).count() == 5
    assert store.complete_path("s").endswith("attempt-1")
    resumed = StageStore(spark, store.root, resume=True)
    assert resumed.put("s", spark.range(100)).count() == 5
    assert resumed.reused == ["s"]


def test_typed_read_keeps_every_row(spark):
    path = table_path(sf_dir("odd"), "snapshots")
    typed = read_typed(spark, path, SNAPSHOTS_SCHEMA)
    assert typed.count() == spark.read.parquet(path).count()
    assert [f.dataType.simpleString() for f in typed.schema.fields] == [
        f.dataType.simpleString() for f in SNAPSHOTS_SCHEMA.fields
    ]


def test_type_mismatch_fails(spark, tmp_path):
    bad = spark.read.parquet(table_path(sf_dir("sf0.001"), "snapshots")).withColumn("price", F.col("price").cast("string"))
    bad.write.parquet(str(tmp_path / "snapshots.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_typed(spark, str(tmp_path / "snapshots.parquet"), SNAPSHOTS_SCHEMA)


def test_missing_column_fails(spark, tmp_path):
    bad = spark.read.parquet(table_path(sf_dir("sf0.001"), "snapshots")).drop("sold")
    bad.write.parquet(str(tmp_path / "snapshots.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_typed(spark, str(tmp_path / "snapshots.parquet"), SNAPSHOTS_SCHEMA)


@pytest.mark.parametrize(
    "name, schema, column", [("snapshots", SNAPSHOTS_SCHEMA, "sold"), ("listing_history", LISTING_HISTORY_SCHEMA, "name"), ("shops", SHOPS_SCHEMA, "kecamatan")]
)
def test_every_file_is_checked(spark, tmp_path, name, schema, column):
    whole = spark.read.parquet(table_path(sf_dir("odd"), name)).coalesce(1)
    for case, second in (("lacks", whole.drop(column)), ("type", whole.withColumn(column, F.array(F.lit(1.5))))):
        path = str(tmp_path / case)
        whole.write.parquet(path)
        second.write.mode("append").parquet(path)
        with pytest.raises(Exception) as failure:
            read_typed(spark, path, schema).toPandas()
        assert case == "type" or failure.type is SchemaMismatchError
    whole.write.parquet(str(tmp_path / "good"))
    whole.write.mode("append").parquet(str(tmp_path / "good"))
    assert read_typed(spark, str(tmp_path / "good"), schema).count() == 2 * whole.count()


def test_complete_stage_is_read_before_its_inputs_are_built(spark):
    job = DirectoryJob.from_tables(spark, sf_dir("odd"), store=StageStore.new_run(spark, "t"), stored=("prorate_sales",))
    job.stage("prorate_sales")
    resumed = StageStore(spark, job.store.root, resume=True)
    again = DirectoryJob.from_tables(spark, sf_dir("odd"), store=resumed, stored=ALL_STAGES)
    assert again.stage("prorate_sales").count() == job.stage("prorate_sales").count()
    assert resumed.written == [] and resumed.reused == ["prorate_sales"]


def test_directory_build_stores_every_stage(spark, monkeypatch):
    stores = []
    new_run = StageStore.new_run
    monkeypatch.setattr(StageStore, "new_run", lambda *args: stores.append(new_run(*args)) or stores[-1])
    shop_directory_build(spark, sf_dir("odd"))
    assert set(stores[0].written) == set(ALL_STAGES) - {"snapshots", "listing_history", "shops"}


def test_ingested_tables_serve_the_jobs(spark, tmp_path):
    raw = sf_dir("sf0.001")
    ingest_tables(spark, raw, str(tmp_path / "typed"))
    for read in (read_snapshots, read_listing_history, read_reseller_listings, read_shops):
        typed, before = read(spark, str(tmp_path / "typed")), read(spark, raw)
        assert typed.exceptAll(before).count() == before.exceptAll(typed).count() == 0
    snaps = read_snapshots(spark, raw)
    snaps.write.parquet(str(tmp_path / "raw/snapshots.parquet"))
    snaps.drop("sold").write.mode("append").parquet(str(tmp_path / "raw/snapshots.parquet"))
    with pytest.raises(SchemaMismatchError):
        ingest_tables(spark, str(tmp_path / "raw"), str(tmp_path / "other"))
