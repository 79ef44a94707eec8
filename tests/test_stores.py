"""Key stores, sorted files and scans that skip what cannot match."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from metrogrid.plans import spatial_jobs
from metrogrid.sources.stores import begins_with_literal, read_key_store, upsert_by_key, write_lines, write_partitions
from metrogrid.sources.tables import read_table
from metrogrid.sources.track_lines import parse_track_lines, track_pings


def parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_an_update_rewrites_only_its_buckets(spark, out_dir):
    path = f"{out_dir}/store"
    assert read_key_store(spark, path) is None
    upsert_by_key(spark, path, spark.range(2000).select("id", F.lit("old").alias("v")), ["id"])
    before = parquet_files(path)
    update = spark.createDataFrame([(7, "new"), (5000, "new")], "id long, v string")
    rows = {r.id: r.v for r in upsert_by_key(spark, path, update, ["id"]).collect()}
    assert rows == {i: "old" for i in range(2000)} | {7: "new", 5000: "new"}
    gone = {f.parent for f in before - parquet_files(path)}
    assert 1 <= len(gone) <= 2 and len({f.parent for f in before}) > 20
    assert upsert_by_key(spark, path, update.limit(0), ["id"]).count() == 2001


def test_a_store_without_buckets_is_taken_over(spark, out_dir):
    spark.range(10).withColumn("v", F.lit("old")).write.parquet(f"{out_dir}/store")
    update = spark.createDataFrame([(3, "new")], "id long, v string")
    rows = upsert_by_key(spark, f"{out_dir}/store", update, ["id"]).collect()
    assert sorted(r.v for r in rows) == ["new"] + ["old"] * 9


def test_merging_the_same_tags_again_changes_nothing(spark, small, out_dir):
    first = {tuple(r) for r in spatial_jobs.upsert_lookup_job(spark, small, out_dir).collect()}
    again = [tuple(r) for r in spatial_jobs.upsert_lookup_job(spark, small, out_dir).collect()]
    assert set(again) == first and len(again) == len(first)
    assert len(first) == read_table(spark, small, "segment_tags").select("device_id").distinct().count()


def test_a_prefix_scan_reads_few_rows(spark, out_dir):
    rows = spark.range(200_000).select(F.lit(1).alias("day"), F.lpad(
        (F.col("id") * 7919 % 200_000).cast("string"), 6, "0").alias("point_key"))
    write_partitions(rows, f"{out_dir}/points", ["day"], ["point_key"])
    points = spark.read.parquet(f"{out_dir}/points")
    for condition in (F.col("point_key").startswith("157"), begins_with_literal(F.col("point_key"), "^157(" + "|".join("0123456789") + ")")):
        found = points.where(condition)
        assert len(found.collect()) == 1000
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 40_000


@pytest.mark.parametrize("pattern", ["^157(07|08)", "^157*", "^15{2}", "^157|^2", "^(15|2)", "157", "^15[(]|2[)]",
                                     "^1?5", "^157?$", "^", r"^157\d|2"])
def test_the_fixed_beginning_loses_no_match(spark, pattern):
    keys = ["1570", "15707x", "155", "15", "1", "2", "5", "", "x157", "15(", "2)", "157"]
    table = spark.createDataFrame([(k,) for k in keys], "k string")
    assert sorted(r.k for r in table.where(begins_with_literal(F.col("k"), pattern)).collect()) == sorted(
        k for k in keys if re.search(pattern, k))


def test_the_task_that_writes_one_file_reads_little(spark, out_dir):
    n = F.col("id")
    lines = spark.range(60_000).select(F.concat_ws(
        ",", (121 + n * 7919 % 40 / 1e6).cast("string"), F.round(31 + n * 104_729 % 60_000 / 1e6, 6).cast("string")))
    lines = lines.unionAll(lines.limit(50))
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = parquet_files(kept)
    write_lines(lines, f"{out_dir}/lines", single_file=True)
    text, = Path(out_dir).rglob("*.txt")
    assert sorted(text.read_text().splitlines()) == sorted(r[0] for r in lines.collect())
    assert 0 < sum(f.stat().st_size for f in parquet_files(kept) - before) < text.stat().st_size / 5


def test_strict_parsing_stops_at_a_bad_slot(spark):
    # Made-up lines: a gap is no fault, half a pair is one; a rejected line never stops a job.
    good, bad = "20160301,a,121.5,31.2,,,121.5,31.2", "20160301,b,121.5,,121.5,31.2"
    lines = spark.createDataFrame([(good,), ("20160230,c,121.5,",)], "line string")
    assert track_pings(parse_track_lines(lines, strict=True)).count() == 2
    lines = lines.unionByName(spark.createDataFrame([(bad,)], "line string"))
    assert track_pings(parse_track_lines(lines)).count() == 3
    with pytest.raises(PySparkException, match="bad slot"):
        track_pings(parse_track_lines(lines, strict=True)).count()
