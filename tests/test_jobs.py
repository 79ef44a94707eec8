"""Laws that tie the jobs together, run over the smallest input tables."""

from pyspark.sql import functions as F
from metrogrid.plans import  flow_jobs, graph_jobs
from metrogrid.sources.card_taps import geocoded_taps
from metrogrid.streaming import jobs as stream_jobs


def test_flows_sum_to_density(spark, small):
    dens = flow_jobs.cell_density_job(spark, small)
    flows = flow_jobs.od_flows_job(spark, small)
    out = flows.groupBy("day", "hour", F.col("from_cell").alias("cell")).agg(
        F.sum("flows").alias("f"))
    diff = dens.join(out, ["day", "hour", "cell"], "full").where(
        F.coalesce("pings", F.lit(0)) != F.coalesce("f", F.lit(0)))
    assert diff.count() == 0


def test_database_read_is_split_and_returns_the_resident_flows(spark, small):
    got = flow_jobs.jdbc_read_job(spark, small)
    assert got.rdd.getNumPartitions() == flow_jobs.READ_TASKS
    want = flow_jobs.od_flows_job(spark, small).where("to_cell = from_cell or to_cell = -1")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_segments_sum_to_flows(spark, small):
    flows = flow_jobs.od_flows_job(spark, small)
    seg = flow_jobs.od_flows_by_segment_job(spark, small)
    tot = seg.groupBy("group_id").agg(F.sum("transitions").alias("t"))
    assert flows.join(tot, "group_id").where(F.col("t") != F.col("flows")).count() == 0
    assert tot.count() == flows.count()


def test_density_written_once(spark, small, out_dir):
    a = flow_jobs.cell_density_job(spark, small, out_dir).count()
    b = flow_jobs.cell_density_job(spark, small, out_dir).count()
    assert a == b


def test_stream_equals_batch(spark, small, out_dir):
    batch = flow_jobs.cell_density_job(spark, small)
    stream = stream_jobs.streaming_cell_density_job(spark, small, f"{out_dir}/t", f"{out_dir}/c")
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    again = stream_jobs.streaming_cell_density_job(spark, small, f"{out_dir}/t", f"{out_dir}/c")
    assert again.exceptAll(batch).count() == 0


def test_graph_shares_sum_to_one(spark, small):
    s = graph_jobs.graph_map_attributes_job(spark, small).groupBy("src").agg(
        F.sum("share").alias("t"))
    assert s.where(F.abs(F.col("t") - 1.0) > 1e-9).count() == 0
