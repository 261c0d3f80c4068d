import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import udfs
from eventide.operators import transforms
from eventide.sources import files


def test_text_and_delimited_readers(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one two\n\nthree")
    lines = files.read_lines(spark, str(tmp_path / "a.txt")).orderBy("line_id").collect()
    assert [r.line for r in lines] == ["one two", "", "three"]
    (tmp_path / "s.csv").write_text("s1|1|10\ns2|2|\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("vc", T.IntegerType())])
    rows = sorted(tuple(r) for r in files.read_delimited(spark, str(tmp_path / "s.csv"), schema, sep="|").collect())
    assert rows == [("s1", 1, 10), ("s2", 2, None)]
    (tmp_path / "bad.csv").write_text("s1|x|10\n")
    with pytest.raises(Exception):
        files.read_delimited(spark, str(tmp_path / "bad.csv"), schema, sep="|").collect()


def test_parse_delimited_strict_and_lenient(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("vc", T.IntegerType())])
    good = spark.createDataFrame([("s1,1,10",), ("s2,2,20",)], "line string")
    assert sorted(tuple(r) for r in files.parse_delimited(good, "line", schema).collect()) == \
        [("s1", 1, 10), ("s2", 2, 20)]
    bad = spark.createDataFrame([("s1,x,10",), ("s2,2",)], "line string")
    assert sorted(tuple(r) for r in files.parse_delimited(bad, "line", schema, strict=False).collect()) == \
        [("s1", None, 10), ("s2", 2, None)]
    with pytest.raises(Exception):
        files.parse_delimited(bad, "line", schema).collect()
    short = spark.createDataFrame([("s2,2",)], "line string")
    with pytest.raises(Exception):
        files.parse_delimited(short, "line", schema).select("id").collect()


def test_partitioning_helpers(spark):
    df = spark.range(1000).withColumnRenamed("id", "rid")
    a = transforms.partition_random(df, 7, "rid").withColumn("p", F.spark_partition_id())
    b = transforms.partition_random(df, 7, "rid").withColumn("p", F.spark_partition_id())
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert transforms.partition_balanced(df, 3).rdd.getNumPartitions() == 3
    keyed = transforms.partition_by_key(df.withColumn("k", F.col("rid") % 5), ["k"], 4)
    pairs = {(r.k, r.p) for r in keyed.withColumn("p", F.spark_partition_id()).collect()}
    assert len({k for k, _ in pairs}) == len(pairs)


def test_co_map_union_and_sql(spark):
    ints = spark.createDataFrame([(1,), (2,)], "v int")
    strs = spark.createDataFrame([("a",)], "s string")
    out = transforms.co_map_union(ints, strs, {"text": F.concat(F.lit("2"), F.col("v").cast("string"))},
                                  {"text": F.concat(F.col("s"), F.lit("1"))})
    assert sorted(r.text for r in out.collect()) == ["21", "22", "a1"]
    got = transforms.sql_over_views(spark, "SELECT sum(v) AS s FROM {t} WHERE v > 1", t=ints).first().s
    assert got == 2


def test_udf_surface(spark, tmp_path):
    df = spark.createDataFrame([(i % 3, i) for i in range(30)], "k long, v long")
    plus = udfs.vectorized(lambda s: s + 1, "long")
    assert df.select(plus("v").alias("w")).agg(F.sum("w")).first()[0] == sum(range(30)) + 30

    marker = tmp_path / "closed"

    def setup(pid, attempt):
        return {"pid": pid}

    def fn(res, batch):
        return batch.assign(pid=res["pid"])

    def teardown(res):
        marker.write_text("closed")

    out = udfs.map_partitions_with_setup(df, setup, fn, teardown, "k long, v long, pid int")
    assert out.count() == 30 and marker.read_text() == "closed"

    def explode_twice(batch):
        return pd.concat([batch, batch])
    assert udfs.flat_map(df, explode_twice, "k long, v long").count() == 60

    def total(s: pd.Series) -> int:
        return int(s.sum())
    folded = {r.k: r.result for r in udfs.grouped_fold(df, ["k"], "v", total, "long").collect()}
    assert folded == {k: sum(i for i in range(30) if i % 3 == k) for k in range(3)}

    def create(pdf):
        return pdf.groupby("k", as_index=False).agg(s=("v", "sum"), n=("v", "count"))

    def merge(pdf):
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "mean": [pdf.s.sum() / pdf.n.sum()]})
    means = {r.k: r.mean for r in udfs.partial_fold(df.repartition(4), ["k"], create, merge,
                                                     "k long, s long, n long", "k long, mean double").collect()}
    assert means == {0: 13.5, 1: 14.5, 2: 15.5}

    def running(key, batches):
        total = 0
        for batch in batches:
            for v in batch.column("v").to_pylist():
                total += v
                yield *key, v, total
    ran = udfs.keyed_process(df, ["k"], ["v"], running, "k long, v long, run long")
    assert ran.where("k = 0 AND v = 27").first().run == sum(range(0, 28, 3))
