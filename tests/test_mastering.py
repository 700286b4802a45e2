"""Master records and joins of very uneven groups. Customers are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.jobs import customers
from quarry.operators.graph import linked_components
from quarry.plans import customers as plan
from quarry.session import job_folder
from tests.conftest import data_dir

RECORDS = "record_id bigint, name string, address string, email string"


def test_gaps_are_filled_from_the_first_record_that_has_a_value(spark):
    rows = [(5, "Ann Lee", "1 Elm St", " "), (2, "ANN LEE", "1 Elm St,", None), (9, "ann lee ", " 1 elm st", "a@x.example"),
            (7, None, "1 Elm St", "a@x.example"), (8, "Bo", None, "B@x.example"), (11, "bo", "\n", "b@X.example"), (12, "Bo", "2 Oak", None)]
    records = spark.createDataFrame(rows, RECORDS)
    crosswalk = plan.cluster_ids(records).withColumnRenamed("cluster_id", "master_id")
    found = sorted(map(tuple, plan.master_records(records, crosswalk).collect()))
    assert found == [(2, 3, "ANN LEE", "1 Elm St,", "a@x.example"), (7, 1, None, "1 Elm St", "a@x.example"),
                     (8, 2, "Bo", None, "B@x.example"), (12, 1, "Bo", "2 Oak", None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_masters_follow_the_clusters(spark, folder):
    d = data_dir(folder)
    rows = spark.read.parquet(f"{d}/customer_records.parquet").orderBy("record_id").collect()
    clusters = {r.record_id: r.cluster_id for r in customers.customer_clusters(spark, d).collect()}
    want = {}
    for r in rows:
        own = want.setdefault(clusters[r.record_id], [0, None, None, None])
        own[0] += 1
        for k, value in enumerate((r.name, r.address, r.email), 1):
            own[k] = value if own[k] is None and value and value.strip() else own[k]
    found = {r.master_id: list(r)[1:] for r in customers.master_customers(spark, d).collect()}
    assert found == want
    crosswalk = spark.read.parquet(f"{job_folder(spark, 'master_customers', d)}/crosswalk")
    assert {r.record_id: r.master_id for r in crosswalk.collect()} == clusters


def test_rows_of_a_large_group_stay_in_many_tasks(spark):
    """A third of 30,000 records share one name and address."""
    rows = [(k, "Ann" if k % 3 == 0 else None if k % 3 == 1 and k < 10 else f"n{k // 2}", "x", None) for k in range(30000)]
    records = spark.createDataFrame(rows, RECORDS).repartition(8)
    found = plan.assign_master_id(records).withColumn("task", F.spark_partition_id())
    assert found.where("master_id = 0").select("task").distinct().count() >= 8
    want = {}
    for record, name, _, _ in rows:
        want.setdefault(name, record)
    assert {r.record_id: r.master_id for r in found.collect()} == {r[0]: want[r[1]] for r in rows}


def test_components_of_random_links(spark):
    pick = random.Random(2)
    links = [(pick.randrange(3000), pick.randrange(3000)) for _ in range(1500)] + [(k, k + 1) for k in range(5000, 5200)] + [(1, 1)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = {r.node: r.component for r in linked_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {x: root(x) for x in {x for link in links if link[0] != link[1] for x in link}}
