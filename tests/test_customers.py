"""Customer mastering: clusters against a plain-Python union-find."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from quarry.jobs import customers
from quarry.plans import customers as plan
from tests.conftest import data_dir


def _norm(s):
    if s is None:
        return None
    return re.sub(r"[\s,]+", " ", s.lower()).strip()


def brute_clusters(rows):
    parent = {r["record_id"]: r["record_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        n = _norm(r["name"])
        if not n:
            continue
        keys = []
        a = _norm(r["address"])
        if a:
            keys.append(("a", n, a))
        if r["email"] is not None:
            keys.append(("e", n, r["email"].lower()))
        for k in keys:
            if k in first:
                union(first[k], r["record_id"])
            else:
                first[k] = r["record_id"]
    comp = {rid: find(rid) for rid in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {rid: (c, size[c]) for rid, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_clusters_match_union_find(spark, folder):
    rows = pq.read_table(f"{data_dir(folder)}/customer_records.parquet").to_pylist()
    got = {r.record_id: (r.cluster_id, r.cluster_size)
           for r in customers.customer_clusters(spark, data_dir(folder)).collect()}
    assert got == brute_clusters(rows)


def test_chain_links_transitively(spark):
    # Made-up records for the test: 1-2 share an address, 2-3 an email,
    # 4 has the same address as 1 under another name, 5 has an empty name.
    rows = [(1, "Ann Lee", "1 Main St", None), (2, "ANN  LEE", "1 main st,", "a@x.org"),
            (3, "ann lee", "2 Oak Rd", "A@X.org"), (4, "Bob Lee", "1 Main St", None),
            (5, "", "1 Main St", "a@x.org"), (6, None, None, None)]
    df = spark.createDataFrame(rows, "record_id long, name string, address string, email string")
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in plan.customer_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_flags_do_not_depend_on_partitioning(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/customer_records.parquet")
    a = {tuple(r) for r in plan.flag_duplicates(df).collect()}
    b = {tuple(r) for r in plan.flag_duplicates(df.repartition(7, "email")).collect()}
    assert a == b


def test_master_id_with_null_keys(spark):
    rows = [(3, None, None), (1, None, None), (2, "a", None), (4, "a", "x"), (5, "a", None)]
    df = spark.createDataFrame(rows, "record_id long, name string, address string")
    got = {r.record_id: r.master_id for r in plan.assign_master_id(df).collect()}
    assert got == {1: 1, 3: 1, 2: 2, 5: 2, 4: 4}


def test_long_chain_and_large_group_are_one_cluster_each(spark):
    # Made-up customers: a chain linked by address and email in turn, and one key with a third of all rows.
    chain = [(i, "ann", f"street {i // 2}", f"{(i + 1) // 2}@x") for i in range(150)]
    group = [(1000 + i, "bob", "same street", None) for i in range(150)]
    other = [(5000 + i, f"c{i}", None, None) for i in range(150)]
    df = spark.createDataFrame(chain + group + other, "record_id long, name string, address string, email string")
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in plan.customer_clusters(df).collect()}
    assert got == {i: (0, 150) for i in range(150)} | {1000 + i: (1000, 150) for i in range(150)} | {5000 + i: (5000 + i, 1) for i in range(150)}


def test_flags_number_every_group_by_record_id(spark):
    d = data_dir("odd")
    df = spark.read.parquet(f"{d}/customer_records.parquet")
    groups = {}
    for r in df.where("record_id IS NOT NULL").collect():
        groups.setdefault((r.name, r.address), []).append(r.record_id)
    want = sorted((rid, i, i > 1) for ids in groups.values() for i, rid in enumerate(sorted(ids), 1))
    assert sorted(tuple(r) for r in plan.flag_duplicates(df.where("record_id IS NOT NULL")).collect()) == want
