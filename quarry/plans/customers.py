"""Customer mastering: exact duplicate groups, master flags and IDs, and
clusters across spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import normalize_text
from quarry.operators.graph import linked_components
from quarry.operators.relational import join_groups, number_within_groups
from quarry.session import stored_step

KEYS = ("name", "address")


def duplicate_groups(records: DataFrame, keys=KEYS) -> DataFrame:
    """Exact key groups (NULL equals NULL) with more than one record."""
    return (records.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
            .where(F.col("records") > 1))


def flag_duplicates(records: DataFrame, keys=KEYS, order_by: str = "record_id") -> DataFrame:
    """Number records within each key group by ``order_by``; all but the
    first are duplicates. A group of any size is numbered across range
    partitions, so that it is never sorted in a single task."""
    return number_within_groups(records, list(keys), order_by).select(
        F.col(order_by).alias("record_id"), "row_in_group",
        (F.col("row_in_group") > 1).alias("is_duplicate"))


def assign_master_id(records: DataFrame, keys=KEYS, id_col: str = "record_id") -> DataFrame:
    """Every record of a key group gets the group's smallest id, however many records the group has."""
    masters = records.groupBy(*keys).agg(F.min(id_col).alias("master_id"), F.count(F.lit(1)).alias("group_size"))
    return join_groups(records.select(id_col, *keys), masters, list(keys), "group_size").select(id_col, "master_id")


def cluster_ids(records: DataFrame) -> DataFrame:
    """(record_id, cluster_id) of every record.

    Records with equal normalized name and (equal normalized address
    or equal case-folded email) are linked; clusters are the connected groups, named by their smallest record.
    Every record of a key is linked to the key's first record, so a key has as
    many links as records whatever its size.
    """
    norm = records.select(
        "record_id",
        normalize_text(F.col("name")).alias("n"),
        normalize_text(F.col("address")).alias("a"),
        F.lower(F.col("email")).alias("e")).where(F.col("n") != "")
    keys = stored_step(
        norm.where(F.col("a") != "").select("record_id", F.to_json(F.array(F.lit("a"), "n", "a")).alias("key"))
        .unionByName(norm.where(F.col("e").isNotNull())
                     .select("record_id", F.to_json(F.array(F.lit("e"), "n", "e")).alias("key"))))
    first = keys.groupBy("key").agg(F.min("record_id").alias("b"), F.count(F.lit(1)).alias("size")).where("size > 1")
    joined = linked_components(keys.join(first, "key").select(F.col("record_id").alias("a"), "b"))
    return records.select("record_id").join(joined.withColumnRenamed("node", "record_id"), "record_id", "left") \
                  .select("record_id", F.coalesce("component", "record_id").alias("cluster_id"))


def customer_clusters(records: DataFrame) -> DataFrame:
    """Every record's cluster and the number of records in it."""
    clusters = stored_step(cluster_ids(records))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("record_id", "cluster_id", "cluster_size")


def master_records(records: DataFrame, crosswalk: DataFrame, columns=("name", "address", "email")) -> DataFrame:
    """One record per cluster: each column has the value of the first record where it is not blank.

    The choice is an aggregate that every task begins on its own rows, so a cluster may be of any size."""
    def first_filled(column: str) -> Column:
        filled = F.col(column).rlike(r"\S")
        return F.min_by(F.when(filled, F.col(column)), F.when(filled, F.col("record_id"))).alias(column)

    return (records.join(crosswalk, "record_id").groupBy("master_id")
                   .agg(F.count(F.lit(1)).alias("records"), *[first_filled(c) for c in columns]))
