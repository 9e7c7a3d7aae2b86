"""Payer identity clusters: payer ids linked through shared customer or account references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.functions.text import tidy_reference
from payrecon.operators.components import connected_components, star_edges
from payrecon.sources import tables


def reference_memberships(services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """(reference, payer) pairs from both tables: tidied CU references and exact CA references."""
    def refs(df: DataFrame, payer: str) -> DataFrame:
        cu = df.select(F.concat(F.lit("CU:"), tidy_reference(F.col("CU_REF_NO"))).alias("ref"),
                       F.col(payer).alias("payer"))
        ca = df.select(F.concat(F.lit("CA:"), F.col("CA_REF_NO")).alias("ref"), F.col(payer).alias("payer"))
        return cu.unionByName(ca)

    pairs = refs(services, "PLATCE_ID").unionByName(refs(payer_states, "ID_PLATCE"))
    return pairs.where(F.col("ref").isNotNull() & F.col("payer").isNotNull())


def identity_clusters(services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Payer ids in components of two or more ids, with the component's smallest id and size."""
    edges = star_edges(reference_memberships(services, payer_states), "ref", "payer")
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("payer_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def payer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity_clusters(tables.service_rows(spark, folder), tables.payer_states(spark, folder))


PAYER_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT ref, payer FROM (
    SELECT 'CU:' || upper(regexp_replace(CU_REF_NO, '^\s+|\s+$', '', 'g')) AS ref, PLATCE_ID AS payer FROM service_rows
    UNION ALL SELECT 'CA:' || CA_REF_NO, PLATCE_ID FROM service_rows
    UNION ALL SELECT 'CU:' || upper(regexp_replace(CU_REF_NO, '^\s+|\s+$', '', 'g')), ID_PLATCE FROM payer_states
    UNION ALL SELECT 'CA:' || CA_REF_NO, ID_PLATCE FROM payer_states) t
  WHERE ref IS NOT NULL AND payer IS NOT NULL),
edges AS (SELECT DISTINCT a.payer AS x, b.payer AS y FROM pairs a JOIN pairs b ON a.ref = b.ref),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x)
SELECT x AS payer_id, min(y) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY x HAVING count(*) >= 2
"""
