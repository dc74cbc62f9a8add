"""Graph analyses over the star: company entities, duplicate clusters, skill importance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import company_slug
from jobstar.operators.graph import component_sizes, connected_components, weighted_pagerank
from jobstar.plans import analytics


def company_entity_resolution(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Clusters of company keys linked by shared names and shared URLs.

    A posting links its company_id to the slug of its company name; companies with
    the same remote_url are linked through the group's least id (a star, not all
    pairs).  cluster_id is the least key of the component.
    """
    slug = company_slug(F.col("company_name"))
    name_edges = (facts.where(F.col("company_id").isNotNull() & slug.isNotNull() & (slug != ""))
                  .select(F.col("company_id").alias("src"), slug.alias("dst")).distinct())
    with_url = companies.where(F.col("id").isNotNull() & F.col("remote_url").isNotNull())
    hubs = with_url.groupBy("remote_url").agg(F.min("id").alias("hub"))
    url_edges = with_url.join(hubs, "remote_url").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    nodes = (companies.select(F.col("id").alias("node"))
             .unionByName(facts.select(F.col("company_id").alias("node")))
             .unionByName(name_edges.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    labels = component_sizes(connected_components(nodes, name_edges.unionByName(url_edges)))
    return labels.select(F.col("node").alias("company_id"), F.col("label").alias("cluster_id"), "size")


def duplicate_posting_clusters(facts: DataFrame) -> DataFrame:
    """Connected components of cross-provider duplicate pairs."""
    pairs = analytics.cross_provider_duplicates(facts)
    edges = pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    labels = connected_components(nodes, edges)
    members = labels.join(facts.select(F.col("id").alias("node"), "provider_id"), "node")
    stats = members.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"),
                                         F.countDistinct("provider_id").alias("providers"))
    return (labels.join(stats, "label")
            .select(F.col("node").alias("id"), F.col("label").alias("cluster_id"), "cluster_size", "providers"))


def skill_rank(facts: DataFrame) -> DataFrame:
    """Weighted PageRank of skills in the co-occurrence graph."""
    nodes = analytics.skill_posting_counts(facts).select(F.col("skill").alias("node"))
    edges = analytics.skill_cooccurrence(facts).select(F.col("skill_a").alias("a"), F.col("skill_b").alias("b"),
                                                       F.col("postings").cast("double").alias("w"))
    ranks = weighted_pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("skill"), "rank")
