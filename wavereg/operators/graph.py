"""Groups of related holders: shared licences, and near-identical spellings.

Connected components use the alternating large-star / small-star method of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
on an edge DataFrame.  Each round is two aggregates and two joins; it
converges in a logarithmic number of rounds.  Every round's edges are
written to the session's shared checkpoint folder, which cuts the
lineage and lets a lost executor resume from the last round.

Links are never formed by listing every pair in a group: a group of
holders that share a licence contributes one edge from each member to the
group's smallest member (a star), which has the same components.
Near-identical names are found with one-character deletion variants
(a symmetric-delete index), so only names that share a variant meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import cluster_key, name_key
from ..session import work_dir
from ..sources import tables


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges (src, dst) from each member of a group to the group's smallest
    member; groups with one member give none."""
    first = members.groupBy(group).agg(F.min(node).alias("hub"))
    return members.join(first, group).filter(F.col(node) != F.col("hub")) \
        .select(F.col("hub").alias("src"), F.col(node).alias("dst")).distinct()


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")) \
        .filter(F.col("src") != F.col("dst"))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.min("dst").alias("m"))
    m = m.select("src", F.least("src", "m").alias("m"))
    out = both.filter(F.col("dst") > F.col("src")).join(m, "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _oriented(out)


def _small_star(e: DataFrame) -> DataFrame:
    # With edges oriented src < dst, the smaller neighbours of a node are the
    # srcs of the edges that end at it.
    m = e.groupBy("dst").agg(F.min("src").alias("m"))
    leaves = e.join(m, "dst").select(F.col("m").alias("src"), F.col("src").alias("dst"))
    hubs = m.select(F.col("m").alias("src"), "dst")
    return _oriented(leaves.unionByName(hubs))


def _written(edges: DataFrame) -> DataFrame:
    """The distinct edges, from a new folder."""
    path = work_dir(edges.sparkSession, "edges")
    edges.distinct().write.parquet(path)
    return tables.read_back(edges, path)


def _hubs(e: DataFrame) -> DataFrame:
    """(node, component, last): the smallest and largest of the nodes that edges
    lead to each node from; an edge's smaller node counts as led to from itself."""
    ends = e.select(F.col("dst").alias("node"), "src").unionByName(e.select(F.col("src").alias("node"), "src"))
    return ends.groupBy("node").agg(F.min("src").alias("component"), F.max("src").alias("last"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its
    smallest node.  Nodes must be comparable (strings compare as binary)."""
    e = _written(_oriented(edges))
    # Once every node has one hub, each component is a star around its smallest node.
    while _hubs(e).filter("component < last").count():
        e = _written(_small_star(_large_star(e)))
    return _hubs(e).select("node", "component")


# ---------------------------------------------------------------- holders linked by licences

def holder_link_components(assignments: DataFrame) -> DataFrame:
    """Holders linked by a shared licence ID or licence number, grouped into
    connected components; each holder gets its group's smallest name and size."""
    named = assignments.filter(F.col("licensee").isNotNull())
    holders = named.select(F.col("licensee").alias("node")).distinct()
    by_id = named.filter(F.col("licence_id").isNotNull()).select(
        F.col("licence_id").alias("g"), "licensee").distinct()
    by_number = named.filter(F.col("licence_number").isNotNull()).select(
        F.col("licence_number").alias("g"), "licensee").distinct()
    edges = star_edges(by_id, "g", "licensee").unionByName(star_edges(by_number, "g", "licensee"))
    comp = connected_components(edges)
    labelled = holders.join(comp, "node", "left").select(
        F.col("node").alias("licensee"), F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("licensee", "component", "size")


def holder_link_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_link_components(*_load(spark, data_dir, "assignments"))


# ---------------------------------------------------------------- near-identical spellings

def _variants(keys: DataFrame) -> DataFrame:
    """(key, pos, text): each one-character deletion of every key of at least
    eight characters, with the 1-based position deleted."""
    n = F.char_length("key")
    dels = keys.filter(n >= 8).select(
        "key", F.explode(F.sequence(F.lit(1), n)).alias("pos"))
    dels = dels.select("key", "pos", F.concat(F.expr("substring(key, 1, pos - 1)"),
                                              F.expr("substring(key, pos + 1)")).alias("text"))
    return dels


def name_cluster_edges(keys: DataFrame) -> DataFrame:
    """Edges between keys at edit distance one (both at least 8 characters).

    * a deletion of one key equal to another key: an insertion or deletion;
    * equal deletions at the same position of two keys: a substitution.
    Each shared variant joins its keys as a star, never as all pairs.
    """
    dels = _variants(keys).cache()
    long_keys = keys.filter(F.char_length("key") >= 8).select(F.col("key").alias("text"),
                                                              F.col("key").alias("whole"))
    indel = dels.join(long_keys, "text").select(F.col("whole").alias("src"), F.col("key").alias("dst"))
    subst = star_edges(dels.select(F.struct("pos", "text").alias("g"), "key"), "g", "key")
    return indel.unionByName(subst)


def holder_name_clusters(assignments: DataFrame) -> DataFrame:
    """Raw holder names clustered by chaining keys that are equal or one edit
    apart; each name gets its cluster's smallest raw name and size."""
    names = assignments.filter(F.col("licensee").isNotNull()).select("licensee").distinct() \
        .withColumn("key", cluster_key("licensee")).cache()
    keys = names.select("key").distinct()
    comp = connected_components(name_cluster_edges(keys))
    keyed = names.join(comp.withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    per = keyed.groupBy("component").agg(F.min("licensee").alias("cluster"),
                                         F.count(F.lit(1)).alias("cluster_size"))
    return keyed.join(per, "component").select("licensee", "cluster", "cluster_size")


def holder_name_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_name_clusters(*_load(spark, data_dir, "assignments"))


# ---------------------------------------------------------------- spelling variants

def holder_name_variants(assignments: DataFrame) -> DataFrame:
    """Spellings that differ only in case, spacing or a final LTD/LIMITED,
    with rows per spelling, for keys with two or more spellings."""
    named = assignments.filter(F.col("licensee").isNotNull() & (F.trim(F.regexp_replace("licensee", r"\s", " ")) != ""))
    per = named.groupBy("licensee").agg(F.count(F.lit(1)).alias("rows")).withColumn("name_key", name_key("licensee"))
    keys = per.groupBy("name_key").agg(F.count(F.lit(1)).alias("spellings")).filter(F.col("spellings") >= 2)
    return per.join(keys, "name_key").select("name_key", "licensee", "rows", "spellings")


def holder_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_name_variants(*_load(spark, data_dir, "assignments"))


HOLDER_NAME_VARIANTS_SQL = """
WITH n AS (SELECT licensee, count(*) AS rows FROM assignments
           WHERE licensee IS NOT NULL AND trim(regexp_replace(licensee, '\\s', ' ', 'g')) <> '' GROUP BY licensee),
k AS (SELECT *, regexp_replace(trim(regexp_replace(upper(licensee), '\\s+', ' ', 'g')), '(^| )LTD$', '\\1LIMITED') AS name_key FROM n),
s AS (SELECT name_key, count(*) AS spellings FROM k GROUP BY name_key HAVING count(*) >= 2)
SELECT k.name_key, k.licensee, k.rows, s.spellings FROM k JOIN s ON k.name_key = s.name_key"""
