"""Resolve the cores of near-duplicate clusters using the triangle inequality instead of pairwise comparisons.

A region's *consensus* is the set of shingles present in a majority of its pivots. Each edit moves a near-duplicate away
from the consensus, so two near-duplicates are about twice as far from each other as from the consensus. All sets within
half the radius of the consensus match each other and form the region's *core*. If only components are needed, the core
extends to every set that is guaranteed to match the set nearest to the consensus.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    min_by,
    pmod,
    size,
    xxhash64,
)

from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize

NUM_PIVOTS = 8
TOLERANCE = 1e-9


def sample_pivots(rows: DataFrame, seed: int) -> DataFrame:
    """Sample up to `NUM_PIVOTS` home sets per ``region`` and return their ``shingles``."""
    sample_hash = xxhash64("node", lit(seed))
    buckets = rows.filter("home").groupBy(
        "region", pmod(sample_hash, lit(NUM_PIVOTS)).alias("slot")
    )
    return buckets.agg(min_by("shingles", sample_hash).alias("shingles"))


def resolve_cores(
    rows: DataFrame, radius: float, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the rows reassigned to skip comparisons within cores, and `EdgeAccumulator` summaries of the core edges.

    Each core gets its own region, in which only sets outside the core are flagged as ``partner``.
    """
    cores = materialize(_find_cores(rows, radius, count_links))
    totals = materialize(
        cores.groupBy("region").agg(
            F.sum("copies").alias("total"), F.min("first_id").alias("b")
        )
    )
    edge_summaries = cores.join(totals, "region").select(
        "node",
        (col("total") - col("copies")).alias("n_links"),
        col("first_id").alias("a"),
        "b",
    )
    core_nodes = broadcast_if_small(
        cores.select("region", "node", lit(True).alias("in_core"))
    )
    flagged = rows.join(core_nodes, ["region", "node"], "left")
    in_core = col("in_core").isNotNull()
    non_core_regions = flagged.withColumn("home", col("home") & ~in_core)
    core_regions = flagged.withColumns(
        {"region": concat("region", lit("/core")), "home": in_core, "partner": ~in_core}
    )
    return (
        non_core_regions.unionByName(core_regions).select(rows.columns),
        edge_summaries,
    )


def _find_cores(rows: DataFrame, radius: float, count_links: bool) -> DataFrame:
    pivots = sample_pivots(rows, seed=-1).withColumn(
        "pivots", count("*").over(Window.partitionBy("region"))
    )
    by_shingle = pivots.withColumn("shingle", explode("shingles")).groupBy(
        "region", "pivots", "shingle"
    )
    majority_shingles = (
        by_shingle.count().filter(2 * col("count") > col("pivots")).groupBy("region")
    )
    consensus = materialize(
        majority_shingles.agg(collect_list("shingle").alias("consensus"))
    )

    overlap = size(array_intersect("shingles", "consensus"))
    distance = (1 - overlap / (size("shingles") + size("consensus") - overlap)).alias(
        "distance"
    )
    home_rows = rows.filter("home").join(consensus, "region")
    distances = materialize(
        home_rows.select("region", "node", "first_id", "copies", distance)
    )
    if count_links:
        return distances.filter(col("distance") < radius / 2 - TOLERANCE)
    min_distances = materialize(
        distances.groupBy("region").agg(F.min("distance").alias("nearest"))
    )
    return distances.join(min_distances, "region").filter(
        col("distance") + col("nearest") < radius - TOLERANCE
    )
