"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the text divided
by its present share. Every document draws how often it is repeated from a
Poisson distribution with that mean, by inverting the distribution at a
number hashed from a seed and the document's id, so reruns and retried tasks
draw the same. The copies are then spread over all partitions in random
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.joins import join_small
from tablegraph.session import materialize

MAX_RATE = 100.0  # copies of a document on average, at most


def _uniform(seed: int, *cols: str) -> Column:
    """A number in [0, 1) hashed from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def _poisson_cdf(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest
    is below double precision."""
    top = F.ceil(rate + 12 * F.sqrt(rate) + 16).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k)
        total = F.element_at(state["cdf"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"),
                        F.concat(state["cdf"], F.array(total)).alias("cdf"))

    cdf = F.aggregate(F.sequence(F.lit(1), top), start, add)["cdf"]
    return F.when(rate > 0, cdf).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                 size: float = 1.0, max_rate: float = MAX_RATE) -> DataFrame:
    """``(source, rate)``: how often documents of each source are repeated on
    average so that source shares, in bytes of text, meet ``weights``.

    ``weights`` need not sum to 1; sources it does not name get none. Without
    weights, shares follow the square root of the sources' sizes, which lifts
    small sources and tames large ones. ``size`` is the size of the mix
    relative to the input. No rate exceeds ``max_rate``: a source too small for
    its share falls short of it instead of being repeated without end.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("size"))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = (sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left")
                 .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    sizes, total = materialize(sizes, "source_sizes", [F.sum("size").alias("size"),
                                                      F.sum("weight").alias("weight")])
    scale = size * (total["size"] or 0) / (total["weight"] or 1.0)
    return sizes.select("source", F.least(F.col("weight") / F.col("size") * scale,
                                          F.lit(float(max_rate))).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                size: float = 1.0, seed: int = 0, max_rate: float = MAX_RATE) -> DataFrame:
    """``docs`` resampled to the target weights and shuffled, with all its
    columns and ``copy_number`` (from 1), which replaces a column of that name.

    A null source is a source of its own. Null and empty texts count as one
    byte, so sources made of them are kept too. Rows that repeat an id are
    repeated equally often. See ``source_rates`` for the weights.
    """
    source = F.col("source").cast("string")
    rates = source_rates(docs.select(source.alias("source"), "text"), weights, size, max_rate)
    rates, _ = materialize(rates.select(F.col("source").alias("name"),
                                        _poisson_cdf(F.col("rate")).alias("cdf")), "source_rates")
    # The document stays in one column, apart from the names used here.
    whole = F.struct(*[docs[c] for c in docs.columns if c != "copy_number"]).alias("doc")
    drawn = docs.select(whole, source.alias("source"), _uniform(seed, "doc_id").alias("draw"))
    copies = (join_small(drawn, rates, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("n", F.size(F.filter("cdf", lambda p: p <= F.col("draw")))).where("n > 0")
              .select("doc", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy_number")))
    place = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy_number", F.octet_length("doc.text"))
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("doc.*", "copy_number"))
