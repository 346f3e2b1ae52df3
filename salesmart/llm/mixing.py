"""Mixing the documents of several sources in given proportions, by weighted fair queueing.

Every source queues its documents in a shuffled order, several times over if its share asks for more words than it
has. A copy of a document finishes at a virtual time: the words its source has handed out by then, divided by the
words the source may hand out in all. Sorted by that time, the copies form a mix whose beginning, middle and end all
hold the sources in their proportions. At time 1 the budget is used up: the copy that a source is then handing out is
cut there, later ones are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import number_rows, sized
from salesmart.session import stored

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]++"
#: Documents of a source whose words are added up in one task, on average.
SLICE = 100_000


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fair_level(sources: DataFrame, budget: int) -> float:
    """Words per unit of weight at which the sources together hand out the budget, none more than its ``most``.

    What a full source can't take is shared among the others by weight, until no source is above its limit.
    """
    level, full, before = 0.0, F.lit(False), None
    while True:
        held, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        if not open_weight or (held, open_weight) == before:
            return level
        before = held, open_weight
        level = (budget - held) / open_weight
        full = F.col("weight") * level > F.col("most")


def mix_sources(
    docs: DataFrame,
    weights: list[int],
    most_passes: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The copies of documents that make up a mix of as many words as the documents have.

    Sources in the order of their code points, NULL last, get the weights in turn, again and again. Returns a row per
    document and pass through its source: ``row`` (one number per input row), id, source, size (words of the
    document), source_size, target (words for its source), pass (from 0), words (those taken in this pass) and place
    (position in the mix, from 1). A document that the mix leaves out has one row with 0 words and no place.

    NULL texts have no words. Rows that repeat an id count as documents of their own. Other columns of ``docs`` are not
    read, and no documents give no rows. The order depends on ids and sizes alone, so reruns agree; only rows equal in
    both are interchangeable.
    """
    measured = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            n_words(F.col(text_col).cast("string")).alias("size"),
        ),
        "mix-sizes",
    )
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    numbered = number_rows(totals.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "number")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights)).cast("int"))
    sources = numbered.df.select("*", weight.alias("weight"), (F.col("source_size") * most_passes).alias("most"))
    level = fair_level(sources, sources.agg(F.sum("source_size")).first()[0] or 0)
    shares = sources.select(
        F.col("source").alias("name"),
        "number",
        "source_size",
        F.ceil(F.col("documents") / SLICE).alias("slices"),
        F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"),
    )
    copies = stored(_queued(measured, sized(shares, numbered)), "mix-copies")
    order = ["finish", "shuffle", "id", "size", "row", "pass"]
    taken = number_rows(copies.where("words > 0"), order, "place").df
    left = copies.where("words = 0 AND pass = 0").withColumn("place", F.lit(None).cast("long"))
    return taken.unionByName(left).select("row", "id", "source", "size", "source_size", "target", "pass", "words", "place")


def _queued(measured: DataFrame, shares: DataFrame) -> DataFrame:
    """Every pass of every document with its words and its virtual finish time.

    A source's documents are dealt over slices by their shuffled order. Running totals within a slice, plus the total
    of earlier slices, need no task to see a whole source.
    """
    shuffle = F.xxhash64(F.lit("mix"), "id", "size")
    docs = measured.join(shares, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    docs = docs.withColumn("shuffle", shuffle).withColumn("slice", F.pmod("shuffle", "slices"))
    slices = docs.groupBy("number", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("number", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("earlier"))
    so_far = Window.partitionBy("number", "slice").orderBy("shuffle", "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    queued = docs.withColumn("so_far", F.sum("size").over(so_far)).join(slices, ["number", "slice"])
    allowed = F.floor(F.col("target") + 1e-6)
    passes = F.greatest(F.ceil(F.try_divide(allowed, "source_size")), F.lit(1))
    queued = queued.withColumn("pass", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int"))))
    end = F.col("pass") * F.col("source_size") + F.col("earlier") + F.col("so_far")
    words = F.greatest(F.least("size", allowed - end + F.col("size")), F.lit(0))
    finish = F.try_divide(F.least(end, allowed), "target")
    return queued.select(
        "row", "id", "source", "size", "source_size", "target", "shuffle", "pass", words.alias("words"), finish.alias("finish")
    )
