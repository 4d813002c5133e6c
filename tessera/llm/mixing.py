"""Mix documents of several sources to target weights, counted in words.

Each source gets a word budget in proportion to its weight. A budget of more
than the source's words takes complete epochs of it first. The rest is a
weighted random sample after Efraimidis and Spirakis: every document draws an
exponential key whose rate is its quality weight, the keys are sorted within
the source, and documents are taken until their words fill the budget.

The sort is spread over slices of the key range: words are summed per slice,
slices give each other their starting sums, and only rows of one slice are
sorted together. A source that holds a third of all documents therefore spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged

_WORD = r"[^\x20\x09-\x0D]+"
_SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """Share of plain lower-case letters and spaces in a text, 0.05 at least: junk and shouting weigh less."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) - F.length(F.translate(text, "abcdefghijklmnopqrstuvwxyz ", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.0)))


def source_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Word target of each source: rows (source, source_size, weight) gain ``target``.

    All words are shared out by weight. No target exceeds ``max_epochs`` times
    its source's size; what is above goes to the other sources by weight. The
    sources that reach their limit are those with the least size per weight,
    so one ordered pass over the table of sources finds them.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    capped = sources.withColumn("_capped", limit <= level * F.col("weight"))
    taken = F.coalesce(F.sum(F.when(F.col("_capped"), limit)).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_capped"), F.col("weight"))).over(everything)
    share = (F.sum("source_size").over(everything) - taken) * F.col("weight") / open_weight
    return capped.withColumn("target", F.when(F.col("_capped"), limit).otherwise(share)).drop("_capped")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with ``weight``: sources in code-point order, null last, take the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turns = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(turns, ((rank - 1) % len(weights) + 1).cast("int")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    whole_documents: bool = False,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per row of ``docs``: id, source, size, source_size, target and the words ``taken`` from it.

    ``taken`` counts repeats. The document at the end of a budget is cut to the
    words left, so that every source meets its target to the word; with
    ``whole_documents`` it is taken or left whole, whichever is nearer.
    Null texts are empty and add nothing; documents without a source form a
    source of their own. Keys depend on id and seed alone, so reruns agree;
    rows that repeat an id are ordered by size.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11).cast("double") + 0.5) / float(1 << 53)
    text = F.col(text_col)
    sized = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text).alias("size"),
            (-F.log(uniform) / quality_weight(text)).alias("key"),
        ).withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * _SLICES).cast("int")),
        "mix-sizes",
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(repeating_weights(sources, weights)).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    # One row per source and slice: small enough to meet the documents wherever they are.
    plan = starts.alias("a").join(targets.alias("b"), F.expr("a.source <=> b.source")).selectExpr(
        "a.source plan_source", "slice plan_slice", "start", "source_size", "target", "epochs",
        "cast(round(target - epochs * source_size) as bigint) rest",
    )
    order = Window.partitionBy("source", "slice").orderBy("key", "id", "size")
    within = order.rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce("ahead", F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    if whole_documents:
        part = F.when(part * 2 >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    return (
        sized.withColumn("ahead", F.sum("size").over(within))
        .join(plan, F.expr("source <=> plan_source and slice = plan_slice"))
        .select(
            F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
            (F.col("size") * F.col("epochs") + part).cast("bigint").alias("taken"),
        )
    )


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, whole documents only."""
    mixed = mix_sources(docs, weights, whole_documents=True).groupBy("doc_id").agg(
        F.max(F.try_divide("taken", "size")).cast("int").alias("_copies")
    )
    return (
        docs.join(mixed.filter("_copies > 0"), "doc_id")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(docs.columns)
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document go into a mix that weighs the sources 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
