"""Laws the results must obey, checked on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import citations as X
from tessera.operators import ticks as T
from tessera.plans import citations, maintenance, markets
from tessera.sources.cells import read_cells


def test_bar_bounds_and_tick_totals(spark, sf001):
    bars = markets.minute_bars(spark, sf001)
    finite = ~F.isnan("open") & ~F.isnan("close") & ~F.isnan("high") & ~F.isnan("low")
    broken = bars.filter(finite & ((F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close"))))
    assert broken.count() == 0
    n_ticks = markets.bucket_ticks(spark, sf001).count()
    for query in (markets.minute_bars, markets.hour_bars, markets.day_bars):
        assert query(spark, sf001).agg(F.sum("n_ticks")).first()[0] == n_ticks


def test_deltas_sum_to_last_minus_first(spark, sf001):
    deltas = markets.all_price_deltas(spark, sf001).withColumn("day", F.floor(F.col("epoch_s") / 86400))
    sums = deltas.groupBy("ric", "day").agg(F.sum("delta").alias("s"))
    price_ticks = T.trade_ticks(read_cells(spark, f"{sf001}/tas_cells.parquet"), price_only=True)
    ticks = (
        price_ticks
        .withColumn("day", F.floor(F.col("epoch_s") / 86400))
        .groupBy("ric", "day")
        .agg(
            (F.max_by("price", F.struct("epoch_s", "row_key")) - F.min_by("price", F.struct("epoch_s", "row_key"))).alias("span"),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.isnan("price").cast("int")).alias("n_nan"),
        )
    )
    # The law holds for finite prices; days holding a NaN price are left out.
    joined = ticks.filter("n > 1 AND n_nan = 0").join(sums, ["ric", "day"])
    bad = joined.filter(F.abs(F.col("span") - F.col("s")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("span")))
    assert bad.count() == 0


def test_every_day_has_one_session_start(spark, sf001):
    starts = markets.session_starts(spark, sf001).withColumn("day", F.floor(F.col("epoch_s") / 86400))
    per_day = starts.groupBy("ric", "day").agg(F.sum(F.col("is_session_start").cast("int")).alias("n"))
    assert per_day.filter("n != 1").count() == 0


def test_histogram_weights_sum_to_lines(spark, sf001):
    lines = citations.drop_header_rows(spark, sf001).count()
    hist = citations.citation_histogram(spark, sf001)
    assert hist.agg(F.sum(F.col("n_citations") * F.col("n_items"))).first()[0] == lines
    citing = citations.citing_histogram(spark, sf001)
    assert citing.agg(F.sum(F.col("n_cited") * F.col("n_items"))).first()[0] == lines


def test_distinct_counts_never_exceed_line_counts(spark, sf001):
    d = citations.distinct_citation_counts(spark, sf001)
    c = citations.citation_counts(spark, sf001)
    assert d.join(c, "cited").filter("n_citing > n_citations").count() == 0


def test_ranking_positions_have_no_gaps(spark, sf001):
    for df in (citations.citation_ranking(spark, sf001), citations.sort_by_key(spark, sf001), citations.rank_counts(spark, sf001)):
        n = df.count()
        assert df.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first() == (1, n, n)


def test_swap_twice_gives_the_cut_back(spark, sf001):
    edges = citations.scan_kv_text(spark, sf001)
    assert X.swap_key_value(X.swap_key_value(edges)).select(*edges.columns).exceptAll(edges).count() == 0


def test_compaction_and_merge_laws(spark, sf001):
    cells = read_cells(spark, f"{sf001}/tas_cells.parquet")
    late = read_cells(spark, f"{sf001}/tas_late.parquet")
    compacted = maintenance.compacted_cells(spark, sf001)
    assert C.current_cells(compacted).exceptAll(compacted).count() == 0
    assert C.scan_cells(compacted).exceptAll(C.scan_cells(cells)).count() == 0
    assert C.scan_cells(cells).exceptAll(C.scan_cells(compacted)).count() == 0
    once = C.merge_cells(cells, late)
    twice = C.merge_cells(once, late)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    swapped = C.merge_cells(late, cells)
    assert swapped.exceptAll(once).count() == 0


def test_validation_partitions_the_input(spark, sf001):
    cells = read_cells(spark, f"{sf001}/tas_cells.parquet")
    assert C.clean_cells(cells).count() + C.quarantined_cells(cells).count() == cells.count()
