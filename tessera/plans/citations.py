"""Citation and count-file jobs over a folder holding ``cite_lines`` and ``count_lines``.

``cite_lines`` and ``count_lines`` are tables of text lines (file, byte_offset,
line), the shape a line reader delivers. The ``*_job`` functions run the same
operators from text files on disk to text files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import cut_at_first
from tessera.operators import citations as X
from tessera.operators import ordering as O
from tessera.operators import patents as P
from tessera.operators.custom import MapFn, ReduceFn
from tessera.sources.sequence import read_sequence_file, write_sequence_file
from tessera.sources.store import scratch_path
from tessera.sources.text import read_kv_text, read_lines_table, read_text_lines, write_kv_text


def cite_edges(spark: SparkSession, tables: str) -> DataFrame:
    """cite_lines cut at the first ',' into (file, byte_offset, key, value)."""
    lines = read_lines_table(spark, f"{tables}/cite_lines.parquet")
    return X.cut_lines(lines).select("file", "byte_offset", "key", "value")


def _citations(spark: SparkSession, tables: str) -> DataFrame:
    return X.drop_header_rows(cite_edges(spark, tables))


def _counts(spark: SparkSession, tables: str) -> DataFrame:
    return X.citation_counts(_citations(spark, tables))


def scan_kv_text(spark: SparkSession, tables: str) -> DataFrame:
    return cite_edges(spark, tables)


def swap_key_value(spark: SparkSession, tables: str) -> DataFrame:
    return X.swap_key_value(cite_edges(spark, tables))


def drop_header_rows(spark: SparkSession, tables: str) -> DataFrame:
    return _citations(spark, tables)


def cast_values_to_int(spark: SparkSession, tables: str) -> DataFrame:
    return X.cast_values_to_int(_citations(spark, tables))


def citation_counts(spark: SparkSession, tables: str) -> DataFrame:
    return _counts(spark, tables)


def citation_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return X.citation_histogram(_counts(spark, tables))


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    return X.inverted_index(cite_edges(spark, tables))


def inverted_index_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """The inverted index in sorted blocks of up to 128 citing patents."""
    return X.inverted_index_blocks(cite_edges(spark, tables))


def citing_counts(spark: SparkSession, tables: str) -> DataFrame:
    return X.citing_counts(_citations(spark, tables))


def citing_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return X.citation_histogram(X.citing_counts(_citations(spark, tables)), "n_cited")


def distinct_citation_counts(spark: SparkSession, tables: str) -> DataFrame:
    return X.distinct_citation_counts(_citations(spark, tables))


def approx_distinct_citers(spark: SparkSession, tables: str) -> DataFrame:
    return X.approx_distinct_citers(_citations(spark, tables))


def approx_heavy_cited(spark: SparkSession, tables: str) -> DataFrame:
    return X.heavy_cited(_citations(spark, tables), share=0.001)


def duplicate_edges(spark: SparkSession, tables: str) -> DataFrame:
    return X.duplicate_edges(_citations(spark, tables))


def cocitation_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return X.cocitation_pairs(_citations(spark, tables), min_count=2)


def citation_gap_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return X.citation_gap_histogram(_citations(spark, tables), bucket=100_000)


def _patents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema("patent BIGINT, granted DATE, tech_class STRING").parquet(f"{tables}/patents.parquet")


def citation_gaps_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """How far back patents cite, per grant year of the citing patent."""
    return P.gaps_by_year(P.citation_numbers(_citations(spark, tables)), _patents(spark, tables))


def patent_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Citation counts, generality and originality of every registered patent."""
    return P.patent_indicators(P.citation_numbers(_citations(spark, tables)), _patents(spark, tables))


def technology_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Citations between technical classes, against what class sizes alone would give."""
    return P.technology_flows(P.citation_numbers(_citations(spark, tables)), _patents(spark, tables))


def sample_edges(spark: SparkSession, tables: str) -> DataFrame:
    return X.sample_edges(cite_edges(spark, tables), fraction=0.1, seed=42)


def top_cited(spark: SparkSession, tables: str) -> DataFrame:
    return O.top_k(_counts(spark, tables), "n_citations", "cited", k=100).select("cited", "n_citations", "pos")


def citation_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return O.rank_by_count(_counts(spark, tables), "n_citations", "cited").select("cited", "n_citations", "pos")


def sort_by_count_desc(spark: SparkSession, tables: str) -> DataFrame:
    return citation_ranking(spark, tables)


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    return O.sort_by_key(_counts(spark, tables), "cited").select("cited", "n_citations", "pos")


def count_records(spark: SparkSession, tables: str) -> DataFrame:
    """count_lines as (key, n, file, byte_offset): text before the first tab and its integer count."""
    from tessera.functions.numbers import strict_int

    lines = read_lines_table(spark, f"{tables}/count_lines.parquet")
    key, n = cut_at_first(F.col("line"), "\t")
    has_tab = F.instr(F.col("line"), "\t") > 0
    checked_n = F.when(has_tab, strict_int(n, "bigint", "count")).otherwise(
        F.raise_error(F.concat(F.lit("no tab in count line: "), F.col("line")))
    )
    return lines.select("file", "byte_offset", key.alias("key"), checked_n.alias("n"))


def rank_counts(spark: SparkSession, tables: str) -> DataFrame:
    records = count_records(spark, tables)
    return O.with_position(records, [F.col("n").desc(), F.col("key").desc()]).select("key", "n", "pos")


# ---------------------------------------------------------------- sinks read back


def sink_kv_text(spark: SparkSession, tables: str) -> DataFrame:
    path = scratch_path(spark, "citation-counts")
    write_kv_text(_counts(spark, tables), path, "cited", "n_citations")
    return read_text_lines(spark, path)


def sink_sequence_file(spark: SparkSession, tables: str) -> DataFrame:
    path = scratch_path(spark, "inverted-index-seq")
    write_sequence_file(inverted_index(spark, tables), path, "cited", "citing_list")
    return read_sequence_file(spark, path, "cited", "citing_list")


def sink_save_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Replace earlier output, then show that fail-if-exists refuses the same path."""
    path = scratch_path(spark, "save-mode")
    counts = _counts(spark, tables)
    counts.write.mode("errorifexists").parquet(path)
    counts.filter(F.col("n_citations") >= 2).write.mode("overwrite").parquet(path)
    try:
        counts.write.mode("errorifexists").parquet(path)
    except Exception as err:  # the refusal is the expected outcome
        if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError(f"write to existing path {path} was not refused")
    return spark.read.schema("cited INT, n_citations BIGINT").parquet(path)


# ---------------------------------------------------------------- whole jobs


def _text_citations(spark: SparkSession, inputs: str) -> DataFrame:
    return X.drop_header_rows(read_kv_text(spark, inputs, ","))


def inverted_index_job(spark: SparkSession, inputs: str, out: str) -> None:
    """Citation text files in, 'cited<TAB>citing_list' lines out; refuses an existing output."""
    index = X.inverted_index(read_kv_text(spark, inputs, ","))
    write_kv_text(index, out, "cited", "citing_list", mode="errorifexists")


def citation_counts_job(spark: SparkSession, inputs: str, out: str) -> None:
    """Citation text files in, 'cited<TAB>n_citations' lines out; refuses an existing output."""
    write_kv_text(X.citation_counts(_text_citations(spark, inputs)), out, "cited", "n_citations")


def citation_histogram_job(spark: SparkSession, inputs: str, out: str) -> None:
    """Citation text files in, 'n_citations<TAB>n_items' lines out; refuses an existing output."""
    hist = X.citation_histogram(X.citation_counts(_text_citations(spark, inputs)))
    write_kv_text(hist, out, "n_citations", "n_items")


def rank_counts_job(spark: SparkSession, inputs: str, out: str) -> None:
    """'key<TAB>count' part files in (all of them), the same lines ordered by count descending out.

    The ordered lines go to one file per range partition; part-00000 holds the
    highest counts and the parts concatenate in rank order.
    """
    from tessera.functions.numbers import strict_int

    lines = read_text_lines(spark, inputs, line_sep="\n")
    key, n = cut_at_first(F.col("line"), "\t")
    checked = F.when(F.instr(F.col("line"), "\t") > 0, strict_int(n, "bigint", "count")).otherwise(
        F.raise_error(F.concat(F.lit("no tab in count line: "), F.col("line")))
    )
    records = lines.select(key.alias("key"), checked.alias("n"))
    ordered = records.orderBy(F.col("n").desc(), F.col("key").desc())
    write_kv_text(ordered, out, "key", "n", mode="errorifexists")


def citation_ranking_job(spark: SparkSession, inputs: str, out: str) -> None:
    """Citation text files in, 'cited<TAB>n_citations' lines in rank order out."""
    counts = X.citation_counts(_text_citations(spark, inputs))
    ordered = counts.orderBy(*O.count_desc_order("n_citations", F.col("cited")))
    write_kv_text(ordered, out, "cited", "n_citations", mode="errorifexists")


def sort_by_key_job(spark: SparkSession, inputs: str, out: str) -> None:
    """Citation counts written as one file in ascending cited order.

    A single ordered file is one writing task by definition; it sorts one row per cited item.
    """
    counts = X.citation_counts(_text_citations(spark, inputs))
    write_kv_text(counts.repartition(1).sortWithinPartitions("cited"), out, "cited", "n_citations", mode="errorifexists")


# ---------------------------------------------------------------- user logic


def map_records(spark: SparkSession, tables: str) -> DataFrame:
    """User map over citation records: each non-header line becomes its reversed edge.

    Headers emit nothing, so the output has zero or one record per input.
    """
    from tessera.operators.custom import map_records as run_map

    def reverse_edges(batch):
        kept = batch[~batch["key"].str.contains("CITING", regex=False)]
        return kept.rename(columns={"key": "value", "value": "key"})[["key", "value"]]

    return run_map(cite_edges(spark, tables).select("key", "value"), reverse_edges, "key STRING, value STRING")


def reduce_groups(spark: SparkSession, tables: str) -> DataFrame:
    """User reduce per cited value: number of lines and of distinct citing keys.

    Partial results of each batch of lines are merged per value, so a heavily
    cited patent is reduced on many tasks first.
    """
    from tessera.operators.custom import reduce_groups as run_reduce

    def partial(key, lines):
        return [(key[0], len(lines["key"]), sorted(set(lines["key"])))]

    def combine(key, parts):
        return [(key[0], sum(parts["n_lines"]), len(set().union(*parts["keys"])))]

    edges = _citations(spark, tables).select("key", "value")
    return run_reduce(
        edges,
        ["value"],
        partial,
        "value STRING, n_lines BIGINT, n_keys BIGINT",
        combine=combine,
        combine_schema="value STRING, n_lines BIGINT, keys ARRAY<STRING>",
        lists=True,
    )


def user_map_reduce_job(spark: SparkSession, tables: str) -> DataFrame:
    """The map/reduce template with user functions: map to (cited, 1), reduce by summing.

    The result equals citation_counts, which makes the template checkable.
    """
    import pandas as pd

    from tessera.operators.custom import map_records as run_map
    from tessera.operators.custom import reduce_groups as run_reduce

    def to_ones(batch):
        kept = batch[~batch["key"].str.contains("CITING", regex=False)]
        bad = kept["value"][~kept["value"].str.fullmatch("[+-]?[0-9]+", na=False)]
        cited = pd.Series([int(v) for v in kept["value"]] if bad.empty else [], dtype=object)
        if not bad.empty or not cited.between(-(2**31), 2**31 - 1).all():
            raise ValueError("a cited value is not a 32-bit integer")
        return pd.DataFrame({"cited": cited.astype("int32"), "n_citations": 1})

    def summed(key, rows):
        return [(key[0], sum(rows["n_citations"]))]

    schema = "cited INT, n_citations BIGINT"
    ones = run_map(cite_edges(spark, tables).select("key", "value"), to_ones, schema)
    return run_reduce(ones, ["cited"], summed, schema, combine=summed, lists=True)


def text_map_reduce_job(
    spark: SparkSession,
    inputs: str,
    out: str,
    mapper: MapFn,
    reducer: ReduceFn,
    sep: str = "\t",
    combine: ReduceFn | None = None,
    lists: bool = False,
) -> None:
    """Run a user map and a user reduce from text files at ``inputs`` to text files at ``out``.

    Lines are cut at their first ``sep`` into text columns ``key`` and
    ``value`` ('' without one). ``mapper`` gets batches of these and returns
    any number of (key, value) rows. ``reducer`` gets ``(key,)`` and all values
    of that key, and returns rows of the same two columns, which are written
    as 'key<TAB>value' lines. With ``combine``, ``reducer`` runs on the
    values of each batch first and ``combine`` on its results, which spreads
    out frequent keys. With ``lists``, both get the values as plain lists and
    return tuples, which is much faster for many keys. An existing output path
    and any failing stage raise.
    """
    from tessera.operators.custom import map_records as run_map
    from tessera.operators.custom import reduce_groups as run_reduce

    key, value = cut_at_first(F.col("line"), sep)
    records = read_text_lines(spark, inputs, line_sep="\n").select(key.alias("key"), value.alias("value"))
    schema = "key STRING, value STRING"
    write_kv_text(run_reduce(run_map(records, mapper, schema), ["key"], reducer, schema, combine=combine, lists=lists), out)


def word_totals_job(spark: SparkSession, inputs: str, out: str) -> None:
    """'words<TAB>count' files in, 'word<TAB>total' lines out: each word's sum over the lines that hold it.

    Words are separated by single spaces. A count that is no 64-bit integer
    in ASCII digits fails the job, and so does a total beyond 64 bits.
    """
    import re

    import pandas as pd

    def whole(text: str) -> int:
        if not re.fullmatch("[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(f"not a 64-bit integer: {text!r}")
        return int(text)

    def words(batch: pd.DataFrame) -> pd.DataFrame:
        split = batch.assign(key=batch["key"].str.split(" ")).explode("key")
        return split[split["key"] != ""]

    def total(key: tuple, rows: dict[str, list]) -> list[tuple]:
        return [(key[0], str(sum(map(whole, rows["value"]))))]

    text_map_reduce_job(spark, inputs, out, words, total, combine=total, lists=True)


# The ranking command recorded for the count files: reorder by field 2, numerically, descending.
RANKING_COMMAND = "sort -r -nk 2"


def pipe_command(spark: SparkSession, tables: str) -> DataFrame:
    """count_lines piped through the ranking command as both mapper and reducer."""
    from tessera.operators.custom import pipe_command as run_pipe

    lines = read_lines_table(spark, f"{tables}/count_lines.parquet")
    return run_pipe(lines, RANKING_COMMAND, RANKING_COMMAND)


# ---------------------------------------------------------------- graph


def _int_edges(spark: SparkSession, tables: str) -> DataFrame:
    from tessera.operators.graph import integer_edges

    return integer_edges(_citations(spark, tables))


def citation_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    from tessera.operators.graph import pagerank

    return pagerank(_int_edges(spark, tables))


def citation_components(spark: SparkSession, tables: str) -> DataFrame:
    from tessera.operators.graph import connected_components

    return connected_components(_int_edges(spark, tables))


def two_hop_citers(spark: SparkSession, tables: str) -> DataFrame:
    from tessera.operators.graph import two_hop_citers as two_hop

    return two_hop(_int_edges(spark, tables))


def citation_path_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Every citation of an older patent with the number of citation paths that use it."""
    from tessera.operators.citation_paths import path_weights

    return path_weights(P.citation_numbers(_citations(spark, tables)))


def citation_reach(spark: SparkSession, tables: str) -> DataFrame:
    """About how many patents build on each cited patent, directly or through others."""
    from tessera.operators.citation_reach import citation_reach as reach

    return reach(P.citation_numbers(_citations(spark, tables)))


def citation_k_cores(spark: SparkSession, tables: str) -> DataFrame:
    """How deep in mutually well-linked groups each patent lies."""
    from tessera.operators.citation_groups import k_cores

    return k_cores(P.citation_numbers(_citations(spark, tables)))


def citation_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Patents grouped into communities that mostly cite each other."""
    from tessera.operators.citation_groups import communities

    return communities(P.citation_numbers(_citations(spark, tables)))


def citation_link_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Unlinked patent pairs two hops apart, scored by how likely one cites the other."""
    from tessera.operators.graph import simple_edges
    from tessera.operators.models import link_scores

    scored, _ = link_scores(simple_edges(_int_edges(spark, tables)))
    return scored
