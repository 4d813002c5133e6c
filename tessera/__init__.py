"""tessera: batch analytics for trade ticks in versioned cell tables and citation edge lists, on Spark.

Modules:

- ``tessera.functions``: column expressions (strict integers, binary doubles, row keys, time buckets).
- ``tessera.sources``: readers and writers (cell tables, text lines, key/value text, SequenceFiles, stored tables).
- ``tessera.operators``: DataFrame-to-DataFrame operators (cells, ticks, citations, orderings, graphs, user logic).
- ``tessera.plans``: whole jobs and ready-made queries over a folder of tables.
- ``tessera.streaming``: the same results kept current from streams of writes.
"""
