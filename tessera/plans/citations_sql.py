"""DuckDB SQL stating what the citation and count-file queries return, used to test them.

Lines are cut at the first ',' with ``strpos``/``substr`` so nothing is
trimmed or unquoted; header lines are those whose key contains 'CITING'.
"""

_EDGES = """
edges AS (
  SELECT file, byte_offset,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS key,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE '' END AS value
  FROM cite_lines
),
cites AS (SELECT * FROM edges WHERE NOT contains(key, 'CITING')),
counts AS (SELECT CAST(value AS INTEGER) AS cited, count(*) AS n_citations FROM cites GROUP BY 1)"""

_WITH = "WITH " + _EDGES

SCANNED_KV_TEXT_SQL = _WITH + "\nSELECT file, byte_offset, key, value FROM edges"
SWAPPED_EDGES_SQL = _WITH + "\nSELECT file, byte_offset, value AS key, key AS value FROM edges"
HEADERLESS_EDGES_SQL = _WITH + "\nSELECT file, byte_offset, key, value FROM cites"
TYPED_EDGES_SQL = _WITH + "\nSELECT file, byte_offset, key, CAST(value AS INTEGER) AS cited FROM cites"
CITATION_COUNTS_SQL = _WITH + "\nSELECT cited, n_citations FROM counts"
CITATION_HISTOGRAM_SQL = _WITH + "\nSELECT n_citations, count(*) AS n_items FROM counts GROUP BY 1"
CITING_COUNTS_SQL = _WITH + "\nSELECT key AS citing, count(*) AS n_cited FROM cites GROUP BY 1"
CITING_HISTOGRAM_SQL = _WITH + """
SELECT n_cited, count(*) AS n_items FROM (SELECT key, count(*) AS n_cited FROM cites GROUP BY 1) GROUP BY 1"""
DISTINCT_CITATION_COUNTS_SQL = _WITH + """
SELECT CAST(value AS INTEGER) AS cited, count(DISTINCT key) AS n_citing FROM cites GROUP BY 1"""
DUPLICATE_EDGES_SQL = _WITH + """
SELECT key AS citing, value AS cited, count(*) AS n FROM cites GROUP BY 1, 2 HAVING count(*) >= 2"""
HEAVY_CITED_SQL = _WITH + """
SELECT cited, n_citations AS est_count FROM counts
WHERE n_citations >= 0.001 * (SELECT count(*) FROM cites)"""
INVERTED_INDEX_SQL = _WITH + """
SELECT value AS cited,
       coalesce(string_agg(key, ',' ORDER BY key) FILTER (WHERE key <> ''), '') AS citing_list
FROM edges GROUP BY value"""
INVERTED_INDEX_BLOCKS_SQL = _WITH + """,
placed AS (
  SELECT value, key, (row_number() OVER (PARTITION BY value ORDER BY key) - 1) // 128 AS block_no FROM edges WHERE key <> ''
)
SELECT value AS cited, block_no, min(key) AS first_citing, max(key) AS last_citing, count(*) AS n_citing,
       string_agg(key, ',' ORDER BY key) AS citing_list
FROM placed GROUP BY value, block_no"""
COCITATION_PAIRS_SQL = _WITH + """,
d AS (SELECT DISTINCT key, CAST(value AS INTEGER) AS cited FROM cites)
SELECT a.cited AS cited_a, b.cited AS cited_b, count(*) AS n_citing
FROM d a JOIN d b ON a.key = b.key AND a.cited < b.cited
GROUP BY 1, 2 HAVING count(*) >= 2"""
CITATION_RANKING_SQL = _WITH + """
SELECT cited, n_citations,
       row_number() OVER (ORDER BY n_citations DESC, CAST(cited AS VARCHAR) DESC) AS pos
FROM counts"""
TOP_CITED_SQL = CITATION_RANKING_SQL + "\nQUALIFY pos <= 100"
COUNTS_BY_KEY_SQL = _WITH + """
SELECT cited, n_citations, row_number() OVER (ORDER BY cited) AS pos FROM counts"""
CITATION_LINES_TEXT_SQL = _WITH + """
SELECT CAST(cited AS VARCHAR) || chr(9) || CAST(n_citations AS VARCHAR) AS line FROM counts"""
RESAVED_COUNTS_SQL = _WITH + "\nSELECT cited, n_citations FROM counts WHERE n_citations >= 2"
LINE_PROBLEMS_SQL = _WITH + """
SELECT l.file, l.byte_offset, l.line, CASE
    WHEN contains(e.key, 'CITING') THEN 'header'
    WHEN strpos(l.line, ',') = 0 THEN 'no_separator'
    WHEN NOT regexp_full_match(e.value, '[+-]?[0-9]+') OR TRY_CAST(e.value AS INTEGER) IS NULL THEN 'bad_cited'
  END AS reason
FROM cite_lines l JOIN edges e USING (file, byte_offset)
WHERE reason IS NOT NULL"""

RANKED_COUNT_LINES_SQL = """
SELECT key, n, row_number() OVER (ORDER BY n DESC, key DESC) AS pos FROM (
  SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS key,
         CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) AS n
  FROM count_lines)"""

COUNT_LINES_SQL = "SELECT line FROM count_lines"
CITE_LINES_SQL = "SELECT line FROM cite_lines"

SEQUENCE_PAIRS_SQL = _WITH + "\nSELECT key, value FROM edges"

TWO_HOP_CITERS_SQL = _WITH + """,
e AS (SELECT DISTINCT CAST(key AS BIGINT) AS src, CAST(value AS BIGINT) AS dst FROM cites),
s AS (SELECT * FROM e WHERE src <> dst),
reach AS (
  SELECT src AS w, dst AS v FROM s
  UNION
  SELECT a.src AS w, b.dst AS v FROM s a JOIN s b ON a.dst = b.src WHERE a.src <> b.dst
)
SELECT d.node, d.n_direct, r.n_two_hop
FROM (SELECT dst AS node, count(*) AS n_direct FROM s GROUP BY dst) d
JOIN (SELECT v AS node, count(*) AS n_two_hop FROM reach GROUP BY v) r USING (node)"""

CITATION_GAP_HISTOGRAM_SQL = _WITH + """
SELECT gap - (((gap % 100000) + 100000) % 100000) AS gap_bucket, count(*) AS n_lines
FROM (SELECT CAST(key AS BIGINT) - CAST(value AS BIGINT) AS gap FROM cites) GROUP BY 1"""

REVERSED_EDGES_SQL = _WITH + "\nSELECT value AS key, key AS value FROM cites"

LINES_AND_KEYS_PER_VALUE_SQL = _WITH + """
SELECT value, count(*) AS n_lines, count(DISTINCT key) AS n_keys FROM cites GROUP BY value"""

_NUMBERS = _WITH + """,
numbers AS (SELECT CAST(key AS INTEGER) AS citing, CAST(value AS INTEGER) AS cited FROM cites)"""

CITATION_NUMBERS_SQL = _NUMBERS + "\nSELECT citing, cited FROM numbers"

CITATION_GAPS_BY_YEAR_SQL = _NUMBERS + """
SELECT CAST(year(granted) AS INTEGER) AS citing_year,
       CAST(floor((citing::BIGINT - cited) / 100000.0) AS BIGINT) * 100000 AS gap_from, count(*) AS n_lines
FROM numbers LEFT JOIN patents ON patent = citing GROUP BY 1, 2"""

PATENT_INDICATORS_SQL = _NUMBERS + """,
links AS (SELECT DISTINCT citing, cited FROM numbers WHERE citing <> cited),
received AS (
  SELECT l.cited AS patent, count(*) AS n, count(*) FILTER (WHERE date_diff('day', b.granted, a.granted) BETWEEN 0 AND 1825) AS n5
  FROM links l LEFT JOIN patents a ON a.patent = l.citing LEFT JOIN patents b ON b.patent = l.cited GROUP BY 1
),
made AS (SELECT citing AS patent, count(*) AS n FROM links GROUP BY 1),
ends AS (
  SELECT 'g' AS kind, l.cited AS patent, tech_class FROM links l JOIN patents p ON p.patent = l.citing
  UNION ALL SELECT 'o', l.citing, tech_class FROM links l JOIN patents p ON p.patent = l.cited
),
classes AS (SELECT kind, patent, tech_class, count(*) AS n FROM ends WHERE tech_class IS NOT NULL GROUP BY ALL),
spread AS (SELECT kind, patent, 1 - sum(n * n) / pow(sum(n), 2) AS s FROM classes GROUP BY ALL)
SELECT p.patent, coalesce(r.n, 0) AS n_citations, coalesce(m.n, 0) AS n_references,
       CASE WHEN p.granted IS NOT NULL THEN coalesce(r.n5, 0) END AS n_citations_5y, g.s AS generality, o.s AS originality
FROM patents p LEFT JOIN received r ON r.patent = p.patent LEFT JOIN made m ON m.patent = p.patent
LEFT JOIN spread g ON g.patent = p.patent AND g.kind = 'g' LEFT JOIN spread o ON o.patent = p.patent AND o.kind = 'o'"""

TECHNOLOGY_FLOWS_SQL = _NUMBERS + """,
links AS (
  SELECT a.tech_class AS citing_class, b.tech_class AS cited_class, date_diff('day', b.granted, a.granted) AS days
  FROM (SELECT DISTINCT citing, cited FROM numbers WHERE citing <> cited)
  JOIN patents a ON a.patent = citing JOIN patents b ON b.patent = cited
  WHERE a.tech_class IS NOT NULL AND b.tech_class IS NOT NULL
)
SELECT citing_class, cited_class, count(*) AS n_links,
       count(*) * (SELECT count(*) FROM links)::DOUBLE / ((SELECT count(*) FROM links m WHERE m.citing_class = l.citing_class)
         * (SELECT count(*) FROM links r WHERE r.cited_class = l.cited_class)) AS lift,
       median(days)::DOUBLE AS median_days
FROM links l GROUP BY citing_class, cited_class"""

WORD_TOTALS_SQL = r"""
SELECT word, CAST(sum(n) AS BIGINT) AS total FROM (
  SELECT unnest(string_split(substr(line, 1, strpos(line, chr(9)) - 1), ' ')) AS word,
         CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) AS n FROM count_lines)
WHERE word <> '' GROUP BY word"""
