"""DuckDB SQL stating what the market-data queries return, used to test them.

The SQL reads the stored tables by name (``tas_cells``, ``tas_late``) and
restates each rule independently of the Spark code: newest version per cell
with ties to the greatest value bytes (NULL least), row keys split at '|'
after dropping trailing empty parts, and values read as big-endian doubles.
"""

# Winning price and volume cells per row key, with parsed keys and decoded values.
_TICK_CELLS = r"""
c AS (
  SELECT row_key, qualifier, version, value FROM {source}
  WHERE family = 'TsData' AND qualifier IN ({qualifiers}) {start_row}
),
k AS (
  SELECT *, string_split(regexp_replace(row_key, '\|+$', ''), '|') AS parts FROM c
),
kk AS (
  SELECT row_key, qualifier, version, value, parts[1] AS ric, CAST(parts[2] AS BIGINT) AS epoch_s
  FROM k WHERE len(parts) = 2
),
win AS (
  SELECT row_key, ric, epoch_s, qualifier,
         max(struct_pack(v := version, n := value IS NOT NULL, b := value)).b AS value
  FROM kk GROUP BY ALL
),
bits AS (
  SELECT *, ('0x' || hex(value))::UBIGINT AS u FROM win
),
dec AS (
  SELECT row_key, ric, epoch_s, qualifier,
    CASE WHEN value IS NULL OR octet_length(value) <> 8 THEN NULL ELSE
      (CASE WHEN u >= 9223372036854775808 THEN -1.0 ELSE 1.0 END) *
      (CASE WHEN ((u >> 52) & 2047) = 0 THEN (u & 4503599627370495)::DOUBLE * pow(2.0, -1074)
            WHEN ((u >> 52) & 2047) = 2047 THEN
              (CASE WHEN (u & 4503599627370495) = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END)
            ELSE ((u & 4503599627370495) + 4503599627370496)::DOUBLE * pow(2.0, ((u >> 52) & 2047)::INT - 1075)
       END)
    END AS num
  FROM bits
)"""

_PV = "'TRDPRC_1', 'TRDVOL_1'"
_P = "'TRDPRC_1'"
_FROM_MSFT = "AND row_key >= 'MSFT'"


_STORED = "tas_cells"
_MERGED = "(SELECT * FROM tas_cells UNION ALL SELECT * FROM tas_late)"


def _ticks(
    qualifiers: str, start_row: str = "", fill: bool = True, require_price: bool = False, source: str = _STORED
) -> str:
    price = "max(num) FILTER (WHERE qualifier = 'TRDPRC_1')"
    volume = "max(num) FILTER (WHERE qualifier = 'TRDVOL_1')"
    having = f"HAVING count(*) FILTER (WHERE qualifier = 'TRDPRC_1') > 0" if require_price else ""
    if fill:
        price, volume = f"coalesce({price}, 0.0)", f"coalesce({volume}, 0.0)"
    cells = _TICK_CELLS.format(qualifiers=qualifiers, start_row=start_row, source=source)
    return (
        "WITH " + cells + f""",
ticks AS (
  SELECT row_key, ric, epoch_s, {price} AS price, {volume} AS volume
  FROM dec GROUP BY row_key, ric, epoch_s {having}
)"""
    )


def _bars(
    width: int, start_row: str = "", fill: bool = True, require_price: bool = False, source: str = _STORED
) -> str:
    return _ticks(_PV, start_row, fill, require_price, source) + f"""
SELECT ric, epoch_s - (((epoch_s % {width}) + {width}) % {width}) AS bar_s,
       arg_min(price, struct_pack(e := epoch_s, k := row_key)) AS "open",
       coalesce(max(price) FILTER (WHERE NOT isnan(price)), max(price)) AS high,
       coalesce(min(price) FILTER (WHERE NOT isnan(price)), min(price)) AS low,
       arg_max(price, struct_pack(e := epoch_s, k := row_key)) AS "close",
       sum(volume) AS volume, count(*) AS n_ticks
FROM ticks GROUP BY 1, 2"""


MINUTE_BARS_SQL = _bars(60)

VWAP_BARS_SQL = _ticks(_PV) + """
SELECT ric, epoch_s - (((epoch_s % 60) + 60) % 60) AS bar_s,
       arg_min(price, struct_pack(e := epoch_s, k := row_key)) AS "open",
       coalesce(max(price) FILTER (WHERE NOT isnan(price)), max(price)) AS high,
       coalesce(min(price) FILTER (WHERE NOT isnan(price)), min(price)) AS low,
       arg_max(price, struct_pack(e := epoch_s, k := row_key)) AS "close",
       sum(volume) AS volume, count(*) AS n_ticks,
       sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM ticks GROUP BY 1, 2"""

QUOTE_SPREADS_SQL = (
    "WITH "
    + _TICK_CELLS.format(qualifiers="'BID', 'ASK'", start_row="", source=_STORED)
    + """,
q AS (
  SELECT row_key, ric, epoch_s, max(num) FILTER (WHERE qualifier = 'BID') AS bid,
         max(num) FILTER (WHERE qualifier = 'ASK') AS ask
  FROM dec GROUP BY row_key, ric, epoch_s
  HAVING count(*) FILTER (WHERE qualifier = 'BID') > 0 AND count(*) FILTER (WHERE qualifier = 'ASK') > 0
)
SELECT ric, epoch_s - (((epoch_s % 60) + 60) % 60) AS bar_s, count(*) AS n_quotes,
       avg(ask - bid) AS mean_spread,
       coalesce(min(ask - bid) FILTER (WHERE NOT isnan(ask - bid)), min(ask - bid)) AS min_spread,
       coalesce(max(ask - bid) FILTER (WHERE NOT isnan(ask - bid)), max(ask - bid)) AS max_spread,
       arg_max((ask + bid) / 2, struct_pack(e := epoch_s, k := row_key)) AS last_mid
FROM q GROUP BY 1, 2"""
)
HOUR_BARS_SQL = _bars(3600)
DAY_BARS_SQL = _bars(86400)
START_ROW_MINUTE_BARS_SQL = _bars(60, _FROM_MSFT)
PRICED_MINUTE_BARS_SQL = _bars(60, fill=False, require_price=True)
MERGED_MINUTE_BARS_SQL = _bars(60, source=_MERGED)

BAR_REVISIONS_SQL = f"""
WITH old AS ({MINUTE_BARS_SQL}),
new AS ({MERGED_MINUTE_BARS_SQL})
SELECT n.ric, n.bar_s, CASE WHEN o.n_ticks IS NULL THEN 'added' ELSE 'changed' END AS kind,
       o."close" AS old_close, n."close" AS new_close, o.n_ticks AS old_n_ticks, n.n_ticks AS new_n_ticks
FROM new n LEFT JOIN old o ON n.ric = o.ric AND n.bar_s = o.bar_s
WHERE o.n_ticks IS NULL
   OR NOT (n."open" IS NOT DISTINCT FROM o."open" AND n.high IS NOT DISTINCT FROM o.high
           AND n.low IS NOT DISTINCT FROM o.low AND n."close" IS NOT DISTINCT FROM o."close"
           AND n.n_ticks = o.n_ticks
           AND abs(n.volume - o.volume) <= 1e-9 * greatest(abs(n.volume), abs(o.volume)))"""

CORRECTED_TRADES_SQL = r"""
WITH pv AS (
  SELECT row_key, version, max(value) AS value FROM tas_cells
  WHERE family = 'TsData' AND qualifier = 'TRDPRC_1' GROUP BY ALL
), k AS (
  SELECT row_key, count(*) AS n_versions,
         min(struct_pack(v := version, n := value IS NOT NULL, b := value)) AS f,
         max(struct_pack(v := version, n := value IS NOT NULL, b := value)) AS c
  FROM pv GROUP BY row_key HAVING count(*) >= 2
), d AS (
  SELECT row_key, n_versions, f.v AS first_version, f.b AS fb, c.v AS current_version, c.b AS cb,
         ('0x' || hex(f.b))::UBIGINT AS fu, ('0x' || hex(c.b))::UBIGINT AS cu FROM k
)
SELECT row_key, n_versions, first_version,
  CASE WHEN fb IS NULL OR octet_length(fb) <> 8 THEN NULL ELSE
    (CASE WHEN fu >= 9223372036854775808 THEN -1.0 ELSE 1.0 END) *
    (CASE WHEN ((fu >> 52) & 2047) = 0 THEN (fu & 4503599627370495)::DOUBLE * pow(2.0, -1074)
          WHEN ((fu >> 52) & 2047) = 2047 THEN
            (CASE WHEN (fu & 4503599627370495) = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END)
          ELSE ((fu & 4503599627370495) + 4503599627370496)::DOUBLE * pow(2.0, ((fu >> 52) & 2047)::INT - 1075)
     END) END AS first_value,
  current_version,
  CASE WHEN cb IS NULL OR octet_length(cb) <> 8 THEN NULL ELSE
    (CASE WHEN cu >= 9223372036854775808 THEN -1.0 ELSE 1.0 END) *
    (CASE WHEN ((cu >> 52) & 2047) = 0 THEN (cu & 4503599627370495)::DOUBLE * pow(2.0, -1074)
          WHEN ((cu >> 52) & 2047) = 2047 THEN
            (CASE WHEN (cu & 4503599627370495) = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END)
          ELSE ((cu & 4503599627370495) + 4503599627370496)::DOUBLE * pow(2.0, ((cu >> 52) & 2047)::INT - 1075)
     END) END AS current_value
FROM d"""

BUCKETED_TICKS_SQL = _ticks(_PV) + """
SELECT row_key, ric, epoch_s, price, volume, epoch_s - (((epoch_s % 60) + 60) % 60) AS bar_s,
       ric || '|' || CAST(epoch_s - (((epoch_s % 60) + 60) % 60) AS VARCHAR) AS bar_key
FROM ticks"""


def _deltas(start_row: str, day: str) -> str:
    return _ticks(_P, start_row) + f"""
SELECT row_key, ric, epoch_s, price - lag(price) OVER w AS delta FROM ticks
WINDOW w AS (PARTITION BY ric, {day} ORDER BY epoch_s, row_key)
QUALIFY row_number() OVER w > 1"""


_UTC_DAY = "floor(epoch_s / 86400)"
_NY_DAY = "CAST(timezone('America/New_York', to_timestamp(epoch_s)) AS DATE)"

PRICE_DELTAS_SQL = _deltas(_FROM_MSFT, _UTC_DAY)
ALL_PRICE_DELTAS_SQL = _deltas("", _UTC_DAY)
NEW_YORK_PRICE_DELTAS_SQL = _deltas(_FROM_MSFT, _NY_DAY)

SESSION_STARTS_SQL = _ticks(_P) + """
SELECT row_key, ric, epoch_s,
       row_number() OVER (PARTITION BY ric, floor(epoch_s / 86400) ORDER BY epoch_s, row_key) = 1
         AS is_session_start
FROM ticks"""

BAR_CLOSE_CHANGES_SQL = (
    "WITH bars AS ("
    + MINUTE_BARS_SQL
    + """)
SELECT ric, bar_s, "close" - lag("close") OVER w AS change FROM bars
WINDOW w AS (PARTITION BY ric, floor(bar_s / 86400) ORDER BY bar_s)
QUALIFY row_number() OVER w > 1"""
)

INSTRUMENT_SUMMARY_SQL = _ticks(_PV) + """
SELECT ric, count(*) AS n_ticks, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s,
       count(DISTINCT floor(epoch_s / 86400)) AS n_days, sum(volume) AS volume,
       arg_max(price, struct_pack(e := epoch_s, k := row_key)) AS last_price
FROM ticks GROUP BY ric"""

CELLS_TO_TICKS_SQL = r"""
WITH c AS (
  SELECT row_key, qualifier, max(struct_pack(v := version, n := value IS NOT NULL, b := value)).b AS value
  FROM tas_cells WHERE family = 'TsData' AND qualifier IN ('TRDPRC_1', 'TRDVOL_1') GROUP BY ALL
), bits AS (SELECT *, ('0x' || hex(value))::UBIGINT AS u FROM c),
dec AS (
  SELECT row_key, qualifier,
    (CASE WHEN u >= 9223372036854775808 THEN -1.0 ELSE 1.0 END) *
    (CASE WHEN ((u >> 52) & 2047) = 0 THEN (u & 4503599627370495)::DOUBLE * pow(2.0, -1074)
          WHEN ((u >> 52) & 2047) = 2047 THEN
            (CASE WHEN (u & 4503599627370495) = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END)
          ELSE ((u & 4503599627370495) + 4503599627370496)::DOUBLE * pow(2.0, ((u >> 52) & 2047)::INT - 1075)
     END) AS num
  FROM bits
)
SELECT row_key, coalesce(max(num) FILTER (WHERE qualifier = 'TRDPRC_1'), 0.0) AS price,
       coalesce(max(num) FILTER (WHERE qualifier = 'TRDVOL_1'), 0.0) AS volume
FROM dec GROUP BY row_key"""

SCAN_CELLS_SQL = """
SELECT row_key, family, qualifier, c.v AS version, c.b AS value FROM (
  SELECT row_key, family, qualifier, max(struct_pack(v := version, n := value IS NOT NULL, b := value)) AS c
  FROM tas_cells WHERE family = 'TsData' AND qualifier IN ('TRDPRC_1', 'TRDVOL_1') GROUP BY ALL)"""

SCAN_KEY_RANGE_SQL = """
SELECT row_key, c.v AS version, c.b AS value FROM (
  SELECT row_key, max(struct_pack(v := version, n := value IS NOT NULL, b := value)) AS c
  FROM tas_cells WHERE family = 'TsData' AND qualifier = 'TRDPRC_1' AND row_key >= 'MSFT' GROUP BY ALL)"""

COMPACTED_CELLS_SQL = """
SELECT row_key, family, qualifier, c.v AS version, c.b AS value FROM (
  SELECT row_key, family, qualifier, max(struct_pack(v := version, n := value IS NOT NULL, b := value)) AS c
  FROM tas_cells GROUP BY ALL)"""

MERGED_CELLS_SQL = """
SELECT row_key, family, qualifier, c.v AS version, c.b AS value FROM (
  SELECT row_key, family, qualifier, max(struct_pack(v := version, n := value IS NOT NULL, b := value)) AS c
  FROM (SELECT * FROM tas_cells UNION ALL SELECT * FROM tas_late) GROUP BY ALL)"""

WELL_FORMED_CELLS_SQL = r"""
SELECT * FROM tas_cells WHERE len(string_split(regexp_replace(row_key, '\|+$', ''), '|')) = 2"""

SPLIT_ROW_KEYS_SQL = r"""
SELECT row_key, parts[1] AS ric, CAST(parts[2] AS BIGINT) AS epoch_s FROM (
  SELECT row_key, string_split(regexp_replace(row_key, '\|+$', ''), '|') AS parts
  FROM (SELECT DISTINCT row_key FROM tas_cells)) WHERE len(parts) = 2"""

LATE_WRITES_BY_DAY_SQL = r"""
WITH k AS (
  SELECT version, string_split(regexp_replace(row_key, '\|+$', ''), '|') AS parts
  FROM tas_cells WHERE family = 'TsData' AND qualifier IN ('TRDPRC_1', 'TRDVOL_1')
), t AS (
  SELECT parts[1] AS ric, CAST(parts[2] AS BIGINT) AS epoch_s, version - CAST(parts[2] AS BIGINT) * 1000 AS lag_ms
  FROM k WHERE len(parts) = 2
)
SELECT ric, CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_late,
       max(lag_ms) AS worst_lag_ms
FROM t WHERE lag_ms > 3600000 GROUP BY 1, 2"""

CELL_PROBLEMS_SQL = r"""
SELECT row_key, family, qualifier, version, value, reason FROM (
  SELECT *, CASE
    WHEN len(parts) <> 2 OR NOT regexp_full_match(parts[2], '[+-]?[0-9]+')
         OR TRY_CAST(parts[2] AS BIGINT) IS NULL THEN 'bad_key'
    WHEN family = 'TsData' AND (value IS NULL OR octet_length(value) <> 8) THEN 'bad_value'
  END AS reason
  FROM (SELECT *, string_split(regexp_replace(row_key, '\|+$', ''), '|') AS parts FROM tas_cells))
WHERE reason IS NOT NULL"""

BAR_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({MINUTE_BARS_SQL})"

DECODED_CELLS_SQL = """
WITH bits AS (
  SELECT row_key, qualifier, version, value, ('0x' || hex(value))::UBIGINT AS u FROM tas_cells WHERE family = 'TsData'
)
SELECT row_key, qualifier, version,
  CASE WHEN value IS NULL OR octet_length(value) <> 8 THEN NULL ELSE
    (CASE WHEN u >= 9223372036854775808 THEN -1.0 ELSE 1.0 END) *
    (CASE WHEN ((u >> 52) & 2047) = 0 THEN (u & 4503599627370495)::DOUBLE * pow(2.0, -1074)
          WHEN ((u >> 52) & 2047) = 2047 THEN
            (CASE WHEN (u & 4503599627370495) = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END)
          ELSE ((u & 4503599627370495) + 4503599627370496)::DOUBLE * pow(2.0, ((u >> 52) & 2047)::INT - 1075)
     END) END AS num
FROM bits"""

_USABLE = "CASE WHEN num > 0 AND num < 'inf'::DOUBLE THEN num END"

_QUOTED_TRADES = (
    "WITH "
    + _TICK_CELLS.format(qualifiers="'TRDPRC_1', 'BID', 'ASK'", start_row="", source=_STORED)
    + f""",
r AS (
  SELECT row_key, ric, epoch_s, floor(epoch_s / 86400) AS day,
         max({_USABLE}) FILTER (WHERE qualifier = 'TRDPRC_1') AS price,
         max({_USABLE}) FILTER (WHERE qualifier = 'BID') AS bid, max({_USABLE}) FILTER (WHERE qualifier = 'ASK') AS ask
  FROM dec GROUP BY ALL
),
q AS (
  SELECT ric, day, epoch_s, arg_max(struct_pack(b := bid, a := ask), row_key) AS q FROM r
  WHERE bid IS NOT NULL AND ask IS NOT NULL GROUP BY ALL
),
t AS (SELECT * FROM r WHERE price IS NOT NULL),
j AS (
  SELECT t.row_key, t.ric, t.epoch_s, t.price, q.epoch_s AS quote_epoch_s, q.q.b AS bid, q.q.a AS ask
  FROM t ASOF LEFT JOIN q ON t.ric = q.ric AND t.day = q.day AND t.epoch_s > q.epoch_s
)"""
)

TRADES_WITH_QUOTES_SQL = _QUOTED_TRADES + """
SELECT *, 2 * abs(price - (bid + ask) / 2) AS effective_spread,
       CASE WHEN price > (bid + ask) / 2 THEN 'buy' WHEN price < (bid + ask) / 2 THEN 'sell' WHEN bid IS NOT NULL THEN 'mid' END AS side
FROM j"""

TRADING_COSTS_SQL = _QUOTED_TRADES + """,
m AS (
  SELECT ric, floor(epoch_s / 86400) AS day, epoch_s + 300 AS until, price, (bid + ask) / 2 AS mid FROM j WHERE bid IS NOT NULL
),
later AS (
  SELECT m.ric, m.day, m.price, m.mid, (q.q.b + q.q.a) / 2 AS later_mid
  FROM m ASOF JOIN q ON m.ric = q.ric AND m.day = q.day AND m.until >= q.epoch_s
)
SELECT ric, DATE '1970-01-01' + day::INTEGER AS day, count(*) AS n_trades, avg(2 * abs(price - mid) / mid) AS effective,
       avg(sign(price - mid) * 2 * (later_mid - mid) / mid) AS impact
FROM later GROUP BY ric, day"""

QUIET_INSTRUMENTS_SQL = (
    "WITH "
    + _TICK_CELLS.format(qualifiers=_PV, start_row="", source=_STORED)
    + """,
t AS (
  SELECT DISTINCT ric, epoch_s, floor(epoch_s / 60) AS minute, CASE WHEN contains(ric, '.') THEN string_split(ric, '.')[-1] ELSE '' END AS market
  FROM kk
),
p AS (SELECT *, lead(epoch_s) OVER (PARTITION BY ric ORDER BY epoch_s) AS resumed_s FROM t),
active AS (SELECT market, minute, row_number() OVER (PARTITION BY market ORDER BY minute) AS nth FROM (SELECT DISTINCT market, minute FROM t)),
idle AS (
  SELECT p.*, coalesce(b.nth - 1, (SELECT max(nth) FROM active m WHERE m.market = p.market)) - a.nth AS idle_minutes
  FROM p JOIN active a ON a.market = p.market AND a.minute = p.minute
  LEFT JOIN active b ON b.market = p.market AND b.minute = floor(p.resumed_s / 60)
)
SELECT ric, epoch_s AS quiet_from_s, resumed_s, idle_minutes FROM idle WHERE idle_minutes >= 30"""
)

QUARANTINED_TRADES_SQL = (
    "WITH "
    + _TICK_CELLS.format(qualifiers=_PV, start_row="", source=_STORED)
    + """,
r AS (
  SELECT row_key, ric, epoch_s, max(num) FILTER (WHERE qualifier = 'TRDPRC_1') AS price FROM dec GROUP BY ALL
),
ok AS (SELECT *, floor(epoch_s / 86400) AS day FROM r WHERE price > 0 AND price < 'inf'::DOUBLE),
near AS (
  SELECT *, list(price) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS before,
         list(price) OVER (w ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS after
  FROM ok WINDOW w AS (PARTITION BY ric, day ORDER BY epoch_s, row_key)
),
typical AS (
  SELECT row_key, ric, epoch_s, price, list_median(list_concat(coalesce(before, []), coalesce(after, []))) AS typical FROM near
)
SELECT *, 'outlier' AS reason FROM typical WHERE abs(price - typical) > 0.05 * typical
UNION ALL
SELECT row_key, ric, epoch_s, price, NULL, 'no_price' FROM r
WHERE price IS NULL OR NOT (price > 0 AND price < 'inf'::DOUBLE)"""
)

RETURN_CORRELATIONS_SQL = (
    "WITH "
    + _TICK_CELLS.format(qualifiers=_P, start_row="", source=_STORED)
    + """,
h AS (
  SELECT ric, CAST(floor(epoch_s / 3600) AS BIGINT) AS hour, arg_max(num, struct_pack(e := epoch_s, k := row_key)) AS c
  FROM dec WHERE num > 0 AND num < 'inf'::DOUBLE GROUP BY ALL
),
x AS (SELECT h.ric, h.hour, h.c / p.c - 1 AS r FROM h JOIN h p ON p.ric = h.ric AND p.hour = h.hour - 1)
SELECT a.ric AS ric_a, b.ric AS ric_b, count(*) AS n_hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM x a JOIN x b ON a.hour = b.hour AND a.ric < b.ric GROUP BY ALL HAVING count(*) >= 2"""
)

VOLUME_BARS_SQL = _ticks(_PV) + """,
whole AS (
  SELECT row_key, ric, epoch_s, price, CASE WHEN volume > 0 AND volume < 'inf'::DOUBLE THEN trunc(volume)::HUGEINT ELSE 0 END AS volume
  FROM ticks
),
placed AS (
  SELECT *, (sum(volume) OVER (PARTITION BY ric ORDER BY epoch_s, row_key ROWS UNBOUNDED PRECEDING) - volume) // 10000 AS bar_no
  FROM whole
)
SELECT ric, bar_no::BIGINT AS bar_no, min(epoch_s) AS first_s, max(epoch_s) AS last_s,
       arg_min(price, struct_pack(e := epoch_s, k := row_key)) AS "open",
       coalesce(max(price) FILTER (WHERE NOT isnan(price)), max(price)) AS high,
       coalesce(min(price) FILTER (WHERE NOT isnan(price)), min(price)) AS low,
       arg_max(price, struct_pack(e := epoch_s, k := row_key)) AS "close",
       sum(volume)::DOUBLE AS volume, count(*) AS n_ticks
FROM placed GROUP BY ALL"""

TRADING_BURSTS_SQL = _ticks(_PV) + """,
gaps AS (
  SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY ric ORDER BY epoch_s, row_key) > 60, true) AS paused FROM ticks
),
runs AS (SELECT *, sum(paused::INT) OVER (PARTITION BY ric ORDER BY epoch_s, row_key ROWS UNBOUNDED PRECEDING) AS run FROM gaps)
SELECT ric, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS n_ticks, sum(volume) AS volume FROM runs GROUP BY ric, run"""

_PRICED = (
    "WITH "
    + _TICK_CELLS.format(qualifiers=_P, start_row="", source=_STORED)
    + """,
priced AS (
  SELECT row_key, ric, epoch_s, floor(epoch_s / 86400) AS day, num AS price FROM dec WHERE num > 0 AND num < 'inf'::DOUBLE
)"""
)

OVERLAP_COVARIANCE_SQL = _PRICED + """,
seconds AS (SELECT ric, day, epoch_s, arg_max(price, row_key) AS price FROM priced GROUP BY ALL),
returns AS (
  SELECT ric, day, lag(epoch_s) OVER w AS s, epoch_s AS e, price / lag(price) OVER w - 1 AS r
  FROM seconds WINDOW w AS (PARTITION BY ric, day ORDER BY epoch_s)
)
SELECT a.ric AS ric_a, b.ric AS ric_b, count(*) AS n_overlaps, sum(a.r * b.r) AS covariance
FROM returns a JOIN returns b ON a.day = b.day AND a.ric < b.ric AND a.s < b.e AND b.s < a.e GROUP BY ALL"""

PRICE_DIPS_SQL = _PRICED + """,
steps AS (SELECT *, lag(price) OVER (PARTITION BY ric, day ORDER BY epoch_s, row_key) AS last FROM priced),
moves AS (
  SELECT *, price > last AS up, lag(struct_pack(s := epoch_s, p := price)) OVER (PARTITION BY ric, day ORDER BY epoch_s, row_key) AS before
  FROM steps WHERE last IS NULL OR price <> last
),
turns AS (
  SELECT *, coalesce(up <> lag(up) OVER (PARTITION BY ric, day ORDER BY epoch_s, row_key), true) AS turned FROM moves WHERE up IS NOT NULL
),
runs AS (SELECT *, sum(turned::INT) OVER (PARTITION BY ric, day ORDER BY epoch_s, row_key ROWS UNBOUNDED PRECEDING) AS run FROM turns),
legs AS (
  SELECT ric, day, run, bool_and(up) AS up, arg_min(before, struct_pack(e := epoch_s, k := row_key)) AS b,
         max(struct_pack(e := epoch_s, k := row_key, p := price)) AS f
  FROM runs GROUP BY ALL
)
SELECT d.f.k AS row_key, d.ric, d.b.s AS start_s, d.f.e AS low_s, u.f.e AS end_s, d.b.p AS start_price, d.f.p AS low_price, u.f.p AS end_price
FROM legs d JOIN legs u ON u.ric = d.ric AND u.day = d.day AND u.run = d.run + 1 AND u.up
WHERE d.b.p - d.f.p >= 0.002 * d.f.p AND u.f.p - d.f.p >= 0.002 * d.f.p"""
