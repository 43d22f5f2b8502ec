"""Reference SQL for jobs whose result plain SQL can state.

Each constant is DuckDB SQL over the input tables registered as views under
their names (``shoppers``, ``passengers``, ``flowers``, ``run_log``,
``csv_lines``, ...).  The tests run the named job and the SQL on the same
tables and compare the results.
"""

from __future__ import annotations

# Feature columns of the shopper table under the automatic rules, in order.
SHOPPER_NUMERICS = [
    "income", "spend_wine", "spend_fruit", "spend_meat", "spend_fish", "spend_sweets", "spend_gold",
    "birth_year", "kids_home", "teens_home", "recency_days", "deals_purchases", "web_purchases",
    "catalog_purchases", "store_purchases", "web_visits_month", "accepted_offers",
]
SHOPPER_STRINGS = ["customer_ref", "education", "marital_status", "country", "notes"]
PASSENGER_NUMERICS = ["age", "fare", "pclass", "sibsp", "parch"]
PASSENGER_STRINGS = ["name", "sex", "ticket", "cabin", "embarked"]
PROJECT_TABLES = ["shoppers", "passengers", "flowers", "digits", "run_log", "csv_lines"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


ROW_COUNTS = _union([f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in PROJECT_TABLES])

PASSENGER_INTEGERS_AS_DOUBLE = """
SELECT passenger_id,
       CAST(survived AS DOUBLE) AS survived,
       CAST(pclass AS DOUBLE) AS pclass,
       CAST(sibsp AS DOUBLE) AS sibsp,
       CAST(parch AS DOUBLE) AS parch
FROM passengers
"""

SHOPPER_STRINGS_FILLED = (
    "SELECT shopper_id, "
    + ", ".join(f"COALESCE({c}, 'unknown') AS {c}" for c in SHOPPER_STRINGS)
    + " FROM shoppers"
)


def _cardinality(table: str, columns: list[str]) -> str:
    levels = _union(
        [f"SELECT '{c}' AS column_name, COUNT(DISTINCT COALESCE({c}, 'unknown')) AS n_levels FROM {table}"
         for c in columns]
    )
    return f"""
WITH n AS (SELECT COUNT(*) AS n_rows FROM {table}),
lv AS ({levels})
SELECT column_name, n_levels, n_rows, n_levels < 0.15 * n_rows AS kept FROM lv, n
"""


SHOPPER_CARDINALITY = _cardinality("shoppers", SHOPPER_STRINGS)
PASSENGER_CARDINALITY = _cardinality("passengers", PASSENGER_STRINGS)

PASSENGER_LEVEL_GUARD = f"""
SELECT column_name, n_levels, n_levels <= 100 AS within_limit
FROM ({PASSENGER_CARDINALITY}) WHERE kept
"""

SHOPPER_LEVEL_RANKS = f"""
WITH n AS (SELECT COUNT(*) AS n_rows FROM shoppers),
pairs AS ({_union([f"SELECT '{c}' AS column_name, COALESCE({c}, 'unknown') AS level FROM shoppers" for c in SHOPPER_STRINGS])}),
counts AS (SELECT column_name, level, COUNT(*) AS n FROM pairs GROUP BY column_name, level),
kept AS (SELECT column_name FROM counts, n GROUP BY column_name, n_rows HAVING COUNT(*) < 0.15 * n_rows)
SELECT column_name, level, n,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS INTEGER) AS rank
FROM counts WHERE column_name IN (SELECT column_name FROM kept)
"""

RUN_TIME_SUMMARY = """
SELECT data_path, type, algorithm, k, seed,
       COUNT(*) AS runs,
       MEDIAN(elapsed) AS median_elapsed,
       MIN(elapsed) AS min_elapsed,
       MAX(elapsed) AS max_elapsed
FROM run_log
GROUP BY data_path, type, algorithm, k, seed
"""

SESSION_MODE_MEDIANS = """
WITH m AS (
  SELECT data_path, algorithm,
         MEDIAN(elapsed) FILTER (WHERE type = 'one shot') AS one_shot_median,
         MEDIAN(elapsed) FILTER (WHERE type = 'multiple session') AS multiple_session_median,
         MEDIAN(elapsed) FILTER (WHERE type = 'one session') AS one_session_median
  FROM run_log GROUP BY data_path, algorithm)
SELECT *, multiple_session_median - one_session_median AS session_overhead FROM m
"""


def _sq(col: str, centre: float) -> str:
    return f"({col} - {centre}) * ({col} - {centre})"


_FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
_FLOWER_CENTRES = [[5.0, 3.4, 1.5, 0.2], [6.0, 2.8, 4.4, 1.4], [6.5, 3.0, 5.5, 2.0]]

NEAREST_FLOWER_CENTRE = f"""
WITH d AS (
  SELECT specimen_id,
         {", ".join(" + ".join(_sq(m, c) for m, c in zip(_FLOWER_MEASURES, centre)) + f" AS d{j}"
                    for j, centre in enumerate(_FLOWER_CENTRES))},
         ({" OR ".join(f"{m} IS NULL OR isnan({m})" for m in _FLOWER_MEASURES)}) AS miss
  FROM flowers)
SELECT specimen_id,
       CASE WHEN miss THEN NULL WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster,
       CASE WHEN miss THEN NULL ELSE sqrt(least(d0, d1, d2)) END AS distance
FROM d
"""

_SHOPPER_DOUBLES = SHOPPER_NUMERICS[:7]

SHOPPER_MISSING_COUNTS = "SELECT *, n_null + n_nan = n_rows AS all_missing FROM (" + _union(
    [
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        + (f"COUNT(*) FILTER (WHERE isnan({c}))" if c in _SHOPPER_DOUBLES else "0")
        + f" AS n_nan, COUNT(*) AS n_rows FROM shoppers"
        for c in SHOPPER_NUMERICS + SHOPPER_STRINGS
    ]
) + ")"


def _imputed_long(table: str, key: str, columns: list[str], doubles: list[str]) -> str:
    parts = []
    for c in columns:
        present = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in doubles else f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT {key}, '{c}' AS column_name, "
            f"COALESCE({present}, (SELECT AVG({present}) FROM {table})) AS imputed FROM {table}"
        )
    return _union(parts)


SHOPPER_MEAN_IMPUTED = _imputed_long("shoppers", "shopper_id", SHOPPER_NUMERICS, _SHOPPER_DOUBLES)

PASSENGER_SCALED = f"""
WITH imp AS ({_imputed_long("passengers", "passenger_id", PASSENGER_NUMERICS, ["age", "fare"])}),
s AS (SELECT column_name, STDDEV_SAMP(imputed) AS s FROM imp GROUP BY column_name)
SELECT passenger_id, column_name,
       CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE imputed / s END AS scaled
FROM imp JOIN s USING (column_name)
"""

RUN_LOG_ROWS = "SELECT data_path, type, elapsed, algorithm, k, seed FROM run_log"

_NO_QUOTED = "regexp_replace(line, '\"([^\"]|\"\")*\"', '', 'g')"

MALFORMED_CSV_LINES = f"""
WITH h AS (
  SELECT file_name, len(string_split({_NO_QUOTED}, ',')) AS n_header FROM csv_lines WHERE line_no = 1),
d AS (
  SELECT l.file_name, l.line_no, l.line, h.n_header,
         (length(l.line) - length(replace(l.line, '"', ''))) % 2 = 1 AS unclosed,
         len(string_split({_NO_QUOTED.replace("line", "l.line")}, ',')) AS n
  FROM csv_lines l JOIN h USING (file_name)
  WHERE l.line_no > 1 AND l.line <> '')
SELECT file_name, line_no,
       CASE WHEN unclosed THEN 'unclosed quote' WHEN n > n_header THEN 'too many fields' ELSE 'too few fields' END
         AS reason,
       line
FROM d WHERE unclosed OR n <> n_header
"""
