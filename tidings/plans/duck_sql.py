"""Shared fragments of the reference SQL (DuckDB dialect) used to check the jobs.

DuckDB's regex engine has no look-around or possessive quantifiers, so the analyser's token rule is written
as an equivalent alternation there.
"""

from tidings.functions.text import STOP_WORDS

# The analyser's token rule without look-around.
DUCK_TOKEN_PATTERN = r"(?:\p{L}+(?:['’.:]\p{L}+)*|\p{Nd}+(?:[.,;'’]\p{Nd}+)*|[\p{M}_]+)+"

DUCK_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


_PATTERN_LITERAL = "'" + DUCK_TOKEN_PATTERN.replace("'", "''") + "'"


def duck_terms(field: str) -> str:
    """SQL expression: the distinct analysed terms of ``field``."""
    return (
        f"list_distinct(list_filter(regexp_extract_all(lower({field}), {_PATTERN_LITERAL}), "
        f"lambda t: NOT list_contains({DUCK_STOP_LIST}, t)))"
    )


def duck_tokens(field: str) -> str:
    """SQL expression: all tokens of ``field`` in order."""
    return f"regexp_extract_all(lower({field}), {_PATTERN_LITERAL})"


def duck_share(n: str = "n") -> str:
    """SQL expression: 100 * n / sum(n) over the rows, rounded half up to 2 decimals, exactly."""
    return f"CAST((({n} * 20000 + sum({n}) OVER ()) // (2 * sum({n}) OVER ())) AS DOUBLE) / 100.0"


def duck_top_terms(field: str, k: int, where: str = "TRUE") -> str:
    return f"""
WITH t AS (
  SELECT unnest({duck_terms(field)}) AS term FROM message_index WHERE {where}
)
SELECT term, count(*) AS n FROM t GROUP BY term ORDER BY n DESC, term LIMIT {k}
"""


def duck_word_cloud(k: int, where: str = "TRUE") -> str:
    return f"""
WITH top AS ({duck_top_terms('Summary', k, where)})
SELECT term, n,
  CASE WHEN max(n) OVER () = min(n) OVER () THEN 45.0
       ELSE 18.0 + 54.0 * (n - min(n) OVER ()) / (max(n) OVER () - min(n) OVER ()) END AS weight
FROM top
"""


def duck_group_activity(where: str = "TRUE") -> str:
    return f"""
WITH top AS (
  SELECT chat, count(*) AS n FROM message_index WHERE chat IS NOT NULL AND {where}
  GROUP BY chat ORDER BY n DESC, chat LIMIT 10
)
SELECT chat, n, {duck_share()} AS pct FROM top
"""


def duck_nested_counts(levels: list[str], k: int, where: str = "TRUE") -> str:
    """Nested top-k by row count over ``levels`` of ``message_index``."""
    ctes = [f"r1 AS (SELECT * FROM message_index WHERE {where})"]
    for d, level in enumerate(levels, start=1):
        path = levels[:d]
        cols = ", ".join(path)
        if d == 1:
            ctes.append(
                f"l1 AS (SELECT {cols}, count(*) AS n FROM r1 WHERE {level} IS NOT NULL "
                f"GROUP BY {cols} ORDER BY n DESC, {level} LIMIT {k})"
            )
        else:
            parent = ", ".join(path[:-1])
            ctes.append(
                f"l{d} AS (SELECT * FROM (SELECT {cols}, count(*) AS n, row_number() OVER "
                f"(PARTITION BY {parent} ORDER BY count(*) DESC, {level}) AS rk FROM r{d} "
                f"WHERE {level} IS NOT NULL GROUP BY {cols}) WHERE rk <= {k})"
            )
        if d < len(levels):
            match = " AND ".join(f"l.{c} = r.{c}" for c in path)
            ctes.append(f"r{d + 1} AS (SELECT r.* FROM r{d} r WHERE EXISTS (SELECT 1 FROM l{d} l WHERE {match}))")
    last = len(levels)
    shown = [f"{duck_utc(c)} AS {c}" if c == "event_time" else c for c in levels]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {', '.join(shown)}, n FROM l{last}"


def duck_length_comparison(where: str = "TRUE") -> str:
    return f"""
WITH r AS (SELECT * FROM message_index WHERE {where}),
ids AS (
  SELECT id_message, avg(text_length) AS s FROM r WHERE id_message IS NOT NULL
  GROUP BY id_message ORDER BY s DESC NULLS LAST, id_message LIMIT 10
),
pairs AS (
  SELECT * FROM (
    SELECT r.id_message, r.chat, avg(r.text_length) AS avg_text_length, avg(r.summary_length) AS avg_summary_length,
           row_number() OVER (PARTITION BY r.id_message ORDER BY avg(r.text_length) DESC NULLS LAST, r.chat) AS rk
    FROM r WHERE r.chat IS NOT NULL AND r.id_message IN (SELECT id_message FROM ids)
    GROUP BY r.id_message, r.chat
  ) WHERE rk <= 10
)
SELECT id_message, chat, avg_text_length, avg_summary_length FROM pairs
"""


def duck_utc(column: str) -> str:
    """SQL expression: a TIMESTAMPTZ column as a plain timestamp in UTC, the form results are returned in."""
    return f"timezone('UTC', {column})"


def duck_in_range(start_utc: str, end_utc: str) -> str:
    return f"event_time >= TIMESTAMPTZ '{start_utc}' AND event_time < TIMESTAMPTZ '{end_utc}'"
