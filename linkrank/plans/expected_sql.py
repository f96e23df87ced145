"""DuckDB SQL stating what the jobs return, over the tables registered as views by name.

The tests run each statement next to its job and compare the rows.  Ranking
statements iterate with a recursive CTE up to the iteration cap and then pick
the iteration chosen by the stop rule.
"""

from __future__ import annotations

# Adjacency lines parsed the way the jobs parse them: trailing spaces dropped,
# split on single spaces, first token the node.
_ADJ = """
t AS (SELECT line_id, file_name, line_no, value, string_split(rtrim(value, ' '), ' ') AS tok FROM link_lines),
adj AS (SELECT line_id, file_name, line_no, tok[1] AS node, tok[2:] AS neighbors FROM t)"""

# Cleaned edge records: trimmed endpoints present and non-empty, one row per edge_id.
_CLEAN = """
trimmed AS (SELECT edge_id, trim(src, ' ') AS src, trim(dst, ' ') AS dst, discovered_at FROM link_edges),
clean AS (SELECT DISTINCT ON (edge_id) edge_id, src, dst, discovered_at FROM trimmed
          WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> '' AND dst <> '')"""

# Saved state lines: node, rank (finite decimals only) and links.
_STATE = r"""
st AS (SELECT line_id, value, string_split(rtrim(value, ' '), ' ') AS tok FROM rank_state),
sp AS (SELECT line_id, value, tok[1] AS node, tok[3:] AS neighbors,
              CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(tok[2] AS DOUBLE)) THEN TRY_CAST(tok[2] AS DOUBLE) END AS rank
       FROM st),
saved AS (SELECT node, arg_min(rank, value) AS rank, arg_min(neighbors, value) AS neighbors
          FROM sp WHERE rank IS NOT NULL GROUP BY node)"""


def _iterate(heads: str, edges: str, n: str, start: str, bound: int) -> str:
    """Recursive ranking CTEs ``it`` (k, node, r) and per-iteration counts ``c``.

    Self-links of NULL degree keep every ranked id present in each iteration
    without adding rank.
    """
    return f"""
n AS ({n}),
e AS ({edges}),
v AS (SELECT node FROM ({heads}) UNION SELECT dst FROM e),
w AS (SELECT src, dst, deg FROM e UNION ALL SELECT node, node, NULL FROM v),
it(k, node, r) AS (
      {start}
      UNION ALL
      SELECT k + 1, dst, (1e0 - 0.85e0) / n + 0.85e0 * coalesce(sum(r / deg), 0)
      FROM it JOIN w ON node = src, n WHERE k < {bound} GROUP BY k, dst, n),
lagged AS (SELECT *, lag(r, 1, 0e0) OVER (PARTITION BY node ORDER BY k) AS prev FROM it),
c AS (SELECT k, CAST(count(*) FILTER (WHERE k > 0 AND abs(r - prev) < 1e-8) AS BIGINT) AS steady,
             CAST(count(*) AS BIGINT) AS total, sum(r) AS mass FROM lagged GROUP BY k)"""


def _lines_ranking(bound: int) -> str:
    return (
        "WITH RECURSIVE "
        + _ADJ
        + ",\nkept AS (SELECT node, min(neighbors) AS neighbors FROM adj GROUP BY node),"
        + _iterate(
            heads="SELECT node FROM kept",
            edges="SELECT node AS src, unnest(neighbors) AS dst, len(neighbors) AS deg FROM kept",
            n="SELECT CAST(count(*) AS DOUBLE) AS n FROM adj",
            start="SELECT 0, node, 1e0 / n FROM kept, n",
            bound=bound,
        )
    )


def _edges_ranking(bound: int, edge_filter: str = "", catalog_filter: str = "") -> str:
    trimmed = (
        "trimmed AS (SELECT edge_id, trim(src, ' ') AS src, trim(dst, ' ') AS dst, discovered_at FROM link_edges"
        + (f" WHERE {edge_filter}" if edge_filter else "")
        + "),"
    )
    catalog = "SELECT node FROM node_catalog WHERE node IS NOT NULL" + (f" AND {catalog_filter}" if catalog_filter else "")
    return (
        "WITH RECURSIVE\n"
        + trimmed
        + """
clean AS (SELECT DISTINCT ON (edge_id) edge_id, src, dst FROM trimmed
          WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> '' AND dst <> ''),
heads AS ("""
        + catalog
        + """ UNION SELECT src FROM clean),"""
        + _iterate(
            heads="SELECT node FROM heads",
            edges="SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM clean",
            n="SELECT CAST(count(*) AS DOUBLE) AS n FROM heads",
            start="SELECT 0, node, 1e0 / n FROM heads, n",
            bound=bound,
        )
    )


_CONVERGED = ",\nstop AS (SELECT coalesce(min(k), 200) AS k FROM c WHERE k > 0 AND steady = total)"
_PLATEAU = ",\nstop AS (SELECT coalesce(min(a.k), 200) AS k FROM c a JOIN c b ON a.k = b.k + 1 WHERE a.steady = b.steady)"

READ_ADJACENCY = "WITH " + _ADJ + "\nSELECT node, neighbors FROM adj"

INGEST_LINK_LINES = (
    "WITH " + _ADJ + "\nSELECT line_id, file_name, line_no, node, neighbors, CAST(len(neighbors) AS BIGINT) AS out_degree FROM adj"
)

OUT_DEGREES = "WITH " + _ADJ + "\nSELECT line_id, node, CAST(len(neighbors) AS BIGINT) AS out_degree FROM adj"

EDGE_LIST = (
    "WITH "
    + _ADJ
    + """
SELECT line_id, CAST(p AS INTEGER) AS position, node AS src, neighbors[p] AS dst, CAST(len(neighbors) AS BIGINT) AS out_degree
FROM (SELECT *, unnest(generate_series(1, len(neighbors))) AS p FROM adj WHERE len(neighbors) > 0)"""
)

NODE_COUNT = "SELECT CAST(count(*) AS BIGINT) AS n_nodes FROM link_lines"

_DEGREES = (
    "WITH "
    + _ADJ
    + """
SELECT CAST(sum(len(neighbors)) AS BIGINT) AS total_edges, CAST(max(len(neighbors)) AS BIGINT) AS max_degree,
       CAST({min_expr} AS BIGINT) AS min_degree, sum(len(neighbors)) / count(*) AS avg_degree
FROM adj HAVING count(*) > 0"""
)
DEGREE_STATS = _DEGREES.format(min_expr="min(len(neighbors))")
DEGREE_STATS_CLAMPED = _DEGREES.format(min_expr="least(1, min(len(neighbors)))")

GRAPH_SUMMARY = (
    "WITH "
    + _ADJ
    + """
SELECT CAST(count(*) AS BIGINT) AS n_nodes, CAST(sum(len(neighbors)) AS BIGINT) AS total_edges,
       CAST(max(len(neighbors)) AS BIGINT) AS max_degree, CAST(min(len(neighbors)) AS BIGINT) AS min_degree,
       sum(len(neighbors)) / count(*) AS avg_degree FROM adj"""
)

DEDUPE_NODES = "WITH " + _ADJ + "\nSELECT node, min(neighbors) AS neighbors FROM adj GROUP BY node"

VERTICES = "WITH " + _ADJ + "\nSELECT node FROM adj UNION SELECT unnest(neighbors) FROM adj"

DEGREE_HISTOGRAM = (
    "WITH " + _ADJ + "\nSELECT CAST(len(neighbors) AS BIGINT) AS out_degree, CAST(count(*) AS BIGINT) AS n_lines FROM adj GROUP BY 1"
)

IN_DEGREES = (
    "WITH "
    + _ADJ
    + """,
kept AS (SELECT node, min(neighbors) AS neighbors FROM adj GROUP BY node)
SELECT dst AS node, CAST(count(*) AS BIGINT) AS in_links FROM (SELECT unnest(neighbors) AS dst FROM kept) GROUP BY dst"""
)

TARGET_ONLY_NODES = (
    "WITH "
    + _ADJ
    + """
SELECT dst AS node, CAST(count(*) AS BIGINT) AS in_links FROM (SELECT unnest(neighbors) AS dst FROM adj)
WHERE dst NOT IN (SELECT node FROM adj) GROUP BY dst"""
)

DANGLING_NODES = (
    "WITH " + _ADJ + "\nSELECT node FROM adj GROUP BY node HAVING len(min(neighbors)) = 0"
)

REPEATED_HEADS = (
    "WITH "
    + _ADJ
    + "\nSELECT node, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT neighbors) AS BIGINT) AS n_lists FROM adj GROUP BY node HAVING count(*) >= 2"
)

LINK_QUALITY_SUMMARY = (
    "WITH "
    + _ADJ
    + """
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(len(neighbors)), 0) AS BIGINT) AS links,
       CAST(coalesce(sum(len(list_filter(neighbors, lambda x: x = node))), 0) AS BIGINT) AS self_links,
       CAST(coalesce(sum(len(neighbors) - len(list_distinct(neighbors))), 0) AS BIGINT) AS repeated_links,
       CAST(coalesce(sum(len(list_filter(neighbors, lambda x: x = ''))), 0) AS BIGINT) AS empty_links,
       CAST(coalesce(sum(CASE WHEN node = '' AND len(neighbors) = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS blank_lines
FROM adj"""
)

CATALOG_COVERAGE = (
    "WITH "
    + _ADJ
    + """,
g AS (SELECT node FROM adj UNION SELECT unnest(neighbors) FROM adj),
k AS (SELECT DISTINCT node FROM node_catalog WHERE node IS NOT NULL)
SELECT node, 'catalog_only' AS side FROM k WHERE node NOT IN (SELECT node FROM g)
UNION ALL SELECT node, 'graph_only' FROM g WHERE node NOT IN (SELECT node FROM k)"""
)

AUDIT_LINK_LINES = r"""
WITH r AS (
  SELECT line_id, file_name, line_no, value,
         list_filter([
           CASE WHEN rtrim(value, ' ') = '' THEN 'blank' END,
           CASE WHEN rtrim(value, ' ') <> '' AND starts_with(value, ' ') THEN 'leading_space' END,
           CASE WHEN rtrim(value, ' ') <> '' AND ends_with(value, ' ') THEN 'trailing_space' END,
           CASE WHEN contains(trim(value, ' '), '  ') THEN 'double_space' END,
           CASE WHEN contains(value, chr(9)) THEN 'tab' END,
           CASE WHEN contains(value, chr(13)) THEN 'carriage_return' END,
           CASE WHEN starts_with(value, '#') THEN 'comment' END], lambda x: x IS NOT NULL) AS reasons
  FROM link_lines)
SELECT * FROM r WHERE len(reasons) > 0"""

UPSERT_ADJACENCY_BY_NODE = (
    "WITH "
    + _ADJ
    + """
SELECT node, arg_max(neighbors, (file_name, line_no)) AS neighbors, arg_max(line_id, (file_name, line_no)) AS line_id
FROM adj GROUP BY node"""
)

_FIRST = (
    "WITH "
    + _ADJ
    + """,
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM adj),
kept AS (SELECT node, min(neighbors) AS neighbors FROM adj GROUP BY node),
contrib AS (SELECT node AS src, CAST(p AS INTEGER) AS position, neighbors[p] AS dst, (1e0 / n) / len(neighbors) AS contribution
            FROM (SELECT *, unnest(generate_series(1, len(neighbors))) AS p FROM kept WHERE len(neighbors) > 0), n)"""
)

INIT_RANKS = _FIRST + "\nSELECT node, 1e0 / n AS rank FROM kept, n"
CONTRIBUTIONS = _FIRST + "\nSELECT src, position, dst, contribution FROM contrib"
INBOUND_RANK = _FIRST + "\nSELECT dst AS node, sum(contribution) AS inbound FROM contrib GROUP BY dst"

RANK_STEP = _lines_ranking(1) + "\nSELECT node, r AS rank, prev AS prev_rank FROM lagged WHERE k = 1"
RANK_DELTAS = _lines_ranking(1) + "\nSELECT node, abs(r - prev) AS delta, abs(r - prev) < 1e-8 AS converged FROM lagged WHERE k = 1"
RANK_FIXED_THREE = _lines_ranking(3) + "\nSELECT node, r AS rank FROM it WHERE k = 3"
CONVERGED_COUNT = _lines_ranking(3) + "\nSELECT CAST(k AS INTEGER) AS iteration, steady AS n_converged, total AS n_rows FROM c WHERE k > 0"
SORT_RANKS = (
    _lines_ranking(3)
    + "\nSELECT node, r AS rank, CAST(row_number() OVER (ORDER BY r DESC, node) AS BIGINT) AS position FROM it WHERE k = 3"
)
WRITE_RANK_STATE = (
    _lines_ranking(3)
    + "\nSELECT it.node, r AS rank, coalesce(kept.neighbors, []::VARCHAR[]) AS neighbors FROM it LEFT JOIN kept USING (node) WHERE k = 3"
)

RANK_CONVERGED = (
    _lines_ranking(200) + _CONVERGED + "\nSELECT node, r AS rank, CAST(stop.k AS INTEGER) AS iteration FROM it JOIN stop USING (k)"
)
RANK_PLATEAU = (
    _lines_ranking(200) + _PLATEAU + "\nSELECT node, r AS rank, CAST(stop.k AS INTEGER) AS iteration FROM it JOIN stop USING (k)"
)
CONVERGENCE_TRACE = (
    _lines_ranking(200)
    + _CONVERGED
    + "\nSELECT CAST(c.k AS INTEGER) AS iteration, steady AS n_converged, total AS n_rows, mass AS rank_sum FROM c, stop WHERE c.k > 0 AND c.k <= stop.k"
)
PLATEAU_TRACE = (
    _lines_ranking(200)
    + _PLATEAU
    + "\nSELECT CAST(c.k AS INTEGER) AS iteration, steady AS n_converged FROM c, stop WHERE c.k > 0 AND c.k <= stop.k"
)
TOP_RANKS = (
    _lines_ranking(200) + _CONVERGED + "\nSELECT node, r AS rank FROM it JOIN stop USING (k) ORDER BY r DESC, node LIMIT 10"
)
TOP_RANKS_EXTRA_TIE = (
    _lines_ranking(200)
    + _CONVERGED
    + """,
fin AS (SELECT node, r AS rank, row_number() OVER (ORDER BY r DESC, node) AS pos FROM it JOIN stop USING (k))
SELECT node, rank FROM fin WHERE pos <= 10 OR (pos = 11 AND rank = (SELECT rank FROM fin WHERE pos = 10))"""
)
RANK_LINK_LINES = _lines_ranking(200) + _CONVERGED + "\nSELECT node, r AS rank FROM it JOIN stop USING (k)"
RANK_LINK_LINES_COMPAT = RANK_PLATEAU

RANK_SHARE_BY_HOST = (
    _lines_ranking(200)
    + _CONVERGED
    + """,
fin AS (SELECT node, r AS rank FROM it JOIN stop USING (k)),
h AS (SELECT node, min(lower(host)) AS host FROM node_catalog WHERE host IS NOT NULL GROUP BY node)
SELECT h.host, CAST(count(*) AS BIGINT) AS nodes, sum(rank) AS rank_sum FROM fin LEFT JOIN h USING (node) GROUP BY h.host"""
)

RANK_CHANGES_SINCE_STATE = (
    _lines_ranking(200)
    + _CONVERGED
    + ","
    + _STATE
    + """,
fin AS (SELECT node, r AS rank FROM it JOIN stop USING (k))
SELECT coalesce(s.node, f.node) AS node, coalesce(s.rank, 0e0) AS saved_rank, coalesce(f.rank, 0e0) AS final_rank,
       coalesce(f.rank, 0e0) - coalesce(s.rank, 0e0) AS change
FROM saved s FULL OUTER JOIN fin f ON s.node = f.node"""
)

FROM_EDGES = (
    "WITH "
    + _CLEAN
    + """,
heads AS (SELECT node FROM node_catalog WHERE node IS NOT NULL UNION SELECT src FROM clean),
lists AS (SELECT src AS node, list_sort(list(dst)) AS neighbors FROM clean GROUP BY src)
SELECT node, coalesce(neighbors, []::VARCHAR[]) AS neighbors FROM heads LEFT JOIN lists USING (node)"""
)

EXPORT_ADJACENCY_TEXT = (
    "WITH "
    + _CLEAN
    + r""",
ok AS (SELECT * FROM clean WHERE NOT regexp_matches(src, '[ \t\r\n]') AND NOT regexp_matches(dst, '[ \t\r\n]')),
heads AS (SELECT node FROM (SELECT node FROM node_catalog WHERE node IS NOT NULL UNION SELECT src FROM ok)
          WHERE NOT regexp_matches(node, '[ \t\r\n]')),
lists AS (SELECT src AS node, list_sort(list(dst)) AS neighbors FROM ok GROUP BY src)
SELECT node, coalesce(neighbors, []::VARCHAR[]) AS neighbors,
       array_to_string(list_prepend(node, coalesce(neighbors, []::VARCHAR[])), ' ') AS line
FROM heads LEFT JOIN lists USING (node)"""
)

TOP_IN_DEGREE = (
    "WITH " + _CLEAN + "\nSELECT dst AS node, CAST(count(*) AS BIGINT) AS in_links FROM clean GROUP BY dst ORDER BY in_links DESC, node LIMIT 10"
)

EDGE_TABLE_SUMMARY = (
    "WITH "
    + _CLEAN
    + """,
heads AS (SELECT node FROM node_catalog WHERE node IS NOT NULL UNION SELECT src FROM clean),
d AS (SELECT heads.node, count(clean.src) AS d FROM heads LEFT JOIN clean ON clean.src = heads.node GROUP BY heads.node),
dropped AS (SELECT CAST(count(*) AS BIGINT) AS dropped_rows FROM trimmed WHERE src IS NULL OR dst IS NULL OR src = '' OR dst = '')
SELECT CAST(count(*) AS BIGINT) AS n_nodes, CAST(sum(d) AS BIGINT) AS total_edges, CAST(max(d) AS BIGINT) AS max_degree,
       CAST(min(d) AS BIGINT) AS min_degree, sum(d) / count(*) AS avg_degree, (SELECT dropped_rows FROM dropped) AS dropped_rows
FROM d"""
)

RANK_LINK_EDGES = _edges_ranking(200) + _CONVERGED + "\nSELECT node, r AS rank FROM it JOIN stop USING (k)"
RANK_LINK_EDGES_TOP_TEN = (
    _edges_ranking(200) + _CONVERGED + "\nSELECT node, r AS rank FROM it JOIN stop USING (k) ORDER BY r DESC, node LIMIT 10"
)
RANK_EDGES_AS_OF = (
    _edges_ranking(
        200,
        edge_filter="discovered_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'",
        catalog_filter="first_seen < TIMESTAMPTZ '2026-03-01 00:00:00+00'",
    )
    + _CONVERGED
    + "\nSELECT node, r AS rank FROM it JOIN stop USING (k)"
)

MERGE_LINK_EDGES = "SELECT DISTINCT ON (edge_id) edge_id, src, dst, discovered_at, loaded_at FROM link_edges"

DAILY_LINKS = (
    "WITH "
    + _CLEAN
    + "\nSELECT CAST(timezone('UTC', discovered_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS links FROM clean GROUP BY 1"
)

IN_LINK_COUNTS = "WITH " + _CLEAN + "\nSELECT dst AS node, CAST(count(*) AS BIGINT) AS in_links FROM clean GROUP BY dst"

READ_RANK_STATE = (
    "WITH " + _STATE.replace(",\nsaved AS", ",\nunused AS") + "\nSELECT line_id, node, rank, neighbors FROM sp"
)

AUDIT_RANK_STATE = (
    "WITH "
    + _STATE
    + """,
texts AS (SELECT node, count(DISTINCT value) AS n_texts FROM sp GROUP BY node)
SELECT line_id, node, 'bad_rank' AS problem FROM sp WHERE rank IS NULL
UNION ALL
SELECT line_id, node, 'conflict' FROM sp JOIN texts USING (node) WHERE rank IS NOT NULL AND n_texts > 1"""
)

TOP_TEN_FROM_STATE = "WITH " + _STATE + "\nSELECT node, rank FROM saved ORDER BY rank DESC, node LIMIT 10"

STEP_FROM_STATE = (
    "WITH "
    + _STATE
    + """,
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM link_lines),
e AS (SELECT node AS src, unnest(neighbors) AS dst, len(neighbors) AS deg, rank FROM saved),
v AS (SELECT node FROM saved UNION SELECT dst FROM e),
inb AS (SELECT dst AS node, sum(rank / deg) AS inbound FROM e GROUP BY dst)
SELECT v.node, coalesce(saved.rank, 0e0) AS saved_rank, (1e0 - 0.85e0) / n + 0.85e0 * coalesce(inbound, 0e0) AS new_rank
FROM v LEFT JOIN saved USING (node) LEFT JOIN inb USING (node), n"""
)

RESUME_RANK_STATE = (
    "WITH RECURSIVE "
    + _STATE
    + ","
    + _iterate(
        heads="SELECT node FROM saved",
        edges="SELECT node AS src, unnest(neighbors) AS dst, len(neighbors) AS deg FROM saved",
        n="SELECT CAST(count(*) AS DOUBLE) AS n FROM link_lines",
        start="SELECT 0, node, rank FROM saved",
        bound=200,
    )
    + _CONVERGED
    + "\nSELECT node, r AS rank, CAST(stop.k AS INTEGER) AS iterations FROM it JOIN stop USING (k)"
)

WRITE_REPORTS = (
    _lines_ranking(200)
    + _CONVERGED
    + """,
fin AS (SELECT node, r AS rank, row_number() OVER (ORDER BY r DESC, node) AS pos FROM it JOIN stop USING (k)),
d AS (SELECT sum(len(neighbors)) AS total, max(len(neighbors)) AS mx, min(len(neighbors)) AS mn,
             sum(len(neighbors)) / count(*) AS avg FROM adj)
SELECT 'n' AS report, 1 AS line_no, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS number FROM adj
UNION ALL SELECT 'degrees', 1, 'total', CAST(total AS DOUBLE) FROM d
UNION ALL SELECT 'degrees', 2, 'max', CAST(mx AS DOUBLE) FROM d
UNION ALL SELECT 'degrees', 3, 'min', CAST(mn AS DOUBLE) FROM d
UNION ALL SELECT 'degrees', 4, 'average', avg FROM d
UNION ALL SELECT 'top', CAST(pos AS INTEGER), node, rank FROM fin WHERE pos <= 10"""
)

HOST_LINK_FLOW = (
    "WITH "
    + _CLEAN
    + """,
h AS (SELECT node, min(lower(host)) AS host FROM node_catalog WHERE host IS NOT NULL GROUP BY node)
SELECT hs.host AS src_host, hd.host AS dst_host, CAST(count(*) AS BIGINT) AS links
FROM clean LEFT JOIN h hs ON hs.node = clean.src LEFT JOIN h hd ON hd.node = clean.dst
GROUP BY 1, 2"""
)

_HOSTS = "h AS (SELECT node, min(lower(host)) AS host FROM node_catalog WHERE host IS NOT NULL GROUP BY node)"

RANK_HOSTS = (
    "WITH RECURSIVE "
    + _CLEAN
    + ","
    + _HOSTS
    + ","
    + _iterate(
        heads="SELECT host AS node FROM h",
        edges="""SELECT hs.host AS src, hd.host AS dst, count(*) OVER (PARTITION BY hs.host) AS deg
   FROM clean JOIN h hs ON hs.node = clean.src JOIN h hd ON hd.node = clean.dst""",
        n="SELECT CAST(count(DISTINCT host) AS DOUBLE) AS n FROM h",
        start="SELECT DISTINCT 0, host, 1e0 / n FROM h, n",
        bound=200,
    )
    + _CONVERGED
    + "\nSELECT node AS host, r AS rank FROM it JOIN stop USING (k)"
)

EXPLAIN_RANKS = (
    _lines_ranking(200)
    + _CONVERGED
    + ","
    + _HOSTS
    + """,
fin AS (SELECT node, r AS rank, prev FROM lagged JOIN stop USING (k)),
passed AS (SELECT e.dst AS node, e.src, sum(0.85e0 * fin.prev / e.deg) AS share FROM e JOIN fin ON fin.node = e.src GROUP BY ALL),
judged AS (SELECT p.*, p.src = p.node OR coalesce(hs.host = hd.host, false) AS near
           FROM passed p LEFT JOIN h hs ON hs.node = p.src LEFT JOIN h hd ON hd.node = p.node)
SELECT fin.node, fin.rank, coalesce(sum(share) FILTER (WHERE near), 0e0) AS same_host,
       coalesce(sum(share) FILTER (WHERE NOT near), 0e0) AS elsewhere, CAST(count(src) AS BIGINT) AS linking_ids,
       coalesce(max(share), 0e0) AS largest
FROM fin LEFT JOIN judged USING (node) GROUP BY fin.node, fin.rank"""
)

REPAIR_LINK_LINES = r"""
WITH t AS (SELECT line_id, file_name, line_no, trim(regexp_replace(value, '[ \t\r]+', ' ', 'g'), ' ') AS value FROM link_lines)
SELECT * FROM t WHERE value <> '' AND NOT starts_with(value, '#')"""

REFRESH_NODE_CATALOG = (
    "WITH "
    + _CLEAN
    + """,
both_ AS (SELECT node, lower(host) AS host, first_seen FROM node_catalog WHERE node IS NOT NULL
          UNION ALL SELECT src, NULL, discovered_at FROM clean)
SELECT node, min(host) AS host, min(first_seen) AS first_seen FROM both_ GROUP BY node"""
)

BACKLINK_INDEX = (
    "WITH "
    + _CLEAN
    + """
SELECT dst AS node, src AS linked_from, CAST(count(*) AS BIGINT) AS links, min(discovered_at) AS first_found,
       max(discovered_at) AS last_found FROM clean GROUP BY dst, src"""
)

EXPORT_NUMBERED_GRAPH = (
    "WITH "
    + _CLEAN
    + """,
ids AS (SELECT node FROM node_catalog WHERE node IS NOT NULL UNION SELECT src FROM clean UNION SELECT dst FROM clean),
no AS (SELECT node, row_number() OVER (ORDER BY node) - 1 AS no FROM ids)
SELECT s.no AS src_no, d.no AS dst_no, CAST(count(*) AS BIGINT) AS links
FROM clean JOIN no s ON s.node = clean.src JOIN no d ON d.node = clean.dst GROUP BY 1, 2"""
)
