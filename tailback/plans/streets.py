"""Reports on the street network and on street names."""

from pyspark.sql import DataFrame, SparkSession

from tailback.analytics import network, street_names
from tailback.plans.shared_sql import IN_COMMUNE, ON_STREET, UTC_DAY, WINDOW_START
from tailback.schemas import ALERTS, JAMS
from tailback.sources.tables import read_archive

_NAMES_CTE = f"""
names AS (
    SELECT country, commune, streetname, count(*) AS uses FROM (FROM jam_archive UNION ALL BY NAME FROM alert_archive)
    WHERE {IN_COMMUNE} AND streetname <> '' GROUP BY ALL)"""


def jam_spillback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find junctions where congestion spills back into the upstream street.

    Returns one row per street and downstream street. ``followers`` counts the slow jams that started up to
    10 minutes after one on the downstream street, and ``mean_lag_ms`` is their average lag.
    """
    return network.spillback(read_archive(spark, data_dir, JAMS))


JAM_SPILLBACK_SQL = f"""
WITH onsets AS (
    SELECT idjam, country, commune, streetname, streetend, epoch_us(min(timestamp)) AS onset FROM jam_archive
    WHERE {ON_STREET} AND idjam IS NOT NULL AND timestamp IS NOT NULL AND speedkmh < 20 GROUP BY 1, 2, 3, 4, 5),
lags AS (
    SELECT j.*, min(j.onset - leader.onset) / 1000 AS ms
    FROM onsets j LEFT JOIN onsets leader
        ON leader.country = j.country AND leader.commune = j.commune AND leader.streetname = j.streetend
        AND j.onset - leader.onset BETWEEN 1 AND 600000000
    WHERE j.streetend <> j.streetname GROUP BY ALL)
SELECT country, commune, streetname, streetend, count(*) AS jams, count(ms) AS followers,
    count(ms) / count(*) AS follow_share, avg(ms) AS mean_lag_ms
FROM lags GROUP BY 1, 2, 3, 4"""


def gridlock_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gridlock as connected components of streets linked by slow jams within a 5-minute window.

    Returns one row per commune, window and street, with the size and distinct jam count of its component.
    Each component is named after its first street in code-point order.
    """
    return network.gridlock_clusters(read_archive(spark, data_dir, JAMS))


GRIDLOCK_CLUSTERS_SQL = f"""
WITH RECURSIVE slow AS (
    SELECT *, {{'country': country, 'commune': commune, 'window_start': {WINDOW_START}}} AS graph
    FROM jam_archive WHERE {ON_STREET} AND timestamp IS NOT NULL AND speedkmh < 20),
links AS (SELECT graph, streetname AS a, streetend AS b FROM slow UNION SELECT graph, streetend, streetname FROM slow),
reach AS (
    SELECT graph, a, a AS b FROM links WHERE a IS NOT NULL
    UNION SELECT r.graph, r.a, l.b FROM reach r JOIN links l ON l.graph = r.graph AND l.a = r.b WHERE l.b IS NOT NULL),
streets AS (SELECT graph, a AS streetname, min(b) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY ALL),
clusters AS (
    SELECT graph, cluster_name, count(DISTINCT idjam) AS cluster_jams
    FROM slow JOIN streets USING (graph, streetname) GROUP BY ALL)
SELECT unnest(graph), streetname, cluster_name, cluster_size, cluster_jams
FROM streets JOIN clusters USING (graph, cluster_name)"""


def street_bottleneck_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank streets by how much congestion leads to them, to show where mitigation would help most.

    Runs 20 iterations of PageRank over the edges from each jam's street to its end street, weighted by
    the number of distinct slow jams. Scores sum to 1.
    """
    return network.bottleneck_rank(read_archive(spark, data_dir, JAMS))


STREET_BOTTLENECK_RANK_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT [country, commune, streetname] AS a, [country, commune, streetend] AS b, count(DISTINCT idjam) AS weight
    FROM jam_archive WHERE {IN_COMMUNE} AND idjam IS NOT NULL AND streetname <> streetend AND speedkmh < 20
    GROUP BY ALL),
nodes AS (
    SELECT node, sum(inward)::BIGINT AS jams_in, sum(outward) AS jams_out, count(*) OVER () AS n
    FROM (SELECT a AS node, 0 AS inward, weight AS outward FROM edges UNION ALL SELECT b, weight, 0 FROM edges)
    GROUP BY node),
moves AS (
    SELECT a, b, weight / jams_out AS share, 0 AS stuck FROM edges JOIN nodes ON node = a
    UNION ALL SELECT node, node, 0, (jams_out = 0)::INT FROM nodes),
scores(step, node, score) AS (
    SELECT 0, node, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, b, (0.15 + 0.85 * sum(sum(score * stuck)) OVER ()) / count(*) OVER () + 0.85 * sum(score * share)
    FROM scores JOIN moves ON a = node WHERE step < 20 GROUP BY step, b)
SELECT node[1] AS country, node[2] AS commune, node[3] AS streetname, jams_in, score
FROM scores JOIN nodes USING (node) WHERE step = 20"""


def closure_upstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streets upstream of each day's road closures, to show where to warn or divert traffic.

    Returns one row per commune, UTC day and street that has a path to a closed street along edges derived
    from jams, with the nearest closure and its distance in ``hops``.
    """
    return network.closure_reach(
        read_archive(spark, data_dir, ALERTS), read_archive(spark, data_dir, JAMS)
    )


CLOSURE_UPSTREAM_REACH_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT country, commune, streetname, streetend FROM jam_archive WHERE {ON_STREET}),
reach(country, commune, utc_day, streetname, hops, closed_street) USING KEY (country, commune, utc_day, streetname) AS (
    SELECT DISTINCT country, commune, {UTC_DAY}, streetname, 0, streetname FROM alert_archive
    WHERE {ON_STREET} AND timestamp IS NOT NULL AND upper(typealert) = 'ROAD_CLOSED'
    UNION ALL
    SELECT r.country, r.commune, r.utc_day, l.streetname, r.hops + 1, min(r.closed_street)
    FROM reach r JOIN links l ON l.country = r.country AND l.commune = r.commune AND l.streetend = r.streetname
    ANTI JOIN recurring.reach known ON known.country = r.country AND known.commune = r.commune
        AND known.utc_day = r.utc_day AND known.streetname = l.streetname
    GROUP BY 1, 2, 3, 4, 5)
FROM reach"""


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detour time for the main traffic flow through each closed street.

    Returns one row per commune, UTC day and closed street, with the open streets by which most jams enter and
    exit it, and the shortest travel time in seconds between them over open streets (null if no path exists).
    """
    return network.closure_detours(
        read_archive(spark, data_dir, ALERTS), read_archive(spark, data_dir, JAMS)
    )


CLOSURE_DETOURS_SQL = f"""
WITH RECURSIVE closed AS (
    SELECT DISTINCT {{'country': country, 'commune': commune, 'utc_day': {UTC_DAY}}} AS graph, streetname AS street
    FROM alert_archive WHERE {ON_STREET} AND timestamp IS NOT NULL AND upper(typealert) = 'ROAD_CLOSED'),
links AS (
    SELECT graph, streetname AS a, streetend AS b, a NOT IN shut AS a_open, b NOT IN shut AS b_open,
        count(*) AS uses, avg(3.6 * length / speedkmh) AS seconds
    FROM (SELECT DISTINCT * FROM jam_archive) JOIN (SELECT graph, list(street) AS shut FROM closed GROUP BY graph)
        ON country = graph.country AND commune = graph.commune
    WHERE a <> b AND isfinite(speedkmh) AND speedkmh > 0 AND isfinite(length) AND length > 0 GROUP BY ALL),
entries AS (
    SELECT *, (SELECT a FROM links l WHERE l.graph = c.graph AND b = street AND a_open ORDER BY uses DESC, a LIMIT 1)
        AS from_street
    FROM closed c),
ends AS (
    SELECT *, (
        SELECT b FROM links l WHERE l.graph = e.graph AND a = street AND b_open AND b IS DISTINCT FROM from_street
        ORDER BY uses DESC, b LIMIT 1) AS to_street
    FROM entries e),
paths(graph, from_street, to_street, detour_s) USING KEY (graph, from_street, to_street) AS (
    SELECT DISTINCT graph, from_street, from_street, 0::DOUBLE FROM ends WHERE from_street IS NOT NULL
    UNION ALL
    SELECT p.graph, p.from_street, l.b, min(p.detour_s + seconds)
    FROM paths p JOIN links l ON l.graph = p.graph AND l.a = p.to_street AND b_open
    LEFT JOIN recurring.paths known
        ON known.graph = p.graph AND known.from_street = p.from_street AND known.to_street = l.b
    WHERE known.detour_s IS NULL OR p.detour_s + seconds < known.detour_s GROUP BY 1, 2, 3)
SELECT unnest(graph), street AS closed_street, from_street, to_street, detour_s
FROM ends LEFT JOIN paths USING (graph, from_street, to_street)"""


def street_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map street names that differ only in case, accents or whitespace to a canonical spelling.

    Returns one row per commune and spelling across both archives. ``canonical`` is the most frequent
    spelling among those with the same normalized form (``folded``).
    """
    return street_names.spelling_variants(_load_street_name_counts(spark, data_dir))


STREET_NAME_VARIANTS_SQL = rf"""
WITH {_NAMES_CTE},
folds AS (SELECT *, trim(regexp_replace(lower(strip_accents(streetname)), '[\s\pZ]+', ' ', 'g')) AS folded FROM names)
SELECT country, commune, streetname, folded, uses, count(*) OVER variants AS spellings,
    first(streetname) OVER (variants ORDER BY uses DESC, streetname) AS canonical
FROM folds WHERE folded <> '' WINDOW variants AS (PARTITION BY country, commune, folded)"""


def street_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve typos in street names, which would otherwise split a street's metrics.

    Returns one row per commune and spelling. Spellings connected by a chain of single-character edits,
    ignoring case, resolve to the most frequent one among them.
    """
    return street_names.resolve_misspellings(_load_street_name_counts(spark, data_dir))


def _load_street_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_names.count_street_names(
        read_archive(spark, data_dir, JAMS), read_archive(spark, data_dir, ALERTS)
    )
