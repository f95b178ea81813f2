"""Graph jobs over the scheduled route network."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from aerotrace.operators import journeys, network
from aerotrace.sources import tables


def _graph(spark, tables_dir):
    edges = network.route_edges(tables.flight_schedule(spark, tables_dir))
    nodes = network.network_nodes(tables.airports(spark, tables_dir), edges)
    return nodes, edges


def airport_route_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct destinations and origins, departures and arrivals of every airport."""
    nodes, edges = _graph(spark, tables_dir)
    return network.degrees(nodes, edges)


_EDGES = """
edges AS (SELECT origin_id AS src, destination_id AS dst, count(*) AS weight FROM flight_schedule
          WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL AND origin_id <> destination_id GROUP BY 1, 2),
nodes AS (SELECT airport_id FROM airports UNION SELECT src FROM edges UNION SELECT dst FROM edges)"""

AIRPORT_ROUTE_DEGREE_SQL = f"""
WITH {_EDGES}
SELECT n.airport_id,
       coalesce((SELECT count(*) FROM edges WHERE src = n.airport_id), 0) AS out_degree,
       coalesce((SELECT count(*) FROM edges WHERE dst = n.airport_id), 0) AS in_degree,
       coalesce((SELECT sum(weight) FROM edges WHERE src = n.airport_id), 0) AS departures,
       coalesce((SELECT sum(weight) FROM edges WHERE dst = n.airport_id), 0) AS arrivals
FROM nodes n"""


def airport_reachability_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest scheduled legs from the busiest origin to every reachable airport."""
    schedule = tables.flight_schedule(spark, tables_dir)
    edges = network.route_edges(schedule)
    return network.hop_distances(network.busiest_origin(schedule), edges)


AIRPORT_REACHABILITY_HOPS_SQL = f"""
WITH RECURSIVE {_EDGES.strip()},
hub AS (SELECT origin_id AS airport_id FROM flight_schedule WHERE origin_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, origin_id LIMIT 1),
walk(airport_id, hops) AS (
  SELECT airport_id, 0 FROM hub
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.airport_id WHERE w.hops < 50
)
SELECT airport_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1"""


def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports grouped into components connected by routes in either direction."""
    nodes, edges = _graph(spark, tables_dir)
    return network.connected_components(nodes, edges)


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every airport in the flight-weighted route network."""
    nodes, edges = _graph(spark, tables_dir)
    return network.pagerank(nodes, edges)


ROUTE_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES.strip()},
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(node, root) AS (
  SELECT airport_id, airport_id FROM nodes
  UNION
  SELECT u.b, r.root FROM reach r JOIN und u ON u.a = r.node
),
comp AS (SELECT node AS airport_id, min(root) AS component_id FROM reach GROUP BY 1)
SELECT airport_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""


JOURNEY_START = datetime.datetime(2025, 3, 15)


def earliest_arrivals(spark: SparkSession, tables_dir: str, start: datetime.datetime = JOURNEY_START) -> DataFrame:
    """How soon each airport can be reached from every other by scheduled flights from ``start`` on."""
    return journeys.earliest_arrivals(tables.flight_schedule(spark, tables_dir), tables.airports(spark, tables_dir), start)
