"""Deduplicate identical server event histories into patterns.

A fleet-wide attack gives many servers the same history. Comparing distinct histories instead of
servers avoids redundant pairwise comparisons.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    sort_array,
)

from rackpulse.sources.workspace import materialize


@dataclass(frozen=True)
class Patterns:
    """Event `times` per server (`servers`) and the unique lists (`distinct`), each a `node` weighted by server count."""

    servers: DataFrame
    distinct: DataFrame

    def spread(self, node_results: DataFrame) -> DataFrame:
        """Join per-pattern results back to the servers that share each pattern."""
        return self.servers.join(
            self.distinct.select("node", "times").join(node_results, "node"), "times"
        )


def group_by_pattern(events: DataFrame, event_time: Column) -> Patterns:
    """Collect each server's distinct event times, bounded by the clock range, and give each unique list a node ID."""
    servers = materialize(
        events.groupBy("server_id").agg(
            sort_array(collect_set(event_time)).alias("times")
        )
    )
    distinct = servers.groupBy("times").agg(
        count("*").alias("weight"), F.min("server_id").alias("first_server")
    )
    # Patterns with similar start times get nearby IDs. The IDs are non-deterministic,
    # so materialize them before any downstream use.
    nodes = distinct.orderBy(col("times")[0]).withColumn(
        "node", monotonically_increasing_id()
    )
    return Patterns(servers, materialize(nodes))
