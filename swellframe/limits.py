"""Size thresholds at which operators switch execution strategy. None of them affects results.

Each can be set per session as ``spark.swellframe.<name>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    name: str
    default: int

    @property
    def setting(self) -> str:
        return f"spark.swellframe.{self.name}"

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum measured size of a join side to broadcast; larger sides are shuffled.
BROADCAST_BYTES = Limit("broadcastBytes", 64 * 2**20)

# Target number of groups aggregated per task when there are known to be many small groups.
GROUPS_PER_TASK = Limit("groupsPerTask", 500_000)

# Maximum number of axis values inlined in the plan as a literal; longer axes remain paged tables.
LISTED_AXIS_VALUES = Limit("listedAxisValues", 50_000)

# Maximum number of edges in a graph processed by a single task; larger graphs are first contracted by joins.
LINKS_PER_TASK = Limit("linksPerTask", 2_000_000)

# A series with more write calls than this is split into blocks of about this size and replayed in parallel.
CALLS_PER_BLOCK = Limit("callsPerBlock", 100_000)

# Maximum average overlap at which selections are joined directly to rows; above it, they use block aggregates.
BOX_OVERLAP = Limit("boxOverlap", 200)

# Maximum number of point features in a grid cell to compare exhaustively with a position; denser cells are split.
POINTS_PER_SQUARE = Limit("pointsPerSquare", 64)

# Target number of consecutive forecast cycles evaluated per task.
CYCLES_PER_PIECE = Limit("cyclesPerPiece", 1_000)

# Maximum initial number of sites per tile when triangulating scattered sites.
SITES_PER_TILE = Limit("sitesPerTile", 20_000)

# Maximum number of lookup keys pushed down to the scan, which then skips pages without matching keys.
PUSHED_KEYS = Limit("pushedKeys", 200)

# Number of blocks per slice when a posting list of the text index is matched against the searches for its term.
POSTINGS_PER_SLICE = Limit("postingsPerSlice", 1_000)

# Target number of distinct searches matched against a slice of the text index at a time.
SEARCHES_PER_TASK = Limit("searchesPerTask", 50_000)
