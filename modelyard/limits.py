"""Size thresholds for choosing between a compact plan and a fully distributed one.

Thresholds never cause rows to be dropped. Each can be overridden in the Spark configuration.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark configuration setting with a default value."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a table or set of model parameters to broadcast.
BROADCAST_BYTES = Limit("spark.modelyard.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of rows per series or key to process in a single task.
GROUP_ROWS = Limit("spark.modelyard.groupRows", 200_000)

# Maximum size of the broadcast list of hot keys (keys with more than GROUP_ROWS rows).
HOT_KEY_BYTES = Limit("spark.modelyard.hotKeyBytes", 64 * 1024 * 1024)

# Vectors per tile in the matrix multiplications for neighbour and recommendation search.
TILE_ROWS = Limit("spark.modelyard.tileRows", 4096)
