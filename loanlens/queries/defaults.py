"""Default reporting dates and scratch warehouse setup for the predefined queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from loanlens.functions.dates import month_start
from loanlens.plans.lineage import new_staging_path
from loanlens.sources.warehouse import Warehouse

AS_OF = datetime(2025, 9, 30, 12)
THIS_MONTH = month_start(AS_OF)
TRAILING_YEAR_START = month_start(AS_OF, -11)
LAST_YEAR = AS_OF.year - 1


def create_scratch_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse at a shared staging path, backed by the extract in ``folder``."""
    return Warehouse.over_extract(spark, new_staging_path(spark, "warehouse"), folder)
