"""Query for the standard report pack."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import report_pack
from loanlens.plans.lineage import new_shared_path
from loanlens.queries import behaviour, exposure, income
from loanlens.queries.defaults import AS_OF


def analysis_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 22 standard reports and return their manifest."""
    return report_pack.analysis_report_pack(
        spark, folder, new_shared_path(spark, "reports"), AS_OF
    )


_STATEMENTS = {**vars(behaviour), **vars(exposure), **vars(income)}

ANALYSIS_REPORT_PACK_SQL = "\nUNION ALL".join(f"""
SELECT '{name}' AS report, count(*) AS n_rows, sum(cells[-1]) AS control_total FROM (
    SELECT [UNPACK(TRY_CAST(COLUMNS(*) AS DOUBLE))] AS cells
    FROM ({_STATEMENTS[f"{name.upper()}_SQL"]})
)""" for name in report_pack.standard_reports(AS_OF))
