"""Write job results. Each dataset is a folder of part files inside the job's output folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from storeflow.toolkit import folders
from storeflow.toolkit.scratch import new_folder

log = logging.getLogger(__name__)

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Outputs:
    """A job's output folder. Defaults to a new folder under the shared folder.

    Writing a dataset overwrites its previous version, including partial output from an interrupted run.
    The write methods read the dataset back and return it, so downstream steps don't recompute it.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location) if location else new_folder(spark, "output")

    def path(self, name: str) -> str:
        return folders.join(self.location, name)

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        log.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV with a header. Sort order is preserved across part files when they are read in name order."""
        df.write.mode("overwrite").options(**_CSV_DIALECT).csv(self.path(name))
        log.info("Wrote %s", self.path(name))
        has_strings = any(dtype == "string" for _, dtype in df.dtypes)
        reader = self.spark.read.schema(df.schema).options(
            **_CSV_DIALECT, multiLine=has_strings
        )
        return reader.csv(self.path(name))

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write rejected rows to quarantine so they can be fixed and resubmitted."""
        return self.parquet(f"quarantine/{name}", df)
