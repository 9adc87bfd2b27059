"""Joins between fact tables and their dimensions.

Different fact tables are unioned rather than joined to avoid double counting. Dimensions have
no broadcast hint: geography grows with the number of facilities, and without a hint Spark checks
a table's size before broadcasting it. Unused columns are pruned from the scans.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from vitalstar.functions.numbers import prorate, total
from vitalstar.operators.merge import union_all
from vitalstar.sources.tables import read_table

MONTH_KEYS = ["geo_key", "date_key"]


def newborn_deaths() -> Column:
    """Return the sum of a neonatal fact's deaths across both age bands."""
    return col("deces_0_6_jours").cast("bigint") + col("deces_7_28_jours")


def age_band_measures() -> dict[str, Column]:
    """Return a neonatal fact's total deaths and its mortality rate prorated by age band."""
    rate = col("taux_mortalite_neonatale")
    deaths = newborn_deaths()
    return {
        "total_deces": deaths,
        "taux_mortalite_precoce": prorate(
            rate, col("deces_0_6_jours"), deaths, "decimal(10,2)"
        ),
        "taux_mortalite_tardive": prorate(
            rate, col("deces_7_28_jours"), deaths, "decimal(10,2)"
        ),
    }


def deaths_by_type() -> list[Column]:
    """Return the maternal and neonatal death aggregates for :meth:`StarSchema.deaths`."""
    return [
        total("nombre_deces").alias("deces_maternels"),
        total(newborn_deaths()).alias("deces_neonatals"),
    ]


def combined_deaths() -> Column:
    """Return the sum of the two columns produced by :func:`deaths_by_type`."""
    return col("deces_maternels") + col("deces_neonatals")


@dataclass(frozen=True)
class StarSchema:
    """Reader for the star schema in a data folder or warehouse."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a single table as stored."""
        return read_table(self.spark, self.folder, name)

    def by_facility_month(self, name: str) -> GroupedData:
        """Group a fact table by facility and month, the common grain for joining fact tables."""
        return self.table(name).groupBy(*MONTH_KEYS)

    def locate(self, facts: DataFrame) -> DataFrame:
        """Join facts to the time and geography dimensions, dropping rows unmatched in either."""
        facts_with_time = facts.join(self.table("time_dimension"), "date_key")
        return facts_with_time.join(self.table("geo_dimension"), "geo_key")

    def facts(self, *names: str) -> DataFrame:
        """Union fact tables and join time and geography. Measures absent from a table are null."""
        return self.locate(union_all([self.table(name) for name in names]))

    def deaths(self) -> DataFrame:
        """Return maternal and neonatal facts joined to the time and geography dimensions."""
        return self.facts("maternal_facts", "neonatal_facts")

    def deaths_by_cause(self) -> DataFrame:
        """Return maternal facts joined to the time, geography and cause dimensions."""
        return self.facts("maternal_facts").join(
            self.table("death_causes"), "cause_key"
        )
