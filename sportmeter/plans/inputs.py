"""Shared derived inputs of the jobs: clean dimensions, message logs and current documents.

Each is a lazy DataFrame over the tables of one data folder; Spark plans the whole job at once,
so an input used twice in one job is read through one shared shuffle where the plans coincide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sportmeter.operators.documents import (
    current_access_documents,
    current_activity_documents,
    current_activity_summaries,
)
from sportmeter.operators.geography import municipalities, provinces, update_participation
from sportmeter.operators.survey import regional_baseline
from sportmeter.sources.messages import valid_access_messages, valid_activity_messages
from sportmeter.sources.tables import Tables


class Inputs:
    """Derived inputs over the tables of `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)

    def municipalities(self) -> DataFrame:
        return municipalities(self.tables.municipality_records, self.tables.city_coords)

    def provinces(self) -> DataFrame:
        return provinces(self.tables.province_records)

    def municipalities_with_participation(self) -> DataFrame:
        return update_participation(self.municipalities(), self.tables.participation_updates)

    def baseline(self) -> DataFrame:
        return regional_baseline(self.tables.survey_records)

    def activity_log(self) -> DataFrame:
        return valid_activity_messages(self.tables.activity_messages)

    def access_log(self) -> DataFrame:
        return valid_access_messages(self.tables.access_messages)

    def activity_documents(self) -> DataFrame:
        return current_activity_documents(self.activity_log())

    def activity_summaries(self) -> DataFrame:
        return current_activity_summaries(self.activity_log())

    def access_documents(self) -> DataFrame:
        return current_access_documents(self.access_log())
