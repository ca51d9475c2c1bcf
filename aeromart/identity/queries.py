"""Identity resolution queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.identity import fuzzy, linking
from aeromart.plans.mart import Mart


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email address or phone number."""
    return linking.group_by_shared_contact(Mart(spark, data_dir).customers())


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accounts of the same person despite typos, accents and changed contact details."""
    mart = Mart(spark, data_dir)
    return fuzzy.resolve_identities(mart.customers(), mart.raw("customer_updates"))
