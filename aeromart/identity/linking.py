"""Record linkage for accounts with shared keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import ascii_digits, ascii_lower, sentinel_to_null
from aeromart.operators.components import connected_components
from aeromart.storage.scratch import materialize


def normalize_email() -> Column:
    """Trim and lowercase the ``email`` column, returning null if the result is empty."""
    return sentinel_to_null(ascii_lower(F.trim("email")))


def normalize_phone() -> Column:
    """Extract the digits of ``phone``; null if there are none or it is an all-zero placeholder."""
    return F.when(F.col("phone").rlike("[1-9]"), ascii_digits(F.col("phone")))


def filter_shared_keys(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep rows whose key is shared by multiple accounts, adding the lowest ID as ``anchor``.

    Linking each account to an anchor gives the same connected components as linking all pairs, but
    with one edge per account. This scales to hot keys, such as an agency's phone number.
    """
    id_ranges = df.groupBy(*key_columns).agg(
        F.min("customer_id").alias("anchor"), F.max("customer_id").alias("_greatest")
    )
    shared_keys = id_ranges.where(F.col("anchor") != F.col("_greatest")).drop(
        "_greatest"
    )
    return df.join(materialize(shared_keys, "shared_keys"), key_columns)


def group_linked_accounts(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Label each account with the lowest ID and the size of its connected component.

    ``links`` is an edge list with ``customer_id`` and ``anchor`` columns.
    """
    edges = links.where(F.col("customer_id") != F.col("anchor")).select(
        "customer_id", "anchor"
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(components, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def group_by_shared_contact(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or phone numbers."""
    contacts = F.posexplode(F.array(normalize_email(), normalize_phone())).alias(
        "kind", "contact"
    )
    contact_keys = customers.select("customer_id", contacts).dropna()
    return group_linked_accounts(
        customers, filter_shared_keys(contact_keys, ["kind", "contact"])
    )
