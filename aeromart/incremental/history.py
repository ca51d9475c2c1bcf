"""Customer history (SCD Type 2) and point-in-time lookups, derived from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.incremental.current import usable_updates
from aeromart.operators.asof import asof_join
from aeromart.operators.ordered import nearest, sort_within_groups, total
from aeromart.operators.ranking import latest_per_key
from aeromart.schemas import CUSTOMER_ATTRIBUTES


def build_customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per customer version, valid over ``[valid_from, valid_to)``.

    ``valid_from`` is null for an initial version taken from ``customers``, and ``valid_to`` is
    null for the current version. Among updates with the same timestamp, the highest ``update_id``
    is used. No-op updates do not create a version.
    """
    updates = usable_updates(updates, "customer_id")
    effective_updates = latest_per_key(
        updates, ["customer_id", "updated_at"], ["update_id"]
    )
    states = customers.unionByName(
        effective_updates.drop("update_id").withColumnRenamed(
            "updated_at", "valid_from"
        ),
        allowMissingColumns=True,
    )
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    versions = (
        sort_within_groups(states, ["customer_id"], ["valid_from"])
        .with_running(previous=nearest(attributes))
        .where(~F.col("previous").eqNullSafe(attributes))
        .with_running(
            earlier=total(F.lit(1)), valid_to=nearest(F.col("valid_from"), ahead=True)
        )
    )
    version_no = (F.col("earlier") + 1).alias("version_no")
    validity_columns = ["valid_from", "valid_to"]
    return versions.rows.select(
        "customer_id", version_no, *CUSTOMER_ATTRIBUTES, *validity_columns
    )


def with_country_at_booking(
    bookings: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Look up each booking's customer ``country_code`` and its ``update_id`` as of booking time.

    Rows from ``customers`` are treated as initial versions with a null timestamp. They apply
    until the first update, and also to bookings with a null timestamp.
    """
    changes = usable_updates(updates, "customer_id").select(
        "customer_id",
        F.col("updated_at").alias("booking_timestamp"),
        "update_id",
        "country_code",
    )
    versions = changes.unionByName(
        customers.select("customer_id", "country_code"), allowMissingColumns=True
    )
    booking_keys = bookings.select("booking_id", "customer_id", "booking_timestamp")
    matched = asof_join(
        booking_keys,
        versions,
        keys=["customer_id"],
        time="booking_timestamp",
        prefer=F.col("update_id"),
    )
    return matched.select(
        *booking_keys.columns, "match.update_id", "match.country_code"
    )
