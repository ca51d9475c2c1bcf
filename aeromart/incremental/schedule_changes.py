"""Classification of flight updates by their effect on the schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions.clock import month_start
from aeromart.incremental.current import VERSION, usable_updates
from aeromart.operators.joins import with_keys_in
from aeromart.operators.ordered import nearest, sort_within_groups
from aeromart.plans.cleaning import ROUTE_KEYS


def count_changes_by_month(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Count updates and distinct affected flights by month and ``change_type``.

    Each update is compared with the previous version and assigned the first matching type:
    ``cancelled``, ``added``, ``rerouted``, ``retimed``, ``repriced`` (fare or class) or
    ``no_effect``, which includes deleting a flight that does not exist.
    """
    updates = usable_updates(updates, "flight_id")
    initial_versions = with_keys_in(flights, updates, ["flight_id"])
    updates = updates.dropDuplicates(["update_id"])
    versions = updates.unionByName(initial_versions, allowMissingColumns=True)

    is_active = ~F.col("is_deleted").eqNullSafe(True)
    state = F.struct(is_active.alias("live"), *schemas.FLIGHT.names)
    transitions = (
        sort_within_groups(versions, ["flight_id"], VERSION)
        .with_running(before=nearest(state))
        .rows
    )

    def has_changed(*columns: str) -> Column:
        return F.struct(*columns) != F.struct(
            *[F.col("before")[name].alias(name) for name in columns]
        )

    was_active = F.col("before.live").eqNullSafe(True)
    change_type = (
        F.when(~is_active, F.when(was_active, "cancelled").otherwise("no_effect"))
        .when(~was_active, "added")
        .when(has_changed(*ROUTE_KEYS), "rerouted")
        .when(has_changed("departing_timestamp", "duration_hours"), "retimed")
        .when(has_changed("price_baht", "flight_class"), "repriced")
        .otherwise("no_effect")
    )
    month = month_start(F.col("updated_at")).alias("update_month")
    return (
        transitions.dropna(subset="update_id")
        .groupBy(month, change_type.alias("change_type"))
        .agg(
            F.count("*").alias("updates"),
            F.count_distinct("flight_id").alias("flights"),
        )
    )
