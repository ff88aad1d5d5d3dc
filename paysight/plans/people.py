"""People behind accounts: who holds or requests several."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.graph import component_sizes, connected_components
from paysight.operators.linkage import matching_records
from paysight.sources.intake import conform_user_intake
from paysight.sources.tables import read_table

# Forms are numbered behind all users, so that a group is named after a user if it has one.
FIRST_FORM = 1 << 61


def likely_same_person(users: DataFrame, intake: DataFrame) -> DataFrame:
    """Groups of users and valid sign-up forms that probably belong to one person each.

    One row per record with a match, named by its type and id, with the first
    record of its group (users before forms) and the group's size.
    """
    fields = ["username", "email", "phone_number", "date_of_birth"]
    forms = conform_user_intake(intake).filter("user_id is null and size(invalid_columns) = 0")
    people = users.select(F.col("user_id").alias("id"), *fields).unionByName(
        forms.select((F.col("intake_id") + FIRST_FORM).alias("id"), *fields))
    groups = component_sizes(connected_components(matching_records(people)))

    def named(node: str, prefix: str) -> list:
        form = F.col(node) >= FIRST_FORM
        return [F.when(form, "form").otherwise("user").alias(f"{prefix}_type"),
                F.when(form, F.col(node) - FIRST_FORM).otherwise(F.col(node)).alias(f"{prefix}_id")]

    return groups.select(*named("node", "record"), *named("component_id", "first"), F.col("component_size").alias("group_size"))


def run_likely_same_person(spark: SparkSession, path: str) -> DataFrame:
    return likely_same_person(read_table(spark, path, "users"), read_table(spark, path, "user_intake", optional=("is_active",)))
