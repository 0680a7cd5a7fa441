"""Record linkage: group patient registrations that belong to one person.

Two records link when they share a record number, or an identical birth
date and name (names trimmed and lower-cased). Persons are the connected
groups of this relation: every link key ties its records to the smallest of
them, and the connected components of those ties are the persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions import strip_ws
from carepath.operators.components import connected_components


def link_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, key) edges: one per non-NULL record number and one per
    complete (birth date, first name, last name)."""
    first = F.lower(strip_ws("first_name"))
    last = F.lower(strip_ws("last_name"))
    name_key = F.when(F.col("date_of_birth").isNotNull() & first.isNotNull() & last.isNotNull(),
                      F.concat_ws("\u0001", F.lit("n"), F.col("date_of_birth").cast("string"),
                                  first, last))
    mrn_key = F.when(F.col("mrn").isNotNull(), F.concat(F.lit("m\u0001"), F.col("mrn")))
    return (patients.select("patient_id", F.explode(F.array(mrn_key, name_key)).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(patient_id, label): the smallest patient_id reachable through shared keys."""
    smallest = edges.groupBy("key").agg(F.min("patient_id").alias("first_id"))
    ties = edges.join(smallest, "key").select("patient_id", "first_id")
    groups = connected_components(ties).withColumnsRenamed({"id": "patient_id", "component": "label"})
    return (nodes.select("patient_id").join(groups, "patient_id", "left")
            .select("patient_id", F.coalesce("label", "patient_id").alias("label")))


def patient_linkage(patients: DataFrame) -> DataFrame:
    labels = connected_labels(patients.select("patient_id"), link_keys(patients))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("records_in_person"))
    return (labels.join(size, "label")
            .select("patient_id", F.col("label").alias("person_id"), "records_in_person"))
