"""Entity resolution for the surgeon dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from fieldtally.functions.logic import all_of
from fieldtally.functions.text import fold, normalized_key, has_text, is_npi
from fieldtally.operators.components import EDGES_PER_TASK, connected_components
from fieldtally.operators.fuzzy import find_one_edit_pairs
from fieldtally.operators.joins import lookup_join

NAME_LOCATION_COLUMNS = ("surgeon_name", "city", "state")


def resolve_person_keys(
    surgeons: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each dimension row to a ``person_key`` (the person's lowest surgeon key) and that person's row count.

    Rows are linked by a shared NPI, or a shared name, city and state, and each connected component is one
    person. Each row is connected only to the lowest key sharing the match key, so n rows need n - 1 edges.
    """
    npi_key = when(is_npi("npi"), array("npi"))
    name_location_key = when(
        all_of(map(has_text, NAME_LOCATION_COLUMNS)),
        array(*map(fold, NAME_LOCATION_COLUMNS)),
    )
    match_keys = (
        surgeons.select("surgeon_key", explode(array(npi_key, name_location_key)))
        .toDF("a", "link")
        .dropna()
    )
    shared_keys = (
        match_keys.groupBy("link")
        .agg(F.min("a").alias("b"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    edges = lookup_join(match_keys, shared_keys, ["link"])
    components = connected_components(edges, edges_per_task).withColumnRenamed(
        "node", "surgeon_key"
    )

    people = components.groupBy("component").agg(
        F.min("surgeon_key").alias("person_key"), count("*").alias("rows")
    )
    person_lookup = lookup_join(components, people, ["component"])
    return surgeons.join(person_lookup, "surgeon_key", "left").select(
        "surgeon_key",
        coalesce("person_key", "surgeon_key").alias("person_key"),
        coalesce("rows", lit(1)).alias("person_rows"),
    )


def find_similar_names(surgeons: DataFrame) -> DataFrame:
    """Return merge candidates: pairs of names in the same city and state with an edit distance of one."""
    distinct_names = (
        surgeons.filter(all_of(map(has_text, NAME_LOCATION_COLUMNS)))
        .groupBy(*(fold(name).alias(name) for name in NAME_LOCATION_COLUMNS))
        .agg(F.min("surgeon_key").alias("surgeon_key"))
    )
    return find_one_edit_pairs(
        distinct_names, "surgeon_key", "surgeon_name", ["city", "state"]
    ).select(
        col("a.surgeon_key").alias("surgeon_key_a"),
        col("b.surgeon_key").alias("surgeon_key_b"),
        col("a.surgeon_name").alias("name_a"),
        col("b.surgeon_name").alias("name_b"),
        "a.city",
        "a.state",
    )


def build_practice_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 practice history with one row per NPI and continuous period at a location.

    Each month is assigned the location with the most payments, so the windows process one row per NPI and month.
    """
    monthly_locations = (
        staged.filter(
            is_npi("npi")
            & col("payment_date").isNotNull()
            & has_text("city")
            & has_text("state")
        )
        .groupBy(
            "npi",
            trunc("payment_date", "month").alias("valid_from"),
            normalized_key(["state", "city"]).alias("place"),
        )
        .count()
        .groupBy("npi", "valid_from")
        .agg(F.min(struct(-col("count"), "place"))["place"].alias("place"))
    )
    npi_window = Window.partitionBy("npi").orderBy("valid_from")
    return (
        monthly_locations.withColumn(
            "stayed", col("place").eqNullSafe(lag("place").over(npi_window))
        )
        .filter(~col("stayed"))
        .select(
            "npi",
            row_number().over(npi_window).alias("version"),
            "place.*",
            "valid_from",
            lead("valid_from").over(npi_window).alias("valid_to"),
        )
    )
