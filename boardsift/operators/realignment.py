"""Realign shifted criteria in records whose source pages and labels are no longer available."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    try_element_at,
    when,
)

from boardsift.operators.joins import look_up
from boardsift.operators.ordering import keep_first
from boardsift.schemas import CRITERIA_FIELDS
from boardsift.session import materialize

_SLOTS = range(len(CRITERIA_FIELDS))
# All order-preserving assignments of an incomplete list of values to the criteria fields.
_PLACEMENTS = [
    list(slots) for size in _SLOTS[1:] for slots in combinations(_SLOTS, size)
]


def realign_criteria(records: DataFrame) -> DataFrame:
    """Realign the four criteria fields of `records` and add `was_shifted`.

    Criteria are mapped by position, so a page without a level yields the level "Full-time".
    Complete records give each value's frequency per field. Incomplete records get the placement
    with the highest total frequency, and are unchanged if none scores higher than the current one.
    """
    raw_criteria = array(*CRITERIA_FIELDS)
    # Shifting only leaves trailing nulls, so records with a null elsewhere are left unchanged.
    has_no_gap = array_compact(raw_criteria) == F.slice(
        raw_criteria, 1, F.size(array_compact(raw_criteria))
    )
    with_criteria = records.withColumn(
        "criteria", when(has_no_gap, array_compact(raw_criteria))
    )
    with_placements = look_up(
        with_criteria, _find_best_placements(with_criteria), ["criteria"], "left"
    )

    was_shifted = coalesce(array_max("slots") >= F.size("slots"), lit(False))
    realigned_cols = {
        name: when(
            was_shifted, try_element_at(map_from_arrays("slots", "criteria"), lit(slot))
        ).otherwise(col(name))
        for slot, name in enumerate(CRITERIA_FIELDS)
    }
    return with_placements.withColumns(realigned_cols).select(
        *records.columns, was_shifted.alias("was_shifted")
    )


def _find_best_placements(records: DataFrame) -> DataFrame:
    """Return the highest-scoring field positions (`slots`) for each distinct incomplete `criteria` array."""
    values = materialize(records.groupBy("criteria").count()).select(
        "*", posexplode("criteria").alias("at", "value")
    )
    is_complete = F.size("criteria") == len(_SLOTS)
    frequencies = (
        values.filter(is_complete)
        .groupBy("value", col("at").alias("slot"))
        .agg(F.sum("count").alias("times_seen"))
    )
    candidates = (
        values.withColumn("slots", explode(lit(_PLACEMENTS)))
        .filter(F.size("slots") == F.size("criteria"))
        .withColumn("slot", get("slots", col("at")))
    )
    scored = (
        look_up(candidates, frequencies, ["value", "slot"], "left")
        .groupBy("criteria", "slots")
        .agg(F.sum("times_seen").alias("times_seen"))
    )
    best_placements = keep_first(scored, ["criteria"], [desc("times_seen"), "slots"])
    return best_placements.select("criteria", "slots")
