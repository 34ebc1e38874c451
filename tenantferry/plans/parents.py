"""Translate parent ids from source ids to target ids.

A staged ``parentid`` references a source id. It is resolved to a name in the source, and that name is then looked up
in the target to get the new id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.operators.rows import filter_sentinel, union_all


def _natural_key(df: DataFrame, match: Matching) -> Column:
    """Return the key that identifies a row on both servers: its name and, for a user, its tenant."""
    tenant = {"tenant": "dbswitch"} if "dbswitch" in df.columns else {}
    return struct(*match.keys(name="objname", **tenant)).alias("identity")


def translate_parents(
    inserted: DataFrame,
    source: DataFrame,
    existing: DataFrame,
    match: Matching = FOLDED,
) -> DataFrame:
    """Add ``parent_name``, ``parent_from`` and ``new_parentid`` to inserted rows that already have their new ids.

    If the parent id is duplicated in the source, the name that sorts first is used. Existing target rows with that
    name take precedence over inserted rows, with ties broken by lowest id. A row with no match becomes a root (0).
    """
    natural_key = _natural_key(source, match)
    parents = (
        filter_sentinel(source.dropna(subset="objname"))
        .select(F.col("objid").alias("source_id"), natural_key)
        .groupBy("source_id")
        .agg(F.min("identity").alias("parent"))
    )
    candidates = union_all(
        existing.filter("objid > 0").select(
            natural_key, F.col("objid").alias("resident_id")
        ),
        inserted.select(natural_key, F.col("objid").alias("inserted_id")),
    )
    new_ids = candidates.groupBy("identity").agg(
        *(F.min(col).alias(col) for col in ("resident_id", "inserted_id"))
    )
    id_mapping = adaptive_join(parents, new_ids, "left", identity="parent")
    parent_from = (
        when(F.col("resident_id").isNotNull(), "target")
        .when(F.col("inserted_id").isNotNull(), "inserted")
        .otherwise("none")
    )
    return lookup_join(inserted, id_mapping, "left", source_id="parentid").select(
        *inserted.columns,
        F.col("parent.name").alias("parent_name"),
        parent_from.alias("parent_from"),
        coalesce("resident_id", "inserted_id", lit(0)).alias("new_parentid"),
    )


def apply_new_parent_ids(translated: DataFrame) -> DataFrame:
    """Update ``parentid`` in the output of :func:`translate_parents` and drop the helper columns."""
    return translated.withColumn("parentid", F.col("new_parentid")).drop(
        "parent_name", "parent_from", "new_parentid"
    )
