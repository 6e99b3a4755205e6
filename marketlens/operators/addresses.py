"""Address registry: department, source label, and missing postal codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import DECIMAL_TEXT
from marketlens.operators.linkage import groups, similar_names
from marketlens.operators.places import nearest_places
from marketlens.operators.tables import materialize

# Source codes of the registry and their labels; any other code has no label.
SOURCE_LABELS = {
    "OSM": "OpenStreetMap",
    "OD": "OpenData",
    "O+O": "OpenData OSM",
    "CAD": "Cadastre",
    "C+O": "Cadastre OSM",
}


def with_department(addresses: DataFrame) -> DataFrame:
    """Department = the first two characters of the postal code as stored."""
    return addresses.withColumn("department", F.substring("code_postal", 1, 2))


def with_source_label(addresses: DataFrame, labels: dict = SOURCE_LABELS) -> DataFrame:
    """Label of the source code by exact match; other codes and null give null."""
    code = F.col("code_source_bano")
    label = None
    for key, text in labels.items():
        label = (F.when if label is None else label.when)(code == key, text)
    return addresses.withColumn("source_label", label)


def enrich(addresses: DataFrame) -> DataFrame:
    """Addresses with department and source label."""
    return with_source_label(with_department(addresses))


def distinct_departments(addresses: DataFrame) -> DataFrame:
    """Distinct non-null departments (a partial aggregate before the shuffle)."""
    return with_department(addresses).where(F.col("department").isNotNull()).select(
        "department"
    ).distinct()


def degrees(column: str, greatest: int) -> Column:
    """A coordinate held as text; null unless it is a plain number within its range."""
    text = F.trim(column)
    value = F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))
    return F.when(F.abs(value) <= greatest, value)


def repair_postcodes(addresses: DataFrame) -> DataFrame:
    """Every address without a valid postal code, with that of the nearest address that has one.

    A valid code is five digits.  ``new_code``, ``donor_id`` and ``distance_m`` are
    null where a coordinate is missing, or no address can give its code.
    """
    placed = addresses.select(
        "id_bano", "code_postal", degrees("latitude", 90).alias("latitude"), degrees("longitude", 180).alias("longitude")
    )
    valid = F.coalesce(F.col("code_postal").rlike(r"^[0-9]{5}\z"), F.lit(False))
    complete = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    donors = placed.where(valid & complete).select("latitude", "longitude", F.struct("id_bano", "code_postal").alias("place"))
    broken = placed.where(~valid)
    return broken.join(nearest_places(broken.where(complete), donors), ["latitude", "longitude"], "left").select(
        "id_bano",
        F.col("code_postal").alias("old_code"),
        F.col("place.code_postal").alias("new_code"),
        F.col("place.id_bano").alias("donor_id"),
        "distance_m",
    )


def same_places(listings: DataFrame) -> DataFrame:
    """Each listing with ``place_id``, the smallest ``id_bano`` of its place, and the number of listings there.

    Listings are alike if they have the same number and department, and street and
    town together differ by at most two characters.  Alike listings, and those linked
    through others, are one place.  Equal listings are compared as one.
    """

    def known(value: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), value), F.lit(""))

    block = F.concat(known(F.lower(F.replace("numero_voie", F.lit(" ")))), F.lit("\n"), known(F.substring("code_postal", 1, 2)))
    name = F.lower(F.concat_ws(" ", "nom_voie", "nom_commune"))
    rows = listings.select(F.col("id_bano").alias("id"), block.alias("block"), name.alias("name"))
    forms = materialize(rows.groupBy("block", "name").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n")))
    places = groups(similar_names(forms))
    placed = forms.join(places, "node", "left").withColumn("place_id", F.coalesce("first", "node"))
    sizes = placed.groupBy("place_id").agg(F.sum("n").alias("listings"))
    found = placed.join(sizes, "place_id").select("block", "name", "place_id", "listings")
    # The listings are many times larger than their compressed files, by which Spark would choose a broadcast.
    return rows.join(found.hint("merge"), ["block", "name"]).select(
        "id", "place_id", "listings"
    )
