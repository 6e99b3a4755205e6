"""Address registry queries over ``street_addresses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import addresses as ops
from marketlens.session import read_table


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null departments of the address registry."""
    return ops.distinct_departments(read_table(spark, data_dir, "street_addresses"))


def address_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address with its department and source label."""
    return ops.enrich(read_table(spark, data_dir, "street_addresses"))


def address_postcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses without a valid postal code, with the code of the nearest that has one."""
    return ops.repair_postcodes(read_table(spark, data_dir, "street_addresses"))


DEPARTMENT_SQL = "substring(code_postal, 1, 2)"

DISTINCT_DEPARTMENTS_SQL = f"""
SELECT DISTINCT {DEPARTMENT_SQL} AS department FROM street_addresses
WHERE code_postal IS NOT NULL
"""

ADDRESS_ENRICHMENT_SQL = f"""
SELECT *, {DEPARTMENT_SQL} AS department,
  CASE code_source_bano WHEN 'OSM' THEN 'OpenStreetMap' WHEN 'OD' THEN 'OpenData'
    WHEN 'O+O' THEN 'OpenData OSM' WHEN 'CAD' THEN 'Cadastre' WHEN 'C+O' THEN 'Cadastre OSM'
  END AS source_label
FROM street_addresses
"""

EXPORTED_ADDRESSES_SQL = f"SELECT * FROM ({ADDRESS_ENRICHMENT_SQL}) WHERE department IS NOT NULL"

ADDRESS_POSTCODE_REPAIR_SQL = r"""
WITH n AS (
  SELECT id_bano, code_postal, coalesce(regexp_full_match(code_postal, '[0-9]{5}'), false) AS valid,
    CASE WHEN regexp_full_match(trim(latitude, ' '), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(latitude, ' ') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(longitude, ' '), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(longitude, ' ') AS DOUBLE) END AS lon
  FROM street_addresses
), a AS (SELECT *, radians(lat) AS f, radians(lon) AS l, abs(lat) <= 90 AND abs(lon) <= 180 AS placed FROM n
), pairs AS (
  SELECT q.id_bano, d.id_bano AS donor_id, d.code_postal AS new_code,
    CAST(round(12742000 * asin(least(1, sqrt(
      sin((d.f - q.f) / 2) ** 2 + cos(q.f) * cos(d.f) * sin((d.l - q.l) / 2) ** 2)))) AS BIGINT) AS distance_m
  FROM a q JOIN a d ON NOT q.valid AND q.placed AND d.valid AND d.placed
), best AS (SELECT id_bano, min((distance_m, donor_id, new_code)) AS b FROM pairs GROUP BY id_bano)
SELECT a.id_bano, a.code_postal AS old_code, b[3] AS new_code, b[2] AS donor_id, b[1] AS distance_m
FROM a LEFT JOIN best USING (id_bano) WHERE NOT a.valid
"""
