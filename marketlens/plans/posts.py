"""Social-post, zip-code and contact queries over the message tables.

``post_messages`` and ``zipcode_messages`` hold message envelopes (key,
value, topic, partition, offset, timestamp) with JSON values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import contacts, tables, zipcodes
from marketlens.operators import posts as ops
from marketlens.session import read_table, use_utc

AS_OF_DAY = dt.date(2024, 3, 15)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "post_messages")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_parse(_messages(spark, data_dir))


def _kpi_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_parse(_messages(spark, data_dir), fields=ops.KPI_FIELDS)


def post_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed to the 15 post fields, English and French posts only."""
    return _parsed(spark, data_dir)


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed to the 15 post fields as columns, all languages, copies and failures kept."""
    return ops.parse_posts(_messages(spark, data_dir))


def filter_language(spark: SparkSession, data_dir: str, langs=("fr",)) -> DataFrame:
    """Parsed posts whose language is exactly one of ``langs``."""
    return ops.filter_languages(ops.parse_posts(_messages(spark, data_dir)), langs)


def hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence of every parsed post, as written."""
    return ops.hashtags(ops.parse_posts(_messages(spark, data_dir), fields=("id", "lang", "text")))


def post_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON post: the text, and the text followed by the language."""
    return ops.post_payloads(_messages(spark, data_dir))


def quarter_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter-hour label of each English or French post's time."""
    return ops.quarter_hour_label(_kpi_posts(spark, data_dir))


def retweet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retweet flag of each English or French post."""
    return ops.retweet_flags(_kpi_posts(spark, data_dir))


def post_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, retweeted posts and retweet rate per event day and quarter hour."""
    return ops.post_kpis(_kpi_posts(spark, data_dir))


def post_kpi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every English or French post with the counts of its day and quarter hour."""
    return ops.post_kpi_window(_kpi_posts(spark, data_dir))


def sort_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter-hour KPI rows numbered by slot, then day."""
    return ops.sort_by_slot(ops.post_kpis(_kpi_posts(spark, data_dir)))


def default_event_date(spark: SparkSession, data_dir: str, as_of=AS_OF_DAY) -> DataFrame:
    """The quarter-hour KPIs with a missing event day set to the processing date."""
    return ops.default_event_date(ops.post_kpis(_kpi_posts(spark, data_dir)), as_of)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and emptiness of the post message table."""
    return tables.row_count(_messages(spark, data_dir))


def phone_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact flagged with whether its number is a valid national number."""
    return contacts.phone_validation(read_table(spark, data_dir, "contact_phones"))


def phone_check_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phone check as a SQL function, applied to every contact in SQL."""
    return contacts.phone_check_sql(spark, read_table(spark, data_dir, "contact_phones"))


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip-code messages parsed to their four fields, with partition and offset."""
    return zipcodes.parse_zipcodes(read_table(spark, data_dir, "zipcode_messages"))


def global_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed zip-code rows shared as a global view, counted per state from another session."""
    rows = zipcodes.parse_zipcodes(read_table(spark, data_dir, "zipcode_messages"))
    return zipcodes.rows_per_state(spark, zipcodes.share_globally(rows, "zipcode_rows"))


# Posts in SQL: a value that is not a JSON object gives nulls everywhere; a
# field of the wrong JSON type is null on its own.
def _text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END AS {field}"


def _int(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS INTEGER) END AS {field}"
    )


PARSED_POSTS_SQL = f"""
SELECT
  CASE WHEN json_type(j, '$.event_date') = 'VARCHAR'
       THEN try_strptime(json_extract_string(j, '$.event_date'), '%Y-%m-%dT%H:%M:%SZ') END AS event_date,
  {_text('id')}, {_text('text')}, {_text('lang')}, {_text('userid')}, {_text('name')},
  {_text('screenName')}, {_text('location')}, {_int('followersCount')}, {_int('retweetCount')},
  {_int('favoriteCount')}, {_text('Zipcode')}, {_text('ZipCodeType')}, {_text('City')}, {_text('State')}
FROM (
  SELECT CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
  FROM post_messages
)
"""

POST_PARSE_SQL = f"SELECT * FROM ({PARSED_POSTS_SQL}) WHERE lang IN ('en', 'fr')"

STRUCT_FLATTEN_SQL = PARSED_POSTS_SQL

FILTER_LANGUAGE_SQL = f"SELECT * FROM ({PARSED_POSTS_SQL}) WHERE lang = 'fr'"

HASHTAGS_SQL = f"""
SELECT id, lang, piece AS hashtag
FROM (SELECT id, lang, unnest(string_split(text, ' ')) AS piece FROM ({PARSED_POSTS_SQL}))
WHERE starts_with(piece, '#')
"""

POST_PAYLOADS_SQL = f"""
SELECT id, text AS text_payload,
       CASE WHEN text IS NOT NULL OR lang IS NOT NULL THEN concat_ws('', text, lang) END AS full_payload
FROM ({PARSED_POSTS_SQL.replace("FROM post_messages", "FROM post_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'")})
"""

SLOT_SQL = (
    "printf('%02d:%02d - %02d:%02d', hour(event_date), (minute(event_date) // 15) * 15, "
    "hour(event_date), (minute(event_date) // 15) * 15 + 15)"
)

QUARTER_HOUR_LABEL_SQL = f"SELECT id, event_date, {SLOT_SQL} AS slot FROM ({POST_PARSE_SQL})"

RETWEET_RATE_SQL = f"""
SELECT id, retweetCount, CASE WHEN retweetCount > 0 THEN 1 ELSE 0 END AS retweet_flag
FROM ({POST_PARSE_SQL})
"""

POST_KPIS_SQL = f"""
SELECT event_day, slot, posts, retweeted,
       CASE WHEN posts > 0 THEN ((20000 * retweeted + posts) // (2 * posts)) / 100.0 END AS rate
FROM (
  SELECT CAST(event_date AS DATE) AS event_day, {SLOT_SQL} AS slot, count(id) AS posts,
         CAST(sum(CASE WHEN retweetCount > 0 THEN 1 ELSE 0 END) AS BIGINT) AS retweeted
  FROM ({POST_PARSE_SQL}) GROUP BY 1, 2
)
"""

POST_KPI_WINDOW_SQL = f"""
SELECT id, event_day, slot,
       count(id) OVER (PARTITION BY event_day, slot) AS posts,
       CAST(sum(CASE WHEN retweetCount > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY event_day, slot) AS BIGINT) AS retweeted
FROM (SELECT *, CAST(event_date AS DATE) AS event_day, {SLOT_SQL} AS slot FROM ({POST_PARSE_SQL}))
"""

SORT_BY_SLOT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY slot ASC NULLS FIRST, event_day ASC NULLS FIRST) AS INTEGER) AS position,
       event_day, slot, posts, retweeted, rate
FROM ({POST_KPIS_SQL})
"""

DEFAULT_EVENT_DATE_SQL = f"""
SELECT coalesce(event_day, DATE '2024-03-15') AS event_day, slot, posts, retweeted, rate
FROM ({POST_KPIS_SQL})
"""

ROW_COUNT_SQL = "SELECT count(*) AS n, count(*) = 0 AS is_empty FROM post_messages"

PHONE_VALIDATION_SQL = r"""
SELECT contact_id, phone_number,
  coalesce(regexp_full_match(regexp_replace(phone_number, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '0[0-9]{9}'), false) AS is_valid
FROM contact_phones
"""

PARSED_ZIPCODES_SQL = """
SELECT partition, "offset",
  CASE WHEN json_type(j, '$.Zipcode') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.Zipcode') AS INTEGER) END AS Zipcode,
  CASE WHEN json_type(j, '$.ZipCodeType') = 'VARCHAR' THEN json_extract_string(j, '$.ZipCodeType') END AS ZipCodeType,
  CASE WHEN json_type(j, '$.City') = 'VARCHAR' THEN json_extract_string(j, '$.City') END AS City,
  CASE WHEN json_type(j, '$.State') = 'VARCHAR' THEN json_extract_string(j, '$.State') END AS State
FROM (
  SELECT partition, "offset",
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
  FROM zipcode_messages
)
"""

ROWS_PER_STATE_SQL = f"SELECT State, count(*) AS n FROM ({PARSED_ZIPCODES_SQL}) GROUP BY State"
