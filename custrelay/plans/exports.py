"""Jobs over the exported profile rows (``profile_exports``).

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
file per table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.operators.profiling import field_quality
from custrelay.operators.ranking import dense_rank_id, number_new_values, value_dimension
from custrelay.schemas import PAYLOAD_FIELDS, PROFILE_FIELDS, split_by_required
from custrelay.functions.json import record_json
from custrelay.functions.text import trim_ws
from custrelay.session import apply_job_conf, read_table, scratch_path

EXPORT_TEXT_COLUMNS = PAYLOAD_FIELDS


def exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported profile rows (``profile_exports``), with the session options the jobs need."""
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "profile_exports")


def country_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with a dense alphabetical id of its exact country text."""
    df = exports(spark, tables_dir).select("export_row", "country")
    return dense_rank_id(df, "country", "country_id").select("export_row", "country", "country_id")


# Dense rank of every export row's country, NULL ranked first.
COUNTRY_RANK_SQL = """
SELECT export_row, country,
       CAST(dense_rank() OVER (ORDER BY country ASC NULLS FIRST) AS INTEGER) AS country_id
FROM profile_exports
"""


def country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct export countries with their dense alphabetical id and row count."""
    return value_dimension(exports(spark, tables_dir).select("country"), "country", "country_id", "rows")


# Distinct countries, their dense rank (NULL first) and row counts.
COUNTRY_DIMENSION_SQL = """
SELECT country, CAST(dense_rank() OVER (ORDER BY country ASC NULLS FIRST) AS INTEGER) AS country_id, rows
FROM (SELECT country, count(*) AS rows FROM profile_exports GROUP BY country)
"""


def export_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and cleanliness counts for each text column of the exports."""
    return field_quality(exports(spark, tables_dir), list(EXPORT_TEXT_COLUMNS))


def field_quality_sql(table: str, fields) -> str:
    """DuckDB SQL computing the same per-column quality counts over ``table``."""
    long = " UNION ALL ".join(f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM {table}" for f in fields)
    return f"""
SELECT field,
       count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE value = '') AS empty_count,
       count(*) FILTER (WHERE value <> '' AND trim(value, ' \t\r\n') = '') AS blank_count,
       count(*) FILTER (WHERE trim(value, ' \t\r\n') <> '' AND regexp_matches(value, '^[ \\t\\r\\n]|[ \\t\\r\\n]$')) AS padded_count,
       count(*) FILTER (WHERE regexp_matches(value, '[^\\x00-\\x7F]')) AS non_ascii_count,
       count(DISTINCT value) AS distinct_count,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM ({long})
GROUP BY field
"""


# Per-column completeness and cleanliness counts of the exports.
EXPORT_FIELD_QUALITY_SQL = field_quality_sql("profile_exports", EXPORT_TEXT_COLUMNS)


def zipcode_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose zip code lost leading zeros, with the five-digit repair."""
    df = exports(spark, tables_dir).select("export_row", "zipcode")
    z = trim_ws("zipcode")
    return df.filter(z.rlike("^[0-9]{1,4}\\z")).select(
        "export_row", "zipcode", F.lpad(z, 5, "0").alias("repaired"))


# Zip codes of one to four digits, left-padded to five.
ZIPCODE_REPAIR_SQL = """
SELECT export_row, zipcode, lpad(trim(zipcode, ' \t\r\n'), 5, '0') AS repaired
FROM profile_exports
WHERE regexp_full_match(trim(zipcode, ' \t\r\n'), '[0-9]{1,4}')
"""


def country_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries that different export runs numbered with different ids."""
    df = exports(spark, tables_dir).select("country", "country_id", "export_file") \
        .filter(F.col("country").isNotNull() & F.col("country_id").isNotNull())
    per = df.groupBy("country").agg(
        F.collect_set("country_id").alias("_ids"),
        F.countDistinct("export_file").alias("files"))
    # order ids by integer value, texts that are not integers last by code point
    ordered = F.array_sort(
        F.transform("_ids", lambda x: F.struct(
            F.when(x.rlike("^-?[0-9]+\\z"), F.lit(0)).otherwise(F.lit(1)).alias("k"),
            F.when(x.rlike("^-?[0-9]+\\z"), x.try_cast("decimal(38,0)")).alias("n"),
            x.alias("t"))))
    return per.filter(F.size("_ids") >= 2).select(
        "country", F.transform(ordered, lambda s: s.getField("t")).alias("ids"), "files")


# Countries with two or more distinct id texts: integers by value first, other texts after.
COUNTRY_ID_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT country, country_id FROM profile_exports
           WHERE country IS NOT NULL AND country_id IS NOT NULL),
f AS (SELECT country, count(DISTINCT export_file) AS files FROM profile_exports
      WHERE country IS NOT NULL AND country_id IS NOT NULL GROUP BY country)
SELECT d.country,
       list(d.country_id ORDER BY CASE WHEN regexp_full_match(d.country_id, '-?[0-9]+') THEN 0 ELSE 1 END,
            CASE WHEN regexp_full_match(d.country_id, '-?[0-9]+') THEN TRY_CAST(d.country_id AS DECIMAL(38, 0)) END,
            d.country_id) AS ids,
       any_value(f.files) AS files
FROM d JOIN f USING (country)
GROUP BY d.country HAVING count(*) >= 2
"""


def profile_payload_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON payload the delivery job sends for each export row."""
    df = exports(spark, tables_dir)
    return df.select("export_row", record_json(list(PAYLOAD_FIELDS)).alias("payload"))


def export_run_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: rows, NULL profile cells, distinct countries and the country ids it wrote.

    ``min_country_id`` and ``max_country_id`` range over the ids that are
    integers; ``missing_country_id`` counts rows without an id.  Each file
    is one run, so this shows which runs numbered countries differently.
    """
    df = exports(spark, tables_dir)
    nulls = sum((F.col(f).isNull().cast("long") for f in PROFILE_FIELDS), F.lit(0).cast("long"))
    as_int = F.when(F.col("country_id").rlike("^-?[0-9]{1,9}\\z"), F.col("country_id").cast("int"))
    return df.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nulls).cast("long").alias("null_values"),
        F.countDistinct("country").alias("countries"),
        F.min(as_int).alias("min_country_id"),
        F.max(as_int).alias("max_country_id"),
        F.count(F.when(F.col("country_id").isNull(), F.lit(1))).alias("missing_country_id"))


# Rows, NULL cells, countries and integer country id range per export file.
EXPORT_RUN_OVERVIEW_SQL = """
SELECT export_file, count(*) AS rows,
       CAST(sum((firstname IS NULL)::INT + (lastname IS NULL)::INT + (email IS NULL)::INT + (phone IS NULL)::INT
                + (city IS NULL)::INT + (state IS NULL)::INT + (country IS NULL)::INT + (zipcode IS NULL)::INT) AS BIGINT)
           AS null_values,
       count(DISTINCT country) AS countries,
       min(CASE WHEN regexp_full_match(country_id, '-?[0-9]{1,9}') THEN CAST(country_id AS INTEGER) END) AS min_country_id,
       max(CASE WHEN regexp_full_match(country_id, '-?[0-9]{1,9}') THEN CAST(country_id AS INTEGER) END) AS max_country_id,
       count(*) FILTER (WHERE country_id IS NULL) AS missing_country_id
FROM profile_exports GROUP BY export_file
"""


def assign_stable_country_ids(spark: SparkSession, tables_dir: str, dictionary_dir: str | None = None) -> DataFrame:
    """Each export row's country with an id that later export files never change.

    Ids already given are read from ``dictionary_dir`` and new ones added there.
    """
    apply_job_conf(spark)
    rows = read_table(spark, tables_dir, "profile_exports").select("export_row", "export_file", "country")
    return number_new_values(rows, dictionary_dir or scratch_path(spark, "country-ids")).select("export_row", "country", "country_id")


# Ids by the first file that has the country, then by its text.
ASSIGN_STABLE_COUNTRY_IDS_SQL = """
SELECT p.export_row, p.country, CAST(d.country_id AS INTEGER) AS country_id
FROM profile_exports p LEFT JOIN (
  SELECT country, row_number() OVER (ORDER BY min(export_file), country) AS country_id
  FROM profile_exports WHERE country IS NOT NULL GROUP BY country) d USING (country)
"""
