"""Seed files of the geography dimensions: regions, departments, cities.

The files arrive as text lines (``file_name, line_no, line``). Each data line
is split on commas, its fields trimmed (carriage returns included), checked
against its dimension's record rules, and the valid lines loaded. Region and
department codes are padded to at least two characters (``1`` -> ``01``,
``971`` unchanged); commune codes are kept as given. When a key repeats, the
earliest line wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numbers import INTEGER_TEXT, is_number_text

REGIONS_FILE, DEPARTMENTS_FILE, CITIES_FILE = "regions.csv", "departments.csv", "cities.csv"

# Field names of each file, in file order, and their kinds: key code, required
# text, optional text, double, integer, required parent code, required integer.
SEED_FIELDS = {
    REGIONS_FILE: (("insee_code", "key"), ("name", "required"), ("area", "double"),
                   ("population", "integer"), ("capital_city_insee_code", "text")),
    DEPARTMENTS_FILE: (("insee_code", "key"), ("name", "required"), ("area", "double"),
                       ("population", "integer"), ("capital_city_insee_code", "text"),
                       ("region_insee_code", "parent")),
    CITIES_FILE: (("insee_code", "key"), ("zip_code", "required_integer"), ("name", "required"),
                  ("latitude", "double"), ("longitude", "double"),
                  ("department_insee_code", "parent")),
}


def pad_code(code: Column, width: int = 2) -> Column:
    """Left-pad a code with zeros to at least ``width`` characters; longer codes unchanged."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def _trimmed(text: Column) -> Column:
    cleaned = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(cleaned != "", cleaned)


def split_seed_lines(seed_lines: DataFrame, file_name: str) -> DataFrame:
    """Data lines of one seed file with their trimmed fields as columns.

    The header (line 1) and lines blank after trimming are skipped. Adds
    ``violations``: ``field_count`` alone when the line has the wrong number of
    fields, else the names of required fields that are empty and of fields
    that do not parse as their type.
    """
    spec = SEED_FIELDS[file_name]
    lines = (seed_lines.filter((F.col("file_name") == file_name) & (F.col("line_no") != 1))
             .filter(F.regexp_replace(F.col("line"), r"\s", "") != "")
             .withColumn("_fields", F.split(F.col("line"), ",", -1)))
    cols = {name: _trimmed(F.try_element_at(F.col("_fields"), F.lit(i + 1)))
            for i, (name, _) in enumerate(spec)}
    lines = lines.withColumns(cols)
    checks = []
    for name, kind in sorted(spec):
        c = F.col(name)
        is_integer = F.coalesce(c.rlike(f"^{INTEGER_TEXT}$") & c.try_cast("int").isNotNull(), F.lit(False))
        if kind in ("key", "required", "parent"):
            bad = c.isNull()
        elif kind == "double":
            bad = c.isNotNull() & ~is_number_text(c, blanks=False)
        elif kind == "integer":
            bad = c.isNotNull() & ~is_integer
        elif kind == "required_integer":
            bad = ~is_integer
        else:
            continue
        checks.append(F.when(bad, F.lit(name)))
    wrong_count = F.size(F.col("_fields")) != len(spec)
    violations = F.when(wrong_count, F.array(F.lit("field_count"))).otherwise(F.array_compact(F.array(*checks)))
    return lines.withColumns({"violations": violations}).drop("_fields")


def validate_records(seed_lines: DataFrame) -> DataFrame:
    """Every data line of the three seed files with its broken rules (sorted)."""
    parts = [split_seed_lines(seed_lines, f).select("file_name", "line_no", "line", "violations")
             for f in SEED_FIELDS]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("valid", F.size("violations") == 0)


def _first_line_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the valid line with the smallest line number."""
    others = [c for c in df.columns if c not in (key, "line_no")]
    return (df.groupBy(key)
            .agg(F.min_by(F.struct(*others), F.col("line_no")).alias("_row"))
            .select(key, "_row.*"))


def _valid(seed_lines: DataFrame, file_name: str) -> DataFrame:
    return split_seed_lines(seed_lines, file_name).filter(F.size("violations") == 0)


def load_regions(seed_lines: DataFrame) -> DataFrame:
    df = _valid(seed_lines, REGIONS_FILE).select(
        "line_no",
        pad_code(F.col("insee_code")).alias("region_insee_code"),
        F.col("name"),
        F.col("area").try_cast("double").alias("area"),
        F.col("population").try_cast("int").alias("population"),
        F.col("capital_city_insee_code"))
    return _first_line_per_key(df, "region_insee_code")


def load_departments(seed_lines: DataFrame) -> DataFrame:
    df = _valid(seed_lines, DEPARTMENTS_FILE).select(
        "line_no",
        pad_code(F.col("insee_code")).alias("department_insee_code"),
        F.col("name"),
        F.col("area").try_cast("double").alias("area"),
        F.col("population").try_cast("int").alias("population"),
        F.col("capital_city_insee_code"),
        pad_code(F.col("region_insee_code")).alias("region_insee_code"))
    return _first_line_per_key(df, "department_insee_code")


def load_cities(seed_lines: DataFrame) -> DataFrame:
    df = _valid(seed_lines, CITIES_FILE).select(
        "line_no",
        F.col("insee_code").alias("city_insee_code"),
        F.col("zip_code").try_cast("int").alias("zip_code"),
        F.col("name"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("area"),
        F.lit(None).cast("int").alias("population"),
        pad_code(F.col("department_insee_code")).alias("department_insee_code"))
    return _first_line_per_key(df, "city_insee_code")


# Reference SQL (DuckDB dialect, tables as views under their names). Fields
# are trimmed of white space, empty fields are null, codes are padded to two
# characters, and the earliest valid line wins for a repeated key.
LOAD_REGIONS_SQL = r"""
WITH l AS (
  SELECT line_no, string_split(line, ',') AS f FROM seed_lines
  WHERE file_name = 'regions.csv' AND line_no <> 1 AND regexp_replace(line, '\s', '', 'g') <> ''),
t AS (
  SELECT line_no, len(f) AS n,
         nullif(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '') AS insee_code,
         nullif(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '') AS name,
         nullif(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '') AS area,
         nullif(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '') AS population,
         nullif(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '') AS capital_city_insee_code
  FROM l),
v AS (
  SELECT * FROM t
  WHERE n = 5 AND insee_code IS NOT NULL AND name IS NOT NULL
    AND (area IS NULL OR regexp_full_match(area, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))'))
    AND (population IS NULL OR regexp_full_match(population, '[+-]?\d+'))),
k AS (
  SELECT CASE WHEN length(insee_code) < 2 THEN lpad(insee_code, 2, '0') ELSE insee_code END AS region_insee_code,
         name, TRY_CAST(area AS DOUBLE) AS area, TRY_CAST(population AS INTEGER) AS population,
         capital_city_insee_code, line_no FROM v)
SELECT region_insee_code, name, area, population, capital_city_insee_code FROM (
  SELECT *, row_number() OVER (PARTITION BY region_insee_code ORDER BY line_no) AS rn FROM k) WHERE rn = 1
"""

LOAD_DEPARTMENTS_SQL = r"""
WITH l AS (
  SELECT line_no, string_split(line, ',') AS f FROM seed_lines
  WHERE file_name = 'departments.csv' AND line_no <> 1 AND regexp_replace(line, '\s', '', 'g') <> ''),
t AS (
  SELECT line_no, len(f) AS n,
         nullif(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '') AS insee_code,
         nullif(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '') AS name,
         nullif(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '') AS area,
         nullif(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '') AS population,
         nullif(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '') AS capital_city_insee_code,
         nullif(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '') AS region_insee_code
  FROM l),
v AS (
  SELECT * FROM t
  WHERE n = 6 AND insee_code IS NOT NULL AND name IS NOT NULL AND region_insee_code IS NOT NULL
    AND (area IS NULL OR regexp_full_match(area, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))'))
    AND (population IS NULL OR regexp_full_match(population, '[+-]?\d+'))),
k AS (
  SELECT CASE WHEN length(insee_code) < 2 THEN lpad(insee_code, 2, '0') ELSE insee_code END
           AS department_insee_code,
         name, TRY_CAST(area AS DOUBLE) AS area, TRY_CAST(population AS INTEGER) AS population,
         capital_city_insee_code,
         CASE WHEN length(region_insee_code) < 2 THEN lpad(region_insee_code, 2, '0') ELSE region_insee_code END
           AS region_insee_code,
         line_no FROM v)
SELECT department_insee_code, name, area, population, capital_city_insee_code, region_insee_code FROM (
  SELECT *, row_number() OVER (PARTITION BY department_insee_code ORDER BY line_no) AS rn FROM k) WHERE rn = 1
"""

LOAD_CITIES_SQL = r"""
WITH l AS (
  SELECT line_no, string_split(line, ',') AS f FROM seed_lines
  WHERE file_name = 'cities.csv' AND line_no <> 1 AND regexp_replace(line, '\s', '', 'g') <> ''),
t AS (
  SELECT line_no, len(f) AS n,
         nullif(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '') AS insee_code,
         nullif(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '') AS zip_code,
         nullif(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '') AS name,
         nullif(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '') AS latitude,
         nullif(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '') AS longitude,
         nullif(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '') AS department_insee_code
  FROM l),
v AS (
  SELECT * FROM t
  WHERE n = 6 AND insee_code IS NOT NULL AND name IS NOT NULL AND department_insee_code IS NOT NULL
    AND zip_code IS NOT NULL AND regexp_full_match(zip_code, '[+-]?\d+')
    AND (latitude IS NULL OR regexp_full_match(latitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))'))
    AND (longitude IS NULL OR regexp_full_match(longitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))'))),
k AS (
  SELECT insee_code AS city_insee_code, TRY_CAST(zip_code AS INTEGER) AS zip_code, name,
         TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
         NULL::DOUBLE AS area, NULL::INTEGER AS population,
         CASE WHEN length(department_insee_code) < 2 THEN lpad(department_insee_code, 2, '0')
              ELSE department_insee_code END AS department_insee_code,
         line_no FROM v)
SELECT city_insee_code, zip_code, name, latitude, longitude, area, population, department_insee_code FROM (
  SELECT *, row_number() OVER (PARTITION BY city_insee_code ORDER BY line_no) AS rn FROM k) WHERE rn = 1
"""

VALIDATE_RECORDS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM seed_lines
  WHERE file_name IN ('regions.csv', 'departments.csv', 'cities.csv') AND line_no <> 1
    AND regexp_replace(line, '\s', '', 'g') <> ''),
t AS (
  SELECT file_name, line_no, f, len(f) AS n,
         list_transform(f, lambda x: nullif(regexp_replace(x, '^\s+|\s+$', '', 'g'), '')) AS v FROM l),
c AS (
  SELECT file_name, line_no, n,
    CASE file_name WHEN 'regions.csv' THEN 5 ELSE 6 END AS expected,
    CASE file_name
      WHEN 'regions.csv' THEN [
        CASE WHEN v[3] IS NOT NULL AND NOT regexp_full_match(v[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))') THEN 'area' END,
        CASE WHEN v[1] IS NULL THEN 'insee_code' END,
        CASE WHEN v[2] IS NULL THEN 'name' END,
        CASE WHEN v[4] IS NOT NULL AND NOT regexp_full_match(v[4], '[+-]?\d+') THEN 'population' END]
      WHEN 'departments.csv' THEN [
        CASE WHEN v[3] IS NOT NULL AND NOT regexp_full_match(v[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))') THEN 'area' END,
        CASE WHEN v[1] IS NULL THEN 'insee_code' END,
        CASE WHEN v[2] IS NULL THEN 'name' END,
        CASE WHEN v[4] IS NOT NULL AND NOT regexp_full_match(v[4], '[+-]?\d+') THEN 'population' END,
        CASE WHEN v[6] IS NULL THEN 'region_insee_code' END]
      ELSE [
        CASE WHEN v[6] IS NULL THEN 'department_insee_code' END,
        CASE WHEN v[1] IS NULL THEN 'insee_code' END,
        CASE WHEN v[4] IS NOT NULL AND NOT regexp_full_match(v[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))') THEN 'latitude' END,
        CASE WHEN v[5] IS NOT NULL AND NOT regexp_full_match(v[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?(nan|inf|infinity))') THEN 'longitude' END,
        CASE WHEN v[3] IS NULL THEN 'name' END,
        CASE WHEN v[2] IS NULL OR NOT regexp_full_match(v[2], '[+-]?\d+') THEN 'zip_code' END]
    END AS checks
  FROM t)
SELECT file_name, line_no, len(violations) = 0 AS valid, violations FROM (
  SELECT file_name, line_no,
         CASE WHEN n <> expected THEN ['field_count'] ELSE list_filter(checks, lambda x: x IS NOT NULL) END AS violations
  FROM c)
"""
