"""Merging the stacked loads of each stored table into its current state.

Every hourly load appends the rows of the files it found. A table's current state keeps one row
per key: the first delivered row by default (``keep='first'``), or the latest one for tables of
revised figures (``keep='last'``, an upsert). Keys and their NULL policy per table are below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.merge import distinct_rows, drop_if_earlier, merge_by_key, superseded_rows, union_by_name
from trendlake.sources.tables import read_table

# Merge keys of the stored tables.
REGION_KEY = ["country_region"]
DAY_KEY = ["report_date"]
COUNTY_KEY = ["admin2", "province_state", "report_date"]
PROVINCE_KEY = ["report_date", "country_region", "province_state"]


def merge_region_reports(rows: DataFrame, keep: str = "first") -> DataFrame:
    return merge_by_key(rows, REGION_KEY, keep=keep)


def merge_day_totals(rows: DataFrame, keep: str = "first") -> DataFrame:
    return merge_by_key(rows, DAY_KEY, keep=keep)


def merge_county_daily(rows: DataFrame) -> DataFrame:
    return merge_by_key(rows, COUNTY_KEY)


def merge_province_daily(rows: DataFrame, null_keys: str = "distinct") -> DataFrame:
    return merge_by_key(rows, PROVINCE_KEY, null_keys=null_keys)


def stack_loads(rows: DataFrame, first_load: int | None = None, second_load: int | None = None) -> DataFrame:
    """The rows of one load followed by those of a later one, matched by column name.

    Without load numbers, the two smallest present are used (found by a tiny aggregate).
    """
    if first_load is None or second_load is None:
        smallest = [r[0] for r in rows.select("load_no").distinct().orderBy("load_no").limit(2).collect()]
        if len(smallest) < 2:
            raise ValueError("fewer than two loads are present")
        first_load, second_load = smallest
    if not first_load < second_load:
        raise ValueError("the first load must come before the second")
    stored = rows.where(F.col("load_no") == first_load)
    incoming = rows.where(F.col("load_no") == second_load)
    return union_by_name(stored, incoming)


# ---------------------------------------------------------------- queries over a data folder

def query_merge_region_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_region_reports(read_table(spark, data_dir, "region_reports"))


def query_merge_day_totals(spark, data_dir):
    return merge_day_totals(read_table(spark, data_dir, "day_totals"))


def query_merge_county_daily(spark, data_dir):
    return merge_county_daily(read_table(spark, data_dir, "county_daily"))


def query_merge_province_daily(spark, data_dir):
    return merge_province_daily(read_table(spark, data_dir, "province_daily"))


def query_merge_province_daily_null_match(spark, data_dir):
    return merge_province_daily(read_table(spark, data_dir, "province_daily"), null_keys="match")


def query_upsert_region_reports_latest(spark, data_dir):
    return merge_region_reports(read_table(spark, data_dir, "region_reports"), keep="last")


def query_upsert_day_totals_latest(spark, data_dir):
    return merge_day_totals(read_table(spark, data_dir, "day_totals"), keep="last")


def query_union_loads(spark, data_dir, first_load=None, second_load=None):
    return stack_loads(read_table(spark, data_dir, "region_reports"), first_load, second_load)


def query_anti_join_earlier(spark, data_dir):
    """All loads of the country statistics, minus rows with an earlier same-name row."""
    rows = read_table(spark, data_dir, "region_reports")
    return drop_if_earlier(rows, rows, REGION_KEY)


def query_distinct_rows(spark, data_dir):
    return distinct_rows(read_table(spark, data_dir, "day_totals"))


def query_superseded_rows(spark, data_dir):
    trends = read_table(spark, data_dir, "trend_rows")
    out = superseded_rows(trends, ["country", "video_id"], order_cols=["load_no", "row_no"],
                          row_id_cols=["load_no", "source_file", "row_no"])
    return out.select("load_no", "source_file", "row_no", "country", "video_id", "kept_load_no", "kept_row_no")


# ---------------------------------------------------------------- DuckDB statements of the results, used by the tests

def keep_one_sql(table: str, keys: list[str], others: list[str], keep: str = "first", null_match: bool = False) -> str:
    """DuckDB statement of the keyed merge, for comparing results in tests."""
    direction = "ASC" if keep == "first" else "DESC"
    part = ", ".join(f'"{k}"' for k in keys)
    if not null_match:
        cond = " OR ".join(f'"{k}" IS NULL' for k in keys)
        struct = ", ".join(f'"{c}": "{c}"' for c in others)
        part += f", CASE WHEN {cond} THEN {{{struct}}} END"
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {part} "
            f"ORDER BY load_no {direction}, row_no {direction}) AS rn FROM {table}) WHERE rn = 1")


_REGION_OTHERS = ["continent", "population", "total_cases", "new_cases", "total_deaths", "new_deaths",
                  "total_recovered", "new_recovered", "active_cases", "serious_critical", "tot_cases_per_1m_pop",
                  "deaths_per_1m_pop", "total_tests", "tests_per_1m_pop", "who_region"]
_DAY_OTHERS = ["confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths", "new_recovered",
               "deaths_per_100_cases", "recovered_per_100_cases", "deaths_per_100_recovered", "no_of_countries"]
_COUNTY_OTHERS = ["uid", "iso2", "iso3", "code3", "fips", "country_region", "lat", "long_", "combined_key",
                  "confirmed", "deaths"]
_PROVINCE_OTHERS = ["lat", "long", "confirmed", "deaths", "recovered", "active", "who_region"]

MERGE_REGION_REPORTS_SQL = keep_one_sql("region_reports", REGION_KEY, _REGION_OTHERS)
UPSERT_REGION_REPORTS_SQL = keep_one_sql("region_reports", REGION_KEY, _REGION_OTHERS, keep="last")
MERGE_DAY_TOTALS_SQL = keep_one_sql("day_totals", DAY_KEY, _DAY_OTHERS)
UPSERT_DAY_TOTALS_SQL = keep_one_sql("day_totals", DAY_KEY, _DAY_OTHERS, keep="last")
MERGE_COUNTY_DAILY_SQL = keep_one_sql("county_daily", COUNTY_KEY, _COUNTY_OTHERS)
MERGE_PROVINCE_DAILY_SQL = keep_one_sql("province_daily", PROVINCE_KEY, _PROVINCE_OTHERS)
MERGE_PROVINCE_DAILY_NULL_MATCH_SQL = keep_one_sql("province_daily", PROVINCE_KEY, _PROVINCE_OTHERS, null_match=True)

DISTINCT_DAY_TOTALS_SQL = f"""
SELECT first.load_no AS load_no, first.row_no AS row_no, report_date, {", ".join(_DAY_OTHERS)}
FROM (SELECT MIN({{load_no: load_no, row_no: row_no}}) AS first, report_date, {", ".join(_DAY_OTHERS)}
      FROM day_totals GROUP BY ALL)
"""

UNION_LOADS_SQL = """
WITH l AS (SELECT DISTINCT load_no FROM region_reports ORDER BY load_no LIMIT 2)
SELECT * FROM region_reports WHERE load_no = (SELECT MIN(load_no) FROM l)
UNION ALL
SELECT * FROM region_reports WHERE load_no = (SELECT MAX(load_no) FROM l)
"""

SUPERSEDED_ROWS_SQL = """
WITH k AS (SELECT * FROM trend_rows WHERE country IS NOT NULL AND video_id IS NOT NULL),
kept AS (SELECT country, video_id, MIN({load_no: load_no, row_no: row_no, source_file: source_file}) AS m
         FROM k GROUP BY country, video_id)
SELECT DISTINCT k.load_no, k.source_file, k.row_no, k.country, k.video_id,
       kept.m.load_no AS kept_load_no, kept.m.row_no AS kept_row_no
FROM k JOIN kept USING (country, video_id)
WHERE NOT (k.load_no = kept.m.load_no AND k.row_no = kept.m.row_no AND k.source_file = kept.m.source_file)
"""

ANTI_JOIN_EARLIER_SQL = """
SELECT * FROM region_reports a
WHERE NOT EXISTS (SELECT 1 FROM region_reports b WHERE b.country_region = a.country_region
                  AND (b.load_no < a.load_no OR (b.load_no = a.load_no AND b.row_no < a.row_no)))
"""
