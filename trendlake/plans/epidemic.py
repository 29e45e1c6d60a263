"""Epidemic analytics over the stored country statistics and daily global totals.

The stored tables are the merged state of every load: ``merge_region_reports`` keeps each
region's first delivered row (the table as loads leave it), ``keep='last'`` keeps the latest
revised figures instead. Reports are small aggregates or top-k lists, planned as partial/final
aggregates and ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import percent_of
from trendlake.operators.merge import merge_by_key
from trendlake.operators.topk import top_k
from trendlake.plans.loads import (
    MERGE_DAY_TOTALS_SQL,
    MERGE_REGION_REPORTS_SQL,
    UPSERT_REGION_REPORTS_SQL,
    merge_day_totals,
    merge_region_reports,
)
from trendlake.sources.tables import read_table

# The aggregate row of the country statistics; left out of the per-country rankings only.
WORLD = "World"


def global_totals(countries: DataFrame) -> DataFrame:
    """Sums of cases, deaths, recoveries and active cases over all rows (NULL when no values)."""
    return countries.agg(
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
        F.sum("total_recovered").alias("total_recovered"),
        F.sum("active_cases").alias("active_cases"),
    )


def daily_trends(days: DataFrame) -> DataFrame:
    """New cases, deaths and recoveries summed per report date text, dates ascending, NULL last."""
    sums = days.groupBy(F.col("report_date").alias("date")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.sum("new_recovered").alias("new_recovered"),
    )
    return sums.orderBy(F.col("date").asc_nulls_last())


def _ranked_countries(countries: DataFrame, k: int, exclude: str | None = WORLD, ties: Sequence[str] = ()) -> DataFrame:
    named = countries.where(F.col("country_region").isNotNull())
    if exclude is not None:
        named = named.where(F.col("country_region") != F.lit(exclude))
    order = [F.col("total_cases").desc_nulls_last(), F.col("country_region").asc(), *map(F.col, ties)]
    return top_k(named, order, k)


def top_countries(countries: DataFrame, k: int = 20, exclude: str | None = WORLD, ties: Sequence[str] = ()) -> DataFrame:
    """The k regions with most cases (exact name 'World' and NULL names left out), per-population share.

    Rows of one name and number of cases are ordered by the columns ``ties``.
    """
    ranked = _ranked_countries(countries, k, exclude, ties)
    return ranked.select(
        "rank", "country_region", "total_cases", "total_deaths", "total_recovered", "active_cases", "population",
        percent_of("total_cases", "population").alias("cases_per_population"),
    )


def outcome_rates(countries: DataFrame, min_cases: int = 1000, k: int = 20, ties: Sequence[str] = ()) -> DataFrame:
    """Recovery and death rates of the k regions with most cases above ``min_cases`` ('World' included)."""
    above = countries.where(F.col("total_cases") > F.lit(min_cases))
    order = [F.col("total_cases").desc(), F.col("country_region").asc_nulls_last(), *map(F.col, ties)]
    ranked = top_k(above, order, k)
    return ranked.select(
        "rank", "country_region",
        percent_of("total_recovered", "total_cases").alias("recovery_rate"),
        percent_of("total_deaths", "total_cases").alias("death_rate"),
    )


def country_report(countries: DataFrame, k: int = 20, exclude: str | None = WORLD) -> DataFrame:
    """Top regions by cases with per-population share and recovery and death rates, in one pass."""
    ranked = _ranked_countries(countries, k, exclude)
    return ranked.select(
        "rank", "country_region", "total_cases", "population",
        percent_of("total_cases", "population").alias("cases_per_population"),
        percent_of("total_recovered", "total_cases").alias("recovery_rate"),
        percent_of("total_deaths", "total_cases").alias("death_rate"),
    )


def continent_totals(countries: DataFrame, exclude: str | None = WORLD) -> DataFrame:
    """Per continent: regions, and sums of cases, deaths, recoveries and active cases.

    The aggregate row (exact name 'World') is left out, so continents add up to the regions only.
    """
    rows = countries
    if exclude is not None:
        rows = rows.where(F.col("country_region").isNull() | (F.col("country_region") != F.lit(exclude)))
    return rows.groupBy("continent").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
        F.sum("total_recovered").alias("total_recovered"),
        F.sum("active_cases").alias("active_cases"),
    )


# ---------------------------------------------------------------- queries over a data folder

def _stored_countries(spark: SparkSession, data_dir: str, keep: str = "first") -> DataFrame:
    return merge_region_reports(read_table(spark, data_dir, "region_reports"), keep=keep)


def query_covid_global_totals(spark, data_dir):
    return global_totals(_stored_countries(spark, data_dir))


def query_covid_global_totals_latest(spark, data_dir):
    return global_totals(_stored_countries(spark, data_dir, keep="last"))


def query_covid_daily_trends(spark, data_dir):
    return daily_trends(merge_day_totals(read_table(spark, data_dir, "day_totals")))


def query_covid_top_countries(spark, data_dir, k=20):
    return top_countries(_stored_countries(spark, data_dir), k)


def query_covid_top_countries_latest(spark, data_dir, k=20):
    return top_countries(_stored_countries(spark, data_dir, keep="last"), k)


def query_covid_outcome_rates(spark, data_dir, min_cases=1000, k=20):
    return outcome_rates(_stored_countries(spark, data_dir), min_cases, k)


def query_covid_country_report(spark, data_dir, k=20):
    return country_report(_stored_countries(spark, data_dir), k)


def query_covid_continent_totals(spark, data_dir):
    return continent_totals(_stored_countries(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the results, used by the tests

def _pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN NULL ELSE CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) * 100.0 END"


def _totals_sql(stored: str) -> str:
    return (f"SELECT CAST(SUM(total_cases) AS BIGINT) AS total_cases, CAST(SUM(total_deaths) AS BIGINT) AS total_deaths, "
            f"CAST(SUM(total_recovered) AS BIGINT) AS total_recovered, CAST(SUM(active_cases) AS BIGINT) AS active_cases "
            f"FROM ({stored})")


def _top_sql(stored: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cases DESC NULLS LAST, country_region) AS INTEGER) AS rank,
       country_region, total_cases, total_deaths, total_recovered, active_cases, population,
       {_pct_sql('total_cases', 'population')} AS cases_per_population
FROM ({stored}) WHERE country_region IS NOT NULL AND country_region <> 'World'
ORDER BY rank LIMIT 20
"""


GLOBAL_TOTALS_SQL = _totals_sql(MERGE_REGION_REPORTS_SQL)
GLOBAL_TOTALS_LATEST_SQL = _totals_sql(UPSERT_REGION_REPORTS_SQL)
TOP_COUNTRIES_SQL = _top_sql(MERGE_REGION_REPORTS_SQL)
TOP_COUNTRIES_LATEST_SQL = _top_sql(UPSERT_REGION_REPORTS_SQL)

DAILY_TRENDS_SQL = f"""
SELECT report_date AS date, CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
       CAST(SUM(new_recovered) AS BIGINT) AS new_recovered
FROM ({MERGE_DAY_TOTALS_SQL}) GROUP BY report_date ORDER BY date NULLS LAST
"""

OUTCOME_RATES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cases DESC, country_region NULLS LAST) AS INTEGER) AS rank,
       country_region, {_pct_sql('total_recovered', 'total_cases')} AS recovery_rate,
       {_pct_sql('total_deaths', 'total_cases')} AS death_rate
FROM ({MERGE_REGION_REPORTS_SQL}) WHERE total_cases > 1000 ORDER BY rank LIMIT 20
"""

COUNTRY_REPORT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cases DESC NULLS LAST, country_region) AS INTEGER) AS rank,
       country_region, total_cases, population, {_pct_sql('total_cases', 'population')} AS cases_per_population,
       {_pct_sql('total_recovered', 'total_cases')} AS recovery_rate,
       {_pct_sql('total_deaths', 'total_cases')} AS death_rate
FROM ({MERGE_REGION_REPORTS_SQL}) WHERE country_region IS NOT NULL AND country_region <> 'World'
ORDER BY rank LIMIT 20
"""

CONTINENT_TOTALS_SQL = f"""
SELECT continent, COUNT(*) AS regions, CAST(SUM(total_cases) AS BIGINT) AS total_cases,
       CAST(SUM(total_deaths) AS BIGINT) AS total_deaths, CAST(SUM(total_recovered) AS BIGINT) AS total_recovered,
       CAST(SUM(active_cases) AS BIGINT) AS active_cases
FROM ({MERGE_REGION_REPORTS_SQL}) WHERE country_region IS NULL OR country_region <> 'World'
GROUP BY continent
"""


# ---------------------------------------------------------------- daily series per country

def country_daily(provinces: DataFrame) -> DataFrame:
    """Daily totals and new figures per country, from the latest row of each province and date.

    Dates are those written yyyy-MM-dd; a missing province is one of its own. New figures compare
    with the country's previous date present and may be negative.
    """
    dated = provinces.where(F.col("country_region").isNotNull() & F.col("report_date").rlike(r"\A\d{4}-\d{2}-\d{2}\z")).withColumn(
        "date", F.col("report_date").try_cast("date")).where(F.col("date").isNotNull())
    latest = merge_by_key(dated, ["report_date", "country_region", "province_state"], keep="last", null_keys="match")
    totals = latest.groupBy("country_region", "date").agg(*[F.sum(c).alias(c) for c in ("confirmed", "deaths", "recovered", "active")])
    before = Window.partitionBy("country_region").orderBy("date")
    new = {"new_cases": "confirmed", "new_deaths": "deaths", "new_recovered": "recovered"}
    return totals.select("*", *[(F.col(c) - F.lag(c).over(before)).alias(name) for name, c in new.items()])


COUNTRY_DAILY_SQL = r"""
WITH latest AS (
  SELECT * FROM province_daily
  WHERE country_region IS NOT NULL AND regexp_full_match(report_date, '\d{4}-\d{2}-\d{2}') AND try_cast(report_date AS date) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_date, country_region, province_state ORDER BY load_no DESC, row_no DESC) = 1),
totals AS (
  SELECT country_region, CAST(report_date AS date) AS date, sum(confirmed)::bigint AS confirmed, sum(deaths)::bigint AS deaths,
         sum(recovered)::bigint AS recovered, sum(active)::bigint AS active
  FROM latest GROUP BY 1, 2)
SELECT *, confirmed - lag(confirmed) OVER w AS new_cases, deaths - lag(deaths) OVER w AS new_deaths,
       recovered - lag(recovered) OVER w AS new_recovered
FROM totals WINDOW w AS (PARTITION BY country_region ORDER BY date)"""


def totals_check(day_totals: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per date the reported global totals, the sums of all countries, and how far they lie apart.

    Reported dates may be written yyyy-MM-dd or M/D/YY; the latest row of a date counts.
    """
    text = F.col("report_date")
    parts = F.split(text, "/")
    american = F.concat_ws("-", F.concat(F.lit("20"), F.get(parts, F.lit(2))), F.lpad(F.get(parts, F.lit(0)), 2, "0"), F.lpad(F.get(parts, F.lit(1)), 2, "0"))
    iso = F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text).when(text.rlike(r"\A\d{1,2}/\d{1,2}/\d{2}\z"), american)
    dated = day_totals.withColumn("date", iso.try_cast("date")).where(F.col("date").isNotNull())
    measures = ("confirmed", "deaths", "recovered")
    reported = merge_by_key(dated, ["date"], keep="last").select("date", *[F.col(m).alias(f"reported_{m}") for m in measures])
    summed = country_daily(provinces).groupBy("date").agg(*[F.sum(m).alias(f"summed_{m}") for m in measures])
    return reported.join(summed, "date", "full").select("date", *[c for m in measures for c in (
        F.col(f"reported_{m}"), F.col(f"summed_{m}"), (F.col(f"reported_{m}") - F.col(f"summed_{m}")).alias(f"{m}_gap"))])


def query_covid_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_daily(read_table(spark, data_dir, "province_daily"))


def query_covid_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_check(read_table(spark, data_dir, "day_totals"), read_table(spark, data_dir, "province_daily"))
