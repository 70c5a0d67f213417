"""Yearly statistics by country, sex and age band: totals and rates per 100,000.

Groups are small (country x year), so rates and rankings work on aggregated
rows; the only windows run over at most one row per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.operators.tables import filter_equals, sum_by, top_k_per_group
from lakebatch.sources.files import table_job

REFERENCE_YEAR = 1991


def yearly_totals_by_sex(df: DataFrame, year: int = REFERENCE_YEAR) -> DataFrame:
    """For one year, ``total`` of ``suicides_no`` per exact sex value."""
    return sum_by(filter_equals(df, "year", year), ["sex"], "suicides_no", "total")


def yearly_totals_all_years(df: DataFrame) -> DataFrame:
    return (df.groupBy("year", "sex")
            .agg(F.sum("suicides_no").cast("bigint").alias("total"),
                 F.count(F.lit(1)).alias("rows")))


def _countable(df: DataFrame) -> DataFrame:
    """Distinct rows that have a year, a count and a population."""
    return (df.distinct()
            .where(F.col("year").isNotNull() & F.col("suicides_no").isNotNull()
                   & F.col("population").isNotNull()))


def rates_per_100k(df: DataFrame) -> DataFrame:
    """Deaths, population and rate per 100,000 per country and year.

    Exact repeats count once; rows need a year, a count and a population.
    """
    agg = (_countable(df).groupBy("country", "year")
           .agg(F.sum("suicides_no").cast("bigint").alias("deaths"),
                F.sum("population").cast("bigint").alias("population")))
    rate = F.when(F.col("population") != F.lit(0),
                  F.col("deaths") * F.lit(100000.0) / F.col("population"))
    return agg.withColumn("rate", rate)


def age_standardised_rates(df: DataFrame) -> DataFrame:
    """Rate per 100,000 by country and year, freed from differences in age structure.

    Each age band's rate is weighted by the band's share of the whole population
    in the table, so a country with many old people is compared as if it had the
    common make-up.  Country-years that lack a band, or its population, have no
    comparable rate and are left out.
    """
    bands = (_countable(df).groupBy("country", "year", "age")
             .agg(F.sum("suicides_no").alias("deaths"), F.sum("population").alias("population")))
    every = Window.partitionBy()
    weights = (bands.groupBy("age").agg(F.sum("population").alias("_people"))
               .select("age", (F.col("_people") / F.sum("_people").over(every)).alias("weight"),
                       F.count(F.lit(1)).over(every).alias("bands")))
    share = F.col("weight") * F.col("deaths") * F.lit(100000.0) / F.col("population")
    return (bands.where(F.col("population") > 0).join(weights, "age").groupBy("country", "year")
            .agg(F.sum(share).alias("rate"), F.count(F.lit(1)).alias("_has"), F.max("bands").alias("_all"))
            .where(F.col("_has") == F.col("_all")).select("country", "year", "rate"))


def rate_change_by_country(df: DataFrame) -> DataFrame:
    """Change of each country's rate against the year before (no row after a gap)."""
    last = F.lag(F.struct("year", "rate")).over(Window.partitionBy("country").orderBy("year"))
    return (rates_per_100k(df).where(F.col("rate").isNotNull()).withColumn("_last", last)
            .where(F.col("_last.year") == F.col("year") - 1)
            .select("country", "year", F.col("_last.rate").alias("prev_rate"), "rate",
                    (F.col("rate") - F.col("_last.rate")).alias("change")))


def top_countries_by_rate(df: DataFrame, k: int = 10) -> DataFrame:
    rates = rates_per_100k(df).where(F.col("rate").isNotNull())
    best = top_k_per_group(rates, k, ["year"], [F.col("rate").desc(), F.col("country").asc()])
    return best.select("year", "rank", "country", "rate")


def normalized_sex(c="sex") -> F.Column:
    s = F.lower(F.trim(F.col(c)))
    return (F.when(s.isin("male", "m"), F.lit("male"))
            .when(s.isin("female", "f"), F.lit("female")).otherwise(F.lit("unknown")))


def totals_by_age_and_sex(df: DataFrame) -> DataFrame:
    return (df.groupBy("age", normalized_sex().alias("sex_norm"))
            .agg(F.sum("suicides_no").cast("bigint").alias("total"),
                 F.sum("population").cast("bigint").alias("population")))


def sex_value_audit(df: DataFrame) -> DataFrame:
    return (df.groupBy("sex").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("canonical", F.coalesce(F.col("sex").isin("male", "female"), F.lit(False))))




yearly_totals_by_sex_job = table_job(yearly_totals_by_sex, "mortality_stats")
yearly_totals_all_years_job = table_job(yearly_totals_all_years, "mortality_stats")
rate_per_100k_by_country_year_job = table_job(rates_per_100k, "mortality_stats")
age_standardised_rates_job = table_job(age_standardised_rates, "mortality_stats")
rate_change_by_country_job = table_job(rate_change_by_country, "mortality_stats")
top_countries_by_rate_job = table_job(top_countries_by_rate, "mortality_stats")
totals_by_age_and_sex_job = table_job(totals_by_age_and_sex, "mortality_stats")
sex_value_audit_job = table_job(sex_value_audit, "mortality_stats")


# -- reference SQL (DuckDB) over the landed table ----------------------------------------

YEARLY_TOTALS_BY_SEX_SQL = """
SELECT sex, SUM(suicides_no)::BIGINT AS total FROM mortality_stats WHERE year = 1991 GROUP BY 1"""

YEARLY_TOTALS_ALL_YEARS_SQL = """
SELECT year, sex, SUM(suicides_no)::BIGINT AS total, COUNT(*)::BIGINT AS rows
FROM mortality_stats GROUP BY ALL"""

RATE_PER_100K_SQL = """
SELECT country, year, SUM(suicides_no)::BIGINT AS deaths, SUM(population)::BIGINT AS population,
       CASE WHEN SUM(population) <> 0 THEN SUM(suicides_no) * 100000.0 / SUM(population) END AS rate
FROM (SELECT DISTINCT * FROM mortality_stats)
WHERE year IS NOT NULL AND suicides_no IS NOT NULL AND population IS NOT NULL
GROUP BY ALL"""

AGE_STANDARDISED_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM mortality_stats
           WHERE year IS NOT NULL AND suicides_no IS NOT NULL AND population IS NOT NULL),
     w AS (SELECT age, SUM(population) / (SELECT SUM(population) FROM r) AS weight FROM r GROUP BY 1),
     c AS (SELECT DISTINCT country, year FROM r),
     b AS (SELECT country, year, age, weight,
                  (SELECT SUM(suicides_no) * 100000.0 / NULLIF(SUM(population), 0) FROM r
                   WHERE r.country = c.country AND r.year = c.year AND r.age = w.age) AS rate
           FROM c CROSS JOIN w)
SELECT country, year, SUM(weight * rate) AS rate FROM b GROUP BY ALL HAVING COUNT(rate) = COUNT(*)"""

RATE_CHANGE_BY_COUNTRY_SQL = f"""
WITH r AS ({RATE_PER_100K_SQL})
SELECT a.country, a.year, b.rate AS prev_rate, a.rate, a.rate - b.rate AS change
FROM r a JOIN r b ON a.country = b.country AND a.year = b.year + 1
WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL"""

TOP_COUNTRIES_BY_RATE_SQL = f"""
WITH r AS ({RATE_PER_100K_SQL}),
     k AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY rate DESC, country) AS INTEGER)
                  AS rank, country, rate FROM r WHERE rate IS NOT NULL)
SELECT * FROM k WHERE rank <= 10"""

TOTALS_BY_AGE_AND_SEX_SQL = """
SELECT age, CASE WHEN lower(trim(sex)) IN ('male', 'm') THEN 'male'
                 WHEN lower(trim(sex)) IN ('female', 'f') THEN 'female' ELSE 'unknown' END AS sex_norm,
       SUM(suicides_no)::BIGINT AS total, SUM(population)::BIGINT AS population
FROM mortality_stats GROUP BY ALL"""

SEX_VALUE_AUDIT_SQL = """
SELECT sex, COUNT(*)::BIGINT AS rows, COALESCE(sex IN ('male', 'female'), false) AS canonical
FROM mortality_stats GROUP BY 1"""
