"""Country indicators: reconcile an energy spreadsheet export, GDP history and a publication ranking, and
answer analytic questions on the joined table.

The three inputs are fixed-size reference tables (one row per territory), so the plans below are small;
they are still written as ordinary DataFrame plans (filters and projections reach the Parquet scan, joins
are picked by Catalyst). The spreadsheet cut (drop the preamble and footnote rows by position) numbers the
rows with one ordered window, which is bounded by the size of a spreadsheet sheet.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import decimal_text_to_double, remap_exact, row_mean, safe_divide
from quarry.sources.tables import read_table

# Spreadsheet layout of the energy export: preamble rows before the table and footnote rows after it.
ENERGY_PREAMBLE_ROWS = 17
ENERGY_FOOTER_ROWS = 38
PETAJOULE_TO_GIGAJOULE = 1_000_000
# Long official names in the energy export and the short names the other sources use.
ENERGY_NAME_FIXES = {
    "Republic of Valmora": "Valmora",
    "United Cantons of Eskeland": "Eskeland",
    "Federated Realm of Aldoria and the Southern Marches": "Aldoria",
    "Tirsa, Free Port Territory of the Delmar Coast": "Tirsa",
}
# Short official styles in the GDP history and the names the other sources use.
GDP_NAME_FIXES = {
    "Valmora, Rep.": "Valmora",
    "Korvath, Cmwlth.": "Korvath",
    "Tirsa FPT, Delmar": "Tirsa",
}
FIRST_YEAR, LAST_YEAR = 2006, 2015
TOP_RANKS = 15
YEAR_COLUMN = re.compile(r"^y(\d{4})$")

RANKING_COLUMNS = ["rank", "documents", "citable_documents", "citations", "self_citations",
                   "citations_per_document", "h_index"]
ENERGY_COLUMNS = ["energy_supply", "energy_supply_per_capita", "renewable_pct"]


def year_columns(columns, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> list[tuple[str, int]]:
    """(column, year) for columns named y followed by four digits with the year in [first, last]."""
    out = []
    for c in columns:
        m = YEAR_COLUMN.match(c)
        if m and first <= int(m.group(1)) <= last:
            out.append((c, int(m.group(1))))
    return out


# ------------------------------------------------------------------------------------------- operators
def clean_energy_df(energy: DataFrame, preamble: int = ENERGY_PREAMBLE_ROWS,
                    footer: int = ENERGY_FOOTER_ROWS,
                    renames: dict[str, str] = ENERGY_NAME_FIXES) -> DataFrame:
    w = Window.orderBy("row_num")
    numbered = energy.select("*", F.row_number().over(w).alias("_pos"),
                             F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    kept = numbered.where((F.col("_pos") > preamble) & (F.col("_pos") <= F.col("_n") - footer))
    name = F.regexp_replace(F.regexp_replace("country", r"\p{Nd}", ""), r"(?s) \(.*", "")
    return kept.select(
        "row_num",
        remap_exact(name, renames).alias("country"),
        (decimal_text_to_double("energy_supply") * PETAJOULE_TO_GIGAJOULE).alias("energy_supply"),
        decimal_text_to_double("energy_supply_per_capita").alias("energy_supply_per_capita"),
        decimal_text_to_double("renewable_pct").alias("renewable_pct"))


def reconcile_df(ranking: DataFrame, energy_clean: DataFrame, gdp: DataFrame,
                 top: int = TOP_RANKS) -> DataFrame:
    years = [c for c, _ in year_columns(gdp.columns)]
    gdp_sel = gdp.select(remap_exact("country_name", GDP_NAME_FIXES).alias("country"), *years)
    # The cut to the top ranks comes before the joins, so fewer than ``top`` rows may remain.
    top_rows = ranking.where(F.col("rank").between(1, top)).select("country", *RANKING_COLUMNS)
    return (top_rows.join(energy_clean.select("country", *ENERGY_COLUMNS), "country", "inner")
            .join(gdp_sel, "country", "inner")
            .select("country", *RANKING_COLUMNS, *ENERGY_COLUMNS, *years))


def with_population(df: DataFrame) -> DataFrame:
    return df.withColumn("population", safe_divide("energy_supply", "energy_supply_per_capita"))


def average_gdp_df(reconciled: DataFrame) -> DataFrame:
    years = [c for c, _ in year_columns(reconciled.columns)]
    ranked = reconciled.select("country", row_mean(years).alias("avg_gdp"))
    # At most ``TOP_RANKS`` rows reach this window.
    w = Window.orderBy(F.col("avg_gdp").desc_nulls_last(), F.col("country").asc())
    return ranked.select("country", "avg_gdp", F.row_number().over(w).alias("position"))


# ------------------------------------------------------------------------------------------------ jobs
def _inputs(spark: SparkSession, data_dir: str):
    ranking = read_table(spark, data_dir, "journal_ranking")
    energy = clean_energy_df(read_table(spark, data_dir, "energy_supply"))
    gdp = read_table(spark, data_dir, "gdp_history")
    return ranking, energy, gdp


def energy_table_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_energy_df(read_table(spark, data_dir, "energy_supply"))


def reconcile_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_df(*_inputs(spark, data_dir))


def top15_avg_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_gdp_df(reconcile_indicators(spark, data_dir))


def gdp_change_sixth(spark: SparkSession, data_dir: str, position: int = 6) -> DataFrame:
    rec = reconcile_indicators(spark, data_dir)
    nth = average_gdp_df(rec).where(F.col("position") == position).select("country")
    return (nth.join(rec, "country", "inner")
            .select("country", (F.col(f"y{LAST_YEAR}") - F.col(f"y{FIRST_YEAR}")).alias("gdp_change")))


def max_self_citation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = reconcile_indicators(spark, data_dir)
    ratio = rec.select("country", safe_divide("self_citations", "citations").alias("ratio"))
    return (ratio.where(F.col("ratio").isNotNull())
            .orderBy(F.col("ratio").desc(), F.col("country").asc()).limit(1))


def third_largest_population(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    pop = with_population(reconcile_indicators(spark, data_dir)).select("country", "population")
    return (pop.where(F.col("population").isNotNull())
            .orderBy(F.col("population").desc(), F.col("country").asc())
            .offset(n - 1).limit(1))


def citable_docs_energy_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = with_population(reconcile_indicators(spark, data_dir))
    pairs = (rec.select(safe_divide("citable_documents", "population").alias("x"),
                        F.col("energy_supply_per_capita").alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"),
                      F.var_pop("y").alias("vy"), F.corr("x", "y").alias("r"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select(F.when(ok, F.col("r")).alias("correlation"))


def region_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ranking, energy, gdp = _inputs(spark, data_dir)
    rec = with_population(reconcile_df(ranking, energy, gdp))
    regions = ranking.select("country", "region")
    pop = F.col("population")
    return (rec.join(regions, "country", "inner")
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("size"),
                 F.coalesce(F.sum(pop), F.lit(0.0)).alias("sum"),
                 F.avg(pop).alias("mean"),
                 F.when(F.count(pop) < 2, F.lit(0.0)).otherwise(F.stddev_samp(pop)).alias("std")))


def gdp_year_range_long(spark: SparkSession, data_dir: str) -> DataFrame:
    gdp = read_table(spark, data_dir, "gdp_history")
    years = year_columns(gdp.columns)
    long = gdp.unpivot(["country_name"], [c for c, _ in years], "_col", "gdp")
    return long.select("country_name", F.substring("_col", 2, 4).cast("int").alias("year"),
                       F.col("gdp").cast("double").alias("gdp"))


# ------------------------------------------------------------------------------------- reference SQL
def _case_map(expr: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {expr} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE {expr} END"


def _num_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


_YEARS_SQL = ", ".join(f"y{y}" for y in range(FIRST_YEAR, LAST_YEAR + 1))
_NAME_SQL = r"regexp_replace(regexp_replace(country, '\p{Nd}', '', 'g'), '(?s) \(.*', '')"

ENERGY_TABLE_CLEAN_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (ORDER BY row_num) AS pos, count(*) OVER () AS n FROM energy_supply)
SELECT row_num,
       {_case_map(_NAME_SQL, ENERGY_NAME_FIXES)} AS country,
       {_num_sql('energy_supply')} * {PETAJOULE_TO_GIGAJOULE} AS energy_supply,
       {_num_sql('energy_supply_per_capita')} AS energy_supply_per_capita,
       {_num_sql('renewable_pct')} AS renewable_pct
FROM e WHERE pos > {ENERGY_PREAMBLE_ROWS} AND pos <= n - {ENERGY_FOOTER_ROWS}"""

_RECONCILED_CTE_SQL = f"""
energy AS ({ENERGY_TABLE_CLEAN_SQL.replace('WITH e AS', 'WITH e2 AS').replace('FROM e WHERE', 'FROM e2 WHERE')}),
gdp AS (SELECT {_case_map('country_name', GDP_NAME_FIXES)} AS country, {_YEARS_SQL} FROM gdp_history),
rec AS (
  SELECT r.country, r.rank, r.documents, r.citable_documents, r.citations, r.self_citations,
         r.citations_per_document, r.h_index, e.energy_supply, e.energy_supply_per_capita, e.renewable_pct,
         {', '.join(f'g.y{y}' for y in range(FIRST_YEAR, LAST_YEAR + 1))}
  FROM (SELECT * FROM journal_ranking WHERE rank BETWEEN 1 AND {TOP_RANKS}) r
  JOIN energy e ON e.country = r.country
  JOIN gdp g ON g.country = r.country),
pop AS (SELECT *, CASE WHEN energy_supply_per_capita <> 0 THEN energy_supply / energy_supply_per_capita END
               AS population FROM rec),
avg_gdp AS (
  SELECT country, avg_gdp, row_number() OVER (ORDER BY avg_gdp DESC NULLS LAST, country ASC) AS position
  FROM (SELECT country, (SELECT avg(v) FROM unnest([{_YEARS_SQL}]) AS t(v)) AS avg_gdp FROM rec))
"""

RECONCILE_INDICATORS_SQL = f"WITH {_RECONCILED_CTE_SQL} SELECT * FROM rec"
TOP15_AVG_GDP_SQL = f"WITH {_RECONCILED_CTE_SQL} SELECT country, avg_gdp, CAST(position AS INTEGER) AS position FROM avg_gdp"
GDP_CHANGE_SIXTH_SQL = f"""WITH {_RECONCILED_CTE_SQL}
SELECT a.country, r.y{LAST_YEAR} - r.y{FIRST_YEAR} AS gdp_change
FROM avg_gdp a JOIN rec r ON r.country = a.country WHERE a.position = 6"""
MAX_SELF_CITATION_RATIO_SQL = f"""WITH {_RECONCILED_CTE_SQL}
SELECT country, ratio FROM (
  SELECT country, CASE WHEN citations <> 0 THEN self_citations / citations END AS ratio FROM rec)
WHERE ratio IS NOT NULL ORDER BY ratio DESC, country ASC LIMIT 1"""
THIRD_LARGEST_POPULATION_SQL = f"""WITH {_RECONCILED_CTE_SQL}
SELECT country, population FROM pop WHERE population IS NOT NULL
ORDER BY population DESC, country ASC LIMIT 1 OFFSET 2"""
CITABLE_DOCS_ENERGY_CORR_SQL = f"""WITH {_RECONCILED_CTE_SQL},
pairs AS (SELECT CASE WHEN population <> 0 THEN citable_documents / population END AS x,
                 energy_supply_per_capita AS y FROM pop)
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL"""
REGION_POPULATION_STATS_SQL = f"""WITH {_RECONCILED_CTE_SQL}
SELECT j.region, count(*) AS size, CAST(coalesce(sum(p.population), 0) AS DOUBLE) AS sum,
       avg(p.population) AS mean,
       CASE WHEN count(p.population) < 2 THEN 0.0 ELSE stddev_samp(p.population) END AS std
FROM pop p JOIN journal_ranking j ON j.country = p.country
GROUP BY j.region"""
GDP_YEAR_RANGE_LONG_SQL = f"""
SELECT country_name, CAST(substr(col, 2, 4) AS INTEGER) AS year, CAST(gdp AS DOUBLE) AS gdp
FROM (SELECT country_name, {_YEARS_SQL} FROM gdp_history)
     UNPIVOT INCLUDE NULLS (gdp FOR col IN ({_YEARS_SQL}))"""
