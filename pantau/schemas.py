"""Schemas of the input and output tables.

Column names follow the source system (Indonesian). Money is DECIMAL(20,2) in the
facts and balances and DECIMAL(38,2) once summed; borrower counts are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)
MONEY_SUM = T.DecimalType(38, 2)

# The 16 fact columns, in the order the records feed delivers them.
FACT_COLUMNS = [
    "bulan", "debitur", "groupsektor", "jenisakad", "jk", "kabkota", "linkage",
    "pembiayaan", "penyalur", "penyaluran", "provinsi", "sektor", "skema", "tahun",
    "tenor", "usia",
]

FACT_TYPES = {
    "bulan": T.IntegerType(),
    "debitur": T.LongType(),
    "penyaluran": MONEY,
    "tahun": T.IntegerType(),
}

FACT_SCHEMA = T.StructType(
    [T.StructField(c, FACT_TYPES.get(c, T.StringType())) for c in FACT_COLUMNS]
)

# Text columns of the facts, i.e. every fact column but the four numeric ones.
FACT_TEXT_COLUMNS = [c for c in FACT_COLUMNS if c not in FACT_TYPES]

# The five dimensions shown as charts on the dashboard, and the dormant sixth.
CHART_DIMENSIONS = ["jk", "usia", "tenor", "jenisakad", "skema"]
FINANCING_DIMENSION = "pembiayaan"
ALL_CHART_DIMENSIONS = CHART_DIMENSIONS + [FINANCING_DIMENSION]

FEED_FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("cod", T.DateType()),
    T.StructField("req_year", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
    T.StructField("endpoint", T.StringType()),
])

FEED_RECORDS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("record", T.StringType()),
])

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("announced_records", T.LongType()),
])

OUTSTANDING_SCHEMA = T.StructType([
    T.StructField("periode", T.DateType()),
    T.StructField("penyalur", T.StringType()),
    T.StructField("provinsi", T.StringType()),
    T.StructField("debituraktif", T.LongType()),
    T.StructField("oslpenyaluran", MONEY),
    T.StructField("totalpencairan", MONEY),
    T.StructField("oslpembiayaan", MONEY),
])

COORDINATE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

TARGETS_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ttldata", T.LongType()),
])

DASHBOARD_TOTALS_SCHEMA = T.StructType([
    T.StructField("total_debitur", T.LongType()),
    T.StructField("total_penyaluran", MONEY_SUM),
    T.StructField("total_debitur_aktif", T.LongType()),
    T.StructField("total_penyaluran_osl", MONEY_SUM),
    T.StructField("total_pembiayaan", MONEY_SUM),
    T.StructField("total_pengembalian", MONEY_SUM),
    T.StructField("moddate", T.TimestampType()),
])

DASHBOARD_MAP_SCHEMA = T.StructType([
    T.StructField("nama", T.StringType()),
    T.StructField("debitur", T.LongType()),
    T.StructField("penyaluran", MONEY_SUM),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

DASHBOARD_CHART_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("nama", T.StringType()),
    T.StructField("ttldebitur", T.LongType()),
    T.StructField("ttlpenyaluran", MONEY_SUM),
    T.StructField("persentase", T.IntegerType()),
    T.StructField("tahun", T.StringType()),
])

JOB_FLAGS_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Table name -> schema for every table the jobs read or publish.
TABLE_SCHEMAS = {
    "disbursements_history": FACT_SCHEMA,
    "disbursements_current": FACT_SCHEMA,
    "feed_fetches": FEED_FETCHES_SCHEMA,
    "feed_records": FEED_RECORDS_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "outstanding_balances": OUTSTANDING_SCHEMA,
    "province_coordinates": COORDINATE_SCHEMA,
    "targets": TARGETS_SCHEMA,
    "dashboard_totals": DASHBOARD_TOTALS_SCHEMA,
    "dashboard_map": DASHBOARD_MAP_SCHEMA,
    "dashboard_chart": DASHBOARD_CHART_SCHEMA,
    "job_flags": JOB_FLAGS_SCHEMA,
}

# Shape of every chart-style result: one row per (dimension, category, year label).
BREAKDOWN_COLUMNS = ["type", "nama", "tahun", "ttldebitur", "ttlpenyaluran", "persentase"]
