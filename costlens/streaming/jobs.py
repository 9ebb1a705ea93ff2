"""Structured Streaming jobs over landed files.

Each job reads its table(s) as a file stream, keeps its progress in a
checkpoint under the shared work folder, and writes through ``foreachBatch``
into write-once folders keyed by the micro-batch id and a run version
(``batch=<id>/run=<version>``). A batch replayed after a failure writes a
newer run, and readers take the newest run of every batch, so a replay
supersedes its earlier output instead of adding to it; nothing is deleted.
Running a job again with no new files processes nothing and leaves the result
unchanged; the result is read from what the batches wrote.

By default the streams run with ``trigger(availableNow=True)``: process what
has landed, then stop; a scheduler (or ``trigger(processingTime=...)``) keeps
them current.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens import catalog
from costlens.functions import geocode as G
from costlens.functions import ids
from costlens.operators.reports import REPORT_COLUMNS, derive_reports
from costlens.operators.reshape import pivot_cells
from costlens.session import lasting_dir
from costlens.sources import store
from costlens.sources.cells import SCHEMAS, TABLES, keep_deliveries, read_cell_table, year_from_file

CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("ccn", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("called_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
])
REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("ccn", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


# ---------------------------------------------------------------------------
# Plumbing


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a table's landed Parquet files.

    A table is either a folder of files (``<folder>/<name>.parquet/``) or one
    file; a single file is streamed from its folder through a name filter.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if store.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_home(spark: SparkSession, job: str, *sources: str) -> str:
    """Stable folder for a job's checkpoint and outputs, one per set of sources."""
    key = hashlib.sha1("|".join(sources).encode()).hexdigest()[:12]
    return f"{lasting_dir(spark)}/streams/{job}-{key}"


def _batch_path(home: str, table: str, batch_id: int) -> str:
    return f"{home}/{table}/batch={batch_id}/run={store.new_version()}"


def _batch_writer(home: str, table: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(_batch_path(home, table, batch_id))
    return write


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything landed so far, then stop."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _read_batches(spark: SparkSession, home: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of every batch of ``table``, each batch from its newest written run."""
    path = f"{home}/{table}"
    fields = [f for f in schema.fields if f.name not in ("batch", "run")]
    if not store.is_folder(spark, path):
        empty = T.StructType(fields + [T.StructField("batch", T.LongType()), T.StructField("run", T.StringType())])
        return spark.createDataFrame([], empty)
    rows = spark.read.schema(T.StructType(fields)).parquet(path)
    newest = rows.groupBy("batch").agg(F.max("run").alias("run"))
    return rows.join(newest, ["batch", "run"])


# ---------------------------------------------------------------------------
# Provider call usage per month


def monthly_usage_stream(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Running count of distinct provider calls per calendar month of the call time.

    Duplicate log rows share a call id and are dropped by streaming
    deduplication on ``call_id``; there is no watermark, because a late row
    still counts in its own month. The deduplication state holds one key per
    call, which the monthly budget keeps small. Each batch writes the whole
    month table (complete mode); the result is the newest batch's table.
    """
    home = home or stream_home(spark, "monthly_usage", folder)
    calls = table_stream(spark, folder, "geocode_calls", CALLS_SCHEMA)
    counts = (
        calls.dropDuplicates(["call_id"])
        .groupBy(F.date_format("called_at", "yyyyMM").alias("month"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_batch_writer(home, "usage"))
    run_available(writer, f"{home}/checkpoint")
    out = _read_batches(spark, home, "usage", T.StructType([
        T.StructField("month", T.StringType()), T.StructField("calls", T.LongType()),
    ]))
    newest = out.agg(F.max("batch").alias("batch"))
    return out.join(newest, "batch").select("month", F.col("calls").cast("long"))


# ---------------------------------------------------------------------------
# Latest successful reply per facility


CACHE_SCHEMA = T.StructType([
    T.StructField("ccn", T.StringType()),
    T.StructField("reply_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def reply_cache_stream(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Each facility's latest successful reply, kept current from the reply stream.

    A streaming aggregate keeps, per facility, the maximum of (received_at,
    reply_id, coordinates) over successful replies, so out-of-order arrivals
    do not matter; its state is one row per facility. Each micro-batch's
    updated rows are upserted into the cache table: the new version is the
    previous one minus the updated facilities, plus the updates.
    """
    home = home or stream_home(spark, "reply_cache", folder)
    replies = table_stream(spark, folder, "geocode_replies", REPLIES_SCHEMA)
    c = G.reply_coordinates(F.col("provider"), F.col("body"))
    ok = replies.select(
        ids.normalize_ccn(F.col("ccn")).alias("ccn"), "reply_id", "received_at",
        c["latitude"].alias("latitude"), c["longitude"].alias("longitude"), c["succeeded"].alias("ok"),
    ).where(F.col("ok") & F.col("ccn").isNotNull())
    latest = ok.groupBy("ccn").agg(
        F.max(F.struct("received_at", "reply_id", "latitude", "longitude")).alias("r")
    ).select("ccn", "r.reply_id", "r.received_at", "r.latitude", "r.longitude")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        previous = _latest_version(spark_, home, "cache", before=batch_id)
        merged = batch
        if previous is not None:
            merged = previous.join(batch.select("ccn"), "ccn", "left_anti").unionByName(batch)
        merged.write.mode("errorifexists").parquet(_batch_path(home, "cache", batch_id))

    writer = latest.writeStream.outputMode("update").foreachBatch(upsert)
    run_available(writer, f"{home}/checkpoint")
    final = _latest_version(spark, home, "cache")
    if final is None:
        return spark.createDataFrame([], CACHE_SCHEMA)
    return final.select(*[f.name for f in CACHE_SCHEMA.fields])


def _latest_version(spark: SparkSession, home: str, table: str, before: int | None = None) -> DataFrame | None:
    """The newest completed run of the newest batch (optionally the newest batch before ``before``)."""
    path = f"{home}/{table}"
    if not store.is_folder(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def children(folder: str, prefix: str) -> list[str]:
        p = jvm.org.apache.hadoop.fs.Path(folder)
        return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(p)
                if st.isDirectory() and st.getPath().getName().startswith(prefix)]

    batches = sorted(int(b) for b in children(path, "batch=") if before is None or int(b) < before)
    for b in reversed(batches):
        runs = sorted(
            r for r in children(f"{path}/batch={b}", "run=")
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/batch={b}/run={r}/_SUCCESS"))
        )
        if runs:
            return spark.read.schema(CACHE_SCHEMA).parquet(f"{path}/batch={b}/run={runs[-1]}")
    return None


# ---------------------------------------------------------------------------
# Delivery audit


def _cell_stream(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return table_stream(spark, folder, TABLES[kind], SCHEMAS[kind])


def cell_delivery_stream(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Rows, reports and catalog coverage per delivered file, from both cell streams.

    Every micro-batch writes its partial counts per delivery and the distinct
    (delivery, report) pairs it saw; the audit adds the partials up, so a
    delivery split across batches still gives one row. ``superseded`` marks
    deliveries with a later-landed delivery of the same kind and year.
    """
    home = home or stream_home(spark, "cell_delivery", folder)
    for kind in ("alpha", "nmrc"):
        cells = _cell_stream(spark, folder, kind)

        def per_batch(batch: DataFrame, batch_id: int, kind=kind) -> None:
            keyed = batch.withColumn(
                "col", F.when(F.length("col") < 5, F.lpad("col", 5, "0")).otherwise(F.col("col"))
            )
            hit = _catalog_condition(kind)
            parts = keyed.groupBy("file_name", "landed_at").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("catalog_cells")
            )
            parts.write.mode("errorifexists").parquet(_batch_path(home, f"{kind}/counts", batch_id))
            reports_ = keyed.select("file_name", "landed_at", "report_id").distinct()
            reports_.write.mode("errorifexists").parquet(_batch_path(home, f"{kind}/reports", batch_id))

        writer = cells.writeStream.foreachBatch(per_batch)
        run_available(writer, f"{home}/{kind}/checkpoint")

    frames = []
    for kind in ("alpha", "nmrc"):
        counts = _read_batches(spark, home, f"{kind}/counts", T.StructType([
            T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
            T.StructField("rows", T.LongType()), T.StructField("catalog_cells", T.LongType()),
        ])).groupBy("file_name", "landed_at").agg(
            F.sum("rows").alias("rows"), F.sum("catalog_cells").alias("catalog_cells")
        )
        reps = _read_batches(spark, home, f"{kind}/reports", T.StructType([
            T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
            T.StructField("report_id", T.LongType()),
        ])).groupBy("file_name", "landed_at").agg(F.count_distinct("report_id").alias("reports"))
        frames.append(counts.join(reps, ["file_name", "landed_at"], "left").withColumn("kind", F.lit(kind)))
    audit = frames[0].unionByName(frames[1]).withColumn("year", year_from_file(F.col("file_name")))
    newest = audit.groupBy("kind", "year").agg(F.max("landed_at").alias("_newest"))
    j = audit.join(newest, ["kind", "year"], "left")
    return j.select(
        "kind", "file_name", "landed_at", "year", F.col("rows").cast("long"),
        F.coalesce(F.col("reports"), F.lit(0)).cast("long").alias("reports"),
        F.col("catalog_cells").cast("long"),
        F.when(F.col("landed_at") < F.col("_newest"), 1).otherwise(0).alias("superseded"),
    )


def _catalog_condition(kind: str):
    cond = F.lit(False)
    for f in catalog.fields_of(kind):
        cond = cond | ((F.col("worksheet") == f.worksheet) & (F.col("line") == f.line) & (F.col("col") == f.col))
    return cond


# ---------------------------------------------------------------------------
# Report table kept current as files land


DELIVERY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def refresh_on_arrival(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Keep the report table current as yearly cell files land.

    Both cell tables stream in landing order. Each micro-batch logs the
    deliveries it saw (kind, year, landed_at); every year touched by the batch
    whose both kinds have landed is rebuilt from the latest-landed delivery
    of each kind and replaces that year in the stored table, so a
    late re-delivery of an old year replaces that year only. The average net
    income, which spans years, and the flag that uses it are computed over the
    assembled table when it is read.
    """
    home = home or stream_home(spark, "refresh_on_arrival", folder)
    path = f"{home}/tables/reports"
    both = None
    for kind in ("alpha", "nmrc"):
        s = _cell_stream(spark, folder, kind).select(
            F.lit(kind).alias("kind"), year_from_file(F.col("file_name")).alias("year"), "landed_at"
        )
        both = s if both is None else both.unionByName(s)

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        seen = batch.where(F.col("year").isNotNull()).distinct()
        seen.write.mode("errorifexists").parquet(_batch_path(home, "deliveries", batch_id))
        log = spark_.read.schema(DELIVERY_SCHEMA).parquet(f"{home}/deliveries")
        # The log holds one row per delivery and batch: tiny, so collected.
        touched = {r["year"] for r in seen.select("year").distinct().collect()}
        current = {
            (r["kind"], r["year"]): r["landed_at"]
            for r in log.groupBy("kind", "year").agg(F.max("landed_at").alias("landed_at")).collect()
        }
        ready = sorted(y for y in touched if ("alpha", y) in current and ("nmrc", y) in current)
        if not ready:
            return
        chosen = {k: spark_.createDataFrame(
            [(y, current[(k, y)]) for y in ready], "year int, landed_at timestamp_ntz"
        ) for k in ("alpha", "nmrc")}
        alpha = keep_deliveries(read_cell_table(spark_, folder, "alpha"), chosen["alpha"])
        nmrc = keep_deliveries(read_cell_table(spark_, folder, "nmrc"), chosen["nmrc"])
        rows = derive_reports(pivot_cells(alpha, nmrc, keep_network_mark=True))
        landed = {y: "; ".join(f"{k} {current[(k, y)]}" for k in ("alpha", "nmrc")) for y in ready}
        store.replace_years(rows.drop("net_income_avg", "flag_low_debt"), path, landed)

    writer = both.writeStream.foreachBatch(rebuild)
    run_available(writer, f"{home}/checkpoint")
    if not store.is_folder(spark, path):
        from costlens.plans.reports import reports

        return reports(spark, folder).limit(0)
    return with_income_average(store.read_years(spark, path)).select(*REPORT_COLUMNS)


def with_income_average(table: DataFrame) -> DataFrame:
    """Add the whole-table net income average by hospital name and the low-debt flag."""
    from costlens.functions import finance
    from costlens.operators.grouping import attach_group_mean

    avg = attach_group_mean(table, ["hospital_name"], "net_income", "net_income_avg")
    return avg.withColumn("flag_low_debt", finance.screening_flags()["flag_low_debt"])


__all__ = [
    "monthly_usage_stream", "reply_cache_stream", "cell_delivery_stream", "refresh_on_arrival",
    "table_stream", "with_income_average",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of each stream, computed in batch.

_NORM = ("CASE WHEN length(regexp_replace(trim({c}), '\\.0$', '')) < 6 "
         "THEN lpad(regexp_replace(trim({c}), '\\.0$', ''), 6, '0') "
         "ELSE regexp_replace(trim({c}), '\\.0$', '') END")

MONTHLY_USAGE_STREAM_SQL = """SELECT strftime(called_at, '%Y%m') AS month, count(DISTINCT call_id) AS calls
FROM geocode_calls GROUP BY 1"""


def _reply_cache_sql() -> str:
    from costlens.plans.geocode import _ANSWERS_CTE

    return f"""WITH {_ANSWERS_CTE}
SELECT ccn, reply_id, received_at, lat AS latitude, lon AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM answers WHERE succeeded AND ccn IS NOT NULL) WHERE rn = 1"""


REPLY_CACHE_STREAM_SQL = _reply_cache_sql()


def _delivery_sql() -> str:
    def hit(kind):
        return " OR ".join(
            f"(worksheet = '{f.worksheet}' AND line = {f.line} AND c5 = '{f.col}')" for f in catalog.fields_of(kind)
        )

    parts = []
    for kind, table in (("alpha", "cost_alpha"), ("nmrc", "cost_nmrc")):
        parts.append(f"""SELECT '{kind}' AS kind, file_name, landed_at, count(*) AS rows,
      count(DISTINCT report_id) AS reports, count(*) FILTER (WHERE {hit(kind)}) AS catalog_cells
    FROM (SELECT *, CASE WHEN length(col) < 5 THEN lpad(col, 5, '0') ELSE col END AS c5 FROM {table})
    GROUP BY file_name, landed_at""")
    return f"""WITH d AS ({' UNION ALL '.join(parts)}),
y AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), '(?i)hosp10_([0-9]{{4}})', 1), '')
              AS INTEGER) AS year FROM d)
SELECT kind, file_name, landed_at, year, rows, reports, catalog_cells,
  CASE WHEN landed_at < max(landed_at) OVER (PARTITION BY kind, year) THEN 1 ELSE 0 END AS superseded
FROM y"""


CELL_DELIVERY_STREAM_SQL = _delivery_sql()
