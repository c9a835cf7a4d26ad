"""Loading, refreshing and exporting the warehouse tables.

All writes go through :class:`~wardflow.sources.store.TableStore`: a full
replacement is a new snapshot published after it is complete.  A run given the
``resume`` token of a stopped one skips the tables that one published.  Each layer is read
back from its published snapshot before the next layer is built, which
also cuts the lineage between layers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, DEFAULT_RUN_TS, conform, ts_lit,
)
from wardflow.operators.versions import latest_per_key
from wardflow.plans import gold, quality, silver
from wardflow.plans.common import patients_once
from wardflow.plans.patients import surviving_ids
from wardflow.sources.feeds import feed_path
from wardflow.sources.schemas import DDL, FEEDS, schema
from wardflow.sources.store import TableStore, _Fs


def in_parallel(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark jobs concurrently from driver threads.

    Each task submits its own jobs; Spark schedules them side by side, so
    small tables do not wait for large ones.  Results are keyed like
    ``tasks``; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _report(spark: SparkSession, rows: list[tuple], spec: str) -> DataFrame:
    return conform(spark.createDataFrame(rows, StructType.fromDDL(spec)), spec)


# --- bronze -------------------------------------------------------------------

def bronze_ingest(spark: SparkSession, source_dir: str, out_root: str,
                  run_ts=DEFAULT_RUN_TS, feeds: Iterable[str] = FEEDS,
                  resume: str | None = None) -> DataFrame:
    """Load every raw feed with its declared schema into a bronze table.

    Rows pass unchanged, repeats included, with ``load_timestamp`` and the
    ``source_file`` they came from.  A missing or empty source fails the
    load.  Returns rows read and written per feed.
    """
    store = TableStore(spark, out_root)
    fs = _Fs(spark)
    sources = {}
    for name in feeds:
        path = feed_path(source_dir, name)
        if not fs.exists(path):
            raise FileNotFoundError(f"missing source feed {name!r} at {path}")
        sources[name] = (path, spark.read.schema(schema(name)).parquet(path))

    def load(name: str) -> tuple:
        path, raw = sources[name]
        rows_read = raw.count()
        if rows_read == 0:
            raise ValueError(f"source feed {name!r} at {path} is empty")
        bronze = raw.select("*", ts_lit(run_ts).alias("load_timestamp"),
                            F.col("_metadata.file_path").alias("source_file"))
        return (name, rows_read, store.stored(f"bronze_{name}", bronze, resume).count())

    done = in_parallel({name: (lambda n=name: load(n)) for name in sources})
    report = [done[name] for name in sources]
    return _report(spark, report, "table_name string, rows_read bigint, rows_written bigint")


def ingest_csv(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Load every headed ``<table>.csv`` of a folder into a stored table and view of that name.

    Columns go by header name, in any order.  Tables with a declared schema get its types;
    a column it lacks is kept as text, one that the file lacks is null.  Other files get
    inferred types.  Empty fields are null, quoted empty ones are empty text.  A load replaces
    the table's last one; a missing folder or one without CSV files is an error.
    ``<table>.csv`` may be a folder of files.  Tasks share a large file, unless it has line breaks
    in quoted text or carriage returns: one task reads each of those, so send them in several.

    Returns, per table and column: rows, values that aren't null, and the characters of text columns.
    """
    fs = _Fs(spark)
    if not fs.exists(source_dir):
        raise FileNotFoundError(f"missing folder {source_dir}")
    names = sorted(n[:-4] for n in fs.list_names(source_dir) if n.endswith(".csv"))
    if not names:
        raise ValueError(f"no CSV files in {source_dir}")
    store = TableStore(spark, out_root)

    def load(name: str) -> list[tuple]:
        df = store.stored(name, _csv_table(spark, f"{source_dir.rstrip('/')}/{name}.csv", DDL.get(name) and schema(name)))
        df.createOrReplaceTempView(name)
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
        counts = df.agg(F.count("*"), *[x for c in df.columns for x in (
            F.count(f"`{c}`"), F.coalesce(F.sum(F.char_length(f"`{c}`")), F.lit(0)) if c in text else F.lit(None).cast("long"))]).first()
        return [(name, c, counts[0], counts[2 * i + 1], counts[2 * i + 2]) for i, c in enumerate(df.columns)]

    done = in_parallel({n: (lambda n=n: load(n)) for n in names})
    return _report(spark, [row for n in names for row in done[n]],
                   "table_name string, column_name string, row_count bigint, filled bigint, characters bigint")


def _one_line_each(spark: SparkSession, path: str) -> bool:
    """Whether every record surely stands on one line, so that a file can be split at any line.

    Lines that are blank but not empty are records only to a reader of whole files.
    """
    unquoted = F.regexp_replace(F.replace("value", F.lit('""'), F.lit("")), r'(?<![^,])"[^"]*"(?![^,])', "")
    unsure = F.contains(unquoted, F.lit('"')) | F.contains("value", F.lit("\r")) | F.col("value").rlike(r"^[\x00-\x20]+$")
    return spark.read.text(path, lineSep="\n").where(unsure).limit(1).count() == 0


def _csv_table(spark: SparkSession, path: str, declared: StructType | None) -> DataFrame:
    """One CSV file, or folder of them with equal headers, as a typed table."""
    reader = spark.read.options(emptyValue=_EMPTY_SENTINEL, **CSV_OPTIONS | {"multiLine": str(not _one_line_each(spark, path)).lower()})
    if declared is None:
        return _with_empty_text(reader.option("inferSchema", "true").csv(path))
    header = reader.csv(path).columns
    # Spark applies a CSV schema by position, so it must name every column of the file
    df = _with_empty_text(reader.schema(StructType([
        declared[c] if c in declared.fieldNames() else StructField(c, StringType()) for c in header])).csv(path))
    return df.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields],
                     *[F.col(f"`{c}`") for c in header if c not in declared.fieldNames()])


# --- refresh ------------------------------------------------------------------

REFRESH_ORDER = (
    "clean_admissions", "clean_doses", "clean_vitals", "clean_activities",
    "gold_admissions", "gold_doses", "gold_vitals", "gold_activities",
    "daily_ward_metrics", "monthly_kpis",
    "check_duplicate_ids", "check_date_ranges", "check_orphans", "check_adherence",
)


def warehouse_refresh(spark: SparkSession, raw: dict[str, DataFrame], out_root: str,
                      as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS,
                      resume: str | None = None) -> DataFrame:
    """Nightly rebuild: silver, gold, the two aggregates, then the quality checks.

    The layers are built in that order; the tables of one layer are built
    side by side.

    ``raw`` holds the bronze or raw frames of admissions, doses, vitals,
    activities, patients and wards.  Returns rows written per table.
    """
    store = TableStore(spark, out_root)
    counts = {}

    def build(name: str, df: DataFrame) -> DataFrame:
        written = store.stored(name, df, resume)
        counts[name] = written.count()
        return written

    def layer(plans: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Build the tables of one layer side by side; layers run in order."""
        return in_parallel({n: (lambda n=n, p=p: build(n, p())) for n, p in plans.items()})

    s = layer({
        "clean_admissions": lambda: silver.clean_admissions(raw["admissions"], run_ts),
        "clean_doses": lambda: silver.clean_doses(raw["doses"], run_ts),
        "clean_vitals": lambda: silver.clean_vitals(raw["vitals"], run_ts),
        "clean_activities": lambda: silver.clean_activities(raw["activities"], run_ts),
    })
    g = layer({
        "gold_admissions": lambda: gold.gold_admissions(s["clean_admissions"], run_ts),
        "gold_doses": lambda: gold.gold_doses(s["clean_doses"], run_ts),
        "gold_vitals": lambda: gold.gold_vitals(s["clean_vitals"], run_ts),
        "gold_activities": lambda: gold.gold_activities(s["clean_activities"], run_ts),
    })
    g_adm, g_dose = g["gold_admissions"], g["gold_doses"]
    layer({
        "daily_ward_metrics": lambda: gold.daily_ward_metrics(g_adm, g_dose, raw["wards"], as_of),
        "monthly_kpis": lambda: gold.monthly_kpis(g_adm),
    })
    layer({
        "check_duplicate_ids": lambda: quality.check_duplicate_ids(g_adm),
        "check_date_ranges": lambda: quality.check_date_ranges(g_adm),
        "check_orphans": lambda: quality.check_orphans(g_adm, raw["patients"]),
        "check_adherence": lambda: quality.check_adherence(g_dose),
    })
    return _report(spark, [(n, counts[n]) for n in REFRESH_ORDER],
                   "table_name string, row_count bigint")


# --- export -------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    # quoted line breaks keep a file from being split, so one task reads all of it
    "maxRecordsPerFile": "200000",
}

# Spark reads a quoted empty field as null when nulls are empty fields; reading
# it as this sentinel and mapping it back keeps empty strings apart from nulls.
_EMPTY_SENTINEL = "\u0000"


def csv_export(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
               resume: str | None = None) -> DataFrame:
    """Write each table as a headed CSV folder; report rows written per table.

    Text with commas, quotes or line breaks is quoted and quotes doubled,
    nulls are empty fields and empty strings are ``""``, so reading a folder
    back with :func:`read_csv_export` gives the same rows.
    """
    store = TableStore(spark, out_root)

    def export(name: str, df: DataFrame) -> tuple:
        path = store.write(name, df, resume, fmt="csv", **CSV_OPTIONS)
        return (name, read_csv_export(spark, out_root, name, df.schema, path).count())

    done = in_parallel({n: (lambda n=n, df=df: export(n, df)) for n, df in tables.items()})
    return _report(spark, [done[n] for n in tables], "table_name string, row_count bigint")


def read_csv_export(spark: SparkSession, out_root: str, name: str,
                    table_schema: StructType, path: str | None = None) -> DataFrame:
    """Read back one exported table with its schema, the newest or the one in ``path``."""
    raw = TableStore(spark, out_root).read(name, fmt="csv", schema=table_schema, path=path,
                                           emptyValue=_EMPTY_SENTINEL, **CSV_OPTIONS)
    return _with_empty_text(raw)


def _with_empty_text(raw: DataFrame) -> DataFrame:
    """Turns the mark that stands for quoted empty fields back into empty text."""
    return raw.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_SENTINEL, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in raw.schema.fields])


# --- de-duplication -----------------------------------------------------------

def deduplicate_admissions(admissions: DataFrame) -> DataFrame:
    """The latest version of each stay: one row per admission_id, greatest created_at."""
    out = latest_per_key(admissions, "admission_id", "created_at")
    return out.select(*admissions.columns)


def deduplicate_feeds(spark: SparkSession, feeds: dict[str, DataFrame], out_root: str,
                      resume: str | None = None) -> DataFrame:
    """Remove exact re-sent copies (rows equal in every column) from every growing feed.

    Writes one de-duplicated table per feed and reports rows lost.  Rows that
    share an id but differ anywhere (corrected versions) all stay.
    """
    store = TableStore(spark, out_root)

    def dedup(name: str, df: DataFrame) -> tuple:
        rows_in = df.count()
        rows_out = store.stored(name, df.distinct(), resume).count()
        return (name, rows_in, rows_out, rows_in - rows_out)

    done = in_parallel({n: (lambda n=n, df=df: dedup(n, df)) for n, df in feeds.items()})
    report = [done[n] for n in feeds]
    return _report(spark, report, "table_name string, rows_in bigint, rows_out bigint, "
                                  "copies_removed bigint")


def merge_patients(spark: SparkSession, patients: DataFrame, feeds: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Give every person one patient id: registrations with one record number become the one with the smallest id.

    Writes the merged registrations and every feed with its patient ids re-pointed; reports
    rows read, written and re-pointed per table.  Null and unknown ids stay as they are.
    """
    store = TableStore(spark, out_root)
    moved = store.stored("merged_ids", surviving_ids(patients))

    def keep_survivors() -> tuple:
        once = patients_once(patients, patients.columns).join(moved, "patient_id", "left_anti")
        return ("patients", patients.count(), store.stored("patients", once.select(*patients.columns)).count(), 0)

    def repoint(name: str, df: DataFrame) -> tuple:
        new = df.join(moved, "patient_id", "left").withColumn("patient_id", F.coalesce("survivor", "patient_id"))
        rows_out = store.stored(name, new.select(*df.columns)).count()
        return (name, df.count(), rows_out, df.join(moved, "patient_id", "left_semi").count())

    done = in_parallel({"patients": keep_survivors, **{n: (lambda n=n, df=df: repoint(n, df)) for n, df in feeds.items()}})
    return _report(spark, list(done.values()), "table_name string, rows_in bigint, rows_out bigint, repointed bigint")


# --- arrival profile ----------------------------------------------------------

# Event time of each feed: the first non-null of these columns.
EVENT_TIME = {
    "admissions": ("discharge_datetime", "admission_datetime"),
    "doses": ("administered_datetime", "scheduled_datetime"),
    "vitals": ("recorded_datetime",),
    "activities": ("recorded_datetime",),
    "procedures": ("actual_datetime", "scheduled_datetime"),
}


def late_arrivals(feeds: dict[str, DataFrame], late_hours: int = 24) -> DataFrame:
    """Per feed and event month: rows, rows written over a day late, worst delay in hours."""
    parts = []
    hour_us = F.lit(3600 * 10**6)
    for name, cols in EVENT_TIME.items():
        df = feeds[name]
        event = F.coalesce(*[F.col(c) for c in cols])
        delay_us = F.timestamp_diff("MICROSECOND", event, F.col("created_at"))
        worst = F.max("_delay_us")
        parts.append(
            df.select(F.lit(name).alias("source_table"), event.alias("_event"),
                      delay_us.alias("_delay_us"))
            .where(F.col("_event").isNotNull())
            .groupBy("source_table", F.trunc(F.col("_event").cast("date"), "month").alias("month"))
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("_delay_us") > late_hours * hour_us).alias("late_rows"),
                 ((worst - F.pmod(worst, hour_us)) / hour_us).cast("long")
                 .alias("max_delay_hours")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "source_table string, month date, rows bigint, late_rows bigint, "
                        "max_delay_hours bigint")
