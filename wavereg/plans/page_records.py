"""Records from folders of page files, and page files from records.

Page files are what the service serves, one ``page_N.json`` a page, in a folder for
each run (and feed): ``run_id=7/feed_id=2/page_1.json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import records as R
from ..operators.paging import sorted_order
from ..session import bounded_broadcast, work_dir
from ..sources import replies as P
from ..sources import tables
from ..sources.ledger import Ledger, step_folder
from ..sources.page_files import read_page_files, write_page_files
from . import exports as E

PAGE_SIZE = 1000


def _named(folder: str, name: str) -> Column:
    return F.regexp_extract(folder, f"(?:^|/){name}=([0-9]+)(?:/|$)", 1).try_cast("long")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(run_id, feed_id, page, doc) of all page files below ``path``.

    A file that is empty, cut short or without an ``items`` array ends the job
    with an error that names it.
    """
    pages = P.parse_replies(read_page_files(spark, path).withColumn("http_status", F.lit(200)))
    name = F.concat_ws("/", F.nullif("folder", F.lit("")), F.concat(F.lit("page_"), "page", F.lit(".json")))
    doc = F.when(F.col("has_items"), F.col("doc")).otherwise(F.raise_error(F.concat(F.lit("unreadable page file "), name)))
    return pages.select(_named("folder", "run_id").alias("run_id"), _named("folder", "feed_id").alias("feed_id"), "page", doc.alias("doc"))


def combine_page_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write one record for each item of the page files below ``path``, with all
    its fields as JSON text, to ``out`` and return them read back.  Repeated
    items stay."""
    items = read_pages(spark, path).select(
        "run_id", "feed_id", "page", F.posexplode(F.try_variant_get("doc", "$.items", "array<variant>")).alias("pos", "item"))
    records = items.select("run_id", "feed_id", "page", "pos", P.integral_id(F.col("item")).alias("licence_id"),
                           P.item_text(F.col("item"), "licensee").alias("licensee"), F.to_json("item").alias("item"))
    records.write.parquet(out)
    return tables.read_back(records, out)


# ---------------------------------------------------------------- mirror

def run_pages(records: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """(run_id, page, total_pages, items, first_id, last_id, body): each run's
    records by licence ID descending, cut into pages like those of the service.

    A run may be of any size: the rows of all runs are sorted by range, and a row's
    number follows from the sizes of the ranges before it.
    """
    fields = [(key, F.col(source)) for key, (_, source) in zip(E.JSON_KEYS, E.SILVER_COLUMNS)]
    rows = records.select("run_id", "licence_id", "feed_id", "page", "pos", E.record_json(fields, F.col("extra")).alias("item"))
    parts = work_dir(records.sparkSession, "mirror-order")
    rows.repartitionByRange("run_id", *sorted_order()).withColumn("part", F.spark_partition_id()).write.parquet(parts)
    ranged = records.sparkSession.read.parquet(parts)
    sizes = ranged.groupBy("run_id", "part").agg(F.count(F.lit(1)).alias("n"))
    run = Window.partitionBy("run_id")
    earlier = run.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("run_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(run).alias("all"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("run_id", "part").orderBy(*sorted_order(), "item")) - 1
    numbered = ranged.join(bounded_broadcast(sizes), ["run_id", "part"]).withColumn("number", number)
    pages = numbered.groupBy("run_id", (F.floor(F.col("number") / size) + 1).cast("int").alias("page")).agg(
        F.ceil(F.first("all") / size).cast("int").alias("total_pages"), F.count(F.lit(1)).alias("items"),
        F.min_by("licence_id", "number").alias("first_id"), F.max_by("licence_id", "number").alias("last_id"),
        F.array_sort(F.collect_list(F.struct("number", "item"))).alias("sorted"))
    return pages.withColumn("body", F.concat(F.lit('{"totalPages":'), "total_pages", F.lit(',"items":['),
                                             F.array_join("sorted.item", ","), F.lit("]}"))).drop("sorted")


def mirror_runs(records: DataFrame, home: str) -> DataFrame:
    """Write the runs as page files below ``home`` and return what the files hold.

    The files go to a new folder; readers see them once the ledger names it for
    their runs, and until then the files of the last mirror.  The ranges of licence
    IDs of all pages lie beside them as a table, so that a page can be found by ID.
    """
    spark, ledger = records.sparkSession, Ledger(records.sparkSession, home)
    folder = step_folder(home, ledger.next_step())
    staged = work_dir(spark, "mirror-pages")
    run_pages(records).write.parquet(staged)
    pages = spark.read.parquet(staged)
    write_page_files(pages.withColumn("folder", F.concat(F.lit("run_id="), "run_id")), f"{folder}/pages")
    pages.drop("body").write.parquet(f"{folder}/index")
    ledger.enter({r.run_id: folder for r in pages.select("run_id").distinct().collect()})
    return mirrored_pages(spark, home)


def mirrored_pages(spark: SparkSession, home: str) -> DataFrame:
    """(run_id, page, total_pages, items, first_id, last_id, holders) of every page
    file that counts, read from the files."""
    found = None
    folders = Ledger(spark, home).folders()
    for folder in sorted(set(folders.values())):
        runs = [int(run) for run, own in folders.items() if own == folder]
        pages = read_pages(spark, f"{folder}/pages").filter(F.col("run_id").isin(runs))
        found = pages if found is None else found.unionByName(pages)
    columns = "run_id long, page int, total_pages int, items long, first_id long, last_id long, holders long"
    if found is None:
        return spark.createDataFrame([], columns)
    items = F.col("list")
    holders = F.array_distinct(F.transform(items, lambda i: P.item_text(i, "licensee")))
    return found.withColumn("list", F.try_variant_get("doc", "$.items", "array<variant>")).select(
        "run_id", "page", F.try_variant_get("doc", "$.totalPages", "int").alias("total_pages"), F.size(items).cast("long").alias("items"),
        P.integral_id(items[0]).alias("first_id"), P.integral_id(F.element_at(items, -1)).alias("last_id"),
        F.size(holders).cast("long").alias("holders"))


def mirror_register_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirrors every published run, twice: the second time changes nothing."""
    records = R.published_records(*(tables.load(spark, data_dir, n) for n in ("assignments", "fetch_runs")))
    home = work_dir(spark, "mirror")
    mirror_runs(records, home)
    return mirror_runs(records, home)
