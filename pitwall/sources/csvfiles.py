"""CSV files on storage as numbered text lines.

The loaders work on ``(path, line_no, line)`` rows, which keep each file's
header and line order explicit.  This reader produces them from CSV files
under a folder or glob.  Spark reads large files in several parts at once;
lines are numbered from each part's count of lines, which takes one more pass.
A path that matches no file, or a
file with no line at all, is an error, as for any load that finds nothing to
load.  ``path`` is reported relative to ``base`` so folder names identify the
table (``drivers/drivers_000.csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from pitwall.operators.joins import small_side


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Zero-length files under ``pattern``, from the file system listing.

    Spark's file sources skip zero-length files, so an empty source file would
    otherwise pass unnoticed; the listing is metadata only.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = pattern_path.getFileSystem(conf)
    out: list[str] = []
    for status in fs.globStatus(pattern_path) or []:
        if status.isFile():
            if status.getLen() == 0:
                out.append(status.getPath().toString())
            continue
        it = fs.listFiles(status.getPath(), True)
        while it.hasNext():
            f = it.next()
            name = f.getPath().getName()
            if f.getLen() == 0 and not name.startswith((".", "_")):
                out.append(f.getPath().toString())
    return out


def csv_lines(spark: SparkSession, pattern: str, base: str | None = None) -> DataFrame:
    """Numbered lines of the CSV files matching ``pattern`` (``path, line_no, line``)."""
    try:
        found = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(pattern)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no CSV file matches {pattern}") from exc
    empty = empty_files(spark, pattern)
    if empty:
        raise ValueError(f"empty CSV files: {empty[:5]}")
    if not found.inputFiles():
        raise FileNotFoundError(f"no CSV file matches {pattern}")
    lines = found.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("nth"), F.col("value").alias("line"),
    )
    # A line's number: the lines in earlier parts of its file, and those before it in its own part.
    parts = lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("nth").alias("first")).checkpoint()
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    prefix = (base or pattern).rstrip("/") + "/"
    path = F.when(F.col("file").contains(prefix), F.substring_index("file", prefix, -1)).otherwise(F.col("file"))
    return lines.join(small_side(parts), ["file", "start"]).select(
        path.alias("path"), (F.col("nth") + F.col("shift")).alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )
