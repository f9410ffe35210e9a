"""CSV files held as text lines, parsed by Spark's CSV reader and conformed.

Input is a DataFrame of ``(path, line_no, line)``: one row per line of each
file, line 1 being the header.  :func:`read_sources` looks at every file once.
The headers come to the driver, one for each file as in any file listing, and
say where each declared column sits, so files of one table may order, add or
omit columns.  Records whose quoted fields run over several lines become one
row; Spark then splits records with standard CSV quoting (``from_csv``).

Conforming (per table spec): camelCase id headers become snake_case, the
table's own header renames apply, extra columns are dropped, null tokens
become NULL even when quoted, and values are typed (see
:mod:`pitwall.functions.conform`).  ``row_ok`` says whether every NOT NULL
column is present, non-null and in range, no field is left over and no quote is
left open, so callers can fail a whole file.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.functions.conform import type_columns
from pitwall.functions.nulls import null_if_token_sql
from pitwall.functions.sqltext import ident, lit

#: Ends every record before it is split: its place tells how many fields there are, and an open quote swallows it.
END = "\x01"
CSV_OPTIONS = {"escape": '"', "multiLine": "true"}
#: A line up to a quoted field that it opens and doesn't close.
LEFT_OPEN = '^(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+,|[^",][^,]*+,|,)*+"[^"]*+(?:""[^"]*+)*+$'


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(record: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV record as an array of text; :data:`END` follows the last."""
    names = [f"c{i}" for i in range(width)]
    fields = F.from_csv(F.concat(clean_line(record), F.lit("," + END)), ", ".join(f"{n} string" for n in names), CSV_OPTIONS)
    return F.transform(F.array(fields), lambda f: F.array(*[f[n] for n in names]))[0]


def folder_of(path: Column) -> Column:
    """The folder a file sits in (``drivers/drivers_000.csv`` -> ``drivers``)."""
    return F.element_at(F.split(path, "/"), -2)


@dataclass(frozen=True)
class SourceFile:
    """A CSV file and its header's names."""

    path: str
    names: tuple[str, ...]

    @property
    def table(self) -> str:
        return self.path.split("/")[-2] if "/" in self.path else ""

    def columns(self, spec: specs.TableSpec) -> list[str]:
        """The header with stored column names."""
        renames = {**specs.CAMEL_CASE_HEADERS, **spec.header_renames}
        return [renames.get(name.strip(" "), name.strip(" ")) for name in self.names]

    def missing(self, spec: specs.TableSpec) -> list[str]:
        """Declared columns that the header lacks."""
        found = self.columns(spec)
        return [c.name for c in spec.data_columns if c.name not in found]


@dataclass(frozen=True)
class Sources:
    """CSV files ready to be conformed."""

    records: DataFrame  #: ``path, line_no, line``: one row per record, headers included
    files: tuple[SourceFile, ...]  #: in path order

    def of(self, table: str) -> list[SourceFile]:
        return [f for f in self.files if f.table == table]


def read_sources(lines: DataFrame) -> Sources:
    """Look at every file's header, and join the lines of records that run over several."""
    header = F.max(F.when(F.col("line_no") == 1, F.col("line")))
    found = lines.groupBy("path").agg(header.alias("header"), F.max(F.col("line").rlike(LEFT_OPEN)).alias("torn")).collect()
    files = [SourceFile(r["path"], tuple(next(csv.reader([(r["header"] or "").removeprefix("\ufeff").removesuffix("\r")]), ()))) for r in found]
    torn = [r["path"] for r in found if r["torn"]]
    records = lines.select("path", "line_no", "line")
    if torn:
        records = records.where(~F.col("path").isin(torn)).unionByName(join_lines(records.where(F.col("path").isin(torn))))
    return Sources(records.where("btrim(line, ' \\t\\r') <> ''"), tuple(sorted(files, key=lambda f: f.path)))


def join_lines(lines: DataFrame) -> DataFrame:
    """One row per record, at its first line's number, of files where quoted fields hold line breaks.

    Every line says for both possible starts, outside and inside quotes, whether it ends inside them.
    If both answers agree, the next line's start is known; otherwise the line keeps or turns the state it
    began in.  The lines of a file whose last quote is never closed stay apart: one of them then is a bad record.
    As with Spark's own ``multiLine`` option, such a file is read by one task.
    """
    order = Window.partitionBy("path").orderBy("line_no")
    outside, inside = F.col("line").rlike(LEFT_OPEN), F.concat(F.lit('"'), "line").rlike(LEFT_OPEN)
    answers = lines.select("*", outside.cast("int").alias("outside"), inside.cast("int").alias("inside"))
    turns = answers.withColumn("turns", F.sum((F.col("outside") > F.col("inside")).cast("int")).over(order))
    known = F.last(F.when(F.col("outside") == F.col("inside"), F.struct("outside", "turns")), ignorenulls=True).over(order)
    ends = F.pmod(F.coalesce(F.col("known.outside"), F.lit(0)) + F.col("turns") - F.coalesce(F.col("known.turns"), F.lit(0)), F.lit(2))
    ended = turns.withColumn("known", known).withColumn("open", ends == 1)
    starts = F.when(~F.lag("open", 1, False).over(order), F.col("line_no"))
    placed = ended.withColumn("starts", starts).withColumn("first", F.max("starts").over(order))
    never_closed = [r["path"] for r in placed.groupBy("path").agg(F.max_by("open", "line_no").alias("open")).where("open").collect()]
    first = F.when(F.col("path").isin(never_closed), F.col("line_no")).otherwise(F.col("first")) if never_closed else F.col("first")
    text = F.struct("line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    joined = placed.groupBy("path", first.alias("first")).agg(F.array_sort(F.collect_list(text)).alias("parts"))
    return joined.select("path", F.col("first").alias("line_no"), F.array_join("parts.line", "\n").alias("line"))


def by_file(files: list[SourceFile], value: Callable[[SourceFile], int]) -> str:
    """SQL for a number that depends on the file; most files of a table agree."""
    paths: dict[int, list[str]] = {}
    for f in files:
        paths.setdefault(value(f), []).append(f.path)
    common = max(paths, key=lambda v: len(paths[v]))
    cases = [f"WHEN path IN ({', '.join(map(lit, p))}) THEN {v}" for v, p in paths.items() if v != common]
    return f"CASE {' '.join(cases)} ELSE {common} END" if cases else str(common)


def conform_lines(lines: DataFrame | Sources, spec: specs.TableSpec, keep_double: bool = False) -> DataFrame:
    """Typed rows of one table's CSV files: ``path, line_no, <declared data columns>, row_ok``."""
    sources = lines if isinstance(lines, Sources) else read_sources(lines)
    files = sources.of(spec.name) or [SourceFile("", ())]
    # The range of paths lets Parquet skip the other tables' files.
    mine = F.col("path").between(files[0].path, files[-1].path) & (folder_of(F.col("path")) == spec.name)
    width = max(len(f.names) for f in files)
    fields = sources.records.where(mine & (F.col("line_no") > 1)).select("path", "line_no", split_fields(F.col("line"), width + 2).alias("fields"))

    def place(name: str) -> Callable[[SourceFile], int]:
        return lambda f: f.columns(spec).index(name) + 1 if name in f.columns(spec) else 0

    cells = [(c.name, by_file(files, place(c.name))) for c in spec.data_columns]
    texts = [f"try_element_at(fields, nullif({at}, 0)) AS {ident(name)}" for name, at in cells]
    fits = f"coalesce(array_position(fields, '{END}') BETWEEN 1 AND 1 + {by_file(files, lambda f: len(f.names))}, false) AS fits"
    cut = fields.selectExpr("path", "line_no", fits, *texts)
    # An absent field reads the end mark if it is the first one missing.
    clean = [f"{null_if_token_sql(f'nullif({ident(name)}, {lit(END)})')} AS {ident(name)}" for name, _ in cells]
    typed = type_columns(cut.selectExpr("path", "line_no", "fits", *clean), list(spec.data_columns), keep_double)
    checks = [f"{ident(c.name)} IS NOT NULL" for c in spec.data_columns if not c.nullable] + ["fits"]
    return typed.selectExpr("path", "line_no", *[ident(c.name) for c in spec.data_columns], f"({' AND '.join(checks)}) AS row_ok")
