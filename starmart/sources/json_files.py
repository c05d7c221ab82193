"""JSON readers: file trees with inferred types, declared schemas, and staging by paths.

Parsing happens in the JVM (``from_json``, ``try_parse_json`` and variant
extraction), never in Python, and JSON-lines files stay splittable: one
record per line, so a large daily file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starmart.functions.casts import text_to_integer
from starmart.schemas import EVENT_SCHEMA, STAGING_SONGS


def relative_name(path: Column, depth: int) -> Column:
    """The last ``depth`` segments of a file path (e.g. 'log_data/2026/01/x.json')."""
    return F.substring_index(path, "/", -depth)


def scan_json_tree(spark: SparkSession, folder: str, name_depth: int = 4,
                   pattern: str = "*.json") -> DataFrame:
    """Read every JSON-lines file at any depth under ``folder``, types inferred.

    ``source_file`` is the file's last ``name_depth`` path segments.  Inference
    reads the data once more; jobs that know their schema use
    ``scan_json_schema`` instead.
    """
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
          .json(folder))
    return df.select(relative_name(F.col("_metadata.file_path"), name_depth)
                     .alias("source_file"), *[F.col(f"`{c}`") for c in df.columns])


def scan_json_files(spark: SparkSession, folder: str, schema: StructType = EVENT_SCHEMA,
                    name_depth: int = 4, pattern: str = "*.json") -> DataFrame:
    """Read JSON-lines files under ``folder`` with a declared schema.

    Lines are read as text and parsed as ``scan_json_schema`` does, so a value of
    the wrong type costs that field and not the line.
    """
    return scan_json_schema(scan_json_lines(spark, folder, name_depth, pattern), schema,
                            keep=("source_file",))


def scan_json_lines(spark: SparkSession, folder: str, name_depth: int = 4,
                    pattern: str = "*.json") -> DataFrame:
    """The text lines of all files under ``folder``: ``source_file`` and ``line``."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .text(folder))
    return lines.select(relative_name(F.col("_metadata.file_path"), name_depth)
                        .alias("source_file"), F.col("value").alias("line"))


def parsed_list(line: Column) -> Column:
    """The line parsed as the content of a JSON list; null when that isn't valid.

    A parser stops after the first value of a text.  Inside a list's brackets
    whatever follows that value shows: a second object is a second element, and
    other text makes the list invalid.
    """
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``parsed`` (see ``parsed_list``) holds one element, an object."""
    single = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^\s*\{") & single, F.lit(False))


def well_formed(line: Column | str) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    text = F.col(line) if isinstance(line, str) else line
    return is_object(text, parsed_list(text))


def scan_json_schema(lines: DataFrame, schema: StructType = EVENT_SCHEMA,
                     line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse JSON text lines with a declared schema.

    Keys match with exact spelling and unknown keys are ignored; an absent key
    gives null; a number where text is declared reads as its digits; a value
    of the wrong type gives null in that field only.  Blank and cut-off lines
    give no row.
    """
    parsed = lines.where(well_formed(line)).select(
        *keep, F.from_json(F.col(line), schema).alias("_j"))
    return parsed.select(*keep, *[F.col(f"_j.`{f}`").alias(f) for f in schema.fieldNames()])


def _path_value(v: Column, path: str, data_type: DataType | str, column: str) -> Column:
    """One staging value from a variant by JSON path, typed as the staging column needs."""
    t = data_type if isinstance(data_type, str) else data_type.simpleString()
    if column == "userid":
        # digit text or a number; blank text gives null
        return text_to_integer(F.try_variant_get(v, path, "string"))
    if t == "bigint":
        # a whole-valued decimal (1768098395446.0) is accepted, a fraction is not
        d = F.try_variant_get(v, path, "decimal(38,6)")
        return F.when(d == F.floor(d), d.cast("bigint"))
    return F.try_variant_get(v, path, t)


def path_values(parsed: Column, paths: list[tuple[int, str, str]], schema: StructType) -> list[Column]:
    """The staging columns of ``schema``, each from its path in a line parsed by ``parsed_list``."""
    path_of = {column: path for _, path, column in paths}
    return [_path_value(parsed, f"$[0]{path_of[f.name].removeprefix('$')}", f.dataType, f.name).alias(f.name)
            for f in schema.fields]


def stage_json_paths(lines: DataFrame, paths: list[tuple[int, str, str]],
                     schema: StructType, line: str = "line",
                     where: tuple[str, ...] = ("source_file", "line_no"),
                     keep: tuple[str, ...] = ()
                     ) -> tuple[DataFrame, DataFrame]:
    """Stage JSON lines into typed columns: column ``i`` from the ``i``-th JSON path.

    ``paths`` is the ordered path list as (position, json_path, staging_column);
    it is metadata (one entry per column), not data.  Each line is parsed
    once into a variant and every path is extracted from it; columns in ``keep``
    (of ``where``, or the line) go along unchanged.  Returns
    (staged rows, quarantine of blank or malformed lines with file and line).
    """
    parsed = lines.select(*where, F.col(line).alias("_line"), parsed_list(F.col(line)).alias("_v"))
    good = is_object(F.col("_line"), F.col("_v"))
    staged = parsed.where(good).withColumnRenamed("_line", line).select(
        *keep, *path_values(F.col("_v"), paths, schema))
    quarantine = parsed.where(~good).select(*where, F.col("_line").alias("line"))
    return staged, quarantine


def stage_json_auto(records: DataFrame, schema: StructType = STAGING_SONGS) -> DataFrame:
    """Stage records into typed staging columns matched to field names (any case).

    Every record is kept as delivered: repeats and nulls included, text unchanged.
    """
    by_lower = {c.lower(): c for c in records.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return records.select(*cols)


def read_paths(paths_table: DataFrame) -> list[tuple[int, str, str]]:
    """The path list as (position, json_path, staging_column), from its small table."""
    return [(int(r["position"]), r["json_path"], r["staging_column"])
            for r in paths_table.orderBy("position").collect()]
