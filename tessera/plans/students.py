"""Student jobs over a comma-separated info file (name,age) and a JSON Lines score file.

Score lines are parsed with Spark's JSON parser (``tessera.functions.score_record``); info lines are cut at
commas (``tessera.functions.info_fields``). Names match exactly; a null name never joins.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tessera.functions import info_fields, score_record
from tessera.functions.records import SCORE_PARSE_OPTIONS, SCORE_PARSE_SCHEMA, integer_score
from tessera.operators.joins import cogroup
from tessera.operators.udfs import fold_by_key, map_values
from tessera.session import new_folder, read_table, unique_name
from tessera.sources import catalog

# Run-time schema of the typed student rows.
STUDENT_SCHEMA = StructType([StructField("name", StringType()), StructField("age", IntegerType())])

# Save modes written in turn by ``save_mode_sequence``.
SAVE_MODES = ["error", "append", "ignore", "overwrite", "error"]

_INFO_SQL = """(SELECT split_part(value, ',', 1) AS name,
  CASE WHEN regexp_full_match(split_part(value, ',', 2), '[+-]?[0-9]+') AND strpos(value, ',') > 0
       THEN TRY_CAST(split_part(value, ',', 2) AS INTEGER) END AS age
  FROM student_info_lines WHERE value <> '')"""

# Reference SQL (DuckDB, view student_info_lines): info rows of minors.
STUDENT_RECORDS_SQL_SQL = f"SELECT name, age FROM {_INFO_SQL} WHERE age IS NOT NULL AND age < 18"


def score_records(lines: DataFrame, column: str = "value") -> DataFrame:
    """(name, score bigint) of every line that holds a complete JSON object; other lines are dropped."""
    is_record, record = score_record(column)
    return lines.select(is_record.alias("_ok"), record.alias("_r")).where("_ok").select("_r.name", "_r.score")


def info_rows(lines: DataFrame, column: str = "value") -> DataFrame:
    """(name, age int) of every non-empty info line."""
    return lines.where(F.col(column) != F.lit("")).select(info_fields(column).alias("_i")).select("_i.*")


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """Score records of the JSON Lines file(s) at ``path``, read by the JSON data source.

    Same rules as ``score_records``: lines that are not one complete object are dropped (blank lines too).
    """
    rows = spark.read.schema(SCORE_PARSE_SCHEMA).options(**SCORE_PARSE_OPTIONS).json(path)
    return rows.where(F.col("_corrupt_record").isNull()).select("name", integer_score(F.col("score")).alias("score"))


def scores_above(records: DataFrame, threshold: int = 80) -> DataFrame:
    """(name, score) of records scoring strictly above ``threshold``."""
    return records.where(F.col("score") > F.lit(threshold)).select("name", "score")


def scores_plus_one(records: DataFrame) -> DataFrame:
    """(name, score_plus_one) for every record; null scores stay null."""
    return records.select("name", (F.col("score") + F.lit(1)).alias("score_plus_one"))


def scores_by_function(records: DataFrame, fn=lambda x: x + 1) -> DataFrame:
    """(name, result): a caller's function of one value applied to every non-null score."""
    return records.select("name", map_values("score", fn, "bigint").alias("result"))


def count_by_score(records: DataFrame) -> DataFrame:
    """(score, cnt): records per score value, null scores forming one group."""
    return records.groupBy("score").agg(F.count(F.lit(1)).alias("cnt"))


def score_stats(records: DataFrame) -> DataFrame:
    """(name, n_scores, total, mean): count, sum and mean of each name's non-null scores."""
    return records.groupBy("name").agg(
        F.count("score").alias("n_scores"),
        F.sum("score").alias("total"),
        (F.sum("score") / F.count("score")).cast("double").alias("mean"),
    )


def score_lists(records: DataFrame) -> DataFrame:
    """(name, scores): each name's non-null scores sorted ascending (empty list when all are null)."""
    return records.groupBy("name").agg(F.sort_array(F.collect_list("score")).alias("scores"))


def folded_scores(records: DataFrame) -> DataFrame:
    """(name, n_scores, total) by a user-defined fold: zero (0, 0), step adds (1, score), merge adds."""

    def step(acc: tuple, values) -> tuple:
        present = values.dropna()
        return acc[0] + int(present.size), acc[1] + int(present.astype("int64").sum())

    def merge(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    return fold_by_key(records, ["name"], (0, 0), step, merge, "n_scores bigint, total bigint", "score")


def ages_and_scores(info: DataFrame, records: DataFrame) -> DataFrame:
    """(name, ages, scores): every name of either side with both sorted value lists, never null."""
    return cogroup(info, records, "name", "age", "score", "ages", "scores")


def high_scorers_with_age(records: DataFrame, info: DataFrame, threshold: int = 81) -> DataFrame:
    """(name, age, score) for records scoring at least ``threshold`` joined to info rows of the same name."""
    best = records.where(F.col("score") >= F.lit(threshold))
    joined = best.join(info, "name", "inner")
    return joined.select("name", "age", F.col("score").try_cast("int").alias("score"))


def filter_enrich_save(spark: SparkSession, score_file: str, info: DataFrame, out_dir: str,
                       threshold: int = 81) -> DataFrame:
    """Read the JSON Lines score file, keep scores >= threshold, add ages, overwrite ``out_dir`` as JSON Lines.

    Returns the rows read back from ``out_dir``.
    """
    result = high_scorers_with_age(read_score_file(spark, score_file), info, threshold)
    result.write.mode("overwrite").json(out_dir)
    return spark.read.schema("name string, age int, score int").json(out_dir)


def join_filtered_via_tables(spark: SparkSession, info: DataFrame, records: DataFrame, info_table: str,
                             score_table: str, threshold: int = 80) -> DataFrame:
    """Drop and re-create an info table and a score table, load them, and join them in SQL on name."""
    info_name = catalog.recreate_table(spark, info_table, "name STRING, age INT")
    score_name = catalog.recreate_table(spark, score_table, "name STRING, score INT")
    catalog.insert_by_position(info.select("name", "age"), info_name)
    catalog.insert_by_position(records.select("name", F.col("score").try_cast("int")), score_name)
    return spark.sql(
        f"SELECT i.name, i.age, s.score FROM {info_name} i JOIN {score_name} s ON i.name = s.name "
        f"WHERE s.score >= {int(threshold)}"
    )


def minors_by_sql(info_lines: DataFrame, schema: StructType = STUDENT_SCHEMA, view: str | None = None) -> DataFrame:
    """Type the info rows with the run-time ``schema``, register them as a view, select age < 18 in SQL."""
    parsed = info_rows(info_lines)
    typed = parsed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    view = view or unique_name("students")
    typed.createOrReplaceTempView(view)
    return info_lines.sparkSession.sql(f"SELECT name, age FROM `{view}` WHERE age IS NOT NULL AND age < 18")


def scores_to_tables(spark: SparkSession, records: DataFrame, json_table: str, by_position_table: str,
                     by_query_table: str) -> DataFrame:
    """Save records as a JSON catalog table (replacing it), then refill two text-typed tables from it.

    The second table is truncated and filled by column position, the third truncated and filled by an
    ``INSERT ... SELECT`` from a view. Returns the third table.
    """
    typed = records.select(F.col("name").cast("string"), F.col("score").cast("bigint"))
    saved = catalog.save_as_table(typed, json_table, fmt="json")
    second = catalog.create_table(spark, by_position_table, "name STRING, score STRING")
    catalog.truncate(spark, second)
    catalog.insert_by_position(spark.table(saved), second)
    third = catalog.create_table(spark, by_query_table, "name STRING, score STRING")
    catalog.truncate(spark, third)
    view = unique_name("score_rows")
    spark.table(saved).createOrReplaceTempView(view)
    catalog.insert_from_query(spark, third, f"SELECT * FROM `{view}`")
    return spark.table(third)


def save_mode_sequence(records: DataFrame, folder: str, modes: list[str] = SAVE_MODES) -> DataFrame:
    """Write ``records`` as JSON Lines to ``folder`` once per save mode; (step, mode, failed, n_rows) per write.

    The records are kept cached across the writes, so the input is parsed once rather than once per write.
    """
    spark = records.sparkSession
    kept = records.persist()
    steps = []
    try:
        for step, mode in enumerate(modes, start=1):
            try:
                kept.write.mode(mode).json(folder)
                failed = False
            except AnalysisException:
                failed = True
            stored = spark.read.schema("name string, score bigint").json(folder).count()
            steps.append((step, mode, failed, stored))
    finally:
        kept.unpersist()
    return spark.createDataFrame(steps, "step int, mode string, failed boolean, n_rows bigint")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_records(read_table(spark, tables_dir, "score_json_lines"))


def _info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return info_rows(read_table(spark, tables_dir, "student_info_lines"))


def run_score_above_80(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_above(_records(spark, tables_dir), 80)


def run_score_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_plus_one(_records(spark, tables_dir))


def run_udf_score_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_by_function(_records(spark, tables_dir), lambda x: x + 1)


def run_score_count_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_score(_records(spark, tables_dir))


def run_score_stats_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_stats(_records(spark, tables_dir))


def run_scores_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_lists(_records(spark, tables_dir))


def run_udaf_score_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folded_scores(_records(spark, tables_dir))


def run_student_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ages_and_scores(_info(spark, tables_dir), _records(spark, tables_dir))


def run_student_join_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_filtered_via_tables(spark, _info(spark, tables_dir), _records(spark, tables_dir),
                                    "student_info", "student_score")


def run_student_records_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minors_by_sql(read_table(spark, tables_dir, "student_info_lines"))


def run_student_scores_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_to_tables(spark, _records(spark, tables_dir), "score_json", "score_by_position", "score_by_query")


def run_save_mode_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_mode_sequence(_records(spark, tables_dir), new_folder(spark, "save-modes"))
