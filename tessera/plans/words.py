"""Word counting over lines of text: totals, ranks, top words and per-line tokens.

Tokens follow ``tessera.functions.space_tokens``. Counting is a partial aggregation in every partition followed
by one shuffle of (word, partial count) pairs, so a very frequent word is combined before it crosses the network.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import space_tokens
from tessera.operators.ranking import group_top_k, top_k, with_position
from tessera.operators.udfs import explode_with
from tessera.session import new_folder, read_table
from tessera.sources.catalog import save_as_table, save_bucketed
from tessera.sources.files import read_text_lines

# Reference SQL (DuckDB, view word_lines): occurrences of every token over all lines.
WORD_COUNT_SQL = """
WITH w AS (
  SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM word_lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT word, count(*)::BIGINT AS cnt FROM w GROUP BY word
"""

# Reference SQL: word counts with their position by count descending, then word.
WORD_COUNT_RANKED_SQL = f"""
SELECT word, cnt, (row_number() OVER (ORDER BY cnt DESC, word))::INTEGER AS rank
FROM ({WORD_COUNT_SQL})
"""

# Reference SQL: the ten most frequent words (ties at the cut broken by word).
TOP_WORDS_SQL = f"""
SELECT rank, word, cnt FROM ({WORD_COUNT_RANKED_SQL}) WHERE rank <= 10
"""

# Reference SQL: number of tokens of every line.
LINE_TOKEN_COUNTS_SQL = """
SELECT line_id, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0
  ELSE len(string_split(rtrim(value, ' '), ' ')) END)::INTEGER AS n_tokens
FROM word_lines
"""

# Reference SQL: one row per token with its 1-based position in the line.
LINE_TOKENS_SQL = """
SELECT line_id, (generate_subscripts(t, 1))::INTEGER AS pos, unnest(t) AS token
FROM (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
        ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM word_lines)
"""


# Reference SQL: occurrences of every token per source file.
WORD_COUNT_BY_FILE_SQL = """
WITH w AS (
  SELECT file_name, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM word_lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT file_name, word, count(*)::BIGINT AS cnt FROM w GROUP BY file_name, word
"""


# Reference SQL: occurrences of every token per hour of arrival.
WORD_COUNT_BY_HOUR_SQL = """
WITH w AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 3600000000) * 3600) AS hour,
         unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM word_lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT hour, word, count(*)::BIGINT AS cnt FROM w GROUP BY hour, word
"""

# Reference SQL: per file the five words with the highest n * ln(F / d), ties by word.
FILE_KEYWORDS_SQL = f"""
WITH n AS (SELECT * FROM ({WORD_COUNT_BY_FILE_SQL}) WHERE word <> ''),
     d AS (SELECT word, count(*) AS files FROM n GROUP BY word),
     s AS (SELECT file_name, word, cnt * ln((SELECT count(DISTINCT file_name) FROM word_lines) / files) AS score
           FROM n JOIN d USING (word))
SELECT file_name, rank, word, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INTEGER AS rank FROM s)
WHERE rank <= 5
"""

# Reference SQL: for each word, the files and lines where it stands.
WORD_INDEX_SQL = """
SELECT word, file_name, list(DISTINCT line_no ORDER BY line_no) AS line_nos
FROM (SELECT file_name, line_no, unnest(string_split(value, ' ')) AS word FROM word_lines) WHERE word <> '' GROUP BY ALL
"""


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row (``word``) per token of every line."""
    return lines.select(F.explode(space_tokens(column)).alias("word"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, cnt): occurrences of every distinct token, the empty token included."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_by(lines: DataFrame, key: str, column: str = "value") -> DataFrame:
    """(key, word, cnt): occurrences of every token per value of ``key``."""
    words = lines.select(key, F.explode(space_tokens(column)).alias("word"))
    return words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("cnt"))


def save_word_index(lines: DataFrame, table: str, buckets: int = 32) -> DataFrame:
    """Save (word, file_name, line_nos), the lines of each file that hold each word, as ``table``; returns the table.

    The table is dealt into ``buckets`` by word and sorted, so looking up a word reads one bucket, and joining the table
    with another one dealt alike moves no rows. Empty words are left out.
    """
    places = lines.select("file_name", "line_no", F.explode(F.split("value", " ")).alias("word")).where(F.col("word") != F.lit(""))
    index = places.groupBy("word", "file_name").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))
    return lines.sparkSession.table(save_bucketed(index.repartition(buckets, "word"), table, buckets, ["word"]))


def file_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """(file_name, rank, word, score): the ``k`` words that set each file apart from the others, ties by word.

    The score is n * ln(F / d) for a word that is n times in the file and in d of all F files. Empty words are left out.
    """
    files = lines.select("file_name").distinct().count()
    counts = word_counts_by(lines, "file_name").where(F.col("word") != F.lit(""))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    score = F.col("cnt") * F.log(F.lit(files) / F.col("_files"))
    scored = counts.join(spread, "word").select("file_name", "word", score.alias("score"))
    best = group_top_k(scored, ["file_name"], [F.col("score").desc(), F.col("word").asc()], k)
    return best.select("file_name", F.col("rank").cast("int").alias("rank"), "word", "score")


def count_words_in_folder(spark: SparkSession, text_dir: str, table: str) -> DataFrame:
    """Count the words of all text files under ``text_dir`` and save the counts as the catalog table ``table``
    (replacing an older one). Returns the saved table."""
    name = save_as_table(word_counts(read_text_lines(spark, text_dir)), table, fmt="parquet")
    return spark.table(name)


def ranked_word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, cnt, rank): counts with rank 1..n by count descending, then word in code-point order."""
    counts = word_counts(lines, column)
    order = [F.col("cnt").desc(), F.col("word").asc()]
    ranked = with_position(counts, order, "rank")
    return ranked.select("word", "cnt", F.col("rank").cast("int").alias("rank")).orderBy("rank")


def top_words(lines: DataFrame, k: int = 10, column: str = "value") -> DataFrame:
    """(rank, word, cnt) for the ``k`` most frequent tokens; ties at the cut are broken by word."""
    counts = word_counts(lines, column)
    best = top_k(counts, [F.col("cnt").desc(), F.col("word").asc()], k, "rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "word", "cnt")


def line_token_counts(lines: DataFrame, key: str = "line_id", column: str = "value") -> DataFrame:
    """(key, n_tokens): the number of tokens of every line."""
    return lines.select(key, F.size(space_tokens(column)).cast("int").alias("n_tokens"))


def java_space_split(line: str) -> list[str]:
    """Python twin of the token rule, for use inside user functions: split on ' ', drop trailing empties."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def line_tokens_by_function(lines: DataFrame, key: str = "line_id", column: str = "value") -> DataFrame:
    """(key, pos, token) produced by a Python table function applied to every line."""
    return explode_with(lines, column, [key], java_space_split, "pos", "token")


def run_word_count_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked word counts of the ``word_lines`` table, saved in rank order and read back."""
    folder = new_folder(spark, "ranked-words")
    ranked_word_counts(read_table(spark, tables_dir, "word_lines")).write.parquet(folder)
    return spark.read.parquet(folder)


def run_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of the ``word_lines`` table."""
    return top_words(read_table(spark, tables_dir, "word_lines"), k)


def run_line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per line of the ``word_lines`` table."""
    return line_token_counts(read_table(spark, tables_dir, "word_lines"))


def run_line_tokens_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with positions of every line of ``word_lines``, produced by a user table function."""
    return line_tokens_by_function(read_table(spark, tables_dir, "word_lines"))


def run_word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per source file of the ``word_lines`` table."""
    return word_counts_by(read_table(spark, tables_dir, "word_lines"), "file_name")


def run_word_count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per hour of arrival (hours aligned to the epoch) of the ``word_lines`` table."""
    lines = read_table(spark, tables_dir, "word_lines")
    hourly = lines.withColumn("hour", F.window("arrived_at", "1 hour").start)
    return word_counts_by(hourly, "hour")


def run_file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five words that best characterise each file of ``word_lines``."""
    return file_keywords(read_table(spark, tables_dir, "word_lines"))


def run_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_word_index(read_table(spark, tables_dir, "word_lines"), "word_index")
