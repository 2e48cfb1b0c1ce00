"""Line-first cleaning: lines that are not prose are removed, then documents that lost too much text are rejected.

Each line is judged alone: menus, lines full of symbols, shouting, word repetition, boilerplate phrases and repeats
of an earlier line go. A document is kept if it is long enough, does not repeat itself too much, and most of its
words stand in lines that passed.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

SYMBOLS = b"#*$%&|<>"
SEPARATORS = frozenset(s.encode() for s in ("|", ">", "<", "/", "\\", "»", "«", "›", "·", "•", "::", "--"))
BOILERPLATE = tuple(  # phrases of notices and forms, in lower case
    s.encode()
    for s in (
        "all rights reserved",
        "cookie policy",
        "accept cookies",
        "enable javascript",
        "terms of service",
        "terms of use",
        "privacy policy",
        "sign up for our newsletter",
        "click here to",
        "lorem ipsum",
    )
)
BASE_WORDS = 50
REPEATED_PERCENT = 50
LEAST_KEPT = 0.5  # share of a document's words in lines that passed
MOST_SEPARATORS = 0.15  # per word
MOST_SYMBOLS = 0.3  # per word
MOST_CAPITALS = 0.7  # of the ASCII letters, in lines of at least SHORT_LINE words
LEAST_DISTINCT = 0.2  # distinct words per word, in lines of 20 to 200 words
SHORT_LINE = 4
CAPITALS, LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])


def line_fails(line: bytes, words: list[bytes]) -> str | None:
    """The rule that a line of at least one word breaks, or None."""
    count = len(words)
    if sum(w in SEPARATORS for w in words) > MOST_SEPARATORS * count:
        return "navigation"
    if len(line) - len(line.translate(None, SYMBOLS)) > MOST_SYMBOLS * count:
        return "symbols"
    if count >= SHORT_LINE:
        letters = len(line) - len(line.translate(None, LETTERS))
        capitals = len(line) - len(line.translate(None, CAPITALS))
        if capitals > MOST_CAPITALS * letters > 0:
            return "capitals"
        if line.count(b"!") > count / 2:
            return "punctuation"
    if count >= 20 and any(len(set(words[i : i + 200])) < LEAST_DISTINCT * min(200, count - i) for i in range(0, count - 19, 200)):
        return "repetition"
    lower = line.lower()
    if any(phrase in lower for phrase in BOILERPLATE):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words whose sequence occurs at least twice, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    covered, total = 0, 0
    for at, window in enumerate(windows):
        if often[window] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def judge(text: str | None) -> dict:
    """Counts and verdict for one text; ``cleaned`` joins the lines that passed."""
    data = (text or "").encode("utf-8", "surrogatepass")
    all_words = data.split()
    seen: set[bytes] = set()
    repeated_lines, good, passed = 0, 0, []
    for line in data.split(b"\n"):
        words = line.split()
        again = bool(words) and line in seen
        repeated_lines += again
        if words:
            seen.add(line)
        if not again and not (words and line_fails(line, words)):
            good += len(words)
            passed.append(line)
    count, repeats = len(all_words), repeated_words(all_words)
    failed = count < BASE_WORDS or 100 * repeats > REPEATED_PERCENT * count
    return {
        "n_words": count,
        "word_chars": len(b"".join(all_words).decode("utf-8", "surrogatepass")),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": not failed and good >= LEAST_KEPT * count,
        "n_words_left": good,
        "cleaned": b"\n".join(passed).decode("utf-8", "surrogatepass"),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_words_left")


def judge_column(text: Column, cleaned: bool = True) -> Column:
    """struct of ``judge``'s values for a text column, with or without the cleaned text."""
    fields = [(name, pa.int64()) for name in COUNTS] + [("base_failed", pa.bool_()), ("kept", pa.bool_())]
    fields += [("cleaned", pa.string())] * cleaned
    names = {pa.int64(): "bigint", pa.bool_(): "boolean", pa.string(): "string"}

    @F.arrow_udf(", ".join(f"{name} {names[kind]}" for name, kind in fields))
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array(({k: v for k, v in judge(t.as_py()).items() if cleaned or k != "cleaned"} for t in texts), pa.struct(fields))

    return judged(text)


def clean_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", cleaned: bool = True) -> DataFrame:
    """(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, n_words_left, cleaned).

    One row per row of ``docs``. Null and empty texts have no words and are not kept. Repeated keys stay separate
    rows; other columns are ignored; an empty table gives an empty result.
    """
    judged = docs.select(key, judge_column(F.col(text), cleaned).alias("_judged"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left"]
    return judged.select(key, *[F.col(f"_judged.{name}") for name in [*names, *["cleaned"] * cleaned]])


def run_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the lines of all ``documents`` and say which documents are kept."""
    return clean_lines(read_table(spark, tables_dir, "documents"), cleaned=False)
