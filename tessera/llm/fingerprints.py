"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

The leaves are hashes of short passages. A paragraph (a line) hashes its passages, a section hashes its
paragraphs, and the root hashes the sections. Equal roots mean equal texts; where roots differ, the first
differing section and paragraph locate the edit, and the share of common passages says how much is left.

A section ends after each paragraph whose hash is divisible by ``SECTION``. The ends therefore follow from the
content, and an inserted paragraph changes one section, not all that come after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import text_of

SECTION = 4  # paragraphs per section on average
PASSAGE = r"[^\n.,;:!?|]{0,79}[.,;:!?|]|[^\n.,;:!?|]{1,80}"  # up to the next mark, 80 characters at most


def passage_hashes(text: Column) -> Column:
    """The leaves: for each paragraph the hashes of its passages, array<array<bigint>>."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.transform(F.regexp_extract_all(line, F.lit(PASSAGE), F.lit(0)), lambda p: F.xxhash64(p)),
    )


def paragraph_hashes(leaves: Column) -> Column:
    """One hash per paragraph from the hashes of its passages."""
    return F.transform(leaves, lambda line: F.xxhash64(F.size(line), line))


def section_hashes(paragraphs: Column) -> Column:
    """One hash per section, a run of paragraphs that ends after a hash divisible by ``SECTION``."""
    marked = F.transform(
        paragraphs,
        lambda h: F.concat(h.cast("string"), F.when(h % F.lit(SECTION) == F.lit(0), F.lit("\n")).otherwise(F.lit(" "))),
    )
    return F.transform(F.split(F.concat_ws("", marked), "\n"), lambda section: F.xxhash64(section))


def root_hash(sections: Column) -> Column:
    """The fingerprint: SHA-256 over the section hashes, 64 hex digits."""
    return F.sha2(F.concat_ws(" ", F.transform(sections, lambda h: h.cast("string"))), 256)


def fingerprint(text: Column) -> Column:
    """The root of a text's tree; a null text counts as empty."""
    return root_hash(section_hashes(paragraph_hashes(passage_hashes(F.coalesce(text, F.lit(""))))))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct passages that two trees have in common, 0 to 1; two trees without passages are alike."""
    a, b = F.array_distinct(F.flatten(left)), F.array_distinct(F.flatten(right))
    total = F.size(a) + F.size(b)
    return F.when(total == F.lit(0), F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) * F.lit(2.0) / total)


def first_difference(left: Column, right: Column) -> Column:
    """1-based number of the first entry in which two arrays differ; null when they are equal."""
    same = F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False)))
    found = F.array_position(same, False)
    return F.when(found > F.lit(0), found)


def compare_versions(
    docs: DataFrame, key: str = "doc_id", text: str = "text", edited: str = "edited", other: str = "other"
) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare its tree with that and with another text's.

    Returns key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_other (the likeness to the
    edited and to the other text), and first_section, first_paragraph: where the edited text first differs, null when
    it does not.

    Null texts count as empty, repeated keys stay separate rows, other columns are ignored, and an empty table gives
    an empty result.
    """
    leaves = docs.select(
        key,
        F.length(text_of(text)).cast("bigint").alias("n_chars"),
        F.sha2(text_of(edited), 256).alias("edited_sha256"),
        passage_hashes(text_of(text)).alias("own"),
        passage_hashes(text_of(edited)).alias("changed"),
        passage_hashes(text_of(other)).alias("apart"),
    )
    paragraphs = leaves.select(
        key,
        "n_chars",
        "edited_sha256",
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("apart")).alias("near_other"),
        paragraph_hashes(F.col("own")).alias("own"),
        paragraph_hashes(F.col("changed")).alias("changed"),
    )
    sections = paragraphs.withColumns(
        {"own_sections": section_hashes(F.col("own")), "changed_sections": section_hashes(F.col("changed"))}
    )
    return sections.select(
        key,
        "n_chars",
        "edited_sha256",
        root_hash(F.col("own_sections")).alias("fingerprint"),
        root_hash(F.col("changed_sections")).alias("edited_fingerprint"),
        "near_edited",
        "near_other",
        first_difference(F.col("own_sections"), F.col("changed_sections")).alias("first_section"),
        first_difference(F.col("own"), F.col("changed")).alias("first_paragraph"),
    )
