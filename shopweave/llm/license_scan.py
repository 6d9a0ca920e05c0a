"""Detect license text by diagonal voting, using only Spark's built-in functions.

Each word n-gram shared by a document and a template votes for a diagonal: its position in the
document minus its position in the template. An exact match puts all its votes on one diagonal, and
each inserted or deleted word shifts the remaining votes to an adjacent one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.text import ascii_lower
from shopweave.llm.license_templates import TEMPLATES, LicenseTemplate
from shopweave.operators.joins import lookup_join

# The templates are broadcast, so their total length is capped.
MAX_TEMPLATE_WORDS = 1_000_000

# A sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEXT_KEYS = ["doc_id", "checksum"]
_TEMPLATE_COLUMNS = ["template", "label", "base", "template_words", "gram_words"]
# Templates up to this many words are treated as license names and require an exact match.
_NAME_WORDS = 8


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram_size: int = 3,
    max_shift: int = 8,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return one row per document with the licenses it mentions.

    Diagonals at most ``max_shift`` apart are merged into a span. A span is accepted if it covers
    at least ``min_coverage`` of a notice's words, or exactly matches a name or base phrase.

    Besides ``doc_id`` and ``n_words``, the result contains:

    - ``n_base``: the number of base phrase occurrences.
    - ``first_word``, ``last_word``: the starting word positions of the first and last occurrence.
    - ``base_labels``, ``labels``: base phrase labels and all labels, sorted and comma-separated.
    - ``score``: the highest coverage of any accepted span.

    These are 0, null or empty when nothing matches, as with null or empty text. Each row is
    scanned in full and independently, even with a null or duplicate id. Other columns are dropped.
    """
    text = F.coalesce(text_column, F.lit(""))
    texts_df = documents.select(id_column, F.xxhash64(text), text).toDF(
        *_TEXT_KEYS, "text"
    )
    spans_df = _merge_diagonals(
        _match_diagonals(texts_df, templates, ngram_size), max_shift
    )
    requires_exact_match = f"base OR template_words <= {_NAME_WORDS}"
    accepted_df = spans_df.filter(
        f"if({requires_exact_match}, copies > 0, coverage >= {min_coverage})"
    )
    findings_df = accepted_df.groupBy(*_TEXT_KEYS).agg(
        F.expr("sum(copies) FILTER (WHERE base) AS n_base"),
        F.expr("min(first_copy) FILTER (WHERE base) AS first_word"),
        F.expr("max(last_copy) FILTER (WHERE base) AS last_word"),
        F.expr("collect_set(label) FILTER (WHERE base) AS base_labels"),
        F.expr("collect_set(label) AS labels"),
        F.expr("max(coverage) AS score"),
    )
    word_counts_df = texts_df.select(
        *_TEXT_KEYS, F.regexp_count("text", F.lit(_WORD_PATTERN)).alias("n_words")
    )
    return lookup_join(word_counts_df, findings_df, _TEXT_KEYS).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_base, 0) AS n_base",
        "bigint(first_word) AS first_word",
        "bigint(last_word) AS last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0D) AS score",
    )


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(ascii_lower(text_column), F.lit(_WORD_PATTERN), 0)


def _hash_ngram(start_column: str, ngram_size: int) -> Column:
    return F.xxhash64(
        *(F.get("words", F.col(start_column) + offset) for offset in range(ngram_size))
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one row per template and ``position``, with the n-gram starting there as ``gram``."""
    template_structs = [
        F.struct(*map(F.lit, (template_id, *template)))
        for template_id, template in enumerate(templates)
    ]
    templates_df = spark.range(0, 1, 1, 1).select(F.inline(F.array(*template_structs)))
    tokenized_df = templates_df.toDF("template", *LicenseTemplate._fields).withColumn(
        "words", _words("text")
    )
    with_lengths_df = tokenized_df.selectExpr(
        "*",
        "size(words) AS template_words",
        f"least(size(words), {ngram_size}) AS gram_words",
    )
    exploded_df = with_lengths_df.selectExpr(
        "*", "explode(sequence(0, template_words - gram_words)) AS position"
    )
    return exploded_df.withColumn(
        "gram", F.expr("slice(words, position + 1, gram_words)")
    )


def _match_diagonals(
    texts_df: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Collect the matching template ``positions`` per document, template and ``diagonal``.

    The join key hashes an n-gram prefix no longer than the shortest template, so a single join
    covers all templates. Candidate matches are then verified against the full n-gram.
    """
    template_lengths = [
        len(re.findall(_WORD_PATTERN, template.text)) for template in templates
    ]
    if (
        not template_lengths
        or not min(template_lengths)
        or sum(template_lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    prefix_length = min(ngram_size, *template_lengths)
    template_ngrams_df = _build_template_ngrams(
        texts_df.sparkSession, templates, ngram_size
    ).select(
        *_TEMPLATE_COLUMNS,
        "position",
        "gram",
        _hash_ngram("position", prefix_length).alias("key"),
    )
    text_ngrams_df = texts_df.select(
        *_TEXT_KEYS, _words("text").alias("words")
    ).selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {prefix_length}, 0))) AS at"
    )
    candidates_df = text_ngrams_df.withColumn(
        "key", _hash_ngram("at", prefix_length)
    ).join(F.broadcast(template_ngrams_df), "key")
    matches_df = candidates_df.filter("slice(words, at + 1, gram_words) = gram")
    return matches_df.groupBy(
        *_TEXT_KEYS, *_TEMPLATE_COLUMNS, F.expr("at - position AS diagonal")
    ).agg(F.collect_set("position").alias("positions"))


def _merge_diagonals(diagonals_df: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into spans with ``coverage`` and an exact match count (``copies``)."""
    window = Window.partitionBy(*_TEXT_KEYS, "template").orderBy("diagonal")
    starts_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > max_shift
    with_span_ids_df = diagonals_df.withColumn("apart", starts_new_span).withColumns(
        {
            "span": F.count_if("apart").over(window),
            "copy": F.expr(
                "if(size(positions) > template_words - gram_words, diagonal, NULL)"
            ),
        }
    )
    spans_df = with_span_ids_df.groupBy(*_TEXT_KEYS, *_TEMPLATE_COLUMNS, "span").agg(
        F.expr("array_distinct(flatten(collect_set(positions))) AS positions"),
        F.count("copy").alias("copies"),
        F.min("copy").alias("first_copy"),
        F.max("copy").alias("last_copy"),
    )
    matched_positions = "flatten(transform(positions, first -> sequence(first, first + gram_words - 1)))"
    return spans_df.withColumn(
        "coverage",
        F.expr(f"size(array_distinct({matched_positions})) / template_words"),
    )
