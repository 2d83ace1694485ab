"""Licence detection by sentence matching, in pure Spark SQL.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (2010).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.llm.license_rules import (
    CATEGORIES,
    INCIDENTAL_SENTENCES,
    LEGAL_KEYWORDS,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenseRule,
)
from sirenlake.llm.rows import unwrap_row, wrap_row

_SENTENCE_END = r"[.!?]\s|\n[ \t\r*#/;-]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Annotate each row with the licences detected anywhere in its ``text``.

    The text is split into sentences, which are normalised to ignore case, punctuation, comment markers and line
    wrapping, then mapped to ids by ``sentence_patterns``. Unmatched sentences containing a legal keyword become
    ``unknown``. The ``rules`` are applied to that sequence in order, and each match consumes its sentences. A
    licence with an inserted clause therefore fails to match instead of being reported as the standard licence.

    Adds ``sentence_ids``, ``licenses`` (SPDX identifiers where available, in rule order) and ``category``,
    overwriting existing columns with those names. ``category`` is the strictest category among the matched
    licences, ``unknown`` if there are legal sentences but no rule matches, and otherwise ``none`` (including for
    null and empty texts). Rows are processed independently without a shuffle, so null ids, duplicate rows and
    empty input need no special handling.
    """
    rows = wrap_row(
        docs,
        sentence_ids=evaluate_once(_match_sentence_ids(col("text"), sentence_patterns)),
    )
    relevant_ids = F.filter(
        "sentence_ids", lambda name: ~name.isin(*INCIDENTAL_SENTENCES)
    )
    rows = rows.withColumn("matched", evaluate_once(_match_rules(relevant_ids, rules)))
    strictest = get(lit(list(CATEGORIES)), array_max("matched.strictness"))
    return unwrap_row(
        rows,
        sentence_ids=col("sentence_ids"),
        licenses=array_distinct("matched.license"),
        category=coalesce(
            strictest, when(size(relevant_ids) > 0, UNKNOWN).otherwise("none")
        ),
    )


def _match_sentence_ids(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    keyword_regex = "(?i)" + "|".join(LEGAL_KEYWORDS)
    # Build the prefilter from the patterns themselves, so it never drops a sentence that one of them matches.
    patterns = [
        f"(?:{pattern})"
        for name, pattern in sentence_patterns.items()
        if name not in QUALIFIERS
    ]
    combined_regex = f" (?:{'|'.join(patterns)}) "

    def match_patterns(sentence: Column) -> Column:
        # Notices often lack a full stop, so one sentence may match several patterns.
        matches = [
            struct(
                regexp_instr(sentence, lit(f" (?:{pattern}) ")).alias("at"),
                lit(name).alias("name"),
            )
            for name, pattern in sentence_patterns.items()
        ]
        return array_sort(F.filter(array(*matches), lambda match: match["at"] > 0))[
            "name"
        ]

    def is_legal_sentence(sentence: Column) -> Column:
        return sentence.rlike(keyword_regex) | _normalise_sentence(sentence).rlike(
            combined_regex
        )

    legal_sentences = F.filter(split(text, _SENTENCE_END), is_legal_sentence)
    matched_ids = transform(
        transform(legal_sentences, _normalise_sentence), match_patterns
    )
    labels = transform(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(UNKNOWN)))
    )
    return coalesce(flatten(labels), array().cast("array<string>"))


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to lower-case, space-padded words and numbers: "Licence, v2.0." becomes " license 2 0 "."""
    words = regexp_replace(
        concat(lit(" "), lower(sentence), lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    normalised = replace(words, lit("licenc"), lit("licens"))
    return regexp_replace(normalised, r"(?: version | v ?|(?<=gpl)v)(?=\d)", " ")


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the ``license`` and ``strictness`` of each rule that matches consecutive, unconsumed sentence ids."""
    no_matches = array().cast("array<struct<license: string, strictness: int>>")
    rule_array = array(
        *(
            struct(
                lit("".join(f"<{name}>" for name in rule.sentences.split())).alias(
                    "sequence"
                ),
                struct(
                    lit(rule.license).alias("license"),
                    lit(CATEGORIES.index(rule.category)).alias("strictness"),
                ).alias("outcome"),
            )
            for rule in rules
        )
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = replace(state["rest"], rule["sequence"], lit("<>"))
        next_state = struct(
            remaining.alias("rest"),
            array_append(state["found"], rule["outcome"]).alias("found"),
        )
        return when(state["rest"].contains(rule["sequence"]), next_state).otherwise(
            state
        )

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    final_state = aggregate(
        rule_array,
        struct(sequence.alias("rest"), no_matches.alias("found")),
        apply_rule,
    )
    return when(size(sentence_ids) > 0, final_state["found"]).otherwise(no_matches)
