"""Parse natural-language questions with regular expressions evaluated in the JVM.

A question is a sequence of known phrases: metrics, one grouping or ranking, filters, one period, and filler words.
Any other token is reported as unknown, so meaningful words are never silently ignored.
"""

import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from tillhouse.operators.semantic import SemanticModel, Term

_MONTHS = "january february march april may june july august september october november december".split()

_MONTH = f"(?:{'|'.join(_MONTHS)})"
_YEAR = r"(?: \d{4})?"
_DAY = rf"(?:\d{{4}}-\d\d-\d\d|\d\d? {_MONTH}{_YEAR}|{_MONTH} \d\d?(?!\d){_YEAR})"
_PERIOD = (
    f"between {_DAY} and {_DAY}|from {_DAY} to {_DAY}|in (?:the first week of )?{_MONTH}{_YEAR}|(?:on )?{_DAY}"
    "|yesterday|last weekend|last week"
)
_QUOTED = '"[^"]*+"'

# Number of groups returned for a plural "which" question. The answer's interpretation states this limit.
_DEFAULT_TOP_N = 10

# Outside double quotes, commas and underscores are treated as whitespace.
_WORD_SEPARATOR = r"[\s,_]++"


@dataclass(frozen=True)
class Vocabulary:
    """Natural-language phrases recognised in addition to the model's own names and synonyms.

    ``terms`` holds extra synonyms, and ``groupings`` maps phrases to group-by dimensions. ``labels`` lists the
    dimension values that may appear on their own, optionally followed by one of the dimension's ``label_nouns``.
    ``counts`` maps a phrase to a metric, a dimension and a value. For a metric restricted to one dimension value,
    ``stand_ins`` gives the substitute metric to use when other values are requested. ``fillers`` are ignored.
    """

    terms: Mapping[str, Sequence[str]]
    groupings: Mapping[str, str]
    labels: Mapping[str, Sequence[str]]
    label_nouns: Mapping[str, Sequence[str]]
    counts: Mapping[str, tuple[str, str, str]]
    stand_ins: Mapping[tuple[str, str, str], str]
    follow_ups: Sequence[str]
    fillers: Sequence[str]


def parse_questions(
    model: SemanticModel, vocab: Vocabulary, questions_df: DataFrame
) -> DataFrame:
    """Parse each ``question`` independently, resolving relative periods against ``asked_at``.

    Adds the columns ``metrics``, ``groupings`` (``dimensions``, a ``top`` limit and a ``least`` flag for ascending
    order), ``conditions`` (``dimension`` and ``value``), ``periods`` (``first_day`` and ``last_day``), ``unknown``
    (unrecognised tokens) and ``follows`` (whether the question is a follow-up).
    """
    dimensions = _build_synonym_lookup(model.dimensions, vocab)
    plurals = {_pluralise(phrase): name for phrase, name in dimensions.items()}
    dimension_lookup = dimensions | plurals | dict(vocab.groupings)
    phrase_lookup = _build_phrase_lookup(model, vocab)
    dimension_pattern = _alternation_pattern(dimensions)
    grouping_pattern = (
        rf"(?:top|bottom) [1-9]\d{{0,8}} {_alternation_pattern(plurals)}(?: by)?"
        f"|which {_alternation_pattern(dimensions | plurals)} (?:had|made|earned|brought) the (?:most|highest|fewest|lowest|least)"
        f"|(?:by|per|for each) {dimension_pattern}(?: and {dimension_pattern})?|{_alternation_pattern(vocab.groupings)}"
    )
    filter_pattern = f"{dimension_pattern}(?: is)? {_QUOTED}(?: or {_QUOTED})*+"
    phrase_pattern = f"{filter_pattern}|{grouping_pattern}|{_PERIOD}|{_alternation_pattern(phrase_lookup)}".replace(
        " ", _WORD_SEPARATOR
    )

    text = regexp_replace(coalesce("question", lit("")), r"[?.]\s*+\z", "")
    phrases = regexp_extract_all(
        text, lit(rf"(?i)(?:{phrase_pattern})(?![^\s,_])|{_QUOTED}|[^\s,_]++"), 0
    )
    lowercase_sql = (
        f"translate(raw, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    phrase_map_sql = _map_sql(
        phrase_lookup,
        lambda meaning: f"array({', '.join(map(_string_literal_sql, meaning))})",
    )
    classified_phrases_sql = f"""transform(
        transform(phrases, raw -> struct(raw, regexp_replace({lowercase_sql}, r'{_WORD_SEPARATOR}', ' ') AS plain)),
        p -> struct(p.raw, p.plain, {phrase_map_sql}[p.plain] AS meaning, CASE
            WHEN p.plain RLIKE r'^(?:{filter_pattern})$' THEN 'filter'
            WHEN p.plain RLIKE r'^(?:{grouping_pattern})$' THEN 'grouping'
            WHEN p.plain RLIKE r'^(?:{_PERIOD})$' THEN 'period'
        END AS kind)
    )"""
    dimensions_sql = rf"""transform(
        regexp_extract_all(p.plain, r'\b{_alternation_pattern(dimension_lookup)}\b', 0), phrase -> {_map_sql(dimension_lookup, _string_literal_sql)}[phrase]
    )"""
    return (
        questions_df.withColumn("phrases", phrases)
        .withColumn("phrases", expr(classified_phrases_sql))
        .selectExpr(
            "* EXCEPT (phrases)",
            "array_distinct(array_compact(transform(phrases, p -> p.meaning[0]))) AS metrics",
            rf"""transform(filter(phrases, p -> p.kind = 'grouping'), p -> struct(
                array_distinct({dimensions_sql}) AS dimensions,
                CASE
                    WHEN p.plain RLIKE '^which {_alternation_pattern(plurals)} ' THEN {_DEFAULT_TOP_N}
                    WHEN p.plain LIKE 'which %' THEN 1
                    ELSE int(regexp_substr(p.plain, r'\d+'))
                END AS top,
                p.plain RLIKE '^bottom|(?:fewest|lowest|least)$' AS least
            )) AS groupings""",
            f"""array_distinct(flatten(transform(phrases, p -> CASE
                WHEN p.kind = 'filter' THEN transform(
                    regexp_extract_all(p.raw, '"([^"]*)"'), value -> struct({dimensions_sql}[0] AS dimension, value)
                )
                WHEN p.meaning[1] IS NOT NULL THEN array(struct(p.meaning[1] AS dimension, p.meaning[2] AS value))
                ELSE array()
            END))) AS conditions""",
            f"transform(filter(phrases, p -> p.kind = 'period'), p -> {_period_sql('p.plain')}) AS periods",
            "filter(phrases, p -> p.kind IS NULL AND p.meaning IS NULL).raw AS unknown",
            f"coalesce(get(phrases, 0).plain IN ({', '.join(map(_string_literal_sql, vocab.follow_ups))}), false) AS follows",
        )
    )


def _period_sql(text: str) -> str:
    """Build a SQL expression for the first and last day of a period. Invalid dates evaluate to null."""

    def make_date_sql(phrase: str, day_of_month: str) -> str:
        year = rf"coalesce(regexp_substr({phrase}, r'\d{{4}}'), string(year(asked_at)))"
        month = f"array_position(array{tuple(_MONTHS)}, regexp_substr({phrase}, '{_MONTH}'))"
        return f"try_cast({year} || '-' || {month} || '-' || {day_of_month} AS date)"

    def date_range_sql(first_day: str, last_day: str) -> str:
        return f"struct({first_day} AS first_day, {last_day} AS last_day)"

    textual_date = make_date_sql("day", r"regexp_substr(day, r'\d+')")
    parsed_date = f"if(day LIKE '%-%', try_cast(day AS date), {textual_date})"
    dates = f"transform(regexp_extract_all({text}, r'{_DAY}', 0), day -> {parsed_date})"
    month_start = make_date_sql(text, "1")
    week_start = "(date(asked_at) - weekday(date(asked_at)))"
    return f"""CASE
        WHEN {text} = 'yesterday' THEN {date_range_sql("date(asked_at) - 1", "date(asked_at) - 1")}
        WHEN {text} = 'last week' THEN {date_range_sql(f"{week_start} - 7", f"{week_start} - 1")}
        WHEN {text} = 'last weekend' THEN {date_range_sql(f"{week_start} - 2", f"{week_start} - 1")}
        WHEN {text} LIKE 'in the first week %' THEN {date_range_sql(month_start, f"{month_start} + 6")}
        WHEN {text} LIKE 'in %' THEN {date_range_sql(month_start, f"last_day({month_start})")}
        ELSE {date_range_sql(f"element_at({dates}, 1)", f"element_at({dates}, -1)")}
    END"""


def _build_phrase_lookup(
    model: SemanticModel, vocab: Vocabulary
) -> dict[str, tuple[str | None, str | None, str | None]]:
    """Map each fixed phrase to its ``(metric, dimension, value)`` tuple."""
    labels = {
        f"{_normalise_phrase(label)} {noun}".strip(): (None, dimension, label)
        for dimension, dimension_labels in vocab.labels.items()
        for label in dimension_labels
        for noun in ("", *vocab.label_nouns.get(dimension, ()))
    }
    metrics = {
        phrase: (name, None, None)
        for phrase, name in _build_synonym_lookup(model.metrics, vocab).items()
    }
    fillers = dict.fromkeys([*vocab.fillers, *vocab.follow_ups], (None, None, None))
    return {**fillers, **labels, **metrics, **vocab.counts}


def _build_synonym_lookup(terms: Iterable[Term], vocab: Vocabulary) -> dict[str, str]:
    return {
        _normalise_phrase(phrase): term.name
        for term in terms
        for phrase in (*term.spellings, *vocab.terms.get(term.name, ()))
    }


def _normalise_phrase(phrase: str) -> str:
    return phrase.lower().replace("_", " ")


def _pluralise(noun: str) -> str:
    if noun.endswith("y") and noun[-2] not in "aeou":
        return f"{noun[:-1]}ies"
    return f"{noun}es" if noun.endswith("s") else f"{noun}s"


def _alternation_pattern(phrases: Iterable[str]) -> str:
    """Build a regex alternation that tries the longest phrase first."""
    return f"(?:{'|'.join(sorted(phrases, key=len, reverse=True))})"


def _map_sql(entries: Mapping, value_to_sql: Callable[..., str]) -> str:
    return f"map({', '.join(f'{_string_literal_sql(key)}, {value_to_sql(value)}' for key, value in entries.items())})"


def _string_literal_sql(text: str | None) -> str:
    return "NULL" if text is None else repr(text)
