"""Answer a batch of metric requests with a single scan of the fact table.

Requests are treated as data, never as SQL. The fact table is aggregated once per required set of dimensions, and
the aggregates are equi-joined to the requests on the filter values. Cost therefore scales with the number of
distinct request shapes, and individual fact rows are never joined.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    grouping_id,
    levenshtein,
    lit,
    lower,
    struct,
    transform,
    when,
)

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.semantic import SemanticModel, SemanticView, Term
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import materialize

DATE_DIMENSION = "order_date"

# Salt buckets for joining aggregates to requests, so that an unfiltered request does not become a hot key.
_NUM_SALTS = 16


def answer_requests(
    view: SemanticView, requests: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics for requests with ``groups``, ``filters``, and a nullable ``first_day`` and ``last_day``.

    ``groups`` lists the dimensions to group by. ``filters`` is an array of ``(dimension, values)``: a row matches if
    each dimension, cast to string, is in its values. Returns ``request_id``, the ``carry`` columns, ``group_values``
    and every metric, with one row per non-empty group, or exactly one row for an ungrouped request.
    """
    # Expand multi-value filters into one slice per combination of values. The slices are summed below.
    filter_keys = f"""aggregate(filters, array(string('')), (keys, one) -> flatten(
        transform(keys, key -> transform(array_distinct(one.values), value -> key || {_length_prefixed_sql("value")}))
    ))"""
    required_dims = f"filters.dimension || groups || if(first_day IS NULL, array(), array('{DATE_DIMENSION}'))"
    slices = materialize(
        requests.selectExpr(
            "request_id",
            *carry,
            "groups",
            "first_day",
            "last_day",
            f"array_join(array_sort(array_distinct({required_dims})), ' ') AS needed",
            "array_join(filters.dimension, ' ') AS filtered",
            f"explode_outer({filter_keys}) AS filter_key",
        )
    )
    salted = slices.withColumn("salt", explode(expr(f"sequence(0, {_NUM_SALTS - 1})")))
    in_period = f"first_day IS NULL OR date(texts['{DATE_DIMENSION}']) BETWEEN first_day AND last_day"
    matched = (
        _aggregate_metrics(view, slices)
        .join(salted, ["needed", "filtered", "filter_key", "salt"])
        .where(in_period)
    )
    ungrouped = slices.where("array_size(groups) = 0")
    return (
        matched.unionByName(ungrouped, allowMissingColumns=True)
        .groupBy(
            "request_id",
            *carry,
            expr("transform(groups, name -> texts[name]) AS group_values"),
        )
        .agg(*[F.sum(term.name).alias(term.name) for term in view.model.metrics])
        .fillna(0, [term.name for term in view.model.metrics if term.is_count])
    )


def _aggregate_metrics(view: SemanticView, slices: DataFrame) -> DataFrame:
    """Aggregate all metrics for each request shape (``needed``, ``filtered``), with dimension values in ``texts``."""
    # Safe to collect: there is at most one shape per pair of subsets of the model's dimensions.
    shapes = slices.select("needed", "filtered").distinct().collect()
    required_sets = {frozenset(shape.needed.split()) for shape in shapes} or {
        frozenset()
    }
    # Metrics are additive, so a dimension set can be rolled up from the aggregates of any superset.
    maximal_sets = sorted(
        sorted(dims)
        for dims in required_sets
        if not any(dims < other for other in required_sets)
    )
    grouping_sets = sorted(maximal_sets, key=len)
    dim_names = sorted({DATE_DIMENSION}.union(*grouping_sets))

    def get_grouping_id(required_dims: str) -> int:
        covering_set = next(
            dims for dims in grouping_sets if set(required_dims.split()) <= set(dims)
        )
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dim_names))
            if name not in covering_set
        )

    shape_rows = [(get_grouping_id(shape.needed), *shape) for shape in shapes]
    shapes_df = create_inline_df(
        slices.sparkSession, shape_rows, "absent long, needed string, filtered string"
    )
    map_args = ", ".join(f"'{name}', string(_{name})" for name in dim_names)
    filter_key = f"aggregate(array_remove(split(filtered, ' '), ''), '', (key, name) -> key || {_length_prefixed_sql('texts[name]')})"
    return (
        view.rows()
        .selectExpr(
            "*",
            *[
                f"{view.model.dimension(name).expression} AS _{name}"
                for name in dim_names
            ],
        )
        .groupingSets(
            [[f"_{name}" for name in dims] for dims in grouping_sets],
            *[f"_{name}" for name in dim_names],
        )
        .agg(
            grouping_id().alias("absent"),
            *[term.column() for term in view.model.metrics],
        )
        .withColumns(
            {
                "texts": expr(f"map({map_args})"),
                "salt": expr(f"pmod(hash(_{', _'.join(dim_names)}), {_NUM_SALTS})"),
            }
        )
        .join(broadcast(shapes_df), "absent")
        .withColumn("filter_key", expr(filter_key))
    )


def _length_prefixed_sql(expression: str) -> str:
    # The length prefix keeps concatenated values unambiguous whatever they contain. A null value makes the key null.
    return f"octet_length({expression}) || ':' || {expression}"


def answer_business_term_requests(view: SemanticView, requests: DataFrame) -> DataFrame:
    """Answer requests defined by ``metric_term``, ``group_term``, ``filter_term`` and ``filter_value``.

    A request with an unresolved term returns one row with ``outcome`` set to ``unknown_term`` and
    ``suggestions`` of known terms. All other requests have the outcome ``ok``.
    """
    resolved = resolve_terms(view.model, requests)
    null_date = lit(None).cast("date")
    valid_requests = resolved.where("outcome = 'ok'").withColumns(
        {
            "groups": array_compact(array("dimension")),
            "first_day": null_date,
            "last_day": null_date,
        }
    )
    when_clauses = " ".join(
        f"WHEN '{term.name}' THEN {term.name}" for term in view.model.metrics
    )
    answers = answer_requests(
        view, valid_requests, carry=["outcome", "metric", "dimension", "suggestions"]
    ).withColumns(
        {
            "group_value": get("group_values", 0),
            "metric_value": expr(
                f"CAST(CASE metric {when_clauses} END AS {MONEY_TYPE})"
            ),
        }
    )
    results = answers.unionByName(
        resolved.where("outcome != 'ok'"), allowMissingColumns=True
    )
    return results.select(
        "request_id",
        "outcome",
        "metric",
        "dimension",
        "group_value",
        "metric_value",
        "suggestions",
    )


def resolve_terms(model: SemanticModel, requests: DataFrame) -> DataFrame:
    """Resolve business terms to the canonical names that ``answer_requests`` expects."""
    roles = {
        "metric_term": model.metrics,
        "group_term": model.dimensions,
        "filter_term": model.dimensions,
    }
    resolved = requests.withColumns(
        {
            f"{role}_name": _resolve_term_name(role, terms)
            for role, terms in roles.items()
        }
    )
    is_unknown = {
        role: expr(f"{role} IS NOT NULL AND {role}_name IS NULL") for role in roles
    }
    is_unknown["metric_term"] = col("metric_term_name").isNull()
    suggestions = [
        when(is_unknown[role], suggest_terms(col(role), terms))
        for role, terms in roles.items()
    ]
    with_suggestions = resolved.withColumn(
        "suggestions", flatten(array_compact(array(*suggestions)))
    )
    return with_suggestions.selectExpr(
        "request_id",
        "if(array_size(suggestions) = 0, 'ok', 'unknown_term') AS outcome",
        "if(outcome = 'ok', metric_term_name, NULL) AS metric",
        "if(outcome = 'ok', group_term_name, NULL) AS dimension",
        """filter(
            array(struct(filter_term_name AS dimension, array(filter_value) AS values)),
            one -> one.dimension IS NOT NULL
        ) AS filters""",
        "suggestions",
    )


def suggest_terms(word: Column, terms: Sequence[Term], limit: int = 3) -> Column:
    """Return the ``limit`` names and synonyms closest to ``word`` by Levenshtein distance."""
    candidates = expr(
        f"array({', '.join(repr(spelling) for term in terms for spelling in term.spellings)})"
    )
    normalized = lower(coalesce(word, lit("")))
    scored = transform(
        candidates,
        lambda spelling: struct(
            levenshtein(normalized, spelling), spelling.alias("term")
        ),
    )
    return F.slice(array_sort(scored), 1, limit)["term"]


def _resolve_term_name(column: str, terms: Sequence[Term]) -> Column:
    when_clauses = " ".join(
        f"WHEN {spelling!r} THEN '{term.name}'"
        for term in terms
        for spelling in term.spellings
    )
    return expr(
        f"CASE translate(trim({column}), '{string.ascii_uppercase}', '{string.ascii_lowercase}') {when_clauses} END"
    )
