"""Answer or reject conversational natural-language questions using the semantic model.

A question is answered only if every word is recognized and it resolves to a complete request. There is no default
metric and no guessing. Each answer includes the interpretation of the question and an equivalent SQL query.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    col,
    count_if,
    expr,
    format_string,
    get,
    last,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.requests import DATE_DIMENSION, answer_requests, suggest_terms
from tillhouse.operators.semantic import SemanticModel, SemanticView
from tillhouse.operators.wording import Vocabulary, parse_questions
from tillhouse.sources.scratch import materialize

# Top-N is first computed within this many hash buckets, so no single task sorts every group of a large result.
_RANKING_PARTITIONS = 256


def answer_questions(
    view: SemanticView, vocabulary: Vocabulary, questions: DataFrame
) -> DataFrame:
    """Answer questions (``question_id``, ``conversation_id``, ``asked_at``, ``question``) in one fact table scan.

    An ``answered`` question has one row per group and ``metric``. ``group_1`` and ``group_2`` hold the grouping values,
    and ``position`` is the rank in a top-N query. If no groups match, there is one row with a null metric. A rejected
    question has the outcome ``unclear``, with the reason in ``interpretation``.
    """
    requests = materialize(
        interpret_questions(view.model, vocabulary, questions).withColumn(
            "request_id", col("question_id")
        )
    )
    results = answer_requests(
        view, requests.where("outcome = 'answered'"), carry=["metrics", "top", "least"]
    )
    map_args = ", ".join(
        f"'{term.name}', CAST({term.name} AS {MONEY_TYPE})"
        for term in view.model.metrics
    )
    answers = _keep_top_groups(
        results.withColumn(
            "figures", expr(f"transform(metrics, name -> map({map_args})[name])")
        )
    )
    metric_rows = answers.selectExpr(
        "request_id",
        "position",
        "get(group_values, 0) AS group_1",
        "get(group_values, 1) AS group_2",
        "inline(arrays_zip(metrics, figures)) AS (metric, metric_value)",
    )
    interpretations = requests.select(
        "request_id", "question_id", "question", "outcome", "interpretation", "sql"
    )
    return interpretations.join(metric_rows, "request_id", "left").drop("request_id")


def interpret_questions(
    model: SemanticModel, vocabulary: Vocabulary, questions: DataFrame
) -> DataFrame:
    """Convert questions into requests for ``answer_requests``, each with an ``outcome``."""
    # Materialize so the large parsing expressions are not inlined at every use.
    parsed = materialize(parse_questions(model, vocabulary, questions))
    requests = _apply_substitutions(
        vocabulary,
        _resolve_follow_ups(
            model, parsed.withColumn("fault", _rejection_reason(model))
        ),
    )
    conditions = "transform(filters, one -> one.dimension || ' is \"' || array_join(one.values, '\" or \"') || '\"')"
    interpretation = f"""concat_ws(' ',
        array_join(metrics, ' and '),
        coalesce('for the ' || if(least, 'bottom ', 'top ') || top || ' of ', 'by ')
            || nullif(array_join(groups, ' and '), ''),
        'where ' || nullif(array_join({conditions}, ' and '), ''),
        'from ' || first_day || ' to ' || last_day
    )"""
    return requests.select(
        "*",
        expr("if(fault IS NULL, 'answered', 'unclear') AS outcome"),
        expr(f"coalesce(fault, {interpretation}) AS interpretation"),
        when(col("fault").isNull(), _render_sql(model)).alias("sql"),
    )


def _rejection_reason(model: SemanticModel) -> Column:
    """Return the reason to reject a question regardless of conversation history, or null if there is none."""
    suggestions = array_join(
        suggest_terms(get("unknown", 0), [*model.metrics, *model.dimensions]), ", "
    )
    unknown_message = format_string(
        "Not understood: %s. Try: %s.", array_join("unknown", ", "), suggestions
    )
    return (
        when(array_size("unknown") > 0, unknown_message)
        .when(
            expr("array_size(groupings) > 1 OR array_size(periods) > 1"),
            "Name one grouping and one period.",
        )
        .when(
            expr("exists(periods, p -> (p.first_day <= p.last_day) IS NOT TRUE)"),
            "There is no such period.",
        )
        .when(expr("NOT follows AND array_size(metrics) = 0"), "Name a metric.")
    )


def _resolve_follow_ups(model: SemanticModel, parsed: DataFrame) -> DataFrame:
    """Forward-fill the fields a follow-up omits from the latest answered question in its conversation."""
    order_cols = ["asked_at", "question_id"]
    conversation_window = Window.partitionBy("conversation_id").orderBy(*order_cols)
    thread_window = Window.partitionBy("conversation_id", "thread").orderBy(*order_cols)

    def forward_fill(expression: str) -> Column:
        return last(
            expr(f"if(fault IS NULL, {expression}, NULL)"), ignorenulls=True
        ).over(thread_window)

    def get_filter_values(name: str) -> Column:
        return forward_fill(
            f"nullif(filter(conditions, one -> one.dimension = '{name}').value, array())"
        )

    filters = [
        struct(
            lit(d.name).alias("dimension"), get_filter_values(d.name).alias("values")
        )
        for d in model.dimensions
    ]
    threaded = parsed.withColumn(
        "thread",
        count_if(expr("fault IS NULL AND NOT follows")).over(conversation_window),
    )
    resolved = threaded.select(
        "question_id",
        "question",
        expr(
            "coalesce(fault, if(thread = 0, 'There is no answered question to follow.', NULL)) AS fault"
        ),
        forward_fill("nullif(metrics, array())").alias("metrics"),
        forward_fill("get(groupings, 0)").alias("grouping"),
        forward_fill("get(periods, 0)").alias("period"),
        F.filter(array(*filters), lambda entry: entry["values"].isNotNull()).alias(
            "filters"
        ),
    )
    groups = "coalesce(grouping.dimensions, array()) AS groups"
    return resolved.selectExpr(
        "* EXCEPT (grouping, period)",
        groups,
        "grouping.top",
        "grouping.least",
        "period.*",
    )


def _apply_substitutions(vocabulary: Vocabulary, requests: DataFrame) -> DataFrame:
    for (metric, dimension, counted_value), substitute in vocabulary.stand_ins.items():
        has_other_values = f"exists(filters, one -> one.dimension = '{dimension}' AND one.values != array('{counted_value}'))"
        replaced = f"transform(metrics, name -> if(name = '{metric}' AND {has_other_values}, '{substitute}', name))"
        requests = requests.withColumn("metrics", expr(f"array_distinct({replaced})"))
    return requests


def _keep_top_groups(answers: DataFrame) -> DataFrame:
    """Keep the ``top`` groups of each ranking by its first metric. Nulls sort last; ties are broken by group value."""
    sort_keys = [
        expr("if(least, figures[0], -figures[0])"),
        expr("get(group_values, 0)"),
    ]
    answers = answers.withColumn(
        "part", pmod(xxhash64("group_values"), lit(_RANKING_PARTITIONS))
    )
    for bucket in (col("part"), expr("if(top IS NULL, part, 0)")):
        rank = row_number().over(
            Window.partitionBy("request_id", bucket).orderBy(
                *map(asc_nulls_last, sort_keys)
            )
        )
        answers = answers.withColumn("position", when(col("top").isNotNull(), rank))
        answers = answers.where("top IS NULL OR position <= top")
    return answers


def _render_sql(model: SemanticModel) -> Column:
    terms = [*model.metrics, *model.dimensions]
    expr_map = (
        f"map({', '.join(f'{term.name!r}, {term.expression!r}' for term in terms)})"
    )
    literal = r"""chr(39) || regexp_replace(value, r"['\\{]", r'\\$0') || chr(39)"""
    values = f"array_join(transform(one.values, value -> {literal}), ', ')"
    date_range = (
        """ " BETWEEN DATE '" || first_day || "' AND DATE '" || last_day || "'" """
    )
    date_filter = f"{expr_map}['{DATE_DIMENSION}'] || {date_range}"
    conditions = f"transform(filters, one -> 'string(' || {expr_map}[one.dimension] || ') IN (' || {values} || ')')"
    return expr(f"""concat_ws(' ',
            'SELECT', array_join(transform(groups || metrics, name -> {expr_map}[name] || ' AS ' || name), ', '),
            'FROM {model.name}',
            'WHERE ' || nullif(concat_ws(' AND ', {conditions}, {date_filter}), ''),
            'GROUP BY ' || nullif(array_join(groups, ', '), ''),
            'ORDER BY 2' || if(least, '', ' DESC') || ' NULLS LAST, string(' || get(groups, 0) || ') NULLS LAST LIMIT '
                || top
        )""")
