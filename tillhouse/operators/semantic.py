"""Semantic layer that maps business names to fact table columns and defines each metric in one place."""

import difflib
import string
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date

from tillhouse.errors import Refused
from tillhouse.functions.numbers import MONEY_TYPE, percentage
from tillhouse.sources.inline import create_inline_df

_CATALOGUE_SCHEMA = "position int, kind string, name string, expression string, comment string, synonyms array<string>, family string"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Term:
    """A fact, dimension or metric: a Spark SQL ``expression`` with a name, a comment and synonyms.

    Facts and dimensions are computed per row. A metric is a sum or a count over facts and columns, so it is
    additive across disjoint sets of rows. Dimensions in the same ``family`` describe one entity, such as the
    product, so their combined cardinality is low.
    """

    name: str
    expression: str
    comment: str
    synonyms: tuple[str, ...] = ()
    family: str | None = None

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.name, *self.synonyms)

    @property
    def is_count(self) -> bool:
        """Whether the metric is a count. On empty input a count is 0, whereas a sum is null."""
        return self.expression.lower().startswith("count")

    def column(self) -> Column:
        return expr(f"{self.expression} AS {self.name}")


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from ``low`` to ``high``."""

    low: Any
    high: Any


# Maps each dimension to a single value, a collection of values, or a range. No filter matches null.
Filters = Mapping[str, Any]


class UnknownTermError(Refused):
    """Raised when a term matches no name or synonym. ``suggestions`` holds the closest matches."""

    def __init__(self, kind: str, name: str, known_names: Sequence[str]):
        self.suggestions = difflib.get_close_matches(
            name.lower(), known_names, n=3, cutoff=0
        )
        super().__init__(
            f"There is no {kind} {name!r}; did you mean {', '.join(self.suggestions)}?"
        )


@dataclass(frozen=True)
class SemanticModel:
    """The key, facts, dimensions and metrics defined for one table."""

    name: str
    comment: str
    key: str
    facts: tuple[Term, ...]
    dimensions: tuple[Term, ...]
    metrics: tuple[Term, ...]

    def metric(self, name: str) -> Term:
        """Look up a metric by name or synonym, ignoring ASCII case and surrounding spaces."""
        return _resolve_term("metric", name, self.metrics)

    def dimension(self, name: str) -> Term:
        """Look up a dimension by name or synonym, ignoring ASCII case and surrounding spaces."""
        return _resolve_term("dimension", name, self.dimensions)

    def catalogue(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a catalogue DataFrame that users and tools can query."""
        terms_by_kind = {
            "fact": self.facts,
            "dimension": self.dimensions,
            "metric": self.metrics,
        }
        entries = [
            ("table", Term(self.name, self.name, self.comment)),
            ("key", Term(self.key, self.key, "")),
        ]
        entries += [
            (kind, term) for kind, terms in terms_by_kind.items() for term in terms
        ]
        rows = [
            (position, kind, *astuple(term))
            for position, (kind, term) in enumerate(entries, 1)
        ]
        return create_inline_df(spark, rows, _CATALOGUE_SCHEMA)

    @classmethod
    def from_catalogue(cls, catalogue_df: DataFrame) -> "SemanticModel":
        """Reconstruct a model from its catalogue DataFrame."""
        terms = defaultdict(tuple)
        for row in sorted(catalogue_df.collect()):
            terms[row.kind] += (
                Term(
                    row.name,
                    row.expression,
                    row.comment,
                    tuple(row.synonyms),
                    row.family,
                ),
            )
        (table,), (key,) = terms["table"], terms["key"]
        return cls(
            table.name,
            table.comment,
            key.name,
            terms["fact"],
            terms["dimension"],
            terms["metric"],
        )

    def publish(self, spark: SparkSession) -> "SemanticModel":
        """Register the catalogue as the temp view ``<name>_catalogue``, replacing any existing one."""
        self.catalogue(spark).createOrReplaceTempView(f"{self.name}_catalogue")
        return self


@dataclass(frozen=True)
class SemanticView:
    """A semantic model bound to a table, queryable by metric and dimension name."""

    model: SemanticModel
    table: DataFrame

    def rows(self) -> DataFrame:
        """Return the table with the model's fact columns added, ready for metric aggregation."""
        return self.table.select("*", *[fact.column() for fact in self.model.facts])

    def query(
        self,
        metrics: Sequence[str],
        by: Sequence[str] = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Aggregate ``metrics``, grouped by the ``by`` dimensions, over rows matching every filter in ``where``."""
        if not metrics:
            raise ValueError("A request needs at least one metric")
        metric_cols = [self.model.metric(name).column() for name in metrics]
        group_cols = [self.model.dimension(name).column() for name in by]
        df = self.rows()
        for name, filter_value in (where or {}).items():
            df = df.where(
                _build_filter_condition(
                    expr(self.model.dimension(name).expression), filter_value
                )
            )
        return df.groupBy(*group_cols).agg(*metric_cols)

    def overview(self) -> DataFrame:
        """Compute every metric by each individual dimension, plus an ``all`` grand total, in a single scan.

        Rows are pre-aggregated once per dimension family, and those subtotals are then rolled up per dimension.
        """
        dimensions = self.model.dimensions
        metrics = self.model.metrics
        columns_by_family = defaultdict(list)
        for term in dimensions:
            columns_by_family[term.family or term.name].append(f"_{term.name}")
        label_exprs = [
            f"if(grouping(_{term.name}) = 0, ('{term.name}', string(_{term.name}) AS value), NULL)"
            for term in dimensions
        ]
        # Reuse the first family's subtotals for the grand total. That row is returned even for empty input.
        label_exprs.append(
            f"if(grouping(_{dimensions[0].name}) = 0, ('all', NULL AS value), NULL)"
        )
        total_placeholder_df = create_inline_df(
            self.table.sparkSession, [("all",)], "dimension string"
        )

        subtotals_df = (
            self.rows()
            .selectExpr(
                "*", *[f"{term.expression} AS _{term.name}" for term in dimensions]
            )
            .groupingSets(
                list(columns_by_family.values()),
                *[f"_{term.name}" for term in dimensions],
            )
            .agg(
                expr(f"array({', '.join(label_exprs)}) AS labels"),
                *[term.column() for term in metrics],
            )
            .selectExpr(
                "inline(array_compact(labels)) AS (dimension, dimension_value)",
                *[m.name for m in metrics],
            )
        )
        return (
            subtotals_df.unionByName(total_placeholder_df, allowMissingColumns=True)
            .groupBy("dimension", "dimension_value")
            .agg(
                *[
                    expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
                    for name, dtype in subtotals_df.dtypes[2:]
                ]
            )
            .fillna(0, [term.name for term in metrics if term.is_count])
        )

    def day_over_day(
        self, metric: str, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Compare a metric's daily ``value`` with the previous calendar day, never falling back to an earlier day."""
        order_date = col("order_date")
        daily_df = (
            self.query([metric], ["order_date"])
            .toDF("order_date", "value")
            .where(order_date.isNotNull())
        )
        if first_day:
            daily_df = daily_df.where(order_date >= lit(first_day - timedelta(days=1)))
        if last_day:
            daily_df = daily_df.where(order_date <= lit(last_day))
        # There is only one row per calendar day, so an unpartitioned window is safe.
        previous_day_window = Window.orderBy(unix_date(order_date)).rangeBetween(-1, -1)
        comparison_df = (
            daily_df.withColumn("previous", F.max("value").over(previous_day_window))
            .withColumn("change", expr(f"CAST(value - previous AS {MONEY_TYPE})"))
            .withColumn("change_pct", percentage("change", "previous"))
        )
        return (
            comparison_df.where(order_date >= lit(first_day))
            if first_day
            else comparison_df
        )


def _resolve_term(kind: str, name: str, terms: Sequence[Term]) -> Term:
    term_lookup = {spelling: term for term in terms for spelling in term.spellings}
    term = term_lookup.get(name.strip(" ").translate(_ASCII_LOWER))
    if term is None:
        raise UnknownTermError(kind, name, list(term_lookup))
    return term


def _build_filter_condition(dimension: Column, filter_value: Any) -> Column:
    if isinstance(filter_value, Between):
        return dimension.between(lit(filter_value.low), lit(filter_value.high))
    if isinstance(filter_value, Collection) and not isinstance(filter_value, str):
        return dimension.isin(list(filter_value))
    return dimension == lit(filter_value)
