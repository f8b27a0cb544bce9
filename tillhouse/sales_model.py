"""Accepted values, semantic model and business vocabulary for the sales fact table."""

from tillhouse.operators.semantic import SemanticModel, Term
from tillhouse.operators.wording import Vocabulary

# Values that filters and metrics expect in each categorical column of the fact table.
ACCEPTED_VALUES = {
    "status": ("completed", "cancelled", "refunded", "pending"),
    "channel": ("web", "mobile_app", "marketplace", "in_store", "phone"),
    "payment_method": (
        "credit_card",
        "debit_card",
        "paypal",
        "buy_now_pay_later",
        "bank_transfer",
        "gift_card",
    ),
    "customer_tier": ("bronze", "silver", "gold", "platinum"),
    "currency": ("AUD",),
}


def _dimension(family: str, column: str, comment: str, *synonyms: str) -> Term:
    values_suffix = (
        f": {', '.join(ACCEPTED_VALUES[column])}" if column in ACCEPTED_VALUES else ""
    )
    return Term(column, column, comment + values_suffix, synonyms, family)


# Semantic model defining the names and synonyms used to query sales metrics.
SALES = SemanticModel(
    name="sales",
    comment="Transactions of every status, in AUD. Only completed ones earn revenue or margin.",
    key="transaction_id",
    facts=(
        Term(
            "net_amount_f",
            "net_amount",
            "What the customer paid once the discount was taken off",
        ),
        Term(
            "margin_amount_f",
            "margin_amount",
            "What is left of that after the cost of the goods",
        ),
        Term("quantity_f", "quantity", "How many units were bought"),
    ),
    dimensions=(
        _dimension(
            "time",
            "order_date",
            "The day of the sale, whichever day's file it came in",
            "date",
            "day",
        ),
        _dimension("time", "order_hour", "The hour of the sale, from 0 to 23", "hour"),
        _dimension("sale", "status", "How the transaction stands"),
        _dimension("sale", "channel", "Where the sale was made", "sales channel"),
        _dimension("sale", "payment_method", "How it was paid for"),
        _dimension(
            "customer",
            "customer_tier",
            "The buyer's loyalty level today",
            "loyalty tier",
            "membership tier",
        ),
        _dimension(
            "customer",
            "customer_state",
            "The Australian state that the buyer lives in today",
            "state",
        ),
        _dimension(
            "product",
            "category",
            "The range that the product belongs to today",
            "product category",
        ),
        _dimension("product", "brand", "Who makes the product"),
        _dimension(
            "product",
            "product_name",
            "What was sold; products that share a name count as one",
            "product",
        ),
        _dimension(
            "sale",
            "campaign_name",
            "The campaign behind the sale, if any",
            "campaign",
            "promotion",
        ),
    ),
    metrics=(
        Term(
            "net_revenue",
            "sum(if(is_completed, net_amount_f, NULL))",
            "What completed sales brought in",
            ("revenue", "sales", "turnover"),
        ),
        Term(
            "order_count",
            "count_if(is_completed)",
            "How many sales completed",
            ("orders", "number of orders"),
        ),
        Term(
            "total_margin",
            "sum(if(is_completed, margin_amount_f, NULL))",
            "What completed sales earned",
        ),
        Term(
            "transaction_count",
            "count(transaction_id)",
            "How many transactions have an id, completed or not",
        ),
    ),
)

# Maps phrases in natural-language questions to the model's terms and dimension values.
SALES_VOCABULARY = Vocabulary(
    terms={
        "net_revenue": ("takings", "total revenue", "total sales"),
        "total_margin": ("margin",),
        "transaction_count": ("transactions", "number of transactions"),
        "customer_tier": ("tier",),
    },
    groupings={
        "daily": "order_date",
        "day over day": "order_date",
        "hourly": "order_hour",
    },
    labels={
        **{
            name: ACCEPTED_VALUES[name]
            for name in ("status", "channel", "payment_method", "customer_tier")
        },
        "customer_state": ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT"),
    },
    label_nouns={
        "channel": ("channel",),
        "customer_tier": (
            "tier",
            "members",
            "customers",
            "tier members",
            "tier customers",
        ),
    },
    counts={
        "refunds": ("transaction_count", "status", "refunded"),
        "cancellations": ("transaction_count", "status", "cancelled"),
    },
    stand_ins={("order_count", "status", "completed"): "transaction_count"},
    follow_ups=("and", "now", "only", "what about", "how about"),
    fillers=(
        "compare, did, for, give me, how many, in, instead, or, paid by, place, please, same, show me, the, there, "
        "via, were, what was, what were, where"
    ).split(", "),
)
