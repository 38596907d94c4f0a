"""Detection rules and the flagged-transactions view.

A rule is a value: its id, display name, output flag column, whether a hit
counts towards a card's risk score, and a builder that turns the row's
columns (transaction, baseline and hourly count) into a 0/1 flag.
Detection, scoring and every report iterate over the same rule list, so
changing a threshold changes all of them consistently.

All comparisons are strict, a NULL comparison yields 0, and text is
compared exactly (case and surrounding spaces matter).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import flag
from cardwatch.operators.baseline import customer_baseline
from cardwatch.operators.card_hours import HOUR_KEY, HOUR_ROWS, attach_card_facts

# Online categories the category rule treats as risky.
RISKY_CATEGORIES = ("shopping_net", "grocery_net", "misc_net")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    name: str
    flag_column: str
    counts_to_score: bool
    threshold: float | None = None
    categories: tuple[str, ...] = field(default_factory=tuple)

    def predicate(self) -> Column:
        return _PREDICATES[self.rule_id](self)

    def flag(self) -> Column:
        return flag(self.predicate()).alias(self.flag_column)

    def with_threshold(self, threshold: float) -> "Rule":
        return replace(self, threshold=threshold)


def _amount_spike(rule: Rule) -> Column:
    deviation = F.col("amt").cast("double") - F.col("avg_transaction_amount")
    z = F.try_divide(deviation, F.col("stdev_transaction_amount"))
    return z > F.lit(rule.threshold)


def _max_amount(rule: Rule) -> Column:
    return F.col("amt") > F.col("max_transaction_amount")


def _category(rule: Rule) -> Column:
    cats = F.col("category")
    return ((cats != F.col("most_frequent_category"))
            & cats.isin(*rule.categories)
            & (F.col("amt") > F.lit(rule.threshold)))


def _state(rule: Rule) -> Column:
    return F.col("state") != F.col("most_frequent_state")


def _velocity(rule: Rule) -> Column:
    return F.col(HOUR_ROWS) > F.lit(rule.threshold)


_PREDICATES: dict[int, Callable[[Rule], Column]] = {
    1: _amount_spike,
    2: _max_amount,
    3: _category,
    4: _state,
    5: _velocity,
}

AMOUNT_SPIKE = Rule(1, "Amount Spike", "amount_spike_flag", True, 3.0)
MAX_AMOUNT = Rule(2, "Max Amount", "max_amount_flag", False)
CATEGORY = Rule(3, "Category", "category_flag", True, 50.0, RISKY_CATEGORIES)
GEOGRAPHIC = Rule(4, "Geographic anomaly", "state_flag", False)
VELOCITY = Rule(5, "Velocity", "velocity_flag", True, 3.0)

DEFAULT_RULES: tuple[Rule, ...] = (AMOUNT_SPIKE, MAX_AMOUNT, CATEGORY, GEOGRAPHIC, VELOCITY)
FLAG_COLUMNS = [r.flag_column for r in DEFAULT_RULES]

FLAGGED_TXN_COLUMNS = ["trans_num", "cc_num", "trans_date_trans_time", "amt", "category",
                       "state", "merchant", "is_fraud"]
FLAGGED_BASELINE_COLUMNS = ["avg_transaction_amount", "stdev_transaction_amount",
                            "max_transaction_amount", "most_frequent_category",
                            "most_frequent_state"]
FLAGGED_COLUMNS = FLAGGED_TXN_COLUMNS + FLAGGED_BASELINE_COLUMNS + FLAG_COLUMNS


def flag_transactions(
    tx: DataFrame,
    baseline: DataFrame | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keep_unbaselined: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every transaction of a card with a baseline, with the five rule flags.

    ``baseline`` defaults to :func:`customer_baseline` over ``tx`` itself, so
    each row is judged against a history that includes it (which is why the
    max-amount rule cannot fire then).  With ``keep_unbaselined`` rows of
    cards missing from ``baseline`` are kept with NULL baseline columns.
    Rows without a card number are dropped; repeated rows are kept.  Columns
    of ``tx`` named in ``carry`` are added at the end.
    """
    base = baseline if baseline is not None else customer_baseline(tx)
    facts = base.select("cc_num", *FLAGGED_BASELINE_COLUMNS)
    joined = attach_card_facts(tx, facts, how="left" if keep_unbaselined else "inner")
    return joined.select(*FLAGGED_TXN_COLUMNS, *FLAGGED_BASELINE_COLUMNS,
                         *[r.flag() for r in rules], *carry)


def single_rule_flag(tx: DataFrame, rule: Rule, baseline: DataFrame | None = None) -> DataFrame:
    """``trans_num``, ``cc_num`` and one rule's flag for every row with a card.

    Only the baseline columns that rule reads are computed, so Catalyst
    prunes the rest of the baseline aggregate.
    """
    needs = {
        1: ["avg_transaction_amount", "stdev_transaction_amount"],
        2: ["max_transaction_amount"],
        3: ["most_frequent_category"],
        4: ["most_frequent_state"],
        5: [],
    }[rule.rule_id]
    facts = None
    if needs:
        base = baseline if baseline is not None else customer_baseline(tx)
        facts = base.select("cc_num", *needs)
    joined = attach_card_facts(tx, facts)
    return joined.select("trans_num", "cc_num", rule.flag())


def amount_spike_flag(tx: DataFrame, z: float = 3.0) -> DataFrame:
    """Rows whose amount lies more than ``z`` sample deviations above the card's mean."""
    return single_rule_flag(tx, AMOUNT_SPIKE.with_threshold(z))


def max_amount_flag(tx: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Rows above the card's personal ceiling, its largest amount in ``baseline``."""
    return single_rule_flag(tx, MAX_AMOUNT, baseline)


def category_flag(tx: DataFrame, risky: Sequence[str] = RISKY_CATEGORIES,
                  min_amount: float = 50.0) -> DataFrame:
    """Risky online purchases over ``min_amount`` outside the card's usual category."""
    return single_rule_flag(tx, replace(CATEGORY, categories=tuple(risky), threshold=min_amount))


def state_flag(tx: DataFrame) -> DataFrame:
    """Rows outside the state where the card transacts most."""
    return single_rule_flag(tx, GEOGRAPHIC)


def velocity_flag(tx: DataFrame, max_per_hour: int = 3) -> DataFrame:
    """Every row of a card in a UTC clock hour with more than ``max_per_hour`` of its rows."""
    return single_rule_flag(tx, VELOCITY.with_threshold(float(max_per_hour)))


def rules_from_settings(settings_rows: Sequence) -> list[Rule]:
    """Rules parameterised by rows of the ``rule_setting`` table."""
    rules = []
    for row in settings_rows:
        default = next(r for r in DEFAULT_RULES if r.rule_id == row["rule_id"])
        rules.append(replace(
            default,
            name=row["rule_name"],
            flag_column=row["flag_column"],
            counts_to_score=bool(row["counts_to_score"]),
            threshold=row["threshold"],
            categories=tuple(row["categories"] or ()),
        ))
    return rules


def configured_rule_flags(tx: DataFrame, settings: DataFrame,
                          baseline: DataFrame | None = None) -> DataFrame:
    """One row per transaction (with a card) and enabled rule, parameters read from ``settings``.

    The settings table is joined to the rows, not collected, so thresholds
    and category lists stay data: each row is expanded once per known rule
    id and equi-joined on ``rule_id`` with the enabled settings (a fixed-size
    table of at most one row per rule, hence broadcast), and each rule's
    predicate reads its parameters from the joined columns.
    """
    base = baseline if baseline is not None else customer_baseline(tx)
    facts = base.select("cc_num", *FLAGGED_BASELINE_COLUMNS)
    rows = attach_card_facts(tx, facts)
    enabled = settings.where(F.col("enabled")).select(
        "rule_id", "rule_name", F.col("threshold").alias("_threshold"),
        F.col("categories").alias("_categories"))
    rule_ids = F.array(*[F.lit(r.rule_id) for r in DEFAULT_RULES])
    per_rule = rows.withColumn("rule_id", F.explode(rule_ids)).join(
        F.broadcast(enabled), "rule_id", "inner")
    amt = F.col("amt")
    rid = F.col("rule_id")
    deviation = amt.cast("double") - F.col("avg_transaction_amount")
    z = F.try_divide(deviation, F.col("stdev_transaction_amount"))
    predicate = (
        F.when(rid == 1, z > F.col("_threshold"))
         .when(rid == 2, amt > F.col("max_transaction_amount"))
         .when(rid == 3, (F.col("category") != F.col("most_frequent_category"))
                         & F.array_contains(F.col("_categories"), F.col("category"))
                         & (amt > F.col("_threshold")))
         .when(rid == 4, F.col("state") != F.col("most_frequent_state"))
         .when(rid == 5, F.col(HOUR_ROWS) > F.col("_threshold"))
    )
    return per_rule.select("trans_num", "cc_num", rid.cast("int").alias("rule_id"),
                           "rule_name", flag(predicate).alias("hit"))




def flag_against_prior_baseline(tx: DataFrame, cutoff: str,
                                rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows at or after ``cutoff`` flagged against each card's baseline from earlier rows only.

    Because the baseline excludes the rows being judged, the personal-ceiling
    rule can fire.  Cards without earlier history keep their rows with NULL
    baseline columns; velocity counts rows at or after the cutoff.  Rows
    without a time are excluded.
    """
    cut = F.lit(cutoff).cast("timestamp")
    ts = F.col("trans_date_trans_time")
    history = tx.where(ts < cut)
    later = tx.where(ts >= cut)
    return flag_transactions(later, customer_baseline(history), rules, keep_unbaselined=True)


__all__ = [
    "Rule", "DEFAULT_RULES", "FLAG_COLUMNS", "FLAGGED_COLUMNS", "RISKY_CATEGORIES",
    "AMOUNT_SPIKE", "MAX_AMOUNT", "CATEGORY", "GEOGRAPHIC", "VELOCITY", "HOUR_KEY",
    "flag_transactions", "single_rule_flag", "amount_spike_flag", "max_amount_flag",
    "category_flag", "state_flag", "velocity_flag", "rules_from_settings",
    "configured_rule_flags", "flag_against_prior_baseline",
]
