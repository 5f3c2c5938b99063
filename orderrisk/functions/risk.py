"""The two fraud-risk models, as Spark column expressions.

Weighted model: ``raw = p + 0.25 h + 0.15 d`` over the payment risk score
``p``, the high-value flag ``h`` and the device-change flag ``d``, each null
counting as 0. The sum is taken in exact decimal so that band edges (0.85,
0.60, 0.35) are met exactly. A NaN or +infinite score is above every number:
it scores 1.0 and is CRITICAL. ``fraud_risk_score`` caps at 1.0 and is
otherwise ``raw`` rounded half-up to 4 places; the level bands the
unrounded, uncapped ``raw``.

Rule model: HIGH when ``p >= 0.75`` or ``d = 1`` or ``h = 1``; otherwise
MEDIUM when ``0.4 <= p <= 0.75``; otherwise LOW. A test on null is false and
NaN is above every number, so a NaN score is HIGH.

Everything here is a built-in expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chargeback reason codes that confirm fraud; the others are service disputes.
FRAUD_REASONS = ("fraud_card_not_present", "account_takeover", "stolen_card")

# Level names, highest first.
CRITICAL, HIGH, MEDIUM, LOW = "CRITICAL", "HIGH", "MEDIUM", "LOW"

# Exact decimal types: a score has 17 places, as many as a double near a band
# edge can need, so rounding never lifts it over the edge.
SCORE_DECIMAL = "decimal(34,17)"
FLAG_DECIMAL = "decimal(15,0)"


@dataclass(frozen=True)
class WeightedModel:
    high_value_weight: str = "0.25"
    device_change_weight: str = "0.15"
    critical_at: str = "0.85"
    high_at: str = "0.60"
    medium_at: str = "0.35"
    cap: str = "1.0"
    places: int = 4


@dataclass(frozen=True)
class RuleModel:
    high_score_at: float = 0.75
    medium_from: float = 0.4
    medium_to: float = 0.75


WEIGHTED = WeightedModel()
RULE = RuleModel()

SIGNAL_COLUMNS = ("payment_risk_score", "high_value_flag", "device_change_flag")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value: str) -> Column:
    return F.lit(Decimal(value))


def _names(*cols) -> bool:
    return all(isinstance(c, str) for c in cols)


# The same expressions as Spark SQL text, used when the inputs are plain
# column names: one expression string is one call into the JVM, where the
# Column API needs one per node (a large share of planning time).

def _x_above(p: str) -> str:
    return f"(isnan({p}) OR {p} >= 1.0E16)"


def _x_below(p: str) -> str:
    return f"({p} <= -1.0E16)"


def _x_raw(p: str, h: str, d: str, m: "WeightedModel") -> str:
    return (f"(coalesce(try_cast({p} AS {SCORE_DECIMAL}), 0BD)"
            f" + CAST(coalesce({h}, 0) AS {FLAG_DECIMAL}) * {m.high_value_weight}BD"
            f" + CAST(coalesce({d}, 0) AS {FLAG_DECIMAL}) * {m.device_change_weight}BD)")


def _x_raw_double(p: str, h: str, d: str, m: "WeightedModel") -> str:
    return (f"({p} + coalesce({h}, 0) * {float(m.high_value_weight)}D"
            f" + coalesce({d}, 0) * {float(m.device_change_weight)}D)")


# Scores at or beyond this magnitude do not fit the exact decimal type.
SCORE_LIMIT = 1e16


def score_above_all(p: str | Column = "payment_risk_score") -> Column:
    """True when the score is NaN or too large for the exact decimal (e.g. +inf)."""
    p = _col(p)
    return F.isnan(p) | (p >= F.lit(SCORE_LIMIT))


def score_below_all(p: str | Column = "payment_risk_score") -> Column:
    """True when the score is -inf or too negative for the exact decimal."""
    return _col(p) <= F.lit(-SCORE_LIMIT)


def weighted_raw(p: str | Column = "payment_risk_score", h: str | Column = "high_value_flag",
                 d: str | Column = "device_change_flag", model: WeightedModel = WEIGHTED) -> Column:
    """The exact decimal weighted sum; null when ``p`` is not a finite decimal."""
    if _names(p, h, d):
        return F.expr(_x_raw(p, h, d, model))
    p, h, d = _col(p), _col(h), _col(d)
    p_dec = F.coalesce(p.try_cast(SCORE_DECIMAL), _dec("0"))
    return (p_dec
            + F.coalesce(h, F.lit(0)).cast(FLAG_DECIMAL) * _dec(model.high_value_weight)
            + F.coalesce(d, F.lit(0)).cast(FLAG_DECIMAL) * _dec(model.device_change_weight))


def _raw_double(p: Column, h: Column, d: Column, model: WeightedModel) -> Column:
    return (p + F.coalesce(h, F.lit(0)) * float(model.high_value_weight)
            + F.coalesce(d, F.lit(0)) * float(model.device_change_weight))


def fraud_risk_score(p: str | Column = "payment_risk_score", h: str | Column = "high_value_flag",
                     d: str | Column = "device_change_flag", model: WeightedModel = WEIGHTED) -> Column:
    """1.0 when raw exceeds the cap (NaN included), else raw rounded half-up."""
    if _names(p, h, d):
        raw = _x_raw(p, h, d, model)
        return F.expr(
            f"CASE WHEN {_x_above(p)} THEN {float(model.cap)}D"
            f" WHEN {_x_below(p)} THEN {_x_raw_double(p, h, d, model)}"
            f" WHEN {raw} > {model.cap}BD THEN {float(model.cap)}D"
            f" ELSE CAST(round({raw}, {model.places}) AS DOUBLE) END")
    p, h, d = _col(p), _col(h), _col(d)
    raw = weighted_raw(p, h, d, model)
    return (F.when(score_above_all(p), F.lit(float(model.cap)))
            .when(score_below_all(p), _raw_double(p, h, d, model))
            .when(raw > _dec(model.cap), F.lit(float(model.cap)))
            .otherwise(F.round(raw, model.places).cast("double")))


def weighted_level(p: str | Column = "payment_risk_score", h: str | Column = "high_value_flag",
                   d: str | Column = "device_change_flag", model: WeightedModel = WEIGHTED) -> Column:
    """CRITICAL / HIGH / MEDIUM / LOW from the unrounded, uncapped raw sum."""
    if _names(p, h, d):
        raw = _x_raw(p, h, d, model)
        return F.expr(
            f"CASE WHEN {_x_above(p)} THEN '{CRITICAL}' WHEN {_x_below(p)} THEN '{LOW}'"
            f" WHEN {raw} >= {model.critical_at}BD THEN '{CRITICAL}'"
            f" WHEN {raw} >= {model.high_at}BD THEN '{HIGH}'"
            f" WHEN {raw} >= {model.medium_at}BD THEN '{MEDIUM}' ELSE '{LOW}' END")
    p, h, d = _col(p), _col(h), _col(d)
    raw = weighted_raw(p, h, d, model)
    return (F.when(score_above_all(p), F.lit(CRITICAL))
            .when(score_below_all(p), F.lit(LOW))
            .when(raw >= _dec(model.critical_at), F.lit(CRITICAL))
            .when(raw >= _dec(model.high_at), F.lit(HIGH))
            .when(raw >= _dec(model.medium_at), F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))


def weighted_at_least(threshold: str, p: str | Column = "payment_risk_score",
                      h: str | Column = "high_value_flag", d: str | Column = "device_change_flag",
                      model: WeightedModel = WEIGHTED) -> Column:
    """True when raw >= threshold (exact), NaN counting above every number."""
    if _names(p, h, d):
        return F.expr(f"CASE WHEN {_x_above(p)} THEN true WHEN {_x_below(p)} THEN false"
                      f" ELSE {_x_raw(p, h, d, model)} >= {threshold}BD END")
    p, h, d = _col(p), _col(h), _col(d)
    raw = weighted_raw(p, h, d, model)
    return (F.when(score_above_all(p), F.lit(True))
            .when(score_below_all(p), F.lit(False))
            .otherwise(raw >= _dec(threshold)))


def rule_high(p: str | Column = "payment_risk_score", h: str | Column = "high_value_flag",
              d: str | Column = "device_change_flag", model: RuleModel = RULE) -> Column:
    """The rule model's HIGH test as a plain OR of comparisons (null when
    every test is null, which a filter treats as false). Over a scan, this
    shape is pushed down to the Parquet reader."""
    if _names(p, h, d):
        return F.expr(f"({p} >= {model.high_score_at}D OR {d} = 1 OR {h} = 1)")
    p, h, d = _col(p), _col(h), _col(d)
    return (p >= F.lit(model.high_score_at)) | (d == 1) | (h == 1)


def rule_high_flag(p: str | Column = "payment_risk_score", h: str | Column = "high_value_flag",
                   d: str | Column = "device_change_flag", model: RuleModel = RULE) -> Column:
    """``rule_high`` as a non-null boolean column (a test on null is false)."""
    return F.coalesce(rule_high(p, h, d, model), F.lit(False))


def rule_level(p: str | Column = "payment_risk_score", h: str | Column = "high_value_flag",
               d: str | Column = "device_change_flag", model: RuleModel = RULE) -> Column:
    """HIGH / MEDIUM / LOW under the rule model; the first matching test wins."""
    if _names(p, h, d):
        return F.expr(
            f"CASE WHEN ({p} >= {model.high_score_at}D OR {d} = 1 OR {h} = 1) THEN '{HIGH}'"
            f" WHEN {p} >= {model.medium_from}D AND {p} <= {model.medium_to}D THEN '{MEDIUM}'"
            f" ELSE '{LOW}' END")
    p = _col(p)
    return (F.when(rule_high(p, h, d, model), F.lit(HIGH))
            .when((p >= F.lit(model.medium_from)) & (p <= F.lit(model.medium_to)), F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))


def severity_rank(level: str | Column = "fraud_risk_level") -> Column:
    """Sort rank of a rule level: HIGH 3, MEDIUM 2, anything else 1."""
    level = _col(level)
    return (F.when(level == HIGH, F.lit(3)).when(level == MEDIUM, F.lit(2))
            .otherwise(F.lit(1)).cast("int"))


def is_fraud_reason(reason: str | Column = "reason_code") -> Column:
    """True when a chargeback's reason code confirms fraud (exact match)."""
    return F.coalesce(_col(reason).isin(*FRAUD_REASONS), F.lit(False))


def high_value_flag(total: str | Column = "order_total", threshold: float = 500.0) -> Column:
    """1 when the order total is strictly above the threshold, else 0; null stays null."""
    total = _col(total)
    return F.when(total.isNull(), F.lit(None).cast("long")).when(
        total > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("long")


# ---------------------------------------------------------------------------
# The same models as DuckDB SQL text, used by the reference SQL of each
# report (tests run it over the same Parquet tables). ``{p}``, ``{h}`` and
# ``{d}`` name the signal columns of the row being scored.

def sql_raw(p: str = "payment_risk_score", h: str = "high_value_flag",
            d: str = "device_change_flag") -> str:
    return (f"(coalesce(try_cast({p} AS DECIMAL(28,12)), 0) + 0.25 * coalesce({h}, 0)"
            f" + 0.15 * coalesce({d}, 0))")


def sql_above_all(p: str = "payment_risk_score") -> str:
    return f"(isnan({p}) OR {p} >= 1e16)"


def sql_below_all(p: str = "payment_risk_score") -> str:
    return f"({p} <= -1e16)"


def sql_score(p: str = "payment_risk_score", h: str = "high_value_flag",
              d: str = "device_change_flag") -> str:
    raw = sql_raw(p, h, d)
    return (f"(CASE WHEN {sql_above_all(p)} THEN 1.0::DOUBLE"
            f" WHEN {sql_below_all(p)} THEN {p} + 0.25 * coalesce({h}, 0) + 0.15 * coalesce({d}, 0)"
            f" WHEN {raw} > 1.0 THEN 1.0::DOUBLE ELSE round({raw}, 4)::DOUBLE END)")


def sql_weighted_level(p: str = "payment_risk_score", h: str = "high_value_flag",
                       d: str = "device_change_flag") -> str:
    raw = sql_raw(p, h, d)
    return (f"(CASE WHEN {sql_above_all(p)} THEN 'CRITICAL'"
            f" WHEN {sql_below_all(p)} THEN 'LOW'"
            f" WHEN {raw} >= 0.85 THEN 'CRITICAL' WHEN {raw} >= 0.60 THEN 'HIGH'"
            f" WHEN {raw} >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END)")


def sql_rule_high(p: str = "payment_risk_score", h: str = "high_value_flag",
                  d: str = "device_change_flag") -> str:
    return f"coalesce({p} >= 0.75 OR {d} = 1 OR {h} = 1, false)"


def sql_rule_level(p: str = "payment_risk_score", h: str = "high_value_flag",
                   d: str = "device_change_flag") -> str:
    return (f"(CASE WHEN {sql_rule_high(p, h, d)} THEN 'HIGH'"
            f" WHEN {p} BETWEEN 0.4 AND 0.75 THEN 'MEDIUM' ELSE 'LOW' END)")


SQL_FRAUD_REASONS = "('fraud_card_not_present', 'account_takeover', 'stolen_card')"
