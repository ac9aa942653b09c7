"""Retail rules as column expressions: product classification, seasons and factors.

The rule tables are small and fixed, so each lookup is a CASE expression that
stays inside whole-stage codegen instead of a join. The values are
the wholesale business's own rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product type keyword groups, checked in this order against the lower-cased description.
PRODUCT_TYPE_KEYWORDS = {
    "beverages": ("bebida", "gaseosa", "jugo", "cerveza"),
    "snacks": ("snack", "galleta", "chocolate", "dulce"),
    "cleaning": ("limpieza", "detergente", "jabón"),
}
DEFAULT_PRODUCT_TYPE = "default"

# Product tier keyword groups, checked in this order; anything else is STANDARD.
TIER_KEYWORDS = {
    "PREMIUM": ("premium", "exclusive", "top", "elite"),
    "BASIC": ("basic", "simple", "standard"),
}
DEFAULT_TIER = "STANDARD"

# Per tier: price range, stock range, daily sales range, seasonality and turnover.
TIERS = {
    "PREMIUM": {"price": (800.0, 2000.0), "stock": (100.0, 300.0), "sales": (5.0, 30.0),
                "seasonality": 1.2, "turnover": 0.8},
    "STANDARD": {"price": (300.0, 799.0), "stock": (50.0, 200.0), "sales": (10.0, 50.0),
                 "seasonality": 1.0, "turnover": 1.0},
    "BASIC": {"price": (100.0, 299.0), "stock": (30.0, 150.0), "sales": (15.0, 70.0),
              "seasonality": 0.8, "turnover": 1.2},
}

# Southern-hemisphere seasons by month.
SEASON_MONTHS = {
    "SUMMER": (12, 1, 2),
    "AUTUMN": (3, 4, 5),
    "WINTER": (6, 7, 8),
    "SPRING": (9, 10, 11),
}

# Demand factor per season and product type.
SEASONAL_FACTORS = {
    "SUMMER": {"beverages": 1.5, "snacks": 1.3, "cleaning": 1.2, "default": 1.1},
    "AUTUMN": {"beverages": 0.9, "snacks": 0.9, "cleaning": 1.2, "default": 0.95},
    "WINTER": {"beverages": 0.7, "snacks": 0.8, "cleaning": 1.3, "default": 0.9},
    "SPRING": {"beverages": 1.1, "snacks": 1.2, "cleaning": 1.1, "default": 1.0},
}

# Per business type: stock and sales multipliers, base overdue-debt probability,
# seasonality and turnover. Any other type, NULL included, takes OTHER_BUSINESS.
BUSINESS_TYPES = {
    "Supermercado": {"stock_mult": 2.0, "sales_mult": 2.5, "debt": "0.1",
                     "seasonality": 1.1, "turnover": 1.2},
    "Mayorista": {"stock_mult": 3.0, "sales_mult": 3.0, "debt": "0.15",
                  "seasonality": 0.9, "turnover": 1.1},
    "Distribuidora": {"stock_mult": 1.5, "sales_mult": 1.8, "debt": "0.2",
                      "seasonality": 1.0, "turnover": 1.0},
    "Comercial": {"stock_mult": 1.0, "sales_mult": 1.0, "debt": "0.25",
                  "seasonality": 1.1, "turnover": 0.9},
    "Almacén": {"stock_mult": 0.8, "sales_mult": 0.8, "debt": "0.3",
                "seasonality": 1.2, "turnover": 0.8},
}
OTHER_BUSINESS = {"stock_mult": 1.0, "sales_mult": 1.0, "debt": "0.2",
                  "seasonality": 1.0, "turnover": 1.0}

# Stock and sales ranges for units other than UNI, before the business multiplier.
NON_UNIT_STOCK = (10.0, 50.0)
NON_UNIT_SALES = (0.0, 30.0)

# Volume discount bands: (units strictly above, lowest discount, highest discount).
VOLUME_DISCOUNTS = ((50, "0.05", "0.15"), (20, "0.02", "0.08"))

# Overdue debt: the probability is capped, and the debt is uniform on this range.
DEBT_PROBABILITY_CAP = "0.7"
DEBT_RANGE = (1000, 10000)


def _first_keyword_group(text: Column, groups: dict, default: str) -> Column:
    lowered = F.lower(text)
    expr = None
    for label, words in groups.items():
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else (cond | c)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def product_type(description: Column) -> Column:
    """beverages, snacks, cleaning or default; accents matter, NULL is default."""
    return _first_keyword_group(description, PRODUCT_TYPE_KEYWORDS, DEFAULT_PRODUCT_TYPE)


def product_tier(description: Column) -> Column:
    """PREMIUM, BASIC or STANDARD by substring; so 'laptop' is PREMIUM."""
    return _first_keyword_group(description, TIER_KEYWORDS, DEFAULT_TIER)


def lookup(key: Column, mapping: dict, default=None) -> Column:
    """Exact-match CASE over a small literal mapping."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def tier_attribute(tier: Column, attribute: str, index: int | None = None) -> Column:
    mapping = {
        t: (vals[attribute][index] if index is not None else vals[attribute])
        for t, vals in TIERS.items()
    }
    return lookup(tier, mapping)


def business_attribute(business: Column, attribute: str) -> Column:
    mapping = {b: vals[attribute] for b, vals in BUSINESS_TYPES.items()}
    return lookup(business, mapping, OTHER_BUSINESS[attribute])


def season(d: Column) -> Column:
    m = F.month(d)
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def seasonal_factor(season_col: Column, type_col: Column) -> Column:
    """Demand factor of a season and product type; pass both as plain columns."""
    expr = None
    for s, factors in SEASONAL_FACTORS.items():
        inner = lookup(type_col, factors)
        expr = F.when(season_col == F.lit(s), inner) if expr is None else expr.when(
            season_col == F.lit(s), inner)
    return expr
