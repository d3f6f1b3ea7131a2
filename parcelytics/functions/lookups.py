"""Domain constants: labels the feed uses, quality codes, band edges and city rules.

Values here must match the published feed and the established dashboard definitions exactly,
so they are written out as data rather than derived.
"""

from __future__ import annotations

# Main property-type labels of the feed.
CONDO = "Pre-owned Condominiums, etc."
LAND = "Residential Land(Land Only)"
LAND_BUILDING = "Residential Land(Land and Building)"
HOUSE = "Pre-owned House"
MAIN_TYPES = (CONDO, LAND, LAND_BUILDING, HOUSE)

# Feed type label -> property type id (the ten stored types plus three older spellings).
PROPERTY_TYPE_IDS = {
    "Pre-owned Condominiums, etc.": 1,
    "Pre-owned Condominiums": 1,
    "Residential Land(Land Only)": 2,
    "Residential Land": 2,
    "Residential Land(Land and Building)": 3,
    "Residential Land and Building": 3,
    "Agricultural Land": 4,
    "Forest Land": 5,
    "Pre-owned House": 6,
    "Office": 7,
    "Shop": 8,
    "Warehouse": 9,
    "Factory": 10,
}

# Valid price per m² lies strictly between 0 and this cap (yen).
PRICE_CAP = 50_000_000

# Quality rule codes, in the order a cleanup run applies them.
SENTINEL_9999 = "sentinel_area_9999"
SENTINEL_8888 = "sentinel_area_8888"
PRICE_EXTREME_LOW = "sentinel_price_extreme_low"
MISSING_MUNICIPALITY = "missing_municipality_code"
MISSING_BOTH = "missing_both_location"
RULE_ORDER = (SENTINEL_9999, SENTINEL_8888, PRICE_EXTREME_LOW, MISSING_MUNICIPALITY, MISSING_BOTH)
CRITICAL_CODES = (SENTINEL_9999, SENTINEL_8888, PRICE_EXTREME_LOW, MISSING_BOTH)
HARMLESS_CODES = (MISSING_MUNICIPALITY,)

RULE_DESCRIPTIONS = {
    SENTINEL_9999: "Area recorded as 9999 m², a placeholder value",
    SENTINEL_8888: "Area recorded as 8888 m², a placeholder value",
    PRICE_EXTREME_LOW: "Trade price below 1,000 yen",
    MISSING_MUNICIPALITY: "No municipality code, district name present",
    MISSING_BOTH: "Neither municipality code nor district name",
}

QUALITY_MODES = ("exclude_critical", "all", "only_suspicious")

# Stored derived bands (edge value belongs to the upper band).
PRICE_CATEGORY_CUTS = (10e6, 20e6, 30e6, 50e6, 80e6, 100e6, 200e6)
PRICE_CATEGORY_LABELS = ("<10M", "10-20M", "20-30M", "30-50M", "50-80M", "80-100M", "100-200M", "200M+")
SIZE_CATEGORY_CUTS = (30, 50, 70, 100, 150)
SIZE_CATEGORY_LABELS = ("<30m2", "30-50m2", "50-70m2", "70-100m2", "100-150m2", "150m2+")
AGE_CATEGORY_CUTS = (5, 10, 20, 30)
AGE_CATEGORY_LABELS = ("<5yr", "5-10yr", "10-20yr", "20-30yr", "30yr+")

# Age x size matrix bands (edge value belongs to the upper band; NULL area is XL).
MATRIX_SIZE_CUTS = (40, 70, 100)
MATRIX_SIZE_LABELS = ("Small (<40m²)", "Medium (40-70m²)", "Large (70-100m²)", "XL (100m²+)")

# Cohort bands (edge value belongs to the lower band; above the last edge: no cohort).
COHORT_AGE_TARGETS = (10, 20, 30)
COHORT_SIZE_CUTS = (30, 50, 70, 100, 9999)
COHORT_SIZE_LABELS = ("Compact (≤30m²)", "Small (>30-50m²)", "Medium (>50-70m²)", "Large (>70-100m²)", "XL (>100m²)")
COHORT_PRICE_CUTS = (30, 50, 80, 120, 200, 9999)
COHORT_PRICE_LABELS = (
    "Entry (≤30M¥)", "Affordable (>30-50M¥)", "Mid-range (>50-80M¥)", "Upper (>80-120M¥)",
    "Premium (>120-200M¥)", "Luxury (>200M¥)",
)

# Insight bands.
ROAD_WIDTH_CUTS = (3, 5, 8, 15)
ROAD_WIDTH_LABELS = ("1. <3m", "2. 3-5m", "3. 5-8m", "4. 8-15m", "5. 15m+")
FAR_CUTS = (80, 200, 400)
FAR_LABELS = ("1. ≤80% FAR", "2. 100-200%", "3. 200-400%", "4. >400% FAR")
PRICE_BRACKET_CUTS = (10_000_000, 50_000_000, 100_000_000)
PRICE_BRACKET_LABELS = ("<¥10M", "¥10–50M", "¥50–100M", "¥100M+")

# Deal types read from remarks: first keyword hit wins, case ignored.
DEAL_TYPE_RULES = (
    (("auction", "arbiter"), "Auction/Court"),
    (("related",), "Related Party"),
    (("adjacent",), "Adjacent Land"),
)
DEAL_TYPE_DEFAULT = "Arms-length"

# Major cities by municipality code range (inclusive, compared as text).
CITY_CODE_RANGES = (
    ("Tokyo", "13101", "13123"),
    ("Osaka", "27102", "27128"),
    ("Nagoya", "23101", "23116"),
    ("Fukuoka", "40101", "40109"),
    ("Kyoto", "26101", "26111"),
)
# Sapporo sales often lack a code: prefecture 01 plus district-name patterns (case ignored),
# except names starting with the excluded prefix and the exact excluded names.
SAPPORO_PREFECTURE = "01"
SAPPORO_PATTERNS = ("%Kita%jo%", "%Minami%jo%", "%Odori%", "%Sapporo%", "%Chuo%")
SAPPORO_EXCLUDED_PREFIX = "Kitago%"
SAPPORO_EXCLUDED_NAMES = (
    "Chuo1jo", "Chuo2jo", "Omagarichuo", "Kyoeiodori", "Minamiodori", "Shimbashiodori", "Kitaodori",
)

CAPITAL_PREFECTURE = "13"
CAPITAL_SEGMENT = "Tokyo"
REST_SEGMENT = "National (ex-Tokyo)"

# 1 tsubo in square metres.
TSUBO_M2 = 3.30579

# Currencies the rate refresh fills.
FX_CURRENCIES = ("USD", "EUR", "GBP")

# Valuation verdict thresholds on the asking-price gap in percent.
VERDICT_CUTS = (-15, -5, 5, 15)
VERDICT_LABELS = ("underpriced", "good value", "fair", "above market", "overpriced")
