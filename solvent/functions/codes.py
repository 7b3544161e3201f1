"""Code lists and labels of the solvency reporting rules.

These values are the business rules themselves; they must stay exactly as written
(Korean labels are data values, compared as exact strings).
"""

from __future__ import annotations

# Marker of a code no rule could assign (an error), and of "not applicable" for the
# proportional flag of direct business (a valid result).
UNMAPPED = "#"

# Grade label of a reinsurer without a known grade.
UNRATED = "무등급"
# Grade whose default curve the unrated label borrows.
UNRATED_PROXY_GRADE = "B"

# Line kinds of claim development and treaty positions: general lines and motor.
GENERAL = "일반"
MOTOR = "자동차"
ALL_KINDS = "전체"

# Business type from the business data code: 01 direct, 02 assumed (02 and 03 in).
DIRECT = "01"
ASSUMED = "02"
BUSINESS_TYPE_BY_DATA_CODE = {"01": "01", "02": "02", "03": "02"}

# Domestic/foreign flag: 01 domestic, 02 foreign. Only the one-character source
# value '2' is foreign. Product 10690 written as assumed business is forced to
# '02' first, which the '2' test then reads as domestic.
DOMESTIC_CODE = "01"
FOREIGN_CODE = "02"
FOREIGN_SOURCE_VALUE = "2"
FORCED_SOURCE_PRODUCT = "10690"

# Reinsurance kinds that are non-proportional ('N'); every other kind, unknown and
# missing included, is proportional ('P').
NON_PROPORTIONAL_KINDS = ("TN", "FN")
PROPORTIONAL = "P"
NON_PROPORTIONAL = "N"

# Country categories fixed by the rules, and the product always reported as US/Canada.
DOMESTIC_CATEGORY = "국내"
US_CANADA_CATEGORY = "미국·캐나다"
US_CANADA_PRODUCT = "10900"

# Treaty group from words in the treaty name, first match wins.
TREATY_GROUP_RULES = [
    (("재물보험", "패키지"), "재물보험특약"),
    (("배상책임보험",), "배상책임보험특약"),
    (("근재보험",), "근재보험특약"),
    (("해외PST",), "해외PST"),
    (("기술보험",), "기술보험특약"),
]
# Treaty group label of every motor proportional treaty.
MOTOR_TREATY_GROUP = "자동차보험비례특약"

# Reporting product group: product overrides, first match wins, then master groups
# 30 and 34 report as 29, then the master group itself.
PRODUCT_GROUP_OVERRIDES = [
    (("10011", "10013", "10016", "10017", "10580", "10900", "10901"), "27"),
    (("10902", "10903"), "29"),
    (("13804",), "26"),
    (("10420",), "25"),
]
MASTER_GROUPS_REPORTED_AS = (("30", "34"), "29")

# General line of business: product overrides, first match wins (10902 and 10903
# depend on the domestic flag), then by master product group.
LINE_PRODUCT_OVERRIDES_FIRST = [
    (("10011", "10012", "10013", "10016", "10017", "10580", "10900", "10901"), "A003"),
]
LINE_DOMESTIC_SPLIT = (("10902", "10903"), "A009", "A010")  # domestic line, other line
LINE_PRODUCT_OVERRIDES_AFTER = [
    (("10607",), "A008"),
    (("13804",), "A006"),
    (("10420",), "A005"),
]
LINE_BY_MASTER_GROUP = {
    "23": "A001", "24": "A002", "27": "A003", "31": "A004", "25": "A005",
    "26": "A006", "28": "A007", "29": "A010", "30": "A010", "34": "A011",
}

# Motor line when the (product group, basic coverage) pair has no single line.
MOTOR_DEFAULT_LINE = "B007"

# Development horizon: years of development per segment. Motor lines and general
# groups 25 and 26 use 7 years, every other general group 5.
LONG_HORIZON = 7
SHORT_HORIZON = 5
LONG_HORIZON_GROUPS = ("25", "26")

# Payment pattern bases: claims (reserve) and premium.
CLAIMS_BASIS = "RSV"
PREMIUM_BASIS = "PRM"
# Claims are paid mid-year; premium-basis payments are shifted earlier, and the
# share of the next year's claims pulled into a premium year.
CLAIMS_TIME_OFFSET = 0.5
PREMIUM_TIME_OFFSET = 0.2929
PREMIUM_NEXT_YEAR_SHARE = 0.2071

# Loss given a reinsurer's default.
LOSS_GIVEN_DEFAULT = 0.5
# Business type label of ceded business in the default adjustment tables.
CEDED = "03"
# General product groups that carry a default adjustment.
DEFAULT_ADJUSTMENT_GROUPS = ("23", "24", "25", "26", "27", "28", "29", "31")

# Size of the fixed loss-ratio quantile grid of the retained-risk measure.
SCENARIO_COUNT = 1000
