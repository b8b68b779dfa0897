"""Shop code constants and the lookup tables that map them to CRM labels."""

INSERT = "INSERT"
UPDATE = "UPDATE"

ORDER_TYPE = "shop_order"
REFUND_TYPE = "shop_order_refund"
MEMBERSHIP_TYPE = "wc_user_membership"
PRODUCT_TYPES = ("product", "product_variation")
LINE_TYPE = "line_item"
TAG_TAXONOMY = "product_tag"

ACTIVE_STATUS = "wcm-active"
COMPLETED_STATUS = "wc-completed"
PAID_STATUSES = ("wc-processing", "wc-completed", "wc-refunded")

GUEST_PLAN = "Guest"
REFUNDED = "Refunded"

# Only orders with these statuses are synced.
ORDER_STATUSES = {
    "wc-processing": "Processing",
    "wc-on-hold": "On Hold",
    "wc-completed": "Completed",
    "wc-refunded": "Refunded",
    "wc-cancelled": "Cancelled",
}

# Membership plans, keyed by the plan's post id.
PLANS = {
    411: "Active Member",
    412: "Guests with Provisional Status (GPS)",
    413: "Guest",
    6510: "Active Member - Emeritus",
    6511: "Active Member - Out of Town",
    6514: "Active Member - Senior",
    7384: "Resigned - Good",
    7385: "Resigned - Bad",
    7386: "Deceased",
    7472: "Leave of Absence (LOA)",
    7478: "Active Member - Staff",
}

# Product facets of the production site, keyed by term_taxonomy_id.
FACETS = {
    "category": {
        23: "Classes",
        27: "Membership",
        42: "Transportation",
        64: "Workshops",
        111: "Open Studios",
        192: "Clubhouse Only",
        256: "Event",
    },
    "day_of_week": {
        31: "Monday",
        32: "Tuesday",
        37: "Wednesday",
        34: "Thursday",
        40: "Friday",
        48: "Saturday",
        309: "Sunday",
    },
    "trimester": {273: "Spring", 274: "Fall", 275: "Winter"},
    "year": {
        277: "2023",
        278: "2024",
        279: "2025",
        280: "2026",
        281: "2027",
        282: "2028",
        283: "2029",
        284: "2030",
    },
}

# The staging site has no Sunday and uses different ids for trimesters and years.
STAGING_FACETS = {
    "category": FACETS["category"],
    "day_of_week": {
        31: "Monday",
        32: "Tuesday",
        37: "Wednesday",
        34: "Thursday",
        40: "Friday",
        48: "Saturday",
    },
    "trimester": {274: "Winter", 275: "Spring", 276: "Summer"},
    "year": {
        278: "2023",
        279: "2024",
        280: "2025",
        281: "2026",
        282: "2027",
        283: "2028",
        284: "2029",
        285: "2030",
    },
}

# State names by postal code, as stored in the CRM: seven states are missing and seven misspelt.
CRM_STATES = {
    "AK": "Alaska",
    "AL": "Alabama",
    "AZ": "Arizona",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DC": "District of Columbia",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "IA": "Iowa",
    "ID": "Idaho",
    "IL": "Ilinois",
    "IN": "Indiana",
    "LA": "Louisiana",
    "MA": "Massachusetts",
    "MD": "Maryland",
    "ME": "Maine",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MO": "Missouri",
    "MS": "Mississippi",
    "MT": "Montana",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "OH": "Ohio",
    "OR": "oregon",
    "PA": "Pennsytvania",
    "RI": "Rhode Island",
    "SC": "South carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "VA": "vrgfmia",
    "VT": "Vermont",
    "WA": "Washington",
    "WI": "Wisconsin",
    "WV": "west Virginia",
    "WY": "Wyornng",
}

# CRM_STATES with the missing states added and the misspellings corrected.
US_STATES = CRM_STATES | {
    "AR": "Arkansas",
    "IL": "Illinois",
    "KS": "Kansas",
    "KY": "Kentucky",
    "NE": "Nebraska",
    "NV": "Nevada",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "SC": "South Carolina",
    "UT": "Utah",
    "VA": "Virginia",
    "WV": "West Virginia",
    "WY": "Wyoming",
}
