"""Business rules of the claims job, kept in one place.

These values define the results: band thresholds, the allowed status domain,
the required columns of the quality checks and the alias lists used to
conform lookup tables whose column names vary between source systems.
"""

# Claim category ladder on claim_amount (first rule that holds wins):
# NULL -> Unknown, below 500 -> Low, below 2000 -> Medium, otherwise High.
CATEGORY_UNKNOWN = "Unknown"
CATEGORY_LOW_BELOW = 500.0
CATEGORY_MEDIUM_BELOW = 2000.0

# Risk score ladder on d = claim_amount - recovery_amount:
# either amount NULL -> 0.0, d <= 0 -> 0.0, d < 500 -> 1.0, d < 1500 -> 2.5, otherwise 5.0.
RISK_NONE = 0.0
RISK_LOW_BELOW = 500.0
RISK_LOW = 1.0
RISK_MEDIUM_BELOW = 1500.0
RISK_MEDIUM = 2.5
RISK_HIGH = 5.0

# Policy status ladder on net_claim:
# NULL -> Pending, above 3000 -> High Risk, above 1000 -> Medium Risk, otherwise Low Risk.
STATUS_PENDING = "Pending"
STATUS_HIGH_ABOVE = 3000.0
STATUS_MEDIUM_ABOVE = 1000.0

# Claim statuses accepted by the domain check, matched exactly.
ALLOWED_STATUSES = ("Approved", "Pending", "Rejected")

# Columns that the not-null checks require, in report order.
REQUIRED_COLUMNS = ("policy_id", "policy_type", "claim_amount", "recovery_amount", "claim_status", "premium")

# Largest accepted gap between a stored net claim and claim_amount - recovery_amount.
NET_CLAIM_TOLERANCE = 0.0001

# Lookup column aliases, tried in this order (exact names first, then ignoring case).
RATE_ALIASES = ("rate_factor", "Rate", "rate", "rateFactor")
HANDLER_ALIASES = ("handler_name", "HandlerName", "handler", "name")
DESCRIPTION_ALIASES = ("status_description", "StatusDescription", "description", "status_desc")
AMOUNT_ALIASES = ("amount", "Amount", "claim_amount", "ClaimAmount")
# Aliases of a status-table join key, used when the configured key itself is absent.
STATUS_KEY_ALIASES = {
    "claim_status": ("Status", "status", "claimStatus"),
    "policy_type": ("PolicyType", "policyType"),
}

# Default join keys of the handler and status lookups.
HANDLER_JOIN_KEY = "policy_type"
STATUS_JOIN_KEY = "claim_status"

# Categorical columns whose most frequent values the profile reports.
TOP_VALUE_COLUMNS = ("policy_type", "claim_status", "customer_name")
TOP_VALUE_COUNT = 10

# Default sizes of previews, samples and the limited self-join.
PREVIEW_ROWS = 5
SELF_JOIN_ROWS = 50
TOP_CLAIMS_PER_TYPE = 5

# Quartile fractions reported by the numeric profile.
QUARTILES = (0.25, 0.5, 0.75)
