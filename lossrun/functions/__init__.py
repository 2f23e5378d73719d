"""Column expressions for claim measures and rule-based labels."""

from lossrun.functions.claims import (
    claim_category,
    net_claim,
    policy_status,
    risk_score,
    with_net_claim,
    with_scores,
)

__all__ = ["claim_category", "net_claim", "policy_status", "risk_score", "with_net_claim", "with_scores"]
