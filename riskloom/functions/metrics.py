"""Classification and cost metrics computed from the confusion matrix columns tp, fp, fn and tn."""

from dataclasses import dataclass

from riskloom.functions.sql import ratio_or_zero
from riskloom.schema import LABEL

DEFAULT_THRESHOLD = 0.5

CLASSIFICATION_METRICS = {
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}

# Prediction columns derived from the model's `margin` (log-odds).
PREDICTION_EXPRS = {"score": "1 / (1 + exp(-margin))", "is_flagged": "margin >= 0"}


@dataclass(frozen=True)
class MisclassificationCosts:
    """The cost to the lender of each false negative and false positive."""

    missed_default: int = 315_000
    investigation: int = 1_000
    periods_per_year: int = 12

    def figures(self) -> dict[str, str]:
        """Return SQL expressions for costs and savings, against a baseline of flagging no applications."""
        fn_cost = f"{self.missed_default}L * fn"
        fp_cost = f"{self.investigation}L * fp"
        savings = f"{self.missed_default}L * tp"
        return {
            "default_loss": fn_cost,
            "investigation_cost": fp_cost,
            "total_cost": f"{fn_cost} + {fp_cost}",
            "cost_per_application": ratio_or_zero(
                f"{fn_cost} + {fp_cost}", "tp + fp + fn + tn"
            ),
            "potential_savings": savings,
            "net_savings": f"{savings} - {fp_cost}",
            "roi_pct": ratio_or_zero(f"100D * ({savings} - {fp_cost})", fp_cost),
            "annual_savings": f"{self.periods_per_year} * ({savings} - {fp_cost})",
        }


DEFAULT_COSTS = MisclassificationCosts()


def confusion_counts(prediction: str) -> dict[str, str]:
    """Return aggregate expressions for the confusion matrix of a boolean prediction against the label."""
    return {
        "tp": f"count_if(({prediction}) AND {LABEL} = 1)",
        "fp": f"count_if(({prediction}) AND {LABEL} = 0)",
        "fn": f"count_if(NOT ({prediction}) AND {LABEL} = 1)",
        "tn": f"count_if(NOT ({prediction}) AND {LABEL} = 0)",
    }
