"""Gradient boosting hyperparameters."""

from dataclasses import dataclass

NUM_CLASSES = 3
MAX_DEPTH = 10


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters. The defaults match the production outcome model.

    Attributes:
        row_share, input_share: fractions of rows and features sampled for each tree.
        l2, l1: regularization penalties on leaf values.
        min_child_weight: minimum sum of Hessians required in each child of a split.
        patience: stop early after this many rounds without improvement in validation log loss.
        bins: maximum number of histogram bins per feature for split finding.
        overlap: pipeline the trees of ``max_depth`` consecutive rounds, each one level behind the
            previous, so that a round costs one pass over the data rather than one per level. Upper
            splits then use gradients that are a few rounds stale; leaf values are always current.
    """

    max_rounds: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    input_share: float = 0.9
    l2: float = 1.0
    l1: float = 0.3
    min_child_weight: float = 1.0
    patience: int = 30
    seed: int = 42
    bins: int = 64
    overlap: bool = True

    def __post_init__(self):
        checks = {
            "max_rounds and patience must be at least 1": min(
                self.max_rounds, self.patience
            )
            >= 1,
            f"max_depth must be from 1 to {MAX_DEPTH}": 1
            <= self.max_depth
            <= MAX_DEPTH,
            "row_share must be above 0 and at most 1": 0 < self.row_share <= 1,
            "input_share must be above 0 and at most 1": 0 < self.input_share <= 1,
            "learning_rate and l2 must be positive": min(self.learning_rate, self.l2)
            > 0,
            "bins must be from 2 to 254": 2 <= self.bins <= 254,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))


DEFAULT_SETTINGS = BoostingSettings()
