"""Settings for training, early stopping and hyperparameter search, loadable from TOML."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

# Tunable hyperparameters and their (min, max) bounds.
SEARCH_BOUNDS = {
    "max_depth": (3, 10),
    "learning_rate": (0.01, 0.1),
    "row_share": (0.6, 1.0),
    "feature_share": (0.6, 1.0),
    "penalty_a": (0.5, 3.0),
    "penalty_b": (0.0, 1.0),
}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees.

    MLlib's trees have no L1 or L2 penalty on leaf values, so two other regularizers are used instead.

    Attributes:
        row_share: Fraction of accounts sampled for each tree.
        feature_share: Fraction of features considered at each split.
        penalty_a: Minimum percentage of the total training weight per node.
        penalty_b: Minimum gain per unit of weight required to split, in hundredths.
        leaf_accounts: Minimum accounts per leaf. With class weights, one account alone could meet the minimum weight.
        trees: Number of trees when training without early stopping.
        bins: Number of candidate split thresholds per feature.
    """

    max_depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    penalty_a: float = 1.0
    penalty_b: float = 0.0
    leaf_accounts: int = 20
    trees: int = 2_000
    bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class StoppingSettings:
    """Early stopping settings: stop after ``patience`` boosting rounds without improvement, or at ``max_rounds``."""

    patience: int = 100
    max_rounds: int = 5_000

    def __post_init__(self) -> None:
        if min(self.patience, self.max_rounds) < 1:
            raise ValueError("patience and max_rounds must be at least 1")


@dataclass(frozen=True)
class SearchSettings:
    """Particle swarm optimization settings. ``iterations`` counts position updates after the initial evaluation."""

    particles: int = 10
    iterations: int = 10
    inertia: float = 0.7
    own_pull: float = 1.5
    swarm_pull: float = 1.5
    bounds: Mapping[str, tuple[float, float]] = field(
        default_factory=SEARCH_BOUNDS.copy
    )
    trees: int = 2_000
    folds: int = 3
    parallel_trials: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if unknown := self.bounds.keys() - SEARCH_BOUNDS.keys():
            raise ValueError(f"the search cannot vary {sorted(unknown)}")
        if self.particles < 1 or self.iterations < 0:
            raise ValueError(
                "the search needs a particle, and iterations cannot be negative"
            )
        object.__setattr__(
            self,
            "bounds",
            {name: tuple(limits) for name, limits in self.bounds.items()},
        )


@dataclass(frozen=True)
class RunSettings:
    """Complete configuration for a training run."""

    trees: TreeSettings = field(default_factory=TreeSettings)
    stopping: StoppingSettings = field(default_factory=StoppingSettings)
    search: SearchSettings = field(default_factory=SearchSettings)

    @classmethod
    def from_toml(cls, text: str) -> RunSettings:
        """Parse the ``[trees]``, ``[stopping]`` and ``[search]`` sections. Unknown sections or keys raise an error."""
        section_types = {
            "trees": TreeSettings,
            "stopping": StoppingSettings,
            "search": SearchSettings,
        }
        config = tomllib.loads(text)
        if unknown := config.keys() - section_types.keys():
            raise ValueError(f"unknown settings sections: {sorted(unknown)}")
        return cls(
            **{name: section_types[name](**values) for name, values in config.items()}
        )


# Reduced settings that train a first model in seconds. Used only when explicitly requested.
QUICK_SETTINGS = RunSettings(
    trees=TreeSettings(trees=12),
    stopping=StoppingSettings(patience=5, max_rounds=20),
    search=SearchSettings(particles=2, iterations=1, trees=5),
)
