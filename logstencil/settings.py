"""Configuration for template mining."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

# The root, the token-count level and the leaves count towards tree depth but have no route key.
_KEYLESS_LEVELS = 3


@dataclass(frozen=True)
class MiningSettings:
    """Parameters that control how lines are routed and clustered into templates.

    Attributes:
        depth: Depth of the routing tree. A line gets ``depth - 3`` route keys.
        max_children: Maximum number of children per tree node, including the wildcard child.
        threshold: Minimum fraction of a template's constant tokens that a line must match to
            join its cluster.
        adaptive: Ignore ``threshold`` and raise each cluster's own threshold as it generalises.
        shards: Number of shards that unordered mining splits the distinct lines of each length
            into. This caps the parallelism per length and affects the resulting templates.
    """

    depth: int = 5
    max_children: int = 100
    threshold: float = 0.5
    adaptive: bool = False
    shards: int = 1024

    def __post_init__(self) -> None:
        if self.depth < _KEYLESS_LEVELS:
            raise ValueError(
                f"depth must be at least {_KEYLESS_LEVELS}, got {self.depth}"
            )
        if self.max_children < 1:
            raise ValueError(
                f"max_children must be at least 1, got {self.max_children}"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )
        if self.shards < 1:
            raise ValueError(f"shards must be at least 1, got {self.shards}")

    @property
    def route_length(self) -> int:
        """The number of route keys for a line with enough tokens."""
        return self.depth - _KEYLESS_LEVELS


DEFAULT_SETTINGS = MiningSettings()
ADAPTIVE_TEXT_SETTINGS = MiningSettings(depth=4, adaptive=True)

# Default parameter grid for tuning jobs.
SWEEP_DEPTHS = (4, 5, 6)
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)


def build_settings_grid(
    depths: Iterable[int] = SWEEP_DEPTHS,
    thresholds: Iterable[float] = SWEEP_THRESHOLDS,
    max_children: int = DEFAULT_SETTINGS.max_children,
) -> list[MiningSettings]:
    """Return settings for each distinct combination of depth and threshold."""
    combinations = dict.fromkeys(product(depths, thresholds))
    return [
        MiningSettings(depth, max_children, float(threshold))
        for depth, threshold in combinations
    ]
