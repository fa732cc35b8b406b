"""Study settings: history window, sampling, folds and learner parameters."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BoosterParams:
    """Gradient-boosted tree settings."""

    trees: int
    depth: int
    learning_rate: float = 0.05
    subsample: float = 0.8
    min_rows_per_leaf: int = 1
    seed: int = 42


@dataclass(frozen=True)
class StudyConfig:
    """Settings of one study run.

    ``primary`` is the boosted learner used for every feature set; ``second`` is the
    deeper booster used for the time-split sets only.
    """

    repo_col: str = "repo_id"
    rolling_window: int = 3
    sample_size: int = 5000
    seed: int = 42
    folds: int = 5
    primary: BoosterParams = field(default_factory=lambda: BoosterParams(300, 5, 0.05, 0.8, 10, 42))
    second: BoosterParams = field(default_factory=lambda: BoosterParams(400, 6, 0.05, 0.8, 1, 42))
    logistic_max_iter: int = 1000
    top_attributions: int = 20
    # How many baseline fits run at once: each is a few small Spark jobs.
    parallel_fits: int = 16


DEFAULT_CONFIG = StudyConfig()
