"""Job settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar, get_args, get_type_hints

SCALING_METHODS = ("standard", "minmax", "none")

_DEFAULT_THRESHOLD = 0.40
_Section = TypeVar("_Section")


def _require_one_of(name: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def _require_positive(section: Any, *names: str) -> None:
    for name in names:
        if not getattr(section, name) > 0:
            raise ValueError(f"{name} must be positive, not {getattr(section, name)!r}")


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings for the dropout model.

    `strict_cutoff` excludes submissions made after the cut-off day and students who had withdrawn
    by then. `extra_columns` lists additional `student_info` columns to use as features.
    """

    cutoff_day: int = 28
    strict_cutoff: bool = False
    activity_types: bool = False
    extra_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings: the random hold-out and the presentations of the temporal split."""

    test_share: float = 0.2
    stratify: bool = True
    seed: int = 42
    train_presentations: tuple[str, ...] = ("2013B", "2013J", "2014B")
    test_presentations: tuple[str, ...] = ("2014J",)

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share!r}"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Training settings for the dropout model. A smaller `c` means stronger regularisation.

    If `threshold` is unset, a saved model uses its own decision threshold and any other uses 0.40.
    """

    scaling: str = "standard"
    balancing: bool = True
    neighbours: int = 5
    approximate_neighbours: bool = False
    seed: int = 42
    c: float = 0.001
    solver: str = "newton"
    max_iterations: int = 1000
    threshold: float | None = None

    def __post_init__(self) -> None:
        _require_one_of("scaling", self.scaling, *SCALING_METHODS)
        _require_one_of("solver", self.solver, "newton", "lbfgs")
        _require_positive(self, "neighbours", "c", "max_iterations")

    @property
    def flag_from(self) -> float:
        """The decision threshold: the minimum probability at which an enrolment is flagged."""
        return _DEFAULT_THRESHOLD if self.threshold is None else self.threshold


@dataclass(frozen=True)
class EmbeddingSettings:
    """Course embedding settings. An embedding is a text vector followed by the scaled `statistics`.

    `runtime`, `model_name`, `device` and `batch_size` apply to the 'pretrained' encoder. For the
    'onnx' runtime, `model_name` is a directory on the executors.
    """

    encoder: str = "token_vectors"
    runtime: str = "sentence_transformers"
    model_name: str = "all-MiniLM-L6-v2"
    device: str = "cpu"
    batch_size: int = 32
    text_width: int = 384
    statistics: tuple[str, ...] = (
        "num_students",
        "dropout_rate",
        "avg_score",
        "avg_clicks",
        "duration_days",
        "num_assessments",
        "num_resources",
        "pct_female",
        "avg_age",
        "avg_dropout_day",
    )
    scaling: str = "minmax"

    def __post_init__(self) -> None:
        _require_one_of(
            "encoder", self.encoder, "token_vectors", "pretrained", "tfidf", "onehot"
        )
        _require_one_of("runtime", self.runtime, "sentence_transformers", "onnx")
        _require_one_of("scaling", self.scaling, *SCALING_METHODS)
        _require_positive(self, "batch_size", "text_width")

    @property
    def width(self) -> int:
        """The expected embedding dimension."""
        return self.text_width + len(self.statistics)


@dataclass(frozen=True)
class ProfileSettings:
    """Student profile settings: which clicks are included and how courses are weighted."""

    method: str = "weighted_average"
    last_day: int = 21
    min_interactions: int = 3
    last_n: int = 3

    def __post_init__(self) -> None:
        _require_one_of("method", self.method, "weighted_average", "last_n", "tfidf")
        _require_positive(self, "last_n")


@dataclass(frozen=True)
class RiskSettings:
    """Dropout probability thresholds for the medium and high risk bands."""

    medium_from: float = 0.30
    high_from: float = 0.60


@dataclass(frozen=True)
class QualitySettings:
    """Course scoring settings and eligibility limits for recommendations to high-risk students."""

    difficulty_dropout_weight: float = 0.6
    difficulty_score_weight: float = 0.4
    engagement: str = "retention"
    min_at_risk: int = 5
    default_engagement: float = 0.5
    composite_retention_weight: float = 0.5
    composite_clicks_weight: float = 0.3
    composite_completion_weight: float = 0.2
    max_difficulty: float = 0.7
    max_duration_days: int = 200
    min_engagement: float = 0.5

    def __post_init__(self) -> None:
        _require_one_of("engagement", self.engagement, "retention", "composite")


@dataclass(frozen=True)
class RecommenderSettings:
    """Retrieval and re-ranking settings. Each alpha weights similarity against engagement."""

    metric: str = "cosine"
    approximate: bool = False
    candidates: int = 50
    list_size: int = 10
    reranking: bool = True
    alpha_low: float = 1.0
    alpha_medium: float = 0.6
    alpha_high: float = 0.3
    filter_high_risk: bool = True
    cold_start: str = "popularity"
    cold_start_size: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        _require_one_of("metric", self.metric, "cosine", "euclidean", "dot_product")
        _require_one_of(
            "cold_start", self.cold_start, "popularity", "random", "demographic"
        )
        _require_positive(self, "candidates", "list_size", "cold_start_size")


@dataclass(frozen=True)
class EvaluationSettings:
    """The inclusive day range in which a click marks a course as relevant to a student."""

    first_day: int = 29
    last_day: int = 56


@dataclass(frozen=True)
class StreamSettings:
    """Streaming settings. Without a trigger `interval` (e.g. "1 minute"), a stream stops once caught up."""

    interval: str | None = None
    max_files_per_batch: int = 10_000


@dataclass(frozen=True)
class Settings:
    """Top-level settings. `reuse_outputs` lets a job reuse stored outputs whose inputs are unchanged."""

    features: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    model: ModelSettings = ModelSettings()
    embedding: EmbeddingSettings = EmbeddingSettings()
    profile: ProfileSettings = ProfileSettings()
    risk: RiskSettings = RiskSettings()
    quality: QualitySettings = QualitySettings()
    recommender: RecommenderSettings = RecommenderSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    stream: StreamSettings = StreamSettings()
    reuse_outputs: bool = True

    def override(self, **overrides: Any) -> Settings:
        """Return a copy with the given overrides applied, e.g. `override(model={"c": 0.1})`."""
        return _apply_overrides(self, overrides)


def _apply_overrides(section: _Section, overrides: Mapping[str, Any]) -> _Section:
    hints = get_type_hints(type(section))
    field_types = {
        field.name: (
            get_args(hints[field.name])
            if field.default is None
            else (type(field.default),)
        )
        for field in fields(section)
    }
    values = {}
    for name, value in overrides.items():
        if name not in field_types:
            raise ValueError(f"{type(section).__name__} has no setting {name}")
        if is_dataclass(field_types[name][0]) and isinstance(value, Mapping):
            value = _apply_overrides(getattr(section, name), value)
        values[name] = _coerce_setting(name, value, field_types[name])
    return replace(section, **values)


def _coerce_setting(name: str, value: Any, allowed_types: tuple[type, ...]) -> Any:
    """Validate a setting's type, coercing list to tuple and int to float where needed."""
    if (allowed_types[0], type(value)) in ((tuple, list), (float, int)):
        return allowed_types[0](value)
    if type(value) in allowed_types:
        return value
    raise ValueError(f"{value!r} is of the wrong type for {name}")


DEFAULTS = Settings()
